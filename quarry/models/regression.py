"""Ridge-penalised Gaussian linear models with MLlib, and their results as
tables: tests, fit summary and residuals. Fits that need no more than
coefficients and scores come from :mod:`quarry.models.moments`.

MLlib fits the Gaussian identity-link model from one distributed pass of
moment sums; the driver only solves the small normal equations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GeneralizedLinearRegression, GeneralizedLinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def glm_fit(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    family: str = "gaussian",
    link: str = "identity",
    reg: float = 0.3,
    max_iter: int = 100,
    fit_intercept: bool = True,
) -> GeneralizedLinearRegressionModel:
    """Fit the penalised model. For the Gaussian family the solution is
    ``(C + (reg/s)·diag(C)) b = c`` (population covariances of the features
    C, with the label c, label stddev s); intercept ``mean(y) - b·mean(x)``."""
    glm = GeneralizedLinearRegression(
        family=family,
        link=link,
        regParam=reg,
        maxIter=max_iter,
        fitIntercept=fit_intercept,
        featuresCol=features,
        labelCol=label,
    )
    return glm.fit(df)


def glm_coefficient_tests(
    spark: SparkSession, model: GeneralizedLinearRegressionModel, names: Sequence[str]
) -> DataFrame:
    """Standard error, t statistic and p value per term, the intercept last."""
    s = model.summary
    terms = list(names) + (["intercept"] if model.getFitIntercept() else [])
    coefs = list(model.coefficients.toArray()) + ([model.intercept] if model.getFitIntercept() else [])
    rows = [
        (t, float(c), float(se), float(tv), float(p))
        for t, c, se, tv, p in zip(terms, coefs, s.coefficientStandardErrors, s.tValues, s.pValues)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, t_value double, p_value double")


def glm_fit_summary(spark: SparkSession, model: GeneralizedLinearRegressionModel) -> DataFrame:
    """Dispersion, deviances, residual degrees of freedom and AIC, one row."""
    s = model.summary
    schema = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("dispersion", T.DoubleType()),
            T.StructField("deviance", T.DoubleType()),
            T.StructField("null_deviance", T.DoubleType()),
            T.StructField("residual_dof", T.LongType()),
            T.StructField("residual_dof_null", T.LongType()),
            T.StructField("aic", T.DoubleType()),
        ]
    )
    row = (
        int(s.numInstances),
        float(s.dispersion),
        float(s.deviance),
        float(s.nullDeviance),
        int(s.residualDegreeOfFreedom),
        int(s.residualDegreeOfFreedomNull),
        float(s.aic),
    )
    return spark.createDataFrame([row], schema)


def glm_residuals(model: GeneralizedLinearRegressionModel, df: DataFrame, label: str = "label") -> DataFrame:
    """Each row with its prediction and ``label - prediction``; the row's
    own columns are carried through, so nothing is joined back."""
    return model.transform(df).withColumn("residual", F.col(label) - F.col("prediction"))
