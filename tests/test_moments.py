"""Linear models from moments against MLlib and against NumPy over rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.models.moments import fit_line, moments_by, no_rows, tune
from quarry.models.regression import glm_fit
from quarry.plans import models as M

COLUMNS = ["a", "b", "c", "label"]


@pytest.fixture(scope="module")
def rows() -> np.ndarray:
    draw = np.random.default_rng(1)
    x = draw.normal([5, -2, 0], [3, 1, 0], (400, 3))
    return np.column_stack([x, 7 + x @ [2, -1, 0] + draw.normal(0, 2, 400)])


def _table(spark, rows, parts=3):
    return spark.createDataFrame([(*map(float, r), i % 5) for i, r in enumerate(rows)], "a double, b double, c double, label double, part int").repartition(parts)


@pytest.mark.parametrize("intercept", [True, False])
@pytest.mark.parametrize("reg", [0.0, 0.01, 0.3])
def test_line_equals_mllib(spark, rows, reg, intercept):
    table = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(_table(spark, rows))
    model = glm_fit(table, reg=reg, fit_intercept=intercept)
    line = fit_line(moments_by(table.withColumn("part", F.lit(0)), "part", ["a", "b", "label"])[0], reg, intercept)
    assert line.weights == pytest.approx(model.coefficients.toArray()) and line.intercept == pytest.approx(model.intercept)


def test_parts_add_up_and_scores_equal_those_over_rows(spark, rows):
    found = moments_by(_table(spark, rows), "part", COLUMNS)
    whole = sum(found.values(), no_rows(4))
    assert whole.n == 400 and np.allclose(whole.mean, rows.mean(0)) and np.allclose(whole.cov, np.cov(rows.T, bias=True))
    line = fit_line(found[0] + found[1], 0.1)
    assert line.weights[2] == 0
    test = rows[4::5]
    predicted = test[:, :3] @ line.weights + line.intercept
    assert line.rmse(found[4]) == pytest.approx(np.sqrt(np.mean((test[:, 3] - predicted) ** 2)))
    assert line.correlation(found[4]) == pytest.approx(np.corrcoef(test[:, 3], predicted)[0, 1])
    assert fit_line(moments_by(_table(spark, np.ones((5, 4))), "part", COLUMNS)[0], 0.1).correlation(found[4]) is None


def test_settings_do_not_depend_on_the_partition_layout(spark, sf001):
    trips = M.fare_parts(spark, sf001)
    found = []
    for parts in (1, 4, 8):
        m = moments_by(trips.repartition(parts), "part", [*M.FARE_FEATURES, M.FARE_LABEL])
        found.append([rmse for _, _, rmse in tune(m["fit"], m["validate"])])
    assert found[1] == pytest.approx(found[0], rel=1e-9) and found[2] == pytest.approx(found[0], rel=1e-9)


def test_tuning_equals_separate_fits(spark, sf001):
    rows = M.fare_parts(spark, sf001).select("part", F.col(M.FARE_LABEL).alias("label"), *M.FARE_FEATURES)
    rows = VectorAssembler(inputCols=M.FARE_FEATURES, outputCol="features").transform(rows)
    for r in M.glm_tune(spark, sf001).collect():
        model = glm_fit(rows.where("part = 'fit'"), reg=r["reg_param"], fit_intercept=r["fit_intercept"])
        error = model.transform(rows.where("part = 'validate'")).agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
        assert r["validation_rmse"] == pytest.approx(error, rel=1e-6)


def test_fare_model_of_january_over_the_year(spark, sf001, duck):
    found = {r["source_file"]: r for r in M.fare_model_by_month(spark, sf001).collect()}
    january = found["trip data/yellow_tripdata_2019-01.csv"]
    assert january["mean_prediction"] == pytest.approx(january["mean_label"])
    table = M.fare_table(spark, sf001)
    model = glm_fit(table.where("source_file LIKE '%2019-01.csv'"), reg=M.RIDGE)
    scored = model.transform(table).groupBy("source_file").agg(
        F.count("*").alias("n"), F.avg("label").alias("mean_label"), F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
    )
    rows = scored.collect()
    assert len(rows) == len(found)
    for r in rows:
        assert tuple(found[r["source_file"]])[1:] == pytest.approx(tuple(r)[1:], rel=1e-6)
