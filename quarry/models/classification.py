"""Decision-tree classification with MLlib and its scores as tables."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import IndexToString
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.aggregates import pearson
from quarry.workspace import shared_dir


def tree_classify(
    train: DataFrame,
    test: DataFrame,
    labels: list[str],
    features: str = "features",
    label: str = "label_index",
    max_depth: int = 5,
    max_bins: int = 32,
    min_rows: int = 100,
    seed: int = 1,
) -> tuple[DecisionTreeClassificationModel, DataFrame]:
    """Fit a Gini decision tree on ``train`` and predict ``test``.

    Every leaf holds at least ``min_rows`` rows: the most frequent class of
    fewer is often chance, and such leaves do worse on new rows than none.

    ``labels`` are the class values in index order (from the label
    indexer); predictions are restored to them as ``predicted_value``.
    """
    tree = DecisionTreeClassifier(
        featuresCol=features,
        labelCol=label,
        impurity="gini",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=min_rows,
        seed=seed,
    )
    model = tree.fit(train)
    return predict_classes(model, test, labels)


def predict_classes(model, rows: DataFrame, labels: list[str]):
    """Predictions of a fitted classifier with the class value restored
    from its index as ``predicted_value``."""
    restore = IndexToString(inputCol="prediction", outputCol="predicted_value", labels=labels)
    return model, restore.transform(model.transform(rows))


def classification_score(
    df: DataFrame, label_index: str = "label_index", prediction_index: str = "prediction"
) -> DataFrame:
    """n, accuracy, error = 1 - accuracy, and the correlation of predicted
    with true class index (NULL when either is constant)."""
    hit = (F.col(label_index) == F.col(prediction_index)).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("accuracy"),
        (F.lit(1.0) - F.avg(hit)).alias("error"),
        pearson(F.col(prediction_index).cast("double"), F.col(label_index).cast("double")).alias("r"),
    )


def tree_summary(model: DecisionTreeClassificationModel, spark) -> DataFrame:
    """Depth, node count, class count and feature count, one row."""
    return spark.createDataFrame(
        [(int(model.depth), int(model.numNodes), int(model.numClasses), int(model.numFeatures))],
        "depth int, num_nodes int, num_classes int, num_features int",
    )


def class_indexes(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """``_v`` and ``_i``: every class value and its index from 0.

    Classes are numbered by falling label frequency, ties in text order, so
    values that are only predicted come last. The numbering runs in parallel:
    each range of the sorted classes counts on from the ranges before it.
    """
    value = lambda name, n: F.struct(F.col(name).cast("string").alias("_v"), F.lit(n).alias("n"))
    seen = df.select(F.inline(F.array(value(label, 1), value(prediction, 0)))).where("_v IS NOT NULL")
    order = [F.col("n").desc(), F.col("_v")]
    classes = seen.groupBy("_v").agg(F.sum("n").alias("n")).repartitionByRange(*order)
    classes = classes.withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = classes.groupBy("part").agg(F.count("*").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return classes.withColumn("number", number).join(starts, "part").select("_v", (F.col("start") + F.col("number")).alias("_i"))


def score_predicted_values(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Score predictions given as class values rather than indexes.

    Classes are indexed by falling label frequency, ties in text order; a
    predicted value never seen among labels takes the next free index (in
    text order). Returns n, accuracy, error and the index correlation.
    """
    shared_dir(df.sparkSession)
    codes = class_indexes(df, label, prediction)
    lab = codes.select(F.col("_v").alias("_lv"), F.col("_i").alias("label_index"))
    pre = codes.select(F.col("_v").alias("_pv"), F.col("_i").alias("prediction_index"))
    indexed = (
        df.join(lab, F.col(label).cast("string") == F.col("_lv"), "left")
        .join(pre, F.col(prediction).cast("string") == F.col("_pv"), "left")
    )
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return indexed.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(hit).alias("accuracy"),
        (F.lit(1.0) - F.avg(hit)).alias("error"),
        pearson(F.col("prediction_index").cast("double"), F.col("label_index").cast("double")).alias("r"),
    )
