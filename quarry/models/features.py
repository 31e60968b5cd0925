"""Feature preparation: model tables, label and category indexing, and
fitted stage chains."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler, VectorIndexer, VectorIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.filters import drop_incomplete
from quarry.operators.sampling import fixed_layout


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    label: str | None = None,
    features: str = "features",
    subset: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rows complete in the predictors and label (plus ``subset``), the
    predictors packed unscaled into one vector and the target named ``label``.

    ``keep`` carries other columns through, so results can be tied back to
    their rows without a generated id.
    """
    needed = list(cols) + ([label] if label else []) + list(subset or [])
    complete = drop_incomplete(df, needed)
    cast = complete.select(
        *keep,
        *[F.col(c).cast("double").alias(c) for c in cols if c not in keep],
        *([F.col(label).cast("double").alias("label")] if label else []),
    )
    return VectorAssembler(inputCols=list(cols), outputCol=features).transform(cast)


@contextmanager
def persisted(df: DataFrame):
    """Keep ``df`` as it is while a fit and its summary read it several times."""
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


@contextmanager
def cached(df: DataFrame):
    """Keep ``df`` persisted (memory, spilling to disk) while a fit and its
    scores read it several times; released on exit. Lost blocks are
    recomputed from the lineage, so executors may come and go.

    The kept copy has a layout that depends on its rows alone, so that seeded
    fits give the same model on any cluster."""
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = None
    try:
        kept = fixed_layout(source, source.count()).persist(StorageLevel.MEMORY_AND_DISK)
        kept.count()
        source.unpersist()
        yield kept
    finally:
        source.unpersist()
        if kept is not None:
            kept.unpersist()


def features_as_array(df: DataFrame, features: str = "features") -> DataFrame:
    """The vector column as ``array<double>`` for tables and files."""
    return df.withColumn(features, vector_to_array(F.col(features)))


def index_labels(df: DataFrame, col: str, output: str = "label_index") -> tuple[StringIndexerModel, DataFrame]:
    """Fit class codes 0..n-1 by falling frequency, ties in text order.

    Returns the fitted indexer and one row per class: ``(value, n,
    label_index)``; the class list is model-sized.
    """
    model = StringIndexer(inputCol=col, outputCol=output, stringOrderType="frequencyDesc").fit(df)
    codes = df.sparkSession.createDataFrame(
        [(label, i) for i, label in enumerate(model.labels)], f"_text string, {output} int"
    )
    counts = df.groupBy(F.col(col).cast("string").alias("_text")).agg(F.count(F.lit(1)).alias("n"))
    table = counts.join(F.broadcast(codes), "_text").withColumnRenamed("_text", col)
    return model, table


def index_features(
    df: DataFrame,
    names: Sequence[str],
    max_categories: int = 4,
    features: str = "raw_features",
    output: str = "features",
) -> tuple[VectorIndexerModel, DataFrame]:
    """Decide which features are categorical (at most ``max_categories``
    values) and their codes: 0 for the value 0, then values ascending.

    Returns the fitted indexer and rows ``(feature, value, code)``; a
    continuous feature gives one row with NULL value and code.
    """
    model = VectorIndexer(inputCol=features, outputCol=output, maxCategories=max_categories).fit(df)
    maps = model.categoryMaps
    rows = []
    for i, name in enumerate(names):
        if i in maps:
            rows += [(name, float(v), int(c)) for v, c in sorted(maps[i].items(), key=lambda kv: kv[1])]
        else:
            rows.append((name, None, None))
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType()),
            T.StructField("value", T.DoubleType()),
            T.StructField("code", T.IntegerType()),
        ]
    )
    return model, df.sparkSession.createDataFrame(rows, schema)


def feature_pipeline(df: DataFrame, stages: Sequence) -> PipelineModel:
    """Fit a chain of stages once; apply the result to any rows with
    ``model.transform``."""
    return Pipeline(stages=list(stages)).fit(df)
