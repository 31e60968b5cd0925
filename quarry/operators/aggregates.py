"""Aggregations and statistics: counts, grouped measures, summaries,
correlations and rank statistics.

Everything aggregates through Spark's partial/final hash aggregation, so a
hot key is combined map-side before any shuffle. Rank statistics never sort
a whole column in one task: values are counted first, then cumulative counts
are computed per value bucket (see :func:`cumulative_counts`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.filters import drop_incomplete
from quarry.operators.joins import fits_broadcast
from quarry.workspace import shared_dir

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
# Value buckets per group when cumulative counts are computed; each bucket
# is one window partition, so this bounds the values one task sorts.
RANK_BUCKETS = 200


def group_measures(df: DataFrame, key: str | Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Several independent measures per key in one aggregation."""
    return df.groupBy(key).agg(*[c.alias(n) for n, c in measures.items()])


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def _rows_per_column(df_one_row: DataFrame, cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Turn a one-row table of ``<field>__<col>`` values into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"{f}__{c}").alias(f) for f in fields]) for c in cols
    ]
    return df_one_row.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def summary_stats(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    sketch_size: int = 1_600,
    exact: bool = False,
) -> DataFrame:
    """Typed summary, one row per column, from a single pass.

    count, mean, sample stddev, min, approximate quartiles and max over the
    column's non-NULL values. Quartiles are values of the column, from KLL
    sketches that merge across tasks; their rank is off by about 0.2 % of the
    count with the default size. With ``exact`` they are discrete quantiles
    (:func:`exact_summary`).
    """
    cols = list(cols) if cols is not None else numeric_columns(df)
    if exact:
        return exact_summary(df, cols)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        q = F.kll_sketch_agg_double(x, F.lit(sketch_size))
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            q.alias(f"q__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    one = df.agg(*aggs)
    one = one.select(
        *[
            e
            for c in cols
            for e in (
                F.col(f"count__{c}"),
                F.col(f"mean__{c}"),
                F.col(f"stddev__{c}"),
                F.col(f"min__{c}"),
                F.when(F.col(f"count__{c}") > 0, F.kll_sketch_get_quantile_double(f"q__{c}", F.lit(0.25))).alias(f"p25__{c}"),
                F.when(F.col(f"count__{c}") > 0, F.kll_sketch_get_quantile_double(f"q__{c}", F.lit(0.50))).alias(f"p50__{c}"),
                F.when(F.col(f"count__{c}") > 0, F.kll_sketch_get_quantile_double(f"q__{c}", F.lit(0.75))).alias(f"p75__{c}"),
                F.col(f"max__{c}"),
            )
        ]
    )
    return _rows_per_column(one, cols, ["count", "mean", "stddev", "min", "p25", "p50", "p75", "max"])


def stack_columns(df: DataFrame, cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Long form ``(name, value)`` of the listed columns, as doubles."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols]
    return df.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def value_counts(long: DataFrame, group: str, value: str) -> DataFrame:
    """Rows per ``(group, value)``, NULL values left out."""
    return long.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))


def cumulative_counts(
    counts: DataFrame,
    group: str,
    value: str,
    weight: str = "cnt",
    buckets: int = RANK_BUCKETS,
) -> DataFrame:
    """Adds ``before`` (the weight of smaller values in the group) and
    ``total`` (the group's weight) to a table of one row per (group, value).

    A prefix sum without a global sort: approximate quantiles cut each
    group's values into ``buckets`` ranges, a window sums within each range,
    and the per-range totals (a table of groups × buckets rows) supply the
    offsets. Equal values always share a range, so ties stay together.
    """
    shared_dir(counts.sparkSession)
    # The cut points, the banding and the band totals all read the counts;
    # writing them once keeps the source from being scanned three times.
    counts = counts.checkpoint()
    probs = [i / buckets for i in range(1, buckets)]
    cuts = counts.groupBy(group).agg(F.percentile_approx(value, probs, 10_000).alias("_cuts"))
    bucket = F.size(F.filter(F.col("_cuts"), lambda c: c < F.col(value)))
    # One row per group, and groups are the caller's listed columns.
    banded = counts.join(F.broadcast(cuts), group).withColumn("_bucket", bucket).drop("_cuts")
    inside = Window.partitionBy(group, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    banded = banded.withColumn("_local", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
    totals = banded.groupBy(group, "_bucket").agg(F.sum(weight).alias("_bt"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(group)
    offsets = totals.select(
        group,
        "_bucket",
        F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_bt").over(everything).alias("total"),
    )
    # At most groups × buckets rows.
    return (
        banded.join(F.broadcast(offsets), [group, "_bucket"])
        .withColumn("before", F.col("_local") + F.col("_offset"))
        .drop("_local", "_offset", "_bucket")
    )


def average_ranks(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and value, the 1-based rank with ties taking their mean rank.

    Output ``(column, value, rank)``; one row per distinct non-NULL value.
    """
    counts = value_counts(stack_columns(df, cols), "column", "value")
    cum = cumulative_counts(counts, "column", "value")
    return cum.select("column", "value", (F.col("before") + (F.col("cnt") + 1) / 2.0).alias("rank"))


def discrete_quantiles(df: DataFrame, cols: Sequence[str], probs: Mapping[str, float]) -> DataFrame:
    """Exact discrete quantiles: per column, the smallest value ``v`` with at
    least ``q·count`` non-NULL values at or below it.

    Output one row per column with one field per name in ``probs``.
    """
    counts = value_counts(stack_columns(df, cols), "column", "value")
    cum = cumulative_counts(counts, "column", "value")
    at_or_below = F.col("before") + F.col("cnt")
    return cum.groupBy("column").agg(
        *[F.min(F.when(at_or_below >= F.lit(q) * F.col("total"), F.col("value"))).alias(n) for n, q in probs.items()]
    )


def grouped_medians(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]) -> DataFrame:
    """Exact medians per group: the smallest value that at least half of the
    group's values don't exceed. NULL and NaN are left out.

    Returns ``keys`` and for each measure its median (NULL without values) and
    ``n_<measure>``, the values behind it. Built for very many groups of which
    one may hold much of the table: equal values are counted before the
    shuffle and spread by value, not by group. A first pass adds these counts
    up by bands of values half a percent wide, so what meets in one task is a
    group's few thousand bands, then the values of the one band with its
    median.
    """
    pairs = F.array(*[F.struct(F.lit(name).alias("_measure"), c.cast("double").alias("_value")) for name, c in measures.items()])
    long = df.select(*keys, F.explode(pairs).alias("_p")).select(*keys, "_p.*")
    present = F.when(~F.isnan("_value"), F.col("_value"))
    band = F.floor(F.signum("_value") * F.log1p(F.abs("_value")) * 200)
    counts = long.withColumn("_value", present).groupBy(*keys, "_measure", "_value").agg(F.count("_value").alias("_n"))
    shared_dir(df.sparkSession)
    counts = counts.withColumn("_band", band).checkpoint()

    group = [*keys, "_measure"]
    by_band = Window.partitionBy(*group).orderBy("_band")
    bands = counts.groupBy(*group, "_band").agg(F.sum("_n").alias("_n"))
    bands = bands.withColumn("_upto", F.sum("_n").over(by_band)).withColumn("_total", F.sum("_n").over(Window.partitionBy(*group)))
    # A group without values has one empty band.
    middle = (2 * F.col("_upto") >= F.col("_total")) & (2 * (F.col("_upto") - F.col("_n")) < F.col("_total"))
    chosen = bands.where(middle | (F.col("_total") == 0)).select(*group, "_band", (F.col("_upto") - F.col("_n")).alias("_before"), "_total")

    same = F.lit(True)
    inside, chosen = counts.alias("c"), chosen.alias("b")
    for c in [*group, "_band"]:
        same = same & F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}"))
    held = inside.join(chosen, same).select("c.*", "_before", "_total")
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*group).orderBy("_value"))
    reached = held.withColumn("_reached", 2 * upto >= F.col("_total"))
    columns = []
    for name in measures:
        own = F.col("_measure") == name
        columns += [F.min(F.when(own & F.col("_reached"), F.col("_value"))).alias(name), F.coalesce(F.max(F.when(own, F.col("_total"))), F.lit(0)).alias(f"n_{name}")]
    return reached.groupBy(*keys).agg(*columns)


def exact_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Like :func:`summary_stats` with exact discrete quartiles."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"stddev__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    moments = _rows_per_column(df.agg(*aggs), cols, ["count", "mean", "stddev", "min", "max"])
    quartiles = discrete_quantiles(df, cols, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return moments.join(quartiles, "column", "left").select(
        "column", "count", "mean", "stddev", "min", "p25", "p50", "p75", "max"
    )


def pearson(a: Column | str, b: Column | str) -> Column:
    """Pearson correlation that is NULL, not an error, for a constant column."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(F.regr_sxy(a, b), F.sqrt(F.regr_sxx(a, b) * F.regr_syy(a, b)))


def corr_pair(df: DataFrame, a: str, b: str) -> DataFrame:
    """``n`` and Pearson ``r`` over rows where both columns are present.

    NULL and NaN are skipped, never read as 0; ``r`` is NULL for a constant
    column or fewer than two rows.
    """
    both = drop_incomplete(df.select(F.col(a).cast("double").alias("a"), F.col(b).cast("double").alias("b")))
    return both.agg(
        F.count(F.lit(1)).alias("n"),
        F.when(F.count(F.lit(1)) >= 2, pearson("a", "b")).alias("r"),
    )


def _matrix_rows(one: DataFrame, cols: Sequence[str]) -> DataFrame:
    """25-row ``(col_a, col_b, r)`` long matrix from a one-row table of pair
    correlations named ``r__i__j`` for ``i <= j``."""
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            structs.append(
                F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"r__{lo}__{hi}").alias("r"))
            )
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def corr_matrix_pearson(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs of Pearson correlations over rows complete in ``cols``,
    from one aggregation; rows ``(col_a, col_b, r)``.

    Over complete rows the correlation is ``covar_pop(a, b) /
    sqrt(var_pop(a)·var_pop(b))``, so one variance per column and one
    covariance per pair suffice (both kept in numerically stable running
    form); a constant column gives NULL.
    """
    complete = drop_incomplete(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    variances = [F.var_pop(c).alias(f"v__{i}") for i, c in enumerate(cols)]
    covariances = [
        F.covar_pop(a, b).alias(f"c__{i}__{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j
    ]
    moments = complete.agg(*variances, *covariances)
    rs = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            num = F.col(f"v__{i}") if i == j else F.col(f"c__{i}__{j}")
            rs.append(F.try_divide(num, F.sqrt(F.col(f"v__{i}") * F.col(f"v__{j}"))).alias(f"r__{i}__{j}"))
    return _matrix_rows(moments.select(*rs), cols)


def corr_matrix_spearman(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Spearman correlations: Pearson of average ranks over complete rows.

    Ranks come from :func:`average_ranks` (value counts and bucketed prefix
    sums), and each column's rank table is joined back on its value,
    broadcast when its size allows.
    """
    complete = drop_incomplete(df.select(*[F.col(c).cast("double").alias(c) for c in cols]))
    shared_dir(df.sparkSession)
    # Written once to the checkpoint folder: every column's join reads it.
    ranks = average_ranks(complete, cols).checkpoint()
    ranked = complete
    for c in cols:
        table = ranks.where(F.col("column") == c).select(F.col("value").alias(c), F.col("rank").alias(f"_rank_{c}"))
        # Decided per column: a column with few distinct values (where one
        # value may hold most rows) is always broadcast, so its hot value
        # never lands in one shuffle task; only a column with too many
        # distinct values joins by shuffle, with skewed values split by
        # adaptive execution.
        ranked = ranked.join(F.broadcast(table) if fits_broadcast(table) else table, c)
    renamed = ranked.select(*[F.col(f"_rank_{c}").alias(c) for c in cols])
    return corr_matrix_pearson(renamed, cols)
