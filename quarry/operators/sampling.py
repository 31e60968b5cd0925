"""Previews, samples, splits and rebalancing.

Samples and splits drawn with ``keys`` use :func:`keyed_uniform`, a hash of
the row's own values, so they are repeatable across runs, partitionings and
task retries, and identical rows are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.measures import keyed_uniform

#: Rows per partition of a table laid out for a fit, and the most partitions
#: (beyond them, partitions hold more rows).
LAYOUT_ROWS = 32_768
MOST_LAYOUT_PARTS = 10_000


def head_rows(df: DataFrame, n: int = 10_000, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` (NULLs first) repeatable.

    An ordered limit plans as a per-task top-n merged once, never a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def sample_fraction(
    df: DataFrame,
    fraction: float,
    seed: int,
    keys: Sequence[str] | None = None,
    u: str | None = None,
) -> DataFrame:
    """Bernoulli sample without replacement.

    With ``keys`` the draw is ``keyed_uniform(seed, keys) < fraction``: a
    smaller fraction with the same seed gives a subset, and nested samples
    need different seeds. ``u`` names a column to keep the draw in.
    """
    if keys is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    draw = keyed_uniform(seed, keys)
    if u:
        return df.withColumn(u, draw).where(F.col(u) < fraction)
    return df.where(draw < fraction)


def random_split(
    df: DataFrame,
    weights: Sequence[float],
    seed: int,
    keys: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> list[DataFrame] | DataFrame:
    """Disjoint, complete splits in proportion to ``weights``.

    With ``keys`` and ``names`` returns one DataFrame with a ``split`` column
    naming each row's part (hash ranges of the keyed draw); with ``keys``
    only, a list of DataFrames; without ``keys``, Spark's ``randomSplit``.
    """
    if keys is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bounds, acc = [], 0.0
    for w in weights:
        acc += w / total
        bounds.append(acc)
    draw = keyed_uniform(seed, keys)
    labels = list(names) if names else [str(i) for i in range(len(weights))]
    split = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds[:-1], labels[:-1]))):
        split = F.when(draw < bound, label).otherwise(split)
    tagged = df.withColumn("split", split)
    if names:
        return tagged
    return [tagged.where(F.col("split") == lab).drop("split") for lab in labels]


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions (round robin); content unchanged."""
    return df.repartition(n)


def fixed_layout(df: DataFrame, rows: int) -> DataFrame:
    """``df``, of ``rows`` rows, in a layout that its content alone decides.

    Seeded fits draw per partition, so the same rows in another layout give
    another model. Rows are dealt by a hash of all columns and sorted by it,
    in partitions of about ``LAYOUT_ROWS`` rows, whatever the files, the
    cluster or the order the rows came in.
    """
    key = F.xxhash64(*df.columns)
    parts = min(rows // LAYOUT_ROWS + 1, MOST_LAYOUT_PARTS)
    return df.repartition(parts, key).sortWithinPartitions(key)
