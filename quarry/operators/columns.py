"""Column-level operators: projection, renaming, casts and row ids."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows per generated chunk when a group of identical rows is expanded back
# into numbered copies; bounds the work of one task for a hot group.
COPY_CHUNK = 100_000


def project_columns(
    df: DataFrame,
    keep: Sequence[str | Column] | None = None,
    compute: Mapping[str, Column] | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Keep, compute and drop columns in one projection."""
    out = df.select(*keep) if keep is not None else df
    if compute:
        out = out.withColumns(dict(compute))
    return out.drop(*drop) if drop else out


def tag_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Add a column that is constant, or constant within each file, such as the
    symbol of a single-symbol download. ``value`` is a constant or a Column."""
    return df.withColumn(name, F.lit(value))


def rename_columns(df: DataFrame, names: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Rename by mapping, or give every column a new name by position."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def strip_header_whitespace(df: DataFrame) -> DataFrame:
    """Remove every whitespace character, inner ones too, from column names.

    Fails when two cleaned names collide rather than silently keeping one.
    """
    cleaned = [re.sub(r"\s+", "", c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both become {new!r} "
                "once whitespace is removed"
            )
        seen[new] = original
    return df.toDF(*cleaned)


def prefix_columns(df: DataFrame, prefix: str, cols: Sequence[str] | None = None) -> DataFrame:
    """A copy of a dimension with its columns renamed for one role, e.g. ``PU``."""
    cols = list(cols) if cols is not None else df.columns
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert column types; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def row_fingerprint(cols: Sequence[str]) -> Column:
    """Text that is equal for two rows exactly when their values are equal.

    NULL fields are dropped from the JSON, and since every row has the same
    columns a NULL can never be confused with a value.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def add_row_id(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    name: str = "row_id",
    chunk: int = COPY_CHUNK,
) -> DataFrame:
    """Give every row an id that depends only on its values.

    With ``keys`` naming columns that are unique together, the id is those
    values joined. Otherwise identical rows are counted once (partial
    aggregation collapses copies before the shuffle) and expanded back into
    numbered copies; the id is a SHA-256 of the row's values and its copy
    number. Rows with at most ``chunk`` copies are expanded where the
    aggregation left them (already spread over tasks by their values); only
    a hot group is cut into chunks of ``chunk`` copies, and just those chunk
    rows are shuffled over tasks before expansion, so one hot group never
    lands in one task and ordinary rows are shuffled once. The source is
    read once (both branches reuse the aggregation's exchange); the result
    is the same multiset of rows on any partitioning or row order.
    """
    if keys:
        return df.withColumn(name, F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    cols = df.columns
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    plain = counts.where(F.col("_copies") <= chunk).withColumn("_chunk", F.lit(0).cast("bigint"))
    hot = counts.where(F.col("_copies") > chunk).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("_copies") - 1) / chunk)))
    )
    spread = plain.unionByName(hot.repartition(F.xxhash64(*cols, F.col("_chunk"))))
    first = F.col("_chunk") * chunk + 1
    last = F.least(F.col("_copies"), (F.col("_chunk") + 1) * chunk)
    copies = spread.withColumn("_copy", F.explode(F.sequence(first, last)))
    fingerprint = F.concat(row_fingerprint(cols), F.lit("#"), F.col("_copy").cast("string"))
    return copies.select(F.sha2(fingerprint, 256).alias(name), *cols)
