"""Equi-joins: dimension lookups, group statistics and panels.

Dimensions are broadcast only after their size has been checked
(:func:`broadcast_if_small`); a larger table falls back to a shuffled join,
where adaptive execution can still split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest number of rows a lookup may have to be shipped to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# Largest size of those rows, measured as their JSON text (which is at least
# as long as the binary rows for the numbers and text held here).
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT
) -> DataFrame:
    """``F.broadcast(df)`` when it holds at most ``max_rows`` rows and
    ``max_bytes`` bytes, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a
    small lookup and never scans a large table to the end.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """Whether ``df`` holds at most ``max_rows`` rows whose JSON text takes
    at most ``max_bytes`` bytes (reads at most one row more than allowed)."""
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("bytes")).first()
    return probe["n"] <= max_rows and (probe["bytes"] or 0) <= max_bytes


def join_group_stats(df: DataFrame, stats: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Attach each group's statistics to its rows (inner join on ``key``).

    ``stats`` is usually an aggregate of ``df`` itself, so its size is only
    known once computed: adaptive execution measures the finished aggregate
    and broadcasts it when small, instead of a count that would compute it
    twice. A large one joins by shuffle, with skewed keys split.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.join(stats, keys, "inner")


def zone_lookup(zones: DataFrame, key: str = "LocationID") -> DataFrame:
    """The text-keyed zone lookup with its key as an integer."""
    return zones.withColumn(key, F.col(key).try_cast("int"))


def join_zones(
    trips: DataFrame,
    zones: DataFrame,
    how: str = "inner",
    pickup: str = "PULocationID",
    dropoff: str = "DOLocationID",
    key: str = "LocationID",
    fields: Sequence[str] = ("Borough", "Zone"),
    found: str | None = None,
) -> DataFrame:
    """Attach pickup and drop-off fields of one zone lookup, used in two roles.

    The lookup's text key is compared as an integer. ``inner`` keeps trips
    whose both zones are found; ``left`` keeps every trip with NULL fields
    where a zone is missing, and ``found`` names a column telling whether
    both zones were found.
    """
    z = zone_lookup(zones, key).select(key, *fields)
    small = fits_broadcast(z)
    out = trips
    for prefix, trip_key in (("PU", pickup), ("DO", dropoff)):
        role_key = f"_{prefix}_key"
        role = z.select(F.col(key).alias(role_key), *[F.col(f).alias(prefix + f) for f in fields])
        role = F.broadcast(role) if small else role
        out = out.join(role, out[trip_key] == role[role_key], how)
    if found:
        out = out.withColumn(found, F.col("_PU_key").isNotNull() & F.col("_DO_key").isNotNull())
    return out.drop("_PU_key", "_DO_key")


def join_panel(a: DataFrame, b: DataFrame, on: Sequence[str] = ("state", "year")) -> DataFrame:
    """Inner join of two panels on a composite key."""
    return a.join(b, list(on), "inner")


def join_map_regions(
    vertices: DataFrame, one_year: DataFrame, region: str = "region"
) -> DataFrame:
    """Left-join one year's measures onto polygon vertices by region name.

    Filter the measures to one year first, so vertices are not multiplied by
    years and regions without data keep their vertices with NULL measures.
    """
    return vertices.join(broadcast_if_small(one_year), region, "left")


def join_predictions(
    df: DataFrame, labels: DataFrame, id: str = "id", how: str = "inner"
) -> DataFrame:
    """Put labels back on the original rows by a value-based row id."""
    return df.join(labels, id, how)


def lookup_recode(
    df: DataFrame,
    col: str,
    lookup: DataFrame,
    key: str = "code",
    value: str = "name",
    name: str | None = None,
) -> DataFrame:
    """Attach the lookup value for ``col`` (NULL when the code is unknown)."""
    out_name = name or f"{col}_{value}"
    lk = broadcast_if_small(
        lookup.select(F.col(key).alias("_lk_key"), F.col(value).alias(out_name)).dropDuplicates(["_lk_key"])
    )
    return df.join(lk, df[col] == lk["_lk_key"], "left").drop("_lk_key")
