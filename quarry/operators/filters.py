"""Row filters. Each is a plain predicate that Catalyst pushes to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def filter_low_price(df: DataFrame, col: str = "open", at_most: float = 10.0) -> DataFrame:
    """Rows whose value is numerically at most ``at_most``; NULL and NaN fail."""
    c = F.col(col).cast("double")
    return df.where((c <= at_most) & ~F.isnan(c))


def filter_up_days(df: DataFrame, a: str = "close", b: str = "open") -> DataFrame:
    """Rows where ``a`` strictly exceeds ``b``; equal values or a NULL fail."""
    return df.where(F.col(a) > F.col(b))


def filter_high_fare(df: DataFrame, col: str = "fare_amount", at_least: float = 1000.0) -> DataFrame:
    """Suspect fares: at or above ``at_least`` (inclusive); NULL fails."""
    c = F.col(col)
    return df.where((c >= at_least) & ~F.isnan(c))


def filter_long_trip(df: DataFrame, col: str = "trip_distance", over: float = 100.0) -> DataFrame:
    """Suspect distances: strictly over ``over``, compared as numbers."""
    c = F.col(col)
    return df.where((c > over) & ~F.isnan(c))


def filter_period(
    df: DataFrame,
    from_year: int | None = 1989,
    year: int | None = None,
    quarter: int | None = None,
    year_col: str = "year",
    quarter_col: str = "Q",
) -> DataFrame:
    """Range and equality tests on year and quarter."""
    cond = F.lit(True)
    if from_year is not None:
        cond = cond & (F.col(year_col) >= from_year)
    if year is not None:
        cond = cond & (F.col(year_col) == year)
    if quarter is not None:
        cond = cond & (F.col(quarter_col) == quarter)
    return df.where(cond)


def filter_in_list(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose key is exactly one of ``values`` (case and blanks matter)."""
    return df.where(F.col(col).isin(list(values)))


def complete_condition(df: DataFrame, cols: Sequence[str]) -> Column:
    """True when none of ``cols`` is NULL, nor NaN in a floating column."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL, or a NaN in a floating column, among ``subset``
    (all columns when omitted)."""
    return df.where(complete_condition(df, list(subset) if subset is not None else df.columns))
