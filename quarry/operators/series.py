"""Keyed time-series operators: lags, changes, rebasing and anomaly limits.

Every window here is partitioned by the series key, so a key's rows go to
one task. Callers reduce a series to one row per key and time first (see
:func:`quarry.operators.merge.latest_per_key`), which bounds a key's rows by
the number of distinct times in its history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.measures import outlier_flag, sigma_limits


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _order(time: str | Sequence[str]) -> list[str]:
    return [time] if isinstance(time, str) else list(time)


def series_lag(
    df: DataFrame,
    key: str | Sequence[str],
    time: str | Sequence[str],
    col: str = "open",
    n: int = 14,
    direction: str = "forward",
    name: str | None = None,
) -> DataFrame:
    """The value ``n`` rows later (``forward``) or earlier (``backward``) in
    time order within each key; NULL where no such row exists.

    ``time`` may list tie-break columns after the time column.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*_order(time))
    if direction == "forward":
        shifted = F.lead(col, n).over(w)
    elif direction == "backward":
        shifted = F.lag(col, n).over(w)
    else:
        raise ValueError("direction must be 'forward' or 'backward'")
    return df.withColumn(name or f"{col}_{direction}", shifted)


def series_change(
    df: DataFrame,
    key: str | Sequence[str],
    time: str | Sequence[str],
    col: str = "open",
    n: int = 14,
    direction: str = "forward",
    shifted_name: str | None = None,
    name: str = "change",
) -> DataFrame:
    """Adds the shifted value and the change to it.

    Forward: ``col[t+n] - col[t]``. Backward: ``col[t] - col[t-n]``.
    """
    shifted_name = shifted_name or f"{col}_{direction}"
    out = series_lag(df, key, time, col, n, direction, shifted_name)
    if direction == "forward":
        change = F.col(shifted_name) - F.col(col)
    else:
        change = F.col(col) - F.col(shifted_name)
    return out.withColumn(name, change)


def change_limits(
    df: DataFrame,
    key: str | Sequence[str],
    change: str = "change",
    k: float = 3.0,
) -> DataFrame:
    """Per-key mean and sample standard deviation of ``change`` over all the
    key's rows, and the ``mean ± k·stddev`` limits, as window columns.

    Computed over the same partitioning as the lag, so no second shuffle or
    self-join is needed.
    """
    w = Window.partitionBy(*_keys(key))
    lower, upper = sigma_limits("mean", "stddev", k)
    return (
        df.withColumn("mean", F.avg(change).over(w))
        .withColumn("stddev", F.stddev_samp(change).over(w))
        .withColumn("lower", lower)
        .withColumn("upper", upper)
    )


def flag_change_anomalies(
    df: DataFrame,
    key: str | Sequence[str],
    time: str | Sequence[str],
    col: str = "open",
    n: int = 14,
    k: float = 3.0,
) -> DataFrame:
    """Rows whose ``n``-step forward change lies strictly outside the key's
    ``mean ± k·stddev`` (sample stddev, outliers included in the limits).

    Keys with fewer than two changes or a zero spread give no rows.
    """
    with_change = series_change(df, key, time, col, n, "forward", shifted_name=f"{col}_later")
    limited = change_limits(with_change, key, "change", k)
    return limited.where(
        (F.col("stddev") > 0) & outlier_flag("change", "lower", "upper")
    )


def split_adjusted(
    df: DataFrame,
    key: str | Sequence[str],
    time: str | Sequence[str],
    col: str = "open",
    coefficient: str = "split_coefficient",
    name: str | None = None,
) -> DataFrame:
    """``col`` divided by the product of the split coefficients of all
    later rows of the key, so prices before a split compare with prices
    after it (a split on day s divides prices from s on).

    A NULL or non-positive coefficient counts as no split. The product runs
    over a following-rows frame of the same per-key window the lag uses.
    """
    later = Window.partitionBy(*_keys(key)).orderBy(*_order(time)).rowsBetween(1, Window.unboundedFollowing)
    c = F.col(coefficient)
    factor = F.coalesce(F.product(F.when(c > 0, c).otherwise(F.lit(1.0))).over(later), F.lit(1.0))
    return df.withColumn(name or f"adjusted_{col}", F.col(col) / factor)


def rebase_to_first(
    df: DataFrame,
    key: str | Sequence[str],
    time: str,
    col: str,
    name: str,
) -> DataFrame:
    """``col`` divided by its value at each key's earliest ``time``.

    NULL when either value is NULL or the base is zero. The base is found
    with ``min_by`` over the key's rows, a single windowed aggregate.
    """
    w = Window.partitionBy(*_keys(key))
    base = F.min_by(F.col(col), F.col(time)).over(w)
    return df.withColumn(name, F.try_divide(F.col(col), base))
