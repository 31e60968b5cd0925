"""Arithmetic on measures: limits, ratios, outlier tests and keyed draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sigma_limits(mean: Column | str, stddev: Column | str, k: float = 3.0) -> tuple[Column, Column]:
    """Lower and upper limit, ``mean - k*stddev`` and ``mean + k*stddev``."""
    m, s = _col(mean), _col(stddev)
    return m - F.lit(k) * s, m + F.lit(k) * s


def outlier_flag(value: Column | str, lower: Column | str, upper: Column | str) -> Column:
    """True when the value lies strictly outside ``[lower, upper]``.

    A native expression, so it stays inside whole-stage code generation.
    """
    v = _col(value)
    return (v < _col(lower)) | (v > _col(upper))


def index_ratio(a: Column | str, b: Column | str, percent: bool = False) -> Column:
    """``a / b``, times 100 with ``percent``; NULL for a NULL or zero divisor."""
    ratio = F.try_divide(_col(a), _col(b))
    return ratio * F.lit(100.0) if percent else ratio


def row_key(cols: Sequence[str], sep: str = "|") -> Column:
    """The columns' text joined by ``sep``, NULL written as empty text."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def keyed_uniform(seed: int, cols: Sequence[str]) -> Column:
    """A repeatable draw in [0, 1) from the row's own values.

    u = first 8 hex digits of md5(``seed|key``) / 2^32, with ``key`` from
    :func:`row_key`. Identical rows draw the same u, and the result does not
    depend on partitioning or row order, so samples and splits survive task
    retries and re-runs unchanged.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}|"), row_key(cols)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
