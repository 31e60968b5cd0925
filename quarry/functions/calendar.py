"""Calendar features of dates and timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_parts(d: Column | str) -> dict[str, Column]:
    """Day of month, month, year and day of year (2020-12-31 gives 366)."""
    d = _col(d)
    return {
        "day_of_month": F.dayofmonth(d),
        "month": F.month(d),
        "year": F.year(d),
        "day_of_year": F.dayofyear(d),
    }


def days_ago(d: Column | str, as_of: dt.date | str | None = None) -> Column:
    """Whole days from ``d`` to ``as_of``.

    Pass ``as_of`` for repeatable results; without it the age depends on the
    day the job runs (``current_date``).
    """
    ref = F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")
    return F.datediff(ref, _col(d))


def time_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, month and day of week (Sunday = 1 to Saturday = 7)."""
    ts = _col(ts)
    return {"hour": F.hour(ts), "month": F.month(ts), "day_of_week": F.dayofweek(ts)}


def day_night(hour: Column | str, first: int = 8, last: int = 20) -> Column:
    """``'day'`` for hours ``first`` to ``last`` inclusive (so 20:59 is day),
    otherwise ``'night'``; a NULL hour is night."""
    return F.when(_col(hour).between(first, last), "day").otherwise("night")


def weekend_flag(ts: Column | str) -> Column:
    """1 on Saturday or Sunday, otherwise 0; a NULL time counts as a weekday."""
    return F.when(F.dayofweek(_col(ts)).isin(1, 7), 1).otherwise(0)
