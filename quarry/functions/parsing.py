"""Column functions that turn raw text into typed values.

Every parser returns NULL for text it cannot read, never an error, so they
are safe with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', the only layout trip times are accepted in.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_currency(c: Column | str) -> Column:
    """Money text to double: every ``$`` and ``,`` removed, then a decimal.

    ``'$1,234.50'`` gives 1234.5 and ``'-$3.00'`` -3.0; empty, ``'n/a'``, the
    accounting form ``'($3.00)'`` and any other text give NULL.
    """
    cleaned = F.translate(_col(c), "$,", "")
    return F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))


def parse_timestamp(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Wall-clock text to a timestamp; NULL for text that does not parse.

    The default ``yyyy-MM-dd HH:mm:ss`` layout gives a zone-less
    ``timestamp_ntz``, so a 02:30 text inside a daylight-saving gap stays
    02:30; other layouts and impossible dates (2019-02-30) give NULL. Any
    other ``fmt`` is parsed with ``try_to_timestamp`` in the session zone.
    """
    text = _col(c)
    if fmt == "yyyy-MM-dd HH:mm:ss":
        return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))
    return F.try_to_timestamp(text, F.lit(fmt))


def parse_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text, a date or a timestamp to a date; else NULL."""
    return _col(c).try_cast("date")


def lower_key(c: Column | str) -> Column:
    """A join key in lower case, e.g. region names against map outlines."""
    return F.lower(_col(c))


def year_from_label(c: Column | str) -> Column:
    """A heading's first four characters as a year, e.g. ``'2017 (40)'``."""
    return F.substring(_col(c), 1, 4).try_cast("int")
