"""Column functions over file paths: where a row came from and what its
file name says (symbol, download day, service, month)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_path() -> Column:
    """Decoded path of the file each row was read from.

    Uses the ``_metadata`` column, which keeps filter pushdown (unlike
    ``input_file_name``). Paths arrive percent-encoded; ``url_decode`` would
    turn ``+`` into a blank, so ``+`` is protected before decoding.
    """
    raw = F.col("_metadata.file_path")
    return F.url_decode(F.replace(raw, F.lit("+"), F.lit("%2B")))


def relative_path(path: Column | str, root: str) -> Column:
    """``path`` with everything up to and including ``root/`` removed.

    ``root`` may be given as a plain folder or a ``file:`` URI; the match is
    made on the text after the root folder's last occurrence in the path.
    """
    folder = root.rstrip("/")
    if folder.startswith("file:"):
        folder = folder[len("file:"):]
    folder = "/" + folder.lstrip("/")
    return F.substring_index(_col(path), folder + "/", -1)


def path_segment(path: Column | str, i: int) -> Column:
    """The ``i``-th (zero-based) ``/``-separated part; NULL when absent."""
    return F.get(F.split(_col(path), "/"), F.lit(i))


def path_basename(path: Column | str, strip_extension: bool = False) -> Column:
    """Text after the last ``/``; with ``strip_extension`` a final ``.csv`` goes."""
    base = F.substring_index(_col(path), "/", -1)
    return F.regexp_replace(base, r"\.csv$", "") if strip_extension else base


def ticker_from_path(path: Column | str) -> Column:
    """Symbol of a per-symbol quote file: its base name without ``.csv``.

    Any length; case, ``.`` and ``+`` are kept.
    """
    return path_basename(path, strip_extension=True)


def download_day_from_path(path: Column | str) -> Column:
    """Download day of a quote file: the folder just above it, as a date."""
    parts = F.split(_col(path), "/")
    parent = F.get(parts, F.size(parts) - 2)
    return F.when(
        parent.rlike(r"^\d{4}-\d{2}-\d{2}$"), parent.try_cast("date")
    )


def service_from_path(path: Column | str) -> Column:
    """Trip service named in a file like ``yellow_tripdata_2019-01.csv``."""
    return F.regexp_extract(path_basename(path), r"^(.*)_tripdata_", 1)


def file_month_text(path: Column | str) -> Column:
    """The ``yyyy-MM`` text ending a trip file's base name; NULL without one."""
    return F.nullif(F.regexp_extract(path_basename(path), r"(\d{4}-\d{2})\.csv$", 1), F.lit(""))


def file_month_from_path(path: Column | str) -> Column:
    """First day of the ``yyyy-MM`` month named in a trip file's base name."""
    return F.concat(file_month_text(path), F.lit("-01")).try_cast("date")
