"""Reshaping spreadsheet grids into tables.

A sheet arrives as a string grid with an explicit ``row_no`` and cell columns
``c1 .. cN``. Only the header row is read on the driver (it names columns);
every data row stays distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import year_from_label


def _cell_index(name: str) -> int:
    return int(name[1:])


def wide_sheet_columns(
    grid: DataFrame,
    header_row: int = 4,
    first_cell: int = 2,
    stride: int = 2,
    width: int | None = None,
) -> list[tuple[str, str]]:
    """``(cell column, year name)`` pairs taken from the header row.

    Keeps every ``stride``-th cell column from ``first_cell`` (c2, c4, ...).
    A heading's first four characters name its year, so ``2017 (40)`` gives
    ``2017``; when two columns give one year the leftmost is kept. Cells whose
    heading does not start with a year are left out.
    """
    cells = sorted((c for c in grid.columns if c.startswith("c") and c[1:].isdigit()), key=_cell_index)
    if width is not None:
        cells = [c for c in cells if _cell_index(c) <= width]
    picked = [c for c in cells if _cell_index(c) >= first_cell and (_cell_index(c) - first_cell) % stride == 0]
    header = grid.where(F.col("row_no") == header_row).select(
        *[year_from_label(c).alias(c) for c in picked]
    ).first()
    if header is None:
        raise ValueError(f"the sheet has no row {header_row}")
    out, seen = [], set()
    for c in picked:
        year = header[c]
        if year is None or year in seen:
            continue
        seen.add(year)
        out.append((c, str(year)))
    return out


def clean_wide_sheet(
    grid: DataFrame,
    header_row: int = 4,
    skip: int = 1,
    n_rows: int = 52,
    stride: int = 2,
    id_cell: str = "c1",
    id_name: str = "state",
) -> DataFrame:
    """Keep the id column and the yearly columns, named by their headings,
    for the ``n_rows`` rows that follow the header row and ``skip`` rows.
    Cells keep their text.
    """
    columns = wide_sheet_columns(grid, header_row, first_cell=stride, stride=stride)
    first = header_row + skip + 1
    last = first + n_rows - 1
    return grid.where(F.col("row_no").between(first, last)).select(
        F.col("row_no"), F.col(id_cell).alias(id_name), *[F.col(c).alias(name) for c, name in columns]
    )


def unpivot_years(
    wide: DataFrame,
    id: str = "state",
    value: str = "income",
    year_columns: list[str] | None = None,
) -> DataFrame:
    """One column per year becomes rows ``(id, year, value)``.

    The year is the column name as an integer and the value the cell as a
    number; cells such as ``N/A`` or ``(X)`` give NULL and are kept.
    """
    years = year_columns or [c for c in wide.columns if c.isdigit()]
    long = wide.unpivot([id], years, "year", "_cell")
    return long.select(
        F.col(id),
        F.col("year").try_cast("int").alias("year"),
        F.col("_cell").try_cast("double").alias(value),
    )
