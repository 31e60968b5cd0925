"""Jobs over regional income and house prices: the cleaned income sheet,
base-year indexes, the affordability ratio and its map table.

``income_sheet`` is a spreadsheet grid (``row_no``, ``c1`` .. ``c77``) of
median household income by region and year; ``house_prices`` a quarterly
price index by region code; ``state_names`` maps codes to names;
``map_vertices`` holds region outlines. All are small and fixed in size, but
every step is still a distributed DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.measures import index_ratio
from quarry.functions.parsing import lower_key
from quarry.operators.filters import filter_period
from quarry.operators.joins import broadcast_if_small, join_map_regions, join_panel, lookup_recode
from quarry.operators.reshape import clean_wide_sheet, unpivot_years
from quarry.operators.series import rebase_to_first
from quarry.sources.tables import read_table

BASE_YEAR = 1989
MAP_YEAR = 2019


def clean_income_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """State names and yearly income columns named by their year headings,
    for rows 6 to 57 of the sheet."""
    return clean_wide_sheet(read_table(spark, base_dir, "income_sheet")).orderBy("row_no")


def unpivot_income_years(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long ``(state, year, income)`` rows from the cleaned sheet."""
    return unpivot_years(clean_wide_sheet(read_table(spark, base_dir, "income_sheet")))


def income_index_table(sheet: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Income from ``base_year`` on, rebased to each state's earliest year."""
    long = unpivot_years(clean_wide_sheet(sheet)).where(F.col("year") >= base_year)
    return rebase_to_first(long, "state", "year", "income", "II")


def price_index_table(prices: DataFrame, base_year: int = BASE_YEAR, quarter: int = 1) -> DataFrame:
    """One price per state code and year (the chosen quarter, from
    ``base_year`` on, identical rows once), rebased to its earliest year."""
    kept = filter_period(prices, from_year=base_year, quarter=quarter)
    one = kept.groupBy("state", "year").agg(F.max("HPI").alias("HPI"))
    return rebase_to_first(one, "state", "year", "HPI", "HPI89")


def income_index(spark: SparkSession, base_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Each state's income rebased to its earliest year from ``base_year``."""
    return income_index_table(read_table(spark, base_dir, "income_sheet"), base_year).select(
        "state", "year", "income", "II"
    )


def price_index(spark: SparkSession, base_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Each state's first-quarter price index rebased to its earliest year."""
    return price_index_table(read_table(spark, base_dir, "house_prices"), base_year).select(
        "state", "year", "HPI", "HPI89"
    )


def affordability_table(
    sheet: DataFrame, prices: DataFrame, states: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Income index, price index and their ratio per state name and year.

    Price codes become names through the lookup (unknown codes drop out in
    the inner join), then the two panels meet on exact name and year.
    """
    income = income_index_table(sheet, base_year)
    price = lookup_recode(price_index_table(prices, base_year), "state", states, "code", "name", "_name")
    price = price.where(F.col("_name").isNotNull()).select(
        F.col("_name").alias("state"), "year", "HPI", "HPI89"
    )
    panel = join_panel(income, price, ("state", "year"))
    return panel.select(
        "state", "year", "income", "II", "HPI", "HPI89", index_ratio("II", "HPI89").alias("ratio")
    )


def affordability_panel(spark: SparkSession, base_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Per state and year from ``base_year``: indexes and affordability ratio."""
    return affordability_table(
        read_table(spark, base_dir, "income_sheet"),
        read_table(spark, base_dir, "house_prices"),
        read_table(spark, base_dir, "state_names"),
        base_year,
    )


def income_price_regression(spark: SparkSession, base_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Per state, the line that income follows as house prices change.

    Both are indexes against the state's base year, so a slope below 1 says
    that incomes fell behind prices. A state whose prices never changed has no
    line.
    """
    return regress_income(affordability_panel(spark, base_dir, base_year))


def regress_income(panel: DataFrame) -> DataFrame:
    """Least squares of ``II`` on ``HPI89`` per state, in one aggregation."""
    both = panel.where("II IS NOT NULL AND HPI89 IS NOT NULL")
    x_varies, y_varies = (F.min(c) < F.max(c) for c in ("HPI89", "II"))
    xy, xx, yy = (f("II", "HPI89") for f in (F.regr_sxy, F.regr_sxx, F.regr_syy))
    slope = F.when(x_varies, F.try_divide(xy, xx))
    fit = both.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"),
        slope.alias("slope"),
        (F.avg("II") - slope * F.avg("HPI89")).alias("intercept"),
        F.when(x_varies & y_varies, F.least(F.lit(1.0), F.try_divide(xy * xy, xx * yy))).alias("r2"),
    )
    return fit.select("state", "n", "slope", "intercept", "r2")


def affordability_map(spark: SparkSession, base_dir: str, year: int = MAP_YEAR) -> DataFrame:
    """One year's indexes and ratio on every map vertex of its region.

    The panel is cut to one year before the join, so vertices are never
    multiplied by years and regions without data keep NULL measures.
    """
    panel = affordability_panel(spark, base_dir).where(F.col("year") == year)
    one_year = panel.select(lower_key("state").alias("region"), "II", "HPI89", "ratio")
    vertices = read_table(spark, base_dir, "map_vertices")
    return join_map_regions(vertices, one_year).select(
        "order", "long", "lat", "group", "region", "II", "HPI89", "ratio"
    )


def house_price_period_filter(
    spark: SparkSession, base_dir: str, from_year: int = BASE_YEAR, quarter: int = 1, n_states: int = 2
) -> DataFrame:
    """First-quarter prices from ``from_year`` for the first ``n_states``
    codes of the state list in code order (a semi join, no driver round trip)."""
    chosen = read_table(spark, base_dir, "state_names").select(F.col("code").alias("state")).orderBy("state").limit(n_states)
    prices = filter_period(read_table(spark, base_dir, "house_prices"), from_year=from_year, quarter=quarter)
    return prices.join(broadcast_if_small(chosen), "state", "left_semi").select("state", "year", "Q", "HPI")


def state_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """House prices with each state code's name (NULL for unknown codes)."""
    prices = read_table(spark, base_dir, "house_prices")
    named = lookup_recode(prices, "state", read_table(spark, base_dir, "state_names"), "code", "name", "state_name")
    return named.select("state", "state_name", "year", "Q", "HPI")


# ---------------------------------------------------------------- reference SQL

_SHEET_CTE = """
cells AS (
  UNPIVOT (SELECT * FROM income_sheet) ON COLUMNS('^c[0-9]+$') INTO NAME cell VALUE text),
heads AS (
  SELECT cell, CAST(substr(cell, 2) AS INTEGER) AS idx, TRY_CAST(substr(text, 1, 4) AS INTEGER) AS year
  FROM cells WHERE row_no = 4),
years AS (
  SELECT year, arg_min(cell, idx) AS cell FROM heads
  WHERE idx >= 2 AND idx % 2 = 0 AND year IS NOT NULL GROUP BY year),
states AS (SELECT row_no, c1 AS state FROM income_sheet WHERE row_no BETWEEN 6 AND 57),
income_long AS (
  SELECT s.state, y.year, TRY_CAST(c.text AS DOUBLE) AS income
  FROM states s CROSS JOIN years y LEFT JOIN cells c ON c.row_no = s.row_no AND c.cell = y.cell)"""

UNPIVOT_INCOME_YEARS_SQL = "WITH " + _SHEET_CTE + "\nSELECT state, year, income FROM income_long\n"

_INDEX_CTE = _SHEET_CTE + """,
income_idx AS (
  SELECT state, year, income,
         income / nullif(first_value(income) OVER (PARTITION BY state ORDER BY year), 0) AS II
  FROM income_long WHERE year >= 1989),
price_one AS (
  SELECT state, year, max(HPI) AS HPI FROM house_prices WHERE year >= 1989 AND Q = 1 GROUP BY state, year),
price_idx AS (
  SELECT state, year, HPI, HPI / nullif(first_value(HPI) OVER (PARTITION BY state ORDER BY year), 0) AS HPI89 FROM price_one),
panel AS (
  SELECT i.state, i.year, i.income, i.II, p.HPI, p.HPI89, i.II / nullif(p.HPI89, 0) AS ratio
  FROM income_idx i
  JOIN (SELECT n.name AS state, p.year, p.HPI, p.HPI89 FROM price_idx p JOIN state_names n ON p.state = n.code) p
    ON i.state = p.state AND i.year = p.year)"""

INCOME_INDEX_SQL = "WITH " + _INDEX_CTE + "\nSELECT state, year, income, II FROM income_idx\n"

PRICE_INDEX_SQL = "WITH " + _INDEX_CTE + "\nSELECT state, year, HPI, HPI89 FROM price_idx\n"

AFFORDABILITY_PANEL_SQL = "WITH " + _INDEX_CTE + "\nSELECT * FROM panel\n"

INCOME_PRICE_REGRESSION_SQL = "WITH " + _INDEX_CTE + """
SELECT state, count(*) AS n,
       CASE WHEN min(HPI89) < max(HPI89) THEN regr_slope(II, HPI89) END AS slope,
       CASE WHEN min(HPI89) < max(HPI89) THEN regr_intercept(II, HPI89) END AS intercept,
       CASE WHEN min(HPI89) < max(HPI89) AND min(II) < max(II) THEN regr_r2(II, HPI89) END AS r2
FROM panel WHERE II IS NOT NULL AND HPI89 IS NOT NULL GROUP BY state
"""

AFFORDABILITY_MAP_SQL = "WITH " + _INDEX_CTE + """
SELECT v."order", v.long, v.lat, v."group", v.region, p.II, p.HPI89, p.ratio
FROM map_vertices v LEFT JOIN (SELECT lower(state) AS region, II, HPI89, ratio FROM panel WHERE year = 2019) p
  ON v.region = p.region
"""

HOUSE_PRICE_PERIOD_FILTER_SQL = """
SELECT state, year, Q, HPI FROM house_prices
WHERE year >= 1989 AND Q = 1 AND state IN (SELECT code FROM state_names ORDER BY code LIMIT 2)
"""

STATE_CODE_LOOKUP_SQL = """
SELECT h.state, n.name AS state_name, h.year, h.Q, h.HPI
FROM house_prices h LEFT JOIN state_names n ON h.state = n.code
"""
