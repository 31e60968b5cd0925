"""Jobs over whole quote downloads: revised history, yearly performance and
what follows the days that the stock screens pick.

Adjusted prices of two downloads don't compare, so jobs on returns use each
ticker's latest download alone. All rows of a ticker meet in one task, which
its downloads and trading days bound; every step then shares that one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.quotes import _TAGGED_SQL, VALUE_COLUMNS, tagged_quotes
from quarry.sources.tables import read_table


def _positive(c: str) -> Column:
    """The column where it is a number above 0 (NaN is not)."""
    return F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c))


def latest_downloads(quotes: DataFrame) -> DataFrame:
    """Tagged rows of each ticker's latest download, partitioned by ticker."""
    tagged = tagged_quotes(quotes).repartition("ticker")
    latest = F.max("download_day").over(Window.partitionBy("ticker"))
    return tagged.withColumn("latest", latest).where(F.col("download_day").eqNullSafe(F.col("latest"))).drop("latest")


# ---------------------------------------------------------------- revised history

def download_changes(quotes: DataFrame) -> DataFrame:
    """Days that a ticker's download adds, drops or revises since the one before.

    Every day stands for itself in its own download and as the earlier state
    in the next one, so two downloads are compared by grouping, without a join.
    Repeated rows count once; a day's different rows are few and are compared
    as a set.
    """
    tagged = tagged_quotes(quotes).where("download_day IS NOT NULL").repartition("ticker")
    days = tagged.groupBy("ticker", "download_day", "timestamp").agg(F.sort_array(F.collect_set(F.struct(*VALUE_COLUMNS))).alias("rows"))
    by_ticker, number = Window.partitionBy("ticker"), F.unix_date("download_day").cast("long")
    earlier = by_ticker.orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    later = by_ticker.orderBy(number.desc()).rangeBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("previous_day", F.max("download_day").over(earlier)).withColumn("next_day", F.min("download_day").over(later))
    none = F.lit(None).cast(days.schema["rows"].dataType)
    state = lambda day, previous, new, old: F.struct(
        F.col(day).alias("download_day"), F.col(previous).alias("previous_day"), new.alias("new"), old.alias("old")
    )
    states = F.array(state("download_day", "previous_day", F.col("rows"), none), state("next_day", "download_day", none, F.col("rows")))
    both = days.select("ticker", "timestamp", F.inline(states)).where("download_day IS NOT NULL AND previous_day IS NOT NULL")
    both = both.groupBy("ticker", "download_day", "timestamp", "previous_day").agg(F.max("new").alias("new"), F.max("old").alias("old"))

    values = lambda side, c: F.sort_array(F.array_distinct(F.col(side)[c]))
    differing = F.concat_ws(",", *[F.when(values("new", c) != values("old", c), c) for c in VALUE_COLUMNS])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped").when(F.col("new") != F.col("old"), "revised")
    return both.withColumn("change", change).where("change IS NOT NULL").select(
        "ticker", "download_day", "timestamp", "previous_day", "change", F.when(F.col("change") == "revised", differing).alias("changed_columns")
    )


def quote_download_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """History that repeated downloads changed, since findings on it may no longer hold."""
    return download_changes(read_table(spark, base_dir, "quotes"))


# ---------------------------------------------------------------- returns

def screen_outcomes(spark: SparkSession, base_dir: str, at_most: float = 10.0, n: int = 14) -> DataFrame:
    """Gains over the ``n`` rows after low-priced days, up days and all others.

    A gain starts from the close, since an up day is known only then.
    """
    rows = latest_downloads(read_table(spark, base_dir, "quotes")).where(_positive("adjusted_close").isNotNull())
    rows = rows.where("open IS NOT NULL AND NOT isnan(open) AND close IS NOT NULL AND NOT isnan(close)")
    days = rows.groupBy("ticker", "timestamp").agg(F.max(F.struct("adjusted_close", "open", "close")).alias("day"))
    days = days.select("ticker", "timestamp", "day.*")
    later = F.lead("adjusted_close", n).over(Window.partitionBy("ticker").orderBy("timestamp"))
    gains = days.withColumn("gain", later / F.col("adjusted_close") - 1).where("gain IS NOT NULL")
    return gains.groupBy((F.col("open") <= at_most).alias("low_open"), (F.col("close") > F.col("open")).alias("up_day")).agg(
        F.count("*").alias("days"), F.avg("gain").alias("mean_gain"), F.avg((F.col("gain") > 0).cast("double")).alias("gained_share")
    )


def symbol_year_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total return, volatility and deepest fall of each stock in each year.

    A year starts from the last value of the year before, so the years of a
    ticker multiply to its whole return.
    """
    rows = latest_downloads(read_table(spark, base_dir, "quotes")).withColumn("value", _positive("adjusted_close")).where("value IS NOT NULL")
    days = rows.groupBy("ticker", "timestamp").agg(F.max("value").alias("value")).withColumn("year", F.year("timestamp"))
    before = F.lag("value").over(Window.partitionBy("ticker").orderBy("timestamp"))
    highest = F.max("value").over(Window.partitionBy("ticker", "year").orderBy("timestamp"))
    days = days.withColumn("before", before).withColumn("highest", highest)
    base = F.coalesce(F.min_by("before", "timestamp"), F.min_by("value", "timestamp"))
    return days.groupBy("ticker", "year").agg(
        F.count("*").alias("days"),
        (F.max_by("value", "timestamp") / base - 1).alias("total_return"),
        F.stddev_samp(F.col("value") / F.col("before") - 1).alias("volatility"),
        F.max(1 - F.col("value") / F.col("highest")).alias("max_drawdown"),
    )


# ---------------------------------------------------------------- reference SQL

_LATEST_SQL = _TAGGED_SQL + r""",
latest AS (
  SELECT * FROM tagged QUALIFY download_day IS NOT DISTINCT FROM max(download_day) OVER (PARTITION BY ticker))"""

_SETS = ", ".join(f"list_sort(list(DISTINCT {{'v': {c}}})) AS set_{c}" for c in VALUE_COLUMNS)
_ROW = ", ".join(f"'{c}': {c}" for c in VALUE_COLUMNS)
_DIFFERING = ", ".join(f"CASE WHEN n.set_{c} IS DISTINCT FROM o.set_{c} THEN '{c}' END" for c in VALUE_COLUMNS)

QUOTE_DOWNLOAD_CHANGES_SQL = "WITH " + _TAGGED_SQL + f""",
held AS (
  SELECT ticker, download_day, "timestamp", list_sort(list(DISTINCT {{{_ROW}}})) AS every, {_SETS}
  FROM tagged WHERE download_day IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT ticker, download_day, lag(download_day) OVER (PARTITION BY ticker ORDER BY download_day) AS previous_day
  FROM (SELECT DISTINCT ticker, download_day FROM held) QUALIFY previous_day IS NOT NULL),
n AS (SELECT * FROM held JOIN pairs USING (ticker, download_day)),
o AS (SELECT held.* EXCLUDE (download_day), pairs.download_day, previous_day
      FROM held JOIN pairs ON held.ticker = pairs.ticker AND held.download_day = previous_day)
SELECT ticker, download_day, "timestamp", coalesce(n.previous_day, o.previous_day) AS previous_day,
       CASE WHEN o.every IS NULL THEN 'added' WHEN n.every IS NULL THEN 'dropped' ELSE 'revised' END AS change,
       CASE WHEN o.every IS NOT NULL AND n.every IS NOT NULL THEN concat_ws(',', {_DIFFERING}) END AS changed_columns
FROM n FULL JOIN o USING (ticker, download_day, "timestamp")
WHERE n.every IS DISTINCT FROM o.every
"""

SCREEN_OUTCOMES_SQL = "WITH " + _LATEST_SQL + r""",
days AS (
  SELECT * FROM latest
  WHERE open IS NOT NULL AND NOT isnan(open) AND close IS NOT NULL AND NOT isnan(close)
    AND adjusted_close > 0 AND NOT isnan(adjusted_close)
  QUALIFY row_number() OVER (PARTITION BY ticker, "timestamp" ORDER BY adjusted_close DESC, open DESC, close DESC) = 1),
gains AS (
  SELECT *, lead(adjusted_close, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") / adjusted_close - 1 AS gain FROM days)
SELECT open <= 10 AS low_open, close > open AS up_day, count(*) AS days, avg(gain) AS mean_gain,
       avg(CASE WHEN gain > 0 THEN 1.0 ELSE 0.0 END) AS gained_share
FROM gains WHERE gain IS NOT NULL GROUP BY ALL
"""

SYMBOL_YEAR_PERFORMANCE_SQL = "WITH " + _LATEST_SQL + r""",
days AS (
  SELECT ticker, "timestamp", CAST(year("timestamp") AS INTEGER) AS year, max(adjusted_close) AS value
  FROM latest WHERE adjusted_close > 0 AND NOT isnan(adjusted_close) GROUP BY ALL),
steps AS (
  SELECT *, lag(value) OVER (PARTITION BY ticker ORDER BY "timestamp") AS before,
         max(value) OVER (PARTITION BY ticker, year ORDER BY "timestamp") AS highest
  FROM days)
SELECT ticker, year, count(*) AS days,
       last(value ORDER BY "timestamp") / coalesce(first(before ORDER BY "timestamp"), first(value ORDER BY "timestamp")) - 1 AS total_return,
       stddev_samp(value / before - 1) AS volatility, max(1 - value / highest) AS max_drawdown
FROM steps GROUP BY ALL
"""
