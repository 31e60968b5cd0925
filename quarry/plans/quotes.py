"""Jobs over daily quotes: the current quote table, screens, calendar
features, per-symbol statistics, lagged change and 3-sigma anomalies.

``quotes`` holds one row per downloaded CSV row plus ``source_file``
(``avdata/<download day>/<SYMBOL>.csv``). A symbol exists only in the file
name, and a symbol downloaded twice appears under two download days; the
current table keeps the latest download of every symbol and day.

Every job takes ``(spark, base_dir)`` and reads the named tables there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.calendar import date_parts, days_ago
from quarry.functions.parsing import parse_date
from quarry.functions.paths import download_day_from_path, path_basename, path_segment, source_path, ticker_from_path
from quarry.operators.aggregates import group_measures
from quarry.operators.columns import rename_columns, tag_constant
from quarry.operators.filters import complete_condition, drop_incomplete, filter_low_price, filter_up_days as keep_up_days
from quarry.operators.joins import join_group_stats as attach_group_stats
from quarry.operators.merge import latest_per_key
from quarry.operators.series import change_limits, flag_change_anomalies, series_change, split_adjusted
from quarry.sources.csv import EMPTY_IS_NULL, QUOTE_SCHEMA, csv_scan_strings
from quarry.sources.manifest import symbol_manifest as manifest_rows
from quarry.sources.sinks import csv_sink
from quarry.sources.tables import read_table
from quarry.workspace import run_dir

VALUE_COLUMNS = QUOTE_SCHEMA.names[1:]
CURRENT_COLUMNS = ["ticker", "timestamp", "download_day", *VALUE_COLUMNS]

# Reference date of the model-ready feature table.
FEATURES_AS_OF = dt.date(2021, 1, 4)
# Reference date of the calendar-parts table.
DATE_PARTS_AS_OF = dt.date(2021, 3, 1)


def tagged_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with ``ticker`` and ``download_day`` taken from the file path."""
    return quotes.withColumns(
        {"ticker": ticker_from_path("source_file"), "download_day": download_day_from_path("source_file")}
    )


def current_quotes(quotes: DataFrame, cluster_by_ticker: bool = True) -> DataFrame:
    """One row per (ticker, timestamp): the latest download's values.

    By default rows are partitioned by ticker before merging, so the merge
    and a following per-ticker window share one shuffle and one sort; copies
    of a day sit in different files, where merging before the shuffle would
    seldom meet them. A ticker's rows are bounded by its downloads times its
    trading days. Without ``cluster_by_ticker`` the merge aggregates map-side
    first and a window after it shuffles again.
    """
    tagged = tagged_quotes(quotes)
    if cluster_by_ticker:
        tagged = tagged.repartition("ticker")
    return latest_per_key(tagged, ["ticker", "timestamp"], "download_day", VALUE_COLUMNS).select(*CURRENT_COLUMNS)


def _quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "quotes")


# ---------------------------------------------------------------- anomalies

ANOMALY_OUTPUT = ["ticker", "timestamp", "open", "open_later", "change", "mean", "stddev", "lower", "upper"]


def price_anomalies(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """Trading days whose ``n``-row forward change in open lies more than
    ``k`` sample standard deviations from the symbol's mean change.

    Plan: the merge to current quotes combines copies map-side and shuffles
    by (ticker, day); one more shuffle by ticker then carries at most one
    row per trading day into the window, where the lead and the ticker's
    mean and stddev share one sort (no aggregate-and-self-join).
    """
    clean = drop_incomplete(current_quotes(_quotes(spark, base_dir)))
    return flag_change_anomalies(clean, "ticker", "timestamp", "open", n, k).select(*ANOMALY_OUTPUT)


def anomaly_context(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """Each price anomaly with the ``n``-row change that led into it.

    ``opposite`` tells a correction of an earlier move (true) from a sudden
    one (false); it is NULL where the ticker has too few rows before.
    """
    clean = drop_incomplete(current_quotes(_quotes(spark, base_dir)))
    return anomalies_in_context(clean, n, k)


def anomalies_in_context(quotes: DataFrame, n: int = 14, k: float = 3.0) -> DataFrame:
    """The anomalies of ``quotes`` (one row per ticker and day) in context."""
    led = series_change(quotes, "ticker", "timestamp", "open", n, "backward", "open_before", "change_before")
    found = flag_change_anomalies(led, "ticker", "timestamp", "open", n, k)
    opposite = F.signum("change_before") * F.signum("change") < 0
    return found.select("ticker", "timestamp", "open", "open_before", "change_before", "change", opposite.alias("opposite"))


SPLIT_ANOMALY_OUTPUT = [
    "ticker", "timestamp", "open", "adjusted_open", "open_later", "change", "mean", "stddev", "lower", "upper",
]


def split_adjusted_anomalies(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """The 3-sigma change anomalies on split-adjusted open.

    A share split moves the raw open by its coefficient (a 2:1 split halves
    it), which the raw detector reports as an anomaly. Dividing each day's
    open by the product of the ticker's later split coefficients puts the
    whole history on today's share basis; the change, its per-ticker mean
    and sample deviation, and the limits are then taken on that series.
    """
    clean = drop_incomplete(current_quotes(_quotes(spark, base_dir)))
    adjusted = split_adjusted(clean, "ticker", "timestamp", "open", "split_coefficient")
    flagged = flag_change_anomalies(adjusted, "ticker", "timestamp", "adjusted_open", n, k)
    return flagged.withColumnRenamed("adjusted_open_later", "open_later").select(*SPLIT_ANOMALY_OUTPUT)


def change_mean_stddev(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """Per ticker: number, mean and sample stddev of the forward change in
    open, with the ``mean ± k·stddev`` limits."""
    clean = drop_incomplete(current_quotes(_quotes(spark, base_dir)))
    changed = series_change(clean, "ticker", "timestamp", "open", n, "forward")
    stats = group_measures(
        changed.where(F.col("change").isNotNull()),
        "ticker",
        {"n_changes": F.count(F.lit(1)), "mean": F.avg("change"), "stddev": F.stddev_samp("change")},
    )
    return stats.select(
        "ticker",
        "n_changes",
        "mean",
        "stddev",
        (F.col("mean") - k * F.col("stddev")).alias("lower"),
        (F.col("mean") + k * F.col("stddev")).alias("upper"),
    )


def change_limits_per_row(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """Every current quote row with its change and its ticker's limits."""
    clean = drop_incomplete(current_quotes(_quotes(spark, base_dir)))
    return change_limits(series_change(clean, "ticker", "timestamp", "open", n, "forward"), "ticker", "change", k)


def anomaly_market_days(spark: SparkSession, base_dir: str, n: int = 14, k: float = 3.0) -> DataFrame:
    """Per trading day, how many of the measured tickers have an anomaly.

    A high share points to an event of the whole market, a low one to trouble
    at single companies. Days without anomalies stay, with 0.
    """
    limited = change_limits_per_row(spark, base_dir, n, k).where("change IS NOT NULL")
    # Without spread a ticker has no anomalies, as in the list of anomalies.
    days = limited.groupBy("timestamp").agg(
        F.count(F.lit(1)).alias("measured"),
        F.count_if((F.col("stddev") > 0) & (F.col("change") > F.col("upper"))).alias("above"),
        F.count_if((F.col("stddev") > 0) & (F.col("change") < F.col("lower"))).alias("below"),
    )
    return days.withColumn("share", (F.col("above") + F.col("below")) / F.col("measured"))


# ---------------------------------------------------------------- features

def price_features(spark: SparkSession, base_dir: str, as_of: dt.date = FEATURES_AS_OF, n: int = 14) -> DataFrame:
    """Model-ready quotes: ticker, calendar parts, age in days as of
    ``as_of``, the open ``n`` rows later and the change to it."""
    cur = current_quotes(_quotes(spark, base_dir))
    cur = cur.where(F.col("timestamp").isNotNull() & F.col("open").isNotNull())
    parts = date_parts("timestamp")
    changed = series_change(cur, "ticker", "timestamp", "open", n, "forward", shifted_name="open_later")
    return changed.select(
        "ticker",
        "timestamp",
        *[c.alias(name) for name, c in parts.items()],
        days_ago("timestamp", as_of).alias("days_ago"),
        "open",
        "open_later",
        "change",
    )


def series_lag(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """Per ticker, the open ``n`` rows later and earlier, and both changes."""
    cur = current_quotes(_quotes(spark, base_dir)).where(F.col("timestamp").isNotNull())
    fwd = series_change(cur, "ticker", "timestamp", "open", n, "forward", "open_forward", "change_forward")
    both = series_change(fwd, "ticker", "timestamp", "open", n, "backward", "open_backward", "change_backward")
    return both.select("ticker", "timestamp", "open", "open_forward", "change_forward", "open_backward", "change_backward")


def quote_date_parts(spark: SparkSession, base_dir: str, as_of: dt.date = DATE_PARTS_AS_OF) -> DataFrame:
    """Calendar parts and age in days of every quote row."""
    q = _quotes(spark, base_dir)
    parts = date_parts("timestamp")
    return q.select(
        "source_file",
        "timestamp",
        *[c.alias(name) for name, c in parts.items()],
        days_ago("timestamp", as_of).alias("days_ago"),
    )


# ---------------------------------------------------------------- screens

def filter_low_open(spark: SparkSession, base_dir: str, at_most: float = 10.0) -> DataFrame:
    """Quote rows with open numerically at most ``at_most``."""
    return filter_low_price(_quotes(spark, base_dir), "open", at_most)


def filter_up_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quote rows whose close strictly exceeds their open."""
    return keep_up_days(_quotes(spark, base_dir))


def quote_row_counts(spark: SparkSession, base_dir: str, at_most: float = 10.0) -> DataFrame:
    """All rows, low-open rows and up-day rows, in one pass."""
    q = _quotes(spark, base_dir)
    return q.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("open") <= at_most) & ~F.isnan("open")).alias("low_open_rows"),
        F.count_if(F.col("close") > F.col("open")).alias("up_day_rows"),
    )


SCREEN_COLUMNS = ["ticker", "timestamp", "open", "high", "low", "close", "volume"]
UP_DAY_COLUMNS = ["ticker", "timestamp", "open", "close", "volume"]


def _export_and_read_back(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = csv_sink(df, run_dir(spark, name))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return spark.read.schema(schema).options(**EMPTY_IS_NULL).csv(path, header=False)


def quote_screen_export(spark: SparkSession, base_dir: str, at_most: float = 10.0) -> DataFrame:
    """Rows with open at most ``at_most``, tagged with their symbol and
    exported as one headerless CSV file; returns the exported rows."""
    q = tagged_quotes(_quotes(spark, base_dir))
    kept = filter_low_price(q, "open", at_most).select(*SCREEN_COLUMNS)
    return _export_and_read_back(spark, kept, "quote-screen")


def quote_up_days_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up-day rows tagged with their symbol, exported as one CSV file."""
    kept = keep_up_days(tagged_quotes(_quotes(spark, base_dir))).select(*UP_DAY_COLUMNS)
    return _export_and_read_back(spark, kept, "quote-up-days")


# ---------------------------------------------------------------- series files

SERIES_COLUMNS = ["symbol", "date", "timestamp", *VALUE_COLUMNS]


def export_symbol_series(spark: SparkSession, paths: str, folder: str) -> DataFrame:
    """Turns single-symbol downloads at ``paths`` into series files.

    A download names its symbol in its file name alone. Each becomes one headed
    CSV file under the new ``folder`` whose rows carry the symbol and a parsed
    date, in date order; two downloads of a symbol stay apart. The timestamp
    stays as downloaded, and text that is no date gives a NULL date. Returns
    the rows of all series files, read back.
    """
    raw = csv_scan_strings(spark, paths).withColumn("download", source_path())
    series = tag_constant(raw, "symbol", ticker_from_path("download")).withColumn("date", parse_date("timestamp"))
    ordered = series.select("download", *SERIES_COLUMNS).repartition("download").sortWithinPartitions("download", "date", "timestamp")
    csv_sink(ordered, folder, header=True, per_group="download", arranged=True)
    schema = ", ".join(["symbol string", "date date", "timestamp string", *(f"`{f.name}` {f.dataType.simpleString()}" for f in QUOTE_SCHEMA.fields[1:])])
    return spark.read.schema(schema + ", download string").options(**EMPTY_IS_NULL).csv(folder, header=True).select(*SERIES_COLUMNS)


# ---------------------------------------------------------------- file quality

def quote_file_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validates every downloaded quote file before changes are taken from it.

    Repeated rows, days with conflicting rows, incomplete rows and impossible
    prices distort a change over a number of rows, and so does a missing day: a
    trading day between a file's first and last on which only other files have
    rows.
    """
    return check_quote_files(_quotes(spark, base_dir))


def check_quote_files(quotes: DataFrame) -> DataFrame:
    """:func:`quote_file_quality_report` for the rows of ``quotes``.

    Trading days are numbered once, so the days a file should have follow from
    the numbers of its first and last one.
    """
    spark, columns = quotes.sparkSession, ["timestamp", *VALUE_COLUMNS]
    outside = [F.col(c) > F.col("high") for c in ("open", "close")] + [F.col(c) < F.col("low") for c in ("open", "close")]
    beyond = F.lit(False)
    # A comparison with NaN, which sorts above all numbers, doesn't count.
    for comparison, pair in zip([F.col("high") < F.col("low"), *outside], [("high", "low"), ("open", "high"), ("close", "high"), ("open", "low"), ("close", "low")]):
        beyond = beyond | F.coalesce(comparison & ~F.isnan(pair[0]) & ~F.isnan(pair[1]), F.lit(False))
    copies = quotes.groupBy("source_file", *columns).agg(F.count(F.lit(1)).alias("n"))
    flagged = copies.withColumn("incomplete", ~complete_condition(quotes, columns)).withColumn("bad_range", beyond)
    days = flagged.groupBy("source_file", "timestamp").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("kinds"),
        F.sum(F.when(F.col("incomplete"), F.col("n")).otherwise(0)).alias("incomplete_rows"),
        F.sum(F.when(F.col("bad_range"), F.col("n")).otherwise(0)).alias("bad_range_rows"),
    )
    files = days.groupBy("source_file").agg(
        F.sum("rows").alias("rows"),
        (F.sum("rows") - F.sum("kinds")).alias("repeated_rows"),
        F.count_if(F.col("kinds") > 1).alias("conflicting_days"),
        F.sum("incomplete_rows").alias("incomplete_rows"),
        F.sum("bad_range_rows").alias("bad_range_rows"),
        F.min("timestamp").alias("first_day"),
        F.max("timestamp").alias("last_day"),
        F.count("timestamp").alias("days"),
    )
    # One row per day that any file has: a calendar, however many files.
    calendar = quotes.select("timestamp").where("timestamp IS NOT NULL").distinct().orderBy("timestamp").collect()
    numbers = spark.createDataFrame([(r[0], i) for i, r in enumerate(calendar)], "day date, number long")
    for side in ("first", "last"):
        files = files.join(F.broadcast(rename_columns(numbers, [f"{side}_day", f"{side}_number"])), f"{side}_day", "left")
    missing = F.coalesce(F.col("last_number") - F.col("first_number") + 1 - F.col("days"), F.lit(0))
    return files.select(
        "source_file", "rows", "repeated_rows", "conflicting_days", "incomplete_rows", "bad_range_rows", "first_day", "last_day",
        missing.alias("missing_days"),
    )


# ---------------------------------------------------------------- statistics

def symbol_open_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ticker, pooled over downloads: rows, min/mean/max open, max close."""
    q = tagged_quotes(_quotes(spark, base_dir))
    return group_measures(
        q,
        "ticker",
        {
            "n": F.count(F.lit(1)),
            "min_open": F.min("open"),
            "mean_open": F.avg("open"),
            "max_open": F.max("open"),
            "max_close": F.max("close"),
        },
    )


def join_group_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quote row with its ticker's mean and sample stddev of open.

    The statistics are aggregated map-side and joined back (broadcast when
    the number of tickers allows), so no ticker's rows meet in one task.
    """
    q = tagged_quotes(_quotes(spark, base_dir))
    stats = group_measures(
        q, "ticker", {"mean_open": F.avg("open"), "stddev_open": F.stddev_samp("open")}
    ).where(F.col("mean_open").isNotNull())
    return attach_group_stats(q, stats, "ticker").select("ticker", "timestamp", "open", "mean_open", "stddev_open")


def approx_distinct_symbols_per_day(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per trading day, a HyperLogLog++ estimate of the distinct tickers."""
    q = tagged_quotes(_quotes(spark, base_dir))
    return q.groupBy("timestamp").agg(F.approx_count_distinct("ticker", rsd).alias("n_symbols"))


def source_path_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folder segments, base name and symbol of every row's source path."""
    q = _quotes(spark, base_dir)
    return q.select(
        "source_file",
        path_segment("source_file", 0).alias("segment_0"),
        path_segment("source_file", 1).alias("segment_1"),
        path_basename("source_file").alias("basename"),
        ticker_from_path("source_file").alias("ticker"),
    )


# ---------------------------------------------------------------- listing

def symbol_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One download entry per listing row."""
    return manifest_rows(read_table(spark, base_dir, "symbol_listing"))


def listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Symbols listed but never fetched, and fetched but not listed.

    Both sides reduce to distinct upper-cased symbols map-side; one
    aggregation by symbol then tells which side each appears on.
    """
    listed = read_table(spark, base_dir, "symbol_listing").select(
        F.upper(F.btrim(F.col("symbol"), F.lit(" \t\n\x0b\f\r"))).alias("symbol"), F.lit(1).alias("listed"), F.lit(0).alias("fetched")
    )
    fetched = _quotes(spark, base_dir).select(
        F.upper(ticker_from_path("source_file")).alias("symbol"), F.lit(0).alias("listed"), F.lit(1).alias("fetched")
    )
    sides = listed.unionByName(fetched).groupBy("symbol").agg(
        F.max("listed").alias("listed"), F.max("fetched").alias("fetched")
    )
    return sides.where(F.col("listed") != F.col("fetched")).select(
        "symbol", F.when(F.col("listed") == 1, "not_fetched").otherwise("not_listed").alias("status")
    )


# ---------------------------------------------------------------- current table

def merge_downloads(quotes: DataFrame, table_path: str) -> DataFrame:
    """Upsert every download into the current quote table at ``table_path``.

    The merge rule (latest download wins, identical rows once) is a maximum,
    so merging all downloads in one aggregation equals upserting them one by
    one in any order; the table is written whole to a new ``table_path``
    (an existing path is refused, never replaced) and read back.
    """
    cur = current_quotes(quotes)
    cur.write.mode("errorifexists").parquet(table_path)
    return quotes.sparkSession.read.parquet(table_path)


def quote_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current quote table: one row per ticker and day, latest download."""
    return merge_downloads(_quotes(spark, base_dir), run_dir(spark, "current-quotes")).select(*CURRENT_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables (registered as views under their
# names) that state what the jobs above return; tests compare the two.

_TAGGED_SQL = r"""
tagged AS (
  SELECT regexp_replace(regexp_replace(source_file, '^.*/', ''), '\.csv$', '') AS ticker,
         TRY_CAST(regexp_extract(source_file, '([^/]*)/[^/]*$', 1) AS DATE) AS download_day,
         "timestamp", open, high, low, close, adjusted_close, volume, dividend_amount, split_coefficient,
         source_file
  FROM quotes)"""

_CURRENT_SQL = _TAGGED_SQL + r""",
current_quotes AS (
  SELECT ticker, "timestamp", download_day, open, high, low, close, adjusted_close, volume,
         dividend_amount, split_coefficient
  FROM tagged
  QUALIFY row_number() OVER (
    PARTITION BY ticker, "timestamp"
    ORDER BY download_day DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
             close DESC NULLS LAST, adjusted_close DESC NULLS LAST, volume DESC NULLS LAST,
             dividend_amount DESC NULLS LAST, split_coefficient DESC NULLS LAST) = 1)"""

_COMPLETE_SQL = _CURRENT_SQL + r""",
complete AS (
  SELECT * FROM current_quotes
  WHERE ticker IS NOT NULL AND "timestamp" IS NOT NULL AND download_day IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND adjusted_close IS NOT NULL AND NOT isnan(adjusted_close) AND volume IS NOT NULL
    AND dividend_amount IS NOT NULL AND NOT isnan(dividend_amount)
    AND split_coefficient IS NOT NULL AND NOT isnan(split_coefficient)),
changes AS (
  SELECT ticker, "timestamp", open,
         lead(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_later
  FROM complete)"""

PRICE_ANOMALIES_SQL = "WITH " + _COMPLETE_SQL + r""",
limited AS (
  SELECT *, open_later - open AS change,
         avg(open_later - open) OVER (PARTITION BY ticker) AS mean,
         stddev_samp(open_later - open) OVER (PARTITION BY ticker) AS stddev
  FROM changes)
SELECT ticker, "timestamp", open, open_later, change, mean, stddev,
       mean - 3 * stddev AS lower, mean + 3 * stddev AS upper
FROM limited
WHERE stddev > 0 AND (change < mean - 3 * stddev OR change > mean + 3 * stddev)
"""

ANOMALY_CONTEXT_SQL = "WITH anomalies AS (" + PRICE_ANOMALIES_SQL + "), " + _COMPLETE_SQL + r""",
earlier AS (
  SELECT ticker, "timestamp", lag(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_before
  FROM changes)
SELECT ticker, "timestamp", open, open_before, open - open_before AS change_before, change,
       (open - open_before > 0 AND change < 0) OR (open - open_before < 0 AND change > 0) AS opposite
FROM anomalies JOIN earlier USING (ticker, "timestamp")
"""

ANOMALY_MARKET_DAYS_SQL = "WITH anomalies AS (" + PRICE_ANOMALIES_SQL + "), " + _COMPLETE_SQL + r""",
found AS (
  SELECT "timestamp", count_if(change > upper) AS above, count_if(change < lower) AS below FROM anomalies GROUP BY ALL),
days AS (SELECT "timestamp", count(*) AS measured FROM changes WHERE open_later - open IS NOT NULL GROUP BY ALL)
SELECT "timestamp", measured, coalesce(above, 0) AS above, coalesce(below, 0) AS below,
       (coalesce(above, 0) + coalesce(below, 0)) / measured AS share
FROM days LEFT JOIN found USING ("timestamp")
"""

CHANGE_MEAN_STDDEV_SQL = "WITH " + _COMPLETE_SQL + r"""
SELECT ticker, count(*) AS n_changes, avg(open_later - open) AS mean,
       stddev_samp(open_later - open) AS stddev,
       avg(open_later - open) - 3 * stddev_samp(open_later - open) AS lower,
       avg(open_later - open) + 3 * stddev_samp(open_later - open) AS upper
FROM changes WHERE open_later IS NOT NULL
GROUP BY ticker
"""

PRICE_FEATURES_SQL = "WITH " + _CURRENT_SQL + r""",
kept AS (SELECT * FROM current_quotes WHERE "timestamp" IS NOT NULL AND open IS NOT NULL),
shifted AS (
  SELECT *, lead(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_later FROM kept)
SELECT ticker, "timestamp", CAST(day("timestamp") AS INTEGER) AS day_of_month,
       CAST(month("timestamp") AS INTEGER) AS month, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       CAST(DATE '2021-01-04' - "timestamp" AS INTEGER) AS days_ago,
       open, open_later, open_later - open AS change
FROM shifted
"""

SERIES_LAG_SQL = "WITH " + _CURRENT_SQL + r""",
shifted AS (
  SELECT ticker, "timestamp", open,
         lead(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_forward,
         lag(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_backward
  FROM current_quotes WHERE "timestamp" IS NOT NULL)
SELECT ticker, "timestamp", open, open_forward, open_forward - open AS change_forward,
       open_backward, open - open_backward AS change_backward
FROM shifted
"""

QUOTE_DATE_PARTS_SQL = r"""
SELECT source_file, "timestamp", CAST(day("timestamp") AS INTEGER) AS day_of_month,
       CAST(month("timestamp") AS INTEGER) AS month, CAST(year("timestamp") AS INTEGER) AS year,
       CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       CAST(DATE '2021-03-01' - "timestamp" AS INTEGER) AS days_ago
FROM quotes
"""

FILTER_LOW_OPEN_SQL = r"""
SELECT * FROM quotes WHERE open <= 10 AND NOT isnan(open)
"""

FILTER_UP_DAYS_SQL = r"""
SELECT * FROM quotes WHERE close > open
"""

QUOTE_ROW_COUNTS_SQL = r"""
SELECT count(*) AS rows,
       count(*) FILTER (WHERE open <= 10 AND NOT isnan(open)) AS low_open_rows,
       count(*) FILTER (WHERE close > open) AS up_day_rows
FROM quotes
"""

QUOTE_SCREEN_EXPORT_SQL = "WITH " + _TAGGED_SQL + r"""
SELECT ticker, "timestamp", open, high, low, close, volume FROM tagged WHERE open <= 10 AND NOT isnan(open)
"""

QUOTE_UP_DAYS_EXPORT_SQL = "WITH " + _TAGGED_SQL + r"""
SELECT ticker, "timestamp", open, close, volume FROM tagged WHERE close > open
"""

_DOUBLES = [c for c in VALUE_COLUMNS if c != "volume"]

QUOTE_FILE_QUALITY_REPORT_SQL = f"""
WITH flagged AS (
  SELECT source_file, "timestamp", ROW("timestamp", {', '.join(VALUE_COLUMNS)}) AS row_values,
         {' OR '.join(f'{c} IS NULL' for c in VALUE_COLUMNS)} OR {' OR '.join(f'isnan({c})' for c in _DOUBLES)} AS incomplete,
         CASE WHEN NOT isnan(high) AND NOT isnan(low) THEN high < low END AS crossed,
         CASE WHEN NOT isnan(high) AND NOT isnan(open) THEN open > high END AS open_high,
         CASE WHEN NOT isnan(high) AND NOT isnan(close) THEN close > high END AS close_high,
         CASE WHEN NOT isnan(low) AND NOT isnan(open) THEN open < low END AS open_low,
         CASE WHEN NOT isnan(low) AND NOT isnan(close) THEN close < low END AS close_low
  FROM quotes),
conflicts AS (
  SELECT source_file, count(*) AS conflicting_days
  FROM (SELECT source_file, "timestamp" FROM flagged GROUP BY ALL HAVING count(DISTINCT row_values) > 1) GROUP BY ALL),
files AS (
  SELECT source_file, count(*) AS rows, count(*) - count(DISTINCT row_values) AS repeated_rows,
         count_if(incomplete) AS incomplete_rows,
         count_if(crossed OR open_high OR close_high OR open_low OR close_low) AS bad_range_rows,
         min("timestamp") AS first_day, max("timestamp") AS last_day
  FROM flagged GROUP BY ALL),
gaps AS (
  SELECT f.source_file, count(*) AS missing_days
  FROM files f JOIN (SELECT DISTINCT "timestamp" FROM quotes) d ON d."timestamp" > f.first_day AND d."timestamp" < f.last_day
  ANTI JOIN quotes q ON q.source_file = f.source_file AND q."timestamp" = d."timestamp"
  GROUP BY ALL)
SELECT source_file, rows, repeated_rows, coalesce(conflicting_days, 0) AS conflicting_days, incomplete_rows, bad_range_rows,
       first_day, last_day, coalesce(missing_days, 0) AS missing_days
FROM files LEFT JOIN conflicts USING (source_file) LEFT JOIN gaps USING (source_file)
"""

SYMBOL_OPEN_STATS_SQL = "WITH " + _TAGGED_SQL + r"""
SELECT ticker, count(*) AS n, min(open) AS min_open, avg(open) AS mean_open, max(open) AS max_open,
       max(close) AS max_close
FROM tagged GROUP BY ticker
"""

JOIN_GROUP_STATS_SQL = "WITH " + _TAGGED_SQL + r""",
stats AS (SELECT ticker, avg(open) AS mean_open, stddev_samp(open) AS stddev_open FROM tagged GROUP BY ticker)
SELECT t.ticker, t."timestamp", t.open, s.mean_open, s.stddev_open
FROM tagged t JOIN stats s ON t.ticker = s.ticker
WHERE s.mean_open IS NOT NULL
"""

SOURCE_PATH_PARTS_SQL = r"""
SELECT source_file,
       CASE WHEN len(string_split(source_file, '/')) >= 1 THEN string_split(source_file, '/')[1] END AS segment_0,
       CASE WHEN len(string_split(source_file, '/')) >= 2 THEN string_split(source_file, '/')[2] END AS segment_1,
       regexp_replace(source_file, '^.*/', '') AS basename,
       regexp_replace(regexp_replace(source_file, '^.*/', ''), '\.csv$', '') AS ticker
FROM quotes
"""

SYMBOL_MANIFEST_SQL = r"""
SELECT symbol, symbol || '.csv' AS file_name,
       'https://quotes.example/query?function=TIME_SERIES_DAILY_ADJUSTED&outputsize=full&datatype=csv&symbol='
         || replace(replace(replace(url_encode(symbol), '%20', '+'), '%2E', '.'), '%7E', '~') || '&apikey=DEMO' AS url
FROM symbol_listing
"""

LISTING_COVERAGE_SQL = "WITH " + _TAGGED_SQL + r""",
listed AS (SELECT DISTINCT upper(trim(symbol)) AS symbol FROM symbol_listing),
fetched AS (SELECT DISTINCT upper(ticker) AS symbol FROM tagged)
SELECT coalesce(l.symbol, f.symbol) AS symbol,
       CASE WHEN f.symbol IS NULL THEN 'not_fetched' ELSE 'not_listed' END AS status
FROM listed l FULL OUTER JOIN fetched f ON l.symbol = f.symbol
WHERE l.symbol IS NULL OR f.symbol IS NULL
"""

QUOTE_CURRENT_MERGE_SQL = "WITH " + _CURRENT_SQL + r"""
SELECT * FROM current_quotes
"""

SPLIT_ADJUSTED_ANOMALIES_SQL = "WITH " + _COMPLETE_SQL.replace(
    """changes AS (
  SELECT ticker, "timestamp", open,
         lead(open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_later
  FROM complete)""",
    """adjusted AS (
  SELECT ticker, "timestamp", open,
         open / coalesce(product(CASE WHEN split_coefficient > 0 THEN split_coefficient ELSE 1.0 END) OVER (
           PARTITION BY ticker ORDER BY "timestamp" ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1.0)
           AS adjusted_open
  FROM complete),
changes AS (
  SELECT ticker, "timestamp", open, adjusted_open,
         lead(adjusted_open, 14) OVER (PARTITION BY ticker ORDER BY "timestamp") AS open_later
  FROM adjusted)""",
) + r""",
limited AS (
  SELECT *, open_later - adjusted_open AS change,
         avg(open_later - adjusted_open) OVER (PARTITION BY ticker) AS mean,
         stddev_samp(open_later - adjusted_open) OVER (PARTITION BY ticker) AS stddev
  FROM changes)
SELECT ticker, "timestamp", open, adjusted_open, open_later, change, mean, stddev,
       mean - 3 * stddev AS lower, mean + 3 * stddev AS upper
FROM limited
WHERE stddev > 0 AND (change < mean - 3 * stddev OR change > mean + 3 * stddev)
"""
