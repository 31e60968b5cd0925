"""Jobs over taxi trips: parsing, screens, zone lookups, profiles,
correlations, demand and revenue tables, file quality, samples and splits.

``taxi_trips`` holds the 18-column monthly layout plus ``source_file``;
``trip_extracts`` the older 11-column extract with money as text;
``taxi_zones`` a text-keyed zone lookup of fixed size. Pickup zone 132 holds
about a tenth of all trips, so every grouping here aggregates map-side
before shuffling and the lookup is broadcast after its size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import day_night, time_parts, weekend_flag
from quarry.functions.parsing import parse_currency as currency, parse_timestamp
from quarry.functions.paths import file_month_text
from quarry.operators.aggregates import corr_matrix_pearson, corr_matrix_spearman, corr_pair, exact_summary, grouped_medians, summary_stats
from quarry.operators.columns import add_row_id
from quarry.operators.filters import complete_condition, filter_high_fare as keep_high_fare, filter_long_trip as keep_long_trip
from quarry.operators.joins import broadcast_if_small, join_zones, zone_lookup
from quarry.operators.sampling import head_rows, random_split, rebalance, sample_fraction
from quarry.sources.csv import EMPTY_IS_NULL, TRIP_SCHEMA
from quarry.sources.ingest import land_extract
from quarry.sources.sinks import csv_sink, write_parquet
from quarry.sources.tables import read_table
from quarry.workspace import run_dir

TRIP_COLUMNS = [*TRIP_SCHEMA.names, "source_file"]
# Columns that identify a trip as well as the data allows (there is no trip id).
TRIP_KEY = ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID", "total_amount"]
# Predictors and target of the profile and correlation tables.
CORRELATION_COLUMNS = ["trip_distance", "total_amount", "pickup_hour", "passenger_count", "tip_amount"]
EXACT_SUMMARY_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]


def _trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_trips")


def _zones(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "taxi_zones")


def with_pickup(trips: DataFrame) -> DataFrame:
    """Adds ``pickup_time`` (zone-less) and ``pickup_hour``."""
    pickup = parse_timestamp("tpep_pickup_datetime")
    return trips.withColumns({"pickup_time": pickup, "pickup_hour": F.hour(pickup)})


# ---------------------------------------------------------------- parsing

def trip_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup text as a wall-clock timestamp with hour, month and weekday."""
    t = _trips(spark, base_dir).select("tpep_pickup_datetime")
    pickup = parse_timestamp("tpep_pickup_datetime")
    parts = time_parts(pickup)
    return t.select("tpep_pickup_datetime", pickup.alias("pickup_time"), *[c.alias(n) for n, c in parts.items()])


def trip_time_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract money and pickup time parsed, with hour, day/night and weekend."""
    e = read_table(spark, base_dir, "trip_extracts")
    pickup = parse_timestamp("pickup_datetime")
    return e.select(
        pickup.alias("pickup_time"),
        currency("fare_amount").alias("fare_amount"),
        currency("tip_amount").alias("tip_amount"),
    ).select(
        "pickup_time",
        "fare_amount",
        "tip_amount",
        F.hour("pickup_time").alias("hour"),
        day_night(F.hour("pickup_time")).alias("day_night"),
        weekend_flag("pickup_time").alias("weekend"),
    )


def parse_currency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extract's money texts beside their numeric values."""
    e = read_table(spark, base_dir, "trip_extracts")
    return e.select(
        F.col("fare_amount").alias("fare_text"),
        currency("fare_amount").alias("fare"),
        F.col("tip_amount").alias("tip_text"),
        currency("tip_amount").alias("tip"),
        F.col("total_amount").alias("total_text"),
        currency("total_amount").alias("total"),
    )


EXTRACT_COLUMNS = [
    "pickup_time",
    "dropoff_time",
    "pu_loc_id",
    "do_loc_id",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "last_dropoff_time",
    "last_do_loc_id",
    "file_month",
]


def trip_extract_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the typed extract as Parquet and return the landed table."""
    landed = land_extract(read_table(spark, base_dir, "trip_extracts"), run_dir(spark, "trip-extract"))
    return landed.select(*EXTRACT_COLUMNS)


def trip_extract_gap_to_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Idle minutes and zone change since the same cab's previous drop-off.

    The previous trip's drop-off is carried on each extract row, so this is
    a projection: no window or self-join is needed.
    """
    e = read_table(spark, base_dir, "trip_extracts")
    pickup = parse_timestamp("pickup_datetime")
    last = parse_timestamp("last_dropoff_datetime")
    return e.select(
        "pickup_datetime",
        "last_dropoff_datetime",
        (F.timestamp_diff("SECOND", last, pickup) / 60.0).alias("idle_minutes"),
        (F.col("pu_loc_id") == F.col("last_do_loc_id")).alias("same_zone"),
    )


# ---------------------------------------------------------------- screens


def filter_high_fare(spark: SparkSession, base_dir: str, at_least: float = 1000.0) -> DataFrame:
    """Trips with a fare at or above ``at_least``."""
    return keep_high_fare(_trips(spark, base_dir), "fare_amount", at_least)


def filter_long_trip(spark: SparkSession, base_dir: str, over: float = 100.0) -> DataFrame:
    """Trips whose distance strictly exceeds ``over`` miles."""
    return keep_long_trip(_trips(spark, base_dir), "trip_distance", over)


EXPORT_VIEW = [
    "source_file",
    "tpep_pickup_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
]


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def trip_screen_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Suspect trips, high fares and long distances, each exported as one
    headerless CSV file; returns the exported rows tagged by screen.

    One scan: each row carries the screens it fails, and one write puts
    every screen in its own folder as a single part file.
    """
    trips = _trips(spark, base_dir).select(*EXPORT_VIEW)
    fare, dist = F.col("fare_amount"), F.col("trip_distance")
    screens = F.filter(
        F.array(
            F.when((fare >= 1000) & ~F.isnan(fare), F.lit("high_fare")),
            F.when((dist > 100) & ~F.isnan(dist), F.lit("long_trip")),
        ),
        lambda v: v.isNotNull(),
    )
    flagged = trips.select(F.explode(screens).alias("screen"), *EXPORT_VIEW)
    path = csv_sink(flagged, run_dir(spark, "trip-screens"), per_group="screen")
    back = spark.read.schema(_ddl(trips) + ", screen string").options(**EMPTY_IS_NULL).csv(path, header=False)
    return back.select(
        "screen", "source_file", "tpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance",
        "fare_amount", "total_amount",
    )


def csv_single_file_export(spark: SparkSession, base_dir: str, at_least: float = 1000.0) -> DataFrame:
    """High-fare trips, all 19 columns, written as one headerless part file
    at a new path and read back with the 19-column schema."""
    rows = keep_high_fare(_trips(spark, base_dir).select(*TRIP_COLUMNS), "fare_amount", at_least)
    path = csv_sink(rows, run_dir(spark, "high-fares"))
    return spark.read.schema(_ddl(rows)).options(**EMPTY_IS_NULL).csv(path, header=False)


# ---------------------------------------------------------------- cleaning and ids

DROP_VIEW = ["source_file", "tpep_pickup_datetime", "trip_distance", "total_amount"]
DROP_SUBSET = ["trip_distance", "total_amount", "passenger_count", "tpep_pickup_datetime"]


def drop_incomplete_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips kept when complete in every column (``all``) or in four chosen
    ones (``subset``). One pass: each row carries the variants it passes."""
    trips = _trips(spark, base_dir).select(*TRIP_COLUMNS)
    every = complete_condition(trips, TRIP_COLUMNS)
    some = complete_condition(trips, DROP_SUBSET)
    variants = F.filter(
        F.array(F.when(every, F.lit("all")), F.when(some, F.lit("subset"))), lambda v: v.isNotNull()
    )
    return trips.select(F.explode(variants).alias("variant"), *DROP_VIEW)


def add_trip_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip with an id from its own values and copy number."""
    return add_row_id(_trips(spark, base_dir).select(*TRIP_COLUMNS), name="trip_id")


# ---------------------------------------------------------------- zones

ZONE_VIEW = ["source_file", "tpep_pickup_datetime", "PULocationID", "DOLocationID"]


def trips_with_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pickup and drop-off borough and zone on each trip, inner and left.

    One left join serves both variants: every row is a ``left`` row, and
    rows whose two zones were found are also ``inner`` rows.
    """
    trips = _trips(spark, base_dir).select(*ZONE_VIEW)
    joined = join_zones(trips, _zones(spark, base_dir), "left", found="_found")
    variants = F.when(F.col("_found"), F.array(F.lit("inner"), F.lit("left"))).otherwise(F.array(F.lit("left")))
    return joined.select(
        F.explode(variants).alias("variant"), *ZONE_VIEW, "PUBorough", "PUZone", "DOBorough", "DOZone"
    )


def distinct_pickup_boroughs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct boroughs of trip pickups found in the zone lookup.

    Trips are first reduced map-side to their distinct pickup zone ids, so
    only one row per zone and task is shuffled, however skewed the zones.
    """
    zones = zone_lookup(_zones(spark, base_dir)).select("LocationID", "Borough")
    seen = _trips(spark, base_dir).select(F.col("PULocationID").alias("LocationID")).distinct()
    return seen.join(broadcast_if_small(zones), "LocationID").select("Borough").distinct()


# ---------------------------------------------------------------- profiles

def trip_profile_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, stddev, min, approximate quartiles and max of every
    numeric trip column, from one pass."""
    trips = _trips(spark, base_dir)
    numeric = [f.name for f in trips.schema.fields if f.dataType.typeName() in ("integer", "long", "double")]
    return summary_stats(trips, numeric)


def trip_summary_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact summary of distance, fare, tip and total with discrete quartiles."""
    return exact_summary(_trips(spark, base_dir), EXACT_SUMMARY_COLUMNS)


def corr_total_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of total and passenger count where both exist."""
    return corr_pair(_trips(spark, base_dir), "total_amount", "passenger_count")


def trip_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson matrix of distance, total, pickup hour, passengers and tip."""
    return corr_matrix_pearson(with_pickup(_trips(spark, base_dir)), CORRELATION_COLUMNS)


def trip_rank_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman matrix of the same five columns, ties at their mean rank."""
    return corr_matrix_spearman(with_pickup(_trips(spark, base_dir)), CORRELATION_COLUMNS)


def approx_fare_quantiles_by_zone(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone, approximate median and 90th percentile of fare.

    ``percentile_approx`` sketches merge across tasks, so the airport zone
    that holds a tenth of all trips is summarised map-side like any other.
    """
    t = _trips(spark, base_dir).where(F.col("fare_amount").isNotNull())
    q = F.percentile_approx("fare_amount", [0.5, 0.9], accuracy)
    return t.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "PULocationID", "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90")
    )


# ---------------------------------------------------------------- demand and revenue

def zone_hour_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, fares, tips and mean distance by pickup borough, hour,
    day/night bin and weekend flag."""
    trips = _trips(spark, base_dir).select(
        "PULocationID", "tpep_pickup_datetime", "fare_amount", "tip_amount", "trip_distance"
    )
    zones = broadcast_if_small(zone_lookup(_zones(spark, base_dir)).select("LocationID", "Borough"))
    joined = trips.join(zones, trips["PULocationID"] == zones["LocationID"], "left")
    pickup = parse_timestamp("tpep_pickup_datetime")
    keyed = joined.select(
        F.col("Borough").alias("borough"),
        F.hour(pickup).alias("hour"),
        day_night(F.hour(pickup)).alias("day_night"),
        weekend_flag(pickup).alias("weekend"),
        "fare_amount",
        "tip_amount",
        "trip_distance",
    )
    return keyed.groupBy("borough", "hour", "day_night", "weekend").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.avg("trip_distance").alias("mean_distance"),
    )


def monthly_trip_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips, revenue, tips and mean distance per pickup month and payment
    type; late rows count in their pickup month."""
    trips = _trips(spark, base_dir)
    month = F.trunc(parse_timestamp("tpep_pickup_datetime").cast("date"), "month")
    return (
        trips.select(month.alias("month"), "payment_type", "total_amount", "tip_amount", "trip_distance")
        .groupBy("month", "payment_type")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.avg("trip_distance").alias("mean_distance"),
        )
    )


def route_travel_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips and median duration, distance and price of each route.

    A route leads from one pickup zone to one drop-off zone. Medians keep stray
    records, such as a trip of a hundred miles next door, from showing. Trips
    count if both times are valid and the drop-off is later.
    """
    pickup, dropoff = parse_timestamp("tpep_pickup_datetime"), parse_timestamp("tpep_dropoff_datetime")
    seconds = F.timestamp_diff("SECOND", pickup, dropoff)
    timed = _trips(spark, base_dir).withColumn("minutes", seconds / 60)
    timed = timed.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & (F.col("minutes") > 0))
    measures = {"median_minutes": F.col("minutes"), "median_distance": F.col("trip_distance"), "median_total": F.col("total_amount")}
    return grouped_medians(timed, ["PULocationID", "DOLocationID"], measures).select(
        "PULocationID", "DOLocationID", F.col("n_median_minutes").alias("trips"), *measures
    )


def zone_cab_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cabs that left and came to each zone in each hour, and the day's balance.

    ``balance`` is what came less what left since midnight: above 0, cabs pile
    up; below 0, the zone runs short. Repeated records count as one trip.
    """
    pickup, dropoff = parse_timestamp("tpep_pickup_datetime"), parse_timestamp("tpep_dropoff_datetime")
    trips = _trips(spark, base_dir).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull() & pickup.isNotNull() & dropoff.isNotNull()
    )

    def move(zone: str, time, left: int):
        hour = time - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(time), F.second(time))
        return F.struct(F.col(zone).alias("zone"), hour.alias("hour"), F.lit(left).alias("left"))

    moves = trips.distinct().select(F.inline(F.array(move("PULocationID", pickup, 1), move("DOLocationID", dropoff, 0))))
    hours = moves.groupBy("zone", "hour").agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals"))
    since_midnight = Window.partitionBy("zone", F.to_date("hour")).orderBy("hour")
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))


# ---------------------------------------------------------------- file quality

QUALITY_CHECKS = [
    "bad_pickup",
    "late_rows",
    "unknown_zone",
    "negative_total",
    "high_fare",
    "long_trip",
    "dropoff_before_pickup",
]


def flag_trip_quality(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Each trip with one boolean per quality check."""
    ids = broadcast_if_small(zone_lookup(zones).select(F.col("LocationID").alias("_zone")).distinct())
    pu = ids.select(F.col("_zone").alias("_pu"))
    do = ids.select(F.col("_zone").alias("_do"))
    pickup = parse_timestamp("tpep_pickup_datetime")
    dropoff = parse_timestamp("tpep_dropoff_datetime")
    # A valid pickup text starts with its own 'yyyy-MM', so the late-row test
    # compares that text with the file name's month, with no date formatting.
    file_month = file_month_text("source_file")
    joined = trips.join(pu, trips["PULocationID"] == pu["_pu"], "left").join(
        do, trips["DOLocationID"] == do["_do"], "left"
    )
    return joined.withColumns(
        {
            "bad_pickup": pickup.isNull(),
            "late_rows": pickup.isNotNull()
            & F.coalesce(F.substring("tpep_pickup_datetime", 1, 7) != file_month, F.lit(True)),
            "unknown_zone": F.col("_pu").isNull() | F.col("_do").isNull(),
            "negative_total": F.coalesce(F.col("total_amount") < 0, F.lit(False)),
            "high_fare": F.coalesce(F.col("fare_amount") >= 1000, F.lit(False)),
            "long_trip": F.coalesce(F.col("trip_distance") > 100, F.lit(False)),
            "dropoff_before_pickup": F.coalesce(dropoff < pickup, F.lit(False)),
        }
    ).drop("_pu", "_do")


def quality_report(flagged: DataFrame, columns: list[str]) -> DataFrame:
    """Per source file: rows, exact repeats and the count of each check.

    Identical rows are first counted once (partial aggregation collapses
    copies map-side); the per-file totals then weight each distinct row by
    its copies.
    """
    distinct = flagged.groupBy(*columns, *QUALITY_CHECKS).agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies")
    return distinct.groupBy("source_file").agg(
        F.sum(copies).alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated_rows"),
        *[F.sum(F.when(F.col(c), copies).otherwise(0)).cast("long").alias(c) for c in QUALITY_CHECKS],
    )


def trip_file_quality_report(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Validate every monthly trip file and quarantine failing rows.

    Rows failing any check are written, with their flags, to
    ``quarantine_path`` (a new folder under the checkpoint folder when not
    given) before the per-file report is returned.
    """
    trips = _trips(spark, base_dir).select(*TRIP_COLUMNS)
    flagged = flag_trip_quality(trips, _zones(spark, base_dir))
    failing = F.lit(False)
    for c in QUALITY_CHECKS:
        failing = failing | F.col(c)
    write_parquet(flagged.where(failing), quarantine_path or run_dir(spark, "trip-quarantine"), ["source_file"])
    return quality_report(flagged, TRIP_COLUMNS).select("source_file", "rows", "repeated_rows", *QUALITY_CHECKS)


# ---------------------------------------------------------------- previews, samples, splits

_HEAD_KEY = ["source_file", "tpep_pickup_datetime", "tpep_dropoff_datetime", "total_amount", "PULocationID", "DOLocationID"]
# Trips equal in the key follow by their other columns.
HEAD_ORDER = [*_HEAD_KEY, *[c for c in TRIP_COLUMNS if c not in _HEAD_KEY]]


def head_rows_ordered(spark: SparkSession, base_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` trips in a stated order, NULLs first."""
    return head_rows(_trips(spark, base_dir), n, HEAD_ORDER)


def sample_trips(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable keyed Bernoulli sample of trips, with each row's draw."""
    s = sample_fraction(_trips(spark, base_dir), fraction, seed, TRIP_KEY, u="u")
    return s.select("source_file", "tpep_pickup_datetime", "PULocationID", "total_amount", "u")


def random_split_trips(spark: SparkSession, base_dir: str, seed: int = 12345) -> DataFrame:
    """Every trip tagged ``train`` (90%) or ``test`` (10%) by a keyed draw."""
    tagged = random_split(_trips(spark, base_dir), [0.9, 0.1], seed, TRIP_KEY, names=["train", "test"])
    return tagged.select("split", "source_file", "tpep_pickup_datetime", "total_amount")


def rebalance_trips(spark: SparkSession, base_dir: str, n: int = 2048) -> DataFrame:
    """All trips spread evenly over ``n`` partitions."""
    return rebalance(_trips(spark, base_dir), n)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the same tables that state what the jobs return.

_PICKUP = (
    r"CASE WHEN regexp_full_match(tpep_pickup_datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
    r"THEN try_strptime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') END"
)
_DROPOFF = _PICKUP.replace("tpep_pickup_datetime", "tpep_dropoff_datetime")
_EX_PICKUP = _PICKUP.replace("tpep_pickup_datetime", "pickup_datetime")
_EX_LAST = _PICKUP.replace("tpep_pickup_datetime", "last_dropoff_datetime")


def _money(c: str) -> str:
    cleaned = f"replace(replace({c}, '$', ''), ',', '')"
    return (
        rf"CASE WHEN regexp_full_match({cleaned}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') "
        f"THEN CAST({cleaned} AS DOUBLE) END"
    )


TRIP_TIME_PARTS_SQL = f"""
SELECT tpep_pickup_datetime, {_PICKUP} AS pickup_time,
       CAST(hour({_PICKUP}) AS INTEGER) AS hour, CAST(month({_PICKUP}) AS INTEGER) AS month,
       CAST(dayofweek({_PICKUP}) + 1 AS INTEGER) AS day_of_week
FROM taxi_trips
"""

TRIP_TIME_BINS_SQL = f"""
WITH p AS (SELECT {_EX_PICKUP} AS pickup_time, {_money('fare_amount')} AS fare_amount,
                  {_money('tip_amount')} AS tip_amount FROM trip_extracts)
SELECT pickup_time, fare_amount, tip_amount, CAST(hour(pickup_time) AS INTEGER) AS hour,
       CASE WHEN hour(pickup_time) BETWEEN 8 AND 20 THEN 'day' ELSE 'night' END AS day_night,
       CASE WHEN dayofweek(pickup_time) IN (0, 6) THEN 1 ELSE 0 END AS weekend
FROM p
"""

PARSE_CURRENCY_SQL = f"""
SELECT fare_amount AS fare_text, {_money('fare_amount')} AS fare, tip_amount AS tip_text,
       {_money('tip_amount')} AS tip, total_amount AS total_text, {_money('total_amount')} AS total
FROM trip_extracts
"""

TRIP_EXTRACT_INGEST_SQL = f"""
SELECT {_EX_PICKUP} AS pickup_time, {_EX_PICKUP.replace('pickup_datetime', 'dropoff_datetime')} AS dropoff_time,
       pu_loc_id, do_loc_id, passenger_count, trip_distance, {_money('fare_amount')} AS fare_amount,
       {_money('tip_amount')} AS tip_amount, {_money('total_amount')} AS total_amount,
       {_EX_LAST} AS last_dropoff_time, last_do_loc_id,
       TRY_CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv$', 1) || '-01' AS DATE) AS file_month
FROM trip_extracts
"""

TRIP_EXTRACT_GAP_TO_PREVIOUS_SQL = f"""
SELECT pickup_datetime, last_dropoff_datetime,
       (epoch({_EX_PICKUP}) - epoch({_EX_LAST})) / 60.0 AS idle_minutes,
       pu_loc_id = last_do_loc_id AS same_zone
FROM trip_extracts
"""

FILTER_HIGH_FARE_SQL = """
SELECT * FROM taxi_trips
WHERE fare_amount >= 1000 AND NOT isnan(fare_amount)
"""

FILTER_LONG_TRIP_SQL = """
SELECT * FROM taxi_trips
WHERE trip_distance > 100 AND NOT isnan(trip_distance)
"""

TRIP_SCREEN_EXPORT_SQL = """
SELECT 'high_fare' AS screen, source_file, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       fare_amount, total_amount
FROM taxi_trips WHERE fare_amount >= 1000 AND NOT isnan(fare_amount)
UNION ALL
SELECT 'long_trip', source_file, tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
       fare_amount, total_amount
FROM taxi_trips WHERE trip_distance > 100 AND NOT isnan(trip_distance)
"""

CSV_SINGLE_FILE_EXPORT_SQL = f"""
SELECT {", ".join(TRIP_COLUMNS)} FROM taxi_trips
WHERE fare_amount >= 1000 AND NOT isnan(fare_amount)
"""

_ALL_PRESENT = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in (
        "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount", "congestion_surcharge") else "")
    for c in TRIP_COLUMNS
)

DROP_INCOMPLETE_TRIPS_SQL = f"""
SELECT 'all' AS variant, source_file, tpep_pickup_datetime, trip_distance, total_amount FROM taxi_trips
WHERE {_ALL_PRESENT}
UNION ALL
SELECT 'subset', source_file, tpep_pickup_datetime, trip_distance, total_amount FROM taxi_trips
WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND total_amount IS NOT NULL
  AND NOT isnan(total_amount) AND passenger_count IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
"""

_ZONES = "(SELECT TRY_CAST(LocationID AS INTEGER) AS id, Borough, Zone FROM taxi_zones)"

TRIPS_WITH_ZONES_SQL = f"""
SELECT 'inner' AS variant, t.source_file, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID,
       pu.Borough AS PUBorough, pu.Zone AS PUZone, d.Borough AS DOBorough, d.Zone AS DOZone
FROM taxi_trips t JOIN {_ZONES} pu ON t.PULocationID = pu.id JOIN {_ZONES} d ON t.DOLocationID = d.id
UNION ALL
SELECT 'left', t.source_file, t.tpep_pickup_datetime, t.PULocationID, t.DOLocationID,
       pu.Borough, pu.Zone, d.Borough, d.Zone
FROM taxi_trips t LEFT JOIN {_ZONES} pu ON t.PULocationID = pu.id LEFT JOIN {_ZONES} d ON t.DOLocationID = d.id
"""

DISTINCT_PICKUP_BOROUGHS_SQL = f"""
SELECT DISTINCT z.Borough FROM taxi_trips t JOIN {_ZONES} z ON t.PULocationID = z.id
"""

CORR_TOTAL_PASSENGERS_SQL = """
WITH b AS (SELECT total_amount AS a, CAST(passenger_count AS DOUBLE) AS b FROM taxi_trips
           WHERE total_amount IS NOT NULL AND NOT isnan(total_amount) AND passenger_count IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r FROM b
"""

_CORR_ROWS = f"""
c AS (SELECT trip_distance, total_amount, CAST(hour({_PICKUP}) AS DOUBLE) AS pickup_hour,
             CAST(passenger_count AS DOUBLE) AS passenger_count, tip_amount
      FROM taxi_trips)
, complete AS (SELECT * FROM c WHERE trip_distance IS NOT NULL AND NOT isnan(trip_distance)
      AND total_amount IS NOT NULL AND NOT isnan(total_amount) AND pickup_hour IS NOT NULL
      AND passenger_count IS NOT NULL AND tip_amount IS NOT NULL AND NOT isnan(tip_amount))"""


def _matrix_sql(source: str) -> str:
    pairs = []
    for a in CORRELATION_COLUMNS:
        for b in CORRELATION_COLUMNS:
            pairs.append(
                f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
                f"CASE WHEN var_pop({a}) > 0 AND var_pop({b}) > 0 THEN corr({a}, {b}) END AS r FROM {source}"
            )
    return "\nUNION ALL\n".join(pairs)


TRIP_CORRELATIONS_SQL = "WITH " + _CORR_ROWS + "\n" + _matrix_sql("complete")

TRIP_RANK_CORRELATIONS_SQL = (
    "WITH "
    + _CORR_ROWS
    + ", ranked AS (SELECT "
    + ", ".join(f"CAST(rank() OVER (ORDER BY {c}) AS DOUBLE) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}"
                for c in CORRELATION_COLUMNS)
    + " FROM complete)\n"
    + _matrix_sql("ranked")
)

TRIP_SUMMARY_EXACT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       min({c}) AS min, quantile_disc({c}, 0.25) AS p25, quantile_disc({c}, 0.5) AS p50,
       quantile_disc({c}, 0.75) AS p75, max({c}) AS max FROM taxi_trips"""
    for c in EXACT_SUMMARY_COLUMNS
)

ZONE_HOUR_DEMAND_SQL = f"""
WITH k AS (
  SELECT z.Borough AS borough, CAST(hour({_PICKUP}) AS INTEGER) AS hour,
         CASE WHEN hour({_PICKUP}) BETWEEN 8 AND 20 THEN 'day' ELSE 'night' END AS day_night,
         CASE WHEN dayofweek({_PICKUP}) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
         fare_amount, tip_amount, trip_distance
  FROM taxi_trips t LEFT JOIN {_ZONES} z ON t.PULocationID = z.id)
SELECT borough, hour, day_night, weekend, count(*) AS trips, sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum, avg(trip_distance) AS mean_distance
FROM k GROUP BY ALL
"""

MONTHLY_TRIP_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', {_PICKUP}) AS DATE) AS month, payment_type, count(*) AS trips,
       sum(total_amount) AS revenue, sum(tip_amount) AS tips, avg(trip_distance) AS mean_distance
FROM taxi_trips GROUP BY ALL
"""

_ALL_COLS = ", ".join(TRIP_COLUMNS)

ROUTE_TRAVEL_TIMES_SQL = f"""
WITH timed AS (
  SELECT *, date_diff('second', {_PICKUP}, {_DROPOFF}) / 60.0 AS minutes FROM taxi_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL)
SELECT PULocationID, DOLocationID, count(*) AS trips,
       quantile_disc(CAST(minutes AS DOUBLE), 0.5) AS median_minutes,
       quantile_disc(trip_distance, 0.5) FILTER (NOT isnan(trip_distance)) AS median_distance,
       quantile_disc(total_amount, 0.5) FILTER (NOT isnan(total_amount)) AS median_total
FROM timed WHERE minutes > 0 GROUP BY ALL
"""

ZONE_CAB_BALANCE_SQL = f"""
WITH trips AS (
  SELECT DISTINCT {_ALL_COLS}, {_PICKUP} AS pickup, {_DROPOFF} AS dropoff FROM taxi_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND pickup IS NOT NULL AND dropoff IS NOT NULL),
moves AS (
  SELECT PULocationID AS zone, date_trunc('hour', pickup) AS hour, 1 AS departed FROM trips
  UNION ALL SELECT DOLocationID, date_trunc('hour', dropoff), 0 FROM trips),
hours AS (SELECT zone, hour, sum(departed) AS departures, sum(1 - departed) AS arrivals FROM moves GROUP BY ALL)
SELECT zone, hour, CAST(departures AS BIGINT) AS departures, CAST(arrivals AS BIGINT) AS arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY zone, date_trunc('day', hour) ORDER BY hour) AS BIGINT) AS balance
FROM hours
"""

TRIP_FILE_QUALITY_REPORT_SQL = f"""
WITH ids AS (SELECT DISTINCT TRY_CAST(LocationID AS INTEGER) AS id FROM taxi_zones),
f AS (
  SELECT t.*, {_PICKUP} AS pu_t, {_DROPOFF} AS do_t,
         regexp_extract(source_file, '(\\d{{4}}-\\d{{2}})\\.csv$', 1) AS fm,
         p.id AS pu_id, d.id AS do_id
  FROM taxi_trips t LEFT JOIN ids p ON t.PULocationID = p.id LEFT JOIN ids d ON t.DOLocationID = d.id),
per_file_distinct AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT {_ALL_COLS} FROM taxi_trips) GROUP BY 1)
SELECT f.source_file, count(*) AS rows, count(*) - any_value(pd.n) AS repeated_rows,
       count(*) FILTER (WHERE pu_t IS NULL) AS bad_pickup,
       count(*) FILTER (WHERE pu_t IS NOT NULL AND (fm = '' OR strftime(pu_t, '%Y-%m') <> fm)) AS late_rows,
       count(*) FILTER (WHERE pu_id IS NULL OR do_id IS NULL) AS unknown_zone,
       count(*) FILTER (WHERE total_amount < 0) AS negative_total,
       count(*) FILTER (WHERE fare_amount >= 1000) AS high_fare,
       count(*) FILTER (WHERE trip_distance > 100) AS long_trip,
       count(*) FILTER (WHERE do_t < pu_t) AS dropoff_before_pickup
FROM f JOIN per_file_distinct pd ON f.source_file = pd.source_file
GROUP BY f.source_file
"""

HEAD_ROWS_ORDERED_SQL = f"""
SELECT * FROM taxi_trips
ORDER BY {", ".join(f"{c} NULLS FIRST" for c in HEAD_ORDER)}
LIMIT 10000
"""

_KEY_TEXT = " || '|' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in TRIP_KEY
)


def _keyed_u(seed: int) -> str:
    return f"CAST(('0x' || substr(md5('{seed}|' || {_KEY_TEXT}), 1, 8)) AS UBIGINT) / 4294967296.0"


SAMPLE_TRIPS_SQL = f"""
SELECT source_file, tpep_pickup_datetime, PULocationID, total_amount, {_keyed_u(7)} AS u
FROM taxi_trips WHERE {_keyed_u(7)} < 0.01
"""

RANDOM_SPLIT_TRIPS_SQL = f"""
SELECT CASE WHEN {_keyed_u(12345)} < 0.9 THEN 'train' ELSE 'test' END AS split,
       source_file, tpep_pickup_datetime, total_amount
FROM taxi_trips
"""

REBALANCE_TRIPS_SQL = """
SELECT * FROM taxi_trips
"""
