"""Trip jobs against their DuckDB statements at sf0.01, plus their laws."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.aggregates import grouped_medians
from quarry.operators.columns import add_row_id
from quarry.plans import trips as T
from tests.frames import assert_same_rows

CASES = [
    (T.trip_time_parts, T.TRIP_TIME_PARTS_SQL),
    (T.trip_time_bins, T.TRIP_TIME_BINS_SQL),
    (T.parse_currency, T.PARSE_CURRENCY_SQL),
    (T.trip_extract_ingest, T.TRIP_EXTRACT_INGEST_SQL),
    (T.trip_extract_gap_to_previous, T.TRIP_EXTRACT_GAP_TO_PREVIOUS_SQL),
    (T.filter_high_fare, T.FILTER_HIGH_FARE_SQL),
    (T.filter_long_trip, T.FILTER_LONG_TRIP_SQL),
    (T.trip_screen_export, T.TRIP_SCREEN_EXPORT_SQL),
    (T.csv_single_file_export, T.CSV_SINGLE_FILE_EXPORT_SQL),
    (T.drop_incomplete_trips, T.DROP_INCOMPLETE_TRIPS_SQL),
    (T.trips_with_zones, T.TRIPS_WITH_ZONES_SQL),
    (T.distinct_pickup_boroughs, T.DISTINCT_PICKUP_BOROUGHS_SQL),
    (T.corr_total_passengers, T.CORR_TOTAL_PASSENGERS_SQL),
    (T.trip_correlations, T.TRIP_CORRELATIONS_SQL),
    (T.trip_rank_correlations, T.TRIP_RANK_CORRELATIONS_SQL),
    (T.trip_summary_exact, T.TRIP_SUMMARY_EXACT_SQL),
    (T.zone_hour_demand, T.ZONE_HOUR_DEMAND_SQL),
    (T.monthly_trip_revenue, T.MONTHLY_TRIP_REVENUE_SQL),
    (T.route_travel_times, T.ROUTE_TRAVEL_TIMES_SQL),
    (T.trip_file_quality_report, T.TRIP_FILE_QUALITY_REPORT_SQL),
    (T.head_rows_ordered, T.HEAD_ROWS_ORDERED_SQL),
    (T.sample_trips, T.SAMPLE_TRIPS_SQL),
    (T.random_split_trips, T.RANDOM_SPLIT_TRIPS_SQL),
    (T.rebalance_trips, T.REBALANCE_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def _rank_ok(values, q, v, tol=0.01):
    """``v`` is a value whose rank lies within ``tol·n`` of ceil(q·n)."""
    n = len(values)
    target = math.ceil(q * n)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    return v in values and lo - tol * n <= target <= hi + tol * n


def test_profile_quartiles_within_rank_error(spark, sf001, duck):
    rows = {r["column"]: r for r in T.trip_profile_summary(spark, sf001).collect()}
    assert len(rows) == 15
    for col in ("trip_distance", "fare_amount", "passenger_count"):
        values = [v for (v,) in duck.execute(f"SELECT CAST({col} AS DOUBLE) FROM taxi_trips WHERE {col} IS NOT NULL").fetchall()]
        r = rows[col]
        assert r["count"] == len(values)
        assert r["min"] == min(values) and r["max"] == max(values)
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(values, q, r[name]), (col, name)


def test_fare_quantiles_by_zone_within_rank_error(spark, sf001, duck):
    got = T.approx_fare_quantiles_by_zone(spark, sf001).collect()
    fares = {}
    for zone, fare in duck.execute("SELECT PULocationID, fare_amount FROM taxi_trips WHERE fare_amount IS NOT NULL").fetchall():
        fares.setdefault(zone, []).append(fare)
    assert {r["PULocationID"] for r in got} == set(fares)
    for r in got:
        vals = fares[r["PULocationID"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50"]) and _rank_ok(vals, 0.9, r["p90"])


def test_trip_ids_unique_and_independent_of_partitioning(spark, sf001):
    ids = T.add_trip_id(spark, sf001)
    n = spark.read.parquet(f"{sf001}/taxi_trips.parquet").count()
    assert ids.count() == n
    assert ids.select("trip_id").distinct().count() == n
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    a = {r[0] for r in add_row_id(trips, name="i").select("i").collect()}
    b = {r[0] for r in add_row_id(trips.repartition(7).orderBy(F.rand(3)), name="i").select("i").collect()}
    assert a == b


def test_row_ids_for_copies_spread_over_chunks(spark):
    # 2,500 identical rows (a hot group), exactly 1,000 copies of another (the
    # largest group expanded in place) and one single row, with chunks of
    # 1,000 copies.
    rows = [(1, "x")] * 2500 + [(3, "y")] * 1000 + [(2, None)]
    df = spark.createDataFrame(rows, "a int, b string")
    ids = add_row_id(df, name="i", chunk=1000)
    assert ids.count() == 3501 and ids.select("i").distinct().count() == 3501
    per_row = dict(ids.groupBy("a").count().collect())
    assert per_row == {1: 2500, 3: 1000, 2: 1}
    again = add_row_id(df.repartition(5), name="i", chunk=1000)
    assert {r[0] for r in ids.select("i").collect()} == {r[0] for r in again.select("i").collect()}


def test_sample_is_nested_and_split_complete(spark, sf001):
    from quarry.operators.sampling import sample_fraction

    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    big = {tuple(r) for r in sample_fraction(trips, 0.05, 7, T.TRIP_KEY).select(*T.TRIP_KEY).collect()}
    little = {tuple(r) for r in sample_fraction(trips, 0.01, 7, T.TRIP_KEY).select(*T.TRIP_KEY).collect()}
    assert little <= big
    split = T.random_split_trips(spark, sf001)
    counts = dict(split.groupBy("split").count().collect())
    assert sum(counts.values()) == trips.count()
    assert 0.85 < counts["train"] / trips.count() < 0.95


def test_rebalance_spreads_rows_evenly(spark, sf001):
    df = T.rebalance_trips(spark, sf001, n=64)
    sizes = [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]
    assert df.rdd.getNumPartitions() == 64
    assert max(sizes) - min(sizes) <= 1


def test_medians_of_many_groups_with_a_hot_one(spark):
    draw = random.Random(2)
    rows = [(1 if i % 3 == 0 else draw.randrange(400), draw.choice([None, float("nan"), draw.gauss(0, 1e3), draw.gauss(0, 1), round(draw.random(), 1)])) for i in range(9_000)]
    rows += [(None, 3.0), (None, -1.0), (-1, None), (-2, float("inf")), (-2, float("-inf")), (-2, 0.0)]
    found = grouped_medians(spark.createDataFrame(rows, "key int, x double").repartition(5), ["key"], {"middle": F.col("x"), "twice": 2 * F.col("x")})
    groups = {}
    for key, x in rows:
        groups.setdefault(key, []).extend([] if x is None or math.isnan(x) else [x])
    expected = {k: (sorted(v)[(len(v) - 1) // 2] if v else None, len(v)) for k, v in groups.items()}
    rows = found.collect()
    assert {r["key"]: (r["middle"], r["n_middle"]) for r in rows} == expected
    assert all(r["twice"] == (None if r["middle"] is None else 2 * r["middle"]) for r in rows)
