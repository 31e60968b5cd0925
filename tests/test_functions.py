"""Small hand-made cases for column functions and relational operators."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions.calendar import date_parts, day_night, days_ago, time_parts, weekend_flag
from quarry.functions.measures import index_ratio, keyed_uniform, outlier_flag, sigma_limits
from quarry.functions.parsing import lower_key, parse_currency, parse_timestamp, year_from_label
from quarry.functions.paths import path_basename, path_segment, source_path, ticker_from_path
from quarry.operators.aggregates import corr_matrix_spearman, corr_pair, exact_summary, summary_stats
from quarry.operators.columns import add_row_id, strip_header_whitespace
from quarry.operators.filters import drop_incomplete, filter_high_fare, filter_long_trip, filter_low_price
from quarry.operators.joins import fits_broadcast, join_map_regions, join_zones, lookup_recode
from quarry.sources.csv import csv_scan_headerless, csv_scan_typed
from quarry.sources.ingest import lake_ingest


def test_source_path_keeps_plus_and_blank(spark, tmp_path):
    folder = tmp_path / "trip data"
    folder.mkdir()
    (folder / "A B+C.csv").write_text("x\n1\n")
    row = spark.read.csv(str(folder), header=True).select(source_path().alias("p")).first()
    assert row["p"].endswith("/trip data/A B+C.csv")
    got = spark.createDataFrame([("trip data/A B+C.csv",)], "p string").select(
        path_basename("p").alias("b"), ticker_from_path("p").alias("t"), path_segment("p", 0).alias("s0"),
        path_segment("p", 5).alias("s5"),
    ).first()
    assert tuple(got) == ("A B+C.csv", "A B+C", "trip data", None)


def test_currency_forms(spark):
    texts = ["$1,234.50", "-$3.00", "", "n/a", "($3.00)", None, "7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_currency("t")).collect()] == [1234.5, -3.0, None, None, None, None, 7.0]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2020, 12, 31),)], "d date")
    parts = date_parts("d")
    row = df.select(parts["day_of_year"].alias("y"), days_ago("d", dt.date(2021, 3, 1)).alias("a")).first()
    assert (row["y"], row["a"]) == (366, 60)


def test_wall_clock_parse_keeps_gap_hour(spark):
    df = spark.createDataFrame([("2019-03-10 02:30:00",), ("junk",), ("2019-02-30 10:15:00",), ("",)], "t string")
    rows = df.select(F.hour(parse_timestamp("t"))).collect()
    assert [r[0] for r in rows] == [2, None, None, None]
    assert df.select(parse_timestamp("t")).schema.fields[0].dataType.typeName() == "timestamp_ntz"


def test_day_night_and_weekend(spark):
    hours = spark.createDataFrame([(7,), (8,), (20,), (21,), (None,)], "h int")
    assert [r[0] for r in hours.select(day_night("h")).collect()] == ["night", "day", "day", "night", "night"]
    days = spark.createDataFrame(
        [(dt.datetime(2019, 1, d),) for d in (4, 5, 6, 7)] + [(None,)], "t timestamp_ntz"
    )
    assert [r[0] for r in days.select(weekend_flag("t")).collect()] == [0, 1, 1, 0, 0]
    parts = time_parts(F.col("t"))
    assert days.select(parts["day_of_week"]).first()[0] == 6


def test_bounds_compare_as_numbers(spark):
    q = spark.createDataFrame([(1.5,), (9.5,), (10.0,), (100.0,), (None,), (float("nan"),)], "open double")
    assert sorted(r[0] for r in filter_low_price(q).collect()) == [1.5, 9.5, 10.0]
    t = spark.createDataFrame([(999.99, 100.0), (1000.0, 100.5)], "fare_amount double, trip_distance double")
    assert [r[0] for r in filter_high_fare(t).collect()] == [1000.0]
    assert [r[1] for r in filter_long_trip(t).collect()] == [100.5]


def test_limits_and_ratios(spark):
    df = spark.createDataFrame([(10.0, 2.0, 3.0, 0.0)], "m double, s double, v double, z double")
    lo, hi = sigma_limits("m", "s")
    row = df.select(lo, hi, outlier_flag("v", lo, hi), index_ratio("m", "z"), index_ratio("m", "s", percent=True)).first()
    assert tuple(row) == (4.0, 16.0, True, None, 500.0)


def test_keyed_draw_matches_definition(spark):
    import hashlib

    df = spark.createDataFrame([("a", None, 1.5)], "x string, y string, z double")
    u = df.select(keyed_uniform(7, ["x", "y", "z"])).first()[0]
    want = int(hashlib.md5(b"7|a||1.5").hexdigest()[:8], 16) / 2**32
    assert u == pytest.approx(want)


def test_header_whitespace_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` a b`:int, `c\t`:int")
    assert strip_header_whitespace(df).columns == ["ab", "c"]
    with pytest.raises(ValueError):
        strip_header_whitespace(spark.createDataFrame([(1, 2)], "`a `:int, ` a`:int"))


def test_zone_join_inner_and_left(spark):
    zones = spark.createDataFrame([("1", "B1", "Z1"), ("2", "B2", "Z2")], "LocationID string, Borough string, Zone string")
    trips = spark.createDataFrame([(1, 2), (1, 9), (None, 2)], "PULocationID int, DOLocationID int")
    assert join_zones(trips, zones, "inner").count() == 1
    left = join_zones(trips, zones, "left")
    assert left.count() == 3 and left.where("DOBorough IS NULL").count() == 1


def test_map_join_keeps_regions_without_data(spark):
    v = spark.createDataFrame([(1, "xland"), (2, "yland")], "order int, region string")
    m = spark.createDataFrame([("Xland", 2.0)], "state string, ratio double").select(lower_key("state").alias("region"), "ratio")
    rows = sorted(tuple(r) for r in join_map_regions(v, m).select("order", "ratio").collect())
    assert rows == [(1, 2.0), (2, None)]


def test_code_lookup_unknown_is_null(spark):
    prices = spark.createDataFrame([("XL",), ("ZZ",)], "state string")
    names = spark.createDataFrame([("XL", "Xland")], "code string, name string")
    rows = dict(lookup_recode(prices, "state", names, name="state_name").collect())
    assert rows == {"XL": "Xland", "ZZ": None}


def test_correlations_small_cases(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (None, 9.0)], "a double, b double")
    row = corr_pair(df, "a", "b").first()
    assert row["n"] == 3 and row["r"] == pytest.approx(0.993399, rel=1e-6)
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "a double, b double")
    assert corr_pair(flat, "a", "b").first()["r"] is None
    ties = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (10.0, 4.0)], "a double, b double")
    r = {(x["col_a"], x["col_b"]): x["r"] for x in corr_matrix_spearman(ties, ["a", "b"]).collect()}
    assert r[("a", "b")] == pytest.approx(0.948683, rel=1e-6) and r[("a", "a")] == pytest.approx(1.0)


def test_summaries_on_small_column(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "x double")
    exact = exact_summary(df, ["x"]).first()
    assert (exact["count"], exact["p25"], exact["p50"], exact["p75"], exact["max"]) == (5, 2.0, 3.0, 4.0, 100.0)
    approx = summary_stats(df, ["x"]).first()
    assert approx["p50"] == 3.0 and approx["stddev"] == pytest.approx((7610 / 4) ** 0.5)
    assert summary_stats(df, ["x"], exact=True).first()["p25"] == 2.0
    empty = spark.createDataFrame([(None,)], "x double")
    row = summary_stats(empty, ["x"]).first()
    assert row["count"] == 0 and row["mean"] is None and row["p50"] is None


def test_drop_incomplete_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (2.0, None)], "x double, y string")
    assert drop_incomplete(df).count() == 1 and drop_incomplete(df, ["x"]).count() == 2


def test_row_ids_with_keys(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert sorted(r["row_id"] for r in add_row_id(df, keys=["k", "v"]).collect()) == ["1|a", "2|b"]


def test_headerless_and_positional_scans(spark, tmp_path):
    f = tmp_path / "h.csv"
    # Made-up price lines; the first line is data, not a header.
    f.write_text("AA,1990,1,100.5\nBB,1991,2,\n")
    rows = csv_scan_headerless(spark, str(f), ["state", "year", "Q", "HPI"]).collect()
    assert [tuple(r) for r in rows] == [("AA", 1990, 1, 100.5), ("BB", 1991, 2, None)]
    g = tmp_path / "p.csv"
    g.write_text("b,a\n1,2\nx,3\n4\n")
    loose = csv_scan_typed(spark, str(g), "a int, b int", check_header=False).collect()
    assert [tuple(r) for r in loose] == [(1, 2), (None, 3), (4, None)]
    with pytest.raises(Exception):
        csv_scan_typed(spark, str(g), "a int, b int", check_header=True).collect()


def test_year_labels(spark):
    df = spark.createDataFrame([("2017 (40)",), ("State",)], "h string")
    assert [r[0] for r in df.select(year_from_label("h")).collect()] == [2017, None]


def test_broadcast_check_bounds_rows_and_bytes(spark):
    df = spark.createDataFrame([(i, "x" * 100, None) for i in range(50)], "id int, `a.b` string, n double")
    assert fits_broadcast(df, max_rows=50)
    assert not fits_broadcast(df, max_rows=49)
    # Each row's JSON text is over 100 bytes, so 50 rows exceed 5,000 bytes.
    assert not fits_broadcast(df, max_rows=50, max_bytes=5_000)
    assert fits_broadcast(df, max_rows=50, max_bytes=10_000)
    assert fits_broadcast(df.limit(0))


def test_landing_resumes_after_a_stop_without_repeats(spark, tmp_path):
    raw = tmp_path / "raw"
    for day, rows in [("2020-01-01", "1,5\n2,50\n"), ("2020-01-02", "3,7\n3,7\n"), ("2020-01-03", "x,8\n")]:
        (raw / day).mkdir(parents=True)
        (raw / day / "X.csv").write_text("v,w\n" + rows)
    pattern = str(raw / "*" / "*.csv")
    dst = str(tmp_path / "lake")

    def land(max_batches=None):
        return lake_ingest(
            spark, pattern, dst, "v int, w int", ["day"],
            derive=lambda df: df.withColumn("day", F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1)),
            files_per_batch=1, max_batches=max_batches,
        )

    # Stopped after the first batch (a batch or two more may finish first).
    assert 2 <= land(max_batches=1).count() <= 5
    rows = sorted(((r["v"], r["w"], str(r["day"])) for r in land().collect()), key=str)
    # The repeated row is kept twice (it is twice in its file); the bad field is NULL.
    assert rows == sorted([(1, 5, "2020-01-01"), (2, 50, "2020-01-01"), (3, 7, "2020-01-02"),
                           (3, 7, "2020-01-02"), (None, 8, "2020-01-03")], key=str)
    assert land().count() == 5
    (raw / "2020-01-04").mkdir()
    (raw / "2020-01-04" / "X.csv").write_text("v,w\n9,9\n")
    assert land().count() == 6


def test_landing_fails_on_a_header_that_does_not_match(spark, tmp_path):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "X.csv").write_text("w,v\n1,2\n")
    with pytest.raises(Exception):
        lake_ingest(spark, str(tmp_path / "raw" / "*.csv"), str(tmp_path / "lake"), "v int, w int")


def test_landing_from_several_paths(spark, tmp_path):
    for name, rows in [("a", "1,2\n"), ("b", "3,4\n5,6\n")]:
        (tmp_path / name).mkdir()
        (tmp_path / name / "f.csv").write_text("v,w\n" + rows)
    paths = [str(tmp_path / "a" / "*.csv"), str(tmp_path / "b" / "*.csv")]
    landed = lake_ingest(spark, paths, str(tmp_path / "lake"), "v int, w int")
    assert sorted((r["v"], r["w"]) for r in landed.collect()) == [(1, 2), (3, 4), (5, 6)]
    assert lake_ingest(spark, paths, str(tmp_path / "lake"), "v int, w int").count() == 3
