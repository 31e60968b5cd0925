"""CSV files keep every text as it is, and headers are checked in full."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from quarry.functions.parsing import parse_currency, parse_timestamp
from quarry.plans import quotes, trips
from quarry.sources.csv import csv_scan_typed


def test_wrong_header_fails_whatever_is_read(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,wrong\n1,2\n")
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())])
    df = csv_scan_typed(spark, str(tmp_path / "t.csv"), schema)
    for read in (df, df.select("a")):
        with pytest.raises(Exception, match="(?i)header"):
            read.collect()
    with pytest.raises(Exception, match="(?i)header"):
        df.count()


def test_trailing_newline_is_no_number_or_time(spark):
    df = spark.createDataFrame([("1.5\n", "2019-01-01 10:00:00\n")], "m string, t string")
    assert tuple(df.select(parse_currency("m"), parse_timestamp("t")).first()) == (None, None)


@pytest.mark.parametrize("job, table", [
    (quotes.filter_low_open, "quotes"),
    (quotes.filter_up_days, "quotes"),
    (trips.filter_high_fare, "taxi_trips"),
    (trips.filter_long_trip, "taxi_trips"),
    (trips.head_rows_ordered, "taxi_trips"),
    (trips.rebalance_trips, "taxi_trips"),
    (trips.csv_single_file_export, "taxi_trips"),
])
def test_all_columns_are_kept(spark, sf001, job, table):
    assert set(job(spark, sf001).columns) == set(spark.read.parquet(f"{sf001}/{table}.parquet").columns)
