"""Landing jobs: raw CSV downloads into typed, partitioned Parquet tables.

Each file landing reads with a declared schema (header checked), keeps the
path each row came from, derives what the file name says, and appends to
the table through Structured Streaming's file sink, run over the files
available now. The stream's checkpoint (``_landing`` inside the table
folder, which readers skip) records which files are done, and the sink's
log records which batches are committed, so a run stopped part way resumes
with the first unlanded file, a re-run lands only new files, and no row is
ever added twice. Nothing already written is replaced or removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_currency, parse_timestamp
from quarry.functions.paths import (
    download_day_from_path,
    file_month_from_path,
    service_from_path,
    ticker_from_path,
)
from quarry.sources.csv import QUOTE_SCHEMA, TRIP_SCHEMA, csv_scan_typed, csv_stream_typed
from quarry.sources.sinks import write_parquet
from quarry.streaming.runner import run_available

QUOTE_COLUMNS = ["ticker", "download_day", *QUOTE_SCHEMA.names]
# Folder inside a landed table holding its stream checkpoint.
LANDING_CHECKPOINT = "_landing"
TRIP_VALUE_COLUMNS = [
    "VendorID",
    "passenger_count",
    "trip_distance",
    "RateCodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]
TRIP_LANDED_COLUMNS = [
    "VendorID",
    "pickup_time",
    "dropoff_time",
    *TRIP_VALUE_COLUMNS[1:],
    "service",
    "file_month",
]


def land_stream(
    rows: DataFrame,
    dst: str,
    partition_by: Sequence[str] = (),
    max_batches: int | None = None,
) -> DataFrame:
    """Append a stream of file rows to the Parquet table at ``dst`` and
    return the table.

    Runs over the files available now; ``max_batches`` stops part way, as
    a crash would. Starting again with the same ``dst`` resumes.
    """
    writer = rows.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = (
        writer.option("checkpointLocation", f"{dst.rstrip('/')}/{LANDING_CHECKPOINT}")
        .trigger(availableNow=True)
        .start(dst)
    )
    run_available(query, max_batches)
    return rows.sparkSession.read.parquet(dst)


def lake_ingest(
    spark: SparkSession,
    src: str | Sequence[str],
    dst: str,
    schema,
    partition_by: Sequence[str] = (),
    derive=None,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Land a folder of raw headed CSV files as Parquet, keeping each row's
    source file.

    Reads with ``schema`` (header checked), adds ``source_file``, applies
    ``derive`` (a function of the DataFrame, e.g. columns from the file
    name) and appends partitioned by ``partition_by``; restartable as
    described for this module.
    """
    raw = csv_stream_typed(spark, src, schema, check_header=True, with_source=True, files_per_batch=files_per_batch)
    out = derive(raw) if derive is not None else raw
    return land_stream(out, dst, partition_by, max_batches)


def quote_rows(raw: DataFrame) -> DataFrame:
    """Quote rows tagged with ticker and download day from their file path."""
    return raw.select(
        ticker_from_path("source_file").alias("ticker"),
        download_day_from_path("source_file").alias("download_day"),
        *QUOTE_SCHEMA.names,
    )


def typed_quotes(spark: SparkSession, paths: str | Sequence[str], check_header: bool = True) -> DataFrame:
    """Quote files read with the nine-column schema, tagged with ticker and
    download day from each file's path."""
    return quote_rows(csv_scan_typed(spark, paths, QUOTE_SCHEMA, check_header=check_header, with_source=True))


def land_quotes(
    spark: SparkSession,
    paths: str | Sequence[str],
    dst: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Land quote CSV files as Parquet partitioned by download day."""
    raw = csv_stream_typed(spark, paths, QUOTE_SCHEMA, with_source=True, files_per_batch=files_per_batch)
    return land_stream(quote_rows(raw), dst, ["download_day"], max_batches).select(*QUOTE_COLUMNS)


def trip_rows(raw: DataFrame) -> DataFrame:
    """Trip rows with times parsed as wall-clock ``timestamp_ntz``, service
    and file month from the file name, and the source file kept."""
    return raw.select(
        F.col("VendorID"),
        parse_timestamp("tpep_pickup_datetime").alias("pickup_time"),
        parse_timestamp("tpep_dropoff_datetime").alias("dropoff_time"),
        *TRIP_VALUE_COLUMNS[1:],
        service_from_path("source_file").alias("service"),
        file_month_from_path("source_file").alias("file_month"),
        F.col("source_file"),
    )


def typed_trips(spark: SparkSession, paths: str | Sequence[str], check_header: bool = True) -> DataFrame:
    """Trip files read with the 18-column schema, as :func:`trip_rows`."""
    return trip_rows(csv_scan_typed(spark, paths, TRIP_SCHEMA, check_header=check_header, with_source=True))


def land_trips(
    spark: SparkSession,
    paths: str | Sequence[str],
    dst: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Land trip CSV files as Parquet partitioned by service and file month.

    Rows whose pickup falls outside their file's month stay with that file.
    """
    raw = csv_stream_typed(spark, paths, TRIP_SCHEMA, with_source=True, files_per_batch=files_per_batch)
    return land_stream(trip_rows(raw), dst, ["service", "file_month"], max_batches)


def typed_extract(extract: DataFrame) -> DataFrame:
    """The 11-column extract with money as numbers and times as timestamps."""
    return extract.select(
        parse_timestamp("pickup_datetime").alias("pickup_time"),
        parse_timestamp("dropoff_datetime").alias("dropoff_time"),
        "pu_loc_id",
        "do_loc_id",
        "passenger_count",
        "trip_distance",
        parse_currency("fare_amount").alias("fare_amount"),
        parse_currency("tip_amount").alias("tip_amount"),
        parse_currency("total_amount").alias("total_amount"),
        parse_timestamp("last_dropoff_datetime").alias("last_dropoff_time"),
        "last_do_loc_id",
        file_month_from_path("source_file").alias("file_month"),
    )


def land_extract(extract: DataFrame, dst: str) -> DataFrame:
    """Write the typed extract as a new Parquet table partitioned by file
    month (an existing ``dst`` is refused)."""
    write_parquet(typed_extract(extract), dst, ["file_month"])
    return extract.sparkSession.read.parquet(dst)
