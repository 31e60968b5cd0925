"""Streaming jobs over arriving trip files: hourly zone counts and removal
of repeated records.

Both keep their progress and state in the query checkpoint, so a restart
resumes with the first unprocessed file and nothing is counted or emitted
twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_timestamp
from quarry.functions.paths import relative_path
from quarry.sources.csv import TRIP_SCHEMA, csv_stream_typed
from quarry.streaming.runner import run_available

TRIP_COLUMNS = [*TRIP_SCHEMA.names, "source_file"]


def trip_file_stream(
    spark: SparkSession, pattern: str, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Headed 18-column trip CSV files under ``pattern`` as a stream, oldest
    file first, with ``source_file`` relative to ``root``. A file with another
    header fails the stream."""
    raw = csv_stream_typed(spark, pattern, TRIP_SCHEMA, with_source=True, files_per_batch=files_per_batch)
    return raw.withColumn("source_file", relative_path(F.col("source_file"), root)).select(*TRIP_COLUMNS)


def zone_hour_counts(trips: DataFrame) -> DataFrame:
    """Trips and fares per pickup zone and pickup hour.

    No watermark: late rows must still count in their own hour, and the
    state is bounded by zones × hours, not by rows.
    """
    pickup = parse_timestamp("tpep_pickup_datetime")
    timed = trips.select("PULocationID", "fare_amount", pickup.alias("pickup_time")).where(
        F.col("pickup_time").isNotNull()
    )
    return timed.groupBy("PULocationID", F.window("pickup_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("fare_amount").alias("fare_sum")
    ).select("PULocationID", F.col("w.start").alias("window_start"), "trips", "fare_sum")


def _write_updates(batch: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one batch's updated keys to a new folder for this attempt.

    A batch replayed after a restart writes the same rows again under a new
    attempt; both copies carry the same batch id and values, so the latest
    row per key is unchanged and nothing is ever overwritten.
    """
    attempt = f"a{uuid.uuid4().hex[:8]}"
    batch.write.mode("errorifexists").parquet(f"{out_dir}/batch={batch_id}/attempt={attempt}")


def read_latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final counts: for each key, the row of the latest batch that updated it
    (a ``max_by`` aggregate, combined map-side)."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("trips", "fare_sum"), F.col("batch")).alias("_last")
    return updates.groupBy("PULocationID", "window_start").agg(latest).select(
        "PULocationID", "window_start", "_last.trips", "_last.fare_sum"
    )


def stream_zone_hour_counts(
    spark: SparkSession,
    pattern: str,
    root: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Run the hourly zone counts over every available trip file; each batch
    writes the keys it updated, and the result is the latest row per key."""
    counts = zone_hour_counts(trip_file_stream(spark, pattern, root, files_per_batch))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: _write_updates(df, out_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query, max_batches)
    return read_latest_counts(spark, out_dir)


def stream_distinct_trips(
    spark: SparkSession,
    pattern: str,
    root: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    max_batches: int | None = None,
) -> DataFrame:
    """Append each distinct trip record (all 19 columns equal, NULLs equal)
    once to a Parquet table, whichever batch it first arrives in.

    The file sink commits each batch exactly once through its metadata log,
    so readers of ``out_dir`` never see a batch twice.
    """
    trips = trip_file_stream(spark, pattern, root, files_per_batch)
    query = (
        trips.dropDuplicates(TRIP_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    run_available(query, max_batches)
    return spark.read.parquet(out_dir)
