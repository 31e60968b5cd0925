"""CSV scans: all-text, inferred, declared (with header checking), by file
name, headerless and line-by-line, plus the layouts' declared schemas.

Declared schemas skip the inference pass over the data and bind fields by
header name check (or by position when checking is off). Fields that do not
convert become NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.paths import source_path

# Daily adjusted quotes, one headed file per symbol.
QUOTE_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adjusted_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("dividend_amount", T.DoubleType()),
        T.StructField("split_coefficient", T.DoubleType()),
    ]
)

# Monthly trip records in the 18-column layout; times stay text until parsed.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.StringType()),
        T.StructField("tpep_dropoff_datetime", T.StringType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RateCodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)

# The older 11-column trip extract, where money is text.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("pickup_datetime", T.StringType()),
        T.StructField("dropoff_datetime", T.StringType()),
        T.StructField("pu_loc_id", T.IntegerType()),
        T.StructField("do_loc_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.StringType()),
        T.StructField("tip_amount", T.StringType()),
        T.StructField("total_amount", T.StringType()),
        T.StructField("last_dropoff_datetime", T.StringType()),
        T.StructField("last_do_loc_id", T.IntegerType()),
    ]
)

# Headerless quarterly house price index.
HOUSE_PRICE_SCHEMA = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("Q", T.IntegerType()),
        T.StructField("HPI", T.DoubleType()),
    ]
)


# An unquoted empty field is NULL while a quoted empty field ("") is empty
# text, so both survive a round trip through CSV. The marker below is what
# the parser reports for an unquoted empty field.
EMPTY_IS_NULL = {"nullValue": "\\N", "emptyValue": ""}


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def csv_scan_strings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed CSV with every column as text and names from the header."""
    return spark.read.csv(_paths(paths), header=True)


def csv_scan_inferred(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed CSV, inferring column types (one extra pass over the data)."""
    return spark.read.csv(_paths(paths), header=True, inferSchema=True)


def csv_scan_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    check_header: bool = True,
    with_source: bool = False,
) -> DataFrame:
    """Headed CSV with a declared schema.

    With ``check_header`` a file whose header names differ from the schema
    fails the job; without it fields bind by position. Unconvertible fields
    are NULL and short rows pad with NULL. ``with_source`` adds
    ``source_file``, the decoded path each row came from.
    """
    df = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        # With pruning, only the columns that a query reads would be checked.
        .option("columnPruning", not check_header)
        .option("mode", "PERMISSIVE")
        .options(**EMPTY_IS_NULL)
        .csv(_paths(paths))
    )
    if with_source:
        df = df.withColumn("source_file", source_path())
    return df


def csv_stream_typed(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType,
    check_header: bool = True,
    with_source: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """:func:`csv_scan_typed` as a stream of the files under ``paths``
    (one stream per path or glob), oldest file first."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("columnPruning", not check_header)
        .option("mode", "PERMISSIVE")
        .option("latestFirst", False)
        .options(**EMPTY_IS_NULL)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    streams = [reader.csv(p) for p in _paths(paths)]
    if with_source:
        # The file metadata column exists per source, so it is taken before the union.
        streams = [s.withColumn("source_file", source_path()) for s in streams]
    df = streams[0]
    for more in streams[1:]:
        df = df.unionByName(more)
    return df


def trip_file_glob(root: str, service: str, year: int, months: Sequence[int], folder: str = "trip data") -> str:
    """A glob naming only the chosen monthly files, e.g. months 1-3 of 2019.

    The file system lists just these names, so other months are neither
    listed nor read.
    """
    names = ",".join(f"{service}_tripdata_{year}-{m:02d}.csv" for m in months)
    return f"{root.rstrip('/')}/{folder}/{{{names}}}"


def csv_scan_glob(
    spark: SparkSession,
    root: str,
    service: str,
    year: int,
    months: Sequence[int],
    schema: T.StructType = TRIP_SCHEMA,
    check_header: bool = True,
) -> DataFrame:
    """Trip files of the chosen service, year and months, with their source."""
    return csv_scan_typed(
        spark, trip_file_glob(root, service, year, months), schema, check_header, with_source=True
    )


def csv_scan_headerless(
    spark: SparkSession,
    paths: str | Sequence[str],
    names: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """CSV without a header line, columns named by position.

    With ``schema`` the types are declared; otherwise they are inferred and
    the columns renamed to ``names``. The first line is always data.
    """
    if schema is not None:
        df = spark.read.schema(schema).csv(_paths(paths), header=False)
        return df.toDF(*names) if names else df
    df = spark.read.csv(_paths(paths), header=False, inferSchema=True)
    return df.toDF(*names) if names else df


def text_scan(spark: SparkSession, paths: str | Sequence[str], with_source: bool = True) -> DataFrame:
    """One row per line of text, line endings removed, with its source file."""
    df = spark.read.text(_paths(paths))
    if with_source:
        df = df.select(source_path().alias("source_file"), F.col("value"))
    return df
