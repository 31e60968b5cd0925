"""Turns raw documents into packed training sequences.

Each stage reads what the one before kept, as Parquet, and leaves the columns
of ``documents`` as they are; the last one returns the packed pieces with their
ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import exact_dedup, mixing, near_dedup, packing, quality
from quarry.llm.tokens import vocabulary_path
from quarry.sources.tables import read_table
from quarry.workspace import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops what the quality rules reject, with cutoffs from ``labels``."""
    return quality.good_documents(docs, read_table(spark, base_dir, "labels"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops exact copies."""
    return exact_dedup.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops near copies."""
    return near_dedup.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeats and thins out documents until sources have their target weights."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Packs the documents into training sequences, with a CRC-32 of each piece."""
    return packing.pack_documents(docs, vocabulary_path()).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality rules", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_version),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
