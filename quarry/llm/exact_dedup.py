"""Exact de-duplication with streaming state that lives on disk.

Documents are the same when their texts are equal without white space. A
stream reads their digests and keeps, for every digest ever seen, how many
documents have it and which one stays, with the file that holds its text. The
state sits in RocksDB, never expires and takes in later files where the last
run stopped. Wherever a digest was seen twice, the full texts are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.sources.tables import read_table
from quarry.workspace import run_dir

WHITE_SPACE = " \t\n\x0b\f\r"
#: Tasks that compare the texts of one group of copies.
SPREAD = 64
#: Without preallocation a small state does not take 4 MB per partition.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def without_white_space(text: Column) -> Column:
    """``text`` without blanks, tabs, line and page breaks; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest``, ``n_chars`` of the original text and its file."""
    return docs.select(
        "doc_id",
        F.unhex(F.sha2(without_white_space(F.col("text")), 256)).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.input_file_name().alias("file"),
    )


def update_seen(spark: SparkSession, folder: str, schema, state: str) -> DataFrame:
    """Adds the digest files in ``folder`` to the state in ``state``.

    Files that the state has already taken in are skipped. Returns the whole
    state: ``digest``, ``keep_id``, ``keep_file`` and ``group_size``.
    """
    session = spark.newSession()
    for key, value in {**STATE_CONF, "spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}.items():
        session.conf.set(key, value)
    best = F.min(F.struct((-F.col("n_chars")).alias("less"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "file"))
    seen = session.readStream.schema(schema).parquet(folder).groupBy("digest").agg(best.alias("best"), F.count("*").alias("n"))
    query = seen.writeStream.outputMode("update").format("noop").option("checkpointLocation", state).trigger(availableNow=True).start()
    query.awaitTermination()
    kept = session.read.format("statestore").load(state)
    best_field, count_field = kept.schema["value"].dataType.names
    return kept.select("key.digest", F.col(f"value.{best_field}.doc_id").alias("keep_id"), F.col(f"value.{best_field}.file").alias("keep_file"), F.col(f"value.{count_field}").alias("group_size"))


def check_texts(docs: DataFrame, repeated: DataFrame) -> None:
    """Fails if documents with one of the ``repeated`` digests differ in text.

    A large group of copies is compared in parts: all texts are equal when the
    least and the greatest are.
    """
    salted = repeated.select("digest", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    text = without_white_space(F.col("text"))
    texts = docs.select(text.alias("text"), F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(SPREAD)).cast("int").alias("part"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).join(salted, ["digest", "part"], "left_semi")
    ends = texts.groupBy("digest", "part").agg(F.min("text").alias("least"), F.max("text").alias("most"))
    ends = ends.groupBy("digest").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    if not ends.where("least != most").isEmpty():
        raise ValueError("two different texts have the same SHA-256 digest")


def exact_groups(docs: DataFrame) -> DataFrame:
    """The group of equal documents that each row of ``docs`` belongs to.

    Returns a row per document: ``doc_id``, ``keep_id`` (the document that
    stays: the one with the longest original text, then the least ``doc_id``),
    ``group_size``, ``kept`` and ``digest``. Null texts equal empty ones. A
    null ``doc_id`` stays only in a group without others. Rows that repeat a
    ``doc_id`` and its text are all kept or all dropped.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "seen-digests")
    digests(docs).write.parquet(f"{folder}/digests")
    rows = spark.read.parquet(f"{folder}/digests")
    seen = update_seen(spark, f"{folder}/digests", rows.schema, f"{folder}/state")
    seen.write.parquet(f"{folder}/groups")
    seen = spark.read.schema(seen.schema).parquet(f"{folder}/groups")
    check_texts(docs, seen.where("group_size > 1"))
    return rows.join(seen, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of equal documents, repeated rows
    included.

    Where several rows share a ``doc_id`` or have none, the digests of their
    texts tell them apart, so each different text stays once.
    """
    groups = stored(exact_groups(docs).select("doc_id", "digest", "kept"), "text-groups")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n_rows"), F.count_if("kept").alias("n_kept"))
    ids = stored(ids.where("n_rows > 1 OR n_kept = 0"), "copies")
    single = docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")
    shared = ids.where("n_kept > 0").select(F.col("doc_id").alias("shared_id"))
    if shared.isEmpty():
        return single
    kept = groups.where("kept").join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left_semi")
    kept = kept.select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("keep_digest"))
    digest = F.unhex(F.sha2(without_white_space(docs["text"]), 256))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), digest.alias("digest"))
    same = F.col("row.doc_id").eqNullSafe(F.col("keep_id")) & (F.col("digest") == F.col("keep_digest"))
    longest = F.max_by("row", F.coalesce(F.length("row.text"), F.lit(0)))
    return single.unionByName(rows.join(kept, same, "left_semi").groupBy("digest").agg(longest.alias("row")).select("row.*"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the group of equal texts they belong to."""
    groups = exact_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
