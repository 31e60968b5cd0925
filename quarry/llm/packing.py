"""Packing documents into training sequences by concatenating and cutting.

All documents form one long run of ids that is cut into windows of a fixed
length, so only the last window can be short. The run is never put together:
a first pass encodes the documents and counts the ids of each partition, a
running total over those counts (one row per partition) says where each
partition starts in the run, and a second pass cuts every document where its
own part of the run crosses a window boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import Encoder, binary_column, text_slices, vocabulary_path
from quarry.sources.tables import read_table
from quarry.workspace import run_dir

WINDOW = 1024


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ids and where they start among the ids of their partition.

    Ids are little-endian, two bytes each where the vocabulary allows it.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = Encoder.of(vocabulary), 0
        kind = np.uint16 if encoder.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        for batch in text_slices(batches):
            ids, lengths = encoder.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(start + ends - lengths), pa.array(lengths), binary_column(ids.astype(kind), ends)],
                ["doc_id", "part", "part_start", "doc_tokens", "ids"],
            )
            start += int(ends[-1])
            # Freed memory would otherwise stay with the worker, beside the words that it remembers.
            pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.spark_partition_id().alias("part")).mapInArrow(
        encode, f"doc_id {id_type}, part int, part_start long, doc_tokens long, ids binary"
    )


def with_global_start(encoded: DataFrame) -> DataFrame:
    """Adds ``global_start``: the ids before the document in the whole run.

    The broadcast side has one row per partition of the encoding pass.
    """
    totals = encoded.groupBy("part").agg(F.max(F.col("part_start") + F.col("doc_tokens")).alias("ids_in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("ids_in_part").over(before), F.lit(0)).alias("before_part"))
    return encoded.join(F.broadcast(starts), "part").withColumn("global_start", F.col("before_part") + F.col("part_start"))


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW) -> DataFrame:
    """Cuts the run of all documents' ids into sequences of ``window`` ids.

    Returns one row per piece: ``doc_id``, ``start`` (the document's ids before
    the piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (of the
    piece in its sequence) and ``ids`` (unsigned 32-bit little-endian). A
    document that crosses a window boundary has a piece on either side of it.

    Every document ends with the end id, so null and empty texts give one
    piece of one id. Rows with equal or null ``doc_id`` are packed each on its
    own; other columns are ignored; an empty table gives an empty result.
    The encoded ids are written once under the session's shared folder, so a
    lost executor never changes where a document lies.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "packing")
    encode_documents(docs, vocabulary).write.option("compression", "zstd").parquet(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths, begin = (batch.column(c).to_numpy() for c in ("doc_tokens", "global_start"))
            data = b"".join(batch.column("ids").to_pylist())
            ids = np.frombuffer(data, np.uint16 if len(data) == 2 * lengths.sum() else np.uint32).astype(np.uint32)
            first = begin // window
            pieces = (begin + lengths - 1) // window - first + 1
            doc = np.repeat(np.arange(len(lengths)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[doc] + nth
            left = np.maximum(sequence * window, begin[doc])
            right = np.minimum((sequence + 1) * window, (begin + lengths)[doc])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (left - begin[doc], right - left, lengths[doc], sequence, left - sequence * window)), binary_column(ids, np.cumsum(right - left))],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    placed = with_global_start(spark.read.parquet(folder)).select("doc_id", "doc_tokens", "global_start", "ids")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``ids``, ``doc_ids``.

    A sequence gathers at most one window of ids.
    """
    part = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(part.alias("p")).select(
        "sequence_id",
        F.aggregate("p", F.lit(b""), lambda run, x: F.concat(run, x["ids"])).alias("ids"),
        F.col("p.doc_id").alias("doc_ids"),
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """The packing of ``docs`` with a CRC-32 of each piece instead of its ids."""
    pieces = pack_documents(docs, vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Packs all documents into sequences of 1024 ids; one row per piece."""
    return packed_pieces(read_table(spark, base_dir, "documents"))
