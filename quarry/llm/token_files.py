"""Binary files of token ids in patched frame-of-reference blocks.

Ids are stored in blocks of 1024. A block keeps its smallest id, the other
ids as differences to it in as many bits as the chosen percentile of them
needs, and the few larger differences in a list of exceptions. An index of
block starts lets a reader fetch any range of ids without the rest.

File layout, little-endian: magic; blocks; then, for the documents in order,
ids (int64), null flags (uint8) and ends (int64, ids up to and with the
document); block starts (int64, one more than blocks); counts of ids,
documents and blocks (int64); magic. A block: smallest id (uint32), bits
(uint16), exceptions (uint16), packed differences, exception positions
(uint16) and exception differences (uint32).
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import Encoder, binary_column, text_slices, vocabulary_path
from quarry.sources.tables import read_table
from quarry.workspace import run_dir

MAGIC = b"PFORIDS1"
BLOCK = 1024
LANES = BLOCK // 64
#: Share of a block's differences that must fit its bit width.
PERCENTILE = 0.95
#: Blocks read at once when a file is read in order (4 MB of ids).
READ_BLOCKS = 1024


def pack_bits(values: np.ndarray, bits: int) -> np.ndarray:
    """Rows of 1024 values below ``2**bits`` as rows of ``16 * bits`` words.

    Sixteen lanes are packed side by side, so each step shifts whole rows.
    """
    lanes = values.reshape(-1, 64, LANES).astype(np.uint64)
    out = np.zeros((len(lanes), bits, LANES), np.uint64)
    for i in range(64 if bits else 0):
        word, shift = divmod(i * bits, 64)
        out[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + bits > 64:
            out[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return out.reshape(len(lanes), -1)


def unpack_bits(words: np.ndarray, bits: int) -> np.ndarray:
    """The rows of 1024 values that :func:`pack_bits` packed."""
    words = words.reshape(len(words), bits, LANES)
    out = np.zeros((len(words), 64, LANES), np.uint64)
    for i in range(64 if bits else 0):
        word, shift = divmod(i * bits, 64)
        out[:, i] = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            out[:, i] |= words[:, word + 1] << np.uint64(64 - shift)
    return (out & np.uint64((1 << bits) - 1)).reshape(len(words), BLOCK).astype(np.uint32)


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids``, whose count is a multiple of the block length."""
    ids = ids.reshape(-1, BLOCK)
    least = ids.min(axis=1)
    rest = ids - least[:, None]
    at = int(PERCENTILE * (BLOCK - 1))
    bits = np.frexp(np.partition(rest, at, axis=1)[:, at].astype(np.float64))[1]
    blocks = [b""] * len(ids)
    for width in np.unique(bits):
        rows = np.flatnonzero(bits == width)
        large = (rest[rows].astype(np.uint64) >> np.uint64(width)) != 0
        packed = pack_bits(np.where(large, 0, rest[rows]), int(width))
        for row, words, over in zip(rows, packed, large):
            at_block = np.flatnonzero(over)
            blocks[row] = b"".join((struct.pack("<IHH", least[row], width, len(at_block)), words.tobytes(), at_block.astype("<u2").tobytes(), rest[row][at_block].astype("<u4").tobytes()))
    return blocks


def decode_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """All ids of the blocks that begin at ``starts`` in ``data``."""
    heads = [struct.unpack_from("<IHH", data, s) for s in starts]
    bits = np.array([h[1] for h in heads])
    out = np.empty((len(heads), BLOCK), np.uint32)
    for width in np.unique(bits):
        rows = np.flatnonzero(bits == width)
        words = np.stack([np.frombuffer(data, "<u8", LANES * width, starts[r] + 8) for r in rows])
        out[rows] = unpack_bits(words, int(width))
    for row, (least, width, extra) in enumerate(heads):
        if extra:
            at = starts[row] + 8 + 8 * LANES * width
            out[row, np.frombuffer(data, "<u2", extra, at)] = np.frombuffer(data, "<u4", extra, at + 2 * extra)
        out[row] += np.uint32(least)
    return out.reshape(-1)


class TokenWriter:
    """Writes documents' ids to one file, holding less than a slice of them."""

    def __init__(self, sink):
        self.sink, self.at, self.starts, self.rest = sink, len(MAGIC), [], np.empty(0, np.uint32)
        self.docs: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        sink.write(MAGIC)

    def _put(self, ids: np.ndarray) -> None:
        for block in encode_blocks(ids) if len(ids) else []:
            self.starts.append(self.at)
            self.at += len(block)
            self.sink.write(block)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.append(np.stack([doc_ids.fill_null(0).to_numpy().astype(np.int64), doc_ids.is_null().to_numpy(zero_copy_only=False)]))
        self.lengths.append(lengths)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        self._put(ids[:whole])
        self.rest = ids[whole:]

    def close(self) -> tuple[int, int]:
        """Writes the last block and the indexes; returns documents and ids."""
        lengths = np.concatenate([np.empty(0, np.int64), *self.lengths])
        if len(self.rest):
            self._put(np.pad(self.rest, (0, BLOCK - len(self.rest)), mode="edge"))
        docs = np.concatenate([np.empty((2, 0), np.int64), *self.docs], axis=1)
        for part in (docs[0].astype("<i8"), docs[1].astype("u1"), np.cumsum(lengths).astype("<i8"), np.array([*self.starts, self.at], "<i8")):
            self.sink.write(part.tobytes())
        self.sink.write(struct.pack("<qqq", lengths.sum(), len(lengths), len(self.starts)) + MAGIC)
        return len(lengths), int(lengths.sum())


class TokenFile:
    """Reads a file of token ids: whole documents in order, or any id range."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        tail = self._read(size - 32, 32)
        if tail[24:] != MAGIC or self._read(0, 8) != MAGIC:
            raise ValueError("not a file of token ids, or cut short")
        self.n_ids, self.n_docs, self.n_blocks = struct.unpack("<qqq", tail[:24])
        index = self._read(at := size - 32 - 17 * self.n_docs - 8 * (self.n_blocks + 1), size - 32 - at)
        self.doc_ids = np.frombuffer(index, "<i8", self.n_docs)
        self.nulls = np.frombuffer(index, "u1", self.n_docs, 8 * self.n_docs).astype(bool)
        self.ends = np.frombuffer(index, "<i8", self.n_docs, 9 * self.n_docs)
        self.starts = np.frombuffer(index, "<i8", self.n_blocks + 1, 17 * self.n_docs)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``, from the blocks that hold them alone."""
        if stop <= start:
            return np.empty(0, np.uint32)
        a, b = start // BLOCK, -(-stop // BLOCK)
        data = self._read(self.starts[a], self.starts[b] - self.starts[a])
        return decode_blocks(data, self.starts[a:b] - self.starts[a])[start - a * BLOCK : stop - a * BLOCK]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Groups of whole documents: first, one past the last, all their ids."""
        first, group = 0, self.ends // (READ_BLOCKS * BLOCK)
        for last in [*(np.flatnonzero(np.diff(group)) + 1), self.n_docs]:
            if last > first:
                yield first, last, self.ids(self.ends[first - 1] if first else 0, self.ends[last - 1])
            first = last


def write_token_files(docs: DataFrame, vocabulary: str, folder: str) -> DataFrame:
    """Encodes ``docs`` and writes their ids in ascending ``doc_id`` order.

    Each partition of the sorted table becomes one file in ``folder``. Returns
    the list of files: ``part`` (their order), ``path``, ``n_docs``, ``n_ids``
    and ``start`` (ids in the files before). A repeated attempt of a task
    writes a file of its own, and the list names that of the attempt that
    counted, so lost executors leave unlisted files at most.

    Every document ends with the end id; null texts count as empty. A null
    ``doc_id`` sorts first; equal ones stay apart, next to each other. An
    empty table gives an empty list.
    """
    spark = docs.sparkSession
    files = f"{folder}/files"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, part = Encoder.of(vocabulary), None, 0
        for batch in text_slices(batches):
            if writer is None:
                part = batch.column("part")[0].as_py()
                path = f"{files}/{part:06d}-{uuid.uuid4().hex[:12]}.ids"
                system, local = fs.FileSystem.from_uri(path)
                system.create_dir(local.rpartition("/")[0])
                writer = TokenWriter(sink := system.open_output_stream(local))
            writer.add(batch.column("doc_id"), *encoder.encode(batch.column("text")))
        if writer:
            n_docs, n_ids = writer.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(write, "part int, path string, n_docs long, n_ids long").write.parquet(f"{folder}/list")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/list").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """The documents in ``files``: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds unsigned
    32-bit little-endian values.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            system, local = fs.FileSystem.from_uri(row["path"])
            with system.open_input_file(local) as source:
                file = TokenFile(source)
                begins = np.concatenate([[0], file.ends[:-1]])
                for a, b, ids in file.documents():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(file.doc_ids[a:b], mask=file.nulls[a:b]), pa.array(row["start"] + begins[a:b]), pa.array(file.ends[a:b] - begins[a:b]), binary_column(ids, file.ends[a:b] - begins[a])],
                        ["doc_id", "start", "n_tokens", "ids"],
                    )

    tasks = max(files.count(), 1)
    return files.select("path", "start").repartition(tasks).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents to token files and reads back a digest of each."""
    files = write_token_files(read_table(spark, base_dir, "documents"), vocabulary_path(), run_dir(spark, "token-files"))
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
