"""Documents linked by near-equal text: an exact Jaccard join on word shingles.

A document is the set of its runs of five words. Two linked sets share most of
their shingles, so they must also share one near the front of any common order,
and only the front has to be indexed. The order here puts shingles first that
no other document has, which need no index, and rare ones next. A rare shingle
is indexed by itself. Where a document has too few rare ones, its front is
extended and neighbouring pairs of frequent shingles are indexed instead: with
at most a quarter of the union unshared, two shared shingles stand side by side
within the extended front.

Documents that meet in the index are compared by exact bounds first and by
their whole sets last. Groups of near copies are not paired among themselves:
each member is compared with the one that has the least of its own, which is
the closest to what they were all copied from. Only members that this leaves
apart are held against the others, and only pairs within the bounds come out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.tokens import binary_column, text_slices
from quarry.llm.words import split_words
from quarry.sources.tables import read_table

WORDS = 5
#: Documents link when ``100 * shared >= 75 * union``. The index below is laid
#: out for this bound.
LEAST_SHARED = 75
#: A shingle in more documents than this is frequent.
RARE = 4
#: Shingles that are counted together in one task, about.
COUNTED_AT_ONCE = 2_000_000
#: Size of the bit maps sent to all tasks: 16 MB each, whatever the input. A
#: bit that is set by chance costs time and never changes a result.
MAP_BITS = 1 << 27
#: Signature columns of 64 classes each.
SIGNATURE = [f"s{i}" for i in range(16)]
CLASSES = 64 * len(SIGNATURE)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    counts, words = split_words(texts, lower=True)
    distinct = words.dictionary.cast(pa.large_binary()).to_pylist()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    hashes, ends = known[words.indices.to_numpy()], np.cumsum(counts)
    # Runs of two, four and five words; each place has a factor of its own.
    two = hashes[:-1] * np.uint64(0xBF58476D1CE4E5B9) + hashes[1:]
    four = two[:-2] * np.uint64(0x94D049BB133111EB) + two[2:]
    runs = four[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[WORDS - 1 :]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    sets = []
    for n, end in zip(counts, ends):
        if n >= WORDS:
            own = np.sort(runs[end - n : end - WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            whole = [xxhash.xxh3_64_intdigest(hashes[end - n : end].tobytes(), seed=1)] if n else []
            sets.append(np.array(whole, np.uint64))
    return sets


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)


def per_set(docs: DataFrame, rows: Callable[[pa.RecordBatch, list[np.ndarray]], pa.RecordBatch], schema: str) -> DataFrame:
    """``rows`` of each batch of documents and their shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield rows(batch, shingle_sets(batch.column("text")))
            # Freed memory would otherwise stay with a worker that later steps reuse.
            pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and a signature of each set.

    The signature holds, for 1024 classes of shingles, whether the set has an
    odd number of them. Sets differ in at least as many shingles as their
    signatures differ in bits.
    """

    def rows(batch: pa.RecordBatch, sets: list[np.ndarray]) -> pa.RecordBatch:
        odd = np.array([np.packbits(np.bincount((s & np.uint64(CLASSES - 1)).view(np.int64), minlength=CLASSES) & 1 > 0) for s in sets], np.uint8).view(np.int64)
        sizes = pa.array(np.array([len(s) for s in sets], np.int64))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(set_ids(sets)), *map(pa.array, odd.T.copy())], ["doc_id", "n_shingles", "set_id", *SIGNATURE])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return per_set(docs, rows, f"doc_id {kind}, n_shingles long, set_id long, " + ", ".join(f"{s} long" for s in SIGNATURE))


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map with the bits of the one column of ``keys`` set, of fixed size."""
    place = F.pmod(F.col(keys.columns[0]), F.lit(MAP_BITS))
    size = 1 << 15
    parts = keys.groupBy(F.floor(place / size).alias("part")).agg(F.bitmap_construct_agg(place % size).alias("bits"))
    bits = np.zeros((MAP_BITS // size, size // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def in_map(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.int64) % MAP_BITS
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def front_keys(shingles: np.ndarray, shared: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index keys of one set; ``shared`` and ``frequent`` are its shingles in
    several texts and in many.

    With ``n`` shingles, a linked set lacks ``n // 4`` of them at most, and the
    two differ in ``n // 3`` at most.
    """
    n = len(shingles)
    n_rare, n_own = n - int(frequent.sum()), n - int(shared.sum())
    keys = shingles[shared & ~frequent][: max(n // 4 + 1 - n_own, 0)]
    if n_rare <= n // 4:
        rest = shingles[frequent][: 2 * (n // 3 - n_rare) + 2]
        pairs = (rest[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (rest[1:] >> np.uint64(1))
        keys = np.concatenate([keys, pairs])
    return keys


def shingle_counts(docs: DataFrame, total: int) -> DataFrame:
    """``shingle`` and ``count`` of the shingles that occur in several texts.

    ``total`` is the number of all shingles. They are dealt to groups by the
    last bits of their hashes and only the 32 bits before those are sent, which
    with the group's number tell them apart well enough: two that are taken for
    one cost time and never change a result. A batch of texts sends each shingle
    ``RARE + 1`` times at most, so frequent ones don't fill their group.
    """
    bits = min(max(total // COUNTED_AT_ONCE, 1).bit_length() + 3, 30)

    def deal(_, sets: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate([np.empty(0, np.uint64), *sets])
        group = every & np.uint64((1 << bits) - 1)
        order = np.argsort(group << np.uint64(32) | every >> np.uint64(bits) & np.uint64(0xFFFFFFFF))
        every, group = every[order], group[order]
        more = np.ones(len(every), bool)
        more[RARE + 1 :] = every[RARE + 1 :] != every[: -RARE - 1]
        every, group = every[more], group[more]
        ends = np.append(np.flatnonzero(group[1:] != group[:-1]) + 1, len(group)) if len(group) else np.empty(0, np.int64)
        return pa.RecordBatch.from_arrays([pa.array(group[ends - 1].view(np.int64)), binary_column((every >> np.uint64(bits)).astype(np.uint32), ends)], ["part", "shingles"])

    def count(group: pa.Table) -> pa.Table:
        kinds, times = np.unique(np.frombuffer(b"".join(group.column("shingles").to_pylist()), np.uint32), return_counts=True)
        several = times > 1
        whole = kinds[several].astype(np.int64) << bits | group.column("part")[0].as_py()
        return pa.table({"shingle": whole, "count": times[several].astype(np.int64)})

    return per_set(docs, deal, "part long, shingles binary").groupBy("part").applyInArrow(count, "shingle long, count long")


def front_index(docs: DataFrame, total: int) -> DataFrame:
    """``key`` and ``set_id`` for the front of every distinct set, with its
    ``size`` and ``n_shared``, how many of its shingles other texts have too."""
    spark = docs.sparkSession
    counts = stored(shingle_counts(docs, total), "shared-shingles")
    shared = spark.sparkContext.broadcast(bit_map(counts.select("shingle")))
    # At most an eighth of the map's bits are for frequent shingles.
    n_counted = counts.agg(F.sum("count")).first()[0] or 0
    frequent = spark.sparkContext.broadcast(bit_map(counts.where(F.col("count") > max(RARE, 8 * n_counted // MAP_BITS)).select("shingle")))

    def rows(_, sets: list[np.ndarray]) -> pa.RecordBatch:
        known = [in_map(shared.value, s) for s in sets]
        keys = [front_keys(s, k, in_map(frequent.value, s)) for s, k in zip(sets, known)]
        of_set = [set_ids(sets), np.array(list(map(len, sets)), np.int32), np.array([k.sum() for k in known], np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), *[pa.array(np.repeat(x, list(map(len, keys)))) for x in of_set]], ["key", "set_id", "size", "n_shared"])

    return stored(per_set(docs, rows, "key long, set_id long, size int, n_shared int").distinct(), "shingle-index")


def sizes_allow(size: Column, n_shared: Column, other_size: Column) -> Column:
    """Whether a set has enough shared shingles to link with one of ``other_size``.

    Linked sets share at least three sevenths of their summed sizes.
    """
    return (100 + LEAST_SHARED) * n_shared >= LEAST_SHARED * (size + other_size)


def signatures_allow(a: str, b: str) -> Column:
    """Whether the sizes and signatures in the structs ``a`` and ``b`` allow a link."""
    differ = sum((F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SIGNATURE), F.lit(0))
    na, nb = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    # With d shingles unshared of na + nb, the union holds (na + nb + d) / 2.
    return (100 + LEAST_SHARED) * F.greatest(differ, F.abs(na - nb)) <= (100 - LEAST_SHARED) * (na + nb)


def signed(sets: DataFrame, name: str) -> DataFrame:
    """The ids of ``sets`` as ``name``, with sizes and signatures as a struct."""
    return sets.select(F.col("set_id").alias(name), F.struct("n_shingles", *SIGNATURE).alias(f"{name}_set"))


def linked_pairs(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough."""
    wanted = docs.sparkSession.sparkContext.broadcast(bit_map(pairs.select(F.explode(F.array("a", "b")).alias("set_id"))))

    def rows(_, sets: list[np.ndarray]) -> pa.RecordBatch:
        ids = set_ids(sets)
        use = np.flatnonzero(in_map(wanted.value, ids))
        chosen = [sets[i] for i in use]
        data = np.concatenate([np.empty(0, np.uint64), *chosen])
        return pa.RecordBatch.from_arrays([pa.array(ids[use]), binary_column(data, np.cumsum(list(map(len, chosen)), dtype=np.int64))], ["set_id", "shingles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "sa"):
            a, b = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("sa", "sb"))
            common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            union = np.array([len(x) + len(y) for x, y in zip(a, b)], np.int64) - common
            yield batch.select(["a", "b"]).filter(pa.array(100 * common >= LEAST_SHARED * union))

    whole = stored(per_set(docs, rows, "set_id long, shingles binary").groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "shingle-sets")
    both = pairs.join(whole.toDF("b", "sb"), "b").join(whole.toDF("a", "sa"), "a")
    return stored(both.select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long"), "linked-sets")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node that its links lead to."""
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("label")), "labels")
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near.withColumnRenamed("a", "node"), "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        onward = labels.toDF("label", "next")
        new = stored(lower.join(onward, "label").select("node", "old", F.least("label", "next").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.where("old != label").isEmpty():
            return labels


def set_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``label`` of every set that is linked with another one."""
    index = front_index(docs, sets.agg(F.sum("n_shingles")).first()[0] or 0)
    per_key = index.groupBy("key").agg(
        F.min(F.struct((1 - F.col("n_shared") / F.col("size")).alias("own"), "set_id", "size", "n_shared")).alias("lead"), F.min("size").alias("least"), F.count("*").alias("n")
    )
    # Who could link with the smallest set under a key, if with any there.
    shared = index.join(per_key.where("n > 1"), "key").where(sizes_allow(F.col("size"), F.col("n_shared"), F.col("least")))
    shared = stored(shared.drop("least", "n"), "shared-keys")
    met = shared.where("set_id != lead.set_id").where(sizes_allow(F.col("size"), F.least("n_shared", "lead.n_shared"), F.col("lead.size")))
    met = met.select(F.least("set_id", "lead.set_id").alias("a"), F.greatest("set_id", "lead.set_id").alias("b")).distinct()
    first = met.join(signed(sets, "b"), "b").join(signed(sets, "a"), "a").where(signatures_allow("a_set", "b_set"))
    first = stored(first.select("a", "b"), "first-pairs")
    links = linked_pairs(docs, first)
    labels = components(links)

    # What is still apart under one key is held against all others there.
    labelled = shared.drop("lead").join(labels.toDF("set_id", "label"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    sizes = labelled.groupBy("key", "label").count()
    main = sizes.groupBy("key").agg(F.max(F.struct("count", "label"))["label"].alias("main"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = stored(labelled.join(main, "key").join(signed(sets, "set_id"), "set_id"), "apart-keys")
    x, y = members.where("label != main").alias("x"), members.alias("y")
    near = sizes_allow(F.col("x.size"), F.least("x.n_shared", "y.n_shared"), F.col("y.size")) & signatures_allow("x.set_id_set", "y.set_id_set")
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") != F.col("y.label")) & near)
    pairs = pairs.select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct()
    rest = stored(pairs.join(first, ["a", "b"], "left_anti"), "other-pairs")
    return labels if rest.isEmpty() else components(links.union(linked_pairs(docs, rest)))


def grouped_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and the ``label`` of its group."""
    sets = stored(described(docs), "shingle-counts")
    distinct = sets.where("n_shingles > 0").dropDuplicates(["set_id"]).drop("doc_id")
    labels = set_links(docs, stored(distinct, "distinct-sets")).toDF("set_id", "label")
    return sets.join(labels, "set_id", "left").select("doc_id", "n_shingles", "set_id", F.coalesce("label", "set_id").alias("label"))


def near_groups(docs: DataFrame) -> DataFrame:
    """The group of near-equal documents that each row of ``docs`` belongs to.

    Returns a row per document: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` that links lead to. Letters A-Z
    count as lower case. A text of fewer than five words is one shingle; null,
    empty and blank texts have none and link with nothing. Rows with a null
    ``doc_id`` take the least id of their group, if it has one. An empty table
    gives an empty result.
    """
    rows = grouped_sets(docs)
    least = rows.where("n_shingles > 0").groupBy("label").agg(F.min("doc_id").alias("least"))
    own: Column = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.join(least, "label", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def with_set_id(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as the struct ``row``, with ``id`` and ``set_id``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("id"), pa.array(set_ids(shingle_sets(batch.column("text"))))], ["row", "id", "set_id"])

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs["doc_id"].alias("id"), docs["text"])
    return rows.mapInArrow(read, f"row {rows.schema['row'].dataType.simpleString()}, id {rows.schema['id'].dataType.simpleString()}, set_id long")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of every group of near-equal documents.

    The row with the least ``doc_id`` stays; a null ``doc_id`` stays only in a
    group without others. Different texts that share a ``doc_id``, or have none,
    are told apart by their words. All texts without words stay, as they equal
    nothing. An empty table gives an empty result.
    """
    rows = stored(grouped_sets(docs).where("n_shingles > 0"), "grouped-sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "set_id")).alias("first")
    keep = rows.groupBy("label").agg(first).select("first.doc_id", "first.set_id").withColumn("kept", F.lit(1))
    marked = rows.alias("r").join(keep.alias("k"), F.expr("r.doc_id <=> k.doc_id AND r.set_id = k.set_id"), "left").select("r.doc_id", "r.set_id", "kept")
    ids = marked.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n_rows"), F.count("kept").alias("n_kept"))
    ids = stored(ids.where("n_rows > 1 OR n_kept = 0 OR id IS NULL"), "near-copies")
    single = docs.join(ids, docs["doc_id"].eqNullSafe(ids["id"]), "left_anti")
    shared = ids.where("n_rows > 1 OR id IS NULL").select(F.col("id").alias("shared_id"))
    if shared.isEmpty():
        return single
    own = with_set_id(docs.join(shared, docs["doc_id"].eqNullSafe(F.col("shared_id")), "left_semi"))
    blank = own.where(~F.coalesce(F.col("row.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    kept = own.join(keep.withColumnRenamed("set_id", "keep_set"), F.expr("id <=> doc_id AND set_id = keep_set"), "left_semi")
    return single.unionByName(blank.select("row.*")).unionByName(kept.groupBy("id", "set_id").agg(F.any_value("row").alias("row")).select("row.*"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the group of near-equal texts they belong to."""
    return near_groups(read_table(spark, base_dir, "documents"))
