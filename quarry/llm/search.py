"""Ranked lexical search: the best documents for each text of a query set.

There is no index of the documents. The terms of all queries form one
Aho-Corasick automaton, with a blank on either side of each so that only whole
terms match, and every document is read through it once. What it finds, term
counts per document, is kept; corpus statistics come from there, and scores
follow in a second pass over the counts alone.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.tokens import text_slices
from quarry.sources.tables import read_table

#: Bytes of query texts that are searched together; it bounds the automaton.
#: More queries take further passes over the documents.
BLOCK_BYTES = 4_000_000

#: Terms are runs of ASCII letters and digits and of all characters beyond
#: ASCII, so in UTF-8 one byte decides. Other bytes become blanks, A-Z a-z.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in their order."""
    return (text or b"").translate(_FOLD).split()


def guarded(terms: list[bytes]) -> str:
    """``terms`` with a blank on either side of each, one character a byte."""
    return f" {b' '.join(terms).decode('latin-1')} "


def found_terms(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``length`` in terms, and which of ``terms`` occur how often.

    ``terms`` are given as places in the list. A document without any term is
    left out, as it neither counts nor matches.
    """
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for place, term in enumerate(terms):
        automaton.add_word(guarded([term]), place)
    automaton.make_automaton()
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lengths, counts = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                own = terms_of(text)
                lengths.append(len(own))
                counts.append(Counter(map(itemgetter(1), shared.value.iter(guarded(own)))) if terms else {})
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array([v for c in counts for v in part(c)], kind)) for part, kind in ((dict.keys, pa.int32()), (dict.values, pa.int64()))]
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])
            yield rows.filter(pc.greater(rows.column("length"), 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, length long, terms array<int>, counts array<long>")


def best_in_batch(scores: np.ndarray, order: np.ndarray, top: int) -> np.ndarray:
    """The ``top`` rows with the highest scores above 0, by ``order`` if equal."""
    rows = np.flatnonzero(scores > 0)
    if len(rows) > top:
        rows = rows[scores[rows] >= np.partition(scores[rows], -top)[-top]]
    return rows[np.lexsort((order[rows], -scores[rows]))][:top]


def search_block(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """``item`` (a place in ``items``), ``rank``, ``doc_id`` and ``score``."""
    wanted = [Counter(terms_of(text)) for _, text in items]
    places = {term: place for place, term in enumerate(dict.fromkeys(t for own in wanted for t in own))}
    found = stored(found_terms(docs, list(places)), "found-terms")

    n_docs, n_terms = found.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = found.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1)))
    weights = np.zeros(len(places), np.int64)
    for row in holding.select("term", weight.alias("weight")).toLocalIterator():
        weights[row["term"]] = row["weight"]
    queries = [(np.array([places[t] for t in own], np.int64), list(own.values())) for own in wanted]
    shared = docs.sparkSession.sparkContext.broadcast((weights, queries))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        for batch in batches:
            length = batch.column("length").to_numpy()
            size = 25 + 75 * length * n_docs // n_terms
            lists = batch.column("terms")
            doc = np.repeat(np.arange(len(length)), pc.list_value_length(lists).to_numpy())
            term, count = lists.flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
            by_term = np.argsort(term, kind="stable")
            term, count, doc = term[by_term], count[by_term], doc[by_term]
            gain = weights[term] * (1_000_000_000 * count // (1000 * count + 8 * size[doc]))
            ends = np.searchsorted(term, np.arange(len(weights) + 1))
            order = np.empty(len(length), np.int64)
            order[pc.sort_indices(batch.column("doc_id")).to_numpy()] = np.arange(len(length))
            for item, (own, times) in enumerate(queries):
                scores = np.zeros(len(length), np.int64)
                for t, repeat in zip(own, times):
                    # A document has each term once here, so none is lost.
                    scores[doc[ends[t] : ends[t + 1]]] += repeat * gain[ends[t] : ends[t + 1]]
                rows = best_in_batch(scores, order, top)
                if len(rows):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(rows), item)), batch.column("doc_id").take(pa.array(rows)), pa.array(scores[rows])], ["item", "doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    near = found.mapInArrow(rank, f"item long, doc_id {kind}, score long")
    first = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return near.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top).select("item", "rank", "doc_id", "score")


def blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """The distinct rows of ``items`` as (``item_id``, text), a block at a time."""
    block, size = [], 0
    for item_id, text in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        block.append((item_id, bytes(text or b"")))
        size += len(block[-1][1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents for each item by a saturating tf-idf score.

    Returns ``item_id``, ``rank`` from 1 on, ``doc_id`` and ``score``; equal
    scores are in the order of ``doc_id``, null last. Only scores above 0 count,
    so an item with few matching documents has fewer rows, and one without terms
    none. Terms that an item repeats count as often.

    Repeated rows of ``items`` are one item; different texts with one
    ``item_id`` are ranked each on its own, as are rows of ``docs`` with equal
    or null ``doc_id``. Null texts have no terms. Other columns are ignored. If
    either table is empty, so is the result.
    """
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    result = None
    for block in blocks(items):
        names = spark.createDataFrame([(place, item_id) for place, (item_id, _) in enumerate(block)], f"item long, item_id {kind}")
        found = search_block(docs, block, top).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
        result = found if result is None else result.union(found)
    return result


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
