"""Scores texts for toxicity by comparing two language models.

Each class of labelled texts, toxic and ordinary, has a Kneser-Ney model of
the letters within words. Both back off to the same counts, taken over both
classes, so where a class has seen little the two agree and say nothing. The
evidence of a word is the difference of its log-likelihoods; words that hardly
tell the classes apart are left out, since a long text has thousands of them.
The evidence of all words by the length of the text is then turned into a
probability, with labelled texts that the models have not seen.

Reading letters instead of whole words lets a rare or new form of a known
expression count like the expression itself, in any language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.stored import stored
from quarry.llm.tokens import text_slices
from quarry.llm.words import split_words
from quarry.sources.tables import read_table

#: Bytes that a model reads at once: the last one given those before it. Eight
#: would still fit a 64-bit key.
ORDER = 6
#: What Kneser-Ney takes off each count.
DISCOUNT = 0.75
#: Weights of the shared counts, in letters. Few labels need a small one to find
#: anything and many a large one to err little, so the labels choose.
PRIORS = (5.0, 20.0, 50.0)
#: How often one text may count the same word while fitting.
REPEATS = 3
#: Words with less evidence, in nats, are left out.
LEAST_EVIDENCE = 2.0
#: Words added to the length of every text, so that very short ones need more.
SHORT = 10
#: Labelled texts that are used at most, chosen by a hash of their id. It
#: bounds the size of the models, which every task holds.
MAX_LABELLED = 100_000
THRESHOLD = 0.7
SLICE_BYTES = 2_000_000


def fold() -> Column:
    """0: learns the models, 1: held out, 2: learns what evidence means."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 3


def letter_grams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each run of ``ORDER`` bytes in ``words`` as a number, and its word.

    Words are padded in front, and a mark at the end is read as a letter.
    """
    words = words.cast(pa.large_binary())
    raw = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    length = np.diff(np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8))
    word = np.repeat(np.arange(len(words)), length)
    text = np.ones(len(raw) + ORDER * len(words), np.uint8)
    text[np.arange(len(raw)) + ORDER * word + ORDER - 1] = raw
    text[np.cumsum(length + ORDER) - 1] = 2
    keys = np.zeros(max(len(text) - ORDER + 1, 0), np.int64)
    for place in range(ORDER):
        keys = keys << 8 | text[place : place + len(keys)]
    word = np.repeat(np.arange(len(words)), length + 1)
    return keys[np.arange(len(word)) + (ORDER - 1) * word], word


def class_counts(texts: DataFrame) -> DataFrame:
    """``gram`` and how often each class has it, from ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            n, words = split_words(batch.column("text"), lower=True)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            size = max(len(words.dictionary), 1)
            of_text, times = np.unique(np.repeat(np.arange(len(n)), n) * size + words.indices.to_numpy(), return_counts=True)
            of_class = np.bincount(toxic[of_text // size] * size + of_text % size, np.minimum(times, REPEATS), 2 * size)
            keys, word = letter_grams(words.dictionary)
            grams, at = np.unique(keys, return_inverse=True)
            counts = [np.bincount(at, of_class[c * size + word], len(grams)).astype(np.int64) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(grams), *map(pa.array, counts)], ["gram", "ordinary", "toxic"])

    counts = texts.select("text", "toxic").mapInArrow(count, "gram long, ordinary long, toxic long")
    return counts.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def smoothed(counts: np.ndarray, context: np.ndarray, backoff: np.ndarray, prior: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney probabilities, and the weight of ``backoff`` per context."""
    total, kinds = np.bincount(context, counts), np.bincount(context, counts > 0)
    weight = np.where(total > 0, (prior + DISCOUNT * kinds) / np.maximum(prior + total, 1), 1.0)
    return np.maximum(counts - DISCOUNT, 0) / np.maximum(prior + total, 1)[context] + weight[context] * backoff, weight


def shared_backoff(grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The probability of each gram's last byte from its shorter endings.

    An ending counts by the number of different bytes before it.
    """
    if order == 1:
        return np.full(len(grams), 1 / 256)
    endings, at, kinds = np.unique(grams & ((1 << 8 * (order - 1)) - 1), return_inverse=True, return_counts=True)
    context = np.unique(endings >> 8, return_inverse=True)[1]
    return smoothed(kinds, context, shared_backoff(endings, order - 1))[0][at]


@dataclass
class Evidence:
    """Log-likelihood ratios of grams, and of contexts followed by new bytes."""

    grams: np.ndarray
    of_gram: np.ndarray
    contexts: np.ndarray
    of_context: np.ndarray

    @classmethod
    def fit(cls, grams: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, prior: float) -> Evidence:
        order = np.argsort(grams)
        grams, ordinary, toxic = grams[order], ordinary[order], toxic[order]
        contexts, context = np.unique(grams >> 8, return_inverse=True)
        shared = smoothed(ordinary + toxic, context, shared_backoff(grams))[0]
        (p_toxic, w_toxic), (p_ordinary, w_ordinary) = (smoothed(c, context, shared, prior) for c in (toxic, ordinary))
        return cls(grams, np.log(p_toxic / p_ordinary), contexts, np.log(w_toxic / w_ordinary))

    def of_words(self, words: pa.Array) -> np.ndarray:
        """The evidence of each word for the toxic class, 0 if there is little."""
        keys, word = letter_grams(words)
        found = np.zeros(len(keys))
        for known, values, wanted in ((self.contexts, self.of_context, keys >> 8), (self.grams, self.of_gram, keys)):
            if len(known):
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                found = np.where(known[at] == wanted, values[at], found)
        total = np.bincount(word, found, len(words))
        return np.where(np.abs(total) < LEAST_EVIDENCE, 0.0, total)

    def of_texts(self, texts: pa.Array) -> np.ndarray:
        """The evidence of each text by its length; 0 for one without words."""
        n, words = split_words(texts, lower=True)
        each = self.of_words(words.dictionary)[words.indices.to_numpy()]
        return np.bincount(np.repeat(np.arange(len(n)), n), each, len(n)) / (n + SHORT)


def with_evidence(docs: DataFrame, model: Evidence) -> DataFrame:
    """``docs`` with the column ``evidence``; they must not have one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            rest = batch.select([c for c in batch.schema.names if c != "text"])
            yield rest.append_column("evidence", pa.array(shared.value.of_texts(batch.column("text"))))

    rest = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(read, f"{rest}, evidence double")


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and intercept of the log-odds of ``toxic`` given evidence.

    Logistic regression by Newton steps. Labels are drawn in a little from 0
    and 1, so classes that evidence separates fully give finite values.
    """
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    wanted = np.where(toxic == 1, (n[1] + 1) / (n[1] + 2), 1 / (n[0] + 2))
    x = np.stack([evidence, np.ones(len(evidence))], 1)
    ridge, line = np.diag([1e-4, 1e-4]), np.zeros(2)
    loss = lambda line: np.logaddexp(0, x @ line).sum() - wanted @ (x @ line) + line @ ridge @ line / 2
    for _ in range(100):
        p = 1 / (1 + np.exp(-(x @ line)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - wanted) + ridge @ line)
        while loss(line - step) > loss(line) and np.abs(step).max() > 1e-9:
            step = step / 2
        line = line - step
        if np.abs(step).max() < 1e-9:
            break
    return float(loss(line)), float(line[0]), float(line[1])


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``fold`` of the labelled texts to learn from."""
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    known = known.withColumn("fold", fold()).where("fold != 1")
    share = min(1.0, MAX_LABELLED / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    return stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", "fold"), "labelled-texts")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each text is to be labelled toxic, with what ``labels`` teach.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1
    from ``THRESHOLD`` on) for each row of ``docs``. Rows that are held out by
    a hash of their id teach nothing. Only ``text`` enters a score.

    Null and empty texts have no evidence and get what calibration gives to
    none. A document counts as toxic if any of its labels says so; null labels
    are ignored. Rows with equal or null ``doc_id`` are scored each on its own.
    Other columns are ignored. Without labels all texts get the score 0.5; an
    empty table gives an empty result.
    """
    texts = labelled_texts(docs, labels)
    counts = class_counts(texts.where("fold = 0")).toArrow()
    found = []
    for prior in PRIORS:
        model = Evidence.fit(*(counts.column(c).to_numpy() for c in ("gram", "ordinary", "toxic")), prior)
        seen = with_evidence(texts.where("fold = 2").select("text", "toxic"), model).toArrow()
        found.append((*calibrate(seen.column("evidence").to_numpy(), seen.column("toxic").to_numpy()), model))
    _, slope, intercept, model = min(found, key=lambda f: f[0])
    score = 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(intercept))))
    scored = with_evidence(docs.select("doc_id", "text"), model).select("doc_id", (fold() == 1).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all documents for toxicity, learning from ``labels``."""
    return score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
