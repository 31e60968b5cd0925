"""Runs of repeated words: stretches of a text that repeat with a period.

A run is a longest stretch of words that are equal ``period`` words apart. To
find all of them, pairs of words one period apart are tried on a grid whose
step grows with the period, so a text of ``n`` words needs about ``n log n``
pairs; every run covers such a pair. How far a pair can be extended is read
from a grammar of the texts, made by recompression: equal neighbours are put
together to one symbol, then some neighbouring pairs are, and so on. Equal
stretches get equal symbols but for their edges, so an extension climbs to
large symbols while they agree and descends to the exact word where they stop.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tokens import text_slices
from quarry.llm.words import split_words

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
SLICE_BYTES = 4_000_000
#: Pairs that are tried at once.
PAIRS = 2_000_000


@dataclass
class Level:
    """The symbols of one level and how the next level groups them.

    ``parent`` is each symbol's group and ``first`` each group's first symbol,
    with the number of symbols at the end. ``alike`` tells whether the groups
    are of equal symbols; the others have two different ones at most.
    """

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    alike: bool


def grouped(symbols: np.ndarray, joined: np.ndarray, alike: bool) -> Level:
    """A level where a symbol belongs to the group before it if ``joined``."""
    starts = np.concatenate([[True], ~joined])
    return Level(symbols, np.cumsum(starts, dtype=np.int32) - 1, np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32), alike)


def named(level: Level, fresh: int) -> np.ndarray:
    """A symbol per group: its own one, or from ``fresh`` on for larger groups."""
    size = np.diff(level.first)
    heads = level.symbols[level.first[:-1]]
    large = np.flatnonzero(size > 1)
    other = size[large] if level.alike else level.symbols[level.first[large] + 1]
    names = np.unique(heads[large].astype(np.int64) << 32 | other, return_inverse=True)[1]
    heads[large] = fresh + names
    return heads


def recompress(words: np.ndarray, breaks: np.ndarray) -> list[Level]:
    """The grammar of ``words``, level by level.

    It ends when no symbol repeats or every text has become one symbol.

    ``breaks`` are the places of symbols that occur once and never join others.
    """
    levels, symbols = [], words.astype(np.int32)
    fixed = np.zeros(len(words), bool)
    fixed[breaks] = True
    draw = np.random.default_rng(0)
    while True:
        fresh = int(symbols.max()) + 1
        levels.append(grouped(symbols, symbols[1:] == symbols[:-1], alike=True))
        symbols, fixed = named(levels[-1], fresh), fixed[levels[-1].first[:-1]]
        kinds, code, times = np.unique(symbols, return_inverse=True, return_counts=True)
        if times.max() == 1 or (fixed[1:] | fixed[:-1]).all():
            return levels + [grouped(symbols, np.zeros(len(symbols) - 1, bool), alike=False)]
        left = draw.integers(0, 2, len(kinds)).astype(bool)[code]
        levels.append(grouped(symbols, left[:-1] & ~left[1:] & ~fixed[:-1] & ~fixed[1:], alike=False))
        symbols, fixed = named(levels[-1], int(symbols.max()) + 1), fixed[levels[-1].first[:-1]]


def extensions(levels: list[Level], x: np.ndarray, y: np.ndarray, back: int) -> np.ndarray:
    """How many words agree from ``x`` and ``y`` on, or before them if ``back``.

    Places are borders between symbols: border ``i`` lies before symbol ``i``.
    """
    start, x, y = x, x.copy(), y.copy()
    way = -1 if back else 1

    def advance(level: Level, rows: np.ndarray) -> np.ndarray:
        """Passes one group's equal symbols; returns the rows that agreed."""
        a, b = x[rows] - back, y[rows] - back
        same = level.symbols[a] == level.symbols[b]
        rows, a, b = rows[same], a[same], b[same]
        far = 1
        if level.alike:
            left = [p - level.first[level.parent[p]] + 1 if back else level.first[level.parent[p] + 1] - p for p in (a, b)]
            far = np.minimum(*left)
        x[rows] += way * far
        y[rows] += way * far
        return rows

    rows, waiting = np.arange(len(x)), []
    for level, above in zip(levels, levels[1:]):
        inside = lambda r: (level.first[level.parent[x[r]]] != x[r]) | (level.first[level.parent[y[r]]] != y[r])
        apart = inside(rows)
        moved = advance(level, rows[apart])
        ready = np.concatenate([rows[~apart], moved])
        up = ~inside(ready)
        up[up] = above.symbols[level.parent[x[ready[up]]] - back] == above.symbols[level.parent[y[ready[up]]] - back]
        climbing = np.zeros(len(x), bool)
        climbing[ready[up]] = True
        waiting.append(rows[~climbing[rows]])
        rows = ready[up]
        x[rows], y[rows] = level.parent[x[rows]], level.parent[y[rows]]
    for number in range(len(levels) - 1, -1, -1):
        moving = rows
        while len(moving):
            moving = advance(levels[number], moving)
        if number:
            x[rows], y[rows] = levels[number - 1].first[x[rows]], levels[number - 1].first[y[rows]]
            rows = np.concatenate([rows, waiting[number - 1]])
    return np.abs(x - start)


def grid_pairs(begin: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to try in texts of ``n`` words that start at ``begin``.

    A run with period ``q`` holds at least ``step`` words in a row that equal
    the word ``q`` further on, so every ``step``-th word is enough.
    """
    most = np.where(n >= LEAST_WORDS, n // LEAST_PERIODS, 0)
    done = np.cumsum(most)
    for low in range(0, int(done[-1]) if len(done) else 0, PAIRS):
        ordinal = np.arange(low, min(low + PAIRS, done[-1]))
        text = np.searchsorted(done, ordinal, side="right")
        period = ordinal - (done - most)[text] + 1
        step = np.maximum(LEAST_WORDS - period, (LEAST_PERIODS - 1) * period)
        tries = -(-(n[text] - period) // step)
        ends = np.cumsum(tries)
        for a in range(0, int(ends[-1]), PAIRS):
            place = np.arange(a, min(a + PAIRS, ends[-1]))
            row = np.searchsorted(ends, place, side="right")
            yield begin[text[row]] + (place - (ends - tries)[row]) * step[row], period[row]


def runs_of(n: np.ndarray, words: np.ndarray) -> np.ndarray:
    """All runs in texts of ``n`` words each: text, start, length and period.

    Rows are in the order of text, start and period.
    """
    breaks = np.concatenate([[0], np.cumsum(n + 1)])
    symbols = np.zeros(int(breaks[-1]) + 1, np.int64)
    inner = np.ones(len(symbols), bool)
    inner[breaks] = False
    symbols[inner] = words
    symbols[breaks] = (words.max() if len(words) else 0) + 1 + np.arange(len(breaks))
    levels, found = None, []
    for place, period in grid_pairs(breaks[:-1] + 1, n):
        same = symbols[place] == symbols[place + period]
        place, period = place[same], period[same]
        if len(place):
            levels = levels or recompress(symbols, breaks)
            before = extensions(levels, place, place + period, back=1)
            length = before + extensions(levels, place, place + period, back=0) + period
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            found.append(np.stack([(place - before)[long], length[long], period[long]], 1))
    runs = np.concatenate([np.empty((0, 3), np.int64), *found])
    # A multiple of a run's period gives the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    again = (runs[1:, :2] == runs[:-1, :2]).all(axis=1)
    runs = runs[np.concatenate([[True], ~again])[: len(runs)]]
    text = np.searchsorted(breaks, runs[:, 0], side="right") - 1
    runs = np.column_stack([text, runs[:, 0] - breaks[text] - 1, runs[:, 1], runs[:, 2]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame) -> DataFrame:
    """The runs of repeated words of each text, and the text without repeats.

    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and
    ``period`` in words, ordered by start and period) and ``collapsed``: the
    words, joined by one space, less those that a run holds after its first
    period. A run has its smallest period, at least ``LEAST_PERIODS`` of them
    and ``LEAST_WORDS`` words, and can't be longer on either side.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Rows
    with equal or null ``doc_id`` are read each on its own; other columns are
    ignored; an empty table gives an empty result.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            n, words = split_words(batch.column("text"))
            runs = runs_of(n, words.indices.to_numpy())
            ends = np.cumsum(n)
            # One more at each start of repeated words and one less at their end.
            first = (ends - n)[runs[:, 0]] + runs[:, 1]
            change = np.bincount(first + runs[:, 3], minlength=len(words) + 1) - np.bincount(first + runs[:, 2], minlength=len(words) + 1)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[np.concatenate([[0], ends])]
            left = pa.LargeListArray.from_arrays(pa.array(kept), words.filter(pa.array(keep)).dictionary_decode())
            of_text = np.concatenate([[0], np.cumsum(np.bincount(runs[:, 0], minlength=len(n)))]).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T.copy()], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(of_text), fields), pc.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                ["doc_id", "runs", "collapsed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(found: DataFrame) -> DataFrame:
    """Each text's number of runs, its most repetitive one, and digests.

    The most repetitive run has the most periods, compared as fractions; of
    equal ones, the first and then the shortest period counts.
    """
    more = lambda a, b: F.when(
        b.isNull() | (a["length"] * b["period"] > b["length"] * a["period"]), a
    ).otherwise(b)
    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), lambda best, run: more(run, best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.withColumn("top", top)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(F.expr("1000 * top.length div top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
