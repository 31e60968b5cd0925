"""Runs of repeated words against trying every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from quarry.llm import repeats

SCHEMA = "doc_id long, text string, runs string, start string"


def _runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run, by start and period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(24, 3 * q):
                found.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def _texts(seed: int, count: int) -> list[list[int]]:
    """Made-up texts of few different words, half of them with a repeated part."""
    draw, texts = random.Random(seed), []
    for _ in range(count):
        n, kinds = draw.choice([0, 1, 23, 24, 25, 60, 200]), draw.choice([1, 2, 3, 9])
        words = [draw.randrange(kinds) for _ in range(n)]
        if n > 24 and draw.random() < 0.5:
            a, p = draw.randrange(n - 24), draw.randint(1, 20)
            for i in range(a + p, min(n, a + draw.randint(2, 9) * p + draw.randrange(p))):
                words[i] = words[i - p]
        texts.append(words)
    return texts


@pytest.mark.parametrize("seed", range(6))
def test_runs_equal_trying_every_period(seed, monkeypatch):
    monkeypatch.setattr(repeats, "PAIRS", 1_000)
    texts = _texts(seed, 300) + [[1] * 3_000, list(range(500)) * 4]
    found = repeats.runs_of(np.array([len(t) for t in texts]), np.array([w for t in texts for w in t]))
    expected = [[i, *run] for i, t in enumerate(texts) for run in _runs(t)]
    assert len(expected) > 50
    assert found.tolist() == expected


def test_odd_rows_and_digests(spark):
    song = "la la di " * 20
    texts = [None, "", " \n\t", "one", song, song, "intro words\n" + song + "the end", "wörd\x0b" * 24, "a b " * 30, "x " * 50_000]
    docs = spark.createDataFrame([(None if i == 5 else i, t, "x", "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {(r["doc_id"], r["collapsed"]): [tuple(x) for x in r["runs"]] for r in repeats.find_runs(docs).collect()}
    assert found == {
        (0, ""): [], (1, ""): [], (2, ""): [], (3, "one"): [],
        (4, "la la di"): [(0, 60, 3)], (None, "la la di"): [(0, 60, 3)],
        (6, "intro words la la di the end"): [(2, 60, 3)],
        (7, "wörd"): [(0, 24, 1)], (8, "a b"): [(0, 30, 1)], (9, "x"): [(0, 50_000, 1)],
    }
    rows = {r["doc_id"]: r for r in repeats.summarise_runs(repeats.find_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[6])[1:] == (1, 2, 60, 3, 20_000, sha("2,60,3\n"), sha("intro words la la di the end"))
    assert tuple(rows[0])[1:] == (0, None, None, None, None, sha(""), sha(""))


def test_most_repetitive_run_has_most_periods(spark):
    text = " ".join(["a b"] * 12 + ["c d e f"] * 6 + ["g h"] * 12)
    row = repeats.summarise_runs(repeats.find_runs(spark.createDataFrame([(1, text, "", "")], SCHEMA))).first()
    assert tuple(row)[1:6] == (3, 0, 24, 2, 12_000)


def test_empty_table(spark):
    assert repeats.summarise_runs(repeats.find_runs(spark.createDataFrame([], SCHEMA))).collect() == []
