"""Toxicity scores: probabilities in closed form and held-out accuracy."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import toxicity

DOCS, LABELS = "doc_id long, text string, evidence string, toxic int, fold int", "doc_id long, toxic int, text string"


def test_probabilities_of_a_context_sum_to_one():
    words = pa.array(["aba", "abc", "abc", "b", "ébé"])
    keys, word = toxicity.letter_grams(words)
    assert np.bincount(word).tolist() == [4, 4, 4, 2, 6]
    assert bytes.fromhex(f"{keys[3]:012x}") == b"\x01\x01aba\x02"
    grams, counts = np.unique(keys, return_counts=True)
    context = np.unique(grams >> 8, return_inverse=True)[1]
    # Every byte that may follow "ab", seen or not, from the shared counts.
    prefix = int.from_bytes(b"\x01\x01\x01ab")
    seen = {int(g) & 255: i for i, g in enumerate(grams) if g >> 8 == prefix}
    assert set(seen) == {ord("a"), ord("c")}
    for prior in (0.0, 5.0):
        p, weight = toxicity.smoothed(counts, context, toxicity.shared_backoff(grams), prior)
        at = context[seen[ord("a")]]
        backoff = toxicity.shared_backoff(grams)[list(seen.values())].sum()
        assert p[list(seen.values())].sum() + weight[at] * (1 - backoff) == pytest.approx(1)


def test_calibration_gives_the_share_without_evidence():
    toxic = np.array([0] * 96 + [1] * 32)
    _, slope, intercept = toxicity.calibrate(np.zeros(128), toxic)
    assert slope == pytest.approx(0) and 1 / (1 + np.exp(-intercept)) == pytest.approx(0.25, abs=0.01)
    _, slope, intercept = toxicity.calibrate(toxic * 0.1, toxic)
    assert 1 / (1 + np.exp(-intercept)) < 0.05 and 1 / (1 + np.exp(-slope * 0.1 - intercept)) > 0.9


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str, int]]:
    """Made-up ordinary words, and made-up rude stems with changing endings."""
    draw = random.Random(5)
    part = lambda: draw.choice(["ba", "re", "to", "li", "mun", "sa", "ko", "ne"])
    rows = []
    for doc_id in range(1_500):
        words = ["".join(part() for _ in range(draw.randint(1, 3))) for _ in range(draw.randint(5, 80))]
        toxic = int(draw.random() < 0.3)
        for _ in range(toxic * (1 + len(words) // 20)):
            words.insert(draw.randrange(len(words)), draw.choice(["Zwugg", "qirx"]) + part() + part())
        rows.append((doc_id, " ".join(words), toxic))
    return rows


def test_finds_held_out_toxic_texts(spark, corpus):
    odd = [(None, "zwuggbare " * 9), (2_000, None), (2_001, ""), (2_002, "re " * 50_000), (3, corpus[3][1])]
    docs = spark.createDataFrame([(i, t, "x", 1 - x, 1) for i, t, x in corpus] + [(i, t, "x", 0, 1) for i, t in odd], DOCS)
    labels = spark.createDataFrame([(i, x, "x") for i, _, x in corpus] + [(0, None, "x"), (None, 1, "x")], LABELS)
    rows = toxicity.score_toxicity(docs.repartition(4), labels).collect()
    assert len(rows) == len(corpus) + len(odd)
    truth = {i: x for i, _, x in corpus}
    for r in rows:
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7)
        assert r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in unseen) >= 0.97 * len(unseen)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[None]["predicted"] == 1
    assert not any(by_id[i]["predicted"] for i in (2_000, 2_001, 2_002))

    # Held-out labels teach nothing.
    turned = spark.createDataFrame([(i, 1 - x if zlib.crc32(str(i).encode()) % 3 == 1 else x, "x") for i, _, x in corpus], LABELS)
    again = {(r["doc_id"], r["score"]) for r in toxicity.score_toxicity(docs, turned).collect()}
    assert {(i, round(s, 9)) for i, s in again} == {(r["doc_id"], round(r["score"], 9)) for r in rows}


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([(1, "a b", "x", 0, 0)], DOCS), spark.createDataFrame([(1, 1, "x")], LABELS)
    assert toxicity.score_toxicity(docs.limit(0), labels).collect() == []
    assert toxicity.score_toxicity(docs, labels.limit(0)).first()["score"] == 0.5
