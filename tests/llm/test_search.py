"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from quarry.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
DOCS, ITEMS = "doc_id long, text string, score string, item string", "item_id long, text string, rank string"


def _ranked(docs: list[tuple], items: set[tuple], top: int) -> list[tuple]:
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    held = [(doc_id, own) for doc_id, text in docs if (own := terms(text))]
    n, total = len(held), sum(sum(own.values()) for _, own in held)
    df = Counter(t for _, own in held for t in own)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, own in held:
            size = 100 - 75 + 75 * sum(own.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
            score = sum(k * weight(t) * (10**9 * own[t] // (1000 * own[t] + 8 * size)) for t, k in terms(text).items() if own[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        rows += [(item_id, place + 1, None if none else doc_id, -score) for place, (score, none, doc_id) in enumerate(sorted(scores)[:top])]
    return rows


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with odd blanks, marks, cases, copies and one long one."""
    draw = random.Random(3)
    words = ["Straße", "straße", "ÄRGER", "a", "A", "b2b", "it's", "日本語", "x-y", "and", " und ", "\x85", "É"] + [f"w{i}" for i in range(60)]
    texts = [draw.choice([" ", "\n", ", ", "  ", "\x00"]).join(draw.choices(words, k=draw.randint(1, 40))) for _ in range(300)]
    return texts + texts[:40] + [None, "", " .,- ", "and " * 30_000]


@pytest.mark.parametrize("block", [1, 200, search.BLOCK_BYTES])
def test_ranks_equal_scoring_everything(spark, texts, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    docs = [(None if i == 7 else i // 2 if i > 320 else i, t) for i, t in enumerate(texts)]
    items = [(1, texts[0]), (2, texts[1] + " " + texts[1]), (2, "and w1"), (3, None), (4, "..."), (None, "unknown w5"), (5, "and"), (1, texts[0])]
    if block == 1:
        items = items[:3]
    table = spark.createDataFrame([(*d, "x", "x") for d in docs], DOCS).repartition(4)
    found = search.rank_documents(table, spark.createDataFrame([(*i, "x") for i in items], ITEMS), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(_ranked(docs, set(items), 7), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([(1, "a", "")], ITEMS)
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []
