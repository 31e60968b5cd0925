"""Which documents the corpus pipeline keeps, from a whole run."""

from __future__ import annotations

import random

import corpus_pipeline


def test_keeps_every_different_good_document(spark, tmp_path):
    draw = random.Random(6)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(2_000)]
    text = lambda: " ".join(draw.choices(vocabulary, k=60))
    near = lambda t: t.rsplit(" ", 1)[0] + " changed"
    good = [text() for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(good)]
    # Made-up rows: too short, repeating, exact and near copies, shared and missing ids.
    rows += [(100, "too short"), (101, "again " * 90), (102, None), (103, good[0]), (104, good[1].replace(" ", "\n")), (105, near(good[2]))]
    others = [text() for _ in range(4)]
    rows += [(200, others[0]), (200, others[1]), (None, others[2]), (None, others[3]), (None, others[3])]
    table = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == table.columns
    assert sorted(r["text"] for r in docs.collect()) == sorted([*good, *others])

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} <= {*range(30), 200, None}
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
