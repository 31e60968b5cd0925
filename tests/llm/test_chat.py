"""Chat transcripts over small made-up conversations."""

from __future__ import annotations

from quarry.llm import chat


def test_snapshots_collapse_into_the_longest(spark):
    # Made-up chat turns.
    talk = [(0, "user", "hi"), (1, "assistant", "hello <|im_end|>"), (2, "user", None), (1500, None, "late")]
    logged = {1: talk[:2], 2: talk, 3: talk, 4: talk[:1], 5: [(0, "user", "other")], 6: [*talk[:2], talk[0]], 7: [(None, "user", "hi")]}
    rows = [(c, *t) for c, turns in logged.items() for t in turns] + [(None, 0, "user", "lost")]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    texts = {(r["conv_id"], r["part"]): r["text"] for r in found}
    assert set(texts) == {(2, 0), (2, 1), (5, 0), (7, 0)}
    assert texts[2, 0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello < |im_end|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    assert texts[2, 1] == "<|im_start|>unknown\nlate<|im_end|>\n"
    assert {r["n_equal"] for r in found if r["conv_id"] == 2} == {2}
