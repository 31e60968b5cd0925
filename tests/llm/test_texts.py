"""Operators on documents against plain Python over small made-up tables."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import exact_dedup, line_dedup, mixing, near_dedup, packing, quality, secrets, token_files
from quarry.llm.tokens import Encoder, vocabulary_path

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string, digest string, row string, part string, n_shingles string"


def _texts() -> list[str | None]:
    """Made-up texts: odd ones, copies, near copies and shared passages."""
    draw = random.Random(4)
    words = [f"wörd{i}" for i in range(500)] + ["The", "of", "it's", "x<|endoftext|>y"]
    shared = " ".join(draw.choices(words, k=60))
    texts = [None, "", " \n\t ", "one", "ONE ", "a  b\n  c \n d\t e\x0b", "😀 ### $$$", "same line\nsame line\n\nsame line"]
    for length in (3, 12, 70, 300):
        base = draw.choices(words, k=length)
        for _ in range(12):
            copy = list(base)
            for _ in range(draw.randint(0, length // 25 + 1)):
                copy[draw.randrange(length)] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [shared + " " + " ".join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(25)]
    return texts + ["long " * 20_000] + texts[:20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "c"][i % 4 if i > 30 else 1], "x", "x", "x", "x") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _crc(ids) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def ids() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary_path())
    return [e.ids + [0] for e in tokenizer.encode_batch([t or "" for t in _texts()], add_special_tokens=False)]


def test_packing_places_every_id_once(docs, ids):
    pieces = packing.packed_pieces(docs).collect()
    for p in pieces:
        assert p["doc_tokens"] == len(ids[p["doc_id"]])
        assert p["ids_crc32"] == _crc(ids[p["doc_id"]][p["start"] : p["start"] + p["length"]])
    assert sum(p["length"] for p in pieces) == sum(map(len, ids))
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert all(n == 1024 for s, n in filled.items() if s < max(filled))


def test_pipeline_returns_the_packed_ids(spark, docs, ids):
    run = [i for own in ids for i in own]
    pieces = corpus_pipeline.pack(spark, docs.coalesce(1).orderBy("doc_id"), "").orderBy("sequence_id", "offset").collect()
    assert np.frombuffer(b"".join(p["ids"] for p in pieces), "<u4").tolist() == run
    assert all(p["ids_crc32"] == zlib.crc32(p["ids"]) for p in pieces)


def test_token_files_round_trip(docs, ids, tmp_path):
    files = token_files.write_token_files(docs, vocabulary_path(), str(tmp_path))
    rows = {r["doc_id"]: r for r in token_files.read_token_files(files).collect()}
    start = 0
    for doc_id, own in enumerate(ids):
        assert (rows[doc_id]["start"], rows[doc_id]["n_tokens"]) == (start, len(own))
        assert np.frombuffer(rows[doc_id]["ids"], "<u4").tolist() == own
        start += len(own)


def test_blocks_keep_extreme_ids():
    draw = np.random.default_rng(0)
    for high in (1, 2, 50_000, 2**32):
        ids = draw.integers(0, high, 4096, dtype=np.uint64).astype(np.uint32)
        blocks = token_files.encode_blocks(ids)
        starts = np.cumsum([0, *map(len, blocks)])[:-1]
        assert (token_files.decode_blocks(b"".join(blocks), starts) == ids).all()


def test_encoder_equals_whole_texts():
    draw, encoder = random.Random(1), Encoder.of(vocabulary_path())
    texts = ["".join(draw.choices(" \n\tab.' é1<|　", k=draw.randint(0, 40))) for _ in range(2000)]
    ids, lengths = encoder.encode(pa.array(texts))
    whole = [e.ids + [0] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert lengths.tolist() == list(map(len, whole)) and ids.tolist() == list(itertools.chain(*whole))


def test_exact_groups(docs):
    texts = _texts()
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    for row in exact_dedup.exact_groups(docs).collect():
        bare = re.sub(r"[\x20\x09-\x0D]", "", texts[row["doc_id"]] or "")
        keep = min(groups[bare], key=lambda i: (-len(texts[i] or ""), i))
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(groups[bare]), keep == row["doc_id"])
        assert row["digest"] == hashlib.sha256(bare.encode()).digest()
    assert exact_dedup.drop_copies(docs.union(docs)).count() == len(groups)


def test_different_texts_stay_where_ids_are_shared_or_missing(spark):
    rows = [(None, "a b"), (None, "ab"), (None, "c"), (1, "d"), (1, "e"), (1, "e"), (2, "f"), (3, "f"), (3, "g"), (4, "c"), (5, None), (6, "h")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] or "" for r in kept) == ["", "a b", "c", "d", "e", "f", "g", "h"]
    assert (2, "f") in kept and (4, "c") in kept


def test_ids_of_special_tokens_and_long_pieces(monkeypatch):
    monkeypatch.setattr("quarry.llm.tokens.ENCODED_AT_ONCE", 50)
    texts = ["x<|endoftext|>y", "a  <|endoftext|> b", "<|endoftext|>.", "漢" * 300 + " 字" * 90, "a" * 80 + "." * 90, " " * 70 + "b", None, "..."]
    tokenizer, encoder = Tokenizer.from_file(vocabulary_path()), Encoder(vocabulary_path())
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    for size in (250_000_000, 0):
        monkeypatch.setattr("quarry.llm.tokens.MAX_KNOWN", size)
        ids, lengths = encoder.encode(pa.array(texts))
        assert ids.tolist() == [i for own in expected for i in own] and lengths.tolist() == list(map(len, expected))


def test_encoder_memory_is_bounded_and_keeps_words_in_use(monkeypatch):
    monkeypatch.setattr("quarry.llm.tokens.MAX_KNOWN", 40_000)
    encoder = Encoder(vocabulary_path())
    for part in range(20):
        texts = [f"often w{part}x{i}" for i in range(60)]
        ids, _ = encoder.encode(pa.array(texts))
        whole = [e.ids + [0] for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == list(itertools.chain(*whole))
        assert "often" in encoder.known and len(encoder.known) + len(encoder.older) < 600


def test_near_copies_with_shared_and_missing_ids(spark):
    draw = random.Random(8)
    text = lambda: " ".join(draw.choices([f"w{i}" for i in range(900)], k=80))
    near = lambda t: t.rsplit(" ", 1)[0] + " changed"
    a, b, c, d, e = (text() for _ in range(5))
    rows = [(5, a), (2, near(a)), (7, b), (7, c), (7, near(b)), (None, d), (None, near(d)), (None, e), (None, ""), (None, " "), (8, None), (9, near(e)), (9, near(e))]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, set_id string").repartition(3)
    found = near_dedup.drop_near_copies(docs)
    assert found.columns == docs.columns
    left = [(r["doc_id"], r["text"]) for r in found.collect()]
    fixed = [(2, near(a)), (7, c), (8, None), (9, near(e)), (None, ""), (None, " ")]
    assert all(left.count(row) == 1 for row in fixed)
    assert len(left) == len(fixed) + 2
    assert sum((7, t) in left for t in (b, near(b))) == 1 and sum((None, t) in left for t in (d, near(d))) == 1


def test_near_groups_equal_all_pairs(docs):
    sets = []
    for text in _texts():
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    least = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and least[a] != least[b]:
            low, high = sorted((least[a], least[b]))
            least = [low if x == high else x for x in least]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_groups(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in enumerate(sets)}


def test_sets_with_much_of_their_own_are_not_indexed():
    shingles, none = np.arange(40, dtype=np.uint64), np.zeros(40, bool)
    shared = np.arange(40) >= 10
    assert near_dedup.front_keys(shingles, shared, none).tolist() == [10]
    shared[10] = False
    assert len(near_dedup.front_keys(shingles, shared, none)) == 0


def test_repeated_lines_equal_all_pairs(spark):
    # Made-up lines of critical lengths with single edits.
    draw, rows = random.Random(5), []
    for _ in range(25):
        lines = ["".join(draw.choices("ab é", k=draw.choice([5, 19, 21, 64, 65, 66, 127, 512, 513, 4097])))]
        for _ in range(4):
            t = draw.choice(lines)
            at = draw.randint(0, len(t))
            lines.append(draw.choice([t[:at] + "b" + t[at:], t[:at] + t[at + 1 :], t[:at] + "c" + t[at + 1 :]]))
        rows += [(len(rows) + i, t + "\n\n" + draw.choice(lines)) for i, t in enumerate(lines)]

    def one_edit(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(b) - len(a) < 2 and a[i + (len(a) == len(b)) :] == b[i + 1 :]

    places = [(i, n, line) for i, t in rows for n, line in enumerate(t.split("\n")) if line.strip(" ")]
    expected = {}
    for k, (i, n, line) in enumerate(places):
        for x, y, other in places[:k]:
            if line == other or min(len(line), len(other)) >= 20 and one_edit(line, other):
                expected[i, n] = (x, y)
                break
    found = line_dedup.repeated_lines(spark.createDataFrame([*rows, (9999, None)], "doc_id long, text string")).collect()
    assert {tuple(r[:2]): tuple(r[2:4]) for r in found} == expected


def test_text_measures(docs):
    for row in docs.select("text", quality.text_measures(F.col("text")).alias("m")).collect():
        text, m = row["text"] or "", row["m"]
        words = re.findall(WORD, text)
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (m["n_symbols"], m["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_good_documents_measure_each_text_once(docs, monkeypatch):
    calls, measures = [], quality.text_measures
    monkeypatch.setattr(quality, "text_measures", lambda text: calls.append(text) or measures(text))
    good = quality.good_documents(docs, docs.selectExpr("doc_id", "1 AS quality"))
    assert good.columns == docs.columns and len(calls) == 1


def test_binomial_tail_is_exact(spark):
    df = spark.createDataFrame([(k, n) for n in (10, 900, 5000) for k in (0, 1, 5, 8, 30)], "k long, n long")
    for k, n, chance in df.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.01)).collect():
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1))
        assert chance == pytest.approx(exact if k < 0.01 * n else 1, rel=1e-8)


def test_cutoff_needs_enough_good_labels(spark):
    # Made-up measures: every good document has few symbols.
    row = "named_struct('n_words', 100L, 'word_chars', 500L, 'n_symbols', 1L, 'n_lines', 5L, 'n_dup_lines', 0L, 'n_repeat_words', 0L)"
    measured = spark.range(20_000).selectExpr("id AS doc_id", f"{row} AS measures")
    labels = spark.range(20_000).selectExpr("id AS doc_id", "1 AS quality")
    assert quality.choose_cutoffs(measured, labels)[1, "symbol_share"] == 0.02
    assert quality.choose_cutoffs(measured, labels.limit(500)) == {}


def test_labels_of_neighbouring_strata_are_joined(spark, caplog):
    # Made-up measures: every good document has few symbols, and no stratum has enough of them.
    row = "named_struct('n_words', if(id < 400, 20L, 100L), 'word_chars', 500L, 'n_symbols', 1L, 'n_lines', 5L, 'n_dup_lines', 0L, 'n_repeat_words', 0L)"
    measured = spark.range(900).selectExpr("id AS doc_id", f"{row} AS measures")
    labels = spark.range(900).selectExpr("id AS doc_id", "1 AS quality")
    cutoffs = quality.choose_cutoffs(measured, labels)
    assert cutoffs[0, "symbol_share"] == cutoffs[1, "symbol_share"] == 0.02
    assert "is off" not in caplog.text
    assert quality.choose_cutoffs(measured, labels.where("doc_id < 300")) == {}
    assert caplog.text.count("is off") == len(quality.CUTOFFS) * len(quality.STRATA)
    assert quality.joined_strata([166, 1200, 1500, 464], 795) == [0, 0, 1, 1]
    assert quality.joined_strata([800, 10, 10, 900], 795) == [0, 1, 1, 1]


def test_places_of_very_many_secrets(spark):
    # Made-up tokens; every third is too short to count.
    texts = ["".join(f"é token={'a1' * (1 + i % 3)}x9 " for i in range(n)) for n in (255, 256, 512, 1000)]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        expected = [m.span() for m in re.finditer(r"token=([a-z0-9]+)", texts[row["doc_id"]]) if len(m[1]) >= 6]
        assert [(s["start"], s["end"]) for s in row["strong"]] == expected


def test_secret_parts_need_their_complement(spark):
    # Made-up credentials.
    key = "AbCdEfGhIj0123456789AbCdEfGhIj0123456789"
    texts = [f"😀 user: bob key {key} at https://x.example.com:80 end", f"key {key} alone", "https://x.example.com", "token=ab token: abcdef", None]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = dict(found.select("doc_id", secrets.as_text(F.col("spans"))).collect())
    assert spans == {0: "account:2:11,key:16:56,endpoint:60:84", 1: "", 2: "", 3: "assign:9:22", 4: ""}


def test_key_directly_after_an_equals_sign(spark):
    # Made-up credentials.
    key = "AbCdEfGhIj0123456789AbCdEfGhIj0123456789"
    text = f"AWS_ACCESS_KEY_ID=AKIA{'B' * 16}\nAWS_SECRET_ACCESS_KEY={key}\n"
    spans = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [text[s["start"] : s["end"]] for s in spans] == ["AKIA" + "B" * 16, key]


def test_secret_parts_are_linked_wherever_they_stand(spark):
    # Made-up credentials.
    who, key = "AKIA" + "B" * 16, "AbCdEfGhIj0123456789AbCdEfGhIj0123456789"
    texts = ["." * n + f" {who}" + " " * 190 + key for n in range(200)]
    texts += [f"token={'x' * 700} user: bob", f"user: bob token={'x' * 700}", who + " " * 201 + key]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    kinds = {r["doc_id"]: [secrets.KINDS[s["kind"]] for s in r["spans"]] for r in found.collect()}
    assert all(kinds[n] == ["access", "key"] for n in range(200))
    assert [kinds[n] for n in range(200, 203)] == [["assign", "account"], ["account", "assign"], ["access"]]


def test_mix_meets_targets(docs):
    sized = mixing.sized_documents(docs)
    thresholds = {r["source"]: r for r in mixing.source_thresholds(sized).collect()}
    size = sum(t["source_size"] for t in thresholds.values())
    assert sum(t["target"] for t in thresholds.values()) == pytest.approx(1.5 * size)
    assert all(t["target"] <= 2 * t["source_size"] + 1e-6 for t in thresholds.values())
    assert sorted(mixing.mix_documents(docs).select("doc_id").collect()) == sorted(mixing.mix_documents(docs.repartition(2)).select("doc_id").collect())


def test_mix_of_few_long_documents_misses_by_half_of_one_at_most(spark):
    sized = spark.range(5).selectExpr("'a' AS source", "20000L AS size", "id * 50000000000000 + 7 AS hash")
    for share in (1.05, 1.15, 1.55, 1.95):
        mix = mixing.with_repeats(sized, mixing.source_thresholds(sized, share=share))
        taken, target = mix.selectExpr("sum(size * repeats)", "first(target)").first()
        assert abs(taken - target) <= 10_000
