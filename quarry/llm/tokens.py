"""Subword ids of whole texts, by a ``tokenizers`` vocabulary file.

A byte-level vocabulary encodes each stretch between word boundaries on its
own, so a text is cut before every space that precedes a visible character,
each distinct piece is encoded once per worker, and the ids are put together
again by array indexing. The ids equal those of encoding the text in one go.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "byte_bpe_50k.json"
END_ID = 0
#: Bytes, about, of the words that a worker remembers; those not met lately go first.
MAX_KNOWN = 70_000_000
#: Longer pieces, such as sentences without blanks, are not remembered.
MAX_WORD = 64
#: Characters that are encoded at once; the encodings take far more memory.
ENCODED_AT_ONCE = 200_000
#: Words that are encoded as one text, a line each.
WORDS_IN_RUN = 500
#: Text bytes handled at once inside a task (a longer text is handled alone).
SLICE_BYTES = 1_500_000

_BEFORE_WORD = re.compile(r" (?=\S)")
#: A space with more white space behind it, or none: not always a boundary.
_WIDE_GAP = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
_MARKS = ".,;:!?\"'()|*$%&#"


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes arrays of texts to one flat id array and the texts' lengths."""

    _by_path: dict[str, Encoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Texts with a special token in them are encoded in one piece.
        special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile(special or "(?!)")
        self.not_by_blanks = f"{_WIDE_GAP}|{special}" if special else _WIDE_GAP
        #: The id of a line feed, if it has one to itself.
        alone = self.tokenizer.encode("a\n b\nc\n", add_special_tokens=False).ids
        feed = self.tokenizer.encode("\n", add_special_tokens=False).ids
        self.line_feed = feed[0] if len(feed) == 1 and alone.count(feed[0]) == 3 else None
        #: Words met lately, and those of the time before.
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.known_size = 0

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The worker's encoder for ``path``, shared by the tasks it runs."""
        if path not in cls._by_path:
            cls._by_path[path] = cls(path)
        return cls._by_path[path]

    def _remember(self, word: str, ids: bytes) -> None:
        self.known[word] = ids
        self.known_size += 150 + len(word) + len(ids)

    def _encode(self, words: list[str]) -> list[bytes]:
        """The ids of each of ``words``, four bytes an id.

        Words with no white space but one space ahead are encoded line by line:
        a line feed is a boundary with an id of its own, which tells them apart.
        """
        out = []
        if self.line_feed is not None:
            plain = [bare.split() == [bare] for bare in (w.removeprefix(" ") for w in words)]
            lines = [w for w, p in zip(words, plain) if p]
            runs = ["\n".join(lines[a : a + WORDS_IN_RUN]) + "\n" for a in range(0, len(lines), WORDS_IN_RUN)]
            for encoded in self.tokenizer.encode_batch_fast(runs, add_special_tokens=False):
                ids = np.array(encoded.ids, np.uint32)
                data, ends = ids.tobytes(), (np.flatnonzero(ids == self.line_feed) * 4).tolist()
                out += [data[a:b] for a, b in zip([0, *(e + 4 for e in ends)], ends)]
            if len(out) == len(words):
                return out
            others, lines = [w for w, p in zip(words, plain) if not p], iter(out)
        else:
            plain, others, lines = [False] * len(words), words, iter(())
        single = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        return [next(lines) if p else array("I", next(single).ids).tobytes() for p in plain]

    def _pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of ``pieces``, four bytes an id.

        Marks at a piece's end are no part of its last word, so words are
        remembered without them.
        """
        if self.known_size > MAX_KNOWN // 2:
            self.known, self.older, self.known_size = {"": b""}, self.known, 0
        known, long = self.known, {"": b""}
        found = list(map(known.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        whole = [pieces[i] for i in missing]
        words = [p.rstrip(_MARKS) for p in whole]
        words = [w if w[-1:].isalnum() else p for w, p in zip(words, whole)]
        marks = [p[len(w) :] for w, p in zip(words, whole)]
        fresh = {*words, *marks}.difference(known)
        for word in fresh.intersection(self.older):
            self._remember(word, self.older[word])
        fresh = list(fresh.difference(known))
        ends = np.cumsum([len(w) for w in fresh]) // ENCODED_AT_ONCE
        for batch in np.split(np.arange(len(fresh)), np.flatnonzero(np.diff(ends)) + 1):
            batch = [fresh[i] for i in batch.tolist()]
            for word, ids in zip(batch, self._encode(batch)):
                if len(word) > MAX_WORD:
                    long[word] = ids
                else:
                    self._remember(word, ids)
        for i, w, m in zip(missing, words, marks):
            ids = known.get(w) or long[w]
            found[i] = ids + (known.get(m) or long[m]) if m else ids
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each followed by ``END_ID``, and id counts.

        A null text counts as empty and so has the end id alone.
        """
        if not len(texts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        split = pc.split_pattern(texts, " ")
        counts = pc.list_value_length(split).to_numpy().astype(np.int64)
        parts = split.flatten().dictionary_encode()
        first = np.cumsum(counts) - counts
        wide = np.flatnonzero(pc.match_substring_regex(texts, self.not_by_blanks).to_numpy(zero_copy_only=False))
        own = [[t] if self.special.search(t) else _BEFORE_WORD.split(t) for t in texts.take(pa.array(wide)).to_pylist()]
        # Looking for special tokens costs time, so it is left out where there are none.
        self.tokenizer.encode_special_tokens = not any(len(o) == 1 and self.special.search(o[0]) for o in own)
        openings = [o[0] for o in own] + parts.take(pa.array(first)).to_pylist()
        inner = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = self._pieces([" " + p for p in inner] + openings + [" " + p for o in own for p in o[1:]])
        found.append(np.uint32(END_ID).tobytes())
        code = parts.indices.to_numpy().astype(np.int64)
        code[first] = len(inner) + len(own) + np.arange(len(texts))
        if len(wide):
            at = len(inner) + len(openings)
            pieces = np.split(code, first[1:])
            for n, (text, o) in enumerate(zip(wide, own)):
                pieces[text] = np.concatenate([[len(inner) + n], np.arange(at, at + len(o) - 1)])
                at += len(o) - 1
            code, counts = np.concatenate(pieces), np.array(list(map(len, pieces)))
        text_ends = np.cumsum(counts)
        code = np.insert(code, text_ends, len(found) - 1)
        run = pa.array(found, pa.large_binary()).take(pa.array(code))
        _, offsets, data = run.buffers()
        ends = np.frombuffer(offsets, np.int64, len(run) + 1)[text_ends + np.arange(1, len(texts) + 1)] // 4
        return np.frombuffer(data, np.uint32, ends[-1]), np.diff(ends, prepend=0)


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def binary_column(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One binary value per end: the bytes of ``values`` up to it from the last."""
    offsets = np.concatenate([[0], ends]).astype(np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(values)]).cast(pa.binary())
