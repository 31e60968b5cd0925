"""Words of whole texts as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.DictionaryArray]:
    """The number of words of each text, and the words of all texts in a row.

    Words are what space, tab, line feed, vertical tab, form feed and carriage
    return leave between them. A null text has none. ``lower`` turns A-Z alone
    into lower case.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    for blank in "\t\n\x0b\f\r":
        texts = pc.replace_substring(texts, blank, " ")
    # ``ascii_lower`` garbles slices of arrays, which ``texts`` no longer is.
    split = pc.split_pattern(pc.ascii_lower(texts) if lower else texts, " ")
    words = split.flatten()
    full = pc.not_equal(words, "")
    before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    ends = before[np.cumsum(pc.list_value_length(split).to_numpy(), dtype=np.int64)]
    return np.diff(ends, prepend=0), words.filter(full).dictionary_encode()
