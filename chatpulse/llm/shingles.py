"""Word hashes of many texts at once, and the sets of word shingles made from them."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from chatpulse.llm.tokens import words_of

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def word_hashes(texts: pa.Array, key: str = "0123456789123456") -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (between ASCII white space), and where those of each text begin and end."""
    words, bounds = words_of(texts)
    coded = words.dictionary_encode()
    distinct = np.array(coded.dictionary.to_pylist(), object)
    return pd.util.hash_array(distinct, hash_key=key, categorize=False)[coded.indices.to_numpy()], bounds


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of `width` words, by the place of its first word; runs that would pass
    the end are missing."""
    found = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        found = found * MULTIPLIER + words[i:i + len(found)]
    return mix(found)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles of `width` words, A-Z in lower case, as sorted hashes. A text
    with fewer words has one shingle, all its words; a text without words has none."""
    words, bounds = word_hashes(pc.ascii_lower(texts))
    windows, sets = window_hashes(words, width), []
    for a, b in zip(bounds, bounds[1:]):
        sets.append(np.unique(windows[a:b - width + 1]) if b - a >= width else window_hashes(words[a:b], b - a)[:int(b > a)])
    return sets
