"""Hashes of words and of runs of words, for batches of texts in NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that order among them is as good as random."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """A 64-bit hash of every word of every UTF-8 text, each distinct word hashed once.

    ``bytes.split`` parts words at ASCII white space only.
    """
    split = [text.split() for text in texts]
    words = pa.array([word for found in split for word in found], pa.binary()).dictionary_encode()
    hashes = pd.util.hash_array(np.array(words.dictionary.to_pylist(), dtype=object), categorize=False)
    flat = hashes[words.indices.to_numpy()] if len(words) else np.array([], np.uint64)
    return np.split(flat, np.cumsum([len(found) for found in split])[:-1]) if texts else []


def grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` words; a shorter text is one run, an empty one has none."""
    k = min(k, len(words))
    total = words[:len(words) - k + 1].copy() if k else words
    for i in range(1, k):
        total = total * SPREAD + words[i:len(words) - k + 1 + i]
    return mix(total + np.uint64(k))


def numbered(values: np.ndarray) -> np.ndarray:
    """Hashes of the values with their occurrence numbers, so that repeats differ."""
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    opens = np.concatenate([[True], ranked[1:] != ranked[:-1]])[:len(values)]
    first = np.maximum.accumulate(np.where(opens, np.arange(len(values)), 0))
    number = np.empty(len(values), np.uint64)
    number[order] = np.arange(len(values)) - first
    return mix(values + number * SPREAD)
