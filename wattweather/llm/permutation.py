"""Keyed pseudorandom permutations of ``0 .. size-1`` for any size.

A four-round Feistel network permutes the smallest even-bit domain that holds
``size``; values that fall outside are sent through again (cycle-walking),
which keeps the map one-to-one.  Any single index can be mapped on its own, so
no shuffled list is ever stored.
"""

from __future__ import annotations

import numpy as np

ROUNDS = 4


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute(index, size, key) -> np.ndarray:
    """The places of ``index`` in the permutation of ``size`` elements under ``key``.

    All three may be arrays of one length or single numbers; each element is
    mapped under its own size and key.  Indexes must lie in ``0 .. size-1``.
    """
    index, size, key = np.broadcast_arrays(*(np.asarray(x).astype(np.uint64) for x in (index, size, key)))
    largest = np.maximum(size, np.uint64(2)) - np.uint64(1)
    bits = np.floor(np.log2(largest.astype(np.float64) * (1 + 1e-15))).astype(np.uint64) + np.uint64(1)
    half = (bits + np.uint64(1)) // np.uint64(2)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, open_ = index.copy(), np.arange(len(index)) if index.ndim else None
    if open_ is None:
        return permute(index[None], size[None], key[None])[0]
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = out[open_] >> h, out[open_] & m
        for r in range(ROUNDS):
            salt = _mix(k + np.uint64(0x9E3779B97F4A7C15 * (r + 1) % 2**64))
            left, right = right, left ^ (_mix(right + salt) & m)
        out[open_] = (left << h) | right
        open_ = open_[out[open_] >= size[open_]]
    return out.astype(np.int64)
