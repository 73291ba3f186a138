"""K-d trees over letter counts, searched for words one letter apart.

Changing one letter of a word raises one of its letter counts and lowers
another; adding one raises a single count.  So the counts of near words differ
by at most two in all, and a search can leave out every box of the tree that is
further from the word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

# Letters a-z have a count each; all others share six.
DIMENSIONS = 32
COMPARE_BYTES = 1 << 24


def letters(words: list[str]) -> np.ndarray:
    """The code points of words of one length, one row per word."""
    length = len(words[0]) if words else 0
    return np.array(words, dtype=f"<U{max(length, 1)}").view(np.uint32).reshape(len(words), -1)[:, :length]


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs, up to 120 times; an edit changes no count by more than one."""
    dimension = np.where((codes >= 97) & (codes <= 122), codes - 97, 26 + codes % 6)
    counts = np.zeros((len(codes), DIMENSIONS), np.int64)
    np.add.at(counts, (np.arange(len(codes))[:, None], dimension), 1)
    return np.minimum(counts, 120).astype(np.int8)


@dataclass
class Box:
    """A box of the tree: its bounds, and either two halves or the rows of a leaf."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    dimension: int = 0
    cut: int = 0
    halves: list[Box] = field(default_factory=list)


def grow(points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None, low: np.ndarray | None = None,
         high: np.ndarray | None = None) -> Box:
    """The tree of ``points``; leaves hold up to ``leaf_size`` rows, or more if their points are equal.

    The bounds are those of the cuts, so they also hold for points added later.
    """
    rows = np.arange(len(points)) if rows is None else rows
    box = Box(np.zeros(DIMENSIONS, np.int8) if low is None else low,
              np.full(DIMENSIONS, 120, np.int8) if high is None else high, rows)
    if len(rows) > leaf_size:
        found = points[rows]
        cuts = np.sort(found, axis=0)[(len(rows) - 1) // 2]
        # A cut at the largest value would leave one half empty.
        cuts = np.where(cuts == found.max(axis=0), cuts - 1, cuts)
        below = (found <= cuts).sum(axis=0)
        box.dimension = int(np.argmin(np.abs(2 * below - len(rows))))
        box.cut = int(cuts[box.dimension])
        left = found[:, box.dimension] <= box.cut
        if left.any() and not left.all():
            middle_high, middle_low = box.high.copy(), box.low.copy()
            middle_high[box.dimension], middle_low[box.dimension] = box.cut, box.cut + 1
            box.halves = [grow(points, leaf_size, rows[left], box.low, middle_high),
                          grow(points, leaf_size, rows[~left], middle_low, box.high)]
    return box


def tighten(box: Box, points: np.ndarray) -> Box:
    """Shrink every box to the points in it."""
    box.low, box.high = points[box.rows].min(axis=0), points[box.rows].max(axis=0)
    for half in box.halves:
        tighten(half, points)
    return box


def leaves(box: Box) -> list[Box]:
    return [leaf for half in box.halves for leaf in leaves(half)] if box.halves else [box]


def near_boxes(box: Box, queries: np.ndarray, more: int, fewer: int,
               at: np.ndarray | None = None) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves that may hold points with up to ``more`` letters added and ``fewer`` removed.

    Yields each leaf with the rows of ``queries`` that reach it.
    """
    at = np.arange(len(queries)) if at is None else at
    counts = queries[at]
    reached = ((np.maximum(box.low - counts, 0).sum(axis=1) <= more)
               & (np.maximum(counts - box.high, 0).sum(axis=1) <= fewer))
    at = at[reached]
    if len(at) and box.halves:
        for half in box.halves:
            yield from near_boxes(half, queries, more, fewer, at)
    elif len(at):
        yield box, at


def near_counts(tree: Box, points: np.ndarray, queries: np.ndarray, more: int,
                fewer: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and ``points`` whose counts differ by no more than the given letters."""
    for leaf, at in near_boxes(tree, queries, more, fewer):
        found = points[leaf.rows]
        step = max(1, COMPARE_BYTES // found.size)
        for i in range(0, len(at), step):
            part = at[i:i + step]
            change = found[None] - queries[part][:, None]
            near = (np.maximum(change, 0).sum(axis=2) <= more) & (np.maximum(-change, 0).sum(axis=2) <= fewer)
            query, point = np.nonzero(near)
            yield part[query], leaf.rows[point]


def one_letter_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each row of code points becomes the other by one letter changed or, if longer, added."""
    length = short.shape[1]
    if long.shape[1] == length:
        return (short != long).sum(axis=1) == 1
    start = np.logical_and.accumulate(short == long[:, :length], axis=1).sum(axis=1)
    end = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return start + end >= length
