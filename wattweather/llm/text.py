"""Column expressions, and a cut of Arrow batches, shared by the text operators.

A word is a run of characters other than ASCII white space.  A null text
counts as an empty one, so it has no words and one empty line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Bytes of text that a Python worker works on at a time.
BATCH_BYTES = 4_000_000


def present(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text.cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order; empty for a text without words."""
    return F.array_remove(F.split(present(text), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(present(text), F.lit(WORD)).cast("long")


def lines(text: Column) -> Column:
    r"""The text split at \n, trailing empty lines included."""
    return F.split(present(text), "\n", -1)


def strip_spaces(text: Column) -> Column:
    """The text without ASCII white space at either end."""
    return F.trim(text, F.lit(SPACES))


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character unchanged."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def word_grams(words: Column, k: int) -> Column:
    """64-bit hashes of every run of ``k`` consecutive words, in text order."""
    starts = F.sequence(F.lit(0), F.size(words) - F.lit(k))
    grams = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(k)]))
    return F.when(F.size(words) >= k, grams).otherwise(F.array().cast("array<bigint>"))


def slices(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about ``size`` bytes in ``column``; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
