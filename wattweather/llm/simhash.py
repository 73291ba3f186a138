"""Near-duplicate texts by SimHash and a self-join of the trie of all fingerprints.

A fingerprint has a bit set where over half of the text's 3-word shingles have
it set in their hash.  Fingerprints are joined as a binary trie: pairs of nodes
go down together, add up the bits in which they differ, and are given up as soon
as these are too many.  The top levels of the trie are dealt over the cluster, a
task per pair of near prefixes, and each task returns at most one link for each
of its fingerprints.  So a large group of near fingerprints never becomes a table
of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import ceil, log2

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wattweather.llm.components import connected_components
from wattweather.llm.text import present
from wattweather.session import materialize

SHINGLE = 3
SEED = 42
MAX_BITS = 3
# Fingerprints per prefix at which the trie's top levels are dealt to tasks.
PREFIX_SIZE = 50_000
# Node pairs with no more fingerprint pairs than this are compared directly.
DIRECT = 8
# Node pairs that go down together at a time, which bounds a task's memory.
FRONTIER = 500_000


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text; zero if it has no words.

    ``lower`` and ``split`` of bytes know ASCII letters and white space only.  A
    text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(SHINGLE))) if len(words) >= SHINGLE else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 50_000):
        octets = hashes[i:i + 50_000].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _cross(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of each range in ``a`` with all of the same row's range in ``b``."""
    wide = b[:, 1] - b[:, 0]
    sizes = (a[:, 1] - a[:, 0]) * wide
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a[row, 0] + at // wide[row], b[row, 0] + at % wide[row]


def trie_links(values: np.ndarray, max_bits: int, depth: int = 0,
               roots: tuple[tuple[int, int], tuple[int, int]] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of sorted distinct ``values`` that differ in at most ``max_bits`` bits.

    A trie node is a range of positions whose values share their first ``depth``
    bits.  ``roots`` are the two nodes to join, by default the whole trie with itself.
    """
    left, right = roots or ((0, len(values)), (0, len(values)))
    spent = int(values[left[0]] ^ values[right[0]]) >> (64 - depth) if depth and left[0] < left[1] and right[0] < right[1] else 0
    stack = [(depth, np.array([left]), np.array([right]), np.array([bin(spent).count("1")]))]
    while stack:
        depth, a, b, bits = stack.pop()
        alive = (bits <= max_bits) & (a[:, 0] < a[:, 1]) & (b[:, 0] < b[:, 1])
        a, b, bits = a[alive], b[alive], bits[alive]
        few = ((a[:, 1] - a[:, 0]) * (b[:, 1] - b[:, 0]) <= DIRECT) | (depth == 64)
        i, j = _cross(a[few], b[few])
        near = (np.bitwise_count(values[i] ^ values[j]) <= max_bits) & (i != j)
        if near.any():
            yield i[near], j[near]
        a, b, bits = a[~few], b[~few], bits[~few]
        if len(a) > FRONTIER:
            stack += [(depth, a[k:k + FRONTIER], b[k:k + FRONTIER], bits[k:k + FRONTIER])
                      for k in range(0, len(a), FRONTIER)]
        elif len(a):
            half = np.uint64(1 << (63 - depth))
            above = ~np.uint64((1 << (64 - depth)) - 1)
            (a0, a1), (b0, b1) = [[np.column_stack([node[:, 0], mid]), np.column_stack([mid, node[:, 1]])]
                                  for node in (a, b) for mid in [np.searchsorted(values, values[node[:, 0]] & above | half)]]
            apart = a[:, 0] != b[:, 0]  # a node joined with itself has the same two halves on both sides
            stack.append((depth + 1, np.concatenate([a0, a1, a0, a1[apart]]), np.concatenate([b0, b1, b1, b0[apart]]),
                          np.concatenate([bits, bits, bits + 1, bits[apart] + 1])))


def unite(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Give linked positions one parent.  All entries of ``parent`` are roots, before and after."""
    while True:
        i, j = parent[i], parent[j]
        apart = i != j
        if not apart.any():
            return
        i, j = i[apart], j[apart]
        np.minimum.at(parent, np.maximum(i, j), np.minimum(i, j))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values at most ``max_bits`` apart."""
    depth = ceil(log2(max(prints.count() / PREFIX_SIZE, 1)))
    prefix = F.shiftrightunsigned("fingerprint", 64 - depth) if depth else F.lit(0).cast("long")
    masks = [sum(1 << bit for bit in bits) for n in range(max_bits + 1) for bits in combinations(range(depth), n)]
    near = F.explode(F.array(*[F.lit(mask).cast("long") for mask in masks]))
    dealt = (prints.select("fingerprint", prefix.alias("prefix")).select("fingerprint", "prefix", near.alias("mask"))
             .select("fingerprint", F.least("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))).alias("low"),
                     F.greatest("prefix", F.col("prefix").bitwiseXOR(F.col("mask"))).alias("high")))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().astype(np.int64).view(np.uint64))
        parent = np.arange(len(values))
        if group["low"].iat[0] == group["high"].iat[0]:
            roots = ((0, len(values)), (0, len(values)))
        else:
            middle = int(np.searchsorted(values, np.uint64(int(group["high"].iat[0]) << (64 - depth))))
            roots = ((0, middle), (middle, len(values)))
        for i, j in trie_links(values, max_bits, depth, roots):
            unite(parent, i, j)
        moved = parent != np.arange(len(values))
        return pd.DataFrame({"a": values[moved].view(np.int64), "b": values[parent[moved]].view(np.int64)})

    return dealt.groupBy("low", "high").applyInPandas(join, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every text and group those linked by fingerprints at most ``max_bits`` apart.

    Returns ``id``, ``fingerprint`` (long) and ``component_id``, the smallest id
    that a chain of links reaches, one row per input row.  A null text counts as
    empty; texts without words have fingerprint zero and are linked like others.
    Ids may be repeated; a component whose ids are all null has a null
    ``component_id``.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), present(F.col(text_col)).cast("binary").alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text) for text in batch["text"]], np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    id_type = texts.schema["id"].dataType.simpleString()
    signed = materialize(texts.mapInPandas(sign, f"id {id_type}, fingerprint long"))
    firsts = materialize(signed.groupBy("fingerprint").agg(F.min("id").alias("first")))
    labels = connected_components(near_fingerprints(firsts, max_bits))
    named = firsts.join(labels, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    component = named.join(names, "component").select("fingerprint", "component_id")
    return signed.join(component, "fingerprint").select("id", "fingerprint", "component_id")
