"""SimHash groups against a comparison of all pairs of fingerprints."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from wattweather.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(len(words) - 2, 1))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    """The smallest position that a chain of links reaches from each position."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def invented_texts() -> list[str | None]:
    rng = random.Random(5)
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "ONE two", "É é", "a\x0bb  c\nd", "again again again again"]
    original = [f"w{rng.randrange(5000)}" for _ in range(2500)]
    for _ in range(60):  # copies of one text, each with a few other words
        copy = list(original)
        for _ in range(3):
            copy[rng.randrange(len(copy))] = f"n{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    return texts + [" ".join(f"w{rng.randrange(5000)}" for _ in range(rng.randrange(1, 40))) for _ in range(60)] + [" ".join(original)] * 3


@pytest.mark.parametrize("prefix_size", [50_000, 10])
def test_components(spark, monkeypatch, prefix_size):
    monkeypatch.setattr(simhash, "PREFIX_SIZE", prefix_size)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, text, i) for i, text in enumerate(texts)], "doc_id long, text string, fingerprint int")
    rows = sorted(simhash.simhash_components(docs).collect())
    prints = [plain_fingerprint(text) for text in texts]
    assert [row.fingerprint % 2 ** 64 for row in rows] == prints
    assert [row.component_id for row in rows] == plain_components(prints, 3)
    assert len({row.component_id for row in rows}) < len(set(prints))


def test_links_of_close_and_distant_values():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (40, 30, 2), dtype=np.uint64)
    values = np.unique(centres[:, None] ^ flips[..., 0] ^ flips[..., 1])
    found = {(min(i, j), max(i, j)) for a, b in simhash.trie_links(values, 3) for i, j in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values))
                     if int(values[i] ^ values[j]).bit_count() <= 3}


def test_null_and_repeated_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (7, "a b c"), (7, "x y z"), (None, "p q r s")], "doc_id long, text string")
    rows = simhash.simhash_components(docs).collect()
    assert sorted((row.id or 0, row.component_id or 0) for row in rows) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.simhash_components(docs.limit(0)).count() == 0
