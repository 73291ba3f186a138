"""Near-duplicate texts by Order MinHash, checked by banded alignment.

The 5-word shingles of a text are numbered by occurrence.  Each of many hash
functions picks the smallest few of them, and these, kept in text order, make
one bucket key; texts share a key with a chance that falls steeply with their
edit similarity.

Most of a large group of copies are like one text, the original or its nearest
copy, which also shares more buckets with others than any of them.  So each
bucket's texts are first aligned with the one that meets most texts.  Then all
buckets are sorted by minima of their texts, in several orders, and neighbours
that no chain of links joins yet are aligned.  This is repeated in other orders
until it finds no new link or each minimum has served.  Every pass aligns a fixed
number of pairs per text, however large its bucket is.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.llm.components import connected_components
from wattweather.llm.shingles import grams, mix, numbered, word_hashes
from wattweather.llm.text import present
from wattweather.session import few_rows_to_python, free_shuffle_files, materialize

SHINGLE = 5
TABLES = 28
# Shingles in a key.  Texts with few shingles need shorter keys; the ranges overlap,
# so that two texts whose lengths differ by a fifth always share one kind.
PICKS, SHORT_PICKS = 6, 4
LONG_FROM, SHORT_TO = 20, 26
# Minima in one order of a bucket's texts, and orders in one pass.
ORDER_MINIMA, ORDERS = 3, 3
# Texts, or pairs of them, that a Python process gets at a time.
TEXTS_AT_ONCE = 500
SALTS = mix(np.arange(1, TABLES + 1, dtype=np.uint64))


def signature(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Order MinHash keys of a text, given its word hashes, and each function's minimum."""
    labels = numbered(grams(words, SHINGLE))
    kinds = [PICKS] * (len(labels) >= LONG_FROM) + [SHORT_PICKS] * (len(labels) <= SHORT_TO)
    keys, minima = [], []
    step = max(1, 100_000 // len(labels))
    for table in range(0, TABLES, step):
        salts = SALTS[table:table + step, None]
        order = mix(labels ^ salts)
        minima.append(mix(order.min(axis=1) ^ salts[:, 0]))
        for picks in kinds:
            count = min(picks, len(labels))
            least = np.argpartition(order, count - 1, axis=1)[:, :count]
            key = salts[:, 0] + np.uint64(picks)
            for label in labels[np.sort(least, axis=1)].T:
                key = mix(key * np.uint64(31) + label)
            keys.append(key)
    return np.concatenate(keys).view(np.int64), (np.concatenate(minima) >> np.uint64(33)).astype(np.int32)


def alignment_similarity(a: np.ndarray, b: np.ndarray, threshold: float) -> float:
    """Shingles aligned in order, as a part of all shingles of both texts.

    Only shingles whose positions differ by no more than texts of similarity
    ``threshold`` allow are aligned.  Numbered shingles are unique, so the
    longest common subsequence is a longest rising run of positions.
    """
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - threshold) * (len(a) + len(b)) + 1
    close = np.abs(at_a - at_b) <= band
    rising = at_b[close][np.argsort(at_a[close])]
    if len(rising) > 1 and (np.diff(rising) < 0).any():
        tails: list[int] = []
        for at in rising.tolist():
            i = bisect_left(tails, at)
            tails[i:i + 1] = [at]
        matched = len(tails)
    else:
        matched = len(rising)
    return matched / max(len(a) + len(b) - matched, 1)


def _verified(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """``leader``, ``key`` and whether the two texts are ``alike``."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            alike = []
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                sides = [[numbered(grams(words, SHINGLE)) for words in word_hashes(part[side].tolist())]
                         for side in ("leader_text", "text")]
                alike += [alignment_similarity(a, b, threshold) >= threshold for a, b in zip(*sides)]
            yield batch[["leader", "key"]].assign(alike=alike)

    leaders = texts.select(F.col("key").alias("leader"), F.col("text").alias("leader_text"))
    with few_rows_to_python(texts.sparkSession, TEXTS_AT_ONCE):
        return materialize(pairs.join(texts, "key").join(leaders, "leader").mapInPandas(
            compare, "leader long, key long, alike boolean"))


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs of neighbours in a sorted bucket that belong to separate components."""
    last = None
    for batch in batches:
        rows = batch if last is None else pd.concat([last, batch])
        bucket, component, key = (rows[c].to_numpy() for c in ("bucket", "component", "key"))
        at = np.flatnonzero((bucket[1:] == bucket[:-1]) & (component[1:] != component[:-1]))
        yield pd.DataFrame({"leader": np.minimum(key[at], key[at + 1]), "key": np.maximum(key[at], key[at + 1])})
        last = rows.tail(1)


def _joined(labels: DataFrame | None, found: DataFrame) -> DataFrame:
    """``node`` and ``component`` after the new links; known components enter as stars, which join at once."""
    links = found.where("alike").select(F.col("leader").alias("a"), F.col("key").alias("b"))
    if labels is not None:
        links = links.union(labels.where("node != component").select("node", "component"))
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          threshold: float = 0.8) -> DataFrame:
    """Group texts linked by similarities of at least ``threshold``.

    Returns ``id``, ``group_id`` (the smallest id of the group, the row's own if
    it is alone) and ``text_key`` (a hash of the text), one row per input row.
    Equal texts are always one group; a null text counts as empty.  Texts under
    five words are one shingle each.  Rows with a null id are grouped like
    others; a group that has no other ids has a null ``group_id``.
    """
    text = present(F.col(text_col))
    keyed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[i:i + TEXTS_AT_ONCE]
                signed = [signature(words) if len(words) else (None, None) for words in word_hashes(part["text"].tolist())]
                yield pd.DataFrame({"key": part["text_key"], "buckets": [keys for keys, _ in signed],
                                    "minima": [minima for _, minima in signed]})

    with few_rows_to_python(docs.sparkSession, TEXTS_AT_ONCE):
        signed = materialize(keyed.where(F.length("text") > 0).select("text_key", "text")
                             .mapInPandas(sign, "key long, buckets array<long>, minima array<int>")
                             .where("buckets is not null").dropDuplicates(["key"]))
    entries = signed.select("key", F.explode("buckets").alias("bucket"))
    members = materialize(entries.join(entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"))
    met = materialize(members.groupBy("key").agg(F.sum("size").alias("met")))
    texts = materialize(keyed.join(met.select(F.col("key").alias("text_key")), "text_key")
                        .groupBy(F.col("text_key").alias("key")).agg(F.first("text").alias("text")))
    free_shuffle_files(docs.sparkSession)
    central = members.join(met, "key").groupBy("bucket").agg(F.max_by("key", F.struct("met", "key")).alias("central"))
    pairs = members.join(central, "bucket").where("key != central").select(
        F.least("central", "key").alias("leader"), F.greatest("central", "key").alias("key"))
    minima = signed.join(met, "key", "left_semi").select("key", "minima")
    checked = found = _verified(pairs.distinct(), texts, threshold)
    labels = None
    for first in range(1, TABLES - ORDERS * ORDER_MINIMA + 2, ORDERS * ORDER_MINIMA):
        free_shuffle_files(docs.sparkSession)
        labels = _joined(labels, found)
        # Each order has buckets of its own; sorting by place too spreads a large one over many tasks.
        places = F.array(*[F.slice("minima", first + i * ORDER_MINIMA, ORDER_MINIMA) for i in range(ORDERS)])
        placed = (minima.join(labels, F.col("key") == F.col("node"), "left")
                  .select("key", F.coalesce("component", "key").alias("component"), F.posexplode(places).alias("order", "place")))
        pairs = (members.select("bucket", "key").join(placed, "key").withColumn("bucket", F.xxhash64("bucket", "order"))
                 .repartitionByRange("bucket", "place", "key").sortWithinPartitions("bucket", "place", "key")
                 .select("bucket", "component", "key").mapInPandas(_neighbours, "leader long, key long"))
        found = _verified(pairs.distinct().join(checked, ["leader", "key"], "left_anti"), texts, threshold)
        if found.where("alike").isEmpty():
            break
        checked = checked.union(found)
    else:
        labels = _joined(labels, found)
    grouped = keyed.select("id", "text_key").join(labels, F.col("text_key") == F.col("node"), "left").select(
        "id", "text_key", F.coalesce("component", "text_key").alias("component"))
    names = grouped.groupBy("component").agg(F.min("id").alias("group_id"))
    return grouped.join(names, "component").select("id", "group_id", "text_key")
