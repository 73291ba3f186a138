"""Removal of passages that stand earlier in the corpus.

Every window of 20 words is sent to the shard that its smallest 8-word hash
names, so equal windows always meet; neighbouring windows with the same hash
travel as one segment.  The hashes are counted first, and segments whose hash
stands nowhere else stay behind.  Each shard builds an FM-index of its segments and
streams their windows through a backward search.  Windows with several matches
are removed wherever they are not the first.

A passage that very many documents share would send all of them to one shard.
Segments of such hot hashes are dealt over all shards by document, and each
shard passes on the first place it found for each of their windows; the first
of these places is the passage's origin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.llm.fm_index import FMIndex
from wattweather.llm.shingles import SPREAD, grams, mix, word_hashes
from wattweather.llm.text import present
from wattweather.session import free_shuffle_files, materialize

WINDOW = 20
ANCHOR = 8
# A pattern is a window cut into phrases: one search step covers five words.
PHRASE = 5
# One document in so many is read to find the hot hashes, which changes only where work is done.
HOT_SAMPLE = 16
# About a third of these are repeated and reach the shard.
SEGMENTS_PER_SHARD = 300_000
FOUND = "row_key long, start int, stop int, anchor long, digest long"


def segment_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first word and end of each run of windows with one anchor."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, int), np.zeros(0, int)
    anchors = grams(words, ANCHOR)
    at = np.lib.stride_tricks.sliding_window_view(anchors, WINDOW - ANCHOR + 1).argmin(axis=1)
    at = at + np.arange(len(at))
    opens = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
    return anchors[at[opens]].view(np.int64), opens, np.concatenate([opens[1:], [len(at)]]) + WINDOW - 1


def window_segments(words: np.ndarray, *wanted: np.ndarray) -> list[tuple[int, int, bytes]]:
    """Anchor, first word and word hashes of each segment whose anchor is in one of the ``wanted`` arrays."""
    anchors, opens, ends = segment_places(words)
    kept = np.flatnonzero(np.any([np.isin(anchors, some) for some in wanted], axis=0))
    short = (words >> np.uint64(32)).astype("<u4")
    return [(key, start, short[start:end].tobytes())
            for key, start, end in zip(anchors[kept].tolist(), opens[kept].tolist(), ends[kept].tolist())]


def later_windows(segments: pd.DataFrame) -> pd.DataFrame:
    """What one shard finds in its segments.

    Rows without a ``digest`` are words in windows that also start earlier:
    ``row_key``, ``start`` and ``stop``.  Rows with one are the first places of the
    windows of hot segments, which other shards may hold too.
    """
    # An anchor found once cannot belong to a repeated window, unless other shards have it.
    segments = segments[segments["anchor"].duplicated(keep=False) | segments["hot"]]
    if segments.empty:
        return pd.DataFrame({"id": segments["id"], "row_key": segments["row_key"], "start": segments["start"],
                             "stop": segments["start"], "anchor": segments["anchor"], "digest": segments["anchor"]})
    segments = segments.sort_values(["id", "start", "row_key"], na_position="first")
    # A blank word behind each segment gives every chain of phrases an end mark of its own.
    words = np.frombuffer(b"".join(x for found in segments["words"] for x in (found, bytes(4))), "<u4").astype(np.uint64)
    lengths = segments["words"].map(len).to_numpy() // 4 + 1
    ends = np.cumsum(lengths)
    segment = np.repeat(np.arange(len(lengths)), lengths)
    left = ends[segment] - np.arange(len(words))
    phrases = np.zeros(len(words), np.uint64)
    for i in range(PHRASE):
        phrases = phrases * SPREAD + np.roll(words, -i)
    whole = left > PHRASE
    symbols = np.zeros(len(words) + 1, np.int64)
    symbols[:-1][whole] = np.unique(mix(phrases[whole]), return_inverse=True)[1] + 1
    following = np.append(np.where(whole, np.arange(len(words)) + PHRASE, len(words)), len(words))
    windows = np.flatnonzero(left > WINDOW)
    low, high = FMIndex(symbols, following, WINDOW // PHRASE).search(
        symbols[windows[:, None] + np.arange(0, WINDOW, PHRASE)])
    start = segments["start"].to_numpy()[segment[windows]] + windows - (ends - lengths)[segment[windows]]
    document = pd.factorize(segments["id"], use_na_sentinel=False)[0][segment[windows]]
    again = np.flatnonzero(high - low > 1)
    order = again[np.lexsort((start[again], document[again]))]
    _, first, which = np.unique(low[order], return_index=True, return_inverse=True)
    origin = order[first[which]]
    is_later = np.zeros(len(windows), bool)
    is_later[order[(document[order] != document[origin]) | (start[order] != start[origin])]] = True
    later, firsts = np.flatnonzero(is_later), np.flatnonzero(~is_later & segments["hot"].to_numpy()[segment[windows]])
    begin, seg = start[later], segment[windows[later]]
    opens = np.flatnonzero(np.concatenate([[True], (np.diff(begin) != 1) | (np.diff(seg) != 0)])[:len(later)])
    closes = np.concatenate([opens[1:], [len(later)]])[:len(opens)] - 1
    digest = np.zeros(len(firsts), np.uint64)
    for i in range(WINDOW):
        digest = digest * SPREAD + words[windows[firsts] + i]
    rows = segments[["id", "row_key", "anchor"]].iloc[np.concatenate([seg[opens], segment[windows[firsts]]])]
    return rows.assign(start=np.concatenate([begin[opens], start[firsts]]).astype("int32"),
                       stop=np.concatenate([begin[closes], start[firsts]]).astype("int32") + WINDOW,
                       digest=pd.array(mix(digest).view(np.int64), "Int64").insert(0, pd.NA).take(
                           np.concatenate([np.zeros(len(opens), int), np.arange(len(firsts)) + 1])))[
        ["id", "row_key", "start", "stop", "anchor", "digest"]]


def document_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``row_key`` and ``anchor`` of every segment."""
    for batch in batches:
        for i in range(0, len(batch), 500):
            part = batch.iloc[i:i + 500]
            found = [segment_places(words)[0] for words in word_hashes(part["text"].tolist())]
            yield pd.DataFrame({"row_key": np.repeat(part["row_key"].to_numpy(), [len(f) for f in found]),
                                "anchor": np.concatenate([np.zeros(0, np.int64), *found])})


def hot_anchors(rows: DataFrame, shards: int) -> tuple[np.ndarray, int]:
    """Anchors with more segments than a quarter of an average shard, at most ``4 * shards``, and the number of shards.

    There are more shards than asked for if the corpus needs them.
    """
    counts = materialize(rows.where(F.pmod("row_key", F.lit(HOT_SAMPLE)) == 0).select("row_key", "text")
                         .mapInPandas(document_anchors, "row_key long, anchor long").groupBy("anchor").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    shards = max(shards, total * HOT_SAMPLE // SEGMENTS_PER_SHARD)
    hot = counts.where(F.col("count") * 4 * shards > total).collect()
    return np.array([r.anchor for r in hot], np.int64), shards


def search_shards(rows: DataFrame, id_type: str, shards: int) -> DataFrame:
    """Send the segments that may be repeated to their shards and return what these find."""
    hot, shards = hot_anchors(rows, shards)
    hot = rows.sparkSession.sparkContext.broadcast(hot)

    def usual_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in document_anchors(batches):
            yield found[~np.isin(found["anchor"].to_numpy(), hot.value)]

    # Hot anchors are known to be repeated, so no group here is large.
    repeated = (rows.select("row_key", "text").mapInPandas(usual_anchors, "row_key long, anchor long")
                .withColumn("places", F.count("*").over(Window.partitionBy("anchor"))).where("places > 1")
                .groupBy("row_key").agg(F.collect_set("anchor").alias("repeated")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        none = np.zeros(0, np.int64)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                found = [window_segments(words, hot.value, none if anchors is None else anchors)
                         for words, anchors in zip(word_hashes(part["text"].tolist()), part["repeated"])]
                repeat = np.repeat(np.arange(len(part)), [len(f) for f in found])
                out = pd.DataFrame([s for f in found for s in f], columns=["anchor", "start", "words"])
                yield out.assign(id=part["id"].to_numpy()[repeat], row_key=part["row_key"].to_numpy()[repeat],
                                 hot=np.isin(out["anchor"].to_numpy(np.int64), hot.value))[
                    ["id", "row_key", "anchor", "start", "words", "hot"]]

    segments = rows.join(repeated, "row_key", "left").select("id", "row_key", "text", "repeated").mapInPandas(
        cut, f"id {id_type}, row_key long, anchor long, start int, words binary, hot boolean")
    dealt_by = F.when(F.col("hot"), F.xxhash64("anchor", "row_key")).otherwise(F.col("anchor"))
    return materialize(segments.groupBy(F.pmod(dealt_by, F.lit(shards)).alias("shard"))
                       .applyInPandas(later_windows, f"id {id_type}, {FOUND}"))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shards: int | None = None) -> DataFrame:
    """Remove each word covered by a 20-word window that also starts earlier in the corpus.

    Earlier means a smaller id, or the same id and an earlier word.  Returns
    ``id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined by one
    space), one row per input row.  A null text has no words.  Null ids come
    first.  Rows with equal ids are one document: a window at the same place in
    both is not earlier.  ``shards`` is the least number of shards, by default
    four for each shuffle partition; a large corpus gets more.
    """
    shards = shards or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = present(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(id_col), text).alias("row_key"),
                       text.cast("binary").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    found = search_shards(rows, id_type, shards)
    free_shuffle_files(docs.sparkSession)
    # Each shard names at most one first place of a window, so these groups are no larger than the number of shards.
    origin = F.min(F.struct("id", "start")).over(Window.partitionBy("anchor", "digest"))
    elsewhere = (found.where("digest is not null").withColumn("origin", origin)
                 .where(~(F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("start") == F.col("origin.start")))))
    ranges = (found.where("digest is null").select("row_key", "start", "stop")
              .union(elsewhere.select("row_key", "start", "stop"))
              .groupBy("row_key").agg(F.collect_set(F.struct("start", "stop")).alias("ranges"))
              .select("row_key", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops")))

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for data, starts, stops in zip(batch["text"], batch["starts"], batch["stops"]):
                words = data.split()
                keep = np.ones(len(words), bool)
                for start, stop in zip(starts, stops) if starts is not None else ():
                    keep[start:stop] = False
                kept = [word for word, stays in zip(words, keep) if stays]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield batch[["id"]].join(pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"], index=batch.index))

    return rows.join(ranges, "row_key", "left").select("id", "text", "starts", "stops").mapInPandas(
        remove, f"id {id_type}, n_words long, n_removed long, kept_text string")
