"""Mixing sources to target weights in fixed-length blocks.

The words of each source are laid end to end and cut into blocks of equal
length.  Each output shard draws how many blocks it takes from each source; the
draws are multinomial, with chances that follow what each source still owes, so
that the shards together meet every target.  A source's slots run through a
keyed permutation of its block indexes, one permutation per pass, and the
blocks are joined to the slots by index.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweather.llm.permutation import permute
from wattweather.llm.text import words
from wattweather.session import materialize


def share_targets(sizes: Sequence[float], weights: Sequence[float], max_repeats: float) -> np.ndarray:
    """Split the total of ``sizes`` by weight, no share above ``max_repeats`` times its size.

    What a source cannot take is shared among the others by weight, until
    every share fits.
    """
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, full = np.zeros(len(sizes)), sizes <= 0
    while not full.all():
        rest = sizes.sum() - targets[full].sum()
        targets[~full] = rest * weights[~full] / weights[~full].sum()
        over = ~full & (targets > max_repeats * sizes)
        if not over.any():
            break
        targets[over] = max_repeats * sizes[over]
        full |= over
    return targets


def draw_shards(quotas: np.ndarray, slots_per_shard: int, seed: int) -> np.ndarray:
    """Multinomial source counts per shard, one row per shard, that add up to ``quotas``."""
    rng, owed, rows = np.random.default_rng(seed), quotas.astype(np.int64).copy(), []
    while owed.sum() > 0:
        counts = np.zeros_like(owed)
        room = min(slots_per_shard, int(owed.sum()))
        while room:
            left = owed - counts
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            counts, room = counts + drawn, room - int(drawn.sum())
        owed -= counts
        rows.append(counts)
    return np.array(rows, dtype=np.int64).reshape(len(rows), len(quotas))


def _laid_out(docs: DataFrame, source_col: str, order_cols: Sequence[str], parts: int) -> DataFrame:
    """Each document's first word position in its source (``start``).

    A source is summed in ``parts`` hash parts first, so that one holding most
    of the corpus is ordered by many tasks.
    """
    keyed = docs.withColumn("part", F.pmod(F.xxhash64(*order_cols), F.lit(parts)))
    in_source = Window.partitionBy(source_col).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy(source_col, "part").agg(F.sum("size").alias("part_size"))
               .select(F.col(source_col).alias("part_source"), F.col("part").alias("part_no"),
                       F.coalesce(F.sum("part_size").over(in_source), F.lit(0)).alias("part_start")))
    in_part = Window.partitionBy(source_col, "part").orderBy(*order_cols)
    before = F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    return (keyed.withColumn("before", before).withColumn("place", F.row_number().over(in_part))
            .join(offsets, F.col(source_col).eqNullSafe(F.col("part_source")) & (F.col("part") == F.col("part_no")))
            .withColumn("start", F.col("part_start") + F.col("before"))
            .drop("before", "part_start", "part_source", "part_no"))


@F.pandas_udf(T.LongType())
def _block_of_slot(slot: pd.Series, n_blocks: pd.Series, key: pd.Series) -> pd.Series:
    turn = slot // n_blocks
    return pd.Series(permute(slot % n_blocks, n_blocks, key + turn * 1_000_003))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, block_words: int = 64,
                slots_per_shard: int = 4096, seed: int = 17, parts: int = 1024) -> tuple[DataFrame, DataFrame]:
    """Plan a mix as large as the corpus, with ``weights`` given to the sources in turn.

    Sources are taken in code-point order, null as a source of its own at the
    end, and the weights repeat.  Returns two tables:

    - ``sizes``: one row per input row with ``id``, ``source``, ``size`` (words),
      ``source_size``, ``target`` (words the source should give), and
      ``source_no``, ``part``, ``place`` that name the row, and ``text_hash``;
    - ``pieces``: one row for every use of a document in the mix, with the
      row's name, ``shard``, ``slot`` (unique within a source), ``block``,
      ``first_word`` and ``n_words``.

    Blocks hold ``block_words`` words; the last one of a source may be shorter.
    No block is used more than ``max_repeats`` times.  Documents without words
    are in no block.  Repeated rows are separate documents.  Equal input, seed
    and parameters give the same mix.  The driver holds one row per source and
    one count per source and shard; raise ``slots_per_shard`` with the corpus.
    """
    measured = materialize(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        F.size(words(F.col(text_col))).cast("long").alias("size"),
        F.xxhash64(text_col).alias("text_hash")))
    session = docs.sparkSession
    totals = sorted(((r["source"], r["size"]) for r in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()),
                    key=lambda x: (x[0] is None, x[0] or ""))
    names, totals = [x[0] for x in totals], np.array([x[1] for x in totals], dtype=np.int64)
    targets = share_targets(totals, np.resize(np.array(weights, float), len(totals)), max_repeats)
    n_blocks = -(-totals // block_words)
    quotas = np.round(targets * n_blocks / np.maximum(totals, 1)).astype(np.int64)
    sources = session.createDataFrame(
        [(name, i, int(size), float(target), int(n)) for i, (name, size, target, n)
         in enumerate(zip(names, totals, targets, n_blocks))],
        "name string, source_no int, source_size long, target double, n_blocks long")
    drawn = draw_shards(quotas, slots_per_shard, seed)
    first = np.cumsum(drawn, axis=0) - drawn
    shards = session.createDataFrame(
        pd.DataFrame({"shard": np.repeat(np.arange(len(drawn)), len(totals)),
                      "source_no": np.tile(np.arange(len(totals)), len(drawn)),
                      "first_slot": first.ravel(), "slots": drawn.ravel()}),
        "shard long, source_no int, first_slot long, slots long")

    sizes = (_laid_out(measured, "source", ["id", "text_hash"], parts)
             .join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    slots = (shards.where("slots > 0").join(F.broadcast(sources.select("source_no", "n_blocks")), "source_no")
             .withColumn("slot", F.explode(F.expr("sequence(first_slot, first_slot + slots - 1)")))
             .select("shard", "source_no", "slot", _block_of_slot(
                 "slot", "n_blocks", F.lit(seed) + F.col("source_no") * 7919).alias("block")))
    blocks = (sizes.where("size > 0")
              .withColumn("block", F.explode(F.sequence(
                  F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))))
              .withColumn("first_word", F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0)))
              .withColumn("n_words", F.least((F.col("block") + 1) * block_words - F.col("start"), F.col("size"))
                          - F.col("first_word"))
              .select("source_no", "part", "place", "block", "first_word", "n_words"))
    return sizes.drop("start", "n_blocks"), blocks.join(slots, ["source_no", "block"])


def words_taken(sizes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``taken`` to ``sizes``: the words that the mix takes from each row, repeats counted."""
    name = ["source_no", "part", "place"]
    taken = pieces.groupBy(*name).agg(F.sum("n_words").alias("taken"))
    return sizes.join(taken, name, "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mix as rows of ``docs``: one for each use of a document's part in a block.

    The text is the part's words with the white space before them, or the whole
    text where the part holds all its words; other columns are repeated.
    Options go to :func:`mix_sources`.
    """
    sizes, pieces = mix_sources(docs, id_col, text_col, **options)
    name = ["source_no", "part", "place"]
    uses = (pieces.groupBy(*name).agg(F.collect_list(F.struct("first_word", "n_words")).alias("uses"))
            .join(sizes.select(*name, F.col("id").alias("used_id"), "size", "text_hash"), name)
            .select("used_id", "text_hash", "size", "uses"))
    rows = (docs.select(F.struct("*").alias("document"), F.col(id_col).alias("row_id"),
                        F.xxhash64(text_col).alias("row_hash")).dropDuplicates(["row_id", "row_hash"]))
    used = (rows.join(uses, F.col("row_id").eqNullSafe(F.col("used_id")) & (F.col("row_hash") == F.col("text_hash")))
            .select("document", "size", F.explode("uses").alias("use")))
    text = F.col("document")[text_col]
    spaced = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    part = F.when(F.col("use.n_words") == F.col("size"), text).otherwise(
        F.array_join(F.slice(spaced, F.col("use.first_word") + 1, F.col("use.n_words")), ""))
    return used.select(*[part.alias(c) if c == text_col else F.col("document")[c].alias(c) for c in docs.columns])
