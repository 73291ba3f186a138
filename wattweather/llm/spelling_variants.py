"""Group the spelling variants of words: each word with the near word it most likely stands for.

Words one letter apart are found through k-d trees over letter counts, a tree
per word length.  A word is looked up in the tree of its own length (one letter
changed) and in that of the next (one letter added), and the order of the
letters decides.  Lengths with many words are cut into boxes by the top levels of
their tree, so that each task searches a bounded part of it.  Tasks return a
word's number of near words and the most frequent of them, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.llm.kd_tree import (Box, grow, leaves, letter_counts, letters, near_boxes, near_counts,
                                     one_letter_apart, tighten)
from wattweather.llm.text import lower_ascii, present
from wattweather.session import materialize

LETTER_RUN = "([A-Za-zÀ-ÿ]+)"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form must be at least this many times as frequent as its variant.
DOMINANCE = 5
# Words in a box that a task searches, and words sampled per box to place the cuts.
BOX_WORDS = 20_000
SAMPLE_PER_BOX = 50
LEAF_WORDS = 24
PAIR_LETTERS = 4_000_000


def count_words(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n``: runs of letters with A-Z lower-cased.  A null text has none."""
    runs = F.regexp_extract_all(lower_ascii(present(F.col(text_col))), F.lit(LETTER_RUN), F.lit(1))
    return (docs.select(F.explode(runs).alias("word")).where(F.char_length("word") >= min_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _cut_lengths(words: DataFrame) -> dict[int, Box]:
    """The top levels of the trees of lengths with more than ``BOX_WORDS`` words.

    They come from a sample in proportion to the number of boxes and only decide
    which task searches a word.
    """
    sizes = words.groupBy(F.char_length("word").alias("length")).count().where(F.col("count") > BOX_WORDS)
    trees = {}
    for row in sizes.collect():
        step = max(1, BOX_WORDS // SAMPLE_PER_BOX)
        sample = words.where((F.char_length("word") == row.length) & (F.pmod(F.xxhash64("word"), F.lit(step)) == 0))
        points = letter_counts(letters([found.word for found in sample.select("word").collect()]))
        trees[row.length] = grow(points, ceil(len(points) * BOX_WORDS / row["count"]))
    return trees


def _deal(frame: pd.DataFrame, trees: dict[int, Box]) -> Iterator[pd.DataFrame]:
    """Send words of one length to the box that holds them and to the boxes that may hold near words."""
    length = len(frame["word"].iat[0])
    points = letter_counts(letters(frame["word"].tolist()))
    for size, fewer, more, holds in ((length, 0, 0, True), (length, 1, 1, False), (length + 1, 0, 1, False)):
        tree = trees.get(size)
        if tree is None:
            yield frame.assign(length=size, box=0, holds=holds)
        else:
            numbers = {id(leaf): i for i, leaf in enumerate(leaves(tree))}
            for leaf, at in near_boxes(tree, points, more, fewer):
                yield frame.iloc[at].assign(length=size, box=numbers[id(leaf)], holds=holds)


def _search(group: pd.DataFrame) -> pd.DataFrame:
    """Per word, the near words found in one box: how many, and the most frequent, smallest first."""
    length, held = group["length"].iat[0], group[group["holds"]]
    found = []
    if len(held):
        codes = letters(held["word"].tolist())
        points = letter_counts(codes)
        tree = tighten(grow(points, LEAF_WORDS), points)
        for size in (length, length - 1):
            asked = group[~group["holds"] & (group["word"].str.len() == size)]
            if not len(asked):
                continue
            asked_codes = letters(asked["word"].tolist())
            for query, point in near_counts(tree, points, letter_counts(asked_codes), 1, int(size == length)):
                step = max(1, PAIR_LETTERS // length)
                near = np.concatenate([one_letter_apart(asked_codes[query[i:i + step]], codes[point[i:i + step]])
                                       for i in range(0, len(query), step)] or [np.array([], bool)])
                a, b = asked.iloc[query[near]], held.iloc[point[near]]
                # A word of the same length is asked for itself; of two lengths only the shorter one is.
                for word, other in ((a, b), (b, a))[:1 if size == length else 2]:
                    found.append(pd.DataFrame({"word": word["word"].to_numpy(), "near": other["word"].to_numpy(),
                                               "near_n": other["n"].to_numpy()}))
    if not found:
        return pd.DataFrame()
    pairs = pd.concat(found).sort_values(["near_n", "near"], ascending=[False, True])
    by_word = pairs.groupby("word", sort=False)
    return by_word.first().assign(n_near=by_word.size()).reset_index()[["word", "n_near", "near_n", "near"]]


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` with near words: ``n_near`` and the most frequent one, ``near`` with ``near_n``.

    ``word`` values must be distinct.  Ties go to the smaller word in code-point order.
    """
    trees = words.sparkSession.sparkContext.broadcast(_cut_lengths(words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, frame in batch.groupby(batch["word"].str.len()):
                yield from _deal(frame, trees.value)

    dealt = words.select("word", "n").mapInPandas(deal, "word string, n long, length int, box int, holds boolean")
    found = dealt.groupBy("length", "box").applyInPandas(_search, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word`` to the last ``form``; the steps taken double from pass to pass."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = materialize(roots.join(onward, "root", "left").select("word", "root", "beyond"))
        if moved.where("beyond is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("beyond", "root").alias("root"))


def group_spellings(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """The form that each word of ``words`` (``word``, ``n``) is a variant of.

    ``form`` is the most frequent of the words one letter apart, if it occurs at
    least ``dominance`` times as often, else null; ``root`` is the last form reached
    from the word, the word itself if it has none.  ``n_near`` counts the near
    words.  An empty table gives no rows; other columns of ``words`` are dropped.
    """
    words = materialize(words.select("word", "n"))
    takes = F.col("near_n") >= dominance * F.col("n")
    formed = materialize(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(takes, F.col("near")).alias("form"), F.when(takes, F.col("near_n")).alias("form_n")))
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
