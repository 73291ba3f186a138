r"""Line-first cleaning with rules on whole documents behind it.

Every line is judged on its own: it must hold a finished sentence, and must not look
like navigation, boilerplate or noise.  Lines that fail are removed, and a
document that loses too much of its text that way is rejected, as is one that
is too short or repeats itself too much.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattweather.llm.text import SPACES, WORD, lines, present, word_grams, words

SYMBOL = r"[#*$%&|<>]"
SENTENCE_ENDS = (".", "!", "?", ":", ";", "…", "。", "！", "？")
# What may stand behind the end of a sentence.
CLOSERS = SPACES + "\"'”’»)]"
# Menus and breadcrumbs (three separators), shouting, and phrases of page furniture.
FURNITURE = "|".join((
    r"(?i)(?:[|»•›][^|»•›]*){3}", "!!", "all rights reserved", "cookie policy", "enable javascript",
    "privacy policy", "terms of service", "terms of use", "click here", "sign up for", "log in to",
    "lorem ipsum"))
# A sentence that ends inside a line: a last line cut short still holds running text.
SENTENCE_INSIDE = r"[.!?…]['\"”’»)\]]*[\x20\x09]+[^\x20\x09-\x0D]"
GRAM = 5


def line_passes(line: Column, max_symbol_share: float) -> Column:
    """Whether a line is running text: the rules that each line must meet.

    A line without a word always passes.  Symbols may make up at most
    ``max_symbol_share`` of a line's characters.
    """
    end = F.substring(F.rtrim(line, F.lit(CLOSERS)), -1, 1)
    good = ((end.isin(*SENTENCE_ENDS) | line.rlike(SENTENCE_INSIDE))
            & (F.regexp_count(line, F.lit(SYMBOL)) <= F.char_length(line) * max_symbol_share)
            & ~line.rlike(FURNITURE))
    return ~line.rlike(WORD) | good


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in a 5-word window found twice or more in ``words``.

    The first occurrence counts too.  Only texts with a repeated window hash
    sort their windows; each step is a column of its own, so that the array
    functions read it and do not compute it anew for each element.
    """
    grams = rows.withColumn("grams", word_grams(F.col("words"), GRAM))
    placed = grams.withColumn("placed", F.when(
        F.size(F.array_distinct("grams")) < F.size("grams"),
        F.array_sort(F.transform("grams", lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))))
    repeated = F.filter("placed", lambda x, i: (F.get("placed", i - 1)["gram"] == x["gram"])
                        | (F.get("placed", i + 1)["gram"] == x["gram"]))
    starts = placed.withColumn("starts", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    covered = F.transform("starts", lambda at, i: F.least(
        F.lit(GRAM), F.coalesce(F.get("starts", i + 1) - at, F.lit(GRAM))))
    return starts.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))


def apply_quality_rules(docs: DataFrame, text_col: str = "text", min_words: int = 10,
                        max_repeat_percent: int = 20, max_symbol_share: float = 0.05,
                        min_kept_share: float = 0.7) -> DataFrame:
    r"""Clean documents line by line and say which of them to keep.

    Returns ``document`` (a struct of all input columns) with
    ``kept_text`` (the lines that pass, joined by \n), ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (lines with a word, equal to an earlier line), ``n_repeat_words``,
    ``base_failed`` (under ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows), ``kept_share`` (part of
    the characters that stand in passing lines) and ``kept``.

    A null or empty text has no words, keeps an empty text and is not kept.
    Each row is judged alone, so repeated rows get equal results.
    """
    text = F.col("document")[text_col]
    rows = _with_repeated_words(docs.select(F.struct("*").alias("document"))
                                .withColumn("words", words(text)))
    with_word = F.filter("lines", lambda line: line.rlike(WORD))
    judged = (rows.select("document", "n_repeat_words", F.size("words").cast("long").alias("n_words"),
                          F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                          lines(text).alias("lines"))
              .withColumn("worded", with_word)
              .withColumn("kept_text", F.array_join(F.filter(
                  "lines", lambda line: line_passes(line, max_symbol_share)), "\n")))
    n_chars = F.char_length(present(text))
    measured = judged.select(
        "document", "kept_text", "n_words", "word_chars",
        F.regexp_count(present(text), F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        ((F.col("n_words") < min_words)
         | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))).alias("base_failed"),
        F.when(n_chars > 0, F.char_length("kept_text") / n_chars).otherwise(0.0).alias("kept_share"))
    return measured.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= min_kept_share))
