"""Document fingerprints that follow edit distance: Order MinHash in DataFrame functions.

The 5-word runs of a text are hashed together with their occurrence numbers.
The smallest hashes are selected and keep their text order, and each one is
hashed with its successor.  Moving, inserting or removing text breaks these
pairs, so two fingerprints agree as far as the texts agree in content and order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattweather.llm.text import present, word_grams, words

GRAM = 5
PICKS = 64


def with_fingerprint(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: at most ``PICKS`` pair hashes in text order.

    A text without words has an empty fingerprint; one of up to five words has
    one hash.  Only texts that repeat a run sort their runs to number them.
    Every step is a column, so that array functions read it instead of
    computing it for each element.
    """
    part = {step: f"{name}:{step}" for step in ("words", "grams", "placed", "opens", "labels", "picked")}
    column = {step: F.col(f"`{full}`") for step, full in part.items()}
    out = rows.withColumn(part["words"], words(text))
    out = out.withColumn(part["grams"], F.when(F.size(column["words"]).between(1, GRAM - 1),
                                               F.array(F.xxhash64(F.array_join(column["words"], " "))))
                         .otherwise(word_grams(column["words"], GRAM)))
    out = out.withColumn(part["placed"], F.when(
        F.size(F.array_distinct(column["grams"])) < F.size(column["grams"]),
        F.array_sort(F.transform(column["grams"], lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))))
    out = out.withColumn(part["opens"], F.filter(
        F.sequence(F.lit(0), F.size(column["placed"])),
        lambda i: ~F.coalesce(F.get(column["placed"], i)["gram"] == F.get(column["placed"], i - 1)["gram"], F.lit(False))))
    numbered = F.flatten(F.transform(column["opens"], lambda start, i: F.transform(
        F.slice(column["placed"], start + 1, F.coalesce(F.get(column["opens"], i + 1) - start, F.lit(0))),
        lambda x, number: F.struct(x["at"].alias("at"), F.xxhash64(x["gram"], number).alias("label")))))
    # First occurrences hash with number 0 in either branch, so texts with and without repeats compare.
    out = out.withColumn(part["labels"], F.when(
        column["placed"].isNull(), F.transform(column["grams"], lambda gram: F.xxhash64(gram, F.lit(0))))
        .otherwise(F.transform(F.array_sort(numbered), lambda x: x["label"])))
    # The labels of a text are all different, so the intersection is a selection in text order.
    out = out.withColumn(part["picked"], F.array_intersect(
        column["labels"], F.slice(F.sort_array(column["labels"]), 1, PICKS)))
    out = out.withColumn(name, F.transform(column["picked"], lambda x, i: F.xxhash64(x, F.get(column["picked"], i + 1))))
    return out.drop(*part.values())


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two fingerprints, 0 to 1; two empty ones are alike."""
    return F.when(F.size(F.array_union(a, b)) == 0, 1.0).otherwise(
        F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b)))


def fingerprint_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, F.hex), "-")


def with_next(rows: DataFrame, id_col: str, columns: list[str], blocks: int) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the row with the next id, the last row's from the first.

    Ids are cut into ``blocks`` ranges at ids that exist.  The first row of each
    range is also sent to the range before it, so each range is ordered alone
    and every row moves once.  Null ids come first; equal ids are ordered by
    the hash of ``columns``.
    """
    cuts = rows.agg(F.percentile_approx(id_col, [i / blocks for i in range(blocks)], 10 * blocks)).first()[0] or []
    # Null ids lie before every cut, in block 0.
    cuts = sorted(set(cuts))
    bounds = F.array(*[F.lit(cut) for cut in cuts]).cast("array<long>")
    block = F.size(F.filter(bounds, lambda cut: cut <= F.col(id_col)))
    block = F.when(F.col(id_col).isNull(), 0).otherwise(block)
    has_null = not rows.where(F.col(id_col).isNull()).isEmpty()
    first, last = (0 if has_null else 1), len(cuts)
    before = F.when(F.col("block") > first, F.col("block") - 1).otherwise(last)
    opens = (F.array_contains(bounds, F.col(id_col)) | (F.col("block") == 0)) if cuts else F.lit(True)
    placed = rows.withColumn("block", block).withColumn("opens", F.coalesce(opens, F.lit(True)))
    spread = placed.withColumn("copy", F.explode(F.when(
        F.col("opens"), F.array(F.struct(F.col("block").alias("to"), F.lit(False).alias("guest")),
                                F.struct(before.alias("to"), F.lit(True).alias("guest"))))
        .otherwise(F.array(F.struct(F.col("block").alias("to"), F.lit(False).alias("guest"))))))
    order = Window.partitionBy("copy.to").orderBy("copy.guest", F.col(id_col).asc_nulls_first(), F.xxhash64(*columns))
    return (spread.withColumn("next", F.lead(F.struct(*columns)).over(order))
            .where("not copy.guest").drop("block", "opens", "copy"))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          blocks: int | None = None) -> DataFrame:
    """Fingerprint each text and its edited text, which ends with the next document's beginning.

    The edited text has its last half (rounded down) replaced by as many code
    points from the start of the next document by ascending id, or by all of
    them if there are fewer.  Returns ``id``, ``text``, ``edited_text``,
    ``fingerprint``, ``edited_fingerprint`` and ``next_fingerprint`` (arrays of
    hashes), one row per input row.  A null text counts as empty.
    """
    blocks = blocks or min(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 10_000)
    rows = docs.select(F.col(id_col).alias("id"), present(F.col(text_col)).alias("text"))
    marked = with_next(with_fingerprint(rows, F.col("text"), "fingerprint"), "id", ["text", "fingerprint"], blocks)
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = marked.withColumn("edited_text", F.concat(
        F.substring("text", F.lit(1), F.char_length("text") - half), F.substring(F.col("next.text"), F.lit(1), half)))
    return with_fingerprint(edited, F.col("edited_text"), "edited_fingerprint").select(
        "id", "text", "edited_text", "fingerprint", "edited_fingerprint",
        F.col("next.fingerprint").alias("next_fingerprint"))
