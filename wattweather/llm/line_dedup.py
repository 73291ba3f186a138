"""Removal of lines that many documents share.

Each line is reduced to a key (outer ASCII white space stripped, A-Z
lower-cased).  The keys are exploded as 64-bit hashes, the documents holding
each hash are counted, and every line whose key is found in enough documents
is dropped wherever it stands.  Only hashes and positions are shuffled for the
count; the text moves once, when the lines that stay are put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.llm.text import lines, lower_ascii, present, strip_spaces


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Remove lines whose key stands in at least ``min_docs`` documents.

    With ``keep_first`` they stay in the document with the smallest id that holds
    them (ties by a hash of the text), so that a group of copies keeps one whole.

    Returns ``document`` (a struct of all input columns, unchanged, so no input
    name can clash), ``kept_text``, ``n_lines`` and ``n_dropped``, one row for
    each input row.  Keys shorter than ``min_chars`` code points never count.
    A null or empty text is one empty line.  Every input row counts as one
    document, repeated rows included; a null id is an id like any other.  A
    document that loses all its lines keeps an empty text.  Two different keys
    share a 64-bit hash with a chance of about 3e-20 per pair.
    """
    text = F.col(text_col)
    row_key = F.xxhash64(F.col(id_col), text)
    keys = F.transform(lines(lower_ascii(present(text))), strip_spaces)
    hashes = F.transform(keys, lambda key: F.when(F.char_length(key) >= min_chars, F.xxhash64(key)))
    hashed = docs.select(F.col(id_col).alias("id"), row_key.alias("row_key"), hashes.alias("hashes"))

    counts = [F.count("*").alias("count")]
    if keep_first:
        hashed = hashed.withColumn("holder", F.struct(F.col("id"), "row_key"))
        counts.append(F.min("holder")["row_key"].alias("first_holder"))
    shared = (hashed.select(F.explode(F.array_distinct("hashes")).alias("line_hash"), *["holder"][:keep_first])
              .where("line_hash is not null")
              .groupBy("line_hash").agg(*counts)
              .where(F.col("count") >= min_docs).drop("count"))
    dropped = (hashed.select("row_key", F.posexplode("hashes").alias("position", "line_hash"))
               .join(shared, "line_hash").where("row_key != first_holder" if keep_first else F.lit(True))
               .groupBy("row_key")
               .agg(F.sort_array(F.collect_set("position")).alias("dropped")))

    rows = (docs.select(F.struct("*").alias("document"), row_key.alias("row_key"))
            .join(dropped, "row_key", "left")
            .select("document", F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
                    lines(F.col("document")[text_col]).alias("lines")))
    # The lines between one dropped position and the next are copied as one slice.
    edges = F.concat(F.array(F.lit(-1)), F.col("dropped"), F.array(F.size("lines")))
    kept = F.flatten(F.transform(
        F.sequence(F.lit(0), F.size("dropped")),
        lambda i: F.slice("lines", F.get(edges, i) + 2, F.get(edges, i + 1) - F.get(edges, i) - 1)))
    return rows.select(
        "document",
        F.when(F.size("dropped") == 0, present(F.col("document")[text_col]))
        .otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"))
