"""The corpus pipeline: from raw documents to token ids.

Texts without a letter go, lines that many documents share are removed, one
document of each group of near copies stays, the sources are mixed to their
weights, and what is left is encoded.  Each stage takes ``(spark, docs,
tables_dir)``; :func:`run` writes every stage's result as Parquet in the shared
checkpoint folder, so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweather.llm.bpe import default_vocabulary, encode_and_decode
from wattweather.llm.language_id import (
    UNDETERMINED,
    default_pieces,
    fit_languages,
    identify_languages,
    read_pieces,
)
from wattweather.llm.line_dedup import drop_shared_lines
from wattweather.llm.mixing import mixed_documents
from wattweather.llm.near_dedup import near_duplicate_groups
from wattweather.llm.text import present
from wattweather.session import fresh_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter; the others get the likeliest of the languages in ``lang``.

    If no document has a language, none can be learned and ``lang`` stays as it is.
    """
    pieces = read_pieces(default_pieces())
    languages, probs = fit_languages(docs, pieces)
    if not languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, languages, probs, pieces, keep=docs.columns)
    return found.where(F.col("language") != UNDETERMINED).select(
        *[F.col("language").alias(c) if c == "lang" else F.col("document")[c].alias(c) for c in docs.columns])


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars``, if it is one of them, counted anew."""
    return docs.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in columns])


def remove_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents from all of these but the first.

    So a group of copies survives once.  A null text becomes an empty one, and a
    document that loses all its lines stays with an empty text.
    """
    cut = drop_shared_lines(docs, keep_first=True)
    return _sized(cut.select(*[F.col("kept_text").alias(c) if c == "text" else F.col("document")[c].alias(c)
                               for c in docs.columns]), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Repeated rows and texts that are null or empty are one group each.
    """
    first = near_duplicate_groups(docs).where("id <=> group_id").select("id", "text_key").distinct()
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("row_id"),
                       F.xxhash64(present(F.col("text"))).alias("row_key"))
    return (rows.join(first, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_key") == F.col("text_key")))
            .dropDuplicates(["row_id", "row_key"]).select("document.*"))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources by weight in blocks of 2,048 words; a document may come again or in parts.

    Documents without words are never drawn.
    """
    return _sized(mixed_documents(docs, block_words=2048, slots_per_shard=1024), docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, with the text decoded from them.  A null text has none."""
    return encode_and_decode(docs, default_vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", remove_shared_lines),
    ("near copies", keep_one_of_each_group),
    ("source mix", mix_by_source),
    ("token ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = fresh_dir(spark, f"pipeline-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
