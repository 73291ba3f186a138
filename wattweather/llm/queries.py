"""The text operators applied to whole tables: functions of ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweather.llm.bpe import default_vocabulary, encode_and_decode
from wattweather.llm.fingerprints import fingerprint_documents, fingerprint_text, likeness
from wattweather.llm.language_id import default_pieces, fit_languages, identify_languages, read_pieces
from wattweather.llm.line_dedup import drop_shared_lines
from wattweather.llm.mixing import mix_sources, words_taken
from wattweather.llm.near_dedup import near_duplicate_groups
from wattweather.llm.quality_classifier import fit_quality, score_quality
from wattweather.llm.quality_rules import apply_quality_rules
from wattweather.llm.simhash import simhash_components
from wattweather.llm.substring_dedup import drop_repeated_passages
from wattweather.llm.text import sha256_hex
from wattweather.llm.token_shards import write_token_shards
from wattweather.session import fresh_dir


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's rule measures and whether line-first cleaning keeps it."""
    return apply_quality_rules(_documents(spark, tables_dir, "doc_id", "text")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "kept_share")


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's line count, dropped lines and a digest of the lines that stay."""
    return drop_shared_lines(_documents(spark, tables_dir, "doc_id", "text")).select(
        "document.doc_id", "n_lines", "n_dropped", sha256_hex(F.col("kept_text")).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    sizes, pieces = mix_sources(_documents(spark, tables_dir, "doc_id", "text", "source"))
    return words_taken(sizes, pieces).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def _crc_remainder(column: str, modulus: int):
    """A fixed split of the rows: the checksum of an id's decimal text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters not held out."""
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(_crc_remainder("doc_id", 4) == 2, F.lit(False))
    pieces = read_pieces(default_pieces())
    languages, probs = fit_languages(docs.where(~held_out), pieces)
    return identify_languages(docs, languages, probs, pieces).select("document.doc_id", "language", "score").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encode_and_decode(_documents(spark, tables_dir, "doc_id", "text"), default_vocabulary()).select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        sha256_hex(F.col("text")).alias("decoded_sha256"))


def quality_of_documents(spark: SparkSession, tables_dir: str, sample_docs: int = 4000) -> DataFrame:
    """The quality score of every document, learned from at most ``sample_docs`` labelled ones."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    held_out = F.coalesce(_crc_remainder("doc_id", 5) == 0, F.lit(False))
    sample = (spark.read.parquet(f"{tables_dir}/labels.parquet").where("quality is not null and doc_id is not null")
              .where(~held_out).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(sample_docs))
    network = fit_quality(docs.join(F.broadcast(sample), "doc_id"))
    return score_quality(docs, network).withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest document id of its group of near copies."""
    return near_duplicate_groups(_documents(spark, tables_dir, "doc_id", "text")).select(
        F.col("id").alias("doc_id"), "group_id")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, and how alike they and the next one are."""
    made = fingerprint_documents(_documents(spark, tables_dir, "doc_id", "text"))
    return made.select(
        F.col("id").alias("doc_id"), F.char_length("text").cast("long").alias("n_chars"),
        sha256_hex(F.col("edited_text")).alias("edited_sha256"),
        fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprint_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards to a new shared folder; one row per sequence."""
    return write_token_shards(_documents(spark, tables_dir, "doc_id", "text"), default_vocabulary(),
                              fresh_dir(spark, "token-shards"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, those removed as repeats, and a digest of the words that stay."""
    return drop_repeated_passages(_documents(spark, tables_dir, "doc_id", "text")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", sha256_hex(F.col("kept_text")).alias("kept_sha256"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash and the smallest document id linked to it by near fingerprints."""
    return simhash_components(_documents(spark, tables_dir, "doc_id", "text")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
