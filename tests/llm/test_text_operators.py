"""The text operators against plain readings of what they do, on small made-up texts."""

from __future__ import annotations

import glob
import hashlib
import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wattweather.llm import near_dedup, substring_dedup
from wattweather.llm.bpe import decode_ids, default_vocabulary, encode_and_decode, encode_texts
from wattweather.llm.fingerprints import fingerprint_documents, likeness
from wattweather.llm.language_id import fit_languages, identified, identify_languages, letter_runs, piece_index
from wattweather.llm.line_dedup import drop_shared_lines
from wattweather.llm.mixing import mix_sources, mixed_documents, words_taken
from wattweather.llm.near_dedup import near_duplicate_groups
from wattweather.llm.permutation import permute
from wattweather.llm.quality_classifier import fit_quality, score_quality
from wattweather.llm.quality_rules import apply_quality_rules
from wattweather.llm.substring_dedup import drop_repeated_passages
from wattweather.llm.text import BATCH_BYTES
from wattweather.llm.token_shards import record_type, write_token_shards
from wattweather.session import PYTHON_BATCH_KEY, materialize

SCHEMA = "doc_id long, text string, source string, hash string, document string"


def text_of(seed: int, n: int) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))


# Invented texts: nulls, blanks, white space of several kinds, repeats, a near copy and a long text.
BASE = text_of(1, 60)
TEXTS = [None, "", "   ", "a  b\n\n c\td é x <|endoftext|>y", BASE, BASE, BASE + " more.", "Yes.\n" + text_of(2, 25),
         "yes. \n" + text_of(3, 25), text_of(4, 3000), text_of(5, 30) + " " + text_of(1, 60), "one two three", "\n\nZ"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["s1", "s2", None][i % 3], "x", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [(None, "no id", "s1", None, None), rows[4]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(permute(np.arange(size), size, 5)) == list(range(size))


def test_shared_lines(docs, empty):
    rows = drop_shared_lines(docs, min_docs=2).select("document.doc_id", "document.text", "kept_text", "n_lines").collect()
    keys = Counter()
    for row in rows:
        keys.update({line.strip(" \t\n\x0b\f\r").lower() for line in (row.text or "").split("\n")})
    assert len(rows) == docs.count()
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if not (x.strip() and keys[x.strip(" \t\n\x0b\f\r").lower()] >= 2)]
        assert (row.kept_text, row.n_lines) == ("\n".join(kept), len(lines))
    assert drop_shared_lines(empty).count() == 0


def test_shared_lines_of_short_documents_and_copies(spark):
    # Invented: 12 long texts with a notice, 2 short ones that are mostly the notice, and 12 copies of one text.
    notice, copied = "All rights reserved by nobody at all.", text_of(7, 20) + "\n" + text_of(8, 20)
    texts = [text_of(i, 40) + "\n" + notice for i in range(12)] + ["First.\n" + notice, "Second.\n" + notice] + [copied] * 12
    rows = [(i, text, len(text)) for i, text in enumerate(texts)]
    found = corpus_pipeline.remove_shared_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").collect()
    text = {row.doc_id: row.text for row in found}
    assert len(found) == len(rows) and all(row.n_chars == len(row.text) for row in found)
    assert [text[i] for i in range(12)] == [texts[0]] + [text_of(i, 40) for i in range(1, 12)]
    assert text[12] == "First." and text[13] == "Second."
    assert [text[i] for i in range(14, 26)] == [copied] + [""] * 11


def test_quality_rules(spark, empty):
    good = "This is a line of running text that ends well.\n" * 1 + "Another line says something else entirely here."
    menu = "Home | News | Sport | Weather | About\n" * 1 + "Login | Help | Terms | Jobs | Press | Imprint | Map"
    rows = apply_quality_rules(spark.createDataFrame([(1, good), (2, menu), (3, None), (4, "a b c d e " * 6)],
                                                     "doc_id long, text string")).select("document.doc_id", "*").collect()
    found = {row.doc_id: row for row in rows}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert found[4].n_repeat_words == 30 and found[4].base_failed and found[3].n_words == 0
    assert apply_quality_rules(empty).count() == 0


def test_bpe_equals_the_tokenizer(docs, empty):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    rows = encode_and_decode(docs, default_vocabulary()).collect()
    assert Counter(decode_ids(encode_texts(docs, default_vocabulary()), default_vocabulary()).collect()) == Counter(rows)
    want = Counter((i, np.array(tokenizer.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), t or "")
                   for i, t in docs.select("doc_id", "text").collect())
    assert Counter((r.id, bytes(r.token_ids), r.text) for r in rows) == want
    assert encode_texts(empty, default_vocabulary()).count() == 0


def test_repeated_passages(docs, empty):
    found = {r.id: r for r in drop_repeated_passages(docs.where("doc_id is not null").distinct(), shards=3).collect()}
    seen = set()
    for i, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                keep[at:at + 20] = [False] * 20
            seen.add(window)
        assert found[i].kept_text == b" ".join(w for w, k in zip(words, keep) if k).decode()
    assert drop_repeated_passages(empty).count() == 0


def test_repeated_rows_are_one_document(spark):
    rows = [(1, text_of(1, 30)), (1, text_of(1, 30)), (2, text_of(1, 30)), (None, text_of(2, 25)), (3, text_of(2, 25))]
    found = drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 30), (3, 25)]


def test_passage_in_very_many_documents(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "HOT_SAMPLE", 1)
    passage = text_of(1, 40)
    rows = [(i, f"{text_of(100 + i, 25)} {passage} {text_of(500 + i, 25)}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keyed = docs.selectExpr("doc_id as row_key", "cast(text as binary) as text")
    assert len(substring_dedup.hot_anchors(keyed, 4)[0]) > 0
    found = {r.id: r for r in drop_repeated_passages(docs, shards=4).collect()}
    assert found[0].n_removed == 0 and found[0].kept_text == rows[0][1]
    for i, text in rows[1:]:
        assert found[i].n_removed == 40 and found[i].kept_text == text.replace(passage + " ", "")


def test_unlike_texts_with_a_common_passage(spark):
    # Each text comes with a near copy; all share a passage that is half of them.
    texts = [f"{text_of(1, 30)} {text_of(100 + i, 30)}" for i in range(60)]
    rows = [(2 * i + j, text + end) for i, text in enumerate(texts) for j, end in enumerate(("", " more."))]
    group = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.id: r.group_id for r in group.collect()} == {i: i // 2 * 2 for i in range(120)}


def test_copies_of_one_original_that_are_unlike_each_other(spark):
    original = text_of(1, 300).split()
    rows = [(0, " ".join(original))]
    for i in range(1, 101):
        copy = list(original)
        for j in range(5):
            copy[20 + 60 * j + (i * (2 * j + 3)) % 40] = f"edit{i}n{j}"
        rows.append((i, " ".join(copy)))
    group = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.group_id for r in group.collect()} == {0}


def test_near_duplicate_texts_go_to_python_in_small_batches(spark, docs, monkeypatch):
    sent = {}

    def noted(df):
        sent[tuple(df.columns)] = int(spark.conf.get(PYTHON_BATCH_KEY))
        return materialize(df)

    monkeypatch.setattr(near_dedup, "materialize", noted)
    near_duplicate_groups(docs)
    assert sent["key", "buckets", "minima"] == sent["leader", "key", "alike"] == near_dedup.TEXTS_AT_ONCE


def test_near_duplicates(docs, empty):
    group = {r.id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert group[4] == group[5] == group[6] == 4 and group[0] == group[1] == 0
    assert group[11] == 11 and group[10] == 10 and len(group) == len(TEXTS) + 1
    assert near_duplicate_groups(empty).count() == 0


def test_fingerprints(docs, empty):
    ordered = docs.where("doc_id is not null").distinct()
    rows = fingerprint_documents(ordered).select(
        "*", likeness("fingerprint", "edited_fingerprint").alias("near"),
        likeness("fingerprint", "next_fingerprint").alias("near_next")).orderBy("id").collect()
    for i, row in enumerate(rows):
        text, after = TEXTS[i] or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        assert row.edited_text == text[:len(text) - len(text) // 2] + after[:len(text) // 2]
    assert rows[4].fingerprint == rows[5].fingerprint and 0 < rows[9].near < 1 and rows[4].near_next == 1
    assert fingerprint_documents(docs).count() == docs.count() and fingerprint_documents(empty).count() == 0


def test_source_mix(docs, empty):
    sizes, pieces = mix_sources(docs, block_words=16)
    rows = words_taken(sizes, pieces).collect()
    assert len(rows) == docs.count() and all(row.taken <= 3 * row.size for row in rows)
    for source in ("s1", "s2", None):
        own = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in own) - own[0].target) <= 32
    mixed = mixed_documents(docs, block_words=16)
    assert mixed.columns == docs.columns
    assert sum(len((row.text or "").split()) for row in mixed.collect()) == pytest.approx(sum(r.taken for r in rows), abs=2)
    assert words_taken(*mix_sources(empty)).count() == 0


def test_languages(spark, empty):
    pieces = ["th", "the", "and", "ing", "der", "und", "sch", "ei", "t", "h", "e", "n", "d"]
    texts = [("en", "the thing and the ending"), ("de", "und der schein und die schuld")] * 5
    languages, probs = fit_languages(spark.createDataFrame(texts, "lang string, text string"), pieces)
    asked = spark.createDataFrame([(1, "AND the"), (2, "und schein"), (3, None), (4, "12 !")], "doc_id long, text string")
    found = {r.doc_id: r for r in identify_languages(asked, languages, probs, pieces)
             .select("document.doc_id", "language", "score").collect()}
    assert [found[i].language for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and found[3].score == 0
    assert identify_languages(empty, languages, probs, pieces).count() == 0


def test_texts_stay_when_no_language_is_known(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "default_pieces", lambda: "")
    monkeypatch.setattr(corpus_pipeline, "read_pieces", lambda path: ["a", "b"])
    rows = [(1, "Été", None), (2, "12 - 3", None), (3, None, None), (4, "a b", None)]
    found = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert sorted((row.doc_id, row.text, row.lang) for row in found.collect()) == [(1, "Été", None), (4, "a b", None)]


def test_classifier_learns_noise(spark, docs):
    rows = [(i, ("$$$ " if i % 2 else "") .join([text_of(i, 40)] * 2).replace(" ", " $$ " if i % 2 else " "), i % 2)
            for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = fit_quality(labelled.where("doc_id < 200"))
    scores = {r.id: r.score for r in score_quality(labelled, network).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(i % 2) for i in range(200, 300)]) >= 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(docs, network).collect())


def test_token_shards_read_back(spark, docs, scratch_dir):
    out = os.path.join(scratch_dir, "shards")
    rows = write_token_shards(docs, default_vocabulary(), out, length=64, shard_rows=50).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(len(rows)))
    for shard in {row.shard for row in rows}:
        (path,) = glob.glob(os.path.join(out, f"shard={shard}", "part-*"))
        read = np.fromfile(path, record_type(64))
        want = [row.ids_sha256 for row in rows if row.shard == shard]
        assert [hashlib.sha256(x["ids"].tobytes()).hexdigest() for x in read] == want


def test_pipeline_runs_over_odd_documents(spark, tmp_path):
    # Invented: nulls, copies, repeated rows and columns named like those used inside.
    schema = "doc_id long, text string, lang string, source string, hashes string, kept_text string, row_key int"
    texts = TEXTS + [text_of(50 + i, 80) + ".\nShared by all of them." for i in range(12)] + [BASE] * 11
    rows = [(i, text, ["en", None][i % 2], ["s1", "s2", None][i % 3], "x", None, 1) for i, text in enumerate(texts)]
    for name, found in (("odd", rows + [rows[4], rows[0]]), ("none", [])):
        spark.createDataFrame(found, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path / "odd")).collect()
    assert result and all(row.text.count("Shared by all of them.") <= 1 and len(row.token_ids) == 4 * row.n_tokens for row in result)
    assert {row.doc_id for row in result if "Shared by all of them." in row.text} <= {13}
    assert {row.doc_id for row in result if row.text == BASE} == {4}
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0


def test_letter_runs_hold_few_texts_as_strings():
    texts = pa.array(["made up for this test " * 20] * 4096)
    tracemalloc.start()
    try:
        runs, ends = letter_runs(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runs.dictionary.to_pylist() == ["made", "up", "for", "this", "test"] and len(runs) == ends[-1] == 4096 * 100
    assert peak < 8_000_000


def test_languages_are_found_in_some_megabytes_of_text_at_a_time():
    # One batch of made-up texts, too large to be scored at once.
    texts = ["the end " * 25_000, "der " * 50_000, None] * (BATCH_BYTES // 150_000)
    batch = pa.RecordBatch.from_pydict({"document": range(len(texts)), "text": [text or "" for text in texts]})
    probs = np.array([[0.9, 0.1], [0.1, 0.9], [0, 0]])
    found = list(identified(iter([batch]), ["en", "de"], piece_index(["the", "der"]), probs))
    assert len(found) > 1 and max(part.num_rows for part in found) * 200_000 < 2 * BATCH_BYTES
    table = pa.Table.from_batches(found).to_pydict()
    assert table["document"] == list(range(len(texts)))
    assert table["language"] == ["en", "de", "und"] * (len(texts) // 3)


def test_a_megabyte_of_text_is_scored_at_a_time():
    # One batch of made-up texts of 100,000 characters.
    texts = ["the end " * 12_500] * 50
    batch = pa.RecordBatch.from_pydict({"document": range(50), "text": texts})
    found = identified(iter([batch]), ["en", "de"], piece_index(["the", "der"]), np.array([[0.9, 0.1], [0.1, 0.9], [0, 0]]))
    assert [part.num_rows for part in found] == [10] * 5


def test_a_text_that_its_document_holds_is_sent_once(spark):
    docs = spark.createDataFrame([(1, "the"), (2, None), (3, "der the der")], "doc_id long, text string")
    state = ["en", "de"], np.array([[0.9, 0.1], [0.1, 0.9], [0, 0]]), ["the", "der"]
    whole, ids = identify_languages(docs, *state, keep=["doc_id", "text"]), identify_languages(docs, *state)
    columns = ["document.doc_id", "language", "score"]
    assert sorted(whole.select(columns).collect()) == sorted(ids.select(columns).collect())
    assert sorted(whole.select("document.*").collect()) == sorted(docs.collect())
    sent = whole._jdf.queryExecution().optimizedPlan().children().apply(0)
    assert sent.output().size() == 1
