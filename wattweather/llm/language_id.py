"""Language identification with segmentation-marginalised unigrams.

Every language has a probability for each piece of one fixed vocabulary.  The
probability of a run of letters is the sum over all ways to cut it into pieces,
computed by a forward pass; a text is given to the language under which its
runs are likeliest.  The piece probabilities are fitted by expectation
maximisation over the word counts of labelled texts.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweather.llm.text import present, slices
from wattweather.session import materialize

UNDETERMINED = "und"
# Longer runs of letters are scored in parts, so that products stay above the smallest double.
RUN = re.compile(r"[^\W\d_]{1,32}")
MAX_PIECE = 8
TEXTS_AT_ONCE = 256
# Bytes of text scored at a time: each letter run in them takes a number for every language.
SCORED_BYTES = 1_000_000
# Probability of a single letter that the vocabulary or a language lacks.
FLOOR = 1e-7
BACK_OFF = 1e-3
# Multiplier of the 64-bit codes that stand for pieces and parts of runs.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def default_pieces() -> str:
    """The multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_pieces(path: str) -> list[str]:
    """The distinct lower-case letter strings among a rank file's tokens."""
    with open(path, "rb") as ranks:
        tokens = (base64.b64decode(line.split()[0]).decode("utf-8", "ignore") for line in ranks if line.strip())
        pieces = {token.strip().lower() for token in tokens}
    return sorted(p for p in pieces if p.isalpha() and len(p) <= MAX_PIECE)


def piece_index(pieces: list[str]) -> pd.Index:
    """The 64-bit codes of the pieces, for lookups by :class:`Lattice`."""
    codes = []
    for piece in pieces:
        code = 0
        for letter in piece:
            code = (code * int(SPREAD) + ord(letter)) % 2**64
        codes.append(code)
    return pd.Index(np.array(codes, np.uint64))


class Lattice:
    """The pieces at every place of many letter runs, for sums over all segmentations.

    Runs are ordered by falling length, so the ones that reach a position are
    always the first.  Row ``len(pieces)`` of a probability table stands for
    letters outside the vocabulary.
    """

    def __init__(self, runs: list[str], pieces: pd.Index):
        lengths = np.array([len(run) for run in runs], np.int64)
        self.order = np.argsort(-lengths, kind="stable")
        self.lengths = lengths[self.order]
        self.width = int(self.lengths[0]) if runs else 0
        letters = np.zeros((self.width, len(runs)), np.uint64)
        letters.T[np.arange(self.width) < self.lengths[:, None]] = np.frombuffer(
            "".join(runs[i] for i in self.order).encode("utf-32-le"), np.uint32)
        self.live = [int(np.searchsorted(-self.lengths, -end, side="right")) for end in range(self.width + 1)]
        self.spans = {}
        for start in range(self.width):
            code = np.zeros(len(runs), np.uint64)
            for size in range(1, min(self.width - start, MAX_PIECE) + 1):
                end = start + size
                code = code[:self.live[end]] * SPREAD + letters[end - 1, :self.live[end]]
                found = pieces.get_indexer(code)
                self.spans[end, size] = np.where(found < 0, len(pieces), found)

    def _probs(self, probs: np.ndarray, end: int, size: int) -> np.ndarray:
        found = probs[self.spans[end, size]]
        return np.maximum(found, FLOOR) if size == 1 else found

    def forward(self, probs: np.ndarray) -> list[np.ndarray]:
        """For each ``i``, the summed probability of the runs' first ``i`` letters."""
        sums = [np.ones((len(self.lengths), *probs.shape[1:]))]
        for end in range(1, self.width + 1):
            sums.append(sum(sums[end - size][:self.live[end]] * self._probs(probs, end, size)
                            for size in range(1, min(end, MAX_PIECE) + 1)))
        return sums

    def totals(self, sums: list[np.ndarray]) -> np.ndarray:
        """The probability of each whole run, in :attr:`order`."""
        out = np.ones_like(sums[0])
        for end in range(1, self.width + 1):
            out[:self.live[end]] = sums[end]
        return out

    def log_likelihoods(self, probs: np.ndarray) -> np.ndarray:
        """Log probability of each run, in the order given, under each column of ``probs``."""
        out = np.empty((len(self.lengths), probs.shape[1]))
        out[self.order] = np.log(self.totals(self.forward(probs)))
        return out

    def expected_uses(self, probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of every piece over all segmentations of ``counts`` copies of each run."""
        sums = self.forward(probs)
        weight = counts[self.order] / self.totals(sums)
        uses, after = np.zeros(len(probs)), {}
        for start in range(self.width, -1, -1):
            after[start] = (self.lengths[:self.live[start]] == start).astype(float)
            for size in range(1, min(self.width - start, MAX_PIECE) + 1):
                n = self.live[start + size]
                through = self._probs(probs, start + size, size) * after[start + size]
                after[start][:n] += through
                uses += np.bincount(self.spans[start + size, size], sums[start][:n] * through * weight[:n], len(probs))
        return uses


def letter_runs(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All runs of letters in the texts, lower-cased, and where each text's runs end.

    Only the runs of ``TEXTS_AT_ONCE`` texts are held as Python strings at a time.
    """
    coded, lengths = [], []
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        runs = [RUN.findall(text.lower()) for text in texts.slice(start, TEXTS_AT_ONCE).to_pylist()]
        lengths.extend(len(found) for found in runs)
        coded.append(pa.array(chain.from_iterable(runs), pa.string()).dictionary_encode())
    all_runs = pa.chunked_array(coded, pa.dictionary(pa.int32(), pa.string())).unify_dictionaries()
    return all_runs.combine_chunks(), np.cumsum(lengths, dtype=np.int64)


def fit_languages(labelled: DataFrame, pieces: list[str], text_col: str = "text", lang_col: str = "lang",
                  docs_per_language: int = 1000, passes: int = 3) -> tuple[list[str], np.ndarray]:
    """Fit piece probabilities to labelled texts: ``(languages, pieces + 1 by languages)``.

    About ``docs_per_language`` texts of each language are used, chosen by a
    hash of the text; rows without a language are left out.  Each pass is one
    Spark job over the counts of distinct letter runs; the driver holds one
    number per piece and language.
    """
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces) + 1, 0))
    rates = F.create_map(*[F.lit(x) for lang in languages
                           for x in (lang, int(min(1.0, docs_per_language / sizes[lang]) * 1_000_000))])

    def runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(slices(batch, "text") for batch in batches):
            runs, ends = letter_runs(batch.column("text"))
            rows = pa.table({"lang": batch.column("lang").take(pa.array(np.repeat(
                np.arange(len(ends)), np.diff(ends, prepend=0)))), "run": runs.dictionary_decode()})
            yield from rows.group_by(["lang", "run"]).aggregate([([], "count_all")]).rename_columns(
                ["lang", "run", "count"]).to_batches()

    counts = materialize(known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < rates[F.col("lang")])
                         .select("lang", present(F.col("text")).alias("text"))
                         .mapInArrow(runs_of, "lang string, run string, count long")
                         .groupBy("lang", "run").agg(F.sum("count").alias("count")))
    index = piece_index(pieces)
    probs = np.full((len(pieces) + 1, len(languages)), 1 / max(len(pieces), 1))
    probs[-1] = 0  # strings outside the vocabulary are no pieces; single letters have their floor

    def uses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                lattice = Lattice(rows["run"].tolist(), index)
                found = lattice.expected_uses(probs[:, languages.index(lang)], rows["count"].to_numpy(float))
                used = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "piece": used, "uses": found[used]})

    for _ in range(passes):
        summed = (counts.mapInPandas(uses, "lang string, piece long, uses double")
                  .groupBy("lang", "piece").agg(F.sum("uses").alias("uses")).toPandas())
        fitted = np.zeros_like(probs)
        fitted[summed["piece"], [languages.index(lang) for lang in summed["lang"]]] += summed["uses"]
        fitted[-1] = 0
        probs = fitted / np.maximum(fitted.sum(axis=0), 1e-300)
    # What one language lacks keeps a small part of its mean over all languages.
    return languages, (1 - BACK_OFF) * probs + BACK_OFF * probs.mean(axis=1, keepdims=True)


def identified(batches: Iterator[pa.RecordBatch], languages: list[str], index: pd.Index,
               probs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``document``, ``language`` and ``score`` of batches of ``document`` and ``text``, a megabyte at a time."""
    names = np.array([*languages, UNDETERMINED], dtype=object)
    for batch in chain.from_iterable(slices(batch, "text", SCORED_BYTES) for batch in batches):
        table, ends = letter_runs(batch.column("text"))
        scores = Lattice(table.dictionary.to_pylist(), index).log_likelihoods(probs)
        # One row for each run of the batch: filled and summed in place.
        running = np.zeros((len(table) + 1, len(languages)))
        np.take(scores, table.indices.to_numpy(), axis=0, out=running[1:], mode="clip")
        np.cumsum(running, axis=0, out=running)
        likely = np.diff(running[ends], axis=0, prepend=running[:1])
        best = likely.argmax(axis=1)
        score = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
        empty = np.diff(ends, prepend=0) == 0
        yield pa.RecordBatch.from_arrays(
            [batch.column("document"), pa.array(names[np.where(empty, len(languages), best)], pa.string()),
             pa.array(np.where(empty, 0.0, score))], names=["document", "language", "score"])


def texts_of_documents(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    """Batches of ``document`` with its text beside it, so that a text is sent to Python once."""
    for batch in batches:
        documents = batch.column("document")
        texts = pc.fill_null(pc.struct_field(documents, [text_col]), "")
        yield pa.RecordBatch.from_arrays([documents, texts], names=["document", "text"])


def identify_languages(docs: DataFrame, languages: list[str], probs: np.ndarray, pieces: list[str],
                       text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Give each text its likeliest language: ``document``, ``language``, ``score``.

    ``document`` is a struct of the input columns named in ``keep``.

    ``score`` is the language's share of the probability that all languages give
    the text.  A null text, a text without a letter, and every text when no
    language was fitted get ``und`` and 0.  Each row is scored alone, whatever
    its other columns hold.  Distinct runs are scored once for each megabyte of text.
    """
    index = piece_index(pieces)
    state = docs.sparkSession.sparkContext.broadcast((index, probs))
    found = docs.select(F.struct(*keep).alias("document"), present(F.col(text_col)).alias("text"))
    if not languages:
        return found.select("document", F.lit(UNDETERMINED).alias("language"), F.lit(0.0).alias("score"))
    schema = T.StructType([found.schema["document"], T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    if text_col in keep and docs.schema[text_col].dataType == T.StringType():
        return found.select("document").mapInArrow(
            lambda batches: identified(texts_of_documents(batches, text_col), languages, *state.value), schema)
    return found.mapInArrow(lambda batches: identified(batches, languages, *state.value), schema)
