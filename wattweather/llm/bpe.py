"""Byte-level BPE encoding and decoding through tables of distinct words.

Texts are split at single spaces between visible characters, where the
tokenizer always starts a new token.  Each distinct word is encoded once and
its ids are joined back by position; decoding joins ids to the byte strings
they stand for.  A table of the whole corpus's distinct words would have to
shuffle every word occurrence.  Here each Python worker keeps its own bounded
table from batch to batch, and nothing is shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wattweather.llm.text import present, slices

# Distinct words, and bytes of them, in a worker's table before it starts a new one.
TABLE_WORDS, TABLE_BYTES = 150_000, 16_000_000
# Words encoded at a time.
ENCODE_WORDS = 4000


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file, without truncation and padding."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_table(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each id.

    Byte-level vocabularies write printable Latin-1 bytes as themselves and
    the others, in order, as the characters from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    added = tokenizer.get_added_tokens_decoder()
    names = [tokenizer.id_to_token(i) or "" for i in range(max(tokenizer.get_vocab().values(), default=-1) + 1)]
    return [name.encode() if i in added else bytes(byte_of[c] for c in name) for i, name in enumerate(names)]


class WordTable:
    """Token ids of distinct words, as bytes, kept in the two given dictionaries.

    A full table becomes the old one, and words met again move on to the new one,
    so that frequent words are never forgotten.
    """

    def __init__(self, tokenizer: Tokenizer, tables: list[dict[str, bytes]]):
        self.tokenizer, self.tables, self.size = tokenizer, tables, sum(map(len, tables[0]))

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each string as little-endian unsigned 32-bit integers."""
        if len(self.tables[0]) > TABLE_WORDS or self.size > TABLE_BYTES:
            self.tables[:] = {}, self.tables[0]
            self.size = 0
        known, old = self.tables
        fresh = set(words).difference(known)
        self.size += sum(map(len, fresh))
        known.update((word, old[word]) for word in fresh if word in old)
        new = [word for word in fresh if word not in old]
        for i in range(0, len(new), ENCODE_WORDS):
            part = new[i:i + ENCODE_WORDS]
            for word, found in zip(part, self.tokenizer.encode_batch(part, add_special_tokens=False)):
                known[word] = array("I", found.ids).tobytes()
        return [known[word] for word in words]

    def encode_whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _visible(character: str) -> bool:
    return character.isprintable() and not character.isspace()


def _encode_batch(texts: pa.Array, table: WordTable) -> pa.Array:
    """The token ids of each text, as binary."""
    split = pc.split_pattern(texts, " ")
    ends = np.asarray(split.offsets)[1:] - split.offsets[0].as_py()
    starts = np.concatenate([[0], ends[:-1]])
    coded = split.flatten().dictionary_encode()
    words, at = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    # The tokenizer surely starts a token at a space only between visible characters.
    opens = np.array([bool(w) and _visible(w[0]) for w in words], bool)[at]
    closes = np.array([bool(w) and _visible(w[-1]) for w in words], bool)[at]
    unsure = ~(opens & np.concatenate([[True], closes[:-1]]))
    unsure[starts] = False
    whole = np.logical_or.reduceat(unsure, starts) if len(starts) else unsure
    # Each text's first word has no space before it, so it has an entry of its own.
    first = coded.dictionary.take(pa.array(at[starts])).to_pylist()
    at = at.copy()
    at[starts] = len(words) + np.arange(len(first))
    ids = pa.array(table.encode([" " + word for word in words]) + table.encode(first), pa.large_binary())
    joined = ids.take(pa.array(at))
    out = cut(joined.buffers()[2], np.frombuffer(joined.buffers()[1], np.int64)[ends])
    if whole.any():
        out = pa.array([table.encode_whole(text) if apart else known for text, apart, known
                        in zip(texts.to_pylist(), whole, out.to_pylist())], pa.large_binary())
    return out


def cut(data: pa.Buffer, ends: np.ndarray) -> pa.Array:
    """Binary values that lie one after the other in ``data`` and end at ``ends``."""
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), data])


def _encoded(batches: Iterator[pa.RecordBatch], table: WordTable) -> Iterator[pa.RecordBatch]:
    """``id``, ``token_ids`` and ``n_tokens`` of batches of ``id`` and ``text``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    for batch in batches:
        for rows in slices(batch, "text"):
            ids = _encode_batch(rows.column("text"), table)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), ids.cast(pa.binary()), pc.divide(pc.binary_length(ids), 4)],
                names=["id", "token_ids", "n_tokens"])


def _decoded(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    """The batches with the ``text`` that their ``token_ids`` stand for."""
    table = pa.array(pieces, pa.large_binary())
    for batch in batches:
        for rows in slices(batch, "token_ids"):
            ids = rows.column("token_ids").fill_null(b"").cast(pa.large_binary())
            bounds = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
            data = ids.buffers()[2]
            flat = np.frombuffer(data, np.uint32, count=bounds[-1] // 4) if bounds[-1] else np.array([], np.uint32)
            joined = table.take(pa.array(flat[bounds[0] // 4:]))
            starts = np.frombuffer(joined.buffers()[1], np.int64)
            texts = cut(joined.buffers()[2], starts[(bounds[1:] - bounds[0]) // 4])
            try:
                texts = texts.cast(pa.large_string())
            except pa.ArrowInvalid:
                texts = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())
            yield pa.RecordBatch.from_arrays([*rows.columns, texts.cast(pa.string())], names=[*rows.schema.names, "text"])


def _texts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, str]:
    texts = docs.select(F.col(id_col).alias("id"), present(F.col(text_col)).alias("text"))
    return texts, f"id {texts.schema['id'].dataType.simpleString()}, token_ids binary, n_tokens long"


def encode_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, without adding special tokens.

    Returns ``id``, ``token_ids`` (binary: ids as little-endian unsigned 32-bit
    integers) and ``n_tokens``, one row per input row.  The strings of special
    tokens in a text become those tokens.  A null text counts as empty and has
    no tokens.  Ids may be null or repeated, and other columns are ignored.
    """
    # A broadcast value lives in its Python worker from task to task, and so does the word table.
    state = docs.sparkSession.sparkContext.broadcast((load_tokenizer(vocabulary), [{}, {}]))
    texts, schema = _texts(docs, id_col, text_col)
    return texts.mapInArrow(lambda batches: _encoded(batches, WordTable(*state.value)), schema)


def decode_ids(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Decode ``token_ids``, special tokens included, to ``text``.

    Returns ``id``, ``token_ids``, ``n_tokens`` and ``text``.  Bytes that are not
    valid UTF-8 become the replacement character; null ids give an empty text.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(piece_table(load_tokenizer(vocabulary)))
    schema = f"id {encoded.schema['id'].dataType.simpleString()}, token_ids binary, n_tokens long, text string"
    return encoded.select("id", "token_ids", "n_tokens").mapInArrow(lambda batches: _decoded(batches, pieces.value), schema)


def encode_and_decode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`encode_texts` and then :func:`decode_ids`, in one Python worker per task instead of two."""
    tokenizer = load_tokenizer(vocabulary)
    state = docs.sparkSession.sparkContext.broadcast((tokenizer, [{}, {}], piece_table(tokenizer)))
    texts, schema = _texts(docs, id_col, text_col)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, tables, pieces = state.value
        return _decoded(_encoded(batches, WordTable(tokenizer, tables)), pieces)

    return texts.mapInArrow(both, schema + ", text string")
