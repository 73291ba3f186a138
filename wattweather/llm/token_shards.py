"""Token sequences written in training order, in shards of fixed stride.

Texts become token ids, joined by an end-of-text token and cut into sequences of
equal length.  A keyed permutation gives every sequence a global slot, and range
partitions of the slots are written one file per shard.  A trainer reads shards
from front to back and resumes at any slot by seeking.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattweather.llm.bpe import encode_texts, load_tokenizer
from wattweather.llm.permutation import permute
from wattweather.session import materialize


def record_type(length: int) -> np.dtype:
    """One record of a shard file: ``length`` 16-bit ids and a line end."""
    return np.dtype([("ids", "<u2", length), ("end", "u1")])


def pack_sequences(encoded: DataFrame, length: int, end_id: int) -> DataFrame:
    """Cut the token ids of each input partition into sequences: ``part``, ``number``, ``ids``.

    The last sequence of a partition is filled up with ``end_id``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rest = TaskContext.get().partitionId(), 0, np.array([], "<u2")
        end = np.array([end_id], "<u2")

        def rows(ids: np.ndarray) -> pa.RecordBatch:
            whole = [row.tobytes() for row in ids.reshape(-1, length)]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part] * len(whole), pa.int32()),
                "number": pa.array(range(number, number + len(whole)), pa.int64()), "ids": pa.array(whole, pa.binary())})

        for batch in batches:
            texts = [np.frombuffer(ids.as_py(), "<u4").astype("<u2") for ids in batch.column("token_ids")]
            ids = np.concatenate([rest, *[x for text in texts for x in (text, end)]])
            cut = len(ids) // length * length
            yield rows(ids[:cut])
            number, rest = number + cut // length, ids[cut:]
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end_id, "<u2")]))

    return encoded.select("token_ids").mapInArrow(pack, "part int, number long, ids binary")


def write_token_shards(docs: DataFrame, vocabulary: str, out: str, id_col: str = "doc_id", text_col: str = "text",
                       length: int = 1024, shard_rows: int = 4096, end_id: int = 50256, key: int = 11) -> DataFrame:
    """Write all texts as shuffled token sequences under ``out`` and return where each one lies.

    ``out/shard=N`` holds one file with the slots ``N * shard_rows`` and on, in
    order, each a :func:`record_type` record.  Returns ``slot``, ``shard``, ``row``
    (in the shard), ``part`` and ``number`` (the sequence's place before the
    permutation) and ``ids_sha256``.  The vocabulary must have at most 65,536 ids.
    A null text adds only its end-of-text token; an empty table writes no shard.
    The packed sequences are checkpointed once, so a lost executor changes nothing.
    """
    if load_tokenizer(vocabulary).get_vocab_size() > 1 << 16:
        raise ValueError("token shards hold 16-bit ids; the vocabulary has more than 65,536")
    packed = materialize(pack_sequences(encode_texts(docs, vocabulary, id_col, text_col), length, end_id))
    sizes = packed.groupBy("part").count()
    offsets = sizes.select("part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("first"))
    total = packed.count()

    @F.pandas_udf(T.LongType())
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    # One row per partition, however long the partitions are.
    placed = (packed.join(F.broadcast(offsets), "part").withColumn("slot", slot_of(F.col("first") + F.col("number")))
              .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))
    shards = max(1, -(-total // shard_rows))
    # A shard is a range of slots, so its number names the partition and no sampling is needed.
    (placed.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "slot")
     .select("shard", F.col("ids").cast("string").alias("value"))
     .write.mode("errorifexists").partitionBy("shard").text(out))
    return placed.select("slot", "shard", (F.col("slot") % shard_rows).alias("row"), "part", "number",
                         F.sha2("ids", 256).alias("ids_sha256"))
