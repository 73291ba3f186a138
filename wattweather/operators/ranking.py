"""The first N rows per key, split so that a hot key never lands on one task.

A key may hold a large share of all rows (one city can cover a whole busy
grid region).  Rows are first ranked within ``(key, bucket)`` where the
bucket is a hash of the row's identity; only the first N of each bucket can
be among the key's first N, so the second ranking over the key sees at most
``buckets * N`` rows however large the key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n_per_key(df: DataFrame, key: str, order: Sequence[Column], n: int,
                    identity: Sequence[str], buckets: int = 64) -> DataFrame:
    """Rows ranked 1..N within ``key`` by ``order``, with a ``rank`` column.

    ``order`` must be a total order within the key (add tie-breaking
    columns); ``identity`` names columns used only to spread a key over
    buckets.
    """
    bucket = F.pmod(F.xxhash64(*identity), F.lit(buckets))
    local = Window.partitionBy(key, "_bucket").orderBy(*order)
    pre = (df.withColumn("_bucket", bucket)
           .withColumn("_local", F.row_number().over(local))
           .where(F.col("_local") <= n)
           .drop("_local", "_bucket"))
    final = Window.partitionBy(key).orderBy(*order)
    return pre.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= n)
