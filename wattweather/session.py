"""Spark session settings and the shared working folder.

Jobs that write intermediate tables or keep streaming checkpoints use the
folder named by ``spark.checkpoint.dir``, which on a cluster must be a shared
file system.  A local session without that setting gets a fresh folder under
the system temp directory; a cluster session without it is an error.
"""

from __future__ import annotations

import gc
import os
import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.functions import broadcast

CHECKPOINT_KEY = "spark.checkpoint.dir"
PYTHON_BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def build_session(app_name: str = "wattweather", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    Adaptive execution re-plans joins and coalesces partitions at runtime,
    skew-join splitting handles hot grid regions, and the session time zone
    is UTC so that date arithmetic never depends on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Spark deletes the files of a checkpoint once nothing refers to it any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's shared checkpoint directory.

    The checkpoint directory is read from the session.  Only a local-mode
    session may fall back to a new temporary folder, which is then also
    registered as the session's checkpoint directory.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "that every executor can reach")
        root = tempfile.mkdtemp(prefix="wattweather-")
        spark.conf.set(CHECKPOINT_KEY, root)
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, *parts) if parts else root


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unused folder name under the shared directory for one run."""
    return shared_dir(spark, "wattweather", kind, uuid.uuid4().hex)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on whatever file system the cluster uses."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Used where a job reads one large intermediate result twice (for example
    a per-group fit joined back onto its points): the result is computed
    once instead of twice, and the reliable checkpoint survives the loss of
    executors, unlike a cache.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_once(df, kind: str):
    """Write ``df`` as a new Parquet table in the shared folder and read it from there.

    Unlike a checkpoint, it is read with only the rows and columns that are asked for.
    """
    path = fresh_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_rows_to_python(spark: SparkSession, rows: int) -> Iterator[None]:
    """Let jobs that run inside send at most ``rows`` rows at a time to Python.

    The executor and its Python process each hold a whole batch, so Spark's default
    of 10,000 rows takes hundreds of megabytes where the rows are long texts.
    """
    before = spark.conf.get(PYTHON_BATCH_KEY)
    # Zero or less stands for no limit.
    if not 0 < int(before) <= rows:
        spark.conf.set(PYTHON_BATCH_KEY, str(rows))
    try:
        yield
    finally:
        spark.conf.set(PYTHON_BATCH_KEY, before)


def small_side(df, max_rows: int = 100_000):
    """``df`` written once, with a broadcast hint if it has no more than ``max_rows`` rows.

    For a side that is usually small but has no bound: beyond the given size the
    planner joins it by a shuffle.
    """
    written = materialize(df)
    return broadcast(written) if written.limit(max_rows + 1).count() <= max_rows else written


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete shuffle and checkpoint files that no DataFrame refers to any more.

    Spark deletes them when the driver collects its garbage, which may not happen
    for half an hour.  For jobs of several passes, each with its own large shuffle.
    """
    gc.collect()
    # Python tells Spark only once a second which DataFrames are gone.
    time.sleep(1.5)
    # The first collection only lets go of what holds the shuffles; the second finds these unused.
    spark.sparkContext._jvm.System.gc()
    time.sleep(0.5)
    spark.sparkContext._jvm.System.gc()
