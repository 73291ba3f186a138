"""The session helpers."""

from __future__ import annotations

import re
import time

import pandas as pd
import pytest

from wattweather.session import PYTHON_BATCH_KEY, few_rows_to_python, free_shuffle_files, materialize


@pytest.mark.parametrize("before, most", [("10000", 5), ("0", 5), ("2", 2)])
def test_few_rows_go_to_python_at_a_time(spark, before, most):
    def sizes(batches):
        for batch in batches:
            yield pd.DataFrame({"rows": [len(batch)]})

    default = spark.conf.get(PYTHON_BATCH_KEY)
    spark.conf.set(PYTHON_BATCH_KEY, before)
    try:
        with few_rows_to_python(spark, 5):
            sent = materialize(spark.range(0, 20, 1, 1).mapInPandas(sizes, "rows long"))
        assert {r.rows for r in sent.collect()} == {most}
        assert spark.conf.get(PYTHON_BATCH_KEY) == before
    finally:
        spark.conf.set(PYTHON_BATCH_KEY, default)


def test_shuffle_files_of_dropped_frames_are_deleted(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffles() -> set[str]:
        return set(re.findall(r"shuffle_\d+_", blocks.getAllFiles().mkString(" ")))

    before = shuffles()
    frame = spark.range(1000).repartition(3, "id")
    assert len(frame.collect()) == 1000
    own = shuffles() - before
    assert own
    del frame
    free_shuffle_files(spark)
    until = time.monotonic() + 5
    while own & shuffles() and time.monotonic() < until:
        time.sleep(0.1)
    assert not own & shuffles()
