"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Name each node of ``edges`` (``a``, ``b``, both long) after its component's smallest node.

    Returns ``node`` and ``component``.  Each pass gives every node the smallest
    label among its neighbours and then the label of that label, so long chains
    halve from pass to pass.  Hubs are only ever aggregated, never gathered, and
    each pass is written to the shared checkpoint folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                         .agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (both.join(labels, F.col("b") == F.col("node"))
                .groupBy(F.col("a").alias("near_node")).agg(F.min("component").alias("near")))
        lowered = labels.join(near, F.col("node") == F.col("near_node")).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("low"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        moved = materialize(lowered.join(onward, "low", "left").select(
            "node", "was", F.least("low", "beyond").alias("component")))
        labels = moved.select("node", "component")
        if moved.where("was != component").isEmpty():
            return labels
