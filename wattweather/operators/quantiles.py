"""Exact quartiles of columns too large to sort or hold in one task.

The distinct values are counted first.  Approximate cuts deal them to ranges of
about equal size, the ranges' totals tell which few of them hold the wanted
ranks, and only those are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.session import materialize, small_side

RANGES = 128
QUARTILES = ("p25", "median", "p75")


def exact_quartiles(counts: DataFrame, group: str, value: str = "value", n: str = "n") -> DataFrame:
    """``p25``, ``median`` and ``p75`` of each group, interpolated between neighbouring values.

    ``counts`` has one row per group and distinct value, with ``n``, how often it
    occurs; neither value nor group may be null.  With the values numbered from 0, the
    quartile ``k`` stands at ``k * (total - 1) / 4``.
    """
    rows = counts.select(F.col(group).alias("g"), F.col(value).alias("v"), F.col(n).alias("n"))
    # The cuts are approximate, which changes only how many values a range holds.
    cuts = rows.groupBy("g").agg(F.percentile_approx("v", [i / RANGES for i in range(1, RANGES)], 10 * RANGES).alias("cuts"))
    placed = materialize(rows.join(small_side(cuts), "g").select(
        "g", "v", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("v"))).alias("range")))

    # One row per range: at most RANGES rows in each window.
    ranges = placed.groupBy("g", "range").agg(F.sum("n").alias("in_range"))
    whole = Window.partitionBy("g")
    ranges = ranges.select("g", "range", F.sum("in_range").over(whole).alias("total"), "in_range",
                           (F.sum("in_range").over(whole.orderBy("range")) - F.col("in_range")).alias("before"))
    at = [F.struct(F.lit(k).alias("k"), F.expr(f"{k} * (total - 1) div 4 + {side}").alias("rank"),
                   F.lit(side).alias("side")) for k in (1, 2, 3) for side in (0, 1)]
    inside = lambda w: (w["rank"] >= F.col("before")) & (w["rank"] < F.col("before") + F.col("in_range"))
    wanted = (ranges.withColumn("wanted", F.filter(F.array(*at), inside)).where(F.size("wanted") > 0)
              .select("g", "range", "total", "before", "wanted"))

    ordered = Window.partitionBy("g", "range").orderBy("v")
    found = (placed.join(wanted, ["g", "range"])
             .withColumn("upto", F.col("before") + F.sum("n").over(ordered))
             .select("g", "v", "n", "upto", "total", F.explode("wanted").alias("w"))
             .where((F.col("w.rank") < F.col("upto")) & (F.col("w.rank") >= F.col("upto") - F.col("n"))))

    def quartile(k: int) -> F.Column:
        low, high = (F.max(F.when((F.col("w.k") == k) & (F.col("w.side") == side), F.col("v"))) for side in (0, 1))
        part = F.max(F.expr(f"{k} * (total - 1) % 4")) / 4
        # The last value has no neighbour above it, and needs none.
        return F.when(part == 0, low).otherwise(low * (1 - part) + high * part)

    return found.groupBy("g").agg(*[quartile(k).alias(name) for k, name in enumerate(QUARTILES, 1)]).withColumnRenamed("g", group)


def distribution(rows: DataFrame, by: str, value: str = "value") -> DataFrame:
    """Counts, extremes and exact quartiles of ``value`` over all rows and for each value of ``by``.

    Returns ``scope`` ('all' or ``by``'s name), ``by``, ``n``, ``nulls``, ``min_value``, ``p25``, ``median``,
    ``p75`` and ``max_value``.  The row over all is there even without rows; a
    null in ``by`` is a group of its own.
    """
    counts = materialize(rows.groupBy(F.col(by).alias("by"), F.col(value).alias("v")).agg(F.count("*").alias("n")))
    summary = [F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).alias("n"),
               F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
               F.min("v").alias("min_value"), F.max("v").alias("max_value")]
    over_all = counts.agg(*summary).select(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("by"), "*")
    groups = over_all.unionByName(counts.groupBy("by").agg(*summary).select(F.lit(by).alias("scope"), "*"))
    # A struct is never null itself, so a null type joins like any other.
    scope = lambda name, of: F.struct(F.lit(name).alias("scope"), of.alias("by"))
    per_scope = (counts.where("v is not null")
                 .select(F.explode(F.array(scope("all", F.lit(None).cast("string")), scope(by, F.col("by")))).alias("g"), "v", "n")
                 .groupBy("g", "v").agg(F.sum("n").alias("n")))
    quartiles = exact_quartiles(materialize(per_scope), "g", "v")
    return (groups.withColumn("g", F.struct("scope", "by")).join(quartiles, "g", "left")
            .select("scope", F.col("by").alias(by), "n", "nulls", "min_value", *QUARTILES, "max_value"))
