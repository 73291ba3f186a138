"""Grouped summaries of the daily tables.

All of these are partial-then-final aggregates, so rows of a hot group are
combined where they are read before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_non_null(df: DataFrame, key: str, cols: Sequence[str],
                    order: Sequence[str] = ("date", "seq")) -> DataFrame:
    """Per key, the last non-null value of each column on its own.

    The ordering struct is nulled where the column is null, so ``max_by``
    skips those rows; the result can mix several rows.  ``last_date`` is the
    key's latest ``date``.
    """
    when_set = {c: F.when(F.col(c).isNotNull(), F.struct(*order)) for c in cols}
    return df.groupBy(key).agg(F.max("date").alias("last_date"),
                               *[F.max_by(c, when_set[c]).alias(c) for c in cols])


def daily_mean(df: DataFrame, cols: Sequence[str], day: str = "date") -> DataFrame:
    """Mean per date across rows (not of per-city means), skipping nulls."""
    return df.groupBy(day).agg(*[F.avg(c).alias(c) for c in cols])


def date_bounds(df: DataFrame, name: str, day: str = "date") -> DataFrame:
    """One row: table name, earliest and latest date (null when empty)."""
    return df.agg(F.min(day).alias("first_date"), F.max(day).alias("last_date")) \
        .select(F.lit(name).alias("table_name"), "first_date", "last_date")


def per_region_type_once(energy: DataFrame) -> DataFrame:
    """Daily energy per region, type and time zone, counted once.

    Cities of one region receive identical items, so the value is the mean
    over the rows of the group's smallest city id; ``cities`` counts the
    distinct cities in the group.  The first aggregate reduces each city to
    one partial sum, the second picks the smallest city.
    """
    keys = ["region", "date", "type", "timezone"]
    per_city = (energy.where(F.col("type").isNotNull())
                .groupBy(*keys, "city_id")
                .agg(F.sum("value").alias("_sum"), F.count("value").alias("_n")))
    first = F.min_by(F.struct("_sum", "_n"), F.col("city_id"))
    per_group = per_city.groupBy(*keys).agg(first.alias("_first"),
                                            F.count("city_id").alias("cities"))
    value = F.when(F.col("_first._n") > 0, F.col("_first._sum") / F.col("_first._n"))
    return per_group.select(*keys, value.alias("value"), F.col("cities").cast("long"))
