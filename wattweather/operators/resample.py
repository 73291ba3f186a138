"""Hourly to daily resampling with the empty days in between.

A day with no rows between a key's first and last day still appears, with a
null mean.  Gap days are generated next to the day before them (from the
next present day, found with ``lead``), so no grid of keys times days is
ever built on the driver or joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_day_gaps(daily: DataFrame, keys: Sequence[str], day: str,
                  gap_values: dict[str, Column]) -> DataFrame:
    """Add a row for every missing day between each key's first and last day.

    ``daily`` has at most one row per ``(keys, day)``.  Columns of a gap row
    take the values in ``gap_values`` (for example null or 0); all other
    columns repeat those of the day before the gap.
    """
    w = Window.partitionBy(*keys).orderBy(day)
    span_end = F.coalesce(F.date_sub(F.lead(day).over(w), 1), F.col(day))
    spread = (daily.withColumn("_end", span_end)
              .select("*", F.posexplode(F.sequence(F.col(day), F.col("_end"))).alias("_gap", "_day")))
    out = [F.col("_day").alias(day) if c == day
           else (F.when(F.col("_gap") == 0, F.col(c)).otherwise(gap_values[c]).alias(c)
                 if c in gap_values else F.col(c))
           for c in daily.columns]
    return spread.select(*out)


def resample_daily(hourly: DataFrame, keys: Sequence[str], ts: str = "ts",
                   value: str = "value", carry: Sequence[str] = ()) -> DataFrame:
    """Daily mean of hourly values per key, gap days included.

    Output columns: ``keys``, ``date``, ``value`` (mean of non-null values,
    null for a gap or an all-null day), ``n_hours`` (non-null values that day)
    and the ``carry`` columns, taken as the key's maximum.
    """
    day = hourly.withColumn("date", F.to_date(ts))
    daily = (day.groupBy(*keys, "date")
             .agg(F.avg(value).alias(value), F.count(value).alias("n_hours"),
                  *[F.max(c).alias(c) for c in carry]))
    if carry:
        w = Window.partitionBy(*keys)
        daily = daily.select(*keys, "date", value, "n_hours",
                             *[F.max(c).over(w).alias(c) for c in carry])
    return fill_day_gaps(daily, keys, "date",
                         {value: F.lit(None).cast("double"), "n_hours": F.lit(0).cast("long")})
