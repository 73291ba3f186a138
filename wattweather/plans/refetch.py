"""Date ranges that the feeds were asked for but never delivered.

Overlapping requests of a city are first joined into unbroken ranges, so that
each asked-for day is listed once.  The days that the merged tables lack are
then joined into the longest unbroken runs again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.plans.history import energy_days, weather_days
from wattweather.sources.tables import Archive


def union_of_ranges(ranges: DataFrame, keys: list[str], start: str, end: str) -> DataFrame:
    """Join overlapping ranges of each key; a range that starts after its end is empty.

    The window of a key holds its distinct ranges only.
    """
    by_start = Window.partitionBy(*keys).orderBy(start, end)
    before = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col(start) > before).cast("int"), F.lit(1))
    return (ranges.where(F.col(start) <= F.col(end)).select(*keys, start, end).distinct()
            .withColumn("_opens", opens).withColumn("_range", F.sum("_opens").over(by_start))
            .groupBy(*keys, "_range").agg(F.min(start).alias(start), F.max(end).alias(end)).drop("_range"))


def unbroken_runs(days: DataFrame, keys: list[str], day: str = "date") -> DataFrame:
    """The longest runs of consecutive days of each key: ``start_date``, ``end_date``, ``days``.

    ``days`` are distinct, so a day less its rank is the same for a whole run.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(day))
    return (days.withColumn("_run", F.date_sub(day, rank)).groupBy(*keys, "_run")
            .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"), F.count("*").alias("days")).drop("_run"))


def refetch_plan(archive: Archive) -> DataFrame:
    """The requests to send again, per feed and city, with the city's station or region."""
    feeds = [("weather", archive.weather_responses, weather_days(archive), "station_id"),
             ("grid", archive.grid_responses, energy_days(archive), "region_code")]
    asked = reduce(DataFrame.unionByName, [responses.select(F.lit(feed).alias("feed"), "city_id", "request_start", "request_end")
                                           for feed, responses, _, _ in feeds])
    present = reduce(DataFrame.unionByName, [days.select(F.lit(feed).alias("feed"), "city_id", "date")
                                             for feed, _, days, _ in feeds])
    targets = reduce(DataFrame.unionByName, [archive.cities.select(F.lit(feed).alias("feed"), "city_id", F.col(column).alias("target"))
                                             for feed, _, _, column in feeds])
    key = ["feed", "city_id"]
    days = union_of_ranges(asked, key, "request_start", "request_end").select(
        *key, F.explode(F.sequence("request_start", "request_end")).alias("date"))
    missing = days.join(present, [*key, "date"], "left_anti")
    return unbroken_runs(missing, key).join(targets, key, "left").select(
        "feed", "city_id", "target", "start_date", "end_date", "days")
