"""Joins of the daily tables and the city and region dimensions.

The daily tables are keyed by ``(city_id, date)``: a key whose size is
bounded (one weather row, a few dozen energy items), so sort-merge or
shuffled-hash joins on it never meet a hot key.  ``grid_regions`` is a
fixed-size list and is broadcast; ``cities`` grows with the data and is left
to the planner, which broadcasts it only when its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WEATHER_JOIN_COLUMNS = ["city_id", "date", "tmax", "tmin", "region", "type", "timezone",
                        "value", "source", "seq"]


def join_weather_energy(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Inner equi-join on ``(city_id, date)``: one row per energy row.

    Null keys never match (SQL equality).
    """
    w = weather.select("city_id", "date", "tmax", "tmin")
    e = energy.select("city_id", "date", "region", "type", "timezone", "value", "source", "seq")
    return w.join(e, ["city_id", "date"], "inner").select(*WEATHER_JOIN_COLUMNS)


def outer_merge(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Full outer join on ``(city_id, date)``.

    A weather day without energy appears once with null energy columns, an
    energy row without weather once with null temperatures.
    """
    w = weather.select("city_id", "date", "tmax", "tmin")
    e = energy.select("city_id", "date", "region", "type", "timezone", "value",
                      "value_units", "seq")
    return w.join(e, ["city_id", "date"], "full")


def key_sides(left: DataFrame, right: DataFrame, keys: list[str],
              left_name: str, right_name: str) -> DataFrame:
    """Keys found on exactly one of two sides of distinct keys, labelled with that side's name."""
    lk = left.select(*keys).withColumn("_l", F.lit(True))
    rk = right.select(*keys).withColumn("_r", F.lit(True))
    both = lk.join(rk, keys, "full")
    return (both.where(F.col("_l").isNull() | F.col("_r").isNull())
            .select(*keys, F.when(F.col("_r").isNull(), left_name).otherwise(right_name).alias("side")))


def lookup_series_id(cities: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Each city's hourly fallback series, matched on the exact region code."""
    regions = F.broadcast(grid_regions.select("region_code", "series_id"))
    return (cities.select("city_id", "region_code")
            .join(regions, "region_code", "left")
            .select("city_id", "region_code", "series_id",
                    F.col("series_id").isNotNull().alias("has_fallback")))


def unknown_region_cities(cities: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """Cities whose region code matches no grid region exactly."""
    regions = F.broadcast(grid_regions.select("region_code"))
    return (cities.select("city_id", "region_code")
            .join(regions, "region_code", "left_anti")
            .select("city_id", "region_code"))


def attach_coordinates(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Add ``lat`` and ``lon`` by city; an unknown city gets nulls."""
    return df.join(cities.select("city_id", "lat", "lon"), "city_id", "left")
