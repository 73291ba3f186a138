"""Daily temperatures for every city and date, with gaps filled from the nearest city.

All cities of one date are compared in one task, which holds a few numbers for each
of them.  Only the cities with a gap are measured against the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.session import materialize

# Highest credible maximum and lowest credible minimum, in degrees Fahrenheit.
HIGHEST, LOWEST = 130, -50
FILLED = "city_id long, date date, tmax double, tmin double, tmax_from long, tmin_from long"
# Cities with a gap that are measured at once.
BLOCK = 512


def nearest(lat: np.ndarray, lon: np.ndarray, of: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each place of ``of`` the nearest of ``among`` by great circle, the first one of several.

    Both name places by their position in ``lat`` and ``lon``, which are in radians.
    """
    found = [np.zeros(0, int)]
    for i in range(0, len(of), BLOCK):
        a = of[i:i + BLOCK, None]
        # This grows with the distance, so its smallest value is enough.
        span = (np.sin((lat[a] - lat[among]) / 2) ** 2
                + np.cos(lat[a]) * np.cos(lat[among]) * np.sin((lon[a] - lon[among]) / 2) ** 2)
        found.append(among[span.argmin(axis=1)])
    return np.concatenate(found)


def fill_date(day: pd.DataFrame) -> pd.DataFrame:
    """One date's cities with each missing value taken from the nearest city that has one."""
    day = day.sort_values("city_id", ignore_index=True)
    lat, lon = (np.radians(day[c].to_numpy(float)) for c in ("lat", "lon"))
    placed = ~(np.isnan(lat) | np.isnan(lon))
    out = day[["city_id", "date"]].copy()
    for column in ("tmax", "tmin"):
        value = day[column].to_numpy(float)
        usable = ~np.isnan(value)
        source = np.where(usable, np.arange(len(day)), -1)
        givers, takers = np.flatnonzero(usable & placed), np.flatnonzero(~usable & placed)
        if len(givers):
            source[takers] = nearest(lat, lon, takers, givers)
        known = source >= 0
        out[column] = np.where(known, value[source], np.nan)
        out[f"{column}_from"] = day["city_id"].astype("Int64").take(source).reset_index(drop=True).where(known)
    return out[["city_id", "date", "tmax", "tmin", "tmax_from", "tmin_from"]].replace({np.nan: None})


def fill_weather_gaps(weather: DataFrame, cities: DataFrame) -> DataFrame:
    """One row per city and date between the first and the last date of the listed cities' weather.

    A value that is missing or impossible comes from the nearest other city with a
    usable one on that date; of equally near cities the smaller id gives it.
    ``tmax_from`` and ``tmin_from`` name the city a value is from.  Cities without
    coordinates keep their own values, and neither give nor receive any.
    """
    places = cities.select("city_id", "lat", "lon")
    daily = materialize(weather.join(places, "city_id", "left_semi").select(
        "city_id", "date", F.when(F.col("tmax") <= HIGHEST, F.col("tmax")).alias("tmax"),
        F.when(F.col("tmin") >= LOWEST, F.col("tmin")).alias("tmin")))
    first, last = (daily.agg(edge("date")).scalar() for edge in (F.min, F.max))
    return (places.withColumn("date", F.explode(F.sequence(first, last))).join(daily, ["city_id", "date"], "left")
            .groupBy("date").applyInPandas(fill_date, FILLED))
