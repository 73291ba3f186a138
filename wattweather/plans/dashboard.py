"""The analysis dashboard's tables over the merged daily history.

The city and date filters are those of :class:`~wattweather.operators.filters.Selection`.
Without any, the inner join of weather and energy implies the dashboard's default
(every city and the whole date range of the weather table).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.functions.columns import DAY_NAMES
from wattweather.operators.aggregates import daily_mean, latest_non_null
from wattweather.operators.filters import Selection
from wattweather.operators.heatmap import heatmap_pivot
from wattweather.operators.joins import attach_coordinates, join_weather_energy
from wattweather.operators.split import median_split, scale_size
from wattweather.operators.stats import FIT_COLUMNS, fit_stats
from wattweather.session import write_once


def _long(df: DataFrame, view: str, labels: dict[str, str]) -> DataFrame:
    """A wide view as ``view, city_id, date, label, value`` rows, a label per column."""
    cells = F.explode(F.array(*[F.struct(F.lit(label).alias("label"), F.col(column).cast("double").alias("value"))
                                for column, label in labels.items()])).alias("_cell")
    keys = [(F.col(c) if c in df.columns else F.lit(None).cast(kind)).alias(c) for c, kind in (("city_id", "long"), ("date", "date"))]
    return df.select(F.lit(view).alias("view"), *keys, cells).select("view", "city_id", "date", "_cell.*")


def all_views(weather: DataFrame, energy: DataFrame, selection: Selection) -> DataFrame:
    """The banner, series, latest values, fits and heatmap of one selection.

    Each merged table is computed once and written as Parquet, from which the views
    read only the selected rows and the columns they need.  The banner shows the
    latest date of all rows.  Columns: ``view, city_id, date, label, value``.
    """
    weather, energy = write_once(weather, "selected-weather"), write_once(energy, "selected-energy")
    w, e = selection.of(weather), selection.of(energy)
    j = join_weather_energy(w, e)
    banner = reduce(DataFrame.unionByName, [df.agg(F.max("date").alias("date")).select(
        F.lit("banner").alias("view"), F.lit(None).cast("long").alias("city_id"), "date", F.lit(name).alias("label"),
        F.lit(None).cast("double").alias("value")) for df, name in ((weather, "weather"), (energy, "energy"))])
    series = time_series_all(w, e).select(F.lit("series").alias("view"), F.lit(None).cast("long").alias("city_id"), "date",
                                          F.col("series").alias("label"), "value")
    latest = latest_non_null(j, "city_id", ["tmax", "tmin", "value"])
    heat = heatmap_pivot(j)
    days = F.explode(F.array(*[F.struct(F.concat_ws(" ", "temp_bin", F.lit(day)).alias("label"), F.col(day).alias("value"))
                               for day in DAY_NAMES])).alias("_cell")
    heatmap = heat.select(F.lit("heatmap").alias("view"), F.lit(None).cast("long").alias("city_id"),
                          F.lit(None).cast("date").alias("date"), days).select("view", "city_id", "date", "_cell.*")
    views = [series, _long(latest, "latest", {c: c for c in ("tmax", "tmin", "value")}),
             _long(fit_stats(j, by=["city_id"]), "fit", {c: c for c in FIT_COLUMNS}), heatmap]
    return reduce(DataFrame.unionByName, views, banner)


def trendline(j: DataFrame, key: str = "city_id") -> DataFrame:
    """Each complete point with its group's fitted line value.

    The fit is one small aggregate per group joined back on the group key.
    """
    points = j.where(F.col("tmax").isNotNull() & F.col("value").isNotNull())
    fits = fit_stats(points, by=[key]).select(key, "slope", "intercept")
    return (points.join(fits, key, "left")
            .select(key, "date", "seq", "tmax", "value",
                    (F.col("intercept") + F.col("slope") * F.col("tmax")).alias("fitted")))


def time_series_all(weather: DataFrame, energy: DataFrame) -> DataFrame:
    """Daily means in long form: ``(date, series, value)``."""
    temps = daily_mean(weather, ["tmax", "tmin"]).select(
        "date", F.expr("stack(2, 'tmax', tmax, 'tmin', tmin) as (series, value)"))
    power = daily_mean(energy, ["value"]).select("date", F.lit("energy").alias("series"), "value")
    return temps.unionByName(power)


def time_series_city(weather: DataFrame, energy: DataFrame, city_id: F.Column) -> DataFrame:
    """One city's temperatures and unaggregated energy rows in long form."""
    temps = weather.where(F.col("city_id") == city_id).select(
        "date", F.expr("stack(2, 'tmax', tmax, 'tmin', tmin) as (series, value)"),
        F.lit(None).cast("long").alias("seq"))
    power = energy.where(F.col("city_id") == city_id).select(
        "date", F.lit("energy").alias("series"), "value", "seq")
    return temps.unionByName(power).select("date", "series", "seq", "value")


def geo_overview(j: DataFrame, cities: DataFrame,
                 keep: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """The map: each city's latest readings, coordinates, a Low/High colour
    against the median of the latest values, and a marker size.

    ``keep`` may materialize the small per-city table, which the median and
    the size bounds read again.
    """
    latest = keep(latest_non_null(j, "city_id", ["tmax", "tmin", "value"]))
    located = attach_coordinates(latest, cities)
    return scale_size(median_split(located, "value"), "value")
