"""Build the daily weather and energy tables of ingest runs.

Both builders take responses with repeated landings (they keep one copy of
each) or rows parsed from such de-duplicated responses.  They work on any
number of runs at once: the run log (small and of
fixed size) is broadcast into the parsed archive, each reading is kept when
its date lies in its own run's window, and the daily rows are aggregated per
``(run_id, city_id, date)``.  Building one run is the same plan with the
archive filtered to that run id, a filter Spark pushes into the scan.

Weather rows: ``run_id, started_at, city_id, date, tmax, tmin`` (°F).
Energy rows: ``run_id, started_at, city_id, date, region, type, timezone,
value, value_units, source, seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.functions.columns import tenths_c_to_f
from wattweather.operators.resample import fill_day_gaps
from wattweather.session import small_side
from wattweather.sources.payloads import grid_rows, series_rows, weather_rows

TEMPERATURE_TYPES = ("TMAX", "TMIN")

ENERGY_COLUMNS = ["city_id", "date", "region", "type", "timezone", "value",
                  "value_units", "source", "seq"]


def _in_window(day: str) -> F.Column:
    return F.col(day).between(F.col("window_start"), F.col("window_end"))


def _with_runs(rows: DataFrame, runs: DataFrame) -> DataFrame:
    return rows.join(F.broadcast(runs.select("run_id", "started_at", "window_start", "window_end")),
                     "run_id")


def pivot_temperatures(readings: DataFrame, keys: list[str]) -> DataFrame:
    """Long TMAX/TMIN readings to one row per key with ``tmax`` and ``tmin``.

    Repeated readings of one type are averaged before conversion to °F; a
    key where both types have no value is dropped.
    """
    value = F.col("value")
    daily = readings.groupBy(*keys).agg(
        F.avg(F.when(F.col("datatype") == "TMAX", value)).alias("_max"),
        F.avg(F.when(F.col("datatype") == "TMIN", value)).alias("_min"))
    return (daily.where(F.col("_max").isNotNull() | F.col("_min").isNotNull())
            .select(*keys, tenths_c_to_f("_max").alias("tmax"), tenths_c_to_f("_min").alias("tmin")))


def build_weather(weather_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily maximum and minimum temperature per run, city and day."""
    return build_weather_from_rows(weather_rows(weather_responses, once=True), runs)


def build_weather_from_rows(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``build_weather`` over weather rows parsed from de-duplicated responses."""
    readings = rows.where(F.col("datatype").isin(*TEMPERATURE_TYPES))
    readings = _with_runs(readings, runs).where(_in_window("date"))
    return pivot_temperatures(readings, ["run_id", "started_at", "city_id", "date"])


def primary_energy(items: DataFrame, runs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Primary grid items (parsed rows) of each run inside its window, repeats kept."""
    items = _with_runs(items, runs).where(_in_window("date"))
    return items.select("run_id", "started_at", "city_id", "date",
                        F.col("respondent").alias("region"), "type", "timezone", "value",
                        "value_units", F.lit("primary").alias("source"), "seq", *carry)


def fallback_candidates(hourly: DataFrame, runs: DataFrame) -> DataFrame:
    """Hourly pairs inside their run's window, with their day."""
    return (_with_runs(hourly, runs).withColumn("date", F.to_date("ts"))
            .where(_in_window("date")))


def fallback_energy(hours: DataFrame, cities: DataFrame, covered: DataFrame) -> DataFrame:
    """Daily means of the hourly fallback for city-runs without primary items.

    ``hours`` are ``fallback_candidates``; ``covered`` lists the
    ``(run_id, city_id)`` pairs that have primary items.  Days between a
    city-run's first and last day with data appear with a null value.  The
    region is the city's own region code.
    """
    hours = hours.join(covered, ["run_id", "city_id"], "left_anti")
    keys = ["run_id", "started_at", "city_id"]
    daily = (hours.groupBy(*keys, "date")
             .agg(F.avg("value").alias("value"), F.max("value_units").alias("value_units")))
    daily = daily.withColumn("value_units", F.max("value_units").over(Window.partitionBy(*keys)))
    days = fill_day_gaps(daily, keys, "date", {"value": F.lit(None).cast("double")})
    regions = cities.select("city_id", F.col("region_code").alias("region"))
    return (days.join(regions, "city_id", "left")
            .select("run_id", "started_at", "city_id", "date", "region",
                    F.lit(None).cast("string").alias("type"),
                    F.lit(None).cast("string").alias("timezone"),
                    "value", "value_units", F.lit("fallback").alias("source"),
                    F.lit(0).cast("long").alias("seq")))


def build_energy(grid_responses: DataFrame, series_responses: DataFrame, cities: DataFrame,
                 runs: DataFrame, once: bool = True) -> DataFrame:
    """Daily energy rows per run: primary items, else the fallback series.

    A city-run uses the fallback only when it has no primary item at all in
    the window, so a city never mixes sources within one run.  Without ``once``
    the items of repeated landings stay; the rows then carry their ``response_id``,
    by which :func:`~wattweather.plans.history.latest_energy` drops them.
    """
    hours = fallback_candidates(series_rows(series_responses, once=True), runs)
    # Only the responses of the few city-runs with fallback hours are parsed again,
    # to see whether they have items.  Copies do not change which have.
    asked = small_side(hours.select("run_id", "city_id").distinct())
    checked = grid_rows(grid_responses.join(asked, ["run_id", "city_id"], "left_semi"))
    carry = () if once else ("response_id",)
    return energy_from_parts(primary_energy(grid_rows(grid_responses, once=once), runs, carry), hours, cities,
                             primary_energy(checked, runs))


def energy_from_parts(primary: DataFrame, hours: DataFrame, cities: DataFrame, checked: DataFrame) -> DataFrame:
    """Primary rows, and fallback rows from ``hours`` for the city-runs without a row in ``checked``."""
    covered = checked.select("run_id", "city_id").distinct()
    return primary.unionByName(fallback_energy(hours, cities, covered), allowMissingColumns=True)
