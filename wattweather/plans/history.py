"""Merged history of completed runs, and how each run changed it.

The merged weather table holds, per ``(city_id, date)``, the row of the
latest-started completed run that built one; the merged energy table holds
all rows of that run for the key.  Both are computed for all runs in one
plan (a partitioned aggregate or window over ``(city_id, date)``, a key
whose size is bounded by the few runs whose windows cover one day).

``rebuild_weather_window`` and ``rebuild_energy_window`` instead take each reading
of a window from its newest fetch, whatever windows the runs had.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.plans.build import ENERGY_COLUMNS, build_energy, build_weather, pivot_temperatures
from wattweather.operators.resample import fill_day_gaps
from wattweather.plans.runs import run_windows
from wattweather.session import small_side
from wattweather.sources.payloads import grid_rows, series_rows, weather_rows
from wattweather.sources.tables import Archive

# Stored rows whose run is not in the run log are kept until a run replaces them.
BEFORE_ALL_RUNS = datetime(1, 1, 1)

WEATHER_HISTORY_COLUMNS = ["city_id", "date", "tmax", "tmin", "run_id"]
ENERGY_HISTORY_COLUMNS = ENERGY_COLUMNS + ["run_id"]


def latest_weather(built: DataFrame) -> DataFrame:
    """Per ``(city_id, date)`` the row of the latest-started run."""
    order = F.coalesce("started_at", F.lit(BEFORE_ALL_RUNS))
    return (built.groupBy("city_id", "date")
            .agg(F.max_by("tmax", order).alias("tmax"),
                 F.max_by("tmin", order).alias("tmin"),
                 F.max_by("run_id", order).alias("run_id")))


def latest_energy(built: DataFrame) -> DataFrame:
    """Per ``(city_id, date)`` all rows of the latest-started run.

    If the rows carry their ``response_id``, copies from repeated landings are
    dropped in the same sort.
    """
    start = F.coalesce("started_at", F.lit(BEFORE_ALL_RUNS))
    key = Window.partitionBy("city_id", "date")
    if "response_id" not in built.columns:
        return (built.withColumn("_newest", F.max(start).over(key)).where(start == F.col("_newest"))
                .select(*ENERGY_HISTORY_COLUMNS))
    in_order = key.orderBy(start.desc(), "response_id", "seq")
    item = F.struct("response_id", "seq")
    return (built.withColumns({"_newest": F.first(start).over(in_order), "_before": F.lag(item).over(in_order)})
            .where((start == F.col("_newest")) & ~item.eqNullSafe(F.col("_before")))
            .select(*ENERGY_HISTORY_COLUMNS))


def weather_history(archive: Archive) -> DataFrame:
    """The merged daily weather table over every completed run."""
    built = build_weather(archive.weather_responses, run_windows(archive.ingest_runs))
    return latest_weather(built).select(*WEATHER_HISTORY_COLUMNS)


def energy_history(archive: Archive) -> DataFrame:
    """The merged daily energy table over every completed run."""
    built = build_energy(archive.grid_responses, archive.series_responses, archive.cities,
                         run_windows(archive.ingest_runs), once=False)
    return latest_energy(built)


def weather_days(archive: Archive) -> DataFrame:
    """The distinct ``(city_id, date)`` of the merged weather table, found without building it.

    A day is there if some completed run read a temperature for it.
    """
    runs = F.broadcast(run_windows(archive.ingest_runs).select("run_id", "window_start", "window_end"))
    rows = weather_rows(archive.weather_responses).where(F.col("datatype").isin("TMAX", "TMIN") & F.col("value").isNotNull())
    return (rows.join(runs, "run_id").where(F.col("date").between(F.col("window_start"), F.col("window_end")))
            .select("city_id", "date").distinct())


def energy_days(archive: Archive) -> DataFrame:
    """The distinct ``(city_id, date)`` of the merged energy table, found without picking newest runs."""
    return build_energy(archive.grid_responses, archive.series_responses, archive.cities,
                        run_windows(archive.ingest_runs), once=False).select("city_id", "date").distinct()


def weather_changes(archive: Archive) -> DataFrame:
    """Per completed run, how many of its city-days were new, changed or unchanged.

    A run's row for a key is compared with the row the merged table held
    before the run, which is the row of the previous run (by start time)
    that built the key.
    """
    runs = run_windows(archive.ingest_runs)
    built = build_weather(archive.weather_responses, runs)
    w = Window.partitionBy("city_id", "date").orderBy("started_at")
    prev_max, prev_min = F.lag("tmax").over(w), F.lag("tmin").over(w)
    had = F.lag("run_id").over(w).isNotNull()
    same = prev_max.eqNullSafe(F.col("tmax")) & prev_min.eqNullSafe(F.col("tmin"))
    kinds = built.select("run_id",
                         F.when(~had, "new").when(same, "unchanged").otherwise("changed").alias("kind"))
    counts = (kinds.groupBy("run_id")
              .agg(F.count_if(F.col("kind") == "new").alias("new_rows"),
                   F.count_if(F.col("kind") == "changed").alias("changed_rows"),
                   F.count_if(F.col("kind") == "unchanged").alias("unchanged_rows")))
    return (runs.select("run_id").join(counts, "run_id", "left")
            .select("run_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                for c in ("new_rows", "changed_rows", "unchanged_rows")]))


def _ok_responses(responses: DataFrame, archive: Archive) -> DataFrame:
    ok = F.broadcast(run_windows(archive.ingest_runs).select("run_id"))
    return responses.join(ok, "run_id", "left_semi")


def _window(as_of: str | date, days: int) -> tuple[F.Column, F.Column]:
    end = F.to_date(F.lit(str(as_of)))
    return F.date_sub(end, days), end


FETCH = ("fetched_at", "response_id")


def rebuild_weather_window(archive: Archive, as_of: str | date, days: int) -> DataFrame:
    """Daily weather for ``as_of - days .. as_of`` straight from the archive.

    Per ``(city_id, date, datatype)`` only the readings of the newest fetch
    (latest ``fetched_at``, then larger ``response_id``) count.  The window
    picking the newest fetch is partitioned by ``(city_id, date)`` so that
    the aggregates after it reuse the same partitioning.  ``run_id`` is that of the
    newest fetch of both.
    """
    rows = (weather_rows(_ok_responses(archive.weather_responses, archive), carry=["fetched_at"], once=True)
            .where(F.col("datatype").isin("TMAX", "TMIN") & F.col("date").between(*_window(as_of, days))))
    fetch = F.struct(*FETCH)
    by_day = Window.partitionBy("city_id", "date")
    newest_max = F.max(F.when(F.col("datatype") == "TMAX", fetch)).over(by_day)
    newest_min = F.max(F.when(F.col("datatype") == "TMIN", fetch)).over(by_day)
    newest = F.when(F.col("datatype") == "TMAX", newest_max).otherwise(newest_min)
    kept = (rows.withColumn("_newest", newest).where(fetch == F.col("_newest"))
            .withColumn("run_id", F.max_by("run_id", fetch).over(by_day)))
    return pivot_temperatures(kept, ["city_id", "date", "run_id"]).select(*WEATHER_HISTORY_COLUMNS)


def rebuild_energy_window(archive: Archive, as_of: str | date, days: int) -> DataFrame:
    """Daily energy for ``as_of - days .. as_of`` straight from the archive.

    Per city, date, respondent, type and time zone only the items of the newest
    fetch count, also when they are null.  A city without any item in the window
    uses the hourly series: per day the newest fetch that has it, with the units
    and run of the newest of these for all of the city's rows.
    """
    window = _window(as_of, days)
    fetch = F.struct(*FETCH)
    items = (grid_rows(_ok_responses(archive.grid_responses, archive), carry=["fetched_at"], once=True)
             .where(F.col("date").between(*window)))
    reading = Window.partitionBy("city_id", "date", "respondent", "type", "timezone")
    primary = (items.withColumn("_newest", F.max(fetch).over(reading)).where(fetch == F.col("_newest"))
               .select("city_id", "date", F.col("respondent").alias("region"), "type", "timezone", "value", "value_units",
                       F.lit("primary").alias("source"), "seq", "run_id"))
    hours = (series_rows(_ok_responses(archive.series_responses, archive), carry=["fetched_at"], once=True)
             .withColumn("date", F.to_date("ts")).where(F.col("date").between(*window)))
    # Only the cities with fallback hours are looked up among the items.
    asked = small_side(hours.select("city_id").distinct())
    covered = (grid_rows(_ok_responses(archive.grid_responses, archive).join(asked, "city_id", "left_semi"))
               .where(F.col("date").between(*window)).select("city_id").distinct())
    day = Window.partitionBy("city_id", "date")
    kept = (hours.join(covered, "city_id", "left_anti")
            .withColumn("_newest", F.max(fetch).over(day)).where(fetch == F.col("_newest")))
    daily = kept.groupBy("city_id", "date").agg(
        F.avg("value").alias("value"), F.max(F.struct(*FETCH, "value_units", "run_id")).alias("_fetch"))
    # A city has at most one row per day of the window here.
    last = F.max("_fetch").over(Window.partitionBy("city_id"))
    daily = daily.withColumn("_last", last).select("city_id", "date", "value", F.col("_last.value_units").alias("value_units"),
                                                   F.col("_last.run_id").alias("run_id"))
    days_filled = fill_day_gaps(daily, ["city_id", "value_units", "run_id"], "date", {"value": F.lit(None).cast("double")})
    fallback = (days_filled.join(archive.cities.select("city_id", F.col("region_code").alias("region")), "city_id", "left")
                .select("city_id", "date", "region", F.lit(None).cast("string").alias("type"),
                        F.lit(None).cast("string").alias("timezone"), "value", "value_units",
                        F.lit("fallback").alias("source"), F.lit(0).cast("long").alias("seq"), "run_id"))
    return primary.unionByName(fallback)
