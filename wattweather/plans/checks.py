"""Checks over the response archive: attempts, unusable responses, copies,
station freshness and revised grid values.

Per-response outcomes are computed where the responses are read (parsing
is narrow) and only those small rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattweather.functions.columns import stale_flag
from wattweather.plans.runs import run_windows
from wattweather.sources.payloads import grid_rows, response_outcomes, weather_readings
from wattweather.sources.tables import Archive


def all_outcomes(archive: Archive) -> DataFrame:
    return (response_outcomes(archive.weather_responses, "weather")
            .unionByName(response_outcomes(archive.grid_responses, "grid"))
            .unionByName(response_outcomes(archive.series_responses, "series")))


def attempt_counts(outcomes: DataFrame) -> DataFrame:
    """Per run and feed: attempts, failed, invalid and empty responses."""
    status_ok = F.col("http_status") == 200
    return (outcomes.groupBy("run_id", "feed")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~F.col("has_body") | ~status_ok).alias("failed"),
                 F.count_if(status_ok & F.col("has_body") & ~F.col("valid_json")).alias("invalid"),
                 F.count_if(F.col("valid_json") & (F.col("rows") == 0)).alias("empty")))


def fetch_summary(archive: Archive) -> DataFrame:
    """Attempt counts plus the cities requested and those left without rows."""
    outcomes = all_outcomes(archive)
    per_city = (outcomes.groupBy("run_id", "feed", "city_id")
                .agg(F.sum("rows").alias("rows")))
    cities = (per_city.groupBy("run_id", "feed")
              .agg(F.count("city_id").alias("cities"),
                   F.count_if(F.col("rows") == 0).alias("cities_without_rows")))
    return (attempt_counts(outcomes).join(cities, ["run_id", "feed"])
            .select("run_id", "feed",
                    *[F.col(c).cast("long").alias(c) for c in
                      ("attempts", "failed", "invalid", "empty", "cities", "cities_without_rows")]))


def unusable(outcomes: DataFrame) -> DataFrame:
    """The responses that gave no readings, with the first reason that applies."""
    reason = (F.when(F.col("http_status") != 200, "http_error")
              .when(~F.col("has_body"), "no_body")
              .when(~F.col("valid_json"), "invalid_json")
              .otherwise("no_data"))
    return outcomes.where(F.col("rows") == 0).select(
        "feed", "response_id", "run_id", "city_id", "http_status", reason.alias("reason"))


def quarantine(archive: Archive) -> DataFrame:
    """Responses that give no readings, each once."""
    return unusable(all_outcomes(archive))


def _copies(responses: DataFrame, feed: str) -> DataFrame:
    """Response ids landed more than once, and whether the copies are equal.

    Only the ids are counted over the whole table; the full rows are read
    again for the repeated ids alone, through a semi-join that the planner
    broadcasts when the repeated ids are few.
    """
    repeated = (responses.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = responses.join(repeated.select("response_id"), "response_id", "left_semi")
    whole = F.struct(*[F.col(c) for c in responses.columns])
    same = rows.groupBy("response_id").agg(F.min(whole).eqNullSafe(F.max(whole)).alias("identical"))
    return (repeated.join(same, "response_id")
            .select(F.lit(feed).alias("feed"), "response_id",
                    F.col("copies").cast("long"), "identical"))


def duplicate_landings(archive: Archive) -> DataFrame:
    return (_copies(archive.weather_responses, "weather")
            .unionByName(_copies(archive.grid_responses, "grid"))
            .unionByName(_copies(archive.series_responses, "series")))


def station_freshness(archive: Archive, as_of: str, threshold_days: int = 1) -> DataFrame:
    """Latest TMAX/TMIN date with a value per station, its count and staleness."""
    r = (weather_readings(archive.weather_responses)
         .where(F.col("datatype").isin("TMAX", "TMIN") & F.col("value").isNotNull()))
    return (r.groupBy("station_id")
            .agg(F.max("date").alias("latest_date"), F.count(F.lit(1)).alias("readings"))
            .select("station_id", "latest_date", F.col("readings").cast("long"),
                    stale_flag(as_of, "latest_date", threshold_days).alias("stale")))


def grid_revisions(archive: Archive) -> DataFrame:
    """Grid values of completed runs that changed between runs.

    Items are first reduced to distinct ``(key, run, value)`` triples (which
    repeated landings cannot change, so no separate de-duplication is
    needed), and the distinct counts then run over a few rows per key.
    """
    ok = F.broadcast(run_windows(archive.ingest_runs).select("run_id"))
    keys = ["respondent", "date", "type", "timezone"]
    items = (grid_rows(archive.grid_responses.join(ok, "run_id", "left_semi"))
             .where(F.col("value").isNotNull())
             .select(*keys, "run_id", "value").distinct())
    per_key = items.groupBy(*keys).agg(
        F.count_distinct("value").alias("n_values"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.count_distinct("run_id").alias("n_runs"))
    return (per_key.where(F.col("n_values") >= 2)
            .select(*keys, F.col("n_values").cast("long"), "min_value", "max_value",
                    F.col("n_runs").cast("long")))
