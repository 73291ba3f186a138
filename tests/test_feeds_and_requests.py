"""Refetch plans, feed histories and reading versions on hand-made responses.

The responses and their bodies are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from wattweather import jobs
from wattweather.plans.refetch import union_of_ranges, unbroken_runs

RESPONSE = ("response_id long, run_id long, city_id long, {key} string, page int, request_start date, request_end date, "
            "fetched_at timestamp_ntz, http_status int, body string")
SERIES = "response_id long, run_id long, city_id long, series_id string, fetched_at timestamp_ntz, http_status int, body string"


def day(n: int) -> date:
    return date(2024, 1, n)


def weather(*readings: tuple) -> str:
    """Readings of ``(day, datatype, value)``."""
    return json.dumps({"results": [{"date": f"2024-01-{n:02}T00:00:00", "datatype": t, "value": v} for n, t, v in readings]})


def grid(respondent: str, *items: tuple) -> str:
    """Items of ``(day, type, value)`` in Eastern time."""
    return json.dumps({"response": {"data": [{"period": f"2024-01-{n:02}", "respondent": respondent, "type": t,
                                              "timezone": "Eastern", "value": v} for n, t, v in items]}})


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Cities 1 and 2 share a station and a region; city 3 is in no city list."""
    path = str(tmp_path_factory.mktemp("landed"))
    at = [datetime(2024, 1, 20, hour) for hour in range(10)]
    weather_rows = [
        (1, 1, 1, "S1", 1, day(1), day(6), at[0], 200, weather((1, "TMAX", 100), (2, "TMAX", None), (5, "TMAX", 50), (5, "PRCP", 1))),
        (2, 1, 1, "S1", 1, day(4), day(9), at[1], 500, None),
        (3, 1, 2, "S1", 1, day(1), day(2), at[2], 200, weather((1, "TMAX", 110), (1, "TMAX", 130), (2, "TMAX", 7))),
        (4, 2, 1, "S1", 1, day(12), day(11), at[3], 200, "{}"),
        (5, 2, 2, "S1", 1, day(1), day(1), at[4], 200, weather((1, "TMAX", 100))),
        (6, 1, 3, "S9", 1, day(3), day(3), at[5], 429, None)]
    grid_rows = [
        (1, 1, 1, "R", 1, day(1), day(3), at[0], 200, grid("R", (1, "D", "5"), (2, "D", None))),
        (2, 1, 2, "R", 1, day(1), day(2), at[1], 200, grid("R", (1, "D", 5), (2, "D", "8"))),
        (3, 1, 2, "R", 1, day(1), day(2), at[1], 200, grid("R", (1, "D", 6), (2, "D", None)))]
    frames = {
        "weather_responses": spark.createDataFrame(weather_rows + weather_rows[:1], RESPONSE.format(key="station_id")),
        "grid_responses": spark.createDataFrame(grid_rows + grid_rows[:1], RESPONSE.format(key="region_code")),
        "series_responses": spark.createDataFrame([], SERIES),
        "cities": spark.createDataFrame([(1, "S1", "R"), (2, "S1", "R")], "city_id long, station_id string, region_code string"),
        "ingest_runs": spark.createDataFrame(
            [(1, datetime(2024, 1, 9), day(9), 8, "ok"), (2, datetime(2024, 1, 10), day(9), 8, "stopped")],
            "run_id long, started_at timestamp, as_of date, lookback_days int, status string")}
    for name, df in frames.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return path


def test_refetch_plan(spark, tables):
    rows = jobs.refetch_plan(spark, tables).collect()
    assert sorted((r.feed, r.city_id, r.target, r.start_date.day, r.end_date.day, r.days) for r in rows) == [
        # City 1 was asked for 1 to 9 and has weather on 1 and 5; the reversed request asks for nothing.
        ("grid", 1, "R", 3, 3, 1), ("weather", 1, "S1", 2, 4, 3), ("weather", 1, "S1", 6, 9, 4), ("weather", 3, None, 3, 3, 1)]


def test_ranges_and_runs(spark):
    ranges = [("a", day(1), day(9)), ("a", day(2), day(3)), ("a", day(5), day(12)), ("a", day(14), day(15)), ("a", day(20), day(18)),
              ("b", day(4), day(4)), ("b", day(4), day(4))]
    df = spark.createDataFrame(ranges, "k string, s date, e date")
    assert sorted((r.k, r.s.day, r.e.day) for r in union_of_ranges(df, ["k"], "s", "e").collect()) == [
        ("a", 1, 12), ("a", 14, 15), ("b", 4, 4)]
    days = spark.createDataFrame([("a", day(n)) for n in (1, 2, 3, 7, 9, 10)], "k string, date date")
    assert sorted((r.start_date.day, r.end_date.day, r.days) for r in unbroken_runs(days, ["k"]).collect()) == [
        (1, 3, 3), (7, 7, 1), (9, 10, 2)]


def test_feed_history(spark, tables):
    def rows(**chosen):
        return sorted((r.feed, r.key, r.date.day, r["item"], r.timezone, r.value) for r in jobs.feed_history(spark, tables, **chosen).collect())
    temperatures = [("weather", "S1", 1, "TMAX", None, 100.0), ("weather", "S1", 2, "TMAX", None, 7.0), ("weather", "S1", 5, "TMAX", None, 50.0)]
    demand = [("grid", "R", 1, "D", "Eastern", 6.0), ("grid", "R", 2, "D", "Eastern", None)]
    assert rows() == demand + temperatures
    assert rows(stations=["S1", "S1", "s1"], respondents=[]) == temperatures
    assert rows(stations=["?"], end="2024-01-01") == demand[:1]
    assert rows(start="2024-01-03", end="2024-01-02") == []


def test_reading_versions(spark, tables):
    rows = [r for r in jobs.reading_versions(spark, tables).collect() if r.date == day(1) or r.feed == "grid"]
    assert sorted((r.feed, r.date.day, r.version, r.value or -1, r.valid_from.hour, r.valid_to and r.valid_to.hour, r.reports)
                  for r in rows) == [
        ("grid", 1, 1, 5.0, 0, 1, 2), ("grid", 1, 2, 6.0, 1, None, 1),
        ("grid", 2, 1, -1, 0, 1, 1), ("grid", 2, 2, 8.0, 1, 1, 1), ("grid", 2, 3, -1, 1, None, 1),
        ("weather", 1, 1, 100.0, 0, 2, 1), ("weather", 1, 2, 120.0, 2, 4, 1), ("weather", 1, 3, 100.0, 4, None, 1)]
