"""Run builds, the merged history, CSV outputs and the page-limit ranking."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import differences
from wattweather import jobs
from wattweather.operators.ranking import first_n_per_key
from wattweather.plans.build import ( energy_from_parts, fallback_candidates,
                                     primary_energy)
from wattweather.sources.csv_files import WEATHER_SCHEMA, read_csv_table, write_csv_table
from wattweather.sources.tables import load_archive

D = dt.date


def test_fallback_only_for_cities_without_primary(spark):
    runs = spark.createDataFrame([(1, dt.datetime(2024, 1, 10), D(2024, 1, 1), D(2024, 1, 10))],
                                 "run_id long, started_at timestamp_ntz, window_start date, window_end date")
    items = spark.createDataFrame(
        [(1, 1, 100, "RA", 1, 0, 4294967296, D(2024, 1, 2), "RA", "D", "Eastern", 5.0, "MWh")],
        "response_id long, run_id long, city_id long, region_code string, page int, pos int, seq long, "
        "date date, respondent string, type string, timezone string, value double, value_units string")
    hours = [(2, 1, 100, "S", i, dt.datetime(2024, 1, 2, i), 1.0, "u") for i in range(3)]
    hours += [(3, 1, 200, "S", i, dt.datetime(2024, 1, d, 0), float(d), "u") for i, d in enumerate([3, 5])]
    hourly = spark.createDataFrame(hours, "response_id long, run_id long, city_id long, series_id string, "
                                          "pos int, ts timestamp_ntz, value double, value_units string")
    cities = spark.createDataFrame([(100, "RA"), (200, "RB"), (300, "RC")], "city_id long, region_code string")
    primary = primary_energy(items, runs)
    rows = energy_from_parts(primary, fallback_candidates(hourly, runs), cities, primary).collect()
    by_city = {}
    for r in rows:
        by_city.setdefault(r.city_id, []).append(r)
    assert [r.source for r in by_city[100]] == ["primary"]
    b = sorted(by_city[200], key=lambda r: r.date)
    assert [(r.date, r.value, r.source, r.region, r.seq) for r in b] == [
        (D(2024, 1, 3), 3.0, "fallback", "RB", 0), (D(2024, 1, 4), None, "fallback", "RB", 0),
        (D(2024, 1, 5), 5.0, "fallback", "RB", 0)]
    assert 300 not in by_city


def test_csv_round_trip_and_empty_table_keeps_old_output(spark, scratch_dir):
    df = spark.createDataFrame([(1, D(2024, 1, 1), 50.5, None), (2, D(2024, 1, 2), None, -3.25)],
                               WEATHER_SCHEMA)
    path = os.path.join(scratch_dir, "weather")
    assert write_csv_table(df, path) == 2
    assert write_csv_table(spark.createDataFrame([], WEATHER_SCHEMA), path) == 0
    back = read_csv_table(spark, path, WEATHER_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    with open(os.path.join(path, sorted(n for n in os.listdir(path) if n.endswith(".csv"))[0])) as fh:
        assert fh.readline().strip() == "city_id,date,tmax,tmin"


def test_missing_csv_output_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception):
        read_csv_table(spark, os.path.join(scratch_dir, "absent"), WEATHER_SCHEMA).collect()


def test_ingest_writes_exactly_the_built_rows(spark, small_dir, scratch_dir):
    report = {r.table: r.rows for r in jobs.ingest_run_to_csv(spark, small_dir, out_dir=scratch_dir).collect()}
    weather, energy = jobs.read_daily_csv(spark, scratch_dir)
    assert report == {"weather": weather.count(), "energy": energy.count()}
    assert differences(weather.toPandas(), jobs.build_weather_run(spark, small_dir).toPandas()) == []
    assert differences(energy.toPandas(), jobs.build_energy_run(spark, small_dir).toPandas()) == []


def test_stopped_run_writes_nothing(spark, small_dir, scratch_dir):
    runs = load_archive(spark, small_dir).ingest_runs
    stopped = runs.where(F.col("status") == "stopped").first().run_id
    report = {r.table: r.rows for r in jobs.ingest_run_to_csv(spark, small_dir, run_id=stopped,
                                                              out_dir=scratch_dir).collect()}
    assert report == {"weather": 0, "energy": 0}
    assert not os.path.exists(os.path.join(scratch_dir, "weather"))


def test_first_n_per_key_matches_a_plain_window(spark):
    # one hot key holding most rows, so the split ranking matters
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(1)).otherwise(F.col("id") % 7).alias("k"),
        (F.col("id") * 7919 % 20011).alias("o"), F.col("id"))
    got = first_n_per_key(df, "k", [F.col("o"), F.col("id")], 100, ["id"], buckets=16)
    plain = (df.withColumn("rank", F.row_number().over(Window.partitionBy("k").orderBy("o", "id")))
             .where(F.col("rank") <= 100))
    assert sorted(got.select("k", "rank", "id").collect()) == sorted(plain.select("k", "rank", "id").collect())


def test_quarantined_responses_stay_out_of_built_tables(spark, odd_dir, scratch_dir):
    path = os.path.join(scratch_dir, "quarantine")
    n = jobs.write_response_quarantine(spark, odd_dir, path)
    stored = spark.read.parquet(path)
    assert n == stored.count() > 0
    readings = {"weather": jobs.weather_readings(spark, odd_dir),
                "grid": jobs.grid_readings(spark, odd_dir),
                "series": jobs.fallback_hourly(spark, odd_dir)}
    for feed, rows in readings.items():
        bad = stored.where(F.col("feed") == feed).select("response_id")
        assert rows.join(bad, "response_id", "left_semi").count() == 0


def test_csv_keeps_blank_null_and_padded_text(spark, scratch_dir):
    rows = [(1, text) for text in ("", None, "  MWh ", "a,b\"c")]
    df = spark.createDataFrame(rows, "city_id long, value_units string")
    path = os.path.join(scratch_dir, "texts")
    write_csv_table(df, path)
    got = read_csv_table(spark, path, df.schema).collect()
    assert sorted(got, key=str) == sorted(df.collect(), key=str)
