"""Operators on small hand-made tables, with the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wattweather.operators.aggregates import latest_non_null, per_region_type_once
from wattweather.operators.joins import join_weather_energy, key_sides
from wattweather.operators.resample import resample_daily
from wattweather.operators.split import approx_median_split, median_split, scale_size

D = dt.date


def test_resample_fills_gap_days(spark):
    rows = [(1, dt.datetime(2024, 1, 1, 1), 10.0), (1, dt.datetime(2024, 1, 1, 2), 20.0),
            (1, dt.datetime(2024, 1, 3, 0), 30.0), (2, dt.datetime(2024, 1, 5, 0), None)]
    df = spark.createDataFrame(rows, "k long, ts timestamp_ntz, value double")
    got = sorted((r.k, r.date, r.value, r.n_hours) for r in resample_daily(df, ["k"]).collect())
    assert got == [(1, D(2024, 1, 1), 15.0, 2), (1, D(2024, 1, 2), None, 0), (1, D(2024, 1, 3), 30.0, 1),
                   (2, D(2024, 1, 5), None, 0)]


def test_latest_non_null_takes_each_column_alone(spark):
    rows = [(1, D(2024, 1, 1), 1, 5.0, "a"), (1, D(2024, 1, 1), 2, 6.0, None), (1, D(2024, 1, 2), 1, None, None)]
    df = spark.createDataFrame(rows, "city_id long, date date, seq long, value double, source string")
    r = latest_non_null(df, "city_id", ["value", "source"]).first()
    assert (r.last_date, r.value, r.source) == (D(2024, 1, 2), 6.0, "a")


def weather_energy(spark):
    w = spark.createDataFrame([(1, D(2024, 1, 1), 50.0, 40.0), (1, D(2024, 1, 2), 60.0, None),
                               (None, None, 1.0, 1.0)], "city_id long, date date, tmax double, tmin double")
    e = spark.createDataFrame(
        [(1, D(2024, 1, 1), "R", "D", "Eastern", 1.0, "MWh", "primary", 1),
         (1, D(2024, 1, 1), "R", "NG", "Eastern", 2.0, "MWh", "primary", 2),
         (1, D(2024, 1, 1), "R", "TI", "Eastern", -3.0, None, "primary", 3),
         (1, D(2024, 1, 3), "R", None, None, None, "MWh", "fallback", 0),
         (None, None, "R", "D", "Eastern", 9.0, "MWh", "primary", 4)],
        "city_id long, date date, region string, type string, timezone string, value double, "
        "value_units string, source string, seq long")
    return w, e


def test_join_is_one_to_many_and_null_keys_never_match(spark):
    w, e = weather_energy(spark)
    j = join_weather_energy(w, e)
    assert j.count() == 3


def test_key_sides(spark):
    w, e = weather_energy(spark)
    got = sorted((r.date, r.side) for r in key_sides(w.dropna(), e.dropna(subset=["city_id"]),
                                                     ["city_id", "date"], "weather_only", "energy_only").collect())
    assert got == [(D(2024, 1, 3), "energy_only")]


def test_median_split_and_scale(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "k long, value double")
    got = [r.color for r in median_split(df).orderBy("k").collect()]
    assert got == ["Low", "Low", "High", "High"]
    single = spark.createDataFrame([(1, 5.0)], "k long, value double")
    assert median_split(single).first().color == "Low"
    s = spark.createDataFrame([(1, -5.0), (2, 10.0), (3, 40.0), (4, None)], "k long, value double")
    sizes = [r.size for r in scale_size(s).orderBy("k").collect()]
    assert sizes[0] == pytest.approx(10.0) and sizes[1] == pytest.approx(22.406015, abs=1e-6)
    assert sizes[2] == pytest.approx(59.999999, abs=1e-6) and sizes[3] is None


def test_approx_median_split_orders_low_below_high(spark):
    df = spark.range(0, 1001).select(F.col("id").alias("k"), ((F.col("id") * 7919) % 1001).cast("double").alias("value"))
    rows = approx_median_split(df).collect()
    lows = [r.value for r in rows if r.color == "Low"]
    highs = [r.value for r in rows if r.color == "High"]
    assert max(lows) < min(highs)
    assert abs(len(lows) - 501) <= 11


def test_per_region_type_counts_shared_region_once(spark):
    rows = [(2, "R", D(2024, 1, 1), "D", "E", 10.0), (2, "R", D(2024, 1, 1), "D", "E", 20.0),
            (1, "R", D(2024, 1, 1), "D", "E", 4.0), (3, "R", D(2024, 1, 1), "D", "E", None),
            (1, "R", D(2024, 1, 1), None, None, 100.0)]
    df = spark.createDataFrame(rows, "city_id long, region string, date date, type string, timezone string, value double")
    r = per_region_type_once(df).collect()
    assert [(x.value, x.cities) for x in r] == [(4.0, 3)]
