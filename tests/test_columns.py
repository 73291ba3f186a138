"""Column helpers on hand-made values, including the edge cases of each rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wattweather.functions import columns as c


def one_column(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_tenths_c_to_f_keeps_float_order(spark):
    got = one_column(spark, [100.0, -400.0, 289.0, None], "v double", c.tenths_c_to_f("v"))
    assert got == [50.0, -40.0, 84.02000000000001, None]


def test_open_band_is_right_closed(spark):
    got = one_column(spark, [50.0, 50.01, 90.0, 90.01, None, -100.0], "t double", c.open_band("t"))
    assert got == ["<50", "50-60", "80-90", ">90", None, "<50"]


def test_bounded_band_limits(spark):
    label, order = c.bounded_band("t")
    df = spark.createDataFrame([(-50.0,), (200.0,), (200.01,), (-49.9,), (None,)], "t double")
    got = [(r[0], r[1]) for r in df.select(label, order).collect()]
    assert got == [(None, None), (">90°F", 6), (None, None), ("<50°F", 1), (None, None)]


def test_weekday_and_day_name(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 20),), (dt.date(2025, 4, 21),)], "d date")
    got = df.select(c.weekday_index("d"), c.day_name("d")).collect()
    assert [tuple(r) for r in got] == [(6, "Sunday"), (0, "Monday")]


def test_date_prefix_and_iso_date(spark):
    vals = ["2023-01-05T00:00:00", "2023-02-30T00:00:00", "x2023-01-05", "2023-01-05", None]
    assert one_column(spark, vals, "s string", c.date_prefix("s")) == [
        dt.date(2023, 1, 5), None, None, dt.date(2023, 1, 5), None]
    assert one_column(spark, vals, "s string", c.iso_date("s")) == [
        None, None, None, dt.date(2023, 1, 5), None]


def test_hour_stamp_only_ten_digit_real_hours(spark):
    vals = ["2024021723", "2024021724", "20240217T09Z", "2024023012", "202402172", None]
    got = one_column(spark, vals, "s string", c.hour_stamp("s"))
    assert got == [dt.datetime(2024, 2, 17, 23), None, None, None, None, None]


def test_as_number_reads_quoted_and_bare(spark):
    got = one_column(spark, ["12", " 7 ", "-3", "abc", None, "1.5"], "s string", c.as_number("s"))
    assert got == [12.0, 7.0, -3.0, None, None, 1.5]


def test_outlier_flags_never_null(spark):
    df = spark.createDataFrame([(130.0, -50.0), (130.1, 0.0), (None, -50.1), (None, None)],
                               "tmax double, tmin double")
    assert [r[0] for r in df.select(c.temp_outlier()).collect()] == [False, True, True, False]
    e = spark.createDataFrame([(-1.0,), (0.0,), (None,)], "value double")
    assert [r[0] for r in e.select(c.energy_outlier()).collect()] == [True, False, False]


def test_stale_flag(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2024, 12, 29),), (None,)], "d date")
    got = [r[0] for r in df.select(c.stale_flag("2024-12-31", F.col("d"), 1)).collect()]
    assert got == [False, True, None]
