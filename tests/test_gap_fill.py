"""Gaps in daily temperatures filled from the nearest city; all readings are made up for the tests."""

from __future__ import annotations

from datetime import date

from wattweather.plans.gap_fill import fill_weather_gaps

CITIES = [(1, 0.0, 179.0), (2, 0.0, -179.0), (3, 0.0, 170.0), (4, None, 10.0), (5, 0.0, 179.0), (6, 0.0, 179.0)]


def filled(spark, weather):
    rows = fill_weather_gaps(spark.createDataFrame(weather, "city_id long, date date, tmax double, tmin double"),
                             spark.createDataFrame(CITIES, "city_id long, lat double, lon double")).collect()
    assert len({(r.city_id, r.date) for r in rows}) == len(rows)
    return {(r.city_id, r.date.day): tuple(r)[2:] for r in rows}


def test_nearest_usable_value(spark):
    day = date(2024, 1, 1)
    got = filled(spark, [(1, day, 131.0, 20.0), (2, day, 50.0, -51.0), (3, day, 60.0, None), (4, day, 70.0, None),
                         (9, date(2024, 1, 9), 1.0, 1.0), (5, date(2024, 1, 3), 130.0, -50.0), (6, date(2024, 1, 3), 40.0, 30.0)])
    # City 9 is not listed, so the dates end on the 3rd.
    assert len(got) == 6 * 3
    # Over the date line city 2 is nearer to city 1 than city 3 is.
    assert got[1, 1] == (50.0, 20.0, 2, 1)
    assert got[2, 1] == (50.0, 20.0, 2, 1)
    assert got[3, 1] == (60.0, 20.0, 3, 1)
    assert got[4, 1] == (70.0, None, 4, None)
    assert all(got[city, 2] == (None, None, None, None) for city in range(1, 7))
    # Cities 5 and 6 stand in one place; the smaller id gives.
    assert got[1, 3] == (130.0, -50.0, 5, 5) and got[6, 3] == (40.0, 30.0, 6, 6) and got[4, 3] == (None,) * 4


def test_no_weather(spark):
    assert filled(spark, []) == {}
