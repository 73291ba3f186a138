"""Demand forecasts and response curves on invented days."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np

from wattweather.plans.demand import forecast_demand, response_curves, usable_days

DAYS = "city_id long, date date, tmax double, actual double, day_ahead double"


def invented_days(noise: float = 0.0):
    """City 1 turns at 62 degrees; city 2 has too few days before October, city 3 the same demand every day."""
    rng = random.Random(4)
    rows = []
    for i in range(330):
        tmax = 60 + 30 * np.sin(i / 50) + rng.uniform(-8, 8)
        demand = 1000 + 7 * max(0, 62 - tmax) + 11 * max(0, tmax - 62) + rng.gauss(0, 1) * noise
        day = date(2024, 1, 1) + timedelta(i)
        rows += [(1, day, float(tmax), float(demand), None), (3, day, 55.0, 400.0, 1.0)]
        rows += [(2, day, float(tmax), 5.0, 6.0)] * (i > 200)
    return rows


def test_forecasts_learn_only_from_days_before_the_cut(spark):
    rows = invented_days(noise=5)
    found = {(r.city_id, r.date): r for r in forecast_demand(spark.createDataFrame(rows, DAYS), "2024-10-01").collect()}
    assert {city for city, _ in found} == {1, 3} and all(r.date >= date(2024, 10, 1) for r in found.values())
    assert all(abs(r.predicted - 400) < 1e-6 for (city, _), r in found.items() if city == 3)
    earlier = np.mean([demand for city, day, _, demand, _ in rows if city == 1 and day < date(2024, 10, 1)])
    mine = [r for (city, _), r in found.items() if city == 1]
    assert np.mean([abs(r.predicted - r.actual) for r in mine]) < 0.4 * np.mean([abs(earlier - r.actual) for r in mine])
    changed = [(c, d, t, demand * 3 if d >= date(2024, 10, 1) else demand, a) for c, d, t, demand, a in rows]
    again = forecast_demand(spark.createDataFrame(changed, DAYS), "2024-10-01").collect()
    assert all(abs(r.predicted - found[r.city_id, r.date].predicted) < 1e-6 for r in again)


def test_response_curves(spark):
    rows = {r.city_id: r for r in response_curves(spark.createDataFrame(invented_days(), DAYS)).collect()}
    assert rows[1].base == 62 and rows[1].days == 330
    assert np.allclose([rows[1].base_load, rows[1].per_cold, rows[1].per_hot, rows[1].r2], [1000, 7, 11, 1])
    assert rows[2].base == min(rows[1].base, rows[2].base) and (rows[2].base_load, rows[2].per_cold, rows[2].r2) == (5.0, 0.0, None)
    assert (rows[3].days, rows[3].base, rows[3].per_hot) == (330, None, None)


def test_usable_days(spark):
    day = [date(2024, 1, n) for n in range(1, 6)]
    weather = spark.createDataFrame([(1, day[0], 50.0), (1, day[1], None), (1, day[2], 131.0), (1, day[3], 60.0), (1, day[4], 61.0)],
                                    "city_id long, date date, tmax double")
    energy = spark.createDataFrame(
        [(1, d, "R", "D", "Eastern", v) for d in day[:4] for v in (10.0, 30.0, None)] + [(1, day[0], "R", "D", "Pacific", 99.0)]
        + [(1, day[0], "R", "DF", "Eastern", 7.0), (1, day[3], "R", "D", "Eastern", -100.0), (1, day[4], "R", "DF", "Eastern", 7.0)],
        "city_id long, date date, region string, type string, timezone string, value double")
    regions = spark.createDataFrame([("R", "Eastern")], "region_code string, home_timezone string")
    assert usable_days(weather, energy, regions).collect() == [(1, day[0], 50.0, 20.0, 7.0)]
