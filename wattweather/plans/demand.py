"""Daily demand of each city and how it follows the temperature.

A city's demand is that of its grid region in the region's home time zone.  A day
is usable if demand is not negative and its maximum temperature is plausible.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattweather.functions.columns import never_null

MAX_TEMPERATURE = 130.0
# A forecast needs this many usable days to learn from.
MIN_DAYS = 180
# Temperatures between which a city neither heats nor cools, in °F.
COLD_BELOW, HOT_ABOVE = 60.0, 70.0


def usable_days(weather: DataFrame, energy: DataFrame, grid_regions: DataFrame) -> DataFrame:
    """``city_id, date, tmax, actual, day_ahead`` of all usable days.

    ``actual`` is the mean demand over a day's rows, ``day_ahead`` that of the
    grid's own forecast, null if there is none.
    """
    homes = F.broadcast(grid_regions.select(F.col("region_code").alias("region"), F.col("home_timezone").alias("timezone")))
    demand = (energy.where(F.col("type").isin("D", "DF")).join(homes, ["region", "timezone"], "left_semi")
              .groupBy("city_id", "date")
              .agg(F.avg(F.when(F.col("type") == "D", F.col("value"))).alias("actual"),
                   F.avg(F.when(F.col("type") == "DF", F.col("value"))).alias("day_ahead")))
    return (weather.select("city_id", "date", "tmax").join(demand, ["city_id", "date"])
            .where(never_null((F.col("actual") >= 0) & (F.col("tmax") <= MAX_TEMPERATURE))))


def _features() -> dict[str, F.Column]:
    """What a day's demand is explained by: cold, heat, the day before's heat and cold, and the weekend."""
    tmax = F.col("tmax")
    by_day = Window.partitionBy("city_id").orderBy("date")
    before = F.coalesce(F.when(F.datediff("date", F.lag("date").over(by_day)) == 1, F.lag("tmax").over(by_day)), tmax)

    def above(value: F.Column) -> F.Column:
        return F.greatest(value - HOT_ABOVE, F.lit(0.0))

    def below(value: F.Column) -> F.Column:
        return F.greatest(COLD_BELOW - value, F.lit(0.0))

    return {"one": F.lit(1.0), "cold": below(tmax), "hot": above(tmax), "cold_before": below(before), "hot_before": above(before),
            "saturday": (F.dayofweek("date") == 7).cast("double"), "sunday": (F.dayofweek("date") == 1).cast("double")}


def forecast_demand(days: DataFrame, cut: str | date, min_days: int = MIN_DAYS) -> DataFrame:
    """Forecast the usable days from ``cut`` on by least squares over each city's days before it.

    Returns ``city_id, date, actual, day_ahead, predicted`` for cities with at
    least ``min_days`` days to learn from.  A city is reduced to the sums of its
    features' products, from which its weights are solved; features that a city's
    days do not tell apart share their weight, so there always is a forecast.
    """
    features = _features()
    names = list(features)
    days = days.withColumns(features)
    cut_date = F.to_date(F.lit(str(cut)))
    products = F.array(*[F.sum(F.col(a) * F.col(b)).alias("s") for a in names for b in names])
    sums = (days.where(F.col("date") < cut_date).groupBy("city_id")
            .agg(F.count("*").alias("n"), products.alias("products"),
                 F.array(*[F.sum(F.col(a) * F.col("actual")) for a in names]).alias("targets"))
            .where(F.col("n") >= min_days))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            weights = []
            for products, targets in zip(batch["products"], batch["targets"]):
                matrix = np.array(products).reshape(len(names), -1)
                scale = np.sqrt(np.where(np.diag(matrix) > 0, np.diag(matrix), 1.0))
                weights.append(np.linalg.pinv(matrix / np.outer(scale, scale), rcond=1e-10, hermitian=True)
                               @ (np.array(targets) / scale) / scale)
            yield pd.DataFrame({"city_id": batch["city_id"], "weights": weights})

    weights = sums.select("city_id", "products", "targets").mapInPandas(solve, "city_id long, weights array<double>")
    predicted = sum((F.col(name) * F.get("weights", i) for i, name in enumerate(names)), F.lit(0.0))
    return (days.where(F.col("date") >= cut_date).join(weights, "city_id")
            .select("city_id", "date", "actual", "day_ahead", predicted.alias("predicted")))


def response_curves(days: DataFrame, low: int = 50, high: int = 90, side_days: int = 10) -> DataFrame:
    """Per city, the temperature where demand turns and what each degree below and above it adds.

    For each whole degree ``b`` with ``side_days`` usable days on both sides, demand
    is fitted on ``max(0, b - tmax)`` and ``max(0, tmax - b)``; the ``base`` with the
    smallest squared error wins, the smaller one at a tie.  A city's group holds
    at most one row per calendar day.
    """
    columns = ["city_id", "days", "base", "base_load", "per_cold", "per_hot", "r2"]

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        tmax, actual = group["tmax"].to_numpy(float), group["actual"].to_numpy(float)
        row = [group["city_id"].iat[0], len(group), None, None, None, None, None]
        bases = [b for b in range(low, high + 1) if (tmax < b).sum() >= side_days and (tmax > b).sum() >= side_days]
        if bases and len(np.unique(tmax)) >= 3:
            spread = float(((actual - actual.mean()) ** 2).sum())
            if (actual == actual[0]).all():
                row[2:] = [bases[0], actual[0], 0.0, 0.0, None]
            else:
                fits = []
                for base in bases:
                    x = np.column_stack([np.ones_like(tmax), np.maximum(0, base - tmax), np.maximum(0, tmax - base)])
                    weights = np.linalg.lstsq(x, actual, rcond=None)[0]
                    fits.append((float(((actual - x @ weights) ** 2).sum()), base, weights))
                least = min(error for error, _, _ in fits)
                error, base, weights = next(f for f in fits if f[0] <= least + 1e-9 * spread)
                row[2:] = [base, *map(float, weights), 1 - error / spread]
        return pd.DataFrame([row], columns=columns).astype({"base": "Int64"})

    return days.select("city_id", "tmax", "actual").groupBy("city_id").applyInPandas(
        fit, "city_id long, days long, base int, base_load double, per_cold double, per_hot double, r2 double")
