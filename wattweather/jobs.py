"""Named jobs over a folder of landed tables.

Every job takes a Spark session and the folder holding the tables
(``cities``, ``grid_regions``, ``ingest_runs`` and the three response
archives, each ``<name>.parquet``) and returns a lazy DataFrame; optional
keyword arguments are the job's parameters.  Jobs that write files
(``ingest_run_to_csv``, ``reload_daily_csv``) do so when called.

The daily tables most jobs start from are the merged histories:
``W`` = ``weather_history_upsert`` and ``E`` = ``energy_history_upsert``,
and ``J`` = ``weather_energy_join`` of the two.  The analyses take a ``Selection`` of
cities and dates, to which both tables are cut after they are built.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattweather.functions.columns import energy_outlier, stale_flag, temp_outlier
from wattweather.operators import quality as q
from wattweather.operators.aggregates import date_bounds as bounds_of
from wattweather.operators.aggregates import latest_non_null, per_region_type_once
from wattweather.operators.heatmap import heatmap_long, heatmap_pivot
from wattweather.operators.filters import EVERYTHING, Selection
from wattweather.operators.joins import join_weather_energy, key_sides, outer_merge
from wattweather.operators.joins import lookup_series_id as series_lookup
from wattweather.operators.joins import unknown_region_cities as unknown_regions
from wattweather.operators.quantiles import distribution
from wattweather.operators.ranking import first_n_per_key as first_n
from wattweather.operators.resample import resample_daily
from wattweather.operators.split import approx_median_split as approx_split
from wattweather.operators.stats import fit_stats
from wattweather.plans import checks
from wattweather.plans.build import ENERGY_COLUMNS, build_energy, build_weather
from wattweather.plans.dashboard import geo_overview as map_table
from wattweather.plans.dashboard import all_views, time_series_all, time_series_city, trendline
from wattweather.plans import demand, feeds
from wattweather.plans.gap_fill import fill_weather_gaps
from wattweather.plans.history import (energy_days, energy_history, weather_changes, weather_days, weather_history)
from wattweather.plans.history import rebuild_energy_window as rebuild_energy
from wattweather.plans.history import rebuild_weather_window as rebuild_weather
from wattweather.plans.refetch import refetch_plan as requests_to_repeat
from wattweather.plans.runs import one_run_window, resolve_run
from wattweather.session import fresh_dir, materialize
from wattweather.sources import payloads
from wattweather.sources.csv_files import (ENERGY_SCHEMA, WEATHER_SCHEMA, read_csv_table,
                                           write_csv_table)
from wattweather.sources.readings_store import READING_COLUMNS, load_readings, read_readings
from wattweather.sources.stored_history import overwrite_window
from wattweather.sources.tables import Archive, load_archive

DEFAULT_AS_OF = "2024-12-31"
WEATHER_TABLE_COLUMNS = ["city_id", "date", "tmax", "tmin"]
ENERGY_TABLE_COLUMNS = ["city_id", "date", "region", "type", "timezone", "value", "value_units"]
MERGED_COLUMNS = ["tmax", "tmin", "region", "type", "timezone", "value", "value_units"]


def _history(spark: SparkSession, tables_dir: str) -> tuple[Archive, DataFrame, DataFrame]:
    a = load_archive(spark, tables_dir)
    return a, weather_history(a), energy_history(a)


def _joined(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    _, w, e = _history(spark, tables_dir)
    return join_weather_energy(selection.of(w), selection.of(e))


# ---- Flattening the archive -------------------------------------------------

def weather_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed weather body as one row per reported reading."""
    a = load_archive(spark, tables_dir)
    return payloads.weather_readings(a.weather_responses).select(
        "response_id", "run_id", "city_id", "station_id", "page", "date", "datatype",
        "attributes", "value")


def grid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed grid body as one row per daily data item."""
    a = load_archive(spark, tables_dir)
    return payloads.grid_readings(a.grid_responses)


def fallback_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fallback series as one row per hour stamp."""
    a = load_archive(spark, tables_dir)
    return payloads.fallback_hourly(a.series_responses).select(
        "response_id", "run_id", "city_id", "series_id", "ts", "value", "value_units")


def readings_store(spark: SparkSession, tables_dir: str, path: str | None = None, cut: str = "2024-07-01") -> DataFrame:
    """The readings of all feeds from a stored table, brought up to date in two loads.

    The first load takes the responses fetched before ``cut``, the second all
    others that landed.  A store that ``path`` holds already is continued; without
    a path a new one is made in the shared checkpoint folder.
    """
    path = path or fresh_dir(spark, "readings")
    a = load_archive(spark, tables_dir)
    load_readings(spark, a, path, before=cut)
    load_readings(spark, a, path)
    return read_readings(spark, path).select(*READING_COLUMNS)


def resample_fallback_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of every fallback series, gap days included."""
    a = load_archive(spark, tables_dir)
    hourly = payloads.fallback_hourly(a.series_responses)
    daily = resample_daily(hourly, ["response_id", "series_id", "value_units"])
    return daily.select("response_id", "series_id", "date", "value",
                        F.col("n_hours").cast("long"), "value_units")


# ---- One run ----------------------------------------------------------------

def build_weather_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's daily weather (°F) per city and day."""
    a = load_archive(spark, tables_dir)
    run = resolve_run(a.ingest_runs, run_id)
    responses = a.weather_responses.where(F.col("run_id") == F.lit(run.run_id))
    return build_weather(responses, one_run_window(a.ingest_runs, run)).select(*WEATHER_TABLE_COLUMNS)


def build_energy_run(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """One run's daily energy: primary items, else the hourly fallback."""
    a = load_archive(spark, tables_dir)
    run = resolve_run(a.ingest_runs, run_id)
    this_run = F.col("run_id") == F.lit(run.run_id)
    built = build_energy(a.grid_responses.where(this_run), a.series_responses.where(this_run),
                         a.cities, one_run_window(a.ingest_runs, run))
    return built.select(*ENERGY_COLUMNS)


def ingest_run_to_csv(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                      out_dir: str | None = None) -> DataFrame:
    """Build one run's daily tables and overwrite ``<out_dir>/weather`` and
    ``<out_dir>/energy`` as headed CSV folders; report the rows written.

    A stopped run writes nothing, and an empty table keeps its old output.
    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    a = load_archive(spark, tables_dir)
    run = resolve_run(a.ingest_runs, run_id)
    out = out_dir or fresh_dir(spark, "daily_csv")
    counts = {"weather": 0, "energy": 0}
    if run.status == "ok":
        weather = build_weather_run(spark, tables_dir, run.run_id)
        energy = build_energy_run(spark, tables_dir, run.run_id)
        counts["weather"] = write_csv_table(weather, f"{out}/weather")
        counts["energy"] = write_csv_table(energy, f"{out}/energy")
    return spark.createDataFrame([(t, int(n)) for t, n in counts.items()], "table string, rows bigint")


def read_daily_csv(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two CSV outputs of an ingest, read with fixed schemas."""
    return (read_csv_table(spark, f"{out_dir}/weather", WEATHER_SCHEMA),
            read_csv_table(spark, f"{out_dir}/energy", ENERGY_SCHEMA))


def reload_daily_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the default run to CSV, then read the weather output back."""
    out = out_dir or fresh_dir(spark, "daily_csv")
    ingest_run_to_csv(spark, tables_dir, out_dir=out)
    weather, _ = read_daily_csv(spark, out)
    return weather


def source_coverage(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Per city: one run's weather and energy rows and the energy source used."""
    a = load_archive(spark, tables_dir)
    run = resolve_run(a.ingest_runs, run_id)
    weather = build_weather_run(spark, tables_dir, run.run_id)
    energy = build_energy_run(spark, tables_dir, run.run_id)
    w = weather.groupBy("city_id").agg(F.count(F.lit(1)).alias("weather_rows"))
    e = energy.groupBy("city_id").agg(F.count(F.lit(1)).alias("energy_rows"),
                                      F.max("source").alias("source"))
    return (a.cities.select("city_id").join(w, "city_id", "left").join(e, "city_id", "left")
            .select("city_id",
                    F.coalesce("weather_rows", F.lit(0)).cast("long").alias("weather_rows"),
                    F.coalesce("energy_rows", F.lit(0)).cast("long").alias("energy_rows"),
                    F.coalesce("source", F.lit("none")).alias("source")))


def first_n_per_key(spark: SparkSession, tables_dir: str, run_id: int | None = None,
                    energy_n: int = 5000, weather_n: int = 1000) -> DataFrame:
    """The feeds' page limits: the first items per city request of one run."""
    a = load_archive(spark, tables_dir)
    run = resolve_run(a.ingest_runs, run_id)
    this_run = F.col("run_id") == F.lit(run.run_id)
    grid = payloads.grid_readings(a.grid_responses.where(this_run))
    grid_top = first_n(grid, "city_id",
                       [F.col("date"), F.col("seq"), F.col("response_id"), F.col("value")],
                       energy_n, ["response_id", "seq"])
    weather = payloads.weather_rows(a.weather_responses.where(this_run), once=True)
    weather_top = first_n(weather, "city_id",
                          [F.col("date"), F.col("datatype"), F.col("response_id"), F.col("page"),
                           F.col("attributes").asc_nulls_first(), F.col("value").asc_nulls_first(),
                           F.col("pos")],
                          weather_n, ["response_id", "pos"])
    cols = ["city_id", F.col("rank").cast("int").alias("rank"), "date", "value"]
    return (grid_top.select(F.lit("grid").alias("feed"), *cols)
            .unionByName(weather_top.select(F.lit("weather").alias("feed"), *cols)))


# ---- The merged history -----------------------------------------------------

def weather_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather merged over every completed run, newest run winning."""
    return weather_history(load_archive(spark, tables_dir))


def weather_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged daily weather of every city and date, gaps filled from the nearest city."""
    a = load_archive(spark, tables_dir)
    return fill_weather_gaps(weather_history(a), a.cities)


def energy_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily energy merged over every completed run, a key's newest run's rows winning."""
    return energy_history(load_archive(spark, tables_dir))


def weather_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per completed run: city-days new, changed or unchanged against earlier runs."""
    return weather_changes(load_archive(spark, tables_dir))


def rebuild_weather_window(spark: SparkSession, tables_dir: str, as_of: str | date = "2024-12-29",
                           days: int = 90, table_path: str | None = None) -> DataFrame:
    """Daily weather of a window rebuilt from the archive, newest fetch winning.

    The rows replace the window in the stored weather table at ``table_path``, by
    default a new table under the shared checkpoint folder.
    """
    rows = materialize(rebuild_weather(load_archive(spark, tables_dir), as_of, days))
    overwrite_window(rows, table_path or fresh_dir(spark, "weather_history"), as_of, days)
    return rows.select(*WEATHER_TABLE_COLUMNS)


def rebuild_energy_window(spark: SparkSession, tables_dir: str, as_of: str | date = "2024-12-29",
                          days: int = 90, table_path: str | None = None) -> DataFrame:
    """Daily energy of a window rebuilt from the archive, newest fetch winning.

    The rows replace the window in the stored energy table at ``table_path``, by
    default a new table under the shared checkpoint folder.
    """
    rows = materialize(rebuild_energy(load_archive(spark, tables_dir), as_of, days))
    overwrite_window(rows, table_path or fresh_dir(spark, "energy_history"), as_of, days)
    return rows


def energy_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid values revised between completed runs."""
    return checks.grid_revisions(load_archive(spark, tables_dir))


# ---- The archive and its quality --------------------------------------------

def fetch_attempt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and feed: attempts, failures, unusable bodies, cities left without data."""
    return checks.fetch_summary(load_archive(spark, tables_dir))


def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses that give no readings, with the reason."""
    return checks.quarantine(load_archive(spark, tables_dir))


def write_response_quarantine(spark: SparkSession, tables_dir: str, path: str) -> int:
    """Write the quarantine table as Parquet to ``path``; return its row count.

    Quarantined responses give no readings, so no built table contains them.
    """
    table = response_quarantine(spark, tables_dir)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).count()


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses landed more than once, and whether the copies are identical."""
    return checks.duplicate_landings(load_archive(spark, tables_dir))


def freshness_by_station(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest TMAX/TMIN date per station over all landed responses, and staleness."""
    return checks.station_freshness(load_archive(spark, tables_dir), as_of, 1)


def lookup_series_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's hourly fallback series, if its region has one."""
    a = load_archive(spark, tables_dir)
    return series_lookup(a.cities, a.grid_regions)


def unknown_region_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities whose grid region is not in the region list."""
    a = load_archive(spark, tables_dir)
    return unknown_regions(a.cities, a.grid_regions)


def merge_and_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outer merge of the daily tables with missing-cell counts and outlier flags."""
    _, w, e = _history(spark, tables_dir)
    return outer_merge(w, e).select(
        "city_id", "date", *MERGED_COLUMNS, "seq",
        q.missing_in_row(MERGED_COLUMNS).cast("int").alias("missing"),
        temp_outlier().alias("temp_outlier"), energy_outlier().alias("energy_outlier"))


def total_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every null cell of the daily weather and energy tables, as one number."""
    _, w, e = _history(spark, tables_dir)
    both = q.total_nulls(w, WEATHER_TABLE_COLUMNS).unionByName(q.total_nulls(e, ENERGY_TABLE_COLUMNS))
    return both.agg(F.sum("missing").cast("long").alias("missing"))


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls per table and column of the daily tables."""
    _, w, e = _history(spark, tables_dir)
    return (q.null_counts(w, "weather", WEATHER_TABLE_COLUMNS)
            .unionByName(q.null_counts(e, "energy", ENERGY_TABLE_COLUMNS)))


def outlier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature and energy outlier rows in the unjoined daily tables."""
    _, w, e = _history(spark, tables_dir)
    energy_count = q.count_energy_outliers(e).scalar()
    return q.count_temp_outliers(w).withColumn("energy_outliers", energy_count)


def quality_report(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Missing cells, outliers, and freshness per city and per region, in long form.

    Each daily table is read in one grouped pass (per city for weather, per
    region for energy) that counts nulls and outliers and takes the latest
    date.  Every per-key row then yields its freshness row and its shares of
    the three totals, and one small final aggregate adds the shares up, so
    each table is computed once.
    """
    _, w, e = _history(spark, tables_dir)
    per_city = w.groupBy("city_id").agg(
        F.sum(q.missing_in_row(WEATHER_TABLE_COLUMNS)).alias("_missing"),
        F.count_if(temp_outlier()).alias("_outliers"), F.max("date").alias("_latest"))
    per_region = e.groupBy("region").agg(
        F.sum(q.missing_in_row(ENERGY_TABLE_COLUMNS)).alias("_missing"),
        F.count_if(energy_outlier()).alias("_outliers"), F.max("date").alias("_latest"))

    def item(check: str, key, value, latest) -> F.Column:
        return F.struct(F.lit(check).alias("check"), key.cast("string").alias("key"),
                        value.cast("long").alias("value"), latest.cast("date").alias("latest_date"))

    none = F.lit(None)

    def shares(df: DataFrame, key: str, fresh: str, outliers: str) -> DataFrame:
        keyed = F.when(F.col(key).isNotNull(), item(fresh, F.col(key), none, F.col("_latest")))
        items = F.array(keyed, item("total_missing", none, F.col("_missing"), none),
                        item(outliers, none, F.col("_outliers"), none))
        return df.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("i")).select("i.*")

    seed = spark.createDataFrame([(c, None, 0, None) for c in
                                  ("total_missing", "temp_outliers", "energy_outliers")],
                                 "check string, key string, value bigint, latest_date date")
    parts = (shares(per_city, "city_id", "weather_freshness", "temp_outliers")
             .unionByName(shares(per_region, "region", "energy_freshness", "energy_outliers"))
             .unionByName(seed))
    report = parts.groupBy("check", "key").agg(F.sum("value").alias("value"),
                                                F.max("latest_date").alias("latest_date"))
    fresh = F.col("check").endswith("_freshness")
    return report.select("check", "key",
                         F.when(~fresh, F.col("value")).cast("long").alias("value"),
                         "latest_date",
                         F.when(fresh, stale_flag(as_of, "latest_date", 1)).alias("stale"))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-days with weather but no energy, or energy but no weather."""
    a = load_archive(spark, tables_dir)
    return key_sides(weather_days(a), energy_days(a), ["city_id", "date"], "weather_only", "energy_only")


def dashboard_freshness(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Latest weather and energy dates before any filter, and whether each is over two days old."""
    a = load_archive(spark, tables_dir)
    return (q.table_staleness(weather_days(a), "weather", as_of, 2)
            .unionByName(q.table_staleness(energy_days(a), "energy", as_of, 2)))


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest date of each daily table."""
    a = load_archive(spark, tables_dir)
    return bounds_of(weather_days(a), "weather").unionByName(bounds_of(energy_days(a), "energy"))


def city_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct cities present in the daily weather, with their stored names."""
    a = load_archive(spark, tables_dir)
    w = weather_history(a)
    return (w.select("city_id").distinct()
            .join(a.cities.select("city_id", "name"), "city_id", "left"))


def refetch_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date ranges that a city's feeds were asked for and never delivered."""
    return requests_to_repeat(load_archive(spark, tables_dir))


def feed_history(spark: SparkSession, tables_dir: str, stations: Sequence[str] | None = None,
                 respondents: Sequence[str] | None = None, start: str | date | None = None,
                 end: str | date | None = None) -> DataFrame:
    """Daily readings of chosen stations and grid respondents, each with its newest value."""
    return feeds.feed_history(feeds.reported_values(load_archive(spark, tables_dir), stations, respondents, start, end))


def reading_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that the feeds ever reported for a reading, with the time it held."""
    return feeds.reading_versions(feeds.reported_values(load_archive(spark, tables_dir)))


# ---- Demand and temperature ---------------------------------------------------

def _usable_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    a, w, e = _history(spark, tables_dir)
    return demand.usable_days(w, e, a.grid_regions)


def demand_forecast_backtest(spark: SparkSession, tables_dir: str, cut: str | date = "2024-10-01") -> DataFrame:
    """Each city's demand forecast from temperature for the days from ``cut`` on, beside the grid's own forecast."""
    return demand.forecast_demand(materialize(_usable_days(spark, tables_dir)), cut)


def demand_response_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, the temperature where demand turns and what a degree of cold or heat adds."""
    return demand.response_curves(_usable_days(spark, tables_dir))


# ---- Analysis ---------------------------------------------------------------

def weather_energy_join(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Daily weather joined to daily energy rows of the selected cities and dates."""
    return _joined(spark, tables_dir, selection)


def summer_in_the_east(spark: SparkSession, tables_dir: str) -> Selection:
    """The cities whose grid region lies in the Eastern time zone, from June to August 2024."""
    a = load_archive(spark, tables_dir)
    regions = F.broadcast(a.grid_regions.where("home_timezone = 'Eastern'").select("region_code"))
    return Selection(a.cities.join(regions, "region_code", "left_semi").select("city_id"), "2024-06-01", "2024-08-31")


def weather_energy_join_filtered(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """The join for one selection, by default the eastern summer."""
    return weather_energy_join(spark, tables_dir, selection or summer_in_the_east(spark, tables_dir))


def dashboard_selection(spark: SparkSession, tables_dir: str, selection: Selection | None = None) -> DataFrame:
    """Every view of the dashboard for one selection, by default the eastern summer, in long form."""
    _, w, e = _history(spark, tables_dir)
    return all_views(w, e, selection or summer_in_the_east(spark, tables_dir))


def correlation_summary(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Pooled correlation and fit of energy value on daily maximum temperature."""
    return fit_stats(_joined(spark, tables_dir, selection))


def correlation_by_city(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per city correlation and fit of energy value on daily maximum temperature."""
    return fit_stats(_joined(spark, tables_dir, selection), by=["city_id"])


def correlation_by_city_month(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per city and calendar month correlation and fit."""
    j = _joined(spark, tables_dir, selection).withColumn("month", F.trunc("date", "month"))
    return fit_stats(j, by=["city_id", "month"])


def correlation_by_city_type(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per city, measure type and time zone correlation and fit (primary rows)."""
    j = _joined(spark, tables_dir, selection).where(F.col("type").isNotNull() & F.col("timezone").isNotNull())
    return fit_stats(j, by=["city_id", "type", "timezone"])


def correlation_by_region(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per grid region correlation and fit, pooling the region's cities."""
    j = _joined(spark, tables_dir, selection).where(F.col("region").isNotNull())
    return fit_stats(j, by=["region"])


def demand_correlation_by_city(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per city correlation and fit of demand in the region's home time zone.

    Primary rows count when their type is demand (``D``) and their time zone
    is the region's home zone; fallback rows are demand already.
    """
    a, w, e = _history(spark, tables_dir)
    homes = F.broadcast(a.grid_regions.select(F.col("region_code").alias("region"),
                                              "home_timezone"))
    j = join_weather_energy(selection.of(w), selection.of(e)).join(homes, "region", "left")
    keep = ((F.col("type") == "D") & (F.col("timezone") == F.col("home_timezone"))) | \
        (F.col("source") == "fallback")
    return fit_stats(j.where(keep), by=["city_id"])


def trendline_by_city(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Energy against maximum temperature with each city's fitted line value.

    The joined table is read twice (for the fits and for the points), so it
    is written once to the shared checkpoint folder.
    """
    return trendline(materialize(_joined(spark, tables_dir, selection)))


def heatmap_by_city(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Mean energy by city, temperature band and weekday, empty cells included."""
    return heatmap_long(_joined(spark, tables_dir, selection))


def usage_heatmap_pivot(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Mean energy by temperature band (rows) and day of week (columns)."""
    return heatmap_pivot(_joined(spark, tables_dir, selection))


def latest_per_city(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Per city the last non-null temperature, energy value and source, each on its own."""
    j = _joined(spark, tables_dir, selection)
    return latest_non_null(j, "city_id", ["tmax", "tmin", "value", "source"]).select(
        "city_id", "last_date", "tmax", "tmin", "value", "source")


def approx_median_split(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Every joined energy row labelled Low or High against an approximate median."""
    j = materialize(_joined(spark, tables_dir, selection).select("city_id", "date", "seq", "value"))
    return approx_split(j, "value")


def energy_distribution(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Extremes and exact quartiles of the joined energy values, over all and for each measure type."""
    return distribution(_joined(spark, tables_dir, selection), "type")


def geo_overview(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """The map table: latest readings per city with coordinates, colour and size."""
    a, w, e = _history(spark, tables_dir)
    return map_table(join_weather_energy(selection.of(w), selection.of(e)), a.cities, materialize).select(
        "city_id", "last_date", "tmax", "tmin", "value", "lat", "lon", "color", "size")


def time_series_all_cities(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Daily mean temperature and energy across all cities, in long form."""
    _, w, e = _history(spark, tables_dir)
    return time_series_all(selection.of(w), selection.of(e))


def time_series_one_city(spark: SparkSession, tables_dir: str, city_id: int | None = None) -> DataFrame:
    """One city's temperatures and unaggregated energy rows, in long form.

    The default city is the smallest city id in the weather table.
    """
    _, w, e = _history(spark, tables_dir)
    if city_id is None:  # read first, so that the city reaches the scans as a literal
        city_id = w.agg(F.min("city_id")).first()[0]
    return time_series_city(w, e, F.lit(city_id))


def energy_daily_by_region_type(spark: SparkSession, tables_dir: str, selection: Selection = EVERYTHING) -> DataFrame:
    """Daily energy per region, type and time zone, counted once per region."""
    _, _, e = _history(spark, tables_dir)
    return per_region_type_once(selection.of(e))
