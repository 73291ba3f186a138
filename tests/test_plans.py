"""Physical plans: no Python UDFs, no window without a partition key, and
the run filter reaches the Parquet scan."""

from __future__ import annotations

import re

import pytest

from wattweather import jobs
from wattweather.sources.tables import BATCH_KEY, BODY_BATCH_ROWS, load_archive

BATCH_JOBS = [n for n in (
    "weather_readings", "grid_readings", "fallback_hourly", "resample_fallback_daily",
    "build_weather_run", "build_energy_run", "source_coverage", "first_n_per_key",
    "weather_history_upsert", "energy_history_upsert", "weather_late_arrivals",
    "rebuild_weather_window", "energy_revisions", "fetch_attempt_summary", "response_quarantine",
    "duplicate_landings", "freshness_by_station", "lookup_series_id", "unknown_region_cities",
    "merge_and_flag", "total_missing", "missing_by_column", "outlier_counts", "quality_report",
    "coverage_gaps", "dashboard_freshness", "date_bounds", "city_list", "weather_energy_join",
    "correlation_summary", "correlation_by_city", "correlation_by_city_month",
    "correlation_by_city_type", "correlation_by_region", "demand_correlation_by_city",
    "heatmap_by_city", "usage_heatmap_pivot", "latest_per_city", "time_series_all_cities",
    "time_series_one_city", "energy_daily_by_region_type")]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_and_no_global_window(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\](, \[|$)", line.strip()), line


def test_run_filter_is_pushed_into_the_scan(spark, small_dir):
    df = jobs.build_weather_run(spark, small_dir)
    df.collect()
    plan = physical_plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(run_id,", plan), plan


def test_response_bodies_are_never_shuffled(spark, small_dir, capsys):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        jobs.energy_history_upsert(spark, small_dir).explain("formatted")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    steps = re.split(r"\n\n+", capsys.readouterr().out)
    exchanges = [step for step in steps if re.match(r"\(\d+\) Exchange", step)]
    assert exchanges and not [step for step in exchanges if "body#" in step.split("Arguments")[0]]
    scans = [step for step in steps if re.match(r"\(\d+\) Scan parquet", step) and "body#" in step]
    assert len([step for step in scans if "grid_responses" in step]) == 2
    assert len(scans) <= 5


def _batches_read(plan) -> int:
    """Parquet batches that a plan turned into rows."""
    own = plan.metrics().apply("numInputBatches").value() if plan.nodeName() == "ColumnarToRow" else 0
    return own + sum(_batches_read(plan.children().apply(i)) for i in range(plan.children().size()))


def test_response_bodies_are_read_few_rows_at_a_time(spark, scratch_dir):
    # Bodies made up for this test.
    rows = spark.range(1000).selectExpr("id as response_id", "concat('{\"response\": ', id, '}') as body").coalesce(1)
    rows.write.parquet(f"{scratch_dir}/grid_responses.parquet")
    spark.conf.set(BATCH_KEY, "4096")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        bodies = load_archive(spark, scratch_dir).grid_responses
        assert len(bodies.collect()) == 1000
        assert _batches_read(bodies._jdf.queryExecution().executedPlan()) == -(-1000 // BODY_BATCH_ROWS)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_a_batch_of_long_bodies_takes_ten_megabytes_at_most(spark, scratch_dir):
    # Bodies made up for this test, as long as the longest that the grid feed sends.
    rows = spark.range(32).selectExpr("id as response_id", "repeat('x', 1200000) as body").coalesce(1)
    rows.write.parquet(f"{scratch_dir}/grid_responses.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        lengths = load_archive(spark, scratch_dir).grid_responses.selectExpr("length(body) as n")
        total = sum(row["n"] for row in lengths.collect())
        assert total / _batches_read(lengths._jdf.queryExecution().executedPlan()) <= 10_000_000
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


@pytest.mark.parametrize("name", ["weather_readings", "grid_readings", "fallback_hourly"])
def test_parsed_bodies_are_not_sorted_before_they_are_dealt_out(spark, small_dir, name):
    above, exchange, below = physical_plan(getattr(jobs, name)(spark, small_dir)).partition("Exchange hashpartitioning")
    assert exchange and "Sort" in above and "Sort" not in below


@pytest.mark.parametrize("name", [
    "approx_median_split",
    "correlation_by_city_month",
    "dashboard_selection",
    "date_bounds",
    "energy_history_upsert",
])
def test_jobs_over_the_archive_read_few_bodies_at_a_time(spark, small_dir, name):
    spark.conf.set(BATCH_KEY, "4096")
    getattr(jobs, name)(spark, small_dir)
    assert int(spark.conf.get(BATCH_KEY)) <= BODY_BATCH_ROWS
