"""Physical plans: filters and columns reach the scan, hour folders are pruned, no Python runs."""

import os

import pytest
from airtraffic.operators import reports
from airtraffic.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_read_only_needed_columns(spark, data_dir):
    flights = read_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    p = plan(reports.live_flights_count_by_airline(flights))
    assert "ReadSchema: struct<status_live:boolean,airline_name:string>" in p
    assert "PushedFilters: [IsNotNull(status_live), EqualTo(status_live,true)]" in p


@pytest.mark.parametrize("fn", [
    reports.live_flights_count_by_airline, reports.flights_count_by_manufacturer, reports.model_count_by_airline,
    reports.live_flights_by_distance, reports.top_models_per_airline,
])
def test_reports_stay_in_the_jvm(spark, data_dir, fn):
    flights = read_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    p = plan(fn(flights))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_counts_are_partially_aggregated(spark, data_dir):
    flights = read_table(spark, os.path.join(data_dir, "sf0.01"), "flights")
    p = plan(reports.live_flights_count_by_airline(flights))
    assert "partial_count" in p


@pytest.mark.parametrize("name", ["cap_flights", "busiest_routes_per_run", "top_models_per_airline"])
def test_top_k_per_group_is_limited_before_the_shuffle(spark, data_dir, name):
    from airtraffic import jobs

    p = plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    assert p.count("WindowGroupLimit") == 2
