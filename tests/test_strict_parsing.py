"""Texts that look like JSON or numbers but aren't, and valid ones that are unusual."""

import os

import duckdb
import pytest

from airtraffic import jobs
from airtraffic.functions.geo import parse_coordinate
from airtraffic.functions.text import epoch_text_to_ts, whole_seconds
from airtraffic.model import flights_schema
from airtraffic.operators.reports import snapshot_reports

from . import pyref


def test_numbers_are_plain_and_in_range(spark):
    texts = ["48.5", " -3 ", "1e1", "48.5d", "12f", "0x1p3", "NaN", "Infinity", "1e999", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(parse_coordinate("t")).collect()] == [48.5, -3.0, 10.0] + [None] * 8
    rows = spark.createDataFrame([("12345678901234567890",), ("9999999999999999",), ("1.0",)], "t string")
    assert [r[0] for r in rows.select(whole_seconds("t")).collect()] == [None, 9999999999999999, 1]
    assert [r[0] for r in rows.select(epoch_text_to_ts("t").isNull()).collect()] == [True, True, False]


def test_skipped_lookups_have_the_first_reason(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    rows = duckdb.sql(f"select distinct on (lookup_id) lookup_id, error, payload from '{sf}/detail_payloads.parquet'").fetchall()
    got = jobs.skip_failed_lookups(spark, sf)
    assert dict(got.dtypes)["accepted"] == "boolean"
    expected = {i: pyref.reason(error, payload) for i, error, payload in rows}
    assert {r.lookup_id: (r.accepted, r.reason) for r in got.collect()} == {i: (x is None, x) for i, x in expected.items()}


def test_an_empty_flights_table_has_no_reports(spark):
    assert snapshot_reports(spark.createDataFrame([], flights_schema())).count() == 0


def test_elt_run_counts_every_stage(spark, data_dir):
    stages = {r.stage: r.row_count for r in jobs.elt_run(spark, os.path.join(data_dir, "odd")).collect()}
    assert list(stages) == ["listed", "accepted", "rejected", "missing", "appended", "loaded", "warehouse_total"]
    assert stages["loaded"] == stages["warehouse_total"] >= stages["appended"] == stages["accepted"] > 0
