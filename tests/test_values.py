"""Values of reports, stored files and validation, not only their shape."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from airtraffic import jobs
from airtraffic.functions.geo import parse_coordinate
from airtraffic.functions.text import whole_seconds
from airtraffic.operators import nested, reports

from .oracle import compare, duck


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_white_space_around_numbers_is_ignored(spark):
    rows = spark.createDataFrame([("\t48.5\n",), (" \r\n-7 \f",), ("4 8",)], "t string")
    assert [tuple(r) for r in rows.select(parse_coordinate("t"), whole_seconds("t")).collect()] == [(48.5, None), (-7.0, -7), (None, None)]


def test_keys_of_broken_payloads_do_not_count(spark):
    texts = ['{"foo":1} xyz', "{'bar':1}", '{"baz":{"a":1}}', '{"baz":2,"level":"x"}', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "lookup_id long, payload string").withColumn("run_ts", F.timestamp_seconds("lookup_id"))
    got = nested.schema_drift_keys(rows).select("path", "payloads", F.unix_seconds("first_run_ts"), F.unix_seconds("last_run_ts")).collect()
    assert [tuple(r) for r in got] == [("baz", 2, 2, 3)]


def test_the_latest_hour_is_scanned(spark, root):
    sql = """select created_at_ts, count(*) from flights
             where date_trunc('hour', created_at_ts) = (select date_trunc('hour', max(created_at_ts)) from flights) group by all"""
    compare(jobs.silver_hour_scan(spark, root), duck(root), sql)


SNAPSHOT_SQL = """
with run as (select * from flights where created_at_ts = (select max(created_at_ts) from flights)),
live as (select * from run where status_live)
select 'live_flights_count_by_airline', airline_name, null, null, null, count(*) from live group by airline_name
union all select 'flights_count_by_manufacturer', null, null, split_part(aircraft_model_text, ' ', 1), null, count(*) from live group by all
union all select 'model_count_by_airline', airline_name, aircraft_model_text, null, null, count(*) from run group by airline_name, aircraft_model_text
union all select 'live_flights_by_distance', null, null, null, identification_id, null from live
"""


def test_snapshot_reports_have_the_counts_of_the_latest_run(spark, root):
    found = jobs.snapshot_reports(spark, root)
    compare(found.drop("distance_in_kms"), duck(root), SNAPSHOT_SQL)
    distances = {(r.created_at_ts, r.identification_id, r.distance_in_kms) for r in jobs.route_distance_km(spark, root).collect()}
    latest = max(t for t, *_ in distances)
    listed = found.where("report = 'live_flights_by_distance'").collect()
    assert listed and all((latest, r.identification_id, r.distance_in_kms) in distances for r in listed)
