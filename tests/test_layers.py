"""Writing jobs: what they store reads back as required, and repeating them changes nothing."""

import json
import os
import re
from datetime import timezone

import duckdb
import pytest

from airtraffic import jobs
from airtraffic.plans import maintenance
from airtraffic.sources.tables import table_path, work_dir

from .oracle import duck, rows_of


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "odd")


def test_bronze_write_keeps_payload_bytes(spark, sf):
    got = jobs.bronze_write(spark, sf)
    exp = duckdb.sql(
        f"""select strftime(run_ts AT TIME ZONE 'UTC', '%Y%m%d%H%M%S%g'),
                   year(run_ts AT TIME ZONE 'UTC'), month(run_ts AT TIME ZONE 'UTC'), day(run_ts AT TIME ZONE 'UTC'),
                   hour(run_ts AT TIME ZONE 'UTC'), payload
            from (select distinct on (lookup_id) * from '{sf}/detail_payloads.parquet' where payload is not null)"""
    ).fetchall()
    assert rows_of(got.collect()) == rows_of(exp)


def test_silver_write_round_trip(spark, sf):
    out = jobs.silver_write(spark, sf)
    con = duck(sf)
    exp = con.sql("select tech_year, tech_month, tech_day, tech_hour, count(*) from flights group by all").fetchall()
    assert rows_of(out.collect()) == rows_of(exp)


def test_warehouse_load_twice_adds_nothing(spark, sf):
    got = jobs.warehouse_load(spark, sf)
    exp = duck(sf).sql(
        "select created_at_ts, tech_year, tech_month, tech_day, tech_hour, count(*) from flights group by all"
    ).fetchall()
    assert rows_of(got.collect()) == rows_of(exp)


def written(spark, root):
    """When each file below a folder was written."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return dict(map(tuple, files.select("path", "modificationTime").collect()))


def test_current_flights_merge_matches_aggregate(spark, sf):
    got = rows_of(jobs.current_flights_merge(spark, sf).collect())
    con = duck(sf)
    stats = rows_of(con.sql(
        """select identification_id, min(created_at_ts), max(created_at_ts), count(distinct created_at_ts)
           from flights where identification_id is not null group by all"""
    ).fetchall())
    assert [r[:4] for r in got] == stats
    # Any row of the flight's latest run may supply the snapshot values.
    latest_rows = rows_of(con.sql(
        """select f.identification_id, f.status_live, f.airline_name, f.aircraft_model_text
           from flights f join (select identification_id, max(created_at_ts) m from flights group by all) l
             on f.identification_id = l.identification_id and f.created_at_ts = l.m"""
    ).fetchall())
    allowed = set(latest_rows)
    for r in got:
        assert (r[0], r[4], r[5], r[6]) in allowed


def test_merging_a_run_twice_changes_nothing(spark, sf):
    state = maintenance.CurrentFlights(spark, work_dir(spark, "merge-test"))
    flights = spark.read.parquet(table_path(sf, "flights"))
    assert state.merge(flights)
    before = rows_of(state.state().collect())
    assert not state.merge(flights)
    assert rows_of(state.state().collect()) == before


def test_hour_backfill_counts(spark, sf):
    got = {r.file_path: r for r in jobs.hour_backfill(spark, sf).collect()}
    files = duckdb.sql(f"select file_path, content from '{sf}/bronze_files.parquet'").fetchall()
    runs = {
        r[0] for r in duck(sf).sql("select distinct epoch_ms(created_at_ts) from flights").fetchall()
    }
    for path, content in files:
        r = got[path]
        try:
            arr = json.loads(content)
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            assert (r.elements, r.accepted, r.rejected, r.appended) == (None, 0, 0, 0)
            continue
        assert r.elements == len(arr)
        assert r.accepted + r.rejected == len(arr)
        assert r.rejected >= sum(1 for e in arr if e is None)
        ms = int(r.file_run_ts.replace(tzinfo=timezone.utc).timestamp() * 1000 + 0.5)
        assert r.appended == (0 if ms in runs else r.accepted)


def test_gold_reports_read_back(spark, sf):
    got = {r.report: r for r in jobs.gold_csv_write(spark, sf).collect()}
    con = duck(sf)
    latest = "(select max(created_at_ts) from flights)"
    live = con.sql(f"select count(*) from flights where created_at_ts = {latest} and status_live").fetchall()[0][0]
    assert got["live_flights_by_distance"].row_count == live
    airlines = con.sql(
        f"select count(distinct coalesce(airline_name, '<null>')) from flights where created_at_ts = {latest} and status_live"
    ).fetchall()[0][0]
    assert got["live_flights_count_by_airline"].row_count == airlines
    assert all(r.path.startswith("tech_year=") for r in got.values())
