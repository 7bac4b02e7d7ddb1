"""Streams: the result after the input is consumed (and a restart) equals a batch statement."""

import os
from collections import defaultdict
from datetime import timedelta, timezone

import duckdb
import pytest

from airtraffic import jobs

from . import pyref
from .oracle import duck, rows_of


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "odd")


def _lookups(sf):
    return duckdb.sql(
        f"select distinct on (lookup_id) lookup_id, run_ts, flight_id, fetched_at, http_status, error, payload "
        f"from '{sf}/detail_payloads.parquet'"
    ).fetchall()


def _utc(t):
    return t.astimezone(timezone.utc).replace(tzinfo=None)


def test_bronze_ingest_stream_lands_each_delivery_once(spark, sf):
    got = jobs.bronze_ingest_stream(spark, sf)
    exp = duck(sf).sql("select distinct * from detail_payloads").fetchall()
    assert rows_of(got.collect()) == rows_of(exp)


def test_lookup_alerts(spark, sf):
    got = jobs.stream_lookup_alerts(spark, sf)
    exp = duck(sf).sql(
        """select distinct lookup_id, run_ts, flight_id, http_status, trim(split_part(error, ':', 1))
           from detail_payloads where error is not null"""
    ).fetchall()
    assert rows_of(got.collect()) == rows_of(exp)


def test_hourly_live_counts(spark, sf):
    counts = defaultdict(int)
    for lid, run_ts, fid, fetched, status, err, payload in _lookups(sf):
        if pyref.reason(err, payload) is not None:
            continue
        rec = pyref.record(payload)
        if (rec.get("status") or {}).get("live") is not True:
            continue
        start = _utc(run_ts).replace(minute=0, second=0, microsecond=0)
        end = start + timedelta(hours=1)
        if _utc(fetched) > end + timedelta(hours=2):
            continue
        counts[(start, end, (rec.get("airline") or {}).get("name"))] += 1
    exp = [(s, e, a, n) for (s, e, a), n in counts.items()]
    got = jobs.stream_airline_counts_hourly(spark, sf).collect()
    assert rows_of(got) == rows_of(exp)


def test_flight_state(spark, sf):
    best = {}
    for lid, run_ts, fid, fetched, status, err, payload in _lookups(sf):
        if pyref.reason(err, payload) is not None:
            continue
        key = (run_ts, fetched, lid)
        if fid not in best or key > best[fid][0]:
            rec = pyref.record(payload)
            best[fid] = (key, (rec.get("status") or {}).get("live"), (rec.get("airline") or {}).get("name"))
    exp = [(f, k[0], k[2], live, name) for f, (k, live, name) in best.items()]
    got = jobs.stream_flight_state(spark, sf).collect()
    assert rows_of(got) == rows_of(exp)


def test_silver_incremental(spark, sf):
    held = {r[0] for r in duck(sf).sql("select distinct created_at_ts from flights").fetchall()}
    counts = defaultdict(int)
    for lid, run_ts, fid, fetched, status, err, payload in _lookups(sf):
        if pyref.reason(err, payload) is None and run_ts not in held:
            counts[run_ts] += 1
    got = jobs.stream_silver_incremental(spark, sf).collect()
    assert rows_of(got) == rows_of(list(counts.items()))


def test_tile_density_sliding(spark, sf):
    exp = duck(sf).sql(
        """with t as (
             select flight_id, run_ts,
                    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                    THEN CAST(least(floor((latitude + 90) / 10), 17) * 12 + least(floor((longitude + 180) / 30), 11) AS INTEGER) END AS tile_id
             from flight_listings where on_ground = 0),
           w as (select flight_id, tile_id, date_trunc('hour', run_ts) - INTERVAL (k) HOUR AS ws
                 from t, (values (0), (1)) v(k) where tile_id is not null)
           select ws, ws + INTERVAL 2 HOUR, tile_id, count(distinct flight_id) from w group by all"""
    ).fetchall()
    got = jobs.stream_tile_density_sliding(spark, sf).collect()
    assert rows_of(got) == rows_of(exp)


def test_flight_sessions(spark, sf):
    runs = defaultdict(set)
    for fid, ts in duckdb.sql(f"select flight_id, run_ts from '{sf}/flight_listings.parquet'").fetchall():
        runs[fid].add(ts)
    exp = []
    for fid, ts in runs.items():
        ts = sorted(ts)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > timedelta(minutes=90):
                exp.append((fid, start, last, n))
                start, n = t, 0
            last = t
            n += 1
        exp.append((fid, start, last, n))
    got = jobs.stream_flight_sessions(spark, sf).collect()
    assert rows_of(got) == rows_of(exp)


def test_landing_resumes_across_batches_and_restarts(spark, sf):
    from airtraffic.sources.tables import work_dir
    from airtraffic.streaming import common, lookups

    # Deliveries of the table split into files in arrival order, as a landing folder would receive them.
    base = work_dir(spark, "landing-test")
    rows = spark.read.parquet(f"{sf}/detail_payloads.parquet").orderBy("fetched_at").collect()
    schema = spark.read.parquet(f"{sf}/detail_payloads.parquet").schema
    chunks = [rows[k * len(rows) // 6:(k + 1) * len(rows) // 6] for k in range(6)]
    landing, out, ck = f"{base}/landing", f"{base}/out", f"{base}/ck"
    for k in range(3):
        spark.createDataFrame(chunks[k], schema).coalesce(1).write.mode("append").parquet(landing)
    common.drain(lambda: lookups.land_raw(common.table_stream(spark, landing, max_files_per_trigger=1), out, ck))
    first = lookups.read_landed(spark, out).count()
    for k in range(3, 6):
        spark.createDataFrame(chunks[k], schema).coalesce(1).write.mode("append").parquet(landing)
    common.drain(lambda: lookups.land_raw(common.table_stream(spark, landing, max_files_per_trigger=1), out, ck))
    got = lookups.read_landed(spark, out).select(*schema.names)
    exp = duck(sf).sql("select distinct * from detail_payloads").fetchall()
    assert 0 < first < len(exp)
    assert rows_of(got.collect()) == rows_of(exp)


def test_flight_state_survives_a_write_that_was_cut_off(spark, sf):
    from airtraffic.sources.tables import work_dir
    from airtraffic.streaming import lookups

    state = work_dir(spark, "cut-off-state")
    rows = spark.read.parquet(f"{sf}/detail_payloads.parquet")
    older, newer = rows.where("lookup_id % 2 = 0"), rows.where("lookup_id % 2 = 1")
    lookups.flight_state_batch(spark, state)(older, 0)
    before = rows_of(lookups.read_flight_state(spark, state).collect())
    spark.range(3).write.parquet(f"{state}/v2/rows/_temporary/0")  # what a lost writer leaves behind
    assert rows_of(lookups.read_flight_state(spark, state).collect()) == before
    upsert = lookups.flight_state_batch(spark, state)
    for _ in range(3):  # replays change nothing
        upsert(newer, 1)
    assert rows_of(lookups.read_flight_state(spark, state).collect()) == rows_of(jobs.stream_flight_state(spark, sf).collect())


def test_flight_state_upserts_across_batches(spark, sf):
    from airtraffic.sources.tables import work_dir
    from airtraffic.streaming import common, lookups

    base = work_dir(spark, "state-test")
    src = spark.read.parquet(f"{sf}/detail_payloads.parquet")
    rows, schema = src.orderBy("fetched_at").collect(), src.schema
    landing, state, ck = f"{base}/landing", f"{base}/state", f"{base}/ck"
    for k in range(4):
        part = rows[k * len(rows) // 4:(k + 1) * len(rows) // 4]
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(landing)
        common.drain(lambda: lookups.flight_state(common.table_stream(spark, landing, max_files_per_trigger=1), state, ck))
    got = lookups.read_flight_state(spark, state).collect()
    single = jobs.stream_flight_state(spark, sf).collect()
    assert rows_of(got) == rows_of(single)
