"""Remaining queries against DuckDB statements, plain-Python versions or their stated bounds."""

import json
import math
from datetime import timezone
import os
from collections import defaultdict

import duckdb
import pytest

from airtraffic import jobs

from . import pyref
from .oracle import compare, duck, rows_of


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "odd")


def _num(t):
    try:
        v = float(t)
    except (TypeError, ValueError):
        return None
    return None if math.isnan(v) else v


def test_trail_points_explode(spark, sf):
    rows = duckdb.sql(f"select identification_id, created_at_ts, trail from '{sf}/flights.parquet'").fetchall()
    exp = []
    for fid, ts, trail in rows:
        for i, p in enumerate(trail or []):
            lat, lng = _num(p["lat"]), _num(p["lng"])
            lat = lat if lat is None or math.isfinite(lat) else None
            lng = lng if lng is None or math.isfinite(lng) else None
            exp.append((fid, ts, i, lat, lng, p["alt"], p["spd"], p["hd"]))
    got = [(r.identification_id, r.created_at_ts, r.point_index, r.lat, r.lng, r.alt, r.spd, r.hd)
           for r in jobs.trail_points_explode(spark, sf).collect()]
    assert rows_of(got) == rows_of(exp)


def test_flight_history_explode(spark, sf):
    con = duck(sf)
    exp = con.sql(
        """select aircraft_registration, identification_id, created_at_ts, CAST(i - 1 AS INTEGER),
                  h.identification.id, h.identification.number."default", h.airport.origin.code.iata,
                  h.airport.destination.code.iata,
                  CASE WHEN regexp_full_match(trim(h.airport."time"."real".departure), '[+-]?[0-9]+(\\.0*)?')
                       THEN to_timestamp(CAST(CAST(trim(h.airport."time"."real".departure) AS DECIMAL(38, 6)) AS BIGINT)) END
           from (select *, unnest(flightHistory_aircraft) h, generate_subscripts(flightHistory_aircraft, 1) i from flights)"""
    ).fetchall()
    got = jobs.flight_history_explode(spark, sf).collect()
    assert rows_of(got) == rows_of(exp)


def test_run_file_name(spark, sf):
    compare(
        jobs.run_file_name(spark, sf),
        duck(sf),
        """select run_ts, strftime(run_ts, '%Y%m%d%H%M%S%g'), 'flights_' || strftime(run_ts, '%Y%m%d%H%M%S%g') || '.json',
                  make_timestamp((epoch_us(run_ts) // 1000) * 1000)
           from (select created_at_ts as run_ts from flights union select run_ts from bronze_files) r""",
    )


def test_stamp_run(spark, sf):
    compare(
        jobs.stamp_run(spark, sf),
        duck(sf),
        """select distinct lookup_id, year(run_ts), month(run_ts), day(run_ts), hour(run_ts), run_ts
           from detail_payloads""",
    )


def test_payload_validation_report(spark, sf):
    counts = defaultdict(int)
    for lid, run_ts, err, payload in duckdb.sql(
        f"select distinct on (lookup_id) lookup_id, run_ts, error, payload from '{sf}/detail_payloads.parquet'"
    ).fetchall():
        counts[(run_ts, pyref.reason(err, payload) or "ok")] += 1
    got = jobs.payload_validation_report(spark, sf).collect()
    assert rows_of(got) == rows_of([(k[0], k[1], v) for k, v in counts.items()])


def test_approx_distinct_within_bound(spark, sf):
    exact = dict(duck(sf).sql(
        "select airline_name, count(distinct identification_id) from flights group by all").fetchall())
    got = {r.airline_name: r.flights for r in jobs.approx_distinct_flights_by_airline(spark, sf).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= max(2, 0.05 * v)


def test_approx_quantiles_within_rank_bound(spark, sf):
    rows = duck(sf).sql(
        """select airline_name, list(d order by d) from (
             select airline_name, round(6371 * acos(CASE WHEN x > 1 THEN 1 WHEN x < -1 THEN -1 ELSE x END), 4) d
             from (select airline_name, sin(radians(a))*sin(radians(b)) + cos(radians(a))*cos(radians(b))*cos(radians(c)-radians(e)) x
                   from (select airline_name,
                   CASE WHEN isfinite(TRY_CAST(trim(airport_origin_position_latitude) AS DOUBLE)) THEN TRY_CAST(trim(airport_origin_position_latitude) AS DOUBLE) END a,
                   CASE WHEN isfinite(TRY_CAST(trim(airport_destination_position_latitude) AS DOUBLE)) THEN TRY_CAST(trim(airport_destination_position_latitude) AS DOUBLE) END b,
                   CASE WHEN isfinite(TRY_CAST(trim(airport_origin_position_longitude) AS DOUBLE)) THEN TRY_CAST(trim(airport_origin_position_longitude) AS DOUBLE) END c,
                   CASE WHEN isfinite(TRY_CAST(trim(airport_destination_position_longitude) AS DOUBLE)) THEN TRY_CAST(trim(airport_destination_position_longitude) AS DOUBLE) END e
                   from flights where status_live and airline_name is not null) s) t) u
           where d is not null group by all"""
    ).fetchall()
    exact = dict(rows)
    got = {r.airline_name: r for r in jobs.approx_distance_quantiles(spark, sf).collect()}
    assert set(got) == set(exact)
    for name, ds in exact.items():
        n = len(ds)
        assert got[name].n == n
        for q, v in ((0.5, got[name].p50_km), (0.9, got[name].p90_km), (0.99, got[name].p99_km)):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert ds[lo - 1] - 1e-9 <= v <= ds[hi - 1] + 1e-9


def test_delay_regression_beats_constant(spark, data_dir):
    r = jobs.delay_regression(spark, os.path.join(data_dir, "sf0.01")).first()
    assert r.test_rows > 0
    assert r.mae_model <= 0.9 * r.mae_baseline


def test_flatten_nested_keeps_every_leaf(spark, sf):
    flat = jobs.flatten_nested(spark, sf)
    cols = set(flat.columns)
    assert {"lookup_id", "identification_id", "airport_origin_position_latitude", "trail", "flightHistory_aircraft"} <= cols
    assert not any("." in c for c in cols)
    n = duckdb.sql(
        f"select count(distinct lookup_id) from '{sf}/detail_payloads.parquet' where json_valid(payload) and json_type(payload) = 'OBJECT'"
    ).fetchall()[0][0]
    assert flat.count() == n
    sample = {r.lookup_id: r.identification_id for r in flat.select("lookup_id", "identification_id").collect()}
    for lid, payload in duckdb.sql(
        f"select distinct on (lookup_id) lookup_id, payload from '{sf}/detail_payloads.parquet' where json_valid(payload) limit 50"
    ).fetchall():
        obj = json.loads(payload)
        if isinstance(obj, dict):
            ident = (obj.get("identification") or {}).get("id")
            assert sample[lid] == (None if ident is None else str(ident))


def test_eta_history_uses_only_earlier_runs(spark, sf):
    rows = duck(sf).sql(
        """select identification_id, created_at_ts, max(try_cast(time_estimated_arrival as bigint)) eta
           from flights where identification_id is not null group by all"""
    ).fetchall()
    by_flight = {}
    for fid, ts, eta in rows:
        by_flight.setdefault(fid, []).append((ts.astimezone(timezone.utc).replace(tzinfo=None), eta))
    expected = {}
    for fid, seen in by_flight.items():
        seen.sort()
        last = None
        for ts, eta in seen:
            expected[(fid, ts)] = last
            if eta is not None:
                last = eta
    got = jobs.eta_prediction(spark, sf).where("method = 'history'").collect()
    assert got
    for r in got:
        want = expected[(r.identification_id, r.created_at_ts)]
        assert int(r.predicted_arrival_ts.replace(tzinfo=timezone.utc).timestamp()) == want


def test_eta_error_by_airline(spark, sf):
    preds = jobs.eta_prediction(spark, sf).collect()
    groups = defaultdict(list)
    for r in preds:
        if r.minutes_from_reported is not None:
            groups[(r.airline_code_icao, r.method)].append(abs(r.minutes_from_reported))
    got = {(r.airline_code_icao, r.method): r for r in jobs.eta_error_by_airline(spark, sf).collect()}
    assert set(got) == set(groups)
    for k, errs in groups.items():
        errs.sort()
        n = len(errs)
        assert got[k].rows == n
        assert abs(got[k].mean_abs_min - sum(errs) / n) < 1e-6
        assert got[k].p50_abs_min == errs[max(math.ceil(0.5 * n - 1e-9), 1) - 1]
        assert got[k].p90_abs_min == errs[max(math.ceil(0.9 * n - 1e-9), 1) - 1]
