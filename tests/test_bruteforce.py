"""Queries without a SQL statement of their result, checked against plain-Python versions."""

import json
import math
import os
from collections import defaultdict, deque

import duckdb
import pytest

from airtraffic import jobs
from airtraffic.model import known_prefixes, list_paths


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _codes(sf):
    return duckdb.sql(
        f"select airport_origin_code_iata, airport_destination_code_iata from '{sf}/flights.parquet'"
    ).fetchall()


def _graph(sf):
    nodes, edges = set(), set()
    for o, d in _codes(sf):
        for c in (o, d):
            if c:
                nodes.add(c)
        if o and d and o != d:
            edges.add((o, d))
    return nodes, edges


def test_components(spark, sf):
    nodes, edges = _graph(sf)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    exp = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.airport_iata: (r.component, r.component_size) for r in jobs.route_network_components(spark, sf).collect()}
    assert got == exp


def test_hop_distance(spark, sf):
    nodes, edges = _graph(sf)
    counts = defaultdict(int)
    for o, _ in _codes(sf):
        if o:
            counts[o] += 1
    src = min(counts, key=lambda c: (-counts[c], c))
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    dist, q = {src: 0}, deque([src])
    while q:
        u = q.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    got = {r.airport_iata: r.hops for r in jobs.airport_hop_distance(spark, sf).collect()}
    assert got == dist


def test_pagerank(spark, sf):
    nodes, edges = _graph(sf)
    nodes = sorted(nodes)
    n = len(nodes)
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dm = sum(r[v] for v in nodes if not out[v])
        nr = {v: 0.15 / n + 0.85 * dm / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                nr[v] += 0.85 * r[u] / len(out[u])
        delta = sum(abs(nr[v] - r[v]) for v in nodes)
        r = nr
        if delta < 1e-15:
            break
    got = {x.airport_iata: x.rank for x in jobs.airport_hub_rank(spark, sf).collect()}
    assert set(got) == set(r)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[v]) < 1e-10


def _num(t):
    try:
        v = float(t)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) else None


def _whole(t):
    if t is None:
        return None
    s = t.strip()
    body = s.lstrip("+-")
    head, _, frac = body.partition(".")
    if head.isdigit() and (frac == "" or set(frac) <= {"0"}) and (s.count(".") <= 1):
        return int(head) * (-1 if s.startswith("-") else 1)
    return None


def test_trail_flown_distance(spark, sf):
    rows = duckdb.sql(f"select identification_id, created_at_ts, trail from '{sf}/flights.parquet'").fetchall()
    exp = []
    for fid, ts, trail in rows:
        if not trail:
            continue
        pts = []
        for i, p in enumerate(trail):
            la, lo, t = _num(p["lat"]), _num(p["lng"]), _whole(p["ts"])
            if la is not None and lo is not None and t is not None:
                pts.append((t, i, la, lo))
        pts.sort()
        km = 0.0
        for (_, _, a1, o1), (_, _, a2, o2) in zip(pts, pts[1:]):
            p1, p2 = math.radians(a1), math.radians(a2)
            x = math.sin(p1) * math.sin(p2) + math.cos(p1) * math.cos(p2) * math.cos(math.radians(o1) - math.radians(o2))
            km += 6371 * math.acos(max(-1.0, min(1.0, x)))
        exp.append((fid, len(pts), round(km, 6)))
    got = [(r.identification_id, r.points, round(r.flown_km, 6)) for r in jobs.trail_flown_distance(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)


def test_schema_drift_keys(spark, sf):
    known, lists = known_prefixes(), list_paths()
    rows = duckdb.sql(
        f"select distinct on (lookup_id) lookup_id, run_ts, payload from '{sf}/detail_payloads.parquet'"
    ).fetchall()
    found = defaultdict(set)
    firsts, lasts = {}, {}

    def walk(obj, prefix, lid, ts):
        for k, v in obj.items():
            path = f"{prefix}.{k}" if prefix else k
            if path not in known:
                found[path].add(lid)
                firsts[path] = min(firsts.get(path, ts), ts)
                lasts[path] = max(lasts.get(path, ts), ts)
            elif path not in lists and isinstance(v, dict):
                walk(v, path, lid, ts)

    for lid, ts, p in rows:
        try:
            obj = json.loads(p) if p is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            walk(obj, "", lid, ts)
    exp = {k: len(v) for k, v in found.items()}
    got = {r.path: r.payloads for r in jobs.schema_drift_keys(spark, sf).collect()}
    assert got == exp


def test_bronze_read(spark, data_dir):
    sf = os.path.join(data_dir, "odd")
    files = duckdb.sql(f"select file_path, content from '{sf}/bronze_files.parquet'").fetchall()
    exp = []
    for path, content in files:
        try:
            arr = json.loads(content)
            ok = isinstance(arr, list)
        except ValueError:
            ok = False
        if not ok:
            exp.append((path, None, None, "bad_file"))
            continue
        for i, e in enumerate(arr):
            if e is None:
                exp.append((path, i, None, "null_element"))
            else:
                ident = (e.get("identification") or {}).get("id")
                exp.append((path, i, None if ident is None else str(ident), "ok"))
    got = [(r.file_path, r.element_index, r.identification_id, r.status) for r in jobs.bronze_read(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(exp, key=repr)
