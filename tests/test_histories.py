"""Histories of flights and aircraft, nearest traffic and regions, against plain versions of each."""

import itertools
import math
import os
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from airtraffic import jobs
from airtraffic.operators import histories, proximity, regions, timetable

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(root, name, columns="*"):
    """Rows as dictionaries, with times as naive UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    found = con.execute(f"select {columns} from '{root}/{name}.parquet'")
    names = [d[0] for d in found.description]

    def plain(v):
        return v.astimezone(timezone.utc).replace(tzinfo=None) if isinstance(v, datetime) and v.tzinfo else v

    return [dict(zip(names, map(plain, row))) for row in found.fetchall()]


def number(text):
    text = text and text.strip(" \t\n\r\v\f")
    return float(text) if text and re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) else None


def time(text):
    text = text and text.strip(" \t\n\r\v\f")
    return EPOCH + timedelta(seconds=int(text)) if text and re.fullmatch(r"[+-]?\d+", text) else None


def km(a, b):
    (la1, lo1), (la2, lo2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1, math.sqrt(h)))


def last(*values):
    """Sorts like the values, with None behind all others."""
    return tuple((v is None, v) if v is not None else (True,) for v in values)


def rows_of(df, ignored=()):
    return [tuple(v for c, v in r.asDict(recursive=True).items() if c not in ignored) for r in df.collect()]


def close(got, expected, places=6):
    def key(row):
        return tuple(round(v, places) if isinstance(v, float) else v for v in row)

    got, expected = sorted(map(key, got), key=repr), sorted(map(key, expected), key=repr)
    assert len(got) == len(expected)
    for a, b in zip(got, expected):
        assert all(x == y or isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-5 + 1e-7 * abs(x) for x, y in zip(a, b, strict=True)), (a, b)


def tracks(flights):
    best = {}
    for f in flights:
        for p in f["trail"] or []:
            lat, lng, ts = number(p["lat"]), number(p["lng"]), time(p["ts"])
            if f["identification_id"] is not None and None not in (lat, lng, ts):
                rank = (EPOCH - f["created_at_ts"], lat, lng, last(p["alt"]))
                key = (f["identification_id"], ts)
                best[key] = min(best.get(key, (rank, p["alt"])), (rank, p["alt"]), key=lambda x: x[0])
    found, before = [], None
    for (flight, ts), (rank, alt) in sorted(best.items()):
        place = rank[1:3]
        if before is None or before[0] != flight:
            gap, flown = None, 0.0
        else:
            gap, flown = int((ts - before[1]).total_seconds()), before[3] + km(before[2], place)
        before = (flight, ts, place, flown)
        found.append((flight, ts, *place, alt, gap, flown))
    return found


def test_flight_tracks(spark, root):
    got = rows_of(jobs.flight_tracks(spark, root))
    close(got, tracks(table(root, "flights", "identification_id, created_at_ts, trail")))
    by_flight = defaultdict(list)
    for row in sorted(got, key=lambda r: r[:2]):
        by_flight[row[0]].append(row[-1])
    assert all(a <= b for flown in by_flight.values() for a, b in itertools.pairwise(flown))


def test_flight_tracks_of_odd_rows(spark):
    point = "array<struct<lat: string, lng: string, alt: int, spd: int, ts: string, hd: int>>"
    first, second = datetime(2025, 1, 1, 12), datetime(2025, 1, 1, 13)
    late, next_day = "1735689590", "1735689610"  # ten seconds before and after midnight
    known = ("a", first, [("0", "0", None, 0, late, 0), ("0", "5", 7, 0, late, 0), ("x", "0", 1, 0, "1735689600", 0), ("0", "2", 3, 0, next_day, 0)])
    newer = ("a", second, [("0", "1", None, 0, next_day, 0), ("0", "1", 9, 0, next_day, 0), (None, "1", 9, 0, None, 0), None])
    others = [(None, first, known[2]), ("", first, [("1", "1", None, 0, late, 0)]), ("b", first, None), ("c", first, [])]
    flights = spark.createDataFrame([known, known, newer, *others], f"identification_id string, created_at_ts timestamp, trail {point}")
    got = sorted((r.identification_id, r.lat, r.lng, r.alt, r.gap_s, round(r.flown_km, 3)) for r in histories.flight_tracks(flights).collect())
    assert got == [("", 1, 1, None, None, 0), ("a", 0, 0, None, None, 0), ("a", 0, 1, 9, 20, 111.195)]


def test_flight_tracks_send_points_twice(spark, data_dir):
    """Once to keep one point per time, and once to the flight's days, where all other steps work."""
    tracks = jobs.flight_tracks(spark, os.path.join(data_dir, "sf0.01"))
    tracks.collect()
    final = tracks._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    sent = [x for x in final.splitlines() if "Exchange hashpartitioning" in x and "ReusedExchange" not in x]
    assert len([x for x in sent if re.search(r"\(identification_id#\d+, (ts|day)#", x)]) == 2


def legs(flights):
    found = set()
    for f in flights:
        for h in f["flightHistory_aircraft"] or []:
            port = (h or {}).get("airport") or {}
            code = [((port.get(side) or {}).get("code") or {}).get("iata") for side in ("origin", "destination")]
            left = time((((port.get("time") or {}).get("real")) or {}).get("departure"))
            if f["aircraft_registration"] is not None and left is not None:
                found.add((f["aircraft_registration"], left, ((h or {}).get("identification") or {}).get("id"), *code))
    return found


def test_aircraft_rotations(spark, root):
    expected, before = [], None
    for leg in sorted(legs(table(root, "flights", "aircraft_registration, flightHistory_aircraft")), key=lambda x: (x[0], x[1], last(*x[2:]))):
        first = before is None or before[0] != leg[0]
        no = 1 if first else no + 1
        known = not first and before[4] and leg[3]
        expected.append((leg[0], no, *leg[1:], None if first else int((leg[1] - before[1]).total_seconds()), before[4] == leg[3] if known else None))
        before = leg
    got = rows_of(jobs.aircraft_rotations(spark, root))
    close(got, expected)


def test_rotations_tell_all_three_cases(spark):
    part = "struct<identification: struct<id: string, number: struct<default: string>>, airport: struct<origin: struct<code: struct<iata: string>>, destination: struct<code: struct<iata: string>>, time: struct<real: struct<departure: string>>>>"

    def leg(flight, start, end, at):
        return ((flight, (None,)), (((start,),), ((end,),), ((str(at),),)))

    month = 30 * 86_400
    history = [leg("a", "AAA", "BBB", 100), leg("b", "BBB", None, 200), leg("c", "CCC", "DDD", month + 5), leg("d", "EEE", "AAA", 3 * month), leg("d", "EEE", "AAA", 3 * month)]
    rows = [("X1", "f", EPOCH, history), ("X1", "g", EPOCH, history[:2])]
    df = spark.createDataFrame(rows, f"aircraft_registration string, identification_id string, created_at_ts timestamp, flightHistory_aircraft array<{part}>")
    got = sorted((r.leg_no, r.past_flight_id, r.since_prev_s, r.connected) for r in histories.aircraft_rotations(df).collect())
    assert got == [(1, "a", None, None), (2, "b", 100, True), (3, "c", month - 195, None), (4, "d", 2 * month - 5, False)]


def facts(flights):
    text = ("airline_code_icao", "aircraft_registration", "aircraft_model_code", "airport_origin_code_iata", "airport_destination_code_iata")
    times = ("time_scheduled_departure", "time_scheduled_arrival", "time_real_departure", "time_real_arrival", "time_estimated_arrival")
    by_flight = defaultdict(list)
    for f in flights:
        by_flight[f["identification_id"]].append(f)
    by_flight.pop(None, None)
    found = []
    for flight, rows in by_flight.items():
        def latest(column, read):
            known = [(EPOCH - r["created_at_ts"], v) for r in rows if (v := read(r[column])) not in (None, "")]
            return min(known)[1] if known else None

        *others, real, estimated = [latest(c, time) for c in times]
        found.append((flight, *(latest(c, lambda v: v) for c in text), *others, real or estimated, max(r["created_at_ts"] for r in rows)))
    return found


def test_flight_facts(spark, root):
    flights = table(root, "flights", "* exclude (trail, flightHistory_aircraft)")
    close(rows_of(jobs.flight_facts(spark, root)), facts(flights))


def peaks(facts):
    """(airline, flights, peak, start, end), by trying every moment at which a flight departs or lands."""
    by_airline = defaultdict(list)
    for f in facts:
        if f[8] and f[9] and f[9] > f[8]:
            by_airline[None].append(f[8:10])
            if f[1] is not None:
                by_airline[f[1]].append(f[8:10])
    found = []
    for airline, times in by_airline.items():
        turns = Counter()
        for left, landed in times:
            turns[left] += 1
            turns[landed] -= 1
        up = list(zip(sorted(turns), itertools.accumulate(turns[t] for t in sorted(turns))))
        peak = max(n for _, n in up)
        start = next(t for t, n in up if n == peak)
        found.append((airline, len(times), peak, start, next(t for t, n in up if t > start and n < peak)))
    return found


def test_peak_airborne(spark, root):
    expected = peaks(facts(table(root, "flights", "* exclude (trail, flightHistory_aircraft)")))
    assert len(expected) > 2
    close(rows_of(jobs.peak_airborne(spark, root)), expected)


FACTS = "identification_id string, airline_code string, origin_iata string, destination_iata string, scheduled_departure_ts timestamp, scheduled_arrival_ts timestamp, departure_ts timestamp, arrival_ts timestamp"


def test_peak_lasts_over_days_and_through_changes_of_aircraft(spark):
    def flight(airline, left, landed):
        return ("f", airline, None, None, None, None, EPOCH + timedelta(hours=left), landed and EPOCH + timedelta(hours=landed))

    rows = [flight("A", 1, 100), flight("A", 2, 50), flight("A", 50, 99), flight("B", 200, 201), flight(None, 3, 4), flight("B", 5, 5), flight("C", 9, None), flight("", 300, 301)]
    got = {r[0]: (r[1], r[2], *((t - EPOCH).total_seconds() / 3600 for t in r[3:])) for r in rows_of(timetable.peak_airborne(spark.createDataFrame(rows, FACTS)))}
    assert got == {"A": (3, 2, 2, 99), "B": (1, 1, 200, 201), "": (1, 1, 300, 301), None: (6, 3, 3, 4)}


def arrivals(flights):
    """(airport, time, flight, from), by following flights (id, from, to, leaves, lands) until nothing gets sooner."""
    if not flights:
        return []
    n = Counter(f[1] for f in flights)
    start = min(n, key=lambda a: (-n[a], a))
    reached = {start: min(f[3] for f in flights if f[1] == start)}
    changed = True
    while changed:
        changed = False
        for _, a, b, left, landed in flights:
            if a in reached and left >= reached[a] and (b not in reached or landed < reached[b]):
                reached[b], changed = landed, True
    found = [(start, reached[start], None, None)]
    for airport in reached.keys() - {start}:
        last = min((f[0], f[1]) for f in flights if f[2] == airport and f[4] == reached[airport] and f[1] in reached and f[3] >= reached[f[1]])
        found.append((airport, reached[airport], *last))
    return found


def test_earliest_arrivals(spark, root):
    found = facts(table(root, "flights", "* exclude (trail, flightHistory_aircraft)"))
    flights = [(f[0], f[4], f[5], f[6], f[7]) for f in found if None not in f[4:8] and f[7] > f[6]]
    expected = arrivals(flights)
    assert len(expected) > 2
    close(rows_of(jobs.earliest_arrivals(spark, root)), expected)


def test_a_longer_chain_can_arrive_sooner(spark):
    legs = [("d", "A", "Z", 0, 90), ("a", "A", "B", 0, 10), ("b", "B", "C", 10, 20), ("c", "C", "Z", 20, 30), ("e", "Z", "Y", 30, 40), ("f", "Z", "Y", 95, 99),
            ("g", "C", "Z", 25, 30), ("h", "B", "X", 9, 12), ("i", "A", "A", 1, 2), ("j", "Q", "A", 0, 5), ("k", "C", "Z", 22, 21)]
    legs = [(f, a, b, EPOCH + timedelta(minutes=left), EPOCH + timedelta(minutes=landed)) for f, a, b, left, landed in legs]
    rows = [(f, None, a, b, left, landed, None, None) for f, a, b, left, landed in legs]
    got = rows_of(timetable.earliest_arrivals(spark.createDataFrame(rows, FACTS)))
    close(got, arrivals([x for x in legs if x[4] > x[3]]))
    assert {r[0]: r[2] for r in got} == {"A": None, "B": "a", "C": "b", "Z": "c", "Y": "e"}


def test_flight_change_log(spark, root):
    flights = table(root, "flights", "* exclude (trail, flightHistory_aircraft, availability, aircraft_images_thumbnails, aircraft_images_medium, aircraft_images_large)")
    columns = [c for c in flights[0] if not c.startswith("tech_") and c != "created_at_ts"]
    assert len(columns) == 88

    def text(v):
        return str(v).lower() if isinstance(v, bool) else None if v is None else str(v)

    runs = defaultdict(lambda: defaultdict(list))
    for f in flights:
        if f["identification_id"] is not None:
            runs[f["identification_id"]][f["created_at_ts"]].append(f)
    expected = []
    for flight, by_run in runs.items():
        seen = [(t, {c: min((text(r[c]) for r in rows if r[c] is not None), key=str.encode, default=None) for c in columns}) for t, rows in sorted(by_run.items())]
        for (t0, old), (t1, new) in itertools.pairwise(seen):
            expected += [(flight, t1, c, t0, old[c], new[c]) for c in columns if old[c] != new[c]]
    assert expected
    close(rows_of(jobs.flight_change_log(spark, root)), expected)


def test_overlapping_aircraft_use(spark, root):
    flights = table(root, "flights", "* exclude (trail)")
    uses = [(f[2], f[0], f[8], f[9], False) for f in facts(flights) if f[2] and f[8] and f[9] and f[9] > f[8]]
    known, past = {f["identification_id"] for f in flights}, {}
    for aircraft, left, flight, *_ in legs(flights):
        if aircraft and flight is not None and flight not in known:
            past[aircraft, flight] = min(left, past.get((aircraft, flight), left))
    uses += [(a, f, left, left, True) for (a, f), left in past.items()]
    by_aircraft = defaultdict(list)
    for u in uses:
        by_aircraft[u[0]].append(u)
    expected = []
    for group in by_aircraft.values():
        for a, b in itertools.combinations(sorted(group, key=lambda u: (u[2], u[1])), 2):
            if b[2] < a[3] or b[2] == a[2]:
                expected.append((a[0], a[1], b[1], b[2], b[2] if a[4] or b[4] else min(a[3], b[3])))
    assert expected
    close(rows_of(jobs.overlapping_aircraft_use(spark, root)), expected)


def test_position_at_lookup(spark, root):
    fixes = defaultdict(list)
    for p in table(root, "flight_listings"):
        lat, lon = p["latitude"], p["longitude"]
        if p["position_time"] is not None and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            fixes[p["flight_id"]].append(((-p["position_time"], lat, lon, last(p["altitude"])), p["altitude"]))
    expected = {}
    for x in table(root, "detail_payloads", "lookup_id, flight_id, fetched_at"):
        at = (x["fetched_at"] - EPOCH) // timedelta(seconds=1)
        earlier = [f for f in fixes[x["flight_id"]] if -f[0][0] <= at]
        rank, altitude = min(earlier, default=(None, None), key=lambda f: f[0])
        found = (-rank[0], rank[1], rank[2], altitude, at + rank[0]) if rank else (None,) * 5
        expected[x["lookup_id"]] = (x["lookup_id"], x["flight_id"], x["fetched_at"], *found)
    close(rows_of(jobs.position_at_lookup(spark, root)), expected.values())


def test_master_data(spark, root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"create view flights as select * from '{root}/flights.parquet'")
    expected = con.sql("""
        with m as (
          select 'airline' as dimension, airline_code_icao as code, airline_name as name, created_at_ts as ts from flights
          union all select 'aircraft_model', aircraft_model_code, aircraft_model_text, created_at_ts from flights
          union all select 'airport', airport_origin_code_iata, airport_origin_name, created_at_ts from flights
          union all select 'airport', airport_destination_code_iata, airport_destination_name, created_at_ts from flights),
        n as (select dimension, code, name, count(*) as n from m where code <> '' and trim(name, ' ') <> '' group by all),
        best as (select dimension, code, arg_min(name, (-n, encode(name))) as name, count(*) as names from n group by all)
        select m.dimension, m.code, any_value(best.name), coalesce(any_value(best.names), 0), count(*), min(ts), max(ts)
        from m left join best on best.dimension = m.dimension and best.code = m.code where m.code <> '' group by m.dimension, m.code
    """).fetchall()
    expected = [tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in r) for r in expected]
    close(rows_of(jobs.warehouse_dimensions(spark, root)), expected)


def test_each_dimension_is_a_table_and_ties_go_to_the_smallest_name(spark):
    names = ["b", "a", "b", "a", " ", None]
    rows = [("AAA", n, None, None, "XXX", "Port", "YYY", "  ", EPOCH + timedelta(hours=i)) for i, n in enumerate(names)]
    columns = ["airline_code_icao", "airline_name", "aircraft_model_code", "aircraft_model_text"]
    columns += [f"airport_{s}_{c}" for s in ("origin", "destination") for c in ("code_iata", "name")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", created_at_ts timestamp")
    got = {r.code: (r.dimension, r["name"], r.names, r.mentions) for r in histories.master_data(df).collect()}
    assert got == {"AAA": ("airline", "a", 2, 6), "XXX": ("airport", "Port", 1, 6), "YYY": ("airport", None, 0, 6)}


LISTING = "run_ts timestamp, flight_id string, latitude double, longitude double, altitude int, position_time long, on_ground int"


def nearest(rows):
    runs = defaultdict(dict)
    for run, flight, lat, lon, alt, at, ground in rows:
        if ground == 0 and lat is not None and lon is not None and abs(lat) <= 90 and abs(lon) <= 180:
            rank = (last(None if at is None else -at), lat, lon, last(alt))
            runs[run][flight] = min(runs[run].get(flight, (rank, alt)), (rank, alt), key=lambda x: x[0])
    found = []
    for run, flights in runs.items():
        for f, (rank, alt) in flights.items():
            others = {g: km(rank[1:3], r[1:3]) for g, (r, _) in flights.items() if g != f}
            if not others:
                found.append((run, f, None, None, None))
                continue
            least = min(others.values())
            other = min(g for g, d in others.items() if d <= least + 1e-5)
            there = flights[other][1]
            found.append((run, f, other, least, None if alt is None or there is None else abs(alt - there)))
    return found


def test_nearest_traffic(spark, root):
    columns = [c.split()[0] for c in LISTING.split(", ")]
    expected = nearest([tuple(r[c] for c in columns) for r in table(root, "flight_listings", ", ".join(columns))])
    close(rows_of(jobs.nearest_traffic(spark, root)), expected)


def test_nearest_traffic_at_the_edges_of_the_map_and_in_a_crowd(spark):
    places = [
        (89.99, 0.0), (89.99, 180.0), (-89.9, 10.0), (-89.9, -170.0), (10.0, 179.999), (10.0, -179.999), (10.0, 180.0), (10.0, -180.0),
        (50.0, 8.0), (50.00001, 8.0), (50.00001, 8.00001), (50.0000000001, 8.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0), (-45.0, 100.0), (float("nan"), 1.0), (91.0, 0.0),
    ]
    places += [(20 + i % 20 / 1e4, 30 + i // 20 / 1e4) for i in range(400)]  # a crowd a few metres apart
    rows = [(EPOCH, f"f{i:03d}", lat, lon, None if i % 5 == 0 else i * 100, i, 0) for i, (lat, lon) in enumerate(places)]
    rows += [(EPOCH, "f003", 1.0, 1.0, 0, 1, 0), (EPOCH, "ground", 50.0, 8.0, 0, 1, 1), (EPOCH + timedelta(hours=1), "alone", 1.0, 1.0, 0, None, 0)]
    got = proximity.nearest_traffic(spark.createDataFrame(rows, LISTING))
    rows = [r for r in rows if r[2] == r[2]]
    close(rows_of(got), nearest(rows), places=9)


def test_regions_are_close_to_the_best_ones(spark):
    places = [(60, 10), (61, 12), (59, 9), (-30, 179), (-31, -179), (-29, 178), (5, 100), (6, 101), (0, 99)]
    airports = spark.createDataFrame([(f"A{i}", float(a), float(b)) for i, (a, b) in enumerate(places)], "airport_iata string, latitude double, longitude double")

    def squares(centres):
        return sum(min(km(p, c) for c in centres) ** 2 for p in places)

    def middle(group):  # close enough to the best centre of places that lie near each other
        xyz = [(math.cos(math.radians(a)) * math.cos(math.radians(b)), math.cos(math.radians(a)) * math.sin(math.radians(b)), math.sin(math.radians(a))) for a, b in group]
        x, y, z = map(sum, zip(*xyz))
        return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))

    for k in (2, 3, 4):
        least = min(
            squares([middle([p for p, g in zip(places, split) if g == i]) for i in set(split)])
            for split in itertools.product(range(k), repeat=len(places)) if split[0] == 0 and len(set(split)) == k
        )
        assert squares(regions.region_centres(airports, k)) <= 1.01 * least
    assert regions.region_centres(airports, 20) == sorted((float(a), float(b)) for a, b in places)


def test_airport_regions_traffic(spark, root):
    rows = [r.asDict() for r in jobs.airport_regions_traffic(spark, root).collect()]
    flights, place = table(root, "flights", "* exclude (trail, flightHistory_aircraft)"), {}
    for f in flights:
        for side in ("origin", "destination"):
            code, p = f[f"airport_{side}_code_iata"], tuple(number(f[f"airport_{side}_position_{c}"]) for c in ("latitude", "longitude"))
            if code and None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180:
                place[code] = min(place.get(code, p), p)
    centres = {r["region"]: (r["center_latitude"], r["center_longitude"]) for r in rows}
    region = {code: min(centres, key=lambda c: km(p, centres[c])) for code, p in place.items()}
    seen = defaultdict(set)
    for f in flights:
        for side in ("origin", "destination"):
            if f["identification_id"] is not None and (code := f[f"airport_{side}_code_iata"]) in region:
                seen[f["created_at_ts"], region[code], side].add(f["identification_id"])
    size = Counter(region.values())
    runs = {f["created_at_ts"] for f in flights}
    expected = {(t, r): (size[r], len(seen[t, r, "origin"]), len(seen[t, r, "destination"])) for t in runs for r in centres}
    assert {(r["created_at_ts"], r["region"]): (r["airports"], r["departures"], r["arrivals"]) for r in rows} == expected


def test_nothing_to_report_on(spark, root):
    flights = jobs._flights(spark, root).where(F.lit(False))
    for result in (histories.flight_tracks, histories.aircraft_rotations, histories.flight_facts, histories.overlapping_aircraft_use, histories.flight_change_log, regions.airport_regions_traffic):
        assert result(flights).count() == 0
    for result in (timetable.peak_airborne, timetable.earliest_arrivals):
        assert result(histories.flight_facts(flights)).count() == 0
    assert proximity.nearest_traffic(jobs._listings(spark, root).where(F.lit(False))).count() == 0
