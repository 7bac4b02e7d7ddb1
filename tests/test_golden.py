"""Small hand-built rows with known answers: ties, NULLs, poles, the date line, bad JSON."""

from datetime import datetime

import pytest
from pyspark.sql import types as T

from airtraffic.functions.geo import parse_coordinate, route_distance_km, tile_id
from airtraffic.functions.runtime import parse_run_id, partition_path, run_file_name, run_id
from airtraffic.functions.text import manufacturer_token
from airtraffic.model import FLIGHT_NAMES, flights_schema, nested_payload_schema
from airtraffic.operators import ingest, reports

T1 = datetime(2024, 2, 9, 11, 5, 19, 852000)
T0 = datetime(2024, 2, 9, 11, 0, 0)

# Invented flights: (id, run, live, airline, model, origin lat/lon, destination lat/lon).
GOLDEN = [
    ("f1", T1, True, "Alpha", "Acme X1", "0", "0", "0", "90"),
    ("f2", T1, True, "Alpha", "Acme X1", "0", "0", "0", "180"),
    ("f3", T1, True, "Alpha", "Borel 7", "0", "179.5", "0", "-179.5"),
    ("f4", T1, False, "Alpha", "Cirro 2", "0", "0", "0", "1"),
    ("f5", T1, None, "Alpha", "De Novo 8", "0", "0", "0", "1"),
    ("f6", T1, True, "Beta", "De Novo 8", "8", "10", "8", "10"),
    ("f7", T1, True, "Beta", None, None, None, "0", "0"),
    ("f8", T1, True, None, "", "90", "0", "0", "0"),
    ("f9", T0, True, "Beta", "Acme X1", "0", "0", "0", "1"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for fid, run, live, airline, model, olat, olon, dlat, dlon in GOLDEN:
        r = dict.fromkeys(FLIGHT_NAMES)
        r.update(
            identification_id=fid, created_at_ts=run, status_live=live, airline_name=airline,
            aircraft_model_text=model, airport_origin_position_latitude=olat,
            airport_origin_position_longitude=olon, airport_destination_position_latitude=dlat,
            airport_destination_position_longitude=dlon, tech_year=2024, tech_month=2, tech_day=9, tech_hour=11,
        )
        rows.append(tuple(r[c] for c in FLIGHT_NAMES))
    return spark.createDataFrame(rows, flights_schema())


def test_live_counts_by_airline(golden):
    got = [tuple(r) for r in reports.live_flights_count_by_airline(reports.snapshot(golden, 1707476719852000)).collect()]
    assert got == [("Alpha", 3), ("Beta", 2), (None, 1)]


def test_counts_by_manufacturer(golden):
    snap = reports.snapshot(golden, 1707476719852000)
    got = [tuple(r) for r in reports.flights_count_by_manufacturer(snap).collect()]
    assert got == [("Acme", 2), ("", 1), ("Borel", 1), ("De", 1), (None, 1)]


def test_model_counts_and_top_models(golden):
    snap = reports.snapshot(golden, 1707476719852000)
    got = [tuple(r) for r in reports.model_count_by_airline(snap).collect()]
    assert got[0] == ("Alpha", "Acme X1", 2)
    assert sorted(got[1:], key=repr) == sorted(
        [("Alpha", "Borel 7", 1), ("Alpha", "Cirro 2", 1), ("Alpha", "De Novo 8", 1), ("Beta", "De Novo 8", 1),
         ("Beta", None, 1), (None, "", 1)], key=repr)
    top = [(r.airline_name, r.aircraft_model_text, r.rank) for r in
           reports.top_models_per_airline(snap).orderBy("airline_name", "rank").collect()]
    assert top == [("Alpha", "Acme X1", 1), ("Alpha", "Borel 7", 2), ("Alpha", "Cirro 2", 3), ("Beta", "De Novo 8", 1)]


def test_distance_order_and_values(golden):
    snap = reports.snapshot(golden, 1707476719852000)
    got = [(r.identification_id, r.distance_in_kms) for r in reports.live_flights_by_distance(snap).collect()]
    assert [g[0] for g in got] == ["f2", "f1", "f8", "f3", "f6", "f7"]
    d = dict(got)
    assert d["f1"] == 10007.5434 and d["f2"] == 20015.0868 and d["f3"] == 111.1949
    assert d["f6"] in (0.0, 0.0001) and d["f7"] is None


def test_answers(golden):
    snap = reports.snapshot(golden, 1707476719852000)
    assert reports.top_airline(snap).first().airline_name == "Alpha"
    assert reports.top_manufacturer(snap).first().manufacturer == "Acme"
    assert reports.longest_live_route(snap).first().identification_id == "f2"


def test_snapshot_keeps_one_run(golden):
    assert reports.snapshot(golden, 1707476719852000).where("identification_id = 'f9'").count() == 0
    assert reports.snapshot(golden, 1707476400000000).count() == 1


def test_snapshot_reports_default_run(golden):
    df = reports.snapshot_reports(golden)
    by = {r.report: 0 for r in df.collect()}
    assert set(by) == set(reports.REPORT_NAMES)


def test_coordinate_parsing(spark):
    df = spark.createDataFrame([(" 48.5 ",), ("",), ("NaN",), ("Infinity",), ("abc",), (None,), ("-0.25",)], "t string")
    got = [r[0] for r in df.select(parse_coordinate("t")).collect()]
    assert got == [48.5, None, None, None, None, None, -0.25]


def test_manufacturer_token(spark):
    df = spark.createDataFrame([("De Novo 8",), ("",), (" lead",), (None,), ("Solo",), ("Ébrard\t620",)], "m string")
    got = [r[0] for r in df.select(manufacturer_token("m")).collect()]
    assert got == ["De", "", "", None, "Solo", "Ébrard\t620"]


def test_distance_symmetric_and_bounded(spark):
    df = spark.createDataFrame([("10", "20", "-30", "140"), ("-89.9", "0", "89.9", "180")], "a string, b string, c string, d string")
    fwd = [r[0] for r in df.select(route_distance_km("a", "b", "c", "d")).collect()]
    back = [r[0] for r in df.select(route_distance_km("c", "d", "a", "b")).collect()]
    assert fwd == back and all(0 <= x <= 20015.0868 for x in fwd)


def test_tiles(spark):
    grid = ingest.tile_grid(spark).orderBy("tile_id").collect()
    assert len(grid) == 216
    assert grid[0].bounds == "-80,-90,-180,-150" and grid[-1].bounds == "90,80,150,180"
    df = spark.createDataFrame([(-90.0, -180.0), (0.0, 0.0), (90.0, 180.0), (None, 0.0), (91.0, 0.0), (float("nan"), 1.0)],
                               "lat double, lon double")
    assert [r[0] for r in df.select(tile_id("lat", "lon")).collect()] == [0, 114, 215, None, None, None]


def test_run_time_names(spark):
    df = spark.createDataFrame([(datetime(2024, 2, 9, 11, 5, 19, 852999),)], "ts timestamp")
    r = df.select(partition_path("ts"), run_file_name("ts"), parse_run_id(run_id("ts"))).first()
    assert r[0] == "tech_year=2024/tech_month=2/tech_day=9/tech_hour=11"
    assert r[1] == "flights_20240209110519852.json"
    assert r[2] == datetime(2024, 2, 9, 11, 5, 19, 852000)


# Invented raw records, including deliberately broken ones.
RAW = [
    (1, None, '{"identification": {"id": "f1"}, "status": {"live": true}, "airport": {"origin": {"position": {"latitude": 48.5}}}}'),
    (2, None, '{"owner": {"name": "x"}, "unknown": 1}'),
    (3, None, '{"airport": {"origin": {"position": {"altitude": "high"}}}}'),
    (4, None, "null"),
    (5, None, '{"level": "a", "trail": [{"lat": 1.0'),
    (6, "HTTPError: 404 Client Error", None),
    (7, None, "{}"),
    (8, None, '{"status": {"live": "yes"}}'),
]


def test_nested_schema_round_trips_names():
    names = []

    def walk(st, prefix):
        for f in st.fields:
            p = f"{prefix}_{f.name}" if prefix else f.name
            if isinstance(f.dataType, T.StructType):
                walk(f.dataType, p)
            else:
                names.append(p)

    walk(nested_payload_schema(), "")
    assert sorted(names) == sorted(FLIGHT_NAMES[:94])
