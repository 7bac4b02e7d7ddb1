"""Fetch-function ingestion agrees with ingestion from the stored tables."""

import os
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from airtraffic.operators import ingest
from airtraffic.sources import feed
from airtraffic.sources.tables import read_table


def test_fetched_listing_matches_table(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    run = duckdb.sql(f"select max(run_ts) from '{sf}/flight_listings.parquet'").fetchall()[0][0]
    by_tile = defaultdict(list)
    for bounds, fid, lat, lon in duckdb.sql(
        f"select bounds, flight_id, latitude, longitude from '{sf}/flight_listings.parquet' where run_ts = '{run}'"
    ).fetchall():
        by_tile[bounds].append({"flight_id": fid, "latitude": lat, "longitude": lon})

    # A stand-in for the live listing call, answering from stored rows.
    def fetch(bounds):
        return by_tile.get(bounds, [])

    fetched = feed.fetch_listings(ingest.tile_grid(spark), fetch, run.replace(tzinfo=None), parallelism=4)
    stored = read_table(spark, sf, "flight_listings").where(F.col("run_ts") == F.lit(run.replace(tzinfo=None)))
    a = sorted(tuple(r) for r in ingest.tile_scan(fetched).collect())
    b = sorted(tuple(r) for r in ingest.tile_scan(stored).collect())
    assert a == b and len(a) > 0


def test_fetched_details_keep_failures(spark, data_dir):
    sf = os.path.join(data_dir, "sf0.01")
    payloads = dict(duckdb.sql(
        f"select flight_id, any_value(payload) from '{sf}/detail_payloads.parquet' where payload is not null group by 1"
    ).fetchall())
    listed = read_table(spark, sf, "flight_listings").select("run_ts", "flight_id")

    # A stand-in for the live detail call; unknown flights raise as a failed lookup would.
    def fetch(flight_id):
        return payloads[flight_id]

    got = feed.fetch_details(listed, fetch, skippable=(KeyError,), parallelism=4).collect()
    n_listed = listed.distinct().count()
    assert len(got) == n_listed
    ok = [r for r in got if r.payload is not None]
    failed = [r for r in got if r.error is not None]
    assert len(ok) + len(failed) == n_listed
    assert all(r.payload == payloads[r.flight_id] for r in ok)
    assert all(r.error.startswith("KeyError") for r in failed)
