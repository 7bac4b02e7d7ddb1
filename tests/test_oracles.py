"""Each query against reference SQL run by DuckDB over the same stored tables."""

import pytest

from airtraffic import jobs
from airtraffic.operators import analytics, ingest, reports

from .oracle import compare, duck

CASES = [
    ("live_flights_count_by_airline", reports.LIVE_FLIGHTS_COUNT_BY_AIRLINE_SQL, True),
    ("flights_count_by_manufacturer", reports.FLIGHTS_COUNT_BY_MANUFACTURER_SQL, True),
    ("model_count_by_airline", reports.MODEL_COUNT_BY_AIRLINE_SQL, True),
    ("top_models_per_airline", reports.TOP_MODELS_PER_AIRLINE_SQL, False),
    ("top_airline", reports.TOP_AIRLINE_SQL, True),
    ("top_manufacturer", reports.TOP_MANUFACTURER_SQL, True),
    ("route_distance_km", analytics.ROUTE_DISTANCE_KM_SQL, False),
    ("parse_coordinates", analytics.PARSE_COORDINATES_SQL, False),
    ("manufacturer_token", analytics.MANUFACTURER_TOKEN_SQL, False),
    ("hourly_live_trend", analytics.HOURLY_LIVE_TREND_SQL, False),
    ("route_catalog", analytics.ROUTE_CATALOG_SQL, False),
    ("busiest_routes_per_run", analytics.BUSIEST_ROUTES_PER_RUN_SQL, False),
    ("airport_departures_daily", analytics.AIRPORT_DEPARTURES_DAILY_SQL, False),
    ("delay_by_airline", analytics.DELAY_BY_AIRLINE_SQL, False),
    ("fleet_by_airline", analytics.FLEET_BY_AIRLINE_SQL, False),
    ("aircraft_utilisation", analytics.AIRCRAFT_UTILISATION_SQL, False),
    ("run_row_counts", analytics.RUN_ROW_COUNTS_SQL, False),
    ("airline_counts_per_run", analytics.AIRLINE_COUNTS_PER_RUN_SQL, False),
    ("partition_path", analytics.PARTITION_PATH_SQL, False),
    ("tile_scan", ingest.TILE_SCAN_SQL, False),
    ("tile_density", ingest.TILE_DENSITY_SQL, False),
    ("cap_flights", ingest.CAP_FLIGHTS_SQL, False),
    ("detail_lookup", ingest.DETAIL_LOOKUP_SQL, False),
    ("listing_lookup_reconcile", ingest.LISTING_LOOKUP_RECONCILE_SQL, False),
    ("stale_positions", ingest.STALE_POSITIONS_SQL, False),
    ("lookup_latency", ingest.LOOKUP_LATENCY_SQL, False),
    ("time_parts", ingest.TIME_PARTS_SQL, False),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    import os

    d = os.path.join(data_dir, request.param)
    return d, duck(d)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, scale, name, sql, ordered):
    sf_dir, con = scale
    compare(getattr(jobs, name)(spark, sf_dir), con, sql, ordered=ordered)
