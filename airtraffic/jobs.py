"""Jobs over a folder of stored tables: each takes (spark, root) and returns a DataFrame.

``root`` holds the tables as ``<root>/<name>.parquet``: ``flights`` (the silver
table of earlier runs), ``flight_listings``, ``detail_payloads`` and
``bronze_files``. Jobs that write (bronze, silver, warehouse, gold, stream
outputs, state tables) write under a fresh folder inside the cluster's checkpoint
folder and return what they stored, read back. They never modify the input tables:
appends go to a writable part of the flights table whose history is the stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.runtime import hour_columns, pin_utc
from .operators import analytics, graph, histories, ingest, learning, nested, proximity, regions, reports, shaping, timetable
from .plans import maintenance, snapshot
from .sources import bronze, gold, silver, warehouse
from .sources.tables import read_table, table_path, work_dir
from .streaming import common, listings, lookups


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flights")


def _listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_listings")


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_payloads")


def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bronze_files")


# Reports -------------------------------------------------------------------------------


def live_flights_count_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.live_flights_count_by_airline(_flights(spark, root))


def flights_count_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    return reports.flights_count_by_manufacturer(_flights(spark, root))


def model_count_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.model_count_by_airline(_flights(spark, root))


def live_flights_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return reports.live_flights_by_distance(_flights(spark, root))


def top_models_per_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_models_per_airline(_flights(spark, root))


def top_airline(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_airline(_flights(spark, root))


def top_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_manufacturer(_flights(spark, root))


def longest_live_route(spark: SparkSession, root: str) -> DataFrame:
    return reports.longest_live_route(_flights(spark, root)).select(
        "identification_id", "created_at_ts", "airline_name", "airport_origin_code_iata",
        "airport_destination_code_iata", "distance_in_kms",
    )


def snapshot_reports(spark: SparkSession, root: str) -> DataFrame:
    return reports.snapshot_reports(_flights(spark, root))


# Column functions over whole tables --------------------------------------------------


def route_distance_km(spark: SparkSession, root: str) -> DataFrame:
    return analytics.route_distances(_flights(spark, root))


def manufacturer_token(spark: SparkSession, root: str) -> DataFrame:
    return analytics.manufacturer_tokens(_flights(spark, root))


def parse_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.parse_coordinates(_flights(spark, root))


def partition_path(spark: SparkSession, root: str) -> DataFrame:
    return analytics.run_partition_paths(_flights(spark, root))


def run_file_name(spark: SparkSession, root: str) -> DataFrame:
    runs = (
        _flights(spark, root).select(F.col("created_at_ts").alias("run_ts"))
        .unionByName(_files(spark, root).select("run_ts"))
    )
    return analytics.run_file_names(runs)


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.run_time_parts(_lookups(spark, root))


def stamp_run(spark: SparkSession, root: str) -> DataFrame:
    rows = shaping.distinct_lookups(_lookups(spark, root)).select("lookup_id", "run_ts")
    return shaping.stamp_run(rows, "run_ts").select("lookup_id", *hour_columns("run_ts").keys(), "created_at_ts")


# Analytics over flights ---------------------------------------------------------------


def airline_counts_per_run(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airline_counts_per_run(_flights(spark, root))


def hourly_live_trend(spark: SparkSession, root: str) -> DataFrame:
    return analytics.hourly_live_trend(_flights(spark, root))


def route_catalog(spark: SparkSession, root: str) -> DataFrame:
    return analytics.route_catalog(_flights(spark, root))


def busiest_routes_per_run(spark: SparkSession, root: str) -> DataFrame:
    return analytics.busiest_routes_per_run(_flights(spark, root))


def airport_departures_daily(spark: SparkSession, root: str) -> DataFrame:
    return analytics.airport_departures_daily(_flights(spark, root))


def delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.delay_by_airline(_flights(spark, root))


def fleet_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.fleet_by_airline(_flights(spark, root))


def aircraft_utilisation(spark: SparkSession, root: str) -> DataFrame:
    return analytics.aircraft_utilisation(_flights(spark, root))


def run_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.run_row_counts(_flights(spark, root))


def approx_distinct_flights_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_flights_by_airline(_flights(spark, root))


def approx_distance_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distance_quantiles(_flights(spark, root))


def trail_points_explode(spark: SparkSession, root: str) -> DataFrame:
    return nested.trail_points(_flights(spark, root))


def trail_flown_distance(spark: SparkSession, root: str) -> DataFrame:
    return nested.trail_flown_distance(_flights(spark, root))


def flight_history_explode(spark: SparkSession, root: str) -> DataFrame:
    return nested.flight_history(_flights(spark, root))


# Histories of flights and aircraft ------------------------------------------------------


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    return histories.flight_tracks(_flights(spark, root))


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    return histories.aircraft_rotations(_flights(spark, root))


def position_at_lookup(spark: SparkSession, root: str) -> DataFrame:
    return histories.position_at_lookup(_lookups(spark, root), _listings(spark, root))


def overlapping_aircraft_use(spark: SparkSession, root: str) -> DataFrame:
    return histories.overlapping_aircraft_use(_flights(spark, root))


def flight_change_log(spark: SparkSession, root: str) -> DataFrame:
    return histories.flight_change_log(_flights(spark, root))


def peak_airborne(spark: SparkSession, root: str) -> DataFrame:
    return timetable.peak_airborne(histories.flight_facts(_flights(spark, root)))


def earliest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return timetable.earliest_arrivals(histories.flight_facts(_flights(spark, root)))


def flight_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the fact table, one row per flight, into a new warehouse table."""
    base = work_dir(spark, "facts")
    return warehouse.store_table(histories.flight_facts(_flights(spark, root)), "flight_facts_" + base.rsplit("-", 1)[-1], base)


def warehouse_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Load the master data of airlines, aircraft models and airports into a new warehouse table each, from one scan."""
    base = work_dir(spark, "dimensions")
    found = histories.master_data(_flights(spark, root)).checkpoint()
    tables = [
        warehouse.store_table(found.where(F.col("dimension") == d), f"{d}s_{base.rsplit('-', 1)[-1]}", f"{base}/{d}")
        for d in ("airline", "aircraft_model", "airport")
    ]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


# Route network ------------------------------------------------------------------------


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    fl = _flights(spark, root)
    return graph.connected_components(graph.route_nodes(fl), graph.route_edges(fl))


def airport_hub_rank(spark: SparkSession, root: str) -> DataFrame:
    fl = _flights(spark, root)
    return graph.pagerank(graph.route_nodes(fl), graph.route_edges(fl))


def airport_hop_distance(spark: SparkSession, root: str) -> DataFrame:
    fl = _flights(spark, root)
    return graph.hop_distance(graph.busiest_origin(fl), graph.route_edges(fl))


# Models -------------------------------------------------------------------------------


def delay_regression(spark: SparkSession, root: str) -> DataFrame:
    summary, _ = learning.delay_regression(_flights(spark, root))
    return summary


def airport_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.airport_clusters(_flights(spark, root))


def airport_regions_traffic(spark: SparkSession, root: str) -> DataFrame:
    return regions.airport_regions_traffic(_flights(spark, root))


def eta_prediction(spark: SparkSession, root: str) -> DataFrame:
    return learning.eta_predictions(_flights(spark, root))


def eta_error_by_airline(spark: SparkSession, root: str) -> DataFrame:
    return learning.eta_error_by_airline(learning.eta_predictions(_flights(spark, root)))


# Listings and lookups -----------------------------------------------------------------


def tile_grid(spark: SparkSession, root: str) -> DataFrame:
    """The listing tiles. The grid follows from its parameters alone; the listing
    table's bounds use the same text format, so a listing row's tile is the one
    with equal bounds."""
    pin_utc(spark)
    return ingest.tile_grid(spark)


def tile_scan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tile_scan(_listings(spark, root))


def cap_flights(spark: SparkSession, root: str) -> DataFrame:
    return ingest.cap_flights(ingest.tile_scan(_listings(spark, root)), 50)


def detail_lookup(spark: SparkSession, root: str) -> DataFrame:
    return ingest.detail_lookup(_listings(spark, root), _lookups(spark, root))


def listing_lookup_reconcile(spark: SparkSession, root: str) -> DataFrame:
    return ingest.listing_lookup_reconcile(_listings(spark, root), _lookups(spark, root))


def stale_positions(spark: SparkSession, root: str) -> DataFrame:
    return ingest.stale_positions(_listings(spark, root))


def lookup_latency(spark: SparkSession, root: str) -> DataFrame:
    return ingest.lookup_latency(_lookups(spark, root))


def nearest_traffic(spark: SparkSession, root: str) -> DataFrame:
    return proximity.nearest_traffic(_listings(spark, root))


def tile_density(spark: SparkSession, root: str) -> DataFrame:
    return ingest.tile_density(_listings(spark, root))


def skip_failed_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Classify every lookup; the rejected ones are stored apart with their reason."""
    out = work_dir(spark, "lookups")
    c = shaping.classify_lookups(shaping.distinct_lookups(_lookups(spark, root)))
    shaping.rejected_rows(c, ["lookup_id", "run_ts", "flight_id", "error", "payload"]).write.parquet(out)
    return c.select("lookup_id", "run_ts", "flight_id", "accepted", "reason")


def payload_validation_report(spark: SparkSession, root: str) -> DataFrame:
    c = shaping.classify_lookups(shaping.distinct_lookups(_lookups(spark, root)))
    return c.select("run_ts", F.coalesce("reason", F.lit("ok")).alias("reason")).groupBy("run_ts", "reason").agg(
        F.count(F.lit(1)).alias("lookups")
    )


def flatten_nested(spark: SparkSession, root: str) -> DataFrame:
    """Flatten raw records of any shape: their schema is inferred by Spark's JSON
    reader over the valid object payloads, then every leaf becomes a column."""
    out = work_dir(spark, "records")
    objs = shaping.distinct_lookups(_lookups(spark, root)).where(shaping.is_json_object(F.col("payload")))
    lines = objs.select(
        F.concat(
            F.lit('{"lookup_id":'), F.col("lookup_id").cast("string"), F.lit(',"record":'),
            F.regexp_replace("payload", "[\\r\\n]+", " "), F.lit("}"),
        ).alias("value")
    )
    lines.write.text(out)
    records = spark.read.json(out)
    return shaping.flatten_struct(records, "record")


def schema_drift_keys(spark: SparkSession, root: str) -> DataFrame:
    return nested.schema_drift_keys(shaping.distinct_lookups(_lookups(spark, root)))


# Layers -------------------------------------------------------------------------------


def bronze_write(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "bronze")
    bronze.write_bronze(_lookups(spark, root), out)
    return bronze.read_bronze(spark, out)


def bronze_read(spark: SparkSession, root: str) -> DataFrame:
    return bronze.bronze_read_report(_files(spark, root))


def silver_write(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "silver")
    silver.write_silver(_flights(spark, root), out)
    return silver.read_silver(spark, out).groupBy("tech_year", "tech_month", "tech_day", "tech_hour").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def silver_hour_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every run of the latest hour, read with partition pruning."""
    from .functions.runs import hour_predicate, latest_micros

    fl = _flights(spark, root)
    micros = latest_micros(fl, "created_at_ts")
    return fl.where(hour_predicate(micros)).groupBy("created_at_ts").agg(F.count(F.lit(1)).alias("row_count"))


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every hour of flights into a new warehouse table, then every hour again.

    A run never spans two hours, so one load over all hours adds what loading the
    hours one by one would; the second pass finds every run present and adds nothing.
    """
    base = work_dir(spark, "warehouse")
    name = "flights_wh_" + base.rsplit("-", 1)[-1]
    fl = _flights(spark, root)
    every_hour = F.col("tech_hour").isNotNull()
    for _ in range(2):
        warehouse.load_hours(fl, spark, name, every_hour, base)
    return spark.table(name).groupBy("created_at_ts", "tech_year", "tech_month", "tech_day", "tech_hour").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def gold_csv_write(spark: SparkSession, root: str) -> DataFrame:
    from .functions.runs import hour_folder, run_id_text

    out = work_dir(spark, "gold")
    micros, frames = reports.snapshot_report_frames(_flights(spark, root))
    return gold.write_gold(spark, frames, out, hour_folder(micros), run_id_text(micros))


def _layout(base: str) -> snapshot.RunLayout:
    return snapshot.RunLayout(bronze=f"{base}/bronze", rejected=f"{base}/rejected", gold=f"{base}/gold")


def etl_run(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "etl")
    table = silver.SilverTable(spark, f"{base}/flights", history=[table_path(root, "flights")])
    return snapshot.etl_run(spark, _listings(spark, root), _lookups(spark, root), table, _layout(base))


def elt_run(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "elt")
    table = silver.SilverTable(spark, f"{base}/flights", history=[table_path(root, "flights")])
    name = "flights_elt_" + base.rsplit("-", 1)[-1]
    return snapshot.elt_run(
        spark, _listings(spark, root), _lookups(spark, root), table, _layout(base), name, f"{base}/warehouse"
    )


def hour_backfill(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "backfill")
    table = silver.SilverTable(spark, f"{base}/flights", history=[table_path(root, "flights")])
    return maintenance.hour_backfill(spark, _files(spark, root), table, f"{base}/quarantine")


def current_flights_merge(spark: SparkSession, root: str, runs_per_merge: int = 30) -> DataFrame:
    """Merge every run into a fresh state table, then merge the last runs again (no change)."""
    state = maintenance.CurrentFlights(spark, work_dir(spark, "current"))
    fl = _flights(spark, root)
    maintenance.merge_runs_in_order(fl, state, runs_per_merge)
    state.merge(fl)
    return state.state().select(*maintenance.STATE_COLUMNS)


# Streams ------------------------------------------------------------------------------


def _drain_twice(start) -> None:
    """Consume all input, then restart from the checkpoint, which finds nothing new."""
    common.drain(start)
    common.drain(start)


def bronze_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "bronze-stream")
    src = table_path(root, "detail_payloads")
    _drain_twice(lambda: lookups.land_raw(common.table_stream(spark, src), f"{base}/out", f"{base}/ck"))
    return lookups.read_landed(spark, f"{base}/out").select(
        "lookup_id", "run_ts", "flight_id", "fetched_at", "http_status", "error", "payload"
    )


def stream_lookup_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "alerts")
    src = table_path(root, "detail_payloads")
    _drain_twice(lambda: lookups.lookup_alerts(common.table_stream(spark, src), f"{base}/out", f"{base}/ck"))
    return spark.read.parquet(f"{base}/out")


def stream_airline_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "live-hourly")
    src = table_path(root, "detail_payloads")
    _drain_twice(lambda: lookups.live_lookups_by_hour(common.table_stream(spark, src), f"{base}/ck"))
    return lookups.hourly_live_counts(spark, f"{base}/ck")


def stream_flight_state(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "flight-state")
    src = table_path(root, "detail_payloads")
    _drain_twice(lambda: lookups.flight_state(common.table_stream(spark, src), f"{base}/state", f"{base}/ck"))
    return lookups.read_flight_state(spark, f"{base}/state")


def stream_silver_incremental(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "silver-stream")
    src = table_path(root, "detail_payloads")
    held = _flights(spark, root).select("created_at_ts").distinct()
    held = held.checkpoint(eager=True)
    _drain_twice(lambda: lookups.silver_stream(common.table_stream(spark, src), held, f"{base}/flights", f"{base}/ck"))
    _drain_twice(lambda: lookups.rejected_stream(common.table_stream(spark, src), f"{base}/rejected", f"{base}/ck-rej"))
    return lookups.appended_per_run(spark, f"{base}/flights")


def stream_tile_density_sliding(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "tile-sliding")
    src = table_path(root, "flight_listings")
    _drain_twice(lambda: listings.tile_window_members(common.table_stream(spark, src), f"{base}/out", f"{base}/ck"))
    return listings.tile_density_sliding(spark, f"{base}/out")


def stream_flight_sessions(spark: SparkSession, root: str) -> DataFrame:
    base = work_dir(spark, "sessions")
    src = table_path(root, "flight_listings")
    _drain_twice(lambda: listings.track_sessions(common.table_stream(spark, src), f"{base}/ck"))
    return listings.flight_sessions(spark, f"{base}/ck")

