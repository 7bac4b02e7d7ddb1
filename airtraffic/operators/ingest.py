"""Listing and lookup operators: tiles, per-tile listings, the cap, and lookup matching.

A run lists the flights of every map tile, then looks up each listed flight's
detail record. Here both arrive as tables (``flight_listings`` and
``detail_payloads``) and every step is an aggregation or a join on
(run_ts, flight_id), the natural key of a listed flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.geo import LAT_STEP, LON_STEP, tile_id
from .quantiles import nearest_rank_quantiles, quantile_columns


def tile_grid(spark: SparkSession, lat_step: int = LAT_STEP, lon_step: int = LON_STEP) -> DataFrame:
    """The grid of listing tiles, south to north, then west to east.

    tile_id = band * columns + column; bounds is 'north,south,west,east'. The grid
    has (180 / lat_step) * (360 / lon_step) rows, a size fixed by its parameters.
    """
    n_lat, n_lon = 180 // lat_step, 360 // lon_step
    ids = spark.range(n_lat * n_lon).select(F.col("id").cast("int").alias("tile_id"))
    south = F.lit(-90) + (F.col("tile_id") / n_lon).cast("int") * lat_step
    west = F.lit(-180) + (F.col("tile_id") % n_lon) * lon_step
    grid = ids.select(
        "tile_id",
        (south + lat_step).cast("int").alias("north"),
        south.cast("int").alias("south"),
        west.cast("int").alias("west"),
        (west + lon_step).cast("int").alias("east"),
    )
    return grid.withColumn("bounds", F.concat_ws(",", "north", "south", "west", "east"))


def tile_scan(listings: DataFrame) -> DataFrame:
    """Each listed flight once per run, in the tile of its own position.

    Rows without a valid position have no tile and are left out. A flight listed by
    several tiles keeps its lowest tile, then smallest latitude, then longitude,
    picked by a map-side-combined ``min`` over a struct.
    """
    tiled = listings.select(
        "run_ts", "flight_id", tile_id("latitude", "longitude").alias("tile_id"), "latitude", "longitude"
    ).where(F.col("tile_id").isNotNull())
    best = tiled.groupBy("run_ts", "flight_id").agg(
        F.min(F.struct("tile_id", "latitude", "longitude")).alias("b")
    )
    return best.select("run_ts", "flight_id", "b.tile_id", "b.latitude", "b.longitude")


def cap_flights(scanned: DataFrame, n: int = 50) -> DataFrame:
    """The first n listed flights of each run in tile order, then flight id, with position 1..n.

    ``row_number() <= n`` is planned as a per-run group limit before the shuffle,
    so each task forwards at most n rows per run.
    """
    w = Window.partitionBy("run_ts").orderBy("tile_id", "flight_id")
    return (
        scanned.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= n)
        .select("run_ts", "flight_id", "tile_id", F.col("position").cast("int"))
    )


def listed_flights(listings: DataFrame) -> DataFrame:
    """Distinct (run_ts, flight_id): a flight listed by two tiles counts once."""
    return listings.select("run_ts", "flight_id").distinct()


def chosen_lookup(lookups: DataFrame) -> DataFrame:
    """Per (run_ts, flight_id), the lookup that counts.

    A delivered payload wins over failures; then the latest fetched_at, then the
    largest lookup_id. Repeated deliveries are equal, so they cannot change the pick.
    """
    key = F.struct(
        F.col("payload").isNotNull().alias("has_payload"),
        F.col("fetched_at").alias("fetched_at"),
        F.col("lookup_id").alias("lookup_id"),
        F.col("error").alias("error"),
        F.col("payload").alias("payload"),
    )
    return lookups.groupBy("run_ts", "flight_id").agg(F.max(key).alias("c"))


def detail_lookup(listings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every listed flight of every run with its lookup: status 'ok', 'failed' or 'missing'.

    Both sides are aggregated on (run_ts, flight_id) first, so the join reuses that
    partitioning and lookups of flights never listed fall away.
    """
    chosen = chosen_lookup(lookups)
    joined = listed_flights(listings).join(chosen, ["run_ts", "flight_id"], "left")
    status = (
        F.when(F.col("c").isNull(), F.lit("missing"))
        .when(F.col("c.has_payload"), F.lit("ok"))
        .otherwise(F.lit("failed"))
    )
    return joined.select(
        "run_ts",
        "flight_id",
        F.col("c.lookup_id").alias("lookup_id"),
        status.alias("status"),
        F.col("c.error").alias("error"),
        F.col("c.payload").alias("payload"),
    )


def listing_lookup_reconcile(listings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per run: listed, ok, failed, missing, unlisted, deliveries and repeats.

    ok + failed + missing = listed. Lookups match listings on run_ts and flight_id.
    """
    listed = listed_flights(listings).withColumn("listed", F.lit(True))
    per_flight = lookups.groupBy("run_ts", "flight_id").agg(
        F.max(F.col("payload").isNotNull()).alias("has_ok")
    )
    both = listed.join(per_flight, ["run_ts", "flight_id"], "full_outer")
    is_listed = F.coalesce(F.col("listed"), F.lit(False))
    looked = F.col("has_ok").isNotNull()
    flights = both.groupBy("run_ts").agg(
        F.count(F.when(is_listed, 1)).alias("listed"),
        F.count(F.when(is_listed & looked & F.col("has_ok"), 1)).alias("ok"),
        F.count(F.when(is_listed & looked & ~F.col("has_ok"), 1)).alias("failed"),
        F.count(F.when(is_listed & ~looked, 1)).alias("missing"),
        F.count(F.when(~is_listed & looked, 1)).alias("unlisted"),
    )
    deliveries = lookups.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("deliveries"),
        (F.count(F.lit(1)) - F.count_distinct("lookup_id")).alias("repeats"),
    )
    out = flights.join(deliveries, "run_ts", "full_outer")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_ts",
        *[F.coalesce(F.col(c), zero).alias(c) for c in
          ("listed", "ok", "failed", "missing", "unlisted", "deliveries", "repeats")],
    )


def stale_positions(listings: DataFrame, limit_s: int = 300) -> DataFrame:
    """Listed flights whose position fix is more than ``limit_s`` older than the run.

    age_s = run time in whole epoch seconds minus position_time, largest per flight
    and run; rows without a position time are ignored.
    """
    aged = listings.where(F.col("position_time").isNotNull()).select(
        "run_ts", "flight_id", (F.unix_seconds("run_ts") - F.col("position_time")).alias("age_s")
    )
    return (
        aged.groupBy("run_ts", "flight_id")
        .agg(F.max("age_s").cast("bigint").alias("age_s"))
        .where(F.col("age_s") > limit_s)
    )


def lookup_latency(lookups: DataFrame, late_after_s: float = 7200.0) -> DataFrame:
    """Per run: lookups, nearest-rank p50 and p95 latency, max latency, and late lookups.

    Latency is fetched_at minus run_ts in seconds with microseconds kept. Each
    lookup_id counts once. The percentiles are exact without sorting a run in one
    task (:func:`airtraffic.operators.quantiles.nearest_rank_quantiles`).
    """
    lat = lookups.dropDuplicates(["lookup_id"]).select(
        "run_ts",
        ((F.unix_micros("fetched_at") - F.unix_micros("run_ts")) / F.lit(1e6)).alias("latency_s"),
    )
    totals = lat.groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("lookups"),
        F.max("latency_s").alias("max_s"),
        F.count(F.when(F.col("latency_s") > late_after_s, 1)).alias("late"),
    )
    q = quantile_columns(
        nearest_rank_quantiles(lat, ["run_ts"], "latency_s", [0.5, 0.95]), ["run_ts"], {0.5: "p50_s", 0.95: "p95_s"}
    )
    return totals.join(q.drop("n"), "run_ts", "left").select("run_ts", "lookups", "p50_s", "p95_s", "max_s", "late")


def tile_density(listings: DataFrame) -> DataFrame:
    """Airborne flights per (run, tile): each flight once per run, in its lowest tile."""
    airborne = listings.where(F.col("on_ground") == 0).select(
        "run_ts", "flight_id", tile_id("latitude", "longitude").alias("tile_id")
    )
    lowest = (
        airborne.where(F.col("tile_id").isNotNull())
        .groupBy("run_ts", "flight_id")
        .agg(F.min("tile_id").alias("tile_id"))
    )
    return lowest.groupBy("run_ts", "tile_id").agg(F.count(F.lit(1)).alias("flights"))


# Reference SQL over tables named ``flight_listings`` and ``detail_payloads``.

_TILE_SQL = """CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  THEN CAST(least(floor((latitude + 90) / 10), 17) * 12 + least(floor((longitude + 180) / 30), 11) AS INTEGER) END"""

TILE_SCAN_SQL = f"""
SELECT run_ts, flight_id, arg_min(tile_id, (tile_id, latitude, longitude)) AS tile_id,
       arg_min(latitude, (tile_id, latitude, longitude)) AS latitude,
       arg_min(longitude, (tile_id, latitude, longitude)) AS longitude
FROM (SELECT run_ts, flight_id, latitude, longitude, {_TILE_SQL} AS tile_id FROM flight_listings) t
WHERE tile_id IS NOT NULL
GROUP BY ALL
"""

TILE_DENSITY_SQL = f"""
SELECT run_ts, tile_id, count(*) AS flights FROM (
  SELECT run_ts, flight_id, min(tile_id) AS tile_id
  FROM (SELECT run_ts, flight_id, {_TILE_SQL} AS tile_id FROM flight_listings WHERE on_ground = 0) t
  WHERE tile_id IS NOT NULL GROUP BY ALL
) f GROUP BY ALL
"""

CAP_FLIGHTS_SQL = f"""
SELECT run_ts, flight_id, tile_id, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY tile_id, flight_id) AS position
  FROM ({TILE_SCAN_SQL}) s
) r WHERE position <= 50
"""

DETAIL_LOOKUP_SQL = """
WITH l AS (SELECT DISTINCT run_ts, flight_id FROM flight_listings),
d AS (SELECT DISTINCT * FROM detail_payloads),
c AS (
  SELECT run_ts, flight_id,
         arg_max(lookup_id, (payload IS NOT NULL, fetched_at, lookup_id)) AS lookup_id,
         arg_max(error, (payload IS NOT NULL, fetched_at, lookup_id)) AS error,
         arg_max(payload, (payload IS NOT NULL, fetched_at, lookup_id)) AS payload,
         bool_or(payload IS NOT NULL) AS ok
  FROM d GROUP BY ALL
)
SELECT l.run_ts, l.flight_id, c.lookup_id,
       CASE WHEN c.lookup_id IS NULL THEN 'missing' WHEN c.ok THEN 'ok' ELSE 'failed' END AS status,
       c.error, c.payload
FROM l LEFT JOIN c ON c.run_ts = l.run_ts AND c.flight_id = l.flight_id
"""

LISTING_LOOKUP_RECONCILE_SQL = """
WITH l AS (SELECT DISTINCT run_ts, flight_id FROM flight_listings),
p AS (SELECT run_ts, flight_id, bool_or(payload IS NOT NULL) AS ok FROM detail_payloads GROUP BY ALL),
j AS (SELECT coalesce(l.run_ts, p.run_ts) AS run_ts, l.flight_id IS NOT NULL AS listed, p.ok
      FROM l FULL OUTER JOIN p ON l.run_ts = p.run_ts AND l.flight_id = p.flight_id),
f AS (SELECT run_ts, count(*) FILTER (WHERE listed) AS listed,
             count(*) FILTER (WHERE listed AND ok) AS ok,
             count(*) FILTER (WHERE listed AND NOT ok) AS failed,
             count(*) FILTER (WHERE listed AND ok IS NULL) AS missing,
             count(*) FILTER (WHERE NOT listed) AS unlisted
      FROM j GROUP BY ALL),
d AS (SELECT run_ts, count(*) AS deliveries, count(*) - count(DISTINCT lookup_id) AS repeats
      FROM detail_payloads GROUP BY ALL)
SELECT coalesce(f.run_ts, d.run_ts) AS run_ts, coalesce(listed, 0) AS listed, coalesce(ok, 0) AS ok,
       coalesce(failed, 0) AS failed, coalesce(missing, 0) AS missing, coalesce(unlisted, 0) AS unlisted,
       coalesce(deliveries, 0) AS deliveries, coalesce(repeats, 0) AS repeats
FROM f FULL OUTER JOIN d ON f.run_ts = d.run_ts
"""

STALE_POSITIONS_SQL = """
SELECT run_ts, flight_id, max(CAST(floor(epoch(run_ts)) AS BIGINT) - position_time) AS age_s
FROM flight_listings WHERE position_time IS NOT NULL
GROUP BY ALL HAVING max(CAST(floor(epoch(run_ts)) AS BIGINT) - position_time) > 300
"""

LOOKUP_LATENCY_SQL = """
WITH d AS (
  SELECT DISTINCT lookup_id, run_ts, (epoch_us(fetched_at) - epoch_us(run_ts)) / 1e6 AS latency_s FROM detail_payloads
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_ts ORDER BY latency_s) AS rn, count(*) OVER (PARTITION BY run_ts) AS n
  FROM d
)
SELECT run_ts, count(*) AS lookups,
       min(latency_s) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50_s,
       min(latency_s) FILTER (WHERE rn >= ceil(0.95 * n)) AS p95_s,
       max(latency_s) AS max_s, count(*) FILTER (WHERE latency_s > 7200) AS late
FROM r GROUP BY ALL
"""

TIME_PARTS_SQL = """
SELECT DISTINCT run_ts, year(run_ts) AS year, month(run_ts) AS month, day(run_ts) AS day, hour(run_ts) AS hour
FROM detail_payloads
"""
