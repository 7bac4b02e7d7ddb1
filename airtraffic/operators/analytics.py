"""Analytics over the flights table: runs, hours, routes, airports, airlines and aircraft.

Every operator is a grouped aggregation with map-side partial combining, so a key
that holds a large share of the rows (one airline carries about a tenth of all
flights) is reduced inside each task before the shuffle. Distinct counts are
planned by Spark as two aggregation levels keyed first on (key, value), which
spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import parse_coordinate, route_distance_km
from ..functions.runtime import partition_path, run_file_name, run_id, time_parts, truncate_to_millis
from ..functions.text import manufacturer_token, whole_seconds
from ..model import HOUR_COLUMNS
from .reports import live


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _routes(flights: DataFrame) -> DataFrame:
    """Rows with both airport codes known, with the codes as origin_iata/destination_iata."""
    return flights.where(_known("airport_origin_code_iata") & _known("airport_destination_code_iata")).withColumns(
        {
            "origin_iata": F.col("airport_origin_code_iata"),
            "destination_iata": F.col("airport_destination_code_iata"),
        }
    )


def run_sequence(flights: DataFrame) -> DataFrame:
    """Distinct runs with the run before each (NULL for the first).

    The window has no partition key, but it runs over distinct run times, one row
    per snapshot, not over flights rows.
    """
    runs = flights.select("created_at_ts").distinct()
    return runs.withColumn("prev_ts", F.lag("created_at_ts").over(Window.orderBy("created_at_ts")))


def airline_counts_per_run(flights: DataFrame) -> DataFrame:
    """Live rows per (run, airline) with the same airline's count in the previous run."""
    counts = live(flights).groupBy("created_at_ts", "airline_name").agg(F.count(F.lit(1)).alias("live_count"))
    cur = counts.join(run_sequence(flights), "created_at_ts")
    prev = counts.select(
        F.col("created_at_ts").alias("p_ts"), F.col("airline_name").alias("p_name"), F.col("live_count").alias("p_count")
    )
    joined = cur.join(
        prev, (cur.prev_ts == prev.p_ts) & cur.airline_name.eqNullSafe(prev.p_name), "left"
    )
    prev_count = F.when(F.col("prev_ts").isNotNull(), F.coalesce("p_count", F.lit(0)))
    return joined.select(
        "created_at_ts", "airline_name", "live_count", prev_count.cast("bigint").alias("prev_live_count")
    )


def hourly_live_trend(flights: DataFrame) -> DataFrame:
    """Per hour partition: runs, rows, live rows and distinct live flights."""
    is_live = F.coalesce(F.col("status_live"), F.lit(False))
    return flights.groupBy(*HOUR_COLUMNS).agg(
        F.count_distinct("created_at_ts").alias("runs"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(is_live, 1)).alias("live_rows"),
        F.count_distinct(F.when(is_live, F.col("identification_id"))).alias("live_flights"),
    )


def route_catalog(flights: DataFrame) -> DataFrame:
    """Every directed route: rows, distinct flights and the largest known distance."""
    return (
        _routes(flights)
        .withColumn("d", route_distance_km())
        .groupBy("origin_iata", "destination_iata")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("identification_id").alias("flights"),
            F.max("d").alias("distance_km"),
        )
    )


def busiest_routes_per_run(flights: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the most live rows in each run, ranked 1..k."""
    counts = live(_routes(flights)).groupBy("created_at_ts", "origin_iata", "destination_iata").count()
    w = Window.partitionBy("created_at_ts").orderBy(F.desc("count"), "origin_iata", "destination_iata")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("created_at_ts", F.col("rank").cast("int"), "origin_iata", "destination_iata", "count")
    )


def airport_departures_daily(flights: DataFrame) -> DataFrame:
    """Distinct flights and rows leaving each airport per UTC day of the run."""
    return (
        flights.where(_known("airport_origin_code_iata"))
        .select(
            F.col("airport_origin_code_iata").alias("origin_iata"),
            F.to_date("created_at_ts").alias("day"),
            "identification_id",
        )
        .groupBy("origin_iata", "day")
        .agg(F.count_distinct("identification_id").alias("flights"), F.count(F.lit(1)).alias("row_count"))
    )


def delay_by_airline(flights: DataFrame, late_after_s: int = 900) -> DataFrame:
    """Per airline: flights, mean and max reported delay, and the share later than 15 minutes.

    Each (airline, flight) contributes the delay of its latest run, the largest if
    that run reports several.
    """
    rows = flights.select(
        "airline_code_icao", "identification_id", "created_at_ts",
        whole_seconds("time_historical_delay").alias("delay"),
    ).where(
        F.col("airline_code_icao").isNotNull() & F.col("identification_id").isNotNull() & F.col("delay").isNotNull()
    )
    latest = rows.groupBy("airline_code_icao", "identification_id").agg(
        F.max(F.struct("created_at_ts", "delay")).getField("delay").alias("delay")
    )
    return latest.groupBy("airline_code_icao").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("delay").cast("double")).alias("avg_delay_s"),
        F.max("delay").cast("bigint").alias("max_delay_s"),
        F.avg(F.when(F.col("delay") > late_after_s, 1.0).otherwise(0.0)).alias("late_share"),
    )


def fleet_by_airline(flights: DataFrame) -> DataFrame:
    """Distinct aircraft and flights per (airline, model)."""
    return (
        flights.where(F.col("airline_code_icao").isNotNull() & F.col("aircraft_model_text").isNotNull())
        .groupBy("airline_code_icao", "aircraft_model_text")
        .agg(
            F.count_distinct("aircraft_registration").alias("aircraft"),
            F.count_distinct("identification_id").alias("flights"),
        )
    )


def aircraft_utilisation(flights: DataFrame) -> DataFrame:
    """Per aircraft: distinct flights, runs seen in and airlines, with first and last sighting."""
    return (
        flights.where(F.col("aircraft_registration").isNotNull())
        .groupBy("aircraft_registration")
        .agg(
            F.count_distinct("identification_id").alias("flights"),
            F.count_distinct("created_at_ts").alias("runs"),
            F.count_distinct("airline_code_icao").alias("airlines"),
            F.min("created_at_ts").alias("first_seen_ts"),
            F.max("created_at_ts").alias("last_seen_ts"),
        )
    )


def run_row_counts(flights: DataFrame) -> DataFrame:
    """Per run: rows it added, its live rows, and the table's size after it."""
    per_run = flights.groupBy("created_at_ts").agg(
        F.count(F.lit(1)).alias("rows_added"),
        F.count(F.when(F.col("status_live"), 1)).alias("live_rows"),
    )
    w = Window.orderBy("created_at_ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_run.withColumn("table_total", F.sum("rows_added").over(w).cast("bigint"))


def approx_distinct_flights_by_airline(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct flights per airline estimated with HyperLogLog++ (relative sd ``rsd``)."""
    return flights.groupBy("airline_name").agg(
        F.approx_count_distinct("identification_id", rsd).cast("bigint").alias("flights")
    )


def approx_distance_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile route distance of live rows per airline.

    ``percentile_approx`` merges mergeable sketches across tasks; rank error is
    about 1/accuracy of each airline's row count.
    """
    rows = live(flights).where(F.col("airline_name").isNotNull()).withColumn("d", route_distance_km())
    q = rows.where(F.col("d").isNotNull()).groupBy("airline_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("airline_name", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50_km", "p90_km", "p99_km"))])


def manufacturer_tokens(flights: DataFrame) -> DataFrame:
    """Each distinct model text with its manufacturer token."""
    return (
        flights.select("aircraft_model_text").distinct()
        .withColumn("manufacturer", manufacturer_token("aircraft_model_text"))
    )


def parse_coordinates(flights: DataFrame) -> DataFrame:
    """The four airport coordinate texts of every row as doubles (unusable text is NULL)."""
    return flights.select(
        "identification_id",
        "created_at_ts",
        parse_coordinate("airport_origin_position_latitude").alias("origin_lat"),
        parse_coordinate("airport_origin_position_longitude").alias("origin_lon"),
        parse_coordinate("airport_destination_position_latitude").alias("dest_lat"),
        parse_coordinate("airport_destination_position_longitude").alias("dest_lon"),
    )


def route_distances(flights: DataFrame) -> DataFrame:
    """Every row's great-circle route distance in km."""
    return flights.select("identification_id", "created_at_ts", route_distance_km().alias("distance_in_kms"))


def run_partition_paths(flights: DataFrame) -> DataFrame:
    """Each run's hour folder."""
    return flights.select("created_at_ts").distinct().withColumn("path", partition_path("created_at_ts"))


def run_file_names(run_times: DataFrame) -> DataFrame:
    """Each distinct run time with its run id, raw file name and the time read back."""
    from ..functions.runtime import parse_run_id

    runs = run_times.select("run_ts").distinct()
    return runs.select(
        "run_ts",
        run_id("run_ts").alias("run_id"),
        run_file_name("run_ts").alias("file_name"),
        parse_run_id(run_id("run_ts")).alias("parsed_ts"),
    )


def run_time_parts(run_times: DataFrame) -> DataFrame:
    """Year, month, day and hour of each distinct run time."""
    p = time_parts("run_ts")
    return run_times.select("run_ts").distinct().select("run_ts", *[v.alias(k) for k, v in p.items()])


def runs_to_millis(flights: DataFrame) -> DataFrame:
    """Distinct run times cut to the millisecond, as raw file names record them."""
    return flights.select(truncate_to_millis("created_at_ts").alias("run_ms")).distinct()


# Reference SQL over a table named ``flights``, for checking the DataFrame plans
# against an independent SQL engine.

_COORD = "CASE WHEN isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
_X = (
    "sin(radians({a}))*sin(radians({b})) + cos(radians({a}))*cos(radians({b}))*cos(radians({c}) - radians({d}))"
)
_XE = _X.format(
    a=_COORD.format(c="airport_origin_position_latitude"),
    b=_COORD.format(c="airport_destination_position_latitude"),
    c=_COORD.format(c="airport_origin_position_longitude"),
    d=_COORD.format(c="airport_destination_position_longitude"),
)
DISTANCE_SQL_EXPR = f"round(6371 * acos(CASE WHEN ({_XE}) > 1 THEN 1 WHEN ({_XE}) < -1 THEN -1 ELSE ({_XE}) END), 4)"

ROUTE_DISTANCE_KM_SQL = f"""
SELECT identification_id, created_at_ts, {DISTANCE_SQL_EXPR} AS distance_in_kms FROM flights
"""

PARSE_COORDINATES_SQL = f"""
SELECT identification_id, created_at_ts,
       {_COORD.format(c="airport_origin_position_latitude")} AS origin_lat,
       {_COORD.format(c="airport_origin_position_longitude")} AS origin_lon,
       {_COORD.format(c="airport_destination_position_latitude")} AS dest_lat,
       {_COORD.format(c="airport_destination_position_longitude")} AS dest_lon
FROM flights
"""

MANUFACTURER_TOKEN_SQL = """
SELECT DISTINCT aircraft_model_text, split_part(aircraft_model_text, ' ', 1) AS manufacturer FROM flights
"""

HOURLY_LIVE_TREND_SQL = """
SELECT tech_year, tech_month, tech_day, tech_hour,
       count(DISTINCT created_at_ts) AS runs, count(*) AS row_count,
       count(*) FILTER (WHERE status_live) AS live_rows,
       count(DISTINCT identification_id) FILTER (WHERE status_live) AS live_flights
FROM flights GROUP BY ALL
"""

ROUTE_CATALOG_SQL = f"""
SELECT airport_origin_code_iata AS origin_iata, airport_destination_code_iata AS destination_iata,
       count(*) AS row_count, count(DISTINCT identification_id) AS flights,
       max({DISTANCE_SQL_EXPR}) AS distance_km
FROM flights
WHERE airport_origin_code_iata <> '' AND airport_destination_code_iata <> ''
GROUP BY ALL
"""

BUSIEST_ROUTES_PER_RUN_SQL = """
SELECT created_at_ts, CAST(rank AS INTEGER) AS rank, origin_iata, destination_iata, count FROM (
  SELECT *, row_number() OVER (PARTITION BY created_at_ts ORDER BY count DESC, origin_iata, destination_iata) AS rank
  FROM (
    SELECT created_at_ts, airport_origin_code_iata AS origin_iata, airport_destination_code_iata AS destination_iata,
           count(*) AS count
    FROM flights
    WHERE status_live AND airport_origin_code_iata <> '' AND airport_destination_code_iata <> ''
    GROUP BY ALL
  ) c
) r WHERE rank <= 10
"""

AIRPORT_DEPARTURES_DAILY_SQL = """
SELECT airport_origin_code_iata AS origin_iata, CAST(created_at_ts AS DATE) AS day,
       count(DISTINCT identification_id) AS flights, count(*) AS row_count
FROM flights WHERE airport_origin_code_iata <> '' GROUP BY ALL
"""

DELAY_BY_AIRLINE_SQL = """
WITH d AS (
  SELECT airline_code_icao, identification_id, created_at_ts,
         CASE WHEN regexp_full_match(trim(time_historical_delay), '[+-]?[0-9]+(\\.0*)?')
              THEN CAST(CAST(trim(time_historical_delay) AS DECIMAL(38, 6)) AS BIGINT) END AS delay
  FROM flights
), latest AS (
  SELECT airline_code_icao, identification_id, arg_max(delay, (created_at_ts, delay)) AS delay
  FROM d WHERE airline_code_icao IS NOT NULL AND identification_id IS NOT NULL AND delay IS NOT NULL
  GROUP BY ALL
)
SELECT airline_code_icao, count(*) AS flights, avg(delay) AS avg_delay_s, max(delay) AS max_delay_s,
       avg(CASE WHEN delay > 900 THEN 1.0 ELSE 0.0 END) AS late_share
FROM latest GROUP BY ALL
"""

FLEET_BY_AIRLINE_SQL = """
SELECT airline_code_icao, aircraft_model_text,
       count(DISTINCT aircraft_registration) AS aircraft, count(DISTINCT identification_id) AS flights
FROM flights WHERE airline_code_icao IS NOT NULL AND aircraft_model_text IS NOT NULL GROUP BY ALL
"""

AIRCRAFT_UTILISATION_SQL = """
SELECT aircraft_registration, count(DISTINCT identification_id) AS flights, count(DISTINCT created_at_ts) AS runs,
       count(DISTINCT airline_code_icao) AS airlines, min(created_at_ts) AS first_seen_ts,
       max(created_at_ts) AS last_seen_ts
FROM flights WHERE aircraft_registration IS NOT NULL GROUP BY ALL
"""

RUN_ROW_COUNTS_SQL = """
SELECT created_at_ts, rows_added, live_rows,
       CAST(sum(rows_added) OVER (ORDER BY created_at_ts) AS BIGINT) AS table_total
FROM (SELECT created_at_ts, count(*) AS rows_added, count(*) FILTER (WHERE status_live) AS live_rows
      FROM flights GROUP BY ALL) r
"""

AIRLINE_COUNTS_PER_RUN_SQL = """
WITH runs AS (
  SELECT created_at_ts, lag(created_at_ts) OVER (ORDER BY created_at_ts) AS prev_ts
  FROM (SELECT DISTINCT created_at_ts FROM flights) t
), c AS (
  SELECT created_at_ts, airline_name, count(*) AS live_count FROM flights WHERE status_live GROUP BY ALL
)
SELECT c.created_at_ts, c.airline_name, c.live_count,
       CASE WHEN r.prev_ts IS NULL THEN NULL ELSE coalesce(p.live_count, 0) END AS prev_live_count
FROM c JOIN runs r ON r.created_at_ts = c.created_at_ts
LEFT JOIN c p ON p.created_at_ts = r.prev_ts AND p.airline_name IS NOT DISTINCT FROM c.airline_name
"""

PARTITION_PATH_SQL = """
SELECT DISTINCT created_at_ts,
       format('tech_year={}/tech_month={}/tech_day={}/tech_hour={}', year(created_at_ts), month(created_at_ts),
              day(created_at_ts), hour(created_at_ts)) AS path
FROM flights
"""
