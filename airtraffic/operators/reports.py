"""The four snapshot reports and their one-line answers.

* which airline has the most live flights (:func:`live_flights_count_by_airline`,
  :func:`top_airline`),
* which live flight has the longest route (:func:`live_flights_by_distance`,
  :func:`longest_live_route`),
* which manufacturer has the most live flights (:func:`flights_count_by_manufacturer`,
  :func:`top_manufacturer`),
* which models each airline uses most (:func:`model_count_by_airline`,
  :func:`top_models_per_airline`).

Counts are map-side combined before the shuffle, so an airline holding a large
share of all rows costs no more than any other key. Keys compare exactly and a
NULL key is its own group. Ties are broken on the keys, ascending, NULLs last.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import route_distance_km
from ..functions.runs import hour_predicate, resolve_run, ts_literal
from ..functions.text import manufacturer_token
from ..model import FLIGHT_NAMES


def live(flights: DataFrame) -> DataFrame:
    """Rows whose status_live is true; false and NULL are not live."""
    return flights.where(F.col("status_live"))


def snapshot(flights: DataFrame, run_micros: int | None) -> DataFrame:
    """Rows of one run (none for None). The hour predicates let the scan skip every other hour folder."""
    if run_micros is None:
        return flights.limit(0)
    return flights.where(hour_predicate(run_micros) & (F.col("created_at_ts") == ts_literal(run_micros)))


def order_by_count(df: DataFrame, *keys: str) -> DataFrame:
    """Largest count first, ties on the keys ascending with NULLs last."""
    return df.orderBy(F.desc("count"), *[F.asc_nulls_last(k) for k in keys])


def live_flights_count_by_airline(flights: DataFrame) -> DataFrame:
    """(airline_name, count) over live rows, largest first."""
    counts = live(flights).groupBy("airline_name").count()
    return order_by_count(counts, "airline_name")


def flights_count_by_manufacturer(flights: DataFrame) -> DataFrame:
    """(manufacturer, count) over live rows, manufacturer being the model's first word."""
    counts = (
        live(flights)
        .select(manufacturer_token("aircraft_model_text").alias("manufacturer"))
        .groupBy("manufacturer")
        .count()
    )
    return order_by_count(counts, "manufacturer")


def model_count_by_airline(flights: DataFrame) -> DataFrame:
    """(airline_name, aircraft_model_text, count) over all rows, live or not."""
    counts = flights.groupBy("airline_name", "aircraft_model_text").count()
    return order_by_count(counts, "airline_name", "aircraft_model_text")


def with_distance(flights: DataFrame) -> DataFrame:
    return flights.withColumn("distance_in_kms", route_distance_km())


def live_flights_by_distance(flights: DataFrame) -> DataFrame:
    """Every live row with its route distance, longest first, NULL distances last."""
    return with_distance(live(flights)).orderBy(
        F.desc_nulls_last("distance_in_kms"), F.asc_nulls_last("identification_id")
    )


def _known(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def top_airline(flights: DataFrame) -> DataFrame:
    """The airline with the most live rows, ties to the smallest name; NULL and '' excluded."""
    counts = live(flights).where(_known("airline_name")).groupBy("airline_name").count()
    return counts.orderBy(F.desc("count"), F.asc("airline_name")).limit(1)


def top_manufacturer(flights: DataFrame) -> DataFrame:
    """The manufacturer with the most live rows, ties to the smallest text; NULL and '' excluded."""
    counts = (
        live(flights)
        .select(manufacturer_token("aircraft_model_text").alias("manufacturer"))
        .where(_known("manufacturer"))
        .groupBy("manufacturer")
        .count()
    )
    return counts.orderBy(F.desc("count"), F.asc("manufacturer")).limit(1)


def longest_live_route(flights: DataFrame) -> DataFrame:
    """The live row with the longest known route, ties to the smallest flight id."""
    return (
        with_distance(live(flights))
        .where(F.col("distance_in_kms").isNotNull())
        .orderBy(F.desc("distance_in_kms"), F.asc_nulls_last("identification_id"))
        .limit(1)
    )


def top_models_per_airline(flights: DataFrame, k: int = 3) -> DataFrame:
    """Each airline's k most used models over all rows, with rank 1..k.

    Rows with a NULL or '' airline or model are left out. The ranking window runs
    over per-pair counts, not rows, and ``row_number() <= k`` becomes a group
    limit applied before the window's shuffle.
    """
    counts = (
        flights.where(_known("airline_name") & _known("aircraft_model_text"))
        .groupBy("airline_name", "aircraft_model_text")
        .count()
    )
    w = Window.partitionBy("airline_name").orderBy(F.desc("count"), F.asc("aircraft_model_text"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("airline_name", "aircraft_model_text", "count", F.col("rank").cast("int"))
    )


REPORT_NAMES = (
    "live_flights_count_by_airline",
    "live_flights_by_distance",
    "flights_count_by_manufacturer",
    "model_count_by_airline",
)


def snapshot_report_frames(
    flights: DataFrame, run_ts: datetime | str | int | None = None
) -> tuple[int, dict[str, DataFrame]]:
    """The four reports of one run (default: the latest), by name, as lazy DataFrames.

    ``live_flights_by_distance`` carries every flights column plus distance_in_kms.
    """
    micros = resolve_run(flights, "created_at_ts", run_ts)
    snap = snapshot(flights, micros)
    return micros, {
        "live_flights_count_by_airline": live_flights_count_by_airline(snap),
        "live_flights_by_distance": live_flights_by_distance(
            snap.select(*[c for c in FLIGHT_NAMES if c in snap.columns])
        ),
        "flights_count_by_manufacturer": flights_count_by_manufacturer(snap),
        "model_count_by_airline": model_count_by_airline(snap),
    }


def snapshot_reports(flights: DataFrame, run_ts: datetime | str | int | None = None) -> DataFrame:
    """The four reports of one run in one long table, tagged by ``report``.

    Columns a report does not use are NULL. The run's rows are read once per
    report; each report prunes the scan to the few columns it needs.
    """
    micros = resolve_run(flights, "created_at_ts", run_ts)
    snap = snapshot(flights, micros)
    cols = ["airline_name", "aircraft_model_text", "manufacturer", "identification_id"]

    def shape(df: DataFrame, report: str) -> DataFrame:
        out = [F.lit(report).alias("report")]
        for c in cols:
            out.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
        for c, t in (("count", "bigint"), ("distance_in_kms", "double")):
            out.append(F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t).alias(c))
        return df.select(*out)

    parts = [
        shape(live(snap).groupBy("airline_name").count(), "live_flights_count_by_airline"),
        shape(
            live(snap)
            .select(manufacturer_token("aircraft_model_text").alias("manufacturer"))
            .groupBy("manufacturer")
            .count(),
            "flights_count_by_manufacturer",
        ),
        shape(snap.groupBy("airline_name", "aircraft_model_text").count(), "model_count_by_airline"),
        shape(
            live(snap).select("identification_id", route_distance_km().alias("distance_in_kms")),
            "live_flights_by_distance",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL of the reports over a table named ``flights``, for checking the
# DataFrame plans against an independent SQL engine.

LIVE_FLIGHTS_COUNT_BY_AIRLINE_SQL = """
SELECT airline_name, count(*) AS count
FROM flights
WHERE status_live
GROUP BY airline_name
ORDER BY count DESC, airline_name ASC NULLS LAST
"""

FLIGHTS_COUNT_BY_MANUFACTURER_SQL = """
SELECT split_part(aircraft_model_text, ' ', 1) AS manufacturer, count(*) AS count
FROM flights
WHERE status_live
GROUP BY 1
ORDER BY count DESC, manufacturer ASC NULLS LAST
"""

MODEL_COUNT_BY_AIRLINE_SQL = """
SELECT airline_name, aircraft_model_text, count(*) AS count
FROM flights
GROUP BY airline_name, aircraft_model_text
ORDER BY count DESC, airline_name ASC NULLS LAST, aircraft_model_text ASC NULLS LAST
"""

TOP_MODELS_PER_AIRLINE_SQL = """
SELECT airline_name, aircraft_model_text, count, CAST(rank AS INTEGER) AS rank
FROM (
  SELECT airline_name, aircraft_model_text, count,
         row_number() OVER (PARTITION BY airline_name ORDER BY count DESC, aircraft_model_text ASC) AS rank
  FROM (
    SELECT airline_name, aircraft_model_text, count(*) AS count
    FROM flights
    WHERE airline_name IS NOT NULL AND airline_name <> ''
      AND aircraft_model_text IS NOT NULL AND aircraft_model_text <> ''
    GROUP BY airline_name, aircraft_model_text
  ) c
) r
WHERE rank <= 3
"""

TOP_AIRLINE_SQL = """
SELECT airline_name, count(*) AS count
FROM flights
WHERE status_live AND airline_name IS NOT NULL AND airline_name <> ''
GROUP BY airline_name
ORDER BY count DESC, airline_name ASC
LIMIT 1
"""

TOP_MANUFACTURER_SQL = """
SELECT split_part(aircraft_model_text, ' ', 1) AS manufacturer, count(*) AS count
FROM flights
WHERE status_live AND split_part(aircraft_model_text, ' ', 1) <> ''
GROUP BY 1
ORDER BY count DESC, manufacturer ASC
LIMIT 1
"""
