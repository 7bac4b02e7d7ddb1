"""Operators on the lists embedded in each record, and on the keys of raw records.

Trails and flight histories live inside each row. Unnesting is a generator in the
scan's projection (no shuffle); the flown distance never unnests at all: it sorts,
pairs and sums each trail with higher-order array functions inside the row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import arc_km, parse_coordinate
from ..functions.text import epoch_text_to_ts, whole_seconds
from ..model import known_prefixes, list_paths
from .shaping import is_json_object


def trail_points(flights: DataFrame) -> DataFrame:
    """One row per trail point: position in the list, coordinates, altitude, speed, time, heading."""
    exploded = flights.select(
        "identification_id", "created_at_ts", F.posexplode("trail").alias("point_index", "p")
    )
    return exploded.select(
        "identification_id",
        "created_at_ts",
        F.col("point_index").cast("int"),
        parse_coordinate(F.col("p.lat")).alias("lat"),
        parse_coordinate(F.col("p.lng")).alias("lng"),
        F.col("p.alt").alias("alt"),
        F.col("p.spd").alias("spd"),
        epoch_text_to_ts(F.col("p.ts")).alias("ts"),
        F.col("p.hd").alias("hd"),
    )


def usable_trail(trail) -> F.Column:
    """Trail points whose lat and lng read as numbers and ts as whole epoch seconds,
    sorted by ts then list position."""
    indexed = F.transform(
        trail,
        lambda p, i: F.struct(
            whole_seconds(p.getField("ts")).alias("t"),
            i.alias("i"),
            parse_coordinate(p.getField("lat")).alias("lat"),
            parse_coordinate(p.getField("lng")).alias("lng"),
        ),
    )
    usable = F.filter(
        indexed, lambda x: x.getField("t").isNotNull() & x.getField("lat").isNotNull() & x.getField("lng").isNotNull()
    )
    return F.array_sort(usable)


def trail_flown_distance(flights: DataFrame) -> DataFrame:
    """Per row with a non-empty trail: usable points and the km flown along them."""
    rows = flights.where(F.size("trail") > 0).select(
        "identification_id", "created_at_ts", usable_trail(F.col("trail")).alias("pts")
    )
    n = F.size("pts")
    legs = F.zip_with(
        F.slice("pts", 1, F.greatest(n - 1, F.lit(0))),
        F.slice("pts", 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: arc_km(a.getField("lat"), a.getField("lng"), b.getField("lat"), b.getField("lng")),
    )
    flown = F.when(n < 2, F.lit(0.0)).otherwise(F.aggregate(legs, F.lit(0.0), lambda acc, x: acc + x))
    return rows.select("identification_id", "created_at_ts", n.cast("int").alias("points"), flown.alias("flown_km"))


def flight_history(flights: DataFrame) -> DataFrame:
    """One row per past flight embedded in each record, with its route and departure time."""
    exploded = flights.select(
        "aircraft_registration",
        "identification_id",
        "created_at_ts",
        F.posexplode("flightHistory_aircraft").alias("element_index", "h"),
    )
    return exploded.select(
        "aircraft_registration",
        "identification_id",
        "created_at_ts",
        F.col("element_index").cast("int"),
        F.col("h.identification.id").alias("past_flight_id"),
        F.col("h.identification.number.default").alias("past_number"),
        F.col("h.airport.origin.code.iata").alias("origin_iata"),
        F.col("h.airport.destination.code.iata").alias("destination_iata"),
        epoch_text_to_ts(F.col("h.airport.time.real.departure")).alias("departure_ts"),
    )


def schema_drift_keys(lookups: DataFrame) -> DataFrame:
    """Key paths of raw records that the flights layout does not know.

    ``lookups`` holds distinct lookups with ``lookup_id``, ``run_ts`` and a JSON
    ``payload``. Objects are opened level by level, but only along known paths, so
    each reported path has a known parent; a known column holding an object (such
    as an owner record where text is expected) is opened too, while list-typed
    columns are not entered. All levels are built in one projection of each row with array
    functions: each object is parsed once into its (key, text) entries, which keeps
    repeated keys and gives nested objects as text for the next level. The table
    is scanned once and shuffled once, by path.
    """
    known = sorted(known_prefixes())
    # Every known path is opened when it holds an object, except list-typed columns.
    openable = sorted(set(known) - list_paths())
    depth = max(p.count(".") for p in known) + 2

    def entries(obj, prefix):
        def entry(kv):
            k = kv.getField("key")
            path = k if prefix is None else F.concat(prefix, F.lit("."), k)
            return F.struct(path.alias("path"), F.when(path.isin(openable), kv.getField("value")).alias("obj"))

        return F.transform(F.map_entries(F.from_json(obj, "map<string,string>")), entry)

    rows = lookups.where(is_json_object(F.col("payload"))).select(
        "lookup_id", "run_ts", entries(F.col("payload"), None).alias("l0")
    )
    # Each level is its own column, so it is computed once and read by the next.
    for d in range(1, depth):
        prev = F.col(f"l{d - 1}")
        rows = rows.withColumn(
            f"l{d}",
            F.flatten(
                F.transform(
                    F.filter(prev, lambda e: e.getField("obj").isNotNull()),
                    lambda e: F.coalesce(entries(e.getField("obj"), e.getField("path")), F.array()),
                )
            ),
        )
    rows = rows.select("lookup_id", "run_ts", F.explode(F.concat(*[f"l{d}" for d in range(depth)])).alias("e"))
    unknown = rows.select(F.col("e.path").alias("path"), "lookup_id", "run_ts").where(~F.col("path").isin(known))
    return unknown.groupBy("path").agg(
        F.count_distinct("lookup_id").alias("payloads"),
        F.min("run_ts").alias("first_run_ts"),
        F.max("run_ts").alias("last_run_ts"),
    )
