"""One history per flight or aircraft, put together from what many runs recorded of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.geo import great_circle_km, is_position
from ..functions.text import epoch_text_to_ts
from ..model import PAYLOAD_COLUMNS
from .nested import flight_history, trail_points
from .ordered import last_known, running_total

DAY_S = 86_400


def _nulls_last(*names: str) -> list[Column]:
    """Columns that compare like the named ones, with NULL behind all values."""
    return [c for name in names for c in (F.col(name).isNull().alias(f"{name}_missing"), F.col(name))]


def flight_tracks(flights: DataFrame) -> DataFrame:
    """Each flight's trails of all runs as one track, with the distance flown so far.

    Trails of successive runs overlap. A track has one point per time: that of the latest run,
    then the smallest lat, lng and alt, NULL last. Rows without an identification_id and
    points without a readable position or time are left out. ``gap_s`` and ``flown_km`` count
    from the track's previous and first point.
    """
    points = trail_points(flights.where(F.col("identification_id").isNotNull())).dropna(subset=["lat", "lng", "ts"])
    latest_first = F.struct((-F.unix_micros("created_at_ts")).alias("age"), "lat", "lng", *_nulls_last("alt"))
    track = points.groupBy("identification_id", "ts").agg(F.min(latest_first).alias("p"))
    # Every later step works within a flight's day, so the points are sent there once, with all they have.
    day, point = F.floor(F.unix_seconds("ts") / DAY_S).alias("day"), F.struct("p.lat", "p.lng", "p.alt").alias("point")
    track = track.select("identification_id", day, "ts", point).repartition("identification_id", "day")
    key = ["identification_id"]
    track = last_known(track, key, "day", F.col("ts"), F.struct("ts", "point"), "before", current=False)
    leg = great_circle_km(F.col("before.point.lat"), F.col("before.point.lng"), F.col("point.lat"), F.col("point.lng"))
    track = track.withColumn("leg_km", F.coalesce(leg, F.lit(0.0)))
    track = running_total(track, key, "day", F.col("ts"), F.col("leg_km"), "flown_km")
    gap = (F.unix_seconds("ts") - F.unix_seconds("before.ts")).alias("gap_s")
    return track.select(*key, "ts", "point.lat", "point.lng", "point.alt", gap, "flown_km")


def aircraft_legs(flights: DataFrame) -> DataFrame:
    """Past flights of all aircraft, each once however many records mention it."""
    legs = flight_history(flights).where(F.col("aircraft_registration").isNotNull() & F.col("departure_ts").isNotNull())
    return legs.select("aircraft_registration", "departure_ts", "past_flight_id", "origin_iata", "destination_iata").distinct()


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's past flights in order, and whether each starts where the one before ended.

    ``connected`` is false where a flight between two known ones is missing, and NULL for an
    aircraft's first leg and where an airport code is missing. Legs without a registration or
    departure are left out.
    """
    legs = aircraft_legs(flights).withColumn("month", F.floor(F.unix_seconds("departure_ts") / (30 * DAY_S)))
    key, order = ["aircraft_registration"], F.struct("departure_ts", *_nulls_last("past_flight_id", "origin_iata", "destination_iata"))
    end = F.struct("departure_ts", F.col("destination_iata").alias("iata"))
    legs = last_known(legs, key, "month", order, end, "before", current=False)
    legs = running_total(legs, key, "month", order, F.lit(1), "leg_no")
    known = (F.col("before.iata") != "") & (F.col("origin_iata") != "")
    return legs.select(
        "aircraft_registration",
        F.col("leg_no").cast("int"),
        "departure_ts",
        "past_flight_id",
        "origin_iata",
        "destination_iata",
        (F.unix_seconds("departure_ts") - F.unix_seconds("before.departure_ts")).alias("since_prev_s"),
        F.when(known, F.col("before.iata") == F.col("origin_iata")).alias("connected"),
    )


def position_at_lookup(lookups: DataFrame, listings: DataFrame) -> DataFrame:
    """Where each flight was when its detail record was fetched: its last position reported by then.

    Positions of all runs count, however old. Of positions with one time the smallest latitude,
    longitude and altitude counts, NULL last. Each lookup_id gives one row, failed lookups too;
    without an earlier position its columns are NULL.
    """
    usable = F.col("flight_id").isNotNull() & F.col("position_time").isNotNull() & is_position("latitude", "longitude")
    first = F.min(F.struct("latitude", "longitude", *_nulls_last("altitude"))).alias("p")
    fixes = listings.where(usable).groupBy("flight_id", "position_time").agg(first)
    fixes = fixes.select("flight_id", F.col("position_time").alias("at"), F.struct("position_time", "p.latitude", "p.longitude", "p.altitude").alias("fix"))
    asked = lookups.dropDuplicates(["lookup_id"]).select("flight_id", F.unix_seconds("fetched_at").alias("at"), "lookup_id", "fetched_at")
    events = fixes.unionByName(asked, allowMissingColumns=True).withColumn("day", F.floor(F.col("at") / DAY_S))
    order = F.struct("at", F.col("fix").isNull())  # a position at the very second counts
    events = last_known(events, ["flight_id"], "day", order, F.col("fix"), "last_fix")
    return events.where(F.col("fix").isNull()).select(
        "lookup_id", "flight_id", "fetched_at", "last_fix.*", (F.col("at") - F.col("last_fix.position_time")).alias("age_s")
    )


def _latest(value: Column) -> Column:
    """Over a flight's rows: the value of the latest run that has one, the smallest if it has several."""
    return F.min(F.when(value.isNotNull(), F.struct((-F.unix_micros("created_at_ts")).alias("age"), value.alias("value"))))["value"]


def flight_facts(flights: DataFrame) -> DataFrame:
    """One row per flight with the latest known value of each column.

    A missing or empty value in a later run never replaces a known one. Times that don't read
    as whole epoch seconds are unknown. Arrivals are the reported ones or, for flights that
    never report one, the estimated ones. Rows without an identification_id are left out.
    """

    def text(name: str) -> Column:
        return _latest(F.when(F.col(name) != "", F.col(name)))

    def time(name: str) -> Column:
        return _latest(epoch_text_to_ts(name))

    return flights.where(F.col("identification_id").isNotNull()).groupBy("identification_id").agg(
        text("airline_code_icao").alias("airline_code"),
        text("aircraft_registration").alias("aircraft_registration"),
        text("aircraft_model_code").alias("aircraft_model_code"),
        text("airport_origin_code_iata").alias("origin_iata"),
        text("airport_destination_code_iata").alias("destination_iata"),
        time("time_scheduled_departure").alias("scheduled_departure_ts"),
        time("time_scheduled_arrival").alias("scheduled_arrival_ts"),
        time("time_real_departure").alias("departure_ts"),
        F.coalesce(time("time_real_arrival"), time("time_estimated_arrival")).alias("arrival_ts"),
        F.max("created_at_ts").alias("last_seen_ts"),
    )


def flight_change_log(flights: DataFrame) -> DataFrame:
    """What changed about each flight from one run that shows it to the next: one row per changed column.

    Columns that hold lists aren't compared. Values are compared as exact text; from or to NULL
    is a change. Of several rows of a flight in one run the smallest known value counts. Rows
    are reduced to one per flight and run before runs are put in order, so an id that
    very many rows share is no large window.
    """
    names = [name for name, kind in PAYLOAD_COLUMNS if not isinstance(kind, T.ArrayType)]
    known = flights.where(F.col("identification_id").isNotNull()).select(
        F.col("identification_id").alias("flight"), "created_at_ts", *[F.col(c).cast("string").alias(c) for c in names]
    )
    seen = known.groupBy("flight", "created_at_ts").agg(*[F.min(c).alias(c) for c in names])
    seen = seen.select("flight", "created_at_ts", F.array(*names).alias("now"))
    runs = Window.partitionBy("flight").orderBy("created_at_ts")
    seen = seen.withColumns({"previous_ts": F.lag("created_at_ts").over(runs), "before": F.lag("now").over(runs)})
    columns = F.arrays_zip(F.array(*map(F.lit, names)).alias("column_name"), F.col("before").alias("old_value"), F.col("now").alias("new_value"))
    changed = F.filter(columns, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return seen.where("previous_ts is not null").select(
        F.col("flight").alias("identification_id"), "created_at_ts", "previous_ts", F.explode(changed).alias("change")
    ).select("identification_id", "created_at_ts", "change.column_name", "previous_ts", "change.old_value", "change.new_value")


def master_data(flights: DataFrame) -> DataFrame:
    """Airlines, aircraft models and airports: each code's prevailing name, and how and when it is mentioned.

    Every row counts, repeated ones too; a row mentions up to two airports. Mentions are first
    counted per code and name, so a code in a third of all rows is reduced before it is
    gathered. Missing and blank names don't compete; ties go to the smallest name.
    """
    columns = [
        ("airline", "airline_code_icao", "airline_name"),
        ("aircraft_model", "aircraft_model_code", "aircraft_model_text"),
        ("airport", "airport_origin_code_iata", "airport_origin_name"),
        ("airport", "airport_destination_code_iata", "airport_destination_name"),
    ]
    mentions = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("code"), F.col(n).alias("name")) for d, c, n in columns])
    rows = flights.select("created_at_ts", F.explode(mentions).alias("m")).select("created_at_ts", "m.*").where(F.col("code") != "")
    named = rows.groupBy("dimension", "code", F.when(F.trim("name") != "", F.col("name")).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.min("created_at_ts").alias("first"), F.max("created_at_ts").alias("last")
    )
    commonest = F.min(F.when(F.col("name").isNotNull(), F.struct((-F.col("n")).alias("rank"), F.col("name"))))
    return named.groupBy("dimension", "code").agg(
        commonest["name"].alias("name"),
        F.count("name").alias("names"),
        F.sum("n").alias("mentions"),
        F.min("first").alias("first_seen_ts"),
        F.max("last").alias("last_seen_ts"),
    )


HOUR_US = 3_600_000_000


def overlapping_aircraft_use(flights: DataFrame) -> DataFrame:
    """Pairs of flights that one aircraft flies at the same time, a sign of wrong registrations or times.

    Flights with a departure and a later arrival last in between; past flights known only from
    other records' histories last for the moment of their departure. Each flight lies in the
    one or two time slots of a width that fits its length, and meets the departures in them, so
    an aircraft with very many flights is spread over its slots.
    """
    named = F.col("aircraft_registration") != ""
    micros = [F.unix_micros("departure_ts").alias("start"), F.unix_micros("arrival_ts").alias("end")]
    full = flight_facts(flights).where(named & (F.col("arrival_ts") > F.col("departure_ts")))
    full = full.select("aircraft_registration", F.col("identification_id").alias("flight_id"), *micros, F.lit(False).alias("past"))
    known = flights.select(F.col("identification_id").alias("flight_id")).distinct()
    past = aircraft_legs(flights).where(named & F.col("past_flight_id").isNotNull())
    past = past.groupBy("aircraft_registration", F.col("past_flight_id").alias("flight_id")).agg(F.min(F.unix_micros("departure_ts")).alias("start"))
    past = past.join(known, "flight_id", "left_anti").withColumns({"end": F.col("start") + 1, "past": F.lit(True)})
    width = F.ceil(F.log(4.0, F.greatest(F.col("end") - F.col("start"), F.lit(HOUR_US)) / HOUR_US)).cast("int")
    uses = full.unionByName(past).withColumn("width", width).checkpoint()
    widths = [row.width for row in uses.select("width").distinct().collect()]  # powers of 4 hours: 14 up to year 9999

    slot = F.lit(HOUR_US) * F.pow(F.lit(4), F.col("width")).cast("long")
    slots = F.sequence(F.floor(F.col("start") / slot), F.floor((F.col("end") - 1) / slot))
    lasting = uses.withColumn("slot", F.explode(slots))
    departing = uses.drop("width").withColumn("width", F.explode(F.array(*map(F.lit, widths)) if widths else F.array().cast("array<int>")))
    departing = departing.withColumn("slot", F.floor(F.col("start") / slot))
    a, b = lasting.alias("a"), departing.alias("b")
    same_slot = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("aircraft_registration", "width", "slot")]
    first = F.struct("a.start", "a.flight_id") < F.struct("b.start", "b.flight_id")
    pairs = a.join(b, [*same_slot, first, F.col("b.start") < F.col("a.end")])
    end = F.when(F.col("a.past") | F.col("b.past"), F.col("b.start")).otherwise(F.least("a.end", "b.end"))
    return pairs.select(
        "a.aircraft_registration",
        "a.flight_id",
        F.col("b.flight_id").alias("other_flight_id"),
        F.timestamp_micros("b.start").alias("overlap_start_ts"),
        F.timestamp_micros(end).alias("overlap_end_ts"),
    )
