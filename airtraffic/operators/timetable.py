"""What the times of all flights tell together: when most are in the air, and how soon connections arrive.

Both take the fact table, one row per flight (:func:`.histories.flight_facts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import fixed_plans

DAY_S = 86_400


def peak_airborne(facts: DataFrame) -> DataFrame:
    """Each airline's peak and that of all traffic (airline_code NULL): the most flights in the air at one moment.

    A flight is in the air from its departure up to, not including, its arrival; flights without
    both, or with an arrival that isn't later, are left out. Departures and landings are first
    netted per second. Days are then counted apart and take over how many were in the air
    before, so all traffic together is no single task.
    """
    flights = facts.where(F.col("arrival_ts") > F.col("departure_ts"))
    whose = F.array(F.struct("airline_code", F.lit(False).alias("everyone")), F.struct(F.lit(None).cast("string").alias("airline_code"), F.lit(True).alias("everyone")))
    turn = F.array(F.struct(F.unix_seconds("departure_ts").alias("at"), F.lit(1).alias("step")), F.struct(F.unix_seconds("arrival_ts").alias("at"), F.lit(-1).alias("step")))
    turns = flights.select(F.explode(whose).alias("whose"), turn.alias("turns")).select("whose.*", F.explode("turns").alias("turn")).select("airline_code", "everyone", "turn.*")
    key = ["everyone", "airline_code"]
    turns = turns.where(F.col("everyone") | F.col("airline_code").isNotNull())
    moments = turns.withColumn("day", F.floor(F.col("at") / DAY_S)).groupBy(*key, "day", "at").agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("departures"))

    changes = F.col("net") != 0
    days = moments.groupBy(*key, "day").agg(F.sum("net").alias("net"), F.sum("departures").alias("departures"), F.min(F.when(changes, F.col("at"))).alias("first"))
    of_key = Window.partitionBy(*key)
    before = of_key.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    after = of_key.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        F.col("everyone").alias("all"), F.col("airline_code").alias("code"), F.col("day").alias("of_day"),
        F.coalesce(F.sum("net").over(before), F.lit(0)).alias("already"),
        F.last("first", ignorenulls=True).over(after).alias("next_day"),
        F.sum("departures").over(of_key).alias("flights"),
    )
    same_day = (F.col("everyone") == F.col("all")) & F.col("airline_code").eqNullSafe(F.col("code")) & (F.col("day") == F.col("of_day"))
    within = Window.partitionBy(*key, "day").orderBy("at")
    counted = moments.where(changes).withColumns({"up": F.sum("net").over(within), "next": F.lead("at").over(within)})
    most = F.max(F.struct((F.col("up") + F.col("already")).alias("peak"), (-F.col("at")).alias("start"), F.coalesce("next", "next_day").alias("end"))).alias("most")
    return counted.join(days, same_day).groupBy(*key).agg(F.first("flights").alias("flights"), most).select(
        "airline_code",
        "flights",
        "most.peak",
        F.timestamp_seconds(-F.col("most.start")).alias("peak_start_ts"),
        F.timestamp_seconds("most.end").alias("peak_end_ts"),
    )


def earliest_arrivals(facts: DataFrame) -> DataFrame:
    """How soon a traveller from the busiest departure airport reaches every other airport by scheduled flights.

    The journey starts with the airport's first departure. A flight is caught when it leaves at
    or after the time its origin can be reached. Each pass follows the flights that an
    improved arrival newly allows, so a flight is followed once, however many passes it
    takes; what is kept between passes is one row per airport. Of several flights that arrive first, the
    smallest id is named.
    """
    times = [F.col(f"scheduled_{c}_ts") for c in ("departure", "arrival")]
    flights = facts.where(F.col("origin_iata").isNotNull() & F.col("destination_iata").isNotNull() & (times[1] > times[0]))
    ends = [F.col(f"{c}_iata").alias(short) for c, short in (("origin", "src"), ("destination", "dst"))]
    flights = flights.select("identification_id", *ends, times[0].alias("leaves"), times[1].alias("lands")).checkpoint()
    busiest = flights.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("leaves").alias("reached")).orderBy(F.desc("n"), "src").limit(1)
    start = busiest.select(F.col("src").alias("airport"), "reached").checkpoint()
    known, improved = start, start.withColumn("until", F.lit(None).cast("timestamp"))
    with fixed_plans(facts.sparkSession):
        while not improved.isEmpty():
            newly = (F.col("leaves") >= F.col("reached")) & (F.col("until").isNull() | (F.col("leaves") < F.col("until")))
            found = flights.join(improved, F.col("src") == F.col("airport")).where(newly).groupBy("dst").agg(F.min("lands").alias("lands"))
            both = known.join(found, F.col("airport") == F.col("dst"), "full").checkpoint()
            sooner = F.col("lands").isNotNull() & (F.col("reached").isNull() | (F.col("lands") < F.col("reached")))
            airport = F.coalesce("airport", "dst").alias("airport")
            improved = both.where(sooner).select(airport, F.col("lands").alias("reached"), F.col("reached").alias("until"))
            known = both.select(airport, F.least("reached", "lands").alias("reached"))

    origins, ends = (known.select(F.col("airport").alias(c), F.col("reached").alias(f"{c}_reached")) for c in ("src", "dst"))
    caught = flights.join(ends, "dst").where("lands = dst_reached").join(origins, "src").where("leaves >= src_reached")
    last = caught.groupBy(F.col("dst").alias("airport")).agg(F.min(F.struct("identification_id", "src")).alias("last"))
    return known.join(last, "airport", "left").select(
        F.col("airport").alias("airport_iata"),
        F.col("reached").alias("arrival_ts"),
        F.col("last.identification_id").alias("last_flight_id"),
        F.col("last.src").alias("from_iata"),
    )
