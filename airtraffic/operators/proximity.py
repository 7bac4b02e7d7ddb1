"""The nearest other aircraft of every airborne flight.

Positions are points in space, so neither tile edges nor the date line or the poles divide
them. Each run's space is cut into cubes; a flight looks into the cubes around it, and only
flights that find nobody near enough look again, four times as far. Flights still looking are
far apart from each other, so even a crowded cube is visited by few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km, is_position
from ..sources.tables import work_dir

#: Distances that differ by less count as equal.
TIE_KM = 1e-5
#: Search radii: from 10 m, each four times the last, until one reaches round the earth.
RADII_KM = [0.01 * 4**k for k in range(math.ceil(math.log(math.pi * EARTH_RADIUS_KM / 0.01, 4)) + 1)]
#: The first search takes the largest radius that leaves so many places or fewer in the fullest cube.
FULL_CUBE = 64
PLACE = ["run_ts", "latitude", "longitude"]


def airborne_positions(listings: DataFrame) -> DataFrame:
    """Each airborne flight's position in each run: the latest, then the smallest, NULL last."""
    flying = listings.where((F.col("on_ground") == 0) & is_position("latitude", "longitude"))
    order = F.struct(
        F.col("position_time").isNull().alias("untimed"), (-F.col("position_time")).alias("age"), "latitude", "longitude",
        F.col("altitude").isNull().alias("no_altitude"), "altitude",
    )
    chosen = flying.groupBy("run_ts", "flight_id").agg(F.min(order).alias("p"))
    return chosen.select("run_ts", "flight_id", "p.latitude", "p.longitude", "p.altitude")


def _first_two(flights: DataFrame) -> DataFrame:
    """Of the flights at each place the two with the smallest ids: enough to name another one than any of them."""
    ranked = flights.withColumn("rank", F.row_number().over(Window.partitionBy(*PLACE).orderBy("flight_id"))).where("rank <= 2")
    return ranked.groupBy(*PLACE).agg(F.sort_array(F.collect_list(F.struct("flight_id", "altitude"))).alias("flights"))


def _axes() -> list[Column]:
    """A place's coordinates in space in km, each from 0 to the earth's diameter."""
    la, lo = F.radians("latitude"), F.radians("longitude")
    return [F.lit(EARTH_RADIUS_KM) * (1 + c) for c in (F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la))]


def _cube(radius: float) -> Column:
    """The place's own cube, of twice the radius in width."""
    return F.struct(*[F.floor(c / (2 * radius)).alias(n) for c, n in zip(_axes(), "xyz", strict=True)])


def _cubes_within(radius: float) -> Column:
    """All cubes that reach into the radius around a place: eight at most."""
    x, y, z = (F.sequence(F.floor((c - radius) / (2 * radius)), F.floor((c + radius) / (2 * radius))) for c in _axes())
    return F.flatten(F.transform(x, lambda i: F.flatten(F.transform(y, lambda j: F.transform(z, lambda k: F.struct(i.alias("x"), j.alias("y"), k.alias("z")))))))


def _first_radius(places: DataFrame) -> int:
    """Where in RADII_KM the search begins."""
    levels = F.explode(F.array(*[F.struct(F.lit(i).alias("level"), _cube(r).alias("cube")) for i, r in enumerate(RADII_KM)])).alias("c")
    counts = places.select("run_ts", levels).groupBy("run_ts", "c").agg(F.count(F.lit(1)).alias("n"))
    fullest = counts.groupBy("c.level").agg(F.max("n").alias("n")).collect()  # a row per radius
    return max((row.level for row in fullest if row.n <= FULL_CUBE), default=0)


def _nearest_within(places: DataFrame, asking: DataFrame, radius: float) -> DataFrame:
    """For each place asking, the distance to the nearest other flight within the radius, and the first two flights so near."""
    there = places.select("run_ts", _cube(radius).alias("cube"), F.struct("latitude", "longitude", "flights").alias("other"))
    here = asking.select(*PLACE, F.size("flights").alias("n"), F.explode(_cubes_within(radius)).alias("cube"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("other.latitude"), F.col("other.longitude"))
    pairs = here.join(there, ["run_ts", "cube"]).withColumn("km", km).where(F.col("km") <= radius)
    itself = (F.col("latitude") == F.col("other.latitude")) & (F.col("longitude") == F.col("other.longitude"))
    another = F.when(~itself | (F.col("n") > 1), F.col("km"))  # two flights at one place are 0 apart
    pairs = pairs.withColumn("least_km", F.min(another).over(Window.partitionBy(*PLACE)))
    near = pairs.where(F.col("km") <= F.col("least_km") + TIE_KM).select(*PLACE, "least_km", F.explode("other.flights").alias("f"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy(*PLACE).orderBy("f.flight_id"))).where("rank <= 2")
    found = ranked.groupBy(*PLACE).agg(F.first("least_km").alias("distance_km"), F.sort_array(F.collect_list("f")).alias("near"))
    return found.where(F.col("distance_km") + TIE_KM <= radius)


def nearest_traffic(listings: DataFrame) -> DataFrame:
    """Every airborne flight of every run with the aircraft closest to it.

    Of aircraft within a centimetre of the least distance the smallest id counts; altitude
    plays no part. A flight alone in its run has NULL distance, neighbour and altitude gap.
    """
    spark, folder = listings.sparkSession, work_dir(listings.sparkSession, "nearest")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    flights = kept(airborne_positions(listings), "flights")
    places = asking = kept(_first_two(flights), "places")
    answers = []
    for level in range(_first_radius(places), len(RADII_KM)):
        answers.append(kept(_nearest_within(places, asking, RADII_KM[level]), f"answers-{level}"))
        asking = kept(asking.join(answers[-1], PLACE, "left_anti"), f"asking-{level}")
        if asking.isEmpty():
            break
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    other = F.get(F.filter("near", lambda f: f["flight_id"] != F.col("flight_id")), F.lit(0))
    return flights.join(found, PLACE, "left").withColumn("other", other).select(
        "run_ts",
        "flight_id",
        F.col("other.flight_id").alias("nearest_flight_id"),
        "distance_km",
        F.abs(F.col("altitude") - F.col("other.altitude")).alias("altitude_gap_ft"),
    )
