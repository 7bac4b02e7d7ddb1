"""Regions of nearby airports, and the traffic of each.

Regions are k-means clusters on the sphere. One run of k-means may end far from the best
clusters, so many start at once, each from seeds drawn far apart, and the one with the least
squared distance counts. Every step is one pass over the airports, wherever they lie: tasks
send sums per start and centre, never airports.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, great_circle_km, is_position, parse_coordinate
from ..sources.tables import work_dir

REGIONS = 12
STARTS = 32
_MOST_STEPS = 40


def airport_places(flights: DataFrame) -> DataFrame:
    """(airport_iata, latitude, longitude): each airport code with a position, the smallest it is given."""
    sides = [
        F.struct(
            F.col(f"airport_{side}_code_iata").alias("airport_iata"),
            parse_coordinate(f"airport_{side}_position_latitude").alias("latitude"),
            parse_coordinate(f"airport_{side}_position_longitude").alias("longitude"),
        )
        for side in ("origin", "destination")
    ]
    rows = flights.select(F.explode(F.array(*sides)).alias("a")).select("a.*")
    rows = rows.where((F.col("airport_iata") != "") & is_position("latitude", "longitude"))
    return rows.groupBy("airport_iata").agg(F.min(F.struct("latitude", "longitude")).alias("p")).select("airport_iata", "p.*")


def _points(rows: pd.DataFrame) -> np.ndarray:
    la, lo = np.radians(rows["latitude"].to_numpy()), np.radians(rows["longitude"].to_numpy())
    return np.stack([np.cos(la) * np.cos(lo), np.cos(la) * np.sin(lo), np.sin(la)], 1)


def _angles(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Angle between each point and each start's centres: (starts, points, centres)."""
    apart = np.linalg.norm(points[None, :, None] - centres[:, None], axis=3)
    return 2 * np.arcsin(np.minimum(1, apart / 2))


def _draws(points: np.ndarray, step: int) -> np.ndarray:
    """For each start a random number per point that depends on nothing but the point and the step."""
    key = (np.ascontiguousarray(points).view(np.uint64) * np.array([3, 5, 7], np.uint64)).sum(1)
    key = key[None] + (np.arange(STARTS, dtype=np.uint64)[:, None] + np.uint64(step * STARTS + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (30, 27, 31):
        key = (key ^ (key >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    return (key >> np.uint64(11)).astype(float) / 2**53 + 2**-54


def _next_seeds(places: DataFrame, centres: np.ndarray | None, step: int) -> np.ndarray:
    """For each start a further centre, drawn with a chance in proportion to the squared distance from those it has."""

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points = _points(rows)
            weight = rows["airports"].to_numpy() * (np.ones((STARTS, 1)) if centres is None else _angles(points, centres).min(2) ** 2)
            with np.errstate(divide="ignore"):
                wait = -np.log(_draws(points, step)) / weight
            first = wait.argmin(1)
            yield pd.DataFrame({"start": range(STARTS), "wait": wait[range(STARTS), first], "point": list(points[first])})

    drawn = places.mapInPandas(draw, "start int, wait double, point array<double>")
    rows = drawn.groupBy("start").agg(F.min_by("point", "wait").alias("point")).orderBy("start").collect()
    return np.array([row.point for row in rows])[:, None]


def _step(places: DataFrame, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each start's sum of squared angles, and its centres moved to the middle of what is nearest to them."""
    k = centres.shape[1]

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            points, n = _points(rows), rows["airports"].to_numpy()
            angle = _angles(points, centres)
            nearest = angle.argmin(2)
            least = np.take_along_axis(angle, nearest[..., None], 2)[..., 0]
            centre = np.take_along_axis(centres, nearest[..., None], 1)
            flat = points[None] - centre * np.cos(least)[..., None]  # direction from the centre, along the ground
            pull = flat * (n * least / np.maximum(np.sin(least), 1e-300))[..., None]
            cell = (nearest + np.arange(STARTS)[:, None] * k).ravel()
            sums = [np.bincount(cell, v.ravel(), STARTS * k) for v in (np.broadcast_to(n, least.shape), n * least**2, *np.moveaxis(pull, 2, 0))]
            yield pd.DataFrame({"cell": range(STARTS * k), **dict(zip(("n", "squares", "x", "y", "z"), sums, strict=True))})

    sums = places.mapInPandas(measure, "cell int, n double, squares double, x double, y double, z double")
    rows = sums.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("n", "squares", "x", "y", "z")]).toPandas().sort_values("cell")
    move = rows[["x", "y", "z"]].to_numpy() / np.maximum(rows[["n"]].to_numpy(), 1)
    length = np.linalg.norm(move, axis=1, keepdims=True)
    old = centres.reshape(-1, 3)
    new = old * np.cos(length) + move * np.sinc(length / np.pi)
    return rows["squares"].to_numpy().reshape(STARTS, k).sum(1), (new / np.linalg.norm(new, axis=1, keepdims=True)).reshape(centres.shape)


def region_centres(airports: DataFrame, k: int = REGIONS) -> list[tuple[float, float]]:
    """Latitude and longitude of k centres with little squared distance from all airports to their nearest.

    With fewer distinct positions than k, each of them is a centre.
    """
    places = airports.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("airports"))
    path = work_dir(airports.sparkSession, "airport-places")
    places.write.parquet(path)
    places = airports.sparkSession.read.parquet(path)
    few = places.limit(k + 1).collect()
    if len(few) <= k:
        return sorted((row.latitude, row.longitude) for row in few)
    centres = _next_seeds(places, None, 0)
    for step in range(1, k):
        centres = np.concatenate([centres, _next_seeds(places, centres, step)], 1)
    best = np.inf
    for _ in range(_MOST_STEPS):
        squares, moved = _step(places, centres)
        chosen = centres[squares.argmin()]
        if squares.min() > best * (1 - 1e-4):
            break
        best, centres = squares.min(), moved
    latitude, longitude = np.degrees(np.arcsin(np.clip(chosen[:, 2], -1, 1))), np.degrees(np.arctan2(chosen[:, 1], chosen[:, 0]))
    return sorted(zip(latitude.tolist(), longitude.tolist(), strict=True))


def airport_regions_traffic(flights: DataFrame, k: int = REGIONS) -> DataFrame:
    """Departures and arrivals of each region in each run: distinct flights from or to its airports.

    Regions are the same in all runs, and each run has a row for each region, traffic or not.
    """
    airports = airport_places(flights)
    path = work_dir(flights.sparkSession, "airports")
    airports.write.parquet(path)
    airports = flights.sparkSession.read.parquet(path)
    centres = region_centres(airports, k)
    if not centres:
        nothing = "created_at_ts timestamp, region int, center_latitude double, center_longitude double, airports long, departures long, arrivals long"
        return flights.sparkSession.createDataFrame([], nothing)
    km = [great_circle_km(F.col("latitude"), F.col("longitude"), F.lit(la), F.lit(lo)) for la, lo in centres]
    nearest = F.array_min(F.array(*[F.struct(d.alias("km"), F.lit(i).alias("region")) for i, d in enumerate(km)]))["region"]
    airports = airports.select("airport_iata", nearest.alias("region"))
    sizes = {row.region: row["count"] for row in airports.groupBy("region").count().collect()}  # a row per region

    ends = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"airport_{side}_code_iata").alias("airport_iata")) for side in ("origin", "destination")])
    moves = flights.where(F.col("identification_id").isNotNull()).select("created_at_ts", "identification_id", F.explode(ends).alias("e"))
    moves = moves.select("created_at_ts", "identification_id", "e.*").distinct().join(airports, "airport_iata")
    once = moves.select("created_at_ts", "region", "side", "identification_id").distinct()
    counts = once.groupBy("created_at_ts", "region").agg(
        F.count(F.when(F.col("side") == "origin", 1)).alias("departures"), F.count(F.when(F.col("side") == "destination", 1)).alias("arrivals")
    )
    regions = [
        F.struct(
            F.lit(i).alias("region"), F.lit(la).alias("center_latitude"), F.lit(lo).alias("center_longitude"), F.lit(sizes.get(i, 0)).cast("long").alias("airports")
        )
        for i, (la, lo) in enumerate(centres)
    ]
    runs = flights.select("created_at_ts").distinct().select("created_at_ts", F.explode(F.array(*regions)).alias("r")).select("created_at_ts", "r.*")
    return runs.join(counts, ["created_at_ts", "region"], "left").fillna(0, ["departures", "arrivals"])
