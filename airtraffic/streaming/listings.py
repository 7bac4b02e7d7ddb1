"""Streams over listing rows: sliding tile density and flight sessions.

Tile density keeps an exactly-once log of distinct memberships (a flight in a tile and
window), and counts are a view over it. Sessions are state in the checkpoint, by flight. Neither
has a watermark, so files of older runs count whenever they arrive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.geo import tile_id
from .common import keep_state, read_state


def tile_window_members(
    stream: DataFrame, out: str, checkpoint: str, size_h: int = 2, slide_h: int = 1
) -> DataStreamWriter:
    """Distinct (window, tile, flight) of airborne listings, windows sliding on run_ts.

    Windows are [h, h + size) starting at every slide step; each row falls in
    size / slide of them.
    """
    rows = stream.where(F.col("on_ground") == 0).select(
        "flight_id", "run_ts", tile_id("latitude", "longitude").alias("tile_id")
    ).where(F.col("tile_id").isNotNull())
    w = F.window("run_ts", f"{size_h} hours", f"{slide_h} hours")
    members = rows.select(w.start.alias("window_start"), w.end.alias("window_end"), "tile_id", "flight_id")
    members = members.dropDuplicates(["window_start", "tile_id", "flight_id"])
    return members.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def tile_density_sliding(spark: SparkSession, out: str) -> DataFrame:
    return (
        spark.read.parquet(out)
        .groupBy("window_start", "window_end", "tile_id")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


SESSION_STATE = "seen array<long>, starts array<long>, ends array<long>, runs array<long>"


def track_sessions(stream: DataFrame, checkpoint: str, gap_minutes: int = 90) -> DataStreamWriter:
    """Keep each flight's sessions: maximal series of runs that list it, each at most the gap after the last.

    A run that arrives late joins the session that it belongs to, or closes the gap between
    two, which become one. The runs seen are kept too, so a run counts once, whichever tiles
    and files list the flight again.
    """
    gap = gap_minutes * 60 * 1_000_000

    def merge(batches: Iterator[pd.DataFrame], state: tuple | None) -> tuple:
        seen = np.unique(np.concatenate([np.array(state[0] if state else [], np.int64), *(b["run"].to_numpy() for b in batches)]))
        first = np.flatnonzero(np.diff(seen, prepend=seen[0] - gap - 1) > gap)
        after = np.append(first[1:], len(seen))
        return tuple(v.tolist() for v in (seen, seen[first], seen[after - 1], after - first))

    rows = stream.select("flight_id", F.unix_micros("run_ts").alias("run"))
    return keep_state(rows, ["flight_id"], merge, SESSION_STATE, checkpoint)


def flight_sessions(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The sessions as the stream has them now."""
    flights = read_state(spark, "flight_id string", SESSION_STATE, checkpoint)
    sessions = flights.select("flight_id", F.explode(F.arrays_zip("starts", "ends", "runs")).alias("s"))
    return sessions.select(
        "flight_id", F.timestamp_micros("s.starts").alias("session_start"), F.timestamp_micros("s.ends").alias("session_end"), "s.runs"
    )
