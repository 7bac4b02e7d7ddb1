"""Streams over detail lookups: landing raw deliveries, alerts, live counts, flight state, silver.

Every function takes a streaming DataFrame shaped like ``detail_payloads`` and
returns a ``DataStreamWriter`` (or a batch function) that the caller starts with
its own checkpoint, so the same code runs as a continuous job or as an
``availableNow`` catch-up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.runtime import hour_columns
from ..functions.text import error_class
from ..model import HOUR_COLUMNS
from ..operators import shaping
from ..sources.silver import without_runs
from ..sources.versions import VersionedTable
from .common import JSON_TS, keep_state, read_state

LOOKUP_SCHEMA = (
    "lookup_id bigint, run_ts timestamp, flight_id string, fetched_at timestamp, "
    "http_status int, error string, payload string"
)


def deliveries_once(stream: DataFrame) -> DataFrame:
    """Each lookup once, however late or out of order its copies arrive.

    The ids seen are state in the checkpoint, without a watermark: one would drop
    deliveries of older runs that arrive after newer ones, as in a backfill. The state
    is one id per lookup, spread over the shuffle partitions; a long-lived stream
    keeps it on disk with the RocksDB state store.
    """
    return stream.dropDuplicates(["lookup_id"])


def land_raw(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Land every delivery once as JSON Lines under the hour folders of its run_ts."""
    rows = deliveries_once(stream).withColumns(hour_columns("run_ts"))
    return (
        rows.writeStream.format("json")
        .option("timestampFormat", JSON_TS)
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*HOUR_COLUMNS)
    )


def read_landed(spark: SparkSession, out: str) -> DataFrame:
    """Landed deliveries with their original columns."""
    return spark.read.schema(LOOKUP_SCHEMA + ", tech_year int, tech_month int, tech_day int, tech_hour int").option(
        "timestampFormat", JSON_TS
    ).json(out)


def lookup_alerts(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """One alert per failed lookup, classified by the error text before its first ':'."""
    failed = deliveries_once(stream.where(F.col("error").isNotNull()))
    alerts = failed.select(
        "lookup_id", "run_ts", "flight_id", "http_status", error_class("error").alias("error_class")
    )
    return alerts.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


HOUR_KEYS = "window_start timestamp, window_end timestamp, airline_name string, share long"
#: Parts into which an hour's lookups of one airline are split, so that no task counts a large airline alone.
SHARES = 16


def live_lookups_by_hour(stream: DataFrame, checkpoint: str, too_late: str = "2 hours") -> DataStreamWriter:
    """Keep, per hour of run_ts and airline, which accepted live lookups have been counted.

    A delivery counts only if fetched_at is at most ``too_late`` after its window's
    end; the rule depends on the row alone, so it gives the same answer whatever
    order deliveries arrive in. Repeated deliveries are known by their lookup_id.
    """

    def merge(batches: Iterator[pd.DataFrame], state: tuple | None) -> tuple:
        return (np.unique(np.concatenate([np.array(state[0] if state else [], np.int64), *(b["lookup_id"].to_numpy() for b in batches)])).tolist(),)

    c = shaping.classify_lookups(stream)
    w = F.window("run_ts", "1 hour")
    rows = c.where(F.col("accepted") & F.col("_record.status.live")).select(
        w.start.alias("window_start"),
        w.end.alias("window_end"),
        F.col("_record.airline.name").alias("airline_name"),
        F.pmod("lookup_id", F.lit(SHARES)).cast("long").alias("share"),
        "lookup_id",
        "fetched_at",
    )
    rows = rows.where(F.col("fetched_at") <= F.col("window_end") + F.expr(f"INTERVAL {too_late}")).drop("fetched_at")
    return keep_state(rows, [k.split()[0] for k in HOUR_KEYS.split(", ")], merge, "lookups array<long>", checkpoint)


def hourly_live_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Live lookups per hour and airline, as the stream has them now."""
    shares = read_state(spark, HOUR_KEYS, "lookups array<long>", checkpoint)
    return shares.groupBy("window_start", "window_end", "airline_name").agg(F.sum(F.size("lookups")).alias("live_lookups"))


def flight_state_batch(spark: SparkSession, state_root: str):
    """A ``foreachBatch`` function that upserts the latest accepted lookup per flight.

    Each batch writes a new version of the state and leaves the one before as it is, so a
    batch that fails on the way loses nothing. The newest record is chosen with ``max`` over
    (run_ts, fetched_at, lookup_id), so replaying a batch changes nothing.
    """
    state = VersionedTable(spark, state_root)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        c = shaping.classify_lookups(batch.dropDuplicates(["lookup_id"]))
        latest = c.where("accepted").select(
            "flight_id",
            F.struct(
                "run_ts", "fetched_at", "lookup_id",
                F.col("_record.status.live").alias("status_live"),
                F.col("_record.airline.name").alias("airline_name"),
            ).alias("s"),
        )
        version = state.latest()
        if version:
            old = batch.sparkSession.read.parquet(state.path(version)).select(
                "flight_id", F.struct("run_ts", "fetched_at", "lookup_id", "status_live", "airline_name").alias("s")
            )
            latest = latest.unionByName(old)
        state.commit(latest.groupBy("flight_id").agg(F.max("s").alias("s")).select("flight_id", "s.*"))

    return upsert


def flight_state(stream: DataFrame, state_root: str, checkpoint: str) -> DataStreamWriter:
    upsert = flight_state_batch(stream.sparkSession, state_root)
    return stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)


def read_flight_state(spark: SparkSession, state_root: str) -> DataFrame:
    """The state after the last complete batch."""
    state = VersionedTable(spark, state_root)
    return state.read(state.latest()).select("flight_id", "run_ts", "lookup_id", "status_live", "airline_name")


def silver_stream(stream: DataFrame, held_runs: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Accepted lookups as flights rows, each appended once, by hour partition.

    Runs in ``held_runs`` (created_at_ts already stored when the stream started)
    are skipped. Late deliveries go to their run's hour folder.
    """
    c = shaping.classify_lookups(deliveries_once(stream))
    rows = without_runs(shaping.silver_rows(c), held_runs)
    return (
        rows.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .partitionBy(*HOUR_COLUMNS)
    )


def rejected_stream(stream: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Rejected lookups with their reason, each once."""
    c = shaping.classify_lookups(deliveries_once(stream))
    rej = shaping.rejected_rows(c, ["lookup_id", "run_ts", "flight_id", "error", "payload"])
    return rej.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def appended_per_run(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).groupBy("created_at_ts").agg(F.count(F.lit(1)).alias("row_count"))

