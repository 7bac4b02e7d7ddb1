"""Ingestion through a caller's fetch functions, for collecting from a live feed.

The listing call covers one tile and returns its flights; the detail call takes one
flight id and returns its record. Both run on the executors through
``mapInPandas``: tiles or flights are spread over ``parallelism`` partitions,
which also bounds how many calls run at once. Nothing passes through the driver.

Fetch functions must be read-only: a retried task calls them again. Their results
are not deterministic, so store what a fetch returns once (for example with
:func:`airtraffic.sources.bronze.write_bronze` or a Parquet write) before using it
twice.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.runs import to_micros, ts_literal

LISTING_COLUMNS = "flight_id string, latitude double, longitude double"
LOOKUP_COLUMNS = "run_ts timestamp, flight_id string, fetched_at timestamp, error string, payload string"


def fetch_listings(
    tiles: DataFrame,
    fetch: Callable[[str], Iterable[dict]],
    run_ts: datetime,
    parallelism: int = 64,
    columns: str = LISTING_COLUMNS,
) -> DataFrame:
    """Call ``fetch(bounds)`` for every tile and return one row per listed flight.

    ``tiles`` has ``bounds`` ('north,south,west,east'); each dict returned by the
    fetch supplies the fields named in ``columns``. Rows come back with ``run_ts``
    and the tile's ``bounds``, like the stored listing table.
    """
    names = [c.strip().split(" ")[0] for c in columns.split(",")]

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for bounds in pdf["bounds"]:
                for flight in fetch(bounds):
                    rows.append({"bounds": bounds, **{n: flight.get(n) for n in names}})
            yield pd.DataFrame(rows, columns=["bounds", *names])

    listed = tiles.select("bounds").repartition(parallelism).mapInPandas(call, f"bounds string, {columns}")
    return listed.withColumn("run_ts", ts_literal(to_micros(run_ts)))


def fetch_details(
    listed: DataFrame,
    fetch: Callable[[str], dict | str | None],
    skippable: tuple[type[BaseException], ...] = (),
    parallelism: int = 64,
) -> DataFrame:
    """Call ``fetch(flight_id)`` once per listed (run_ts, flight_id) and keep every outcome.

    A record (dict or JSON text) becomes ``payload``; an exception of a
    ``skippable`` type becomes ``error`` ('<type>: <message>') with no payload, so
    failures are kept as rows. Any other exception fails the task. Each row gets a
    ``lookup_id`` hashed from run, flight and fetch time.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for run_ts, flight_id in zip(pdf["run_ts"], pdf["flight_id"]):
                fetched_at = datetime.now(timezone.utc)
                try:
                    rec = fetch(flight_id)
                    payload = rec if isinstance(rec, str) or rec is None else json.dumps(rec)
                    error = None
                except skippable as e:
                    payload, error = None, f"{type(e).__name__}: {e}"
                out.append((run_ts, flight_id, fetched_at, error, payload))
            yield pd.DataFrame(out, columns=["run_ts", "flight_id", "fetched_at", "error", "payload"])

    keys = listed.select("run_ts", "flight_id").distinct().repartition(parallelism)
    got = keys.mapInPandas(call, LOOKUP_COLUMNS)
    return got.withColumn("lookup_id", F.xxhash64("run_ts", "flight_id", "fetched_at")).select(
        "lookup_id", "run_ts", "flight_id", "fetched_at", F.lit(None).cast("int").alias("http_status"), "error", "payload"
    )
