"""Table maintenance: rebuilding runs from raw files, and the current-state table.

``hour_backfill`` rebuilds flights rows from stored raw run files (one JSON array
per file), quarantines bad files and elements, and appends the runs the flights
table does not hold yet.

:class:`CurrentFlights` keeps one row per flight id with its latest snapshot,
merged run by run. Each merge writes a new version of the state together with the
runs it has absorbed, so merging a run a second time changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.runtime import hour_columns, parse_run_id, pin_utc, run_id_from_path, truncate_to_millis
from ..model import HOUR_COLUMNS
from ..operators import shaping
from ..sources.bronze import bronze_elements, is_whole, run_elements
from ..sources.silver import SilverTable, without_runs, write_silver
from ..sources.tables import checkpoint_root, path_exists


def hour_backfill(spark: SparkSession, files: DataFrame, silver: SilverTable, quarantine: str) -> DataFrame:
    """Per run file: elements, accepted, rejected and appended rows.

    A file whose run time (cut to milliseconds) matches a run already in the
    flights table appends nothing, so a second call appends nothing.
    """
    pin_utc(spark)
    el = bronze_elements(files).withColumnRenamed("element", "payload")
    classified = shaping.classify_lookups(el, error=None).withColumn(
        "reason",
        F.when(F.col("status") == "bad_file", F.lit("bad_file"))
        .when(F.col("status") == "null_element", F.lit("null_element"))
        .otherwise(F.col("reason")),
    ).withColumn("accepted", F.col("reason").isNull())
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hours = classified.select(*hour_columns("file_run_ts").values()).toDF(*HOUR_COLUMNS)
        held = silver.run_times(hours).select(truncate_to_millis("created_at_ts").alias("created_at_ts"))
        fresh = without_runs(classified, held, "file_run_ts").select("file_path").distinct()
        fresh = fresh.withColumn("fresh", F.lit(True))
        per_file = classified.join(fresh, "file_path", "left").groupBy("file_path").agg(
            F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
            F.count(F.when(~F.col("accepted") & (F.col("reason") != "bad_file"), 1)).alias("rejected"),
            F.count(F.when(F.col("accepted") & F.col("fresh"), 1)).alias("appended"),
        )
        checkpoint_root(spark)
        per_file = per_file.checkpoint(eager=True)
        (
            classified.where(~F.col("accepted"))
            .select("file_path", "run_id", "element_index", "reason", "payload")
            .write.mode("overwrite")
            .parquet(quarantine)
        )
        rows = classified.join(fresh, "file_path", "left_semi").withColumn("run_ts", F.col("file_run_ts"))
        write_silver(shaping.silver_rows(rows), silver.root)
    finally:
        classified.unpersist()
    base = files.withColumn("elems", run_elements()).select(
        "file_path",
        parse_run_id(run_id_from_path("file_path")).alias("file_run_ts"),
        F.when(is_whole("elems"), F.size("elems") - 1).cast("bigint").alias("elements"),
    )
    zero = F.lit(0).cast("bigint")
    return base.join(per_file, "file_path", "left").select(
        "file_path",
        "file_run_ts",
        "elements",
        *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in ("accepted", "rejected", "appended")],
    )


STATE_COLUMNS = ["identification_id", "first_seen_ts", "last_seen_ts", "runs_seen", "status_live", "airline_name",
                 "aircraft_model_text"]


class CurrentFlights:
    """A current-state table of flights keyed by identification_id.

    Version n lives in ``<root>/v<n>/rows`` with the runs absorbed so far in
    ``<root>/v<n>/runs``; a version counts once its rows are fully written.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version(self) -> int:
        n = 0
        while path_exists(self.spark, f"{self.root}/v{n + 1}/rows/_SUCCESS"):
            n += 1
        return n

    def state(self) -> DataFrame:
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame(
                [], "identification_id string, first_seen_ts timestamp, last_seen_ts timestamp, runs_seen bigint, "
                "status_live boolean, airline_name string, aircraft_model_text string"
            )
        return self.spark.read.parquet(f"{self.root}/v{v}/rows")

    def runs(self) -> DataFrame:
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame([], "created_at_ts timestamp")
        return self.spark.read.parquet(f"{self.root}/v{v}/runs")

    def merge(self, rows: DataFrame) -> bool:
        """Upsert the rows of runs not merged before; returns whether a new version was written."""
        v = self._version()
        runs = self.runs()
        new = rows.where(F.col("identification_id").isNotNull()).join(runs, "created_at_ts", "left_anti")
        new_runs = new.select("created_at_ts").distinct()
        if new_runs.isEmpty():
            return False
        batch = new.groupBy("identification_id").agg(
            F.min("created_at_ts").alias("b_first"),
            F.max("created_at_ts").alias("b_last"),
            F.count_distinct("created_at_ts").alias("b_runs"),
            F.max(F.struct("created_at_ts", "status_live", "airline_name", "aircraft_model_text")).alias("b_latest"),
        )
        s = self.state()
        j = s.join(batch, "identification_id", "full_outer")
        newer = F.col("last_seen_ts").isNull() | (F.col("b_last").isNotNull() & (F.col("b_last") > F.col("last_seen_ts")))
        merged = j.select(
            "identification_id",
            F.least("first_seen_ts", "b_first").alias("first_seen_ts"),
            F.greatest("last_seen_ts", "b_last").alias("last_seen_ts"),
            (F.coalesce("runs_seen", F.lit(0)) + F.coalesce("b_runs", F.lit(0))).cast("bigint").alias("runs_seen"),
            F.when(newer, F.col("b_latest.status_live")).otherwise(F.col("status_live")).alias("status_live"),
            F.when(newer, F.col("b_latest.airline_name")).otherwise(F.col("airline_name")).alias("airline_name"),
            F.when(newer, F.col("b_latest.aircraft_model_text")).otherwise(F.col("aircraft_model_text")).alias(
                "aircraft_model_text"
            ),
        )
        nxt = f"{self.root}/v{v + 1}"
        runs.unionByName(new_runs).write.mode("overwrite").parquet(f"{nxt}/runs")
        merged.write.mode("overwrite").parquet(f"{nxt}/rows")
        return True


def merge_runs_in_order(flights: DataFrame, state: CurrentFlights, runs_per_merge: int = 1) -> None:
    """Merge the flights rows run by run in time order, ``runs_per_merge`` runs per version.

    Only the list of run times (one value per snapshot) comes to the driver.
    """
    times = [r[0] for r in flights.select(F.unix_micros("created_at_ts")).distinct().orderBy(1).collect()]
    for i in range(0, len(times), runs_per_merge):
        lo, hi = times[i], times[min(i + runs_per_merge, len(times)) - 1]
        first, last = (F.timestamp_micros(F.lit(t)) for t in (lo, hi))
        state.merge(flights.where(F.col("created_at_ts").between(first, last)))
