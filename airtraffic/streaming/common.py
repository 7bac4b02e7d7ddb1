"""Opening a table as a stream, and running a stream until its input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.runtime import pin_utc
from ..sources.tables import path_exists, split_path

# JSON keeps timestamps with microseconds only with an explicit pattern.
JSON_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table read as a stream of its files.

    ``path`` is a folder that receives files, or one file, which is then streamed
    from its folder through a file-name filter. The schema is taken once from the
    stored files.
    """
    pin_utc(spark)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = split_path(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def drain(start: Callable[[], DataStreamWriter], timeout_s: float | None = None) -> None:
    """Run a stream until everything available now is processed, then stop.

    The checkpoint set on the writer keeps progress, so calling this again later
    resumes where the last run stopped and processes only new input.
    """
    q = start().trigger(availableNow=True).start()
    q.awaitTermination(timeout_s)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"stream {q.name or q.id} did not finish")
    if q.exception() is not None:
        raise q.exception()


def keep_state(rows: DataFrame, keys: list[str], merge: Callable, state: str, checkpoint: str) -> DataStreamWriter:
    """Keep a state per key, which ``merge(key, batches, state)`` brings up to date with its new rows.

    The state is the stream's result: it lies in the checkpoint, where :func:`read_state` finds it.
    """

    def update(key, batches, held):
        held.update(merge(batches, held.get if held.exists else None))
        return iter(())

    keyed = rows.groupBy(*keys).applyInPandasWithState(update, "nothing int", state, "update", GroupStateTimeout.NoTimeout)
    return keyed.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)


def read_state(spark: SparkSession, keys: str, state: str, checkpoint: str) -> DataFrame:
    """The keys' states after the last finished batch, with the columns that ``keys`` and ``state`` declare."""
    if not path_exists(spark, f"{checkpoint}/state"):  # nothing has arrived yet
        return spark.createDataFrame([], f"{keys}, {state}")
    return spark.read.format("statestore").load(checkpoint).select("key.*", "value.groupState.*")
