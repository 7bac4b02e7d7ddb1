"""Reading the stored tables, and shared folders for the data a job writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..functions.runtime import pin_utc


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in folder ``root``: '<root>/<name>.parquet'."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table. Columns and filters applied later are pushed into the scan."""
    pin_utc(spark)
    return spark.read.parquet(table_path(root, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that cut lineage or write "
            "working tables need a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job's written tables, under the checkpoint folder.

    Each call takes a fresh name, so concurrent or repeated runs never share files.
    """
    return f"{checkpoint_root(spark).rstrip('/')}/airtraffic-work/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path as a Hadoop path, and its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through the Hadoop file system of the path."""
    p, files = hadoop_path(spark, path)
    return files.exists(p)


def split_path(path: str) -> tuple[str, str]:
    """Folder and file name of a path, for streaming one file of a folder."""
    return os.path.dirname(path.rstrip("/")), os.path.basename(path.rstrip("/"))
