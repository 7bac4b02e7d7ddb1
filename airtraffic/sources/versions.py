"""State tables kept as whole versions, so that a write that fails never harms the state before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .tables import hadoop_path


class VersionedTable:
    """A table whose version n lies in ``<root>/v<n>``, in parts: ``rows`` and what belongs to them.

    A version counts once its rows are fully written, and they are written last. Each commit
    writes the whole table anew. The last two versions stay, for readers of the one before.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[int] = []

    def latest(self) -> int:
        """The newest complete version; 0 if there is none."""
        return self._newest("/rows/_SUCCESS")

    def _newest(self, with_file: str = "") -> int:
        path, files = hadoop_path(self.spark, f"{self.root}/v*{with_file}")
        found = [f.getPath().toString().removesuffix(with_file) for f in files.globStatus(path) or []]
        return max((int(f.rsplit("/v", 1)[1]) for f in found), default=0)

    def path(self, version: int, part: str = "rows") -> str:
        return f"{self.root}/v{version}/{part}"

    def read(self, version: int, part: str = "rows") -> DataFrame:
        return self.spark.read.parquet(self.path(version, part))

    def commit(self, rows: DataFrame, **parts: DataFrame) -> None:
        """Write a new version, numbered after all there are, complete or not.

        Of the versions that this object wrote, those before the last two are removed.
        """
        version = self._newest() + 1
        for name, part in parts.items():
            part.write.parquet(self.path(version, name))
        rows.write.parquet(self.path(version))
        self._written.append(version)
        while len(self._written) > 2:
            path, files = hadoop_path(self.spark, f"{self.root}/v{self._written.pop(0)}")
            files.delete(path, True)
