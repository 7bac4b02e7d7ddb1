"""Helpers shared by the corpus operators: written intermediate tables and word splitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_dir

#: The key under which rows without a language or source are handled.
UNKNOWN = ""


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs its running tasks, not the steps before,
    and later steps that use the table more than once don't compute it again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def utf8(text: str = "text") -> Column:
    """A text's UTF-8 bytes; a missing text counts as an empty one."""
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def ascii_lower_words(data: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and all else unchanged."""
    return data.lower().split()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it until the table has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
