"""Values that depend on the rows before, within keys of any size.

A window over a key sorts all its rows in one task, and a placeholder key may hold a third of
a table. Here a key's rows are split into blocks of time. Windows run within a block; what
earlier blocks hand on is one row per block, found in a window over these rows alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(
    rows: DataFrame, keys: list[str], block: str, order: Column, value: Column, name: str, current: bool = True
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` of the key, up to the current row or before it.

    ``block`` must never fall as ``order`` rises. Keys and ``order`` are not NULL.
    """
    within = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    ends = rows.groupBy(*keys, block).agg(F.max_by(value, F.when(value.isNotNull(), order)).alias("_end"))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    handed_on = ends.select(*keys, block, F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    found = rows.withColumn(name, F.last(value, ignorenulls=True).over(within)).join(handed_on, [*keys, block], "left")
    return found.withColumn(name, F.coalesce(name, "_before")).drop("_before")


def running_total(rows: DataFrame, keys: list[str], block: str, order: Column, amount: Column, name: str) -> DataFrame:
    """Add ``name``: the key's sum of ``amount`` up to the current row.

    Amounts are not negative. The sum never falls from one row to the next, also where blocks meet.
    """
    within = Window.partitionBy(*keys, block).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn(name, F.sum(amount).over(within))
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = summed.groupBy(*keys, block).agg(F.max(name).alias("_sum"))
    handed_on = blocks.select(*keys, block, F.sum("_sum").over(earlier).alias("_before"))
    found = summed.join(handed_on, [*keys, block], "left")
    return found.withColumn(name, F.when(F.col("_before").isNull(), F.col(name)).otherwise(F.col("_before") + F.col(name))).drop("_before")
