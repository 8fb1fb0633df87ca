"""Positions of rows within their groups, where one group may hold any share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtcast.llm.storage import stored


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Every row with its ``position`` in its group (from 0, by ``order``, nulls first) and the group's size, ``members``.

    Rows are sorted by range over all tasks and stored. A task's share of a group is
    then numbered from the counts of the shares before it, so no task sees a whole group.
    ``group`` must not hold nulls. Rows equal in ``order`` are numbered in any sequence.
    """
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered")
    # The upper bits of the generated ids name the task.
    placed = placed.withColumn("_task", F.shiftright("_place", 33))
    shares = placed.groupBy(group, "_task").agg(F.min("_place").alias("_first"), F.count("*").alias("_size"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shares.select(
        group, "_task", (F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_size").over(whole).alias("members")
    )
    return placed.join(offsets, [group, "_task"]).withColumn("position", F.col("_place") + F.col("_shift")).drop("_task", "_place", "_shift")
