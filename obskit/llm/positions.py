"""Numbers for the rows of groups of any size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window, functions as F

from obskit.session import stored


def numbered_in_order(rows: DataFrame, group: list[str], order: list[str | F.Column]) -> DataFrame:
    """The same rows with their `position` in their group, from 0, and the group's `size`.

    Rows are sorted over many tasks, and each task's share of a group is counted, so that no group has to fit
    into one task. Without group columns the whole table is one group. Rows that are equal in `order` get
    their numbers in any order; null is a group like others."""
    placed = stored(rows.orderBy(*group, *order).withColumn("placed_at", F.monotonically_increasing_id()), "in-order")
    task = F.shiftright("placed_at", 33)
    shares = placed.groupBy(*group, task.alias("in_task")).agg(F.min("placed_at").alias("first_at"), F.count(F.lit(1)).alias("share"))
    whole = Window.partitionBy(*group)
    earlier = F.sum("share").over(whole.orderBy("in_task")) - F.col("share")
    shares = shares.select(*(F.col(c).alias(f"of_{c}") for c in group), "in_task", (earlier - F.col("first_at")).alias("shift"), F.sum("share").over(whole).alias("size"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in group), task == F.col("in_task"))
    return placed.join(shares, same).select(*rows.columns, (F.col("placed_at") + F.col("shift")).alias("position"), "size")
