"""How far the values of two tables lie apart, column by column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obskit.session import stored


def largest_gaps(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column (``feature``) the values on either side (``known_rows``, ``new_rows``) and ``max_gap``, the largest
    difference, over all x, between the shares of either side's values that are at most x: the two-sample
    Kolmogorov-Smirnov statistic, exact. It is null if a side has no values. Null values don't count.

    Equal values are counted together first. The distinct ones are then sorted over many tasks, and each
    task adds the totals of those before it, so none holds a column."""
    def counted(rows: DataFrame, side: int) -> DataFrame:
        value = lambda i, c: F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("x"))
        each = rows.select(F.explode(F.array(*(value(i, c) for i, c in enumerate(cols)))).alias("v")).select("v.*")
        return each.where("x IS NOT NULL").groupBy("i", "x").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))

    on = lambda side: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0))
    values = counted(known, 0).unionByName(counted(new, 1)).groupBy("i", "x").agg(on(0).alias("known"), on(1).alias("new"))
    placed = stored(values.orderBy("i", "x").withColumn("at", F.monotonically_increasing_id()), "sorted-values")
    placed = placed.withColumn("task", F.shiftright("at", 33))
    column = Window.partitionBy("i")
    totals = placed.groupBy("i", "task").agg(F.sum("known").alias("k"), F.sum("new").alias("n"))
    before = column.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("i", "task", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "kn"),
                           *(F.sum(c).over(column).alias(f"{c}_all") for c in "kn"))
    so_far = Window.partitionBy("i", "task").orderBy("at")
    share = lambda c, name: (F.sum(name).over(so_far) + F.col(f"{c}_before")) / F.nullif(F.col(f"{c}_all"), F.lit(0))
    gaps = placed.join(totals, ["i", "task"]).select("i", "k_all", "n_all", F.abs(share("k", "known") - share("n", "new")).alias("gap"))
    found = gaps.groupBy("i").agg(F.max("k_all").alias("known_rows"), F.max("n_all").alias("new_rows"), F.max("gap").alias("max_gap"))
    names = known.sparkSession.createDataFrame(list(enumerate(cols)), "i int, feature string")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return names.join(found, "i", "left").select("feature", count("known_rows"), count("new_rows"), "max_gap")
