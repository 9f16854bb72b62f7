"""Reproducible samples keyed by a hash of the row key, so a row's presence depends only on its
key and never on partitioning or row order; and exact "first n by hash" caps without a global
sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obskit.functions.columns import hash_unit

_TWO32 = 4294967296.0


def hash_fraction(df: DataFrame, fraction: float, key: str, seed: int = 42) -> DataFrame:
    """Keep a row when md5('<seed>:<key>') read as a 32-bit unsigned number, divided by 2^32,
    is below ``fraction``."""
    return df.filter(hash_unit(F.col(key), seed) / F.lit(_TWO32) < F.lit(float(fraction)))


def cap_by_hash(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """All rows if there are at most ``n``; otherwise the ``n`` rows with the smallest
    (hash, key).

    Two histogram rounds over the hash bits (65,536 buckets each, so at most that many rows
    reach the driver) find a hash cut-off that keeps at most ``n`` plus a handful of rows; only
    those survivors enter the final top-n, so no task ever merges more than about ``n`` rows.
    """
    h = hash_unit(F.col(key), seed)
    hashed = df.withColumn("_h", h)
    total = hashed.count()
    if total <= n:
        return df
    lo, hi, need = 0, 1 << 32, n  # rows with _h < lo are all kept; look inside [lo, hi)
    for shift in (16, 0):
        width = (hi - lo) >> 16 if shift == 16 else 1
        bucket = F.floor((F.col("_h") - F.lit(lo)) / F.lit(width)).cast("bigint")
        counts = (hashed.filter((F.col("_h") >= lo) & (F.col("_h") < hi))
                  .groupBy(bucket.alias("b")).count().orderBy("b").collect())
        acc = 0
        for r in counts:
            if acc + r["count"] >= need:
                lo, hi = lo + r["b"] * width, lo + (r["b"] + 1) * width
                need -= acc
                break
            acc += r["count"]
        if hi - lo <= 1:
            break
    survivors = hashed.filter(F.col("_h") < F.lit(hi))
    return survivors.orderBy("_h", key).limit(n).drop("_h")
