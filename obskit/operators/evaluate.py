"""Clustering quality and profiles: silhouette in linear time, the k sweep, best-k choice,
cluster sizes and per-cluster feature means."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obskit.functions.columns import double_literal, quote
from obskit.operators.kmeans import EmptyClusterError, NotEnoughSeedsError

log = logging.getLogger("obskit.evaluate")


def cluster_sizes(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Rows per cluster, ordered by cluster."""
    return (labelled.groupBy(F.col(label).cast("int").alias("cluster"))
            .agg(F.count(F.lit(1)).alias("count")).orderBy("cluster"))


def cluster_means(labelled: DataFrame, cols: Sequence[str], label: str = "cluster", prefix: str = "mean_") -> DataFrame:
    """``mean_<col>`` per cluster in double, ordered by cluster."""
    return (labelled.groupBy(F.col(label).cast("int").alias("cluster"))
            .agg(*[F.avg(F.col(c).cast("double")).alias(prefix + c) for c in cols]).orderBy("cluster"))


def _dot_sq(cols: Sequence[str]) -> Column:
    out = None
    for c in cols:
        t = F.col(c) * F.col(c)
        out = t if out is None else out + t
    return out


def silhouette(labelled: DataFrame, cols: Sequence[str], label: str = "cluster") -> DataFrame:
    """Mean silhouette under squared Euclidean distance, in two passes and linear time.

    The mean squared distance from x to the rows of cluster C is
    ``|x|^2 - 2 x.mean(C) + mean(|y|^2 over C)``. One aggregate gives, per cluster, its size,
    mean vector and mean squared norm (k rows); a second pass scores every row with those
    figures as literals. For its own cluster, a = D * n / (n - 1) excludes the row itself;
    b is the smallest D over the other non-empty clusters; s = (b - a) / max(a, b), and s = 0
    for a one-row cluster or when a equals b. Returns one row ``(silhouette, clusters)``;
    the silhouette is null when fewer than two clusters are non-empty.
    """
    spark = labelled.sparkSession
    norm = _dot_sq(cols)
    stats = (labelled.groupBy(F.col(label).alias("_c"))
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(norm).alias("_q"),
                  *[F.avg(F.col(c)).alias(f"_m{i}") for i, c in enumerate(cols)])
             .collect())
    k = len(stats)
    if k < 2:
        return spark.createDataFrame([(None, k)], "silhouette double, clusters int")
    norm_sql = " + ".join(f"{quote(c)} * {quote(c)}" for c in cols)
    lab = quote(label)
    dist = {}
    for r in stats:
        dot = " + ".join(f"{quote(c)} * {double_literal(r[f'_m{i}'])}" for i, c in enumerate(cols))
        dist[r["_c"]] = f"(({norm_sql}) - 2.0D * ({dot}) + {double_literal(r['_q'])})"
    a_cases, size_cases = [], []
    for r in stats:
        n = int(r["_n"])
        a_val = f"{dist[r['_c']]} * {double_literal(n / (n - 1))}" if n > 1 else "0.0D"
        a_cases.append(f"WHEN {lab} = {int(r['_c'])} THEN {a_val}")
        size_cases.append(f"WHEN {lab} = {int(r['_c'])} THEN {n}")
    b_sql = "least(" + ", ".join(f"CASE WHEN {lab} != {int(c)} THEN {d} END" for c, d in dist.items()) + ")"
    scored = labelled.select(F.expr("CASE " + " ".join(a_cases) + " END").alias("_a"),
                             F.expr(b_sql).alias("_b"),
                             F.expr("CASE " + " ".join(size_cases) + " END").alias("_size"))
    s = (F.when((F.col("_size") <= 1) | (F.col("_a") == F.col("_b")), F.lit(0.0))
         .otherwise((F.col("_b") - F.col("_a")) / F.greatest(F.col("_a"), F.col("_b"))))
    return scored.agg(F.avg(s).alias("silhouette")).withColumn("clusters", F.lit(k).cast("int"))


def sweep_k(ks: Sequence[int], fit_and_label: Callable[[int], DataFrame], cols: Sequence[str]) -> list[tuple[int, float | None]]:
    """Score each candidate k by silhouette. ``fit_and_label(k)`` returns the labelled rows; a k
    that does not suit the data (an empty cluster, too few points, fewer than two clusters) gets None
    and the sweep goes on. Other errors, such as lost executors, say nothing about k and are raised."""
    scores = []
    for k in ks:
        try:
            labelled = fit_and_label(k)
            value = silhouette(labelled, cols).collect()[0]["silhouette"]
        except (EmptyClusterError, NotEnoughSeedsError, IllegalArgumentException) as exc:
            log.warning("k=%d failed: %s", k, exc)
            value = None
        if value is not None and (math.isnan(value)):
            value = None
        scores.append((int(k), value))
    return scores


def best_k(scores: Sequence[tuple[int, float | None]]) -> tuple[int, float]:
    """Highest valid silhouette; the earliest candidate wins a tie. No valid score is an error."""
    best = None
    for k, s in scores:
        if s is None or (isinstance(s, float) and math.isnan(s)):
            continue
        if best is None or s > best[1]:
            best = (k, s)
    if best is None:
        raise RuntimeError("no candidate k produced a valid silhouette")
    return best


def scores_frame(spark, scores: Sequence[tuple[int, float | None]]) -> DataFrame:
    return spark.createDataFrame([(int(k), s) for k, s in scores], "k int, silhouette double")
