"""Lloyd K-Means on points held as one array column, for vectors too wide for a column per dimension.

Every task adds up its own points with NumPy and hands on one row per cluster and dimension, so
neither the plan nor the shuffle grows with the number of points."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obskit.operators.kmeans import LloydResult, iterate

_SCHEMA = "cluster int, position int, total double, count bigint"


def vector_means(points: DataFrame, centers: Sequence[Sequence[float]]) -> dict[int, tuple[list[float], int]]:
    """Mean and size of each cluster after labelling every point with its nearest centre (squared
    Euclidean, ties to the lowest number). A cluster without points is absent.

    ``points`` has one array<double> column; its arrays are as long as the centres, without nulls."""
    places = np.asarray(centers, np.float64)
    k, width = places.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((k, width)), np.zeros(k, np.int64)
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            nearest = np.argmin([((x - c) ** 2).sum(axis=1) for c in places], axis=0)
            for j in np.unique(nearest):
                totals[j] += x[nearest == j].sum(axis=0)
            counts += np.bincount(nearest, minlength=k)
        used = np.flatnonzero(counts)
        columns = (np.repeat(used, width).astype(np.int32), np.tile(np.arange(width, dtype=np.int32), len(used)),
                   totals[used].ravel(), np.repeat(counts[used], width))
        yield pa.record_batch([pa.array(c) for c in columns], names=["cluster", "position", "total", "count"])

    sums = points.mapInArrow(add_up, _SCHEMA).groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    means: dict[int, tuple[list[float], int]] = {}
    for r in sorted(sums.collect()):
        means.setdefault(r["cluster"], ([], r["count"]))[0].append(r["total"] / r["count"])
    return means


def lloyd_vectors(points: DataFrame, seeds: Sequence[Sequence[float]], max_iter: int = 20, tol: float = 1e-3,
                  on_empty: str = "error") -> tuple[LloydResult, DataFrame]:
    """Lloyd's algorithm as in :func:`obskit.operators.kmeans.lloyd`, then one more labelling.

    Returns the run and ``(cluster, centroid array<double>, count)``, a row per cluster with points."""
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run = iterate(lambda centers: {j: m for j, (m, _) in vector_means(points, centers).items()},
                      LloydResult(ids=list(range(len(seeds))), centers=[list(s) for s in seeds], iterations=0),
                      max_iter, tol, on_empty)
        final = vector_means(points, run.centers)
    finally:
        points.unpersist()
    rows = [(j, mean, count) for j, (mean, count) in sorted(final.items())]
    return run, points.sparkSession.createDataFrame(rows, "cluster int, centroid array<double>, count bigint")
