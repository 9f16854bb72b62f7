"""Lloyd K-Means for many numbers of clusters at once, and their silhouettes.

All models take each iteration together: one pass over the points labels them for every model that still moves, and
every task hands on one row of sums per cluster. So a sweep reads the points as often as its longest
run, plus twice for all silhouettes, however many models it has."""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obskit.operators.kmeans import EmptyClusterError, LloydResult, iterate

log = logging.getLogger("obskit.kmeans")

Centers = Mapping[int, Sequence[Sequence[float]]]
#: Points that are compared with all centres together; their distances stay in a core's cache.
_ROWS = 1 << 10
_BLOCK = "packed_points"


def lloyd_sweep(points: DataFrame, seeds: Centers, max_iter: int = 20, tol: float = 1e-3, on_empty: str = "error") -> dict[int, LloydResult | None]:
    """A Lloyd run from each set of seeds, by the rules of :func:`obskit.operators.kmeans.lloyd`; None for
    runs in which a cluster lost all its points, unless ``on_empty='keep'`` keeps its centre.

    ``points`` holds one double column per dimension, without nulls; persist their :func:`packed` form, as every
    iteration reads them."""
    runs: dict[int, LloydResult | None] = {
        k: LloydResult(ids=list(range(len(s))), centers=[[float(v) for v in c] for c in s], iterations=0) for k, s in seeds.items()}
    for _ in range(max_iter):
        moving = {k: run.centers for k, run in runs.items() if run and not run.converged}
        if not moving:
            break
        for k, found in cluster_sums(points, moving).items():
            means = {j: (sums[:-1] / n).tolist() for j, (sums, n) in found.items()}
            try:
                runs[k] = iterate(lambda _: means, runs[k], runs[k].iterations + 1, tol, on_empty)
            except EmptyClusterError as e:
                log.warning("k=%d failed: %s", k, e)
                runs[k] = None
    return runs


def silhouettes(points: DataFrame, centers: Centers) -> dict[int, float | None]:
    """The mean silhouette of each labelling by nearest centre, as :func:`obskit.operators.evaluate.silhouette`
    defines it; None where fewer than two clusters have points."""
    figures, dimensions = {}, next((len(c[0]) for c in centers.values()), 0)
    for k, found in cluster_sums(points, centers).items() if centers else ():
        if len(found) > 1:
            sizes = np.array([n for _, n in found.values()])
            figures[k] = (np.array([c for j, c in enumerate(centers[k]) if j in found]), sizes, np.stack([s for s, _ in found.values()]) / sizes[:, None])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = dict.fromkeys(figures, 0.0), 0
        for x in _blocks(batches, dimensions):
            norm = sum(c * c for c in x)
            rows += len(norm)
            for k, (places, sizes, means) in figures.items():
                own = np.argmax(nearest(x, norm, places), axis=0)
                away = norm - 2 * (means[:, :-1] @ x) + means[:, -1:]
                at = np.arange(len(norm))
                a = away[own, at] * sizes[own] / np.maximum(sizes[own] - 1, 1)
                away[own, at] = np.inf
                b = away.min(axis=0)
                scored = (sizes[own] > 1) & (a != b)
                totals[k] += ((b - a)[scored] / np.maximum(a, b)[scored]).sum()
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array(list(totals.values()), pa.float64()), pa.array([rows] * len(totals), pa.int64())],
                              names=["k", "total", "rows"])

    if not figures:
        return dict.fromkeys(centers)
    sums = packed(points).mapInArrow(add_up, "k int, total double, rows bigint").groupBy("k").agg((F.sum("total") / F.sum("rows")).alias("mean"))
    return dict.fromkeys(centers) | {r["k"]: r["mean"] for r in sums.collect()}


def cluster_sums(points: DataFrame, centers: Centers) -> dict[int, dict[int, tuple[np.ndarray, int]]]:
    """For each set of centres, the sums and number of the points nearest to each centre, ties to the lowest.

    The sums are those of each dimension, then of the squared norms. A cluster without points is absent."""
    start = np.cumsum([0, *map(len, centers.values())])
    places = np.concatenate([np.asarray(c, float) for c in centers.values()])
    dimensions = places.shape[1]
    width = dimensions + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(places), width + 1))
        for x in _blocks(batches, dimensions):
            norm = sum(c * c for c in x)
            values = np.vstack([x, norm, np.ones(len(norm))])  # the ones add up to the number of points
            endless = ~np.isfinite(norm)
            finite = values if not endless.any() else np.where(endless, 0, values)
            own = nearest(x, norm, places, start[:-1])
            totals += own.astype(float) @ finite.T
            if finite is not values:  # the product would carry endless values into every cluster
                place, point = np.nonzero(own[:, endless])
                np.add.at(totals, place, values[:, endless].T[point])
        totals, counts = totals[:, :-1], totals[:, -1].astype(np.int64)
        used = np.flatnonzero(counts)
        columns = (np.repeat(used, width), np.tile(np.arange(width), len(used)), totals[used].ravel(), np.repeat(counts[used], width))
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.float64(), pa.int64()))], names=["place", "position", "total", "count"])

    sums = packed(points).mapInArrow(add_up, "place int, position int, total double, count bigint").groupBy("place", "position").agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    totals, counts = np.zeros((len(places), width)), np.zeros(len(places), np.int64)
    for r in sums.collect():
        totals[r["place"], r["position"]], counts[r["place"]] = r["total"], r["count"]
    return {k: {int(i - begin): (totals[i], int(counts[i])) for i in range(begin, end) if counts[i]} for k, begin, end in zip(centers, start, start[1:])}


def nearest(x: np.ndarray, norm: np.ndarray, places: np.ndarray, starts: Sequence[int] = (0,)) -> np.ndarray:
    """Which centre (row) is nearest to which point (column), ties to the lowest.

    ``x`` has a row per dimension, ``norm`` the squared norms of its points. ``places`` may hold the centres of several
    models, which begin at ``starts``; each point then has a nearest centre in every model. One matrix product orders
    the centres of nearly all points; where rounding could change the order, the distances themselves decide."""
    height = (places * places).sum(axis=1)
    rough = np.column_stack([-2 * places, height]) @ np.vstack([x, np.ones(len(norm))])
    slack = 8 * (len(x) + 4) * sys.float_info.epsilon * (norm + height.max())
    own = np.empty(rough.shape, bool)
    models = [slice(begin, end) for begin, end in zip(starts, [*starts[1:], len(places)])]
    for m in models:
        np.less_equal(rough[m], rough[m].min(axis=0) + slack, out=own[m])
    if np.count_nonzero(own) != len(models) * len(norm) or not np.isfinite(slack).all():
        for m in models:
            unsure = np.flatnonzero((np.count_nonzero(own[m], axis=0) != 1) | ~np.isfinite(slack))
            if len(unsure):
                own[m, unsure] = np.argmin(_distances(x[:, unsure], places[m]), axis=1) == np.arange(m.stop - m.start)[:, None]
    return own


def packed(points: DataFrame) -> DataFrame:
    """The points in blocks of bytes, one column after another, which reach NumPy without a step for each value.

    Points that are packed already are returned as they are."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([c.to_numpy(zero_copy_only=False) for c in batch.columns], float)
            blocks = [x[:, i:i + _ROWS].tobytes() for i in range(0, batch.num_rows, _ROWS)]
            yield pa.record_batch([pa.array(blocks, pa.binary())], names=[_BLOCK])

    return points if points.columns == [_BLOCK] else points.mapInArrow(pack, f"{_BLOCK} binary")


def _blocks(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[np.ndarray]:
    """The blocks of packed points, with a row per dimension."""
    for batch in batches:
        for block in batch.column(0):
            yield np.frombuffer(block.as_buffer()).reshape(dimensions, -1)


def _distances(x: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Squared distances, summed in order of the dimensions as the column expressions do."""
    return sum((c[:, None] - p) ** 2 for c, p in zip(x, places.T))
