"""K-Means on DataFrames: nearest-centre assignment, the mean update, the Lloyd loop with its
observable rules (seeding, tie-breaking, empty clusters, the extra publishing step), seeding,
and the MLlib model for the library trainers.

Points are rows with one double column per dimension. Centroids are small (k rows) and enter
each iteration's plan as literals, so an iteration is one scan of the persisted points, a
map-side partial aggregate and a k-row collect — no join and no shuffle of points.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.functions.columns import hash_unit, missing, nearest_center

log = logging.getLogger("obskit.kmeans")


class EmptyClusterError(RuntimeError):
    """A Lloyd update left a cluster without points."""


class NotEnoughSeedsError(RuntimeError):
    """Fewer valid points than clusters were available for seeding."""


@dataclass
class LloydResult:
    ids: list[int]
    centers: list[list[float]]
    iterations: int
    history: list[float] = field(default_factory=list)
    converged: bool = False

    def centers_frame(self, spark: SparkSession, cols: Sequence[str]) -> DataFrame:
        return centers_frame(spark, self.ids, self.centers, cols)


def centers_frame(spark: SparkSession, ids: Sequence[int], centers: Sequence[Sequence[float]],
                  cols: Sequence[str], extra: dict | None = None) -> DataFrame:
    """A k-row DataFrame ``(cluster, <cols>...)`` from driver-side centroids."""
    schema = "cluster int, " + ", ".join(f"`{c}` double" for c in cols)
    rows = [(int(i), *[float(v) for v in c]) for i, c in zip(ids, centers)]
    df = spark.createDataFrame(rows, schema)
    for name, value in (extra or {}).items():
        df = df.withColumn(name, F.lit(value))
    return df


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all present and not NaN, widened to double."""
    cond = None
    for c in cols:
        ok = ~missing(c)
        cond = ok if cond is None else cond & ok
    return df.filter(cond).withColumns({c: F.col(c).cast("double") for c in cols})


def assign(df: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]],
           ids: Sequence[int] | None = None, out: str = "cluster") -> DataFrame:
    """Label each row with the nearest centre (squared Euclidean, ties to the lowest id).
    A projection only: no shuffle."""
    return df.withColumn(out, nearest_center(cols, centers, ids).cast("int"))


def update(labelled: DataFrame, cols: Sequence[str], label: str = "cluster") -> DataFrame:
    """Mean of each column and row count per cluster; a cluster without rows has no row."""
    return labelled.groupBy(label).agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in cols],
        F.count(F.lit(1)).alias("count"),
    )


def centers_from_frame(centroids: DataFrame, cols: Sequence[str]) -> tuple[list[int], list[list[float]]]:
    """Collect a small centroid table ordered by cluster."""
    rows = centroids.orderBy("cluster").collect()
    return [int(r["cluster"]) for r in rows], [[float(r[c]) for c in cols] for r in rows]


def max_shift(old: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Largest Euclidean move between two centroid tables matched on ``cluster``:
    one row ``(cluster, max_shift)``, the lowest cluster on a tie."""
    o = old.select("cluster", *[F.col(c).alias(f"_o_{c}") for c in cols])
    sq = None
    for c in cols:
        d = F.col(c) - F.col(f"_o_{c}")
        sq = d * d if sq is None else sq + d * d
    moves = new.join(o, "cluster").select("cluster", F.sqrt(sq).alias("max_shift"))
    return moves.orderBy(F.desc("max_shift"), "cluster").limit(1)


def _shift(a: Sequence[float], b: Sequence[float]) -> float:
    return math.sqrt(sum((x - y) * (x - y) for x, y in zip(a, b)))


def save_state(spark: SparkSession, state_dir: str, ids, centers, cols, iteration: int) -> None:
    """Save centroids and the iteration count; each save is a new folder, so a stop during a
    write leaves the previous state intact."""
    (centers_frame(spark, ids, centers, cols, {"saved_iter": iteration}).coalesce(1)
     .write.mode("overwrite").parquet(f"{state_dir}/iter={iteration:05d}"))


def load_state(spark: SparkSession, state_dir: str, cols: Sequence[str]):
    """Latest complete saved state as ``(ids, centers, iteration)``, or None."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(state_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return None
    done = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if name.startswith("iter=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    if not done:
        return None
    it = max(done)
    ids, centers = centers_from_frame(spark.read.parquet(f"{state_dir}/iter={it:05d}"), cols)
    return ids, centers, it


def iterate(move: Callable[[list[list[float]]], dict[int, list[float]]], start: LloydResult, max_iter: int,
            tol: float, on_empty: str = "error", save: Callable[[LloydResult], None] | None = None) -> LloydResult:
    """The Lloyd loop. ``move`` returns the mean of each non-empty cluster's points for the given
    centres; ``save`` is called after every iteration. See :func:`lloyd` for the rules."""
    if on_empty not in ("error", "keep"):
        raise ValueError("on_empty must be 'error' or 'keep'")
    run = start
    while run.iterations < max_iter:
        found = move(run.centers)
        missing_ids = [i for i in run.ids if i not in found]
        if missing_ids and on_empty == "error":
            raise EmptyClusterError(f"clusters {missing_ids} received no points at iteration {run.iterations + 1}")
        new = [found.get(i, c) for i, c in zip(run.ids, run.centers)]
        shift = max(_shift(a, b) for a, b in zip(run.centers, new))
        run.centers = new
        run.iterations += 1
        run.history.append(shift)
        log.info("lloyd iteration %d: max shift %.6g", run.iterations, shift)
        if save:
            save(run)
        if shift <= tol:
            run.converged = True
            break
    return run


def lloyd(points: DataFrame, cols: Sequence[str], seeds: Sequence[Sequence[float]],
          ids: Sequence[int] | None = None, max_iter: int = 20, tol: float = 1e-3,
          on_empty: str = "error", start_iter: int = 0, state_dir: str | None = None) -> LloydResult:
    """Lloyd's algorithm from given seeds.

    Each iteration labels every point with its nearest centre (ties to the lowest id) and
    moves each centre to the mean of its points. The loop stops after the first iteration whose
    largest Euclidean move is at most ``tol``, or when ``max_iter`` iterations have run in total
    (``start_iter`` of them before this call, for a resumed run). ``on_empty='error'`` raises
    :class:`EmptyClusterError` when a cluster loses all its points; ``'keep'`` keeps its centre.
    With ``state_dir`` the centroids and iteration count are saved after every iteration.

    The points are persisted once (memory, spilling to disk) and every iteration reuses them;
    each iteration is one aggregate returning k rows to the driver.
    """
    ids = list(range(len(seeds))) if ids is None else [int(i) for i in ids]
    spark = points.sparkSession
    owned = not points.is_cached
    pts = points.select(*cols).persist(StorageLevel.MEMORY_AND_DISK) if owned else points

    def move(centers: list[list[float]]) -> dict[int, list[float]]:
        return {int(r["cluster"]): [float(r[c]) for c in cols] for r in update(assign(pts, cols, centers, ids), cols).collect()}

    def save(run: LloydResult) -> None:
        save_state(spark, state_dir, ids, run.centers, cols, run.iterations)

    start = LloydResult(ids=ids, centers=[[float(v) for v in s] for s in seeds], iterations=start_iter)
    try:
        return iterate(move, start, max_iter, tol, on_empty, save if state_dir else None)
    finally:
        if owned:
            pts.unpersist()


def summarize(points: DataFrame, cols: Sequence[str], centers: Sequence[Sequence[float]],
              ids: Sequence[int] | None = None, keep_empty: bool = False) -> DataFrame:
    """One more labelling and update: per cluster the mean of its points and ``count``.
    With ``keep_empty`` a cluster without points appears with its given centre and count 0."""
    ids = list(range(len(centers))) if ids is None else list(ids)
    out = update(assign(points, cols, centers, ids), cols)
    out = out.select(F.col("cluster").cast("int"), *cols, F.col("count").cast("bigint"))
    if keep_empty:
        given = centers_frame(points.sparkSession, ids, centers, cols)
        g = given.select("cluster", *[F.col(c).alias(f"_g_{c}") for c in cols])
        out = (g.join(out, "cluster", "left")
               .select("cluster", *[F.coalesce(F.col(c), F.col(f"_g_{c}")).alias(c) for c in cols],
                       F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))
    return out


def seed_first(points: DataFrame, cols: Sequence[str], k: int, order_by: Sequence[str]) -> list[list[float]]:
    """The first ``k`` points in ``order_by`` order (a top-k, not a sort of the input)."""
    rows = points.orderBy(*order_by).limit(k).select(*cols).collect()
    if len(rows) < k:
        raise NotEnoughSeedsError(f"need {k} seed points, found {len(rows)}")
    return [[float(r[c]) for c in cols] for r in rows]


def seed_random(points: DataFrame, k: int, order_by: Sequence[str], n: int, seed: int = 42,
                key: str | None = None) -> DataFrame:
    """``k`` points drawn uniformly, without replacement, from the first ``n`` points in
    ``order_by`` order. Every k-subset is equally likely and the same seed gives the same draw.

    The cut-off of the first ``n`` is found from the ordering keys alone; the draw orders the
    candidates by a seeded hash of their key, so no candidate list reaches the driver. Returns
    the k chosen rows with ``cluster`` 0..k-1 in draw order.
    """
    key = key or order_by[-1]
    keys = points.select(*order_by).orderBy(*order_by).limit(n)
    last = keys.orderBy(*[F.desc(c) for c in order_by]).limit(1).collect()
    if not last:
        raise NotEnoughSeedsError(f"need {k} seed points, found 0")
    cond = None
    # Lexicographic "order_by <= last" over the ordering columns.
    for i in reversed(range(len(order_by))):
        c, v = F.col(order_by[i]), F.lit(last[0][order_by[i]])
        here = (c <= v) if cond is None else ((c < v) | ((c == v) & cond))
        cond = here
    cands = points.filter(cond).withColumn("_draw", hash_unit(F.col(key), seed))
    chosen = cands.orderBy("_draw", *order_by).limit(k)
    rows = chosen.collect()
    if len(rows) < k:
        raise NotEnoughSeedsError(f"need {k} seed points, found {len(rows)}")
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("cluster", T.IntegerType())]
                          + [f for f in chosen.schema.fields if f.name != "_draw"])
    data = [(i, *[r[f.name] for f in schema.fields[1:]]) for i, r in enumerate(rows)]
    return points.sparkSession.createDataFrame(data, schema)


# ---- MLlib ----------------------------------------------------------------------------------

def with_vectors(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add the named columns as one MLlib vector, ``_features``."""
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=list(cols), outputCol="_features", handleInvalid="error").transform(df)


def fit_kmeans(vectors: DataFrame, k: int, seed: int = 42, max_iter: int = 20, tol: float = 1e-4, solver: str = "auto"):
    """Fit MLlib K-Means (parallel k-means++ start) on rows from :func:`with_vectors`. Persist them
    to fit several models; for a single fit MLlib keeps its own copy."""
    from pyspark.ml.clustering import KMeans

    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, solver=solver, featuresCol="_features", predictionCol="cluster").fit(vectors)


def parallel_starts(vectors: DataFrame, ks: Sequence[int], seed: int = 42, at_once: int = 2) -> dict[int, list[list[float]]]:
    """The centres from which :func:`fit_kmeans` starts for each k. A k that doesn't suit the rows is left out.

    ``vectors`` come best from persisted columns without being persisted themselves: a start passes over them
    several times, and MLlib's row solver then keeps them as objects meanwhile instead of decoding them for each pass.
    A start consists of short jobs that leave part of a cluster idle, so some are made ``at_once``."""
    def start(k: int) -> list[list[float]] | None:
        try:
            return model_centers(fit_kmeans(vectors, k, seed=seed, max_iter=0, solver="row"))
        except IllegalArgumentException as exc:
            log.warning("k=%d failed: %s", k, exc)
            return None

    with ThreadPoolExecutor(at_once) as pool:
        found = zip(ks, pool.map(inheritable_thread_target(vectors.sparkSession)(start), ks))
        return {k: centers for k, centers in found if centers}


def model_centers(model) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def predict(model, vectors: DataFrame) -> DataFrame:
    """Label rows from :func:`with_vectors` with a fitted model as ``cluster`` (int)."""
    return model.transform(vectors).drop("_features").withColumn("cluster", F.col("cluster").cast("int"))
