"""Named queries over the standardised feature table (``feature_rows``), saved centroid sets
(``centroid_sets``) and wide vectors (``embeddings``): assignment, Lloyd runs, silhouette,
the k sweeps, library K-Means and reproducible samples. Each takes ``(spark, root)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import DEFAULT_SEED, FEATURES, K_CANDIDATES
from obskit.operators import clean, evaluate, kmeans, sampling
from obskit.operators.kmeans_sweep import lloyd_sweep, packed, silhouettes
from obskit.operators.vector_kmeans import lloyd_vectors
from obskit.session import work_dir
from obskit.sources.tables import read_table


def complete_features(spark: SparkSession, root: str) -> DataFrame:
    """feature_rows rows whose eight features are present and not NaN, widened to double."""
    return kmeans.complete_rows(read_table(spark, root, "feature_rows"), FEATURES)


def centroid_set(spark: SparkSession, root: str, name: str) -> tuple[list[int], list[list[float]], int]:
    """A saved centroid set as (cluster ids, centres, iterations already run)."""
    rows = (read_table(spark, root, "centroid_sets").filter(F.col("set_name") == name)
            .dropDuplicates(["cluster"]).orderBy("cluster").collect())
    if not rows:
        raise ValueError(f"no centroid set named {name!r}")
    return ([int(r["cluster"]) for r in rows], [[float(r[c]) for c in FEATURES] for r in rows],
            int(rows[0]["saved_iter"]))


def _labelled(spark: SparkSession, root: str, set_name: str) -> DataFrame:
    ids, centers, _ = centroid_set(spark, root, set_name)
    return kmeans.assign(complete_features(spark, root), FEATURES, centers, ids)


def assign_nearest(spark: SparkSession, root: str) -> DataFrame:
    """row_id and the nearest 'regime_k8' centre."""
    return _labelled(spark, root, "regime_k8").select("row_id", "cluster")


def update_centroids(spark: SparkSession, root: str) -> DataFrame:
    """One Lloyd update from the 'regime_k8' centres: per cluster the mean of its rows and count."""
    return kmeans.update(_labelled(spark, root, "regime_k8"), FEATURES).select(
        F.col("cluster").cast("int"), *FEATURES, F.col("count").cast("bigint"))


def centroid_shift(spark: SparkSession, root: str) -> DataFrame:
    """Largest Euclidean move from 'regime_k8' to 'regime_k8_next' and where it happens."""
    sets = read_table(spark, root, "centroid_sets").dropDuplicates(["set_name", "cluster"])
    old = sets.filter(F.col("set_name") == "regime_k8")
    new = sets.filter(F.col("set_name") == "regime_k8_next")
    return kmeans.max_shift(old, new, FEATURES).select(F.col("cluster").cast("int"), "max_shift")


def _stored_seed_run(spark: SparkSession, root: str, set_name: str = "regime_k6", on_empty: str = "error"):
    ids, centers, _ = centroid_set(spark, root, set_name)
    points = complete_features(spark, root)
    return points, kmeans.lloyd(points, FEATURES, centers, ids, max_iter=20, tol=1e-3, on_empty=on_empty)


def lloyd_from_stored_seeds(spark: SparkSession, root: str) -> DataFrame:
    """Lloyd from 'regime_k6': the centres where the loop stops and the iterations run."""
    _, result = _stored_seed_run(spark, root)
    return result.centers_frame(spark, FEATURES).withColumn("iterations", F.lit(result.iterations).cast("int"))


def final_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """The publishing step after the 'regime_k6' run: one more labelling and update."""
    points, result = _stored_seed_run(spark, root)
    return kmeans.summarize(points, FEATURES, result.centers, result.ids)


def lloyd_empty_cluster_keep(spark: SparkSession, root: str) -> DataFrame:
    """Lloyd from 'dup_seed_k5' keeping the centre of a cluster that receives no rows."""
    points, result = _stored_seed_run(spark, root, "dup_seed_k5", on_empty="keep")
    return kmeans.summarize(points, FEATURES, result.centers, result.ids, keep_empty=True)


def silhouette_stored_model(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of the 'regime_k4' labelling and the number of non-empty clusters."""
    return evaluate.silhouette(_labelled(spark, root, "regime_k4"), FEATURES)


def cluster_sizes_stored(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.cluster_sizes(_labelled(spark, root, "regime_k8"))


def lloyd_sweep_scores(points: DataFrame, ks=K_CANDIDATES, order_by: str = "row_id") -> list[tuple[int, float | None]]:
    """Silhouette per k of deterministic Lloyd fits seeded with the rows first in ``order_by``; None for a k
    with too few rows, with a cluster that loses all its points, or with fewer than two clusters.
    The points are persisted once, and all k share every pass over them."""
    first = [list(r) for r in points.orderBy(order_by).limit(max(ks)).select(*FEATURES).collect()]
    pts = packed(points.select(*FEATURES)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        runs = lloyd_sweep(pts, {k: first[:k] for k in ks if len(first) >= k}, max_iter=20, tol=1e-3)
        scores = silhouettes(pts, {k: run.centers for k, run in runs.items() if run})
    finally:
        pts.unpersist()
    return [(k, scores.get(k)) for k in ks]


def k_sweep_lloyd(spark: SparkSession, root: str) -> DataFrame:
    return evaluate.scores_frame(spark, lloyd_sweep_scores(complete_features(spark, root)))


def select_best_k_lloyd(spark: SparkSession, root: str) -> DataFrame:
    k, s = evaluate.best_k(lloyd_sweep_scores(complete_features(spark, root)))
    return spark.createDataFrame([(k, s)], "k int, silhouette double")


EMBED_DIM = 64


def valid_embeddings(spark: SparkSession, root: str, dim: int = EMBED_DIM) -> DataFrame:
    """Embeddings with exactly ``dim`` finite elements, as ``vec_id`` and ``embedding`` in double."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    rows = read_table(spark, root, "embeddings").where(x.isNotNull() & (F.size(x) == dim) & finite)
    return rows.select("vec_id", x.cast("array<double>").alias("embedding"))


def lloyd_embeddings(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Lloyd K-Means on 64-dimensional vectors seeded with the k smallest vec_id; returns
    ``(cluster, centroid array<double>, count)`` after one publishing update."""
    points = valid_embeddings(spark, root)
    seeds = [r["embedding"] for r in points.orderBy("vec_id").limit(k).collect()]
    if len(seeds) < k:
        raise kmeans.NotEnoughSeedsError(f"need {k} seed vectors, found {len(seeds)}")
    return lloyd_vectors(points.select("embedding"), seeds, max_iter=20, tol=1e-3)[1]


def sample_fraction_hash(spark: SparkSession, root: str) -> DataFrame:
    """Ten percent of feature_rows chosen by a seeded hash of row_id."""
    return sampling.hash_fraction(read_table(spark, root, "feature_rows"), 0.10, "row_id", DEFAULT_SEED)


def geo_sample_hash(spark: SparkSession, root: str) -> DataFrame:
    """Two percent of labelled complete rows by hash of row_id, capped at 300,000."""
    labelled = _labelled(spark, root, "regime_k8")
    cands = sampling.hash_fraction(labelled, 0.02, "row_id", DEFAULT_SEED)
    return sampling.cap_by_hash(cands, 300_000, "row_id", DEFAULT_SEED).select(
        "row_id", "longitude", "latitude", "cluster")


def sample_at_most_n(spark: SparkSession, root: str) -> DataFrame:
    """All complete rows, or the 200,000 with the smallest (hash, row_id)."""
    complete = clean.drop_incomplete(read_table(spark, root, "feature_rows"), FEATURES)
    return sampling.cap_by_hash(complete, 200_000, "row_id", DEFAULT_SEED).select("row_id", *FEATURES)


# ---- library K-Means trainers -------------------------------------------------------------------

def _centers_table(spark: SparkSession, model) -> DataFrame:
    centers = kmeans.model_centers(model)
    return kmeans.centers_frame(spark, list(range(len(centers))), centers, FEATURES)


def kmeans_fit_library(spark: SparkSession, root: str) -> DataFrame:
    """MLlib K-Means, k = 8, seed 42, at most 20 iterations, tolerance 1e-4, on all complete rows.
    The fitted model is saved under the shared checkpoint folder for later prediction."""
    model = kmeans.fit_kmeans(kmeans.with_vectors(complete_features(spark, root), FEATURES), k=8, seed=DEFAULT_SEED, max_iter=20)
    model.write().overwrite().save(work_dir(spark, "kmeans-model"))
    return _centers_table(spark, model)


def quick_centers(spark: SparkSession, root: str) -> DataFrame:
    """Eight MLlib centres fitted on a ten percent hash sample of the complete rows."""
    from obskit.plans.training import quick_centers_model

    model = quick_centers_model(read_table(spark, root, "feature_rows"))
    return _centers_table(spark, model)


def _auto_k(spark: SparkSession, root: str):
    from obskit.plans.training import auto_k

    return auto_k(read_table(spark, root, "feature_rows"))


def auto_k_scores(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).scores


def auto_k_best(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).best


def auto_k_centers(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).centers


def auto_k_cluster_sizes(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).sizes


def auto_k_cluster_means(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).means


def auto_k_geo_sample(spark: SparkSession, root: str) -> DataFrame:
    return _auto_k(spark, root).geo_sample
