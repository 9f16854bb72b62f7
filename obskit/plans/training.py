"""The library trainers: the silhouette sweep that picks k and profiles the clusters, and the
quick eight-centre fit on a sample. Both use MLlib K-Means on named feature columns."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obskit.features import DEFAULT_SEED, FEATURES, K_CANDIDATES
from obskit.operators import evaluate, kmeans, sampling
from obskit.operators.kmeans_sweep import lloyd_sweep, packed, silhouettes
from obskit.operators.schema import normalize_names, require_columns
from obskit.sinks import files
from obskit.sources.tables import read_features

log = logging.getLogger("obskit.training")


def sample_key(df: DataFrame) -> Column:
    """The key that decides a row's membership in hash samples: row_id when present, else the
    source file and line number."""
    if "row_id" in df.columns:
        return F.col("row_id").cast("string")
    return F.concat_ws(":", F.col("source_file"), F.col("line_no").cast("string"))


@dataclass
class AutoKResult:
    scores: DataFrame
    best: DataFrame
    centers: DataFrame
    sizes: DataFrame
    means: DataFrame
    geo_sample: DataFrame
    model: kmeans.LloydResult
    k: int


def auto_k(df: DataFrame, cols: Sequence[str] = FEATURES, ks: Sequence[int] = K_CANDIDATES,
           seed: int = DEFAULT_SEED, max_iter: int = 50, tol: float = 1e-4,
           geo_fraction: float = 0.02, geo_cap: int = 300_000) -> AutoKResult:
    """Fit K-Means for each candidate k on the complete rows, score each labelling by
    silhouette, keep the best k and profile its clusters (sizes, centres, feature means and a
    reproducible coordinate sample).

    MLlib chooses the starting centres of each k. From there all k share every pass over the rows, which are
    persisted once for the whole sweep, with the vectors that MLlib reads and without compression, as they are
    read dozens of times. A cluster that loses all its rows keeps its centre, as in MLlib.
    """
    spark = df.sparkSession
    require_columns(df, cols)
    complete = kmeans.complete_rows(df.withColumn("_key", sample_key(df)), cols).select("_key", *cols)
    rows = kmeans.with_vectors(complete.select(*cols), cols).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    points = packed(rows.select(*cols)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        starts = kmeans.parallel_starts(rows.select("_features"), ks, seed)
        runs = lloyd_sweep(points, starts, max_iter=max_iter, tol=tol, on_empty="keep")
        found = silhouettes(points, {k: run.centers for k, run in runs.items()})
    finally:
        points.unpersist()
        rows.unpersist()
    scores = [(int(k), found.get(k)) for k in ks]
    best_k, best_s = evaluate.best_k(scores)
    model = runs[best_k]
    labelled = kmeans.assign(complete, cols, model.centers)
    sample = sampling.hash_fraction(labelled, geo_fraction, "_key", seed)
    sample = sampling.cap_by_hash(sample, geo_cap, "_key", seed)
    return AutoKResult(
        scores=evaluate.scores_frame(spark, scores),
        best=spark.createDataFrame([(best_k, best_s)], "k int, silhouette double"),
        centers=model.centers_frame(spark, cols),
        sizes=evaluate.cluster_sizes(labelled),
        means=evaluate.cluster_means(labelled, cols),
        geo_sample=sample.select(F.col("longitude").cast("double"), F.col("latitude").cast("double"), "cluster"),
        model=model,
        k=best_k,
    )


def auto_k_job(spark, input_glob: str, out_dir: str, cols: Sequence[str] = FEATURES) -> AutoKResult:
    """File form of the sweep: read feature Parquet by glob, normalise names, check the features,
    sweep, then write scores, sizes, centres, means and the coordinate sample as CSV tables."""
    result = auto_k(normalize_names(read_features(spark, input_glob), "units"), cols)
    write_report(result, out_dir)
    return result


def write_report(result: AutoKResult, out_dir: str) -> None:
    """Scores, sizes, centres, feature means and the coordinate sample as headed CSV tables."""
    files.write_csv(result.scores, f"{out_dir}/silhouette_scores")
    files.write_csv(result.sizes, f"{out_dir}/cluster_sizes")
    files.write_csv(result.centers, f"{out_dir}/cluster_centers")
    files.write_csv(result.means, f"{out_dir}/cluster_feature_means")
    files.write_csv(result.geo_sample, f"{out_dir}/geo_sample")


def quick_centers_model(df: DataFrame, cols: Sequence[str] = FEATURES, k: int = 8, fraction: float = 0.10,
                        seed: int = DEFAULT_SEED, max_iter: int = 20):
    """MLlib K-Means with k centres on a reproducible ``fraction`` sample of the complete rows.
    The sample is a seeded hash of the row key, so it does not change with partitioning."""
    require_columns(df, cols)
    points = kmeans.complete_rows(df.withColumn("_key", sample_key(df)), cols)
    sample = sampling.hash_fraction(points, fraction, "_key", seed).select(*cols)
    return kmeans.fit_kmeans(kmeans.with_vectors(sample, cols), k, seed=seed, max_iter=max_iter)


def quick_centers_job(spark, input_glob: str, out_path: str, cols: Sequence[str] = FEATURES) -> DataFrame:
    """File form of the quick trainer: centres written as one JSON array keyed by feature name."""
    model = quick_centers_model(read_features(spark, input_glob), cols)
    centers = kmeans.model_centers(model)
    table = kmeans.centers_frame(spark, list(range(len(centers))), centers, cols)
    files.write_centers_json_array(table, cols, out_path)
    return table
