"""The Lloyd trainer over point text files: parse and count rejects, seed (first k points of the
first file, or a uniform draw among its first N), iterate to a shift threshold, publish centres
with counts after one more update, write them as JSON lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import DEFAULT_SEED, FEATURES
from obskit.operators import kmeans
from obskit.sinks import files
from obskit.sources import points as point_source
from obskit.sources.lines import read_text_lines

log = logging.getLogger("obskit.lloyd")


def first_file_points(points: DataFrame, lines: DataFrame) -> DataFrame:
    """Valid points of the first file (the smallest path among all lines)."""
    first = lines.agg(F.min("file_path")).first()[0]
    return points.filter(F.col("file_path") == F.lit(first))


def first_k_seeds(points: DataFrame, lines: DataFrame, k: int, cols: Sequence[str] = FEATURES) -> DataFrame:
    """The first ``k`` valid points of the first file by line number, as clusters 0..k-1."""
    chosen = first_file_points(points, lines).orderBy("line_no").limit(k).collect()
    if len(chosen) < k:
        raise kmeans.NotEnoughSeedsError(f"the first file holds {len(chosen)} valid points, need {k}")
    spark = points.sparkSession
    schema = "cluster int, file_path string, line_no bigint, " + ", ".join(f"`{c}` double" for c in cols)
    return spark.createDataFrame([(i, r["file_path"], r["line_no"], *[r[c] for c in cols]) for i, r in enumerate(chosen)],
                                 schema)


def random_seeds(points: DataFrame, lines: DataFrame, k: int, n: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``k`` points drawn uniformly from the first ``n`` valid points of the first file."""
    out = kmeans.seed_random(first_file_points(points, lines), k, ["line_no"], n, seed, key="line_no")
    return out.select("cluster", "file_path", "line_no", *FEATURES)


def seeds_list(seeds: DataFrame, cols: Sequence[str] = FEATURES) -> tuple[list[int], list[list[float]]]:
    return kmeans.centers_from_frame(seeds, cols)


@dataclass
class LloydRun:
    result: kmeans.LloydResult
    summary: DataFrame


def run_lloyd(points: DataFrame, seeds: DataFrame, tol: float, max_iter: int, cols: Sequence[str] = FEATURES,
              start_iter: int = 0, state_dir: str | None = None, on_empty: str = "error") -> LloydRun:
    """Lloyd loop from a seed table, then the publishing update (means and counts)."""
    ids, centers = seeds_list(seeds, cols)
    pts = points.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        result = kmeans.lloyd(pts, cols, centers, ids, max_iter=max_iter, tol=tol, on_empty=on_empty,
                              start_iter=start_iter, state_dir=state_dir)
        summary = kmeans.summarize(pts, cols, result.centers, result.ids)
        # One row per cluster: keep the rows themselves and release the points.
        return LloydRun(result, points.sparkSession.createDataFrame(summary.collect(), summary.schema))
    finally:
        pts.unpersist()


def lloyd_job(spark: SparkSession, input_path: str, output_path: str, k: int = 6, tol: float = 1e-3,
              max_iter: int = 20, sep: str = ",", seed_lines: int | None = None,
              cols: Sequence[str] = FEATURES, seed: int = DEFAULT_SEED) -> LloydRun:
    """File form of the Lloyd trainer: read point text under ``input_path``, log rejected lines per
    reason and every shift, write the final centres with counts as JSON lines to
    ``output_path``. ``seed_lines`` switches from first-k seeding to a uniform draw among the
    first ``seed_lines`` valid points."""
    lines = read_text_lines(spark, input_path)
    for r in point_source.point_rejects(lines, cols, sep).collect():
        log.info("point lines %s: %d", r["reason"], r["lines"])
    pts = point_source.read_points(lines, cols, sep)
    seeds = (random_seeds(pts, lines, k, seed_lines, seed) if seed_lines else first_k_seeds(pts, lines, k, cols))
    run = run_lloyd(pts, seeds, tol, max_iter, cols)
    for i, s in enumerate(run.result.history, start=1):
        log.info("iteration %d shift %.6g", i, s)
    files.write_centers_json_lines(run.summary, output_path)
    return run
