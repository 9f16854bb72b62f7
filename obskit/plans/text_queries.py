"""Named queries over delivered text: station CSV files (``csv_lines``) and point files
(``point_lines``), both stored as one row per line. Each takes ``(spark, root)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import DEFAULT_SEED, FEATURES
from obskit.operators import kmeans, stats
from obskit.plans import feature_etl as fe
from obskit.plans import lloyd_job as lj
from obskit.plans import strict_etl as se
from obskit.plans.audit_etl import audit_lines
from obskit.plans.model_queries import centroid_set
from obskit.session import shared_folder, work_dir
from obskit.sinks import files
from obskit.sources import points as point_source
from obskit.sources import station_csv
from obskit.sources.tables import read_table


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def point_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "point_lines")


# ---- station CSV files ------------------------------------------------------------------------

def csv_station_rows(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of every station file, matched by slug-normalised column name."""
    return station_csv.station_rows(csv_lines(spark, root).drop("received_at"), "slug")


def csv_file_dialects(spark: SparkSession, root: str) -> DataFrame:
    return station_csv.file_dialects(csv_lines(spark, root))


def header_name_forms(spark: SparkSession, root: str) -> DataFrame:
    return station_csv.header_names(csv_lines(spark, root))


def csv_column_types(spark: SparkSession, root: str) -> DataFrame:
    return station_csv.column_types(csv_lines(spark, root))


def feature_etl(spark: SparkSession, root: str) -> DataFrame:
    """Clean float feature rows from the raw station files (feature rules)."""
    return fe.feature_rows(csv_lines(spark, root).drop("received_at"))


def feature_etl_stats(spark: SparkSession, root: str) -> DataFrame:
    return fe.feature_stats(feature_etl(spark, root))


def feature_etl_zscores(spark: SparkSession, root: str) -> DataFrame:
    rows = feature_etl(spark, root)
    return fe.zscores(rows, fe.feature_stats(rows))


def bad_file_report(spark: SparkSession, root: str) -> DataFrame:
    return fe.bad_file_report(csv_lines(spark, root).drop("received_at"))


def strict_etl(spark: SparkSession, root: str) -> DataFrame:
    """Strict z-scored rows without five-sigma outliers."""
    return se.strict_etl(csv_lines(spark, root).drop("received_at"))


def strict_etl_stats(spark: SparkSession, root: str) -> DataFrame:
    return se.strict_stats(se.strict_kept(csv_lines(spark, root).drop("received_at")))


def strict_etl_rejections(spark: SparkSession, root: str) -> DataFrame:
    return se.strict_rejections(csv_lines(spark, root).drop("received_at"))


# ---- point text files -------------------------------------------------------------------------

def _points(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    lines = point_lines(spark, root)
    return point_source.read_points(lines), lines


def point_text_rows(spark: SparkSession, root: str) -> DataFrame:
    return _points(spark, root)[0]


def point_text_rejects(spark: SparkSession, root: str) -> DataFrame:
    return point_source.point_rejects(point_lines(spark, root))


def seed_first_k(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    pts, lines = _points(spark, root)
    return lj.first_k_seeds(pts, lines, k)


def seed_random_prefix(spark: SparkSession, root: str, k: int = 8, n: int = 200_000) -> DataFrame:
    pts, lines = _points(spark, root)
    return lj.random_seeds(pts, lines, k, n, DEFAULT_SEED)


def _lloyd_first_k(spark: SparkSession, root: str, k: int = 6, tol: float = 1e-3, max_iter: int = 20) -> lj.LloydRun:
    pts, lines = _points(spark, root)
    return lj.run_lloyd(pts, lj.first_k_seeds(pts, lines, k), tol, max_iter)


def lloyd_centers(spark: SparkSession, root: str) -> DataFrame:
    """k = 6 from the first points of the first file, threshold 0.001, at most 20 iterations;
    centres with counts after the publishing update."""
    return _lloyd_first_k(spark, root).summary


def lloyd_shift_history(spark: SparkSession, root: str) -> DataFrame:
    """Largest centre move of every iteration of the lloyd_centers run (no rows if it fails)."""
    try:
        history = _lloyd_first_k(spark, root).result.history
    except kmeans.EmptyClusterError:
        history = []
    return spark.createDataFrame([(i, s) for i, s in enumerate(history, start=1)], "iteration int, max_shift double")


def lloyd_centers_random_seed(spark: SparkSession, root: str) -> DataFrame:
    """k = 8 from a uniform draw among the first 200,000 points, threshold 0.02, at most 10
    iterations, over the points of all files."""
    pts, lines = _points(spark, root)
    seeds = lj.random_seeds(pts, lines, 8, 200_000, DEFAULT_SEED)
    return lj.run_lloyd(pts, seeds, 0.02, 10).summary


def lloyd_resume(spark: SparkSession, root: str) -> DataFrame:
    """Continue the saved run 'saved_run_k6' (7 iterations done) to at most 20 in total,
    saving the centroids after every iteration, then publish centres with counts."""
    ids, centers, done = centroid_set(spark, root, "saved_run_k6")
    seeds = kmeans.centers_frame(spark, ids, centers, FEATURES)
    pts, _ = _points(spark, root)
    state = work_dir(spark, "lloyd-state")
    kmeans.save_state(spark, state, ids, centers, FEATURES, done)
    loaded = kmeans.load_state(spark, state, FEATURES)
    ids, centers, done = loaded
    seeds = kmeans.centers_frame(spark, ids, centers, FEATURES)
    run = lj.run_lloyd(pts, seeds, 1e-3, 20, start_iter=done, state_dir=state)
    files.write_centers_json_lines(run.summary, f"{state}/final")
    return run.summary


def centroid_text_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write each saved centroid set as tab-and-comma text to its own output, read it back."""
    sets = read_table(spark, root, "centroid_sets").dropDuplicates(["set_name", "cluster"])
    out = shared_folder(spark, "centroid-text")
    files.save_centroid_sets(sets, FEATURES, out)
    return files.load_centroid_sets(spark, out, FEATURES).select("set_name", "cluster", "line", *FEATURES)


def audit_etl_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Audit-cleaned rows of every station file; also writes them, the report and the summary."""
    return audit_lines(csv_lines(spark, root), shared_folder(spark, "audit-files")).clean


def strict_etl_to_lloyd(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Strict cleaning, per-source point files as the hand-off, then Lloyd (threshold 0.02, at
    most 10 iterations) seeded with the first k rows of the smallest source file."""
    z = se.strict_etl(csv_lines(spark, root).drop("received_at"))
    hand_off = work_dir(spark, "strict-points")
    se.write_point_files(z, hand_off)
    from obskit.sources.lines import read_text_lines

    pts = point_source.read_points(read_text_lines(spark, hand_off, glob="*.csv"))
    # Seeds come from the cleaned rows themselves, in source line order.
    seed_rows = z.orderBy("source_file", "line_no").limit(k).collect()
    if len(seed_rows) < k or len({r["source_file"] for r in seed_rows}) != 1:
        raise kmeans.NotEnoughSeedsError(f"the first source file holds fewer than {k} rows")
    seeds = kmeans.centers_frame(spark, list(range(k)), [[r[c] for c in FEATURES] for r in seed_rows], FEATURES)
    run = lj.run_lloyd(pts, seeds, 0.02, 10)
    files.write_centers_json_lines(run.summary, f"{hand_off}-centers")
    return run.summary


def feature_etl_to_auto_k(spark: SparkSession, root: str) -> DataFrame:
    """Feature cleaning written as raw/ and z/ Parquet, then the silhouette sweep on z/ only."""
    from obskit.plans.training import auto_k, write_report
    from obskit.sources.tables import read_features

    rows = fe.feature_rows(csv_lines(spark, root).drop("received_at"))
    out = work_dir(spark, "feature-etl")
    files.write_parquet(rows, f"{out}/raw")
    raw = spark.read.parquet(f"{out}/raw")
    st = fe.feature_stats(raw)
    files.write_stats_json(st, f"{out}/feature_stats.json")
    files.write_parquet(fe.zscores(raw, spark.read.json(f"{out}/feature_stats.json")), f"{out}/z")
    result = auto_k(read_features(spark, f"{out}/z"))
    write_report(result, f"{out}/report")
    return result.scores
