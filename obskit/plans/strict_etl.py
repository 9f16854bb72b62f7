"""Strict cleaning of comma CSV station files into z-scores without five-sigma outliers.

Names are slug-normalised; a file whose header lacks a feature contributes nothing. Per row:
-9999 to missing, inverted temperature pairs dropped, clamps (humidity to [0, 100]),
ln(1 + x) for rain and wind, complete rows, float. Statistics are taken over all kept rows,
then rows with any |z| above 5 are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.functions.columns import decimal_or_null, missing
from obskit.operators import stats
from obskit.plans.cleaning import strict_steps
from obskit.session import stored
from obskit.sinks import files
from obskit.sources import station_csv
from obskit.sources.lines import read_text_lines

REJECT_REASONS = ["inverted_temperature", "incomplete", "outlier_z"]


def strict_flagged(lines: DataFrame) -> DataFrame:
    """Rows of files with all features, after the per-row strict rules, flagged
    ``_inverted`` and ``_incomplete``; features narrowed to float."""
    raw = station_csv.typed_rows(lines, "slug", FEATURES, delimiter=",", require=FEATURES)
    # The explode of one value keeps the optimizer from repeating the parse in every rule.
    numbers = F.struct(*(decimal_or_null(F.col(c)).alias(c) for c in FEATURES))
    typed = raw.select("source_file", "line_no", F.explode(F.array(numbers)).alias("_n")).select("source_file", "line_no", "_n.*")
    steps = strict_steps(typed)
    incomplete = None
    for c in FEATURES:
        m = missing(c)
        incomplete = m if incomplete is None else incomplete | m
    return steps.withColumn("_incomplete", incomplete).withColumns(
        {c: F.col(c).cast("float") for c in FEATURES})


def unflagged(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("_inverted") & ~F.col("_incomplete")).select("source_file", "line_no", *FEATURES)


def strict_kept(lines: DataFrame) -> DataFrame:
    return unflagged(strict_flagged(lines))


def strict_stats(kept: DataFrame) -> DataFrame:
    """Mean, population std (raised to 1e-8) and count per feature, in double."""
    return stats.feature_stats(kept, FEATURES, ddof=0, zero_std="floor", std_floor=1e-8).select(
        "feature", "mean", "std", "count")


def _outlier(st: dict) -> F.Column:
    out = F.lit(False)  # without kept rows there are no statistics, and nothing is an outlier
    for c, (m, s) in st.items():
        out = out | (F.abs((F.col(c).cast("double") - F.lit(m)) / F.lit(s)) > F.lit(5.0))
    return out


def strict_zscores(kept: DataFrame, st: dict) -> DataFrame:
    """z-scores in double of the kept rows whose |z| are all at most 5."""
    z = stats.standardize(kept.withColumns({c: F.col(c).cast("double") for c in FEATURES}), st)
    keep = None
    for c in FEATURES:
        ok = F.abs(F.col(c)) <= F.lit(5.0)
        keep = ok if keep is None else keep & ok
    return z.filter(keep)


def strict_etl(lines: DataFrame) -> DataFrame:
    """The z-scored rows; the lines are parsed once, and the kept rows stored for the statistics and the result."""
    kept = stored(strict_kept(lines), "strict-rows")
    return strict_zscores(kept, stats.stats_dict(strict_stats(kept)))


def strict_rejections(lines: DataFrame) -> DataFrame:
    """Rows lost per first failed rule: inverted pair, incomplete, outlier."""
    flagged = stored(strict_flagged(lines), "strict-rows")
    return rejections(flagged, stats.stats_dict(strict_stats(unflagged(flagged))))


def rejections(flagged: DataFrame, st: dict) -> DataFrame:
    """As :func:`strict_rejections`, from flagged rows and the statistics of those that are kept."""
    reason = stats.first_reason([("inverted_temperature", F.col("_inverted")),
                                 ("incomplete", F.col("_incomplete")),
                                 ("outlier_z", _outlier(st))], default="kept")
    return stats.reason_counts(flagged, reason, REJECT_REASONS + ["kept"]).filter(F.col("reason") != "kept")


def point_files_frame(z: DataFrame) -> DataFrame:
    """The per-source point output: ``output`` is the source's relative path with ``.csv``
    replaced by ``.ml.csv``; rows ordered by line within each output."""
    out = F.regexp_replace(F.col("source_file"), r"\.csv$", ".ml.csv")
    return z.select(out.alias("output"), "line_no", *FEATURES)


def write_point_files(z: DataFrame, path: str) -> None:
    """One headed comma file set per source file under ``<path>/output=<relative path>``.
    Range partitioning on (output, line_no) spreads a very large source over several tasks
    while keeping its lines in order across its part files; overwriting replaces a rerun."""
    frame = point_files_frame(z)
    n = max(1, frame.sparkSession.sparkContext.defaultParallelism)
    ordered = frame.repartitionByRange(n, "output", "line_no").sortWithinPartitions("output", "line_no")
    (ordered.drop("line_no").write.mode("overwrite").option("header", True)
     .partitionBy("output").csv(path))


@dataclass
class StrictEtlOutput:
    points_path: str
    stats_path: str
    stats: DataFrame
    rejections: DataFrame


def strict_etl_job(spark: SparkSession, input_root: str, output_root: str) -> StrictEtlOutput:
    """Read every ``*.csv`` under ``input_root`` (``_stats`` ignored), write ``_stats/mean.csv``
    and ``_stats/std.csv``, and one headed ``.ml.csv`` output per source file under ``points/``.
    A rerun replaces earlier outputs. Returns the statistics and the rejections per reason."""
    flagged = stored(strict_flagged(read_text_lines(spark, input_root, glob="*.csv")), "strict-rows")
    kept = unflagged(flagged)
    st_frame = strict_stats(kept)
    st = stats.stats_dict(st_frame)
    stats_path = f"{output_root}/_stats"
    files.write_stats_csv(st_frame, stats_path)
    points_path = f"{output_root}/points"
    write_point_files(strict_zscores(kept, st), points_path)
    return StrictEtlOutput(points_path, stats_path, st_frame, rejections(flagged, st))
