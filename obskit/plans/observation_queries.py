"""Named queries over the typed observation table (``observations``) and saved statistics
(``stored_stats``). Each takes ``(spark, root)``, where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obskit.features import (
    AUDIT_COLUMNS,
    BOUNDS_FEATURE,
    FEATURES,
    LOG_COLUMNS,
    SENTINELS_FEATURE,
    SENTINELS_STRICT,
    SOLAR,
)
from obskit.functions.columns import missing, to_null
from obskit.operators import clean, stats
from obskit.plans import cleaning
from obskit.sources.tables import read_table

ID = ["source_file", "line_no"]


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "observations")


def replace_sentinels(spark: SparkSession, root: str) -> DataFrame:
    """-9999, -999 and -99 become null in the eight features; NaN and other columns unchanged."""
    return clean.replace_sentinels(observations(spark, root), FEATURES, SENTINELS_FEATURE, nan=False)


def clip_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Clamp each feature into its physical bounds; values as stored, no row dropped."""
    df = observations(spark, root).select(*ID, *FEATURES)
    return clean.clip(df, BOUNDS_FEATURE)


def log1p_skewed(spark: SparkSession, root: str) -> DataFrame:
    """ln(1 + max(x, 0)) for precipitation and wind."""
    df = observations(spark, root).select(*ID, *LOG_COLUMNS)
    return clean.log1p_columns(df, LOG_COLUMNS)


def _humidity_nulled(spark: SparkSession, root: str) -> DataFrame:
    df = observations(spark, root).select(*ID, "relative_humidity")
    return clean.replace_sentinels(df, ["relative_humidity"], SENTINELS_FEATURE)


def humidity_scale_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per station file: present humidity values, their interpolated p99, and whether the file
    writes humidity as a percentage (p99 above 1.5)."""
    return clean.humidity_scale(_humidity_nulled(spark, root))


def rescale_humidity(spark: SparkSession, root: str) -> DataFrame:
    """Humidity as a fraction: percentage files are clamped to [0, 100] and divided by 100."""
    return clean.percent_to_fraction(_humidity_nulled(spark, root)).select(*ID, "relative_humidity")


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a usable value (not null, NaN or a sentinel) in all eight features."""
    return clean.drop_incomplete(observations(spark, root), FEATURES, SENTINELS_FEATURE)


def _audit_nulled(spark: SparkSession, root: str) -> DataFrame:
    df = observations(spark, root)
    return clean.replace_sentinels(df, clean.double_columns(df), SENTINELS_STRICT)


def drop_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observations over the data columns after -9999 and NaN become null."""
    df = _audit_nulled(spark, root)
    return clean.deduplicate(df.drop(*ID))


def _temps_nulled() -> tuple:
    return (to_null("max_temperature", SENTINELS_STRICT, nan=False),
            to_null("min_temperature", SENTINELS_STRICT, nan=False))


def keep_ordered_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Rows with both temperatures known and max >= min, values as stored."""
    hi, lo = _temps_nulled()
    df = observations(spark, root).select(*ID, "max_temperature", "min_temperature")
    return df.filter(hi >= lo)


def drop_inverted_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """All rows except those with both temperatures known and min > max."""
    hi, lo = _temps_nulled()
    df = observations(spark, root).select(*ID, "max_temperature", "min_temperature")
    return df.filter(F.coalesce(lo <= hi, F.lit(True)))


def derive_avg_temp(spark: SparkSession, root: str) -> DataFrame:
    """avg_temp = midpoint of the two temperatures; null when either is unknown."""
    hi, lo = _temps_nulled()
    df = observations(spark, root).select(*ID, "max_temperature", "min_temperature")
    return df.withColumn("avg_temp", (hi + lo) / F.lit(2.0))


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    return stats.shape(observations(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    return stats.null_profile(observations(spark, root), SENTINELS_STRICT)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Report of a mean fill over the features and solar: column, nulls filled, mean used."""
    df = _audit_nulled(spark, root)
    _, report = clean.impute_mean(df, FEATURES + [SOLAR])
    return report


def trim_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    """Rows left after trimming the five weather columns in turn to their exact [1%, 99%]."""
    return clean.trim_quantiles(_audit_nulled(spark, root), AUDIT_COLUMNS, 0.01, 0.99, rel_error=0.0)[0]


def trim_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Bounds and rows removed per step of sketch-based sequential trimming."""
    return clean.trim_quantiles(_audit_nulled(spark, root), AUDIT_COLUMNS, 0.01, 0.99, rel_error=1e-4)[1]


def audit_etl(spark: SparkSession, root: str) -> DataFrame:
    """Audit-cleaned observations with z-scores; prints the input's shape and null profile."""
    df = observations(spark, root)
    stats.print_profile(df)
    return cleaning.audit_clean(df).clean


def audit_etl_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.audit_clean(observations(spark, root)).report


def audit_etl_summary(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.audit_clean(observations(spark, root)).summary


def zscore_sample_five(spark: SparkSession, root: str) -> DataFrame:
    """Five weather columns and their sample-std z-scores (0 when the std is 0 or undefined)."""
    df = _audit_nulled(spark, root).select(*ID, *AUDIT_COLUMNS)
    st = stats.feature_stats(df, AUDIT_COLUMNS, ddof=1, zero_std="none").collect()
    return stats.standardize(df, {r["feature"]: (r["mean"], r["std"]) for r in st}, suffix="_z",
                             zero_std_to_zero=True)


def _features_usable(spark: SparkSession, root: str) -> DataFrame:
    df = observations(spark, root).select(*FEATURES)
    return clean.replace_sentinels(df, FEATURES, SENTINELS_FEATURE)


def column_quantiles_exact(spark: SparkSession, root: str) -> DataFrame:
    return stats.exact_quantiles(_features_usable(spark, root), FEATURES)


def column_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return stats.approx_quantiles(_features_usable(spark, root), FEATURES, rel_error=1e-3)


def clean_feature_preset(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_feature(observations(spark, root))


def clean_strict_preset(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_strict(observations(spark, root))


def feature_moments_by_file(spark: SparkSession, root: str) -> DataFrame:
    return stats.moments(clean_feature_preset(spark, root), FEATURES, by="source_file")


def feature_stats_population(spark: SparkSession, root: str) -> DataFrame:
    return stats.feature_stats(clean_feature_preset(spark, root), FEATURES, ddof=0, zero_std="one")


def _stored(spark: SparkSession, root: str) -> dict[str, tuple[float, float]]:
    return stats.stats_dict(read_table(spark, root, "stored_stats"))


def zscore_stored_stats(spark: SparkSession, root: str) -> DataFrame:
    """Features and solar standardised with saved statistics; NaN gives null."""
    st = _stored(spark, root)
    cols = FEATURES + [SOLAR]
    df = observations(spark, root).select(*ID, *cols)
    df = clean.replace_sentinels(df, cols, ())
    return stats.standardize(df, {c: st[c] for c in cols if c in st})


def filter_zscore_stored(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows whose eight |z| under saved statistics are all at most 5."""
    st = _stored(spark, root)
    df = clean.drop_incomplete(observations(spark, root), FEATURES)
    return clean.filter_zscore(df, {c: st[c] for c in FEATURES}, 5.0)


def rejection_counts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Every observation row under its first failed strict rule, including the 5-sigma filter."""
    steps = cleaning.strict_steps(observations(spark, root))
    incomplete = None
    for c in FEATURES:
        m = missing(c)
        incomplete = m if incomplete is None else incomplete | m
    flagged = steps.withColumn("_incomplete", incomplete)
    kept = flagged.filter(~F.col("_inverted") & ~F.col("_incomplete")).select(
        *[F.col(c).cast("float").alias(c) for c in FEATURES])
    zs = cleaning.strict_z_stats(kept)
    outlier = F.lit(False)
    for c, (m, s) in zs.items():
        z = (F.col(c).cast("float").cast("double") - F.lit(m)) / F.lit(s)
        outlier = outlier | (F.abs(z) > F.lit(5.0))
    reason = stats.first_reason([("inverted_temperature", F.col("_inverted")),
                                 ("incomplete", F.col("_incomplete")),
                                 ("outlier_z", outlier)])
    return stats.reason_counts(flagged, reason, ["inverted_temperature", "incomplete", "outlier_z", "kept"])


LATE_BLOCK_LINES = 1 << 16


def station_file_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per station file: rows, distinct lines, date range, late rows and humidity scale.

    A late row has a date earlier than some row at a smaller line number of its file. The
    running maximum is built in blocks of 65,536 line numbers: a window inside each block
    (bounded size) plus the maximum of all earlier blocks from a small per-block table, so a
    very large file is spread over many tasks instead of one.
    """
    df = observations(spark, root).select("source_file", "line_no", "obs_date", "relative_humidity")
    base = df.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("distinct_lines"),
        F.min("obs_date").alias("first_date"),
        F.max("obs_date").alias("last_date"),
    )
    dated = df.select("source_file", "line_no", "obs_date").withColumn(
        "_block", F.floor(F.col("line_no") / F.lit(LATE_BLOCK_LINES)))
    blocks = dated.groupBy("source_file", "_block").agg(F.max("obs_date").alias("_bmax"))
    earlier = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_prev_max", F.max("_bmax").over(earlier)).drop("_bmax")
    inside = Window.partitionBy("source_file", "_block").orderBy("line_no").rangeBetween(Window.unboundedPreceding, -1)
    running = dated.withColumn("_in_max", F.max("obs_date").over(inside)).join(blocks, ["source_file", "_block"], "left")
    late = running.groupBy("source_file").agg(
        F.count_if(F.col("obs_date") < F.greatest(F.col("_in_max"), F.col("_prev_max"))).alias("late_rows"))
    known = clean.replace_sentinels(df, ["relative_humidity"], SENTINELS_FEATURE)
    scale = known.groupBy("source_file").agg(clean.writes_percent("relative_humidity").alias("is_percent"))
    return (base.join(late, "source_file", "left").join(scale.select("source_file", "is_percent"), "source_file", "left")
            .select("source_file", "rows", "distinct_lines", "first_date", "last_date",
                    F.coalesce("late_rows", F.lit(0)).cast("bigint").alias("late_rows"), "is_percent"))
