"""The three cleaning rule sets as compositions of the cleaning operators.

feature rules: three sentinels, per-file humidity scale, clamps, log scaling, complete rows, float.
strict rules: one sentinel, inverted-pair drop, clamps including humidity, log scaling, complete rows, float.
audit rules: one sentinel, deduplication, ordered pair, mean fill, sequential trims, z-scores.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obskit.features import (
    AUDIT_COLUMNS,
    BOUNDS_FEATURE,
    BOUNDS_STRICT,
    FEATURES,
    LOG_COLUMNS,
    SENTINELS_FEATURE,
    SENTINELS_STRICT,
)
from obskit.functions.columns import cleaned_value, to_null
from obskit.operators import clean, stats
from obskit.operators.schema import numeric_columns, with_midpoint
from obskit.session import stored


def flat_clean(df: DataFrame, sentinels, bounds, keep, skip=()) -> DataFrame:
    """Sentinels, clamps and ln(1 + x) for every feature in one flat projection."""
    cols = [F.col(k) for k in keep]
    for c in FEATURES:
        if c in skip:
            cols.append(to_null(c, sentinels).alias(c))
            continue
        lo, hi = bounds.get(c, (None, None))
        cols.append(cleaned_value(c, sentinels, lo, hi, log1p=c in LOG_COLUMNS).alias(c))
    return df.select(*cols)


def clean_feature(df: DataFrame, by: str = "source_file", keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Feature cleaning of typed rows: sentinels and NaN to null, humidity from percent to
    fraction per ``by`` group, clamps, ln(1 + x) for rain and wind, complete rows, float."""
    keep_all = tuple(keep) + ((by,) if by not in keep else ())
    out = flat_clean(df, SENTINELS_FEATURE, BOUNDS_FEATURE, keep_all, skip=("relative_humidity",))
    out = clean.percent_to_fraction(out, "relative_humidity", by=by)
    out = out.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in FEATURES)))
    return out.select(*keep, *[F.col(c).cast("float").alias(c) for c in FEATURES])


def strict_steps(df: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Strict rules up to (not including) the completeness filter, with flags for the rows
    the inverted-pair check drops."""
    lo, hi = to_null("min_temperature", SENTINELS_STRICT), to_null("max_temperature", SENTINELS_STRICT)
    keep = tuple(k for k in keep if k in df.columns)
    flagged = df.withColumn("_inverted", F.coalesce(lo > hi, F.lit(False)))
    return flat_clean(flagged, SENTINELS_STRICT, BOUNDS_STRICT, keep + ("_inverted",))


def clean_strict(df: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Strict cleaning of typed rows (humidity clamped to [0, 100], not rescaled)."""
    out = strict_steps(df, keep).filter(~F.col("_inverted"))
    out = out.filter(F.expr(" AND ".join(f"`{c}` IS NOT NULL" for c in FEATURES)))
    return out.select(*keep, *[F.col(c).cast("float").alias(c) for c in FEATURES])


def strict_z_stats(cleaned: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and population std per feature over strict-cleaned rows, std raised to 1e-8."""
    return stats.stats_dict(stats.feature_stats(cleaned, FEATURES, ddof=0, zero_std="floor", std_floor=1e-8))


@dataclass
class AuditResult:
    clean: DataFrame
    report: DataFrame
    summary: DataFrame
    raw_rows: int
    dedup_rows: int


def audit_clean(df: DataFrame, rel_error: float = 0.0) -> AuditResult:
    """Audit cleaning of typed rows.

    (1) NaN and -9999 in double columns become null; (2) the row identity columns are dropped
    and equal rows collapse; (3) rows need max_temperature >= min_temperature; (4) nulls in
    number columns take the column mean; (5) the five weather columns are trimmed in turn to
    their [1%, 99%] quantiles (exact when ``rel_error`` is 0); (6) avg_temp is the midpoint;
    (7) the five columns get sample-std z-scores as ``<name>_z``.

    The deduplicated rows are written once to shared storage; the fill, the trims and the result
    read them from there.
    """
    spark = df.sparkSession
    need = [c for c in ("max_temperature", "min_temperature") if c not in df.columns]
    if need:
        raise ValueError(f"audit cleaning needs columns {need}; available: {df.columns}")
    raw_rows = df.count()
    doubles = clean.double_columns(df)
    out = clean.replace_sentinels(df, doubles, SENTINELS_STRICT)
    data_cols = [c for c in out.columns if c not in ("source_file", "line_no")]
    out = clean.deduplicate(out.select(*data_cols))
    out = clean.check_order(out, "min_temperature", "max_temperature", nulls="drop")
    out = stored(out, "audit")
    dedup_rows = out.count()
    out, fill_report = clean.impute_mean(out, numeric_columns(out))
    trim_cols = [c for c in AUDIT_COLUMNS if c in out.columns]
    out, trim_report = clean.trim_quantiles(out, trim_cols, 0.01, 0.99, rel_error)
    out = with_midpoint(out, "min_temperature", "max_temperature", "avg_temp")
    z_stats = stats.feature_stats(out, trim_cols, ddof=1, zero_std="none")
    out = stats.standardize(out, {r["feature"]: (r["mean"], r["std"]) for r in z_stats.collect()},
                            suffix="_z", zero_std_to_zero=True)
    final_rows = out.count()
    report = stats.audit_report(fill_report, trim_report)
    summary = stats.cleaning_summary(raw_rows, final_rows, spark)
    return AuditResult(out, report, summary, raw_rows, dedup_rows)
