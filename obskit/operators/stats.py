"""Aggregations: table shape, null profile, quantiles, mergeable moments, feature statistics,
standardisation and the cleaning reports.

Statistics for many columns are computed in a single aggregate and turned into one row per
column with ``stack``; Spark aggregates partially on the map side, so each shuffle carries one
small buffer per task rather than rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obskit.functions.columns import missing
from obskit.operators.order_statistics import discrete_rank, interpolate, interpolated_ranks, order_statistics


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _stack(row_exprs: Sequence[Sequence[str]], names: Sequence[str]) -> Column:
    """``stack`` expression turning one wide row into len(row_exprs) rows."""
    body = ", ".join(", ".join(r) for r in row_exprs)
    return F.expr(f"stack({len(row_exprs)}, {body}) AS ({', '.join(names)})")


def _lit_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def shape(df: DataFrame) -> DataFrame:
    """One row: row_count (every row counted) and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int"))


def null_profile(df: DataFrame, double_sentinels: Sequence[float] = (-9999.0,)) -> DataFrame:
    """Per column, in table order: ``(position, column, null_count)``. In double columns NaN and
    the given sentinels count as missing too. One aggregate over the table."""
    aggs = []
    for i, f in enumerate(df.schema.fields):
        c = F.col(_q(f.name))
        cond = missing(c, double_sentinels, nan=True) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else c.isNull()
        aggs.append(F.count_if(cond).alias(f"c{i}"))
    wide = df.agg(*aggs)
    rows = [[str(i), _lit_str(f.name), f"c{i}"] for i, f in enumerate(df.schema.fields)]
    return wide.select(_stack(rows, ["position", "column", "null_count"])).select(
        F.col("position").cast("int"), "column", F.col("null_count").cast("bigint"))


def print_profile(df: DataFrame) -> None:
    """Print the number of rows and columns and the null profile."""
    shape(df).show()
    null_profile(df).show(len(df.columns), truncate=False)


def exact_quantiles(df: DataFrame, cols: Sequence[str], interpolated: Sequence[float] = (0.01, 0.5, 0.99),
                    discrete: Sequence[float] = (0.01, 0.99)) -> DataFrame:
    """Per column: n (present values), interpolated quantiles ``p..`` and discrete ``d..``.
    Missing values must already be null. Memory does not grow with the distinct values."""
    def ranks(n: int) -> set[int]:
        return {discrete_rank(n, p) for p in discrete}.union(*(interpolated_ranks(n, p) for p in interpolated))

    # Kept, as each of several passes would otherwise make the values anew, once for every range.
    values = df.select(*(F.col(c).cast("double").alias(c) for c in cols)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _, found = order_statistics(values, cols, sorted({*interpolated, *discrete}), ranks)
    finally:
        values.unpersist()
    rows = []
    for c in cols:
        n, at = found[c]
        rows.append((c, n, *[interpolate(n, p, at) if n else None for p in interpolated],
                     *[at[discrete_rank(n, p)] if n else None for p in discrete]))
    names = [f"p{_pname(p)}" for p in interpolated] + [f"d{_pname(p)}" for p in discrete]
    return df.sparkSession.createDataFrame(rows, "feature string, n bigint, " + ", ".join(f"{x} double" for x in names))


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float] = (0.01, 0.5, 0.99),
                     rel_error: float = 1e-3) -> DataFrame:
    """Per column: exact n and sketch quantiles ``q..`` whose rank error is at most
    ``rel_error * n``. Sketches merge across tasks, so memory does not grow with the rows."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        aggs.append(F.percentile_approx(F.col(c), list(probs), accuracy).alias(f"q{i}"))
    wide = df.agg(*aggs)
    names = ["feature", "n"] + [f"q{_pname(p)}" for p in probs]
    rows = [[_lit_str(c), f"n{i}"] + [f"q{i}[{j}]" for j in range(len(probs))] for i, c in enumerate(cols)]
    return wide.select(_stack(rows, names))


def _pname(p: float) -> str:
    return f"{int(round(p * 100)):02d}"


def moments(df: DataFrame, cols: Sequence[str], by: str | None = None) -> DataFrame:
    """Mergeable moments per (group, column): n, total, total_sq, min_value, max_value, in double.

    Summing n, total and total_sq across groups and taking min and max gives global figures,
    which is how statistics are merged across files, batches or stream triggers.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.sum(x).alias(f"s{i}"), F.sum(x * x).alias(f"ss{i}"),
                 F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    grouped = df.groupBy(by).agg(*aggs) if by else df.agg(*aggs)
    keep = [by] if by else []
    rows = [[_lit_str(c), f"n{i}", f"s{i}", f"ss{i}", f"lo{i}", f"hi{i}"] for i, c in enumerate(cols)]
    return grouped.select(*keep, _stack(rows, ["feature", "n", "total", "total_sq", "min_value", "max_value"]))


def merge_moments(m: DataFrame) -> DataFrame:
    """Merge per-group moments into one row per feature (plus the mean)."""
    return m.groupBy("feature").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("total").alias("total"), F.sum("total_sq").alias("total_sq"),
        F.min("min_value").alias("min_value"), F.max("max_value").alias("max_value"),
    ).withColumn("mean", F.when(F.col("n") > 0, F.col("total") / F.col("n")))


def feature_stats(df: DataFrame, cols: Sequence[str], ddof: int = 0, zero_std: str = "one",
                  std_floor: float = 1e-8) -> DataFrame:
    """Per column: mean, std, min, max and count over present values, in double, one aggregate.

    ``ddof=0`` is the population std, ``ddof=1`` the sample std. A zero std becomes 1.0
    (``zero_std='one'``) or is raised to ``std_floor`` (``zero_std='floor'``).
    """
    stdf = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), stdf(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.count(x).alias(f"n{i}")]
    wide = df.agg(*aggs)
    rows = [[_lit_str(c), f"m{i}", f"s{i}", f"lo{i}", f"hi{i}", f"n{i}"] for i, c in enumerate(cols)]
    out = wide.select(_stack(rows, ["feature", "mean", "std", "min", "max", "count"]))
    if zero_std == "one":
        std = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    elif zero_std == "floor":
        std = F.when(F.col("std") < F.lit(std_floor), F.lit(std_floor)).otherwise(F.col("std"))
    else:
        std = F.col("std")
    return out.withColumn("std", std).withColumn("count", F.col("count").cast("bigint"))


def stats_dict(stats: DataFrame) -> dict[str, tuple[float, float]]:
    """Collect a small statistics table (one row per column) as {feature: (mean, std)}."""
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.select("feature", "mean", "std").collect()
            if r["mean"] is not None and r["std"] is not None}


def standardize(df: DataFrame, stats: Mapping[str, tuple[float, float]], suffix: str = "",
                zero_std_to_zero: bool = False) -> DataFrame:
    """Apply (x - mean) / std with the statistics as literals; columns without statistics pass
    through. With ``suffix`` the originals are kept and the z-scores added as ``<name><suffix>``.
    ``zero_std_to_zero`` gives 0 for a present value when the std is 0 or undefined."""
    cols = {}
    for c, (m, s) in stats.items():
        if c not in df.columns:
            continue
        x = F.col(c)
        if zero_std_to_zero and (s is None or m is None or s == 0 or s != s):
            z = F.when(x.isNotNull(), F.lit(0.0))
        else:
            z = (x - F.lit(float(m))) / F.lit(float(s))
        cols[c + suffix] = z
    return df.withColumns(cols)


def cleaning_summary(raw_rows: int, final_rows: int, spark) -> DataFrame:
    removed = raw_rows - final_rows
    pct = (100.0 * removed / raw_rows) if raw_rows else None
    return spark.createDataFrame([(raw_rows, final_rows, removed, pct)],
                                 "raw_rows bigint, final_rows bigint, removed_rows bigint, removed_pct double")


def audit_report(fill_report: DataFrame, trim_report: DataFrame) -> DataFrame:
    """One table from the imputation and trimming reports:
    ``(step, column, affected_values, fill_mean, q_low, q_high)``."""
    fills = fill_report.select(F.lit("fill_missing").alias("step"), "column",
                               F.col("nulls_filled").alias("affected_values"), "fill_mean",
                               F.lit(None).cast("double").alias("q_low"), F.lit(None).cast("double").alias("q_high"))
    trims = trim_report.orderBy("step").select(F.lit("outlier_filter").alias("step"), "column",
                                               F.col("rows_removed").alias("affected_values"),
                                               F.lit(None).cast("double").alias("fill_mean"), "q_low", "q_high")
    return fills.unionByName(trims)


def first_reason(rules: Sequence[tuple[str, Column]], default: str = "kept") -> Column:
    """The name of the first rule whose condition is true, else ``default``. A null condition
    counts as not failed."""
    out = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def reason_counts(df: DataFrame, reason: Column, reasons: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Rows per reason, one row for every listed reason (zero counts included)."""
    spark = df.sparkSession
    counts = df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias(count_name))
    listed = spark.createDataFrame([(r, i) for i, r in enumerate(reasons)], "reason string, _order int")
    return (listed.join(counts, "reason", "left")
            .select("reason", F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name), "_order")
            .orderBy("_order").drop("_order"))
