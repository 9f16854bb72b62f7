"""Cleaning operators: sentinels, clamps, log scaling, humidity scale, completeness, order checks,
mean imputation, sequential quantile trimming and the z-score outlier filter.

All of them are projections or filters over the input, plus at most one small aggregate whose
figures re-enter the plan as literals (so the large side is never joined or shuffled for them).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obskit.features import (
    HUMIDITY_PERCENT_QUANTILE,
    HUMIDITY_PERCENT_THRESHOLD,
)
from obskit.functions.columns import clamp, log1p_nonneg, missing, to_null
from obskit.operators.order_statistics import Range, discrete_rank, group_quantiles, order_statistics, values_at_ranks
from obskit.session import stored


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def replace_sentinels(df: DataFrame, cols: Sequence[str], sentinels: Sequence[float], nan: bool = True) -> DataFrame:
    """Turn sentinel codes (and NaN, unless ``nan=False``) into null in ``cols``."""
    return df.withColumns({c: to_null(c, sentinels, nan) for c in cols})


def clip(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Clamp each named column into its (lower, upper) bounds; no row is dropped."""
    return df.withColumns({c: clamp(c, lo, hi) for c, (lo, hi) in bounds.items() if c in df.columns})


def log1p_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace each column by ln(1 + max(x, 0))."""
    return df.withColumns({c: log1p_nonneg(c) for c in cols})


def humidity_scale(df: DataFrame, col: str = "relative_humidity", by: str = "source_file",
                   q: float = HUMIDITY_PERCENT_QUANTILE,
                   threshold: float = HUMIDITY_PERCENT_THRESHOLD) -> DataFrame:
    """Per group: number of present values, their interpolated ``q`` quantile, and whether it
    exceeds ``threshold`` (the group writes humidity as a percentage).

    Missing values must already be null. No task holds a whole group or its distinct values.
    """
    found = group_quantiles(df, by, col, q).withColumnsRenamed({"n": "n_values", "quantile": "p99"})
    return found.withColumn("is_percent", F.coalesce(F.col("p99") > F.lit(threshold), F.lit(False)))


def writes_percent(col: str, q: float = HUMIDITY_PERCENT_QUANTILE,
                   threshold: float = HUMIDITY_PERCENT_THRESHOLD) -> Column:
    """Aggregate: does the interpolated ``q`` quantile exceed ``threshold``? False without values.

    Four figures settle it: the number of values, how many are at most the threshold, and the two
    values next to it on either side. They merge in any order, so a hot file needs no sort and no
    map of its values.
    """
    v = F.col(col)
    below = F.count_if(v <= F.lit(threshold))
    position = (F.count(v) - 1) * F.lit(q)
    rank = F.floor(position)
    under = F.max(F.when(v <= F.lit(threshold), v))
    over = F.coalesce(F.min(F.when(v > F.lit(threshold), v)), F.lit(0.0))
    between = (rank + 1 - position) * under + (position - rank) * over
    return (F.when(F.count(v) == 0, F.lit(False)).when(below <= rank, F.lit(True))
            .when(below > rank + 1, F.lit(False)).otherwise(between > F.lit(threshold)))


def percent_to_fraction(df: DataFrame, col: str = "relative_humidity", by: str = "source_file",
                        q: float = HUMIDITY_PERCENT_QUANTILE,
                        threshold: float = HUMIDITY_PERCENT_THRESHOLD) -> DataFrame:
    """In groups whose humidity is a percentage, clamp to [0, 100] and divide by 100.

    The per-group flag is a small aggregate joined back on ``by``; adaptive execution turns the
    join into a broadcast when the measured flag table is small, and a shuffle join otherwise.
    """
    flags = df.groupBy(by).agg(writes_percent(col, q, threshold).alias("_is_percent"))
    scaled = F.when(F.col("_is_percent"), clamp(col, 0.0, 100.0) / F.lit(100.0)).otherwise(F.col(col))
    return df.join(flags, on=by, how="left").withColumn(col, scaled).drop("_is_percent")


def drop_incomplete(df: DataFrame, cols: Sequence[str], sentinels: Sequence[float] = (), nan: bool = True) -> DataFrame:
    """Keep rows whose ``cols`` are all present (not null, not NaN, not a sentinel)."""
    cond = None
    for c in cols:
        ok = ~missing(c, sentinels, nan)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def deduplicate(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``cols`` (all columns by default); null equals null."""
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()


def check_order(df: DataFrame, lo: str, hi: str, nulls: str = "drop") -> DataFrame:
    """Keep rows with ``hi >= lo``. ``nulls='drop'`` drops rows with an unknown side,
    ``nulls='keep'`` keeps them (only a known inversion is dropped)."""
    ordered = F.col(hi) >= F.col(lo)
    if nulls == "drop":
        return df.filter(ordered)
    if nulls == "keep":
        return df.filter(F.coalesce(ordered, F.lit(True)))
    raise ValueError("nulls must be 'drop' or 'keep'")


def impute_mean(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Fill nulls with the column mean. Returns the filled rows and a report
    ``(column, nulls_filled, fill_mean)`` with one row per column that had at least one null
    and at least one value. All-null columns stay as they are. Integer columns are widened to
    double so the fill is not truncated.

    One aggregate computes every mean and null count together.
    """
    spark = df.sparkSession
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"n{i}"), F.avg(F.col(c)).alias(f"m{i}")]
    row = df.agg(*aggs).collect()[0] if cols else None
    fills, report = {}, []
    for i, c in enumerate(cols):
        n_null, mean = row[f"n{i}"], row[f"m{i}"]
        if n_null and mean is not None:
            fills[c] = F.coalesce(F.col(c).cast("double"), F.lit(float(mean)))
            report.append((c, int(n_null), float(mean)))
    schema = "column string, nulls_filled bigint, fill_mean double"
    return df.withColumns(fills), spark.createDataFrame(report, schema)


def quantile_bounds(df: DataFrame, col: str, lo: float, hi: float, rel_error: float) -> tuple[int, float | None, float | None]:
    """Number of rows and the ``lo``/``hi`` quantiles of one column (None without values).

    ``rel_error=0`` gives exact discrete quantiles (the smallest value with at least that share
    of the values at or below it); otherwise a mergeable sketch with that rank error.
    """
    if rel_error == 0:
        rows, found = order_statistics(df, [col], [lo, hi], lambda n: (discrete_rank(n, lo), discrete_rank(n, hi)))
        n, at = found[col]
        return rows, at.get(discrete_rank(n, lo)), at.get(discrete_rank(n, hi))
    accuracy = max(1, int(round(1.0 / rel_error)))
    rows, qs = df.agg(F.count(F.lit(1)), F.percentile_approx(F.col(col), [lo, hi], accuracy)).collect()[0]
    return rows, (qs[0] if qs else None), (qs[1] if qs else None)


def trim_quantiles(df: DataFrame, cols: Sequence[str], lo: float = 0.01, hi: float = 0.99,
                   rel_error: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """For each column in turn, keep rows whose value lies in [q_lo, q_hi] of the rows that
    survived the previous trims (a null drops the row). Returns the rows left and a report
    ``(step, column, q_low, q_high, rows_removed, rows_left)``.

    Exact bounds (``rel_error=0``) take two passes over the input: one names a wide middle of every column by a
    sketch, the other sets aside the rows outside any of them. Only those can be trimmed, so the steps work on them
    and count the others. Where earlier trims took more of a column's end than was set aside, the survivors are
    divided again. A sketch step aggregates the filtered input, so callers should then pass a persisted
    DataFrame. The bounds re-enter the plan as literals.
    """
    outer, middle, edges = None, 0, {}
    kept = F.lit(True)
    bounds, rows = [], []
    for i, c in enumerate(cols):
        if rel_error:
            found = quantile_bounds(df.where(kept), c, lo, hi, rel_error)
        else:
            found = _outer_bounds(outer, middle, c, edges[c], lo, hi) if i else None
            if not found:
                outer, middle, edges = _outer_rows(df.where(kept), cols[i:], lo, hi)
                found = _outer_bounds(outer, middle, c, edges[c], lo, hi)
        n, q_low, q_high = found
        rows.append(n)
        bounds.append((c, q_low, q_high))
        inside = F.lit(False) if q_low is None else F.coalesce(F.col(c).between(F.lit(float(q_low)), F.lit(float(q_high))), F.lit(False))
        kept = kept & inside
        outer = None if outer is None else outer.where(inside)
    current = df.where(kept)
    rows.append(current.count() if outer is None else middle + outer.count())
    report = [(i + 1, *b, rows[i] - rows[i + 1], rows[i + 1]) for i, b in enumerate(bounds)]
    schema = "step int, column string, q_low double, q_high double, rows_removed bigint, rows_left bigint"
    return current, df.sparkSession.createDataFrame(report, schema)


#: How much of each end is set aside for exact trims, as a multiple of what one trim removes.
_ASIDE = 2.5


def _outer_rows(df: DataFrame, cols: Sequence[str], lo: float, hi: float) -> tuple[DataFrame, int, dict[str, tuple[float, ...] | None]]:
    """The rows with a null or a value outside the middle of a column, the number of all others, and
    for each column with values the ranges in which its bounds should lie: low from, to, high from, to."""
    near = [lo / 2, min(0.5, _ASIDE * lo), max(0.5, 1 - _ASIDE * (1 - hi)), (1 + hi) / 2]
    values = df.select(*(F.col(c).cast("double").alias(c) for c in cols))
    first = values.agg(F.count(F.lit(1)), *(F.percentile_approx(c, near) for c in cols)).collect()[0]
    edges = {c: tuple(e) if e else None for c, e in zip(cols, first[1:])}
    within = F.lit(True)
    for c, e in edges.items():
        within = within & ((F.col(c) > e[1]) & (F.col(c) < e[2]) if e else F.lit(False))
    outer = stored(values.where(~F.coalesce(within, F.lit(False))), "outer-rows")
    return outer, first[0] - outer.count(), edges


def _outer_bounds(outer: DataFrame, middle: int, col: str, edges: tuple[float, ...] | None, lo: float, hi: float) -> tuple[int, float | None, float | None] | None:
    """As :func:`quantile_bounds`, from the rows set aside; None if a bound lies in the middle of the column,
    where rows are missing."""
    rows, n = outer.agg(F.count(F.lit(1)), F.count(col)).collect()[0]
    if not edges or not n + middle:
        return rows + middle, None, None
    low, high = discrete_rank(n + middle, lo), discrete_rank(n + middle, hi) - middle
    if not 1 <= low <= n or not 1 <= high <= n:
        return None
    ends = Range(col, *edges[:2]), Range(col, *edges[2:])
    wanted = {ends[0]: {low}, ends[1]: {high}} if ends[0] != ends[1] else {ends[0]: {low, high}}
    found = values_at_ranks(outer, wanted)[col]
    return (rows + middle, found[low], found[high]) if found[low] <= edges[1] and found[high] >= edges[2] else None


def zscore_columns(stats: Mapping[str, tuple[float, float]]) -> dict:
    """{column: (x - mean) / std} for each column with statistics."""
    return {c: (F.col(c) - F.lit(float(m))) / F.lit(float(s)) for c, (m, s) in stats.items()}


def filter_zscore(df: DataFrame, stats: Mapping[str, tuple[float, float]], threshold: float = 5.0) -> DataFrame:
    """Keep rows whose |z| is at most ``threshold`` in every column with statistics
    (exactly ``threshold`` stays). A null z drops the row."""
    cond = None
    for c, z in zscore_columns(stats).items():
        ok = F.abs(z) <= F.lit(float(threshold))
        cond = ok if cond is None else cond & ok
    return df.filter(cond) if cond is not None else df
