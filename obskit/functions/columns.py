"""Column-level building blocks. Each returns a Spark ``Column``; nothing here runs Python per row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN, Infinity, hex and Java suffixes such as "1d" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Integer literals, used by CSV type inference.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Spellings of "not a finite number" accepted by Java and Spark number parsing.
NON_FINITE_PATTERN = r"^[+-]?(?i)(nan|inf|infinity)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing(c: str | Column, sentinels: Iterable[float] = (), nan: bool = True) -> Column:
    """True when a value is null, NaN (optionally) or one of the sentinel codes."""
    c = col_of(c)
    cond = c.isNull()
    if nan:
        cond = cond | F.isnan(c)
    values = list(sentinels)
    if values:
        cond = cond | c.isin(values)
    return cond


def to_null(c: str | Column, sentinels: Iterable[float] = (), nan: bool = True) -> Column:
    """The value, or null when it is missing under :func:`missing`."""
    c = col_of(c)
    return F.when(~missing(c, sentinels, nan), c)


def clamp(c: str | Column, lo: float | None, hi: float | None) -> Column:
    """Clamp into [lo, hi]. Null stays null and NaN stays NaN (Spark orders NaN above +inf)."""
    c = col_of(c)
    out = F.when(F.isnan(c), c)
    if lo is not None:
        out = out.when(c < F.lit(lo), F.lit(lo).cast("double"))
    if hi is not None:
        out = out.when(c > F.lit(hi), F.lit(hi).cast("double"))
    return out.otherwise(c)


def log1p_nonneg(c: str | Column) -> Column:
    """ln(1 + max(x, 0)); null stays null and NaN stays NaN.

    ``greatest`` would turn null into 0, so the lower clamp is a ``when``.
    """
    c = col_of(c)
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c))


def is_decimal(s: str | Column) -> Column:
    return col_of(s).rlike(DECIMAL_PATTERN)


def decimal_or_null(s: str | Column) -> Column:
    """Parse a trimmed string as a double when it is a finite decimal number, else null."""
    s = F.trim(col_of(s))
    return F.when(s.rlike(DECIMAL_PATTERN), s.cast("double"))


def hash_unit(key: str | Column, seed: int) -> Column:
    """First eight hex digits of md5('<seed>:<key>') as an unsigned 32-bit integer (bigint).

    A row's value depends only on its key, so samples built on it do not change with
    partitioning or row order.
    """
    text = F.concat(F.lit(f"{seed}:"), col_of(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def quote(name: str) -> str:
    """Back-quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(v: float) -> str:
    """SQL text of a double that reads back to exactly the same value."""
    return f"({float(v)!r}D)"


def squared_distance_sql(cols: Sequence[str], center: Sequence[float]) -> str:
    """SQL text of the squared Euclidean distance from the row to a literal centre."""
    terms = []
    for c, v in zip(cols, center):
        d = f"({quote(c)} - {double_literal(v)})"
        terms.append(f"{d} * {d}")
    return " + ".join(terms)


def squared_distance(cols: Sequence[str], center: Sequence[float]) -> Column:
    return F.expr(squared_distance_sql(cols, center))


def nearest_center(cols: Sequence[str], centers: Sequence[Sequence[float]], ids: Sequence[int] | None = None) -> Column:
    """Id of the nearest centre by squared Euclidean distance; an exact tie goes to the lowest id.

    The k distances become one array; ``array_min`` and ``array_position`` pick the first
    minimum. The expression is built as one SQL text, so its size (k times the number of
    columns) costs a single parse instead of thousands of gateway calls, and it compiles into
    the scan's whole-stage code.
    """
    ids = list(range(len(centers))) if ids is None else [int(i) for i in ids]
    order = sorted(range(len(centers)), key=lambda i: ids[i])
    dists = "array(" + ", ".join(squared_distance_sql(cols, centers[i]) for i in order) + ")"
    id_arr = "array(" + ", ".join(str(ids[i]) for i in order) + ")"
    return F.expr(f"element_at({id_arr}, CAST(array_position({dists}, array_min({dists})) AS INT))")


def cleaned_value(name: str, sentinels: Iterable[float] = (), lo: float | None = None, hi: float | None = None,
                  log1p: bool = False) -> Column:
    """One flat expression for a value that is missing when null, NaN or a sentinel, then
    clamped into [lo, hi], then (optionally) replaced by ln(1 + x).

    Writing the steps as a single CASE keeps the column referenced directly instead of nesting
    one step inside the next, so a filter pushed through it stays small.
    """
    c = quote(name)
    miss = [f"{c} IS NULL", f"isnan({c})"] + [f"{c} = {double_literal(s)}" for s in sentinels]
    parts = [f"WHEN {' OR '.join(miss)} THEN CAST(NULL AS DOUBLE)"]
    if lo is not None:
        parts.append(f"WHEN {c} < {double_literal(lo)} THEN {f'log1p({double_literal(lo)})' if log1p else double_literal(lo)}")
    if hi is not None:
        parts.append(f"WHEN {c} > {double_literal(hi)} THEN {f'log1p({double_literal(hi)})' if log1p else double_literal(hi)}")
    body = f"log1p(CAST({c} AS DOUBLE))" if log1p else f"CAST({c} AS DOUBLE)"
    return F.expr(f"CASE {' '.join(parts)} ELSE {body} END")
