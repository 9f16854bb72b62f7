"""Schema operators: name normalisation, column selection and checks, and the
temperature midpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obskit.functions.names import normalize_name


def normalize_names(df: DataFrame, form: str = "slug") -> DataFrame:
    """Rename every column with one of the name forms; two names that collide are an error."""
    new = [normalize_name(c, form) for c in df.columns]
    seen = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def select_available(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The wanted columns that exist, in the wanted order."""
    return df.select(*[c for c in cols if c in df.columns])


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Project ``cols``; fail listing the missing and the available names if one is absent."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; available: {df.columns}")
    return df.select(*cols)


NUMERIC_TYPES = (T.IntegerType, T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """The int, float and double columns (bigint is not included)."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def with_midpoint(df: DataFrame, lo: str, hi: str, name: str) -> DataFrame:
    """Add ``name`` = (hi + lo) / 2 when both columns exist."""
    if lo in df.columns and hi in df.columns:
        return df.withColumn(name, (F.col(hi) + F.col(lo)) / F.lit(2.0))
    return df
