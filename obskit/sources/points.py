"""Point text files: comma-separated numbers, one point per line, read by position.

A line is trimmed; blank lines and lines starting with an ASCII letter (headers) are skipped;
a point needs exactly ``len(names)`` fields, each a finite decimal number. Every skipped line
gets a reason so that data loss in the reader is visible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.functions.columns import DECIMAL_PATTERN, NON_FINITE_PATTERN
from obskit.operators.stats import first_reason
from obskit.sources.lines import trim_ws

REASONS = ["blank", "header", "field_count", "not_finite", "unparsable", "ok"]


def classify_points(lines: DataFrame, names: Sequence[str] = FEATURES, sep: str = ",",
                    line_col: str = "line") -> DataFrame:
    """Add ``reason`` (first failed rule, or 'ok') and, for 'ok' lines, the values as doubles."""
    t = trim_ws(F.col(line_col))
    fields = F.split(t, _literal_regex(sep), -1)
    d = len(names)
    trimmed = F.transform(fields, lambda f: trim_ws(f))
    reason = first_reason([
        ("blank", t == F.lit("")),
        ("header", t.rlike("^[A-Za-z]")),
        ("field_count", F.size(fields) != F.lit(d)),
        ("not_finite", F.exists(trimmed, lambda f: f.rlike(NON_FINITE_PATTERN))),
        ("unparsable", ~F.forall(trimmed, lambda f: f.rlike(DECIMAL_PATTERN))),
    ], default="ok")
    out = lines.withColumn("reason", reason).withColumn("_f", trimmed)
    vals = {n: F.when(F.col("reason") == "ok", F.col("_f")[i].cast("double")) for i, n in enumerate(names)}
    return out.withColumns(vals).drop("_f")


def _literal_regex(sep: str) -> str:
    import re

    return re.escape(sep)


def read_points(lines: DataFrame, names: Sequence[str] = FEATURES, sep: str = ",",
                keep: Sequence[str] = ("file_path", "line_no")) -> DataFrame:
    """Valid points: ``keep`` columns and one double column per name."""
    return classify_points(lines, names, sep).filter(F.col("reason") == "ok").select(*keep, *names)


def point_rejects(lines: DataFrame, names: Sequence[str] = FEATURES, sep: str = ",") -> DataFrame:
    """Lines per reason, for the reasons that occur."""
    return (classify_points(lines, names, sep).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("lines")))
