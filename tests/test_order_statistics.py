"""Exact quantiles against sorted lists."""

import math
import random

import pytest

from obskit.operators import clean, stats


def every_rank(n):
    return sorted({1, 2, n // 3 + 1, n // 2 + 1, max(1, n - 1), n} & set(range(1, n + 1)))


def test_quantiles_equal_the_built_in_aggregates(spark):
    draw = random.Random(2)
    df = spark.createDataFrame([(draw.gauss(0, 1), draw.randrange(40), None) for _ in range(3001)], "a double, b int, c double")
    got = {r["feature"]: r for r in stats.exact_quantiles(df, ["a", "b", "c"]).collect()}
    for c in "ab":
        want = df.selectExpr(f"count({c})", *[f"percentile({c}, {p})" for p in (0.01, 0.5, 0.99)],
                             *[f"percentile_disc({p}) within group (order by {c})" for p in (0.01, 0.99)]).collect()[0]
        assert tuple(got[c])[1:] == pytest.approx(tuple(want), rel=1e-15)
    assert tuple(got["c"]) == ("c", 0, None, None, None, None, None)


def test_trims_report_rows_step_by_step(spark):
    df = spark.createDataFrame([(float(i), float(i % 10)) for i in range(200)] + [(None, 1.0)], "a double, b double")
    kept, report = clean.trim_quantiles(df, ["a", "b"], 0.01, 0.99, rel_error=0)
    assert [tuple(r) for r in report.collect()] == [(1, "a", 1.0, 197.0, 4, 197), (2, "b", 0.0, 9.0, 0, 197)]
    assert kept.count() == 197


def test_a_column_without_values_leaves_no_rows(spark):
    df = spark.createDataFrame([(None,)], "a double")
    kept, report = clean.trim_quantiles(df, ["a"], rel_error=0)
    assert kept.count() == 0 and tuple(report.collect()[0]) == (1, "a", None, None, 1, 0)


def plain_trims(rows, width):
    """Trim one column after the other to its discrete 1st and 99th percentile."""
    report = []
    for c in range(width):
        values = sorted(r[c] for r in rows if r[c] is not None)
        low, high = (values[max(1, math.ceil(len(values) * p)) - 1] for p in (0.01, 0.99))
        left = [r for r in rows if r[c] is not None and low <= r[c] <= high]
        report.append((c + 1, "abc"[c], low, high, len(rows) - len(left), len(left)))
        rows = left
    return rows, report


@pytest.mark.parametrize("kind", ["apart", "together", "equal", "few", "shared ends"])
def test_trims_equal_sorted_lists(spark, kind):
    draw = random.Random(kind)
    make = {
        "apart": lambda: tuple(draw.gauss(0, 1) for _ in "abc"),
        "together": lambda: (x := draw.gauss(0, 1), x + draw.gauss(0, 0.01), -x),  # trims remove the same rows
        "equal": lambda: (1.0, float(draw.random() < 0.5), draw.choice([None, 3.0])),
        "few": lambda: tuple(draw.gauss(0, 1) for _ in "abc"),
        # Each trim takes the low end of the next column too, more than is set aside of it.
        "shared ends": lambda: (x := draw.random(), x if x < 0.5 else -x, abs(x - 0.985)),
    }[kind]
    rows = [make() for _ in range(7 if kind == "few" else 4000)] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(3)
    kept, report = clean.trim_quantiles(df, ["a", "b", "c"], rel_error=0)
    want, steps = plain_trims(rows, 3)
    assert [tuple(r) for r in report.collect()] == steps
    assert sorted(map(tuple, kept.collect())) == sorted(want)
