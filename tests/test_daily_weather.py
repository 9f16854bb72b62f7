"""Spells, changes and trends over made-up days, and regime changes counted again in Python."""

from collections import Counter
from datetime import date, timedelta

import pytest

from obskit.plans import daily_weather as dw
from obskit.plans.regimes import observed_regimes

START = date(2003, 12, 25)


def days_frame(spark, rows, value="double"):
    name = "cluster" if value == "int" else "value"
    return spark.createDataFrame([(f, START + timedelta(d), v) for f, d, v in rows], f"source_file string, obs_date date, {name} {value}")


def test_spells_cross_the_year_and_end_at_gaps(spark):
    hot = {5, 6, 7, 8, 20, 21, 23, 24, 25}
    rows = [("a", d, 30.0 + d / 100 if d in hot else 10.0) for d in range(100) if d != 22]
    rows += [("b", d, 15.0) for d in range(50)]  # always alike: no day is above the threshold
    got = sorted(tuple(r) for r in dw.hot_spells(days_frame(spark, rows)).collect())
    assert got == [("a", START + timedelta(5), START + timedelta(8), 4, 30.08, 10.0), ("a", START + timedelta(23), START + timedelta(25), 3, 30.25, 10.0)]


def test_last_line_of_a_day_stands(spark):
    rows = spark.createDataFrame([("a", START, 7, 1.0), ("a", START, 9, 2.0), ("a", START, 8, 3.0)], "source_file string, obs_date date, line_no long, v double")
    assert [r["v"] for r in dw.last_of_day(rows, {"v": rows.v}).collect()] == [2.0]


def test_changes_need_the_next_day(spark):
    rows = [("a", 0, 1), ("a", 1, 1), ("a", 2, 2), ("a", 4, 1), ("b", 5, 2), ("b", 6, 1), ("c", 7, 1)]
    got = {tuple(r) for r in dw.next_day_changes(days_frame(spark, rows, "int")).collect()}
    assert got == {(1, 1, 1, 0.5), (1, 2, 1, 0.5), (2, 1, 1, 1.0)}


def test_trend_ignores_seasons_and_gaps(spark):
    rows = []
    for d in range(0, 3650, 3):
        day = START + timedelta(d)
        if day.year != 2008:
            rows.append(("warmer", d, 10.0 * (day.month % 5) + 0.5 * (day.year * 12 + day.month) / 120))
    rows += [("short", d, 1.0 * d) for d in range(40)]
    got = {r["source_file"]: r for r in dw.temperature_trends(days_frame(spark, rows)).collect()}
    assert got["warmer"]["trend"] == pytest.approx(0.5, abs=0.02)
    assert (got["short"]["months"], got["short"]["trend"]) == (0, None)


def test_regime_changes_of_the_observations(spark, sf001):
    last = {}
    for r in observed_regimes(spark, sf001, ("source_file", "line_no", "obs_date")).labelled().where("obs_date IS NOT NULL").collect():
        key = r["source_file"], r["obs_date"]
        last[key] = max(last.get(key, (-1, 0)), (r["line_no"], r["cluster"]))
    want = Counter((c, last[f, d + timedelta(1)][1]) for (f, d), (_, c) in last.items() if (f, d + timedelta(1)) in last)
    got = dw.regime_transitions(spark, sf001).collect()
    assert {(r["from_cluster"], r["to_cluster"]): r["count"] for r in got} == want
    for i in {r["from_cluster"] for r in got}:
        assert sum(r["share"] for r in got if r["from_cluster"] == i) == pytest.approx(1)
