"""Regimes, zones and their shares against NumPy, over the test observations."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from obskit.features import FEATURES, LOG_COLUMNS
from obskit.plans import regimes
from obskit.plans.observation_queries import clean_feature_preset


def nearest(points, centers):
    return ((points[:, None, :] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)


def clustered(values, k):
    """Labels of a plain Lloyd run from the first k distinct points, as the library's runs do it."""
    std = values.std(axis=0)
    z = (values - values.mean(axis=0)) / np.where(std == 0, 1, std)
    _, first = np.unique(z, axis=0, return_index=True)
    centers = z[np.sort(first)[:k]]
    for _ in range(20):
        labels = nearest(z, centers)
        moved = np.array([z[labels == i].mean(axis=0) for i in range(k)])
        shift = np.sqrt(((moved - centers) ** 2).sum(axis=1)).max()
        centers = moved
        if shift <= 1e-3:
            break
    return nearest(z, centers)


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    rows = clean_feature_preset(spark, sf001).orderBy("source_file", "line_no").collect()
    return rows, np.array([[r[c] for c in FEATURES] for r in rows], float)


def test_map_centres_are_means_in_natural_units(spark, sf001, cleaned):
    labels = clustered(cleaned[1], 4)
    got = {r["cluster"]: r for r in regimes.regime_map_centers(spark, sf001).collect()}
    assert set(got) == {0, 1, 2, 3}
    for i, r in got.items():
        assert r["count"] == (labels == i).sum()
        for c, mean in zip(FEATURES, cleaned[1][labels == i].mean(axis=0)):
            assert math.isclose(r[c], math.expm1(mean) if c in LOG_COLUMNS else mean, rel_tol=1e-6, abs_tol=1e-6)


def test_shares_by_file_and_year(spark):
    rows = [("a", "2001-05-01", 0), ("a", "2001-05-02", 0), ("a", "2001-05-03", 1), ("a", None, 0), ("b", "2002-01-01", 3)]
    df = spark.createDataFrame(rows, "source_file string, d string, cluster int").selectExpr("source_file", "cast(d as date) obs_date", "cluster")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in regimes.regime_shares(df).collect()}
    assert got == {("a", 2001, 0): (2, 2 / 3, 0.75), ("a", 2001, 1): (1, 1 / 3, 0.25), ("a", None, 0): (1, 1.0, 0.75), ("b", 2002, 3): (1, 1.0, 1.0)}


def test_profile_counts_every_cleaned_row(spark, sf001, cleaned):
    counts = Counter()
    for r in regimes.cluster_profile_by_station(spark, sf001).collect():
        counts[r["cluster"]] += r["count"]
    assert counts == Counter(clustered(cleaned[1], 4).tolist())


def test_zones_follow_station_means(spark, sf001, cleaned):
    stations = defaultdict(dict)
    for r, v in zip(*cleaned):
        stations[r["source_file"]][r["line_no"]] = v
    names = sorted(stations)
    means = np.array([np.mean(list(stations[n].values()), axis=0) for n in names])
    want = dict(zip(names, clustered(means, 6).tolist()))
    got = regimes.station_climate_zones(spark, sf001).collect()
    assert {r["source_file"]: r["zone"] for r in got} == want
    assert all(r["count"] == len(stations[r["source_file"]]) for r in got)
    assert all(math.isclose(r["latitude"], means[names.index(r["source_file"])][1], rel_tol=1e-9, abs_tol=1e-9) for r in got)


def test_no_task_holds_all_lines_of_a_station(spark):
    rows = [("long.csv", n % 500, *[float(n % 500)] * 8) for n in range(1000)] + [("short.csv", 1, *[2.0] * 8)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, " + ", ".join(f"{c} float" for c in FEATURES))
    means = regimes.station_means(df.repartition(4, "source_file"))
    assert re.search(r"hashpartitioning\(source_file#\d+, line_no#\d+L", means._jdf.queryExecution().executedPlan().toString())
    assert {r["source_file"]: (r["count"], r["wind"]) for r in means.collect()} == {"long.csv": (500, 249.5), "short.csv": (1, 2.0)}
