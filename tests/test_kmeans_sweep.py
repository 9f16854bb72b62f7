"""The sweep that fits all k together, against one run after another."""

import math
import random

import numpy as np
import pytest

from obskit.features import FEATURES
from obskit.operators import evaluate, kmeans, kmeans_sweep
from obskit.operators.kmeans_sweep import lloyd_sweep, silhouettes
from obskit.plans.model_queries import complete_features, lloyd_sweep_scores


def one_by_one(points, ks, order_by):
    first = [list(r) for r in points.orderBy(order_by).limit(max(ks)).select(*FEATURES).collect()]

    def fit(k):
        run = kmeans.lloyd(points, FEATURES, first[:k], max_iter=20, tol=1e-3)
        return kmeans.assign(points, FEATURES, run.centers, run.ids)

    return evaluate.sweep_k(ks, fit, FEATURES)


def test_scores_equal_single_runs(spark, sf001):
    points = complete_features(spark, sf001)
    for (k, a), (j, b) in zip(lloyd_sweep_scores(points, (3, 6, 15)), one_by_one(points, (3, 6, 15), "row_id"), strict=True):
        assert k == j and (a == b or math.isclose(a, b, rel_tol=1e-9))


@pytest.fixture
def blobs(spark):
    rng = random.Random(4)
    points = [(x + rng.gauss(0, 1), y + rng.gauss(0, 1)) for x, y in [(0, 0), (40, 0), (0, 40)] for _ in range(50)]
    return spark.createDataFrame(points, "x double, y double").repartition(4)


def test_models_stop_on_their_own(blobs):
    same = [[0, 0], [0, 0], [40, 0]]  # the second never gets a point
    runs = lloyd_sweep(blobs, {3: [[1, 0], [41, 0], [0, 41]], 2: [[0, 0], [1, 1]], 4: [*same, [0, 40]], 1: [[5, 5]]})
    assert runs[4] is None and runs[1].iterations == 2 and runs[3].converged and runs[2].iterations > runs[3].iterations
    for k in (2, 3):
        alone = kmeans.lloyd(blobs, ["x", "y"], {3: [[1, 0], [41, 0], [0, 41]], 2: [[0, 0], [1, 1]]}[k])
        assert alone.iterations == runs[k].iterations
        assert all(math.isclose(a, b, abs_tol=1e-9) for x, y in zip(alone.centers, runs[k].centers) for a, b in zip(x, y))


def test_silhouettes_of_odd_labellings(spark, blobs):
    far = [[0, 0], [40, 0], [0, 40], [9e9, 9e9]]  # nothing is near the last centre
    got = silhouettes(blobs, {3: far[:3], 4: far, 1: far[:1]})
    rows = blobs.collect()
    label = [min(range(3), key=lambda j: math.dist(r, far[j])) for r in rows]
    total = 0
    for i, r in enumerate(rows):
        mean = [sum(math.dist(r, s) ** 2 for j, s in enumerate(rows) if label[j] == c and j != i) / (label.count(c) - (c == label[i])) for c in range(3)]
        a, b = mean[label[i]], min(m for c, m in enumerate(mean) if c != label[i])
        total += (b - a) / max(a, b)
    assert got[1] is None and math.isclose(got[3], total / len(rows), rel_tol=1e-9) and math.isclose(got[3], got[4], rel_tol=1e-12)
    assert silhouettes(spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "x double, y double"), {2: [[0, 0], [1, 1]]}) == {2: 0.0}
    assert silhouettes(blobs, {}) == {} and silhouettes(blobs.limit(0), {2: [[0, 0], [1, 1]]}) == {2: None}


def test_only_doubtful_points_are_measured_one_by_one(monkeypatch):
    x = np.random.default_rng(3).normal(size=(2, 500))
    x[:, :3] = [[0, 0, math.inf], [5, -7, 1]]  # two points midway between the centres, one without end
    places, measured = np.array([[1.0, 0], [-1, 0], [1, 0]]), []
    distances = kmeans_sweep._distances
    expected = np.argmin(distances(x, places[:2]), axis=1)
    monkeypatch.setattr(kmeans_sweep, "_distances", lambda x, p: measured.append(x.shape[1]) or distances(x, p))
    own = kmeans_sweep.nearest(x, (x * x).sum(axis=0), places[:2])
    assert measured == [3] and (own.sum(axis=0) == 1).all() and (own.argmax(axis=0) == expected).all()
    assert not kmeans_sweep.nearest(x, (x * x).sum(axis=0), places)[2].any(), "of equal centres the first takes the points"


def test_packed_points_keep_every_value(blobs):
    blocks = kmeans_sweep.packed(blobs)
    assert kmeans_sweep.packed(blocks) is blocks
    points = [p for r in blocks.collect() for p in np.frombuffer(r[0]).reshape(2, -1).T.tolist()]
    assert sorted(points) == sorted([r["x"], r["y"]] for r in blobs.collect())


def test_endless_values_stay_in_their_cluster(spark):
    points = spark.createDataFrame([(math.inf, 1.0), (2.0, 2.0), (9.0, 9.0), (7.0, 9.0)], "x double, y double")
    found = kmeans_sweep.cluster_sums(points, {2: [[0, 0], [8, 8]]})[2]
    assert found[0][0].tolist() == [math.inf, 3, math.inf] and found[0][1] == 2
    assert found[1][0].tolist() == [16, 18, 292] and found[1][1] == 2


def test_models_choose_side_by_side_as_alone():
    rng = np.random.default_rng(8)
    x, places = rng.normal(size=(3, 400)), rng.normal(size=(9, 3))
    places[6] = places[5]  # equal centres in the last model
    x[0, 7] = math.inf
    norm, starts = (x * x).sum(axis=0), [0, 2, 5]
    together = kmeans_sweep.nearest(x, norm, places, starts)
    alone = [kmeans_sweep.nearest(x, norm, places[a:b]) for a, b in zip(starts, [2, 5, 9])]
    assert (together == np.concatenate(alone)).all() and (together.sum(axis=0) == 3).all() and not together[6].any()
