"""Drift and carried ids against plain counts."""

from itertools import permutations
from random import Random

import numpy as np
import pytest

from obskit.features import FEATURES
from obskit.operators.distribution import largest_gaps
from obskit.plans import model_upkeep
from obskit.plans.model_queries import centroid_set, complete_features
from obskit.plans.observation_queries import clean_feature_preset
from obskit.plans.text_queries import feature_etl


def gap(a, b):
    a, b = np.sort(a), np.sort(b)
    x = np.concatenate([a, b])
    return np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()


def test_gaps_of_small_tables(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a double, b double, c double")
    known = frame([(1.0, 1.0, None), (2.0, 0.0, None), (3.0, -0.0, None)])
    got = {r["feature"]: tuple(r)[1:] for r in largest_gaps(known, frame([(4.0, 0.0, 1.0), (5.0, None, 2.0)]), ["a", "b", "c"]).collect()}
    assert got == {"a": (3, 2, 1.0), "b": (3, 1, pytest.approx(1 / 3)), "c": (0, 2, None)}


def test_drift_of_delivered_files(spark, sf001):
    known, new = (np.array(q(spark, sf001).select(*FEATURES).collect(), float) for q in (clean_feature_preset, feature_etl))
    for r in model_upkeep.delivery_drift(spark, sf001).collect():
        i = FEATURES.index(r["feature"])
        assert (r["known_rows"], r["new_rows"]) == (len(known), len(new))
        assert r["max_gap"] == pytest.approx(gap(known[:, i], new[:, i]), abs=1e-12)


def test_matching_is_the_first_of_the_best():
    random = Random(5)
    for k in (1, 2, 4, 5):
        for _ in range(30):
            shared = [[random.randrange(4) for _ in range(k)] for _ in range(k)]
            want = max(permutations(range(k)), key=lambda p: sum(shared[i][j] for i, j in enumerate(p)))
            assert model_upkeep.matching(shared) == list(want)
    with pytest.raises(ValueError):
        model_upkeep.matching([[1, 2]])


def test_carried_ids(spark, sf001):
    rows = np.array(complete_features(spark, sf001).select(*FEATURES).collect(), float)
    old, new = (((rows[:, None] - np.array(centroid_set(spark, sf001, name)[1])) ** 2).sum(axis=2).argmin(axis=1) for name in ("regime_k6", "saved_run_k6"))
    got = sorted(tuple(r) for r in model_upkeep.carry_over_regime_ids(spark, sf001).collect())
    kept = lambda ids: sum(((new == i) & (old == j)).sum() for i, j in enumerate(ids))
    assert [r[1] for r in got] == list(max(permutations(range(6)), key=kept))
    assert [r[2:] for r in got] == [((new == i).sum(), ((new == i) & (old == j)).sum()) for i, j, *_ in got]
