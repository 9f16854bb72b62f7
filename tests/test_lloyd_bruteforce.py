"""Lloyd runs and the silhouette against a plain NumPy version over the same rows (sf0.01)."""

import numpy as np
import pytest

from obskit.features import FEATURES
from obskit.operators.kmeans import EmptyClusterError
from obskit.operators.vector_kmeans import lloyd_vectors
from obskit.plans import model_queries as mq
from obskit.plans import text_queries as tq


def numpy_lloyd(x, centers, max_iter=20, tol=1e-3):
    c = np.array(centers, dtype=float)
    it, shifts = 0, []
    while it < max_iter:
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = np.array([x[lab == j].mean(axis=0) for j in range(len(c))])
        shift = float(np.sqrt(((new - c) ** 2).sum(axis=1)).max())
        c, it = new, it + 1
        shifts.append(shift)
        if shift <= tol:
            break
    return c, it, shifts


def test_lloyd_from_stored_seeds_matches_numpy(spark, sf001):
    rows = mq.complete_features(spark, sf001).select(*FEATURES).collect()
    x = np.array([[r[c] for c in FEATURES] for r in rows], dtype=float)
    ids, seeds, _ = mq.centroid_set(spark, sf001, "regime_k6")
    want, iters, _ = numpy_lloyd(x, seeds)
    got = {r["cluster"]: r for r in mq.lloyd_from_stored_seeds(spark, sf001).collect()}
    for j, cid in enumerate(ids):
        assert got[cid]["iterations"] == iters
        assert np.allclose([got[cid][c] for c in FEATURES], want[j], rtol=1e-9, atol=1e-9)
    summary = {r["cluster"]: r for r in mq.final_cluster_summary(spark, sf001).collect()}
    d = ((x[:, None, :] - want[None, :, :]) ** 2).sum(axis=2)
    lab = d.argmin(axis=1)
    for j, cid in enumerate(ids):
        assert summary[cid]["count"] == int((lab == j).sum())
        assert np.allclose([summary[cid][c] for c in FEATURES], x[lab == j].mean(axis=0), rtol=1e-9, atol=1e-9)


def test_lloyd_on_wide_vectors_matches_numpy(spark, sf001):
    rows = mq.valid_embeddings(spark, sf001).orderBy("vec_id").collect()
    x = np.array([r["embedding"] for r in rows])
    want, _, _ = numpy_lloyd(x, x[:8])
    labels = ((x[:, None, :] - want[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    got = {r["cluster"]: r for r in mq.lloyd_embeddings(spark, sf001).collect()}
    assert sorted(got) == list(range(8))
    for j in range(8):
        assert got[j]["count"] == int((labels == j).sum())
        assert np.allclose(got[j]["centroid"], x[labels == j].mean(axis=0), rtol=1e-9, atol=1e-9)


def test_wide_vectors_fail_or_keep_an_empty_cluster(spark):
    points = spark.createDataFrame([([0.0, 0.0],), ([1.0, 0.0],), ([0.5, 0.0],)], "v array<double>")
    seeds = [[0.0, 0.0], [0.0, 0.0]]
    with pytest.raises(EmptyClusterError):
        lloyd_vectors(points, seeds)
    run, final = lloyd_vectors(points, seeds, on_empty="keep", max_iter=1)
    assert run.centers == [[0.5, 0.0], [0.0, 0.0]] and sum(r["count"] for r in final.collect()) == 3


def test_lloyd_from_the_first_points_of_the_first_file(spark, sf001):
    rows = tq.point_text_rows(spark, sf001).collect()
    x = np.array([[r[c] for c in FEATURES] for r in rows])
    first = min(r["file_path"] for r in tq.point_lines(spark, sf001).select("file_path").distinct().collect())
    at = sorted((r["line_no"], i) for i, r in enumerate(rows) if r["file_path"] == first)
    want, _, shifts = numpy_lloyd(x, x[[i for _, i in at[:6]]])
    labels = ((x[:, None, :] - want[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    got = {r["cluster"]: r for r in tq.lloyd_centers(spark, sf001).collect()}
    for j in range(6):
        assert got[j]["count"] == int((labels == j).sum())
        assert np.allclose([got[j][c] for c in FEATURES], x[labels == j].mean(axis=0), rtol=1e-9, atol=1e-9)
    history = [r["max_shift"] for r in tq.lloyd_shift_history(spark, sf001).orderBy("iteration").collect()]
    assert np.allclose(history, shifts, rtol=1e-6, atol=1e-9)


def test_silhouettes_of_a_sweep_equal_the_pairwise_definition(spark):
    draw = np.random.default_rng(5)
    x = np.concatenate([draw.normal(c, 1, (30, len(FEATURES))) for c in (0, 6, 12)])
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(draw.permutation(x))], "row_id long, " + ", ".join(f"{c} double" for c in FEATURES))
    x = np.array([[r[c] for c in FEATURES] for r in points.orderBy("row_id").collect()])
    apart = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    for k, score in mq.lloyd_sweep_scores(points, (2, 3)):
        centers, _, _ = numpy_lloyd(x, x[:k])
        labels = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        each = []
        for i, own in enumerate(labels):
            a = apart[i][labels == own].sum() / ((labels == own).sum() - 1)
            b = min(apart[i][labels == j].mean() for j in range(k) if j != own)
            each.append((b - a) / max(a, b))
        assert np.isclose(score, np.mean(each), rtol=1e-9)
