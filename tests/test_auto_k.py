"""The choice of k on made-up points, against one MLlib fit for each k."""

import math
import random

import pytest

from obskit.operators import evaluate, kmeans
from obskit.plans import training

COLS, KS = ["longitude", "latitude"], (2, 3, 5)


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    places = [(x + rng.gauss(0, 1), y + rng.gauss(0, 1)) for x, y in [(0, 0), (30, 0), (0, 30)] for _ in range(60)]
    return spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "row_id long, longitude double, latitude double")


@pytest.fixture(scope="module")
def chosen(rows):
    fit, rounds = kmeans.fit_kmeans, []

    def counted(*args, **options):
        rounds.append(options["max_iter"])
        return fit(*args, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(kmeans, "fit_kmeans", counted)
        result = training.auto_k(rows, COLS, KS, geo_fraction=0.5)
    assert rounds == [0] * len(KS), "each k passes over the rows on its own"
    return result


def nearest(r, centers):
    return min(range(len(centers)), key=lambda i: math.dist((r["longitude"], r["latitude"]), centers[i]))


def test_best_k(chosen):
    best = chosen.best.first()
    assert best["k"] == 3 and best["silhouette"] == max(r["silhouette"] for r in chosen.scores.collect())


def test_sampled_rows_have_their_nearest_centre(rows, chosen):
    sample = chosen.geo_sample.collect()
    assert 50 < len(sample) < 130 and all(r["cluster"] == nearest(r, chosen.model.centers) for r in sample)
    assert {(r["longitude"], r["latitude"]) for r in sample} <= {(r["longitude"], r["latitude"]) for r in rows.collect()}


def test_means_are_those_of_the_labelled_rows(rows, chosen):
    means = chosen.means.collect()
    assert [r["cluster"] for r in means] == [0, 1, 2]
    for r in means:
        own = [x["longitude"] for x in rows.collect() if nearest(x, chosen.model.centers) == r["cluster"]]
        assert r["mean_longitude"] == pytest.approx(sum(own) / len(own))


def test_report_holds_every_table(spark, chosen, tmp_path):
    training.write_report(chosen, str(tmp_path))
    read = lambda name: spark.read.option("header", True).csv(f"{tmp_path}/{name}").count()
    assert [read(t) for t in ("silhouette_scores", "cluster_sizes", "cluster_centers", "cluster_feature_means")] == [3, 3, 3, 3]
    assert read("geo_sample") == chosen.geo_sample.count()


def test_scores_equal_single_fits(rows, chosen):
    points = kmeans.with_vectors(rows, COLS).persist()
    alone = evaluate.sweep_k(KS, lambda k: kmeans.predict(kmeans.fit_kmeans(points, k, max_iter=50), points), COLS)
    points.unpersist()
    for r, (k, score) in zip(chosen.scores.collect(), alone, strict=True):
        assert r["k"] == k and r["silhouette"] == pytest.approx(score, rel=1e-9)


def test_centres_equal_a_single_fit(rows, chosen):
    points = kmeans.with_vectors(rows, COLS).persist()
    alone = kmeans.model_centers(kmeans.fit_kmeans(points, 3, max_iter=50))
    points.unpersist()
    assert [[r[c] for c in COLS] for r in chosen.centers.collect()] == [pytest.approx(c) for c in alone]


def test_starts_are_made_from_rows_that_mllib_keeps_itself(rows, monkeypatch):
    fit, seen = kmeans.fit_kmeans, []

    def watched(vectors, *args, **options):
        seen.append((vectors.is_cached, options.get("solver")))
        return fit(vectors, *args, **options)

    monkeypatch.setattr(kmeans, "fit_kmeans", watched)
    training.auto_k(rows, COLS, (2, 3))
    assert seen == [(False, "row")] * 2, "each pass of a start decodes the rows again"


def test_vectors_are_assembled_once_for_all_k(rows, monkeypatch):
    fit, plans = kmeans.fit_kmeans, []

    def watched(vectors, *args, **options):
        plans.append(vectors._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation"))
        return fit(vectors, *args, **options)

    monkeypatch.setattr(kmeans, "fit_kmeans", watched)
    training.auto_k(rows, COLS, (2, 3))
    assert all(len(p) > 1 and "UDF" not in p[0] for p in plans), "each start assembles its vectors again"


def test_points_of_the_sweep_are_stored_uncompressed(rows, monkeypatch):
    sweep, levels = training.lloyd_sweep, []
    monkeypatch.setattr(training, "lloyd_sweep", lambda points, *args, **options: levels.append(points.storageLevel) or sweep(points, *args, **options))
    training.auto_k(rows, COLS, (2, 3))
    assert levels[0].deserialized, "each pass unpacks the points again"
