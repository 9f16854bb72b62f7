"""Hand-sized cases for the operators, built from small rows made up here."""

import math

import pytest
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.functions.names import normalize_name
from obskit.operators import clean, evaluate, kmeans, sampling, stats
from obskit.operators.schema import normalize_names, require_columns


def test_name_forms():
    assert normalize_name("Relative Humidity (%)", "basic") == "relative_humidity_(%)"
    assert normalize_name("Relative Humidity (%)", "slug") == "relative_humidity"
    assert normalize_name("Relative Humidity (%)", "units") == "relative_humidity_pct"
    assert normalize_name("Wind m/s", "basic") == "wind_m/s"
    assert normalize_name("Wind m/s", "slug") == "wind_m_s"
    assert normalize_name("Wind m/s", "units") == "wind_m_per_s"
    for form in ("basic", "slug", "units"):
        once = normalize_name(" Max Temperature ", form)
        assert normalize_name(once, form) == once


def test_normalize_names_collision(spark):
    df = spark.createDataFrame([(1.0, 2.0)], ["Relative Humidity", "relative-humidity"])
    with pytest.raises(ValueError):
        normalize_names(df, "slug")


def test_require_columns_lists_missing(spark):
    df = spark.createDataFrame([(1.0,)], ["longitude"])
    with pytest.raises(ValueError, match="latitude"):
        require_columns(df, ["longitude", "latitude"])


def test_clip_keeps_null_and_nan(spark):
    df = spark.createDataFrame([(-70.0,), (20.0,), (75.0,), (None,), (float("nan"),)], "t double")
    got = [r[0] for r in clean.clip(df, {"t": (-50.0, 60.0)}).collect()]
    assert got[:4] == [-50.0, 20.0, 60.0, None] and math.isnan(got[4])
    again = [r[0] for r in clean.clip(clean.clip(df, {"t": (-50.0, 60.0)}), {"t": (-50.0, 60.0)}).collect()]
    assert again[:4] == got[:4]


def test_log1p_nonnegative(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (1.0,), (None,)], "x double")
    got = [r[0] for r in clean.log1p_columns(df, ["x"]).collect()]
    assert got[0] == 0.0 and got[1] == 0.0 and abs(got[2] - 0.693147) < 1e-6 and got[3] is None


def test_humidity_percent_file(spark):
    rows = [("a", 50.0), ("a", 120.0), ("a", -9999.0), ("b", 0.5), ("b", 1.2)]
    df = spark.createDataFrame(rows, "source_file string, relative_humidity double")
    df = clean.replace_sentinels(df, ["relative_humidity"], (-9999.0, -999.0, -99.0))
    got = sorted((r[0], r[1]) for r in clean.percent_to_fraction(df).collect() if r[1] is not None)
    assert got == [("a", 0.5), ("a", 1.0), ("b", 0.5), ("b", 1.2)]


def test_order_checks(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0), (None, 2.0)], "lo double, hi double")
    assert clean.check_order(df, "lo", "hi", "drop").count() == 2
    assert clean.check_order(df, "lo", "hi", "keep").count() == 3


def test_impute_mean_widens_ints(spark):
    df = spark.createDataFrame([(1, None), (2, None), (None, None)], "a int, b double")
    filled, report = clean.impute_mean(df, ["a", "b"])
    assert sorted(r[0] for r in filled.collect()) == [1.0, 1.5, 2.0]
    assert [tuple(r) for r in report.collect()] == [("a", 1, 1.5)]


def test_trim_exact_and_coarse(spark):
    df = spark.range(1, 10001).select(F.col("id").cast("double").alias("x"))
    exact, rep = clean.trim_quantiles(df, ["x"], 0.01, 0.99, rel_error=0.0)
    r = rep.collect()[0]
    assert (r["q_low"], r["q_high"], r["rows_left"]) == (100.0, 9900.0, 9801)
    assert exact.agg(F.min("x"), F.max("x")).collect()[0] == (100.0, 9900.0)


def test_filter_zscore_boundary(spark):
    df = spark.createDataFrame([(5.0,), (-5.01,)], "x double")
    assert [r[0] for r in clean.filter_zscore(df, {"x": (0.0, 1.0)}, 5.0).collect()] == [5.0]


def test_feature_stats_zero_std(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "x double")
    assert stats.feature_stats(df, ["x"], zero_std="one").collect()[0]["std"] == 1.0
    assert stats.feature_stats(df, ["x"], zero_std="floor").collect()[0]["std"] == 1e-8


def test_population_and_sample_zscores(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    pop = stats.stats_dict(stats.feature_stats(df, ["x"], ddof=0))
    smp = stats.stats_dict(stats.feature_stats(df, ["x"], ddof=1))
    zp = sorted(r[0] for r in stats.standardize(df, pop).collect())
    zs = sorted(r[0] for r in stats.standardize(df, smp).collect())
    assert [round(v, 6) for v in zp] == [-1.224745, 0.0, 1.224745]
    assert [round(v, 6) for v in zs] == [-1.0, 0.0, 1.0]


def _points(spark, values):
    return spark.createDataFrame([(float(v),) for v in values], "x double")


def test_assign_tie_goes_to_lowest_id(spark):
    df = _points(spark, [1.0])
    assert kmeans.assign(df, ["x"], [[0.0], [2.0]]).collect()[0]["cluster"] == 0
    assert kmeans.assign(df, ["x"], [[2.0], [0.0]], ids=[5, 3]).collect()[0]["cluster"] == 3


def test_lloyd_hand_case(spark):
    df = _points(spark, [0, 2, 10, 12])
    res = kmeans.lloyd(df, ["x"], [[0.0], [2.0]], max_iter=20, tol=1e-3)
    assert res.history == [6.0, 3.0, 0.0]
    assert res.centers == [[1.0], [11.0]]
    one = kmeans.lloyd(df, ["x"], [[0.0], [2.0]], max_iter=1, tol=1e-3)
    assert one.centers == [[0.0], [8.0]]
    summary = sorted(tuple(r) for r in kmeans.summarize(df, ["x"], one.centers).collect())
    assert summary == [(0, 1.0, 2), (1, 11.0, 2)]


def test_lloyd_empty_cluster(spark):
    df = _points(spark, [5, 5, 9])
    with pytest.raises(kmeans.EmptyClusterError):
        kmeans.lloyd(df, ["x"], [[5.0], [5.0]])
    # Kept, the empty centre stays at 5 for one iteration and then wins the two 5s.
    kept = kmeans.lloyd(df, ["x"], [[5.0], [5.0]], on_empty="keep")
    assert kept.history[0] > 0 and kept.centers == [[9.0], [5.0]]
    out = sorted(tuple(r) for r in kmeans.summarize(df, ["x"], kept.centers, keep_empty=True).collect())
    assert out == [(0, 9.0, 1), (1, 5.0, 2)]
    never = kmeans.summarize(df, ["x"], [[5.0], [5.0], [100.0]], keep_empty=True)
    assert sorted(tuple(r) for r in never.collect())[2] == (2, 100.0, 0)


def test_seed_first_needs_k_points(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 1.0)], "o int, x double")
    with pytest.raises(kmeans.NotEnoughSeedsError):
        kmeans.seed_first(df, ["x"], 3, ["o"])


def test_silhouette_hand_case(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0), (10.0, 1), (12.0, 1)], "x double, cluster int")
    assert round(evaluate.silhouette(df, ["x"]).collect()[0]["silhouette"], 6) == 0.959216


def test_silhouette_single_row_cluster_and_one_cluster(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0), (10.0, 1)], "x double, cluster int")
    # brute force: rows 0 and 1: a = 4, b = 100 and 64; the single row scores 0
    want = ((100 - 4) / 100 + (64 - 4) / 64 + 0.0) / 3
    assert abs(evaluate.silhouette(df, ["x"]).collect()[0]["silhouette"] - want) < 1e-12
    one = spark.createDataFrame([(0.0, 0), (2.0, 0)], "x double, cluster int")
    assert tuple(evaluate.silhouette(one, ["x"]).collect()[0]) == (None, 1)


def test_best_k_rules():
    assert evaluate.best_k([(3, 0.5), (4, 0.5), (5, float("nan"))]) == (3, 0.5)
    with pytest.raises(RuntimeError):
        evaluate.best_k([(3, None), (4, float("nan"))])


def test_cap_by_hash_equals_brute_force(spark):
    import hashlib

    df = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    got = sorted(r[0] for r in sampling.cap_by_hash(df, 777, "row_id", 42).collect())

    def h(i):
        return int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16)

    want = sorted(sorted(range(5000), key=lambda i: (h(i), i))[:777])
    assert got == want
    assert sampling.cap_by_hash(df, 6000, "row_id", 42).count() == 5000


def test_hash_fraction_ignores_partitioning(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "row_id")
    a = {r[0] for r in sampling.hash_fraction(df, 0.1, "row_id").collect()}
    b = {r[0] for r in sampling.hash_fraction(df.repartition(7), 0.1, "row_id").collect()}
    assert a == b and 200 < len(a) < 400


def test_complete_rows_drop_nan(spark):
    rows = [tuple([1.0] * 8), tuple([float("nan")] + [1.0] * 7), tuple([None] + [1.0] * 7)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES))
    assert kmeans.complete_rows(df, FEATURES).count() == 1
