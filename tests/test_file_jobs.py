"""The jobs that read and write files, on small trees of made-up station and point files."""

import json
import math
import os
import random

import pytest

from obskit.features import FEATURES
from obskit.plans.audit_etl import audit_etl_job
from obskit.plans.lloyd_job import lloyd_job
from obskit.plans.strict_etl import strict_etl_job
from obskit.plans.training import auto_k_job, quick_centers_job
from obskit.sources.tables import read_csv

NAMES = ["Longitude", "Latitude", "Elevation", "Max Temperature", "Min Temperature", "Precipitation", "Wind", "Relative Humidity"]


def write(folder, name, header, rows, sep=","):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.writelines(sep.join(map(str, r)) + "\n" for r in [header, *rows])


def station_tree(folder):
    """Two files of 30 rows that differ in delimiter and column order, and one with a word in it."""
    rows = [("1/2/2001", 10 + i, 20 - i, 100 + i, 30 + i % 5, 10 + i % 3, i % 4, 1 + i % 6, 0.3 + i / 100) for i in range(30)]
    write(folder, "north/a.csv", ["Date", *NAMES], rows)
    write(folder, "south/b.csv", ["Date", *NAMES][::-1], [r[::-1] for r in rows], ";")
    write(folder, "bad.csv", ["Date", *NAMES], [("1/2/2001", "word", 1, 2, 3, 1, 0, 1, 0.5)])


def test_strict_job_writes_a_point_file_per_source(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    rows = [(10 + i, 20, 100, 30, 10, 0, 1, 50) for i in range(4)] + [(1, 1, 1, 5, 9, 0, 1, 50), (1, 1, 1, -9999, 9, 0, 1, 50)]
    write(source, "x/a.csv", NAMES, rows)
    for _ in range(2):
        result = strict_etl_job(spark, source, out)
    points = spark.read.option("header", True).option("inferSchema", True).csv(result.points_path)
    assert {r["output"] for r in points.collect()} == {"x/a.ml.csv"}
    spread = math.sqrt(1.25)
    assert [round(r["longitude"], 9) for r in points.orderBy("longitude").collect()] == [round(v / spread, 9) for v in (-1.5, -0.5, 0.5, 1.5)]
    assert {r["reason"]: r["rows"] for r in result.rejections.collect()} == {"inverted_temperature": 1, "incomplete": 1, "outlier_z": 0}
    mean = {r["feature"]: float(r["mean"]) for r in spark.read.option("header", True).csv(f"{result.stats_path}/mean.csv").collect()}
    assert mean["longitude"] == 11.5


def test_lloyd_job_publishes_means_and_counts(spark, tmp_path):
    write(str(tmp_path), "in/a.csv", ["x", "y"], [(0, 0), (10, 10), (0, 2), ("NaN", 1)])
    write(str(tmp_path), "in/b.csv", ["x", "y"], [(10, 12), (10, 14)])
    run = lloyd_job(spark, str(tmp_path / "in"), str(tmp_path / "out"), k=2, cols=["x", "y"])
    saved = spark.read.json(str(tmp_path / "out")).orderBy("cluster").collect()
    assert [(r["cluster"], r["x"], r["y"], r["count"]) for r in saved] == [(0, 0.0, 1.0, 2), (1, 10.0, 12.0, 3)]
    assert run.result.converged and run.result.history == [2.0, 0.0]


def test_audit_job_reads_by_name_and_collapses_copies(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    station_tree(source)
    result = audit_etl_job(spark, source, out)
    assert (result.raw_rows, result.dedup_rows) == (61, 31)
    written = read_csv(spark, f"{out}/clean_data")
    assert written.count() == result.clean.count() and dict(written.dtypes)["avg_temp"] == "double"
    row = written.where("longitude = 12").first()
    assert (row["latitude"], row["avg_temp"]) == (18.0, 22.0)
    assert read_csv(spark, f"{out}/summary").first()["raw_rows"] == 61
    assert read_csv(spark, f"{out}/etl_report").where("step = 'outlier_filter'").count() == 5


def feature_table(spark, folder):
    """Three well separated groups of 40 points."""
    draw = random.Random(3)
    rows = [(i, *[10.0 * (i % 3) + draw.random() for _ in FEATURES]) for i in range(120)]
    spark.createDataFrame(rows, "row_id long, " + ", ".join(f"{c} float" for c in FEATURES)).write.parquet(folder)


def test_sweep_job_finds_the_groups_and_writes_every_table(spark, tmp_path):
    feature_table(spark, str(tmp_path / "in"))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    result = auto_k_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert result.k == 3 and spark.sparkContext._jsc.getPersistentRDDs().size() == before
    table = {name: read_csv(spark, str(tmp_path / "out" / name)).collect() for name in os.listdir(tmp_path / "out")}
    assert set(table) == {"silhouette_scores", "cluster_sizes", "cluster_centers", "cluster_feature_means", "geo_sample"}
    assert len(table["silhouette_scores"]) == 10 and all(-1 <= r["silhouette"] <= 1 for r in table["silhouette_scores"])
    assert [r["count"] for r in table["cluster_sizes"]] == [40, 40, 40]
    assert sorted(int(r["wind"] // 10) for r in table["cluster_centers"]) == [0, 1, 2]


def test_quick_job_writes_centres_by_feature_name(spark, tmp_path):
    feature_table(spark, str(tmp_path / "in"))
    quick_centers_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    centers = json.loads(spark.read.text(str(tmp_path / "out")).first()[0])
    assert 1 < len(centers) <= 8 and all(set(c) == set(FEATURES) and 0 <= c["wind"] <= 21 for c in centers)
