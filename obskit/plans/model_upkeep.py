"""Keeping a model of weather regimes in use: does new data still fit it, and what do a retrained model's
regimes mean? Each query takes ``(spark, root)``, where ``root`` is the folder holding the tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.operators import kmeans
from obskit.operators.distribution import largest_gaps
from obskit.plans.cleaning import clean_feature
from obskit.plans.feature_etl import feature_rows
from obskit.plans.model_queries import centroid_set, complete_features
from obskit.sources.tables import read_table


def delivery_drift(spark: SparkSession, root: str) -> DataFrame:
    """Whether delivered files still look like the observations that the regimes were learnt from."""
    return largest_gaps(clean_feature(read_table(spark, root, "observations")), feature_rows(read_table(spark, root, "csv_lines")), FEATURES)


def matching(shared: Sequence[Sequence[int]]) -> list[int]:
    """For each new cluster the old one whose place it takes, each old one once, so that the sum of
    ``shared[new][old]`` is largest; of equally good ways, the first in order of the old places.

    The work doubles with every cluster: a moment for 10, about a minute for 20."""
    k = len(shared)
    if any(len(row) != k for row in shared):
        raise ValueError("both models need the same number of clusters")

    @cache
    def best(taken: int) -> tuple[int, int]:
        """The most rows that the clusters still open can share, and the place that the next of them takes."""
        new = taken.bit_count()
        ways = [(shared[new][old] + best(taken | 1 << old)[0], -old) for old in range(k) if not taken >> old & 1]
        most, old = max(ways, default=(0, 0))
        return most, -old

    out, taken = [], 0
    for _ in range(k):
        out.append(best(taken)[1])
        taken |= 1 << out[-1]
    return out


def carried_ids(rows: DataFrame, old: tuple[Sequence[int], Sequence[Sequence[float]]], new: tuple[Sequence[int], Sequence[Sequence[float]]]) -> DataFrame:
    """Per cluster of the ``new`` model the id that it takes over from the ``old`` one (``carried_id``), its rows and
    those among them that keep their id. Models are given as ids in ascending order and centres.

    Both labels come from one scan; the driver gets one count per pair of clusters."""
    both = kmeans.assign(kmeans.assign(rows, FEATURES, old[1], old[0], out="old"), FEATURES, new[1], new[0], out="new")
    counts = {(r["new"], r["old"]): r["count"] for r in both.groupBy("new", "old").count().collect()}
    shared = [[counts.get((n, o), 0) for o in old[0]] for n in new[0]]
    out = [(n, old[0][place], sum(row), row[place]) for n, row, place in zip(new[0], shared, matching(shared))]
    return rows.sparkSession.createDataFrame(out, "cluster int, carried_id int, count long, kept long")


def carry_over_regime_ids(spark: SparkSession, root: str) -> DataFrame:
    """The retrained model 'saved_run_k6' with the numbers of 'regime_k6', so that maps and reports keep their meaning."""
    old, new = (centroid_set(spark, root, name)[:2] for name in ("regime_k6", "saved_run_k6"))
    return carried_ids(complete_features(spark, root), old, new)
