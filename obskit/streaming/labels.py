"""Label station files with a saved model's weather regimes as they arrive.

Each file is cleaned on its own, brought to the scale of the saved statistics and labelled with the
nearest saved centre, so a row's label depends on nothing but its file and the model. A batch that is
repeated after a stop replaces its own earlier output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.functions.columns import squared_distance
from obskit.operators import kmeans, stats
from obskit.plans import feature_etl as fe
from obskit.streaming.ingest import run_batches


@dataclass
class SavedModel:
    """Cluster ids and centres, and the (mean, std) of each feature that they were scaled with."""

    ids: Sequence[int]
    centers: Sequence[Sequence[float]]
    stats: Mapping[str, tuple[float, float]]

    def label(self, rows: DataFrame) -> DataFrame:
        """``source_file, line_no, longitude, latitude, cluster`` and the ``distance`` to that cluster's centre."""
        place = rows.select("source_file", "line_no", F.col("longitude").alias("at_longitude"), F.col("latitude").alias("at_latitude"),
                            *[F.col(c).cast("double").alias(c) for c in FEATURES])
        scaled = stats.standardize(place, {c: self.stats[c] for c in FEATURES})
        distance = F.sqrt(F.array_min(F.array(*[squared_distance(FEATURES, c) for c in self.centers])))
        labelled = kmeans.assign(scaled, FEATURES, self.centers, self.ids).withColumn("distance", distance)
        return labelled.select("source_file", "line_no", F.col("at_longitude").alias("longitude"),
                               F.col("at_latitude").alias("latitude"), "cluster", "distance")


def run_labelling(stream: DataFrame, model: SavedModel, output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Label a stream of delivered lines, starting or resuming from ``checkpoint_dir``, which records the files taken.

    Writes the labelled rows, and the files left out with the reason, under ``output_dir``."""

    def take(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            labels = f"{output_dir}/labels/batch_id={batch_id}"
            model.label(fe.feature_rows(lines.drop("received_at"))).write.mode("overwrite").parquet(labels)
            left_out = fe.bad_file_report(lines, batch.sparkSession.read.parquet(labels))
            left_out.write.mode("overwrite").parquet(f"{output_dir}/left_out/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return run_batches(stream, take, checkpoint_dir, available_now)


def labelled_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All rows labelled so far."""
    return spark.read.parquet(f"{output_dir}/labels").drop("batch_id")


def files_left_out(spark: SparkSession, output_dir: str) -> DataFrame:
    """Station files taken so far that gave no row (``file_path, reason, data_lines``)."""
    return spark.read.parquet(f"{output_dir}/left_out").drop("batch_id")
