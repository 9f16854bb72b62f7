"""Incremental ingest of station CSV files with Structured Streaming.

A stream of lines, from text files or from tables of delivered lines, feeds ``foreachBatch``. The file source gives every file to
exactly one micro-batch, whole, and records the batch's files in the checkpoint before the batch
runs, so each batch can apply the per-file feature rules (dialect, name matching, unparsable
files, per-file humidity scale). Every batch writes its outputs to folders named by its batch
id with overwrite, so a batch repeated after a stop replaces its own earlier attempt: no file is
taken twice or lost across restarts. The running moments are written per batch as well and
merged when read, which equals one batch computation over all files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from obskit.features import FEATURES
from obskit.operators import stats
from obskit.plans import feature_etl as fe
from obskit.sources.lines import number_lines, qualified_root, with_file_columns

# Files arriving late carry old modification times; the file source must not age them out.
MAX_FILE_AGE = "36500d"


@dataclass
class IngestPaths:
    rows: str
    moments: str
    skipped: str


def paths(output_dir: str) -> IngestPaths:
    return IngestPaths(f"{output_dir}/rows", f"{output_dir}/moments", f"{output_dir}/skipped")


def station_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of lines of ``*.csv`` files under ``landing_dir`` (recursively)."""
    reader = (spark.readStream.format("text").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.csv").option("maxFileAge", MAX_FILE_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return with_file_columns(reader.load(landing_dir), qualified_root(spark, landing_dir))


def delivery_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream of ``(file_path, line_no, line, received_at)`` from Parquet deliveries under
    ``landing_dir``. A delivery holds whole station files, and a micro-batch takes every delivery that
    has arrived, so no station file is split over batches."""
    return (spark.readStream.schema("file_path string, line_no bigint, line string, received_at timestamp")
            .option("recursiveFileLookup", "true").option("maxFileAge", MAX_FILE_AGE).parquet(landing_dir))


def process_batch(batch: DataFrame, batch_id: int, out: IngestPaths) -> None:
    """Clean one micro-batch of whole files and write its rows, moments and skipped files."""
    spark = batch.sparkSession
    lines = (batch if "line_no" in batch.columns else number_lines(batch)).persist()
    try:
        rows = fe.feature_rows(lines)
        (rows.write.mode("overwrite").option("compression", "snappy")
         .parquet(f"{out.rows}/batch_id={batch_id}"))
        written = spark.read.parquet(f"{out.rows}/batch_id={batch_id}")
        stats.moments(written, FEATURES).write.mode("overwrite").parquet(f"{out.moments}/batch_id={batch_id}")
        fe.bad_file_report(lines, written).write.mode("overwrite").parquet(f"{out.skipped}/batch_id={batch_id}")
    finally:
        lines.unpersist()


def run_ingest(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start (or resume) the ingest of :func:`station_stream` or :func:`delivery_stream`; see :func:`run_batches`."""
    out = paths(output_dir)
    return run_batches(stream, lambda df, bid: process_batch(df, bid, out), checkpoint_dir, available_now)


def run_batches(stream: DataFrame, take: Callable[[DataFrame, int], None], checkpoint_dir: str, available_now: bool = True):
    """Hand every micro-batch to ``take``, resuming from ``checkpoint_dir``. With ``available_now`` it takes
    every file present and stops; otherwise it keeps running and the caller owns the returned query."""
    writer = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingested_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """All cleaned rows written so far."""
    return spark.read.parquet(paths(output_dir).rows).drop("batch_id")


def running_moments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per feature: n, total, total_sq, min_value, max_value and mean over every batch so far."""
    merged = stats.merge_moments(spark.read.parquet(paths(output_dir).moments).drop("batch_id"))
    return merged.select("feature", "n", "total", "total_sq", "min_value", "max_value", "mean")


def skipped_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Station files taken so far that contributed no row (``file_path, reason, data_lines``)."""
    return spark.read.parquet(paths(output_dir).skipped).drop("batch_id")
