"""A table of cleaned feature rows that follows a changing archive of station files.

Each run compares the state of every file with the record of the last run and cleans only new and changed
files. Their rows go into a folder of their own, and a new record says for every file which folder holds its
rows. Nothing is rewritten or deleted: rows of changed and withdrawn files are no longer in the record, and a
run that stops half-way leaves the table as it was. One run at a time may write."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obskit.features import FEATURES
from obskit.plans.feature_etl import feature_rows, file_outcomes
from obskit.session import stored
from obskit.sources.delivery import Delivery, delivered_files, read_delivery
from obskit.sources.station_csv import station_lines

ROWS = "source_file string, line_no long, " + ", ".join(f"{c} float" for c in FEATURES)
RECORD = ("file_path string, state string, version string, run int, outcome string, missing_features string, "
          "data_lines long, rows long, error string")


def last_version(spark: SparkSession, folder: str) -> str | None:
    """The version of the last record that was written completely."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/files/*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return max((f.getPath().getParent().getName() for f in found), default=None)


def file_record(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of the archive at the last run: its ``state``, the ``run`` that cleaned it, and what became of it."""
    version = last_version(spark, folder)
    return spark.read.schema(RECORD).parquet(f"{folder}/files/{version}") if version else spark.createDataFrame([], RECORD)


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows of all files in the last record, each with the ``run`` that cleaned its file."""
    if last_version(spark, folder) is None:
        return spark.createDataFrame([], f"{ROWS}, run int")
    current = file_record(spark, folder).where("rows > 0").select(F.col("file_path").alias("source_file"), "version", "run")
    rows = spark.read.schema(f"{ROWS}, version string").parquet(f"{folder}/rows")
    return rows.join(current, ["source_file", "version"]).drop("version")


def refresh(folder: str, states: DataFrame, read: Callable[[DataFrame], Delivery]) -> bool:
    """Bring the table in ``folder`` in line with the archive; False if nothing had changed.

    ``states`` holds ``file_path`` and ``state``, a text that changes with the file, for every file.
    ``read`` gets the rows of ``states`` that are new or changed and returns these files."""
    spark = states.sparkSession
    states, known = stored(states, "file-states"), file_record(spark, folder)
    last = last_version(spark, folder)
    same = known.join(states.select("file_path", "state"), ["file_path", "state"], "left_semi")
    fresh = states.join(known.select("file_path", "state"), ["file_path", "state"], "left_anti")
    nothing_new = last is not None and fresh.isEmpty()
    if nothing_new and same.count() == known.count():
        return False
    run = int(last.split("-")[0]) + 1 if last else 1
    version = f"{run:08d}-{uuid.uuid4().hex[:8]}"
    if nothing_new:  # files were only withdrawn
        same.write.parquet(f"{folder}/files/{version}")
        return True
    delivery = read(fresh)
    rows_path = f"{folder}/rows/version={version}"
    feature_rows(delivery.lines).select("source_file", "line_no", *FEATURES).write.parquet(rows_path)
    taken = file_outcomes(delivery, spark.read.schema(ROWS).parquet(rows_path))
    # A file that vanished since it was listed has no outcome; it is left to the next run.
    taken = fresh.select("file_path", "state").join(taken, "file_path").withColumns({"version": F.lit(version), "run": F.lit(run)})
    same.unionByName(taken.select(*same.columns)).write.parquet(f"{folder}/files/{version}")
    return True


def refresh_from_lines(lines: DataFrame, folder: str) -> bool:
    """Refresh from an archive kept as a table of lines. A file's state is a hash of its lines."""
    lines = station_lines(lines)
    content = F.concat_ws(":", F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64("line_no", "line"))))

    def read(fresh: DataFrame) -> Delivery:
        changed = stored(lines.join(fresh.select("file_path"), "file_path", "left_semi"), "changed-lines")
        return Delivery(changed, fresh.select("file_path", F.lit(None).cast("string").alias("error")))

    return refresh(folder, lines.groupBy("file_path").agg(content.alias("state")), read)


def refresh_from_files(spark: SparkSession, input_root: str, folder: str) -> bool:
    """Refresh from the station files under ``input_root``. A file's state is its length and time of change.

    Of the archive, only files at least as new as the oldest changed one are read. A damaged file is recorded as
    unreadable and tried again once it changes."""
    listed = station_lines(delivered_files(spark, input_root))
    states = listed.select("file_path", F.concat_ws(":", "length", F.unix_micros("modified")).alias("state"), "modified")

    def read(fresh: DataFrame) -> Delivery:
        oldest = fresh.agg(F.min(F.unix_seconds("modified"))).first()[0]
        since = datetime.fromtimestamp(oldest - 1, timezone.utc) if oldest else None
        found = read_delivery(spark, input_root, since=since)
        changed = fresh.select("file_path")
        return Delivery(stored(found.lines.join(changed, "file_path", "left_semi"), "changed-lines"), found.files.join(changed, "file_path", "left_semi"))

    return refresh(folder, states, read)
