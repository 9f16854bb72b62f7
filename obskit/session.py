"""Intermediate tables in the storage that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The cluster sets it to storage every executor can reach; a session that has no such
    setting (a test on one machine) must set one itself before calling this.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/obskit-{purpose}-{uuid.uuid4().hex[:12]}"


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh work folder that is deleted when the session's JVM ends."""
    folder = work_dir(spark, purpose)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as Parquet and read back.

    The result has no lineage, so later stages neither repeat the work nor depend on the executors
    that did it."""
    folder = shared_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


#: Names a row, also where ids are missing or repeated.
ROW = "stored_row"


def numbered(df: DataFrame) -> DataFrame:
    """The same rows with a number in the column ROW, written once so that it never changes.

    A table that has the column already is returned as it is."""
    return df if ROW in df.columns else stored(df.withColumn(ROW, F.monotonically_increasing_id()), "numbered")
