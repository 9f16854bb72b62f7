"""Text files as a table of lines: ``(file_path, line_no, line, received_at)``.

This is the common input of the station-CSV and point-text readers, whether the lines come from
files on storage (:func:`read_text_lines`) or from a table that already holds delivered lines.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """Read a tree of text files into one row per line with its 1-based line number.

    Line numbers are derived without sorting or collecting a file: each file split is a
    contiguous run of rows in one partition, so a row's rank inside its split is its
    ``monotonically_increasing_id`` minus the split's smallest id; a small per-split table
    (one row per split) supplies how many lines precede the split in its file.
    ``received_at`` is the file's modification time. The line reader drops a UTF-8
    byte-order mark at the start of a file, so headers read this way carry none.
    """
    reader = spark.read.option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return number_lines(with_file_columns(reader.text(path), qualified_root(spark, path)))


def qualified_root(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a folder, as file paths in ``_metadata`` spell it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString().rstrip("/")


def relative_path(root: str) -> Column:
    """The path, relative to the qualified ``root``, of the file that a row was read from (decoded)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), "^" + re.escape(root) + "/?", ""))


def with_file_columns(text: DataFrame, root: str) -> DataFrame:
    """From a text read (batch or stream): the file path relative to ``root`` (decoded), the
    split start, the modification time and the line."""
    return text.select(
        relative_path(root).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("line"),
    )


def number_lines(raw: DataFrame) -> DataFrame:
    """Add 1-based line numbers per file to rows read in file order (see read_text_lines). Rows that
    were stored since then bring their order in ``_pos``."""
    from pyspark.sql import Window

    if "_pos" not in raw.columns:
        raw = raw.withColumn("_pos", F.monotonically_increasing_id())
    splits = raw.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    numbered = raw.join(splits, ["file_path", "_block"])
    return numbered.select(
        "file_path",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
        "received_at",
    )


def strip_line_end(c):
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(c, "\r$", "")


def trim_ws(c):
    """Trim all surrounding white space (spaces, tabs, carriage returns), not only spaces."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
