"""Parquet tables and typed CSV reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read feature Parquet files by path or glob."""
    return spark.read.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, recursive: bool = True) -> DataFrame:
    """Headed CSV. Without a schema, types are inferred over every file (one extra pass);
    an explicit schema avoids it. Rows stay aligned with the header in PERMISSIVE mode."""
    reader = (spark.read.option("header", True).option("mode", "PERMISSIVE")
              .option("recursiveFileLookup", recursive).option("pathGlobFilter", "*.csv"))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_mixed_csv(spark: SparkSession, root: str, name_form: str = "slug") -> DataFrame:
    """Headed CSV files of mixed dialects under ``root``, with types inferred, matched by name.

    A multi-file CSV read takes one header for all files and maps the others by position, which
    swaps values when column order differs. Here each file's first line decides its delimiter
    and header; files that share both are read together with inference (one read per group),
    their names normalised, and the groups are combined with ``unionByName`` (absent columns
    null). ``source_file`` keeps each row's relative path.
    """
    from functools import reduce

    from pyspark.sql import functions as F

    from urllib.parse import unquote

    from obskit.functions.names import normalize_name
    from obskit.sources import station_csv
    from obskit.sources.lines import qualified_root

    qroot = qualified_root(spark, root)
    text = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(root)
            .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("b"),
                    F.monotonically_increasing_id().alias("i"), "value"))
    firsts = (text.filter(F.col("b") == 0).groupBy("path").agg(F.min_by("value", "i").alias("line"))
              .withColumn("header_text", station_csv.clean_header(F.col("line"))))
    firsts = firsts.withColumn("delimiter", station_csv._delimiter(F.col("header_text")))
    groups = (firsts.groupBy("delimiter", "header_text").agg(F.sort_array(F.collect_list("path")).alias("paths"))
              .orderBy("header_text").collect())
    parts = []
    for g in groups:
        df = (spark.read.option("header", True).option("inferSchema", True).option("mode", "PERMISSIVE")
              .option("sep", g["delimiter"]).csv([unquote(p) for p in g["paths"]]))
        names, seen = [], set()
        for c in df.columns:
            n = normalize_name(c, name_form) or "_unnamed"
            while n in seen:
                n = n + "_dup"
            seen.add(n)
            names.append(n)
        rel = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), "^" + _re_escape(qroot) + "/?", ""))
        parts.append(df.toDF(*names).withColumn("source_file", rel))
    if not parts:
        raise FileNotFoundError(f"no .csv files under {root}")
    # One type per name over all files, as a single inference would give: any text makes the
    # column a string; otherwise the widest number type wins.
    rank = {"int": 0, "bigint": 1, "double": 2}
    combined: dict[str, str] = {}
    for df in parts:
        for f in df.schema.fields:
            t = f.dataType.simpleString()
            t = t if t in rank else "string"
            prev = combined.get(f.name)
            if prev is None:
                combined[f.name] = t
            elif "string" in (prev, t):
                combined[f.name] = "string"
            else:
                combined[f.name] = max(prev, t, key=rank.get)
    parts = [df.select(*[F.col(f"`{c}`").cast(combined[c]).alias(c) for c in df.columns]) for df in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _re_escape(s: str) -> str:
    import re

    return re.escape(s)
