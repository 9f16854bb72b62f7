"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame, which is written as
Parquet and read again as the next stage's `docs`. All but the last return documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from obskit.llm.mixing import mixed_documents
from obskit.llm.packing import pack_documents
from obskit.llm.quality_rules import good_documents
from obskit.llm.queries import word_tokenizer
from obskit.llm.secret_scan import mask_secrets
from obskit.llm.shingle_join import similar_groups
from obskit.session import ROW, numbered, stored


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the voting rules find bad, and number the others' rows for the next stages."""
    return good_documents(docs).withColumn(ROW, F.monotonically_increasing_id())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles.

    The one with the smallest doc_id stays. Rows are told apart by a number of their own, so those
    with a missing or repeated doc_id are compared like all others."""
    docs = numbered(docs)
    groups = similar_groups(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", ROW)
    first = docs.select(ROW, "doc_id").join(groups, ROW).groupBy("component_id").agg(F.min(order)[ROW].alias(ROW))
    return docs.join(first.select(ROW), ROW, "left_semi").select(*docs.columns)


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until every source has its share of the words."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
