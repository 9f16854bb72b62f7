"""The operators with production settings, each over its whole table.

Every function takes the session and the folder that holds the tables as `<name>.parquet`."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from obskit.llm.chat_format import speaker_views
from obskit.llm.importance_resampling import resample_documents
from obskit.llm.language_model import score_documents
from obskit.llm.line_runs import drop_common_lines
from obskit.llm.mixing import mix_sources
from obskit.llm.packing import pack_documents
from obskit.llm.prefix_trie import joined_ids_sha256, prefix_trie
from obskit.llm.quality_classifier import classify_documents
from obskit.llm.quality_rules import judge_documents
from obskit.llm.secret_scan import scan_documents
from obskit.llm.shingle_join import similar_groups
from obskit.llm.top_k_search import nearest_vectors
from obskit.llm.web_archive import archive_pages


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """The tokenizer used for training data; `folder` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(_table(spark, root, "documents"), word_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that share at least 85 % of their four-word shingles."""
    return similar_groups(_table(spark, root, "documents"), width=4, percent=85)


def _remainder(divisor: int) -> Column:
    """The checksum of the document's id, by which documents are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is, by a model learnt from nine tenths of the documents."""
    scores = score_documents(_table(spark, root, "documents"), _remainder(10) != 0)
    return scores.withColumn("held_out", _remainder(10) == 0)


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, and whether it is good enough to train on."""
    return judge_documents(_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(_table(spark, root, "documents"))


def quality_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability of good quality, learnt from three quarters of the labels."""
    labels = _table(spark, root, "labels").where(_remainder(4) != 2).select("doc_id", F.col("quality").alias("label"))
    scores = classify_documents(_table(spark, root, "documents"), labels)
    return scores.withColumn("held_out", _remainder(4) == 2).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_vectors(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as it is read back from the normalised archives."""
    return archive_pages(_table(spark, root, "pages")).drop("payload")


def chat_views(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text from the view of each of its speakers."""
    return speaker_views(_table(spark, root, "conversations"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials, and a checksum of those that plain patterns find."""
    return scan_documents(_table(spark, root, "documents")).withColumn("base_sha256", F.sha2("plain", 256)).drop("plain")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every beginning that conversations share, with what sharing it saves and a checksum of those that end there."""
    nodes, ends = prefix_trie(turns, conversations)
    out = nodes.join(joined_ids_sha256(ends), "node", "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_chars").alias("saved_tokens"),
                      F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def uncommon_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as a checksum of what is left."""
    return drop_common_lines(_table(spark, root, "documents")).withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the five percent drawn by it."""
    return resample_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
