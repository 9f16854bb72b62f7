"""Draw the documents that look most like a target collection.

Both collections' n-grams are counted in buckets of their hashes. A bucket gains by how much more frequent it is in the
target; a document's weight is the sum of its n-grams' gains, the logarithm of an importance weight. Adding Gumbel noise
and taking the highest sums draws documents without replacement, in proportion to their importance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from obskit.llm.ngram_table import ngram_buckets
from obskit.llm.positions import numbered_in_order
from obskit.llm.words import utf8
from obskit.session import stored

#: Buckets that n-grams are hashed to, and bytes of texts that are worked on together (one text at least).
BUCKETS = 10_000
BYTES = 1 << 22


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """`doc_id`, `n_features` (n-grams of one to three words, repeats counted), `weight` and `score` in thousandths of a
    natural logarithm, and `rank`, from 1 for the first document drawn, null for the others.

    `percent` of the documents with at least `least_words` words are drawn, rounded down; ties go to the smaller
    `doc_id`. The noise follows from `seed` and `doc_id`, so reruns agree. A null text has no words, and a document
    without words weighs 0. Each row is a document, a missing `doc_id` counts as an empty one and comes first
    in ties. `target` holds `text`; it may be empty. Other columns are ignored."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    gain = _gains(bucket_counts(docs), bucket_counts(target.select(utf8("text").alias("text"))))
    weighed = docs.mapInArrow(_weigh(gain), "doc_id long, n_words long, n_features long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0**32
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weights")
    long_enough = F.col("n_words") >= least_words
    drawn = numbered_in_order(scored.where(long_enough), [], [F.col("score").desc(), "doc_id"])
    rank = F.when(F.col("position") < F.floor(F.col("size") * percent / 100), F.col("position") + 1)
    return drawn.withColumn("rank", rank).drop("position", "size").union(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many n-grams of all texts lie in each bucket."""
    rows = texts.select("text").mapInArrow(_count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    return counts


def _gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    s, t = source.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows with about BYTES of text at a time."""
    for batch in batches:
        size = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False).astype(np.int64))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + BYTES, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in _slices(batches):
        for bucket, count, _, _ in ngram_buckets(batch.column("text"), BUCKETS):
            np.add.at(total, bucket, count)
    held = np.flatnonzero(total)
    yield pa.record_batch([pa.array(held.astype(np.int32)), pa.array(total[held])], names=["bucket", "n"])


def _weigh(gain: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for bucket, _, text, place in ngram_buckets(batch.column("text"), BUCKETS):
                np.add.at(weight, text, gain[bucket][place])
                features += np.bincount(text, minlength=batch.num_rows)
            # A text of n > 1 words has 3 * n - 3 n-grams.
            words = np.where(features > 1, features // 3 + 1, features)
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, (words, features, weight))], names=["doc_id", "n_words", "n_features", "weight"])

    return weigh
