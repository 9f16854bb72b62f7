"""Exact search for the vectors with the largest inner products, by MaxScore.

Every dimension is a term, and its values over a shard of vectors are the term's postings. For each
query, a term's bound is the most that it can add within the shard. The terms with the widest
spread are essential, as few as it takes that no vector can reach the query's k-th score so far by the
others alone: their postings are traversed for all vectors. The others are probed only for vectors whose sum so far, with the bounds of all terms left, can still reach the query's best
results. Each task takes one shard and one block of queries; the shards' results are merged."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors of a shard and queries of a block.
SHARD = 1 << 14
BLOCK = 1 << 12
#: Vectors that give each query its first k-th score, and terms that are probed at a time.
FIRST = 512
PROBED = 8
SCALE = 256


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of each query's k best vectors, ties by vec_id.

    Components count as floor(256 * x). A query doesn't find rows of its own vec_id; other repeated
    rows are found each time. Rows without vec_id, and vectors that are null or hold null or
    non-finite components, take no part; missing components of a shorter vector are 0. Other columns
    are ignored; fewer than k vectors give fewer rows."""
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(F.coalesce(finite, F.lit(False)))
    usable = usable.select("vec_id", whole.alias("v"), is_query.alias("is_query"))
    n, queries = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    shards, blocks = max(1, -(-n // SHARD)), max(1, -(-queries // BLOCK))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    place = F.xxhash64("vec_id")
    held = usable.select("vec_id", "v", F.pmod(place, F.lit(shards)).cast("int").alias("shard"), every(blocks).alias("block"))
    asked = usable.where("is_query").select("vec_id", "v", every(shards).alias("shard"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        width = max((len(x) for t in (left, right) for x in t.column("v")), default=0)
        found = [np.zeros((0, 3), np.int64)]
        if len(left) and len(right):
            ids = left.column("vec_id").to_numpy()
            order = np.argsort(ids, kind="stable")
            shard = Shard(ids[order], _matrix(left.column("v"), width)[order])
            for query, vector in zip(right.column("vec_id").to_pylist(), _matrix(right.column("v"), width)):
                at, scores = shard.best(vector, k, query)
                found.append(np.stack([np.full(len(at), query), shard.ids[at], scores], axis=1))
        rows = np.concatenate(found)
        return pa.table({"query_id": rows[:, 0], "vec_id": rows[:, 1], "score": rows[:, 2]})

    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


class Shard:
    """Vectors in order of their ids, as postings by term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.postings = ids, np.ascontiguousarray(vectors.T)
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)

    def best(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the k best vectors, best first."""
        low, high = np.minimum(query * self.low, query * self.high), np.maximum(query * self.low, query * self.high)
        terms = np.argsort(low - high, kind="stable")
        left = high.sum() - np.cumsum(high[terms])  # after each term, what the later ones can add at most
        others = np.flatnonzero(self.ids != own)
        least = self._kth(query, others[:FIRST], k)
        # A vector that adds no more than it must in these terms stays below the k-th score, whatever the rest adds.
        beaten = np.flatnonzero(np.cumsum(low[terms]) + left < least)
        split = beaten[0] + 1 if len(beaten) else len(terms)
        essential = terms[:split]
        sums = (query[essential] @ self.postings[essential])[others]
        # The vectors that lead so far may raise the k-th score.
        if len(others) > k:
            least = max(least, self._kth(query, others[np.argpartition(-sums, k - 1)[:k]], k))
        for i in range(split, len(terms) + PROBED, PROBED):
            done = min(i, len(terms))
            near = sums + (left[done - 1] if done else 0) >= least
            others, sums = others[near], sums[near]
            probed = terms[i : i + PROBED]
            sums = sums + query[probed] @ self.postings[np.ix_(probed, others)]
        order = np.lexsort((others, -sums))[:k]
        return others[order], sums[order]

    def _kth(self, query: np.ndarray, at: np.ndarray, k: int) -> int:
        """The k-th best score of these vectors, which the final one reaches at least."""
        scores = query @ self.postings[:, at]
        return np.partition(scores, -k)[-k] if len(scores) >= k else np.iinfo(np.int64).min
