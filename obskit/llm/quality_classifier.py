"""Tell good documents from bad ones by statistics of their text, with quadratic discriminant analysis.

Each class is a normal distribution of some transformed statistics. Its covariance is shrunk towards
the diagonal of both classes together, so that few labels or constant statistics do no harm. A
document's score comes from the difference of its two log densities, with Mahalanobis distances
from the classes' Cholesky factors, which are computed once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from obskit.llm.shingle_join import shingles
from obskit.session import stored
from obskit.llm.words import text_bytes, utf8, word_hashes

#: Weight of the common diagonal in each covariance.
SHRINKAGE = 0.1

#: Bytes that are counted together. Bytes from 0x80 on belong to letters of other alphabets.
_KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "symbol": b"#*$%&<>@^~_=+\\/{}[]",
          "bar": b"|", "loud": b"!?", "stop": b".,;:", "line": b"\n", "space": b" \t\r\x0b\x0c"}
_KIND = np.full(256, len(_KINDS))
for _i, _bytes in enumerate(_KINDS.values()):
    _KIND[list(_bytes)] = _i

STATISTICS = ("words", "word_length", "upper", "digits", "symbols", "bars", "loud", "stops", "line_length", "distinct_words", "distinct_phrases")


def statistics(column: pa.Array) -> np.ndarray:
    """One row per text; shares and lengths as logarithms, which brings them closer to a normal distribution."""
    data, offsets = text_bytes(column)
    n = len(column)
    text = np.repeat(np.arange(n), np.diff(offsets))
    kinds = len(_KINDS) + 1
    counts = np.bincount(text * kinds + _KIND[data], minlength=n * kinds).reshape(n, kinds).astype(float)
    of = dict(zip((*_KINDS, "other"), counts.T))
    hashes, first = word_hashes(data, offsets)
    words = np.diff(first)
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], float)
    phrases = np.array([len(x) for x in shingles(data, offsets, 5)], float)
    visible = counts.sum(axis=1) - of["space"] - of["line"]
    share = lambda x, y: np.log((x + 0.05) / (y + 1))
    columns = [np.log1p(words), share(visible, words), share(of["upper"], visible), share(of["digit"], visible), share(of["symbol"], words), share(of["bar"], words),
               share(of["loud"], words), share(of["stop"], words), share(words, of["line"]), share(distinct, words), share(phrases, np.maximum(words - 4, 0))]
    return np.stack(columns, axis=1).reshape(n, len(STATISTICS))


def classify_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """`doc_id` and `score`, the probability that a document belongs to class 1.

    `labels` holds `doc_id` and `label` (0 or 1; others are ignored). Null and empty texts have the
    statistics of a text without words. Each repeated row is scored; other columns are ignored.
    Without labels of both classes, every score is the share of class 1, or 0.5 without any."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):  # bounds the arrays that hold each byte's counts
                part = batch.slice(i, 1000)
                yield pa.record_batch([part.column(0), *map(pa.array, statistics(part.column(1)).T)], names=["doc_id", *STATISTICS])

    columns = ", ".join(f"{c} double" for c in STATISTICS)
    measured = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).mapInArrow(measure, f"doc_id long, {columns}"), "statistics")
    model = fit(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy() for c in STATISTICS], axis=1)
            yield pa.record_batch([batch.column(0), pa.array(probability(rows, model))], names=["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def fit(measured: DataFrame, labels: DataFrame) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Share, mean and inverse Cholesky factor of classes 0 and 1, from sums that Spark adds up."""
    known = measured.join(labels.where("label in (0, 1)").select("doc_id", "label"), "doc_id")
    pairs = [(a, b) for i, a in enumerate(STATISTICS) for b in STATISTICS[: i + 1]]
    sums = [F.count(F.lit(1)), *map(F.sum, STATISTICS), *[F.sum(F.col(a) * F.col(b)) for a, b in pairs]]
    found = {r[0]: np.array(r[1:], float) for r in known.groupBy("label").agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).collect()}
    d = len(STATISTICS)
    total = sum(x[0] for x in found.values())
    moments = []
    for label in (0, 1):
        x = found.get(label)
        if x is None:
            return [(1 - (1 in found) if total else 0.5, None, None), (float(1 in found) if total else 0.5, None, None)]
        mean, square = x[1 : d + 1] / x[0], np.zeros((d, d))
        square[np.tril_indices(d)] = x[d + 1 :] / x[0]
        square = square + np.tril(square, -1).T
        moments.append((x[0] / total, mean, square - np.outer(mean, mean)))
    common = np.diag(sum(share * np.diag(c) for share, _, c in moments) + 1e-3)
    return [(share, mean, np.linalg.inv(np.linalg.cholesky((1 - SHRINKAGE) * c + SHRINKAGE * common))) for share, mean, c in moments]


def probability(rows: np.ndarray, model: list[tuple[float, np.ndarray, np.ndarray]]) -> np.ndarray:
    """Of class 1, for each row of statistics."""
    if model[0][1] is None:
        return np.full(len(rows), float(model[1][0]))
    density = [np.log(share) + np.log(np.diag(factor)).sum() - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1) for share, mean, factor in model]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
