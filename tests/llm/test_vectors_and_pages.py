"""Vector search against all inner products, and archives read back."""

import gzip
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from obskit.llm.top_k_search import Shard, nearest_vectors
from obskit.llm.web_archive import archive_pages, arrow_address, inflated, record_bytes, split_records


def test_nearest_equal_all_products(spark):
    rng = random.Random(2)
    vectors = [[rng.gauss(0, 0.3) for _ in range(40)] for _ in range(300)]
    vectors[7:30] = [list(vectors[5])] * 23
    vectors += [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [0.5], [0.0] * 40]
    rows = [(i, v, 1) for i, v in enumerate(vectors)] + [(None, vectors[0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int").repartition(4)
    usable = {r["vec_id"]: [int(256 * x // 1) for x in r["embedding"]] for r in df.collect()
              if r["vec_id"] is not None and r["embedding"] is not None and all(x is not None and abs(x) < float("inf") for x in r["embedding"])}
    want = set()
    for q in (i for i in usable if i % 5 == 0):
        best = sorted((-sum(a * b for a, b in zip(usable[q], v)), i) for i, v in usable.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_vectors(df, F.col("vec_id") % 5 == 0).collect()} == want
    assert nearest_vectors(df.limit(0), F.lit(True)).count() == 0


def test_search_of_a_large_shard_is_exact():
    rng = np.random.default_rng(4)
    vectors = np.floor(256 * rng.normal(0, 0.3, (3000, 48)) * np.geomspace(1, 0.01, 48)).astype(np.int64)
    vectors[100:140] = vectors[99]
    shard = Shard(np.arange(3000) // 2, vectors)
    for i in range(0, 3000, 97):
        own = i // 2
        best = sorted((-score, at) for at, score in enumerate((vectors @ vectors[i]).tolist()) if at // 2 != own)[:5]
        at, scores = shard.best(vectors[i], 5, own)
        assert [(-s, a) for a, s in zip(at.tolist(), scores.tolist())] == best


def test_archived_pages(spark):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\r\n", long), (2, None, long), (3, "u", long + "x"), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (2, None, long), (7, "u", "\r\n\r\n" * 300)]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(2)
    got = sorted((r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in archive_pages(df).collect())
    data = lambda p: (p[2] or "").encode()
    assert got == sorted((p[0], len(data(p)), hashlib.sha1(data(p)).hexdigest(), "revisit" if p[0] == 1 else "response", 2 if p[0] == 1 else None) for p in pages)
    assert archive_pages(df.limit(0)).count() == 0


def test_whole_file_streams_split_into_records():
    records = [record_bytes(i, "u", b"x" * n, "d", None, "2000-01-01T00:00:00Z") for i, n in enumerate((0, 5, 3_000_000))]
    for file in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        chunks = (file[i : i + 777] for i in range(0, len(file), 777))
        assert list(split_records(inflated(chunks))) == records


def test_storage_addresses():
    assert [arrow_address(p) for p in ("s3a://b/c d", "s3://b/c", "file:///s3a/x", "/x")] == ["s3://b/c d", "s3://b/c", "file:///s3a/x", "/x"]
