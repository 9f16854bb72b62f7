"""Importance resampling, against plain Python on small rows and on the given documents."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
import pytest
import xxhash

from obskit.llm import ngram_table
from obskit.llm.importance_resampling import resample_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return WORD.findall((text or "").translate(LOWER))


def buckets_of(text):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def plain(docs, target, percent, least):
    source, aim = (Counter(b for t in texts for b in buckets_of(t)) for texts in ([t for _, t in docs], target))
    all_source, all_aim = source.total() + 10000, aim.total() + 10000
    rows = []
    for i, text in docs:
        own = buckets_of(text)
        weight = sum(math.floor(1000 * math.log((aim[b] + 1) * all_source / ((source[b] + 1) * all_aim))) for b in own)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words_of(text)) >= least))
    order = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    rank = {id(r): n for n, r in enumerate(order[: percent * len(order) // 100], 1)}
    return [(*r[:4], rank.get(id(r))) for r in rows]


@pytest.fixture
def short_parts(monkeypatch):
    monkeypatch.setattr(ngram_table, "WORDS", 7)


def test_parts_hold_every_ngram_once(short_parts):
    rng = random.Random(3)
    odd = [None, "", "x", "!", "A b", "é日本-ß q", "a" * 3000 + " B", "\x00a\x7fb{c"]
    texts = odd + [" ".join(rng.choices(["One", "two", "é", "3", "a-b"], k=rng.randrange(30))) for _ in range(40)]
    column = pa.array([(t or "").encode() for t in texts])
    found = [Counter() for _ in texts]
    for bucket, count, text, place in ngram_table.ngram_buckets(column.slice(2), 10000):
        assert (np.bincount(place, minlength=len(count)) == count).all()
        for t, b in zip(text, bucket[place]):
            found[t + 2][int(b)] += 1
    assert found[2:] == [Counter(buckets_of(t)) for t in texts[2:]]


def test_table_keeps_different_rows_apart():
    rows = np.random.default_rng(1).integers(0, 9, (4000, 3)).astype(np.uint32)
    assert [int(x) for x in ngram_table.xxhash64(rows[:50])] == [xxhash.xxh64_intdigest(r.tobytes()) for r in rows[:50]]
    slot, owner = ngram_table.intern(rows)
    assert (rows[owner[slot]] == rows).all() and len(set(slot.tolist())) == len(np.unique(rows, axis=0)) == (owner >= 0).sum()


def test_draw_equals_plain_python(spark):
    rng = random.Random(9)
    words = ["Alpha", "beta", "gamma", "é", "delta1"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " ", "one"] + [" ".join(rng.choices(words, k=rng.randrange(50))) for _ in range(200)]
    docs = [*zip([None, None, *range(len(texts) - 2)], texts), (3, texts[9]), (3, texts[9])]
    target = ["alpha beta gamma alpha beta", None]
    # The last two columns have names that the operator uses itself.
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, size int, score string").repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for percent, least in ((5, 20), (50, 0)):
        got = resample_documents(df, aim, percent, least).collect()
        assert sorted(map(tuple, got), key=str) == sorted(plain(docs, target, percent, least), key=str)
    assert resample_documents(df.limit(0), aim).count() == 0 and resample_documents(df, aim.limit(0)).count() == len(docs)


def test_given_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = [(r["doc_id"], r["text"]) for r in ds.dataset(f"{root}/documents.parquet").to_table().to_pylist()]
    target = [r["text"] for r in ds.dataset(f"{root}/benchmark.parquet").to_table().to_pylist()]
    got = resample_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain(docs, target, 5, 20), key=str)
