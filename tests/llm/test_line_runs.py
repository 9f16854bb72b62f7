"""Dropping common lines, against plain Python on small rows and on the given documents."""

import hashlib
import os
import random
from collections import Counter

import pyarrow.dataset as ds
import pytest

from obskit.llm.line_runs import LineRuns, drop_common_lines
from obskit.llm.queries import uncommon_lines

SPACE = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(texts, documents, characters=1):
    keys = [[line.strip(SPACE).translate(LOWER) for line in (t or "").split("\n")] for t in texts]
    seen = Counter(k for own in keys for k in set(own))
    drop = {k for k, n in seen.items() if n >= documents and len(k) >= characters}
    out = []
    for t, own in zip(texts, keys):
        stay = [line for line, k in zip((t or "").split("\n"), own) if k not in drop]
        out.append(("\n".join(stay), len(own), len(own) - len(stay)))
    return out


@pytest.mark.parametrize("documents, characters", [(1, 1), (3, 0), (4, 1), (10, 6)])
def test_equals_plain_python(spark, documents, characters):
    rng = random.Random(documents)
    lines = ["", " ", "Menu", " menu\t", "MENU\r", "É", "é", "\x1c", " menu", "a\x0b", *(f"line {i}" for i in range(40))]
    texts = [None, "", "\n", "menu\n" * 3000, "menu\nmenu\n \nx"] + ["\n".join(rng.choices(lines, k=rng.randrange(30))) for _ in range(120)]
    texts += texts[:20]
    ids = [None, 7, 7, *range(len(texts) - 3)]
    rows = list(zip(ids, texts, ["k"] * len(ids), [0] * len(ids)))
    # The last two columns have names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, keys string, line int").repartition(9)
    got = drop_common_lines(docs, documents, characters)
    want = [(i, *x) for i, x in zip(ids, plain(texts, documents, characters))]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert drop_common_lines(docs.limit(0)).count() == 0


def test_counts_are_carried_over_batches(spark):
    runs = LineRuns(5)
    for batch in range(11):
        keys = [1 if batch % 2 else 2, 3 if batch < 4 else 4, 10 + batch, None]
        runs.add(spark.createDataFrame([(keys * 2,)], "keys array<long>"))
        if batch == 8:
            assert {r["key"] for r in runs.common_lines().collect()} == {2, 4}
    assert sorted(r["key"] for r in runs.common_lines().collect()) == [1, 2, 4]
    assert max(map(len, runs.levels)) < 3


def test_given_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = ds.dataset(f"{root}/documents.parquet").to_table().to_pylist()
    want = {r["doc_id"]: (n, d, hashlib.sha256(text.encode()).hexdigest()) for r, (text, n, d) in zip(rows, plain([r["text"] for r in rows], 10))}
    got = uncommon_lines(spark, root).select("doc_id", "n_lines", "n_dropped", "kept_sha256").collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == want and sum(d for _, d, _ in want.values()) > 0
