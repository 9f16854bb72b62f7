"""The conversation trie, against plain Python on small rows."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from obskit.llm.positions import numbered_in_order
from obskit.llm.queries import shared_beginnings

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(talks):
    """Every node's figures, by its prefix; `talks` holds each conversation's turns."""
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(talks):
        for d in range(len(talks[c]) + 1):
            members[tuple(talks[c][:d])].append(c)
        ends[tuple(talks[c])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[x] for x in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        out[node] = (members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(below),
                     sum(x[5] for x in below) or 1, saved + sum(x[6] for x in below), hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
    return sorted(out.values(), key=str)


def made_up(seed, convs, longest):
    """Made-up dialogues of few different turns, so that many begin alike."""
    rng = random.Random(seed)
    talks, known = {}, [[]]
    for c in rng.sample(range(10_000), convs):
        start = rng.choice(known)
        talk = start[: rng.randrange(len(start) + 1)] + [(rng.choice(["user", ""]), rng.choice(["", "a", "é𝄞", "user"])) for _ in range(rng.randrange(longest))]
        talks[c] = talk
        known.append(talk)
    return talks


@pytest.mark.parametrize("seed, convs, longest", [(1, 60, 4), (2, 25, 40), (3, 1, 70), (4, 3, 1)])
def test_trie_equals_plain_python(spark, seed, convs, longest):
    talks = made_up(seed, convs, longest)
    rows = [(c, i if i else None, r or None, t or None, "x") for c, talk in talks.items() for i, (r, t) in enumerate(talk)]
    random.Random(seed).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x")], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = shared_beginnings(turns, ids)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(talks)


def test_repeated_turns_and_empty_table(spark):
    twice = spark.createDataFrame([(1, 1, "user", "b", "x"), (1, 1, "user", "b", "x"), (2, 1, "user", "b", "x")], SCHEMA)
    rows = {(r["depth"], r["n_convs"]) for r in shared_beginnings(twice).collect()}
    assert rows == {(0, 2), (1, 2), (2, 1)}
    assert shared_beginnings(twice.limit(0)).count() == 0


def test_positions_of_large_and_missing_groups(spark):
    rows = spark.range(5000, numPartitions=5).select(F.when(F.col("id") % 3 > 0, F.lit(1)).alias("g"), (5000 - F.col("id")).alias("x"))
    got = numbered_in_order(rows, ["g"], ["x"]).collect()
    for g in (None, 1):
        own = sorted((r["x"], r["position"], r["size"]) for r in got if r["g"] == g)
        assert [r[1] for r in own] == list(range(len(own))) and {r[2] for r in own} == {len(own)}
    assert sorted(r["position"] for r in numbered_in_order(rows, [], ["x"]).collect()) == list(range(5000))
