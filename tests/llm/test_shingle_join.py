import random

import pytest

from obskit.llm.shingle_join import similar_groups

_SPACES = b" \t\n\x0b\f\r"


def brute_force(texts, width, percent):
    """Every pair compared, then joined."""
    sets = {}
    for doc_id, text in texts:
        words = (text or "").encode().lower().split()
        n = max(1, len(words) - width + 1)
        sets[doc_id] = {tuple(words[i : i + width]) for i in range(n)} if words else set()
    group = {d: d for d in sets}

    def root(d):
        while group[d] != d:
            d = group[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {(d, len(sets[d]), root(d)) for d in ids}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([3, 5, 9, 20, 40, 150, 400]))
        if rng.random() < 0.4:
            base = base + passage
        for _ in range(rng.choice([1, 2, 30])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(copy) // 40 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy[: len(copy) - rng.randrange(0, 2 + len(copy) // 20)]))
    texts += [None, "", " \n\t ", "One", "one", "ONE two", "a b c", "A\tB\nC", "ß", "SS", "x y z", *texts[:20]]
    rng.shuffle(texts)
    rows = [(i, t, i % 3, "extra") for i, t in enumerate(texts)]
    # Columns whose names the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, node int, tokens string").repartition(5)
    got = {tuple(r) for r in similar_groups(docs, width, percent).collect()}
    want = brute_force([r[:2] for r in rows], width, percent)
    assert got == want
    assert len({c for _, _, c in want}) < len(want) - 100


def test_empty_table_and_missing_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_groups(empty).collect() == []
    one = spark.createDataFrame([(None, "a b"), (4, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in similar_groups(one).orderBy("doc_id").collect()] == [(None, 1, 4), (4, 1, 4)]


def test_repeated_ids_keep_their_links(spark):
    rng = random.Random(4)
    rows, want = [], set()
    for i in range(0, 400, 2):
        words = [f"w{rng.randrange(10**9)}" for _ in range(14)]
        # Ten shingles of five words, and the eight of them that the shorter text has: 80 %.
        cut = rng.randrange(3)
        rows += [(i, " ".join(words))] * 3 + [(i + 1, " ".join(words[cut : cut + 12]))]
        want |= {(i, 10, i), (i + 1, 8, i)}
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == want
    # One doc_id for two texts, each of which has a copy elsewhere.
    texts = [(1, "a b c d e f"), (1, "g h i j k l"), (2, "a b c d e f"), (3, "g h i j k l"), (4, "g h i j k l m")]
    got = similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), percent=60).collect()
    assert sorted(tuple(r) for r in got) == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 3, 1)]
