"""Operators on documents, against plain Python on small rows."""

import json
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from obskit.llm.chat_format import speaker_views
from obskit.llm.language_model import grow_tree, score_documents
from obskit.llm.mixing import COPIES, mix_sources, mixed_documents
from obskit.llm.packing import balanced_windows, pack_documents
from obskit.llm.quality_classifier import classify_documents
from obskit.llm.quality_rules import good_documents, judge_documents
from obskit.llm.queries import word_tokenizer
from obskit.llm.secret_scan import MASK, find_secrets, mask_secrets, scan_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "One", "one two ONE two", "ß é É 日本 \x1c x", "a " * 3000, "word\n" * 40, "<|endoftext|> it's O'Neil's, é café...", "tail!", "tail !"]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(5)
    words = ["the", "of", "and", "river", "stone", "Green", "light", "over", "under", "seven."] + [f"word{i}" for i in range(200)]
    texts = ODD + [" ".join(rng.choices(words, k=rng.randrange(12, 300))) for _ in range(150)] + ODD
    rows = [(i, t, "en", [None, "a", "b", "ç", "Z"][min(4, i % 7)], len(t or ""), 1, 2.0) for i, t in enumerate(texts)]
    # The last two columns have names that the operators use themselves.
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, score double").repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


def texts_of(documents):
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_packed_pieces_restore_every_document(documents, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(word_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(documents, word_tokenizer(), window=256).collect():
        assert len(r["ids"]) == 4 * r["length"]
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in texts_of(documents).items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        assert b"".join(x for _, x in sorted(pieces[doc_id])) == b"".join(i.to_bytes(4, "little") for i in ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(nothing, word_tokenizer()).count() == 0


def test_windows_are_nearly_equal():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 512) for _ in range(700)]
    sums = Counter()
    for length, window in zip(lengths, balanced_windows(lengths, 2048)):
        sums[int(window)] += length
    assert max(sums.values()) <= 2048 and max(sums.values()) - min(sums.values()) < 40


def test_language_model_counts_and_gain(documents, nothing):
    got = {r["doc_id"]: r for r in score_documents(documents, F.col("doc_id") % 5 != 0).collect()}
    tokens = {d: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(t)] + [None] for d, t in texts_of(documents).items()}
    counts = Counter(w for d, ws in tokens.items() if d % 5 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for d, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        r = got[d]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9) and r["score"] < 0
    assert sum(r["score"] for r in got.values()) > sum(r["base_score"] for r in got.values())
    assert score_documents(nothing, F.lit(True)).count() == 0


def test_language_model_learns_the_context_of_uncommon_words(spark):
    rng = random.Random(2)
    # Made-up texts in which each of 3000 equally common words has one follower.
    texts = [" ".join(f"a{i} b{i}" for i in rng.choices(range(3000), k=100)) for _ in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    rows = score_documents(docs, F.col("doc_id") % 10 != 0).where("doc_id % 10 = 0").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (rows[0] - rows[1]) / rows[2] > 0.3


def test_word_tree_gives_short_ways_to_common_words():
    mass = np.random.default_rng(1).pareto(1, 5000)
    tree, leaf = grow_tree(mass)
    of, node, branch = tree.ways(leaf)
    chance = np.bincount(of, tree.start[node, branch].astype(float))
    assert np.allclose(np.exp(chance), mass / mass.sum(), rtol=1e-3)
    depth = np.bincount(of)
    assert depth[np.argmax(mass)] == depth.min() and len(set(zip(node.tolist(), branch.tolist()))) >= 5000
    assert [len(grow_tree(np.ones(n))[0].start) for n in (1, 2, 16, 17)] == [1, 1, 1, 2]


def test_quality_measures_and_verdicts(documents, nothing):
    judged = {r["doc_id"]: r for r in judge_documents(documents).collect()}
    for d, text in texts_of(documents).items():
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        r = judged[d]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert r["kept"] == (not r["base_failed"])
    kept = good_documents(documents.withColumn("Measures", F.lit(1)))
    assert kept.columns == [*documents.columns, "Measures"]
    assert {r["doc_id"] for r in kept.collect()} == {d for d, r in judged.items() if r["kept"]}
    assert judge_documents(nothing).count() == good_documents(nothing).count() == 0


def test_mix_reaches_its_targets(documents, nothing):
    rows = mix_sources(documents).collect()
    source = {r["doc_id"]: r["source"] for r in documents.collect()}
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        s = source[r["doc_id"]]
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["size"] == len(WORD.findall(texts_of_row(documents, r["doc_id"]))) and r["taken"] <= COPIES * r["size"]
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    low, high = 0.0, 1e9  # the level at which the capped shares add up, by bisection
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(min(3 * sizes[s], weights[s] * middle) for s in sizes) < sum(sizes.values()) else (low, middle)
    for s in sizes:
        assert math.isclose(target[s], min(3 * sizes[s], weights[s] * low), rel_tol=1e-6)
        assert abs(taken[s] - target[s]) <= 0.03 * target[s]
    assert sorted(rows) == sorted(mix_sources(documents.repartition(7)).collect())
    copies = Counter(r["doc_id"] for r in mixed_documents(documents).collect())
    assert copies == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mix_sources(nothing).count() == mixed_documents(nothing).count() == 0


def texts_of_row(documents, doc_id, _known={}):
    if not _known:
        _known.update(texts_of(documents))
    return _known[doc_id]


def test_classifier_on_held_out_labels(spark, documents, nothing):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    scores = classify_documents(spark.read.parquet(f"{root}/documents.parquet"), labels.where("doc_id % 3 <> 0"))
    held = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").collect()
    assert sum((r["score"] >= 0.5) == r["label"] for r in held) >= 0.95 * len(held)
    some = spark.createDataFrame([(20, 1), (21, 1), (0, 0), (1, 0), (5, None)], "doc_id long, label int")
    for known in (some, some.where("label = 1"), some.limit(0)):
        assert all(0 <= r["score"] <= 1 for r in classify_documents(documents, known).collect())
    assert classify_documents(nothing, labels).count() == 0


def test_speakers_take_turns_as_assistant(spark):
    # Made-up dialogue of three speakers, with a repeated row and missing values.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (2, 0, "system", "x"), (3, None, "ann", "late"), (3, 300, "ann", "b")]
    rows = speaker_views(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    views = {(r["conv_id"], r["speaker"], r["part"]): r for r in rows}
    assert set(views) == {(1, "ann", 0), (1, "bob", 0), (1, "unknown", 0), (3, "ann", 0)}
    assert views[3, "ann", 0]["text"] == "<|im_start|>assistant\nb<|im_end|>\n<|im_start|>assistant\nlate<|im_end|>\n"
    bob = views[1, "bob", 0]
    assert bob["text"] == ("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi<|im_end|>\n"
                           "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user name=unknown\n<|im_end|>\n")
    assert [bob["text"][s["start"] : s["end"]] for s in bob["learnt"]] == ["Hello<|im_end|>"]


def _der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets(spark, documents, nothing):
    import base64

    # All credentials here are made up for the test.
    key = _der(0x30, _der(2, b"\0") + _der(0x30, b"\x06\x03abc") + _der(4, bytes(range(200))))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    found = lambda text: [(k, text[a:b]) for k, a, b in find_secrets(text)]
    assert ("key", base64.b64encode(key).decode()) in found(f"see {base64.b64encode(key).decode()} here")
    assert ("key", key.hex()) in found(f"é {key.hex()} ")
    assert [k for k, _ in found(base64.b64encode(key[:-1]).decode())] == []
    assert found(f"x {token}.") == [("token", token)]
    assert found(f"x {part({'typ': 1})}.{part({})}.abc") == []
    assert found("token=password: abcdefghijklmnop") == []
    assert found("Secret = 'abcdefghijkl' ſecret=abcdefghijklmn") == [("assign", "Secret = 'abcdefghijkl")]
    assert found("AKIAAAAABBBBCCCCDD AKIAshort") == [("access", "AKIAAAAABBBBCCCCDD")]
    text = "a api_key: 0123456789abcdef0123 b"
    assert [k for k, _ in found(text)] == ["assign", "hex"]
    df = spark.createDataFrame([(1, text, 1), (2, None, 1), (None, text, 1)], "doc_id long, text string, spans int")
    assert sorted(r["text"] or "" for r in mask_secrets(df).collect()) == ["", f"a {MASK} b", f"a {MASK} b"]
    assert {(r["doc_id"], r["n_hex"], r["spans"]) for r in scan_documents(df).collect()} == {(1, 1, "assign:2:31,hex:11:31"), (2, 0, ""), (None, 1, "assign:2:31,hex:11:31")}
    assert scan_documents(nothing).count() == 0
