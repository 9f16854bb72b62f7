"""Score documents with a hashed maximum-entropy language model learnt from the corpus itself.

Words are the leaves of a tree whose nodes have 16 branches each, with frequent words near the root.
The probability of a word is that of the branches on its way, and each node is a softmax given the two
words before. The features are the word before, the word two places before (a skip feature) and both
together; each feature and node is hashed to a row of 16 weights. The tree has as many leaves as the
corpus has words. The most frequent ones have a leaf each; the others are dealt over leaves by hash, and
share theirs by smoothed frequency if they meet. The probabilities of all words, with one for all unknown
words of a leaf, add up to one.

The weights lie in shards by the word before, and every token goes to the shard of its context. So a
context learns from the whole corpus in one place, and the number of shards and of weights grows with
the corpus, while no task or message holds more than one shard. The context of a very common word is split
by the word before that, and a very common pair by document. The skip feature's weights are each shard's own.
Counts of rare words are joined to the documents by a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from obskit.session import stored
from obskit.llm.words import mixed, text_bytes, utf8, word_hashes

#: Added to every word's count.
SMOOTHING = 0.1
#: Branches of each node.
WIDTH = 16
#: Slots of the table of frequent words, and the most words that are put into it.
SLOTS = 1 << 19
FREQUENT = 1 << 18
#: Bytes of text whose tokens make up a shard, and the tokens of one context from which it is split.
SHARD_BYTES = 4_000_000
SPLIT = 1 << 17
#: Tokens of one gradient step at most, steps of a shard at least, and a step's size.
STEP = 1 << 13
STEPS = 16
RATE = 0.3
#: Texts that are handled together.
TEXTS = 1000

_U = np.uint64
_END = _U(0x9E3779B97F4A7C15)
#: What a shard gets of each token: its leaf and those of the words before it. `text` is its text's place among those handled
#: together, doubled, and one more in training texts.
_TOKEN = np.dtype([("one", "u4"), ("two", "u4"), ("leaf", "u4"), ("text", "u2")])
_SUM = np.dtype([("text", "u2"), ("chance", "f4")])
_PARTS = "shard long, batch long, data binary"


@dataclass
class Tree:
    """The way from each leaf to the root: `parent` and `branch` of every leaf, then of every node."""

    parent: np.ndarray
    branch: np.ndarray
    start: np.ndarray

    def ways(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All steps of all leaves: whose it is, the node and the branch taken."""
        at, item, steps = np.arange(len(leaves)), leaves.astype(np.int64), []
        while len(at):
            node = self.parent[item]
            steps.append((at, node, self.branch[item]))
            inner = node < len(self.start) - 1
            at, item = at[inner], node[inner] + (len(self.parent) - len(self.start))
        return tuple(np.concatenate(x) for x in zip(*steps)) if steps else (at, at, at)


def grow_tree(mass: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree with the shortest ways on average (Huffman's), and the leaf of each given mass."""
    order = np.argsort(mass, kind="stable")
    spare = -(len(mass) - 1) % (WIDTH - 1) if len(mass) > 1 else WIDTH - 1
    leaves = np.append(np.zeros(spare), mass[order])
    count = (len(leaves) - 1) // (WIDTH - 1)
    parent, branch = np.zeros(len(leaves) + count, np.int32), np.zeros(len(leaves) + count, np.int8)
    nodes, start = np.zeros(count), np.zeros((count, WIDTH))
    i = j = 0
    for k in range(count):
        near = leaves[i : i + WIDTH]
        both = np.append(near, nodes[j : min(k, j + WIDTH)])
        a = int((np.argsort(both, kind="stable")[:WIDTH] < len(near)).sum())
        b = WIDTH - a
        for begin, end, masses, first in ((i, i + a, leaves, 0), (j, j + b, nodes, a)):
            at = slice(begin, end) if masses is leaves else slice(len(leaves) + begin, len(leaves) + end)
            parent[at], branch[at] = k, np.arange(first, first + end - begin)
            start[k, first : first + end - begin] = masses[begin:end]
        nodes[k] = start[k].sum()
        i, j = i + a, j + b
    place = np.empty(len(mass), np.uint32)
    place[order] = np.arange(spare, len(leaves))
    with np.errstate(divide="ignore"):
        return Tree(parent, branch, np.log(start / nodes[:, None]).astype(np.float32)), place


@dataclass
class Vocabulary:
    """Frequent words by the low bits of their hash, one word a slot, with their leaves; the leaves that
    other words are dealt over, with the sum of these words' smoothed counts; and the corpus totals."""

    words: np.ndarray
    counts: np.ndarray
    leaf: np.ndarray
    dealt: np.ndarray
    dealt_mass: np.ndarray
    total: int
    distinct: int

    @property
    def whole(self) -> float:
        return self.total + SMOOTHING * (self.distinct + 1)

    def slots(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each token, and whether the slot holds that word."""
        slot = (tokens & _U(SLOTS - 1)).astype(np.int64)
        return slot, (self.words[slot] == tokens) & (self.counts[slot] > 0)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """`doc_id`, `n_tokens`, `n_known` (tokens that occur in training documents), `train_tokens`,
    `base_score` (log10 probability by smoothed word frequencies) and `score` (by the model).

    Words are runs without white space, A-Z read as a-z; the end of a text counts as a token. Null
    and empty texts consist of the end alone. Each repeated row is scored; other columns are
    ignored. Without training documents every word is unknown."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learnt = rows.where("training").select("text")
    counts = stored(learnt.mapInArrow(_word_counts, "word long, count long").groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    known, tree = vocabulary(counts)
    length = F.octet_length("text") + 1
    size, learning = rows.agg(F.sum(length), F.sum(F.when(F.col("training"), length))).first()
    split = rows.mapInArrow(_split(known, (size or 0) // SHARD_BYTES + 1, (size or 0) / (learning or 1)), _PARTS)
    judged = split.groupBy("shard").applyInArrow(_judge(docs.sparkSession.sparkContext.broadcast(tree)), _PARTS)
    scored = judged.groupBy("batch").applyInArrow(
        _gather, "row long, doc_id long, n_tokens long, n_known long, base double, score double, words array<long>, times array<long>")
    scored = stored(scored, "scores")

    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("x")).select("row", F.col("x.words").alias("word"), F.col("x.times").alias("times"))
    found = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("rare_score"))
    out = scored.drop("words", "times").join(found, "row", "left")
    rare_known, rare_score = (F.coalesce(c, F.lit(0)) for c in ("rare_known", "rare_score"))
    return out.select("doc_id", "n_tokens", (F.col("n_known") + rare_known).alias("n_known"), F.lit(known.total).cast("long").alias("train_tokens"),
                      (F.col("base") + rare_score).alias("base_score"), (F.col("score") + rare_score).alias("score"))


def vocabulary(counts: DataFrame) -> tuple[Vocabulary, Tree]:
    """The corpus totals, the table of frequent words, and the tree of all words."""
    size = F.floor(F.log2("count") * 16).alias("size")
    classes = sorted(counts.groupBy(size).agg(F.count(F.lit(1)), F.sum("count"), F.min("count")).collect(), reverse=True)
    held, least = 0, 1 << 62
    for _, words, _, smallest in classes:
        held += words
        if held > FREQUENT:
            break
        least = smallest
    top = counts.where(F.col("count") >= least).toArrow()
    word = top.column("word").to_numpy().view(_U)
    count = top.column("count").to_numpy()
    order = np.lexsort((word, -count))
    word, count = word[order], count[order]
    slot, first = np.unique(word & _U(SLOTS - 1), return_index=True)
    slot, word, count = slot.astype(np.int64), word[first], count[first]
    words, held_counts, leaf = np.zeros(SLOTS, _U), np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.uint32)
    words[slot], held_counts[slot] = word, count

    distinct = sum(x[1] for x in classes)
    dealt = 1 << max(0, distinct - len(slot) - 1).bit_length()
    mass = np.full(dealt, SMOOTHING)  # for the unknown words of each leaf
    sums = counts.groupBy(F.shiftrightunsigned("word", 20).bitwiseAND(F.lit(dealt - 1)).alias("at")).agg(F.sum(F.col("count") + SMOOTHING).alias("mass")).toArrow()
    mass[sums.column("at").to_numpy()] += sums.column("mass").to_numpy()
    np.subtract.at(mass, _dealt(word, dealt), count + SMOOTHING)
    mass = np.maximum(mass, SMOOTHING)
    tree, place = grow_tree(np.append(mass, count + SMOOTHING))
    leaf[slot] = place[dealt:]
    return Vocabulary(words, held_counts, leaf, place[:dealt], mass, sum(x[2] for x in classes), distinct), tree


def _dealt(words: np.ndarray, leaves: int) -> np.ndarray:
    return ((words >> _U(20)) & _U(leaves - 1)).astype(np.int64)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens with the ends of texts, and where each text starts (one more than texts)."""
    words, first = word_hashes(*text_bytes(column))
    return np.insert(words, first[1:], _END), first + np.arange(len(first))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer rows at a time, as each token takes some hundred bytes while it is worked on."""
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS):
            yield batch.slice(i, TEXTS)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(_tokens(batch.column(0))[0], return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "count"])


def _split(known: Vocabulary, shards: int, scale: float):
    """Deal the tokens over the shards; what is known of each text goes along under a number of its own."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        for number, batch in enumerate(_slices(batches), TaskContext.get().partitionId() << 32):
            tokens, first = _tokens(batch.column("text"))
            slot, held = known.slots(tokens)
            count, dealt = np.where(held, known.counts[slot], 0), _dealt(tokens, len(known.dealt))
            smoothed = np.where(held, np.log10(count + SMOOTHING), 0)
            # Words outside the table still lack the logarithm of their smoothed count.
            inside = np.where(held, 0, -np.log10(known.dealt_mass[dealt]))
            sums = [np.add.reduceat(x, first[:-1]) for x in (held.astype(np.int64), smoothed - np.log10(known.whole), inside)]
            words, times, ends = _rare(tokens, held, first)
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (words.view(np.int64), times)]
            row = number * TEXTS + np.arange(batch.num_rows)
            texts = pa.record_batch([pa.array(row), batch.column("doc_id"), pa.array(np.diff(first)), *map(pa.array, sums), *lists],
                                    names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "words", "times"])
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, texts.schema) as writer:
                writer.write_batch(texts)

            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            position = np.arange(len(tokens)) - first[text]
            one, two = np.roll(tokens, 1), np.roll(tokens, 2)
            one[position < 1], two[position < 2] = _END, _END
            # The same word may stand before many tokens, and the same pair before no more than the rarer of both.
            often = (np.where(position < 1, known.counts[int(_END & _U(SLOTS - 1))], np.roll(count, 1)) * scale).astype(_U)
            both = np.minimum(often, (np.where(position < 2, known.counts[int(_END & _U(SLOTS - 1))], np.roll(count, 2)) * scale).astype(_U))
            if not known.total:
                often = both = np.full(len(tokens), shards * SPLIT, _U)
            part = mixed(two) % (often // _U(SPLIT) + _U(1))
            part = mixed(part + _U(1)) + mixed(row.astype(_U) + _U(1))[text] % (both // _U(SPLIT) + _U(1))
            shard = (mixed(one + part) % _U(shards)).astype(np.int64)

            out = np.empty(len(tokens), _TOKEN)
            out["leaf"] = leaf = np.where(held, known.leaf[slot], known.dealt[dealt])
            end = leaf[first[1] - 1]
            out["one"], out["two"] = np.where(position < 1, end, np.roll(leaf, 1)), np.where(position < 2, end, np.roll(leaf, 2))
            out["text"] = 2 * text + batch.column("training").to_numpy(zero_copy_only=False)[text]
            # Tokens with equal contexts side by side take far less space.
            order = np.argsort(shard << 40 | (out["one"] & 0xFFFFF).astype(np.int64) << 20 | out["two"] & 0xFFFFF)
            out, shard = out[order], shard[order]
            begin = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
            data = [_packed(x) for x in np.split(out, begin[1:])]
            yield pa.record_batch([pa.array([-1 - number, *shard[begin].tolist()], pa.int64()), pa.array([number] * (len(begin) + 1), pa.int64()),
                                   pa.array([sink.getvalue().to_pybytes(), *data], pa.binary())], names=["shard", "batch", "data"])

    return split


def _packed(tokens: np.ndarray) -> bytes:
    """The tokens, compressed by the place of the byte: their contexts repeat, and their high bytes are alike."""
    return pa.compress(np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, _TOKEN.itemsize).T), "zstd", asbytes=True)


def _unpacked(data: pa.Scalar) -> np.ndarray:
    with pa.CompressedInputStream(pa.BufferReader(data.as_buffer()), "zstd") as stream:
        columns = np.frombuffer(stream.read(), np.uint8).reshape(_TOKEN.itemsize, -1)
    return np.ascontiguousarray(columns.T).view(_TOKEN)[:, 0]


def _judge(tree):
    """Learn a shard's weights from its training tokens, then add up the log10 chances of all its tokens by text."""

    def judge(group: pa.Table) -> pa.Table:
        if group.column("shard")[0].as_py() < 0:
            return group
        group = group.sort_by("batch")
        parts = [_unpacked(x) for x in group.column("data")]
        tokens = np.concatenate(parts)
        chance = np.split(shard_chances(tree.value, tokens), np.cumsum(list(map(len, parts)))[:-1])
        data = []
        for part, chances in zip(parts, chance):
            sums = np.bincount(part["text"] >> 1, chances, TEXTS)
            held = np.flatnonzero(sums)
            data.append(np.rec.fromarrays([held, sums[held]], _SUM))
        return pa.table({"shard": group.column("shard"), "batch": group.column("batch"), "data": pa.array([x.tobytes() for x in data], pa.binary())})

    return judge


def _gather(group: pa.Table) -> pa.Table:
    """The texts handled together, with the chances from all shards."""
    texts, *sums = group.sort_by("shard").column("data")
    texts = pa.ipc.open_stream(texts.as_buffer()).read_all()
    sums = np.concatenate([np.frombuffer(x.as_buffer(), _SUM) for x in sums])
    score = texts.column("score").to_numpy() + np.bincount(sums["text"], sums["chance"], texts.num_rows)
    return texts.set_column(texts.schema.get_field_index("score"), "score", pa.array(score))


def shard_chances(tree: Tree, tokens: np.ndarray) -> np.ndarray:
    """The log10 chance of each token's leaf, by weights learnt from the training tokens among them.

    Equal tokens in equal contexts are worked on once. Their hashes put them in a random order."""
    one, two = tokens["one"].astype(_U), tokens["two"].astype(_U)
    _, first, same = np.unique(mixed(mixed(one << _U(32) | two) + tokens["leaf"]), return_index=True, return_inverse=True)
    times = np.bincount(same, tokens["text"] & 1).astype(np.float32)
    leaf, one, two = tokens["leaf"][first], one[first], two[first]
    features = np.stack([mixed(one + _U(1 << 32)), mixed(two + _U(2 << 32)), mixed(one << _U(32) | two)])
    bits = max(10, len(first).bit_length())
    weights, squares = np.zeros((1 << bits, WIDTH), np.float32), np.full(1 << bits, 1e-6, np.float32)

    def ways(at: np.ndarray) -> tuple[np.ndarray, ...]:
        of, node, branch = tree.ways(leaf[at])
        rows = (features[:, at[of]] + (node.astype(_U) + _U(1)) * _U(0xC4CEB9FE1A85EC53)) * _U(0x9E3779B97F4A7C15) >> _U(64 - bits)
        return of, rows.astype(np.int64), tree.start[node], branch

    learning = np.flatnonzero(times)
    step = min(STEP, len(learning) // STEPS + 1)
    for i in range(0, len(learning), step):
        at = learning[i : i + step]
        of, rows, start, branch = ways(at)
        _step(weights, squares, rows, start, branch, times[at[of]])
    chance = np.empty(len(first))
    for i in range(0, len(first), STEP):
        at = np.arange(i, min(i + STEP, len(first)))
        of, rows, start, branch = ways(at)
        taken = _softmax(weights, start, rows)[np.arange(len(of)), branch]
        chance[at] = np.bincount(of, np.log10(np.maximum(taken, 1e-30).astype(float)), len(at))
    return chance[same]


def _softmax(weights: np.ndarray, start: np.ndarray, rows: np.ndarray) -> np.ndarray:
    x = start + weights.take(rows[0], 0)
    for row in rows[1:]:
        x += weights.take(row, 0)
    np.exp(np.minimum(x, 80, out=x), out=x)
    x /= np.maximum(x.sum(axis=1, keepdims=True), 1e-30)
    return x


def _step(weights: np.ndarray, squares: np.ndarray, rows: np.ndarray, start: np.ndarray, target: np.ndarray, times: np.ndarray) -> None:
    """One step down the gradient; a row's steps shorten as its gradients add up."""
    gradient = _softmax(weights, start, rows)
    gradient[np.arange(len(target)), target] -= 1
    gradient *= times[:, None]
    for row in rows:
        order = np.argsort(row)
        row = row[order]
        begin = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
        row = row[begin]
        change = np.add.reduceat(gradient.take(order, 0), begin, axis=0)
        squares[row] += np.einsum("ij,ij->i", change, change)
        change *= (RATE / np.sqrt(squares[row]))[:, None]
        weights[row] = weights.take(row, 0) - change


def _rare(tokens: np.ndarray, held: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words that the table lacks, how often each occurs, and where each text's begin."""
    at = np.flatnonzero(~held)
    text, words = np.searchsorted(first, at, side="right") - 1, tokens[at]
    order = np.lexsort((words, text))
    text, words = text[order], words[order]
    begin = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (words[1:] != words[:-1]))) if len(at) else at
    return words[begin], np.diff(np.append(begin, len(at))), np.searchsorted(text[begin], np.arange(len(first)))
