"""Find all documents whose word shingles overlap almost wholly, exactly and without pairing everyone.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join
uses token-combination prefixes, where a token is a shingle's hash:

1. Tokens have one order for all documents: first those whose hash is small enough to be counted,
   the rarest first, then the others by hash. A prefix of a document's tokens is long enough if at
   least one signature in it outlives the removal of as many tokens as a linked document may lack.
2. A rare token is a signature by itself. Frequent tokens are dealt into classes by hash, and
   only their pairs within a class are signatures, so the prefix is longer by one token a class.
   A token that no other document has needs no row at all.
3. Documents that share a signature meet at the smallest of them, their hub. Each hub's members
   are compared exactly, in blocks that share the work of a large group over many tasks. A block
   returns a spanning forest of its links, never all pairs.
4. The forests' connected components are the groups.

Documents with equal sets count as one from the start."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from obskit.session import stored
from obskit.llm.words import mixed, text_bytes, utf8, word_hashes

#: Share of all hashes that is counted over the whole corpus.
COUNTED = 0.25
#: Tokens in more documents than this form pairs.
RARE = 16
#: Documents of a hub that are compared in one task.
BLOCK = 1000
#: Tokens of all those documents, at most, unless one document has more.
BLOCK_TOKENS = 4_000_000

_U = np.uint64
_LAST_COUNTED = int(COUNTED * 2**64) - 2**63  # as a signed value, which is how Spark holds the hashes
_FACTORS = mixed(np.arange(101, 133, dtype=_U)) | _U(1)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` (distinct shingles of `width` words), and
    `component_id`, the smallest doc_id that links reach from it.

    Documents link when 100 * intersection >= percent * union. Texts with fewer words have one
    shingle, the whole sequence; texts without words link with nothing. Every row counts by its own
    text, also if others have its doc_id or it has none; `component_id` is null if no row of the group
    has a doc_id. Other columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    sets = stored(_sets(rows, width, percent), "shingles")
    links = _links(rows, sets, width, percent)
    groups = components(stored(links, "links"))
    named = sets.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
    named = named.select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component"))
    smallest = named.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    out = named.join(smallest, "component", "left")
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id")).alias("component_id"))


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    words, first = word_hashes(data, offsets)
    rolled = np.zeros(max(0, len(words) - width + 1), _U)
    for i in range(width):
        rolled += words[i : i + len(rolled)] * _FACTORS[i]
    rolled = mixed(rolled)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= width:
            yield np.unique(rolled[begin : end - width + 1])
        elif end > begin:
            # The length goes in too, so that a short text never equals part of another.
            yield mixed((words[begin:end] * _FACTORS[: end - begin]).sum(keepdims=True) + _U(end - begin))
        else:
            yield rolled[:0]


def allowed_missing(size: int, percent: int) -> int:
    """How many of a document's tokens a linked document may lack."""
    return size + (-size * percent) // 100


def _sets(rows: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set size, its node (a hash of the set), and the tokens that a prefix may need."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, counts, needed = [], [], [], []
            for tokens in shingles(*text_bytes(batch.column(1)), width):
                n = len(tokens)
                counted = int(np.searchsorted(tokens, _U(int(COUNTED * 2**64))))
                missing = allowed_missing(n, percent)
                # Each class may cost one token; what the counted ones can't make up comes after them.
                more = max(0, missing + 1 - max(0, counted - _classes(_level(n))))
                nodes.append(mixed(np.array([mixed(tokens + _U(n)).sum(dtype=_U)]))[0] if n else _U(0))
                sizes.append(n)
                counts.append(counted)
                # A set that no other set can be close to sends nothing.
                needed.append(tokens[: counted + more] if n * 100 >= percent * (n + 1) or missing else tokens[:0])
            ends = np.cumsum([0, *map(len, needed)], dtype=np.int32)
            flat = _signed(np.concatenate([*needed, np.zeros(0, _U)]))
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(_signed(np.array(nodes, _U))), pa.array(counts, pa.int64()), tokens], names=["doc_id", "text_hash", "n_shingles", "node", "counted", "tokens"])

    return rows.select("doc_id", "text", "text_hash").mapInArrow(read, "doc_id long, text_hash long, n_shingles long, node long, counted long, tokens array<long>")


def _signed(hashes: np.ndarray) -> np.ndarray:
    """As signed values in the same order."""
    return (hashes ^ _U(1 << 63)).view(np.int64)


def _level(size: int) -> int:
    return int(size).bit_length()


def _classes(level: int) -> int:
    """Into how many classes frequent tokens are dealt; 0: each is a signature by itself."""
    return 1 << (level - 5) if level >= 5 else 0


def _links(rows: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    # Equal sets are one node, whose tokens must count once.
    sets = stored(sets.drop("doc_id").dropDuplicates(["node"]), "nodes")
    held = sets.select("node", F.explode("tokens").alias("token"))
    shared = held.groupBy("token").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    met = held.join(shared, "token").groupBy("node").agg(F.collect_list(F.struct("token", "documents")).alias("shared"))
    signed = met.join(sets.drop("tokens"), "node").mapInArrow(_signatures(percent), "signature long, node long").distinct()

    hubs = signed.groupBy("signature").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    members = stored(signed.join(hubs, "signature").select("hub", "node").distinct(), "members")
    one_each = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "text_hash", "n_shingles")
    full = F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_TOKENS)
    blocks = members.join(one_each, "node").groupBy("hub").agg(F.ceil(full).alias("blocks"))
    placed = members.join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    placed = placed.select("hub", "node", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    placed = placed.select("hub", "node", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    texts = rows.select("text_hash", "text").dropDuplicates(["text_hash"]).join(one_each, "text_hash").select("node", "text").mapInArrow(_full_sets(width), "node long, tokens binary")
    return placed.join(texts, "node").groupBy("hub", "low", "high").applyInArrow(_compare(percent), "a long, b long").distinct()


def _signatures(percent: int):
    """Signatures of each document's prefix, for its own size class and for that of the smallest set it can link with."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, nodes = [np.zeros(0, _U)], [np.zeros(0, np.int64)]
            lists = batch.column("shared")
            ends = lists.offsets.to_numpy()
            values = lists.values
            token = values.field("token").to_numpy().view(_U) ^ _U(1 << 63)
            documents = values.field("documents").to_numpy()
            sizes, counted = batch.column("n_shingles").to_pylist(), batch.column("counted").to_pylist()
            for i, node in enumerate(batch.column("node").to_pylist()):
                own = slice(ends[i], ends[i + 1])
                found = prefix_signatures(token[own], documents[own], sizes[i], counted[i], percent)
                signatures.append(found)
                nodes.append(np.full(len(found), node))
            yield pa.record_batch([pa.array(_signed(np.concatenate(signatures))), pa.array(np.concatenate(nodes))], names=["signature", "node"])

    return sign


def prefix_signatures(tokens: np.ndarray, documents: np.ndarray, size: int, counted: int, percent: int) -> np.ndarray:
    """The signatures of one document, given its tokens that other documents hold too.

    `counted` is the number of its tokens with counted hashes, alone or shared."""
    inside = tokens < _U(int(COUNTED * 2**64))
    order = np.lexsort((tokens, np.where(inside, documents, 0), ~inside))
    tokens, documents, inside = tokens[order], documents[order], inside[order]
    alone = counted - int(inside.sum())
    wanted = allowed_missing(size, percent) + 1 - alone  # what tokens of its own have not made up
    if wanted <= 0:
        return tokens[:0]
    found = []
    smallest = -(-size * percent // 100)
    for level in {_level(size), _level(smallest)}:
        classes = _classes(level)
        mark = mixed(np.array([level + 1], _U))[0]
        frequent = inside & (documents > RARE) & (classes > 0)
        kind = np.where(frequent, (mixed(tokens) % _U(max(1, classes))).astype(np.int64), -1)
        # A class gives one signature fewer than it has tokens that can't be removed.
        earlier = np.zeros(len(tokens), bool)
        by_kind = np.argsort(kind, kind="stable")
        earlier[by_kind[1:]] = kind[by_kind[1:]] == kind[by_kind[:-1]]
        worth = np.where(frequent, earlier, True)
        upto = int(np.searchsorted(np.cumsum(worth), wanted)) + 1
        prefix, kind = tokens[:upto], kind[:upto]
        found.append(mixed(prefix[kind < 0] + mark))
        for k in np.unique(kind[kind >= 0]):
            one = prefix[kind == k]
            i, j = np.triu_indices(len(one), 1)
            found.append(mixed(mixed(np.minimum(one[i], one[j])) + np.maximum(one[i], one[j]) + mark))
    return np.concatenate(found)


def _full_sets(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [x.tobytes() for x in shingles(*text_bytes(batch.column(1)), width)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], names=["node", "tokens"])

    return read


def _compare(percent: int):
    def compare(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_numpy()
        sets = [np.frombuffer(x, _U) for x in group.column("tokens").to_pylist()]
        a, b = linked(sets, percent)
        return pa.table({"a": nodes[a], "b": nodes[b]})

    return compare


def linked(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links between the sets."""
    sizes = np.array([len(x) for x in sets])
    flat = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    new = np.append(True, flat[1:] != flat[:-1])
    held = np.diff(np.append(np.flatnonzero(new), len(flat)))
    column = np.cumsum(new) - 1
    kept = held[column] > 1  # a token of one set is in no intersection
    owner, column = owner[kept], np.unique(column[kept], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = slice(*np.searchsorted(column, (begin, begin + 4096)))
        held_by = np.zeros((len(sets), min(4096, column[-1] + 1 - begin)), np.float32)
        held_by[owner[part], column[part] - begin] = 1
        common += held_by @ held_by.T
    common = common.astype(np.int64)
    close = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(close, False)
    left = np.ones(len(sets), bool)
    a, b = [], []
    for root in range(len(sets)):
        if left[root]:
            left[root] = False
            edge = [root]
            while edge:
                i = edge.pop()
                near = np.flatnonzero(close[i] & left)
                left[near] = False
                a += [i] * len(near)
                b += near.tolist()
                edge += near.tolist()
    return np.array(a, np.int64), np.array(b, np.int64)


def components(links: DataFrame) -> DataFrame:
    """`node` and `component` for every node of the links (a, b), by contraction: each round joins
    every node to its smallest neighbour and goes on with the links between what is left. Nodes are
    hashes, so that even a long chain loses a good part of its nodes in every round."""
    spark, rounds = links.sparkSession, []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        step = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("into")), "contraction")
        rounds.append(step)
        a, b = step.toDF("a", "into_a"), step.toDF("b", "into_b")
        links = stored(links.join(a, "a").join(b, "b").where("into_a <> into_b").select(F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")).distinct(), "links")
    if not rounds:
        return spark.createDataFrame([], "node long, component long")
    named = rounds[-1].toDF("node", "component")
    for step in reversed(rounds[:-1]):
        later = named.toDF("into", "component")
        named = step.join(later, "into", "left").select("node", F.coalesce("component", "into").alias("component"))
    return named
