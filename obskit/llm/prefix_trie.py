"""The trie of all conversations' beginnings: which turns are shared, by how many, and what sharing saves.

The trie is built by the recursion of Van Emde Boas layouts. Sequences are cut at half the trie's depth, and each
prefix that ends at the cut gets a name. The upper half is a trie, and every cut prefix has a lower trie hanging on
it; all of them are cut in the same way until they are one turn deep. A name is the exclusive or of the hashes of a
prefix's turns, each hashed with its place. It follows from the pieces between cuts alone, so the pieces of all levels
of the recursion are named in one shuffle instead of one level after another. In the same way, the total of every
lower trie is taken at once, and then grafted onto the nodes of the upper trie that lead to it.

Each turn takes part in as many levels as its conversation's length has binary digits, at most. No conversation,
node or subtree has to fit into one task."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from obskit.llm.positions import numbered_in_order
from obskit.session import stored

#: Levels at which a place lies in the upper half of a trie whose lower half the conversation reaches, or in the lower half.
_UPPER = """filter(sequence(0, cast(log2(size) as int)), l -> shiftright(position, l) % 2 = 0
            AND shiftleft(shiftright(position, l) + 1, l) < size)"""
_LOWER = "filter(sequence(0, cast(log2(size) as int)), l -> shiftright(position, l) % 2 = 1)"
#: Names of a place's prefixes at its cuts, the longest last.
_NAMES = """transform(pieces, (x, i) -> struct(-x.up as level,
            aggregate(slice(pieces, 1, i + 1), 0L, (name, y) -> name ^ y.a) as a,
            aggregate(slice(pieces, 1, i + 1), 0L, (name, y) -> name ^ y.b) as b))"""


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each.

    `turns` holds `conv_id`, `turn`, `role` and `text`; `conversations` may name further ones in `conv_id`, which have
    no turns. Two conversations share a node of depth d if their first d turns have the same roles and texts; all share
    the root. Turns stand in order of `turn`, those without one first; of several with the same, any order is kept
    alike in all conversations. A null role or text is empty, a repeated row is a turn of its own, turns without a
    `conv_id` are left out, and so are other columns. Without conversations there is no node.

    Nodes: `node` (the name, equal for equal prefixes in any table), `parent` (null for the root), `depth`, `conv_id`
    and `parent_conv_id` (the smallest member's), `n_convs`, `n_children`, `n_leaves` (of the subtree) and
    `saved_chars` (characters that the subtree's conversations repeat from each other). Ends: `node`, `conv_id`."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.select("conv_id", F.lit(1).alias("said"), "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("words"),
                        F.length(text).cast("long").alias("chars"))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    tops = ids.distinct().select("conv_id", F.lit(0).alias("said"), F.lit(None).alias("turn"), F.lit("").alias("words"), F.lit(0).alias("chars"))
    rows = numbered_in_order(said.unionByName(tops).where("conv_id IS NOT NULL"), ["conv_id"], ["said", "turn", "words"])
    path = stored(_named(rows), "trie-paths")
    nodes = path.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("position").alias("depth"), F.first("parent").alias("parent"), F.first("cuts").alias("cuts"),
        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"))
    children = path.where("parent IS NOT NULL").groupBy("parent", "node").agg(F.lit(1)).groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna({"n_children": 0}), "trie-nodes")

    leaf, saved = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("chars")
    own = nodes.withColumns({"n_leaves": leaf, "saved_chars": saved})
    totals = own.select("node", "n_leaves", "saved_chars").union(_grafted(own, path)).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    out = nodes.join(totals, "node").join(above, "parent", "left")
    return (out.select("node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
            path.where("position = size - 1").select("node", "conv_id"))


def _named(rows: DataFrame) -> DataFrame:
    """Every place of every conversation with the name of the prefix that ends there, and those at its cuts."""
    turn = rows.withColumns({"a": F.xxhash64("position", "words"), "b": F.xxhash64("words", "position")})
    pieces = turn.select("conv_id", F.explode(F.expr(_UPPER)).alias("level"), "position", "a", "b")
    pieces = pieces.groupBy("conv_id", "level", F.expr("shiftright(position, level)").alias("piece")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    cuts = turn.select("conv_id", "position", F.explode(F.expr(_LOWER)).alias("level")).withColumn("piece", F.expr("shiftright(position, level) - 1"))
    none = F.lit(None).cast("long")
    parts = cuts.join(pieces, ["conv_id", "level", "piece"]).select("conv_id", "position", (-F.col("level")).alias("up"), "a", "b", none.alias("size"), none.alias("chars"))
    parts = parts.union(turn.select("conv_id", "position", F.lit(1), "a", "b", "size", "chars"))
    path = parts.groupBy("conv_id", "position").agg(F.sort_array(F.collect_list(F.struct("up", "a", "b"))).alias("pieces"), F.max("size").alias("size"), F.max("chars").alias("chars"))
    path = path.withColumn("names", F.expr(_NAMES))
    name = lambda back: F.expr(f"transform(slice(names, greatest(size(names) - {back}, 1), 1), x -> struct(x.a, x.b))[0]")
    return path.select("conv_id", "position", "size", "chars", name(0).alias("node"), F.when(F.size("names") > 1, name(1)).alias("parent"),
                       F.expr("slice(names, 1, size(names) - 1)").alias("cuts"))


def _grafted(own: DataFrame, path: DataFrame) -> DataFrame:
    """What each node gets from the lower tries below it.

    A lower trie hangs on the end of an upper one, and any conversation that runs through it also runs
    through all upper nodes that lead to it."""
    lower = own.select("conv_id", "depth", "n_leaves", "saved_chars", F.explode("cuts").alias("cut"))
    lower = lower.groupBy("cut", F.expr("shiftright(depth, cut.level) - 1").alias("piece")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_chars").alias("saved_chars"))
    upper = path.select("conv_id", "node", "position", F.explode(F.expr(_UPPER)).alias("level"))
    upper = upper.select("conv_id", "node", "level", F.expr("shiftright(position, level)").alias("piece"))
    return upper.join(lower.withColumn("level", F.col("cut.level")), ["conv_id", "level", "piece"]).select("node", "n_leaves", "saved_chars")


#: Ids that are joined to one text at once.
_IDS = 1 << 16


def joined_ids_sha256(ends: DataFrame) -> DataFrame:
    """`node` and `sha256`, the lower-case hash of its `conv_id`s in ascending order, joined by commas.

    The ids are sorted and joined over many tasks, in texts of bounded length; the task that
    hashes a node's ids reads these texts one after another."""
    key = F.concat(F.hex("node.a"), F.lit(":"), F.hex("node.b"))
    ids = stored(ends.select(key.alias("key"), F.col("conv_id").cast("long").alias("conv_id")), "trie-ends")
    texts = ids.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_join_ids, "key string, first long, ids string")
    hashes = texts.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hash_ids, "key string, sha256 string")
    part = lambda i: F.conv(F.split("key", ":")[i], 16, -10).cast("long")
    return hashes.select(F.struct(part(0).alias("a"), part(1).alias("b")).alias("node"), "sha256")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in (batch.slice(i, _IDS) for i in range(0, batch.num_rows, _IDS)):
            runs = pc.run_end_encode(rows.column("key"))
            ends = runs.run_ends.to_pylist()
            starts = [0, *ends[:-1]]
            ids = pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), rows.column("conv_id").cast(pa.string()))
            yield pa.record_batch([runs.values, rows.column("conv_id").take(pa.array(starts)), pc.binary_join(ids, ",")], names=["key", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, ids in zip(batch.column("key").to_pylist(), batch.column("ids")):
            if key == last:
                digest.update(b",")
            else:
                if last is not None:
                    done.append((last, digest.hexdigest()))
                last, digest = key, hashlib.sha256()
            digest.update(ids.as_buffer())
        yield _hashed(done)
    if last is not None:
        yield _hashed([(last, digest.hexdigest())])


def _hashed(done: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], names=["key", "sha256"])
