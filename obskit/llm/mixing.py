"""Mix documents from several sources in wanted shares, by Pareto order sampling.

Each source has a target in words. Every document first gets the whole copies that fit the target;
the rest of the target is filled by a sample without replacement, in which documents rank by random
odds divided by their odds of inclusion and the first ones up to the target are taken. Short
documents have higher odds, as repeating a long one costs most. Rank sums come from counts over
narrow ranges of the ranking value, so even a source that holds most documents is never sorted in
one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from obskit.session import ROW, numbered, stored

#: Most copies of a document.
COPIES = 3
#: Weights of the sources in order of their names, repeated.
WEIGHTS = (1, 2, 3)
#: Inclusion odds fall with this power of a document's length.
LENGTH_POWER = 0.5
#: Ranges of the ranking value whose words are counted.
RANGES = 4096
#: How often what is left of the target is offered to documents that still fit.
ROUNDS = 4


def source_targets(sources: DataFrame) -> DataFrame:
    """`target` for each row of (source, source_size): words shared by weight, at most COPIES times
    the source's own, with what is above that shared again among the others."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank - 1) % len(WEIGHTS) + 1)
    weighed = sources.withColumn("weight", weight).withColumn("most", COPIES * F.col("source_size"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = weighed.withColumn("level", (F.sum("source_size").over(everything) - full) / left)
    # Words per unit of weight, if the sources before this one are at their limits. That grows as long
    # as the next source would exceed its own, and falls afterwards.
    level = level.withColumn("level", F.max("level").over(everything))
    return level.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target"))


def mix_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """`doc_id`, `size` (words), `source_size`, `target`, `copies` and `taken` (size times copies), one row per document.

    Null and empty texts have no words; a null source is a source of its own. Repeated rows take part
    one by one. Draws depend on the seed and the doc_id alone, so reruns agree. Other columns are
    ignored; an empty table gives no rows."""
    return _copies(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), seed).drop("row")


def _copies(docs: DataFrame, seed: int) -> DataFrame:
    """What `mix_sources` returns, and the `row` that each document is given with."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    sized = stored(docs.select("row", "doc_id", "source", size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    targets = source_targets(totals.select("source", "source_size"))
    targets = stored(targets.join(totals.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                     .withColumn("certain", F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0)) + 1e-9)), "targets")
    share = F.greatest(F.try_divide("target", "source_size") - F.col("certain"), F.lit(1e-9))
    chance = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    odds = share / (1 - F.least(share, F.lit(1 - 1e-9))) * F.pow(F.try_divide(F.col("source_size") / F.col("documents"), "size"), LENGTH_POWER)
    rank = chance / (1 - chance) / odds
    wanting = _renamed(targets).where("target > certain * source_size")
    ranked = sized.where("size > 0").join(wanting, F.col("source").eqNullSafe(F.col("of"))).select("row", "doc_id", "source", "size", (rank / (1 + rank)).alias("rank"))
    left = wanting.select("of", (F.col("target") - F.col("certain") * F.col("source_size")).alias("left"))
    drawn = _first_up_to(stored(ranked, "ranks"), left)
    out = sized.join(_renamed(targets), F.col("source").eqNullSafe(F.col("of"))).join(drawn, "row", "left")
    copies = (F.col("certain") + F.coalesce("extra", F.lit(0))).cast("long")
    return out.select("row", "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of the mix, each as often as it is taken, also if its doc_id is missing or repeated.

    Documents without words cost nothing and follow their source's certain copies."""
    rows = numbered(docs)
    copies = _copies(rows.select(F.col(ROW).alias("row"), "doc_id", "source", "text"), seed)
    copies = copies.where("copies > 0").select(F.col("row").alias(ROW), F.col("copies").alias("n_copies"))
    names = [c for c in rows.columns if c != ROW]
    renamed = rows.select(ROW, *[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    repeated = renamed.join(copies, ROW).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n_copies"))))
    return repeated.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)])


def _renamed(targets: DataFrame) -> DataFrame:
    return targets.withColumnRenamed("source", "of")


def _first_up_to(ranked: DataFrame, left: DataFrame) -> DataFrame:
    """The documents (`row`, `extra` = 1) that come first in each source and together fit into `left`.

    The first document that is too long ends a round; the next ones offer what is still left to the
    documents that fit into it, so that only a few words stay open."""
    taken = None
    for _ in range(ROUNDS):
        open_ = ranked.join(left, F.col("source").eqNullSafe(F.col("of"))).where("size <= left").drop("of")
        if taken is not None:
            open_ = open_.join(taken, "row", "left_anti")
        open_ = open_.withColumn("range", F.floor(F.col("rank") * RANGES))
        ranges = open_.groupBy("source", "range").agg(F.sum("size").alias("words"))
        before = F.sum("words").over(Window.partitionBy("source").orderBy("range")) - F.col("words")
        ranges = ranges.select(F.col("source").alias("in_source"), F.col("range").alias("in_range"), "words", before.alias("before"))
        placed = open_.join(ranges, F.col("source").eqNullSafe(F.col("in_source")) & (F.col("range") == F.col("in_range"))).where("before < left")
        whole = placed.where("before + words <= left").select("row", "source", "size")
        edge = placed.where("before + words > left")
        upto = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0))
        edge = edge.withColumn("upto", upto).where("upto <= left").select("row", "source", "size")
        now = stored(whole.union(edge), "drawn")
        used = now.groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("used"))
        left = stored(left.join(used, F.col("of").eqNullSafe(F.col("s")), "left").select("of", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")), "left")
        taken = now.select("row") if taken is None else taken.union(now.select("row"))
    return taken.withColumn("extra", F.lit(1))
