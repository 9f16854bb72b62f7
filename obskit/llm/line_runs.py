"""Drop the lines that many documents share, such as menus, licences and footers.

Documents come in batches. Each batch counts in how many of its documents every line occurs, by the line's hash, and
adds the counts as a sorted run. Lines already known to be common are left out of it by a merge join. When a level has
as many runs as it may, they are compacted into one run of the next level, and lines that have reached the limit
leave the runs for the table of common lines. So a line's count is carried on from batch to batch while each stored
count is rewritten a few times at most. Everything runs as DataFrame functions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from obskit.session import shared_folder, stored

#: Batches of a table, and runs of a level before they are compacted.
BATCHES = 6
RUNS = 3
_SPACE = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class LineRuns:
    """In how many documents each line occurs, over all batches so far.

    Lines are known by 64-bit hashes, so two different ones count as one with a chance of one in 10^19 a pair."""

    def __init__(self, enough: int) -> None:
        self.enough = enough
        self.levels: list[list[DataFrame]] = []
        self.common: list[DataFrame] = []

    def add(self, documents: DataFrame) -> None:
        """Count one batch; `keys` holds the hashes of each document's lines, null for those that don't count."""
        lines = documents.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL")
        counts = lines.groupBy("key").agg(F.count(F.lit(1)).alias("documents"))
        for common in self.common:
            counts = counts.join(common.hint("merge"), "key", "left_anti")
        self._put(0, stored(counts.sortWithinPartitions("key"), "line-run"))

    def _put(self, level: int, run: DataFrame) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == RUNS:
            runs, self.levels[level] = self.levels[level], []
            self._put(level + 1, self._compacted(runs))

    def _compacted(self, runs: list[DataFrame]) -> DataFrame:
        """One run of all counts that don't reach the limit yet; the others' lines become common."""
        sums = stored(reduce(DataFrame.union, runs).groupBy("key").agg(F.sum("documents").alias("documents")).sortWithinPartitions("key"), "line-run")
        self.common.append(stored(sums.where(F.col("documents") >= self.enough).select("key"), "common-lines"))
        return sums.where(F.col("documents") < self.enough)

    def common_lines(self) -> DataFrame:
        """The hashes of all lines that occur in enough documents, each once, after at least one batch."""
        self.levels = [[self._compacted([run for level in self.levels for run in level])]]
        return stored(reduce(DataFrame.union, self.common).distinct(), "common-lines")


def drop_common_lines(docs: DataFrame, documents: int = 10, characters: int = 1) -> DataFrame:
    """`doc_id`, `text` without common lines, `n_lines` before and `n_dropped`.

    Lines are parts of a text between \\n. They are compared without white space at either end and with A-Z read as
    a-z; those of at least `characters` characters that occur in at least `documents` rows of the table are dropped from
    all of them. Other lines stay as they are, joined by \\n. A null text is an empty one, which is one
    empty line. Each row is a document, also where ids are missing or repeated; other columns are ignored."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    folded = F.split(F.translate("text", _UPPER, _UPPER.lower()), "\n", -1)
    stripped = F.transform(folded, lambda line: F.btrim(line, F.lit(_SPACE)))
    keys = F.transform(stripped, lambda line: F.when(F.length(line) >= characters, F.xxhash64(line)))
    # Rows of one task stay in one batch, so that a batch is read without its neighbours.
    hashed = docs.select("doc_id", "text_hash", keys.alias("keys"), (F.spark_partition_id() % BATCHES).alias("batch"))
    folder = shared_folder(docs.sparkSession, "line-hashes")
    hashed.write.partitionBy("batch").parquet(folder)
    hashed = docs.sparkSession.read.schema(hashed.schema).parquet(folder)

    runs = LineRuns(documents)
    for batch in range(BATCHES):
        runs.add(hashed.where(F.col("batch") == batch))
    lines = hashed.select("doc_id", "text_hash", F.posexplode("keys").alias("line", "key")).where("key IS NOT NULL")
    # Rows that are equal in id and text lose the same lines.
    found = lines.join(runs.common_lines(), "key").groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("dropped"))
    found = found.select(F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text"), "dropped")
    out = docs.join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text")), "left")
    lines = F.split("text", "\n", -1)
    kept = F.array_compact(F.zip_with(lines, _stays(F.col("dropped")), lambda line, stays: F.when(F.coalesce(stays, F.lit(True)), line)))
    return out.select("doc_id", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
                      F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def _stays(dropped: Column) -> Column:
    """Whether each line stays, up to the last that is dropped; `dropped` holds their places in order."""
    before = lambda i: F.when(i > 0, F.get(dropped, i - 1)).otherwise(F.lit(-1))
    return F.flatten(F.transform(dropped, lambda at, i: F.concat(F.array_repeat(F.lit(True), at - before(i) - 1), F.array(F.lit(False)))))
