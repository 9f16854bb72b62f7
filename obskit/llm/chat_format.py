"""Turn dialogues of any number of speakers into chat training text, once from each speaker's view.

For every speaker, the dialogue is rendered with that speaker as the assistant and all others as
named users, and only the assistant's words are to be learnt. System messages stay what they are
and have no view of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from obskit.session import stored

#: Messages in one rendered text, besides repeated opening ones. Longer dialogues go on in the next part.
TURNS = 256
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def speaker_views(turns: DataFrame) -> DataFrame:
    """`conv_id`, `speaker`, `part`, `n_messages`, `text` and `learnt`, the spans of the text (`start`, `end`,
    in characters, end exclusive) that the speaker said, with their end marks.

    `turns` holds `conv_id`, `turn`, `role` and `text`. Messages stand in order of their turn, then
    role, then text; those without a turn come last. A null role is the speaker "unknown", a null text is
    empty, and repeated rows count once. Part n holds the messages from n * TURNS on, so that no dialogue has to
    fit into one task. The system messages that open a dialogue (as far as they lie in its first part) stand at
    the head of every part. Other columns are ignored; dialogues with system messages only give no rows."""
    role = F.coalesce("role", F.lit("unknown"))
    rows = _numbered(turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct())
    rows = _with_opening(rows.withColumn("part", F.floor(F.col("position") / TURNS)))
    speakers = turns.select(F.col("conv_id").alias("of"), role.alias("speaker")).where(F.col("speaker") != SYSTEM).distinct()
    seen = rows.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    own = F.col("role") == F.col("speaker")
    head = F.when(own, "assistant").when(F.col("role") == SYSTEM, SYSTEM).otherwise(F.concat(F.lit("user name="), "role"))
    message = F.struct("position", "text", F.concat(F.lit(OPEN), head, F.lit("\n")).alias("head"), own.alias("own"))
    views = seen.groupBy("conv_id", "speaker", "part").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    body = lambda m: F.concat(m.text, F.lit(CLOSE))
    text = F.array_join(F.transform("messages", lambda m: F.concat(m.head, body(m), F.lit("\n"))), "")
    span = "array<struct<start:bigint,end:bigint>>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(span).alias("spans"))

    def add(a, m):
        start = a["at"] + F.length(m.head)
        end = start + F.length(body(m))
        spans = F.when(m.own, F.concat(a.spans, F.array(F.struct(start.alias("start"), end.alias("end"))))).otherwise(a.spans)
        return F.struct((end + 1).alias("at"), spans.cast(span).alias("spans"))

    learnt = F.aggregate("messages", begin, add, lambda a: a.spans)
    return views.select("conv_id", "speaker", "part", F.size("messages").alias("n_messages"), text.alias("text"), learnt.alias("learnt"))


def _with_opening(rows: DataFrame) -> DataFrame:
    """The messages, and the system messages before anyone speaks once more for each later part."""
    spoken = F.max(F.col("role") != SYSTEM).over(Window.partitionBy("conv_id").orderBy("position"))
    opening = rows.where("part = 0").withColumn("spoken", spoken).where("NOT spoken").drop("part", "spoken")
    later = rows.where("part > 0").select(F.col("conv_id").alias("of"), "part").distinct()
    return rows.unionByName(opening.join(later, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of"))


def _numbered(rows: DataFrame) -> DataFrame:
    """The messages with their `position` in their conversation, from 0.

    All messages are sorted over many tasks, and each task's share of a conversation is counted, so that one
    of any size gets its numbers without being in one task."""
    order = ["conv_id", F.asc_nulls_last("turn"), "role", "text"]
    placed = stored(rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()), "messages")
    task = F.shiftright("at", 33)
    shares = placed.groupBy("conv_id", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("messages"))
    earlier = F.sum("messages").over(Window.partitionBy("conv_id").orderBy("task")) - F.col("messages")
    shares = shares.select(F.col("conv_id").alias("in_conv"), F.col("task").alias("in_task"), "first", earlier.alias("earlier"))
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (task == F.col("in_task"))
    return placed.join(shares, same).select(*rows.columns, (F.col("at") - F.col("first") + F.col("earlier")).alias("position"))
