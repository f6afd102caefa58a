"""Training chats from dialogues of several people.

A dialogue teaches how each of its speakers answers.  So it is written out once
for every participant: that speaker becomes the assistant, all others become
users with names, and a mask marks the assistant's words as what to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What opens and closes a message.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Speakers that set the scene and are nobody's part.
NARRATORS = ("system",)
#: Messages in one output row.
PART = 64

_MASKS = "array<struct<start:long,end:long>>"


def _positions(messages: DataFrame, part: int) -> DataFrame:
    """``position`` of each message in its dialogue. A long dialogue is ranked in
    stretches of turns, so no task sorts all of it."""
    stretch = messages.withColumn("_stretch", F.floor(F.col("turn") / part))
    before = (Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("_stretch"))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (stretch.groupBy("conv_id", "_stretch").count()
               .select(F.col("conv_id").alias("_conv"), F.col("_stretch").alias("_part"),
                       F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    within = (Window.partitionBy("conv_id", "_stretch")
              .orderBy(F.asc_nulls_last("turn"), F.asc_nulls_last("speaker"), "content"))
    return (stretch.withColumn("_rank", F.row_number().over(within) - 1)
            .join(offsets, F.col("conv_id").eqNullSafe(F.col("_conv"))
                  & F.col("_stretch").eqNullSafe(F.col("_part")))
            .select("conv_id", "speaker", "content", (F.col("_rank") + F.col("_before")).alias("position")))


def perspectives(turns: DataFrame, conversation: str = "conv_id", order: str = "turn",
                 speaker: str = "role", text: str = "text", part: int = PART) -> DataFrame:
    """Every dialogue from the view of every participant.

    Returns ``conv_id, assistant, part, messages, text, masks``. ``assistant`` is
    the speaker whose part it is, ``text`` the written-out messages, ``masks``
    the stretches of ``text`` to learn (code points, end exclusive): what the
    assistant says, with the mark that closes it. Longer dialogues continue
    in further rows, ``part`` counting from 0.

    Messages follow ``turn``, equal turns by speaker and text, NULL turns
    last; repeated messages stay. ``NARRATORS`` keep their role. A NULL
    speaker is a user without a name and has no view of its own, so a
    dialogue of narrators and unknowns gives no row. NULL texts are empty.
    Marks inside a text or name lose their power by a blank.
    """
    def plain(c: Column) -> Column:
        return F.replace(c, F.lit("<|"), F.lit("< |"))

    messages = turns.select(
        F.col(conversation).alias("conv_id"), F.col(order).alias("turn"), F.col(speaker).alias("speaker"),
        plain(F.coalesce(F.col(text), F.lit(""))).alias("content"))
    parts = (_positions(messages, part)
             .groupBy("conv_id", F.floor(F.col("position") / part).cast("int").alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("position", "speaker", "content"))).alias("said")))
    people = (messages.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NARRATORS))
              .select(F.col("conv_id").alias("_conv"), F.col("speaker").alias("assistant")).distinct())

    def write(said: Column) -> Column:
        name = F.regexp_replace(plain(said["speaker"]), r"\s+", "_")
        own = F.coalesce(said["speaker"] == F.col("assistant"), F.lit(False))
        role = (F.when(own, F.lit("assistant")).when(said["speaker"].isNull(), F.lit("user"))
                .when(said["speaker"].isin(*NARRATORS), said["speaker"])
                .otherwise(F.concat(F.lit("user name="), name)))
        return F.struct(F.concat(F.lit(OPEN), role, F.lit("\n")).alias("head"),
                        F.concat(said["content"], F.lit(CLOSE)).alias("body"), own.alias("own"))

    def mark(state: Column, message: Column) -> Column:
        start = state["at"] + F.length(message["head"])
        end = start + F.length(message["body"])
        mask = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(message["own"], F.concat(state["masks"], mask))
                        .otherwise(state["masks"]).alias("masks"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.from_json(F.lit("[]"), _MASKS).alias("masks"))
    return (parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv")))
            .withColumn("_written", F.transform("said", write))
            .select("conv_id", "assistant", "part", F.size("said").alias("messages"),
                    F.array_join(F.transform("_written", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "")
                    .alias("text"),
                    F.aggregate("_written", start, mark, lambda state: state["masks"]).alias("masks")))
