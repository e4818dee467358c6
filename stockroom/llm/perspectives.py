"""Render every dialogue once from each participant's side, for training chat models.

From a speaker's side, the speaker's turns are the assistant's and the others
are users with names.  Masks tell which characters to learn from: the
assistant's words and the mark that ends them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import join_path, stored

BEGIN, END = "<|im_start|>", "<|im_end|>\n"
#: Speakers whose turns set the scene; they take no side.
NARRATORS = ("system",)
#: Long dialogues are rendered in parts that span so many turn numbers.
PART_TURNS = 200


def _head(speaker: Column, side: Column) -> Column:
    """What stands before a turn's text."""
    role = (F.when(speaker == side, "assistant").when(speaker.isin(*NARRATORS), speaker)
            .when(speaker.isNull(), "user").otherwise(F.concat(F.lit("user name="), F.regexp_replace(speaker, r"\s+", "_"))))
    return F.concat(F.lit(BEGIN), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                        speaker_column: str = "role", text_column: str = "text",
                        part_turns: int = PART_TURNS, in_parts: bool = False) -> DataFrame:
    """``(conversation, side, text, masks)``: every dialogue from the side of each participant.

    ``masks`` lists the stretches to learn from as ``(begin, end)`` in
    characters of ``text``, in order.  Turns with equal numbers are sorted by
    speaker and text, repeated ones are kept, and turns without a number come
    last.  A NULL text is empty.  A turn without a speaker is a nameless
    user's.  A dialogue of which all turns are narrators' or nameless has no
    side and no rows; turns that belong to no conversation are left out, and
    an empty table has no dialogues.  Texts of any length are written as they
    are: marks that a text itself holds should be encoded as ordinary text,
    for which the masks suffice.

    A dialogue is one row.  With ``in_parts``, there is one for every
    ``part_turns`` turn numbers, with its number in ``part``; that of turns
    without a number is -1.
    """
    turns = turns.select(F.col(conversation_column).alias("conversation"), F.col(turn_column).alias("turn"),
                         F.col(speaker_column).alias("speaker"), F.coalesce(text_column, F.lit("")).alias("text"))
    turns = turns.filter("conversation is not null")
    sides = stored(turns.filter(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*NARRATORS))
                   .select("conversation", F.col("speaker").alias("side")).distinct(), "perspectives")
    parts = stored(turns.groupBy("conversation", F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part"))
                   .agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")), "perspectives")
    said = F.transform("turns", lambda t: F.struct(
        _head(t["speaker"], F.col("side")).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"),
        F.coalesce(t["speaker"] == F.col("side"), F.lit(False)).alias("own")))
    rendered = parts.join(sides, "conversation").withColumn("said", said)

    def mask(turn: Column, place: Column) -> Column:
        before = F.aggregate(F.slice("said", F.lit(1), place), F.lit(0),
                             lambda n, t: n + F.length(t["head"]) + F.length(t["body"]))
        begin = before + F.length(turn["head"])
        # The line break after the last mark is no part of the answer.
        return F.when(turn["own"], F.struct(begin.alias("begin"), (begin + F.length(turn["body"]) - 1).alias("end")))

    found = rendered.select(
        "conversation", "side", "part",
        F.array_join(F.transform("said", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        F.filter(F.transform("said", mask), lambda m: m.isNotNull()).alias("masks"))
    if in_parts:
        return found
    # Only dialogues that have other parts than the first are put together again.
    long = stored(parts.filter("part != 0").select("conversation").distinct(), "perspectives")
    pieces = found.join(long, "conversation", "left_semi").groupBy("conversation", "side").agg(F.array_sort(
        F.collect_list(F.struct((F.col("part") < 0).alias("last"), "part", "text", "masks"))).alias("pieces"))

    def moved(piece: Column, place: Column) -> Column:
        before = F.aggregate(F.slice("pieces", F.lit(1), place), F.lit(0), lambda n, p: n + F.length(p["text"]))
        return F.transform(piece["masks"], lambda m: F.struct((before + m["begin"]).alias("begin"), (before + m["end"]).alias("end")))

    whole = pieces.select("conversation", "side", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("text"),
                          F.flatten(F.transform("pieces", moved)).alias("masks"))
    return found.join(long, "conversation", "left_anti").drop("part").unionByName(whole)


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the side of each participant."""
    turns = spark.read.parquet(join_path(folder, "conversations.parquet"))
    return rotate_perspectives(turns).withColumnRenamed("conversation", "conv_id")
