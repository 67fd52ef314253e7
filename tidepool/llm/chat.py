"""Rendering dialogues as training text from the point of view of each speaker."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _plain(text: Column) -> Column:
    """``text`` in which nothing reads as a turn marker."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(START), F.lit("< |im_start|>")),
                     F.lit(END), F.lit("< |im_end|>"))


def rotate_perspectives(turns: DataFrame, instructions: tuple[str, ...] = ("system",), part_turns: int = 256,
                        conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text") -> DataFrame:
    """Each dialogue once per participant, with that participant as the assistant.

    The others become users who carry their own name, and speakers listed in ``instructions`` stay
    system messages. One row per conversation, ``perspective`` and ``part``; a part holds the turn numbers
    from ``part * part_turns`` on, so an endless conversation is many bounded rows. ``text`` is the
    rendered part, ``loss_spans`` the character ranges ``(first, last)``, last excluded, of the
    assistant's words and end markers: what a model should learn to write.

    Repeated equal rows count as one message; different messages with the same turn number are
    ordered by speaker and text. Null texts are empty messages, a null speaker is a participant
    named ``unknown``, messages without a turn number come last. Rows without a conversation id
    belong to one conversation with a null id. A conversation of instructions alone has no
    participant and gives no row. Turn markers inside a text are broken up.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    messages = turns.select(
        F.struct(F.col(conversation_col).alias("id")).alias("conversation"), speaker.alias("speaker"),
        F.col(turn_col).alias("turn"), _plain(F.col(text_col)).alias("text"))
    participants = (
        messages.where(~F.col("speaker").isin(*instructions)).select("conversation", F.col("speaker").alias("perspective"))
        .distinct()
    )
    parts = (
        messages.withColumn("part", F.floor(F.col("turn") / part_turns))
        .groupBy("conversation", "part")
        .agg(F.sort_array(F.collect_set(F.struct(F.col("turn").isNull().alias("late"), "turn", "speaker", "text"))).alias("messages"))
    )
    own = F.col("perspective")

    def header(speaker: Column) -> Column:
        role = (F.when(speaker == own, F.lit("assistant")).when(speaker.isin(*instructions), F.lit("system"))
                .otherwise(F.concat(F.lit("user name="), speaker)))
        return F.concat(F.lit(START), role, F.lit("\n"))

    pieces = F.transform("messages", lambda m: F.struct(
        header(m["speaker"]).alias("header"), F.concat(m["text"], F.lit(END)).alias("body"),
        (m["speaker"] == own).alias("learn")))
    no_spans = F.array().cast("array<struct<first:int,last:int>>")

    def advance(state: Column, piece: Column) -> Column:
        first = state["at"] + F.char_length(piece["header"])
        last = first + F.char_length(piece["body"])
        span = F.array(F.struct(first.alias("first"), last.alias("last")))
        return F.struct((last + 1).alias("at"), F.when(piece["learn"], F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    return (
        parts.join(participants, "conversation").withColumn("pieces", pieces)
        .select(
            F.col("conversation.id").alias(conversation_col), "perspective", "part",
            F.size("messages").alias("n_messages"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["header"], p["body"], F.lit("\n"))), "").alias("text"),
            F.aggregate("pieces", F.struct(F.lit(0).alias("at"), no_spans.alias("spans")), advance,
                        lambda state: state["spans"]).alias("loss_spans"),
        )
    )
