"""Chat formatting for supervised training: every assistant turn becomes an example of its own.

An example's context is all turns before the reply, and only the reply is
trainable. ``format_turns`` writes each turn once, with its place in the
conversation's text, and marks the turns that end an example; ``examples`` spells
the examples out, each with its whole context. Their total size grows with the
square of a conversation's length, but they are made where its turns lie and are
not shuffled.

Everything here is built from Spark SQL functions.

Turns are ordered by ``turn``, then role and text; repeated rows are repeated
turns. A null role or text counts as empty, a null ``conv_id`` is a conversation
of its own. Turns after the last reply stay in the text and belong to no example.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINABLE_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Puts a backslash after each ``<``, ``[`` and backslash, so that no control string survives in a text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn of (conv_id, turn, role, text): its formatted text and where it lies.

    ``position`` numbers the turns of a conversation from 1, ``start`` is the
    number of characters before the turn, and ``loss_start`` and ``loss_end``
    bound the trainable characters (null for turns that are no reply).
    """
    role, text = escape(F.col("role")), escape(F.col("text"))
    head = F.concat(F.lit(START), role, F.lit(SEPARATOR))
    rows = turns.select("conv_id", "turn", "role", "text").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("_role"), F.concat(head, text, F.lit(END)).alias("formatted"),
        F.length(head).cast("long").alias("_head"), F.length(text).cast("long").alias("_body"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "_role", "formatted")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    reply = F.col("_role") == TRAINABLE_ROLE
    begin = F.coalesce(F.sum(F.length("formatted").cast("long")).over(before), F.lit(0))
    placed = rows.withColumns({"position": F.row_number().over(order), "start": begin})
    return placed.select(
        "conv_id", "turn", "position", "start", "formatted",
        F.when(reply, F.col("start") + F.col("_head")).alias("loss_start"),
        F.when(reply, F.col("start") + F.col("_head") + F.col("_body")).alias("loss_end"),
    )


def examples(formatted: DataFrame) -> DataFrame:
    """One row per reply: ``text`` holds all turns before it and the reply, trainable between the bounds."""
    so_far = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = formatted.withColumn("text", F.array_join(F.collect_list("formatted").over(so_far), ""))
    return whole.filter(F.col("loss_start").isNotNull()).select("conv_id", F.col("position").alias("reply_position"), "loss_start", "loss_end", "text")


def render(formatted: DataFrame) -> DataFrame:
    """The examples as full texts."""
    return examples(formatted)


def read_turns(formatted: DataFrame) -> DataFrame:
    """Reads the conversations back: one row per turn with role and text, both unescaped."""
    body = F.substring(F.col("formatted"), len(START) + 1, F.length("formatted") - len(START) - len(END))
    return formatted.select(
        "conv_id", "position", F.length("formatted").cast("long").alias("n_chars"),
        unescape(F.substring_index(body, SEPARATOR, 1)).alias("role"),
        unescape(F.substring(body, F.instr(body, SEPARATOR) + len(SEPARATOR), F.length(body))).alias("text"),
    )


def read_examples(replies: DataFrame) -> DataFrame:
    """Reads the examples back: one row per reply with the unescaped text under its loss mask."""
    begin, size = F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    return replies.select("conv_id", "reply_position", unescape(F.substring(F.col("text"), begin.cast("int"), size.cast("int"))).alias("loss_text"))


def digests(formatted: DataFrame) -> DataFrame:
    """One row per conversation, what was said, read back from its turns, and what is trained on, from its examples."""
    whole = read_turns(formatted).groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("_turns"),
        F.sum("n_chars").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    losses = read_examples(examples(formatted)).groupBy(F.col("conv_id").alias("_conv")).agg(
        F.array_sort(F.collect_list(F.struct("reply_position", "loss_text"))).alias("_losses")
    )
    trained = F.coalesce(F.array_join(F.transform("_losses", lambda e: e["loss_text"]), ""), F.lit(""))
    return whole.join(losses, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").select(
        "conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"), F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars",
    )
