"""Chat formatting with one training example for each assistant turn.

A conversation becomes one text: every turn as ``<|turn|>role<|text|>text<|end|>``.
An example is the text up to the end of one assistant turn; only that reply is
trainable.  Control strings that occur inside roles or texts get a ``~`` after
their first character (one more, if they have some already), so no text can
open or close a turn and every text can be read back exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What a tokenizer or another template may read as control strings, without the first character.
_RESTS = r"\|turn\|>|\|text\|>|\|end\|>|\|endoftext\|>|\|startoftext\|>|/?s>|/?INST\]"
ESCAPE = rf"([<\[])(~*)(?={_RESTS})"
UNESCAPE = rf"([<\[])~(~*)(?={_RESTS})"


def escaped(text: Column) -> Column:
    """``text`` without control strings; null gives the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE, "$1$2~")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, UNESCAPE, "$1$2")


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, ``n_turns`` and ``replies``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by number,
    equal numbers by role and text; repeated rows all count, and rows without
    conv_id are one conversation.  ``replies`` holds start and end of each
    assistant text in ``formatted``, in order.  A conversation is one training
    text and must fit into a row.
    """
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(TEXT))
    written = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escaped(F.col("text")).alias("body"))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    size = F.length("head") + F.length("body") + len(END)
    placed = written.withColumn("after", F.sum(size).over(so_far).cast("int"))
    end = F.col("after") - len(END)
    reply = F.when(F.col("role") == "assistant", F.struct((end - F.length("body")).alias("start"), end.alias("end")))
    piece = F.struct("after", F.concat("head", "body", F.lit(END)).alias("text"))
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sort_array(F.collect_list(reply)).alias("replies"),
        F.count("*").alias("n_turns"),
    )
    return whole.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "n_turns", "replies")


def examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn of ``formatted`` conversations.

    ``example`` counts from 0; ``text`` is the conversation up to the end of
    the reply; its characters from ``loss_start`` up to ``loss_end`` are
    trainable, all before are context.
    """
    each = conversations.select("conv_id", "formatted", F.posexplode("replies").alias("example", "reply"))
    return each.select(
        "conv_id",
        "example",
        F.left("formatted", F.col("reply.end") + len(END)).alias("text"),
        F.col("reply.start").alias("loss_start"),
        F.col("reply.end").alias("loss_end"),
    )


def read_back(text: Column) -> Column:
    """Role and text of each turn of a formatted conversation."""
    pieces = F.split(text, re.escape(END), -1)
    parts = F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.split(p, re.escape(TEXT), 2))
    role = lambda p: F.substring(p[0], len(TURN) + 1, 1 << 30)
    return F.transform(parts, lambda p: F.struct(unescaped(role(p)).alias("role"), unescaped(p[1]).alias("text")))


def round_trip(turns: DataFrame) -> DataFrame:
    """Format ``turns``, expand them to examples and report digests of what reads back from both."""
    conversations = formatted(turns)
    said = F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    whole = conversations.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    trainable = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    learned = examples(conversations).select(F.col("conv_id").alias("id"), F.struct("example", unescaped(trainable).alias("text")).alias("e"))
    learned = learned.groupBy("id").agg(F.array_join(F.sort_array(F.collect_list("e"))["text"], "").alias("loss"))
    loss = F.coalesce("loss", F.lit(""))
    return whole.join(learned, whole["conv_id"].eqNullSafe(learned["id"]), "left").select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )
