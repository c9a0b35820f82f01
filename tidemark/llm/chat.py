"""Chat training text: one example per assistant reply.

A conversation is written once, as text with turn markers.  Its examples are
spans of that text: everything before a reply is context, only the reply is
trained on.  So long conversations don't repeat their text per reply until
``written_examples`` writes the examples out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURN_BREAK = TURN_END + "\n"
# Stands for a line break inside a role, which ends at the first line break.
ROLE_BREAK = "<|role_break|>"
# Strings that chat templates in common use read as control marks.
CONTROL_PATTERN = r"([<\[])(?=\|[a-z_]+\|>|/?s>|/?INST\]|<?/?SYS>)"


def escape(text: Column) -> Column:
    r"""Break up control strings: ``[INST]`` becomes ``[\INST]``; backslashes are doubled."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, CONTROL_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def formatted(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text and its ``replies``.

    ``replies`` holds, per assistant turn in order, ``start`` (characters before
    the reply) and ``length``.  Turns follow ``turn``, null first, ties by role
    and text.  Null text and null roles count as empty.  Rows with a null
    conv_id form one conversation.
    """
    turn = F.struct(
        F.col("turn"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = turns.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("trained"),
                F.concat(
                    F.lit(TURN_START),
                    F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)),
                    F.lit("\n"),
                ).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("pieces"),
    )
    length = lambda p: F.char_length(p["head"]) + F.char_length(p["body"]) + len(TURN_BREAK)
    empty = F.struct(
        F.lit(0).alias("offset"),
        F.array().cast("array<struct<start:int,length:int>>").alias("replies"),
    )
    spans = F.aggregate(
        "pieces",
        empty,
        lambda acc, p: F.struct(
            (acc["offset"] + length(p)).alias("offset"),
            F.when(
                p["trained"],
                F.concat(
                    acc["replies"],
                    F.array(
                        F.struct(
                            (acc["offset"] + F.char_length(p["head"])).alias("start"),
                            F.char_length(p["body"]).alias("length"),
                        )
                    ),
                ),
            )
            .otherwise(acc["replies"])
            .alias("replies"),
        ),
        lambda acc: acc["replies"],
    )
    return pieces.select(
        "conv_id",
        F.array_join(
            F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(TURN_BREAK))), ""
        ).alias("formatted"),
        spans.alias("replies"),
    )


def written_examples(conversations: DataFrame) -> DataFrame:
    """The rows of ``example_texts`` with ``rest``, the text after a conversation's last reply.

    ``rest`` is null for earlier replies.  A conversation without an assistant
    turn has one row: no ``example``, and all of its text in ``rest``.
    """
    return (
        formatted(conversations)
        .select(
            "conv_id",
            "formatted",
            (F.size("replies") - 1).alias("last"),
            F.posexplode_outer("replies").alias("example", "span"),
        )
        .select(
            "conv_id",
            "example",
            F.expr("substring(formatted, 1, span.start)").alias("context"),
            F.expr("substring(formatted, span.start + 1, span.length)").alias("reply"),
            F.when(
                F.coalesce("example", F.lit(-1)) == F.col("last"),
                F.expr("substring(formatted, coalesce(span.start + span.length, 0) + 1)"),
            ).alias("rest"),
        )
    )


def example_texts(conversations: DataFrame) -> DataFrame:
    """One training example per assistant turn: ``conv_id``, ``example``, ``context``, ``reply``.

    ``context`` is the text of all turns before the reply and the reply's own
    turn marker; the loss applies to ``reply`` alone.  Conversations without an
    assistant turn give no example.
    """
    return written_examples(conversations).where(F.col("example").isNotNull()).drop("rest")


def parsed_turns(text: Column) -> Column:
    """Roles and texts read back from formatted text, in order."""
    pieces = F.split(text, r"\Q" + TURN_END + r"\E\n")
    role = lambda p: F.substr(F.substring_index(p, "\n", 1), F.lit(len(TURN_START) + 1))
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda p: F.struct(
            unescape(F.replace(role(p), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(p, F.char_length(F.substring_index(p, "\n", 1)) + 2)).alias("text"),
        ),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of its turns and trained text.

    All are read back from the written examples, so they also prove that nothing
    was lost or trained twice: the trained text from each reply in order, the
    turns from the last example and the text after it.  ``formatted_chars``
    counts every example with its context, and the text after the last one.
    """
    examples = written_examples(conversations).withColumn("written", F.concat_ws("", "context", "reply", "rest"))
    # Only the last example goes on whole, so that grouping doesn't hold every context.
    read_back = examples.select(
        "conv_id",
        F.when(F.col("reply").isNotNull(), F.struct("example", unescape(F.col("reply")).alias("text"))).alias("reply"),
        F.when(F.col("rest").isNotNull(), F.col("written")).alias("whole"),
        F.char_length("written").cast("long").alias("chars"),
    )
    turns = F.array_join(
        F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    return (
        read_back.groupBy("conv_id")
        .agg(
            F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
            F.max("whole").alias("whole"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select("conv_id", parsed_turns(F.col("whole")).alias("turns"), "loss", "formatted_chars")
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(turns, 256).alias("turns_sha256"),
            F.char_length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
