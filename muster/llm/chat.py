"""Chat transcripts rebuilt from an event log and rendered for training.

The log has one row per event.  ``message`` opens a message, ``delta`` appends
streamed text, ``edit`` replaces the text and ``regenerate`` starts it anew.
Events of one turn are folded in their order into the final messages, which
are escaped, wrapped in turn markers and joined per conversation.  The loss
mask covers what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, BODY, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of common chat templates: a backslash after the first
# character keeps a text from being read as one.
CONTROL = r"([<\[])(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])\\(\||/?s>|/?INST\])"
STARTS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, ESCAPED, "$1$2"), F.lit("\\\\"), F.lit("\\"))


def formatted_chats(events: DataFrame) -> DataFrame:
    """``(conv_id, segments, formatted)`` for each conversation of ``events``.

    ``events`` has ``conv_id, turn, seq, kind, role, text``; turns are in order
    of ``turn``, then of the messages opened in it.  ``segments`` are
    ``(text, loss)`` parts whose texts join to ``formatted``; ``loss`` marks the
    escaped assistant texts.  Null texts and roles count as empty, a null
    ``turn`` comes first, and ties in ``seq`` are broken by role and text, so
    repeated rows give repeated messages.  Other columns are ignored.
    """
    log = events.select("conv_id", "turn", "seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    opened = F.count(F.when(F.col("kind") == "message", 1)).over(so_far)
    version = F.count(F.when(F.col("kind").isin(*STARTS), 1)).over(so_far)
    log = log.select("*", F.row_number().over(order).alias("place"), opened.alias("message"), version.alias("version"))
    newest = F.max("version").over(Window.partitionBy("conv_id", "turn", "message"))
    parts = F.array_sort(F.collect_list(F.when(F.col("version") == F.col("newest"), F.struct("place", "text"))))
    messages = (log.withColumn("newest", newest).groupBy("conv_id", "turn", "message")
                .agg(F.min_by("role", "place").alias("role"), parts.alias("parts"))
                .select("conv_id", "turn", "message", escape(F.col("role")).alias("role"),
                        escape(F.array_join("parts.text", "")).alias("text")))
    chats = (messages.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("turn", "message", "role", "text"))).alias("turns")))
    segments = F.flatten(F.transform("turns", lambda m: F.array(
        F.struct(F.concat(F.lit(OPEN), m["role"], F.lit(BODY)).alias("text"), F.lit(False).alias("loss")),
        F.struct(m["text"].alias("text"), (m["role"] == "assistant").alias("loss")),
        F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))))
    return (chats.select("conv_id", segments.alias("segments"))
            .withColumn("formatted", F.array_join("segments.text", "")))


def parsed_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    marked = F.split(formatted, r"<\|turn\|>")
    return F.transform(F.slice(marked, F.lit(2), F.size(marked)), lambda t: F.struct(
        unescape(F.substring_index(t, BODY, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, BODY, -1), CLOSE, 1)).alias("text")))
