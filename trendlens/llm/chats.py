"""Chats for training, rebuilt from event logs and rendered with marked turns and a loss mask.

A chat service logs events, not messages. Within a message, ``delta`` adds text,
``edit`` replaces what is there, and ``regenerate`` discards it; other kinds, such
as ``start``, only say that there is a message. Messages follow in the order of
their first events. Text under the loss mask is what assistants said.

Events have the columns conv_id, seq (position in the conversation's log), message,
role, kind and text; others are ignored. An event that is logged twice counts once.
Null texts and roles are empty, a null ``seq`` comes first, and a conversation
exists once it has an event.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

TURN, END = "<|turn|>", "<|end|>\n"
#: Signs that could form a mark, or end a role's line, and what stands for them in rendered text.
#: The backslash comes first, so that every later one starts one of these.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("\n", "\\n"))


def escape(text: Column, signs=ESCAPES) -> Column:
    return reduce(lambda out, sign: F.replace(out, F.lit(sign[0]), F.lit(sign[1])), signs, text)


def unescape(text: Column, signs=ESCAPES) -> Column:
    return reduce(lambda out, sign: F.replace(out, F.lit(sign[1]), F.lit(sign[0])), reversed(signs), text)


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, place (what orders them), role and text."""
    log = F.array_sort(F.collect_set(F.struct(
        F.coalesce("seq", F.lit(-(1 << 63))).alias("seq"), "kind",
        F.when(F.col("kind").isin("delta", "edit"), F.coalesce("text", F.lit(""))).otherwise("").alias("text"))))
    resets = F.filter("log", lambda e: e["kind"].isin("edit", "regenerate"))
    since = F.coalesce(F.element_at(F.transform(resets, lambda e: e["seq"]), F.lit(-1)), F.lit(-(1 << 63)))
    return (events.groupBy("conv_id", "message").agg(F.max("role").alias("role"), log.alias("log"))
            .withColumn("since", F.when(F.size(resets) > 0, since).otherwise(F.lit(-(1 << 63))))
            .select("conv_id", F.struct(F.col("log")[0]["seq"].alias("seq"), "message").alias("place"),
                    F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join(F.transform(F.filter("log", lambda e: e["seq"] >= F.col("since")), lambda e: e["text"]), "")
                    .alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, segments (text, and whether it is under the loss mask) and formatted.

    ``formatted`` is the segments' text, joined.
    """
    turns = F.array_sort(F.collect_list(F.struct("place", "role", "text")))
    segments = F.flatten(F.transform(turns, lambda turn: F.array(
        F.struct(F.concat(F.lit(TURN), escape(turn["role"]), F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
        F.struct(escape(turn["text"], ESCAPES[:2]).alias("text"), (turn["role"] == "assistant").alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    return (messages.groupBy("conv_id").agg(segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def turns_of(formatted: Column) -> Column:
    """Array of role and text, read back from a rendered conversation."""
    def parsed(turn: Column) -> Column:
        head = F.substring_index(turn, "\n", 1)
        return F.struct(unescape(F.substring(head, F.lit(len(TURN) + 1), F.length(head))).alias("role"),
                        unescape(F.substring(turn, F.length(head) + 2, F.length(turn)), ESCAPES[:2]).alias("text"))

    turns = F.split(formatted, r"<\|end\|>\n")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), parsed)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"], ESCAPES[:2])), "")


def format_report(events: DataFrame) -> DataFrame:
    """Render the conversations of an event log, and describe what can be read back from the result.

    Digests are SHA-256: of role and text of all turns, each ended by a new line, and of the text under the loss mask.
    """
    read = render(fold_events(events)).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
