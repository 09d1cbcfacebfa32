"""Chat training examples from event logs.

A chat client logs what happened, not what was said in the end: answers arrive as streamed pieces, users edit their
questions, answers are regenerated. ``fold_events`` replays each conversation's log into its final messages and
``render`` writes them in one string with marked turns, together with the ranges that a model should learn from.

All work is done by Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that this template or other common ones treat as control tokens begin with the character matched here.
CONTROL = r"(<(?=\||/?s>)|\[(?=/?INST\]))"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Break up control strings with a backslash; backslashes are doubled, so that nothing is lost."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Replay logs into final messages: ``conversation``, ``position``, ``role``, ``text``.

    ``events`` has ``conversation``, ``seq``, ``message``, ``kind``, ``role`` and ``text``. ``seq``, of any type that
    sorts, orders a conversation's events. ``message`` names the message that an event is about. Kinds: ``open``
    begins a message and gives its role; ``delta`` adds text; ``edit`` puts its text in place of all before;
    ``regenerate`` drops all text before; ``delete`` removes the message unless text follows. Other kinds are
    ignored. ``position`` is the ``seq`` of the message's first event. Null texts and roles count as empty. An event
    logged twice under one ``seq`` counts twice, as nothing tells a replay from a repeated piece.
    """
    known = events.where(F.col("kind").isin("open", "delta", "edit", "regenerate", "delete"))
    step = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    # each message is folded on its own, so even a very long conversation is spread over many tasks here
    logs = known.groupBy(conversation, "message").agg(
        F.min("seq").alias("position"), F.min_by("role", F.when(F.col("kind") == "open", F.col("seq"))).alias("role"), F.array_sort(F.collect_list(step)).alias("log")
    )
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate", "delete"), i))
    last = logs.withColumn("_last", F.coalesce(F.array_max(resets), F.lit(-1)))
    after = F.filter(F.slice("log", F.greatest(F.col("_last") + 1, F.lit(1)), F.greatest(F.size("log"), F.lit(1))), lambda e: e["kind"].isin("delta", "edit"))
    gone = (F.col("_last") >= 0) & (F.get("log", F.greatest("_last", F.lit(0)))["kind"] == "delete") & (F.size(after) == 0)
    return last.where(~gone).select(conversation, "position", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(after, lambda e: e["text"]), "").alias("text"))


def render(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """One row per conversation: ``formatted`` and ``learned``.

    Each turn is START, role, SEPARATOR, text, END, in the order of ``position``; ties sort by role and text.
    ``learned`` lists the ranges of ``formatted`` under the loss mask, one for each assistant text: ``start`` and
    ``length`` in characters, and which ``turn`` it is and at which ``offset`` in that turn it begins.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    turns = messages.select(conversation, "position", "role", F.concat(F.lit(START), role, F.lit(SEPARATOR)).alias("_head"), text.alias("_text"))
    size = F.length("_head") + F.length("_text") + len(END)
    order = Window.partitionBy(conversation).orderBy("position", "role", "_text")
    placed = turns.withColumn("_turn", F.row_number().over(order)).withColumn("_end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    span = F.struct(
        F.col("_turn").alias("turn"), (F.col("_end") - len(END) - F.length("_text")).alias("start"), F.length("_head").alias("offset"), F.length("_text").alias("length")
    )
    pieces = F.array_sort(F.collect_list(F.struct("_turn", F.concat("_head", "_text", F.lit(END)).alias("piece"))))
    return placed.groupBy(conversation).agg(
        F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("formatted"), F.array_sort(F.collect_list(F.when(F.col("role") == LEARNED_ROLE, span))).alias("learned")
    )


def turns_of(formatted: Column) -> Column:
    """The turns of a rendered conversation, without their END."""
    parts = F.split(formatted, END.replace("|", r"\|"), -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def read_turns(turns: Column) -> Column:
    """Role and text of each turn, as they were before rendering."""

    split = lambda t: F.split(F.substring(t, F.lit(len(START) + 1), F.length(t)), SEPARATOR.replace("|", r"\|"), 2)
    return F.transform(turns, lambda t: F.struct(unescaped(F.get(split(t), F.lit(0))).alias("role"), unescaped(F.get(split(t), F.lit(1))).alias("text")))


def read_learned(turns: Column, learned: Column) -> Column:
    """The texts under the loss mask, as they were before rendering."""
    return F.transform(learned, lambda s: unescaped(F.substring(F.get(turns, s["turn"] - 1), s["offset"] + 1, s["length"])))
