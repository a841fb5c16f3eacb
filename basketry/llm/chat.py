"""Conversations as training text with a loss mask, in Spark expressions only.

The text of a conversation is a run of turns:

    <|turn:user|>
    first text<|more|>next text of the same role<|end|>
    <|turn:assistant|>
    answer<|end|>

Inside texts and roles, `<|` and `|>` get a backslash between their signs, and one
more if they have some already. So marks never occur in a text, and reading takes one backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANSWERS = "assistant"  # role whose texts are learned


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|"), r"\|\\(\\*)>", r"|$1>")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: (conv_id, formatted, segments).

    `turns` has a row (conv_id, turn, role, text) for each message. Messages are sorted by turn, ties by role and
    text, and neighbours of the same role become one turn. A null text or role is empty; repeated rows
    are messages of their own; a row without conv_id is a conversation of its own. `segments` cuts `formatted` into (text, loss) pieces, in order;
    loss is true for the texts of the assistant and false for everything else.
    """
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("_alone")
    rows = turns.select("conv_id", alone, F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                                   _escaped(F.coalesce("text", F.lit(""))).alias("text")).alias("message"))
    sorted_rows = rows.groupBy("conv_id", "_alone").agg(F.sort_array(F.collect_list("message")).alias("m"))
    starts = sorted_rows.withColumn("starts", F.expr(
        "filter(sequence(0, size(m) - 1), i -> i = 0 or m[i].role <> m[greatest(i - 1, 0)].role)"))
    merged = starts.withColumn("merged", F.expr(
        "transform(starts, (s, k) -> struct(m[s].role as role,"
        " slice(m, s + 1, coalesce(get(starts, k + 1), size(m)) - s).text as texts))"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def turn_segments(turn: Column) -> Column:
        mark = lambda *parts: segment(F.concat(*parts), F.lit(False))
        texts = F.transform(turn["texts"], lambda t, i: F.when(
            i == 0, F.array(segment(t, turn["role"] == ANSWERS))).otherwise(
            F.array(mark(F.lit("<|more|>")), segment(t, turn["role"] == ANSWERS))))
        return F.concat(F.array(mark(F.lit("<|turn:"), _escaped(turn["role"]), F.lit("|>\n"))), F.flatten(texts),
                        F.array(mark(F.lit("<|end|>\n"))))

    segments = merged.select("conv_id", F.flatten(F.transform("merged", turn_segments)).alias("segments"))
    return segments.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The messages (role, text) of a formatted conversation, as they were before it was formatted."""
    def messages(turn: Column) -> Column:
        head = F.substring_index(turn, "|>\n", 1)
        role = _unescaped(F.substring(head, F.lit(len("<|turn:") + 1), F.length(head)))
        texts = F.split(F.substring(turn, F.length(head) + len("|>\n") + 1, F.length(turn)), r"<\|more\|>", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), _unescaped(t).alias("text")))

    turns = F.split(formatted, r"<\|end\|>\n", -1)
    return F.flatten(F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), messages))


def read_loss_text(segments: Column) -> Column:
    """All text under the loss mask, in order and unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: _unescaped(s["text"])), "")


def conversation_report(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its text and mask.

    Columns: conv_id, n_turns (messages), turns_sha256 (of role, newline, text, newline
    for each), loss_chars, loss_sha256, formatted_chars.
    """
    read = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"), "formatted_chars")
