"""Chat transcripts as one marked-up text each, in Spark expressions only.

A conversation reads ``<|turn|>role<|text|>words<|end|>`` for every run of
turns by one role; ``<|next|>`` parts the turns of a run. Control strings
inside roles and texts, of this template and of common others, are broken up
by a backslash, and backslashes are doubled, so the text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, NEXT, END = "<|turn|>", "<|text|>", "<|next|>", "<|end|>"
# What follows < or [ in a control string: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL_REST = r"(\||/?s>|/?INST\])"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"([<\[])" + CONTROL_REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    joined = F.regexp_replace(text, r"([<\[])\\" + CONTROL_REST, "$1$2")
    return F.replace(joined, F.lit("\\\\"), F.lit("\\"))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One formatted text for each conversation.

    ``rows`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn`` (null first), then role and
    text; repeated rows are turns of their own; null roles and texts count as
    empty; a null ``conv_id`` is a conversation. Returns ``conv_id``,
    ``formatted`` and ``segments``: the same text in pieces with ``learned``,
    true for the words of the assistant, on which a model is trained. A
    conversation has to fit into one row.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        F.col("turn"), blank("role").alias("role"), blank("text").alias("text")))).alias("turns"))
    at = lambda k: F.get("turns", k)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda k: (k == 0) | (at(k) != at(k - 1)))
    turns = turns.withColumn("starts", starts)
    end = lambda k: F.coalesce(F.get("starts", k + 1), F.size("turns"))
    runs = F.transform("starts", lambda start, k: F.struct(
        at(start).alias("role"), F.slice("turns", start + 1, end(k) - start)["text"].alias("texts")))
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    plain = lambda text: piece(text, F.lit(False))
    parted = lambda run: F.flatten(F.transform(run["texts"], lambda text, k: F.array(
        plain(F.when(k > 0, NEXT).otherwise("")), piece(escape(text), run["role"] == LEARNED_ROLE))))
    segments = F.flatten(F.transform("runs", lambda run: F.concat(
        F.array(plain(F.concat(F.lit(TURN), escape(run["role"]), F.lit(TEXT)))), parted(run), F.array(plain(F.lit(END))))))
    return (turns.withColumn("runs", runs).select("conv_id", segments.alias("segments"))
            .select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns from which ``format_conversations`` made a text."""
    literal = lambda mark: mark.replace("|", r"\|")
    runs = F.slice(F.split(formatted, literal(TURN)), F.lit(2), F.size(F.split(formatted, literal(TURN))) - 1)
    texts = lambda run: F.split(F.replace(F.get(F.split(run, literal(TEXT)), F.lit(1)), F.lit(END), F.lit("")), literal(NEXT))
    return F.flatten(F.transform(runs, lambda run: F.transform(texts(run), lambda text: F.struct(
        unescape(F.get(F.split(run, literal(TEXT)), F.lit(0))).alias("role"), unescape(text).alias("text")))))


def learned_text(segments: Column) -> Column:
    """The words a model is trained on, joined and without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
