"""Conversations as training text, with the spans that the loss counts.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Turns of the same
role that follow one another share one header, with ``<|and|>`` between their
texts. Control strings inside roles and texts are escaped by a backslash after
the ``<``, so the original turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, AND, END = "<|turn|>", "<|text|>", "<|and|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text in which no control string occurs: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss_spans``.

    Turns are sorted by number, then role and text; repeated rows stay. Null
    roles and texts are empty; rows without a conversation id form one
    conversation of their own. ``loss_spans`` are the (start, end) of the texts
    of ``loss_role`` in ``formatted``, in characters, without any markers. An
    empty table gives no rows. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_col).alias(conv_col)).agg(F.collect_list(turn).alias("turns"))
    grouped = grouped.withColumn("turns", F.array_sort("turns"))
    # Where each run of one role begins; the run's texts are a slice up to the next beginning.
    begins = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(F.lit(1), i - 1))["role"]))
    runs = grouped.withColumn("begins", begins).withColumn("runs", F.transform(
        F.arrays_zip(F.col("begins").alias("a"),
                     F.concat(F.slice("begins", 2, F.size("turns")), F.array(F.size("turns") + 1)).alias("b")),
        lambda r: F.struct(F.element_at("turns", r["a"])["role"].alias("role"),
                           F.transform(F.slice("turns", r["a"], r["b"] - r["a"]),
                                       lambda t: escape(t["text"])).alias("texts"))))
    parts = F.flatten(F.transform("runs", lambda r: F.concat(
        F.array(F.struct(F.concat(F.lit(TURN), escape(r["role"]), F.lit(TEXT)).alias("s"), F.lit(False).alias("loss"))),
        F.flatten(F.transform(r["texts"], lambda t, i: F.array(
            F.struct(F.when(i > 0, AND).otherwise("").alias("s"), F.lit(False).alias("loss")),
            F.struct(t.alias("s"), (r["role"] == loss_role).alias("loss"))))),
        F.array(F.struct(F.lit(END).alias("s"), F.lit(False).alias("loss"))))))
    written = runs.select(conv_col, parts.alias("parts"))
    none = F.from_json(F.lit("[]"), "array<struct<start:int,end:int>>")
    spans = F.aggregate("parts", F.struct(F.lit(0).alias("at"), none.alias("spans")), lambda s, p: F.struct(
        (s["at"] + F.length(p["s"])).alias("at"),
        F.when(p["loss"], F.concat(s["spans"], F.array(F.struct(
            s["at"].alias("start"), (s["at"] + F.length(p["s"])).alias("end")))))
        .otherwise(s["spans"]).alias("spans")), lambda s: s["spans"])
    return written.select(conv_col, F.array_join(F.transform("parts", lambda p: p["s"]), "").alias("formatted"),
                          spans.alias("loss_spans"))


def read_turns(formatted: str) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"<\|turn\|>"), 2, 1_000_000_000)

    def turns(block: Column) -> Column:
        halves = F.split(F.regexp_replace(block, r"<\|end\|>$", ""), r"<\|text\|>")
        return F.transform(F.split(halves[1], r"<\|and\|>"),
                           lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))
