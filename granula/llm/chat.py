"""Chat formatting with relational operations.

The turns of a conversation are collected and sorted, and neighbours of one role are merged into
a block, ``<|role|>role<|text|>text<|end|>`` and a line break, with a ``<|text|>`` before each turn's text.
In roles and texts ``<|`` is written ``<||`` (``<||`` as ``<|||``, and so on). Nothing in them can
be taken for a mark then, and removing one bar gives the original back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """Text in which nothing looks like a mark."""
    return F.regexp_replace(text, r"<(\|+)", r"<|$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\|(\|+)", "<$1")


def format_conversations(turns: DataFrame, *, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` for each conversation.

    ``loss_spans`` lists the texts of ``trained_role``: where each begins in ``formatted`` (from 0)
    and its length, in code points. Turns are ordered by number, missing numbers first, and on a tie by role
    and text. A null text or role counts as empty, rows that repeat are turns of their own, and rows
    without a conversation id form one conversation. Other columns are ignored.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    rows = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(turn: Column, at: Column) -> Column:
        """A turn's marks and text; a turn of another role than the last begins a block."""
        same = (at > 0) & (F.get("turns", at - 1)["role"] == turn["role"])
        start = F.concat(F.when(at > 0, END).otherwise(""), F.lit(ROLE), escape(turn["role"]), F.lit(TEXT))
        return F.struct(F.when(same, TEXT).otherwise(start).alias("marks"), escape(turn["text"]).alias("text"),
                        (turn["role"] == trained_role).alias("trained"))

    def span(done: Column, piece: Column) -> Column:
        start, size = done["at"] + F.char_length(piece["marks"]), F.char_length(piece["text"])
        own = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size).alias("at"),
                        F.when(piece["trained"], F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    pieces = rows.select("conv_id", F.transform("turns", piece).alias("pieces"))
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["marks"], p["text"])), "")
    return pieces.select("conv_id", F.concat(text, F.lit(END)).alias("formatted"),
                         F.aggregate("pieces", none, span)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    def block(text: Column) -> Column:
        parts = F.split(text, r"<\|text\|>")
        role = unescape(F.substring(parts[0], len(ROLE) + 1, 2**31 - 1))
        return F.transform(F.slice(parts, 2, F.size(parts)),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    blocks = F.split(formatted, r"<\|end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), block))


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
