"""Format preference pairs for training, in Spark expressions.

A pair holds a chosen and a rejected conversation. Their longest common
beginning of whole turns is the prompt, rendered once. What follows in each is
its completion: pieces of text marked as trained on or not, so that only what
the assistant says counts towards a loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLES = ("assistant",)


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _pieces(turns: Column) -> Column:
    piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        piece(_header(t), F.lit(False)), piece(_body(t), F.coalesce(t["role"].isin(*TRAINED_ROLES), F.lit(False))))))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """Adds ``prompt_turns``, ``prompt``, ``chosen_pieces`` and ``rejected_pieces``, and returns these with the row.

    ``chosen`` and ``rejected`` are arrays of turns (``role``, ``text``) in order.
    The input row comes back as ``row``, whatever its columns are called. Turns
    are common if role and text are equal, nulls included. A null conversation
    counts as empty; a turn without role is the user's. If the two are equal,
    all turns are the prompt and both completions are empty.
    """
    empty = F.expr("array()")
    rows = pairs.select(F.struct("*").alias("row"), F.coalesce("chosen", empty).alias("c"), F.coalesce("rejected", empty).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b) & a.isNotNull() & b.isNotNull())
    shared = F.coalesce(F.nullif(F.array_position(same, False), F.lit(0)) - 1, F.least(F.size("c"), F.size("r"))).cast("int")
    rows = rows.withColumn("prompt_turns", shared)
    rest = lambda c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0)))
    return rows.select(
        "row", "prompt_turns",
        F.array_join(F.transform(F.slice("c", F.lit(1), F.col("prompt_turns")), lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        _pieces(rest("c")).alias("chosen_pieces"), _pieces(rest("r")).alias("rejected_pieces"))
