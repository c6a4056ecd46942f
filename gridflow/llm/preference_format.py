"""Rendering pairs of a chosen and a rejected conversation for preference training.

The longest run of turns that both conversations begin with is rendered once, as the prompt.
What follows is rendered for each side as a completion, with the spans that a model should
learn from: the texts of the trained role, not the headers or other roles. All of it runs as
DataFrame functions.

Output rows hold up to ``block`` turns, so that a usual pair has one row each for ``prompt``,
``chosen`` and ``rejected``, and a conversation of any length never has to fit in one row.

Turns are ordered by number; null numbers come last. Exact repeats of a turn count once, and
different turns with one number are ordered by role and text. Null roles and texts are empty.
Pairs without differences have only a prompt; a side that ends where the other goes on has
no completion. Rows without a pair id are left out. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LAST = (1 << 63) - 1


def _turns(table: DataFrame, side: str, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    said = F.struct(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))))
    return table.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("pair"), F.coalesce(F.col(turn_col).cast("long"), F.lit(_LAST)).alias("turn"),
        F.lit(side).alias("side"), said.alias("said"))


def _header(said: Column) -> Column:
    return F.concat(F.lit("<|"), said["role"], F.lit("|>\n"))


def preference_rows(chosen: DataFrame, rejected: DataFrame, id_col: str = "pair_id", turn_col: str = "turn",
                    role_col: str = "role", text_col: str = "text", trained_role: str = "assistant",
                    end: str = "<|end|>\n", block: int = 64) -> DataFrame:
    """``id_col, part, block, text, trained``; both inputs have a row for each turn.

    ``trained`` lists the spans of ``text`` to learn from as code points, end exclusive; they
    include the end mark. The prompt has none.
    """
    columns = (id_col, turn_col, role_col, text_col)
    turns = _turns(chosen, "chosen", *columns).unionByName(_turns(rejected, "rejected", *columns))
    of = lambda side: F.sort_array(F.collect_set(F.when(F.col("side") == side, F.col("said")))).alias(side)
    turns = turns.groupBy("pair", "turn").agg(of("chosen"), of("rejected"))
    differ = turns.where(F.col("chosen") != F.col("rejected")).groupBy("pair").agg(F.min("turn").alias("first"))
    common = F.col("first").isNull() | (F.col("turn") < F.col("first"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(common, F.array(part("prompt", "chosen"))) \
        .otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    rows = turns.join(differ, "pair", "left").select("pair", "turn", F.explode(parts).alias("p")) \
        .where(F.size("p.said") > 0).groupBy("pair", F.col("p.part").alias("part"), F.floor(F.col("turn") / block).alias("block")) \
        .agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("turn", "p.said"))), lambda t: t["said"])).alias("turns"))
    rendered = F.transform("turns", lambda t: F.concat(_header(t), t["text"], F.lit(end)))

    def add(state: Column, said: Column) -> Column:
        start = state["at"] + F.length(_header(said))
        stop = start + F.length(said["text"]) + len(end)
        span = F.struct(start.alias("start"), stop.alias("end"))
        return F.struct(stop.alias("at"), F.when(said["role"] == trained_role, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    none = F.expr("cast(array() as array<struct<start: int, end: int>>)")
    spans = F.aggregate("turns", F.struct(F.lit(0).alias("at"), none.alias("spans")), add)["spans"]
    return rows.select(F.col("pair").alias(id_col), "part", "block", F.array_join(rendered, "").alias("text"),
                       F.when(F.col("part") == "prompt", none).otherwise(spans).alias("trained"))
