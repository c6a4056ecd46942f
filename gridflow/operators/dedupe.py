"""Keep one row per key.

``keep_latest`` ranks rows inside each key with ``row_number`` and keeps rank 1.
Catalyst plans ``row_number() ... = 1`` as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it, so a hot key sends at most one row per
map partition across the network, not all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.exprs import row_fingerprint

_RANK = "__rank"


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = (),
                tiebreak: bool = True) -> DataFrame:
    """One whole row per key: the first under ``order`` (put ``desc`` columns in it).

    Remaining ties are broken by a hash of the whole row, so repeated runs pick the
    same row and exact copies collapse.
    """
    ordering = list(order)
    if tiebreak:
        ordering.append(row_fingerprint(df.columns).desc())
    if not ordering:
        ordering = [F.lit(1)]
    window = Window.partitionBy(*keys).orderBy(*ordering)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))


def surplus_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys, surplus rows and keys seen more than once.

    Null key parts compare equal (grouping treats NULLs as one value).
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus"),
        F.count_if(F.col("n") > 1).cast("long").alias("keys_repeated"),
    )
