"""Null-safe wide merges."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_wide(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """N-way full outer join in which NULL keys match each other.

    All frames meet in one grouping by the keys, which treats NULLs as one value, instead of
    one join after another. The columns follow the keys in frame order. Rows repeated on the
    keys multiply, as in any outer join.
    """
    part = lambda i: f"__part_{i}"
    values = [[c for c in frame.columns if c not in keys] for frame in frames]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        frame.select(*[F.col(f"`{k}`") for k in keys], F.struct(F.lit(i).alias("__frame"), *[F.col(f"`{c}`") for c in columns]).alias(part(i)))
        for i, (frame, columns) in enumerate(zip(frames, values))])
    merged = rows.groupBy(*[F.col(f"`{k}`") for k in keys]).agg(*[F.collect_list(part(i)).alias(part(i)) for i in range(len(frames))])
    for i in range(len(frames)):
        merged = merged.withColumn(part(i), F.explode_outer(part(i)))
    return merged.select(*[F.col(f"`{k}`") for k in keys],
                         *[F.col(f"{part(i)}.`{c}`").alias(c) for i, columns in enumerate(values) for c in columns])
