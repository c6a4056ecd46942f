"""Correlations of every pair of columns from one pass over the rows.

Each task adds up, for every pair of columns, what Pearson's coefficient needs of the rows in
which both are present: their number, sums, squares and products. These sums merge, so tasks
return one small table each, however many rows they read. Values are taken relative to their
column's mean, which keeps the sums exact enough for columns far from 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SUMS = ["n", "sum_a", "sum_b", "square_a", "square_b", "product"]
_ENDS = ["low_a", "low_b", "high_a", "high_b"]


def pair_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``metric_a, metric_b, n, correlation`` of every two of the numeric columns, in name order.

    Null and NaN are missing. ``n`` counts the rows with both values. The correlation is null if
    either column has fewer than two different values in them.
    """
    names = sorted(columns)
    values = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None)).alias(c) for c in names])
    means = values.agg(*[F.avg(c).alias(c) for c in names]).first()
    center = np.array([means[c] or 0.0 for c in names])
    one, other = np.triu_indices(len(names), 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = (len(names), len(names))
        n, sums, squares, products = (np.zeros(size) for _ in range(4))
        low, high = np.full(size, np.inf), np.full(size, -np.inf)
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]) - center
            there = ~np.isnan(x)
            filled, mask = np.where(there, x, 0.0), there.astype(float)
            # Row i, column j: what column i adds in the rows where column j is present.
            n += mask.T @ mask
            sums += filled.T @ mask
            squares += (filled * filled).T @ mask
            products += filled.T @ filled
            for j in range(len(names)):
                rows = there[:, j]
                low[:, j] = np.minimum(low[:, j], np.where(there[rows], x[rows], np.inf).min(axis=0, initial=np.inf))
                high[:, j] = np.maximum(high[:, j], np.where(there[rows], x[rows], -np.inf).max(axis=0, initial=-np.inf))
        found = [n[one, other], sums[one, other], sums[other, one], squares[one, other], squares[other, one], products[one, other],
                 low[one, other], low[other, one], high[one, other], high[other, one]]
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), *map(pa.array, found)], ["a", "b", *_SUMS, *_ENDS])

    schema = "a long, b long, " + ", ".join(f"{c} double" for c in _SUMS + _ENDS)
    merged = values.mapInArrow(add_up, schema).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in _SUMS], *[(F.min if c.startswith("low") else F.max)(c).alias(c) for c in _ENDS])
    spread = lambda side: F.col(f"square_{side}") - F.col(f"sum_{side}") * F.col(f"sum_{side}") / F.col("n")
    shared = F.col("product") - F.col("sum_a") * F.col("sum_b") / F.col("n")
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    pairs = df.sparkSession.createDataFrame([(int(i), int(j), names[i], names[j]) for i, j in zip(one, other)],
                                            "a long, b long, metric_a string, metric_b string")
    correlation = F.when(varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), shared / F.sqrt(spread("a") * spread("b")))))
    return pairs.join(merged, ["a", "b"], "left").select(
        "metric_a", "metric_b", F.coalesce(F.col("n").cast("long"), F.lit(0)).alias("n"), correlation.alias("correlation"))
