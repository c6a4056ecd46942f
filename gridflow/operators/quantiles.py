"""Exact order statistics without gathering a group into one task.

``exact_median`` finds, per group, the values at the middle ranks and averages
them (linear interpolation for an even count). Spark's own ``median`` keeps a
map of every distinct value of the group in the task that finishes the
aggregate, which is unbounded for a high-cardinality column over a whole table.
Here instead:

1. values are reduced to ``(group, value, count)`` with map-side combining;
2. those rows are range-partitioned on ``(group, value)`` and checkpointed, so
   each partition holds a bounded, ordered slice and partition ids are stable;
3. per-partition counts (a table of partitions x groups) give each slice its
   starting rank;
4. a running count inside each slice (a window bounded by the slice) locates
   the rows holding the wanted ranks.

The per-slice count table (partitions x groups rows) and the per-group target
ranks are joined back by broadcast only under ``BROADCAST_ROWS``: a caller that
knows how many groups there can be passes ``max_groups`` and the bound is
checked without a job; otherwise the tables are counted first. Past the limit
they are joined with a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.session import ensure_checkpoint_dir

_PID = "__pid"

# Largest small table (rows) joined by broadcast; a row here is a few numbers.
BROADCAST_ROWS = 2_000_000


def _sized_join(big: DataFrame, small: DataFrame, on: Sequence[str],
                bound: int | None = None) -> DataFrame:
    """Inner join that broadcasts ``small`` only when its size is known to be under the limit.

    ``bound`` is a proven upper bound on the rows of ``small``. Without one,
    ``small`` is checkpointed and counted, so the count and the join read the
    same rows and the count costs one pass over an already small table.
    """
    if bound is None:
        small = small.checkpoint(eager=True)
        bound = small.count()
    side = F.broadcast(small) if bound <= BROADCAST_ROWS else small
    return big.join(side, list(on), "inner")


def ranked_slices(values: DataFrame, groups: Sequence[str], value: str,
                  partitions: int | None = None, max_groups: int | None = None) -> DataFrame:
    """``(pid, groups, value, cnt, cum)`` with ``cum`` the 1-based rank of the value's last copy."""
    spark = values.sparkSession
    ensure_checkpoint_dir(spark)
    counts = values.where(F.col(value).isNotNull()) \
        .groupBy(*groups, value).agg(F.count(F.lit(1)).alias("cnt"))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counts.repartitionByRange(n_parts, *groups, value) \
        .withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy(_PID, *groups).agg(F.sum("cnt").alias("__slice"))
    before = Window.partitionBy(*groups).orderBy(_PID) \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__slice").over(before), F.lit(0))) \
        .select(_PID, *groups, "__offset")
    running = Window.partitionBy(_PID, *groups).orderBy(value) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bound = None if max_groups is None else n_parts * max_groups
    return _sized_join(ranged, offsets, [_PID, *groups], bound) \
        .withColumn("cum", F.col("__offset") + F.sum("cnt").over(running)) \
        .drop("__offset")


def exact_median(values: DataFrame, groups: Sequence[str], value: str,
                 partitions: int | None = None, max_groups: int | None = None) -> DataFrame:
    """Per group: the interpolated median of ``value`` (NULLs skipped); groups with no value are absent.

    ``max_groups``, when given, must bound the number of groups in ``values``.
    """
    return median_of_slices(ranked_slices(values, groups, value, partitions, max_groups), groups, value, max_groups)


def median_of_slices(slices: DataFrame, groups: Sequence[str], value: str, max_groups: int | None = None) -> DataFrame:
    """``exact_median`` from what ``ranked_slices`` returned, which can serve other statistics too."""
    totals = slices.groupBy(*groups).agg(F.max("cum").alias("__n"))
    lo_rank = F.floor((F.col("__n") - 1) / 2) + 1
    hi_rank = F.ceil((F.col("__n") - 1) / 2) + 1
    targets = totals.select(*groups, lo_rank.alias("__lo"), hi_rank.alias("__hi"))
    hit = _sized_join(slices, targets, groups, max_groups)
    start = F.col("cum") - F.col("cnt")
    covers_lo = (start < F.col("__lo")) & (F.col("__lo") <= F.col("cum"))
    covers_hi = (start < F.col("__hi")) & (F.col("__hi") <= F.col("cum"))
    picked = hit.where(covers_lo | covers_hi).groupBy(*groups).agg(
        F.max(F.when(covers_lo, F.col(value).cast("double"))).alias("__v_lo"),
        F.max(F.when(covers_hi, F.col(value).cast("double"))).alias("__v_hi"))
    return picked.select(*groups, ((F.col("__v_lo") + F.col("__v_hi")) / 2).alias("median"))
