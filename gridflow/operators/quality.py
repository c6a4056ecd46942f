"""The quality gate: required columns, null keys, duplicate keys and value ranges.

The gate is a few aggregations whose results are report-sized, so only a handful
of numbers reach the Spark driver whatever the table size:

* required columns are checked against the schema (no job);
* null counts of required columns and the duplicate-key surplus come from one
  grouped aggregation (partial aggregation on the key, then a global sum);
* range checks count the rows a dedupe keeps, in that same aggregation.

Errors (missing columns, null keys) fail the feed; duplicates and range
violations are warnings and rows are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.functions.exprs import is_missing, row_fingerprint

FINDING_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("severity", T.StringType()),
])


@dataclass(frozen=True)
class Finding:
    feed: str
    check: str
    column: str | None
    n: int | None
    severity: str


class GateError(ValueError):
    """Raised when a feed fails its gate; carries every error finding."""

    def __init__(self, feed: str, findings: Sequence[Finding]):
        self.feed = feed
        self.findings = list(findings)
        detail = "; ".join(f"{f.check} {f.column} ({f.n})" for f in self.findings)
        super().__init__(f"[{feed}] validation failed: {detail}")


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required columns absent from the schema (exact, case-sensitive names)."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def key_and_null_stats(df: DataFrame, key: Sequence[str], required: Sequence[str],
                       ranges: Sequence[tuple[str, float, float]] = (),
                       order: Sequence[str] = ()) -> Row:
    """One pass: rows, surplus duplicate keys, repeated keys, nulls per required column.

    Grouping on the key pre-aggregates on the map side, so a key holding a large
    share of the rows costs one partial row per partition, not one row per copy.
    NaN counts as null in float columns; NULL key parts compare equal.

    With ``ranges`` the same pass also counts range violations among the rows a
    dedupe keeps: per key, ``max_by`` takes the violation flags of the row that
    ranks first under ``order`` (each descending, nulls last) and then the row
    hash, which is exactly the row ``keep_latest`` keeps. Rules on absent columns
    come back as None.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    null_cols = [c for c in required if c in types]
    checked = [(c, lo, hi) for c, lo, hi in ranges if c in types]
    extra = []
    if checked:
        flags = F.struct(*[_out_of_range(F.col(c), lo, hi).alias(f"r{i}")
                           for i, (c, lo, hi) in enumerate(checked)])
        rank = F.struct(*[F.col(c) for c in order], row_fingerprint(df.columns))
        extra.append(F.max_by(flags, rank).alias("__kept"))
    per_key = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(is_missing(c, types[c])).alias(f"__null_{i}") for i, c in enumerate(null_cols)],
        *extra,
    )
    stats = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("surplus"),
        F.count_if(F.col("__n") > 1).cast("long").alias("keys_repeated"),
        *[F.coalesce(F.sum(f"__null_{i}"), F.lit(0)).cast("long").alias(f"null_{i}")
          for i in range(len(null_cols))],
        *[F.count_if(F.col(f"__kept.r{i}")).alias(f"range_{i}") for i in range(len(checked))],
    ).first()
    nulls = {c: int(stats[f"null_{i}"]) for i, c in enumerate(null_cols)}
    outcome: dict[str, int | None] = {c: None for c, _, _ in ranges if c not in types}
    for i, (c, _, _) in enumerate(checked):
        outcome[c] = int(stats[f"range_{i}"])
    return Row(rows=int(stats["rows"]), surplus=int(stats["surplus"]),
               keys_repeated=int(stats["keys_repeated"]), nulls=nulls, ranges=outcome)


def range_violations(df: DataFrame, rules: Sequence[tuple[str, float, float]]) -> dict[str, int | None]:
    """Values outside inclusive bounds per rule; None for rules whose column is absent.

    NULL and NaN pass. One ``agg`` for all rules.
    """
    present = set(df.columns)
    checked = [(c, lo, hi) for c, lo, hi in rules if c in present]
    out: dict[str, int | None] = {c: None for c, _, _ in rules if c not in present}
    if checked:
        exprs = []
        for i, (c, lo, hi) in enumerate(checked):
            exprs.append(F.count_if(_out_of_range(F.col(c), lo, hi)).alias(f"r{i}"))
        row = df.agg(*exprs).first()
        for i, (c, _, _) in enumerate(checked):
            out[c] = int(row[f"r{i}"])
    return out


def _out_of_range(v: Column, lo: float, hi: float) -> Column:
    """True for a present value outside ``[lo, hi]``; NULL and NaN pass."""
    return v.isNotNull() & ~F.isnan(v.cast("double")) & ((v < F.lit(lo)) | (v > F.lit(hi)))


def findings_frame(spark: SparkSession, findings: Sequence[Finding]) -> DataFrame:
    return spark.createDataFrame([(f.feed, f.check, f.column, f.n, f.severity) for f in findings],
                                 FINDING_SCHEMA)
