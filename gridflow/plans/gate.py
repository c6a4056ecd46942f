"""The per-feed quality gate and the reports built from it.

For one feed the gate runs, in order:

1. required raw columns present (schema only, no job);
2. nulls in the feed's required columns, counted before dedupe (errors);
3. surplus rows per key before dedupe (warning);
4. keep one row per key;
5. values outside each range rule, after dedupe (warnings; rows are kept).

Steps 2, 3 and 5 share one grouped aggregation whose result is a single row
(step 5 reads, per key, the row step 4 keeps); only counts reach the Spark
driver. A feed with an
error finding raises ``GateError`` before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.operators.dedupe import keep_latest
from gridflow.operators.quality import (
    Finding, GateError, findings_frame, key_and_null_stats, missing_columns, range_violations,
)
from gridflow.plans.feeds import FEED_ORDER, FEEDS, Feed, build_feed, raw_input, visible


# Feeds checked at once in the report over all feeds.
PARALLEL_FEEDS = 4


@dataclass
class GateResult:
    feed: str
    clean: DataFrame | None         # deduplicated rows (helper columns dropped)
    findings: list[Finding]
    rows_before: int | None = None
    built: DataFrame | None = None  # persisted pre-dedupe rows, if any; call release() when done
    rows_after: int | None = None   # rows after dedupe: distinct keys

    @property
    def passed(self) -> bool:
        return not any(f.severity == "error" for f in self.findings)

    def release(self) -> None:
        if self.built is not None:
            self.built.unpersist()


def required_gaps(raw: DataFrame, feed: Feed) -> list[str]:
    """Raw columns the feed reads that the raw table lacks."""
    return missing_columns(raw, feed.raw_required)


def run_gate(spark: SparkSession, root: str, name: str, seasons: Sequence[int] | None = None,
             raise_on_error: bool = True) -> GateResult:
    """Build one feed and pass it through the gate; returns the clean rows and findings."""
    feed = FEEDS[name]
    raw = raw_input(spark, root, feed, seasons)
    findings: list[Finding] = []
    gaps = required_gaps(raw, feed)
    if gaps:
        findings += [Finding(name, "missing_column", c, None, "error") for c in gaps]
        if raise_on_error:
            raise GateError(name, findings)
        return GateResult(name, None, findings)

    guard: dict[str, int] = {}
    if feed.period_guard is not None:
        # Periods must be present on every delivered row, not only on the rows
        # that survive the feed's own filters.
        guard = null_period_rows(feed.period_guard(raw))

    built = feed.build(raw)
    if feed.grouped:  # rows taken over one by one are read again sooner than kept
        built = built.persist(StorageLevel.MEMORY_AND_DISK)
    rules = [(r.column, r.lo, r.hi) for r in feed.ranges]
    stats = key_and_null_stats(built, feed.key, feed.required, rules, feed.order)
    missing_out = missing_columns(built, feed.required)
    findings += [Finding(name, "missing_column", c, None, "error") for c in missing_out]
    nulls = dict(stats.nulls)
    for column, n in guard.items():
        nulls[column] = max(n, nulls.get(column, 0))
    for column, n in nulls.items():
        if n:
            findings.append(Finding(name, "null_key", column, n, "error"))
    if stats.surplus:
        findings.append(Finding(name, "duplicate", None, stats.surplus, "warning"))
    for rule in feed.ranges:
        n = stats.ranges[rule.column]
        if n is None:
            findings.append(Finding(name, "range_skipped", rule.column, None, "warning"))
        elif n:
            findings.append(Finding(name, "range", rule.column, n, "warning"))
    if any(f.severity == "error" for f in findings):
        built.unpersist()
        if raise_on_error:
            raise GateError(name, [f for f in findings if f.severity == "error"])
        return GateResult(name, None, findings, stats.rows)

    clean = visible(keep_latest(built, feed.key, feed.dedupe_order()))
    return GateResult(name, clean, findings, stats.rows, built if feed.grouped else None, stats.rows - stats.surplus)


def null_period_rows(df: DataFrame) -> dict[str, int]:
    cols = [c for c in ("season", "week") if c in df.columns]
    if not cols:
        return {}
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


# ---------------------------------------------------------------------------
# Reports over every feed
# ---------------------------------------------------------------------------


def required_column_check(spark: SparkSession, root: str) -> DataFrame:
    """(feed, column) for every required raw column the raw table lacks; schemas only."""
    rows = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        raw = raw_input(spark, root, feed)
        rows += [(name, c) for c in required_gaps(raw, feed)]
    schema = "feed string, column string"
    return spark.createDataFrame(rows, schema)


def null_key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls in each feed's required columns before dedupe; any nonzero fails the feed."""
    rows = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        built = build_feed(spark, root, name)
        stats = key_and_null_stats(built, feed.key, feed.required)
        rows += [(name, c, n, n > 0) for c, n in stats.nulls.items()]
    return spark.createDataFrame(rows, "feed string, column string, null_rows bigint, fails boolean")


def duplicate_key_surplus(spark: SparkSession, root: str) -> DataFrame:
    """Rows minus distinct keys per feed (NULL key parts equal), and keys seen twice or more."""
    rows = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        built = build_feed(spark, root, name)
        stats = key_and_null_stats(built, feed.key, ())
        rows.append((name, ",".join(feed.key), stats.surplus, stats.keys_repeated))
    return spark.createDataFrame(
        rows, "feed string, key string, surplus bigint, keys_repeated bigint")


def range_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Each range rule applied to the feed's deduplicated rows; absent columns are skipped."""
    rows = []
    for name in FEED_ORDER:
        feed = FEEDS[name]
        if not feed.ranges:
            continue
        built = build_feed(spark, root, name)
        clean = visible(keep_latest(built, feed.key, feed.dedupe_order()))
        outcome = range_violations(clean, [(r.column, r.lo, r.hi) for r in feed.ranges])
        for r in feed.ranges:
            n = outcome[r.column]
            rows.append((name, r.column, float(r.lo), float(r.hi),
                         "skipped" if n is None else "checked", n))
    return spark.createDataFrame(
        rows, "feed string, column string, lo double, hi double, status string, violations bigint")


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Every finding of the gate over all feeds plus one verdict row per feed.

    Feeds are checked a few at a time from driver threads, so their Spark jobs
    share the cluster; findings keep the feed order.
    """
    def check(name: str) -> list[Finding]:
        result = run_gate(spark, root, name, raise_on_error=False)
        try:
            verdict = (Finding(name, "verdict", None, result.rows_after, "pass") if result.passed
                       else Finding(name, "verdict", None, None, "fail"))
            return result.findings + [verdict]
        finally:
            result.release()

    with ThreadPoolExecutor(max_workers=PARALLEL_FEEDS) as pool:
        findings = [f for per_feed in pool.map(check, FEED_ORDER) for f in per_feed]
    return findings_frame(spark, findings)


REPORT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])
