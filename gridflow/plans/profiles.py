"""Profiles of the raw tables and of the built feeds, and the sample/summary exports.

Raw-table profiles run over whole tables, one report row per column. Feed
profiles run over each feed's output as built, before the gate and dedupe, so
they show what the gate will see. Results are report-sized DataFrames; the
per-table pieces are unioned, never collected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.operators.dedupe import surplus_counts
from gridflow.operators.profile import (
    NUMERIC_TYPES, approx_distinct, approx_quantiles, distinct_counts_of, null_band, null_fractions,
    null_rates, numeric_columns, numeric_ranges, numeric_values, present_value, summarize,
    top_values_of, type_label, typed_value_counts,
)
from gridflow.plans.feeds import FEED_ORDER, FEEDS, check_feed_names, unvalidated_output
from gridflow.session import fresh_dir, list_dir
from gridflow.sources.raw import RAW_TABLES, read_raw
from gridflow.sources.sinks import read_csv_sample, write_csv, write_csv_sample
from gridflow.sources.store import DECLARED_DDL, TABLE_KEYS, create_tables, declared_schema


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _per_raw_table(spark: SparkSession, root: str,
                   fn: Callable[[str, DataFrame], DataFrame]) -> DataFrame:
    return _union([fn(t, read_raw(spark, root, t)) for t in RAW_TABLES])


# ---------------------------------------------------------------------------
# Raw-table profiles
# ---------------------------------------------------------------------------


def column_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return _per_raw_table(spark, root, null_rates)


def null_heavy_columns(spark: SparkSession, root: str) -> DataFrame:
    return _per_raw_table(spark, root, null_fractions).where(F.col("null_fraction") > 0.5)


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {t: read_raw(spark, root, t) for t in RAW_TABLES}


def column_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct counts of every raw column: all tables unpivoted and counted at once."""
    return distinct_counts_of(_raw_tables(spark, root))


def numeric_column_ranges(spark: SparkSession, root: str) -> DataFrame:
    return _per_raw_table(spark, root, numeric_ranges)


def numeric_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Moments per table in one pass each; medians for all tables in one ranked selection."""
    tables = _raw_tables(spark, root)
    # Every value belongs to one numeric column; the schemas bound the groups.
    n_columns = sum(1 for df in tables.values() for f in df.schema.fields
                    if isinstance(f.dataType, NUMERIC_TYPES))
    return summarize(_union([numeric_columns(t, df) for t, df in tables.items()]),
                     _union([numeric_values(t, df) for t, df in tables.items()]), n_columns)


def top_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value of every raw text column: all tables counted at once."""
    return top_values_of(_raw_tables(spark, root))


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    return _per_raw_table(spark, root, approx_distinct)


# The numeric play metrics, in table order.
PLAY_METRICS = ["yardline_100", "air_yards", "yards_after_catch", "epa", "qb_epa", "air_epa",
                "yac_epa", "cp", "cpoe", "xyac_epa", "xpass", "pass_oe", "xyac_mean_yardage"]


def approx_play_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """10th/50th/90th percentiles of each play metric per season (rank error under n/10000)."""
    plays = read_raw(spark, root, "plays")
    return approx_quantiles(plays, ["season"], PLAY_METRICS)


# Raw tables with both a season and a week column.
PERIOD_TABLES = ["schedules", "plays", "player_games", "team_games", "snaps", "roster_weeks",
                 "ngs_weekly", "pfr_weekly"]


def feed_latest_week(spark: SparkSession, root: str) -> DataFrame:
    """The latest (season, week) of each raw table and its row count."""
    periods = _union([
        read_raw(spark, root, t).where(F.col("season").isNotNull() & F.col("week").isNotNull())
        .groupBy("season", "week").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "season", "week", "rows")
        for t in PERIOD_TABLES])
    latest = periods.groupBy("table_name").agg(
        F.max(F.struct("season", "week", "rows")).alias("top"))
    names = spark.createDataFrame([(t,) for t in PERIOD_TABLES], "table_name string")
    return names.join(latest, "table_name", "left").select(
        "table_name", F.col("top.season").alias("latest_season"),
        F.col("top.week").alias("latest_week"),
        F.coalesce(F.col("top.rows"), F.lit(0)).cast("long").alias("rows"))


# ---------------------------------------------------------------------------
# Feed profiles
# ---------------------------------------------------------------------------

def built_once(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The unvalidated feed, written to the shared folder so that several passes build it once."""
    built, path = unvalidated_output(spark, root, name), fresh_dir(spark, f"profile-{name}")
    built.write.parquet(path)
    return spark.read.schema(built.schema).parquet(path)


OVERVIEW_SCHEMA = ("feed string, column_name string, is_key boolean, type_label string, "
                   "null_pct double, band string, distinct_values bigint, summary string")


def overview(feed: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One descriptive row per column: key marker, type label, nulls, distinct count, summary."""
    spark = df.sparkSession
    fields = list(df.schema.fields)
    meta = spark.createDataFrame(
        [(f.name, f.name in key, type_label(f.dataType), i) for i, f in enumerate(fields)],
        "column_name string, is_key boolean, type_label string, __pos int")
    nulls = null_fractions(feed, df).select("column_name", "null_fraction")
    counts = typed_value_counts(df)
    distinct = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.min_by(F.col("value"), F.struct((-F.col("cnt")).alias("k"), F.col("value")))
        .alias("top_value"))
    numeric = [f for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if numeric:
        row = df.agg(*[F.struct(F.min(present_value(f)).cast("string").alias("lo"),
                                F.max(present_value(f)).cast("string").alias("hi"))
                       .alias(f"c{i}") for i, f in enumerate(numeric)])
        ranges = row.select(F.inline(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{i}.lo").alias("lo"),
                     F.col(f"c{i}.hi").alias("hi")) for i, f in enumerate(numeric)])))
    else:
        ranges = spark.createDataFrame([], "column_name string, lo string, hi string")
    joined = meta.join(nulls, "column_name", "left").join(distinct, "column_name", "left") \
        .join(ranges, "column_name", "left")
    is_number = F.col("type_label").isin("int", "float")
    summary = F.when(is_number & F.col("lo").isNotNull(),
                     F.concat(F.col("lo"), F.lit(" .. "), F.col("hi"))) \
        .when(~is_number & F.col("top_value").isNotNull(), F.substring("top_value", 1, 40)) \
        .otherwise(F.lit("—"))
    return joined.orderBy("__pos").select(
        F.lit(feed).alias("feed"), "column_name", "is_key", "type_label",
        F.bround(F.col("null_fraction") * 100, 1).alias("null_pct"),
        null_band(F.col("null_fraction")).alias("band"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        summary.alias("summary"))


def column_overview(spark: SparkSession, root: str,
                    feeds: Sequence[str] | None = None) -> DataFrame:
    names = check_feed_names(feeds)
    return _union([overview(n, built_once(spark, root, n), FEEDS[n].key) for n in names])


HEALTH_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("cols", T.LongType()), T.StructField("dupes", T.LongType()),
    T.StructField("null_heavy_cols", T.LongType()), T.StructField("status", T.StringType()),
])


def health(feed: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
    """rows, cols, surplus keys (NULL parts equal), columns over half missing, status."""
    dup = surplus_counts(df, key).select("rows", F.col("surplus").alias("dupes"))
    heavy = null_fractions(feed, df).agg(
        F.count_if(F.col("null_fraction") > 0.5).cast("long").alias("null_heavy_cols"))
    return dup.crossJoin(heavy).select(
        F.lit(feed).alias("feed"), F.col("rows").cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("long").alias("cols"), "dupes", "null_heavy_cols",
        F.when(F.col("dupes") > 0, "DUPE_ERROR").otherwise("OK").alias("status"))


def table_health(spark: SparkSession, root: str, feeds: Sequence[str] | None = None) -> DataFrame:
    names = check_feed_names(feeds)
    return _union([health(n, built_once(spark, root, n), FEEDS[n].key) for n in names])


def feed_csv_samples(spark: SparkSession, root: str, out_dir: str | None = None,
                     feeds: Sequence[str] | None = None, size: int = 1000) -> DataFrame:
    """Write up to ``size`` rows of each unvalidated feed as CSV; report rows written."""
    names = check_feed_names(feeds)
    out_dir = out_dir or fresh_dir(spark, "samples")
    rows = []
    for n in names:
        written = write_csv_sample(unvalidated_output(spark, root, n), f"{out_dir}/{n}", size)
        rows.append((n, written))
    return spark.createDataFrame(rows, "feed string, rows_written bigint")


def csv_sample_readback(spark: SparkSession, root: str, sample_dir: str | None = None) -> DataFrame:
    """Write the feed samples (unless given a folder of them), read each back with
    inferred types, and report rows and the inferred type of every column.

    A feed without a sample has one row, null but for its name."""
    if sample_dir is None:
        sample_dir = fresh_dir(spark, "samples")
        feed_csv_samples(spark, root, sample_dir)
    rows = []
    found = list_dir(spark, sample_dir)
    for n in FEED_ORDER:
        if n not in found:
            rows.append((n, None, None, None, None))
    for n in found:
        df = read_csv_sample(spark, f"{sample_dir}/{n}")
        count = df.count()
        rows += [(n, count, i + 1, f.name, f.dataType.simpleString())
                 for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "feed string, rows bigint, position bigint, column_name string, inferred_type string")


def profile_feeds(spark: SparkSession, root: str, feeds: Sequence[str] | None = None,
                  size: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Build the chosen feeds without validation, write samples, profile, export the summary.

    A feed that cannot be built gets status LOAD_ERROR and the others continue.
    Nothing is written to the stored tables.
    """
    names = check_feed_names(feeds)
    out_dir = out_dir or fresh_dir(spark, "profile")
    parts = []
    for n in names:
        try:
            df = built_once(spark, root, n)
            write_csv_sample(df, f"{out_dir}/samples/{n}", size)
            parts.append(spark.createDataFrame(health(n, df, FEEDS[n].key).collect(), HEALTH_SCHEMA))
        except Exception:  # a feed that cannot be built is reported, not fatal
            parts.append(spark.createDataFrame([(n, None, None, None, None, "LOAD_ERROR")],
                                               HEALTH_SCHEMA))
    summary = _union(parts)
    write_csv(summary.coalesce(1), f"{out_dir}/summary")
    return summary


# ---------------------------------------------------------------------------
# Stored-table schemas
# ---------------------------------------------------------------------------


def typed_stored_tables(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Declared schema of the eleven stored tables, with key and filled markers.

    Creates the tables (empty, typed) if absent. ``filled`` is false for declared
    columns that no feed emits; the stored table holds those as NULL.
    """
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    create_tables(spark, warehouse)
    by_table = {FEEDS[n].table: n for n in FEED_ORDER}
    rows = []
    for table in DECLARED_DDL:
        emitted = set(unvalidated_output(spark, root, by_table[table]).columns)
        for f in declared_schema(table).fields:
            rows.append((table, f.name, f.dataType.simpleString(), f.name in TABLE_KEYS[table],
                         f.name in emitted))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, spark_type string, is_key boolean, "
              "filled boolean")
