"""Load jobs: one feed, the backfill of many feeds, and the weekly refresh.

A feed load is: scan the raw table (pruned to the seasons asked for), build the
feed, pass it through the gate (which raises before any write on an error),
optionally slice it to one week, and upsert it by its key into its typed stored
table. Jobs run several feeds at once from driver threads (their Spark jobs
share the cluster), record each feed's outcome and carry on after a failure;
the report is a small DataFrame.

Upserts write new versions of the seasons they touch and never delete, so
rerunning a job after a stop converges to the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.plans.feeds import FEEDS, check_feed_names
from gridflow.plans.gate import REPORT_SCHEMA, run_gate
from gridflow.sources.store import create_tables, read_table, upsert


def load_feed(spark: SparkSession, root: str, warehouse: str, name: str,
              seasons: Sequence[int] | None = None, week: int | None = None) -> int:
    """Build, validate and upsert one feed; returns the number of rows upserted.

    With ``week`` set, only that week's rows are upserted (the gate still sees
    the whole season, so a null period anywhere in it fails the feed).
    """
    feed = FEEDS[name]
    result = run_gate(spark, root, name, seasons)
    try:
        rows = result.clean
        if week is not None and "week" in rows.columns:
            rows = rows.where(F.col("week") == int(week))
            n = rows.count()
        else:
            n = result.rows_after
        if n:
            upsert(spark, warehouse, feed.table, rows, feed.key, feed.sort)
        return n
    finally:
        result.release()


# Feeds loaded at once. Feeds are independent (each reads its own raw table and
# writes its own stored table), so their Spark jobs can share the cluster: one
# feed's small jobs fill the slots another leaves idle.
PARALLEL_FEEDS = 4


def _load_one(spark: SparkSession, root: str, warehouse: str, name: str, kwargs: dict) -> tuple:
    try:
        n = load_feed(spark, root, warehouse, name, **kwargs)
        return (name, "ok", n, None)
    except Exception as exc:  # one feed's failure must not stop the rest
        return (name, "failed", 0, f"{type(exc).__name__}: {exc}"[:2000])


def _run(spark: SparkSession, plan: list[tuple[str, dict]], root: str, warehouse: str,
         parallel: int = PARALLEL_FEEDS) -> DataFrame:
    """Load each planned feed, ``parallel`` at a time; one report row per feed, in plan order."""
    create_tables(spark, warehouse)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(lambda item: _load_one(spark, root, warehouse, *item), plan))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def backfill(spark: SparkSession, root: str, warehouse: str, feeds: Sequence[str] | None = None,
             seasons: Sequence[int] | None = None) -> DataFrame:
    """Load the chosen feeds (default all, dimensions first) for the chosen seasons.

    Unknown feed names fail before anything is loaded. Returns one row per feed:
    ``feed, status ('ok'|'failed'), rows, error``.
    """
    names = check_feed_names(feeds)
    return _run(spark, [(n, {"seasons": seasons}) for n in names], root, warehouse)


def weekly_refresh(spark: SparkSession, root: str, warehouse: str, season: int, week: int,
                   feeds: Sequence[str] | None = None) -> DataFrame:
    """Incremental load of one season and week.

    Week-scoped feeds (schedule, box scores, rosters, snaps) are built for the
    season and upsert only that week's rows; season-scoped feeds (tracking, play
    roles, formations) are rebuilt for the season; the dimensions and advanced
    stats are rebuilt in full. Stored rows of other weeks are untouched unless
    the feed reloads its whole season; nothing is deleted.
    """
    names = check_feed_names(feeds)
    plan = []
    for name in names:
        scope = FEEDS[name].refresh
        if scope == "week":
            plan.append((name, {"seasons": [season], "week": week}))
        elif scope == "season":
            plan.append((name, {"seasons": [season]}))
        else:
            plan.append((name, {}))
    return _run(spark, plan, root, warehouse)


def stored_feed(spark: SparkSession, warehouse: str, name: str, columns: Sequence[str]) -> DataFrame:
    """A feed's stored table read back with the feed's own columns."""
    return read_table(spark, warehouse, FEEDS[name].table).select(*columns)


# ---------------------------------------------------------------------------
# One stored feed at a time: load into a fresh warehouse and read it back
# ---------------------------------------------------------------------------


def load_and_read(spark: SparkSession, root: str, name: str, warehouse: str | None = None,
                  seasons: Sequence[int] | None = None) -> DataFrame:
    """Backfill one feed into ``warehouse`` (a fresh folder by default); return its stored rows.

    A failing gate raises here, before anything is written.
    """
    from gridflow.plans.feeds import output_columns
    from gridflow.session import fresh_dir

    warehouse = warehouse or fresh_dir(spark, "warehouse")
    create_tables(spark, warehouse, [FEEDS[name].table])
    load_feed(spark, root, warehouse, name, seasons)
    stored = stored_feed(spark, warehouse, name, output_columns(name))
    order = [F.col(c).asc_nulls_last() for c in FEEDS[name].sort]
    return stored.orderBy(*order) if order else stored


def team_game_schedule(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "team_game_schedule")


def player_game_box_scores(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_game_box_scores")


def team_game_box_scores(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "team_game_box_scores")


def player_game_play_roles(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_game_play_roles")


def player_game_formations(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_game_formations")


def player_game_snap_counts(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_game_snap_counts")


def player_week_roster_status(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_week_roster_status")


def player_week_tracking(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_week_tracking")


def player_game_advanced_stats(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_game_advanced_stats")


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_dimension")


def player_id_bridge(spark: SparkSession, root: str) -> DataFrame:
    return load_and_read(spark, root, "player_id_bridge")


def backfill_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Backfill every feed into a fresh warehouse; the per-feed report."""
    from gridflow.session import fresh_dir

    return backfill(spark, root, fresh_dir(spark, "warehouse"))


def latest_period(spark: SparkSession, root: str) -> tuple[int, int]:
    """The latest (season, week) delivered in the player box scores."""
    from gridflow.sources.raw import read_raw

    row = read_raw(spark, root, "player_games") \
        .where(F.col("season").isNotNull() & F.col("week").isNotNull()) \
        .agg(F.max(F.struct("season", "week")).alias("p")).first()["p"]
    return int(row["season"]), int(row["week"])


def weekly_refresh_latest(spark: SparkSession, root: str) -> DataFrame:
    """Backfill, then refresh the latest delivered week on top; the refresh report."""
    from gridflow.session import fresh_dir

    warehouse = fresh_dir(spark, "warehouse")
    season, week = latest_period(spark, root)
    backfill(spark, root, warehouse)
    return weekly_refresh(spark, root, warehouse, season, week)
