"""Stored weeks that late deliveries have outdated, and their reload.

Each week is refreshed once, on the Tuesday after its last game. Box scores, snap counts and roster
statuses keep arriving after that: corrections, and players that were missing. ``reload_stale_weeks``
compares what is stored with what all deliveries say today, lists the weeks with differences and
loads these weeks again. Weeks without any stay as they are, and nothing is deleted.

Deliveries are compared by key in grouped passes; only one row for each stale week and feed is small
enough to matter to the driver, and none is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import strict_iso_date
from gridflow.operators.dedupe import keep_latest
from gridflow.plans.feeds import FEEDS, build_feed, output_columns, visible
from gridflow.session import ensure_checkpoint_dir
from gridflow.sources.raw import read_raw
from gridflow.sources.store import conform, read_table, upsert

WEEKLY_FEEDS = ("player_game_box_scores", "player_game_snap_counts", "player_week_roster_status")
PERIOD = ["season", "week"]


def refresh_times(schedules: DataFrame) -> DataFrame:
    """``season, week, refreshed_at``: ten o'clock on the first Tuesday after the week's last game."""
    last = schedules.groupBy(*PERIOD).agg(F.max(strict_iso_date("gameday")).alias("last")).where("last is not null")
    return last.select(*PERIOD, F.expr("cast(next_day(last, 'TUE') as timestamp_ntz) + interval 10 hours").alias("refreshed_at"))


def weekly_deliveries(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A feed's rows of all deliveries, with ``__refreshed_at``; rows of weeks without a refresh are left out."""
    times = refresh_times(read_raw(spark, root, "schedules")).withColumnRenamed("refreshed_at", "__refreshed_at")
    return build_feed(spark, root, name).join(times, PERIOD)


def latest_deliveries(rows: DataFrame, name: str) -> DataFrame:
    """The newest whole row of each key."""
    return keep_latest(rows, FEEDS[name].key, FEEDS[name].dedupe_order())


def _values(name: str) -> list[str]:
    return [c for c in output_columns(name) if c != "loaded_at"]


def unsettled_keys(rows: DataFrame, name: str) -> DataFrame:
    """Keys whose newest delivery, now or at the refresh, holds different rows, so that any may be kept.

    A key's newest rows differ if the greatest and the smallest hash among them do. The smallest is
    found as the greatest complement, so that both are plain maxima.
    """
    feed, values = FEEDS[name], _values(name)
    arrived = F.col(feed.order[0])
    content = F.xxhash64(*values, *[F.col(c).isNull() for c in values])
    known = arrived <= F.col("__refreshed_at")
    ends = {"now": (F.lit(True), content), "now_low": (F.lit(True), F.bitwise_not(content)),
            "then": (known, content), "then_low": (known, F.bitwise_not(content))}
    newest = rows.groupBy(*feed.key).agg(
        *[F.max(F.when(counts, F.struct(arrived.alias("at"), value.alias("hash")))).alias(end) for end, (counts, value) in ends.items()])
    differ = lambda end: F.coalesce(F.col(f"{end}.hash") != F.bitwise_not(F.col(f"{end}_low.hash")), F.lit(False))
    return newest.where(differ("now") | differ("then")).select(*feed.key)


def stale_weeks(rows: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """``feed, season, week, refreshed_at, new_keys, changed_keys`` of the weeks with stale keys.

    A key is stale if its newest delivery is not stored, or is stored with another value in any column
    but the delivery's time. Keys for which more than one row may be kept don't count.
    """
    feed, values = FEEDS[name], _values(name)
    latest = conform(visible(latest_deliveries(rows, name)).select(*values), feed.table)
    old = stored.select(*feed.key, F.struct(*values).alias("stored"))
    changed = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"stored.{c}")) for c in values])
    new = F.col("stored").isNull()
    stale = latest.join(old, list(feed.key), "left").where(new | changed).join(unsettled_keys(rows, name), list(feed.key), "left_anti")
    counts = stale.groupBy(*PERIOD).agg(F.count_if(new).alias("new_keys"), F.count_if(~new).alias("changed_keys"))
    times = rows.select(*PERIOD, F.col("__refreshed_at").alias("refreshed_at")).distinct()
    return counts.join(times, PERIOD).select(F.lit(name).alias("feed"), *PERIOD, "refreshed_at", "new_keys", "changed_keys")


def reload_stale_weeks(spark: SparkSession, root: str, warehouse: str, feeds: Sequence[str] = WEEKLY_FEEDS) -> DataFrame:
    """List the stale weeks of the stored ``feeds`` and load them again; the list as it was before."""
    ensure_checkpoint_dir(spark)
    reports = []
    for name in feeds:
        feed = FEEDS[name]
        rows = weekly_deliveries(spark, root, name)
        stale = stale_weeks(rows, read_table(spark, warehouse, feed.table), name).checkpoint()
        # A key keeps its newest row over all weeks, so weeks are chosen after that row is.
        fresh = latest_deliveries(rows, name).join(stale.select(*PERIOD), PERIOD, "left_semi")
        upsert(spark, warehouse, feed.table, visible(fresh).select(*output_columns(name)), feed.key, feed.sort)
        reports.append(stale)
    return reduce(DataFrame.unionAll, reports)
