"""Who plays: weekly depth charts from recent snaps, and how work shifts when a teammate is out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.plans.feeds import PLAYER_GAME_BOX_SCORES_SQL, PLAYER_GAME_SNAP_COUNTS_SQL, feed_output
from gridflow.plans.player_features import gsis_ids
from gridflow.sources.raw import read_raw

RECENT_WEEKS = 4


def depth_chart(rosters: DataFrame, snaps: DataFrame, ids: DataFrame, weeks: int = RECENT_WEEKS) -> DataFrame:
    """Rank a team's active players at each position by their snaps in the weeks before.

    Each week's snaps are handed on to the weeks that may look back on them, so that a plain
    join finds them and a week's own snaps never count. Players with equal snaps share a rank.
    """
    count = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    recent = snaps.join(ids, "pfr_player_id").select(
        "gsis_id", "season", F.explode(F.sequence(F.col("week") + 1, F.col("week") + weeks)).alias("week"),
        (count("offense_snaps") + count("defense_snaps")).alias("snaps")).groupBy("gsis_id", "season", "week").agg(F.sum("snaps").alias("recent_snaps"))
    active = rosters.where("ros_status = 'ACT' and week is not null") \
        .select("gsis_id", "season", "week", F.col("team").alias("dc_team"), F.col("ros_position").alias("dc_pos_abb"))
    ranked = Window.partitionBy("season", "week", "dc_team", "dc_pos_abb").orderBy(F.desc("recent_snaps"))
    return active.join(recent, ["gsis_id", "season", "week"], "left").withColumn("recent_snaps", count("recent_snaps")) \
        .select("gsis_id", "season", "week", "dc_team", "dc_pos_abb", F.rank().over(ranked).cast("long").alias("dc_pos_rank"), "recent_snaps")


def weekly_depth_chart(spark: SparkSession, root: str) -> DataFrame:
    return depth_chart(feed_output(spark, root, "player_week_roster_status", ["team", "ros_position", "ros_status"]),
                       feed_output(spark, root, "player_game_snap_counts", ["season", "week", "offense_snaps", "defense_snaps"]),
                       gsis_ids(read_raw(spark, root, "player_ids")))


def usage_shifts(box: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each player's mean carries and targets in a team's games with and without a given teammate.

    Only players with a carry or target for the team in the season take part. Teammates meet
    within a game, so pairs are as many as a game's players allow; games without the teammate
    are all the others.
    """
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    team = ["season", "team"]
    rows = box.join(schedules.select("game_id", "season"), "game_id") \
        .select(*team, "game_id", "gsis_id", (number("carries") + number("targets")).alias("work"))
    totals = rows.groupBy(*team, "gsis_id").agg(F.count("*").alias("games"), F.sum("work").alias("work")).where("work > 0")
    rows = rows.join(totals.select(*team, "gsis_id"), [*team, "gsis_id"], "left_semi")
    together = rows.select(*team, "game_id", F.col("gsis_id").alias("missing_id")).join(rows, [*team, "game_id"]).where("missing_id <> gsis_id") \
        .groupBy(*team, "missing_id", "gsis_id").agg(F.count("*").alias("games_with"), F.sum("work").alias("work_with"))
    apart = F.col("games") - F.col("games_with")
    means = together.join(totals, [*team, "gsis_id"]).where(apart > 0).select(
        *team, "missing_id", "gsis_id", "games_with", apart.alias("games_without"), (F.col("work_with") / F.col("games_with")).alias("opportunities_with"),
        ((F.col("work") - F.col("work_with")) / apart).alias("opportunities_without"))
    return means.withColumn("change", F.col("opportunities_without") - F.col("opportunities_with"))


def usage_without_teammate(spark: SparkSession, root: str) -> DataFrame:
    return usage_shifts(feed_output(spark, root, "player_game_box_scores", ["team", "carries", "targets"]), read_raw(spark, root, "schedules"))


WEEKLY_DEPTH_CHART_SQL = rf"""
WITH clean AS (
  SELECT * REPLACE (regexp_replace(gsis_id, '^[\s\pZ\x{{85}}\x{{1C}}-\x{{1F}}]+|[\s\pZ\x{{85}}\x{{1C}}-\x{{1F}}]+$', '', 'g') AS gsis_id) FROM roster_weeks),
r AS (
  SELECT *, row_number() OVER (PARTITION BY gsis_id, season, week ORDER BY loaded_at DESC) AS rn FROM clean
  WHERE starts_with(gsis_id, '00-') AND week IS NOT NULL),
ids AS (
  SELECT DISTINCT pfr_id AS pfr_player_id, gsis_id FROM (
    SELECT *, rank() OVER (PARTITION BY pfr_id ORDER BY db_season DESC NULLS LAST) AS n
    FROM player_ids WHERE pfr_id IS NOT NULL AND gsis_id IS NOT NULL) WHERE n = 1),
s AS (
  SELECT gsis_id, season, week, coalesce(offense_snaps, 0) + coalesce(defense_snaps, 0) AS snaps
  FROM ({PLAYER_GAME_SNAP_COUNTS_SQL}) JOIN ids USING (pfr_player_id)),
c AS (
  SELECT gsis_id, season, week, team AS dc_team, position AS dc_pos_abb, coalesce((
    SELECT sum(snaps) FROM s WHERE s.gsis_id = r.gsis_id AND s.season = r.season AND s.week BETWEEN r.week - 4 AND r.week - 1), 0) AS recent_snaps
  FROM r WHERE rn = 1 AND status = 'ACT')
SELECT *, rank() OVER (PARTITION BY season, week, dc_team, dc_pos_abb ORDER BY recent_snaps DESC) AS dc_pos_rank FROM c
"""

USAGE_WITHOUT_TEAMMATE_SQL = f"""
WITH b AS (
  SELECT s.season, b.team, b.game_id, b.gsis_id, coalesce(carries, 0) + coalesce(targets, 0) AS work
  FROM ({PLAYER_GAME_BOX_SCORES_SQL}) b JOIN schedules s ON b.game_id = s.game_id),
p AS (SELECT season, team, gsis_id FROM b GROUP BY ALL HAVING sum(work) > 0),
g AS (
  SELECT b.*, m.gsis_id AS missing_id,
    EXISTS (SELECT 1 FROM b x WHERE x.season = b.season AND x.team = b.team AND x.game_id = b.game_id AND x.gsis_id = m.gsis_id) AS there
  FROM b JOIN p USING (season, team, gsis_id) JOIN p m ON m.season = b.season AND m.team = b.team AND m.gsis_id <> b.gsis_id)
SELECT season, team, missing_id, gsis_id, count(*) FILTER (WHERE there) AS games_with, count(*) FILTER (WHERE NOT there) AS games_without,
  avg(work) FILTER (WHERE there) AS opportunities_with, avg(work) FILTER (WHERE NOT there) AS opportunities_without,
  avg(work) FILTER (WHERE NOT there) - avg(work) FILTER (WHERE there) AS change
FROM g GROUP BY ALL HAVING count(*) FILTER (WHERE there) > 0 AND count(*) FILTER (WHERE NOT there) > 0
"""
