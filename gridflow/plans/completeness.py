"""What the feeds still lack: games that a feed has not delivered, and players without a known id."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import strip_ws
from gridflow.plans.feeds import feed_output
from gridflow.sources.raw import read_raw

#: For each game-level table: its game, team and counted id, and the name of the count.
GAME_TABLES = {
    "player_games": ("game_id", "team", "player_id", "box_players"),
    "team_games": ("game_id", "team", "team", "team_rows"),
    "plays": ("game_id", "posteam", "play_id", "plays"),
    "participation": ("nflverse_game_id", "possession_team", "play_id", "on_field_plays"),
    "snaps": ("game_id", "team", "pfr_player_id", "snap_players"),
    "pfr_weekly": ("game_id", "team", "pfr_player_id", "advanced_players"),
}


def feed_coverage(schedules: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """For each scheduled game and team, the different ids that each table has, and the tables without any.

    All tables and the schedule meet in one grouping. What a game's team can have is bounded by
    the sport, and repeated deliveries collapse before they are shuffled.
    """
    parts = []
    for name, table in tables.items():
        game, team, counted, _ = GAME_TABLES[name]
        parts.append(table.select(F.col(game).alias("game_id"), F.col(team).alias("team"), F.lit(name).alias("table"),
                                  F.col(counted).cast("string").alias("id")))
    played = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    parts.append(schedules.select("game_id", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"),
                                  F.struct("season", "week", played.alias("played")).alias("game")))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = {name: F.size(F.collect_set(F.when(F.col("table") == name, F.col("id")))).cast("long").alias(GAME_TABLES[name][3]) for name in tables}
    found = rows.groupBy("game_id", "team").agg(F.first("game", ignorenulls=True).alias("game"), *counts.values()).where("game is not null")
    missing = F.array_compact(F.array(*[F.when(F.col(GAME_TABLES[name][3]) == 0, F.lit(name)) for name in sorted(tables)]))
    return found.select("game_id", "team", "game.*", *[GAME_TABLES[name][3] for name in tables], missing.alias("missing"))


def game_feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    return feed_coverage(read_raw(spark, root, "schedules"), {name: read_raw(spark, root, name) for name in GAME_TABLES})


def repair_candidates(snaps: DataFrame, pfr_weekly: DataFrame, bridge: DataFrame, players: DataFrame) -> DataFrame:
    """Players who may be behind each advanced-stats id that the bridge lacks, found by id and by name."""
    used = snaps.select("pfr_player_id", "game_id", F.col("player").alias("name")) \
        .unionByName(pfr_weekly.select("pfr_player_id", "game_id", F.col("pfr_player_name").alias("name"))) \
        .where("pfr_player_id is not null").join(bridge.select("pfr_player_id"), "pfr_player_id", "left_anti")
    plain = lambda c: F.nullif(F.lower(strip_ws(c)), F.lit(""))
    lost = used.groupBy("pfr_player_id").agg(F.count_distinct("game_id").alias("lost_games"))
    names = used.select("pfr_player_id", plain("name").alias("name")).distinct()
    known = players.select("gsis_id", "display_name", "pfr_id", plain("display_name").alias("name"))
    player = ["pfr_player_id", "gsis_id", "display_name"]
    by_id = lost.join(known, F.col("pfr_player_id") == F.col("pfr_id")).select(*player, F.lit("id").alias("evidence"))
    by_name = names.join(known, "name").select(*player, F.lit("name").alias("evidence"))
    # 'id' sorts before 'name', so a player found both ways counts as found by id.
    found = by_id.unionByName(by_name).groupBy(*player).agg(F.min("evidence").alias("evidence"))
    return lost.join(found, "pfr_player_id", "left").select(*player, "evidence", "lost_games")


def bridge_repair_candidates(spark: SparkSession, root: str) -> DataFrame:
    return repair_candidates(read_raw(spark, root, "snaps"), read_raw(spark, root, "pfr_weekly"),
                             feed_output(spark, root, "player_id_bridge", []), read_raw(spark, root, "players"))


GAME_FEED_COVERAGE_SQL = """
WITH s AS (
  SELECT game_id, home_team AS team, season, week, home_score IS NOT NULL AND away_score IS NOT NULL AS played FROM schedules
  UNION
  SELECT game_id, away_team, season, week, home_score IS NOT NULL AND away_score IS NOT NULL FROM schedules),
c AS (
  SELECT game_id, team, season, week, played,
    (SELECT count(DISTINCT player_id) FROM player_games x WHERE x.game_id = s.game_id AND x.team = s.team) AS box_players,
    (SELECT count(DISTINCT team) FROM team_games x WHERE x.game_id = s.game_id AND x.team = s.team) AS team_rows,
    (SELECT count(DISTINCT play_id) FROM plays x WHERE x.game_id = s.game_id AND x.posteam = s.team) AS plays,
    (SELECT count(DISTINCT play_id) FROM participation x WHERE x.nflverse_game_id = s.game_id AND x.possession_team = s.team) AS on_field_plays,
    (SELECT count(DISTINCT pfr_player_id) FROM snaps x WHERE x.game_id = s.game_id AND x.team = s.team) AS snap_players,
    (SELECT count(DISTINCT pfr_player_id) FROM pfr_weekly x WHERE x.game_id = s.game_id AND x.team = s.team) AS advanced_players
  FROM s)
SELECT *, list_filter([
  CASE WHEN on_field_plays = 0 THEN 'participation' END, CASE WHEN advanced_players = 0 THEN 'pfr_weekly' END,
  CASE WHEN box_players = 0 THEN 'player_games' END, CASE WHEN plays = 0 THEN 'plays' END,
  CASE WHEN snap_players = 0 THEN 'snaps' END, CASE WHEN team_rows = 0 THEN 'team_games' END], lambda x: x IS NOT NULL) AS missing
FROM c
"""

BRIDGE_REPAIR_CANDIDATES_SQL = """
WITH u AS (
  SELECT pfr_player_id, game_id, lower(trim(player, E' \\t\\n\\r')) AS name FROM snaps
  UNION SELECT pfr_player_id, game_id, lower(trim(pfr_player_name, E' \\t\\n\\r')) FROM pfr_weekly),
l AS (
  SELECT * FROM u WHERE pfr_player_id NOT IN (SELECT pfr_id FROM player_ids WHERE pfr_id IS NOT NULL AND gsis_id IS NOT NULL)),
g AS (SELECT pfr_player_id, count(DISTINCT game_id) AS lost_games FROM l GROUP BY 1),
c AS (
  SELECT DISTINCT l.pfr_player_id, p.gsis_id, p.display_name,
    CASE WHEN p.pfr_id IS NOT DISTINCT FROM l.pfr_player_id THEN 'id' ELSE 'name' END AS evidence
  FROM l JOIN players p ON p.pfr_id = l.pfr_player_id OR (l.name <> '' AND lower(trim(p.display_name, E' \\t\\n\\r')) = l.name))
SELECT pfr_player_id, gsis_id, display_name, evidence, lost_games FROM g LEFT JOIN c USING (pfr_player_id)
"""
