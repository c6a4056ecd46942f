"""Analytic marts over the feed outputs.

Each mart has a builder over DataFrames (testable on hand-made rows) and a
``(spark, root)`` function that wires it to the raw tables under ``root``. The
feed outputs they read are composed lazily (``feed_output``), so each mart is a
single Spark plan from the raw scans to the result: Catalyst prunes the columns
the mart does not use all the way down to the Parquet readers.

Scale notes, shared by the marts:

* groupings are on player/team/game keys and pre-aggregate map-side, so a hot
  key (a passer on a tenth of all plays) costs one partial row per partition;
* dimension joins (bridge, schedule) are plain equi-joins; adaptive execution
  turns them into broadcast joins only when the measured side is under the
  broadcast threshold, and keeps a shuffled join otherwise;
* windows partition by player-season or team-season, never by season alone,
  except the top-ten leaders whose ``row_number`` filter is planned as a
  per-partition group limit before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.functions.exprs import null_if_nan, season_from_game_id, strict_iso_date, strip_ws
from gridflow.plans.feeds import (
    PLAYER_GAME_BOX_SCORES_SQL, PLAYER_GAME_PLAY_ROLES_SQL, PLAYER_GAME_SNAP_COUNTS_SQL,
    PLAYER_ID_BRIDGE_SQL, TEAM_GAME_SCHEDULE_SQL, feed_output,
)
from gridflow.sources.raw import read_raw


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("long").alias(c)


# ---------------------------------------------------------------------------
# Box-score marts
# ---------------------------------------------------------------------------

SEASON_TOTAL_COUNTS = ["completions", "attempts", "passing_yards", "passing_tds", "carries",
                       "rushing_yards", "targets", "receptions", "receiving_yards", "total_tds"]


def season_totals(box: DataFrame) -> DataFrame:
    """Games and summed counts per player, season and season type (all-null sums stay null)."""
    return box.groupBy("gsis_id", "season", "season_type").agg(
        F.count(F.lit(1)).alias("games"), *[_sum_long(c) for c in SEASON_TOTAL_COUNTS])


def player_season_totals(spark: SparkSession, root: str) -> DataFrame:
    return season_totals(
        feed_output(spark, root, "player_game_box_scores", ["season", "season_type", *SEASON_TOTAL_COUNTS]))


def team_changes(box: DataFrame) -> DataFrame:
    """Player-seasons with more than one distinct team, with the week span."""
    agg = box.groupBy("gsis_id", "season").agg(
        F.sort_array(F.collect_set("team")).alias("teams"),
        F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    return agg.where(F.size("teams") > 1)


def player_team_changes(spark: SparkSession, root: str) -> DataFrame:
    return team_changes(
        feed_output(spark, root, "player_game_box_scores", ["season", "week", "team"]))


FORM_GAMES = 4
FORM_COUNTS = ["passing_yards", "rushing_yards", "receiving_yards", "total_tds"]


def rolling_form(box: DataFrame, games: int = FORM_GAMES,
                 carry: Sequence[Column | str] = ()) -> DataFrame:
    """Per player-game: averages of the player's previous ``games`` games in the season.

    Games are ordered by week, then game id. Only earlier games count, so the
    features of a game never include the game itself (no leakage for models
    trained on them). ``form_games`` is how many earlier games fall in the
    window (0 to ``games``); an average over no present value is null. The
    window partitions by player and season, which bounds a partition at one
    player's season of games however large the table grows. ``carry`` adds
    columns or expressions of the game itself to each row.
    """
    prior = Window.partitionBy("gsis_id", "season").orderBy("week", "game_id") \
        .rowsBetween(-games, -1)
    return box.select(
        "gsis_id", "season", "week", "game_id", "team",
        F.count(F.lit(1)).over(prior).alias("form_games"),
        *[F.avg(c).over(prior).alias(f"form_{c}") for c in FORM_COUNTS], *carry)


def player_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return rolling_form(
        feed_output(spark, root, "player_game_box_scores", ["season", "week", "team", *FORM_COUNTS]))


# ---------------------------------------------------------------------------
# Play-role marts
# ---------------------------------------------------------------------------


def epa_leaders(roles: DataFrame, top: int = 10) -> DataFrame:
    """Top passers per season by summed pass EPA (ties by gsis_id)."""
    passers = roles.where(F.col("pbp_dropbacks").isNotNull()) \
        .withColumn("season", season_from_game_id("game_id"))
    per_season = passers.groupBy("season", "gsis_id").agg(
        F.sum("pbp_pass_epa_total").alias("pass_epa"),
        F.sum("pbp_dropbacks").alias("dropbacks"),
        F.count(F.lit(1)).alias("games"))
    w = Window.partitionBy("season").orderBy(F.col("pass_epa").desc_nulls_last(),
                                              F.col("gsis_id").asc())
    ranked = per_season.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", F.col("rank").cast("long").alias("rank"), "gsis_id",
                         "pass_epa", "dropbacks", "games")


def passer_epa_leaders(spark: SparkSession, root: str) -> DataFrame:
    return epa_leaders(
        feed_output(spark, root, "player_game_play_roles", ["pbp_dropbacks", "pbp_pass_epa_total"]))


def red_zone_shares(roles: DataFrame) -> DataFrame:
    """Each player's share of the team-season's red-zone carries plus targets."""
    per_player = roles.withColumn("season", season_from_game_id("game_id")) \
        .groupBy("team", "season", "gsis_id").agg(
            (F.coalesce(F.sum("pbp_rz_carries"), F.lit(0.0))
             + F.coalesce(F.sum("pbp_rz_targets"), F.lit(0.0))).alias("rz_opportunities"))
    w = Window.partitionBy("team", "season")
    with_total = per_player.withColumn("team_total", F.sum("rz_opportunities").over(w))
    return with_total.where(F.col("rz_opportunities") > 0).select(
        "team", "season", "gsis_id", "rz_opportunities", "team_total",
        F.when(F.col("team_total") != 0, F.col("rz_opportunities") / F.col("team_total"))
         .alias("share"))


def red_zone_usage_share(spark: SparkSession, root: str) -> DataFrame:
    return red_zone_shares(
        feed_output(spark, root, "player_game_play_roles", ["team", "pbp_rz_carries", "pbp_rz_targets"]))


def pressure_profile(roles: DataFrame, formations: DataFrame) -> DataFrame:
    """Per passer-season: games, pass EPA, dropbacks and per-game pressure/timing means."""
    passers = roles.where(F.col("pbp_dropbacks").isNotNull()).select(
        "gsis_id", "game_id", "pbp_pass_epa_total", "pbp_dropbacks")
    rates = formations.select("gsis_id", "game_id", "form_pressure_rate", "form_avg_time_to_throw")
    joined = passers.join(rates, ["gsis_id", "game_id"], "left") \
        .withColumn("season", season_from_game_id("game_id"))
    return joined.groupBy("gsis_id", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("pbp_pass_epa_total").alias("pass_epa"),
        F.sum("pbp_dropbacks").alias("dropbacks"),
        F.avg("form_pressure_rate").alias("pressure_rate"),
        F.avg("form_avg_time_to_throw").alias("avg_time_to_throw"))


def passer_pressure_profile(spark: SparkSession, root: str) -> DataFrame:
    return pressure_profile(
        feed_output(spark, root, "player_game_play_roles", ["pbp_dropbacks", "pbp_pass_epa_total"]),
        feed_output(spark, root, "player_game_formations", ["form_pressure_rate", "form_avg_time_to_throw"]))


# ---------------------------------------------------------------------------
# Schedule marts
# ---------------------------------------------------------------------------


def season_records(schedule: DataFrame) -> DataFrame:
    """Wins, losses, ties and points per team-season from team-perspective game rows."""
    played = schedule.where(F.col("team_score").isNotNull() & F.col("opp_score").isNotNull())
    ts, os_ = F.col("team_score"), F.col("opp_score")
    return played.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(ts > os_).alias("wins"),
        F.count_if(ts < os_).alias("losses"),
        F.count_if(ts == os_).alias("ties"),
        F.sum(ts).cast("long").alias("points_for"),
        F.sum(os_).cast("long").alias("points_against"),
        F.count_if(F.col("is_home") == 1).alias("home_games"))


def team_season_records(spark: SparkSession, root: str) -> DataFrame:
    return season_records(
        feed_output(spark, root, "team_game_schedule", ["season", "team_score", "opp_score", "is_home"]))


def spread_outcomes(schedules: DataFrame) -> DataFrame:
    """Covers, pushes and fails against the home-based spread per team-season."""
    games = schedules.select(
        "season", "home_team", "away_team",
        (F.col("home_score") - F.col("away_score")).alias("margin"),
        null_if_nan("spread_line").alias("spread_line"),
    ).where(F.col("margin").isNotNull() & F.col("spread_line").isNotNull())
    home_cover = F.col("margin") > F.col("spread_line")
    away_cover = F.col("margin") < F.col("spread_line")
    push = F.col("margin") == F.col("spread_line")
    sides = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), home_cover.alias("covered"), push.alias("push")),
        F.struct(F.col("away_team").alias("team"), away_cover.alias("covered"), push.alias("push")),
    )))
    agg = sides.groupBy("team", "season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("covered").alias("covers"),
        F.count_if("push").alias("pushes"))
    decided = F.col("games") - F.col("pushes")
    return agg.select(
        "team", "season", "games", "covers", "pushes",
        (F.col("games") - F.col("covers") - F.col("pushes")).alias("fails"),
        F.when(decided != 0, F.col("covers") / decided).alias("cover_rate"))


def spread_results(spark: SparkSession, root: str) -> DataFrame:
    return spread_outcomes(read_raw(spark, root, "schedules"))


def date_failures(schedules: DataFrame) -> DataFrame:
    """Games whose game-day text is not a valid YYYY-MM-DD calendar date."""
    return schedules.where(strict_iso_date("gameday").isNull()) \
        .select("game_id", "season", "week", "gameday")


def schedule_date_failures(spark: SparkSession, root: str) -> DataFrame:
    return date_failures(read_raw(spark, root, "schedules"))


# ---------------------------------------------------------------------------
# Participation marts
# ---------------------------------------------------------------------------


def formation_shares(participation: DataFrame, schedules: DataFrame) -> DataFrame:
    """Share of each offensive formation (exact text, null and empty kept) per team-season.

    Plays are counted per (game, team, formation) first, so the schedule join
    sees one row per game and formation instead of one per play.
    """
    per_game = participation.groupBy(
        F.col("nflverse_game_id").alias("game_id"),
        F.col("possession_team").alias("team"),
        F.col("offense_formation").alias("formation"),
    ).agg(F.count(F.lit(1)).alias("plays"))
    games = schedules.select("game_id", "season")
    with_season = per_game.join(games, "game_id", "inner")
    per_season = with_season.groupBy("team", "season", "formation").agg(
        F.sum("plays").cast("long").alias("plays"))
    w = Window.partitionBy("team", "season")
    return per_season.withColumn("share", F.col("plays") / F.sum("plays").over(w)) \
        .select("team", "season", "formation", "plays", "share")


def formation_tendencies(spark: SparkSession, root: str) -> DataFrame:
    return formation_shares(read_raw(spark, root, "participation"),
                            read_raw(spark, root, "schedules"))


def on_field_rows(participation: DataFrame) -> DataFrame:
    """One row per listed on-field token with its place, cleaned id and validity."""
    listed = participation.where(F.col("offense_players").isNotNull()).select(
        "nflverse_game_id", "play_id",
        F.posexplode(F.split("offense_players", ";", -1)).alias("pos", "token"))
    cleaned = strip_ws("token")
    return listed.select(
        "nflverse_game_id", "play_id", (F.col("pos") + 1).cast("long").alias("position"),
        "token", cleaned.alias("gsis_id"), cleaned.startswith("00-").alias("valid"))


def on_field_player_rows(spark: SparkSession, root: str) -> DataFrame:
    return on_field_rows(read_raw(spark, root, "participation"))


# ---------------------------------------------------------------------------
# Snap and roster marts
# ---------------------------------------------------------------------------


def snap_changes(snaps: DataFrame) -> DataFrame:
    """Offensive snap share against the player's previous week in the same season.

    Rows are first reduced to one per player-week (the week's largest share), so
    the window runs over at most one row per week of a player-season, however
    many rows a player has; the previous week is then joined back to every row.
    Rows of the same week never see each other as "previous".
    """
    weekly = snaps.groupBy("pfr_player_id", "season", "week").agg(
        F.max("offense_pct").alias("__week_pct"))
    w = Window.partitionBy("pfr_player_id", "season").orderBy("week")
    prev = weekly.select("pfr_player_id", "season", "week",
                         F.lag("week").over(w).alias("prev_week"),
                         F.lag("__week_pct").over(w).alias("prev_offense_pct"))
    out = snaps.select("pfr_player_id", "game_id", "season", "week", "offense_pct") \
        .join(prev, ["pfr_player_id", "season", "week"], "left")
    return out.select(
        "pfr_player_id", "game_id", "season", "week", "offense_pct", "prev_week",
        "prev_offense_pct", (F.col("offense_pct") - F.col("prev_offense_pct")).alias("change"))


def snap_share_changes(spark: SparkSession, root: str) -> DataFrame:
    return snap_changes(
        feed_output(spark, root, "player_game_snap_counts", ["season", "week", "offense_pct"]))


def status_changes(rosters: DataFrame) -> DataFrame:
    """Player-weeks whose status differs (null-safe) from the previous roster week."""
    w = Window.partitionBy("gsis_id", "season").orderBy("week")
    with_prev = rosters.select(
        "gsis_id", "season", "week", "team", F.col("ros_status").alias("status"),
        F.lag("week").over(w).alias("prev_week"),
        F.lag("ros_status").over(w).alias("prev_status"))
    changed = with_prev.where(F.col("prev_week").isNotNull()
                              & ~F.col("status").eqNullSafe(F.col("prev_status")))
    return changed.select("gsis_id", "season", "week", "prev_week", "prev_status", "status", "team")


def roster_status_changes(spark: SparkSession, root: str) -> DataFrame:
    return status_changes(
        feed_output(spark, root, "player_week_roster_status", ["team", "ros_status"]))


def with_gsis(snaps: DataFrame, bridge: DataFrame) -> DataFrame:
    """Snap rows with the bridged gsis id; unmapped snap rows drop out."""
    return snaps.join(bridge.select("pfr_player_id", "gsis_id"), "pfr_player_id", "inner") \
        .select(*snaps.columns, "gsis_id")


def snaps_with_gsis(spark: SparkSession, root: str) -> DataFrame:
    return with_gsis(feed_output(spark, root, "player_game_snap_counts"),
                     feed_output(spark, root, "player_id_bridge"))


def snap_reconciliation(bridged_snaps: DataFrame, formations: DataFrame) -> DataFrame:
    """Offensive snaps (bridged) against on-field play counts per player-game."""
    snap_side = bridged_snaps.groupBy("gsis_id", "game_id").agg(
        F.sum("offense_snaps").alias("snap_count"))
    play_side = formations.select("gsis_id", "game_id", F.col("form_off_snaps").alias("play_count"))
    joined = snap_side.join(play_side, ["gsis_id", "game_id"], "full")
    return joined.select("gsis_id", "game_id", "snap_count", "play_count",
                         (F.col("snap_count") - F.col("play_count")).alias("diff"))


def snap_count_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return snap_reconciliation(snaps_with_gsis(spark, root),
                               feed_output(spark, root, "player_game_formations", ["form_off_snaps"]))


# ---------------------------------------------------------------------------
# Raw play marts
# ---------------------------------------------------------------------------


def offense_summary(plays: DataFrame) -> DataFrame:
    """Offensive plays, pass rate and EPA per play by game and team."""
    epa = null_if_nan("epa")
    offense = plays.where(F.col("game_id").isNotNull() & F.col("posteam").isNotNull()
                          & ((F.col("pass_attempt") == 1) | (F.col("rush_attempt") == 1)))
    agg = offense.groupBy("game_id", F.col("posteam").alias("team")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(F.col("pass_attempt") == 1).alias("pass_plays"),
        F.coalesce(F.sum(epa), F.lit(0.0)).alias("epa_total"),
        F.count(epa).alias("__epa_n"))
    return agg.select(
        "game_id", "team", "plays", "pass_plays",
        (F.col("pass_plays") / F.col("plays")).alias("pass_rate"), "epa_total",
        F.when(F.col("__epa_n") > 0, F.col("epa_total") / F.col("__epa_n")).alias("epa_per_play"))


def team_game_offense_summary(spark: SparkSession, root: str) -> DataFrame:
    return offense_summary(read_raw(spark, root, "plays"))


def attempts_mismatches(box: DataFrame, plays: DataFrame) -> DataFrame:
    """Box-score pass attempts against attempts counted from plays, mismatches only."""
    box_side = box.select("gsis_id", "game_id", F.col("attempts").alias("box_attempts"),
                          F.lit(True).alias("__box"))
    counted = plays.where((F.col("pass_attempt") == 1)
                          & ~F.coalesce(F.col("qb_scramble") == 1, F.lit(False))
                          & F.col("passer_player_id").isNotNull())
    play_side = counted.groupBy(F.col("passer_player_id").alias("gsis_id"), "game_id") \
        .agg(F.count(F.lit(1)).alias("play_attempts"))
    joined = box_side.join(play_side, ["gsis_id", "game_id"], "full")
    b = F.coalesce(F.col("box_attempts"), F.lit(0))
    p = F.coalesce(F.col("play_attempts"), F.lit(0))
    return joined.where((b != p) & ((b > 0) | (p > 0))).select(
        "gsis_id", "game_id", "box_attempts", p.cast("long").alias("play_attempts"),
        (b - p).cast("long").alias("diff"))


def attempts_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return attempts_mismatches(feed_output(spark, root, "player_game_box_scores", ["attempts"]),
                               read_raw(spark, root, "plays"))


def repeated_deliveries(plays: DataFrame) -> DataFrame:
    """Per game: exact repeated play rows and play ids seen more than once.

    Exact copies share their (game, play id), so whole rows are compared only
    for the (game, play id) pairs that occur more than once; everything else
    shuffles just the two key columns.
    """
    per_play = plays.groupBy("game_id", "play_id").agg(F.count(F.lit(1)).alias("n"))
    repeated_keys = per_play.where(F.col("n") > 1).select("game_id", "play_id")
    candidates = plays.join(repeated_keys, ["game_id", "play_id"], "left_semi")
    versions = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("copies")) \
        .groupBy("game_id").agg(F.sum(F.col("copies") - 1).cast("long").alias("repeated_rows"))
    per_game = per_play.groupBy("game_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_play_ids"))
    out = per_game.join(versions, "game_id", "left").select(
        "game_id", "rows", F.coalesce("repeated_rows", F.lit(0)).cast("long").alias("repeated_rows"),
        "repeated_play_ids")
    return out.where((F.col("repeated_rows") > 0) | (F.col("repeated_play_ids") > 0))


def repeated_play_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return repeated_deliveries(read_raw(spark, root, "plays"))


# ---------------------------------------------------------------------------
# Team box-score marts
# ---------------------------------------------------------------------------

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def field_goal_bands(team_games: DataFrame) -> DataFrame:
    """Made field goals by distance band per team-season from the made-distance lists."""
    rows = team_games.distinct()
    kicks = rows.where(F.col("fg_made_list").isNotNull()).select(
        "team", "season", F.explode(F.split("fg_made_list", ";", -1)).alias("token"))
    token = strip_ws("token")
    dist = kicks.select("team", "season", F.when(token.rlike(_INTEGER_TEXT), token.cast("long"))
                        .alias("distance")).where(F.col("distance").isNotNull())
    band = (F.when(F.col("distance") < 20, "0-19").when(F.col("distance") < 30, "20-29")
             .when(F.col("distance") < 40, "30-39").when(F.col("distance") < 50, "40-49")
             .otherwise("50+"))
    return dist.groupBy("team", "season", band.alias("band")).agg(
        F.count(F.lit(1)).alias("made"), F.max("distance").alias("longest"))


def field_goal_distance_profile(spark: SparkSession, root: str) -> DataFrame:
    return field_goal_bands(read_raw(spark, root, "team_games"))


# ---------------------------------------------------------------------------
# Cross-feed joins
# ---------------------------------------------------------------------------


def tracking_join(box: DataFrame, tracking: DataFrame) -> DataFrame:
    """Weekly tracking metrics attached to each box score of the same player-week."""
    ng = tracking.select("gsis_id", "season", "week", "ng_pass_avg_time_to_throw",
                         "ng_rush_efficiency", "ng_rec_avg_separation")
    p = box.select("gsis_id", "game_id", "season", "week", "passing_yards", "rushing_yards",
                   "receiving_yards")
    return p.join(ng, ["gsis_id", "season", "week"], "left").select(
        "gsis_id", "game_id", "season", "week", "passing_yards", "rushing_yards",
        "receiving_yards", "ng_pass_avg_time_to_throw", "ng_rush_efficiency",
        "ng_rec_avg_separation")


def tracking_box_score_join(spark: SparkSession, root: str) -> DataFrame:
    return tracking_join(
        feed_output(spark, root, "player_game_box_scores",
                    ["season", "week", "passing_yards", "rushing_yards", "receiving_yards"]),
        feed_output(spark, root, "player_week_tracking",
                    ["ng_pass_avg_time_to_throw", "ng_rush_efficiency", "ng_rec_avg_separation"]))


def game_profile(box: DataFrame, team: DataFrame, schedule: DataFrame, snaps: DataFrame,
                 bridge: DataFrame, formations: DataFrame) -> DataFrame:
    """The documented player-game warehouse join.

    Snaps are bridged to gsis ids first and then joined on (game, player); the
    literal join order would pair every player with every snap row of the game
    before the bridge condition applies. The schedule only filters (semi join).
    """
    bridged = snaps.select("pfr_player_id", "game_id", "offense_pct") \
        .join(bridge.select("pfr_player_id", "gsis_id"), "pfr_player_id", "inner") \
        .select("gsis_id", "game_id", "offense_pct")
    p = box.select("gsis_id", "game_id", "season", "week", "team", "passing_yards",
                   "rushing_yards", "receiving_yards", "total_tds")
    t = team.select("game_id", "team", F.col("attempts").alias("team_attempts"),
                    F.col("carries").alias("team_carries"),
                    F.col("passing_epa").alias("team_passing_epa"),
                    F.col("rushing_epa").alias("team_rushing_epa"))
    f = formations.select("game_id", "gsis_id", "form_shotgun_pct")
    joined = (p.join(schedule.select("game_id", "team"), ["game_id", "team"], "left_semi")
               .join(t, ["game_id", "team"], "inner")
               .join(bridged, ["gsis_id", "game_id"], "inner")
               .join(f, ["game_id", "gsis_id"], "inner"))
    return joined.select(
        "gsis_id", "game_id", "season", "week", "team", "passing_yards", "rushing_yards",
        "receiving_yards", "total_tds", "team_attempts", "team_carries", "team_passing_epa",
        "team_rushing_epa", "offense_pct", "form_shotgun_pct")


def player_game_profile(spark: SparkSession, root: str) -> DataFrame:
    return game_profile(
        feed_output(spark, root, "player_game_box_scores", ["season", "week", "team", "passing_yards", "rushing_yards",
                                                            "receiving_yards", "total_tds"]),
        feed_output(spark, root, "team_game_box_scores", ["attempts", "carries", "passing_epa", "rushing_epa"]),
        feed_output(spark, root, "team_game_schedule", []),
        feed_output(spark, root, "player_game_snap_counts", ["offense_pct"]),
        feed_output(spark, root, "player_id_bridge", ["gsis_id"]),
        feed_output(spark, root, "player_game_formations", ["form_shotgun_pct"]))


# ---------------------------------------------------------------------------
# Delivery and identity audits
# ---------------------------------------------------------------------------


def late_corrections(player_games: DataFrame) -> DataFrame:
    """Player-games delivered more than once with differing values.

    Only keys delivered more than once are compared as whole rows: the key
    counts shuffle two columns, and the grouping on every column (which
    collapses exact copies) sees just the repeated keys' rows.
    """
    per_key = player_games.groupBy("player_id", "game_id").agg(F.count(F.lit(1)).alias("__n"))
    repeated = per_key.where(F.col("__n") > 1).select("player_id", "game_id")
    candidates = player_games.join(repeated, ["player_id", "game_id"], "left_semi")
    versions = candidates.groupBy(*player_games.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = versions.groupBy("player_id", "game_id").agg(
        F.sum("__copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by("passing_yards", "loaded_at").alias("first_passing_yards"),
        F.max_by("passing_yards", "loaded_at").alias("last_passing_yards"))
    return per_key.where(F.col("distinct_versions") > 1)


def late_corrections_audit(spark: SparkSession, root: str) -> DataFrame:
    return late_corrections(read_raw(spark, root, "player_games"))


def name_conflicts(pfr_weekly: DataFrame) -> DataFrame:
    """Advanced-stat player-games whose player name differs between stat types."""
    rows = pfr_weekly.where(F.col("pfr_player_id").isNotNull() & F.col("game_id").isNotNull())
    agg = rows.groupBy("pfr_player_id", "game_id").agg(
        F.sort_array(F.collect_set("pfr_player_name")).alias("names"),
        F.sort_array(F.collect_set("stat_type")).alias("stat_types"))
    return agg.where(F.size("names") > 1)


def advanced_stats_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return name_conflicts(read_raw(spark, root, "pfr_weekly"))


# Player-keyed feeds checked against the player dimension.
PLAYER_SOURCES = ["player_game_box_scores", "player_game_play_roles", "player_game_formations",
                  "player_week_roster_status", "player_week_tracking"]


def orphans(sources: dict[str, DataFrame], dimension: DataFrame) -> DataFrame:
    """Player ids used by a source but absent from the dimension, with their row counts."""
    known = dimension.select("gsis_id").where(F.col("gsis_id").isNotNull())
    parts = []
    for name, df in sources.items():
        used = df.where(F.col("gsis_id").isNotNull()).groupBy("gsis_id") \
            .agg(F.count(F.lit(1)).alias("rows"))
        parts.append(used.join(known, "gsis_id", "left_anti")
                     .select(F.lit(name).alias("source"), "gsis_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_player_references(spark: SparkSession, root: str) -> DataFrame:
    return orphans({n: feed_output(spark, root, n, []) for n in PLAYER_SOURCES},
                   feed_output(spark, root, "player_dimension", []))


def coverage(sources: dict[str, DataFrame], bridge: DataFrame) -> DataFrame:
    """Per source and season: rows, rows whose pfr id is in the bridge, and the share."""
    ids = bridge.select("pfr_player_id").distinct().withColumn("__mapped", F.lit(True))
    parts = []
    for name, df in sources.items():
        marked = df.select("season", "pfr_player_id").join(ids, "pfr_player_id", "left")
        parts.append(marked.groupBy("season").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("__mapped").isNotNull()).alias("mapped"))
            .select(F.lit(name).alias("source"), "season", "rows", "mapped"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share", F.col("mapped") / F.col("rows"))


def bridge_coverage(spark: SparkSession, root: str) -> DataFrame:
    return coverage({"snaps": feed_output(spark, root, "player_game_snap_counts", ["season"]),
                     "advanced": feed_output(spark, root, "player_game_advanced_stats", ["season"])},
                    feed_output(spark, root, "player_id_bridge"))


def player_id_components(spark: SparkSession, root: str) -> DataFrame:
    """Identity clusters of gsis and advanced-stats ids linked through any crosswalk row."""
    from gridflow.operators.graph import id_components

    ids = read_raw(spark, root, "player_ids").select("pfr_id", "gsis_id")
    edges = ids.where(F.col("pfr_id").isNotNull() & F.col("gsis_id").isNotNull())
    return id_components(edges, ids, "pfr_id", "gsis_id", "pfr", "gsis")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names)
# ---------------------------------------------------------------------------

PLAYER_SEASON_TOTALS_SQL = f"""
WITH box AS ({PLAYER_GAME_BOX_SCORES_SQL})
SELECT gsis_id, season, season_type, count(*) AS games,
  CAST(sum(completions) AS BIGINT) AS completions, CAST(sum(attempts) AS BIGINT) AS attempts,
  CAST(sum(passing_yards) AS BIGINT) AS passing_yards, CAST(sum(passing_tds) AS BIGINT) AS passing_tds,
  CAST(sum(carries) AS BIGINT) AS carries, CAST(sum(rushing_yards) AS BIGINT) AS rushing_yards,
  CAST(sum(targets) AS BIGINT) AS targets, CAST(sum(receptions) AS BIGINT) AS receptions,
  CAST(sum(receiving_yards) AS BIGINT) AS receiving_yards, CAST(sum(total_tds) AS BIGINT) AS total_tds
FROM box GROUP BY gsis_id, season, season_type
"""

PASSER_EPA_LEADERS_SQL = f"""
WITH roles AS ({PLAYER_GAME_PLAY_ROLES_SQL}),
per_season AS (
  SELECT CAST(split_part(game_id, '_', 1) AS BIGINT) AS season, gsis_id,
    sum(pbp_pass_epa_total) AS pass_epa, sum(pbp_dropbacks) AS dropbacks, count(*) AS games
  FROM roles WHERE pbp_dropbacks IS NOT NULL GROUP BY 1, 2)
SELECT season, rank, gsis_id, pass_epa, dropbacks, games FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY season ORDER BY pass_epa DESC NULLS LAST, gsis_id)
    AS BIGINT) AS rank FROM per_season)
WHERE rank <= 10
"""

RED_ZONE_USAGE_SHARE_SQL = f"""
WITH roles AS ({PLAYER_GAME_PLAY_ROLES_SQL}),
per_player AS (
  SELECT team, CAST(split_part(game_id, '_', 1) AS BIGINT) AS season, gsis_id,
    coalesce(sum(pbp_rz_carries), 0) + coalesce(sum(pbp_rz_targets), 0) AS rz_opportunities
  FROM roles GROUP BY 1, 2, 3),
totals AS (SELECT team, season, sum(rz_opportunities) AS team_total FROM per_player GROUP BY 1, 2)
SELECT p.team, p.season, p.gsis_id, p.rz_opportunities, t.team_total,
  CASE WHEN t.team_total <> 0 THEN p.rz_opportunities / t.team_total END AS share
FROM per_player p JOIN totals t USING (team, season)
WHERE p.rz_opportunities > 0
"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH s AS ({TEAM_GAME_SCHEDULE_SQL})
SELECT team, season, count(*) AS games,
  count(*) FILTER (WHERE team_score > opp_score) AS wins,
  count(*) FILTER (WHERE team_score < opp_score) AS losses,
  count(*) FILTER (WHERE team_score = opp_score) AS ties,
  CAST(sum(team_score) AS BIGINT) AS points_for, CAST(sum(opp_score) AS BIGINT) AS points_against,
  count(*) FILTER (WHERE is_home = 1) AS home_games
FROM s WHERE team_score IS NOT NULL AND opp_score IS NOT NULL
GROUP BY team, season
"""

SPREAD_RESULTS_SQL = """
WITH g AS (
  SELECT season, home_team, away_team, home_score - away_score AS margin, spread_line
  FROM schedules
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND spread_line IS NOT NULL
    AND NOT isnan(spread_line)),
sides AS (
  SELECT home_team AS team, season, margin > spread_line AS covered, margin = spread_line AS push FROM g
  UNION ALL
  SELECT away_team, season, margin < spread_line, margin = spread_line FROM g)
SELECT team, season, count(*) AS games, count(*) FILTER (WHERE covered) AS covers,
  count(*) FILTER (WHERE push) AS pushes,
  count(*) - count(*) FILTER (WHERE covered) - count(*) FILTER (WHERE push) AS fails,
  CASE WHEN count(*) - count(*) FILTER (WHERE push) <> 0
       THEN count(*) FILTER (WHERE covered) / (count(*) - count(*) FILTER (WHERE push)) END AS cover_rate
FROM sides GROUP BY team, season
"""

SCHEDULE_DATE_FAILURES_SQL = """
SELECT game_id, season, week, gameday FROM schedules
WHERE gameday IS NULL OR NOT regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
   OR try_strptime(gameday, '%Y-%m-%d') IS NULL
"""

FORMATION_TENDENCIES_SQL = """
WITH j AS (
  SELECT p.possession_team AS team, s.season, p.offense_formation AS formation
  FROM participation p JOIN schedules s ON p.nflverse_game_id = s.game_id),
c AS (SELECT team, season, formation, count(*) AS plays FROM j GROUP BY ALL)
SELECT team, season, formation, plays, plays / sum(plays) OVER (PARTITION BY team, season) AS share
FROM c
"""

TEAM_GAME_OFFENSE_SUMMARY_SQL = """
WITH o AS (
  SELECT game_id, posteam AS team, pass_attempt, CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa
  FROM plays
  WHERE game_id IS NOT NULL AND posteam IS NOT NULL AND (pass_attempt = 1 OR rush_attempt = 1))
SELECT game_id, team, count(*) AS plays, count(*) FILTER (WHERE pass_attempt = 1) AS pass_plays,
  count(*) FILTER (WHERE pass_attempt = 1) / count(*) AS pass_rate,
  coalesce(sum(epa), 0) AS epa_total,
  CASE WHEN count(epa) > 0 THEN coalesce(sum(epa), 0) / count(epa) END AS epa_per_play
FROM o GROUP BY game_id, team
"""

FIELD_GOAL_DISTANCE_PROFILE_SQL = """
WITH k AS (
  SELECT team, season, trim(unnest(string_split(fg_made_list, ';'))) AS token
  FROM (SELECT DISTINCT * FROM team_games) WHERE fg_made_list IS NOT NULL),
d AS (SELECT team, season, CAST(token AS BIGINT) AS distance FROM k
      WHERE regexp_full_match(token, '[+-]?[0-9]+'))
SELECT team, season,
  CASE WHEN distance < 20 THEN '0-19' WHEN distance < 30 THEN '20-29' WHEN distance < 40 THEN '30-39'
       WHEN distance < 50 THEN '40-49' ELSE '50+' END AS band,
  count(*) AS made, max(distance) AS longest
FROM d GROUP BY ALL
"""

SNAP_SHARE_CHANGES_SQL = f"""
WITH s AS ({PLAYER_GAME_SNAP_COUNTS_SQL}),
prev AS (
  SELECT a.pfr_player_id, a.game_id, max(b.week) AS prev_week
  FROM s a LEFT JOIN s b ON a.pfr_player_id = b.pfr_player_id AND a.season = b.season
    AND b.week < a.week
  GROUP BY a.pfr_player_id, a.game_id)
SELECT a.pfr_player_id, a.game_id, a.season, a.week, a.offense_pct, p.prev_week,
  (SELECT max(b.offense_pct) FROM s b WHERE b.pfr_player_id = a.pfr_player_id
     AND b.season = a.season AND b.week = p.prev_week) AS prev_offense_pct,
  a.offense_pct - (SELECT max(b.offense_pct) FROM s b WHERE b.pfr_player_id = a.pfr_player_id
     AND b.season = a.season AND b.week = p.prev_week) AS change
FROM s a JOIN prev p USING (pfr_player_id, game_id)
"""

REPEATED_PLAY_DELIVERIES_SQL = """
WITH per_game AS (SELECT game_id, count(*) AS rows, count(DISTINCT plays) AS distinct_rows
                  FROM plays GROUP BY game_id),
ids AS (SELECT game_id, count(*) FILTER (WHERE n > 1) AS repeated_play_ids
        FROM (SELECT game_id, play_id, count(*) AS n FROM plays GROUP BY 1, 2) GROUP BY game_id)
SELECT game_id, rows, rows - distinct_rows AS repeated_rows, repeated_play_ids
FROM per_game JOIN ids USING (game_id)
WHERE rows - distinct_rows > 0 OR repeated_play_ids > 0
"""

ADVANCED_STATS_NAME_CONFLICTS_SQL = """
SELECT pfr_player_id, game_id, list_sort(list_distinct(list(pfr_player_name))) AS names,
  list_sort(list_distinct(list(stat_type))) AS stat_types
FROM pfr_weekly WHERE pfr_player_id IS NOT NULL AND game_id IS NOT NULL
GROUP BY pfr_player_id, game_id
HAVING count(DISTINCT pfr_player_name) > 1
"""

ATTEMPTS_RECONCILIATION_SQL = f"""
WITH box AS (SELECT gsis_id, game_id, attempts FROM ({PLAYER_GAME_BOX_SCORES_SQL})),
pl AS (SELECT passer_player_id AS gsis_id, game_id, count(*) AS play_attempts FROM plays
       WHERE pass_attempt = 1 AND coalesce(qb_scramble = 1, false) = false
         AND passer_player_id IS NOT NULL
       GROUP BY 1, 2),
j AS (SELECT gsis_id, game_id, box.attempts AS box_attempts, coalesce(pl.play_attempts, 0) AS play_attempts
      FROM box FULL JOIN pl USING (gsis_id, game_id))
SELECT gsis_id, game_id, box_attempts, CAST(play_attempts AS BIGINT) AS play_attempts,
  CAST(coalesce(box_attempts, 0) - play_attempts AS BIGINT) AS diff
FROM j WHERE coalesce(box_attempts, 0) <> play_attempts
  AND (coalesce(box_attempts, 0) > 0 OR play_attempts > 0)
"""

ON_FIELD_PLAYER_ROWS_SQL = """
WITH t AS (
  SELECT nflverse_game_id, play_id, string_split(offense_players, ';') AS toks
  FROM participation WHERE offense_players IS NOT NULL),
u AS (SELECT nflverse_game_id, play_id, CAST(i AS BIGINT) AS position, toks[i] AS token
      FROM t, range(1, len(toks) + 1) r(i))
SELECT nflverse_game_id, play_id, position, token,
  regexp_replace(token, '^[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+$', '', 'g') AS gsis_id,
  starts_with(regexp_replace(token, '^[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+$', '', 'g'), '00-') AS valid
FROM u
"""

SNAPS_WITH_GSIS_SQL = f"""
WITH s AS ({PLAYER_GAME_SNAP_COUNTS_SQL}), b AS ({PLAYER_ID_BRIDGE_SQL})
SELECT s.*, b.gsis_id FROM s JOIN b USING (pfr_player_id)
"""

PLAYER_TEAM_CHANGES_SQL = f"""
WITH box AS ({PLAYER_GAME_BOX_SCORES_SQL})
SELECT gsis_id, season, list_sort(list_distinct(list(team))) AS teams, min(week) AS first_week,
  max(week) AS last_week
FROM box GROUP BY gsis_id, season HAVING count(DISTINCT team) > 1
"""

PLAYER_ROLLING_FORM_SQL = f"""
WITH box AS ({PLAYER_GAME_BOX_SCORES_SQL})
SELECT gsis_id, season, week, game_id, team,
  count(*) OVER w AS form_games,
  avg(passing_yards) OVER w AS form_passing_yards,
  avg(rushing_yards) OVER w AS form_rushing_yards,
  avg(receiving_yards) OVER w AS form_receiving_yards,
  avg(total_tds) OVER w AS form_total_tds
FROM box
WINDOW w AS (PARTITION BY gsis_id, season ORDER BY week, game_id
             ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""

FEED_LATEST_WEEK_SQL = """
WITH p AS (
  SELECT 'schedules' AS table_name, season, week FROM schedules
  UNION ALL SELECT 'plays', season, week FROM plays
  UNION ALL SELECT 'player_games', season, week FROM player_games
  UNION ALL SELECT 'team_games', season, week FROM team_games
  UNION ALL SELECT 'snaps', season, week FROM snaps
  UNION ALL SELECT 'roster_weeks', season, week FROM roster_weeks
  UNION ALL SELECT 'ngs_weekly', season, week FROM ngs_weekly
  UNION ALL SELECT 'pfr_weekly', season, week FROM pfr_weekly),
v AS (SELECT * FROM p WHERE season IS NOT NULL AND week IS NOT NULL),
ls AS (SELECT table_name, max(season) AS latest_season FROM v GROUP BY 1),
lw AS (SELECT v.table_name, ls.latest_season, max(v.week) AS latest_week
       FROM v JOIN ls ON v.table_name = ls.table_name AND v.season = ls.latest_season GROUP BY 1, 2)
SELECT lw.table_name, lw.latest_season, lw.latest_week,
  (SELECT count(*) FROM v WHERE v.table_name = lw.table_name AND v.season = lw.latest_season
     AND v.week = lw.latest_week) AS rows
FROM lw
"""
