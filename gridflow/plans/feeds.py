"""The eleven feeds: raw league tables turned into stored player/team tables.

Each feed has a builder (raw DataFrames in, the feed's rows out, before the
quality gate), a key, gate rules, the stored table it lands in, and how a weekly
refresh slices it. Builders are lazy: nothing runs until a job or a report asks.

Hidden helper columns (names starting ``__``) carry ordering information, such
as a delivery timestamp, from the raw rows to the dedupe step; ``visible`` drops
them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import (
    bool_as_double, equals_flag, flag, nan_to_null, numeric_text, strict_iso_date, strip_ws, sum_null_as_zero,
)
from gridflow.operators.columns import (
    drop_matching, drop_present, keep_present, rename_columns, select_strict,
)
from gridflow.operators.dedupe import keep_latest
from gridflow.operators.joins import merge_wide
from gridflow.operators.rollups import Role, multi_role_rollup
from gridflow.sources.raw import read_raw

# ---------------------------------------------------------------------------
# Column lists (names must match the upstream feeds and the stored tables)
# ---------------------------------------------------------------------------

# Game-level context carried onto both team rows of a scheduled game.
SCHEDULE_CONTEXT = [
    "game_id", "season", "game_type", "week", "gameday", "gametime", "location", "result",
    "total", "spread_line", "total_line", "away_moneyline", "home_moneyline", "div_game",
    "roof", "surface", "temp", "wind", "stadium",
]
SCHEDULE_COLUMNS = [
    "game_id", "team", "opponent_team", "team_score", "opp_score", "rest_days", "team_coach",
    "spread_from_team", "team_moneyline", "is_home", "season", "week", "game_type", "gameday",
    "gametime", "location", "roof", "surface", "stadium", "result", "total", "spread_line",
    "total_line", "temp", "wind", "div_game", "away_moneyline", "home_moneyline",
]

# Position groups kept in the player box scores.
BOX_SCORE_POSITION_GROUPS = ["QB", "RB", "WR", "TE", "DL", "LB", "DB"]

# Player box-score columns removed: static player attributes (they live in the
# player dimension), kicking and return detail, fantasy points, and sums that
# other feeds carry.
PLAYER_STATS_DROP = [
    "player_name", "position",
    "player_display_name", "headshot_url", "position_group",
    "passing_2pt_conversions", "rushing_2pt_conversions", "receiving_2pt_conversions",
    "special_teams_tds",
    "def_sack_yards", "def_interception_yards", "def_tds", "def_fumbles", "def_safeties",
    "misc_yards",
    "fumble_recovery_own", "fumble_recovery_yards_own",
    "fumble_recovery_opp", "fumble_recovery_yards_opp", "fumble_recovery_tds",
    "penalties", "penalty_yards",
    "punt_returns", "punt_return_yards", "kickoff_returns", "kickoff_return_yards",
    "fg_made", "fg_att", "fg_missed", "fg_blocked", "fg_long", "fg_pct",
    "fg_made_0_19", "fg_made_20_29", "fg_made_30_39", "fg_made_40_49",
    "fg_made_50_59", "fg_made_60_",
    "fg_missed_0_19", "fg_missed_20_29", "fg_missed_30_39", "fg_missed_40_49",
    "fg_missed_50_59", "fg_missed_60_",
    "fg_made_list", "fg_missed_list", "fg_blocked_list",
    "fg_made_distance", "fg_missed_distance", "fg_blocked_distance",
    "pat_made", "pat_att", "pat_missed", "pat_blocked", "pat_pct",
    "gwfg_made", "gwfg_att", "gwfg_missed", "gwfg_blocked", "gwfg_distance",
    "fantasy_points", "fantasy_points_ppr",
    "def_tackles_for_loss_yards", "def_fumbles_forced",
    "sack_yards_lost", "sack_fumbles", "sack_fumbles_lost",
    "def_tackles", "def_tackles_solo", "def_tackles_assist",
    "receiving_yards_after_catch",
]

# Team box-score columns that repeat sums of the player box scores.
TEAM_STATS_DROP = [
    "passing_yards", "passing_tds", "interceptions",
    "rushing_yards", "rushing_tds",
    "receiving_yards", "receiving_tds", "receptions", "targets",
    "rushing_fumbles", "rushing_fumbles_lost",
    "receiving_fumbles", "receiving_fumbles_lost",
]
# Name fragments of the per-distance kicking breakdowns dropped from team box scores.
TEAM_KICKING_FRAGMENTS = [
    "fg_made_0", "fg_made_2", "fg_made_3", "fg_made_4", "fg_made_5", "fg_made_6",
    "fg_missed_0", "fg_missed_2", "fg_missed_3", "fg_missed_4", "fg_missed_5", "fg_missed_6",
    "fg_made_list", "fg_missed_list", "fg_blocked_list",
    "fg_made_distance", "fg_missed_distance", "fg_blocked_distance",
]

SNAP_COLUMNS = [
    "game_id", "season", "week", "game_type", "pfr_player_id", "team",
    "offense_snaps", "offense_pct", "defense_snaps", "defense_pct", "st_snaps", "st_pct",
]
SNAP_OUTPUT = [
    "game_id", "game_type", "pfr_player_id", "team", "season", "week", "offense_snaps",
    "offense_pct", "defense_snaps", "defense_pct", "st_snaps", "st_pct",
]

ROSTER_COLUMNS = ["season", "week", "game_type", "gsis_id", "team", "position", "status",
                  "status_description_abbr"]
ROSTER_RENAMES = {"position": "ros_position", "status": "ros_status",
                  "status_description_abbr": "ros_status_desc"}
ROSTER_OUTPUT = ["game_type", "gsis_id", "team", "ros_position", "ros_status", "ros_status_desc",
                 "season", "week"]

PLAYER_INFO_COLUMNS = [
    "gsis_id", "display_name", "position_group", "ngs_position", "height", "weight",
    "rookie_season", "draft_round", "draft_pick", "years_of_experience", "pff_position",
]
PLAYER_INFO_RENAMES = {"display_name": "pi_display_name", "position_group": "pi_position_group"}
PLAYER_INFO_OUTPUT = [
    "gsis_id", "pi_display_name", "pi_position_group", "ngs_position", "pff_position",
    "rookie_season", "years_of_experience", "height", "weight", "draft_round", "draft_pick",
]

BRIDGE_COLUMNS = ["gsis_id", "pfr_id", "sportradar_id", "espn_id", "sleeper_id", "yahoo_id", "mfl_id"]
BRIDGE_OUTPUT = ["pfr_player_id", "gsis_id", "sportradar_id", "espn_id", "sleeper_id", "yahoo_id",
                 "mfl_id"]

FORMATION_OUTPUT = [
    "game_id", "gsis_id", "team", "form_off_snaps", "form_shotgun_pct", "form_under_center_pct",
    "form_empty_back_pct", "form_pressure_rate", "form_avg_time_to_throw", "form_avg_defenders_box",
]

# Tracking metrics of each stat type, and the prefix that their output columns get.
TRACKING_KEYS = ["gsis_id", "season", "week", "season_type", "team"]
TRACKING_RENAMES = {"player_gsis_id": "gsis_id", "team_abbr": "team"}
TRACKING_PREFIXES = {"passing": "ng_pass_", "rushing": "ng_rush_", "receiving": "ng_rec_"}
TRACKING_METRICS = {
    "passing": [
        "avg_time_to_throw", "avg_completed_air_yards", "avg_intended_air_yards",
        "avg_air_yards_differential", "aggressiveness", "max_completed_air_distance",
        "avg_air_yards_to_sticks", "completion_percentage", "expected_completion_percentage",
        "completion_percentage_above_expectation", "avg_air_distance",
    ],
    "rushing": [
        "efficiency", "percent_attempts_gte_eight_defenders", "avg_time_to_los",
        "avg_rush_yards", "expected_rush_yards", "rush_yards_over_expected",
        "rush_yards_over_expected_per_att", "rush_pct_over_expected",
    ],
    "receiving": [
        "avg_cushion", "avg_separation", "avg_intended_air_yards",
        "percent_share_of_intended_air_yards", "catch_percentage", "avg_yac",
        "avg_expected_yac", "avg_yac_above_expectation",
    ],
}

# Output column of each advanced-stat metric, by stat type.
ADVANCED_KEYS = ["game_id", "pfr_game_id", "season", "week", "game_type", "team", "opponent",
                 "pfr_player_id", "pfr_player_name"]
ADVANCED_METRICS = {
    "pass": {
        "passing_drops": "pfr_pass_drops",
        "passing_drop_pct": "pfr_pass_drop_pct",
        "passing_bad_throws": "pfr_pass_bad_throws",
        "passing_bad_throw_pct": "pfr_pass_bad_throw_pct",
        "times_sacked": "pfr_pass_times_sacked",
        "times_blitzed": "pfr_pass_times_blitzed",
        "times_hurried": "pfr_pass_times_hurried",
        "times_hit": "pfr_pass_times_hit",
        "times_pressured": "pfr_pass_times_pressured",
        "times_pressured_pct": "pfr_pass_times_pressured_pct",
        "def_times_blitzed": "pfr_pass_def_blitzed",
        "def_times_hurried": "pfr_pass_def_hurried",
        "def_times_hitqb": "pfr_pass_def_hitqb",
    },
    "rush": {
        "carries": "pfr_rush_carries",
        "rushing_yards_before_contact": "pfr_rush_ybc",
        "rushing_yards_before_contact_avg": "pfr_rush_ybc_avg",
        "rushing_yards_after_contact": "pfr_rush_yac",
        "rushing_yards_after_contact_avg": "pfr_rush_yac_avg",
        "rushing_broken_tackles": "pfr_rush_broken_tackles",
    },
    "rec": {
        "receiving_broken_tackles": "pfr_rec_broken_tackles",
        "receiving_drop": "pfr_rec_drops",
        "receiving_drop_pct": "pfr_rec_drop_pct",
        "receiving_int": "pfr_rec_ints",
        "receiving_rat": "pfr_rec_passer_rating",
    },
    "def": {
        "def_ints": "pfr_def_ints",
        "def_targets": "pfr_def_targets",
        "def_completions_allowed": "pfr_def_completions_allowed",
        "def_completion_pct": "pfr_def_completion_pct",
        "def_yards_allowed": "pfr_def_yards_allowed",
        "def_yards_allowed_per_cmp": "pfr_def_yards_per_cmp",
        "def_yards_allowed_per_tgt": "pfr_def_yards_per_tgt",
        "def_receiving_td_allowed": "pfr_def_tds_allowed",
        "def_passer_rating_allowed": "pfr_def_passer_rating",
        "def_adot": "pfr_def_adot",
        "def_air_yards_completed": "pfr_def_air_yards_completed",
        "def_yards_after_catch": "pfr_def_yac",
        "def_times_blitzed": "pfr_def_times_blitzed",
        "def_times_hurried": "pfr_def_times_hurried",
        "def_times_hitqb": "pfr_def_times_hitqb",
        "def_sacks": "pfr_def_sacks",
        "def_pressures": "pfr_def_pressures",
        "def_tackles_combined": "pfr_def_tackles_combined",
        "def_missed_tackles": "pfr_def_missed_tackles",
        "def_missed_tackle_pct": "pfr_def_missed_tackle_pct",
    },
}

# Columns of the feeds that pass most raw columns through.
BOX_SCORE_OUTPUT = [
    "gsis_id", "season", "week", "season_type", "team", "opponent_team", "game_id",
    "completions", "attempts", "passing_yards", "passing_tds", "passing_interceptions",
    "sacks_suffered", "passing_air_yards", "passing_yards_after_catch", "passing_first_downs",
    "passing_epa", "passing_cpoe", "pacr", "carries", "rushing_yards", "rushing_tds",
    "rushing_fumbles", "rushing_fumbles_lost", "rushing_first_downs", "rushing_epa",
    "receptions", "targets", "receiving_yards", "receiving_tds", "receiving_fumbles",
    "receiving_fumbles_lost", "receiving_air_yards", "receiving_first_downs", "receiving_epa",
    "racr", "target_share", "air_yards_share", "wopr", "def_tackles_with_assist",
    "def_tackle_assists", "def_tackles_for_loss", "def_qb_hits", "def_interceptions",
    "def_pass_defended", "def_sacks", "loaded_at", "total_tds",
]
TEAM_BOX_SCORE_OUTPUT = [
    "team", "season", "week", "season_type", "opponent_team", "game_id", "completions",
    "attempts", "passing_interceptions", "sacks_suffered", "sack_yards_lost", "sack_fumbles",
    "sack_fumbles_lost", "passing_air_yards", "passing_yards_after_catch",
    "passing_first_downs", "passing_2pt_conversions", "passing_epa", "passing_cpoe", "carries",
    "rushing_first_downs", "rushing_2pt_conversions", "rushing_epa", "receiving_epa",
    "def_tackles_solo", "def_sacks", "def_sack_yards", "def_interceptions", "def_tds",
    "penalties", "penalty_yards", "timeouts", "fg_made", "fg_att", "fg_missed", "fg_long",
    "fg_pct", "pat_made", "pat_att", "pat_pct", "gwfg_att", "gwfg_distance",
]
TRACKING_OUTPUT = ["gsis_id", "season_type", "team", "season", "week"] + [
    TRACKING_PREFIXES[stat_type] + m for stat_type, metrics in TRACKING_METRICS.items() for m in metrics]
ADVANCED_OUTPUT = [
    "game_id", "pfr_game_id", "game_type", "team", "opponent", "pfr_player_id", "pfr_player_name",
    "season", "week"] + [name for metrics in ADVANCED_METRICS.values() for name in metrics.values()]

PLAY_ROLE_KEYS = ["game_id", "gsis_id", "team"]


def play_roles() -> list[Role]:
    """Passer, rusher and receiver roles of a play with their metrics."""
    yardline = F.col("yardline_100")
    air = F.col("air_yards")
    red_zone = flag(yardline <= 20)
    passer = Role(
        name="passer", when=F.col("pass_attempt") == 1, player="passer_player_id",
        sums={
            "pbp_dropbacks": F.col("qb_dropback"),
            "pbp_scrambles": F.col("qb_scramble"),
            "pbp_sacks": F.col("sack"),
            "pbp_air_yards_thrown": air,
            "pbp_yac": F.col("yards_after_catch"),
            "pbp_pass_epa_total": F.col("epa"),
            "pbp_qb_epa_total": F.col("qb_epa"),
            "pbp_air_epa": F.col("air_epa"),
            "pbp_yac_epa": F.col("yac_epa"),
            "pbp_xyac_epa": F.col("xyac_epa"),
            "pbp_first_down_pass": F.col("first_down_pass"),
            "pbp_rz_dropbacks": red_zone,
            "pbp_nohuddle_snaps": F.col("no_huddle"),
            "pbp_shotgun_snaps": F.col("shotgun"),
        },
        means={
            "pbp_cpoe_mean": F.col("cpoe"),
            "pbp_cp_mean": F.col("cp"),
            "pbp_xpass_mean": F.col("xpass"),
            "pbp_pass_oe_mean": F.col("pass_oe"),
        },
    )
    rusher = Role(
        name="rusher", when=F.col("rush_attempt") == 1, player="rusher_player_id",
        sums={
            "pbp_rush_epa_total": F.col("epa"),
            "pbp_xyac_rush_epa": F.col("xyac_epa"),
            "pbp_rush_first_downs": F.col("first_down_rush"),
            "pbp_tfl": F.col("tackled_for_loss"),
            "pbp_rz_carries": red_zone,
            "pbp_goal_line_carries": flag(yardline <= 5),
        },
    )
    return [passer, rusher]


def receiver_role(has_pass_length: bool) -> Role:
    air = F.col("air_yards")
    deep = air >= 15
    if has_pass_length:
        deep = (F.col("pass_length") == "deep") | deep
    return Role(
        name="receiver", when=F.col("pass_attempt") == 1, player="receiver_player_id",
        sums={
            "pbp_rec_air_yards": air,
            "pbp_rec_yac": F.col("yards_after_catch"),
            "pbp_rec_epa_total": F.col("epa"),
            "pbp_rec_air_epa": F.col("air_epa"),
            "pbp_rec_yac_epa": F.col("yac_epa"),
            "pbp_rec_first_downs": F.col("first_down_pass"),
            "pbp_rz_targets": flag(F.col("yardline_100") <= 20),
            "pbp_deep_targets": flag(deep),
        },
        means={"pbp_xyac_rec_mean": F.col("xyac_mean_yardage")},
    )


PLAY_ROLE_OUTPUT = [
    "game_id", "gsis_id", "team", "pbp_dropbacks", "pbp_scrambles", "pbp_sacks",
    "pbp_air_yards_thrown", "pbp_yac", "pbp_pass_epa_total", "pbp_qb_epa_total", "pbp_air_epa",
    "pbp_yac_epa", "pbp_cpoe_mean", "pbp_cp_mean", "pbp_xyac_epa", "pbp_xpass_mean",
    "pbp_pass_oe_mean", "pbp_first_down_pass", "pbp_rz_dropbacks", "pbp_nohuddle_snaps",
    "pbp_shotgun_snaps", "pbp_rush_epa_total", "pbp_xyac_rush_epa", "pbp_rush_first_downs",
    "pbp_tfl", "pbp_rz_carries", "pbp_goal_line_carries", "pbp_rec_air_yards", "pbp_rec_yac",
    "pbp_rec_epa_total", "pbp_rec_air_epa", "pbp_rec_yac_epa", "pbp_rec_first_downs",
    "pbp_rz_targets", "pbp_deep_targets", "pbp_xyac_rec_mean",
]

# Plays columns the rollup reads; pass_length is optional.
PLAY_INPUTS = [
    "game_id", "season", "week", "posteam", "passer_player_id", "rusher_player_id",
    "receiver_player_id", "pass_attempt", "rush_attempt", "qb_dropback", "qb_scramble", "sack",
    "air_yards", "yards_after_catch", "epa", "qb_epa", "air_epa", "yac_epa", "cp", "cpoe",
    "xyac_epa", "xpass", "pass_oe", "first_down_pass", "no_huddle", "shotgun", "yardline_100",
    "first_down_rush", "tackled_for_loss", "xyac_mean_yardage",
]

# ---------------------------------------------------------------------------
# Builders: raw DataFrame(s) in, feed rows out (before the quality gate)
# ---------------------------------------------------------------------------


def schedule_rows(schedules: DataFrame) -> DataFrame:
    """Each game becomes a home row and an away row carrying the game context.

    One ``inline(array(home, away))`` over a single scan; no self-join. The spread
    is the home line on both rows; result and total stay home-based.
    """
    raw = nan_to_null(schedules)

    def side(us: str, them: str, is_home: int) -> Column:
        return F.struct(
            F.col(f"{us}_team").alias("team"),
            F.col(f"{them}_team").alias("opponent_team"),
            F.col(f"{us}_score").alias("team_score"),
            F.col(f"{them}_score").alias("opp_score"),
            F.col(f"{us}_rest").alias("rest_days"),
            F.col(f"{us}_coach").alias("team_coach"),
            F.col("spread_line").alias("spread_from_team"),
            F.col(f"{us}_moneyline").alias("team_moneyline"),
            F.lit(is_home).cast("long").alias("is_home"),
        )

    context = [c for c in SCHEDULE_CONTEXT if c in raw.columns and c != "game_id"]
    rows = raw.select(
        "game_id",
        F.inline(F.array(side("home", "away", 1), side("away", "home", 0))),
        *[strict_iso_date(c).alias(c) if c == "gameday" else F.col(c) for c in context],
    )
    return rows.select(*[c for c in SCHEDULE_COLUMNS if c in rows.columns])


def player_box_rows(player_games: DataFrame) -> DataFrame:
    """Box scores of the seven position groups, static columns dropped, total_tds added."""
    df = player_games.where(F.col("position_group").isin(BOX_SCORE_POSITION_GROUPS))
    df = drop_present(df, PLAYER_STATS_DROP)
    df = rename_columns(df, {"player_id": "gsis_id"})
    df = nan_to_null(df)
    return df.withColumn(
        "total_tds", sum_null_as_zero("passing_tds", "rushing_tds", "receiving_tds").cast("long"))


def team_box_rows(team_games: DataFrame) -> DataFrame:
    """Team box scores without per-distance kicking detail or player-level sums."""
    df = drop_matching(team_games, TEAM_KICKING_FRAGMENTS)
    df = drop_present(df, TEAM_STATS_DROP)
    return nan_to_null(df)


def play_role_rows(plays: DataFrame, columns: Sequence[str] = PLAY_ROLE_OUTPUT) -> DataFrame:
    """One row per (game, player, team) across passer, rusher and receiver roles.

    Every delivered play counts, repeats included. Plays without a game or a team
    in possession are ignored. Only the named metrics are computed, because Spark cannot
    see through the rollup which plays columns the others would need.
    """
    has_pass_length = "pass_length" in plays.columns
    df = nan_to_null(keep_present(plays, PLAY_INPUTS + ["pass_length"]))
    df = df.where(F.col("game_id").isNotNull() & F.col("posteam").isNotNull()) \
           .withColumnRenamed("posteam", "team")
    roles = [r.only(columns) for r in [*play_roles(), receiver_role(has_pass_length)]]
    rolled = multi_role_rollup(df, ["game_id", "team"], roles, "gsis_id")
    return rolled.select(*[c for c in PLAY_ROLE_OUTPUT if c in rolled.columns])


def formation_rows(participation: DataFrame) -> DataFrame:
    """On-field lists exploded to player-plays, then formation and pressure rates.

    Per-play flags are computed before the explode, so the exploded rows carry
    only numbers.
    """
    plays = participation.where(F.col("offense_players").isNotNull()).select(
        F.col("nflverse_game_id").alias("game_id"),
        "play_id",
        F.col("possession_team").alias("team"),
        equals_flag("offense_formation", "SHOTGUN").alias("shotgun"),
        equals_flag("offense_formation", "UNDER CENTER").alias("under_center"),
        equals_flag("offense_formation", "EMPTY").alias("empty_back"),
        bool_as_double("was_pressure").alias("pressure"),
        numeric_text("time_to_throw").alias("time_to_throw"),
        numeric_text("defenders_in_box").alias("defenders_in_box"),
        F.split(F.col("offense_players"), ";", -1).alias("tokens"),
    )
    players = plays.select("*", F.explode("tokens").alias("token")).drop("tokens") \
        .withColumn("gsis_id", strip_ws("token")) \
        .where(F.col("gsis_id").startswith("00-")
               & F.col("game_id").isNotNull() & F.col("team").isNotNull())
    agg = players.groupBy("game_id", "gsis_id", "team").agg(
        F.count("play_id").alias("form_off_snaps"),
        F.avg("shotgun").alias("form_shotgun_pct"),
        F.avg("under_center").alias("form_under_center_pct"),
        F.avg("empty_back").alias("form_empty_back_pct"),
        F.avg("pressure").alias("form_pressure_rate"),
        F.avg("time_to_throw").alias("form_avg_time_to_throw"),
        F.avg("defenders_in_box").alias("form_avg_defenders_box"),
    )
    return agg.select(*FORMATION_OUTPUT)


def snap_rows(snaps: DataFrame) -> DataFrame:
    """Snap counts and shares; the delivery time rides along for the dedupe."""
    df = nan_to_null(select_strict(snaps, SNAP_COLUMNS + ["loaded_at"]))
    return df.select(*SNAP_OUTPUT, F.col("loaded_at").alias("__loaded_at"))


def roster_input(roster_weeks: DataFrame) -> DataFrame:
    """The roster columns the feed reads (before id cleaning)."""
    return select_strict(roster_weeks, ROSTER_COLUMNS + ["loaded_at"])


def roster_rows(roster_weeks: DataFrame) -> DataFrame:
    """Cleaned ids only (Unicode-aware strip, must start '00-'); renamed statuses."""
    df = roster_input(roster_weeks).withColumn("gsis_id", strip_ws("gsis_id"))
    df = df.where(F.col("gsis_id").startswith("00-"))
    return rename_columns(df, ROSTER_RENAMES).select(*ROSTER_OUTPUT, F.col("loaded_at").alias("__loaded_at"))


def tracking_rows(ngs_weekly: DataFrame) -> DataFrame:
    """Passing, rushing and receiving tracking merged into player-week rows."""
    base = rename_columns(nan_to_null(ngs_weekly.where(F.col("player_gsis_id").isNotNull())), TRACKING_RENAMES)
    parts = [base.where(F.col("stat_type") == stat_type)
                 .select(*TRACKING_KEYS, *[F.col(m).alias(TRACKING_PREFIXES[stat_type] + m) for m in metrics])
             for stat_type, metrics in TRACKING_METRICS.items()]
    return merge_wide(parts, TRACKING_KEYS).select(*TRACKING_OUTPUT)


def advanced_rows(pfr_weekly: DataFrame) -> DataFrame:
    """Pass, rush, receiving and defence advanced stats merged into player-game rows.

    Rows are matched on all nine keys with NULL equal to NULL, so a player whose
    name is spelled differently across stat types keeps separate rows.
    """
    base = nan_to_null(pfr_weekly)
    parts = [base.where(F.col("stat_type") == stat_type)
                 .select(*ADVANCED_KEYS, *[F.col(raw).alias(name) for raw, name in metrics.items()])
             for stat_type, metrics in ADVANCED_METRICS.items()]
    return merge_wide(parts, ADVANCED_KEYS).select(*ADVANCED_OUTPUT)


def player_info_rows(players: DataFrame) -> DataFrame:
    df = rename_columns(select_strict(players, PLAYER_INFO_COLUMNS), PLAYER_INFO_RENAMES)
    return nan_to_null(df).select(*PLAYER_INFO_OUTPUT)


def bridge_rows(player_ids: DataFrame) -> DataFrame:
    """Complete mappings; their db_season rides along for the dedupe, which keeps the newest."""
    df = select_strict(player_ids, BRIDGE_COLUMNS + ["db_season"]) \
        .where(F.col("gsis_id").isNotNull() & F.col("pfr_id").isNotNull())
    return rename_columns(df, {"pfr_id": "pfr_player_id", "db_season": "__db_season"}) \
        .select(*BRIDGE_OUTPUT, "__db_season")


# ---------------------------------------------------------------------------
# Registry
# ---------------------------------------------------------------------------


@dataclass(frozen=True)
class RangeRule:
    column: str
    lo: float
    hi: float


@dataclass(frozen=True)
class Feed:
    """Everything the jobs need to know about one feed."""

    name: str
    table: str                       # stored table
    raw: str                         # raw table it reads
    key: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]
    raw_required: tuple[str, ...]    # raw columns that must exist
    also_required: tuple[str, ...] = ()
    ranges: tuple[RangeRule, ...] = ()
    order: tuple[str, ...] = ()      # hidden/visible columns ranked descending in the dedupe
    refresh: str = "week"            # weekly refresh scope: 'week', 'season' or 'all'
    seasonal: bool = True            # the raw table has a season column
    grouped: bool = False            # built by grouping raw rows, so worth keeping between passes
    period_guard: Callable[[DataFrame], DataFrame] | None = None
    sort: tuple[str, ...] = ()       # output order, ascending, nulls last
    notes: str = ""

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.key + self.also_required))

    def dedupe_order(self) -> list[Column]:
        return [F.col(c).desc_nulls_last() for c in self.order]


def _roster_guard(raw: DataFrame) -> DataFrame:
    """Roster periods must be present on every delivered row, not only on valid ids."""
    return roster_input(raw)


def _box_guard(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("position_group").isin(BOX_SCORE_POSITION_GROUPS))


FEEDS: dict[str, Feed] = {f.name: f for f in [
    Feed("player_dimension", "player_info", "players", ("gsis_id",), player_info_rows,
         raw_required=tuple(PLAYER_INFO_COLUMNS), refresh="all", seasonal=False),
    Feed("player_id_bridge", "fantasy_football_ids", "player_ids", ("pfr_player_id",), bridge_rows,
         raw_required=(*BRIDGE_COLUMNS, "db_season"), also_required=("gsis_id",),
         order=("__db_season",), refresh="all", seasonal=False),
    Feed("player_week_roster_status", "rosters", "roster_weeks", ("gsis_id", "season", "week"),
         roster_rows, raw_required=(*ROSTER_COLUMNS, "loaded_at"), order=("__loaded_at",),
         period_guard=_roster_guard),
    Feed("team_game_schedule", "sched_final", "schedules", ("team", "game_id"), schedule_rows,
         raw_required=(*SCHEDULE_CONTEXT, "home_team", "away_team", "home_score", "away_score",
                       "home_rest", "away_rest", "home_coach", "away_coach"),
         also_required=("season", "week")),
    Feed("player_game_box_scores", "weekly_player_data", "player_games", ("gsis_id", "game_id"),
         player_box_rows,
         raw_required=("player_id", "position_group",
                       *[c for c in BOX_SCORE_OUTPUT if c not in ("gsis_id", "total_tds")]),
         also_required=("season", "week"),
         ranges=(RangeRule("passing_yards", 0, 700), RangeRule("rushing_yards", -50, 400)),
         order=("loaded_at",), period_guard=_box_guard),
    Feed("team_game_box_scores", "weekly_team_data", "team_games", ("team", "game_id"),
         team_box_rows, raw_required=tuple(TEAM_BOX_SCORE_OUTPUT),
         also_required=("season", "week"), ranges=(RangeRule("passing_yards", 0, 700),)),
    Feed("player_game_snap_counts", "snap_count", "snaps", ("pfr_player_id", "game_id"), snap_rows,
         raw_required=(*SNAP_COLUMNS, "loaded_at"),
         ranges=(RangeRule("offense_pct", 0, 1), RangeRule("defense_pct", 0, 1)),
         order=("__loaded_at",)),
    Feed("player_game_advanced_stats", "pro_football_ref_adv_stats", "pfr_weekly",
         ("pfr_player_id", "game_id"), advanced_rows,
         raw_required=(*ADVANCED_KEYS, "stat_type",
                       *dict.fromkeys(raw for metrics in ADVANCED_METRICS.values() for raw in metrics)),
         order=("team", "pfr_player_name"), refresh="all", grouped=True,
         sort=("season", "week", "pfr_player_id")),
    Feed("player_week_tracking", "nextgen", "ngs_weekly", ("gsis_id", "season", "week"),
         tracking_rows,
         raw_required=("player_gsis_id", "season", "week", "season_type", "team_abbr", "stat_type",
                       *dict.fromkeys(m for metrics in TRACKING_METRICS.values() for m in metrics)),
         ranges=(RangeRule("ng_pass_completion_percentage", 0, 100),
                 RangeRule("ng_completion_percentage", 0, 100)),
         order=("season_type", "team"), refresh="season", grouped=True, sort=("season", "week", "gsis_id")),
    Feed("player_game_play_roles", "play_by_play", "plays", ("gsis_id", "game_id"), play_role_rows,
         raw_required=tuple(PLAY_INPUTS), order=("team",), refresh="season", grouped=True),
    Feed("player_game_formations", "play_by_play_formations", "participation",
         ("gsis_id", "game_id"), formation_rows,
         raw_required=("nflverse_game_id", "play_id", "possession_team", "offense_players",
                       "offense_formation", "was_pressure", "time_to_throw", "defenders_in_box"),
         order=("team",), refresh="season", seasonal=False, grouped=True),
]}

# Default load order of the jobs: dimensions first, the heaviest feeds last.
FEED_ORDER = [
    "player_dimension", "player_id_bridge", "player_week_roster_status", "team_game_schedule",
    "player_game_box_scores", "team_game_box_scores", "player_game_snap_counts",
    "player_game_advanced_stats", "player_week_tracking", "player_game_play_roles",
    "player_game_formations",
]


def check_feed_names(names: Sequence[str] | None) -> list[str]:
    """Resolve a feed list (None means all, in load order); unknown names fail at once."""
    if names is None:
        return list(FEED_ORDER)
    unknown = [n for n in names if n not in FEEDS]
    if unknown:
        raise ValueError(f"unknown feeds: {unknown}; known: {FEED_ORDER}")
    return list(names)


def raw_input(spark: SparkSession, root: str, feed: Feed,
              seasons: Sequence[int] | None = None) -> DataFrame:
    """The raw rows a feed reads, pruned to the seasons when the table has them."""
    if feed.seasonal:
        return read_raw(spark, root, feed.raw, seasons)
    raw = read_raw(spark, root, feed.raw)
    if seasons and feed.name == "player_game_formations":
        # Participation has no season column; the game id carries it.
        raw = raw.where(reduce(or_, [F.col("nflverse_game_id").startswith(f"{int(s)}_") for s in seasons]))
    return raw


def build_feed(spark: SparkSession, root: str, name: str,
               seasons: Sequence[int] | None = None) -> DataFrame:
    """The feed's rows before validation and dedupe, helper columns included."""
    feed = FEEDS[name]
    return feed.build(raw_input(spark, root, feed, seasons))


def visible(df: DataFrame) -> DataFrame:
    """Drop hidden helper columns."""
    return df.drop(*[c for c in df.columns if c.startswith("__")])


def feed_output(spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The feed's rows after dedupe (one row per key), without failing the gate.

    This is the lazily composed input the marts build on. The dedupe breaks its last ties
    by all columns it gets, so a caller that names the ``columns`` it needs reads only
    those and the columns of the key and the order.
    """
    feed = FEEDS[name]
    if columns is not None and feed.build is play_role_rows:
        built = play_role_rows(raw_input(spark, root, feed), columns)
    else:
        built = build_feed(spark, root, name)
    if columns is not None:
        built = built.select(*dict.fromkeys([*feed.key, *feed.order, *columns]))
    deduped = keep_latest(built, feed.key, feed.dedupe_order())
    return visible(deduped)


def unvalidated_output(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The feed's rows as built, before the gate and without dedupe."""
    return visible(build_feed(spark, root, name))


# Output columns of each feed, in stored order of the feed's own rows.
OUTPUT_COLUMNS = {
    "team_game_schedule": SCHEDULE_COLUMNS,
    "player_game_play_roles": PLAY_ROLE_OUTPUT,
    "player_game_formations": FORMATION_OUTPUT,
    "player_game_snap_counts": SNAP_OUTPUT,
    "player_week_roster_status": ROSTER_OUTPUT,
    "player_dimension": PLAYER_INFO_OUTPUT,
    "player_id_bridge": BRIDGE_OUTPUT,
    "player_game_box_scores": BOX_SCORE_OUTPUT,
    "team_game_box_scores": TEAM_BOX_SCORE_OUTPUT,
    "player_week_tracking": TRACKING_OUTPUT,
    "player_game_advanced_stats": ADVANCED_OUTPUT,
}


def output_columns(name: str) -> list[str]:
    """The columns a feed emits, in order."""
    return list(OUTPUT_COLUMNS[name])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered under their names).
# Written in the plain shape of the transforms (separate role aggregates joined
# back together, a union of home and away rows), independent of the Spark plans.
# ---------------------------------------------------------------------------

TEAM_GAME_SCHEDULE_SQL = """
WITH s AS (
  SELECT * REPLACE (
    CASE WHEN isnan(spread_line) THEN NULL ELSE spread_line END AS spread_line,
    CASE WHEN isnan(total_line) THEN NULL ELSE total_line END AS total_line,
    CASE WHEN isnan(temp) THEN NULL ELSE temp END AS temp,
    CASE WHEN isnan(wind) THEN NULL ELSE wind END AS wind,
    CASE WHEN regexp_full_match(gameday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(gameday, '%Y-%m-%d') AS DATE) END AS gameday)
  FROM schedules)
SELECT game_id, home_team AS team, away_team AS opponent_team, home_score AS team_score,
       away_score AS opp_score, home_rest AS rest_days, home_coach AS team_coach,
       spread_line AS spread_from_team, home_moneyline AS team_moneyline, CAST(1 AS BIGINT) AS is_home,
       season, week, game_type, gameday, gametime, location, roof, surface, stadium, result, total,
       spread_line, total_line, temp, wind, div_game, away_moneyline, home_moneyline
FROM s
UNION ALL
SELECT game_id, away_team, home_team, away_score, home_score, away_rest, away_coach,
       spread_line, away_moneyline, CAST(0 AS BIGINT),
       season, week, game_type, gameday, gametime, location, roof, surface, stadium, result, total,
       spread_line, total_line, temp, wind, div_game, away_moneyline, home_moneyline
FROM s
"""

PLAYER_GAME_BOX_SCORES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT player_id AS gsis_id, season, week, season_type, team, opponent_team, game_id,
    completions, attempts, passing_yards, passing_tds, passing_interceptions, sacks_suffered,
    passing_air_yards, passing_yards_after_catch, passing_first_downs,
    CASE WHEN isnan(passing_epa) THEN NULL ELSE passing_epa END AS passing_epa,
    CASE WHEN isnan(passing_cpoe) THEN NULL ELSE passing_cpoe END AS passing_cpoe,
    CASE WHEN isnan(pacr) THEN NULL ELSE pacr END AS pacr,
    carries, rushing_yards, rushing_tds, rushing_fumbles, rushing_fumbles_lost,
    rushing_first_downs, CASE WHEN isnan(rushing_epa) THEN NULL ELSE rushing_epa END AS rushing_epa,
    receptions, targets, receiving_yards, receiving_tds, receiving_fumbles,
    receiving_fumbles_lost, receiving_air_yards, receiving_first_downs,
    CASE WHEN isnan(receiving_epa) THEN NULL ELSE receiving_epa END AS receiving_epa,
    CASE WHEN isnan(racr) THEN NULL ELSE racr END AS racr,
    CASE WHEN isnan(target_share) THEN NULL ELSE target_share END AS target_share,
    CASE WHEN isnan(air_yards_share) THEN NULL ELSE air_yards_share END AS air_yards_share,
    CASE WHEN isnan(wopr) THEN NULL ELSE wopr END AS wopr,
    def_tackles_with_assist, def_tackle_assists, def_tackles_for_loss, def_qb_hits,
    def_interceptions, def_pass_defended,
    CASE WHEN isnan(def_sacks) THEN NULL ELSE def_sacks END AS def_sacks, loaded_at,
    CAST(coalesce(passing_tds, 0) + coalesce(rushing_tds, 0) + coalesce(receiving_tds, 0) AS BIGINT)
      AS total_tds,
    row_number() OVER (PARTITION BY player_id, game_id ORDER BY loaded_at DESC) AS rn
  FROM player_games
  WHERE position_group IN ('QB', 'RB', 'WR', 'TE', 'DL', 'LB', 'DB'))
WHERE rn = 1
"""

PLAYER_GAME_PLAY_ROLES_SQL = """
WITH p AS (
  SELECT game_id, posteam AS team, passer_player_id, rusher_player_id, receiver_player_id,
    pass_attempt, rush_attempt, pass_length,
    CASE WHEN isnan(qb_dropback) THEN NULL ELSE qb_dropback END AS qb_dropback,
    CASE WHEN isnan(qb_scramble) THEN NULL ELSE qb_scramble END AS qb_scramble,
    CASE WHEN isnan(sack) THEN NULL ELSE sack END AS sack,
    CASE WHEN isnan(air_yards) THEN NULL ELSE air_yards END AS air_yards,
    CASE WHEN isnan(yards_after_catch) THEN NULL ELSE yards_after_catch END AS yards_after_catch,
    CASE WHEN isnan(epa) THEN NULL ELSE epa END AS epa,
    CASE WHEN isnan(qb_epa) THEN NULL ELSE qb_epa END AS qb_epa,
    CASE WHEN isnan(air_epa) THEN NULL ELSE air_epa END AS air_epa,
    CASE WHEN isnan(yac_epa) THEN NULL ELSE yac_epa END AS yac_epa,
    CASE WHEN isnan(xyac_epa) THEN NULL ELSE xyac_epa END AS xyac_epa,
    CASE WHEN isnan(cp) THEN NULL ELSE cp END AS cp,
    CASE WHEN isnan(cpoe) THEN NULL ELSE cpoe END AS cpoe,
    CASE WHEN isnan(xpass) THEN NULL ELSE xpass END AS xpass,
    CASE WHEN isnan(pass_oe) THEN NULL ELSE pass_oe END AS pass_oe,
    CASE WHEN isnan(first_down_pass) THEN NULL ELSE first_down_pass END AS first_down_pass,
    CASE WHEN isnan(first_down_rush) THEN NULL ELSE first_down_rush END AS first_down_rush,
    CASE WHEN isnan(tackled_for_loss) THEN NULL ELSE tackled_for_loss END AS tackled_for_loss,
    CASE WHEN isnan(no_huddle) THEN NULL ELSE no_huddle END AS no_huddle,
    CASE WHEN isnan(shotgun) THEN NULL ELSE shotgun END AS shotgun,
    CASE WHEN isnan(yardline_100) THEN NULL ELSE yardline_100 END AS yardline_100,
    CASE WHEN isnan(xyac_mean_yardage) THEN NULL ELSE xyac_mean_yardage END AS xyac_mean_yardage
  FROM plays WHERE game_id IS NOT NULL AND posteam IS NOT NULL),
passers AS (
  SELECT game_id, passer_player_id AS gsis_id, team,
    coalesce(sum(qb_dropback), 0) AS pbp_dropbacks, coalesce(sum(qb_scramble), 0) AS pbp_scrambles,
    coalesce(sum(sack), 0) AS pbp_sacks, coalesce(sum(air_yards), 0) AS pbp_air_yards_thrown,
    coalesce(sum(yards_after_catch), 0) AS pbp_yac, coalesce(sum(epa), 0) AS pbp_pass_epa_total,
    coalesce(sum(qb_epa), 0) AS pbp_qb_epa_total, coalesce(sum(air_epa), 0) AS pbp_air_epa,
    coalesce(sum(yac_epa), 0) AS pbp_yac_epa, avg(cpoe) AS pbp_cpoe_mean, avg(cp) AS pbp_cp_mean,
    coalesce(sum(xyac_epa), 0) AS pbp_xyac_epa, avg(xpass) AS pbp_xpass_mean,
    avg(pass_oe) AS pbp_pass_oe_mean, coalesce(sum(first_down_pass), 0) AS pbp_first_down_pass,
    sum(CASE WHEN yardline_100 <= 20 THEN 1.0 ELSE 0.0 END) AS pbp_rz_dropbacks,
    coalesce(sum(no_huddle), 0) AS pbp_nohuddle_snaps, coalesce(sum(shotgun), 0) AS pbp_shotgun_snaps
  FROM p WHERE pass_attempt = 1 AND passer_player_id IS NOT NULL GROUP BY ALL),
rushers AS (
  SELECT game_id, rusher_player_id AS gsis_id, team,
    coalesce(sum(epa), 0) AS pbp_rush_epa_total, coalesce(sum(xyac_epa), 0) AS pbp_xyac_rush_epa,
    coalesce(sum(first_down_rush), 0) AS pbp_rush_first_downs,
    coalesce(sum(tackled_for_loss), 0) AS pbp_tfl,
    sum(CASE WHEN yardline_100 <= 20 THEN 1.0 ELSE 0.0 END) AS pbp_rz_carries,
    sum(CASE WHEN yardline_100 <= 5 THEN 1.0 ELSE 0.0 END) AS pbp_goal_line_carries
  FROM p WHERE rush_attempt = 1 AND rusher_player_id IS NOT NULL GROUP BY ALL),
receivers AS (
  SELECT game_id, receiver_player_id AS gsis_id, team,
    coalesce(sum(air_yards), 0) AS pbp_rec_air_yards, coalesce(sum(yards_after_catch), 0) AS pbp_rec_yac,
    coalesce(sum(epa), 0) AS pbp_rec_epa_total, coalesce(sum(air_epa), 0) AS pbp_rec_air_epa,
    coalesce(sum(yac_epa), 0) AS pbp_rec_yac_epa, coalesce(sum(first_down_pass), 0) AS pbp_rec_first_downs,
    sum(CASE WHEN yardline_100 <= 20 THEN 1.0 ELSE 0.0 END) AS pbp_rz_targets,
    sum(CASE WHEN pass_length = 'deep' OR air_yards >= 15 THEN 1.0 ELSE 0.0 END) AS pbp_deep_targets,
    avg(xyac_mean_yardage) AS pbp_xyac_rec_mean
  FROM p WHERE pass_attempt = 1 AND receiver_player_id IS NOT NULL GROUP BY ALL)
SELECT game_id, gsis_id, team, pbp_dropbacks, pbp_scrambles, pbp_sacks, pbp_air_yards_thrown,
  pbp_yac, pbp_pass_epa_total, pbp_qb_epa_total, pbp_air_epa, pbp_yac_epa, pbp_cpoe_mean,
  pbp_cp_mean, pbp_xyac_epa, pbp_xpass_mean, pbp_pass_oe_mean, pbp_first_down_pass,
  pbp_rz_dropbacks, pbp_nohuddle_snaps, pbp_shotgun_snaps, pbp_rush_epa_total, pbp_xyac_rush_epa,
  pbp_rush_first_downs, pbp_tfl, pbp_rz_carries, pbp_goal_line_carries, pbp_rec_air_yards,
  pbp_rec_yac, pbp_rec_epa_total, pbp_rec_air_epa, pbp_rec_yac_epa, pbp_rec_first_downs,
  pbp_rz_targets, pbp_deep_targets, pbp_xyac_rec_mean
FROM passers FULL JOIN rushers USING (game_id, gsis_id, team)
             FULL JOIN receivers USING (game_id, gsis_id, team)
"""

PLAYER_GAME_FORMATIONS_SQL = """
WITH tokens AS (
  SELECT nflverse_game_id AS game_id, possession_team AS team, play_id,
    CASE WHEN offense_formation = 'SHOTGUN' THEN 1.0 ELSE 0.0 END AS shotgun,
    CASE WHEN offense_formation = 'UNDER CENTER' THEN 1.0 ELSE 0.0 END AS under_center,
    CASE WHEN offense_formation = 'EMPTY' THEN 1.0 ELSE 0.0 END AS empty_back,
    CAST(was_pressure AS DOUBLE) AS pressure,
    CASE WHEN regexp_full_match(time_to_throw, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN CAST(trim(time_to_throw) AS DOUBLE) END AS ttt,
    CASE WHEN regexp_full_match(defenders_in_box, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
         THEN CAST(trim(defenders_in_box) AS DOUBLE) END AS dib,
    regexp_replace(unnest(string_split(offense_players, ';')), '^[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+|[\\s\\pZ\\x{85}\\x{1C}-\\x{1F}]+$', '', 'g') AS gsis_id
  FROM participation WHERE offense_players IS NOT NULL)
SELECT game_id, gsis_id, team, count(play_id) AS form_off_snaps, avg(shotgun) AS form_shotgun_pct,
  avg(under_center) AS form_under_center_pct, avg(empty_back) AS form_empty_back_pct,
  avg(pressure) AS form_pressure_rate, avg(ttt) AS form_avg_time_to_throw,
  avg(dib) AS form_avg_defenders_box
FROM tokens
WHERE starts_with(gsis_id, '00-') AND game_id IS NOT NULL AND team IS NOT NULL
GROUP BY game_id, gsis_id, team
"""

PLAYER_GAME_SNAP_COUNTS_SQL = """
SELECT game_id, game_type, pfr_player_id, team, season, week,
  CASE WHEN isnan(offense_snaps) THEN NULL ELSE offense_snaps END AS offense_snaps,
  CASE WHEN isnan(offense_pct) THEN NULL ELSE offense_pct END AS offense_pct,
  CASE WHEN isnan(defense_snaps) THEN NULL ELSE defense_snaps END AS defense_snaps,
  CASE WHEN isnan(defense_pct) THEN NULL ELSE defense_pct END AS defense_pct,
  CASE WHEN isnan(st_snaps) THEN NULL ELSE st_snaps END AS st_snaps,
  CASE WHEN isnan(st_pct) THEN NULL ELSE st_pct END AS st_pct
FROM (SELECT *, row_number() OVER (PARTITION BY pfr_player_id, game_id ORDER BY loaded_at DESC) AS rn
      FROM snaps)
WHERE rn = 1
"""

PLAYER_DIMENSION_SQL = """
SELECT gsis_id, display_name AS pi_display_name, position_group AS pi_position_group, ngs_position,
  pff_position, rookie_season, years_of_experience,
  CASE WHEN isnan(height) THEN NULL ELSE height END AS height,
  CASE WHEN isnan(weight) THEN NULL ELSE weight END AS weight,
  CASE WHEN isnan(draft_round) THEN NULL ELSE draft_round END AS draft_round,
  CASE WHEN isnan(draft_pick) THEN NULL ELSE draft_pick END AS draft_pick
FROM players
"""

PLAYER_ID_BRIDGE_SQL = """
SELECT pfr_id AS pfr_player_id, gsis_id, sportradar_id, espn_id, sleeper_id, yahoo_id, mfl_id
FROM (SELECT *, row_number() OVER (PARTITION BY pfr_id ORDER BY db_season DESC NULLS LAST) AS rn
      FROM player_ids WHERE gsis_id IS NOT NULL AND pfr_id IS NOT NULL)
WHERE rn = 1
"""
