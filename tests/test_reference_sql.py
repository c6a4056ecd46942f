"""Queries against independent DuckDB SQL over the same raw tables."""

import math

import duckdb
import pytest

from gridflow.plans import completeness, feeds, jobs, lineups, marts, player_features, profiles
from gridflow.sources.raw import RAW_TABLES

CASES = {
    "team_game_schedule": (jobs.team_game_schedule, feeds.TEAM_GAME_SCHEDULE_SQL),
    "player_game_box_scores": (jobs.player_game_box_scores, feeds.PLAYER_GAME_BOX_SCORES_SQL),
    "player_game_play_roles": (jobs.player_game_play_roles, feeds.PLAYER_GAME_PLAY_ROLES_SQL),
    "player_game_formations": (jobs.player_game_formations, feeds.PLAYER_GAME_FORMATIONS_SQL),
    "player_game_snap_counts": (jobs.player_game_snap_counts, feeds.PLAYER_GAME_SNAP_COUNTS_SQL),
    "player_dimension": (jobs.player_dimension, feeds.PLAYER_DIMENSION_SQL),
    "player_id_bridge": (jobs.player_id_bridge, feeds.PLAYER_ID_BRIDGE_SQL),
    "player_season_totals": (marts.player_season_totals, marts.PLAYER_SEASON_TOTALS_SQL),
    "passer_epa_leaders": (marts.passer_epa_leaders, marts.PASSER_EPA_LEADERS_SQL),
    "red_zone_usage_share": (marts.red_zone_usage_share, marts.RED_ZONE_USAGE_SHARE_SQL),
    "team_season_records": (marts.team_season_records, marts.TEAM_SEASON_RECORDS_SQL),
    "spread_results": (marts.spread_results, marts.SPREAD_RESULTS_SQL),
    "schedule_date_failures": (marts.schedule_date_failures, marts.SCHEDULE_DATE_FAILURES_SQL),
    "formation_tendencies": (marts.formation_tendencies, marts.FORMATION_TENDENCIES_SQL),
    "team_game_offense_summary": (marts.team_game_offense_summary,
                                  marts.TEAM_GAME_OFFENSE_SUMMARY_SQL),
    "field_goal_distance_profile": (marts.field_goal_distance_profile,
                                    marts.FIELD_GOAL_DISTANCE_PROFILE_SQL),
    "snap_share_changes": (marts.snap_share_changes, marts.SNAP_SHARE_CHANGES_SQL),
    "repeated_play_deliveries": (marts.repeated_play_deliveries, marts.REPEATED_PLAY_DELIVERIES_SQL),
    "advanced_stats_name_conflicts": (marts.advanced_stats_name_conflicts,
                                      marts.ADVANCED_STATS_NAME_CONFLICTS_SQL),
    "attempts_reconciliation": (marts.attempts_reconciliation, marts.ATTEMPTS_RECONCILIATION_SQL),
    "on_field_player_rows": (marts.on_field_player_rows, marts.ON_FIELD_PLAYER_ROWS_SQL),
    "snaps_with_gsis": (marts.snaps_with_gsis, marts.SNAPS_WITH_GSIS_SQL),
    "player_team_changes": (marts.player_team_changes, marts.PLAYER_TEAM_CHANGES_SQL),
    "player_rolling_form": (marts.player_rolling_form, marts.PLAYER_ROLLING_FORM_SQL),
    "player_model_features": (player_features.player_model_features, player_features.PLAYER_MODEL_FEATURES_SQL),
    "game_feed_coverage": (completeness.game_feed_coverage, completeness.GAME_FEED_COVERAGE_SQL),
    "bridge_repair_candidates": (completeness.bridge_repair_candidates, completeness.BRIDGE_REPAIR_CANDIDATES_SQL),
    "weekly_depth_chart": (lineups.weekly_depth_chart, lineups.WEEKLY_DEPTH_CHART_SQL),
    "usage_without_teammate": (lineups.usage_without_teammate, lineups.USAGE_WITHOUT_TEAMMATE_SQL),
    "feed_latest_week": (profiles.feed_latest_week, marts.FEED_LATEST_WEEK_SQL),
}

# On the odd tables some keys tie on their ordering column with different values,
# which the feeds leave open; those queries are compared on the regular tables only.
TIE_SENSITIVE = {"player_game_snap_counts", "player_id_bridge", "snap_share_changes",
                 "snaps_with_gsis", "weekly_depth_chart"}
# The odd box scores carry null seasons, so that feed fails its gate there.
GATE_FAILS_ON_ODD = {"player_game_box_scores"}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def duck():
    cons = {}

    def connect(root):
        if root not in cons:
            con = duckdb.connect()
            for t in RAW_TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
            cons[root] = con
        return cons[root]
    return connect


def _check(spark, duck, root, name):
    fn, sql = CASES[name]
    got_df = fn(spark, root)
    cols = ", ".join(f'"{c}"' for c in got_df.columns)
    expect = duck(root).sql(f"SELECT {cols} FROM ({sql})").fetchall()
    assert _sorted(got_df.collect()) == _sorted(expect)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, duck, data_root, name):
    _check(spark, duck, f"{data_root}/sf0.01", name)


@pytest.mark.parametrize("name", sorted(set(CASES) - TIE_SENSITIVE - GATE_FAILS_ON_ODD))
def test_matches_reference_sql_on_odd_tables(spark, duck, data_root, name):
    _check(spark, duck, f"{data_root}/odd", name)
