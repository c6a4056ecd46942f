"""Marts on small hand-made rows, and the columns their scans read."""

import re
from collections import Counter
from datetime import datetime

import pytest

from gridflow.plans import marts


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_status_changes_compare_with_the_previous_roster_week(spark):
    rosters = spark.createDataFrame(
        [("00-1", 2024, 1, "AAAA", "ACT"), ("00-1", 2024, 3, "AAAA", "RES"), ("00-1", 2024, 4, "BBBB", "RES"),
         ("00-1", 2024, 5, "BBBB", None), ("00-1", 2025, 1, "BBBB", "ACT"), ("00-2", 2024, 1, "AAAA", "INA")],
        "gsis_id string, season long, week long, team string, ros_status string")
    assert rows(marts.status_changes(rosters)) == [
        ("00-1", 2024, 3, 1, "ACT", "RES", "AAAA"), ("00-1", 2024, 5, 4, "RES", None, "BBBB")]


def test_snap_counts_meet_play_counts(spark):
    snaps = spark.createDataFrame([("00-1", "g1", 40.0), ("00-2", "g1", 7.0)], "gsis_id string, game_id string, offense_snaps double")
    formations = spark.createDataFrame([("00-1", "g1", 38), ("00-3", "g1", 5)], "gsis_id string, game_id string, form_off_snaps long")
    assert rows(marts.snap_reconciliation(snaps, formations)) == [
        ("00-1", "g1", 40.0, 38, 2.0), ("00-2", "g1", 7.0, None, None), ("00-3", "g1", None, 5, None)]


def test_pressure_profile_averages_over_games(spark):
    roles = spark.createDataFrame(
        [("00-1", "2024_01_A_B", 3.0, 30.0), ("00-1", "2024_02_A_B", -1.0, 20.0), ("00-2", "2024_01_A_B", None, None)],
        "gsis_id string, game_id string, pbp_pass_epa_total double, pbp_dropbacks double")
    formations = spark.createDataFrame([("00-1", "2024_01_A_B", 0.5, 2.5)],
                                       "gsis_id string, game_id string, form_pressure_rate double, form_avg_time_to_throw double")
    assert rows(marts.pressure_profile(roles, formations)) == [("00-1", 2024, 2, 2.0, 50.0, 0.5, 2.5)]


def test_tracking_is_attached_to_box_scores(spark):
    box = spark.createDataFrame([("00-1", "g1", 2024, 1, 300, 5, None), ("00-2", "g1", 2024, 1, None, 60, 10)],
                                "gsis_id string, game_id string, season long, week long, passing_yards long, rushing_yards long, receiving_yards long")
    tracking = spark.createDataFrame([("00-1", 2024, 1, 2.7, None, None), ("00-9", 2024, 1, 3.0, None, None)],
                                     "gsis_id string, season long, week long, ng_pass_avg_time_to_throw double, "
                                     "ng_rush_efficiency double, ng_rec_avg_separation double")
    assert rows(marts.tracking_join(box, tracking)) == [
        ("00-1", "g1", 2024, 1, 300, 5, None, 2.7, None, None), ("00-2", "g1", 2024, 1, None, 60, 10, None, None, None)]


def test_profiles_need_every_part(spark):
    make = spark.createDataFrame
    box = make([("00-1", "g1", 2024, 1, "AAAA", 300, 5, None, 2), ("00-2", "g1", 2024, 1, "AAAA", 0, 9, 1, 0)],
               "gsis_id string, game_id string, season long, week long, team string, passing_yards long, "
               "rushing_yards long, receiving_yards long, total_tds long")
    team = make([("g1", "AAAA", 35, 25, 4.5, -1.0)],
                "game_id string, team string, attempts long, carries long, passing_epa double, rushing_epa double")
    schedule = make([("g1", "AAAA"), ("g1", "BBBB")], "game_id string, team string")
    snaps = make([("p1", "g1", 1.0), ("p2", "g1", 0.4)], "pfr_player_id string, game_id string, offense_pct double")
    bridge = make([("p1", "00-1")], "pfr_player_id string, gsis_id string")
    formations = make([("g1", "00-1", 0.6), ("g1", "00-2", 0.7)], "game_id string, gsis_id string, form_shotgun_pct double")
    assert rows(marts.game_profile(box, team, schedule, snaps, bridge, formations)) == [
        ("00-1", "g1", 2024, 1, "AAAA", 300, 5, None, 2, 35, 25, 4.5, -1.0, 1.0, 0.6)]


def test_corrections_are_deliveries_with_other_values(spark):
    first, later = datetime(2024, 9, 9), datetime(2024, 9, 12)
    games = spark.createDataFrame(
        [("00-1", "g1", 200, first), ("00-1", "g1", 200, first), ("00-1", "g1", 210, later),
         ("00-2", "g1", 50, first), ("00-2", "g1", 50, first), ("00-3", "g1", 9, first)],
        "player_id string, game_id string, passing_yards long, loaded_at timestamp_ntz")
    assert rows(marts.late_corrections(games)) == [("00-1", "g1", 3, 2, first, later, 200, 210)]


def test_unknown_players_are_counted_by_source(spark):
    players = lambda *ids: spark.createDataFrame([(i,) for i in ids], "gsis_id string")
    found = marts.orphans({"box": players("00-1", "00-2", "00-2", None), "roster": players("00-3")}, players("00-1", None))
    assert rows(found) == [("box", "00-2", 2), ("roster", "00-3", 1)]


def test_players_that_only_appear_in_the_feeds_are_found(spark, data_root):
    root = f"{data_root}/sf0.001"
    known = {r["gsis_id"] for r in spark.read.parquet(f"{root}/players.parquet").collect()}
    plays = spark.read.parquet(f"{root}/plays.parquet").where("game_id is not null and posteam is not null").collect()
    held = {(r[player], r["game_id"]) for r in plays for player, attempt in (
        ("passer_player_id", "pass_attempt"), ("rusher_player_id", "rush_attempt"), ("receiver_player_id", "pass_attempt"))
        if r[attempt] == 1 and r[player] is not None}
    expected = Counter(player for player, _ in held if player not in known)
    found = marts.orphan_player_references(spark, root).where("source = 'player_game_play_roles'").collect()
    assert {r["gsis_id"]: r["rows"] for r in found} == dict(expected)


def test_coverage_is_the_share_of_bridged_rows(spark):
    snaps = spark.createDataFrame([(2024, "p1"), (2024, "p1"), (2024, "p2"), (2024, None), (2025, "p2")],
                                  "season long, pfr_player_id string")
    bridge = spark.createDataFrame([("p1",)], "pfr_player_id string")
    assert rows(marts.coverage({"snaps": snaps}, bridge)) == [("snaps", 2024, 4, 2, 0.5), ("snaps", 2025, 1, 0, 0.0)]


@pytest.mark.parametrize("mart, most", [
    (marts.player_season_totals, 17), (marts.player_team_changes, 7), (marts.passer_epa_leaders, 9)])
def test_marts_read_only_the_columns_they_need(spark, data_root, capsys, mart, most):
    mart(spark, f"{data_root}/sf0.001").explain("formatted")
    read = [schema.count(":") for schema in re.findall(r"ReadSchema: struct<([^>]*)>", capsys.readouterr().out)]
    assert read and max(read) <= most
