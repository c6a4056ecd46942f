"""The quality gate's reports, over small changes to the raw tables."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridflow.plans import feeds, gate
from gridflow.sources.raw import RAW_TABLES


@pytest.fixture
def changed_tables(data_root, scratch):
    """Writes all raw tables, some of them changed by a function of the table, and returns the folder."""
    def write(**changes):
        for name in RAW_TABLES:
            table = pq.read_table(f"{data_root}/sf0.001/{name}.parquet")
            pq.write_table(changes.get(name, lambda t: t)(table), os.path.join(scratch, f"{name}.parquet"))
        return scratch
    return write


def _rows(table, rows):
    """A table of the same columns with these rows; columns that a row lacks are null."""
    return pa.Table.from_pylist(rows, schema=table.schema)


def test_every_absent_input_column_is_reported(spark, data_root, changed_tables):
    assert gate.required_column_check(spark, f"{data_root}/sf0.001").count() == 0
    drop = lambda *names: lambda t: t.drop_columns(list(names))
    root = changed_tables(
        schedules=drop("gameday", "home_score"), players=drop("display_name"), player_ids=drop("db_season", "mfl_id"),
        snaps=drop("loaded_at"), roster_weeks=drop("loaded_at"), player_games=drop("wopr", "headshot_url"),
        team_games=drop("pat_pct", "passing_yards"), ngs_weekly=drop("avg_yac"), pfr_weekly=drop("def_adot"),
        plays=drop("cpoe"), participation=drop("was_pressure"))
    got = sorted(tuple(r) for r in gate.required_column_check(spark, root).collect())
    # headshot_url and the teams' passing_yards are not read.
    assert got == [
        ("player_dimension", "display_name"), ("player_game_advanced_stats", "def_adot"),
        ("player_game_box_scores", "wopr"), ("player_game_formations", "was_pressure"),
        ("player_game_play_roles", "cpoe"), ("player_game_snap_counts", "loaded_at"),
        ("player_id_bridge", "db_season"), ("player_id_bridge", "mfl_id"), ("player_week_roster_status", "loaded_at"),
        ("player_week_tracking", "avg_yac"), ("team_game_box_scores", "pat_pct"),
        ("team_game_schedule", "gameday"), ("team_game_schedule", "home_score")]


def test_findings_of_hand_made_rows(spark, changed_tables):
    snap = {"season": 2024, "week": 1, "pfr_player_id": "a", "game_id": "2024_01_A_B", "offense_pct": 0.5}
    root = changed_tables(
        player_ids=lambda t: _rows(t, [
            {"pfr_id": "a", "gsis_id": "00-1", "db_season": 2023}, {"pfr_id": "a", "gsis_id": "00-1", "db_season": 2024},
            {"pfr_id": "a", "gsis_id": "00-2", "db_season": 2025}, {"pfr_id": "b", "gsis_id": "00-3"},
            {"pfr_id": "b", "gsis_id": None}]),
        snaps=lambda t: _rows(t, [snap, snap, snap | {"pfr_player_id": "b", "offense_pct": 1.5},
                                  snap | {"pfr_player_id": "c", "defense_pct": -0.1}]),
        players=lambda t: _rows(t, [{"gsis_id": "00-1"}, {"gsis_id": None}]))
    surplus = {r["feed"]: (r["key"], r["surplus"], r["keys_repeated"])
               for r in gate.duplicate_key_surplus(spark, root).collect()}
    assert surplus["player_id_bridge"] == ("pfr_player_id", 2, 1)
    assert surplus["player_game_snap_counts"] == ("pfr_player_id,game_id", 1, 1)
    assert set(surplus) == set(feeds.FEEDS)

    nulls = {(r["feed"], r["column"]): (r["null_rows"], r["fails"]) for r in gate.null_key_counts(spark, root).collect()}
    assert nulls["player_dimension", "gsis_id"] == (1, True)
    assert nulls["player_game_snap_counts", "game_id"] == (0, False)

    ranges = {(r["feed"], r["column"]): (r["status"], r["violations"])
              for r in gate.range_violation_report(spark, root).collect()}
    assert ranges["player_game_snap_counts", "offense_pct"] == ("checked", 1)
    assert ranges["player_game_snap_counts", "defense_pct"] == ("checked", 1)
    assert ranges["team_game_box_scores", "passing_yards"] == ("skipped", None)

    report = {tuple(r) for r in gate.validation_report(spark, root).collect()}
    of = lambda feed: {r[1:] for r in report if r[0] == feed}
    assert of("player_dimension") == {("null_key", "gsis_id", 1, "error"), ("verdict", None, None, "fail")}
    assert of("player_id_bridge") == {("duplicate", None, 2, "warning"), ("verdict", None, 2, "pass")}
    assert of("player_game_snap_counts") == {
        ("duplicate", None, 1, "warning"), ("range", "offense_pct", 1, "warning"),
        ("range", "defense_pct", 1, "warning"), ("verdict", None, 3, "pass")}


def test_a_failing_feed_keeps_its_warnings(spark, changed_tables):
    game = {"season": 2024, "week": 1, "player_id": "00-1", "position_group": "QB", "game_id": "2024_01_A_B", "passing_yards": 905}
    root = changed_tables(player_games=lambda t: _rows(t, [game, game | {"player_id": "00-2", "season": None, "passing_yards": 10}]))
    report = {tuple(r)[1:] for r in gate.validation_report(spark, root).where("feed = 'player_game_box_scores'").collect()}
    assert report == {("null_key", "season", 1, "error"), ("range", "passing_yards", 1, "warning"), ("verdict", None, None, "fail")}
