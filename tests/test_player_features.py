"""Features, projections, bets and correlations on small made-up rows."""

import numpy as np
import pandas as pd
import pytest

from gridflow.operators.comoments import pair_correlations
from gridflow.plans import betting, completeness, correlations, model, player_features
from gridflow.plans.player_features import CONTEXT, PREVIOUS, TARGETS

VALUES = ", ".join(["gsis_id string", "game_id string", *(f"{c} double" for c in TARGETS + CONTEXT[:-1])])
SCHEDULE = "game_id string, season long, week long, home_team string, away_team string, home_score long, away_score long"


def _schedule(spark, weeks, played=lambda season, week: True):
    rows = [(f"{s}_{w:02}", s, w, "A", "B", *((w, 3) if played(s, w) else (None, 3))) for s in (2023, 2024) for w in weeks]
    return spark.createDataFrame(rows, SCHEDULE)


def _features(spark, yards, upcoming=()):
    """Features of one player with these rushing yards by game."""
    values = spark.createDataFrame([("00-1", game, None, y, None, None, 1.0, y / 100 if y else None, None, None) for game, y in yards.items()], VALUES)
    tracking = spark.createDataFrame([("00-1", 2024, 2, "passing", 4.0), ("00-1", 2024, 2, "passing", 6.0), ("00-1", 2024, 3, "passing", float("nan"))],
                                     f"player_gsis_id string, season long, week long, stat_type string, {CONTEXT[-1]} double")
    coming = spark.createDataFrame([("00-1", g) for g in upcoming] + [("00-2", g) for g in upcoming], "gsis_id string, game_id string")
    found = player_features.model_features(values, _schedule(spark, range(1, 9)), tracking, coming)
    return {(r["gsis_id"], r["game_id"]): r for r in found.collect()}


def test_features_know_only_earlier_games(spark):
    yards = {"2023_08": 900.0, "2024_01": 10.0, "2024_02": None, "2024_03": 30.0, "2024_04": 50.0, "2024_06": 70.0, "2024_07": 90.0}
    rows = _features(spark, yards, ["2024_05", "2024_08"])
    seen = {game: (r["prev_games"], r["prev_rushing_yards"], r[f"prev_{CONTEXT[-1]}"]) for (player, game), r in rows.items() if player == "00-1"}
    assert seen == {"2023_08": (0, None, None), "2024_01": (0, None, None), "2024_02": (1, 10.0, None), "2024_03": (2, 10.0, 5.0),
                    "2024_04": (3, 20.0, 5.0), "2024_05": (4, 30.0, 5.0), "2024_06": (4, 30.0, 5.0), "2024_07": (4, 50.0, 5.0), "2024_08": (4, 60.0, None)}
    assert rows["00-2", "2024_08"]["prev_games"] == 0 and rows["00-2", "2024_08"]["prev_total_tds"] is None
    later = _features(spark, yards | {"2024_06": 5000.0}, ["2024_05", "2024_08"])
    assert [k for k in rows if rows[k] != later[k]] and all(game >= "2024_06" for _, game in (k for k in rows if rows[k] != later[k]))


def test_several_values_of_a_game_count_once_each(spark):
    ids = spark.createDataFrame([("p", "00-1", None), ("p", "00-2", 2023), ("p", "00-3", 2024), ("p", "00-4", 2024), ("p", None, 2025), ("q", "00-5", None)],
                                "pfr_id string, gsis_id string, db_season long")
    assert {tuple(r) for r in player_features.gsis_ids(ids).collect()} == {("p", "00-3"), ("p", "00-4"), ("q", "00-5")}
    rows = spark.createDataFrame([(1, 2.0), (1, 2.0), (1, 5.0), (1, None), (2, None)], "k long, v double")
    assert {tuple(r) for r in rows.groupBy("k").agg(player_features.mean_of_distinct("v")).collect()} == {(1, 3.5), (2, None)}


def test_projections_learn_from_earlier_seasons(spark):
    rng = np.random.default_rng(1)
    rows = []
    for season in (2023, 2024):
        for week in range(1, 9):
            for player in range(20):
                known = None if week == 1 else 5.0 * player
                rows.append((f"00-{player}", f"{season}_{week:02}", season, week, *([5.0 * player + rng.normal()] * 4), None,
                             week - 1, *([known] * len(PREVIOUS)), True))
    rows.append(("00-99", "2024_08", 2024, 8, *([None] * 5), 0, *([None] * len(PREVIOUS)), False))
    schema = "gsis_id string, game_id string, season long, week long, " + ", ".join(f"{c} double" for c in TARGETS) \
        + ", prev_games long, " + ", ".join(f"{c} double" for c in PREVIOUS) + ", happened boolean"
    features = spark.createDataFrame(rows, schema)
    games = _schedule(spark, range(1, 9), lambda season, week: (season, week) != (2024, 8))
    found = player_features.project(features, games).toPandas()
    assert found["split"].value_counts().to_dict() == {"holdout": 140, "upcoming": 1} and not found.isna().any().any()
    late = found[(found["week"] > 1) & (found["split"] == "holdout")]
    assert np.abs(late["projected_receptions"] - 5.0 * late["gsis_id"].str[3:].astype(int)).max() < 3
    assert (found["projected_total_tds"] >= 0).all()
    assert player_features.project(features.where("season = 2024"), games).count() == 0


def test_bets_follow_odds_and_chances(spark):
    games = spark.createDataFrame(
        [("a", 0.6, 100, -120, 20, 10), ("b", 0.6, 100, -120, 10, 20), ("c", 0.6, 100, -120, 10, 10), ("d", 0.5, -110, -110, 9, 3),
         ("e", 0.3, -200, 150, 3, 9), ("f", 0.5, 0, 150, 3, 9), ("g", 0.5, None, 150, 3, 9), ("h", 0.5, 200, 200, 3, 9)],
        "game_id string, home_win_prob double, home_moneyline long, away_moneyline long, home_score long, away_score long") \
        .selectExpr("*", "2024L season", "1L week")
    found = {r["game_id"]: (r["bet"], round(r["stake"], 6), round(r["profit"], 6)) for r in betting.kelly_bets(games).collect()}
    assert found == {"a": ("home", 0.05, 0.05), "b": ("home", 0.05, -0.05), "c": ("home", 0.05, 0.0), "d": ("none", 0.0, 0.0),
                     "e": ("away", 0.125, 0.1875), "h": ("home", 0.0625, -0.0625)}


def test_later_results_change_no_probability(spark):
    rng = np.random.default_rng(3)
    games = pd.DataFrame([(f"{s}_{w:02}_{i}", s, w, f"T{i}", f"T{(i + w) % 4 + 4}", *map(int, rng.integers(0, 40, 2)))
                          for s in (2023, 2024) for w in range(1, 9) for i in range(4)],
                         columns=["game_id", "season", "week", "home_team", "away_team", "home_score", "away_score"])

    def chances(table):
        schedules = spark.createDataFrame(table)
        side = lambda us, them, home: schedules.selectExpr("game_id", f"{us}_team team", "season", "week", f"{home}L is_home",
                                                           f"{us}_score team_score", f"{them}_score opp_score")
        schedule = side("home", "away", 1).unionByName(side("away", "home", 0))
        box = schedule.selectExpr("game_id", "team", "team_score / 10.0D passing_epa", "opp_score / 10.0D rushing_epa")
        features = model.game_features(schedules, model.team_form(schedule, box, betting.earlier_weeks()))
        return {r["game_id"]: r["home_win_prob"] for r in betting.win_probabilities(features).collect()}

    changed = games.copy()
    changed.loc[(changed["season"] == 2024) & (changed["week"] >= 5), "home_score"] = 99
    first, second = chances(games), chances(changed)
    assert len(first) == 32 and all(0 < p < 1 for p in first.values())
    different = {game for game in first if abs(first[game] - second[game]) > 1e-12}
    assert different and min(different) > "2024_06"
    assert chances(games[games["season"] == 2024]) == {}


def test_pairs_of_columns_leave_missing_values_out(spark):
    rng = np.random.default_rng(2)
    table = pd.DataFrame(rng.normal(1e6, 1, (200, 4)), columns=["d", "b", "a", "c"])
    table["a"] = table["b"] * 2 + rng.normal(0, 0.5, 200)
    table = table.mask(rng.random(table.shape) < 0.2)
    table["same"], table["none"] = 7.0, np.nan
    found = pair_correlations(spark.createDataFrame(table).repartition(3), table.columns).collect()
    expected = table.corr()
    assert len(found) == 15
    for r in found:
        one, other = r["metric_a"], r["metric_b"]
        assert one < other and r["n"] == (table[one].notna() & table[other].notna()).sum()
        if {"same", "none"} & {one, other}:
            assert r["correlation"] is None
        else:
            assert r["correlation"] == pytest.approx(expected.loc[one, other], abs=1e-6)


def test_player_games_with_open_rows_are_left_out(spark):
    box = spark.createDataFrame([("1", "g", 2024, 5), ("2", "g", 2024, 6), ("2", "g", 2024, 7), ("3", "g", 2024, 8), ("3", "g", 2024, 8)],
                                "gsis_id string, game_id string, season long, yards long")
    roles = spark.createDataFrame([("1", "g", "A", 0.5), ("4", "g", "A", 1.5), ("4", "g", "B", 2.5), ("5", "g", "B", 3.5)],
                                  "gsis_id string, game_id string, team string, epa double")
    assert sorted(map(tuple, correlations.joined_metrics(box, roles).collect()), key=str) == [(5, 0.5), (8, None), (None, 3.5)]


def test_lost_players_are_found_by_id_and_name(spark):
    snaps = spark.createDataFrame([("x", "g1", " Al Bo\t"), ("x", "g1", "Al Bo"), ("x", "g2", None), ("y", "g1", " "), ("z", "g1", "Al Bo")],
                                  "pfr_player_id string, game_id string, player string")
    weekly = spark.createDataFrame([("x", "g3", "A. Bo"), (None, "g3", "Al Bo")], "pfr_player_id string, game_id string, pfr_player_name string")
    players = spark.createDataFrame([("00-1", "AL BO", "x"), ("00-2", "al bo ", None), ("00-3", "", "q"), ("00-4", "a. bo", "q")],
                                    "gsis_id string, display_name string, pfr_id string")
    bridge = spark.createDataFrame([("z",)], "pfr_player_id string")
    found = completeness.repair_candidates(snaps, weekly, bridge, players)
    assert {tuple(r) for r in found.collect()} == {
        ("x", "00-1", "AL BO", "id", 3), ("x", "00-2", "al bo ", "name", 3), ("x", "00-4", "a. bo", "name", 3), ("y", None, None, None, 1)}
