"""Expected fantasy points on made-up box scores, whose points follow from the plays."""

import datetime as dt

import numpy as np

from gridflow.plans.expected_points import expected_points

BOX = "player_id string, game_id string, position_group string, loaded_at timestamp_ntz, fantasy_points_ppr double"
GAMES = "game_id string, season long, week long"
PLAYS = ("game_id string, play_id long, passer_player_id string, rusher_player_id string, receiver_player_id string, "
         "yardline_100 double, air_yards double, epa double")
AT = dt.datetime(2024, 1, 1)


def _tables(seasons=(2023, 2024, 2025)):
    rng = np.random.default_rng(8)
    box, games, plays = [], [], []
    for season in seasons:
        for week in range(1, 13):
            game = f"{season}_{week}"
            games.append((game, season, week))
            for player in range(6):
                runs = int(rng.integers(0, 9))
                plays += [(game, 100 * player + k, None, f"00-{player}", None, 50.0, None, float(k)) for k in range(runs)]
                box.append((f"00-{player}", game, "RB", AT, 2.0 * runs))
    return box, games, plays


def _result(spark, box, games, plays):
    rows = expected_points(spark.createDataFrame(box, BOX), spark.createDataFrame(games, GAMES), spark.createDataFrame(plays, PLAYS))
    return {(r["gsis_id"], r["game_id"]): r for r in rows.collect()}


def test_opportunities_are_valued_by_other_seasons(spark):
    box, games, plays = _tables()
    odd = [("00-9", "2023_1", "RB", AT, float("nan")), ("00-8", "2023_1", "RB", AT, 1.0),
           ("00-8", "2023_1", "RB", AT + dt.timedelta(1), 3.0), ("00-8", "2023_1", "RB", AT + dt.timedelta(1), 5.0),
           ("00-7", "2023_1", "K", AT, 3.0), ("00-7", "elsewhere", "RB", AT, 3.0)]
    plays += [("2023_1", 900 + k, None, "00-8", None, 50.0, None, 0.0) for k in range(2)]
    found = _result(spark, box + odd, games, plays)
    assert len(found) == len(box) + 2
    for player, game, _, _, points in box:
        assert abs(found[player, game]["expected_points"] - points) < 0.1
    assert found["00-8", "2023_1"]["fantasy_points"] == 4.0
    blank = found["00-9", "2023_1"]
    assert blank["fantasy_points"] is None and blank["points_over_expected"] is None and abs(blank["expected_points"]) < 0.1

    # Neither results of plays, nor repeats, nor the season's own points change its expectations.
    changed = [(*p[:-1], -p[-1]) for p in plays]
    own = [(*b[:-1], b[-1] + 50 * b[1].startswith("2023")) for b in box]
    again = _result(spark, own + odd, games, plays + changed)
    for key, row in found.items():
        if key[1].startswith("2023"):
            assert abs(again[key]["expected_points"] - row["expected_points"]) < 1e-9


def test_one_season_has_no_expectations(spark):
    found = _result(spark, *_tables((2024,)))
    assert found and all(r["expected_points"] is None and r["fantasy_points"] is not None for r in found.values())


def test_no_box_scores(spark):
    assert _result(spark, [], [], []) == {}
