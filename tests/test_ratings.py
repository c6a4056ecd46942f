"""Team ratings against a dense solution of the same equations, on made-up results."""

import numpy as np

from gridflow.plans import ratings

SCHEMA = "game_id string, season long, home_team string, away_team string, home_score long, away_score long"


def test_ratings_solve_every_teams_equation(spark):
    rng = np.random.default_rng(6)
    games = []
    def play(season, home, away, times=1):
        games.extend((season, home, away, int(rng.integers(0, 40)), int(rng.integers(0, 40))) for _ in range(times))
    for i, j in [(0, 1), (1, 2), (2, 3), (3, 0), (0, 2)]:  # a league
        play(2024, f"L{i}", f"L{j}", 2)
    for i in range(3):  # two camps that only play each other
        for j in range(3):
            play(2024, f"A{i}", f"B{j}")
    for i in range(30):  # a chain, and a pair that met in another season
        play(2024, f"C{i}", f"C{i + 1}")
    play(2025, "L0", "L1", 3)
    rows = [(str(k), *g) for k, g in enumerate(games)]
    rows += [("x", 2024, "L0", "L1", None, 3), ("y", 2024, "L0", "L0", 3, 9), ("z", 2025, "Z", "L0", 3, None)]
    found = {(r["season"], r["team"]): r for r in ratings.team_ratings(spark.createDataFrame(rows, SCHEMA)).collect()}

    teams = sorted({(g[0], t) for g in games for t in g[1:3]})
    at = {t: i for i, t in enumerate(teams)}
    matrix, margin = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for season, home, away, scored, allowed in games:
        for one, other, points in ((home, away, scored - allowed), (away, home, allowed - scored)):
            i, j = at[season, one], at[season, other]
            matrix[i, i] += 1
            matrix[i, j] -= 1
            margin[i] += points
    expected = np.linalg.lstsq(matrix, margin, rcond=None)[0]  # the shortest solution averages 0 over each group
    assert set(found) == set(teams)
    for team, i in at.items():
        assert abs(found[team]["rating"] - expected[i]) < 1e-6
        assert found[team]["games"] == matrix[i, i] and abs(found[team]["avg_margin"] - margin[i] / matrix[i, i]) < 1e-9
        assert abs(found[team]["rating"] - found[team]["avg_margin"] - found[team]["schedule_strength"]) < 1e-9


def test_no_results_give_no_ratings(spark):
    assert ratings.team_ratings(spark.createDataFrame([("x", 2024, "A", "B", None, 3)], SCHEMA)).count() == 0
