"""On-field impact against a dense solution of the same least squares problem, on made-up plays."""

import numpy as np

from gridflow.plans import impact

PLAYS = "game_id string, play_id long, season long, defteam string, play_type string, epa double"
FIELD = "nflverse_game_id string, play_id long, offense_players string"


def test_impacts_minimise_the_penalised_errors(spark):
    rng = np.random.default_rng(4)
    plays, field, used = [], [], []
    for k in range(240):
        season, defence = 2023 + k % 2, f"D{rng.integers(4)}"
        players = sorted(f"00-{p}" for p in rng.choice(14, 4, replace=False))
        epa = float(rng.normal())
        plays.append(("g", k, season, defence, "pass" if k % 3 else "run", epa))
        field.append(("g", k, " ;".join([*players[::-1], players[0], "XX-1"])))
        used.append((season, defence, players, epa))
    odd = [("g", 900, 2023, "D1", "punt", 9.0), ("g", 901, 2023, None, "run", 9.0), ("g", 902, 2023, "D1", "run", float("nan")),
           ("g", 903, 2023, "D1", "run", 9.0), ("g", 904, 2023, "D1", "run", 9.0)]
    field += [*field[:9], *[("g", k, "00-1") for k in (900, 901, 902)], ("g", 903, "XX-1"), ("g", 904, None)]
    found = {(r["season"], r["gsis_id"]): r for r in impact.on_field_impact(
        spark.createDataFrame(plays + plays[:20] + odd, PLAYS), spark.createDataFrame(field, FIELD), penalty=7.0).collect()}

    expected = {}
    for season in (2023, 2024):
        rows = [u for u in used if u[0] == season]
        names = sorted({n for _, d, players, _ in rows for n in (d, *players)})
        x = np.array([[1.0, *(n == d or n in players for n in names)] for _, d, players, _ in rows])
        y = np.array([u[3] for u in rows])
        terms = np.linalg.solve(x.T @ x + 7 * np.diag([0, *[1] * len(names)]), x.T @ y)[1:]
        for i, name in enumerate(names):
            if name.startswith("00-"):
                on = x[:, i + 1] > 0
                expected[season, name] = (on.sum(), y[on].mean(), terms[i])
    assert set(found) == set(expected)
    for key, (plays_on, mean, value) in expected.items():
        assert found[key]["plays"] == plays_on
        assert abs(found[key]["avg_epa"] - mean) < 1e-9 and abs(found[key]["impact"] - value) < 1e-6


def test_no_plays_give_no_impacts(spark):
    assert impact.on_field_impact(spark.createDataFrame([], PLAYS), spark.createDataFrame([], FIELD)).count() == 0


def test_lineups_are_never_broadcast(spark, capsys):
    impact.lineups(spark.createDataFrame([], PLAYS), spark.createDataFrame([], FIELD)).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
