"""Feed transforms on small hand-made rows, including awkward values."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from gridflow.operators.dedupe import keep_latest
from gridflow.plans import feeds, jobs

PLAY_COLS = feeds.PLAY_INPUTS + ["pass_length"]


def play(**kw):
    base = {c: None for c in PLAY_COLS}
    base.update(game_id="2024_01_AAAA_BBBB", season=2024, week=1, posteam="AAAA")
    base.update(kw)
    return base


def plays_df(spark, rows):
    schema = ", ".join(
        f"{c} string" if c in ("game_id", "posteam", "passer_player_id", "rusher_player_id",
                                "receiver_player_id", "pass_length")
        else f"{c} bigint" if c in ("season", "week") else f"{c} double" for c in PLAY_COLS)
    return spark.createDataFrame([tuple(r[c] for c in PLAY_COLS) for r in rows], schema)


def test_role_rollup_zero_null_and_nan(spark):
    nan = float("nan")
    rows = [
        # a passer whose metrics are all missing still gets zero sums
        play(pass_attempt=1.0, passer_player_id="00-1", epa=nan, qb_dropback=None, cpoe=nan),
        play(pass_attempt=1.0, passer_player_id="00-1", receiver_player_id="00-2", epa=0.5,
             air_yards=20.0, yardline_100=10.0, cpoe=2.0),
        # the same play delivered twice counts twice
        play(rush_attempt=1.0, rusher_player_id="00-2", epa=0.25, yardline_100=3.0),
        play(rush_attempt=1.0, rusher_player_id="00-2", epa=0.25, yardline_100=3.0),
        # NaN air yards is no deep flag; pass_length decides instead
        play(pass_attempt=1.0, receiver_player_id="00-3", air_yards=nan, pass_length="deep"),
        # no team in possession: ignored
        play(posteam=None, pass_attempt=1.0, passer_player_id="00-9", epa=1.0),
        # pass attempt without a passer: no passer row
        play(pass_attempt=1.0, passer_player_id=None, epa=3.0),
    ]
    out = {r["gsis_id"]: r for r in feeds.play_role_rows(plays_df(spark, rows)).collect()}
    assert set(out) == {"00-1", "00-2", "00-3"}
    p = out["00-1"]
    assert p["pbp_pass_epa_total"] == 0.5
    assert p["pbp_dropbacks"] == 0.0
    assert p["pbp_cpoe_mean"] == 2.0
    assert p["pbp_rz_dropbacks"] == 1.0
    assert p["pbp_rush_epa_total"] is None and p["pbp_rec_epa_total"] is None
    r = out["00-2"]
    assert r["pbp_rush_epa_total"] == 0.5 and r["pbp_goal_line_carries"] == 2.0
    assert r["pbp_rec_air_yards"] == 20.0 and r["pbp_deep_targets"] == 1.0
    assert r["pbp_dropbacks"] is None
    assert out["00-3"]["pbp_deep_targets"] == 1.0
    assert out["00-3"]["pbp_rec_air_yards"] == 0.0


def test_role_rollup_plan_scans_once_without_python(spark, data_root):
    from gridflow.sources.raw import read_raw

    df = feeds.play_role_rows(read_raw(spark, f"{data_root}/sf0.001", "plays"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_formations_explode_strip_and_flags(spark):
    rows = [
        Row(nflverse_game_id="g1", play_id=1, possession_team="T", offense_formation="SHOTGUN",
            offense_personnel=None, defenders_in_box="7.0",
            offense_players=" 00-1;\t00-2 ;junk;;00-1", was_pressure=True, time_to_throw="2.5"),
        Row(nflverse_game_id="g1", play_id=2, possession_team="T", offense_formation=None,
            offense_personnel=None, defenders_in_box="x", offense_players="00-1 ",
            was_pressure=None, time_to_throw="NaN"),
        Row(nflverse_game_id="g1", play_id=3, possession_team="T", offense_formation="shotgun",
            offense_personnel=None, defenders_in_box=None, offense_players=None,
            was_pressure=False, time_to_throw="1"),
    ]
    schema = ("nflverse_game_id string, play_id bigint, possession_team string, "
              "offense_formation string, offense_personnel string, defenders_in_box string, "
              "offense_players string, was_pressure boolean, time_to_throw string")
    df = spark.createDataFrame([tuple(r) for r in rows], schema)
    out = {r["gsis_id"]: r for r in feeds.formation_rows(df).collect()}
    assert set(out) == {"00-1", "00-2"}
    a = out["00-1"]
    # listed twice on play 1, once on play 2
    assert a["form_off_snaps"] == 3
    assert a["form_shotgun_pct"] == pytest.approx(2 / 3)
    assert a["form_pressure_rate"] == 1.0
    assert a["form_avg_time_to_throw"] == 2.5
    assert a["form_avg_defenders_box"] == 7.0


def test_schedule_two_rows_and_dates(spark):
    base = dict(game_type="REG", weekday="Sun", gametime="13:00", location="Home", result=3,
                total=30, overtime=0, away_moneyline=120, home_moneyline=-140, spread_line=2.5,
                total_line=44.0, temp=None, wind=None, div_game=0, roof="dome", surface="",
                away_coach="A C", home_coach="H C", stadium="S", away_rest=7, home_rest=6)
    rows = [Row(game_id="2024_01_AAAA_BBBB", season=2024, week=1, gameday="2024-09-08",
                away_team="AAAA", away_score=10, home_team="BBBB", home_score=13, **base),
            Row(game_id="2024_02_AAAA_CCCC", season=2024, week=2, gameday="2024-02-30",
                away_team="AAAA", away_score=None, home_team="CCCC", home_score=None, **base)]
    schema = ("game_id string, season bigint, week bigint, gameday string, away_team string, "
              "away_score bigint, home_team string, home_score bigint, game_type string, "
              "weekday string, gametime string, location string, result bigint, total bigint, "
              "overtime bigint, away_moneyline bigint, home_moneyline bigint, spread_line double, "
              "total_line double, temp double, wind double, div_game bigint, roof string, "
              "surface string, away_coach string, home_coach string, stadium string, "
              "away_rest bigint, home_rest bigint")
    out = feeds.schedule_rows(spark.createDataFrame([tuple(r) for r in rows], schema)).collect()
    assert len(out) == 4
    home = [r for r in out if r["game_id"].endswith("BBBB") and r["is_home"] == 1][0]
    away = [r for r in out if r["game_id"].endswith("BBBB") and r["is_home"] == 0][0]
    assert (home["team"], home["team_score"], home["rest_days"]) == ("BBBB", 13, 6)
    assert (away["team"], away["team_score"], away["rest_days"]) == ("AAAA", 10, 7)
    assert home["spread_from_team"] == away["spread_from_team"] == 2.5
    assert home["gameday"] == date(2024, 9, 8)
    assert all(r["gameday"] is None for r in out if r["game_id"].endswith("CCCC"))
    assert [c for c in feeds.SCHEDULE_COLUMNS] == list(out[0].asDict().keys())


def test_bridge_keeps_newest_complete_mapping(spark):
    rows = [("p1", "00-1", 2023), ("p1", "00-2", 2025), ("p1", None, 2026), ("p2", "00-3", None),
            ("p2", "00-4", 2020), ("p3", "00-5", None)]
    df = spark.createDataFrame(
        [(p, g, "s", "e", "sl", "y", "m", "n", "mn", d) for p, g, d in rows],
        "pfr_id string, gsis_id string, sportradar_id string, espn_id string, sleeper_id string,"
        " yahoo_id string, mfl_id string, name string, merge_name string, db_season bigint")
    built = feeds.bridge_rows(df)
    assert built.count() == 5
    feed = feeds.FEEDS["player_id_bridge"]
    out = {r["pfr_player_id"]: r["gsis_id"] for r in keep_latest(built, feed.key, feed.dedupe_order()).collect()}
    assert out == {"p1": "00-2", "p2": "00-4", "p3": "00-5"}


def test_roster_ids_cleaned_and_latest_status(spark):
    from pyspark.sql import functions as F

    t0, t1 = datetime(2024, 9, 1), datetime(2024, 9, 2)
    rows = [(2024, "T", "QB", "QB", 1, "ACT", "A", " 00-1\t", 1, "REG", "A01", 2, t0),
            (2024, "T", "QB", "QB", 1, "RES", "A", "00-1", 1, "REG", "R01", 2, t1),
            (2024, "T", "QB", "QB", 1, "ACT", "A", "X-9", 1, "REG", "A01", 2, t1),
            (2024, "T", "QB", "QB", 1, "ACT", "A", None, 1, "REG", "A01", 2, t1)]
    df = spark.createDataFrame(rows, "season long, team string, position string, "
                               "depth_chart_position string, jersey_number long, status string, "
                               "full_name string, gsis_id string, week long, game_type string, "
                               "status_description_abbr string, years_exp long, loaded_at timestamp_ntz")
    built = feeds.roster_rows(df)
    out = feeds.visible(keep_latest(built, ["gsis_id", "season", "week"],
                                    [F.col("__loaded_at").desc()])).collect()
    assert len(out) == 1
    assert out[0]["gsis_id"] == "00-1" and out[0]["ros_status"] == "RES"
    assert list(out[0].asDict()) == feeds.ROSTER_OUTPUT


def test_box_scores_filter_drop_and_total_tds(spark, data_root):
    from gridflow.sources.raw import read_raw

    raw = read_raw(spark, f"{data_root}/sf0.001", "player_games")
    out = feeds.player_box_rows(raw)
    assert out.columns == feeds.output_columns("player_game_box_scores")
    groups = {r[0] for r in raw.join(out.select(out.gsis_id.alias("player_id"), "game_id"),
                                     ["player_id", "game_id"], "left_semi")
              .select("position_group").distinct().collect()}
    assert groups <= set(feeds.BOX_SCORE_POSITION_GROUPS)
    for r in out.limit(200).collect():
        expect = sum(v or 0 for v in (r["passing_tds"], r["rushing_tds"], r["receiving_tds"]))
        assert r["total_tds"] == expect
        for c in ("passing_epa", "racr", "wopr"):
            assert r[c] is None or not math.isnan(r[c])


def test_weekly_player_feeds_are_ordered(spark, data_root):
    from gridflow.plans import jobs

    for feed, player in ((jobs.player_week_tracking, "gsis_id"), (jobs.player_game_advanced_stats, "pfr_player_id")):
        keys = [tuple(r) for r in feed(spark, f"{data_root}/sf0.001").select("season", "week", player).collect()]
        assert keys and keys == sorted(keys)


def _write_rows(data_root, folder, name, rows):
    """Write rows as a raw table; columns that a row lacks are null."""
    schema = pq.read_schema(f"{data_root}/sf0.001/{name}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{folder}/{name}.parquet")


def test_tracking_parts_merge_into_ordered_player_weeks(spark, data_root, scratch):
    week = {"season": 2024, "season_type": "REG", "week": 2, "player_gsis_id": "00-2"}
    _write_rows(data_root, scratch, "ngs_weekly", [
        week | {"stat_type": "passing", "aggressiveness": 11.0},
        week | {"stat_type": "rushing", "efficiency": 3.5},
        week | {"stat_type": "receiving", "week": 1, "team_abbr": "A", "avg_yac": 4.0},
        week | {"stat_type": "rushing", "player_gsis_id": "00-1", "efficiency": 2.5},
        week | {"stat_type": "rushing", "player_gsis_id": None, "efficiency": 9.0}])
    got = jobs.player_week_tracking(spark, scratch)
    assert got.columns == feeds.TRACKING_OUTPUT
    assert [tuple(r) for r in got.select("gsis_id", "week", "team", "ng_pass_aggressiveness", "ng_rush_efficiency",
                                         "ng_rec_avg_yac").collect()] == [
        ("00-2", 1, "A", None, None, 4.0), ("00-1", 2, None, None, 2.5, None), ("00-2", 2, None, 11.0, 3.5, None)]


def test_advanced_parts_merge_into_ordered_player_games(spark, data_root, scratch):
    game = {"season": 2024, "week": 2, "game_id": "2024_02_A_B", "pfr_player_id": "b", "team": "A"}
    _write_rows(data_root, scratch, "pfr_weekly", [
        game | {"stat_type": "pass", "times_sacked": 2.0, "def_times_blitzed": 5.0},
        game | {"stat_type": "def", "def_times_blitzed": 1.0},
        game | {"stat_type": "rush", "pfr_player_id": "a", "carries": 7.0},
        game | {"stat_type": "rec", "week": 1, "game_id": "2024_01_A_C", "receiving_drop": 1.0}])
    got = jobs.player_game_advanced_stats(spark, scratch)
    assert got.columns == feeds.ADVANCED_OUTPUT
    assert [tuple(r) for r in got.select("week", "pfr_player_id", "pfr_pass_times_sacked", "pfr_pass_def_blitzed",
                                         "pfr_def_times_blitzed", "pfr_rush_carries", "pfr_rec_drops").collect()] == [
        (1, "b", None, None, None, None, 1.0), (2, "a", None, None, None, 7.0, None), (2, "b", 2.0, 5.0, 1.0, None, None)]
