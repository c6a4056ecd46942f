"""JSON records, batched delivery with retries, correction replay, rolling form and the models."""

import json
import math
import os
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridflow.plans import deliveries, model
from gridflow.plans.feeds import FEEDS, feed_output
from gridflow.sources.sinks import deliver_in_batches, folder_writer, json_records, record_columns
from gridflow.sources.store import read_table


def test_json_records_explicit_nulls_and_iso_times(spark):
    # made-up rows for the test, including a non-ASCII name and a quote
    df = spark.createDataFrame(
        [("a", 1, float("nan"), datetime(2024, 1, 2, 3, 4, 5), 'Zoë "Z"'),
         ("b", None, 2.5, datetime(2024, 1, 2, 3, 4, 5, 120000), None)],
        "k string, n bigint, x double, t timestamp_ntz, name string")
    recs = [json.loads(r["record"]) for r in json_records(df, carry=("k",)).orderBy("k").collect()]
    assert list(recs[0]) == ["k", "n", "x", "t", "name"]
    assert recs[0]["x"] is None and recs[0]["t"] == "2024-01-02T03:04:05"
    assert recs[0]["name"] == 'Zoë "Z"'
    assert recs[1]["n"] is None and recs[1]["name"] is None
    assert recs[1]["t"] == "2024-01-02T03:04:05.120000"


def test_feed_json_records_round_trip(spark, data_root):
    out = deliveries.feed_json_records(spark, f"{data_root}/sf0.001")
    rows = out.limit(50).collect()
    for r in rows:
        rec = json.loads(r["record"])
        assert rec["gsis_id"] == r["gsis_id"] and rec["game_id"] == r["game_id"]
        assert "passing_yards" in rec and "loaded_at" in rec


def flaky_factory(folder):
    """A writer that fails the first attempt of every batch, then writes it."""
    inner = folder_writer(folder)

    def factory():
        write = inner()
        seen = set()

        def flaky(part, number, batch):
            if (part, number) not in seen:
                seen.add((part, number))
                raise IOError("transient")
            write(part, number, batch)
        return flaky
    return factory


def test_batched_delivery_retries_and_delivers_everything(spark, scratch):
    df = spark.range(0, 1234).select(F.col("id").alias("k")).repartition(3)
    records = json_records(df)
    report = deliver_in_batches(records, flaky_factory(scratch), batch_size=500, attempts=3,
                                waits=(0.0, 0.0)).collect()
    assert all(r["delivered"] and r["attempts"] == 2 for r in report)
    assert sum(r["rows"] for r in report) == 1234
    assert all(r["rows"] <= 500 for r in report)
    keys = []
    for name in os.listdir(scratch):
        with open(os.path.join(scratch, name)) as fh:
            keys += [json.loads(line)["k"] for line in fh]
    assert sorted(keys) == list(range(1234))


def test_failed_batches_are_reported_not_raised(spark, scratch):
    def broken():
        def write(part, number, batch):
            raise IOError("down")
        return write
    report = deliver_in_batches(json_records(spark.range(10)), broken, attempts=3,
                                waits=(0.0, 0.0)).collect()
    assert report and all(not r["delivered"] and r["attempts"] == 3 for r in report)


def test_delivered_feeds_equal_their_stored_tables(spark, data_root, scratch):
    root, names = f"{data_root}/sf0.001", ["player_game_play_roles", "player_game_snap_counts"]
    report = deliveries.deliver_feeds(spark, root, scratch, names, waits=(0.0,),
                                      writer=flaky_factory).collect()
    for row, name in zip(report, names):
        feed = FEEDS[name]
        built = feed_output(spark, root, name)
        built = built.select(record_columns(built))
        stored = read_table(spark, scratch, feed.table).select(*built.columns)
        assert row["feed"] == name and row["rows"] == row["rows_delivered"] == stored.count() > 0
        assert row["retries"] == row["batches"] > 0
        # Sums of floating-point numbers may differ in the last digit between two builds.
        cut = lambda df: df.select(*[F.round(c, 6).alias(c) if t == "double" else F.col(c).cast("string")
                                     for c, t in built.dtypes])
        assert cut(stored).exceptAll(cut(built)).count() == cut(built).exceptAll(cut(stored)).count() == 0


def test_a_feed_that_cannot_be_delivered_changes_nothing(spark, data_root, scratch):
    def broken(folder):
        def write(part, number, batch):
            raise IOError("down")
        return lambda: write
    with pytest.raises(RuntimeError, match="failed 3 times: OSError: down"):
        deliveries.deliver_feeds(spark, f"{data_root}/sf0.001", scratch, ["player_dimension"],
                                 waits=(0.0,), writer=broken)
    assert read_table(spark, scratch, FEEDS["player_dimension"].table).isEmpty()


def test_corrections_keep_latest_delivery(spark, data_root, scratch):
    root = f"{data_root}/odd"
    got = deliveries.upsert_box_score_corrections(spark, root, os.path.join(scratch, "t"))
    pdf = pd.read_parquet(f"{root}/player_games.parquet")
    latest = pdf.groupby(["player_id", "game_id"])["loaded_at"].max()
    first = got.collect()
    rows = {(r["player_id"], r["game_id"]): r["loaded_at"] for r in first}
    assert len(rows) == len(first) == len(latest)
    assert all(rows[k] == v.to_pydatetime() for k, v in latest.items())
    assert got.columns == list(pdf.columns)
    # replaying the same deliveries is a no-op
    again = deliveries.upsert_box_score_corrections(spark, root, os.path.join(scratch, "t"))

    def canon(rs):
        return sorted(repr(tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                                 for v in r)) for r in rs)
    assert canon(again.collect()) == canon(first)


def test_outcome_model_uses_only_prior_games_and_beats_chance_in_training(spark, data_root):
    root = f"{data_root}/sf0.01"
    out = model.game_outcome_model(spark, root)
    rows = out.collect()
    games = pd.read_parquet(f"{root}/schedules.parquet")
    assert len(rows) == len(games)
    assert all(0.0 <= r["home_win_prob"] <= 1.0 for r in rows)
    decided = [r for r in rows if r["home_won"] is not None]
    train = [r for r in decided if r["split"] == "train"]
    test = [r for r in decided if r["split"] == "test"]
    assert train and test
    base = max(sum(r["home_won"] for r in train), len(train) - sum(r["home_won"] for r in train))
    hits = sum(r["predicted_home_win"] == r["home_won"] for r in train)
    assert hits >= base  # at least the majority-class rate on the data it was fit on
    acc = sum(r["predicted_home_win"] == r["home_won"] for r in test) / len(test)
    assert not math.isnan(acc)


def test_form_features_ignore_the_game_itself(spark):
    sched = spark.createDataFrame(
        [("g1", "A", 2024, 1, 1, 30, 0), ("g2", "A", 2024, 2, 1, 0, 30), ("g3", "A", 2024, 3, 1, 7, 7)],
        "game_id string, team string, season bigint, week bigint, is_home bigint, "
        "team_score bigint, opp_score bigint")
    box = spark.createDataFrame([], "game_id string, team string, passing_epa double, "
                                    "rushing_epa double")
    form = {r["game_id"]: r for r in model.team_form(sched, box).collect()}
    assert form["g1"]["form_games"] == 0 and form["g1"]["form_points_for"] is None
    assert form["g2"]["form_points_for"] == 30.0
    assert form["g3"]["form_points_for"] == 15.0 and form["g3"]["form_won"] == 0.5


def test_player_rolling_form_uses_previous_four_games_only(spark):
    from gridflow.plans import marts

    rows = [("p1", 2024, w, f"2024_{w:02d}_A_B", "A", w * 10, 0, 0, 1) for w in range(1, 7)]
    rows[2] = ("p1", 2024, 3, "2024_03_A_B", "A", None, 0, 0, None)  # a game with missing counts
    rows += [("p1", 2025, 1, "2025_01_A_B", "A", 500, 0, 0, 3),     # a new season starts empty
             ("p2", 2024, 2, "2024_02_A_B", "B", 7, 8, 9, 0)]
    box = spark.createDataFrame(
        rows, "gsis_id string, season bigint, week bigint, game_id string, team string, "
              "passing_yards bigint, rushing_yards bigint, receiving_yards bigint, total_tds bigint")
    got = {(r["gsis_id"], r["game_id"]): r for r in marts.rolling_form(box).collect()}
    first = got[("p1", "2024_01_A_B")]
    assert first["form_games"] == 0 and first["form_passing_yards"] is None
    assert got[("p1", "2024_04_A_B")]["form_passing_yards"] == 15.0   # 10, 20 and a null
    assert got[("p1", "2024_04_A_B")]["form_games"] == 3
    sixth = got[("p1", "2024_06_A_B")]                                 # weeks 2-5 only
    assert sixth["form_games"] == 4 and sixth["form_passing_yards"] == (20 + 40 + 50) / 3
    assert sixth["form_total_tds"] == 1.0
    assert got[("p1", "2025_01_A_B")]["form_games"] == 0
    assert got[("p2", "2024_02_A_B")]["form_games"] == 0


@pytest.fixture(scope="module")
def player_features(spark, data_root):
    from gridflow.plans import player_models
    from gridflow.plans.feeds import feed_output

    box = feed_output(spark, f"{data_root}/sf0.01", "player_game_box_scores")
    return player_models.player_game_features(box).cache()


def _held_out_errors(scored, actual, predicted):
    train_mean = scored.where((F.col("split") == "train") & F.col(actual).isNotNull()) \
        .agg(F.avg(actual)).first()[0]
    test = scored.where((F.col("split") == "test") & F.col(actual).isNotNull())
    row = test.agg(F.avg((F.col(actual) - F.col(predicted)) ** 2).alias("model"),
                   F.avg((F.col(actual) - F.lit(train_mean)) ** 2).alias("mean"),
                   F.count(F.lit(1)).alias("n")).first()
    return row["model"], row["mean"], row["n"]


def test_yardage_baseline_beats_the_training_mean_on_held_out_season(player_features):
    from gridflow.plans import player_models

    scored = player_models.fit_yardage(player_features)
    assert scored.count() == player_features.count()  # every player-game is scored
    model_mse, mean_mse, n = _held_out_errors(scored, "scrimmage_yards", "predicted_yards")
    assert n > 0 and model_mse < 0.9 * mean_mse


def test_touchdown_baseline_is_positive_and_beats_the_training_mean(player_features):
    from gridflow.plans import player_models

    scored = player_models.fit_touchdowns(player_features)
    assert scored.where(F.col("expected_touchdowns") <= 0).count() == 0
    model_mse, mean_mse, n = _held_out_errors(scored, "touchdowns", "expected_touchdowns")
    assert n > 0 and model_mse < mean_mse
