"""Stored tables, keyed upserts, the gate and the load jobs."""

import os

import pytest
from pyspark.sql import functions as F

from gridflow.operators.quality import GateError
from gridflow.plans import jobs
from gridflow.plans.gate import run_gate
from gridflow.sources import store


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_upsert_inserts_overwrites_with_nulls_and_keeps_omitted(spark, scratch):
    t = "fantasy_football_ids"
    first = spark.createDataFrame([("p1", "00-1", "s1", "e1"), ("p2", "00-2", "s2", "e2")],
                                  "pfr_player_id string, gsis_id string, sportradar_id string, "
                                  "espn_id string")
    store.upsert(spark, scratch, t, first)
    # p1: supplied NULL overwrites, omitted espn_id keeps its value; p3 is new
    second = spark.createDataFrame([("p1", "00-9", None), ("p3", "00-3", "s3")],
                                   "pfr_player_id string, gsis_id string, sportradar_id string")
    store.upsert(spark, scratch, t, second)
    got = _rows(store.read_table(spark, scratch, t), ["pfr_player_id", "gsis_id", "sportradar_id",
                                                      "espn_id", "mfl_id"])
    assert got == [("p1", "00-9", None, "e1", None), ("p2", "00-2", "s2", "e2", None),
                   ("p3", "00-3", "s3", None, None)]
    # applying the same batch again changes nothing
    store.upsert(spark, scratch, t, second)
    assert _rows(store.read_table(spark, scratch, t),
                 ["pfr_player_id", "gsis_id", "sportradar_id", "espn_id", "mfl_id"]) == got


def test_upsert_rewrites_only_touched_seasons(spark, scratch):
    t = "snap_count"
    schema = "game_id string, pfr_player_id string, season bigint, offense_pct double"
    store.upsert(spark, scratch, t, spark.createDataFrame(
        [("2023_01_A_B", "p1", 2023, 0.5), ("2024_01_A_B", "p1", 2024, 0.6)], schema))
    path = store.table_path(scratch, t)
    before = store.current_folders(spark, path)
    store.upsert(spark, scratch, t, spark.createDataFrame(
        [("2024_01_A_B", "p1", 2024, 0.7), ("2024_02_A_B", "p1", 2024, 0.8)], schema))
    after = store.current_folders(spark, path)
    assert after["_season=2023"] == before["_season=2023"]
    assert after["_season=2024"] != before["_season=2024"]
    assert sorted(os.listdir(os.path.dirname(after["_season=2024"]))) == ["._SUCCESS.crc", "_SUCCESS", "_season=2024"]
    got = _rows(store.read_table(spark, scratch, t), ["game_id", "offense_pct"])
    assert got == [("2023_01_A_B", 0.5), ("2024_01_A_B", 0.7), ("2024_02_A_B", 0.8)]


@pytest.mark.parametrize("table, schema, first, second", [
    ("fantasy_football_ids", "pfr_player_id string, gsis_id string", [("p1", "00-1"), ("p2", "00-2")],
     [("p2", "00-9"), ("p3", "00-3")]),
    ("snap_count", "game_id string, pfr_player_id string, season bigint",
     [("2024_01_A_B", "p1", 2024), ("2024_01_A_B", "p2", 2024)], [("2024_01_A_B", "p3", 2024)]),
])
def test_a_stopped_upsert_loses_nothing_and_a_rerun_converges(spark, scratch, table, schema, first, second):
    store.upsert(spark, scratch, table, spark.createDataFrame(first, schema))
    columns = [c.split()[0] for c in schema.split(", ")]
    before = _rows(store.read_table(spark, scratch, table), columns)
    batch = spark.createDataFrame(second, schema)

    # Stopped while the batch is computed: one of its rows fails.
    failing = batch.withColumn(columns[1], F.when(F.col(columns[1]).endswith("3"), F.raise_error(F.lit("stop")).cast("string"))
                               .otherwise(F.col(columns[1])))
    with pytest.raises(Exception, match="stop"):
        store.upsert(spark, scratch, table, failing)
    assert _rows(store.read_table(spark, scratch, table), columns) == before

    # Stopped while the new version is written: all its files are there, but not the marker.
    store.upsert(spark, scratch, table, batch)
    after = _rows(store.read_table(spark, scratch, table), columns)
    path = store.table_path(scratch, table)
    newest = sorted(n for n in os.listdir(path) if n.startswith(store.VERSION))[-1]
    os.remove(os.path.join(path, newest, "_SUCCESS"))
    assert _rows(store.read_table(spark, scratch, table), columns) == before
    store.upsert(spark, scratch, table, batch)
    assert _rows(store.read_table(spark, scratch, table), columns) == after
    assert len(after) == len(before) + 1


def test_upsert_rejects_unknown_columns(spark, scratch):
    df = spark.createDataFrame([("p1", "x")], "pfr_player_id string, nope string")
    with pytest.raises(ValueError):
        store.upsert(spark, scratch, "fantasy_football_ids", df)


def test_latest_wins_in_any_order(spark, scratch):
    from datetime import datetime

    schema = "player_id string, game_id string, passing_yards bigint, loaded_at timestamp_ntz"
    t1, t2, t3 = datetime(2024, 1, 1), datetime(2024, 1, 2), datetime(2024, 1, 3)
    new = spark.createDataFrame([("a", "2024_01_X_Y", 300, t3), ("b", "2024_01_X_Y", 10, t1)], schema)
    old = spark.createDataFrame([("a", "2024_01_X_Y", 100, t1), ("a", "2024_01_X_Y", 200, t2),
                                 ("b", "2024_01_X_Y", 10, t1)], schema)
    path = os.path.join(scratch, "latest")
    for batch in (new, old, new):
        store.upsert_latest(spark, path, batch, ["player_id", "game_id"], "loaded_at")
    got = _rows(store.read_latest_table(spark, path), ["player_id", "passing_yards"])
    assert got == [("a", 300), ("b", 10)]


def test_gate_fails_on_null_keys_and_writes_nothing(spark, data_root, scratch):
    odd = f"{data_root}/odd"
    with pytest.raises(GateError) as err:
        run_gate(spark, odd, "player_game_box_scores")
    assert any(f.check == "null_key" and f.column == "season" for f in err.value.findings)
    report = jobs.backfill(spark, odd, scratch,
                           feeds=["player_game_box_scores", "player_dimension"])
    rows = {r["feed"]: r for r in report.collect()}
    assert rows["player_game_box_scores"]["status"] == "failed"
    assert rows["player_game_box_scores"]["rows"] == 0
    assert rows["player_dimension"]["status"] == "ok"
    assert store.read_table(spark, scratch, "weekly_player_data").count() == 0
    assert store.read_table(spark, scratch, "player_info").count() == rows["player_dimension"]["rows"]


def test_unknown_feed_fails_before_loading(spark, data_root, scratch):
    with pytest.raises(ValueError):
        jobs.backfill(spark, f"{data_root}/sf0.001", scratch, feeds=["player_dimension", "nope"])
    assert not os.path.exists(os.path.join(scratch, "player_info"))


def test_weekly_refresh_matches_backfill_and_is_idempotent(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    feeds = ["team_game_schedule", "player_game_box_scores", "player_game_snap_counts"]
    full = os.path.join(scratch, "full")
    jobs.backfill(spark, root, full, feeds=feeds)
    season, week = jobs.latest_period(spark, root)
    inc = os.path.join(scratch, "inc")
    for _ in range(2):
        report = jobs.weekly_refresh(spark, root, inc, season, week, feeds=feeds)
        assert {r["status"] for r in report.collect()} == {"ok"}
    for table in ("sched_final", "weekly_player_data", "snap_count"):
        expect = store.read_table(spark, full, table).where(
            (F.col("season") == season) & (F.col("week") == week))
        got = store.read_table(spark, inc, table)
        assert got.count() == expect.count() > 0
        assert got.exceptAll(expect).count() == 0


def test_backfill_rerun_converges(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    first = {r["feed"]: r["rows"] for r in jobs.backfill(spark, root, scratch).collect()}
    counts = {n: store.read_table(spark, scratch, jobs.FEEDS[n].table).count() for n in first}
    second = {r["feed"]: r["status"] for r in jobs.backfill(spark, root, scratch).collect()}
    assert set(second.values()) == {"ok"}
    assert counts == first
    assert {n: store.read_table(spark, scratch, jobs.FEEDS[n].table).count() for n in first} == counts


def test_season_filter_reaches_the_scan(spark, data_root):
    from gridflow.plans.feeds import build_feed

    df = build_feed(spark, f"{data_root}/sf0.001", "player_game_box_scores", seasons=[2024])
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scan) == 1 and "EqualTo(season,2024)" in scan[0].split("PushedFilters")[1]


def test_small_batch_merge_streams_the_stored_season_without_a_shuffle(spark, scratch):
    t = "snap_count"
    schema = "game_id string, pfr_player_id string, season bigint, offense_pct double"
    stored = [(f"2024_{w:02d}_A_B", f"p{i}", 2024, 0.5) for w in range(1, 5) for i in range(20)]
    store.upsert(spark, scratch, t, spark.createDataFrame(stored, schema))
    batch = store.conform(spark.createDataFrame([("2024_05_A_B", "p1", 2024, 0.7)], schema), t) \
        .withColumn(store.PARTITION, F.lit(2024).cast("long"))
    batch.write.parquet(os.path.join(scratch, "batch"))
    batch = spark.read.parquet(os.path.join(scratch, "batch"))
    current = store.read_table(spark, scratch, t, with_partition=True)
    columns = list(current.columns)
    merged = store.merge_rows(current, batch, ("pfr_player_id", "game_id", store.PARTITION),
                              columns)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    anti = next(i for i, line in enumerate(lines) if "LeftAnti" in line)
    assert "BroadcastHashJoin" in lines[anti]
    # the stored rows go from the scan to the anti join without a shuffle
    scan = next(i for i, line in enumerate(lines) if i > anti and "FileScan parquet" in line)
    assert "Exchange" not in "".join(lines[anti + 1:scan + 1])
    assert merged.count() == len(stored) + 1


def test_reloaded_rows_replace_stored_ones_without_meeting_them(spark, scratch):
    t = "snap_count"
    schema = "game_id string, pfr_player_id string, season bigint, offense_pct double"
    rows = lambda low, high, pct: [(f"2024_{w:02d}_A_B", "p1", 2024, pct) for w in range(low, high)]
    store.upsert(spark, scratch, t, spark.createDataFrame(rows(1, 11, 0.5), schema))
    batch = store.conform(spark.createDataFrame(rows(2, 14, 0.7), schema), t).withColumn(store.PARTITION, F.lit(2024).cast("long"))
    current = store.read_table(spark, scratch, t, with_partition=True)
    merged = store.merge_rows(current, batch, ("pfr_player_id", "game_id", store.PARTITION), current.columns)
    assert "Outer" not in merged._jdf.queryExecution().executedPlan().toString()
    want = [(r[0], r[3]) for r in rows(1, 2, 0.5) + rows(2, 14, 0.7)]
    assert _rows(merged, ["game_id", "offense_pct"]) == want
    store.upsert(spark, scratch, t, batch.drop(store.PARTITION))
    assert _rows(store.read_table(spark, scratch, t), ["game_id", "offense_pct"]) == want


def test_superseded_versions_go_but_open_readers_keep_theirs(spark, scratch, monkeypatch):
    row = lambda season, week: spark.createDataFrame([("00-1", season, week, week)], "id string, season long, week long, v long")
    path = f"{scratch}/latest"
    write = lambda season, week: store.upsert_latest(spark, path, row(season, week), ["id"], "week", F.col("season"))
    versions = lambda: [n for n in os.listdir(path) if n.startswith(store.VERSION)]
    write(2023, 1)
    monkeypatch.setattr(store, "_written", {})  # what an earlier process wrote is not this one's to remove
    write(2023, 2)
    for week in range(1, 11):
        write(2024, week)
        if week == 6:
            reader = store.read_latest_table(spark, path)
    assert len(versions()) == 3 + store.KEPT_VERSIONS
    assert sorted((r["season"], r["v"]) for r in reader.collect()) == [(2023, 2), (2024, 6)]
    assert sorted((r["season"], r["v"]) for r in store.read_latest_table(spark, path).collect()) == [(2023, 2), (2024, 10)]
