"""Identity clusters against union-find; streamed tables against their batch versions."""

import os

import pandas as pd
import pytest
import pyarrow.parquet as pq

from gridflow.plans import deliveries, feeds, marts
from gridflow.sources.raw import read_raw
from gridflow.sources.store import read_latest_table
from gridflow.streaming import latest, roles


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    return find


def test_id_components_match_union_find(spark, data_root):
    root = f"{data_root}/odd"
    pdf = pd.read_parquet(f"{root}/player_ids.parquet")
    edges = [(("pfr", p), ("gsis", g)) for p, g in zip(pdf.pfr_id, pdf.gsis_id)
             if p is not None and g is not None]
    find = _union_find(edges)
    nodes = {("pfr", p) for p in pdf.pfr_id.dropna()} | {("gsis", g) for g in pdf.gsis_id.dropna()}
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expect = {}
    for group in members.values():
        gsis = sorted(i for k, i in group if k == "gsis")
        label = gsis[0] if gsis else sorted(i for k, i in group)[0]
        for n in group:
            expect[n] = (label, len(group))
    got = {(r["kind"], r["id"]): (r["component"], r["component_size"])
           for r in marts.player_id_components(spark, root).collect()}
    assert got == expect


def _split(src, folder, parts, shuffle=False):
    table = pq.read_table(src)
    if shuffle:
        table = table.take(list(reversed(range(table.num_rows))))
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_streaming_roles_restart_equals_batch(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    landing = os.path.join(scratch, "plays")
    _split(f"{root}/plays.parquet", landing, 6)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    # first run stops after two files; the restart picks up the rest
    q = roles.maintain_play_roles(spark, landing, state, ckpt, available_now=False,
                                  max_files_per_trigger=1)
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(1)
    q.stop()
    q = roles.maintain_play_roles(spark, landing, state, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    got = roles.maintained_play_roles(spark, state)
    expect = feeds.play_role_rows(read_raw(spark, root, "plays"))
    cols = feeds.PLAY_ROLE_OUTPUT

    def keyed(df):
        return {tuple(r[:3]): r[3:] for r in df.select(*cols).collect()}
    g, e = keyed(got), keyed(expect)
    assert g.keys() == e.keys()
    for k in e:
        for a, b in zip(g[k], e[k]):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), k


def test_streaming_latest_box_scores_out_of_order(spark, data_root, scratch):
    root = f"{data_root}/odd"
    landing = os.path.join(scratch, "deliveries")
    _split(f"{root}/player_games.parquet", landing, 5, shuffle=True)
    state = os.path.join(scratch, "table")
    q = latest.maintain_latest_box_scores(spark, landing, state, os.path.join(scratch, "ck"),
                                          max_files_per_trigger=1)
    q.awaitTermination()
    got = read_latest_table(spark, state)
    batch = deliveries.upsert_box_score_corrections(spark, root, os.path.join(scratch, "batch"))
    key_cols = ["player_id", "game_id", "loaded_at"]
    assert got.count() == batch.count() == batch.select("player_id", "game_id").distinct().count()
    assert sorted(got.select(*key_cols).collect()) == sorted(batch.select(*key_cols).collect())


def test_refresh_on_arrival_equals_backfill_and_handles_only_new_files(spark, data_root, scratch):
    from gridflow.plans import jobs
    from gridflow.sources import store
    from gridflow.streaming import arrivals

    root = f"{data_root}/sf0.001"
    landing = os.path.join(scratch, "landing")
    chosen = ["player_game_box_scores", "player_game_play_roles"]
    parts = {}
    for name in chosen:
        raw = feeds.FEEDS[name].raw
        staged = os.path.join(scratch, "parts", raw)
        _split(f"{root}/{raw}.parquet", staged, 3, shuffle=True)
        parts[raw] = sorted(os.listdir(staged))
        os.makedirs(os.path.join(landing, f"{raw}.parquet"))

    def land(i):
        for raw, names in parts.items():
            os.link(os.path.join(scratch, "parts", raw, names[i]),
                    os.path.join(landing, f"{raw}.parquet", names[i]))

    warehouse, state = os.path.join(scratch, "wh"), os.path.join(scratch, "streams")
    land(0)
    land(1)
    first = arrivals.refresh_on_arrival(spark, landing, warehouse, state, chosen,
                                        max_files_per_trigger=1).collect()
    assert [r["feed"] for r in first] == [chosen[0]] * 2 + [chosen[1]] * 2
    assert all(r["status"] == "ok" for r in first)
    land(2)
    second = arrivals.refresh_on_arrival(spark, landing, warehouse, state, chosen).collect()
    assert [(r["feed"], r["batch_id"]) for r in second] == [(chosen[0], 2), (chosen[1], 2)]

    expect_wh = os.path.join(scratch, "expect")
    jobs.backfill(spark, root, expect_wh, chosen)

    def rows(wh, table):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                      for r in store.read_table(spark, wh, table).collect())
    for name in chosen:
        table = feeds.FEEDS[name].table
        assert rows(warehouse, table) == rows(expect_wh, table), name


def test_a_long_chain_is_one_component(spark):
    from gridflow.operators.graph import connected_components

    chain = spark.range(1000).selectExpr("id AS a", "id + 1 AS b")
    found = connected_components(chain, "a", "b")
    assert found.count() == 1001
    assert [r["component"] for r in found.select("component").distinct().collect()] == [0]
