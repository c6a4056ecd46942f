"""Properties: the upsert matches a plain model of keyed upserts; results ignore partitioning."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridflow.plans import feeds
from gridflow.sources import store
from gridflow.sources.raw import read_raw

TABLE = "snap_count"
KEY = ("pfr_player_id", "game_id")
VALUES = ("offense_pct", "defense_pct")
GAMES = ["2023_01_A_B", "2023_02_A_B", "2024_01_A_B"]   # two seasons, so two partitions

# Shares are multiples of 1/8 (exact in binary) or missing.
share = st.one_of(st.none(), st.integers(0, 8).map(lambda k: k / 8))
key = st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.sampled_from(GAMES))
batch = st.tuples(
    st.sampled_from([VALUES, VALUES[:1], VALUES[1:]]),        # which value columns are supplied
    st.dictionaries(key, st.tuples(share, share), min_size=1, max_size=5),
)


def _apply(model, columns, rows):
    """Keyed upsert on a dict: insert new keys, overwrite supplied columns, keep the rest."""
    for k, values in rows.items():
        stored = model.setdefault(k, {c: None for c in VALUES})
        for c, v in zip(VALUES, values):
            if c in columns:
                stored[c] = v


def _frame(spark, columns, rows):
    data = [(p, g, int(g[:4]), *[v for c, v in zip(VALUES, values) if c in columns])
            for (p, g), values in rows.items()]
    schema = "pfr_player_id string, game_id string, season bigint, " + \
        ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(data, schema)


def _stored(spark, warehouse):
    rows = store.read_table(spark, warehouse, TABLE).select(*KEY, *VALUES).collect()
    return {(r["pfr_player_id"], r["game_id"]): {c: r[c] for c in VALUES} for r in rows}


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(batch, min_size=1, max_size=3))
def test_upsert_matches_keyed_model_and_reapplying_changes_nothing(spark, tmp_path_factory, batches):
    warehouse = str(tmp_path_factory.getbasetemp() / f"props-{uuid.uuid4().hex[:8]}")
    model: dict = {}
    for columns, rows in batches:
        store.upsert(spark, warehouse, TABLE, _frame(spark, columns, rows))
        _apply(model, columns, rows)
    assert _stored(spark, warehouse) == model
    columns, rows = batches[-1]
    store.upsert(spark, warehouse, TABLE, _frame(spark, columns, rows))
    assert _stored(spark, warehouse) == model
    assert all(n.startswith(store.VERSION) for n in os.listdir(store.table_path(warehouse, TABLE)))


@pytest.fixture(scope="module")
def small_plays(spark, data_root):
    return read_raw(spark, f"{data_root}/sf0.001", "plays").cache()


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(st.integers(1, 13), st.integers(0, 2**31 - 1))
def test_role_rollup_does_not_depend_on_partitioning(spark, small_plays, partitions, seed):
    def keyed(df):
        return {tuple(r[:3]): r[3:] for r in df.select(*feeds.PLAY_ROLE_OUTPUT).collect()}

    base = keyed(feeds.play_role_rows(small_plays))
    shuffled = small_plays.orderBy(F.rand(seed)).repartition(partitions)
    got = keyed(feeds.play_role_rows(shuffled))
    assert got.keys() == base.keys()
    for k, values in base.items():
        for a, b in zip(got[k], values):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), k
