"""Profiles against brute force over the same rows, plus the exact median operator."""

import math

import numpy as np
import pandas as pd
import pytest

from gridflow.operators import profile
from gridflow.operators.quantiles import exact_median
from gridflow.plans import profiles
from gridflow.sources.raw import read_raw

TABLES = ["schedules", "participation", "roster_weeks", "player_ids", "snaps"]


def _missing(s: pd.Series) -> pd.Series:
    return s.isna()


def _present(df_pd, col):
    s = df_pd[col]
    return s[~s.isna()]


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.mark.parametrize("table", TABLES)
def test_null_rates_distinct_and_top_values(spark, odd, table):
    df = read_raw(spark, odd, table)
    pdf = pd.read_parquet(f"{odd}/{table}.parquet")
    rates = {r["column_name"]: r for r in profile.null_rates(table, df).collect()}
    distinct = {r["column_name"]: r["distinct_values"]
                for r in profile.distinct_counts(table, df).collect()}
    tops = {r["column_name"]: r for r in profile.top_values(table, df).collect()}
    for col in pdf.columns:
        frac = _missing(pdf[col]).mean()
        assert rates[col]["null_fraction"] == pytest.approx(frac)
        assert rates[col]["band"] == ("none" if frac == 0 else "low" if frac * 100 < 10 else "high")
        present = _present(pdf, col)
        if pdf[col].dtype == float:
            present = present.replace(-0.0, 0.0)
        assert distinct[col] == present.nunique()
        if pdf[col].dtype == object and col in tops:
            counts = present.value_counts()
            if counts.empty:
                assert (tops[col]["top_value"], tops[col]["top_count"]) == ("—", 0)
            else:
                best = counts.max()
                value = min(v for v, c in counts.items() if c == best)
                assert tops[col]["top_value"] == value[:40]
                assert tops[col]["top_count"] == best


@pytest.mark.parametrize("table", ["snaps", "schedules", "players"])
def test_numeric_summary_and_ranges(spark, odd, table):
    df = read_raw(spark, odd, table)
    pdf = pd.read_parquet(f"{odd}/{table}.parquet")
    summary = {r["column_name"]: r for r in profile.numeric_summary(table, df).collect()}
    ranges = {r["column_name"]: r for r in profile.numeric_ranges(table, df).collect()}
    for col, row in summary.items():
        v = pdf[col].dropna().astype(float).to_numpy()
        assert row["n"] == len(v)
        if len(v):
            assert row["mean"] == pytest.approx(round(v.mean(), 3), abs=1e-3)
            assert row["median"] == pytest.approx(round(float(np.median(v)), 3), abs=1e-3)
            assert row["min"] == round(v.min(), 3) and row["max"] == round(v.max(), 3)
            assert ranges[col]["min_value"] == v.min() and ranges[col]["max_value"] == v.max()
        if len(v) >= 2:
            assert row["std"] == pytest.approx(round(float(np.std(v, ddof=1)), 3), abs=1e-3)
        else:
            assert row["std"] is None


def test_exact_median_interpolates_and_spans_partitions(spark):
    rows = [("a", float(x)) for x in [1, 2, 3, 4]] + [("b", float(x)) for x in range(1001)] \
        + [("c", 5.0)] * 7 + [("c", 1.0)] * 2 + [("d", None)]
    df = spark.createDataFrame(rows, "g string, value double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "value", partitions=5).collect()}
    assert got == {"a": 2.5, "b": 500.0, "c": 5.0}


def test_approx_play_quantiles_rank_bound(spark, data_root):
    root = f"{data_root}/sf0.01"
    got = profiles.approx_play_quantiles(spark, root).collect()
    pdf = pd.read_parquet(f"{root}/plays.parquet")
    for r in got:
        v = np.sort(pdf.loc[pdf.season == r["season"], r["column_name"]].dropna().to_numpy())
        assert r["n"] == len(v)
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = math.ceil(q * len(v))
            lo = np.searchsorted(v, r[name], "left") + 1
            hi = np.searchsorted(v, r[name], "right")
            assert r[name] in set(v.tolist())
            assert lo - 0.01 * len(v) <= exact_rank <= hi + 0.01 * len(v)


def test_approx_distinct_close_to_exact(spark, odd):
    df = read_raw(spark, odd, "plays")
    exact = {r["column_name"]: r["distinct_values"] for r in profile.distinct_counts("plays", df).collect()}
    approx = {r["column_name"]: r["approx_distinct"] for r in profile.approx_distinct("plays", df).collect()}
    for col, n in exact.items():
        if n == 0:
            assert approx[col] == 0
        else:
            assert abs(approx[col] - n) <= 0.05 * n


def test_table_health_counts(spark, data_root):
    report = {r["feed"]: r for r in profiles.table_health(spark, f"{data_root}/odd").collect()}
    assert report["player_game_snap_counts"]["dupes"] > 0
    assert report["player_game_snap_counts"]["status"] == "DUPE_ERROR"
    assert report["team_game_schedule"]["status"] == "OK"
    assert report["team_game_schedule"]["cols"] == 28


def test_samples_written_and_read_back(spark, data_root, scratch):
    root = f"{data_root}/sf0.001"
    written = {r["feed"]: r["rows_written"] for r in
               profiles.feed_csv_samples(spark, root, scratch, size=50).collect()}
    assert set(written.values()) <= set(range(51)) and max(written.values()) == 50
    back = profiles.csv_sample_readback(spark, root, scratch).collect()
    assert {r["feed"] for r in back} == set(written)
    assert all(r["rows"] == written[r["feed"]] for r in back)


def test_missing_samples_are_named(spark, scratch):
    from gridflow.plans.feeds import FEED_ORDER
    from gridflow.sources.sinks import write_csv_sample

    write_csv_sample(spark.createDataFrame([("A", 3)], "team string, week long"), f"{scratch}/team_game_schedule")
    back = profiles.csv_sample_readback(spark, "unused", scratch).collect()
    assert {r["feed"] for r in back if r["rows"] is None} == set(FEED_ORDER) - {"team_game_schedule"}
    assert [(r["column_name"], r["rows"]) for r in back if r["rows"] is not None] == [("team", 1), ("week", 1)]


def test_an_empty_table_misses_nothing(spark):
    from gridflow.operators.profile import null_fractions

    empty = spark.createDataFrame([], "a long, b string")
    assert [r["null_fraction"] for r in null_fractions("t", empty).collect()] == [0.0, 0.0]


def test_samples_keep_spaces_and_line_ends(spark, tmp_path):
    from gridflow.sources.sinks import read_csv_sample, write_csv_sample

    rows = [(" padded ", 1), ("two\nlines", 2)]
    assert write_csv_sample(spark.createDataFrame(rows, "t string, n int"), str(tmp_path / "s"), 10) == 2
    assert sorted(tuple(r) for r in read_csv_sample(spark, str(tmp_path / "s")).collect()) == rows


def test_overview_counts_values_of_every_type(spark):
    from gridflow.plans.profiles import overview

    rows = [(1, 0.0, True, "b"), (1, -0.0, True, "a"), (2, float("nan"), False, "b"), (None, 1.5, None, None)]
    found = overview("f", spark.createDataFrame(rows, "i long, d double, b boolean, s string"), ["i"]).collect()
    assert [(r["column_name"], r["type_label"], r["distinct_values"], r["summary"]) for r in found] == [
        ("i", "int", 2, "1 .. 2"), ("d", "float", 2, "0.0 .. 1.5"), ("b", "boolean", 2, "true"), ("s", "text", 2, "b")]
