"""Reloading stored weeks that late deliveries outdated, on made-up snap counts."""

import datetime as dt

from gridflow.plans import late_deliveries as late
from gridflow.plans.feeds import FEEDS, SNAP_COLUMNS, output_columns
from gridflow.sources.store import read_table, upsert

NAME = "player_game_snap_counts"
TABLE = FEEDS[NAME].table
SUNDAY, REFRESH = dt.datetime(2024, 9, 8), dt.datetime(2024, 9, 10, 10)


def _delivery(player, week, snaps, at, game="g"):
    values = {c: None for c in SNAP_COLUMNS} | {"pfr_player_id": player, "game_id": f"{game}{week}", "season": 2024, "week": week,
                                                "team": "A", "offense_snaps": snaps, "loaded_at": at}
    return tuple(values[c] for c in [*SNAP_COLUMNS, "loaded_at"])


def test_only_outdated_weeks_are_loaded_again(spark, scratch):
    kinds = {"season": "long", "week": "long", "loaded_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {kinds.get(c, 'double' if c.endswith(('_snaps', '_pct')) else 'string')}" for c in [*SNAP_COLUMNS, "loaded_at"])
    hour, week = dt.timedelta(hours=1), dt.timedelta(7)
    rows = [
        _delivery("kept", 1, 10.0, SUNDAY), _delivery("kept", 1, 10.0, REFRESH + hour),  # only the time changed
        _delivery("on time", 1, 10.0, SUNDAY), _delivery("on time", 1, 11.0, REFRESH),
        _delivery("corrected", 2, 10.0, SUNDAY + week), _delivery("corrected", 2, 12.0, REFRESH + week + hour),
        _delivery("emptied", 2, 10.0, SUNDAY + week), _delivery("emptied", 2, None, REFRESH + week + hour),
        _delivery("missing", 2, 7.0, REFRESH + week + hour),
        _delivery("open", 1, 1.0, SUNDAY), _delivery("open", 1, 2.0, REFRESH + hour), _delivery("open", 1, 3.0, REFRESH + hour),
        _delivery("unscheduled", 3, 5.0, SUNDAY), _delivery("no week", None, 5.0, SUNDAY),
    ]
    root, warehouse = f"{scratch}/raw", f"{scratch}/warehouse"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/snaps.parquet")
    games = [("a", 2024, 1, "2024-09-05"), ("b", 2024, 1, "2024-09-08"), ("c", 2024, 2, "2024-09-15"), ("d", 2024, 3, "soon")]
    spark.createDataFrame(games, "game_id string, season long, week long, gameday string").write.parquet(f"{root}/schedules.parquet")

    known = late.weekly_deliveries(spark, root, NAME).where("__loaded_at <= __refreshed_at")
    stored = late.latest_deliveries(known, NAME).select(*output_columns(NAME))
    upsert(spark, warehouse, TABLE, stored, FEEDS[NAME].key)
    report = late.reload_stale_weeks(spark, root, warehouse, [NAME]).collect()
    assert sorted(map(tuple, report)) == [(NAME, 2024, 2, REFRESH + week, 1, 2)]
    now = {r["pfr_player_id"]: (r["team"], r["offense_snaps"]) for r in read_table(spark, warehouse, TABLE).collect()}
    # The first week isn't stale, so its undecided player stays as stored.
    assert now == {"open": ("A", 1.0), "kept": ("A", 10.0), "on time": ("A", 11.0), "corrected": ("A", 12.0), "emptied": ("A", None), "missing": ("A", 7.0)}
    assert late.reload_stale_weeks(spark, root, warehouse, [NAME]).count() == 0
