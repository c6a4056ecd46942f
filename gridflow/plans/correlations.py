"""Which player-game metrics repeat one another, across box scores, play roles and formations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.operators.comoments import pair_correlations
from gridflow.plans.feeds import formation_rows, play_role_rows, player_box_rows
from gridflow.plans.player_features import latest_rows
from gridflow.sources.raw import read_raw

KEYS = ["gsis_id", "game_id"]


def metric_columns(df: DataFrame) -> list[str]:
    """The numeric columns but season and week."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in ("season", "week")]


def joined_metrics(*feeds: DataFrame) -> DataFrame:
    """Every feed's metrics side by side, one row for each player-game.

    Player-games with several different rows in a feed are left out: which of them counts is open.
    The feeds meet in one grouping, in which each has at most one row to give.
    """
    parts = [feed.distinct().select(*KEYS, F.lit(i).alias("feed"), *metric_columns(feed)) for i, feed in enumerate(feeds)]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    metrics = [c for feed in feeds for c in metric_columns(feed)]
    one_each = reduce(lambda a, b: a & b, (F.count_if(F.col("feed") == i) <= 1 for i in range(len(feeds))))
    return rows.groupBy(*KEYS).agg(one_each.alias("one_each"), *[F.max(c).alias(c) for c in metrics]).where("one_each").select(*metrics)


def feature_correlations(spark: SparkSession, root: str) -> DataFrame:
    box = latest_rows(player_box_rows(read_raw(spark, root, "player_games")), KEYS, "loaded_at")
    metrics = joined_metrics(box, play_role_rows(read_raw(spark, root, "plays")), formation_rows(read_raw(spark, root, "participation")))
    return pair_correlations(metrics, metrics.columns)
