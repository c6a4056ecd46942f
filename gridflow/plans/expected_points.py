"""Expected fantasy points: what a player's opportunities in a game bring on average.

Opportunities are the plays a player took part in as passer, rusher and receiver, described by
field position and target depth, never by what came of them. Their worth is a linear model of
fantasy points. Each season is valued by a model that the other seasons taught, so no box score
of a season influences its own expectations.

The model needs only sums of products over the player-games, one small table for each season.
Tasks add these up, and the driver solves one system of about twenty equations a season.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import null_if_nan
from gridflow.plans.feeds import BOX_SCORE_POSITION_GROUPS
from gridflow.plans.player_features import latest_rows, mean_of_distinct
from gridflow.session import ensure_checkpoint_dir
from gridflow.sources.raw import read_raw

ROLES = {"pass": "passer_player_id", "rush": "rusher_player_id", "target": "receiver_player_id"}
#: Yards to the end zone within which a play counts as near it, and as at the goal line.
NEAR, GOAL_LINE = 20, 5


def opportunities(plays: DataFrame) -> DataFrame:
    """``gsis_id, game_id`` and, for each role, counts of the player's plays by kind.

    Plays that agree in players, field position and depth are one play, whatever else their
    repeats say. Missing positions and depths add nothing but the play itself.
    """
    number = lambda c: null_if_nan(F.col(c).cast("double")).alias(c)
    distinct = plays.select("game_id", "play_id", *ROLES.values(), number("yardline_100"), number("air_yards")).distinct()
    role = lambda name, c: F.struct(F.lit(name).alias("role"), F.col(c).alias("gsis_id"))
    rows = distinct.select("game_id", "yardline_100", "air_yards", F.inline(F.array(*[role(*r) for r in ROLES.items()]))) \
        .where("gsis_id is not null")

    def counts(name: str) -> list[Column]:
        of_role = lambda value: F.sum(F.when(F.col("role") == name, value).otherwise(0.0))
        yes = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
        found = {"any": F.max((F.col("role") == name).cast("double")), "plays": of_role(F.lit(1.0)),
                 "near": of_role(yes(F.col("yardline_100") <= NEAR)), "goal": of_role(yes(F.col("yardline_100") <= GOAL_LINE))}
        if name != "rush":
            found |= {"depth": of_role(F.coalesce("air_yards", F.lit(0.0))), "end_zone": of_role(yes(F.col("air_yards") >= F.col("yardline_100")))}
        return [value.alias(f"{name}_{kind}") for kind, value in found.items()]

    return rows.groupBy("gsis_id", "game_id").agg(*[c for name in ROLES for c in counts(name)])


def _season_sums(rows: DataFrame) -> dict[int, np.ndarray]:
    """For each season, the products of ``[1, x, points]`` with themselves, summed over its rows."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            seasons, points = batch["season"].to_numpy(), batch["fantasy_points"].to_numpy()
            if not len(points):
                continue
            x = np.column_stack([np.ones(len(points)), batch["x"].flatten().to_numpy().reshape(len(points), -1), points])
            for season in np.unique(seasons):
                of = x[seasons == season]
                sums[season] = sums.get(season, 0.0) + of.T @ of
        flat = [(int(season), i, v) for season, total in sums.items() for i, v in enumerate(total.ravel())]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in flat], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                         ["season", "place", "value"])

    merged = rows.mapInArrow(add_up, "season long, place long, value double").groupBy("season", "place").agg(F.sum("value").alias("value"))
    found: dict[int, list] = {}
    for r in merged.orderBy("season", "place").collect():
        found.setdefault(r["season"], []).append(r["value"])
    return {season: np.reshape(values, (int(len(values) ** 0.5), -1)) for season, values in found.items()}


def _weights(sums: list[np.ndarray], ridge: float) -> list[float]:
    """Constant and weights of a ridge regression on standardised inputs, from summed products."""
    total = np.sum(sums, axis=0)
    means = total[0] / total[0, 0]
    spread = total / total[0, 0] - np.outer(means, means)
    scale = np.sqrt(np.maximum(np.diag(spread)[1:-1], 0))
    used = scale > 1e-9
    weights = np.zeros(len(scale))
    if used.any():
        own = spread[1:-1, 1:-1][np.ix_(used, used)] / np.outer(scale[used], scale[used])
        weights[used] = np.linalg.solve(own + ridge * np.eye(used.sum()), spread[1:-1, -1][used] / scale[used]) / scale[used]
    return [float(means[-1] - weights @ means[1:-1]), *map(float, weights)]


def expected_points(player_games: DataFrame, schedules: DataFrame, plays: DataFrame, ridge: float = 0.001) -> DataFrame:
    """``gsis_id, game_id, season, week, fantasy_points, expected_points, points_over_expected``.

    One row for each box score of a scheduled game. Of several deliveries the latest counts, and
    the mean of its different values. A player-game without plays has no opportunities and is worth
    what such games bring. Without points in any other season there is no expectation.
    """
    spark, by_game = player_games.sparkSession, ["gsis_id", "game_id"]
    ensure_checkpoint_dir(spark)
    box = player_games.where(F.col("position_group").isin(BOX_SCORE_POSITION_GROUPS)) \
        .select(F.col("player_id").alias("gsis_id"), "game_id", "loaded_at", null_if_nan("fantasy_points_ppr").alias("fantasy_points"))
    points = latest_rows(box, by_game, "loaded_at").groupBy(*by_game).agg(mean_of_distinct("fantasy_points"))
    chances = opportunities(plays)
    inputs = [F.coalesce(c, F.lit(0.0)) for c in chances.columns if c not in by_game]
    rows = points.join(schedules.select("game_id", "season", "week"), "game_id").join(chances, by_game, "left") \
        .select(*by_game, "season", "week", "fantasy_points", F.array(*inputs).alias("x")).checkpoint()

    sums = _season_sums(rows.where("fantasy_points is not null").select("season", "fantasy_points", "x"))
    seasons = [r["season"] for r in rows.select("season").distinct().collect()]
    others = {season: [s for other, s in sums.items() if other != season] for season in seasons}
    models = spark.createDataFrame([(season, _weights(s, ridge)) for season, s in others.items() if s], "season long, weights array<double>")
    products = F.zip_with(F.concat(F.array(F.lit(1.0)), "x"), "weights", lambda x, w: x * w)
    expected = F.when(F.col("weights").isNotNull(), F.aggregate(products, F.lit(0.0), lambda total, v: total + v))
    return rows.join(F.broadcast(models), "season", "left").withColumn("expected_points", expected).select(
        *by_game, "season", "week", "fantasy_points", "expected_points",
        (F.col("fantasy_points") - F.col("expected_points")).alias("points_over_expected"))


def expected_fantasy_points(spark: SparkSession, root: str) -> DataFrame:
    return expected_points(*(read_raw(spark, root, t) for t in ("player_games", "schedules", "plays")))
