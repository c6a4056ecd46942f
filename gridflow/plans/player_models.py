"""Player baselines: yardage by ridge regression, touchdowns by Poisson regression.

Both predict a player-game from the player's rolling form, the averages of the
previous (up to) four games of the same season (``marts.rolling_form``), so a
game's features never include the game itself. Missing form (a player's first
game of a season, or earlier games without the count) enters as 0 together
with an indicator, so every game gets a prediction.

Models are Spark ML estimators trained on every season but the latest and
applied to all player-games; the ``split`` column tells the held-out games
apart. Ridge regression solves the normal equations from one distributed pass;
the Poisson model runs iteratively reweighted least squares, one distributed
pass per iteration over the cached training rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.plans.feeds import feed_output
from gridflow.plans.marts import FORM_COUNTS, rolling_form

YARD_COLUMNS = ["passing_yards", "rushing_yards", "receiving_yards"]
BOX_COLUMNS = ["season", "week", "team", *FORM_COUNTS]
FEATURES = [f"form_{c}" for c in FORM_COUNTS] + ["form_games", "has_form"]


def _sum_present(columns: list[str]) -> Column:
    """Sum of the present values; null when all are missing."""
    present = F.greatest(*[F.col(c).isNotNull().cast("int") for c in columns]) == 1
    total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns[1:]),
                F.coalesce(F.col(columns[0]), F.lit(0)))
    return F.when(present, total.cast("double"))


def player_game_features(box: DataFrame) -> DataFrame:
    """Per player-game: form features (missing as 0, with ``has_form``) and both targets."""
    form = rolling_form(box, carry=[_sum_present(YARD_COLUMNS).alias("scrimmage_yards"),
                                    F.col("total_tds").cast("double").alias("touchdowns")])
    has_form = F.greatest(*[F.col(f"form_{c}").isNotNull().cast("double") for c in FORM_COUNTS])
    return form.select(
        "gsis_id", "season", "week", "game_id", "team",
        *[F.coalesce(F.col(f"form_{c}"), F.lit(0.0)).alias(f"form_{c}") for c in FORM_COUNTS],
        F.col("form_games").cast("double").alias("form_games"),
        has_form.alias("has_form"), "scrimmage_yards", "touchdowns")


def _holdout(features: DataFrame, holdout_season: int | None) -> int:
    """The first season kept for testing; past the last one if there is none earlier to learn from."""
    first, last = features.agg(F.min("season"), F.max("season")).first()
    season = last if holdout_season is None else holdout_season
    return season if first is None or first < season else last + 1


def _train_rows(features: DataFrame, label: str, holdout_season: int) -> DataFrame:
    return features.where(F.col(label).isNotNull() & (F.col("season") < holdout_season))


def _split(holdout_season: int) -> Column:
    """'test' from the holdout season on, 'train' before it, null without a season."""
    season = F.col("season")
    return F.when(season >= holdout_season, "test").when(season < holdout_season, "train") \
        .alias("split")


def fit_yardage(features: DataFrame, holdout_season: int | None = None,
                reg_param: float = 1.0) -> DataFrame:
    """Ridge regression of scrimmage yards on form; every player-game scored."""
    season = _holdout(features, holdout_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="scrimmage_yards",
                         regParam=reg_param, elasticNetParam=0.0, solver="normal"),
    ]).fit(_train_rows(features, "scrimmage_yards", season))
    return model.transform(features).select(
        "gsis_id", "season", "week", "game_id", "team", "scrimmage_yards",
        F.col("prediction").alias("predicted_yards"), _split(season))


def fit_touchdowns(features: DataFrame, holdout_season: int | None = None,
                   reg_param: float = 0.01) -> DataFrame:
    """Poisson regression (log link) of touchdowns on form; the expected count per game."""
    season = _holdout(features, holdout_season)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        GeneralizedLinearRegression(featuresCol="features", labelCol="touchdowns",
                                    family="poisson", link="log", regParam=reg_param,
                                    maxIter=50),
    ]).fit(_train_rows(features, "touchdowns", season))
    return model.transform(features).select(
        "gsis_id", "season", "week", "game_id", "team", "touchdowns",
        F.col("prediction").alias("expected_touchdowns"), _split(season))


def player_yardage_baseline(spark: SparkSession, root: str) -> DataFrame:
    return fit_yardage(player_game_features(feed_output(spark, root, "player_game_box_scores", BOX_COLUMNS)))


def player_touchdown_baseline(spark: SparkSession, root: str) -> DataFrame:
    return fit_touchdowns(player_game_features(feed_output(spark, root, "player_game_box_scores", BOX_COLUMNS)))
