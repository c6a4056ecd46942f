"""Game outcome model: predict the home team's win from both teams' recent form.

Form is each team's average over its previous (up to) four games of the same
season: points for and against, win rate, and passing and rushing EPA from the
team box scores. It uses only games played before the one predicted, so there
is no leakage. A game's features are home form minus away form, plus whether
each side has any form yet. The model is a logistic regression (Spark ML),
trained on every season but the latest and applied to all games; the
``split`` column tells the held-out games apart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridflow.plans.feeds import feed_output

FORM_WINDOW = 4
FORM_METRICS = ["points_for", "points_against", "won", "passing_epa", "rushing_epa"]


def team_form(schedule: DataFrame, team_box: DataFrame, prior: WindowSpec | None = None) -> DataFrame:
    """Per team-game row: averages of the team's previous games in the season.

    ``prior`` is the window of games that count, the previous four unless given.
    """
    played = schedule.select(
        "game_id", "team", "season", "week", "is_home",
        F.col("team_score").alias("points_for"), F.col("opp_score").alias("points_against"),
        F.when(F.col("team_score").isNotNull() & F.col("opp_score").isNotNull(),
               (F.col("team_score") > F.col("opp_score")).cast("double")).alias("won"))
    box = team_box.select("game_id", "team", "passing_epa", "rushing_epa")
    rows = played.join(box, ["game_id", "team"], "left")
    if prior is None:
        prior = Window.partitionBy("team", "season").orderBy("week").rowsBetween(-FORM_WINDOW, -1)
    form = [F.avg(m).over(prior).alias(f"form_{m}") for m in FORM_METRICS]
    games_before = F.count("points_for").over(prior).alias("form_games")
    return rows.select("game_id", "team", "season", "week", "is_home", *form, games_before)


def game_features(schedules: DataFrame, form: DataFrame) -> DataFrame:
    """One row per game: home-minus-away form, form availability and the outcome."""
    home = form.where(F.col("is_home") == 1).alias("h")
    away = form.where(F.col("is_home") == 0).alias("a")
    games = schedules.select("game_id", "season", "week", "home_team", "away_team",
                             "home_score", "away_score")
    joined = games.join(home, games.game_id == F.col("h.game_id"), "inner") \
        .join(away, games.game_id == F.col("a.game_id"), "inner")
    diffs = [(F.coalesce(F.col(f"h.form_{m}"), F.lit(0.0))
              - F.coalesce(F.col(f"a.form_{m}"), F.lit(0.0))).alias(f"diff_{m}")
             for m in FORM_METRICS]
    outcome = F.when(F.col("home_score") > F.col("away_score"), 1.0) \
        .when(F.col("home_score") < F.col("away_score"), 0.0)
    return joined.select(
        games.game_id, games.season, games.week, "home_team", "away_team", *diffs,
        (F.col("h.form_games") > 0).cast("double").alias("home_has_form"),
        (F.col("a.form_games") > 0).cast("double").alias("away_has_form"),
        outcome.alias("home_won"))


FEATURES = [f"diff_{m}" for m in FORM_METRICS] + ["home_has_form", "away_has_form"]


def fit_and_score(features: DataFrame, holdout_season: int | None = None) -> DataFrame:
    """Train on decided games before the holdout season; score every game.

    Without an earlier season the model learns from all decided games, and none is marked as test.
    """
    first, last = features.where(F.col("home_won").isNotNull()).agg(F.min("season"), F.max("season")).first()
    if holdout_season is None:
        holdout_season = features.agg(F.max("season")).first()[0]
    if first is not None and first >= holdout_season:
        holdout_season = features.agg(F.max("season")).first()[0] + 1
    train = features.where(F.col("home_won").isNotNull() & (F.col("season") < holdout_season))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="home_won", regParam=0.01,
                           maxIter=50),
    ]).fit(train)
    scored = model.transform(features)
    return scored.select(
        "game_id", "season", "week", "home_team", "away_team",
        vector_to_array("probability")[1].alias("home_win_prob"),
        F.col("prediction").cast("long").alias("predicted_home_win"),
        F.col("home_won").cast("long").alias("home_won"),
        F.when(F.col("season") >= holdout_season, "test").otherwise("train").alias("split"))


def game_outcome_model(spark: SparkSession, root: str) -> DataFrame:
    from gridflow.sources.raw import read_raw

    form = team_form(feed_output(spark, root, "team_game_schedule",
                                 ["season", "week", "is_home", "team_score", "opp_score"]),
                     feed_output(spark, root, "team_game_box_scores", ["passing_epa", "rushing_epa"]))
    return fit_and_score(game_features(read_raw(spark, root, "schedules"), form))
