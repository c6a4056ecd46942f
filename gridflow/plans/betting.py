"""Backtest of fractional Kelly bets on moneylines, with win probabilities that only know the past.

A team's form is its average over all earlier weeks of the season. A logistic regression on both
teams' form is fitted on the seasons before the last one and gives the last season's games their
probabilities, so neither a game's own numbers nor later ones have a part in it. Each game then
stakes a share of the Kelly fraction on the side whose odds are better than its chances, if any.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gridflow.plans.feeds import feed_output
from gridflow.plans.model import FEATURES, game_features, team_form
from gridflow.sources.raw import read_raw


def earlier_weeks() -> WindowSpec:
    """A team's games in all earlier weeks of the season."""
    return Window.partitionBy("team", "season").orderBy("week").rangeBetween(Window.unboundedPreceding, -1)


def win_probabilities(features: DataFrame, regularization: float = 0.1) -> DataFrame:
    """``game_id, home_win_prob`` of the last season's games, learned from earlier decided ones.

    Probabilities lie strictly between 0 and 1. Without earlier decided games there are none.
    """
    last = features.agg(F.max("season")).first()[0]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features)
    earlier = rows.where(F.col("home_won").isNotNull() & (F.col("season") < F.lit(last)))
    if earlier.isEmpty():
        return features.limit(0).select("game_id", F.lit(0.5).alias("home_win_prob"))
    model = LogisticRegression(labelCol="home_won", regParam=regularization).fit(earlier)
    chance = F.least(F.greatest(vector_to_array("probability")[1], F.lit(1e-6)), F.lit(1 - 1e-6))
    return model.transform(rows.where(F.col("season") == F.lit(last))).select("game_id", chance.alias("home_win_prob"))


def payout(moneyline: str) -> Column:
    """What a winning bet of 1 pays on top of the stake."""
    line = F.col(moneyline)
    return F.when(line > 0, line / 100).otherwise(100 / F.abs(line))


def kelly_bets(games: DataFrame, share: float = 0.25) -> DataFrame:
    """The bet, stake and profit of each game with a ``home_win_prob``, both moneylines and both scores."""
    fraction = lambda chance, pays: chance - (1 - chance) / pays
    home, margin = F.col("home_win_prob"), F.col("home_score") - F.col("away_score")
    priced = games.where("home_score is not null and away_score is not null and home_moneyline <> 0 and away_moneyline <> 0") \
        .withColumn("home_pays", payout("home_moneyline")).withColumn("away_pays", payout("away_moneyline")) \
        .withColumn("home_part", fraction(home, F.col("home_pays"))).withColumn("away_part", fraction(1 - home, F.col("away_pays")))
    at_home, best = F.col("home_part") >= F.col("away_part"), F.greatest("home_part", "away_part")
    bet = F.when(best <= 0, "none").when(at_home, "home").otherwise("away")
    won = F.when(F.col("bet") == "home", margin).otherwise(-margin)
    pays = F.when(F.col("bet") == "home", F.col("home_pays")).otherwise(F.col("away_pays"))
    return priced.withColumn("bet", bet).withColumn("stake", F.greatest(share * best, F.lit(0.0))).select(
        "game_id", "season", "week", "home_win_prob", "bet", "stake",
        F.when((F.col("bet") == "none") | (margin == 0), 0.0).when(won > 0, F.col("stake") * pays).otherwise(-F.col("stake")).alias("profit"))


def backtest(schedules: DataFrame, schedule: DataFrame, team_box: DataFrame) -> DataFrame:
    """Bets on the last season's games; ``schedule`` and ``team_box`` hold one row for each team and game."""
    chances = win_probabilities(game_features(schedules, team_form(schedule, team_box, earlier_weeks())))
    return kelly_bets(schedules.join(chances, "game_id"))


def moneyline_bet_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest(read_raw(spark, root, "schedules"),
                    feed_output(spark, root, "team_game_schedule", ["season", "week", "is_home", "team_score", "opp_score"]),
                    feed_output(spark, root, "team_game_box_scores", ["passing_epa", "rushing_epa"]))
