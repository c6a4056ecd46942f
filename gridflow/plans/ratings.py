"""Team ratings by scoring margin, adjusted for the strength of all opponents at once.

A team's rating is its mean margin plus the mean rating of its opponents, for every team
together. That is a linear system over the graph of games, with one equation a team. It is
solved by conjugate gradients: each step passes every team's value along its games, in one
join and one grouping, and no task ever holds the system. Groups of teams that are not linked
through games take steps of their own sizes, so the number of steps grows with the size of a
league, not with the number of leagues, and teams that form two camps settle like any others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.operators.graph import connected_components
from gridflow.sources.raw import read_raw


def _ratio(above: Column, below: Column) -> Column:
    return F.when(below > 0, above / below).otherwise(0.0)


def solve_margins(edges: DataFrame, nodes: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """``node, value``: what solves ``games * value = margin + the neighbours' values, once a game``.

    ``edges`` has ``node, other, n`` in both directions and ``nodes`` has ``node, group, games,
    margin``. Values average 0 over each group. A group rests when none of its equations is off by
    more than ``tolerance`` a game. In exact arithmetic that takes no more steps than it has nodes.
    """
    group = Window.partitionBy("group")
    size = lambda c: F.sum(F.col(c) * F.col(c) / F.col("games")).over(group)
    state = nodes.select("node", "group", "games", F.lit(0.0).alias("value"), F.col("margin").cast("double").alias("left")) \
        .withColumn("way", F.col("left") / F.col("games")).checkpoint()
    off = F.max(F.abs("left") / F.col("games"))
    most = state.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    for _ in range(3 * most):
        if state.agg(off).first()[0] <= tolerance:
            break
        passed = edges.join(state.select(F.col("node").alias("other"), "way"), "other").groupBy("node").agg(F.sum(F.col("n") * F.col("way")).alias("passed"))
        state = state.join(passed, "node").withColumn("change", F.col("games") * F.col("way") - F.col("passed")) \
            .withColumn("before", F.when(off.over(group) > tolerance, size("left")).otherwise(0.0)) \
            .withColumn("step", _ratio(F.col("before"), F.sum(F.col("way") * F.col("change")).over(group))) \
            .withColumn("value", F.col("value") + F.col("step") * F.col("way")) \
            .withColumn("left", F.col("left") - F.col("step") * F.col("change")) \
            .withColumn("way", F.col("left") / F.col("games") + _ratio(size("left"), F.col("before")) * F.col("way")) \
            .select("node", "group", "games", "value", "left", "way").checkpoint()
    return state.select("node", (F.col("value") - F.avg("value").over(group)).alias("value"))


def team_ratings(schedules: DataFrame) -> DataFrame:
    """``season, team, games, avg_margin, rating, schedule_strength`` from all games with a result."""
    margin = F.col("home_score") - F.col("away_score")
    side = lambda team, other, points: F.struct(F.col(team).alias("team"), F.col(other).alias("other"), points.alias("margin"))
    sides = schedules.where(margin.isNotNull() & (F.col("home_team") != F.col("away_team"))) \
        .select("season", F.inline(F.array(side("home_team", "away_team", margin), side("away_team", "home_team", -margin))))
    node = lambda team: F.struct("season", F.col(team).alias("team"))
    edges = sides.groupBy(node("team").alias("node"), node("other").alias("other")) \
        .agg(F.count("*").alias("n"), F.sum("margin").alias("margin"))
    groups = connected_components(edges, "node", "other").withColumnRenamed("component", "group")
    edges = edges.checkpoint()
    nodes = edges.groupBy("node").agg(F.sum("n").alias("games"), F.sum("margin").alias("margin"))
    rated = nodes.join(solve_margins(edges, nodes.join(groups, "node")), "node")
    average = F.col("margin") / F.col("games")
    return rated.select("node.season", "node.team", "games", average.alias("avg_margin"), F.col("value").alias("rating"),
                        (F.col("value") - average).alias("schedule_strength"))


def opponent_adjusted_ratings(spark: SparkSession, root: str) -> DataFrame:
    return team_ratings(read_raw(spark, root, "schedules"))
