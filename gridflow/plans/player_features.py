"""Training features and projections for player models.

``model_features`` puts each player-game's targets beside what was known before it: averages of
the player's previous four games of the season, for the targets themselves and for snap share,
shotgun rate, pressure rate and completion above expectation. Five feeds meet in one grouping by
player and game; nothing of the game itself, or of a later one, reaches its features.

``project`` learns each target from these features on earlier seasons and applies it to the last
one: to games already played, which shows how good the projections are, and to every active
player of games still to come.

Raw rows can contradict each other. The latest delivery counts; where it still holds several
values for a player-game, their mean does. NaN is missing. Grouped windows hold one player's
season, however many rows the tables have.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.functions.exprs import nan_to_null, null_if_nan
from gridflow.plans.feeds import (
    BOX_SCORE_POSITION_GROUPS, PLAYER_GAME_FORMATIONS_SQL, formation_rows, player_box_rows, roster_rows,
)
from gridflow.session import ensure_checkpoint_dir
from gridflow.sources.raw import read_raw

TARGETS = ["passing_yards", "rushing_yards", "receiving_yards", "receptions", "total_tds"]
CONTEXT = ["offense_pct", "form_shotgun_pct", "times_pressured_pct", "completion_percentage_above_expectation"]
PREVIOUS = [f"prev_{c}" for c in TARGETS + CONTEXT]
FORM_GAMES = 4


def latest_rows(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """All rows of each key that share its greatest ``order`` value; nulls come last."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last()))
    return df.withColumn("__rank", rank).where("__rank = 1").drop("__rank")


def gsis_ids(player_ids: DataFrame) -> DataFrame:
    """``pfr_player_id, gsis_id``: every gsis id on the newest complete crosswalk rows of a pfr id."""
    complete = player_ids.where("pfr_id is not null and gsis_id is not null")
    return latest_rows(complete, ["pfr_id"], "db_season").select(F.col("pfr_id").alias("pfr_player_id"), "gsis_id").distinct()


def mean_of_distinct(c: str) -> Column:
    """The mean of a column's different values in a group, null if there is none."""
    values = F.sort_array(F.collect_set(F.col(c).cast("double")))
    return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda total, v: total + v) / F.size(values)).alias(c)


def game_values(player_games: DataFrame, snaps: DataFrame, participation: DataFrame, pfr_weekly: DataFrame,
                player_ids: DataFrame) -> DataFrame:
    """``gsis_id, game_id`` of every box score, its targets and what the other feeds say of that game."""
    ids = gsis_ids(player_ids)
    by_game = ["gsis_id", "game_id"]
    box = latest_rows(player_box_rows(player_games), by_game, "loaded_at").select(*by_game, F.lit(True).alias("in_box"), *TARGETS)
    shares = latest_rows(snaps, ["pfr_player_id", "game_id"], "loaded_at").join(ids, "pfr_player_id") \
        .select(*by_game, null_if_nan("offense_pct").alias("offense_pct"))
    formations = formation_rows(participation).select(*by_game, "form_shotgun_pct")
    pressure = pfr_weekly.where("stat_type = 'pass'").join(ids, "pfr_player_id") \
        .select(*by_game, null_if_nan("times_pressured_pct").alias("times_pressured_pct"))
    parts = [box, shares, formations, pressure]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy(*by_game).agg(F.max("in_box").alias("in_box"), *map(mean_of_distinct, TARGETS + CONTEXT[:-1])) \
        .where("in_box").drop("in_box")


def with_previous_games(rows: DataFrame, values: Sequence[str], games: int = FORM_GAMES) -> DataFrame:
    """Add ``prev_games`` and the ``prev_`` mean of each value over the player's previous games.

    ``happened`` tells rows that later ones may look back on from those that only look back.
    Earlier means a smaller week, then a smaller game id, in the same season.
    """
    of_player = Window.partitionBy("gsis_id", "season")
    happened = F.col("happened").cast("long")
    before = of_player.orderBy("week", "game_id", "happened").rowsBetween(Window.unboundedPreceding, -1)
    last = of_player.orderBy("__nth").rangeBetween(-games, -1)
    numbered = rows.withColumn("__nth", F.coalesce(F.sum(happened).over(before), F.lit(0)))
    return numbered.select(*rows.columns, F.coalesce(F.sum(happened).over(last), F.lit(0)).alias("prev_games"),
                           *[F.avg(c).over(last).alias(f"prev_{c}") for c in values])


def model_features(values: DataFrame, schedules: DataFrame, ngs_weekly: DataFrame, upcoming: DataFrame | None = None) -> DataFrame:
    """The training table from ``game_values``; ``upcoming`` players (``gsis_id, game_id``) get rows without targets."""
    games = schedules.select("game_id", "season", "week")
    above = CONTEXT[-1]
    tracking = nan_to_null(ngs_weekly.where("stat_type = 'passing'")) \
        .groupBy(F.col("player_gsis_id").alias("gsis_id"), "season", "week").agg(mean_of_distinct(above))
    rows = values.join(games, "game_id").join(tracking, ["gsis_id", "season", "week"], "left").withColumn("happened", F.lit(True))
    if upcoming is not None:
        rows = rows.unionByName(upcoming.join(games, "game_id").withColumn("happened", F.lit(False)), allowMissingColumns=True)
    return with_previous_games(rows, TARGETS + CONTEXT).select(
        "gsis_id", "game_id", "season", "week", *TARGETS, "prev_games", *PREVIOUS, "happened")


def active_players(schedules: DataFrame, roster_weeks: DataFrame, players: DataFrame) -> DataFrame:
    """``gsis_id, game_id`` of the active players of both teams of the last season's games without a result."""
    last = schedules.agg(F.max("season").alias("season"))
    games = schedules.where("home_score is null or away_score is null").join(last, "season", "left_semi") \
        .select("game_id", "season", "week", F.explode(F.array("home_team", "away_team")).alias("team"))
    active = latest_rows(roster_rows(roster_weeks), ["gsis_id", "season", "week"], "__loaded_at").where("ros_status = 'ACT'")
    known = players.where(F.col("position_group").isin(BOX_SCORE_POSITION_GROUPS)).select("gsis_id")
    return active.select("gsis_id", "season", "week", "team").join(games, ["season", "week", "team"]) \
        .join(known, "gsis_id", "left_semi").select("gsis_id", "game_id").distinct()


def project(features: DataFrame, schedules: DataFrame, ridge: float = 0.1) -> DataFrame:
    """Projected targets of the last season's rows, learned from the seasons before.

    Each target is a ridge regression on the previous games' means. A missing mean counts as 0 and
    has an indicator of its own. Without earlier games there is nothing to learn from, and the
    result is empty.
    """
    ensure_checkpoint_dir(features.sparkSession)
    played = schedules.where("home_score is not null and away_score is not null").select("game_id", F.lit(True).alias("played"))
    last = schedules.agg(F.max("season")).first()[0]
    inputs = [F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in PREVIOUS]
    missing = [F.col(c).isNull().cast("double").alias(f"no_{c}") for c in PREVIOUS]
    rows = features.join(played, "game_id", "left").select(
        "gsis_id", "game_id", "season", "week", *TARGETS, "happened", F.coalesce("played", F.lit(False)).alias("played"),
        F.col("prev_games").cast("double").alias("prev_games"), *inputs, *missing)
    columns = ["prev_games", *PREVIOUS, *[f"no_{c}" for c in PREVIOUS]]
    rows = VectorAssembler(inputCols=columns, outputCol="features").transform(rows).drop(*columns).checkpoint()
    earlier = rows.where(F.col("played") & F.col("happened") & (F.col("season") < F.lit(last)))
    labels = earlier.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in TARGETS]).first()
    split = F.when(F.col("played") & F.col("happened"), "holdout").when(~F.col("played") & ~F.col("happened"), "upcoming")
    scored = rows.where((F.col("season") == F.lit(last)) & F.lit(labels["rows"] > 0)).withColumn("split", split).where("split is not null")
    for target in TARGETS:
        name = f"projected_{target}"
        if labels[target]:
            model = LinearRegression(labelCol=target, predictionCol=name, regParam=ridge, solver="normal").fit(earlier.where(F.col(target).isNotNull()))
            scored = model.transform(scored)
        else:
            scored = scored.withColumn(name, F.lit(0.0))
    scored = scored.withColumn("projected_total_tds", F.greatest("projected_total_tds", F.lit(0.0)))
    return scored.select("gsis_id", "game_id", "season", "week", "split", *[f"projected_{c}" for c in TARGETS])


def _values(spark: SparkSession, root: str) -> DataFrame:
    return game_values(*(read_raw(spark, root, t) for t in ("player_games", "snaps", "participation", "pfr_weekly", "player_ids")))


def player_model_features(spark: SparkSession, root: str) -> DataFrame:
    return model_features(_values(spark, root), read_raw(spark, root, "schedules"), read_raw(spark, root, "ngs_weekly")).drop("happened")


def upcoming_player_projections(spark: SparkSession, root: str) -> DataFrame:
    schedules = read_raw(spark, root, "schedules")
    upcoming = active_players(schedules, read_raw(spark, root, "roster_weeks"), read_raw(spark, root, "players"))
    return project(model_features(_values(spark, root), schedules, read_raw(spark, root, "ngs_weekly"), upcoming), schedules)


PLAYER_MODEL_FEATURES_SQL = f"""
WITH kept AS (
  SELECT *, rank() OVER (PARTITION BY player_id, game_id ORDER BY loaded_at DESC) AS r,
    coalesce(passing_tds, 0) + coalesce(rushing_tds, 0) + coalesce(receiving_tds, 0) AS total_tds
  FROM player_games WHERE position_group IN ('QB', 'RB', 'WR', 'TE', 'DL', 'LB', 'DB')),
box AS (
  SELECT player_id AS gsis_id, game_id, avg(DISTINCT passing_yards) AS passing_yards, avg(DISTINCT rushing_yards) AS rushing_yards,
    avg(DISTINCT receiving_yards) AS receiving_yards, avg(DISTINCT receptions) AS receptions, avg(DISTINCT total_tds) AS total_tds
  FROM kept WHERE r = 1 GROUP BY ALL),
ids AS (
  SELECT DISTINCT pfr_id AS pfr_player_id, gsis_id FROM (
    SELECT *, rank() OVER (PARTITION BY pfr_id ORDER BY db_season DESC NULLS LAST) AS r
    FROM player_ids WHERE pfr_id IS NOT NULL AND gsis_id IS NOT NULL) WHERE r = 1),
share AS (
  SELECT gsis_id, game_id, avg(DISTINCT offense_pct) FILTER (WHERE NOT isnan(offense_pct)) AS offense_pct
  FROM (SELECT *, rank() OVER (PARTITION BY pfr_player_id, game_id ORDER BY loaded_at DESC) AS r FROM snaps) JOIN ids USING (pfr_player_id)
  WHERE r = 1 GROUP BY ALL),
shotgun AS (SELECT gsis_id, game_id, avg(DISTINCT form_shotgun_pct) AS form_shotgun_pct FROM ({PLAYER_GAME_FORMATIONS_SQL}) GROUP BY ALL),
pressure AS (
  SELECT gsis_id, game_id, avg(DISTINCT times_pressured_pct) FILTER (WHERE NOT isnan(times_pressured_pct)) AS times_pressured_pct
  FROM pfr_weekly JOIN ids USING (pfr_player_id) WHERE stat_type = 'pass' GROUP BY ALL),
above AS (
  SELECT player_gsis_id AS gsis_id, season, week, avg(DISTINCT completion_percentage_above_expectation)
    FILTER (WHERE NOT isnan(completion_percentage_above_expectation)) AS cpoe
  FROM ngs_weekly WHERE stat_type = 'passing' GROUP BY ALL),
rows AS (
  SELECT * FROM box JOIN (SELECT game_id, season, week FROM schedules) USING (game_id) LEFT JOIN share USING (gsis_id, game_id)
  LEFT JOIN shotgun USING (gsis_id, game_id) LEFT JOIN pressure USING (gsis_id, game_id) LEFT JOIN above USING (gsis_id, season, week))
SELECT gsis_id, game_id, season, week, passing_yards, rushing_yards, receiving_yards, receptions, total_tds, count(*) OVER w AS prev_games,
  avg(passing_yards) OVER w AS prev_passing_yards, avg(rushing_yards) OVER w AS prev_rushing_yards,
  avg(receiving_yards) OVER w AS prev_receiving_yards, avg(receptions) OVER w AS prev_receptions, avg(total_tds) OVER w AS prev_total_tds,
  avg(offense_pct) OVER w AS prev_offense_pct, avg(form_shotgun_pct) OVER w AS prev_form_shotgun_pct,
  avg(times_pressured_pct) OVER w AS prev_times_pressured_pct, avg(cpoe) OVER w AS prev_completion_percentage_above_expectation
FROM rows WINDOW w AS (PARTITION BY gsis_id, season ORDER BY week, game_id ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)
"""
