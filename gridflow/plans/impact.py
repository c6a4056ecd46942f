"""What each player adds to the offence per play, adjusted for everyone else on the field.

A play's expected points added (epa) are explained as a constant, plus the impact of every
offensive player on the field, plus a term for the defence. Impacts are kept small by a penalty
on their squares, which also settles players who always play together. All terms of a season are
one linear system with an equation for each player and defence.

Plays only serve to count who was on the field with whom, by map-side sums; these counts are the
system. It is solved by conjugate gradients: each step passes every term along its row of counts,
in one join and one grouping, so no task holds the system and the plays are read once. The counts
stay in place, spread over the executors by the term they are multiplied with, and only the terms
move. They move by shuffles: as broadcasts, those of all steps would pile up on the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridflow.functions.exprs import null_if_nan, strip_ws
from gridflow.session import ensure_checkpoint_dir
from gridflow.sources.raw import read_raw

PENALTY = 100.0
#: Steps between two checkpoints; each checkpoint also tells whether to go on.
_STEPS = 4


def lineups(plays: DataFrame, participation: DataFrame) -> DataFrame:
    """``season, members, plays, epa``: passes and runs added up by who was on the field.

    ``members`` are the offence's players, as ``p`` and their id, and the defence, as ``d`` and its
    team. Repeats of a play with the same values count once. Plays with a missing value, and those
    without a known player on the field, are left out.
    """
    valid = F.filter(F.transform(F.split("offense_players", ";", -1), strip_ws), lambda p: p.startswith("00-"))
    on_field = participation.select(F.col("nflverse_game_id").alias("game_id"), "play_id", F.explode(valid).alias("player")) \
        .groupBy("game_id", "play_id").agg(F.sort_array(F.collect_set("player")).alias("players"))
    columns = ["game_id", "play_id", "season", "defteam", "epa"]
    used = plays.where(F.col("play_type").isin("pass", "run")).withColumn("epa", null_if_nan("epa")) \
        .select(*columns).dropna().distinct()
    members = F.concat(F.transform("players", lambda p: F.concat(F.lit("p"), p)), F.array(F.concat(F.lit("d"), "defteam")))
    # Who was on the field is too much to broadcast well before its compressed size shows it.
    return used.join(on_field.hint("merge"), ["game_id", "play_id"]).groupBy("season", members.alias("members")) \
        .agg(F.count("*").alias("plays"), F.sum("epa").alias("epa"))


def _ratio(above: Column, below: Column) -> Column:
    return F.when(below > 0, above / below).otherwise(0.0)


def solve_impacts(together: DataFrame, terms: DataFrame, penalty: float, tolerance: float = 1e-7) -> DataFrame:
    """``season, node, value``: the terms that explain ``epa`` best, with the constant left free.

    ``together`` has ``season, node, other, n``: the plays that two terms share, a term with itself
    included. ``terms`` has ``season, node, plays, epa, all_plays, all_epa``. The constant is
    eliminated, which leaves a system whose eigenvalues are no smaller than ``penalty``. So no value
    is off by more than the length of what is left over divided by ``penalty``; the steps end when
    that is at most ``tolerance`` in every season.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0")
    season = Window.partitionBy("season")
    total = lambda c: F.sum(c).over(season)
    weight = F.col("plays") + F.lit(float(penalty))
    left = F.col("epa") - F.col("plays") * F.col("all_epa") / F.col("all_plays")
    columns = ["season", "node", "plays", "all_plays", "value", "left", "way"]
    state = terms.withColumn("value", F.lit(0.0)).withColumn("left", left).withColumn("way", F.col("left") / weight) \
        .select(*columns).checkpoint()
    together = together.repartition("season", "other").persist(StorageLevel.MEMORY_AND_DISK)
    off = F.sqrt(F.sum(F.col("left") * F.col("left"))) / F.lit(float(penalty))
    for _ in range(3 * state.count() // _STEPS + 1):
        if not state.groupBy("season").agg(off.alias("off")).where(F.col("off") > tolerance).take(1):
            break
        for _ in range(_STEPS):
            passed = together.join(state.select("season", F.col("node").alias("other"), "way").hint("shuffle_hash"), ["season", "other"]) \
                .groupBy("season", "node").agg(F.sum(F.col("n") * F.col("way")).alias("passed"))
            shared = F.col("plays") * total(F.col("plays") * F.col("way")) / F.col("all_plays")
            state = state.join(passed.hint("shuffle_hash"), ["season", "node"]) \
                .withColumn("change", F.col("passed") + F.lit(float(penalty)) * F.col("way") - shared) \
                .withColumn("before", total(F.col("left") * F.col("left") / weight)) \
                .withColumn("step", _ratio(F.col("before"), total(F.col("way") * F.col("change")))) \
                .withColumn("value", F.col("value") + F.col("step") * F.col("way")) \
                .withColumn("left", F.col("left") - F.col("step") * F.col("change")) \
                .withColumn("way", F.col("left") / weight + _ratio(total(F.col("left") * F.col("left") / weight), F.col("before")) * F.col("way")) \
                .select(*columns)
        state = state.checkpoint()
    together.unpersist()
    return state.select("season", "node", "value")


def on_field_impact(plays: DataFrame, participation: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``season, gsis_id, plays, avg_epa, impact`` of every player; each season stands alone."""
    ensure_checkpoint_dir(plays.sparkSession)
    groups = lineups(plays, participation).checkpoint()
    node = groups.select("*", F.explode("members").alias("node"))
    together = node.select("season", "node", "plays", F.explode("members").alias("other")) \
        .groupBy("season", "node", "other").agg(F.sum("plays").alias("n")).checkpoint()
    seasons = groups.groupBy("season").agg(F.sum("plays").alias("all_plays"), F.sum("epa").alias("all_epa"))
    terms = node.groupBy("season", "node").agg(F.sum("plays").alias("plays"), F.sum("epa").alias("epa")).join(seasons, "season").checkpoint()
    return terms.where(F.col("node").startswith("p")).join(solve_impacts(together, terms, penalty), ["season", "node"]) \
        .select("season", F.expr("substring(node, 2)").alias("gsis_id"), "plays", (F.col("epa") / F.col("plays")).alias("avg_epa"),
                F.col("value").alias("impact"))


def player_on_field_impact(spark: SparkSession, root: str) -> DataFrame:
    return on_field_impact(read_raw(spark, root, "plays"), read_raw(spark, root, "participation"))
