"""The player-game role rollup, maintained continuously as plays arrive.

Plays are expanded to role entries and grouped by (game, team, player) in a
stateful streaming aggregation. Spark's state store keeps, per key, the running
mergeable partials (role entry counts, and per metric a sum and a count), so a
micro-batch costs work in proportion to its own plays, never a re-read of what
came before. In ``update`` mode each batch emits only the keys it changed, with
their running totals; those are finished into rollup rows and upserted into the
maintained table latest-wins on the batch id.

Restarts are exact: the state of batch ``n`` is rebuilt from the committed state
of batch ``n - 1`` and the same input files, so a replayed batch emits the same
totals under the same batch id, and the upsert (which replaces a row only with a
strictly newer version) leaves the table as a single run would.

State grows with the number of (game, team, player) keys, like the table itself.
For large state set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider (the session defaults do), and fix
``spark.sql.shuffle.partitions`` before the first run: a query keeps the number
of state partitions it started with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import nan_to_null, season_from_game_id
from gridflow.operators.rollups import finish_totals, role_entries, role_partial_aggregates
from gridflow.plans.feeds import PLAY_INPUTS, PLAY_ROLE_OUTPUT, play_roles, receiver_role
from gridflow.sources.raw import stream_raw
from gridflow.sources.store import read_latest_table, upsert_latest

KEYS = ["game_id", "team", "gsis_id"]


def _roles(has_pass_length: bool):
    return play_roles() + [receiver_role(has_pass_length)]


def running_partials(plays: DataFrame) -> DataFrame:
    """Per (game, team, player): role entry counts and per-metric sums and counts.

    On a streaming ``plays`` this is a stateful aggregation; on a batch frame it
    gives the same totals in one pass.
    """
    has_pass_length = "pass_length" in plays.columns
    cols = PLAY_INPUTS + (["pass_length"] if has_pass_length else [])
    df = nan_to_null(plays.select(*cols)) \
        .where(F.col("game_id").isNotNull() & F.col("posteam").isNotNull()) \
        .withColumnRenamed("posteam", "team")
    roles = _roles(has_pass_length)
    entries = role_entries(df, ["game_id", "team"], roles, "gsis_id")
    return entries.groupBy(*KEYS).agg(*role_partial_aggregates(roles))


def finish(totals: DataFrame) -> DataFrame:
    """Rollup rows from running totals that are one row per (game, team, player)."""
    return finish_totals(totals, KEYS, _roles(True)).select(*PLAY_ROLE_OUTPUT)


def maintain_play_roles(spark: SparkSession, plays_path: str, state_dir: str,
                        checkpoint_dir: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None):
    """Start (or resume) the stream; with ``available_now`` it stops once caught up."""
    stream = stream_raw(spark, plays_path, max_files_per_trigger)
    table = f"{state_dir}/table"

    def apply(changed: DataFrame, batch_id: int) -> None:
        refreshed = finish(changed).withColumn("__version", F.lit(batch_id).cast("long"))
        upsert_latest(spark, table, refreshed, KEYS, "__version",
                      partition=season_from_game_id("game_id"))

    query = running_partials(stream).writeStream.outputMode("update") \
        .foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def maintained_play_roles(spark: SparkSession, state_dir: str) -> DataFrame:
    """The maintained rollup table, in the feed's column order."""
    return read_latest_table(spark, f"{state_dir}/table").select(*PLAY_ROLE_OUTPUT)


def streaming_play_roles(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """Stream the plays table through the maintained rollup and return the table."""
    from gridflow.session import fresh_dir
    from gridflow.sources.raw import raw_path

    state_dir = state_dir or fresh_dir(spark, "stream-play-roles")
    q = maintain_play_roles(spark, raw_path(root, "plays"), state_dir, f"{state_dir}/_checkpoint")
    q.awaitTermination()
    return maintained_play_roles(spark, state_dir)
