"""The latest delivered box score per player and game, kept as deliveries stream in.

Each micro-batch is merged with a latest-wins upsert on ``loaded_at``: a row
replaces the stored one only when strictly newer, so late arrivals of older
deliveries, replays after a restart and repeated rows leave the table as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.deliveries import DELIVERY_KEY
from gridflow.functions.exprs import season_from_game_id
from gridflow.sources.raw import stream_raw
from gridflow.sources.store import read_latest_table, upsert_latest


def maintain_latest_box_scores(spark: SparkSession, deliveries_path: str, table_path: str,
                               checkpoint_dir: str, available_now: bool = True,
                               max_files_per_trigger: int | None = None):
    stream = stream_raw(spark, deliveries_path, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(spark, table_path, batch, DELIVERY_KEY, "loaded_at",
                      partition=season_from_game_id("game_id"))

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def streaming_box_score_latest(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    from gridflow.session import fresh_dir
    from gridflow.sources.raw import raw_path

    state_dir = state_dir or fresh_dir(spark, "stream-box-scores")
    q = maintain_latest_box_scores(spark, raw_path(root, "player_games"), f"{state_dir}/table",
                                   f"{state_dir}/_checkpoint")
    q.awaitTermination()
    return read_latest_table(spark, f"{state_dir}/table")
