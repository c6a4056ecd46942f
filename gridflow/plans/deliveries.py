"""Delivery jobs: box-score corrections, JSON records and batched delivery of feeds.

* ``apply_box_score_deliveries`` keeps a table of the newest delivered box score
  per player and game. A sequence of whole-row upserts applied in delivery order
  leaves, for every key, the last delivered row; the merge computes exactly that
  and refuses to let an older delivery overwrite a newer one, so replays and
  out-of-order arrivals are harmless.
* ``feed_json_records`` serialises a feed one JSON object per row.
* ``batched_feed_delivery`` sends every built feed to its stored table in 500-row batches
  with retries, from all partitions at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.functions.exprs import season_from_game_id
from gridflow.plans.feeds import FEEDS, check_feed_names, feed_output
from gridflow.plans.jobs import PARALLEL_FEEDS
from gridflow.session import fresh_dir, remove_own_dir
from gridflow.sources.raw import read_raw
from gridflow.sources.sinks import deliver_in_batches, folder_writer, json_records
from gridflow.sources.store import read_latest_table, upsert, upsert_latest

DELIVERY_KEY = ("player_id", "game_id")
DELIVERY_REPORT = "feed string, batches long, rows long, rows_delivered long, retries long, failed_batches long"


def apply_box_score_deliveries(spark: SparkSession, path: str, deliveries: DataFrame) -> DataFrame:
    """Upsert deliveries by (player_id, game_id), newest ``loaded_at`` winning; returns the table."""
    upsert_latest(spark, path, deliveries, DELIVERY_KEY, "loaded_at",
                  partition=season_from_game_id("game_id"))
    return read_latest_table(spark, path)


def upsert_box_score_corrections(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Replay every player box-score delivery into a fresh keyed table."""
    path = path or fresh_dir(spark, "box_score_deliveries")
    return apply_box_score_deliveries(spark, path, read_raw(spark, root, "player_games"))


def feed_json_records(spark: SparkSession, root: str) -> DataFrame:
    """The player box-score feed as JSON records beside their keys."""
    return json_records(feed_output(spark, root, "player_game_box_scores"),
                        carry=("gsis_id", "game_id"))


def deliver_feed(spark: SparkSession, root: str, warehouse: str, name: str, batch_size: int = 500,
                 attempts: int = 3, waits: Sequence[float] = (2.0, 4.0),
                 writer: Callable[[str], Callable] = folder_writer) -> tuple:
    """Deliver one built feed to its stored table; returns its row of the report.

    Many tasks send batches to a landing folder at once, and the landed rows are then
    upserted together. If a batch fails at every attempt this raises, and the stored table
    stays as it was. Missing numbers arrive as null, NaN included.
    """
    feed, rows = FEEDS[name], feed_output(spark, root, name)
    landing = fresh_dir(spark, f"delivery-{name}")
    # Ordered by the key, a task that runs again makes the same batches.
    records = json_records(rows.repartition(*feed.key).sortWithinPartitions(*feed.key))
    sent = deliver_in_batches(records, writer(f"{landing}/batches"), batch_size, attempts, waits)
    try:
        # Written first, so that everything is sent once, however often the outcome is read.
        sent.write.parquet(f"{landing}/outcome")
        delivered = F.col("delivered")
        total = spark.read.schema(sent.schema).parquet(f"{landing}/outcome").agg(
            F.count("*").alias("batches"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(delivered, F.col("rows"))), F.lit(0)).alias("rows_delivered"),
            F.coalesce(F.sum(F.col("attempts") - 1), F.lit(0)).alias("retries"),
            F.count_if(~delivered).alias("failed_batches"), F.min("error").alias("error")).first()
        if total["failed_batches"]:
            raise RuntimeError(f"[{name}] {total['failed_batches']} of {total['batches']} batches failed "
                               f"{attempts} times: {total['error']}")
        if total["rows"]:
            landed = spark.read.schema(rows.schema).option("mode", "FAILFAST").json(f"{landing}/batches")
            upsert(spark, warehouse, feed.table, landed, feed.key, feed.sort)
        return (name, *total[:5])
    finally:
        remove_own_dir(spark, landing)


def deliver_feeds(spark: SparkSession, root: str, warehouse: str,
                  feeds: Sequence[str] | None = None, **options) -> DataFrame:
    """Deliver each built feed to its stored table; one report row per feed.

    ``options`` are those of ``deliver_feed``. The first feed that fails raises.
    """
    names = check_feed_names(feeds)
    with ThreadPoolExecutor(PARALLEL_FEEDS) as pool:
        report = list(pool.map(lambda name: deliver_feed(spark, root, warehouse, name, **options), names))
    return spark.createDataFrame(report, DELIVERY_REPORT)


def batched_feed_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Deliver all feeds to the stored tables of a new warehouse."""
    return deliver_feeds(spark, root, fresh_dir(spark, "warehouse"))
