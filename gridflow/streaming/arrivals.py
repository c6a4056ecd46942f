"""Refresh stored feeds as raw files land.

A raw feed table is a folder of Parquet files that grows as deliveries land. A
Structured Streaming file source over that folder is the arrival trigger and
the progress record: each micro-batch holds the rows of newly landed files,
and the checkpoint remembers which files were handled, so a restart resumes
after the last finished batch.

A batch does not upsert its own rows. It finds the seasons they touch (a
handful of values) and reloads exactly those seasons through the regular feed
load, which rebuilds them from every landed file, passes the gate and upserts.
That keeps aggregate feeds exact (a game whose plays arrive in two files is
recomputed whole), lets "latest delivery wins" see older files too, and makes
a replayed batch harmless: it reloads the same seasons to the same result.
Dimensions without seasons are reloaded whole; a row without a season also
reloads the whole feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.functions.exprs import season_from_game_id
from gridflow.operators.quality import GateError
from gridflow.plans.feeds import FEEDS, check_feed_names
from gridflow.plans.jobs import load_feed
from gridflow.sources.raw import raw_path, stream_raw
from gridflow.sources.store import create_tables

ARRIVAL_REPORT_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("seasons", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("error", T.StringType()),
])


def touched_seasons(feed_name: str, batch: DataFrame) -> list[int] | None:
    """Seasons a batch of raw rows touches; None means reload the whole feed."""
    feed = FEEDS[feed_name]
    if feed.seasonal:
        season = F.col("season")
    elif feed_name == "player_game_formations":
        season = season_from_game_id("nflverse_game_id")
    else:
        return None
    values = [r[0] for r in batch.select(season.alias("s")).distinct().collect()]
    if any(v is None for v in values):
        return None
    return sorted(int(v) for v in values)


def refresh_feed_on_arrival(spark: SparkSession, root: str, warehouse: str, feed_name: str,
                            checkpoint_dir: str, report: list | None = None,
                            available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start (or resume) the arrival stream of one feed; returns the streaming query.

    ``report``, when given, receives one tuple per batch in the layout of
    ``ARRIVAL_REPORT_SCHEMA``. A feed that fails its gate is reported and the
    stream goes on (the data, not the run, is at fault); any other error stops
    the stream, and restarting it retries the batch.
    """
    feed = FEEDS[feed_name]
    create_tables(spark, warehouse, [feed.table])
    stream = stream_raw(spark, raw_path(root, feed.raw), max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        seasons = touched_seasons(feed_name, batch)
        if seasons == []:
            return
        label = "all" if seasons is None else ",".join(str(s) for s in seasons)
        try:
            n = load_feed(spark, root, warehouse, feed_name, seasons)
            outcome = (feed_name, batch_id, label, "ok", n, None)
        except GateError as exc:
            outcome = (feed_name, batch_id, label, "failed", 0, str(exc)[:2000])
        if report is not None:
            report.append(outcome)

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    query = query.trigger(availableNow=True) if available_now else query
    return query.start()


def refresh_on_arrival(spark: SparkSession, root: str, warehouse: str, state_dir: str,
                       feeds: Sequence[str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Catch every chosen feed up with the files landed so far; the per-batch report.

    Each feed has its own stream and checkpoint under ``state_dir``; the streams
    run at once and each stops when caught up. Running this again later handles
    only files landed since. Report rows are ordered by feed, then batch.
    """
    names = check_feed_names(feeds)
    report: list = []
    queries = [refresh_feed_on_arrival(spark, root, warehouse, name, f"{state_dir}/{name}",
                                       report, max_files_per_trigger=max_files_per_trigger)
               for name in names]
    for query in queries:
        query.awaitTermination()
    order = {n: i for i, n in enumerate(names)}
    report.sort(key=lambda row: (order[row[0]], row[1]))
    return spark.createDataFrame(report, ARRIVAL_REPORT_SCHEMA)


def feed_refresh_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Every feed caught up from its landed raw files into a fresh warehouse."""
    from gridflow.session import fresh_dir

    base = fresh_dir(spark, "arrivals")
    return refresh_on_arrival(spark, root, f"{base}/warehouse", f"{base}/streams")
