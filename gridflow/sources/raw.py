"""Scans of the raw feeds as they land.

A raw feed is one Parquet dataset per table under a root folder: either a single
file ``<root>/<table>.parquet`` or a folder of that name (optionally laid out as
``season=YYYY`` partitions). Season lists become a ``where`` on ``season``, which
Spark turns into partition pruning or row-group skipping at the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The eleven raw feed tables.
RAW_TABLES = (
    "schedules", "plays", "participation", "player_games", "team_games", "snaps",
    "roster_weeks", "ngs_weekly", "pfr_weekly", "players", "player_ids",
)


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, root: str, table: str,
             seasons: Sequence[int] | None = None, season_col: str = "season") -> DataFrame:
    """Scan one raw table; ``seasons`` (None or empty means all) filters at the scan."""
    df = spark.read.parquet(raw_path(root, table))
    if seasons:
        df = df.where(F.col(season_col).isin([int(s) for s in seasons]))
    return df


def stream_raw(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of a landed table: a folder of Parquet files, or one file.

    New files dropped into the folder arrive as new micro-batches. A single-file
    table is streamed from its parent folder, filtered to that file name.
    """
    from gridflow.session import is_dir

    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(parent or ".")
