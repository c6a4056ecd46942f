"""Typed stored tables and their keyed upsert.

Each stored table is a Parquet folder ``<warehouse>/<table>``. Tables whose key
fixes the season (a key holding ``season``, or a ``game_id`` whose first field is
the season) are partitioned by a ``_season`` folder column, so a weekly refresh
rewrites only the season it touched. Dimensions are small and unpartitioned.

The upsert inserts new keys, overwrites the supplied columns of existing keys
(a supplied NULL overwrites, an omitted column keeps its stored value) and never
deletes. Each upsert writes the seasons it touched, merged, to a new folder
``_version=<number>``, and readers take each season from its newest finished
version. So a write that stops half-way leaves the table as it was, a rerun
converges, and a DataFrame read before an upsert stays valid. Superseded folders
stay until their owner removes them: ``current_folders`` names those in use. A
table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.functions.exprs import season_from_game_id
from gridflow.operators.dedupe import keep_latest
from gridflow.session import list_dir, path_exists, remove_own_dir

PARTITION = "_season"
VERSION = "_version"

# Declared schemas of the stored tables, in declaration order.
DECLARED_DDL = {
    "player_info": """
        gsis_id STRING, pi_display_name STRING, pi_position_group STRING,
        ngs_position_group STRING, ngs_position STRING, height DOUBLE, weight DOUBLE,
        college_name STRING, college_conference STRING, rookie_season BIGINT,
        draft_round DOUBLE, draft_pick DOUBLE, years_of_experience BIGINT,
        pff_position STRING, pfr_id STRING""",
    "fantasy_football_ids": """
        pfr_player_id STRING, gsis_id STRING, sportradar_id STRING, espn_id STRING,
        sleeper_id STRING, yahoo_id STRING, mfl_id STRING""",
    "sched_final": """
        game_id STRING, team STRING, opponent_team STRING, team_score BIGINT, opp_score BIGINT,
        rest_days BIGINT, team_coach STRING, spread_from_team DOUBLE, team_moneyline BIGINT,
        is_home BIGINT, pfr STRING, espn BIGINT, old_game_id BIGINT, season BIGINT,
        game_type STRING, week BIGINT, gameday DATE, gametime STRING, location STRING,
        result BIGINT, total BIGINT, spread_line DOUBLE, total_line DOUBLE,
        away_moneyline BIGINT, home_moneyline BIGINT, div_game BIGINT, roof STRING,
        surface STRING, temp DOUBLE, wind DOUBLE, referee STRING, stadium_id STRING,
        stadium STRING""",
    "rosters": """
        season BIGINT, week BIGINT, game_type STRING, gsis_id STRING, team STRING,
        ros_position STRING, ros_depth_chart_pos STRING, ros_status STRING,
        ros_status_desc STRING, ros_height DOUBLE, ros_weight DOUBLE""",
    "weekly_player_data": """
        gsis_id STRING, season BIGINT, week BIGINT, season_type STRING, game_id STRING,
        team STRING, opponent_team STRING, completions BIGINT, attempts BIGINT,
        passing_yards BIGINT, passing_tds BIGINT, passing_interceptions BIGINT,
        sacks_suffered BIGINT, passing_air_yards BIGINT, passing_yards_after_catch BIGINT,
        passing_first_downs BIGINT, passing_epa DOUBLE, passing_cpoe DOUBLE, pacr DOUBLE,
        carries BIGINT, rushing_yards BIGINT, rushing_tds BIGINT, rushing_fumbles BIGINT,
        rushing_fumbles_lost BIGINT, rushing_first_downs BIGINT, rushing_epa DOUBLE,
        receptions BIGINT, targets BIGINT, receiving_yards BIGINT, receiving_tds BIGINT,
        receiving_fumbles BIGINT, receiving_fumbles_lost BIGINT, receiving_air_yards BIGINT,
        receiving_yards_after_catch BIGINT, receiving_first_downs BIGINT,
        receiving_epa DOUBLE, racr DOUBLE, target_share DOUBLE, air_yards_share DOUBLE,
        wopr DOUBLE, def_tackles_solo BIGINT, def_tackles_with_assist BIGINT,
        def_tackle_assists BIGINT, def_tackles_for_loss BIGINT, def_sacks DOUBLE,
        def_qb_hits BIGINT, def_interceptions BIGINT, def_pass_defended BIGINT,
        total_tds BIGINT""",
    "weekly_team_data": """
        season BIGINT, week BIGINT, team STRING, season_type STRING, game_id STRING,
        opponent_team STRING, completions BIGINT, attempts BIGINT, passing_yards BIGINT,
        passing_tds BIGINT, passing_interceptions BIGINT, sacks_suffered BIGINT,
        sack_yards_lost BIGINT, sack_fumbles BIGINT, sack_fumbles_lost BIGINT,
        passing_air_yards BIGINT, passing_yards_after_catch BIGINT,
        passing_first_downs BIGINT, passing_epa DOUBLE, passing_cpoe DOUBLE,
        passing_2pt_conversions BIGINT, carries BIGINT, rushing_yards BIGINT,
        rushing_tds BIGINT, rushing_fumbles BIGINT, rushing_fumbles_lost BIGINT,
        rushing_first_downs BIGINT, rushing_epa DOUBLE, rushing_2pt_conversions BIGINT,
        receptions BIGINT, targets BIGINT, receiving_yards BIGINT, receiving_tds BIGINT,
        receiving_fumbles BIGINT, receiving_fumbles_lost BIGINT, receiving_air_yards BIGINT,
        receiving_yards_after_catch BIGINT, receiving_first_downs BIGINT,
        receiving_epa DOUBLE, receiving_2pt_conversions BIGINT, special_teams_tds BIGINT,
        def_tackles_solo BIGINT, def_tackles_with_assist BIGINT, def_tackle_assists BIGINT,
        def_tackles_for_loss BIGINT, def_tackles_for_loss_yards BIGINT,
        def_fumbles_forced BIGINT, def_sacks DOUBLE, def_sack_yards DOUBLE,
        def_qb_hits BIGINT, def_interceptions BIGINT, def_interception_yards BIGINT,
        def_pass_defended BIGINT, def_tds BIGINT, def_fumbles BIGINT, def_safeties BIGINT,
        misc_yards BIGINT, fumble_recovery_own BIGINT, fumble_recovery_yards_own BIGINT,
        fumble_recovery_opp BIGINT, fumble_recovery_yards_opp BIGINT,
        fumble_recovery_tds BIGINT, penalties BIGINT, penalty_yards BIGINT, timeouts BIGINT,
        punt_returns BIGINT, punt_return_yards BIGINT, kickoff_returns BIGINT,
        kickoff_return_yards BIGINT, fg_made BIGINT, fg_att BIGINT, fg_missed BIGINT,
        fg_blocked BIGINT, fg_long DOUBLE, fg_pct DOUBLE, pat_made BIGINT, pat_att BIGINT,
        pat_missed BIGINT, pat_blocked BIGINT, pat_pct DOUBLE, gwfg_made BIGINT,
        gwfg_att BIGINT, gwfg_missed BIGINT, gwfg_blocked BIGINT, gwfg_distance BIGINT""",
    "snap_count": """
        game_id STRING, season BIGINT, week BIGINT, game_type STRING, pfr_player_id STRING,
        snap_player_name STRING, snap_position STRING, team STRING, offense_snaps DOUBLE,
        offense_pct DOUBLE, defense_snaps DOUBLE, defense_pct DOUBLE, st_snaps DOUBLE,
        st_pct DOUBLE""",
    "play_by_play": """
        game_id STRING, gsis_id STRING, team STRING, pbp_dropbacks DOUBLE,
        pbp_scrambles DOUBLE, pbp_pass_attempts DOUBLE, pbp_completions DOUBLE,
        pbp_incompletions DOUBLE, pbp_sacks DOUBLE, pbp_pass_yards DOUBLE,
        pbp_air_yards_thrown DOUBLE, pbp_yac DOUBLE, pbp_pass_tds DOUBLE, pbp_ints DOUBLE,
        pbp_pass_epa_total DOUBLE, pbp_qb_epa_total DOUBLE, pbp_air_epa DOUBLE,
        pbp_yac_epa DOUBLE, pbp_cpoe_mean DOUBLE, pbp_cp_mean DOUBLE, pbp_xyac_epa DOUBLE,
        pbp_xpass_mean DOUBLE, pbp_pass_oe_mean DOUBLE, pbp_first_down_pass DOUBLE,
        pbp_rz_dropbacks DOUBLE, pbp_nohuddle_snaps DOUBLE, pbp_shotgun_snaps DOUBLE,
        pbp_carries DOUBLE, pbp_rush_yards DOUBLE, pbp_rush_tds DOUBLE,
        pbp_rush_epa_total DOUBLE, pbp_xyac_rush_epa DOUBLE, pbp_rush_first_downs DOUBLE,
        pbp_tfl DOUBLE, pbp_rz_carries DOUBLE, pbp_goal_line_carries DOUBLE,
        pbp_targets DOUBLE, pbp_receptions DOUBLE, pbp_rec_yards DOUBLE, pbp_rec_tds DOUBLE,
        pbp_rec_air_yards DOUBLE, pbp_rec_yac DOUBLE, pbp_rec_epa_total DOUBLE,
        pbp_rec_air_epa DOUBLE, pbp_rec_yac_epa DOUBLE, pbp_rec_first_downs DOUBLE,
        pbp_rz_targets DOUBLE, pbp_deep_targets DOUBLE, pbp_xyac_rec_mean DOUBLE""",
    "play_by_play_formations": """
        game_id STRING, gsis_id STRING, team STRING, form_off_snaps BIGINT,
        form_shotgun_pct DOUBLE, form_under_center_pct DOUBLE, form_empty_back_pct DOUBLE,
        form_pressure_rate DOUBLE, form_avg_time_to_throw DOUBLE,
        form_avg_defenders_box DOUBLE""",
    "nextgen": """
        gsis_id STRING, season BIGINT, week BIGINT, season_type STRING, team STRING,
        ng_pass_avg_time_to_throw DOUBLE, ng_pass_avg_completed_air_yards DOUBLE,
        ng_pass_avg_intended_air_yards DOUBLE, ng_pass_avg_air_yards_differential DOUBLE,
        ng_pass_aggressiveness DOUBLE, ng_pass_max_completed_air_distance DOUBLE,
        ng_pass_avg_air_yards_to_sticks DOUBLE, ng_pass_completion_percentage DOUBLE,
        ng_pass_expected_completion_percentage DOUBLE,
        ng_pass_completion_percentage_above_expectation DOUBLE,
        ng_pass_avg_air_distance DOUBLE, ng_pass_max_air_distance DOUBLE,
        ng_pass_passer_rating DOUBLE, ng_pass_attempts BIGINT, ng_pass_pass_yards BIGINT,
        ng_pass_pass_touchdowns BIGINT, ng_pass_interceptions BIGINT,
        ng_rush_efficiency DOUBLE, ng_rush_percent_attempts_gte_eight_defenders DOUBLE,
        ng_rush_avg_time_to_los DOUBLE, ng_rush_rush_attempts BIGINT,
        ng_rush_rush_yards BIGINT, ng_rush_avg_rush_yards DOUBLE,
        ng_rush_rush_touchdowns BIGINT, ng_rush_expected_rush_yards DOUBLE,
        ng_rush_rush_yards_over_expected DOUBLE,
        ng_rush_rush_yards_over_expected_per_att DOUBLE,
        ng_rush_rush_pct_over_expected DOUBLE, ng_rec_avg_cushion DOUBLE,
        ng_rec_avg_separation DOUBLE, ng_rec_avg_intended_air_yards DOUBLE,
        ng_rec_percent_share_of_intended_air_yards DOUBLE, ng_rec_receptions BIGINT,
        ng_rec_targets BIGINT, ng_rec_catch_percentage DOUBLE, ng_rec_rec_yards BIGINT,
        ng_rec_rec_touchdowns BIGINT, ng_rec_avg_yac DOUBLE, ng_rec_avg_expected_yac DOUBLE,
        ng_rec_avg_yac_above_expectation DOUBLE""",
    "pro_football_ref_adv_stats": """
        game_id STRING, pfr_game_id STRING, season BIGINT, week BIGINT, game_type STRING,
        team STRING, opponent STRING, pfr_player_id STRING, pfr_player_name STRING,
        pfr_pass_drops DOUBLE, pfr_pass_drop_pct DOUBLE, pfr_pass_bad_throws DOUBLE,
        pfr_pass_bad_throw_pct DOUBLE, pfr_pass_times_sacked DOUBLE,
        pfr_pass_times_blitzed DOUBLE, pfr_pass_times_hurried DOUBLE,
        pfr_pass_times_hit DOUBLE, pfr_pass_times_pressured DOUBLE,
        pfr_pass_times_pressured_pct DOUBLE, pfr_pass_def_blitzed DOUBLE,
        pfr_pass_def_hurried DOUBLE, pfr_pass_def_hitqb DOUBLE, pfr_rush_carries DOUBLE,
        pfr_rush_ybc DOUBLE, pfr_rush_ybc_avg DOUBLE, pfr_rush_yac DOUBLE,
        pfr_rush_yac_avg DOUBLE, pfr_rush_broken_tackles DOUBLE,
        pfr_rec_broken_tackles DOUBLE, pfr_rec_drops DOUBLE, pfr_rec_drop_pct DOUBLE,
        pfr_rec_ints DOUBLE, pfr_rec_passer_rating DOUBLE, pfr_def_ints DOUBLE,
        pfr_def_targets DOUBLE, pfr_def_completions_allowed DOUBLE,
        pfr_def_completion_pct DOUBLE, pfr_def_yards_allowed DOUBLE,
        pfr_def_yards_per_cmp DOUBLE, pfr_def_yards_per_tgt DOUBLE,
        pfr_def_tds_allowed DOUBLE, pfr_def_passer_rating DOUBLE, pfr_def_adot DOUBLE,
        pfr_def_air_yards_completed DOUBLE, pfr_def_yac DOUBLE,
        pfr_def_times_blitzed DOUBLE, pfr_def_times_hurried DOUBLE,
        pfr_def_times_hitqb DOUBLE, pfr_def_sacks DOUBLE, pfr_def_pressures DOUBLE,
        pfr_def_tackles_combined DOUBLE, pfr_def_missed_tackles DOUBLE,
        pfr_def_missed_tackle_pct DOUBLE""",
}

# Keys of the stored tables.
TABLE_KEYS = {
    "player_info": ("gsis_id",),
    "fantasy_football_ids": ("pfr_player_id",),
    "sched_final": ("team", "game_id"),
    "rosters": ("gsis_id", "season", "week"),
    "weekly_player_data": ("gsis_id", "game_id"),
    "weekly_team_data": ("team", "game_id"),
    "snap_count": ("pfr_player_id", "game_id"),
    "play_by_play": ("gsis_id", "game_id"),
    "play_by_play_formations": ("gsis_id", "game_id"),
    "nextgen": ("gsis_id", "season", "week"),
    "pro_football_ref_adv_stats": ("pfr_player_id", "game_id"),
}

# Columns a feed delivers beyond the declared schema; stored after the declared ones.
EXTRA_COLUMNS = {
    "weekly_player_data": "loaded_at TIMESTAMP_NTZ",
}


def declared_schema(table: str) -> T.StructType:
    return _ddl_struct(DECLARED_DDL[table])


def _ddl_struct(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.replace("\n", " ").split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(), "TIMESTAMP_NTZ": T.TimestampNTZType(), "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def stored_schema(table: str) -> T.StructType:
    """Declared columns plus any extra delivered columns."""
    schema = declared_schema(table)
    if table in EXTRA_COLUMNS:
        for f in _ddl_struct(EXTRA_COLUMNS[table]).fields:
            schema = schema.add(f)
    return schema


def partition_expr(table: str) -> Column | None:
    """The ``_season`` value of a row, derived from its key (None for dimensions)."""
    key = TABLE_KEYS[table]
    if "season" in key:
        return F.col("season")
    if "game_id" in key:
        return season_from_game_id("game_id")
    return None


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _physical_schema(table: str) -> T.StructType:
    schema = stored_schema(table)
    if partition_expr(table) is not None:
        schema = schema.add(T.StructField(PARTITION, T.LongType(), True))
    return schema


# ---------------------------------------------------------------------------
# Versions
# ---------------------------------------------------------------------------


def current_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder with each season's rows, by its name; the name is empty for unpartitioned tables.

    Versions whose write was stopped have no ``_SUCCESS`` marker and are passed over.
    """
    folders = {}
    for version in list_dir(spark, path):
        if not version.startswith(f"{VERSION}="):
            continue
        names = list_dir(spark, f"{path}/{version}")
        if "_SUCCESS" not in names:
            continue
        seasons = [n for n in names if n.startswith(f"{PARTITION}=")]
        if seasons:
            folders.update({n: f"{path}/{version}/{n}" for n in seasons})
        elif any(n.endswith(".parquet") for n in names):
            folders[""] = f"{path}/{version}"
    return folders


def _read_folders(spark: SparkSession, path: str, folders: dict[str, str],
                  schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders.values()) \
        .select(*[F.col(f"`{c}`") for c in schema.names])


#: Versions that this process wrote, oldest first, by table path.
_written: dict[str, list[str]] = {}
#: Superseded versions that stay for readers that still have them open.
KEPT_VERSIONS = 5


def _remove_superseded(spark: SparkSession, path: str) -> None:
    """Remove this process's versions of which no season is in use, but for the last few."""
    used = {folder.removesuffix(f"/{season}") if season else folder for season, folder in current_folders(spark, path).items()}
    superseded = [version for version in _written[path] if version not in used]
    for version in superseded[:-KEPT_VERSIONS]:
        remove_own_dir(spark, version)
        _written[path].remove(version)


def _write_version(df: DataFrame, path: str) -> None:
    """Write the next version; it counts from the moment Spark adds its ``_SUCCESS`` marker."""
    taken = [int(n.split("=")[1]) for n in list_dir(df.sparkSession, path)
             if n.startswith(f"{VERSION}=")]
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if PARTITION in df.columns:
        writer = writer.partitionBy(PARTITION)
    version = f"{path}/{VERSION}={max(taken, default=0) + 1:010d}"
    writer.parquet(version)
    _written.setdefault(path, []).append(version)
    _remove_superseded(df.sparkSession, path)


@contextmanager
def _computed_once(batch: DataFrame, path: str) -> Iterator[DataFrame]:
    """The batch written beside the table's versions, so that a merge can read it several times."""
    spark = batch.sparkSession
    staging = f"{path}/batch-{uuid.uuid4().hex[:12]}"
    try:
        batch.write.parquet(staging)
        yield spark.read.schema(batch.schema).parquet(staging)
    finally:
        remove_own_dir(spark, staging)


def _touched(batch: DataFrame, folders: dict[str, str]) -> dict[str, str]:
    """The stored folders of the seasons that the batch has rows of."""
    if PARTITION not in batch.columns:
        return folders
    seasons = [r[0] for r in batch.select(PARTITION).distinct().collect()]
    names = {f"{PARTITION}={'__HIVE_DEFAULT_PARTITION__' if s is None else s}" for s in seasons}
    return {name: folder for name, folder in folders.items() if name in names}


# ---------------------------------------------------------------------------
# Typed tables
# ---------------------------------------------------------------------------


def create_table(spark: SparkSession, warehouse: str, table: str) -> bool:
    """Create the table (empty, typed) if it is absent; True when created."""
    path = table_path(warehouse, table)
    if path_exists(spark, path):
        return False
    _write_version(spark.createDataFrame([], _physical_schema(table)), path)
    return True


def create_tables(spark: SparkSession, warehouse: str, tables: Sequence[str] | None = None) -> list[str]:
    return [t for t in (tables or list(DECLARED_DDL)) if create_table(spark, warehouse, t)]


def read_table(spark: SparkSession, warehouse: str, table: str,
               with_partition: bool = False) -> DataFrame:
    """Read a stored table with its declared types; unfilled columns read as NULL."""
    path = table_path(warehouse, table)
    df = _read_folders(spark, path, current_folders(spark, path), _physical_schema(table))
    return df if with_partition else df.drop(PARTITION)


def conform(batch: DataFrame, table: str) -> DataFrame:
    """Cast the supplied columns to their stored types; reject unknown columns."""
    schema = stored_schema(table)
    types = {f.name: f.dataType for f in schema.fields}
    unknown = [c for c in batch.columns if c not in types]
    if unknown:
        raise ValueError(f"[{table}] columns not in the stored schema: {unknown}")
    return batch.select(*[F.col(c).cast(types[c]).alias(c) for c in batch.columns])


def split_by_batch_keys(current: DataFrame, batch: DataFrame,
                        key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key the batch lacks, and those it holds (null-safe keys)."""
    keys = batch.select(*[F.col(f"`{k}`") for k in key])
    cond = current[f"`{key[0]}`"].eqNullSafe(keys[f"`{key[0]}`"])
    for k in key[1:]:
        cond = cond & current[f"`{k}`"].eqNullSafe(keys[f"`{k}`"])
    return current.join(keys, cond, "left_anti"), current.join(keys, cond, "left_semi")


@contextmanager
def _untouched(current: DataFrame, batch: DataFrame, key: Sequence[str], path: str) -> Iterator[DataFrame]:
    """Stored rows whose key the batch lacks.

    The keys of a small batch are broadcast to the stored rows. A batch that reloads most of
    what is stored leaves few rows, so their keys are found first, without the other columns,
    and only these are looked up.
    """
    if 2 * batch.count() < current.count():
        yield split_by_batch_keys(current, batch, key)[0]
        return
    rest, _ = split_by_batch_keys(current.select(*[F.col(f"`{k}`") for k in key]), batch, key)
    with _computed_once(rest, path) as keys:
        yield split_by_batch_keys(current, keys, key)[1]


def merge_rows(current: DataFrame, batch: DataFrame, key: Sequence[str],
               columns: Sequence[str], untouched: DataFrame | None = None) -> DataFrame:
    """Full outer merge on the key: batch values win for the columns it supplies.

    Stored rows whose key the batch does not hold pass through (``untouched``, by default
    a left-anti join with the batch's keys). A weekly batch is small next to its stored
    season: read from files, its size is known, so Spark broadcasts the keys of a small batch
    and the stored season streams through without a shuffle. The other stored rows only give
    the batch the columns it omits, and are not read if these were never filled. Keys compare
    null-safely.
    """
    if untouched is None:
        untouched, _ = split_by_batch_keys(current, batch, key)
    omitted = [c for c in columns if c not in batch.columns]
    filled = reduce(or_, [F.col(f"`{c}`").isNotNull() for c in omitted], F.lit(False))
    if not omitted or current.where(filled).isEmpty():
        new = _padded(batch, current.select(*[F.col(f"`{c}`") for c in columns]).schema)
    else:
        _, hit = split_by_batch_keys(current.select(*[F.col(f"`{c}`") for c in [*key, *omitted]]), batch, key)
        cond = [F.col(f"o.`{k}`").eqNullSafe(F.col(f"n.`{k}`")) for k in key]
        new = batch.alias("n").join(hit.alias("o"), cond, "left") \
            .select(*[F.col(f"{'o' if c in omitted else 'n'}.`{c}`").alias(c) for c in columns])
    return untouched.select(*[F.col(f"`{c}`") for c in columns]).unionByName(new)


def upsert(spark: SparkSession, warehouse: str, table: str, batch: DataFrame,
           key: Sequence[str] | None = None, sort: Sequence[str] = ()) -> None:
    """Keyed upsert of ``batch`` into the stored table; an empty batch is a no-op.

    The batch must be unique on the key (the quality gate guarantees it). With
    ``sort`` each written file is ordered by those columns (ascending, nulls
    last): a sort inside each task, no shuffle, which also narrows the Parquet
    row-group statistics that later filters on those columns skip by.
    """
    key = tuple(key or TABLE_KEYS[table])
    create_table(spark, warehouse, table)
    batch = conform(batch, table)
    part = partition_expr(table)
    if part is not None:
        batch = batch.withColumn(PARTITION, part.cast("long"))
        key += (PARTITION,)
    path, schema = table_path(warehouse, table), _physical_schema(table)
    folders = current_folders(spark, path)
    if not folders or _read_folders(spark, path, folders, schema).isEmpty():
        # Nothing is stored, so there is nothing to merge with.
        _write_version(_ordered(_padded(batch, schema), sort), path)
        return
    with _computed_once(batch, path) as rows:
        if rows.isEmpty():
            return
        folders = _touched(rows, folders)
        if not folders:
            _write_version(_ordered(_padded(rows, schema), sort), path)
            return
        current = _read_folders(spark, path, folders, schema)
        with _untouched(current, rows, key, path) as untouched:
            _write_version(_ordered(merge_rows(current, rows, key, schema.names, untouched), sort), path)


def _padded(batch: DataFrame, schema: T.StructType) -> DataFrame:
    """The batch with all columns of the schema; those it lacks are null."""
    return batch.select(*[F.col(f"`{f.name}`") if f.name in batch.columns
                          else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def _ordered(df: DataFrame, sort: Sequence[str]) -> DataFrame:
    if not sort:
        return df
    # Writing by season needs each task's rows in that order too; one sort serves both.
    seasons = [F.col(PARTITION).asc()] if PARTITION in df.columns else []
    return df.sortWithinPartitions(*seasons, *[F.col(c).asc_nulls_last() for c in sort])


# ---------------------------------------------------------------------------
# Latest-wins keyed tables of any schema
# ---------------------------------------------------------------------------


def upsert_latest(spark: SparkSession, path: str, batch: DataFrame, key: Sequence[str],
                  order: str, partition: Column | None = None) -> None:
    """Merge ``batch`` into the table at ``path`` so each key keeps its newest row.

    The batch may hold several rows per key; the one with the greatest ``order``
    wins (exact copies collapse; a hash of the row breaks remaining ties). A
    stored row is replaced only by a strictly newer row, so re-applying the same
    or older deliveries changes nothing, in any order. With ``partition`` only
    the partitions the batch touches are read and rewritten.
    """
    path = path.rstrip("/")
    latest = keep_latest(batch, key, [F.col(order).desc_nulls_last()])
    full_key = list(key)
    if partition is not None:
        latest = latest.withColumn(PARTITION, partition)
        full_key.append(PARTITION)
    with _computed_once(latest, path) as rows:
        stored = current_folders(spark, path)
        if stored and rows.isEmpty():
            return
        folders = _touched(rows, stored)
        if not folders:
            _write_version(rows, path)
            return
        current = _read_folders(spark, path, folders, rows.schema)
        # Stored rows of keys the batch lacks pass through; only the others are ranked.
        untouched, hit = split_by_batch_keys(current, rows, full_key)
        tag = "__src"
        both = hit.withColumn(tag, F.lit(0)).unionByName(rows.withColumn(tag, F.lit(1)))
        # Stored row first on equal order values, so only a strictly newer delivery replaces it.
        ranked = keep_latest(both, full_key, [F.col(order).desc_nulls_last(), F.col(tag).asc()])
        _write_version(untouched.unionByName(ranked.drop(tag)), path)


def read_latest_table(spark: SparkSession, path: str) -> DataFrame:
    path = path.rstrip("/")
    folders = current_folders(spark, path)
    return spark.read.option("basePath", path).parquet(*folders.values()).drop(PARTITION, VERSION)
