"""Spark session defaults and shared-folder helpers.

Every job in the library runs on a caller-supplied ``SparkSession``. The helpers
here only read settings from that session; they never invent cluster paths.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: ANSI semantics (casts fail loudly), UTC wall
# clock, AQE for runtime coalescing and skew splitting, and dynamic partition
# overwrite so an upsert replaces only the seasons it touched. Streaming state
# lives in RocksDB, off the JVM heap, since a maintained rollup holds one state
# row per key it has ever seen. FAIR scheduling lets the jobs of feeds loaded at
# once share the executors instead of queueing behind one another.
RECOMMENDED_CONF = {
    "spark.scheduler.mode": "FAIR",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "gridflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    ``driver_memory`` only matters for local sessions, where the driver JVM also
    runs every task. Clusters keep their own number of shuffle partitions unless one is given.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master.startswith("local"):
        conf["spark.driver.memory"] = driver_memory
    if shuffle_partitions or master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A job
    that needs scratch space must get it from here, never from a machine-local
    temporary folder, so that lost executors can be replaced transparently.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder; returns the folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = f"{shared_dir(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path
