"""Sinks: CSV samples and summaries, JSON records, and batched delivery.

``json_records`` builds one JSON object per row on the JVM side (``to_json``),
with every column present (nulls written, never omitted) and datetimes as ISO
8601 text. ``deliver_in_batches`` sends a table to an external store in fixed
batches from every partition in parallel, retrying a failed batch; the writer
is supplied by the caller and must be idempotent, because Spark may also rerun
a whole task.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.functions.exprs import FLOAT_TYPES, iso_datetime

CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "header": "true", "quote": '"', "escape": '"'}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with a header line, quoting with double quotes."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_sample(df: DataFrame, path: str, size: int = 1000) -> int:
    """Write up to ``size`` rows (any rows) as one CSV file with a header; returns rows written.

    ``take`` reads partitions only until it has ``size`` rows, and no task gathers rows
    from all of them, however large the table is.
    """
    write_csv(df.sparkSession.createDataFrame(df.take(size), df.schema).coalesce(1), path)
    return read_csv_sample(df.sparkSession, path).count()


def read_csv_sample(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder back with a header and inferred column types."""
    return spark.read.options(inferSchema="true", multiLine="true", **CSV_OPTIONS).csv(path)


# ---------------------------------------------------------------------------
# JSON records
# ---------------------------------------------------------------------------


def record_columns(df: DataFrame) -> list:
    """Columns prepared for JSON: NaN to null, datetimes to ISO text."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, FLOAT_TYPES):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.TimestampNTZType):
            c = iso_datetime(c)
        elif isinstance(f.dataType, T.TimestampType):
            c = iso_datetime(c, zoned=True)
        elif isinstance(f.dataType, T.DateType):
            c = F.when(c.isNotNull(), F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit("T00:00:00")))
        out.append(c.alias(f.name))
    return out


def json_records(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One JSON object per row (all columns, explicit nulls), beside the ``carry`` columns."""
    record = F.to_json(F.struct(*record_columns(df)), {"ignoreNullFields": "false"})
    return df.select(*carry, record.alias("record"))


# ---------------------------------------------------------------------------
# Batched delivery
# ---------------------------------------------------------------------------

DELIVERY_SCHEMA = ("partition bigint, batch bigint, rows bigint, attempts bigint, "
                   "delivered boolean, error string")


def deliver_in_batches(records: DataFrame, writer_factory: Callable[[], Callable[[int, int, list], None]],
                       batch_size: int = 500, attempts: int = 3,
                       waits: Sequence[float] = (2.0, 4.0)) -> DataFrame:
    """Send ``records`` (a frame with a ``record`` text column) in batches per partition.

    ``writer_factory()`` runs on the executor and returns ``write(partition,
    batch, records)``; a raised exception is a failed attempt. Each batch is
    tried up to ``attempts`` times, waiting ``waits[i]`` seconds after the i-th
    failure. Returns one row per batch with its outcome.
    """
    waits = list(waits)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        write = writer_factory()
        pending: list[str] = []
        batch_no = 0
        out = []

        def flush(batch: list[str], number: int) -> None:
            error = None
            for attempt in range(1, attempts + 1):
                try:
                    write(part, number, batch)
                    out.append((part, number, len(batch), attempt, True, None))
                    return
                except Exception as exc:  # each failure is retried, the last one is reported
                    error = f"{type(exc).__name__}: {exc}"
                    if attempt < attempts:
                        time.sleep(waits[min(attempt - 1, len(waits) - 1)] if waits else 0)
            out.append((part, number, len(batch), attempts, False, error))

        for frame in frames:
            pending.extend(frame["record"].tolist())
            while len(pending) >= batch_size:
                flush(pending[:batch_size], batch_no)
                pending = pending[batch_size:]
                batch_no += 1
        if pending:
            flush(pending, batch_no)
        yield pd.DataFrame(out, columns=["partition", "batch", "rows", "attempts", "delivered",
                                         "error"])

    return records.select("record").mapInPandas(run, DELIVERY_SCHEMA)


def folder_writer(folder: str) -> Callable[[], Callable[[int, int, list], None]]:
    """A writer factory storing each batch as a JSON-lines file named by partition and batch.

    Rewriting the same batch replaces the same file, so retries and task reruns are
    idempotent. The folder may be a path or the address of a shared store that pyarrow
    knows (``hdfs:``, ``s3:`` or ``s3a:``, ``gs:``, ``abfs:``).
    """
    def factory() -> Callable[[int, int, list], None]:
        from pyarrow import fs

        store, base = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
        store.create_dir(base, recursive=True)

        def write(part: int, number: int, batch: list) -> None:
            name = f"part-{part:05d}-batch-{number:06d}.jsonl"
            # Readers pass over names with a leading underscore, so they never see half a batch.
            unfinished = f"{base}/_{name}-{uuid.uuid4().hex[:12]}"
            with store.open_output_stream(unfinished) as out:
                out.write("".join(f"{line}\n" for line in batch).encode())
            store.move(unfinished, f"{base}/{name}")
        return write
    return factory
