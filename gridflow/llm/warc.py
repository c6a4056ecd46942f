"""Web archives (WARC 1.1): a Spark writer and a Python data source that reads them.

``write_archives`` writes each page as one record. Of pages with equal payloads one is a
``response`` that holds the payload, and the others are ``revisit`` records that refer to it
and keep only the HTTP headers, as crawlers do. Records go through Spark's text writer, with
the two line ends that close a record as its separator, so archives reach any store that
Spark writes to and a lost executor leaves no partial file.

The data source ``warc`` plans partitions by file, reads a record's headers first, and seeks
past the blocks of records whose type or headers the query rules out. With the option
``payload`` set to ``false`` it decodes no payload at all.

Null payloads are empty. Null urls leave out the header. Control characters and spaces in
urls are dropped. Pages of a repeated id each get a record.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from gridflow.session import fresh_dir

ID_PREFIX = "urn:page-id:"
_END = "\r\n"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32 without a label."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z", records_per_file: int = 50_000) -> None:
    """Write ``pages`` as WARC files in the new folder ``path``.

    Of equal payloads of at least ``least_revisit_bytes`` bytes the page with the largest id
    is the response. ``date`` is the capture time that every record states.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    page = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload")) \
        .withColumn("digest", payload_digest(F.col("payload")))
    digests = page.where(F.octet_length("payload") >= least_revisit_bytes).select("id", "digest")
    responses = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    # Only pages that repeat another are joined back. Their list is written first, so that
    # Spark knows its size when it chooses the join and unique payloads need not move.
    revisits = fresh_dir(spark, "revisits")
    digests.join(responses, "digest").where("id < refers_to").select("id", "digest", "refers_to").distinct() \
        .write.parquet(revisits)
    id_type = page.schema["id"].dataType.simpleString()
    page = page.join(spark.read.schema(f"id {id_type}, digest string, refers_to {id_type}").parquet(revisits),
                     ["id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(_END * 2))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    header = F.concat_ws(
        _END, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{ID_PREFIX}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20\x7f]", "")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{ID_PREFIX}"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.octet_length(http) + F.octet_length(body)).cast("string")))
    page.select(F.concat(header, F.lit(_END * 2), http, body).alias("value")).write \
        .option("lineSep", _END * 2).option("maxRecordsPerFile", records_per_file).text(path)


#: Column of the data source: the record header it comes from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to"}
_FIELDS = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class ArchiveReader(DataSourceReader):
    """Reads records whose headers pass the pushed predicates."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() == "true"
        self.partition_bytes = int(options.get("partitionBytes", 64 << 20))
        self.allowed: dict[str, set[str]] = {}
        self.present: set[str] = set()

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(f, EqualTo | In):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.allowed[name] = self.allowed.get(name, values) & values
            elif name in HEADERS and isinstance(f, IsNotNull):
                self.present.add(name)
            else:
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        """Small files share a partition, up to ``partitionBytes``; a large file has its own."""
        store, root = pafs.FileSystem.from_uri(self.path)
        info = store.get_file_info(root)
        files = [info] if info.is_file else store.get_file_info(pafs.FileSelector(root, recursive=True))
        groups, size = [], 0
        for file in sorted((f for f in files if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if not groups or size + file.size > self.partition_bytes:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [ArchiveFiles(g) for g in groups] or [ArchiveFiles([])]

    def _wanted(self, record: dict) -> bool:
        return all(record[c] in v for c, v in self.allowed.items()) and all(record[c] is not None for c in self.present)

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with io.BufferedReader(store.open_input_file(path), 1 << 18) as file:
                for row in self._records(file):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _FIELDS)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _FIELDS)

    def _records(self, file: io.BufferedReader) -> Iterator[dict]:
        while (lines := _header_lines(file)) is not None:
            fields = _fields(lines)
            length = int(fields.get("content-length", 0))
            record = {c: fields.get(h) for c, h in HEADERS.items()}
            for c in ("record_id", "refers_to"):
                record[c] = record[c] and record[c].strip("<>")
            if record["payload_digest"]:
                record["payload_digest"] = record["payload_digest"].rpartition(":")[2]
            if not self._wanted(record):
                file.seek(length, io.SEEK_CUR)
                continue
            used = 0
            if fields.get("content-type", "").startswith("application/http"):
                start = file.tell()
                http = _header_lines(file) or []
                used = file.tell() - start
                stated = _fields(http).get("content-length")
                record["payload_bytes"] = int(stated) if stated is not None else length - used
            else:
                record["payload_bytes"] = length
            if self.payload and record["record_type"] != "revisit":
                record["payload"] = file.read(length - used)
            else:
                file.seek(length - used, io.SEEK_CUR)
                record["payload"] = None
            yield record


def _header_lines(file: io.BufferedReader) -> list[bytes] | None:
    """Lines up to an empty one, without the line ends before them; None at the end of the file."""
    lines: list[bytes] = []
    while line := file.readline():
        if line := line.rstrip(b"\r\n"):
            lines.append(line)
        elif lines:
            break
    return lines or None


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


class ArchiveSource(DataSource):
    """Spark's name for it is ``warc``; register it with ``register``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join([*(f"{c} string" for c in HEADERS), "payload_bytes bigint", "payload binary"])

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("warc")`` known and let Spark push predicates into it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
