"""Write pages as WARC archives with an index, and read chosen records back by their byte ranges.

Each task writes one archive of compressed records, and a row of the index for each: where the record
is, how long it is, its URL and its digest.  The index is committed as Parquet when all tasks are
done, so archives that a failed attempt left behind are in no index and never read.

Records with equal payloads are stored once, as the `response` with the largest id; the others are
`revisit` records that refer to it.  To read records, select rows of the index: they are sorted by
archive and offset, and ranges that lie close together are fetched by one read.

Null payloads count as empty.  A row without an id is always a response, and rows equal in id and
payload are treated alike.  A single record must fit into a task's memory.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, functions as F

from exportsync.llm.frames import column
from exportsync.operators.joins import joined_to_groups
from exportsync.session import run_folder

MIN_BYTES = 0
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20
TASK_BYTES = 64 << 20

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = {"id": "string", "archive": "string", "offset": "bigint", "length": "bigint", "url": "string", "digest": "string"}
RECORD = {"type": "string", "refers_to": "string", "payload_bytes": "bigint", "payload_digest": "string", "payload": "binary"}
ARROW = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}


def _ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in fields.items())


def _arrays(fields: dict[str, str], rows: list[tuple]) -> dict[str, pa.Array]:
    return {name: pa.array(values, ARROW[kind]) for (name, kind), values in zip(fields.items(), zip(*rows))}


def _name(id: str) -> str:
    """URI of a record."""
    return f"<urn:record:{quote(id, safe='')}>"


def _record(id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record."""
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Date": date,
              "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if id is None else _name(id)}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda x: quote(x[0]), url)
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    else:
        fields |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": _name(refers_to)}
    fields["Content-Length"] = len(block)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)


def _parsed(data: bytes) -> tuple:
    """The columns of `RECORD` from one compressed record; `payload` is null for revisits."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "revisit":
        return ("revisit", unquote(fields["WARC-Refers-To"][len("<urn:record:"):-1]), int(_fields(http)["Content-Length"]),
                fields["WARC-Payload-Digest"][len("sha1:"):], None)
    return "response", None, len(payload), b32encode(hashlib.sha1(payload).digest()).decode(), payload


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        archive, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{archive}", compression=None) as out:
            for batch in batches:
                rows = []
                for id, url, payload, sha1, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    digest = b32encode(sha1).decode()
                    record = _record(id, url, payload, digest, refers_to, date)
                    out.write(record)
                    rows.append((id, archive, offset, len(record), url, digest))
                    offset += len(record)
                if rows:
                    yield pa.record_batch(_arrays(INDEX, rows))
    return write


def write_archives(pages: DataFrame, folder: str, *, id: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = MIN_BYTES, date: datetime | None = None) -> DataFrame:
    """Write `pages` to archives in the new folder `folder` and return their index.

    Payloads of fewer than `min_bytes` bytes are stored each time.  The index has the columns of
    `INDEX`, the id under its own name and type.
    """
    spark = pages.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    kind = pages.select(column(pages, id)).schema[0].dataType
    body = F.coalesce(column(pages, payload).cast("binary"), F.lit(b""))
    rows = pages.select(column(pages, id).alias("id"), column(pages, url).alias("url"), body.alias("payload")).withColumn(
        "sha1", F.unhex(F.sha1("payload")))
    keys = rows.where(F.octet_length("payload") >= min_bytes).select("id", "sha1")
    repeated = keys.groupBy("sha1").agg(F.count("*").alias("n"), F.min("id").alias("least"), F.max("id").alias(
        "refers_to")).where("least < refers_to").select("sha1", "n", "refers_to")
    revisits = joined_to_groups(keys, repeated, "sha1").where("id < refers_to").select("id", "sha1", "refers_to").distinct()
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows.join(revisits, ["id", "sha1"], "left").select(
        F.col("id").cast("string"), F.col("url").cast("string"), "payload", "sha1", F.col("refers_to").cast("string")
    ).mapInArrow(_write(f"{root}/archives", when), _ddl(INDEX)).withColumn("id", F.col("id").cast(kind)).withColumnRenamed(
        "id", id).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index").withColumn("archive", F.concat(F.lit(f"{root}/archives/"), "archive"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch the records of each batch, which is sorted by archive and offset."""
    for batch in batches:
        archives, offsets, lengths = (batch.column(c).to_pylist() for c in ("archive", "offset", "length"))
        start = 0
        while start < len(archives):
            end, to = start + 1, offsets[start] + lengths[start]
            while (end < len(archives) and archives[end] == archives[start] and offsets[end] - to <= GAP_BYTES
                   and offsets[end] + lengths[end] - offsets[start] <= READ_BYTES):
                to = max(to, offsets[end] + lengths[end])
                end += 1
            store, path = FileSystem.from_uri(archives[start])
            with store.open_input_file(path) as file:
                data = file.read_at(to - offsets[start], offsets[start])
            at = [o - offsets[start] for o in offsets[start:end]]
            found = _arrays(RECORD, [_parsed(data[a:a + n]) for a, n in zip(at, lengths[start:end])])
            yield pa.record_batch({"id": batch.column("id").slice(start, end - start), **found})
            start = end


def read_records(index: DataFrame, *, id: str = "page_id") -> DataFrame:
    """The records that the rows of `index` point to, as columns of `RECORD`; `refers_to` is an id.

    Size and digest are those of the full payload, which revisits don't hold: they have null there.
    """
    kind = index.schema[id].dataType
    total = index.agg(F.sum("length")).first()[0] or 0
    rows = index.repartitionByRange(total // TASK_BYTES + 1, "archive", "offset").sortWithinPartitions("archive", "offset").select(
        column(index, id).alias("id"), "archive", "offset", "length")
    return rows.mapInArrow(_read, _ddl({"id": kind.simpleString(), **RECORD})).withColumn(
        "refers_to", F.col("refers_to").cast(kind)).withColumnRenamed("id", id)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read every record back and tell what it holds."""
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), run_folder(spark, "archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
