"""Web archives: pages written as WARC records, and a sequential reader for such files.

Each record is a gzip member of its own, so a reader can start at any record. Pages with equal
payloads are stored once: the page with the largest id holds the payload, and the others are revisit
records that name it. Tasks write one archive each into a shared folder. A table of the archives
that finished tasks wrote says which files count, so a lost or repeated task does no harm.

The reader inflates a file piece by piece, takes each record's block by its declared length, and
checks the payload's digest. It never holds more than one record.

NULL pages count as empty. A page without an id is always a response, and so are rows that share
the largest id of their payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.storage import shared_files, small, stored
from tidemart.session import scratch_path

_CHUNK = 1 << 20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"
_READ_TYPES = {name: {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind] for name, kind in map(str.split, _READ_SCHEMA.split(","))}


@dataclass(frozen=True)
class Record:
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _fields(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member: a response, or a revisit of the page ``refers_to``."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "none" if page_id is None else page_id
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time of capture
        "WARC-Target-URI": "".join(c for c in url or f"urn:page:{name}" if c.isprintable() and c != " "),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _IDENTICAL}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _members(file: BinaryIO) -> Iterator[bytearray]:
    """Inflates a file's gzip members one after another."""
    data = file.read(_CHUNK)
    while data:
        inflate, member = zlib.decompressobj(wbits=31), bytearray()
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends within a record")
            member += inflate.decompress(data)
            data = inflate.unused_data if inflate.eof else file.read(_CHUNK)
        data = data or file.read(_CHUNK)
        yield member


def read_records(file: BinaryIO) -> Iterator[Record]:
    """The records of an archive in order. Raises ValueError where lengths or digests don't hold; responses may lack
    the digest and the HTTP length, which are then filled in."""
    for member in _members(file):
        end = member.find(b"\r\n\r\n")
        version, *lines = member[:end].decode().split("\r\n")
        headers = _fields(lines)
        block = member[end + 4 : end + 4 + int(headers["content-length"])]
        if not version.startswith("WARC/") or member[end + 4 + int(headers["content-length"]) :] != b"\r\n\r\n":
            raise ValueError(f"a record's length is wrong: {headers.get('warc-record-id')}")
        http, payload = {}, bytes(block)
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = payload.partition(b"\r\n\r\n")
            http = _fields(head.decode("latin-1").split("\r\n")[1:])
        if headers["warc-type"] == "response":
            digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if headers.setdefault("warc-payload-digest", digest) != digest or int(http.setdefault("content-length", str(len(payload)))) != len(payload):
                raise ValueError(f"a payload doesn't match its digest: {headers['warc-record-id']}")
        yield Record(headers, http, payload)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Writes (page_id, url, html) of ``pages`` as archives to the new folder ``folder``. Payloads shorter than
    ``least_bytes`` are always stored in full."""
    rows = pages.select(F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    # Equal payloads have equal SHA-256 digests. Few payloads repeat, so few digests are joined back.
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    repeated = rows.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") < F.col("holder"), F.col("holder")).alias("refers_to")
    rows = rows.join(small(stored(repeated, "warc-repeated")), "digest", "left").select("page_id", "url", "payload", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, records = TaskContext.get(), 0
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        files, path = shared_files(f"{folder}/archives")
        files.create_dir(path)
        with files.open_output_stream(f"{path}/{name}", compression=None) as archive:
            for batch in batches:
                for row in zip(*batch.columns):
                    archive.write(page_record(*(value.as_py() for value in row)))
                records += len(batch)
        if records:
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [records]})

    rows.mapInArrow(write, "name string, records long").write.parquet(f"{folder}/written")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives: page_id, url, payload (NULL for revisits), payload_bytes
    and payload_digest (base-32 SHA-1) of the full payload, record_type and refers_to."""
    names = [r["name"] for r in spark.read.parquet(f"{folder}/written").select("name").collect()]  # one for each task

    def number(urn: str | None) -> int | None:
        value = (urn or "none").strip("<>").rpartition(":")[2]
        return None if value == "none" else int(value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in (names[k] for batch in batches for k in batch["id"].to_pylist()):
            files, path = shared_files(f"{folder}/archives/{name}")
            rows, size = [], 0
            with files.open_input_stream(path, compression=None) as archive:
                for r in read_records(archive):
                    kind = r.headers["warc-type"]
                    digest = r.headers["warc-payload-digest"].removeprefix("sha1:")
                    payload = r.payload if kind == "response" else None
                    row = (number(r.headers["warc-record-id"]), r.headers["warc-target-uri"], payload, int(r.http["content-length"]))
                    rows.append((*row, digest, kind, number(r.headers.get("warc-refers-to"))))
                    size += len(r.payload)
                    if size > _CHUNK * 8 or len(rows) == 5000:
                        yield batch_of(rows)
                        rows, size = [], 0
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([row[k] for row in rows], t) for k, t in enumerate(_READ_TYPES.values())], [*_READ_TYPES])

    return spark.range(0, len(names), 1, max(1, len(names))).mapInArrow(read, _READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records that the archives hold."""
    path = scratch_path(spark, "warc")
    write_archives(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
