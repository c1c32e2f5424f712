"""WARC archives as a Spark data source.

Records are written one gzip member each, with the member's length in its header (the "sl"
field), so a reader can parse a record's headers and step over a payload that nobody asked
for without inflating it. Archives of other writers, without that field, are read as well.

    register_warc(spark)
    df.write.format("warc").mode("append").save("hdfs://.../crawl")
    spark.read.format("warc").option("payload", "false").load("hdfs://.../crawl")
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, date string, "
          "payload_digest string, refers_to string, payload_bytes long, payload binary")
_HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
            "date": "warc-date", "payload_digest": "warc-payload-digest",
            "refers_to": "warc-refers-to"}
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 16_384


def _member(data: bytes) -> bytes:
    """A gzip member that states its own compressed and full length."""
    deflate = zlib.compressobj(1, zlib.DEFLATED, -15)
    body = deflate.compress(data) + deflate.flush()
    size = 24 + len(body) + 8
    return (b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H2sHII", 12, b"sl", 8, size, len(data))
            + body + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _record(row: Row, date: str) -> bytes:
    payload = bytes(row.payload or b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if row.refers_to else payload)
    headers = [f"WARC-Type: {'revisit' if row.refers_to else 'response'}",
               f"WARC-Record-ID: <{row.record_id}>", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    if row.target_uri:
        headers.append("WARC-Target-URI: " + " ".join(row.target_uri.split()))
    if row.refers_to:
        headers += [f"WARC-Refers-To: <{row.refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(["WARC/1.1", *headers, "", ""]).encode() + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


@dataclass
class ArchiveFile(InputPartition):
    """One archive to be read by one task."""

    path: str


@dataclass
class Written(WriterCommitMessage):
    """A finished archive under its provisional name."""

    path: str


class WarcDataSource(DataSource):
    """Archives in a folder that every executor reaches, named by a path or URI."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("archives are only added to: use mode append")
        return WarcWriter(self.options["path"])


class WarcReader(DataSourceReader):
    """One task per archive; filters on header columns are applied before payloads are touched."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            column = one.attribute[0] if isinstance(one, (EqualTo, In)) else None
            if column in _HEADERS:
                self.wanted.append((column, {one.value} if isinstance(one, EqualTo) else set(one.value)))
            else:
                yield one

    def partitions(self) -> list[ArchiveFile]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
        return [ArchiveFile(f.path) for f in sorted(found, key=lambda f: f.path)
                if f.is_file and f.base_name.endswith(".warc.gz") and f.base_name[0] not in "._"] or [
                    ArchiveFile("")]

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as raw:
            file, size, at = io.BufferedReader(raw, 1 << 20), raw.size(), 0
            while at < size:
                file.seek(at)
                record, at = self._next(file, at)
                if record:
                    yield record

    def _next(self, file: io.BufferedReader, at: int) -> tuple[tuple | None, int]:
        """The record at a position, or None if a filter rejects it, and where the next begins."""
        inflate = zlib.decompressobj(31)
        start = file.read(_HEAD_BYTES)
        length = struct.unpack_from("<I", start, 16)[0] if start[3] & 4 and start[12:14] == b"sl" else None
        data = inflate.decompress(start, _HEAD_BYTES)
        while b"\r\n\r\n" not in data and (more := inflate.unconsumed_tail or file.read(_HEAD_BYTES)):
            data += inflate.decompress(more, _HEAD_BYTES)
        head, _, block = data.partition(b"\r\n\r\n")
        fields = _fields(head)
        values = {name: fields.get(header) for name, header in _HEADERS.items()}
        for name in ("record_id", "refers_to"):
            values[name] = values[name] and values[name].strip("<>")
        wanted = all(values[name] in allowed for name, allowed in self.wanted)
        revisit = values["record_type"] == "revisit"
        if length is None or wanted and (self.with_payload or b"\r\n\r\n" not in block):
            parts = [block]
            while not inflate.eof and (more := inflate.unconsumed_tail or file.read(1 << 16)):
                parts.append(inflate.decompress(more))
            block = b"".join(parts)
            length = length or file.tell() - len(inflate.unused_data) - at
        if not wanted:
            return None, at + length
        http, payload = None, block[:int(fields.get("content-length", 0))]
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length") if http else fields.get("content-length")
        return (*values.values(), int(stated) if stated and stated.isdigit() else len(payload),
                payload if self.with_payload and not revisit else None), at + length


class WarcWriter(DataSourceWriter):
    """One archive per task, given its final name only when the whole job has succeeded."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[Row]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/.{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(path, compression=None, buffer_size=1 << 20) as out:
            for row in iterator:
                out.write(_member(_record(row, self.date)))
        return Written(path)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for at, message in enumerate(m for m in messages if m):
            folder, _, name = message.path.rpartition("/")
            store.move(message.path, f"{folder}/part-{at:05d}-{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.delete_file(message.path)


def register_warc(spark: SparkSession) -> None:
    """Make the format "warc" known to a session, and let Spark hand filters to its reader."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``original_id`` to pages (page_id, payload) whose payload a larger page_id has too.

    It is the largest page_id with that payload, and NULL for that page itself. Payloads of fewer
    than ``least_bytes`` are never marked; a NULL payload counts as empty, and pages with a NULL
    page_id are left alone.
    """
    payload = F.coalesce("payload", F.lit(b""))
    keyed = pages.drop("original_id").withColumn("digest", F.sha1(payload))
    repeated = (keyed.where((F.length(payload) >= least_bytes) & F.col("page_id").isNotNull())
                .groupBy("digest").agg(F.max("page_id").alias("last"), F.count("*").alias("times"))
                .where("times > 1").drop("times"))
    return (keyed.join(repeated, "digest", "left")
            .withColumn("original_id", F.when(F.col("page_id") < F.col("last"), F.col("last")))
            .drop("digest", "last"))
