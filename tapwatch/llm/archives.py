"""WARC archives of web pages as a Spark data source, for writing and reading.

``spark.read.format("warc").load(folder)`` gives a row for each record.  Files
are dealt to tasks; a record's headers are parsed first, and a payload is only
decoded if the record passes the filters on its type, address and id (which Spark
hands down) and payloads are wanted (option ``payloads``).

Writing goes to files of bounded size with a name that no other attempt has,
which appear under their final name only when the whole job has succeeded.  A
record is compressed by itself, as is usual for archives.  Files are reached
through the folder's own file system, never through a local path.

A page whose payload another page has too is a revisit: it has the headers of its
response, with the payload's length and digest, and names the record that has the
payload.  Null html is an empty payload; a null url is left out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceReader, DataSourceWriter, EqualTo, Filter, In, InputPartition, WriterCommitMessage)
from pyspark.sql.types import StructType

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload string")
#: Compressed bytes after which a new file begins.
FILE_BYTES = 128 << 20
_ID = "urn:page:"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row, date: str) -> bytes:
    payload = (row["payload"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in row["target_uri"] or ""),
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else "",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else "",
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n", 5)


@dataclass
class _Written(WriterCommitMessage):
    files: list[str]


class _Writer(DataSourceWriter):
    def __init__(self, folder: str, date: str):
        self.folder, self.date = folder, date

    def write(self, rows: Iterator) -> _Written:
        store, path = fs.FileSystem.from_uri(self.folder)
        store.create_dir(path)
        files, out = [], None
        for row in rows:
            if out is None or out.tell() > FILE_BYTES:
                if out:
                    out.close()
                files.append(f"{uuid.uuid4().hex}.warc.gz")
                out = store.open_output_stream(f"{path}/_{files[-1]}", compression=None)
            out.write(_record(row, self.date))
        if out:
            out.close()
        return _Written(files)

    def commit(self, messages: list) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for name in message.files if message else ():
                store.move(f"{path}/_{name}", f"{path}/{name}")

    def abort(self, messages: list) -> None:
        store, path = fs.FileSystem.from_uri(self.folder)
        for message in messages:
            for name in message.files if message else ():
                store.delete_file(f"{path}/_{name}")


@dataclass
class _File(InputPartition):
    path: str


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class _Reader(DataSourceReader):
    columns = {"record_type": "warc-type", "target_uri": "warc-target-uri", "record_id": "warc-record-id"}

    def __init__(self, folder: str, payloads: bool):
        self.folder, self.payloads, self.wanted = folder, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            if isinstance(one, EqualTo | In) and one.attribute[0] in self.columns:
                self.wanted.append((self.columns[one.attribute[0]], {one.value} if isinstance(one, EqualTo) else set(one.value)))
            else:
                yield one

    def partitions(self) -> list[_File]:
        store, path = fs.FileSystem.from_uri(self.folder)
        files = store.get_file_info(fs.FileSelector(path))
        return [_File(x.path) for x in files if x.base_name.endswith(".warc.gz") and x.base_name[0] != "_"] or [_File("")]

    def read(self, partition: _File) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_stream(partition.path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
            while line := stream.readline():
                if not line.startswith(b"WARC/"):
                    continue
                head = _headers(stream)
                size = int(head.get("content-length", 0))
                for name in ("warc-record-id", "warc-refers-to"):
                    head[name] = head[name].strip("<>") if name in head else None
                if any(head.get(name) not in values for name, values in self.wanted):
                    stream.seek(size, 1)
                    continue
                end = stream.tell() + size
                stream.readline()
                length = int(_headers(stream).get("content-length", 0))
                payload, checksum = None, head.get("warc-payload-digest", "").removeprefix("sha1:")
                if self.payloads and head["warc-type"] == "response":
                    payload = stream.read(end - stream.tell())
                    if digest(payload) != checksum:
                        raise ValueError(f"{partition.path}: the payload of {head['warc-record-id']} is damaged")
                    payload = payload.decode()
                else:
                    stream.seek(end)
                yield (head["warc-record-id"], head["warc-type"], head.get("warc-target-uri"), head["warc-refers-to"],
                       checksum, length, payload)


class WarcSource(DataSource):
    """Options: ``path``, ``payloads`` (true unless false), and ``date`` for records written."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> _Reader:
        return _Reader(self.options["path"], self.options.get("payloads", "true") != "false")

    def writer(self, schema: StructType, overwrite: bool) -> _Writer:
        return _Writer(self.options["path"], self.options.get("date", "1970-01-01T00:00:00Z"))


def register(spark: SparkSession) -> None:
    """Make the format known to the session, and let Spark hand filters down to it."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as records in a new folder.

    Of equal payloads of ``least_bytes`` or more, that of the largest page_id is
    the response, and the others revisit it.
    """
    register(pages.sparkSession)
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string").alias("target_uri"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload")).withColumn("sha", F.sha1("payload"))
    shared = pages.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(
        F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first")
    revisit = F.col("first") != F.col("page_id")
    records = pages.join(shared, "sha", "left").select(
        F.concat(F.lit(_ID), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.concat(F.lit(_ID), "first")).alias("refers_to"), "payload")
    records.write.format("warc").mode("append").save(folder)


def page_of(record_id: str) -> Column:
    """The page_id in a column of record ids; null for a page without one."""
    return F.substring_index(record_id, ":", -1).try_cast("long")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder."""
    register(spark)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(folder)
