"""WARC archives as a Spark data source, for reading and writing.

Each record is a gzip member of its own. Its gzip header states the member's
length (the ``sl`` field of the WARC standard), so a reader can look at a
record's headers and skip the rest without decompressing it. Filters on record
type, target URI, digest and record id are decided on the headers; payloads are
decoded only for records that pass, and only when asked for.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, StringStartsWith, WriterCommitMessage)
from pyspark.sql.types import StructType

from matchmart.session import run_folder

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "refers_to string, payload_bytes bigint, payload binary")
#: The header that holds each column.
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
#: Bytes of archives that one partition reads, and one file holds, at most
#: (a longer record has a file of its own).
PARTITION_BYTES = 64 << 20
#: Name of the list of files that a finished write leaves.
LISTING = "_archives-"
ROWS = 256


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri("file://" + path[5:] if path.startswith("file:/") and path[6] != "/" else path)


class WarcSource(DataSource):
    """``warc``: option ``path`` names a folder, ``payload`` (default true)
    tells whether to read payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only ever added to")
        return WarcWriter(self.options["path"])


class ArchiveFiles(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, Filter]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for each in filters:
            column = each.attribute[0] if isinstance(each, (EqualTo, In, StringStartsWith)) else None
            if column in HEADERS:
                self.tests.append((column, each))
            else:
                yield each

    def partitions(self) -> list[ArchiveFiles]:
        """Archives in groups of about ``PARTITION_BYTES``. Files of writes
        that never finished are in no listing and are not read."""
        files, root = _open(self.path)
        found = {f.base_name: f for f in files.get_file_info(fs.FileSelector(root)) if f.is_file}
        listings = [f for name, f in found.items() if name.startswith(LISTING)]
        names = ([n for f in listings for n in json.loads(files.open_input_stream(f.path).read())]
                 if listings else [n for n in found if n.endswith((".warc", ".warc.gz"))])
        groups, held = [[]], 0
        for name in sorted(names):
            if held and held + found[name].size > PARTITION_BYTES:
                groups.append([])
                held = 0
            groups[-1].append(found[name].path)
            held += found[name].size
        return [ArchiveFiles(paths) for paths in groups]

    def _wanted(self, row: dict) -> bool:
        for column, test in self.tests:
            value = row[column]
            if value is None or not (value == test.value if isinstance(test, EqualTo) else value in test.value
                                     if isinstance(test, In) else value.startswith(test.value)):
                return False
        return True

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        files, _ = _open(self.path)
        schema = pa.schema([(n, {"bigint": pa.int64(), "binary": pa.binary()}.get(t, pa.string()))
                            for n, t in (c.split() for c in SCHEMA.split(", "))])
        rows, held = [], 0
        for path in partition.paths:
            with files.open_input_file(path) as file:
                for row in read_records(file, self._wanted, self.payload):
                    rows.append(row)
                    held += len(row["payload"] or b"")
                    if len(rows) == ROWS or held > PARTITION_BYTES // 4:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


class Member:
    """One gzip member or plain stretch of an archive, opened at ``start``."""

    def __init__(self, file, start: int):
        self.file, self.start = file, start
        file.seek(start)
        head = file.read(12)
        self.plain = head[:2] != b"\x1f\x8b"
        self.length = None
        self.inflate = zlib.decompressobj(31)
        if not self.plain and head[3] & 4:
            extra = file.read(struct.unpack("<H", head[10:12])[0])
            if extra[:2] == b"sl":
                self.length = struct.unpack("<I", extra[4:8])[0]
        file.seek(start)
        self.held = b""

    def more(self) -> bool:
        data = self.file.read(1 << 14)
        self.held += data if self.plain else self.inflate.decompress(data)
        return bool(data) and not self.inflate.eof

    def until(self, mark: bytes) -> bytes:
        """What comes before ``mark``, which is passed over."""
        searched = 0
        while (at := self.held.find(mark, searched)) < 0:
            searched = max(0, len(self.held) - len(mark))
            if not self.more() and mark not in self.held:
                raise ValueError(f"broken record at byte {self.start}")
        before, self.held = self.held[:at], self.held[at + len(mark):]
        return before

    def take(self, size: int) -> bytes:
        parts, held = [self.held], len(self.held)
        while held < size:
            self.held = b""
            going = self.more()
            parts.append(self.held)
            held += len(self.held)
            if not going and held < size:
                raise ValueError(f"broken record at byte {self.start}")
        data = b"".join(parts)
        self.held = data[size:]
        return data[:size]

    def end(self, block_left: int) -> int:
        """Where the next record starts."""
        if self.length is not None:
            return self.start + self.length
        if self.plain:
            return self.file.tell() - len(self.held) + block_left + 4
        rest, going = len(self.held), not self.inflate.eof
        while going:
            self.held = b""
            going = self.more()
            rest += len(self.held)
        if rest > block_left + 4:
            raise ValueError(f"several records share the gzip member at byte {self.start}")
        return self.file.tell() - len(self.inflate.unused_data)


def read_records(file, wanted, payload: bool) -> Iterator[dict]:
    """The records of one archive as rows; ``wanted`` judges a row by its headers."""
    at, size = 0, file.size()
    while at < size:
        member = Member(file, at)
        headers = _headers(member.until(b"\r\n\r\n"))
        left = int(headers["content-length"])
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        row |= {"payload": None, "payload_bytes": left}
        if wanted(row):
            if headers.get("content-type", "").startswith("application/http"):
                http = member.until(b"\r\n\r\n")
                left -= len(http) + 4
                row["payload_bytes"] = int(_headers(http).get("content-length", left))
            if payload and row["record_type"] != "revisit":
                row["payload"] = member.take(left)
                left = 0
            yield row
        at = member.end(left)


def _headers(block: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``SCHEMA``. A row with ``refers_to`` becomes a revisit
    record, which keeps the headers and leaves the payload out."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        files, root = _open(self.path)
        files.create_dir(root, recursive=True)
        names, out = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() > PARTITION_BYTES:
                    if out is not None:
                        out.close()
                    names.append(f"part-{uuid.uuid4().hex}.warc.gz")
                    out = files.open_output_stream(f"{root}/{names[-1]}", compression=None)
                out.write(record(row))
        if out is not None:
            out.close()
        return Written(names)

    def commit(self, messages: list[Written | None]) -> None:
        files, root = _open(self.path)
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{LISTING}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps([n for m in messages if m for n in m.names]).encode())

    def abort(self, messages: list[Written | None]) -> None:
        files, root = _open(self.path)
        for name in (n for m in messages if m for n in m.names):
            files.delete_file(f"{root}/{name}")


def record(row: dict) -> bytes:
    """One row as a gzip member that states its own length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n"
    block = http.encode() + (b"" if row["record_type"] == "revisit" else row["payload"] or b"")
    lines = ["WARC/1.1", *(f"{HEADERS[c]}: {'sha1:' * (c == 'payload_digest')}{_one_line(row[c])}"
                           for c in HEADERS if row[c] is not None)]
    if row["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    data = "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = deflate.compress(data) + deflate.flush()
    head = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", 12) + b"sl" + struct.pack("<H", 8)
    size = len(head) + 8 + len(packed) + 8
    return (head + struct.pack("<II", size, len(data)) + packed
            + struct.pack("<II", zlib.crc32(data), len(data) & 0xFFFFFFFF))


def _one_line(value: str) -> str:
    return " ".join(value.split("\r\n")) if "\r\n" in value else value


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: 160 bits are four groups of 40 bits, each
    eight digits to the base of 32."""
    digest = F.upper(F.sha1(payload))
    groups = (F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31))
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def to_records(pages: DataFrame, key: str, uri: str, body: str, smallest: int = 0) -> DataFrame:
    """Rows of ``SCHEMA`` for pages with a numeric ``key``, a ``uri`` and a text ``body``.

    Of pages with equal payloads of at least ``smallest`` bytes, the one with
    the largest key is stored and the others revisit it. A null body is an
    empty payload. Only keys and digests are grouped, never payloads.
    """
    payload = F.coalesce(F.col(body), F.lit("")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(uri).alias("target_uri"), payload.alias("payload"),
                        F.length(payload).cast("long").alias("payload_bytes"),
                        payload_digest(payload).alias("payload_digest"))
    repeated = (rows.where(F.col("payload_bytes") >= smallest).groupBy(F.col("payload_digest").alias("same"))
                .agg(F.max("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("first").isNotNull() & (F.col("first") != F.col("key")) & (F.col("payload_bytes") >= smallest)
    return (rows.join(repeated, F.col("payload_digest") == F.col("same"), "left")
            .select(_record_id(F.col("key")).alias("record_id"),
                    F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                    "target_uri", "payload_digest",
                    F.when(revisits, _record_id(F.col("first"))).alias("refers_to"), "payload_bytes",
                    F.when(~revisits, F.col("payload")).alias("payload")))


def _record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), key.cast("string"), F.lit(">"))


def page_key(record_id: str) -> Column:
    """The page's key in a record id that ``to_records`` made."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


def write_archives(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcSource)
    records.write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under ``path``. Turns on filter pushdown to Python data
    sources for the session, without which Spark refuses such sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold. Size and digest of a
    response are those of the payload read back; a revisit has them in its header."""
    path = run_folder(spark, "warc")
    write_archives(to_records(spark.read.parquet(f"{folder}/pages.parquet"), "page_id", "url", "html"), path)
    stored = F.col("record_type") == "response"
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    return read_archives(spark, path).select(
        page_key("record_id").alias("page_id"),
        F.when(stored, F.length(payload).cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, payload_digest(payload)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page_key("refers_to").alias("refers_to"))
