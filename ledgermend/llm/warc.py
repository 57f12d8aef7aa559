"""WARC archives of web pages with a two-level capture index.

Pages are sorted by their reversed-host key (``org,example,www)/path``) and each task writes one archive,
one gzip member per record. A payload that another page has too is stored once; the other pages get revisit
records that refer to it. Beside each archive lies its index: lines sorted by key, packed into compressed
blocks. A sparse directory holds the first key and the byte range of each block. A lookup bisects the
directories, reads one block, bisects it, and reads the record's byte range; no archive is read whole.

Defined results: a null page counts as an empty payload; pages with a null or repeated address stay
separate captures under one key; rows that repeat both id and payload of the page that others refer to are
responses like it; a null page id comes back as null. An empty table gives an archive without captures.
"""

from __future__ import annotations

import base64
import bisect
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermend.llm.storage import checkpointed, create_file, join_lookup, map_file, new_folder, open_file

BLOCK_LINES = 1000
DEDUPE_FROM_BYTES = 0
READ_BATCH_BYTES = 8 << 20
READ_ADDRESSES = 4_000  # read by one task
_DIRECTORY = pa.schema([("first_key", pa.string()), ("index", pa.string()), ("archive", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])
_CAPTURE = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                      ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                      ("payload", pa.binary())])


def url_key(url: Column) -> Column:
    """Sort key that puts the pages of a host, and the hosts of a domain, side by side."""
    rest = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?#]*", 0))
    path = F.regexp_extract(rest, r"^[^/?#]*((?s).*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path)


def _record(page_id, url: str | None, payload: bytes, digest: str, original, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, and with them the payload's length."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    body = http if original is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if original is not None:
        lines += [f"WARC-Refers-To: <urn:page:{original}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    return "\r\n".join(lines).encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read one record back into the columns of a capture."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len("<urn:page:"):-1]
        return int(number) if number else None

    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": stated,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def _archive_writer(folder: str, date: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A name of its own for each attempt: what a lost attempt left is never referred to.
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        file, offset, lines = None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                key, page_id, url, html, sha1, original = (column[i].as_py() for column in batch.columns)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                coder = zlib.compressobj(6, zlib.DEFLATED, 31)
                member = coder.compress(_record(page_id, url, html.encode(), digest, original, date)) + coder.flush()
                file = file or create_file(archive)
                file.write(member)
                lines.append((key, offset, len(member)))
                offset += len(member)
        if file is None:
            return
        file.close()
        index, offset, directory = archive.replace(".warc.gz", ".cdx.gz"), 0, []
        with create_file(index) as file:
            for low in range(0, len(lines), BLOCK_LINES):
                part = lines[low: low + BLOCK_LINES]
                block = zlib.compress(json.dumps(part).encode())
                file.write(block)
                directory.append({"first_key": part[0][0], "index": index, "archive": archive, "offset": offset,
                                  "length": len(block)})
                offset += len(block)
        yield pa.RecordBatch.from_pylist(directory, schema=_DIRECTORY)

    return rows


def _directory_writer(path: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with create_file(path) as file, pa.ipc.new_file(file, _DIRECTORY) as writer:
            for batch in batches:
                writer.write_batch(batch.cast(_DIRECTORY))
        yield pa.RecordBatch.from_pydict({"path": [path]})

    return rows


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z",
                   dedupe_from_bytes: int = DEDUPE_FROM_BYTES) -> str:
    """Write ``pages`` (``page_id, url, html``) as archives and return their folder.

    Among pages with equal payloads of at least ``dedupe_from_bytes`` bytes, the one with the largest id
    keeps the payload. ``date`` is stated as the capture time.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "archives")
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    plain = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    # Only payloads that several pages share need the join. While they are few, it moves no payload.
    shared = checkpointed(
        plain.where(F.octet_length("html") >= dedupe_from_bytes)
        .groupBy("sha1").agg(F.count(F.lit(1)).alias("n"), F.max("page_id").alias("original"))
        .where("n > 1 AND original IS NOT NULL").select(F.col("sha1").alias("of"), "original")
    )
    ready = (
        join_lookup(plain, shared, plain["sha1"] == shared["of"], "left")
        .select(url_key(F.col("url")).alias("key"), "page_id", "url", "html", "sha1",
                F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))
        .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    )
    # Written before it is used again: a second evaluation would write the archives twice.
    directory = checkpointed(ready.mapInArrow(_archive_writer(folder, date), from_arrow_schema(_DIRECTORY)))
    (directory.repartition(1).sortWithinPartitions("first_key", "archive", "offset")
     .mapInArrow(_directory_writer(f"{folder}/directory.arrow"), "path string").collect())
    return folder


class _Index:
    """Finds records by key in one worker: bisect the directory, then the block, then read the range."""

    def __init__(self, path: str):
        self.directory = pa.ipc.open_file(map_file(path)).read_all()
        self.firsts = self.directory["first_key"]
        self.block = lru_cache(maxsize=4)(self._block)
        self.file = lru_cache(maxsize=4)(open_file)

    def _block(self, i: int) -> tuple[str, list]:
        row = self.directory.slice(i, 1).to_pylist()[0]
        file = self.file(row["index"])
        file.seek(row["offset"])
        return row["archive"], json.loads(zlib.decompress(file.read(row["length"])))

    def blocks(self, key: str) -> range:
        """The blocks that may hold captures of ``key``, by the directory alone."""
        # Keys are compared as UTF-8 bytes, the order that Spark sorted them in.
        sought = key.encode()
        first = max(bisect.bisect_left(self.firsts, sought, key=_bytes) - 1, 0)
        return range(first, bisect.bisect_right(self.firsts, sought, key=_bytes))

    def captures(self, i: int, key: str) -> Iterator[dict]:
        """All captures of ``key`` in block ``i``."""
        archive, lines = self.block(i)
        for at in range(bisect.bisect_left(lines, key.encode(), key=lambda line: line[0].encode()), len(lines)):
            if lines[at][0] != key:
                break
            file = self.file(archive)
            file.seek(lines[at][1])
            yield parse_record(zlib.decompress(file.read(lines[at][2]), 31))


def _bytes(value: pa.StringScalar) -> bytes:
    return value.as_py().encode()


def read_captures(folder: str, urls: DataFrame) -> DataFrame:
    """All captures of the distinct addresses in ``urls``, payloads included (null for revisits).

    The directory tells which index blocks an address can be in. Blocks are then dealt out over the tasks, so an
    address with very many captures is read by many of them.
    """
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or _Index(f"{folder}/directory.arrow")
            found = [(i, key) for key in batch.column(0).to_pylist() for i in index.blocks(key)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in found], pa.int64()), pa.array([key for _, key in found], pa.string())],
                names=["block", "key"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or _Index(f"{folder}/directory.arrow")
            found, size = [], 0
            for i, key in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for capture in index.captures(i, key):
                    found.append(capture)
                    size += len(capture["payload"] or b"")
                    if size > READ_BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)
                        found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema=_CAPTURE)

    # The number of tasks is stated, as the keys alone are so small that their measured size would put all of them, and
    # with them all archives, into one task. In order, a task reads each of its blocks once.
    tasks = max(-(-urls.count() // READ_ADDRESSES), 1)
    return (keys.mapInArrow(places, "block long, key string").repartition(tasks, "block")
            .sortWithinPartitions("block", "key").mapInArrow(rows, from_arrow_schema(_CAPTURE)))


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Archive every page, read all of them back by address, and report what the archives hold."""
    pages = spark.read.parquet(f"{source}/pages.parquet")
    folder = write_archives(pages)
    return read_captures(folder, pages).drop("url", "payload")
