"""WARC archives with a two-level capture index.

Pages become gzip-compressed WARC records; a payload seen before becomes a
revisit record that refers to the first one.  The index lists every record
under its reversed-host URL key.  Sorted keys are cut into compressed blocks,
and a sparse directory holds the first key of each block: a lookup searches
the directory, then one block, and then reads one byte range of an archive.
"""

from __future__ import annotations

import gzip
import math
import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfactor.llm.blocks import written
from rankfactor.llm.tables import with_groups
from rankfactor.session import scratch_path

LEAST_REVISIT = 100
BLOCK_LINES = 3000
# The directory holds at most about this many blocks; beyond that, blocks grow.
DIRECTORY_BLOCKS = 100_000
# A new archive starts at this size; a task writes and reads as many as it needs.
ARCHIVE_BYTES = 128 << 20
# Captures this close in an archive are read by one task.
RANGE_BYTES = 16 << 20
# The writer counts rows, so records are joined to rows of equal size, this many for an archive.
_ROWS = 64
_MEMBER = (1 << 24) - 1
_HELD = 8 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def quoted(url: str) -> str:
    """A URL as records hold it; quoting it again changes nothing."""
    return quote(url, safe="!#$%&'()*+,/:;=?@[]~")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query; ``-`` for null.

    The URL is quoted first, so that it has the same key before and after archiving.
    """
    if url is None:
        return "-"
    url = quoted(url)
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
        rest = parts.path + ("?" + parts.query if parts.query else "")
    except ValueError:  # not a URL, such as one with a broken port
        host, rest = "", url
    return quoted(f"{host}){rest}")


def record_key(url: str | None, page_id: int | None) -> str:
    """What the index is sorted by: URL key and record name."""
    return f"{url_key(url)} {'null' if page_id is None else page_id}"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'null' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quoted(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a WARC record for each page to new archive files of up to ``archive_bytes`` under ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with
    the smallest id is stored and the others revisit it.  A null payload is empty.

    A record is one gzip member, or several from 16 MB on, and never spans two
    archives; only one larger than a 64th of ``archive_bytes`` can make its archive
    larger.  Spark's text writer puts a separator after each row.  A gzip member
    under 16 MB always ends in a zero byte (the top of its length), so that byte
    is left to the separator and the file is plain concatenated gzip.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    named = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    large = F.octet_length("html") >= LEAST_REVISIT
    firsts = named.filter(large).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    marked = with_groups(named, written(firsts, "first-captures"), "digest")
    marked = marked.withColumn("refers_to", F.when(large & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")))

    def joined(members: list[bytes]) -> pa.RecordBatch:
        raw = pa.array([b"\0".join(members)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.string(), 1, raw.buffers())], ["members"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                record = warc_record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["refers_to"], date)
                packed = [gzip.compress(record[i : i + _MEMBER], 5, mtime=0)[:-1] for i in range(0, len(record), _MEMBER)]
                size = sum(map(len, packed)) + len(packed)
                if waiting and held + size > archive_bytes // _ROWS:
                    yield joined(waiting)
                    waiting, held = [], 0
                waiting += packed
                held += size
        if waiting:
            yield joined(waiting)

    columns = marked.select("page_id", "url", "html", "digest", "refers_to")
    columns.mapInArrow(pack, "members string").write.option("lineSep", "\0").option("maxRecordsPerFile", _ROWS).text(path)


def read_records(content: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and bytes of each record in an archive."""
    at = 0
    while at < len(content):
        start, record = at, b""
        while not record or len(record) < _full_length(record):
            unzip = zlib.decompressobj(31)
            pieces = []
            while not unzip.eof:
                pieces.append(unzip.decompress(content[at : at + 65536]))
                at = min(at + 65536, len(content)) - len(unzip.unused_data)
            record += b"".join(pieces)
        yield start, at - start, record


def _full_length(record: bytes) -> int:
    end = record.index(b"\r\n\r\n")
    return end + 8 + int(re.search(rb"Content-Length: (\d+)", record[:end])[1])


@dataclass
class Archives:
    """Archive files and their index: ``blocks`` has ``block``, ``first`` and ``lines`` (gzip)."""

    files: DataFrame
    blocks: DataFrame


def index_archives(spark: SparkSession, path: str) -> Archives:
    """Read all archives under ``path`` and write their two-level index."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                keys, rests = [], []
                for offset, length, record in read_records(content.as_py()):
                    head = record[: record.index(b"\r\n\r\n")].decode()
                    uri = re.search(r"\r\nWARC-Target-URI: (.*)", head)
                    name = re.search(r"WARC-Record-ID: <urn:page:(.*)>", head)[1]
                    keys.append(f"{url_key(uri and uri[1].strip())} {name}")
                    rests.append(f"{offset} {length} {path}")
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(rests, pa.string())], ["key", "place"])

    entries = written(files.mapInArrow(lines, "key string, place string"), "captures")
    size = max(BLOCK_LINES, entries.count() // DIRECTORY_BLOCKS)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[str] = []

        def block(some: list[str]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([some[0].rsplit(" ", 3)[0]]), pa.array([gzip.compress("\n".join(some).encode(), mtime=0)], pa.binary())], ["first", "lines"])

        for batch in batches:
            waiting += [f"{k} {p}" for k, p in zip(batch["key"].to_pylist(), batch["place"].to_pylist())]
            while len(waiting) >= size:
                yield block(waiting[:size])
                del waiting[:size]
        if waiting:
            yield block(waiting)

    packed = entries.orderBy("key").mapInArrow(pack, "first string, lines binary")
    return Archives(files, written(packed.withColumn("block", F.monotonically_increasing_id()), "capture-index"))


def find_captures(archives: Archives, requests: DataFrame) -> DataFrame:
    """Places of the records that ``requests`` (a column ``key``, each once) name: ``path``, ``offset``, ``length``.

    A record whose key opens several blocks is looked up in each of them.
    """
    directory = archives.blocks.select("first", "block").toArrow().sort_by([("first", "ascending"), ("block", "ascending")])
    shared = requests.sparkSession.sparkContext.broadcast((directory["first"].to_pylist(), directory["block"].to_numpy()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, numbers = shared.value
        for batch in batches:
            keys, blocks = [], []
            for key in batch["key"].to_pylist() if firsts else []:
                at = bisect_left(firsts, key)
                last = at
                while last < len(firsts) and firsts[last] == key:
                    last += 1
                here = numbers[max(at - 1, 0) : max(last, 1)]
                keys += [key] * len(here)
                blocks.append(here)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(np.concatenate(blocks) if blocks else [], pa.int64())], ["key", "block"])

    def search(asked: pa.Table, blocks: pa.Table) -> pa.Table:
        out: list[list[str]] = []
        for packed in blocks["lines"].to_pylist() if asked.num_rows else []:
            lines = gzip.decompress(packed).decode().split("\n")
            for key in asked["key"].to_pylist():
                at = bisect_left(lines, key + " ")
                while at < len(lines) and lines[at].startswith(key + " "):
                    out.append(lines[at][len(key) + 1 :].split(" ", 2))
                    at += 1
        offset, length, path = zip(*out) if out else ((), (), ())
        return pa.table({"path": pa.array(path, pa.string()), "offset": pa.array(map(int, offset), pa.int64()), "length": pa.array(map(int, length), pa.int64())})

    routed = requests.select("key").mapInArrow(route, "key string, block long")
    return routed.groupBy("block").cogroup(archives.blocks.select("block", "lines").groupBy("block")).applyInArrow(search, "path string, offset long, length long")


def open_archive(path: str) -> BinaryIO | pa.NativeFile:
    """Open an archive on shared storage for reads at any place."""
    if path.startswith("file:"):
        return open(path.removeprefix("file:"), "rb")
    store, name = FileSystem.from_uri(path)
    return store.open_input_file(name)


def can_open(files: DataFrame) -> bool:
    """Whether Python reaches the storage of the archives; some stores only Spark can read."""
    first = files.select("path").first()
    try:
        if first:
            open_archive(first["path"]).close()
    except (OSError, pa.ArrowException):
        return False
    return True


def _capture(packed: bytes) -> dict:
    """The fields of one compressed record."""
    _, _, record = next(read_records(packed))
    head, http, payload = record[:-4].split(b"\r\n\r\n", 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"), "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def read_captures(archives: Archives, places: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the byte range of each place and parse its record.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload) and ``payload`` (null for revisits).
    There is about one task for every ``range_bytes`` to read.  Archives in a store
    that only Spark can read are loaded whole.
    """
    places = written(places, "places")
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, rows, held = None, None, [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["path"] != path:
                    if file:
                        file.close()
                    path, file = place["path"], open_archive(place["path"])
                file.seek(place["offset"])
                rows.append(_capture(file.read(place["length"])))
                held += len(rows[-1]["payload"] or b"") + 1000
                if held > _HELD:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, held = [], 0
        if file:
            file.close()
        yield pa.RecordBatch.from_pylist(rows, kinds)

    def cut(asked: pa.Table, files: pa.Table) -> pa.Table:
        content = files["content"][0].as_py() if asked.num_rows else b""
        spans = zip(asked["offset"].to_pylist(), asked["length"].to_pylist())
        return pa.Table.from_pylist([_capture(content[offset : offset + length]) for offset, length in spans], kinds)

    if can_open(archives.files):
        tasks = math.ceil((places.agg(F.sum("length")).first()[0] or 1) / range_bytes)
        dealt = places.repartition(tasks, "path", F.floor(F.col("offset") / range_bytes))
        return dealt.sortWithinPartitions("path", "offset").mapInArrow(seek, schema)
    return places.groupBy("path").cogroup(archives.files.groupBy("path")).applyInArrow(cut, schema)


def archive_and_read(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive all pages in the shared scratch folder, look each up in the index and read it back."""
    path = scratch_path(pages.sparkSession, "archives")
    write_archives(pages, path, page_id, url, html)
    archives = index_archives(pages.sparkSession, path)
    named = pages.select(F.col(url).alias("url"), F.col(page_id).cast("long").alias("page_id"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(map(record_key, batch["url"].to_pylist(), batch["page_id"].to_pylist()), pa.string())], ["key"])

    return read_captures(archives, find_captures(archives, named.mapInArrow(keys, "key string").distinct()))
