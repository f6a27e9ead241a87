"""Web archives (WARC) of crawled pages with a two-level capture index.

Pages are written as gzip members to archive files. The index sorts the
captures by reversed-host URL key into compressed blocks; a sparse directory
at the end of each index file lists the first key of each block. A lookup
finds the index file among the files' key ranges, binary-searches its
directory, reads one block and then only the bytes of the wanted records.

All files lie in a folder that driver and executors share, named by any URI
that pyarrow can open.
"""

from __future__ import annotations

import bisect
import json
import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimfeatures.llm.url_filter import after_scheme, host_of

# Payloads from this size on are stored once; equal later ones refer to them.
SHARED_PAYLOAD_BYTES = 1000
# Captures in one compressed block of the index.
BLOCK_CAPTURES = 512
# An archive file is closed once it holds this many bytes.
FILE_BYTES = 1 << 30

CAPTURES = "url_key string, page_id long, file string, offset long, length long"
INDEX_FILES = "first_key string, last_key string, index_file string, directory_at long, end long"


def url_key(url: Column) -> Column:
    """Sortable key: host labels from the top-level domain down, then the rest
    of the URL. ``https://a.example.com/x?q`` becomes ``com,example,a)/x?q``."""
    host = F.array_join(F.reverse(F.split(host_of(url), "\\.")), ",")
    rest = F.regexp_replace(after_scheme(url), "^[^/?#]*", "")
    return F.when(F.instr(url, "://") > 0, F.concat(host, F.lit(")"), rest)).otherwise(F.coalesce(url, F.lit("")))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _compressed(data: bytes) -> bytes:
    packer = zlib.compressobj(wbits=31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record. A revisit (``original`` is set) has the HTTP header of
    the page but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    if original is not None:
        head.append(f"WARC-Refers-To: <urn:page:{original}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parsed(member: bytes) -> dict:
    """The fields of one compressed record; checks lengths and marks."""
    data = zlib.decompress(member, wbits=31)
    head, block = data.split(b"\r\n\r\n", 1)
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    if version != "WARC/1.1" or block[size:] != b"\r\n\r\n":
        raise ValueError(f"damaged WARC record {fields.get('WARC-Record-ID')}")
    http, payload = block[:size].split(b"\r\n\r\n", 1)
    page, original = (fields.get(k, "<urn:page:>")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": fields["WARC-Type"],
        "refers_to": int(original) if original else None,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with size, digest and ``original``: the
    page that stores the payload, if another one does.

    Of the pages with one payload of at least 1000 bytes, the largest page_id
    stores it. Repeated rows of that page all store it. A null html is an
    empty payload.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    full = pages.select("page_id", "url", html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = (
        full.filter(F.col("size") >= SHARED_PAYLOAD_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("stored_by"), F.count(F.lit(1)).alias("captures"))
        .filter("captures > 1")
        .select("digest", "stored_by")
    )
    original = F.when(~F.col("stored_by").eqNullSafe(F.col("page_id")), F.col("stored_by"))
    return full.join(shared, "digest", "left").select("page_id", "url", "html", "size", "digest", original.alias("original"))


def write_archive(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes ``pages`` to archive files under ``folder`` and returns where
    each capture lies.

    A task names its files after itself and its attempt. Only the list of
    captures, which Spark commits once, makes a file part of the archive, so
    the files of a lost or repeated task do no harm.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for key, page_id, url, html, size, digest, original in zip(*batch.columns):
                    if out is None or at >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    fields = (page_id.as_py(), url.as_py(), html.as_py(), size.as_py(), digest.as_py(), original.as_py())
                    member = _compressed(record(*fields, date))
                    out.write(member)
                    rows.append((key.as_py(), fields[0], name, at, len(member)))
                    at += len(member)
                yield _batch(rows, ["url_key", "page_id", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    keyed = with_originals(pages).select(url_key(F.col("url")).alias("url_key"), "*")
    captures = os.path.join(folder, "captures")
    keyed.mapInArrow(write, CAPTURES).write.parquet(captures)
    return pages.sparkSession.read.schema(CAPTURES).parquet(captures)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    types = [pa.string() if n.endswith(("key", "file")) else pa.int64() for n in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sorts ``captures`` into index files and returns the files' key ranges."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (entry for batch in batches for entry in zip(*(c.to_pylist() for c in batch.columns)))
        first = next(entries, None)
        if first is None:
            return
        store, root = _open(folder)
        name = f"index-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.gz"
        directory, block, at, last = [], [first], 0, first[0]
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            while block:
                following = next(entries, None)
                if following is not None and len(block) < BLOCK_CAPTURES:
                    block.append(following)
                    continue
                data = _compressed(json.dumps(block).encode())
                out.write(data)
                directory.append((block[0][0], at, len(data)))
                at, last = at + len(data), block[-1][0]
                block = [following] if following is not None else []
            data = _compressed(json.dumps(directory).encode())
            out.write(data)
        yield _batch([(first[0], last, name, at, at + len(data))], ["first_key", "last_key", "index_file", "directory_at", "end"])

    ranges = os.path.join(folder, "index")
    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(write, INDEX_FILES).write.parquet(ranges)
    return captures.sparkSession.read.schema(INDEX_FILES).parquet(ranges)


def lookup(urls: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """All records archived for the distinct ``url`` values of ``urls``.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and
    payload (null for revisits); the size and digest are those of the full
    payload. URLs that were never archived give no rows. A URL whose captures
    fill several index files is looked up in each of them.
    """
    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    # One row per index file, of which there is one per partition of the index.
    files = sorted(tuple(r) for r in index.collect())
    shared = urls.sparkSession.sparkContext.broadcast(files)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts = [f[0] for f in shared.value]
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                at = bisect.bisect_right(firsts, key) - 1
                while at >= 0 and shared.value[at][1] >= key:
                    rows.append((key, at))
                    at -= 1
            yield _batch(rows, ["url_key", "number"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        opened: dict[str, pa.NativeFile] = {}

        def read(name: str, at: int, length: int) -> bytes:
            if name not in opened:
                if len(opened) >= 64:
                    opened.pop(next(iter(opened))).close()
                opened[name] = store.open_input_file(f"{root}/{name}")
            return opened[name].read_at(length, at)

        number, directory, held, block = -1, [], -1, []
        for batch in batches:
            found = []
            for key, wanted in zip(*(c.to_pylist() for c in batch.columns)):
                if wanted != number:
                    name, start, end = shared.value[wanted][2:]
                    number, held = wanted, -1
                    directory = json.loads(zlib.decompress(read(name, start, end - start), wbits=31))
                at = max(0, bisect.bisect_left(directory, [key]) - 1)
                while at < len(directory) and directory[at][0] <= key:
                    if at != held:
                        held, block = at, json.loads(zlib.decompress(read(name, *directory[at][1:]), wbits=31))
                    low = bisect.bisect_left(block, key, key=lambda entry: entry[0])
                    while low < len(block) and block[low][0] == key:
                        found.append(block[low][2:])
                        low += 1
                    at += 1
            # Records are read in the order in which they lie.
            found.sort()
            for start in range(0, len(found), 256):
                records = [parsed(read(*place)) for place in found[start : start + 256]]
                yield pa.RecordBatch.from_pylist(records, schema=wanted_schema)

    wanted_schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])
    routed = keys.mapInArrow(route, "url_key string, number long")
    placed = routed.repartitionByRange("number", "url_key").sortWithinPartitions("number", "url_key")
    return placed.mapInArrow(
        fetch,
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary",
    )


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archives ``pages``, indexes them and reads every capture back through the index."""
    index = write_index(write_archive(pages, folder, date), folder)
    return lookup(pages, index, folder).drop("payload")
