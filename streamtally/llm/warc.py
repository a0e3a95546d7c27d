"""Web archives (WARC) with a two-level capture index.

Pages become gzip-compressed WARC records, one gzip member each, so any record
can be read by its byte range. A page whose payload an earlier record holds is
a ``revisit`` record that refers to it.

The capture index sorts the records by reversed-host URL keys
(``com,example,www)/path``) and packs them into compressed blocks. The
directory keeps the first and last key of each block; a search compares the
wanted keys with the directory, opens only the blocks they can be in, finds
them there by binary search and reads only their ranges from the archives.
Blocks lie in shelves, one for each range of keys that a task has sorted, so
that a search for many URLs is split by shelf.

Tasks write archives through the file system of the work folder's URI. A
repeated task writes a new file, and only the files of finished tasks are in
the index, so lost executors do no harm.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import time
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote, urlsplit

import pandas as pd
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamtally.llm.tables import limit_batches, read_columns
from streamtally.sources.sinks import materialize, new_run_dir

# Equal payloads of at least this size are stored once.
MIN_SHARED_BYTES = 100

# Size at which a task starts a new archive file, and bytes of an archive that one task reads.
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 64 << 20

# Captures of one index block.
BLOCK_CAPTURES = 2048

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, archive string, offset long, length long"
CAPTURE_NAMES = [field.split()[0] for field in CAPTURE.split(", ")]
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: its host's parts in reverse, then path and query; the URL itself if it has no host."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return (url or "").strip()
    port_part = f":{port}" if port and port not in (80, 443) else ""
    return ",".join(reversed(host.split("."))) + port_part + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = (record_id or "").removesuffix(">").rpartition(":")[2]
    return int(digits) if digits else None


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the response's headers without its payload."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is None:
        body += payload
    else:
        head |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head["Content-Length"] = str(len(body))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of ``RECORD`` from one WARC record; size and digest of a response are those of the payload read."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["WARC-Type"] == "revisit":
        size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
        digest = fields["WARC-Payload-Digest"].partition(":")[2]
    return {
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
    }


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` with ``digest`` of the payload and ``refers_to``, the smallest page of an equal payload if that is another one."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    shared = pages.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", "digest")
    firsts = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = shared.join(firsts, "digest").where("page_id > refers_to").distinct()
    return pages.join(later, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return where each lies (``CAPTURE``).

    A null html is an empty payload. Of rows that repeat a page and payload
    each is a response; a page without an id is never referred to.
    """
    spark = pages.sparkSession
    limit_batches(spark)
    folder = new_run_dir(spark, "web-archives")
    date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = pyarrow.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for frame in frames:
                places = []
                for row in frame.itertuples(index=False):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    page = None if pd.isna(row.page_id) else int(row.page_id)
                    first = None if pd.isna(row.refers_to) else int(row.refers_to)
                    payload = row.html.encode("utf-8", "replace")
                    member = gzip.compress(make_record(page, row.url, payload, row.digest, first, date), mtime=0)
                    out.write(member)
                    places.append((url_key(row.url), page, f"{folder}/{name}", at, len(member)))
                    at += len(member)
                yield pd.DataFrame(places, columns=CAPTURE_NAMES).astype({"page_id": "Int64"})
        finally:
            if out is not None:
                out.close()

    return materialize(spark, with_first_copies(pages).mapInPandas(write, CAPTURE), "web-captures")


def build_index(captures: DataFrame) -> DataFrame:
    """Blocks of ``BLOCK_CAPTURES`` captures in key order: shelf, first_key, last_key, block (compressed lines).

    The last block of a shelf may hold fewer. A key with very many captures
    spreads over blocks and shelves.
    """
    spark = captures.sparkSession
    order = ["url_key", "archive", "offset"]

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shelf = TaskContext.get().partitionId()
        captures_in_order = (row for frame in frames for row in frame[CAPTURE_NAMES].itertuples(index=False, name=None))
        while rows := list(islice(captures_in_order, BLOCK_CAPTURES)):
            lines = (json.dumps((key, None if pd.isna(page) else int(page), *place), ensure_ascii=False) for key, page, *place in rows)
            block = zlib.compress("\n".join(lines).encode("utf-8", "replace"))
            yield pd.DataFrame({"shelf": [shelf], "first_key": [rows[0][0]], "last_key": [rows[-1][0]], "block": [block]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = captures.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return materialize(spark, in_order.mapInPandas(pack, "shelf int, first_key string, last_key string, block binary"), "web-capture-index")


def _open_block(block: bytes) -> list[list]:
    return [json.loads(line) for line in zlib.decompress(block).decode().split("\n")]


def _search_block(block: bytes, wanted: list[str]) -> list[list]:
    """Captures of the ``wanted`` keys in one block, each key found by binary search."""
    rows = _open_block(block)
    keys = [row[0] for row in rows]
    return [row for key in wanted for row in rows[bisect_left(keys, key) : bisect_right(keys, key)]]


def _as_captures(rows: list[list]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=CAPTURE_NAMES).astype({"page_id": "Int64", "offset": "int64", "length": "int64"})


def all_captures(index: DataFrame) -> DataFrame:
    """Every capture of an index."""

    def unpack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["block"]:
                yield _as_captures(_open_block(block))

    return index.select("block").mapInPandas(unpack, CAPTURE)


def find_captures(index: DataFrame, urls: list[str]) -> DataFrame:
    """Captures of the given URLs: the directory names the blocks to open, in which each key is found by binary search."""
    wanted = sorted({url_key(u) for u in urls})

    def may_hold(first: Column, last: Column) -> Column:
        @F.pandas_udf("boolean")
        def holds(firsts: pd.Series, lasts: pd.Series) -> pd.Series:
            return pd.Series([bisect_left(wanted, a) < bisect_right(wanted, b) for a, b in zip(firsts, lasts, strict=True)], dtype="bool")

        return holds(first, last)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for block in frame["block"]:
                yield _as_captures(_search_block(block, wanted))

    near = index.where((F.col("last_key") >= wanted[0]) & (F.col("first_key") <= wanted[-1])) if wanted else index.limit(0)
    return near.where(may_hold(F.col("first_key"), F.col("last_key"))).select("block").mapInPandas(search, CAPTURE)


def find_all_captures(index: DataFrame, urls: DataFrame) -> DataFrame:
    """Captures of every URL in the column ``url`` of ``urls``, however many there are; repeated URLs count once.

    The first and last keys of the shelves (one row for each shuffle
    partition of the index) send each key to the shelves that can hold it.
    There the directory names the blocks to open. A null URL finds the
    captures without a URL.
    """
    ends = index.groupBy("shelf").agg(F.min("first_key").alias("first"), F.max("last_key").alias("last")).orderBy("shelf").collect()
    shelves, firsts, lasts = ([row[i] for row in ends] for i in range(3))

    def address(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = {url_key(url) for url in frame["url"]}
            places = [(shelf, key) for key in keys for shelf in shelves[bisect_left(lasts, key) : bisect_right(firsts, key)]]
            yield pd.DataFrame(places, columns=["shelf", "url_key"])

    def search(keys: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        wanted, found = sorted(keys["url_key"]), []
        for first, last, block in zip(blocks["first_key"], blocks["last_key"], blocks["block"], strict=True):
            near = wanted[bisect_left(wanted, first) : bisect_right(wanted, last)]
            if near:
                found += _search_block(block, near)
        return _as_captures(found)

    wanted = urls.select("url").mapInPandas(address, "shelf int, url_key string").distinct()
    return wanted.groupBy("shelf").cogroup(index.groupBy("shelf")).applyInPandas(search, CAPTURE)


def read_records(captures: DataFrame) -> DataFrame:
    """The archived records (``RECORD``) at the ranges of ``captures``; each stretch of an archive is read in one task, in order."""

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, file = "", None
        for frame in frames:
            rows = []
            for row in frame.itertuples(index=False):
                if row.archive != name:
                    store, path = pyarrow.fs.FileSystem.from_uri(row.archive)
                    name, file = row.archive, store.open_input_file(path)
                file.seek(row.offset)
                rows.append(parse_record(gzip.decompress(file.read(row.length))))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in RECORD.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    stretch = F.floor(F.col("offset") / READ_BYTES).alias("stretch")
    ranges = captures.select("archive", "offset", "length", stretch).repartition("archive", "stretch")
    return ranges.sortWithinPartitions("archive", "offset").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, look up the URL of each in the capture index and read its records back.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    pages = read_columns(spark, folder, "pages", "page_id", "url", "html")
    return read_records(find_all_captures(build_index(write_archives(pages)), pages))
