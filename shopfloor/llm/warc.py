"""WARC archives of captured pages and a two-level index to read single captures back.

Archives are written by the tasks that hold the pages, each record a gzip member of its own, and located by (file, offset, length).
The capture index is sorted by the URL key, host reversed (``com,example,www)/path``), and cut into compressed blocks;
a sparse directory holds the first key of every block.  A lookup finds its block by binary search in the directory,
the capture by binary search in the block, and then reads only that record's byte range.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import itertools
import json
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import cut_lineage, new_work_dir

BLOCK_ENTRIES = 3000
DIRECTORY_BLOCKS = 100_000
_FETCHED = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
_CRLF = b"\r\n"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that all executors share, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def url_key(url: str | None) -> str:
    """Sort key of a URL: lower-cased host labels in reverse, then path and query; scheme and fragment do not count."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return (url or "").strip() + ")"
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}{port}){parts.path or '/'}{query}"


def payload_digest(payload: str | Column) -> Column:
    """SHA-1 of a binary column in base32, upper case, without a prefix."""
    digest = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, headers: list[tuple[str, str]], body: bytes) -> bytes:
    safe = [(k, re.sub(r"[\r\n]+", " ", str(v))) for k, v in headers]
    head = "".join(f"{k}: {v}\r\n" for k, v in [("WARC-Type", kind), *safe, ("Content-Length", str(len(body)))])
    return b"WARC/1.1\r\n" + head.encode() + _CRLF + body + _CRLF + _CRLF


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record: what follows the HTTP head of a response, or nothing for a revisit."""
    head, _, rest = record.partition(_CRLF + _CRLF)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    return headers, body.partition(_CRLF + _CRLF)[2]


def write_archives(pages: DataFrame, folder: str, captured_at: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, payload, digest, refers_to)``; returns the captures' places.

    Rows whose ``refers_to`` is null become responses with their payload, the others revisits without.  Each task writes
    files of its own under ``folder``, which all executors share.  The returned rows name only files of tasks that
    ended well, so a file left by a lost task is never read.  Reading the result again would write again: store it first.
    """
    schema = "page_id {0}, refers_to {0}, url string, file string, offset bigint, length bigint, payload_digest string, record_type string".format(
        pages.schema["page_id"].dataType.simpleString())

    def write(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _open(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        sink, offset = None, 0
        for frame in frames:
            places = []
            for row in frame.itertuples(index=False):
                if sink is None:
                    store.create_dir(base, recursive=True)
                    sink = store.open_output_stream(f"{base}/{name}", compression=None)
                again = not pd.isna(row.refers_to)
                headers = [("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", captured_at),
                           ("WARC-Target-URI", row.url or ""), ("WARC-Payload-Digest", f"sha1:{row.digest}"),
                           ("WARC-Payload-Length", len(row.payload))]
                if not pd.isna(row.page_id):
                    headers.append(("WARC-Page-ID", int(row.page_id)))
                if again:
                    headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                ("WARC-Refers-To-Page-ID", int(row.refers_to))]
                http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
                headers.append(("Content-Type", "application/http; msgtype=response"))
                member = gzip.compress(_record("revisit" if again else "response", headers, http if again else http + bytes(row.payload)), 3, mtime=0)
                sink.write(member)
                places.append((f"{folder}/{name}", offset, len(member), "revisit" if again else "response"))
                offset += len(member)
            placed = pd.DataFrame(places, columns=["file", "offset", "length", "record_type"])
            yield pd.concat([frame[["page_id", "refers_to", "url"]].reset_index(drop=True), placed,
                             frame[["digest"]].reset_index(drop=True).rename(columns={"digest": "payload_digest"})], axis=1)[
                ["page_id", "refers_to", "url", "file", "offset", "length", "payload_digest", "record_type"]]
        if sink is not None:
            sink.close()

    return pages.select("page_id", "refers_to", "url", "digest", "payload").mapInPandas(write, schema)


def capture_key(url: str | None, page_id) -> str:
    """Key of one capture: all captures of a URL lie together, in the order of their page ids."""
    number = "-" if page_id is None or pd.isna(page_id) else f"{int(page_id) + (1 << 63):020d}"
    return f"{url_key(url)} {number}"


def _keys(urls: pd.Series, page_ids: pd.Series) -> pd.Series:
    return pd.Series([capture_key(u, p) for u, p in zip(urls, page_ids)], dtype=object)


def build_index(captures: DataFrame, path: str, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Write the capture index to ``path`` and return its directory: (block, first_key, last_key).

    The first level is a table of zlib-compressed blocks of sorted JSON lines; the second has a row for each block.
    """
    rows = captures.select(F.pandas_udf(_keys, "string")("url", "page_id").alias("key"), "file", "offset", "length")

    def pack(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def block(rows: list) -> pd.DataFrame:
            data = zlib.compress("\n".join(map(json.dumps, rows)).encode(), 3)
            return pd.DataFrame({"block": [uuid.uuid4().hex], "first_key": [rows[0][0]], "last_key": [rows[-1][0]], "data": [data]})
        left: list = []
        for frame in frames:
            left += frame.values.tolist()
            while len(left) >= block_entries:
                yield block(left[:block_entries])
                left = left[block_entries:]
        if left:
            yield block(left)

    rows.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(
        pack, "block string, first_key string, last_key string, data binary").write.parquet(path)
    return captures.sparkSession.read.parquet(path).select("block", "first_key", "last_key")


class Block:
    """One decompressed index block: entries (key, file, offset, length) in key order."""

    def __init__(self, data: bytes):
        self.entries = [json.loads(line) for line in zlib.decompress(data).decode().split("\n")]
        self.keys = [e[0] for e in self.entries]

    def find(self, first: str, last: str) -> list[list]:
        """Entries whose keys lie from ``first`` to ``last``, by binary search."""
        return self.entries[bisect.bisect_left(self.keys, first):bisect.bisect_right(self.keys, last)]


def read_records(entries: list[list]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payloads of index entries, by range reads in file order."""
    path, source = None, None
    for _, file, offset, length in sorted(entries, key=lambda e: (e[1], e[2])):
        if file != path:
            if source is not None:
                source.close()
            store, inner = _open(file)
            path, source = file, store.open_input_file(inner)
        yield parse_record(gzip.decompress(source.read_at(length, offset)))
    if source is not None:
        source.close()


def lookup(spark: SparkSession, index: str, url: str) -> list[tuple[dict[str, str], bytes]]:
    """All captures of one URL as (headers, payload).

    The directory is filtered to the blocks whose key range holds the URL's captures; only those blocks are opened, and
    only the captures' byte ranges are read.
    """
    first, last = f"{url_key(url)} ", f"{url_key(url)} ~"
    blocks = spark.read.parquet(index).where((F.col("first_key") <= last) & (F.col("last_key") >= first)).select("data")
    return [r for row in blocks.toLocalIterator() for r in read_records(Block(row.data).find(first, last))]


def fetch(wanted: DataFrame, index: str, directory_blocks: int = DIRECTORY_BLOCKS) -> DataFrame:
    """Read the captures of ``wanted(url, page_id)`` back through the index.

    Returns what the records say: page_id, url, payload_bytes, payload_digest, record_type, refers_to and ``payload`` (empty
    for revisits).  The directory goes to the tasks in slices of at most ``directory_blocks`` rows; they find each
    capture's blocks in it by binary search.  Captures that the index does not have give no row.
    """
    spark = wanted.sparkSession
    blocks = spark.read.parquet(index)
    keys = wanted.select(F.pandas_udf(_keys, "string")("url", "page_id").alias("key")).distinct()
    directory = blocks.select("first_key", "last_key", "block").orderBy("first_key", "last_key").toLocalIterator()
    found = None
    while piece := list(itertools.islice(directory, directory_blocks)):
        shared = spark.sparkContext.broadcast([list(x) for x in zip(*piece)])

        def place(frames: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            firsts, lasts, names = shared.value
            for frame in frames:
                hits = [(names[i], key) for key in frame["key"]
                        for i in range(bisect.bisect_left(lasts, key), bisect.bisect_right(firsts, key))]
                yield pd.DataFrame(hits, columns=["block", "key"])

        placed = keys.mapInPandas(place, "block string, key string")
        found = placed if found is None else found.union(placed)
    if found is None:
        found = spark.createDataFrame([], "block string, key string")
    kind = wanted.schema["page_id"].dataType.simpleString()

    def read(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for data, keys in zip(frame["data"], frame["keys"]):
                block, rows = Block(data), []
                for headers, payload in read_records([e for key in keys for e in block.find(key, key)]):
                    rows.append((headers.get("WARC-Page-ID"), headers["WARC-Target-URI"], int(headers["WARC-Payload-Length"]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                                 headers.get("WARC-Refers-To-Page-ID"), payload))
                    if len(rows) == 200:
                        yield pd.DataFrame(rows, columns=_FETCHED)
                        rows = []
                yield pd.DataFrame(rows, columns=_FETCHED)

    wanted_keys = found.groupBy("block").agg(F.collect_list("key").alias("keys"))
    records = blocks.select("block", "data").join(wanted_keys, "block").select("data", "keys").mapInPandas(
        read, "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary")
    return records.withColumns({c: F.col(c).cast(kind) for c in ("page_id", "refers_to")})


def deduplicate(pages: DataFrame, html: str = "html", min_bytes: int = 0) -> DataFrame:
    """``pages`` as captures: page_id, url, payload, digest, refers_to.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the one with the largest page id keeps its payload and
    the others refer to it.  A null page is an empty payload.  Rows that repeat that page id keep theirs as well.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload")).withColumn(
        "digest", payload_digest("payload"))
    large = F.length("payload") >= min_bytes
    shared = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("newest"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    return rows.join(shared.select("digest", "newest"), "digest", "left").select(
        "page_id", "url", "payload", "digest", refers.alias("refers_to"))


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages(page_id, url, html)`` to WARC archives, index them, and read every capture back.

    Archives and index lie in new folders under the session's shared checkpoint folder.  Returns one row for each
    page row as :func:`fetch` does.  Repeated page rows are separate records with the same key.
    """
    folder = new_work_dir(pages.sparkSession, "warc")
    captures = cut_lineage(write_archives(deduplicate(pages), f"{folder}/archive"), "captures")
    build_index(captures, f"{folder}/index")
    return fetch(captures, f"{folder}/index")
