"""Web pages as WARC archives with a two-level capture index.

Records are gzip members of their own, so any one can be read alone.  Of
pages with equal payloads only one is stored whole; the others are revisit
records that refer to it.

The index sorts captures by URL key: the host's labels reversed, then path
and query (``com,example,www)/a?b=1``), so a site's captures lie together.
Ranges of the order are written as files of compressed blocks.  Each file ends
with a sparse directory of its blocks' first keys, and a small Parquet table
names the files with their first keys.  A lookup searches the files' first
keys, then the directory, then one block, and reads only the byte ranges it
needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from itertools import islice
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.storage import RangeReader, new_file
from txrisk.llm.tables import written
from txrisk.session import scratch_path
from txrisk.sources.tables import read_table

LEAST_REVISIT_BYTES = 1000
BLOCK_LINES = 2000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE = "key string, page_id long, file string, offset long, bytes long"


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, port if given, path and query; "" for null."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").lower(), parts.port
    except ValueError:  # not a valid URL: the text itself is the key
        return quote((url or "").strip(), safe="/?=&:;,+%~!$'()*@[]#")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    if not host:
        return quote((url or "").strip(), safe="/?=&:;,+%~!$'()*@[]#")
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + quote(rest, safe="/?=&:;,+%~!$'()*@[]")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record: a response, or a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:x-page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="/?=&:;,+%~!$'()*@[]#")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", _REVISIT), ("WARC-Refers-To", f"<urn:x-page:{refers_to}>")]
    content = http + (payload if refers_to is None else b"")
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(content))])
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + content + b"\r\n\r\n", 6, mtime=0)


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one compressed record."""
    head, _, rest = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _write_records(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset = None, None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    path, out = new_file(folder, ".warc.gz")
                record = warc_record(page_id, url, (html or "").encode(), refers_to, date)
                out.write(record)
                rows.append({"key": url_key(url), "page_id": page_id, "file": path, "offset": offset, "bytes": len(record)})
                offset += len(record)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _schema())
        if out is not None:
            out.close()

    return write


def _schema() -> pa.Schema:
    return pa.schema(
        [("key", pa.string()), ("page_id", pa.int64()), ("file", pa.string()), ("offset", pa.int64()), ("bytes", pa.int64())]
    )


def _write_index(folder: str):
    """One index file per task: compressed blocks of sorted captures, then their directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset, lines, directory = None, None, 0, [], []

        def flush() -> int:
            block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
            out.write(block)
            directory.append([lines[0][0], offset, len(block)])
            return len(block)

        for batch in batches:
            for line in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = new_file(folder, ".cdx")
                lines.append(line)
                if len(lines) == BLOCK_LINES:
                    offset += flush()
                    lines = []
        if lines:
            offset += flush()
        if out is not None:
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed)
            out.close()
            yield pa.RecordBatch.from_pylist(
                [{"first_key": directory[0][0], "file": path, "offset": offset, "bytes": len(packed)}]
            )

    return write


def write_captures(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in ``folder`` and index it.

    Among pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes
    the one with the largest ``page_id`` is stored, the others revisit it.  A
    null page is an empty payload; a page without an id is always stored, and
    so are all rows of the largest id.  Other columns are left out.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    digests = pages.where(F.octet_length(html) >= LEAST_REVISIT_BYTES).select("page_id", F.sha2(html, 256).alias("digest"))
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    keyed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    records = keyed.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
    captures = written(records.mapInArrow(_write_records(f"{folder}/warc", date), _CAPTURE), "captures")
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        captures.repartitionByRange(n, "key", "page_id")
        .sortWithinPartitions("key", "page_id")
        .mapInArrow(_write_index(f"{folder}/blocks"), "first_key string, file string, offset long, bytes long")
        .write.parquet(f"{folder}/index")
    )


def _directory(reader: RangeReader, file: dict) -> list:
    return json.loads(zlib.decompress(reader.read(file["file"], file["offset"], file["bytes"])))


def _block(reader: RangeReader, path: str, entry: list) -> list:
    return [json.loads(line) for line in zlib.decompress(reader.read(path, entry[1], entry[2])).split(b"\n")]


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = RangeReader()
    for batch in batches:
        for file in batch.to_pylist():
            for entry in _directory(reader, file):
                columns = zip(*_block(reader, file["file"], entry))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _schema())], schema=_schema())
    reader.close()


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the index: key, page and where its record lies."""
    files = spark.read.parquet(f"{folder}/index")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(n, "file").mapInArrow(_list_files, _CAPTURE)


def _url_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = {url_key(url) for url in batch.column("url").to_pylist()}
        yield pa.RecordBatch.from_arrays([pa.array(list(keys), pa.string())], ["key"])


def find_captures(spark: SparkSession, folder: str, urls: DataFrame) -> DataFrame:
    """Captures of the given URLs (column ``url``), by binary search in the index.

    The first keys of the index files, one per writing task, go to every
    task; everything else is read by range where a URL needs it.  URLs with
    the same key are looked up once.  Keys are searched in order, so that
    neighbours find their directory and block already unpacked.
    """
    files = [row.asDict() for row in spark.read.parquet(f"{folder}/index").orderBy("first_key").collect()]
    first_keys = [file["first_key"] for file in files]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RangeReader()

        @lru_cache(maxsize=2)
        def directory(file: int) -> tuple[list, list]:
            entries = _directory(reader, files[file])
            return entries, [entry[0] for entry in entries]

        @lru_cache(maxsize=2)
        def block(file: int, number: int) -> tuple[list, list]:
            lines = _block(reader, files[file]["file"], directory(file)[0][number])
            return lines, [line[0] for line in lines]

        def near(starts: list, key: str) -> range:
            """Captures of one key may begin at the end of the file or block before."""
            return range(max(0, bisect_left(starts, key) - 1), bisect_right(starts, key))

        def captures() -> Iterator[list]:
            for batch in batches:
                for key in batch.column("key").to_pylist():
                    for file in near(first_keys, key):
                        for number in near(directory(file)[1], key):
                            lines, keys = block(file, number)
                            yield from lines[bisect_left(keys, key) : bisect_right(keys, key)]

        found = captures()
        while lines := list(islice(found, BLOCK_LINES)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*lines), _schema())], schema=_schema())
        reader.close()

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = urls.select("url").mapInArrow(_url_keys, "key string").distinct()
    return keys.repartitionByRange(n, "key").sortWithinPartitions("key").mapInArrow(search, _CAPTURE)


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:x-page:").removesuffix(">")
    return int(number) if number else None


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = RangeReader()
    for batch in batches:
        rows = []
        for capture in batch.to_pylist():
            fields, http, payload = parse_record(reader.read(capture["file"], capture["offset"], capture["bytes"]))
            digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged record at {capture['file']}:{capture['offset']}")
            rows.append(
                (
                    _page(fields["WARC-Record-ID"]),
                    int(http["Content-Length"]),
                    digest,
                    fields["WARC-Type"],
                    _page(fields.get("WARC-Refers-To")),
                    payload.decode() if fields["WARC-Type"] == "response" else None,
                )
            )
        if rows:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"],
            )
    reader.close()


def read_captures(captures: DataFrame) -> DataFrame:
    """The records of ``captures`` (from the index), checked against their digests.

    Revisits have no payload of their own; length and digest are those of the
    page they refer to.  Reads follow the order of the archive files.
    """
    n = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretch = F.floor(F.col("offset") / (1 << 24))
    return (
        captures.repartition(n, "file", stretch)
        .sortWithinPartitions("file", "offset")
        .mapInArrow(
            _read_records,
            "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string",
        )
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, then look its URL up and list the records found."""
    folder = scratch_path(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_captures(pages, folder)
    return read_captures(find_captures(spark, folder, pages)).drop("payload")
