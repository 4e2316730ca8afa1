"""Web archives (WARC 1.1) with an index, read back by byte ranges.

Writing makes the index first-class: every record's file, offset, length, URL
and digest are rows of a table. Reading takes any selection of index rows,
sorts them by place, and fetches neighbouring records with one read.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyrank.llm.files import join, make_folder, open_store
from skyrank.sources.workspace import stage

#: Shorter payloads are always written out.
MIN_REVISIT_BYTES = 100
FILE_BYTES = 1 << 30
#: Records at most so far apart are read together, up to so many bytes at a time.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23

INDEX_SCHEMA = "page_id long, file string, offset long, length long, url string, digest string, record_type string"
RECORD_SCHEMA = (
    "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string,"
    " refers_to long"
)


def _names(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(",")]


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; with ``refers_to`` a revisit, which has the page's HTTP header but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:  # control characters would end the header line
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in lines.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse_record(raw: bytes) -> tuple:
    """The fields of ``RECORD_SCHEMA``; a response's size and digest are those of the payload read."""
    head, _, rest = gzip.decompress(raw).partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    page = warc["warc-record-id"][len("<urn:page:") : -1]
    known = (int(page) if page else None, warc.get("warc-target-uri"))
    if warc["warc-type"] == "revisit":
        size, digest = int(_headers(http)["content-length"]), warc["warc-payload-digest"].removeprefix("sha256:")
        return (*known, None, size, digest, "revisit", int(warc["warc-refers-to"][len("<urn:page:") : -1]))
    return (*known, payload, len(payload), hashlib.sha256(payload).hexdigest(), "response", None)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id, url, html``) below ``folder`` and return the index.

    Of equal payloads of at least 100 bytes, the one with the smallest page id
    is a response and the others revisit it; shorter ones are all responses. A
    null html is an empty payload, a null url is left out, and a null page id is
    never referred to. Rows that repeat the smallest id are all responses. The
    index is stored beside the archives (``index``): files that a failed task
    left behind are in no index row. Other columns are not read.
    """
    archives = join(folder, "archives")
    make_folder(archives)
    html = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("times"))
        .where("times > 1")
        .select("digest", "first_id")
    )
    # Stored first, so that Spark can split the join where very many payloads are equal.
    first = stage(first, "repeated-payloads")
    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    records = rows.join(first, "digest", "left").select("page_id", "url", "payload", "digest", revisit.alias("first_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, first_id in zip(*(column for column in batch.columns)):
                page_id, url, digest, first_id = page_id.as_py(), url.as_py(), digest.as_py(), first_id.as_py()
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = join(archives, f"{uuid.uuid4().hex}.warc.gz"), 0
                    store, path = open_store(name)
                    out = store.open_output_stream(path, compression=None)
                raw = record(page_id, url, payload.as_py(), digest, first_id, date)
                out.write(raw)
                index.append((page_id, name, at, len(raw), url, digest, "response" if first_id is None else "revisit"))
                at += len(raw)
            if index:
                yield _batch(index, INDEX_SCHEMA)
        if out is not None:
            out.close()

    records.mapInArrow(write, INDEX_SCHEMA).write.parquet(join(folder, "index"))
    return pages.sparkSession.read.parquet(join(folder, "index"))


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    types = [kinds[part.split()[1]] for part in schema.split(",")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], _names(schema))


def spans(places: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Reads that cover sorted ``file, offset, length`` places: file, first byte, end and the places within."""
    held: list[tuple[int, int]] = []
    file, first, end = "", 0, 0
    for name, offset, length in places:
        if held and (name != file or offset - end > GAP_BYTES or offset + length - first > READ_BYTES):
            yield file, first, end, held
            held = []
        if not held:
            file, first, end = name, offset, offset
        held.append((offset, length))
        end = max(end, offset + length)
    if held:
        yield file, first, end, held


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, each with its payload (null for revisits), size, digest and type."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = "", None
        for batch in batches:
            for file, first, end, within in spans(list(zip(*(column.to_pylist() for column in batch.columns)))):
                if file != opened:
                    store, path = open_store(file)
                    opened, source = file, store.open_input_file(path)
                raw = source.read_at(end - first, first)
                yield _batch([parse_record(raw[o - first : o - first + n]) for o, n in within], RECORD_SCHEMA)

    places = index.select("file", "offset", "length")
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD_SCHEMA)
