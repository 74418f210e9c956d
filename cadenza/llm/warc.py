"""Web archives (WARC) of pages, written with an index and read back by byte ranges.

Pages with equal payloads are stored once: the page with the smallest id is a `response`
record, later ones are `revisit` records that refer to it. Each task writes one archive of
separately compressed records and returns an index row per record: file, offset, length, URL
and payload digest. A task that runs again writes another file, and only the files of tasks
that succeeded are in the index.

Readers start from the index: they choose rows, and `read_records` fetches those records with
few large reads, since neighbouring byte ranges of a file are joined.
"""

from __future__ import annotations

import datetime
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table
from cadenza.session import unique_work_dir

#: Smaller payloads are never replaced by a reference, which would take as much room.
LEAST_SHARED = 100
GAP, SPAN, PART = 1 << 16, 8 << 20, 64 << 20
INDEX = "page_id bigint, url string, payload_digest string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file; `file:/x` is written without its empty host by Hadoop."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record. A revisit holds the HTTP header, with the full payload's size, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    # White space and control characters would end a header line early.
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """Page id, URL, record type, page referred to, payload size, digest and payload (null in revisits)."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    page = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return page("WARC-Record-ID"), fields["WARC-Target-URI"], "revisit", page("WARC-Refers-To"), size, digest, None
    if len(payload) != size or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {page('WARC-Record-ID')}")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], "response", None, size, digest, payload


def write_archives(pages: DataFrame, folder: str, date: str | None = None, level: int = 4) -> DataFrame:
    """Archive all rows of `pages` (`page_id`, `url`, `html`) under `folder` and return the index.

    A null `html` is an empty payload. Rows that repeat a page id or have none are archived each. `date` is the
    time of capture, by default now.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select(
        F.col("page_id").cast("bigint").alias("page_id"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    ).withColumns({"digest": F.sha2("payload", 256), "size": F.octet_length("payload")})
    first = (
        payloads.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("digest").alias("copies")).where("copies > 1").drop("copies")
    )
    # Few payloads repeat; the join carries page contents, which adaptive execution splits where one is very common.
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    chosen = payloads.join(first, "digest", "left").select(
        "page_id", "url", "size", "digest", refers_to.alias("refers_to"), F.when(refers_to.isNull(), F.col("payload")).alias("payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        try:
            for batch in batches:
                offsets, lengths = [], []
                for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "size", "digest", "refers_to"))):
                    page_id, url, payload, size, digest, refers_to = (x.as_py() for x in row)
                    out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                    squeeze = zlib.compressobj(level, wbits=31)
                    data = squeeze.compress(record(page_id, url, payload or b"", size, digest, refers_to, date)) + squeeze.flush()
                    out.write(data)
                    offsets.append(at)
                    lengths.append(len(data))
                    at += len(data)
                columns = [batch["page_id"], batch["url"], batch["digest"], pa.array([f"{folder}/{name}"] * len(offsets), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "payload_digest", "file", "offset", "length"])
        finally:
            if out:
                out.close()

    return stored(chosen.mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given index rows, with their payloads; revisits have none.

    Rows are dealt out by file and 64 MB part and sorted, and ranges less than 64 KB apart are
    read together, up to 8 MB at once. A damaged record raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "length"))))
            at = 0
            while at < len(rows):
                file, start, length = rows[at]
                stop, end = at + 1, start + length
                while stop < len(rows) and rows[stop][0] == file and rows[stop][1] - end < GAP and rows[stop][1] + rows[stop][2] - start <= SPAN:
                    end = max(end, rows[stop][1] + rows[stop][2])
                    stop += 1
                store, path = open_store(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(end - start, start)
                found = [parse_record(zlib.decompress(data[o - start : o - start + n], wbits=31)) for _, o, n in rows[at:stop]]
                kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], [x.split()[0] for x in RECORDS.split(", ")])
                at = stop

    part = F.floor(F.col("offset") / PART)
    # The index is small; the number of tasks follows from the records behind it.
    tasks = -(-(index.agg(F.sum("length")).first()[0] or 0) // PART) or 1
    tasks = max(tasks, min(index.sparkSession.sparkContext.defaultParallelism, index.select("file", part).distinct().count()))
    ranges = index.select("file", "offset", "length").repartition(tasks, "file", part).sortWithinPartitions("file", "offset")
    return ranges.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the shared storage, then describe every page from its record."""
    index = write_archives(table(spark, folder, "pages"), unique_work_dir(spark, "corpus", "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
