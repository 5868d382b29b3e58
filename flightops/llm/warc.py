"""Web archives: writing WARC records and reading them back from damaged files.

The writer makes one gzip member per record, through Spark's own file output.
The reader checks every record; after a failure it looks for the next gzip
member or version line that holds a valid record, goes on there, and reports the
bytes in between as a quarantined gap.  A member may hold many records: those
before and after a damaged one are kept, as far as the member can be unpacked.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from flightops.session import work_dir
from flightops.sources.tables import table_path

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_ID = "urn:page:"
# A gzip member without content, which may stand between any two members.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
CHUNK = 1 << 16
TRUNCATED = "truncated gzip member"
_NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")

RECORDS = ("file string, offset long, length long, problem string, record_type string, "
           "record_id string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record: a revisit without payload if ``refers_to`` is given."""
    headers = {"WARC-Type": "response" if refers_to is None else "revisit",
               "WARC-Record-ID": f"<{RECORD_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
               "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "") or None,
               "WARC-Payload-Digest": f"sha1:{digest(payload)}", "X-Payload-Length": len(payload),
               "Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    block = HTTP_HEAD + (payload if refers_to is None else b"")
    headers["Content-Length"] = len(block)
    lines = [f"{k}: {v}".encode() for k, v in headers.items() if v is not None]
    return b"\r\n".join([VERSION, *lines, b"", block, b"", b""])


def _member(data: memoryview, start: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``start``; of a damaged one, what
    could be unpacked, where that stopped, and why."""
    unpack, out, place = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof:
            chunk = data[place:place + CHUNK]
            if not chunk:
                return b"".join(out), place, TRUNCATED
            out.append(unpack.decompress(chunk))
            place += len(chunk)
        return b"".join(out), place - len(unpack.unused_data), None
    except zlib.error as error:
        problem = str(error)
    # The failed call returned nothing of its chunk: unpack that byte by byte.
    unpack = zlib.decompressobj(31)
    for done in range(start, place, CHUNK):
        unpack.decompress(data[done:done + CHUNK])
    try:
        while True:
            out.append(unpack.decompress(data[place:place + 1]))
            place += 1
    except zlib.error:
        return b"".join(out), place, problem


def _packed_end(data: memoryview, start: int, stop: int, size: int) -> int:
    """Where the first ``size`` unpacked bytes of the gzip member at ``start`` end."""
    unpack = zlib.decompressobj(31)
    unpack.decompress(data[start:stop], size)
    return stop - len(unpack.unconsumed_tail)


def _unpacked(data: memoryview, start: int) -> tuple[list[dict], int, str | None]:
    """Records and inner gaps of the gzip member at ``start``, where the last valid
    record ends, and the problem of what follows it in the member."""
    text, end, problem = _member(data, start)
    rows = list(salvage(text))
    if problem not in (None, TRUNCATED) and all("problem" not in r for r in rows):
        # Something is damaged that no record's own check shows.  Of several records,
        # those with a verified payload stay; a single one must be the damaged one.
        rows = list(salvage(text, verified=True)) if len(rows) > 1 else []
    if problem is None:
        return rows, end, None
    while rows and "problem" in rows[-1]:
        rows.pop()
    if rows:
        end = _packed_end(data, start, end, rows[-1]["offset"] + rows[-1]["length"])
    return rows, end if rows else start, problem


def _parse(data: bytes | memoryview, start: int, verified: bool = False) -> tuple[dict, int]:
    """The record whose version line is at ``start``, and where it ends.  With
    ``verified``, a payload that no digest vouches for is a failure."""
    size = CHUNK
    head = bytes(data[start:start + size])
    if not head.startswith(b"WARC/1."):
        raise ValueError("no record header")
    while (end := head.find(b"\r\n\r\n")) < 0:
        if len(head) < size:
            raise ValueError("record header does not end")
        size *= 2
        head = bytes(data[start:start + size])
    fields = {}
    for line in head[:end].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.decode("latin-1").lower()] = value.decode("utf-8", "replace").strip()
    size = fields.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no content length")
    begin = start + end + 4
    stop = begin + int(size)
    if bytes(data[stop:stop + 4]) != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = bytes(data[begin:stop])
    payload = block.partition(b"\r\n\r\n")[2] if "http" in fields.get("content-type", "") else block
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit" and stated and stated != digest(payload):
        raise ValueError("payload digest differs")
    if verified and (kind == "revisit" or not stated):
        raise ValueError("damaged member, and no digest to check the record by")
    length = fields.get("x-payload-length", "")
    return {"record_type": kind, "record_id": fields.get("warc-record-id", "").strip("<>"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_digest": stated or digest(payload),
            "payload_bytes": int(length) if kind == "revisit" and length.isdecimal() else len(payload),
            "payload": None if kind == "revisit" else payload}, stop + 4


def salvage(data: bytes, verified: bool = False) -> Iterator[dict]:
    """Every valid record of an archive, plain or compressed, with its ``offset``
    and ``length``; and every gap, with the first ``problem`` met in it.  Records and
    gaps inside one gzip member all carry the place of that member."""
    view, place, gap, problem = memoryview(data), 0, None, None
    while place < len(data):
        fault = None
        try:
            if data[place:place + 2] == b"\x1f\x8b":
                found, end, fault = _unpacked(view, place)
            else:
                row, end = _parse(view, place, verified)
                found = [row]
        except ValueError as error:
            found, end, fault = [], place, str(error)
        if end > place:
            if gap is not None:
                yield {"offset": gap, "length": place - gap, "problem": problem}
                gap = None
            yield from (row | {"offset": place, "length": end - place} for row in found)
        if fault is None:
            place = end
            continue
        if gap is None:
            gap, problem = end, fault
        following = _NEXT.search(data, max(end, place + 1))
        place = following.start() if following else len(data)
    if gap is not None and gap < place:
        yield {"offset": gap, "length": place - gap, "problem": problem}


def write_archives(pages: DataFrame, path: str, date: str = "2025-06-01T00:00:00Z") -> None:
    """Write ``pages(page_id, url, html)`` as WARC archives into a new folder.

    Of pages with equal payloads the one with the largest ``page_id`` is stored
    in full and the others refer to it.  A null html is an empty payload.
    Repeated rows of that page are all stored in full.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[n].to_pylist() for n in ("page_id", "url", "html", "refers_to")]
            yield pa.RecordBatch.from_arrays([pa.array(
                [gzip.compress(record(i, u, h.encode(), r, date), 6, mtime=0)
                 for i, u, h, r in zip(*columns)], pa.binary())], names=["record"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn(
        "sha", F.sha2("html", 256))
    stored = (rows.groupBy("sha").agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    (rows.join(stored, "sha", "left")
     .withColumn("refers_to", F.when(~F.col("stored").eqNullSafe(F.col("page_id")), F.col("stored")))
     .select("page_id", "url", "html", "refers_to").mapInArrow(records, "record binary")
     .select(F.col("record").cast("string")).write.option("compression", "none")
     .option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps (``problem`` is not null) of all archives
    under ``path``.  An archive is read by one task as a whole."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                rows = []
                for row in salvage(content.as_py()):
                    rows.append({"file": name.as_py()} | row)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    text, number = pa.string(), pa.int64()
    kinds = pa.schema([(n, number if k == "long" else pa.binary() if k == "binary" else text)
                       for n, k in (c.split() for c in RECORDS.split(", "))])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive the ``pages`` table and list what the archives hold per page.  A page
    without an id is listed without one."""
    archives = work_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(path, "pages")), archives)
    number = lambda c: F.substring(c, len(RECORD_ID) + 1, 20).try_cast("long")
    return read_archives(spark, archives).where("problem is null").select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))
