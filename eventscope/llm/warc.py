"""Web archives: pages written as WARC records by Spark's text writer, and a reader that salvages.

A record ends in an empty line twice over, which is the writer's line separator, so a part file is an
archive as it stands. Equal payloads are stored once; later copies become revisit records.

The reader trusts nothing: a record counts only if its length leads to a record end and its digest
agrees. After a failed check it looks for the next version line or gzip member that holds a valid
record, goes on from there and reports the bytes between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SPARK_BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BEGIN = re.compile(rb"WARC/1\.|\x1f\x8b\x08")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base32: 160 bits are four groups of 40, each ten hexadecimal or eight base32 digits."""
    code = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(code, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), _SPARK_BASE32, _BASE32)


def _header(name: str, *value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v for v in value), F.lit(CRLF))


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def page_records(pages: DataFrame, smallest_revisit: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One WARC record as text for each page: column ``value``, without the record end.

    Of pages with equal html of at least ``smallest_revisit`` bytes, that with the smallest page_id is a
    response and the others revisit it; rows that repeat that page_id are responses too. Null html is
    empty, a null url is left out of the header, and null page_ids, which come after all others, give
    responses of their own when nothing else holds their payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), payload_digest(html).alias("digest"))
    # Digests of single pages need no lookup, so only repeated ones are joined.
    first = pages.select("page_id", payload_digest(html).alias("digest"), F.octet_length(html).alias("n")).where(
        F.col("n") >= smallest_revisit).groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    joined = rows.join(first, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    head = F.lit(HTTP_HEAD)
    body = F.when(revisit, head).otherwise(F.concat(head, "html"))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    return joined.select(F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _page_urn(F.col("page_id"))),
        _header("WARC-Date", date),
        F.coalesce(_header("WARC-Target-URI", uri), F.lit("")),
        _header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        _header("Payload-Length", F.octet_length("html").cast("string")),
        F.when(revisit, F.concat(
            _header("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            _header("WARC-Refers-To", _page_urn(F.col("original"))),
        )).otherwise(""),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(CRLF), body,
    ).alias("value"))


def write_archives(records: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Write records to the new folder ``folder`` as archives of at most ``records_per_file`` records."""
    records.write.option("lineSep", CRLF * 2).option("maxRecordsPerFile", records_per_file).text(folder)


@dataclass
class Record:
    """A valid record, or with ``kind`` "gap" a stretch of bytes that holds none."""

    offset: int
    length: int
    kind: str
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2] if self.block.startswith(b"HTTP/") else self.block


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_at(data: bytes, at: int) -> Record | None:
    """The record that begins at ``at``, if there is a whole and undamaged one."""
    head_end = data.find(b"\r\n\r\n", at)
    if not data.startswith(b"WARC/1.", at) or head_end < 0:
        return None
    lines = data[at:head_end].decode("utf-8", "replace").split(CRLF)[1:]
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    length = headers.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        return None
    end = head_end + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        return None
    record = Record(at, end + 4 - at, headers.get("warc-type", ""), headers, data[head_end + 4 : end])
    digest = headers.get("warc-payload-digest", "")
    if record.kind == "response" and digest.startswith("sha1:") and digest[5:] != sha1_base32(record.payload):
        return None
    return record


def _member_at(data: bytes, at: int) -> tuple[list[Record], int] | None:
    """The records of the gzip member at ``at``, the gaps between them and where it ends, if it can be
    unpacked to its end and holds a record. All of them have the place of the member."""
    unzip = zlib.decompressobj(31)
    try:
        plain = unzip.decompress(memoryview(data)[at:])
    except zlib.error:
        return None
    if not unzip.eof:
        return None
    end = len(data) - len(unzip.unused_data)
    records = [Record(at, end - at, r.kind, r.headers, r.block) for r in salvage(plain)]
    if records and all(r.kind == "gap" for r in records):
        return None
    return records, end


def salvage(data: bytes) -> Iterator[Record]:
    """All valid records of an archive, plain or of gzip members, and the gaps between them, in order."""
    at = gap = 0
    while at < len(data):
        found: list[Record] = []
        if data.startswith(b"\x1f\x8b", at):
            member = _member_at(data, at)
            found, end = member if member else ([], at)
        elif record := _record_at(data, at):
            found, end = [record], at + record.length
        else:
            end = at
        if end > at:
            if gap < at:
                yield Record(gap, at - gap, "gap")
            yield from found
            at = gap = end
        else:
            begin = _BEGIN.search(data, at + 1)
            at = begin.start() if begin else len(data)
    if gap < len(data):
        yield Record(gap, len(data) - gap, "gap")


_READ = pa.schema([
    ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_type", pa.string()),
    ("record_id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary()),
])


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives in ``folder``, and a row of record_type "gap" for each damaged stretch.

    Columns: file, offset and length in bytes, record_type, record_id, url, refers_to, payload_digest and
    payload_bytes of the full payload, and payload unless ``payloads`` is false (null for revisits).
    A file is read by one task, as whole archives are; a folder without files gives no rows.
    """
    schema = _READ if payloads else _READ.remove(len(_READ) - 1)

    def rows_of(path: str, data: bytes) -> Iterator[dict]:
        for r in salvage(data):
            get, payload = r.headers.get, r.payload if r.kind == "response" else None
            digest = get("warc-payload-digest", "").removeprefix("sha1:") or None
            size = len(payload) if payload is not None else get("payload-length")
            yield {
                "file": path, "offset": r.offset, "length": r.length, "record_type": r.kind, "record_id": get("warc-record-id"),
                "url": get("warc-target-uri"), "refers_to": get("warc-refers-to"), "payload_digest": digest,
                "payload_bytes": int(size) if size is not None else None, "payload": payload,
            }

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for row in rows_of(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += row["length"]
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {pa.string(): "string", pa.int64(): "long", pa.binary(): "binary"}
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("path", "content").mapInArrow(read, ", ".join(f"{f.name} {kinds[f.type]}" for f in schema))
