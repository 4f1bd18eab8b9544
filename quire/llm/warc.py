"""Web archives: write pages as WARC records, and read archives back even where they are damaged.

Each page becomes one record, compressed as a gzip member of its own as is
usual for such archives. A payload that has been written before is not written
again: its record only says which one to look at (a revisit).

The reader checks every record: its member's checksum, its declared length, and
the digest of its payload. Where a check fails, it looks for the next member or
version line from which a record passes, and goes on there. What lies between
is reported as a gap, with its place and the reason, so no bytes vanish unseen.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.config import ensure_checkpoint_dir
from quire.llm.storage import stored

ARCHIVE_BYTES = 32 << 20
END = b"\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/[01]\.[0-9]+\r\n")
START = re.compile(re.escape(MEMBER) + b"|" + VERSION.pattern)
FEED = 1 << 16
# A digest that at least this share of all pages has is a common one; there can't be more of them than its inverse.
COMMON = 1e-4


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text or binary column in base 32, as archives write it."""
    hexadecimal = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(hexadecimal, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_copies(pages: DataFrame, least_bytes: int) -> DataFrame:
    """For each page whose payload an earlier page has: (key, refers_to), with the smallest such page_id.

    A few digests may make up most rows. They are joined by broadcast, which
    their number allows; the others by a shuffle in which none is large.
    """
    same = ["digest", "payload_bytes"]
    groups = stored(pages.filter(F.col("payload_bytes") >= least_bytes).groupBy(*same).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")))
    rows = groups.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > max(1.0, rows * COMMON)
    few = F.broadcast(groups.filter(common).select(*same, "first"))
    others = groups.filter(~common & (F.col("n") > 1)).select(*same, "first")
    found = pages.join(few, same).unionByName(pages.join(few, same, "left_anti").join(others, same))
    later = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return found.filter(later).select("key", F.col("first").alias("refers_to")).distinct()


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def records(pages: DataFrame, date: str) -> DataFrame:
    """The WARC record of each page as binary ``record``, from page_id, url, payload, digest and refers_to."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload").cast("string")
    answer = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20")
    fields = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_name(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.when(revisit, F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), record_name(F.col("refers_to"))
        )).otherwise(""),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(answer) + F.octet_length(body)).cast("string"), F.lit("\r\n\r\n"),
    )
    return pages.select(F.concat(fields.cast("binary"), answer.cast("binary"), body, F.lit(END)).alias("record"))


def member(record: bytes) -> bytes:
    """A record as gzip members without the last byte, which is always zero.

    A member ends with its length, whose highest byte is zero below 16 MB. A
    longer one is followed by an empty member, so that this holds for it too.
    """
    out = gzip.compress(record, 6, mtime=0)
    return (out if out[-1] == 0 else out + gzip.compress(b"", mtime=0))[:-1]


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write pages (page_id, url, html) to a new folder of archives of about ARCHIVE_BYTES of payload each.

    A null html is an empty payload. Of equal payloads of at least
    ``least_bytes`` bytes, the one with the smallest page_id is written and the
    others refer to it. Rows that repeat a page_id are written each, with the same record id.
    Spark writes the files, so a task that is repeated leaves nothing twice.
    """

    @F.arrow_udf("binary")
    def members(column: pa.Array) -> pa.Array:
        return pa.array((member(r.as_py()) for r in column), pa.binary())

    payload = F.coalesce("html", F.lit("")).cast("binary")
    digest = base32_sha1(payload)
    rows = pages.select("page_id", "url", payload.alias("payload"), digest.alias("digest"), F.concat_ws(":", "page_id", digest).alias("key"))
    known = stored(rows.select("page_id", "digest", "key", F.octet_length("payload").cast("long").alias("payload_bytes")))
    mean = known.agg(F.avg("payload_bytes")).first()[0] or 0.0
    # Of known size once stored: few later copies are broadcast, and no payload is shuffled for them.
    linked = rows.join(stored(first_copies(known, least_bytes)), "key", "left")
    packed = records(linked, datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")).select(members("record").cast("string").alias("value"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", int(ARCHIVE_BYTES / (mean + 1000)) + 1).text(folder)


class Damaged(Exception):
    """A record that fails a check, and which."""


class Record(NamedTuple):
    """A record that passed all checks, or a gap between such records, with ``problem`` set."""

    start: int
    end: int
    type: str | None = None
    record_id: str | None = None
    url: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None


def header_fields(head: bytes) -> dict[str, str]:
    """Named fields by lower-case name; a line that starts with a space goes on with the one before."""
    lines = re.sub(rb"\r\n[ \t]+", b" ", head).split(b"\r\n")
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def number(fields: dict[str, str]) -> int:
    length = fields.get("content-length", "")
    if not re.fullmatch(r"[0-9]{1,18}", length):
        raise Damaged("no valid length")
    return int(length)


def plain_record(data: bytes, start: int) -> Record:
    """The uncompressed record that starts at a version line, if it passes every check."""
    head = data.find(END, start, start + (1 << 20))
    if head < 0:
        raise Damaged("header without end")
    later = VERSION.search(data, start + 1, head)
    if later and {"warc-type", "warc-record-id"} <= header_fields(data[later.start() : head]).keys():
        raise Damaged("header cut off by the next record's")
    fields = header_fields(data[start:head])
    block, end = head + 4, head + 4 + number(fields)
    if data[end : end + 4] != END:
        raise Damaged("wrong length or cut off")
    body = data[block:end]
    size = None
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, body = body.partition(END)
        size = header_fields(answer).get("content-length")
    kind, stated = fields.get("warc-type"), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "revisit":
        digest, size = stated or None, int(size) if size and size.isdecimal() else None
    else:
        digest, size = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
        if fields.get("warc-payload-digest", "").startswith("sha1:") and len(stated) == 32 and stated != digest:
            raise Damaged("payload differs from its digest")
    names = (fields.get(n) for n in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return Record(start, end + 4, kind, *names, digest, size, body)


def unpacked(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at a place, and where the member ends."""
    stream, out, at = zlib.decompressobj(31), [], start
    try:
        while not stream.eof and at < len(data):
            out.append(stream.decompress(data[at : at + FEED]))
            at += FEED
    except zlib.error as e:
        raise Damaged("damaged member") from e
    if not stream.eof:
        raise Damaged("member cut off")
    return b"".join(out), min(at, len(data)) - len(stream.unused_data)


def records_at(data: bytes, start: int) -> tuple[list[Record], int]:
    """The valid records of the member or plain record at a place, and where it ends."""
    if not data.startswith(MEMBER, start):
        if not START.match(data, start):
            raise Damaged("no record")
        record = plain_record(data, start)
        return [record], record.end
    content, end = unpacked(data, start)
    found = list(salvaged(content))
    if found and all(r.problem for r in found):
        raise Damaged(found[0].problem or "")
    return [r._replace(start=start, end=end) for r in found], end


def salvaged(data: bytes) -> Iterator[Record]:
    """All valid records of an archive in order, and the gaps between them."""
    at, gap, reason = 0, -1, ""
    while at < len(data):
        try:
            found, end = records_at(data, at)
        except Damaged as e:
            if gap < 0:
                gap, reason = at, str(e)
            after = START.search(data, at + 1)
            at = after.start() if after else len(data)
            continue
        if gap >= 0:
            yield Record(gap, at, problem=reason)
            gap = -1
        yield from found
        at = end
    if gap >= 0:
        yield Record(gap, len(data), problem=reason)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of a folder of archives, and every gap in them.

    Columns: archive, start, end, type, record_id, url, refers_to,
    payload_digest, payload_bytes, payload, problem. Gaps have only places and a
    problem. A revisit tells the digest and size of the payload that it leaves
    out. Archives may be compressed or not, whole or damaged, of any name. Each is read in one piece, so
    a task needs a few times the size of the largest. ``payloads=False`` leaves the payloads out.
    """
    names = ["start", "end", "type", "record_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"]
    types = [pa.int64()] * 2 + [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]

    def rows(path: str, found: list[Record]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays([pa.array([path] * len(found)), *columns], ["archive", *names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                found, size = [], 0
                for record in salvaged(content.as_py()):
                    size += len(record.payload or b"") if payloads else 100
                    found.append(record if payloads else record._replace(payload=None))
                    if size > FEED * 16:
                        yield rows(path.as_py(), found)
                        found, size = [], 0
                if found:
                    yield rows(path.as_py(), found)

    schema = (
        "archive string, start long, end long, type string, record_id string, url string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary, problem string"
    )
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(read, schema)


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages to archives in the shared checkpoint folder and read them back, one row each.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (a page_id).
    """
    folder = f"{ensure_checkpoint_dir(pages.sparkSession)}/{uuid4().hex}"
    write_archives(pages, folder, least_bytes)
    key = pages.schema["page_id"].dataType
    page = lambda name: F.regexp_extract(name, "^<urn:page:(.*)>$", 1).try_cast(key)
    return read_archives(pages.sparkSession, folder, payloads=False).filter("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
