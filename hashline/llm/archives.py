"""Old web archives (ARC) read and written anew as WARC.

An ARC file starts with a version block, which tells how the header lines of its records are
built: version 1 gives five values, version 2 ten. The last one is the length of what follows.
Records are found by these lengths alone, so nothing in a page can be taken for a header.

A WARC record says more than an ARC record does. What is missing is made from what is there: an
identifier from the record's number, the time from the archive date, the type from the content,
and SHA-1 digests. Of records with equal content, all but one become ``revisit`` records, which
name the record that has the content.

Archives are read and written through Spark's own file formats, so they can lie wherever Spark
can read and write. Every file is a row of its own and is held in memory by one task;
``FILE_BYTES`` keeps the written ones small.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hashline.llm.scratch import stored

#: Values of a record's header line in each version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "file", "length"),
}
#: A written archive is closed once it has this many bytes; a longer record has one to itself.
FILE_BYTES = 16 << 20
#: How hard gzip tries, from 1 to 9.
LEVEL = 2
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARC_RECORDS = "file string, offset long, url string, ip string, date string, content_type string, head binary, payload binary"
WARC_RECORDS = (
    "id long, record_type string, url string, date string, head binary, payload binary, payload_bytes long, "
    "payload_digest string, refers_to long, intact boolean"
)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC writes it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP response with its blank line, and the payload; no head where there is none."""
    if not content.startswith(b"HTTP/"):
        return b"", content
    ends = [(at, mark) for mark in (b"\r\n\r\n", b"\n\n") if (at := content.find(mark)) >= 0]
    if not ends:
        return content, b""
    at, mark = min(ends)
    return content[: at + len(mark)], content[at + len(mark) :]


def opened(content: bytes) -> io.BufferedIOBase:
    """A file's bytes as a stream, unpacked if they are gzip."""
    stream = io.BytesIO(content)
    return gzip.open(stream) if content[:2] == b"\x1f\x8b" else stream


def arc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one ARC file, without its version block.

    A header line that doesn't fit the version is skipped, and so is what follows up to the
    next line that does. A file cut short gives its last record as far as it goes.
    """
    fields = ARC_FIELDS[1]
    while True:
        at = stream.tell()
        line = stream.readline()
        if not line:
            return
        line = line.strip(b"\r\n")
        if line.startswith(b"filedesc://") and line.rsplit(b" ", 1)[-1].isdigit():
            version = stream.read(int(line.rsplit(b" ", 1)[-1]))[:1]
            fields = ARC_FIELDS[2 if version == b"2" else 1]
            continue
        values = line.rsplit(b" ", len(fields) - 1)  # a url may hold spaces, the other values don't
        if len(values) < len(fields) or not values[-1].isdigit() or not values[2].isdigit():
            continue
        head, payload = split_http(stream.read(int(values[-1])))
        named = dict(zip(fields, (v.decode(errors="replace") for v in values)))
        yield {"offset": at, "head": head, "payload": payload} | {k: named[k] for k in ("url", "ip", "date", "content_type")}


def _rows(found: Iterable[dict], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Batches of about ``limit`` bytes of payload."""
    rows, size = [], 0
    for row in found:
        rows.append(row)
        size += len(row["payload"] or b"") + 200
        if size >= limit:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


_KINDS = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


def _arrow(schema: str) -> pa.Schema:
    return pa.schema([(name, _KINDS[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def _read_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1)):
            found = arc_records(opened(content.as_py()))
            yield from _rows(({"file": path.as_py(), **r} for r in found), _arrow(ARC_RECORDS))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files under ``path``, plain or gzip, version 1 or 2.

    ``file`` and ``offset`` tell where a record's header line starts (in the unpacked file),
    ``date`` is the archive date as written, ``head`` the HTTP head and ``payload`` the rest.
    """
    return _files(spark, path).mapInArrow(_read_arc, ARC_RECORDS)


def record_uri(collection: str, number: int | None, *told: str) -> str:
    """The identifier of a record: a UUID that holds its number, or is made of ``told`` where it has none."""
    if number is None:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join((collection, *told)))}>"
    own = int.from_bytes(hashlib.sha256(collection.encode()).digest()[:6], "big")
    low = number & (1 << 64) - 1
    value = own << 80 | 8 << 76 | (low >> 62) << 64 | 2 << 62 | low & (1 << 62) - 1
    return f"<urn:uuid:{uuid.UUID(int=value)}>"


def record_number(uri: str | None) -> int | None:
    """The number in an identifier of :func:`record_uri`, null where it has none."""
    if uri is None:
        return None
    value = uuid.UUID(uri.strip("<>").removeprefix("urn:uuid:")).int
    if value >> 76 & 15 != 8:
        return None
    low = (value >> 64 & 3) << 62 | value & (1 << 62) - 1
    return low - (1 << 64) if low >> 63 else low


def warc_date(date: str | None) -> str:
    """An archive date of 4 to 14 digits as a WARC date; missing digits are those of the earliest moment."""
    digits = "".join(c for c in date or "" if c.isascii() and c.isdigit())
    d = digits[:14] + "19700101000000"[len(digits[:14]) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def warc_record(row: dict, collection: str) -> bytes:
    """One WARC record with the blank lines that end it."""
    date, url = warc_date(row["date"]), " ".join((row["url"] or "-").split())
    revisit = row["first"] is not None
    plain = not row["head"]
    fields = {
        "WARC-Type": "revisit" if revisit else "resource" if plain else "response",
        "WARC-Record-ID": record_uri(collection, row["id"], url, date, row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        # Not part of the standard, which allows further fields: a revisit has no payload to measure.
        "WARC-Payload-Length": str(len(row["payload"])),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_uri(collection, row["first"])}
    block = row["head"] if revisit else row["head"] + row["payload"]
    fields["WARC-Block-Digest"] = f"sha1:{payload_digest(block)}"
    fields["Content-Type"] = (row["content_type"] or "application/octet-stream") if plain else "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + RECORD_END


def packed_files(records: Iterable[bytes], start: bytes = b"", limit: int = FILE_BYTES) -> Iterator[pa.RecordBatch]:
    """Records put together into whole files of about ``limit`` bytes, one row each.

    ``start`` and every record are gzip members of their own, so a reader can begin at any of them.
    """
    pack = lambda data: gzip.compress(data, LEVEL, mtime=0)
    file = lambda parts: pa.RecordBatch.from_arrays([pa.array([b"".join(parts)], pa.binary())], ["content"])
    first = [pack(start)] if start else []
    parts, size = [], 0
    for record in map(pack, records):
        if parts and size + len(record) > limit:
            yield file(first + parts)
            parts, size = [], 0
        parts.append(record)
        size += len(record)
    if parts:
        yield file(first + parts)


def write_files(files: DataFrame, path: str) -> None:
    """Write each row's ``content``, made of gzip members, to a file of its own.

    Spark ends every row of a text file with a separator; here that is one more, empty member.
    """
    end = gzip.compress(b"", mtime=0).decode("latin-1")
    text = files.select(F.col("content").cast("string").alias("value"))
    text.write.options(maxRecordsPerFile=1, lineSep=end, encoding="ISO-8859-1").text(path)


def with_digests(records: DataFrame) -> DataFrame:
    """``records`` with the ``digest`` of each payload."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("payload")
            digests = pa.array([payload_digest(p.as_buffer() or b"") for p in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, digests], [*batch.schema.names, "digest"])

    return records.mapInArrow(add, StructType([*records.schema, StructField("digest", StringType())]))


def write_warc(records: DataFrame, path: str, collection: str, least_bytes: int = 0) -> None:
    """Write records as gzip WARC files under ``path``, which must not exist yet.

    ``records`` has the columns of :func:`read_arc` and ``id``, a number that no other record of
    the ``collection`` has. Of records with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id has the payload and the others refer to it. A record without an id is always
    written whole. Records that repeat the smallest id are all written whole.
    """
    columns = ["id", "url", "ip", "date", "content_type", "head", "payload"]
    own = with_digests(records.select(*columns[:-2], *(F.coalesce(c, F.lit(b"")).alias(c) for c in columns[-2:])))
    repeated = (
        own.where((F.octet_length("payload") >= least_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last")
    )
    # Stored, so its size is known: Spark sends a small table to every task and pages needn't be shuffled.
    repeated = stored(repeated, "repeated-payloads")
    first = F.when((F.octet_length("payload") >= least_bytes) & (F.col("id") > F.col("first")), F.col("first"))
    told = own.join(repeated, "digest", "left").select("digest", *columns, first.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for at in range(0, len(batch), 64) for r in batch.slice(at, 64).to_pylist())
        return packed_files(warc_record(r, collection) for r in rows)

    write_files(told.mapInArrow(write, "content binary"), path)


def warc_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one WARC file; a record without a length ends it."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        if not fields.get("content-length", "").isdigit():
            return
        block = stream.read(int(fields["content-length"]))
        revisit = fields.get("warc-type") == "revisit"
        head, payload = (block, None) if revisit else split_http(block)
        told = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        digest = told if revisit else payload_digest(payload)
        size = fields.get("warc-payload-length", "")
        yield {
            "id": record_number(fields.get("warc-record-id")), "record_type": fields.get("warc-type"),
            "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "head": head, "payload": payload,
            "payload_bytes": (int(size) if size.isdigit() else None) if revisit else len(payload),
            "payload_digest": digest, "refers_to": record_number(fields.get("warc-refers-to")),
            "intact": told in (None, digest) and fields.get("warc-block-digest") in (None, f"sha1:{payload_digest(block)}"),
        }


def _read_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(1):
            yield from _rows(warc_records(opened(content.as_py())), _arrow(WARC_RECORDS))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``, plain or gzip.

    ``payload_bytes`` and ``payload_digest`` are those of the payload as read, or for a revisit
    those it declares. ``refers_to`` is the number of the record that has a revisit's payload.
    ``intact`` tells whether the content still has the digests that the record declares.
    """
    return _files(spark, path).mapInArrow(_read_warc, WARC_RECORDS)
