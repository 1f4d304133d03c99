"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file begins with a record that names its version and the fields of all later
header lines; each header line ends with the length of the block after it. A WARC
record needs more than those lines hold, so its identifier, time stamp, type and
payload digest are derived from them and from the block. A payload that occurs again
is written once as a response, and its other records refer to that one (revisits).

Each archive is read by one task, as is usual for gzip files of bounded size.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
#: Records of one written archive.
RECORDS_PER_FILE = 5_000
_ROWS_PER_BATCH = 200

_RECORD = ("record_id string, url string, ip string, date string, record_type string, key bigint, "
           "headers binary, payload binary, payload_bytes bigint, payload_digest string, refers_to_id string")


def _bytes_of(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Records of an ARC file as (offset, header fields, block), without the file's own first record.

    The first block gives the version and the names of the fields. A URL may hold
    blanks, so fields are cut off from the right. A header line without a length, or
    a block cut short, raises ValueError.
    """
    at, names = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while True:
        while data[at:at + 1] in (b"\n", b"\r"):
            at += 1
        if at >= len(data):
            return
        end = data.find(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        first = line.startswith("filedesc://")
        values = line.rsplit(" ", (5 if first else len(names)) - 1)
        if end < 0 or not values[-1].isdigit() or end + 1 + int(values[-1]) > len(data):
            raise ValueError(f"no whole ARC record at byte {at}: {line[:200]!r}")
        block = data[end + 1:end + 1 + int(values[-1])]
        if first:
            names = block.decode("utf-8", "replace").split("\n")[1].strip().split(" ")
        else:
            yield at, dict(zip(names, values, strict=True)), block
        at = end + 1 + len(block)


def _http(block: bytes) -> tuple[bytes, bytes]:
    """Header and payload of an HTTP response; without a header, all is payload."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    return (head + gap, payload) if gap and head.startswith(b"HTTP/") else (b"", block)


def _field(headers: bytes, name: str) -> str | None:
    """Value of an HTTP or WARC header field, by its name in any case."""
    for line in headers.split(b"\r\n"):
        key, colon, value = line.partition(b":")
        if colon and key.strip().lower() == name.lower().encode():
            return value.strip().decode("utf-8", "replace")
    return None


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _iso(date: str) -> str:
    """ARC's yyyyMMddHHmmss as an ISO 8601 time; missing parts at the end are the smallest ones."""
    d = date + "00000101000000"[len(date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*some, strict=True), schema.types, strict=True)], schema=schema)


_SCHEMA = pa.schema([(f.split()[0], {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                     for f in _RECORD.split(", ")])


def read_arc(spark: SparkSession, path: str, key_header: str = "X-Page-Id") -> DataFrame:
    """Records of the ARC files under ``path``, with what WARC needs besides.

    ``key`` is the number in the response header ``key_header``, or null.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    for at, fields, block in arc_records(_bytes_of(content.as_py())):
                        headers, payload = _http(block)
                        key = _field(headers, key_header)
                        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{name.rpartition('/')[2]}#{at} {fields['URL']}")
                        yield (f"<urn:uuid:{own}>", fields["URL"], fields["IP-address"], _iso(fields["Archive-date"]),
                               "response" if headers else "resource", int(key) if key else None, headers, payload,
                               len(payload), payload_digest(payload), None)
        return _batches(rows(), _SCHEMA)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(parse, _RECORD)


def mark_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Keep one record of each payload of at least ``least_bytes`` as it is, and let the others refer to it.

    The one with the largest key stays; a missing key counts as the smallest, and
    records that share the largest key all stay. The payload of the others is dropped.
    """
    best = (records.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
            .agg(F.max(F.struct("key", "record_id")).alias("best")))
    again = (F.col("record_id") != F.col("best.record_id")) & ~F.coalesce(F.col("key") == F.col("best.key"), F.lit(False))
    return (records.drop("refers_to_id").join(best, "payload_digest", "left").withColumn("again", F.coalesce(again, F.lit(False)))
            .withColumn("record_type", F.when(F.col("again"), "revisit").otherwise(F.col("record_type")))
            .withColumn("payload", F.when(~F.col("again"), F.col("payload")))
            .withColumn("refers_to_id", F.when(F.col("again"), F.col("best.record_id"))).select(*_SCHEMA.names))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC 1.0 files of at most RECORDS_PER_FILE records."""
    def line(name: str, value: F.Column | str) -> F.Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    block = F.concat(F.coalesce("headers", F.lit(b"")), F.coalesce("payload", F.lit(b"")))
    kind = F.when(F.length("headers") > 0, "application/http;msgtype=response").otherwise("application/octet-stream")
    head = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.col("record_type")), line("WARC-Record-ID", F.col("record_id")),
        line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), line("WARC-Refers-To", F.col("refers_to_id")),
        line("WARC-Profile", F.when(F.col("record_type") == "revisit", REVISIT_PROFILE)), line("Content-Type", kind),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    # The text writer puts out the bytes as they are, and its line separator is what ends a WARC record.
    (records.select(F.concat(head.cast("binary"), block).cast("string").alias("value")).write.option("lineSep", "\r\n\r\n")
     .option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def warc_records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Header and block of each record of a WARC file, by the declared lengths."""
    at = 0
    while at < len(data):
        end = data.find(b"\r\n\r\n", at)
        length = _field(data[at:end], "Content-Length")
        if end < 0 or not data.startswith(b"WARC/", at) or length is None or end + 4 + int(length) > len(data):
            raise ValueError(f"no whole WARC record at byte {at}")
        yield data[at:end], data[end + 4:end + 4 + int(length)]
        at = end + 8 + int(length)


def read_warc(spark: SparkSession, path: str, key_header: str = "X-Page-Id", payloads: bool = True) -> DataFrame:
    """Records of the WARC files under ``path``; a payload that differs from its digest raises ValueError.

    A revisit has no payload; its size is left null. ``payloads`` false leaves the payloads out.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    for head, block in warc_records(_bytes_of(content.as_py())):
                        headers, payload = _http(block)
                        kind, digest = _field(head, "WARC-Type"), (_field(head, "WARC-Payload-Digest") or "").removeprefix("sha1:")
                        full = kind != "revisit"
                        if full and digest != payload_digest(payload):
                            raise ValueError(f"{_field(head, 'WARC-Record-ID')}: the payload is not what its digest says")
                        key = _field(headers, key_header)
                        yield (_field(head, "WARC-Record-ID"), _field(head, "WARC-Target-URI"), _field(head, "WARC-IP-Address"),
                               _field(head, "WARC-Date"), kind, int(key) if key else None, headers, payload if full and payloads else None,
                               len(payload) if full else None, digest, _field(head, "WARC-Refers-To"))
        return _batches(rows(), _SCHEMA)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, _RECORD)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add to each revisit the size of the payload and, as ``refers_to``, the key of the record it refers to."""
    slim = records.select("record_id", "url", "key", "record_type", "payload_bytes", "payload_digest", "refers_to_id")
    full = slim.where("record_type <> 'revisit'").select(
        F.col("record_id").alias("refers_to_id"), F.col("key").alias("refers_to"), F.col("payload_bytes").alias("of_full"))
    return slim.join(full, "refers_to_id", "left").withColumn("payload_bytes", F.coalesce("payload_bytes", "of_full")).drop("of_full")
