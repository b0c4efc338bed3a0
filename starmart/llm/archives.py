"""Web archives: legacy ARC files converted to WARC, and WARC files read back.

An ARC file opens with a version block that names the fields of its header lines: five
in version 1, ten in version 2. Each record is such a line and as many bytes as it
declares. The converter gives every record what WARC asks for and ARC lacks: an
identifier, an ISO date, a type and a payload digest. Captures with equal payloads are
stored once; the others become revisit records that refer to it.

Archives are read as a stream, one per task, so keep them to the customary size of up to 1 GB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Header fields of a record line by version number, as the version block lists them.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "mime", "length"),
    b"2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "file", "length"),
}
BATCH_BYTES = 4 << 20
RECORD = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("date", pa.string()),
        ("url", pa.string()),
        ("ip", pa.string()),
        ("mime", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("truncated", pa.bool_()),
        ("head", pa.binary()),
        ("payload", pa.binary()),
    ]
)
RECORD_DDL = (
    "record_id string, record_type string, date string, url string, ip string, mime string, refers_to string, "
    "payload_digest string, truncated boolean, head binary, payload binary"
)


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The head of an HTTP message, with its blank line, and the payload; other blocks are all payload."""
    end = block.find(b"\r\n\r\n") if block.startswith(b"HTTP/") else -1
    return (block[: end + 4], block[end + 4 :]) if end >= 0 else (b"", block)


def iso_date(digits: str) -> str:
    """An ARC date of 14 digits, or fewer in old files, as WARC writes it."""
    full = digits + "00000101000000"[len(digits) :]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:14]}Z"


def arc_records(file: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one ARC file, with what WARC needs filled in.

    Fields are taken from the right, so a URL may hold spaces. A record that ends with the file
    before its declared length is marked as truncated.
    """
    fields = ARC_FIELDS[b"1"]
    number = 0
    while line := file.readline():
        if not line.strip():
            continue
        opening = line.startswith(b"filedesc://")
        parts = line.rstrip(b"\r\n").rsplit(b" ", 4 if opening else len(fields) - 1)
        if len(parts) < 5 or not parts[-1].isdigit():
            raise ValueError(f"{name}: record {number} has no valid header line: {line[:200]!r}")
        length = int(parts[-1])
        block = file.read(length)
        if opening:
            fields = ARC_FIELDS[block[:1]]
        known = dict(zip(fields, (p.decode("utf-8", "replace") for p in parts), strict=False))
        head, payload = split_http(block)
        kind = "warcinfo" if opening else "response" if head else "resource"
        digest = payload_digest(payload)
        # Files of different crawls may share a name, so the record itself counts too.
        own = f"{name}#{number} {known['date']} {known['url']} {digest}"
        yield {
            "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, own)}",
            "record_type": kind,
            "date": iso_date(known["date"]),
            "url": known["url"],
            "ip": known["ip"],
            "mime": known["mime"],
            "refers_to": None,
            "payload_digest": digest,
            "truncated": len(block) < length,
            "head": head,
            "payload": payload,
        }
        number += 1


def warc_records(file: io.BufferedIOBase, name: str) -> Iterator[dict]:
    """The records of one WARC file."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name}: expected a WARC record, found {line[:200]!r}")
        named = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            named[key.lower()] = value.strip()
        head, payload = split_http(file.read(int(named["content-length"])))
        refers_to = named.get("warc-refers-to")
        yield {
            "record_id": named["warc-record-id"].strip("<>"),
            "record_type": named["warc-type"],
            "date": named["warc-date"],
            "url": named.get("warc-target-uri"),
            "ip": named.get("warc-ip-address"),
            "mime": named.get("content-type"),
            "refers_to": refers_to and refers_to.strip("<>"),
            "payload_digest": named.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "truncated": "warc-truncated" in named,
            "head": head,
            "payload": payload,
        }


def _read(spark: SparkSession, folder: str, parse) -> DataFrame:
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                file = io.BytesIO(content.as_buffer())
                if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b":
                    file = io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20)
                for row in parse(file, path.rsplit("/", 1)[-1]):
                    rows.append(row)
                    size += len(row["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    # One archive to an Arrow batch and task, whatever the session packs together.
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(records, RECORD_DDL)


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ARC files, plain or gzip, in a folder."""
    return _read(spark, folder, arc_records)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files, plain or gzip, in a folder. Revisits have no payload."""
    return _read(spark, folder, warc_records)


def http_header(name: str) -> Column:
    """A header from a record's ``head``; null where it is missing. Bytes that are not UTF-8 become U+FFFD."""
    found = F.regexp_extract(F.make_valid_utf8(F.col("head").cast("string")), f"(?im)^{name}: *([^\\r\\n]*)", 1)
    return F.when(found != "", found)


def _line(name: str, value: Column | str) -> Column:
    """A header line; nothing when the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(records: DataFrame, folder: str) -> None:
    """Store records as gzip WARC files. A revisit's block is its HTTP head alone."""
    revisit = F.col("record_type") == "revisit"
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    lines = [
        F.lit("WARC/1.0\r\n"),
        _line("WARC-Type", F.col("record_type")),
        _line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _line("WARC-Date", F.col("date")),
        _line("WARC-Target-URI", F.when(F.col("record_type") != "warcinfo", F.col("url"))),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        _line("WARC-Truncated", F.when(F.col("truncated"), F.lit("unspecified"))),
        _line("Content-Type", F.when(F.length("head") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))),
        _line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    ]
    # The text writer puts the separator, here the end of a WARC record, after every value.
    value = F.concat(F.concat(*lines).cast("binary"), block).cast("string").alias("value")
    stored = records.select(value).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
    stored.option("zlib.compress.level", "BEST_SPEED").text(folder)


def convert_arc(spark: SparkSession, arc: str, warc: str, newest: Column | None = None) -> None:
    """Convert a folder of ARC files to WARC files in a new folder.

    Of responses with equal payloads the one that is last by ``newest``, by default the capture
    date, keeps its payload and the others become revisits of it.
    """
    records = read_arc(spark, arc)
    order = F.struct(F.col("date") if newest is None else newest, "record_id")
    first = (
        records.where("record_type = 'response'")
        .groupBy("payload_digest")
        .agg(F.max_by("record_id", order).alias("_kept"))
        .withColumnRenamed("payload_digest", "_digest")
    )
    joined = records.join(first, (F.col("payload_digest") == F.col("_digest")) & (F.col("record_type") == "response"), "left")
    again = F.col("_kept") != F.col("record_id")
    write_warc(
        joined.withColumn("refers_to", F.when(again, F.col("_kept"))).withColumn(
            "record_type", F.when(again, F.lit("revisit")).otherwise(F.col("record_type"))
        ),
        warc,
    )


def payload_facts(records: DataFrame, key: Column) -> DataFrame:
    """What each capture's full payload was: its key, payload_bytes, payload_digest, record_type, refers_to.

    ``refers_to`` is the key of the response that a revisit refers to, which also gives the
    revisit's payload size.
    """
    facts = records.where("record_type in ('response', 'revisit')").select(
        key.alias("key"), "record_id", "record_type", "refers_to", "payload_digest", F.length("payload").cast("long").alias("n")
    )
    kept = facts.where("record_type = 'response'").select(
        F.col("record_id").alias("_id"), F.col("key").alias("_key"), F.col("n").alias("_n")
    )
    joined = facts.join(kept, F.coalesce("refers_to", "record_id") == F.col("_id"))
    other = F.when(F.col("refers_to").isNotNull(), F.col("_key")).alias("refers_to")
    return joined.select("key", F.col("_n").alias("payload_bytes"), "payload_digest", "record_type", other)
