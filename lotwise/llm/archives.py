"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file opens with a block that names its version and the fields of its
header lines. Each record is a header line, as many bytes as the line's last
field declares, and a line end. The converter works out what WARC adds: record
ids, ISO timestamps, record types and payload digests. Where several records
have the same payload, one is kept whole and the others become revisits of it.

Archives are written by Spark's text writer, with the end of a WARC record as
the line separator, so they can go to any file system that Spark reaches.

Defined results: an empty payload is allowed; a payload under
``LEAST_SHARED`` bytes is always kept whole; where a header makes no sense or
its record is cut off, reading goes on at the next line that is a header, and a
metadata record tells how many bytes were skipped; no archives give no records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEAST_SHARED = 100
FILE_BYTES = 32 << 20
RECORD_END = "\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

# The header line's fields in each version of the format; the last is the length.
ARC_FIELDS = {
    1: ["url", "ip", "date", "mime", "length"],
    2: ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}


# Addresses and content types may hold spaces, so the host's number and the date show where the address ends.
ARC_HEADER = re.compile(r"(\S.*?) ([0-9A-Fa-f.:]+|-) ([0-9]{8,17}) (.+)")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


def _arc_header(line: bytes, version: int, expected: bool) -> dict | None:
    """The fields of a header line, or nothing if it is none. Where one is ``expected``, the number of fields is enough."""
    text = line.decode("utf-8", "replace").strip()
    if (found := ARC_HEADER.fullmatch(text)) and (expected or SCHEME.match(text)):
        url, ip, date, rest = found.groups()
        parts = rest.split(" ")
        # The content type ends before the next number or dash: the length, or version 2's result code.
        end = next((i for i, part in enumerate(parts) if i and (part == "-" or part.isdecimal())), 0)
        header = {"url": url, "ip": ip, "date": date, "mime": " ".join(parts[:end]), "length": parts[-1]}
    else:
        parts = text.split(" ")
        if not expected or len(parts) != len(ARC_FIELDS[version]):
            return None
        header = dict(zip(ARC_FIELDS[version], parts))
    return header if re.fullmatch("[0-9]{1,18}", header["length"]) else None


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP response's head, with the blank line, and its body; other content is all body."""
    if block.startswith(b"HTTP/"):
        head, gap, body = block.partition(b"\r\n\r\n")
        if gap:
            return head + gap, body
    return b"", block


def parse_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC file, the version block first, and one of kind ``metadata`` for each skipped stretch."""
    data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
    at, version, damaged, archive = 0, 1, None, {}

    def skipped(end: int) -> dict:
        note = f"skipped-bytes: {end - damaged}\r\n".encode()
        about = {"url": archive.get("url"), "ip": None, "date": archive.get("date"), "mime": "application/warc-fields"}
        return {"offset": damaged, "kind": "metadata", **about, "head": b"", "payload": note}

    while at < len(data):
        end = data.find(b"\n", at)
        start = end + 1 if end >= 0 else len(data)
        line = data[at:start]
        opening = line.startswith(b"filedesc:")
        if opening:
            # The version is the first number of the block itself.
            version = 2 if data[start : start + 1] == b"2" else 1
        header = _arc_header(line, version, damaged is None)
        if header is None or start + int(header["length"]) > len(data):
            damaged = at if damaged is None else damaged
            at = start
            continue
        if damaged is not None:
            yield skipped(at)
            damaged = None
        block = data[start : start + int(header.pop("length"))]
        head, payload = (b"", block) if opening else _split_http(block)
        archive = header if opening else archive
        yield {
            "offset": at,
            "kind": "warcinfo" if opening else "response",
            "url": header["url"],
            "ip": header["ip"],
            "date": header["date"],
            "mime": header["mime"],
            "head": head,
            "payload": payload,
        }
        at = start + len(block)
        while data[at : at + 1] in (b"\n", b"\r"):
            at += 1
    if damaged is not None:
        yield skipped(len(data))


def arc_records(files: DataFrame) -> DataFrame:
    """The records of ARC files given as ``(path, content)``, as the ``binaryFile`` source reads them."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if rows := list(parse_arc(content)):
                    yield pd.DataFrame(rows).assign(path=path)

    return files.select("path", "content").mapInPandas(
        parse,
        "path string, offset long, kind string, url string, ip string, date string, mime string, head binary, payload binary",
    )


def to_warc(records: DataFrame, order: Column) -> DataFrame:
    """Add ``record_id``, ``digest``, ``type`` and, for revisits, ``refers_to`` to ARC records.

    Of records with equal payloads the one with the smallest ``order`` is kept whole.
    """
    name = F.md5(F.concat_ws(" ", "path", F.col("offset").cast("string")))
    uuid = F.concat_ws("-", *[F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    named = records.select(
        "*",
        F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("record_id"),
        F.sha2("payload", 256).alias("digest"),
        order.alias("turn"),
    )
    shared = (
        named.where((F.col("kind") == "response") & (F.octet_length("payload") >= LEAST_SHARED))
        .groupBy(F.col("digest").alias("_digest"))
        .agg(F.min(F.struct("turn", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("_digest", F.col("first.record_id").alias("first"))
    )
    again = (F.col("kind") == "response") & (F.col("first") != F.col("record_id"))
    return (
        named.join(shared, F.col("digest") == F.col("_digest"), "left")
        .withColumn("type", F.when(again, "revisit").otherwise(F.col("kind")))
        .withColumn("refers_to", F.when(again, F.col("first")))
        .drop("_digest", "first", "turn", "kind")
    )


def write_warc(records: DataFrame, folder: str) -> None:
    """Write records as gzipped WARC files of bounded size."""
    date = F.rpad(F.regexp_replace("date", r"\D", ""), 14, "0")
    iso = F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(F.col("type") == "revisit", F.col("head")).otherwise(F.concat("head", "payload"))
    mime = F.when(F.octet_length("head") > 0, F.lit("application/http; msgtype=response")).otherwise(F.col("mime"))
    fields = {
        "WARC-Type": F.col("type"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": iso,
        "WARC-Target-URI": F.when(F.col("type") != "warcinfo", F.col("url")),
        "WARC-Filename": F.when(F.col("type") == "warcinfo", F.regexp_replace("url", "^filedesc:/*", "")),
        "WARC-IP-Address": F.when(F.col("type") != "warcinfo", F.col("ip")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.col("digest")),
        "WARC-Payload-Length": F.octet_length("payload").cast("string"),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Profile": F.when(F.col("type") == "revisit", F.lit(IDENTICAL)),
        "Content-Type": mime,
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = F.concat_ws("\r\n", F.lit("WARC/1.0"), *[F.concat(F.lit(f"{k}: "), v) for k, v in fields.items()])
    size = records.select(F.avg(F.octet_length("payload") + F.octet_length("head"))).first()[0] or 0
    (
        records.select(F.concat(lines, F.lit(RECORD_END), block.cast("string")).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, int(FILE_BYTES / (size + 600))))
        .text(folder)
    )


def parse_warc(content: bytes) -> Iterator[dict]:
    """The records of one WARC file, read one after the other."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content))) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            return
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        head, payload = _split_http(file.read(int(fields.get("content-length", 0))))
        whole = fields.get("warc-type") != "revisit"
        yield {
            "type": fields.get("warc-type"),
            "record_id": fields.get("warc-record-id"),
            "url": fields.get("warc-target-uri"),
            "date": fields.get("warc-date"),
            "refers_to": fields.get("warc-refers-to"),
            "head": head,
            "payload_bytes": len(payload) if whole else int(fields.get("warc-payload-length", 0)),
            "payload_digest": hashlib.sha256(payload).hexdigest() if whole else fields.get("warc-payload-digest", "").removeprefix("sha256:"),
            "payload": payload if whole else None,
        }


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the WARC files in ``folder``; a revisit's length and digest are those of the payload it repeats."""
    kept = ["type", "record_id", "url", "date", "refers_to", "head", "payload_bytes", "payload_digest"] + ["payload"] * with_payload

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                if rows := [{k: r[k] for k in kept} for r in parse_warc(content)]:
                    yield pd.DataFrame(rows)

    schema = "type string, record_id string, url string, date string, refers_to string, head binary, payload_bytes long, payload_digest string"
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("content").mapInPandas(parse, schema + ", payload binary" * with_payload)


def convert_arc(files: DataFrame, folder: str, order: Column) -> None:
    """Convert ARC files given as ``(path, content)`` to WARC files in ``folder``."""
    write_warc(to_warc(arc_records(files), order), folder)
