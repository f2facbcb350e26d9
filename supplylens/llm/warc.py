"""Conversion of legacy ARC web archives to WARC, and reading of both.

Archives are the unit of work: each is read by one task, record by record. Their records are
found by the lengths that the headers declare, never by searching for a separator, since a
page may contain anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplylens.llm.storage import stored

#: Fields of a record's header line, by the version that the archive's first record states.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "type", "length"],
    "2": ["url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"],
}
ROWS_PER_BATCH = 64
BATCH_BYTES = 8 << 20


@dataclass
class Capture:
    """One record of an ARC archive."""

    number: int
    fields: dict[str, str]
    block: bytes

    def http(self) -> tuple[bytes, bytes]:
        """(status line and headers with the empty line after them, payload)."""
        if self.block.startswith(b"HTTP/"):
            head, mark, payload = self.block.partition(b"\r\n\r\n")
            if mark:
                return head + mark, payload
        return b"", self.block

    def date(self) -> str:
        """The 14 digits of the date, in the form that WARC asks for."""
        return datetime.strptime(self.fields["date"].ljust(14, "0")[:14], "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")


def opened(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def arc_captures(content: bytes) -> Iterator[Capture]:
    """The records of an archive after its first, which states version and fields.

    A URL with spaces keeps them: the other fields are taken from the end of the line.
    """
    stream = opened(content)
    fields = ARC_FIELDS["1"]
    number = 0
    while line := stream.readline():
        line = line.rstrip(b"\r\n").decode("utf-8", "replace")
        if not line:
            continue
        first = line.startswith("filedesc:")
        if first:
            block = stream.read(int(line.rsplit(" ", 1)[1]))
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0].decode("ascii", "replace"), fields)
            continue
        values = line.rsplit(" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"not an ARC header: {line[:200]!r}")
        named = dict(zip(fields, values, strict=True))
        yield Capture(number, named, stream.read(int(named["length"])))
        number += 1


def record_id(archive: str, number: int) -> str:
    """The same identifier whenever the same record of an archive is converted."""
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{number}')}"


def warc_record(archive: str, capture: Capture, refers_to: str | None) -> bytes:
    """The record without its last byte, a newline, which the writer of the file adds."""
    head, payload = capture.http()
    kind = "revisit" if refers_to else "response" if head else "resource"
    block = head if refers_to else capture.block
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    header = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{record_id(archive, capture.number)}>",
        "WARC-Date": capture.date(),
        "WARC-Target-URI": capture.fields["url"],
        "WARC-IP-Address": capture.fields["ip"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response" if head else capture.fields["type"],
        "Payload-Length": str(len(payload)),
        "Content-Length": str(len(block)),
    }
    if refers_to:
        header["WARC-Refers-To"] = f"<{refers_to}>"
        header["WARC-Profile"] = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r"


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, revisit_from: int = 1000) -> None:
    """Write the records of all ARC archives under ``arc_path`` as gzipped WARC files.

    Of records with equal payloads of at least ``revisit_from`` bytes, the latest capture keeps
    the payload and the others become revisits that refer to it. Payloads are compared by
    digest and length; only the archives, as they are stored, and small rows about repeated
    payloads are shuffled. Records with a broken header stop the job. An empty folder of
    archives gives an empty folder. The files are new; ``warc_path`` must not exist.
    """
    archives = spark.read.format("binaryFile").load(arc_path).select("path", "content")

    def payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
                rows = []
                for capture in arc_captures(content.as_py()):
                    payload = capture.http()[1]
                    if len(payload) >= revisit_from:
                        rows.append((path, capture.number, capture.date(), hashlib.sha1(payload).hexdigest(), len(payload)))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["path", "number", "date", "digest", "size"])

    large = stored(archives.mapInArrow(payloads, "path string, number long, date string, digest string, size long"), "payloads")
    place = F.struct("date", "path", "number")
    latest = large.groupBy("digest", "size").agg(F.max(place).alias("latest"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        large.join(latest, ["digest", "size"])
        .where(place < F.col("latest"))
        .groupBy("path")
        .agg(F.collect_list(F.struct("number", F.col("latest.path").alias("to_path"), F.col("latest.number").alias("to_number"))).alias("revisits"))
    )

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, known in zip(batch["path"].to_pylist(), batch["content"], batch["revisits"].to_pylist(), strict=True):
                refers = {r["number"]: record_id(r["to_path"], r["to_number"]) for r in known or []}
                rows, size = [], 0
                for capture in arc_captures(content.as_py()):
                    rows.append(warc_record(path, capture, refers.get(capture.number)))
                    size += len(rows[-1])
                    if len(rows) == ROWS_PER_BATCH or size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["value"])

    (
        archives.join(revisits, "path", "left")
        .mapInArrow(records, "value binary")
        .select(F.col("value").cast("string"))
        .write.option("compression", "gzip")
        .option("lineSep", "\n")
        .text(warc_path)
    )


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of the records of a WARC file."""
    stream = opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        header = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            header[name] = value.strip()
        yield header, stream.read(int(header["Content-Length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the WARC files under ``path``.

    ``record_id``, ``record_type``, ``date``, ``url``, ``refers_to`` (null unless a revisit),
    ``payload_digest`` (hexadecimal SHA-1), ``payload_bytes`` (both of the full payload, also for
    revisits), ``http_header`` and ``payload`` (null for revisits). A payload that doesn't match
    its digest stops the job.
    """
    fields = ["record_id", "record_type", "date", "url", "refers_to", "payload_digest", "payload_bytes", "http_header", "payload"]
    kinds = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.binary()]

    def parsed(header: dict[str, str], block: bytes) -> tuple:
        http = header["Content-Type"].startswith("application/http")
        head, _, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:"))
        revisit = header["WARC-Type"] == "revisit"
        if not revisit and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"payload of {header['WARC-Record-ID']} doesn't match its digest")
        return (
            header["WARC-Record-ID"].strip("<>"),
            header["WARC-Type"],
            header["WARC-Date"],
            header["WARC-Target-URI"],
            header["WARC-Refers-To"].strip("<>") if revisit else None,
            digest.hex(),
            int(header["Payload-Length"]) if revisit else len(payload),
            head.decode("utf-8", "replace"),
            None if revisit else payload,
        )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0

                def made(rows: list[tuple]) -> pa.RecordBatch:
                    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], fields)

                for header, block in warc_records(content.as_py()):
                    rows.append(parsed(header, block))
                    size += len(block)
                    if len(rows) == ROWS_PER_BATCH or size > BATCH_BYTES:
                        yield made(rows)
                        rows, size = [], 0
                if rows:
                    yield made(rows)

    schema = ", ".join(f"{f} {'long' if k == pa.int64() else 'binary' if k == pa.binary() else 'string'}" for f, k in zip(fields, kinds, strict=True))
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)
