"""Write web pages as WARC 1.1 archives and read them back, through Spark's readers and writers only.

A payload longer than a chunk becomes several records, as the format has it: a first segment and
numbered continuations. Both ways, payloads pass as rows of (record, segment number, bytes), and a
digest runs along, so no task holds more than a segment of a payload beside the page it came from.
Payloads of at least `least_bytes` that equal an earlier page's are stored once; the others refer to it.

Null pages count as empty. Pages that share the smallest page_id of equal payloads are all stored.
Pages without an id come after all others and refer to no page if none with an id has their payload.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from salesboard.llm.components import cut

CHUNK = 1 << 20
VERSION = b"WARC/1.1\r\n"
BREAK = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _segments(payload: bytes, chunk: int) -> Iterator[bytes]:
    """Cut a payload so that no segment, after the header's end, looks like the start of a record,
    and each is text of its own. A chunk has 4 bytes at least."""
    view, at = memoryview(payload), 0
    while True:
        part = bytes(view[at : at + chunk])
        while at + len(part) < len(payload) and payload[at + len(part)] & 0xC0 == 0x80:
            part = part[:-1]  # not within a character
        found = (BREAK + part + BREAK).find(BREAK + VERSION)  # as it stands between its header and the next
        if found >= 0:
            part = part[: found + 4]  # after "WARC"
        yield part
        at += len(part)
        if at >= len(payload):
            return


def _header(fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None)
    return VERSION + "\r\n".join(lines).encode("utf-8", "replace") + BREAK


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, chunk: int = CHUNK) -> None:
    """Write pages (page_id, url, html) as archives into a new folder."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    stored = rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    linked = rows.join(stored.where("n > 1 and first is not null").select("digest", "first"), "digest", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                page_id, url, digest, first, body = (batch.column(c)[i].as_py() for c in ("page_id", "url", "digest", "first", "payload"))
                revisit = first is not None and first != page_id
                origin, total = f"<urn:uuid:{uuid.uuid4()}>", len(body)
                parts = [b""] if revisit else _segments(body, chunk)
                at = 0
                for number, part in enumerate(parts, 1):
                    at += len(part)
                    block = HTTP_HEAD + part if number == 1 else part
                    split = not revisit and (number > 1 or at < total)
                    fields = {
                        "WARC-Type": "continuation" if number > 1 else "revisit" if revisit else "response",
                        "WARC-Record-ID": origin if number == 1 else f"<urn:uuid:{uuid.uuid4()}>",
                        "WARC-Date": "1970-01-01T00:00:00Z",  # the tables hold no time of capture
                        "WARC-Target-URI": url,
                        "WARC-Payload-Digest": f"sha256:{digest}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "WARC-Segment-Number": number if split else None,
                        "WARC-Segment-Origin-ID": origin if number > 1 else None,
                        "WARC-Segment-Total-Length": len(HTTP_HEAD) + total if number > 1 and at >= total else None,
                        "Page-ID": page_id,
                        "Refers-To-Page-ID": first if revisit else None,
                        "Content-Type": "application/http; msgtype=response" if number == 1 else None,
                        "Content-Length": len(block),
                    }
                    yield pa.RecordBatch.from_arrays([pa.array([_header(fields) + block], pa.binary())], ["record"])

    linked.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value")).write.option("lineSep", BREAK.decode()).option("compression", "gzip").text(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """(record, segment, page_id, url, type, refers_to, digest, payload) for every record of the archives."""
    raw = spark.read.option("lineSep", (BREAK + VERSION).decode()).text(folder).select(F.col("value").cast("binary").alias("value"))
    names = ("record", "segment", "page_id", "url", "type", "refers_to", "digest", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("value"):
                head, _, block = value.as_buffer().to_pybytes().removeprefix(VERSION).partition(BREAK)
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n") if ": " in line)
                block = block[: int(fields["Content-Length"])]
                number = int(fields.get("WARC-Segment-Number", 0))
                whole = lambda name: int(fields[name]) if name in fields else None
                rows.append(
                    (
                        fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]),
                        number,
                        whole("Page-ID"),
                        fields.get("WARC-Target-URI"),
                        fields["WARC-Type"],
                        whole("Refers-To-Page-ID"),
                        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        block if number > 1 else block.partition(BREAK)[2],
                    )
                )
            kinds = (pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 8, kinds)], list(names))

    return raw.mapInArrow(run, "record string, segment int, page_id long, url string, type string, refers_to long, digest string, payload binary")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, type, refers_to, payload_bytes, payload_digest) for every page of the archives.

    Length and digest come from the stored bytes; a page that refers to another has that one's.
    """
    segments = read_segments(spark, folder)
    single = F.col("segment") == 0  # has its digest at once; only segmented payloads travel
    lean = segments.select(
        "record", "segment", "page_id", "url", "type", "refers_to",
        F.when(single, F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(F.col("type") == "revisit", F.col("digest")).when(single, F.sha2("payload", 256)).alias("payload_digest"),
        F.when(~single, F.col("payload")).alias("payload"),
    )
    names = ("page_id", "url", "type", "refers_to", "payload_bytes", "payload_digest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest, size = None, None, 0
        close = lambda: pa.RecordBatch.from_pylist([current | {"payload_bytes": size, "payload_digest": digest.hexdigest()}], schema)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        for batch in batches:
            whole = batch.filter(pc.equal(batch.column("segment"), 0))
            yield pa.RecordBatch.from_arrays([whole.column(c).cast(schema.field(c).type) for c in names], list(names))
            parts = batch.filter(pc.greater(batch.column("segment"), 0))
            for i in range(parts.num_rows):
                if parts.column("segment")[i].as_py() == 1:
                    if current:
                        yield close()
                    current, digest, size = {c: parts.column(c)[i].as_py() for c in names[:4]}, hashlib.sha256(), 0
                piece = parts.column("payload")[i].as_buffer()
                digest.update(piece)
                size += len(piece)
        if current:
            yield close()

    placed = lean.repartition("record").sortWithinPartitions("record", "segment")
    records = placed.mapInArrow(run, "page_id long, url string, type string, refers_to long, payload_bytes long, payload_digest string")
    records = cut(records)
    # An id that repeats with several payloads is told apart by the digest in the referring record.
    stored = records.where("type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("stored_bytes")).distinct()
    return (
        records.join(stored, ["refers_to", "payload_digest"], "left")
        .withColumn("payload_bytes", F.when(F.col("type") == "revisit", F.col("stored_bytes")).otherwise(F.col("payload_bytes")))
        .select(*names)
    )
