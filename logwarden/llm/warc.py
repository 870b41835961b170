"""Web archives: pages written as WARC records, and archives read back.

Spark's text source and sink do the reading and writing, with the end of a
record as line separator, so archives can be in any store, are committed as a
whole and are split between tasks. Long records are written in segments.
Reading puts segments together by the record they continue, checks the whole
length and takes off HTTP's chunked framing.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.storage import small_batches

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
# Bytes of a record's block in one segment, and of payload in one HTTP chunk.
SEGMENT, CHUNK = 1 << 20, 1 << 15
# Equal payloads of so many bytes are stored once.
REVISIT = 100


def chunked(payload: bytes) -> bytes:
    """HTTP's chunked framing. A chunk also ends inside any text that looks
    like the beginning of a record, so none is in the result, also not with the
    line end that follows a chunk."""
    parts, start, version = [], 0, VERSION.rstrip()
    while start < len(payload):
        stop = min(len(payload), start + CHUNK)
        mark = payload.find(version, start, stop + len(version))
        if mark >= 0:
            stop = min(stop, mark + 4)
        parts += [b"%x\r\n" % (stop - start), payload[start:stop], b"\r\n"]
        start = stop
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> tuple[bytes, bool]:
    """The payload, and whether the framing was whole."""
    parts, at = [], 0
    while (stop := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:stop].split(b";")[0], 16)
        except ValueError:
            break
        if not size:
            return b"".join(parts), True
        parts.append(body[stop + 2:stop + 2 + size])
        at = stop + 4 + size
    return b"".join(parts), False


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}\r\n".encode() for k, v in fields.items() if v is not None]
    return b"".join([VERSION, *lines, b"Content-Length: %d\r\n\r\n" % len(block), block])


def write_warc(pages: DataFrame, path: str, segment: int = SEGMENT) -> None:
    """Write each page (page_id, url, html) to gzipped archives in a new folder.

    Of pages with equal HTML of at least 100 bytes, that with the smallest id is
    a response record and the others are revisit records that refer to it.
    Null HTML is an empty payload. Rows equal in id and HTML are one record.
    """
    small_batches(pages.sparkSession)
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page, url, payload, digest, origin in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "first")), strict=True):
                page, url, digest, origin = page.as_py(), url.as_py(), digest.as_py(), origin.as_py()
                name = f"<urn:page:{page}:{digest}>"
                url = url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
                shared = {"WARC_Date": date, "WARC_Target_URI": url}
                if origin is not None and origin != page:
                    out = [_record(b"", WARC_Type="revisit", WARC_Record_ID=name, **shared, WARC_Payload_Digest=f"sha256:{digest}",
                                   WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                                   WARC_Refers_To=f"<urn:page:{origin}:{digest}>")]
                else:
                    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload.as_py())
                    parts = [block[a:a + segment] for a in range(0, len(block), segment)]
                    out = [_record(parts[0], WARC_Type="response", WARC_Record_ID=name, **shared, WARC_Payload_Digest=f"sha256:{digest}",
                                   Content_Type="application/http; msgtype=response", WARC_Segment_Number=1 if len(parts) > 1 else None)]
                    out += [_record(part, WARC_Type="continuation", WARC_Record_ID=f"{name[:-1]}:{k}>", **shared, WARC_Segment_Origin_ID=name,
                                    WARC_Segment_Number=k, WARC_Segment_Total_Length=len(block) if k == len(parts) else None)
                            for k, part in enumerate(parts[1:], 2)]
                yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    (rows.join(first, "digest", "left").mapInArrow(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").text(path))


_FIELDS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Target-URI": "uri", "WARC-Refers-To": "refers_to",
           "WARC-Payload-Digest": "digest"}


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of archives: record_id, type, uri, refers_to, digest (as
    written), payload, and whole: false if a segment is missing, the length is
    not what the record says, or the framing breaks off."""
    small_batches(spark)
    names = list(_FIELDS.values())

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.column(0).to_pylist():
                head, _, block = record.removeprefix(VERSION).partition(END)
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n"))}
                size = int(fields.get("content-length", 0))
                own = [fields.get(name.lower()) for name in _FIELDS]
                rows.append([fields.get("warc-segment-origin-id", own[1]), int(fields.get("warc-segment-number", 1)),
                             int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                             "warc-segment-number" in fields, len(block) >= size, block[:size], *own])
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.bool_(), pa.binary(), *[pa.string()] * 5]
            columns = list(zip(*rows, strict=True)) or [()] * 11
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  ["origin", "number", "total", "segmented", "full", "block", *names])

    lines = spark.read.option("lineSep", (END + VERSION).decode()).text(path).select(F.col("value").cast("binary"))
    segments = lines.mapInArrow(parsed, "origin string, number int, total long, segmented boolean, full boolean, block binary, "
                                + ", ".join(f"{n} string" for n in names))
    records = segments.groupBy("origin").agg(
        *(F.min_by(n, "number").alias(n) for n in names), F.max("total").alias("total"), F.max("segmented").alias("segmented"),
        F.min("full").alias("full"), F.collect_list(F.struct("number", "block")).alias("parts"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, whole = [], []
            for total, segmented, full, parts in zip(*(batch.column(c).to_pylist() for c in ("total", "segmented", "full", "parts")), strict=True):
                parts = {p["number"]: p["block"] for p in parts}
                block = b"".join(parts[k] for k in sorted(parts))
                head, _, body = block.partition(END)
                if b"transfer-encoding: chunked" in head.lower():
                    body, framed = unchunked(body)
                else:
                    framed = True
                payloads.append(body)
                whole.append(full and framed and (not segmented or total == len(block)))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(payloads, pa.binary()), pa.array(whole, pa.bool_())],
                                             [*names, "payload", "whole"])

    return records.mapInArrow(joined, ", ".join(f"{n} string" for n in names) + ", payload binary, whole boolean")
