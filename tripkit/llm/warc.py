"""Web pages in WARC archives: writing them, and reading them back whole.

Archives are plain WARC/1.1 files. Responses carry an HTTP message whose body
is in chunked transfer framing; a long message is cut into a first segment and
continuation records. A payload that several pages share is stored once, and
the other pages refer to it as revisits.

Spark's text source reads the files: the version line that opens each record
serves as the separator, so that even one large archive is split among tasks.
The writer keeps that line from appearing inside a record by ending a chunk in
the middle of it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.operators.zones import checked_broadcast
from tripkit.session import materialize

VERSION = "WARC/1.1\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 64 << 10
SEGMENT_BYTES = 1 << 20
HEAD_FIELDS = [(name, pa.string()) for name in ("record", "record_type", "url", "refers_to", "payload_digest")]
SEGMENT_FIELDS = [("number", pa.int32()), ("length", pa.int64()), ("content", pa.binary()), ("total", pa.int64())]
WHOLE = pa.schema([*HEAD_FIELDS, ("copies", pa.int32()), ("segments", pa.list_(pa.struct(SEGMENT_FIELDS)))])
LOOSE = pa.schema([*HEAD_FIELDS, ("origin", pa.string()), *SEGMENT_FIELDS])
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing, without the version line in any chunk."""
    mark, half = VERSION.encode(), len(VERSION) // 2
    out, start = [], 0
    while start < len(payload):
        stop = min(len(payload), start + CHUNK_BYTES)
        found = payload.find(mark, start, stop)
        stop = found + half if found >= 0 else stop
        out += [b"%x\r\n" % (stop - start), payload[start:stop], b"\r\n"]
        start = stop
    return b"".join([*out, b"0\r\n\r\n"])


def _unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body; None if the framing is broken."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2


def _header(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in {**fields, "Content-Length": len(block)}.items() if value is not None]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page, without their version lines and final blank lines."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{page['record']}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join(f"%{b:02X}" if b <= 32 or b >= 127 else chr(b) for b in (page["url"] or "").encode()) or None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["sha1"])).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers"] is not None:
        yield _header({**fields, "WARC-Type": "revisit", "WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{page['refers']}>"}, b"")
        return
    block = HTTP_HEAD + _chunked((page["html"] or "").encode())
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(parts) == 1:
        yield _header(fields, block) + block
        return
    for number, part in enumerate(parts, 1):
        own = {**fields, "WARC-Segment-Number": number}
        if number > 1:
            own = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<{page['record']}:{number}>",
                "WARC-Date": date,
                "WARC-Segment-Number": number,
                "WARC-Segment-Origin-ID": f"<{page['record']}>",
                "WARC-Segment-Total-Length": len(block) if number == len(parts) else None,
            }
        yield _header(own, part) + part


def write_archives(
    pages: DataFrame,
    path: str,
    least_bytes: int = 0,
    date: str = "2024-01-01T00:00:00Z",
    segment_bytes: int = SEGMENT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per page to new WARC files in ``path``; null html is an empty payload.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the smallest id is stored as a response and the others as revisits of
    it. A null id counts as the largest. Rows that repeat the smallest id are
    all responses.
    """
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    # Rows of equal content may share a record id; all others differ.
    record = F.concat(F.lit("urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.lower(F.hex(F.xxhash64("id", "url", "sha1"))))
    rows = rows.withColumn("record", record)
    order = F.struct(F.col("id").isNull().alias("last"), "id", "record")
    shared = rows.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.count("*").alias("n"), F.min(order).alias("first"))
    shared = materialize(shared.where("n > 1").select("sha1", "first"), "payloads")
    joined = rows.join(checked_broadcast(shared), "sha1", "left")
    refers = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first.id")), F.col("first.record"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                pages = batch.slice(start, 500).to_pylist()
                lines = [VERSION.encode() + r for page in pages for r in _records(page, date, segment_bytes)]
                yield pa.record_batch({"value": pa.array(lines, pa.binary())})

    # A revisit needs no html.
    needed = joined.select("record", "url", "sha1", refers.alias("refers"), "html").withColumn("html", F.when(F.col("refers").isNull(), F.col("html")))
    needed.mapInArrow(written, "value binary").select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").text(path)


def _field(name: str) -> Column:
    """A named field of the record's head, without angle brackets; null if absent."""
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*<?([^\r\n>]*)", 1)
    return F.when(found != "", found)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[list[dict], bool]]]:
    """Records of a task as runs of segments that follow each other, and whether a run is a whole record.

    Archives hold a record's segments in a row, so only those that are divided
    among tasks, or out of order, are left for a shuffle to group.
    """
    run: list[dict] = []
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["number"] is None:
                if row["record_type"] in ("response", "revisit"):
                    found.append(([row], True))
                continue
            if run and (row["number"] != len(run) + 1 or row["origin"] != run[0]["record"]):
                found.append((run, False))
                run = []
            run.append(row)
            if run[0]["number"] != 1 or row["total"] is not None:
                found.append((run, run[0]["number"] == 1 and row["total"] == sum(r["length"] or 0 for r in run)))
                run = []
        yield found
    yield [(run, False)] if run else []


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files in ``path``, put together from their segments.

    Returns ``record``, ``record_type``, ``url``, ``refers_to``, ``payload``
    (binary; null for revisits), ``payload_digest`` (base32 SHA-1 as stated)
    and ``complete``: all segments are there, their lengths add up to the
    stated total, the framing is whole and the digest fits. Records other than
    responses and revisits are left out.
    """
    values = spark.read.option("lineSep", VERSION).text(path).where(F.length("value") > 0)
    parts = values.withColumn("head", F.substring("value", F.lit(1), F.instr("value", "\r\n\r\n")))
    # Only the block goes on, without the head; the head ends with the first half of the blank line.
    length = F.coalesce(_field("Content-Length").try_cast("int"), F.lit(0))
    content = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 4, length)
    fields = parts.select(
        _field("WARC-Record-ID").alias("record"),
        _field("WARC-Type").alias("record_type"),
        _field("WARC-Target-URI").alias("url"),
        _field("WARC-Refers-To").alias("refers_to"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("payload_digest"),
        _field("WARC-Segment-Origin-ID").alias("origin"),
        _field("WARC-Segment-Number").try_cast("int").alias("number"),
        _field("Content-Length").try_cast("long").alias("length"),
        content.alias("content"),
        _field("WARC-Segment-Total-Length").try_cast("long").alias("total"),
    )
    names = ["record", "record_type", "url", "refers_to", "payload_digest"]
    segment = F.struct("number", "length", "content", "total")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            rows = [{**{n: run[0][n] for n in names}, "copies": 1, "segments": run} for run, complete in runs if complete]
            yield pa.RecordBatch.from_pylist(rows, WHOLE)

    def loose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for runs in _runs(batches):
            yield pa.RecordBatch.from_pylist([row for run, complete in runs if not complete for row in run], LOOSE)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, complete = [], []
            for segments, kind, digest in zip(*(batch.column(c) for c in ("segments", "record_type", "payload_digest"))):
                parts = [s.as_py() for s in segments]
                blocks = [p["content"] for p in parts]
                right = all(len(b) == p["length"] for b, p in zip(blocks, parts))
                if parts[0]["number"] is not None:
                    right &= [p["number"] for p in parts] == list(range(1, len(parts) + 1)) and parts[-1]["total"] == sum(map(len, blocks))
                if kind.as_py() == "revisit":
                    payloads.append(None)
                    complete.append(right)
                    continue
                head, _, body = b"".join(blocks).partition(b"\r\n\r\n")
                payload = _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
                payloads.append(payload)
                fits = payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest.as_py()
                complete.append(right and fits)
            kept = batch.select([*names, "copies"])
            yield pa.record_batch([*kept.columns, pa.array(payloads, pa.binary()), pa.array(complete, pa.bool_())], names=[*kept.schema.names, "payload", "complete"])

    schema = ", ".join(f"{name} string" for name in names) + ", copies int, payload binary, complete boolean"
    # Segments of repeated rows are equal, so one set serves all copies.
    scattered = fields.where("number is not null").mapInArrow(loose, fields.schema)
    grouped = scattered.groupBy(F.coalesce("origin", "record").alias("record")).agg(
        *[F.max(F.when(F.col("number") == 1, F.col(name))).alias(name) for name in names[1:]],
        F.count_if(F.col("number") == 1).cast("int").alias("copies"),
        F.array_sort(F.collect_set(segment)).alias("segments"),
    )
    gathered = grouped.where("record_type is not null").mapInArrow(decoded, schema)
    found = fields.mapInArrow(lambda batches: decoded(whole(batches)), schema).unionByName(gathered)
    return found.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")


def page_records(spark: SparkSession, path: str, id_type: str = "bigint") -> DataFrame:
    """What the archives of ``write_archives`` hold for each page.

    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to``, the page whose response a revisit repeats. A revisit's
    length is that of the response.
    """
    read = read_archives(spark, path)
    found = materialize(read.withColumn("payload_bytes", F.octet_length("payload").cast("long")).drop("payload", "url"), "records")
    page = lambda column: F.regexp_extract(column, "^urn:page:(.*):[0-9a-f]+$", 1).try_cast(id_type)
    lengths = found.where("record_type = 'response'").select(F.col("record").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes")).distinct()
    return found.join(lengths, "refers_to", "left").select(
        page("record").alias("page_id"),
        F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "complete",
    )
