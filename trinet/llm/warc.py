"""Write web pages to WARC archives and read records back, segmented ones included.

A record longer than a segment is written as a first segment and continuation
records.  Reading groups the continuations by the record they belong to,
orders them by segment number, checks the total length, and takes the payload
out of the chunked transfer framing.
"""

from __future__ import annotations

import io
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trinet.llm.batches import row_slices

# Payloads from this size on are stored once; equal ones refer to the stored one.
REVISIT_BYTES = 1000
CHUNK_CHARS = 8192
SEGMENT_CHARS = 32768
RECORDS_PER_FILE = 20_000
CRLF = "\r\n"

_RECORDS = (
    "record_id string, warc_type string, target_uri string, refers_to string, payload_digest string, "
    "segment int, origin_id string, total_length bigint, block binary"
)
_PAYLOADS = (
    "record_id string, warc_type string, target_uri string, refers_to string, payload_digest string, "
    "content_length bigint, payload binary, complete boolean"
)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(CRLF)), F.lit(""))


def _pieces(text: Column, chars: int) -> Column:
    """A text cut into an array of pieces of ``chars`` characters; the empty text has none."""
    count = F.ceil(F.char_length(text) / chars).cast("int")
    return F.transform(
        F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>")),
        lambda i: F.substring(text, i * chars + 1, F.lit(chars)),
    )


def write_warc(pages: DataFrame, folder: str, date: str = "2026-11-01T00:00:00Z",
               segment_chars: int = SEGMENT_CHARS) -> None:
    """Write one record for each row of ``pages`` (page_id, url, html) to gzipped WARC files.

    The payload is the html in UTF-8, null as empty.  Of the records with equal
    payloads of at least 1000 bytes, that with the largest page_id is a response
    and the others revisit it; rows that share this page_id are all responses,
    and a null page_id counts as the smallest.  A record's id is
    ``<urn:page:PAGE_ID#ROW>``; revisits refer to ``<urn:page:PAGE_ID>``.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "digest": F.sha1("payload"), "length": F.octet_length("payload"),
    })
    stored = (
        rows.where(F.col("length") >= REVISIT_BYTES).groupBy("digest")
        .agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    )
    chunks = F.transform(
        _pieces(F.col("payload"), CHUNK_CHARS),
        lambda part: F.concat(F.lower(F.hex(F.octet_length(part))), F.lit(CRLF), part, F.lit(CRLF)),
    )
    http = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"
    block = F.when(
        F.col("revisit"), F.concat(F.lit(f"{http}Content-Length: "), F.col("length"), F.lit(CRLF * 2))
    ).otherwise(F.concat(
        F.lit(f"{http}Transfer-Encoding: chunked{CRLF * 2}"), F.array_join(chunks, ""), F.lit(f"0{CRLF * 2}")
    ))
    name = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("#"), "row")
    records = (
        rows.withColumn("row", F.monotonically_increasing_id())
        .join(stored, "digest", "left")
        .withColumn("revisit", F.col("stored_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored_id")))
        .withColumn("block", block)
        .select("*", F.octet_length("block").alias("total"), F.posexplode(_pieces(F.col("block"), segment_chars)))
        .withColumn("segments", F.ceil(F.char_length("block") / segment_chars))
    )
    first, last, cut = F.col("pos") == 0, F.col("pos") == F.col("segments") - 1, F.col("segments") > 1
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.concat(name, F.when(first, ">").otherwise(F.concat(F.lit("/"), "pos", F.lit(">"))))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", address),
        _field("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        _field("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), "stored_id", F.lit(">")))),
        _field("WARC-Segment-Number", F.when(cut, F.col("pos") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, F.concat(name, F.lit(">")))),
        _field("WARC-Segment-Total-Length", F.when(cut & last, F.col("total"))),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("col")),
    )
    (
        records.select(F.concat(header, F.lit(CRLF), "col").alias("record"))
        .write.option("lineSep", CRLF * 2).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)
    )


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {name.decode("latin-1").lower().strip(): value.decode("utf-8", "replace").strip() for name, _, value in pairs}


def _inflated(content: bytes) -> Iterator[bytes]:
    """The bytes of a file in parts; a gzipped file may have many members."""
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        data = member.decompress(content, 1 << 20)
        while data or not member.eof:
            yield data
            data = member.decompress(member.unconsumed_tail, 1 << 20)
            if not data and not member.unconsumed_tail and not member.eof:
                return  # a file that was cut short
        content = member.unused_data


class _Parts(io.RawIOBase):
    """A stream over the parts of a file."""

    def __init__(self, parts: Iterator[bytes]):
        self.parts, self.rest = parts, b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self.rest:
            part = next(self.parts, None)
            if part is None:
                return 0
            self.rest = part
        n = min(len(buffer), len(self.rest))
        buffer[:n], self.rest = self.rest[:n], self.rest[n:]
        return n


def parse_warc(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file, as rows of :func:`read_records`; a record cut short is left out."""
    stream = io.BufferedReader(_Parts(_inflated(content)), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        lines = []
        while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
            lines.append(line.rstrip(b"\r\n"))
        head = _headers(b"\r\n".join(lines))
        size = int(head.get("content-length", 0))
        block = stream.read(size)
        if len(block) == size:
            number, total = head.get("warc-segment-number"), head.get("warc-segment-total-length")
            yield (
                head.get("warc-record-id"), head.get("warc-type"), head.get("warc-target-uri"),
                head.get("warc-refers-to"), head.get("warc-payload-digest"), int(number) if number else None,
                head.get("warc-segment-origin-id") or head.get("warc-record-id"), int(total) if total else None, block,
            )


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``size`` bytes, counted in the rows' binary values."""
    held, held_bytes = [], 0
    for row in rows:
        held.append(row)
        held_bytes += sum(len(x) for x in row if isinstance(x, bytes))
        if held_bytes >= size or len(held) >= 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, held_bytes = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files of a folder, segments still apart."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for content in b.column(0) for row in parse_warc(content.as_py()))
        yield from _in_batches(rows, _arrow(_RECORDS), 4 << 20)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, _RECORDS)


def dechunk(body: bytes) -> bytes | None:
    """The data of a chunked transfer body; null if it breaks off or is malformed."""
    parts, at = [], 0
    while m := re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n").match(body, at):
        size, start = int(m[1], 16), m.end()
        if size == 0:
            return b"".join(parts)
        if body[start + size : start + size + 2] != b"\r\n":
            return None
        parts.append(body[start : start + size])
        at = start + size + 2
    return None


def _payload(first: dict, blocks: list[bytes], complete: bool) -> tuple:
    head, _, body = b"".join(blocks).partition(b"\r\n\r\n")
    http = _headers(head)
    if complete and "chunked" in http.get("transfer-encoding", "").lower():
        body = dechunk(body)
    if first["warc_type"] == "revisit" or not complete:
        body = None
    length = http.get("content-length")
    names = ("record_id", "warc_type", "target_uri", "refers_to", "payload_digest")
    return (*(first[n] for n in names), int(length) if length else None, body,
            complete and (body is not None or first["warc_type"] == "revisit"))


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each record; they come one after the other, in order."""

    def payloads() -> Iterator[tuple]:
        held: list[dict] = []

        def joined() -> tuple:
            numbers = [r["segment"] or 1 for r in held]
            total = held[-1]["total_length"]
            size = sum(len(r["block"]) for r in held)
            whole = numbers == [*range(1, len(held) + 1)] and size == (total if held[0]["segment"] else size)
            return _payload(held[0], [r["block"] for r in held], whole)

        for batch in batches:
            for rows in row_slices(batch, "block"):
                for row in rows.to_pylist():
                    if held and (row["segment"] is None or row["origin_id"] != held[0]["origin_id"]):
                        yield joined()
                        held = []
                    held.append(row)
        if held:
            yield joined()

    yield from _in_batches(payloads(), _arrow(_PAYLOADS), 4 << 20)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every whole record of the WARC files of a folder, with its decoded HTTP payload.

    ``complete`` is false, and the payload null, where segments are missing, their
    total length is wrong, or the chunked framing breaks off.  Revisits have no
    payload; ``content_length`` is what their HTTP header states.
    """
    records = read_records(spark, folder)
    segments = (
        records.where("segment IS NOT NULL").repartition("origin_id").sortWithinPartitions("origin_id", "segment")
    )
    whole = records.where("segment IS NULL")
    return whole.mapInArrow(_reassemble, _PAYLOADS).unionByName(segments.mapInArrow(_reassemble, _PAYLOADS))
