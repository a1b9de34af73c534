"""Web archives (WARC 1.1) written from stored pages, and captures assembled from archives.

A capture is a transaction of records: the request, the response (or a revisit that
refers to an earlier response with the same payload) and metadata.  The records name
each other through WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.storage import read
from feedlake.session import run_dir

#: Payloads of at least this many bytes are stored once and revisited by their copies.
REVISIT_BYTES = 0
#: Most pages in one archive file, which one task reads whole.
FILE_PAGES = 4000

_END = "\r\n\r\n"
_RECORD = (
    "record_id string, concurrent_to string, type string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, payload binary, fields map<string,string>"
)


def payload_digest(payload: Column) -> Column:
    """Bare base32 SHA-1 of a binary column: four base32 digits from every five hex digits."""
    hexed = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(hexed, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*parts)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str | Column, record_id: Column, headers: dict[str, Column], block: Column, content_type: str) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), kind, F.lit("\r\nWARC-Record-ID: "), record_id]
    for name, value in headers.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    lines += [F.lit(f"\r\nContent-Type: {content_type}\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit(_END), block]
    return F.concat(*lines)


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write request, response and metadata records of every page to gzip archives in a new folder.

    Reads `page_id`, `url` and `html`; the payload is the html in UTF-8, empty for null.
    Of pages with equal payloads of at least `revisit_bytes`, the one with the largest
    page_id holds the payload and the others are revisits of it.  Repeated rows are
    archived, and later assembled, as often as they occur.
    """
    text = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), r"\s+", "%20").alias("url"), text.alias("html"))
    pages = pages.withColumn("digest", payload_digest(F.encode("html", "UTF-8")))
    holder = pages.groupBy("digest").agg(F.max("page_id").alias("holder"))
    pages = pages.join(holder, "digest")
    uri = lambda kind, page: F.concat(F.lit(f"<urn:page:{kind}:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), "digest", F.lit(">"))
    revisit = (F.col("page_id") < F.col("holder")) & (F.octet_length("html") >= revisit_bytes)
    response = uri("response", F.col("page_id"))
    shared = {"WARC-Target-URI": F.col("url"), "WARC-Date": F.lit("1970-01-01T00:00:00Z")}
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + _END), F.when(revisit, "").otherwise(F.col("html")))
    answered = shared | {
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Refers-To": F.when(revisit, uri("response", F.col("holder"))),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    }
    asks = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1" + _END))
    linked = shared | {"WARC-Concurrent-To": response}
    about = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    records = F.array_join(F.array(
        _record("request", uri("request", F.col("page_id")), linked, asks, "application/http;msgtype=request"),
        _record(F.when(revisit, "revisit").otherwise("response"), response, answered, http, "application/http;msgtype=response"),
        _record("metadata", uri("metadata", F.col("page_id")), linked, about, "application/warc-fields"),
    ), _END)
    writer = pages.select(records.alias("value")).write.option("lineSep", _END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_PAGES).text(path)


_LENGTH = re.compile(rb"\r\nContent-Length: *(\d+)", re.IGNORECASE)


def _split(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an archive as header fields and block; a cut-off last record ends it."""
    at = 0
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        head = archive[at:end]
        length = _LENGTH.search(head)
        if not length:
            raise ValueError(f"no WARC record at byte {at}")
        start, stop = end + 4, end + 4 + int(length[1])
        lines = head.decode().lstrip("\r\n").split("\r\n")
        yield dict(x.split(": ", 1) for x in lines[1:] if ": " in x), archive[start:stop]
        at = stop + 4


def _inflate(content: bytes) -> bytes:
    out = []
    while content:
        member = zlib.decompressobj(31)
        out.append(member.decompress(content))
        content = member.unused_data
    return b"".join(out)


def _parse(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for fields, block in _split(_inflate(content.as_py())):
                    kind = fields.pop("WARC-Type", None)
                    payload = block.partition(b"\r\n\r\n")[2] if kind in ("response", "revisit") else block
                    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if kind == "revisit":
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    elif kind == "response" and fields.get("WARC-Payload-Digest", f"sha1:{digest}") != f"sha1:{digest}":
                        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
                    rows.append({
                        "record_id": fields.get("WARC-Record-ID"), "concurrent_to": fields.get("WARC-Concurrent-To"), "type": kind,
                        "refers_to": fields.get("WARC-Refers-To"), "target_uri": fields.get("WARC-Target-URI"), "date": fields.get("WARC-Date"),
                        "payload_digest": digest, "payload_bytes": None if kind == "revisit" else len(payload),
                        "payload": payload if kind != "revisit" and (with_payload or kind == "metadata") else None,
                        "fields": list(fields.items()),
                    })
                schema = schema or pa.schema([
                    *((n, pa.string()) for n in ("record_id", "concurrent_to", "type", "refers_to", "target_uri", "date", "payload_digest")),
                    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string())),
                ])
                for i in range(0, len(rows), 500):
                    yield pa.RecordBatch.from_pylist(rows[i : i + 500], schema)

    return run


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record of the gzip archives in a folder; response payloads are checked against their digests."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_parse(with_payload), _RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture into one nested row: response, request and metadata.

    `response` is the response or revisit record; a revisit takes its payload length and
    payload from the response it refers to (null if that one is missing).  A capture
    without a request or metadata record has null there.
    """
    whole = F.struct("record_id", "type", "refers_to", "target_uri", "date", "payload_digest", "payload_bytes", "payload", "fields")
    answers = records.where("type in ('response', 'revisit')").select("record_id", whole.alias("response"))
    part = lambda kind: records.where(F.col("type") == kind).select(F.col("concurrent_to").alias("record_id"), whole.alias(kind)).dropDuplicates(["record_id"])
    captures = answers.join(part("request"), "record_id", "left").join(part("metadata"), "record_id", "left")
    held = records.where("type = 'response'").select(F.col("record_id").alias("held_id"), F.col("payload_bytes").alias("held_bytes"), F.col("payload").alias("held")).dropDuplicates(["held_id"])
    captures = captures.join(held, F.col("response.refers_to") == F.col("held_id"), "left")
    filled = F.col("response").withField("payload_bytes", F.coalesce("response.payload_bytes", "held_bytes"))
    return captures.select("record_id", filled.withField("payload", F.coalesce("response.payload", "held")).alias("response"), "request", "metadata")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's capture holds."""
    path = f"{run_dir(spark, 'archives')}/warc"
    write_archives(read(spark, root, "pages"), path)
    captures = assemble_captures(read_records(spark, path, with_payload=False))
    page = lambda c: F.regexp_extract(c, r":(-?\d+):\w+>$", 1).cast("long")
    return captures.select(
        F.regexp_extract(F.decode("metadata.payload", "UTF-8"), r"page-id: (-?\d+)", 1).cast("long").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        page("response.refers_to").alias("refers_to"),
    )
