"""Build, read and write WARC 1.1 records as rows of ``head`` and ``payload``.

``head`` holds every byte before the payload: the WARC header and, if the record contains an HTTP
message, the HTTP header. A serialized record is the head, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentmill.operators.skew import join_lookup
from rentmill.workspace import materialize

RECORD_END = "\r\n\r\n"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# The profile that the WARC 1.1 standard defines for a revisit with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = pa.schema({"head": pa.binary(), "payload": pa.binary()})
_BATCH_BYTES = 8 << 20


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 100, date: Column | None = None
) -> DataFrame:
    """Build a WARC record for each row of ``page_id``, ``url`` and ``html``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id becomes a response, and the others become revisits that reference it and have no
    payload. Duplicates of a response's row are also responses. A page with a null id is never
    referenced. A null html is treated as empty, and a null url as ``about:blank``. ``date`` is the
    capture time as a WARC date string.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    date = (
        F.lit(UNKNOWN_DATE) if date is None else F.coalesce(date, F.lit(UNKNOWN_DATE))
    )
    df = pages.select(
        *("page_id", _sanitize_url(F.col("url")).alias("uri"), date.alias("date")),
        *(payload.alias("payload"), F.sha2(payload, 256).alias("digest")),
    )
    by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    first_page = F.min(
        F.when(F.isnotnull("page_id"), F.struct("page_id", "uri", "date"))
    )
    duplicates = by_digest.agg(
        first_page.alias("first"), F.count("*").alias("copies")
    ).filter("copies > 1")
    df = join_lookup(df, duplicates.drop("copies"), ["digest"], "left")

    is_revisit = F.expr("first IS NOT NULL AND NOT first.page_id <=> page_id")
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    warc_header = _build_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _build_record_id(F.col("page_id")),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.col("uri"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
            "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
            "WARC-Refers-To": F.when(
                is_revisit, _build_record_id(F.col("first.page_id"))
            ),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
            "WARC-Refers-To-Date": F.when(is_revisit, F.col("first.date")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.length(http_header) + F.length(body),
        },
    )
    return df.select(
        F.concat(warc_header, http_header).alias("head"), body.alias("payload")
    )


def summarise_page_records(records: DataFrame) -> DataFrame:
    """Return a summary row for each page record from :func:`build_page_records`.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and url. Size and
    digest are computed from the payload; a revisit uses the payload of the response it references.
    """
    head = F.col("head")
    parsed = materialize(
        records.select(
            get_header_field(head, "WARC-Record-ID").alias("record_id"),
            get_header_field(head, "WARC-Type").alias("record_type"),
            get_header_field(head, "WARC-Refers-To").alias("original"),
            get_header_field(head, "WARC-Target-URI").alias("url"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = parsed.filter("original IS NULL")
    revisits = parsed.filter("original IS NOT NULL").drop(*payload_cols)
    originals = responses.select(
        F.col("record_id").alias("original"), *payload_cols
    ).distinct()
    referenced = originals.join(revisits.select("original").distinct(), "original")
    return responses.unionByName(
        join_lookup(revisits, referenced, ["original"], "left")
    ).select(
        *(_parse_page_id("record_id").alias("page_id"), *payload_cols, "record_type"),
        *(_parse_page_id("original").alias("refers_to"), "url"),
    )


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(F.make_valid_utf8(head.cast("string")), RECORD_END, 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_files(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records as gzip WARC files under a new ``path``. Each file is one gzip stream."""
    # Spark's text writer writes a string's bytes unchanged, even if they are not valid UTF-8.
    lines = records.select(F.concat("head", "payload").cast("string"))
    writer = lines.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=RECORD_END)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC records under ``path``. A task holds one file's raw bytes in memory."""
    return split_records(
        spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    )


def split_records(archives: DataFrame) -> DataFrame:
    """Split each row's plain or gzip ``content`` into records. Corrupt input fails the job."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            for content in batch["content"].drop_null():
                for record in _iter_records(content.as_py()):
                    buffer.append(record)
                    buffered_bytes += sum(map(len, record))
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), _RECORD_SCHEMA)

    return archives.select("content").mapInArrow(
        parse_batches, "head binary, payload binary"
    )


def _iter_records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    stream: BinaryIO = io.BytesIO(content)
    if content.startswith(b"\x1f\x8b"):
        stream = gzip.open(stream)
    terminator = RECORD_END.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {header[:40]!r}")
        while not header.endswith(terminator) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(terminator)) != terminator:
            raise ValueError(
                f"a WARC record is cut short or has a wrong length: {header[:200]!r}"
            )
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        payload_start = (
            block.find(terminator) + len(terminator)
            if is_http and terminator in block
            else 0
        )
        yield header + block[:payload_start], block[payload_start:]


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header to bytes, omitting fields whose value is null."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    text = F.concat_ws("\r\n", F.lit(first_line), *lines)
    return F.concat(text, F.lit(RECORD_END)).cast("binary")


def _sanitize_url(url: Column) -> Column:
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))


def _build_record_id(page_id: Column) -> Column:
    """Build the record's URN, with a digest prefix to distinguish pages that share an id."""
    return F.format_string(
        "<urn:rentmill:page:%s:%s>", page_id, F.substring("digest", 1, 32)
    )


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, r"^<urn:rentmill:page:(-?\d+):", 1).try_cast(
        "long"
    )
