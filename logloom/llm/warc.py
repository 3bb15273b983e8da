"""Read and write WARC 1.1 archives, with each record compressed as a separate gzip member.

A record is a row with the `HEADERS` columns, `other_headers` (the remaining header lines), `http_head` (the status line
and headers of an HTTP message, including the terminating blank line) and `payload`.

I/O uses Spark's text source and sink, which pass bytes through without validation. Archives can therefore be stored on
any Hadoop file system and are streamed rather than loaded into memory, and task retries leave no duplicate files.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.folders import Folder

# Maps column names to WARC header fields. WARC-Page-ID is an extension field; the others are standard.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "WARC-Page-ID",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}
RECORDS_PER_ARCHIVE = 50_000

_RECORD = pa.schema(
    {
        **dict.fromkeys([*HEADERS, "other_headers"], pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_DERIVED_HEADERS = ("content-length", "warc-block-digest")
_BLANK_LINE = b"\r\n\r\n"
_CONTINUATION = re.compile(r"\r\n[ \t]+")
_BATCH_BYTES = 4 << 20
_GZIP_LEVEL = 3


class BrokenArchive(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


def record_id(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across task retries."""
    digest = F.sha1(F.to_json(F.array(*parts)))
    return F.regexp_replace(
        digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def sha1_digest(content: Column | str) -> Column:
    return F.concat(F.lit("sha1:"), F.sha1(content))


def build_response_records(pages_df: DataFrame, captured_at: datetime) -> DataFrame:
    """Build a response record for each row of `pages_df` (`page_id`, `url`, `html`; other columns are ignored).

    The payload is the full HTML in UTF-8, or empty if `html` is null. A null URL becomes `about:blank`, and spaces,
    tabs and line breaks in URLs are percent-encoded. A null `page_id` omits its header. Rows that are equal in all
    three columns share a record id.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    url = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    http_head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    records_df = pages_df.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    ).withColumns(
        {
            "record_type": F.lit("response"),
            "date": F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
            "payload_digest": sha1_digest("payload"),
            "content_type": F.lit("application/http; msgtype=response"),
            "http_head": F.format_string(http_head_template, F.length("payload")).cast(
                "binary"
            ),
        }
    )
    records_df = records_df.withColumn(
        "record_id",
        record_id(F.col("page_id").cast("string"), "url", "date", "payload_digest"),
    )
    missing_cols = {
        name: F.lit(None).cast("string")
        for name in _RECORD.names
        if name not in records_df.columns
    }
    return records_df.withColumns(missing_cols).select(_RECORD.names)


def write_archives(
    records: DataFrame, path: str, records_per_archive: int = RECORDS_PER_ARCHIVE
) -> None:
    """Write `*.warc.gz` files to a new folder and publish it atomically.

    Each record's Content-Length and WARC-Block-Digest are computed from the block being written.
    """
    block = F.concat(
        F.coalesce("http_head", F.lit(b"")), F.coalesce("payload", F.lit(b""))
    )
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        *(
            F.concat(F.lit(f"{field}: "), F.col(name).cast("string"))
            for name, field in HEADERS.items()
        ),
        "other_headers",
        F.concat(F.lit("WARC-Block-Digest: "), sha1_digest(block)),
        F.format_string("Content-Length: %d", F.length(block)),
    )
    record = F.concat(
        header.cast("binary"), F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE)
    )
    compressed_df = records.select(
        F.arrow_udf(_gzip_lines, "binary")(record).cast("string")
    )

    def write_files(folder: Folder) -> None:
        compressed_df.write.option("maxRecordsPerFile", records_per_archive).text(
            folder.path, "none", lineSep="\0"
        )
        for name in folder.names("part-"):
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.warc.gz")

    if not Folder(records.sparkSession, path).publish(write_files):
        raise FileExistsError(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all `*.warc.gz` files at `path`, one task per file. A corrupt archive fails the job."""
    chunks_df = spark.read.text(
        path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
    )
    chunks_df = chunks_df.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary")
    )
    schema = ", ".join(f"{field.name} {field.type}" for field in _RECORD)
    return chunks_df.mapInArrow(_parse_files, schema).withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def _gzip_lines(records: pa.Array) -> pa.Array:
    """Gzip each record and drop the trailing zero byte, which the text sink restores as its line separator."""

    def compress_record(record: bytes) -> bytes:
        member = gzip.compress(record, _GZIP_LEVEL, mtime=0)
        # A member ends with the high byte of its uncompressed size, so from 16 MiB an empty member must supply the zero.
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    return pa.array(
        [compress_record(record.as_py()) for record in records], pa.binary()
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse file chunks into records. Gzip files aren't splittable, so each file's chunks are contiguous and ordered."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["value"])
    )
    buffered_rows, buffered_bytes = [], 0
    for file_path, chunks in groupby(rows, key=lambda row: row[0]):
        for fields, block in _split_records(
            file_path, (chunk.as_py() for _, chunk in chunks)
        ):
            buffered_rows.append(_record_to_row(fields, block))
            buffered_bytes += len(block) + 64 * len(fields)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD)
                buffered_rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffered_rows, _RECORD)


def _split_records(
    file_path: str, chunks: Iterable[bytes]
) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """Yield the header fields and content block of each record, given a file split on blank lines."""
    chunks = iter(chunks)
    for header in filter(bytes.strip, chunks):
        version, *lines = _CONTINUATION.sub(
            " ", header.strip().decode(errors="replace")
        ).split("\r\n")
        fields = [
            (name, value.strip(" \t"))
            for name, _, value in (line.partition(":") for line in lines)
        ]
        content_length = next(
            (value for name, value in fields if name.lower() == "content-length"), ""
        )
        if not version.startswith("WARC/") or not content_length.isdecimal():
            raise BrokenArchive(f"{file_path}: no record starts with {header[:40]!r}")
        # If the block ends with a CRLF, the split occurs before it and leaves a CRLF at the start of the next record.
        block = bytearray()
        while len(block) < int(content_length) + len(_BLANK_LINE) // 2:
            if (chunk := next(chunks, None)) is None:
                raise BrokenArchive(f"{file_path} ends inside a record")
            block += chunk + _BLANK_LINE
        if block[int(content_length) :].strip():
            raise BrokenArchive(
                f"{file_path}: a block is longer than its Content-Length of {content_length}"
            )
        yield fields, bytes(block[: int(content_length)])


def _record_to_row(fields: list[tuple[str, str]], block: bytes) -> dict:
    column_by_header = {field.lower(): name for name, field in HEADERS.items()}
    row, other_headers = {}, []
    for field, value in fields:
        if field.lower() in column_by_header:
            row[column_by_header[field.lower()]] = value
        elif field.lower() not in _DERIVED_HEADERS:
            other_headers.append(f"{field}: {value}")
    row["other_headers"], row["payload"] = "\r\n".join(other_headers) or None, block
    if row.get("content_type", "").lower().startswith("application/http"):
        http_head, separator, row["payload"] = block.partition(_BLANK_LINE)
        row["http_head"] = http_head + separator
    return row
