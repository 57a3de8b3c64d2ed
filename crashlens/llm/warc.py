"""Read and write WARC 1.1 records (ISO 28500)."""

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.archive_files import parse_archives, read_up_to, write_archives
from crashlens.llm.scratch import materialize_result

# Maps each record column to its WARC header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
# A record's content block is its HTTP headers, which may be empty, followed by its payload.
RECORD_DDL = ", ".join(
    [*(f"{name} string" for name in FIELDS), "http_head binary", "payload binary"]
)
HTTP_RESPONSE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LINE_BREAK = re.compile("[\r\n]")


def digest(data: bytes) -> str:
    return "sha1:" + b32encode(sha1(data).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the trailing blank line, and payload."""
    match = _HTTP_HEADER_END.search(block)
    return (block[: match.end()], block[match.end() :]) if match else (block, b"")


def mark_revisits(
    records: DataFrame, precedence: Column, min_bytes: int = 0
) -> DataFrame:
    """Deduplicate responses by payload digest, converting the duplicates to revisit records.

    Only untruncated responses with a payload of at least `min_bytes` are eligible. The one with the
    highest `precedence` is kept; nulls rank lowest, and the record id breaks ties. A revisit keeps
    its HTTP headers and payload digest, and references the original response. `records` is scanned
    twice, first only for the digests, so record ids must be stable across scans.
    """
    is_eligible = F.expr("record_type = 'response' AND truncated IS NULL")
    is_eligible &= F.length("payload") >= min_bytes
    original = F.struct(precedence.alias("precedence"), "record_id", "url", "date")
    originals_df = materialize_result(
        records.filter(is_eligible)
        .groupBy(F.col("payload_digest").alias("shared_digest"))
        .agg(F.max(original).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1"),
        "revisited",
    )
    records = records.select(*FIELDS, "http_head", "payload")
    is_revisit = is_eligible & (F.col("record_id") != F.col("original.record_id"))
    overrides = {
        "record_type": F.lit("revisit"),
        "profile": F.lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to": F.col("original.record_id"),
        "refers_to_url": F.col("original.url"),
        "refers_to_date": F.col("original.date"),
        "truncated": F.lit("length"),
        "payload": F.lit(b""),
    }
    updates = {
        name: F.when(is_revisit, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    joined_df = records.join(
        originals_df, F.expr("payload_digest = shared_digest"), "left"
    )
    return joined_df.withColumns(updates).select(*records.columns)


def write_warc(
    records: DataFrame, output_dir: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write `RECORD_DDL` rows to `.warc.gz` files in a new directory and return the file listing.

    Each file is approximately `file_bytes` in size.
    """
    return write_archives(
        records, _serialize_record, output_dir, ".warc.gz", file_bytes
    )


def read_warc(archives: DataFrame) -> DataFrame:
    """Read the files in `archives` into `RECORD_DDL` rows with their source `path`.

    `intact` indicates whether a record matches its declared length and SHA-1 digests. A non-WARC
    file raises an error.
    """
    return parse_archives(
        archives, _parse_records, f"path string, intact boolean, {RECORD_DDL}"
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the referenced record, or null if none."""
    original = F.struct(*columns).alias("original")
    originals_df = records.select(F.col("record_id").alias("refers_to"), original)
    return records.drop("original").join(originals_df, "refers_to", "left")


def _serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        field: record[name]
        for name, field in FIELDS.items()
        if record[name] is not None
    }
    fields |= {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    header = "".join(
        f"{name}: {_LINE_BREAK.sub(' ', text)}\r\n" for name, text in fields.items()
    )
    return b"".join((b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"))


def _parse_records(path: str, stream: BinaryIO) -> Iterator[tuple]:
    for line in filter(bytes.strip, iter(stream.readline, b"")):
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{path} holds {line[:40]!r} where a WARC record should start"
            )
        fields = _read_header_fields(stream)
        length = int(fields["content-length"])
        block = read_up_to(stream, length)
        is_http = fields.get("content-type", "").startswith("application/http")
        head, payload = split_http(block) if is_http else (b"", block)
        intact = len(block) == length and _digest_matches(
            fields.get("warc-block-digest", ""), block
        )
        if fields.get("warc-type") != "revisit":
            intact = intact and _digest_matches(
                fields.get("warc-payload-digest", ""), payload
            )
        yield path, intact, *(
            fields.get(field.lower()) for field in FIELDS.values()
        ), head, payload


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. An indented line continues the previous one."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if name and line[0] in " \t":
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _digest_matches(expected: str, data: bytes) -> bool:
    return not expected.startswith("sha1:") or expected == digest(data)
