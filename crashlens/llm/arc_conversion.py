"""Convert legacy ARC files to WARC."""

import re
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import warc
from crashlens.llm.arc import FILE_DESCRIPTION, ArcRecord, parse_arc
from crashlens.llm.archive_files import parse_archives

# Placeholders that ARC writers use for an unknown IP address or content type.
_UNKNOWN_VALUES = {"-", "0", "0.0.0.0", "no-type", "unknown"}
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")


def convert_arc(
    archives_df: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
    lenient: bool = False,
) -> DataFrame:
    """Convert the ARC files in `archives_df` to WARC in a new directory and return a file manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated and stored with the response that has
    the highest `precedence` (the latest by default); see `warc.mark_revisits`. Empty payloads also
    count as duplicates of each other. Empty input produces an empty directory.
    """
    records_df = read_arc_as_warc(archives_df, lenient)
    precedence = F.col("date") if precedence is None else precedence
    return warc.write_warc(
        warc.mark_revisits(records_df, precedence, min_revisit_bytes), output_dir
    )


def read_arc_as_warc(archives_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Read ARC files into one `warc.RECORD_DDL` row per record; see `archive_files.parse_archives`.

    File descriptions map to `warcinfo`, HTTP and DNS responses to `response`, and everything else
    to `resource`. Record IDs are deterministic, derived from the file path and the record's offset
    and content. Corrupt input raises an error by default. With `lenient`, truncated records are
    kept and flagged, and unparseable sections are skipped; use `arc.read_arc` to list them.
    """
    return parse_archives(
        archives_df, partial(_convert_records, lenient), warc.RECORD_DDL
    )


def _convert_records(lenient: bool, path: str, stream: BinaryIO) -> Iterator[tuple]:
    warcinfo_id = None
    for record in parse_arc(path, stream):
        if record.problem and not lenient:
            raise ValueError(f"{record.problem} at byte {record.offset} of {path}")
        if record.url is None:
            continue
        is_http = record.url.lower().startswith("http") and record.block.startswith(
            b"HTTP/"
        )
        http_headers, payload = (
            warc.split_http(record.block) if is_http else (b"", record.block)
        )
        payload_digest = warc.digest(payload)
        record_key = (
            f"{path} {record.offset} {record.url} {record.date} {payload_digest}"
        )
        fields = {
            "record_id": f"<{uuid5(NAMESPACE_URL, record_key).urn}>",
            "date": record.date,
        }
        if record.url.startswith(FILE_DESCRIPTION):
            warcinfo_id = fields["record_id"]
            payload = _build_warcinfo_payload(record)
            fields |= {
                "record_type": "warcinfo",
                "content_type": "application/warc-fields",
            }
        else:
            fields |= _build_capture_fields(record, is_http)
            fields |= {"warcinfo_id": warcinfo_id, "payload_digest": payload_digest}
        yield *map(fields.get, warc.FIELDS), http_headers, payload


def _build_capture_fields(record: ArcRecord, is_http: bool) -> dict[str, str | None]:
    has_content_type = record.content_type not in _UNKNOWN_VALUES
    content_type = (
        record.content_type if has_content_type else "application/octet-stream"
    )
    return {
        "record_type": (
            "response" if is_http or record.url.startswith("dns:") else "resource"
        ),
        "url": _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), record.url),
        "ip_address": (
            None if record.ip_address in _UNKNOWN_VALUES else record.ip_address
        ),
        "truncated": record.problem and "unspecified",
        "content_type": warc.HTTP_RESPONSE if is_http else content_type,
    }


def _build_warcinfo_payload(record: ArcRecord) -> bytes:
    version_line, *other_lines = (
        record.block.decode(errors="replace").strip().split("\n")
    )
    fields = [
        ("format", "WARC File Format 1.1"),
        ("arc-file", record.url.removeprefix(FILE_DESCRIPTION).lstrip("/")),
        *zip(
            ("arc-version", "arc-minor-version", "arc-origin"),
            version_line.split(" ", 2),
        ),
        *(("arc-description", line) for line in other_lines),
    ]
    return "".join(f"{name}: {value.strip()}\r\n" for name, value in fields).encode()
