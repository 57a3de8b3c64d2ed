"""Reader for ARC, the web archive format that preceded WARC.

Each record has a version-specific header line followed by the number of bytes the header declares.
The first record describes the file and specifies the version.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime
from gzip import BadGzipFile
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame

from crashlens.llm.archive_files import parse_archives, read_up_to

FILE_DESCRIPTION = "filedesc:"

# Header formats for versions 1 and 2. Legacy crawlers allowed spaces in URLs and content types.
_COMMON_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>\d{12,17}) (?P<content_type>\S.*?)"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS} (?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS} (?P<result_code>\d+|-) (?P<checksum>\S+) (?P<location>\S+)"
        r" (?P<offset>\d+) (?P<filename>\S+) (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
_MAX_LINE_BYTES = 1 << 20


class ArcRecord(NamedTuple):
    """An ARC record, or a parse error if `url` is null. `offset` is in uncompressed bytes."""

    path: str
    offset: int
    problem: str | None
    version: int | None = None
    url: str | None = None
    ip_address: str | None = None
    date: str | None = None
    content_type: str | None = None
    block: bytes = b""


ARC_RECORD_DDL = (
    "path string, offset long, problem string, version int, url string, ip_address string,"
    " date string, content_type string, block binary"
)


def read_arc(archives_df: DataFrame) -> DataFrame:
    """Read the files in `archives_df` into one `ArcRecord` row per record; see `parse_archives`."""
    return parse_archives(archives_df, parse_arc, ARC_RECORD_DDL)


def parse_arc(path: str, stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield the records of a single ARC file or several concatenated files.

    Consecutive malformed header lines are reported as one `bad header`, and parsing resumes at the
    next valid header. A record shorter than its declared length is marked `truncated`. A
    decompression error is reported as `bad compression` and stops parsing.
    """
    version, position, resyncing = None, 0, False
    try:
        while line := stream.readline(_MAX_LINE_BYTES):
            offset, position = position, position + len(line)
            if not (text := line.decode(errors="replace").strip(" \r\n")):
                continue
            is_file_header = text.startswith(FILE_DESCRIPTION)
            header = _match_header(text, None if is_file_header else version)
            if header is None:
                if not resyncing:
                    yield ArcRecord(path, offset, "bad header", version, block=line)
                resyncing = True
                continue

            resyncing, length = False, int(header["length"])
            block = read_up_to(stream, length)
            position += len(block)
            if is_file_header:
                version = {b"1 ": 1, b"2 ": 2}.get(block[:2])
            fields = (header[name] for name in ("url", "ip", "date", "content_type"))
            problem = "truncated" if len(block) < length else None
            yield ArcRecord(path, offset, problem, version, *fields, block)
    except (BadGzipFile, EOFError, zlib.error):
        yield ArcRecord(path, position, "bad compression", version)


def _match_header(line: str, version: int | None) -> dict[str, str] | None:
    """Parse a header into fields with an ISO date, trying both versions if `version` is unknown."""
    for candidate in [version] if version else [2, 1]:
        if match := _HEADER_PATTERNS[candidate].fullmatch(line):
            digits = match["date"].ljust(14, "0")
            try:
                date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
            except ValueError:
                return None
            return match.groupdict() | {"date": f"{date.isoformat()}Z"}
    return None
