"""Tests for ARC and WARC handling. All archives are synthetic, and some are deliberately corrupt."""

import gzip
import io
import re
import zlib
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from crashlens.llm import warc
from crashlens.llm.arc import parse_arc, read_arc
from crashlens.llm.arc_conversion import convert_arc, read_arc_as_warc
from crashlens.llm.archive_files import list_archives
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
RECORD_LIKE_PAYLOAD = (
    b"\nhttp://x.example/ 0 19990101000000 a/b 1\n\r\n\r\nWARC/1.1\r\n\xff\x00"
)


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def description(version):
    return make_arc_record(
        version, "filedesc://old.arc", b"%d 0 Some Crawler\nURL IP-address\n" % version
    )


def parse_arc_bytes(content):
    return list(parse_arc("old.arc", io.BytesIO(content)))


def make_archives_df(spark, *contents):
    rows = [(f"{index}.arc", content) for index, content in enumerate(contents)]
    return create_local_df(spark, rows, "path string, content binary")


def read_warc_folder(spark, folder):
    return warc.read_warc(list_archives(spark, str(folder)))


@pytest.mark.parametrize("version", [1, 2])
def test_records_are_delimited_by_declared_length_regardless_of_content(version):
    ambiguous_record = make_arc_record(
        version,
        "http://a.example/a b 1",
        RECORD_LIKE_PAYLOAD,
        "199611041421",
        "a/b; c=1",
    )
    _, first, second = parse_arc_bytes(
        description(version)
        + ambiguous_record
        + make_arc_record(version, "dns:a.example", b"")
    )
    expected_fields = (
        "http://a.example/a b 1",
        "192.0.2.1",
        "1996-11-04T14:21:00Z",
        "a/b; c=1",
    )
    assert first[1:] == (
        len(description(version)),
        None,
        version,
        *expected_fields,
        RECORD_LIKE_PAYLOAD,
    )
    assert (second.url, second.block) == ("dns:a.example", b"")


def test_parses_concatenated_files_with_mixed_versions():
    content = b"".join(
        description(v) + make_arc_record(v, "http://a.example/", HTTP_HEADER)
        for v in (2, 1, 2)
    )
    actual = [
        (record.version, record.content_type)
        for record in parse_arc_bytes(content)[1::2]
    ]
    assert actual == [(version, "text/html") for version in (2, 1, 2)]


def test_reports_corrupt_records_and_resumes_parsing(spark):
    valid_record = make_arc_record(
        1, "http://a.example/", HTTP_HEADER, "19960229000000"
    )
    invalid_date_record = make_arc_record(
        1, "http://a.example/", HTTP_HEADER, "19960230000000"
    )
    content = (
        description(1)
        + b"stray\nlines\n"
        + valid_record
        + invalid_date_record
        + valid_record
        + valid_record[:-9]
    )
    expected_errors = [None, "bad header", None, "bad header", None, "truncated"]
    assert [record.problem for record in parse_arc_bytes(content)] == expected_errors
    truncated_gzip_records = read_arc(
        make_archives_df(spark, gzip.compress(content)[:-30])
    ).collect()
    assert truncated_gzip_records[-1].problem == "bad compression"

    with pytest.raises(PythonException, match="bad header at byte"):
        read_arc_as_warc(make_archives_df(spark, content)).collect()
    lenient_records = read_arc_as_warc(
        make_archives_df(spark, content), lenient=True
    ).collect()
    assert [record.truncated for record in lenient_records] == [
        None,
        None,
        None,
        "unspecified",
    ]


def test_converts_arc_files_to_standard_warc_records(spark, tmp_path):
    input_dir = tmp_path / "old files"
    output_dir = tmp_path / "new files"
    input_dir.mkdir()
    members = [
        description(2),
        make_arc_record(2, "http://a.example/a b", HTTP_HEADER + RECORD_LIKE_PAYLOAD),
        make_arc_record(
            2, "dns:a.example", b"a.example. 60 IN A 192.0.2.1", content_type="text/dns"
        ),
        make_arc_record(
            2, "ftp://a.example/long", b"x" * 3_000_000, content_type="no-type"
        ),
    ]
    (input_dir / "old.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    (manifest_row,) = convert_arc(
        list_archives(spark, str(input_dir)), str(output_dir)
    ).collect()

    info, page, dns, resource = records = read_warc_folder(spark, output_dir).collect()
    types = [record.record_type for record in records]
    assert types == ["warcinfo", "response", "response", "resource"]
    assert all(
        record.intact and record.date == "1996-11-04T14:21:03Z" for record in records
    )
    assert b"arc-origin: Some Crawler\r\n" in info.payload
    assert (page.url, page.warcinfo_id) == ("http://a.example/a%20b", info.record_id)
    assert (page.http_head, page.payload) == (HTTP_HEADER, RECORD_LIKE_PAYLOAD)
    assert (
        page.payload_digest
        == f"sha1:{b32encode(sha1(RECORD_LIKE_PAYLOAD).digest()).decode()}"
    )
    assert (dns.content_type, resource.content_type) == (
        "text/dns",
        "application/octet-stream",
    )
    rerun_ids = read_arc_as_warc(list_archives(spark, str(input_dir))).select(
        "record_id"
    )
    assert to_multiset(rerun_ids) == to_multiset(
        {(record.record_id,) for record in records}
    )

    (warc_file,) = output_dir.glob("*.warc.gz")
    assert (manifest_row.n_records, manifest_row.n_bytes) == (
        4,
        warc_file.stat().st_size,
    )
    first_member = zlib.decompressobj(wbits=31).decompress(warc_file.read_bytes())
    header_pattern = rb"WARC/1.1\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:[-0-9a-f]{36}>\r\n"
    assert re.match(header_pattern, first_member)
    expected_suffix = b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(info.payload),
        info.payload,
    )
    assert first_member.endswith(expected_suffix)


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_duplicate_payloads_become_revisits_of_latest_capture(
    spark, tmp_path, min_bytes
):
    captures = [
        *((year, b"same") for year in (1, 3, 2, 3)),
        (1, b""),
        (2, b""),
        (1, b"once"),
    ]
    files = (
        description(1)
        + make_arc_record(
            1, "http://a.example/", HTTP_HEADER + payload, f"200{year}0101000000"
        )
        for year, payload in captures
    )
    archives_df = corpus.with_conflicting_columns(
        make_archives_df(spark, *files, None, b"")
    )
    convert_arc(archives_df, str(tmp_path / "new"), min_revisit_bytes=min_bytes)
    records = read_warc_folder(spark, tmp_path / "new").filter(
        "intact AND record_type != 'warcinfo'"
    )
    resolved_df = warc.resolve_revisits(records, "date", "payload").selectExpr(
        "record_type",
        "left(date, 4)",
        "payload",
        "left(original.date, 4)",
        "original.payload",
    )
    earlier_empty_capture = ("revisit", "2001", b"", "2002", b"")
    if min_bytes:
        earlier_empty_capture = ("response", "2001", b"", None, None)
    assert to_multiset(resolved_df) == to_multiset(
        [
            ("response", "2003", b"same", None, None),
            *(
                ("revisit", year, b"", "2003", b"same")
                for year in ("2001", "2002", "2003")
            ),
            ("response", "2002", b"", None, None),
            earlier_empty_capture,
            ("response", "2001", b"once", None, None),
        ]
    )


def test_writer_rolls_over_files_and_rejects_existing_directory(spark, tmp_path):
    content = description(1) + b"".join(
        make_arc_record(1, f"http://a.example/{i}", HTTP_HEADER) for i in range(20)
    )
    records = read_arc_as_warc(make_archives_df(spark, content))
    assert warc.write_warc(records, str(tmp_path / "new"), file_bytes=1000).count() > 3
    assert to_multiset(
        read_warc_folder(spark, tmp_path / "new").drop("path", "intact")
    ) == to_multiset(records)
    with pytest.raises(FileExistsError):
        warc.write_warc(records, str(tmp_path / "new"))


def test_empty_input_writes_empty_directory(spark, tmp_path):
    assert convert_arc(make_archives_df(spark), str(tmp_path / "new")).collect() == []
    assert read_warc_folder(spark, tmp_path / "new").collect() == []
