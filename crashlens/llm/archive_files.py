"""Streaming reads and writes of web archive files in Spark tasks."""

import gzip
import io
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.tasks import BATCH_BYTES, Columns, map_batches
from crashlens.sources.storage import resolve_hadoop_path

# Takes a file's path and content stream, and yields rows whose last field is the record's bytes.
Parser = Callable[[str, BinaryIO], Iterable[tuple]]

_GZIP_MAGIC = b"\x1f\x8b"
_READ_CHUNK_BYTES = 1 << 24
_MANIFEST_DDL = "path string, n_records long, n_bytes long"


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` of each file in a directory or glob, packed into partitions by file size."""
    return spark.read.format("binaryFile").load(path).select("path")


def parse_archives(archives_df: DataFrame, parse: Parser, schema: str) -> DataFrame:
    """Parse uncompressed or gzipped files into a DataFrame of records.

    Files are read from the `content` column if present, which supports storage that only Spark can
    access. Otherwise each file is streamed from its `path`, with no size limit.
    """
    columns = [name for name in ("path", "content") if name in archives_df.columns]
    return map_batches(
        archives_df.select(*columns).dropna(), partial(_parse_files, parse), schema
    )


def write_archives(
    records_df: DataFrame,
    serialize: Callable[[dict], bytes],
    folder: str,
    suffix: str,
    file_bytes: int,
) -> DataFrame:
    """Write the rows to a new directory, one gzip member per row, and return a file manifest.

    Tasks write to hidden staging files, and only files from tasks that Spark marks as successful
    are committed by renaming. Failed or retried tasks therefore never produce duplicate records.
    """
    fs, output_path = resolve_hadoop_path(records_df.sparkSession, folder)
    if fs.exists(output_path):
        raise FileExistsError(folder)
    fs.mkdirs(output_path)
    folder = fs.makeQualified(output_path).toString()
    with Scratch(records_df.sparkSession, "archives") as scratch:
        write = partial(_write_files, serialize, folder, suffix, file_bytes)
        staged_df = scratch.table(map_batches(records_df, write, _MANIFEST_DDL))
        return materialize_result(
            map_batches(staged_df, _commit_files, _MANIFEST_DDL), "archive-files"
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Hadoop URIs are unescaped, so percent-encode them."""
    return FileSystem.from_uri(quote(path, safe="/:@") if ":/" in path else path)


@contextmanager
def _open_archive(path: str, content: bytes | None = None) -> Iterator[BinaryIO]:
    if content is None:
        fs, fs_path = _resolve_file_system(path)
        raw = fs.open_input_stream(fs_path, compression=None)
    else:
        raw = io.BytesIO(content)
    with io.BufferedReader(raw, 1 << 16) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _iter_rows(batches: Iterator[pa.RecordBatch], chunk_size: int) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def _parse_files(parse: Parser, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    records, n_bytes = [], 0
    for file in _iter_rows(batches, 1):
        with _open_archive(**file) as stream:
            for record in parse(file["path"], stream):
                records.append(record)
                n_bytes += len(record[-1]) + 64 * len(record)
                if n_bytes >= BATCH_BYTES:
                    yield list(zip(*records))
                    records, n_bytes = [], 0
    if records:
        yield list(zip(*records))


def _write_files(
    serialize: Callable[[dict], bytes],
    folder: str,
    suffix: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    members = (
        gzip.compress(serialize(row), 1, mtime=0) for row in _iter_rows(batches, 64)
    )
    for first_member in members:
        path = f"{folder}/{uuid4().hex}{suffix}"
        n_records = 0
        fs, fs_path = _resolve_file_system(path)
        with fs.open_output_stream(
            _get_staging_path(fs_path), compression=None, buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                n_records += 1
                if (n_bytes := file.tell()) >= file_bytes:
                    break
        yield [path], [n_records], [n_bytes]


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for fs, fs_path in map(_resolve_file_system, batch["path"].to_pylist()):
            if fs.get_file_info(fs_path).type == FileType.NotFound:
                fs.move(_get_staging_path(fs_path), fs_path)
        yield batch.columns


def _get_staging_path(path: str) -> str:
    folder, _, filename = path.rpartition("/")
    return f"{folder}/_{filename}.open"
