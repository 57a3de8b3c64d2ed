"""Run Python functions inside Spark tasks on Arrow batches of bounded size."""

import io
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashlens.functions.sql import quote
from crashlens.sources.storage import resolve_hadoop_path, new_shared_path

BATCH_BYTES = 1 << 20

Columns = Sequence[Sequence | np.ndarray | pa.Array]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_BLOCK_SLOTS = 1 << 16
_BLOCK_DDL = "start long, width int, counts binary"


def with_arrow_columns(
    df: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    *inputs: Column,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `function` computes from one Arrow array per input.

    Each call receives about `batch_bytes` of the first input, or a single oversized value. Only the
    inputs are serialized to Python. `function` is broadcast, so it can hold a model, and workers
    reuse it and its caches across tasks. Existing columns with the same names are replaced.
    """
    spark = df.sparkSession
    _distribute_package(spark)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    broadcast_function = spark.sparkContext.broadcast(function)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in bounded_slices(_byte_sizes(batch.field(0)), batch_bytes):
                yield _to_record_batch(
                    broadcast_function.value(*batch[batch_slice].flatten()),
                    arrow_schema,
                ).to_struct_array()

    passthrough_cols = [quote(name) for name in df.drop(*output_schema.names).columns]
    # Wrap the UDF in a generator expression so it runs once, even if a filter also reads its result.
    return df.select(*passthrough_cols, F.inline(F.array(compute(F.struct(*inputs)))))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `mapInArrow` with a function that yields the columns of `schema` as lists or arrays."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        ),
        schema,
    )


def map_groups(
    df: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by an integer key and call `function` on batches of complete groups, sorted by key.

    Unlike `applyInArrow`, this passes many small groups per call. The caller must bound group size.
    """

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for groups in _rebatch_by_key(batches, key):
            yield from function(groups)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), apply_to_groups, schema
    )


def sum_counts(
    df: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], size: int
) -> np.ndarray:
    """Accumulate a vector of `size` non-negative counts by calling `add` on every batch of `df`.

    Each task builds a partial vector. These are shuffled as compressed blocks and summed, so the
    driver collects a single vector regardless of the number of tasks.
    """
    partial_counts = map_batches(
        df, partial(_sum_partition_counts, add, size), _BLOCK_DDL
    ).repartition("start")
    merged_counts = map_batches(
        partial_counts, partial(_sum_partition_counts, _add_blocks, size), _BLOCK_DDL
    )
    totals = np.zeros(size, np.int64)
    _add_blocks(totals, merged_counts.toArrow())
    return totals


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `max_bytes` of `text`, or a single oversized text."""
    for batch in batches:
        for batch_slice in bounded_slices(_byte_sizes(batch["text"]), max_bytes):
            yield batch[batch_slice]


def bounded_slices(sizes: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most `limit`; oversized items get their own slice."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        cumulative_limit = cumulative_sizes[start] - sizes[start] + limit
        stop = max(
            start + 1,
            int(np.searchsorted(cumulative_sizes, cumulative_limit, side="right")),
        )
        yield slice(start, stop)
        start = stop


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range id and its index."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def _byte_sizes(values: pa.Array) -> np.ndarray:
    if pa.types.is_list(values.type):
        return np.diff(values.offsets) * values.type.value_type.byte_width
    return pc.binary_length(values).fill_null(0).to_numpy()


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)


def _sum_partition_counts(
    add: Callable[[np.ndarray, pa.RecordBatch], None],
    size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    totals = np.zeros(size, np.int64)
    for batch in batches:
        add(totals, batch)
    for start in range(0, size, _BLOCK_SLOTS):
        block = totals[start : start + _BLOCK_SLOTS]
        if max_count := block.max():
            downcast_block = block.astype(np.min_scalar_type(max_count))
            yield [start], [downcast_block.itemsize], [zlib.compress(downcast_block, 1)]


def _add_blocks(totals: np.ndarray, blocks: pa.RecordBatch | pa.Table) -> None:
    for start, width, compressed in zip(
        *(column.to_pylist() for column in blocks.columns)
    ):
        counts = np.frombuffer(zlib.decompress(compressed), f"u{width}")
        totals[start : start + len(counts)] += counts.astype(np.int64)


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer = []
        buffer.append(batch[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def _distribute_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, unless it was already shipped as an archive."""
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{new_shared_path(spark, 'library')}/{_ARCHIVE_NAME}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    sc.addPyFile(path)
