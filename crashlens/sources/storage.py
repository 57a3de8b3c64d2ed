"""Helpers for intermediate and output tables on storage shared by all executors.

Existing data is never overwritten: a table is written either to a new folder or only if absent.
Only `Scratch` deletes data, and only the folder that it created.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashlens.reporting import log

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="crashlens-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_folder_for_inputs(
    spark: SparkSession, folder: str | None, *inputs: DataFrame
) -> str:
    """Return a path under `folder` keyed by input fingerprint, or a new path if `folder` is unset.

    A rerun on the same files reuses the tables there, while different files get a different path.
    """
    return (
        f"{folder}/input-{fingerprint_inputs(*inputs)}"
        if folder
        else new_shared_path(spark, "job")
    )


def fingerprint_inputs(*inputs: DataFrame) -> str:
    """Combine the `fingerprint_files` hashes of all inputs into a single fingerprint."""
    return _digest(
        *sorted(
            file_hash for df in inputs for file_hash in fingerprint_files(df).values()
        )
    )


def fingerprint_files(df: DataFrame) -> dict[str, str]:
    """Map each input file of `df` to a hash of its path, size and modification time."""

    def fingerprint_file(path: str) -> str:
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        status = fs.getFileStatus(hadoop_path)
        return _digest(path, status.getLen(), status.getModificationTime())

    return {path: fingerprint_file(path) for path in map(unquote, df.inputFiles())}


def _digest(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`, preserving its partitioning and row order. Best for aggregates."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to Parquet and read it back. Best for row-level data, as reads prune columns."""
    return _write_table(df, new_shared_path(df.sparkSession, prefix))


class Scratch:
    """Context manager that stores temporary tables in a new folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_shared_path(spark, prefix)

    def table(self, df: DataFrame) -> DataFrame:
        return _write_table(df, f"{self._folder}/{uuid.uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)


def _write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write `df` unless `path` exists, then read the table at `path`."""
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write `df` as Parquet unless `path` exists. See `create_once`."""
    write_fn = partial(df.write.parquet, partitionBy=list(partition_by) or None)
    return create_once(df.sparkSession, path, write_fn)


def create_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> bool:
    """Create the folder `path` with `write_fn` unless it exists. Return whether it was created.

    `write_fn` writes to a hidden staging folder next to `path`, which is renamed on completion.
    Readers therefore never see a partial write, and a restarted job skips completed writes.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        log.info("Keeping %s, which an earlier run wrote", path)
        return False
    staging_path = f"{hadoop_path.getParent().toString()}/_incoming-{uuid.uuid4().hex}"
    write_fn(staging_path)
    if not fs.rename(resolve_hadoop_path(spark, staging_path)[1], hadoop_path):
        raise OSError(f"could not publish {staging_path} as {path}")
    log.info("Wrote %s", path)
    return True


def read_partitions(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read all partitions under `path`, dropping partition columns that are not in `schema`."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    df = spark.read.schema(schema).parquet(path)
    return df.drop(*set(df.columns).difference(schema.names))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent folders, unless the file exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of all paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
