"""Streaming readers for Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import CSV_LINES_DDL, Table
from crashlens.sources.storage import list_names
from crashlens.sources.tables import table_path

# Cap the micro-batch size when processing a backlog, to limit reprocessing after a failure.
BATCH_LIMIT_OPTIONS = {"maxBytesPerTrigger": 256 << 30}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str | int
) -> DataFrame:
    """Stream a single Parquet file, or the existing and newly arriving files in a folder."""
    if not list_names(spark, path):
        raise FileNotFoundError(path)
    # Spark can stream a single file only if its path is a glob pattern.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(f"{parent}{separator}{{{name}}}")
    )


def read_table_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, table.name), table.stored_ddl, **BATCH_LIMIT_OPTIONS
    )


def read_csv_lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "csv_lines"), CSV_LINES_DDL, **BATCH_LIMIT_OPTIONS
    )
