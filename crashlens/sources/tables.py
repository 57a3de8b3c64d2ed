"""Readers for the tables stored at `<data_dir>/<name>.parquet`, each a file or a folder of files.

Tables are read with explicit schemas, so no Spark job is needed for schema inference.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import CODEBOOK_DDL, CSV_LINES_DDL, REPORT_TABLES, Reports, Table


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.stored_ddl).parquet(table_path(data_dir, table.name))


def read_reports(spark: SparkSession, data_dir: str) -> Reports:
    return Reports(*(read_table(spark, data_dir, table) for table in REPORT_TABLES))


def read_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of valid codes and their meanings for the coded columns."""
    return spark.read.schema(CODEBOOK_DDL).parquet(table_path(data_dir, "codebook"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed CSV deliveries, one row per line."""
    return spark.read.schema(CSV_LINES_DDL).parquet(table_path(data_dir, "csv_lines"))
