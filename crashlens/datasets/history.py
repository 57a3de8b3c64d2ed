"""Accident history: an append-only Parquet table partitioned by source and year."""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import ACCIDENT_YEAR
from crashlens.schema import ACCIDENTS
from crashlens.sources.storage import list_names, write_once


def append_to_history(accidents: DataFrame, path: str, source: str) -> bool:
    """Write all rows, including duplicates, to the `source` partition. Return True if it is new.

    The write is atomic and idempotent per source. There is no shuffle, so even a heavily skewed
    year is still written by all tasks.
    """
    accidents_with_year = accidents.selectExpr(*ACCIDENTS.fields, ACCIDENT_YEAR)
    return write_once(
        accidents_with_year,
        f"{path}/source={quote(source, safe='')}",
        ["accident_year"],
    )


def list_history_sources(spark: SparkSession, path: str) -> set[str]:
    return {
        unquote(name.partition("=")[2])
        for name in list_names(spark, f"{path}/source=*")
    }


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{ACCIDENTS.ddl}, source string, accident_year int"
    ).parquet(path)
