"""Readers for CSV files with a header row."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.csv_text import INFERRED_TYPES, type_rank
from crashlens.functions.sql import quote
from crashlens.schema import Table

# Source words and headers that differ from the schema's column names by more than punctuation.
_ORDINAL_WORDS = {"1st": "first", "2nd": "second"}
_HEADER_ALIASES = {"date": "accident_date", "time": "accident_time"}


def normalize_column_name(header: str) -> str:
    """Convert a CSV header to its column name, e.g. '1st_Road_Class' to 'first_road_class'."""
    name = "_".join(
        _ORDINAL_WORDS.get(word, word)
        for word in re.findall(r"[^\W_]+", header.lower())
    )
    return _HEADER_ALIASES.get(name, name)


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    *,
    strict: bool = True,
    multi_line: bool = False,
    null_text: str = "",
) -> DataFrame:
    """Read CSV files by header, in any column order, and normalize the column names.

    Columns in `column_types` use the declared type. Other types are inferred from all values,
    which costs an extra scan. Declare key columns, or an ID like 2014121E000012 may be inferred
    as numeric.

    A malformed value fails the read if `strict` is set, and becomes null otherwise. `multi_line`
    allows line breaks in quoted fields, but limits parallelism to one task per file. `null_text`
    is the string that represents null.
    """
    reader = spark.read.options(
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST" if strict else "PERMISSIVE",
        multiLine=multi_line,
        nullValue=null_text,
    )
    raw_df = reader.csv(path)
    headers = {normalize_column_name(header): header for header in raw_df.columns}
    if len(headers) < len(raw_df.columns):
        raise ValueError(
            f"{path} has headings that name the same column: {raw_df.columns}"
        )
    column_types = dict(column_types or {})
    column_types |= _infer_types(
        raw_df.toDF(*headers), [name for name in headers if name not in column_types]
    )
    schema = ", ".join(
        f"{quote(header)} {column_types[name]}" for name, header in headers.items()
    )
    return reader.csv(path, schema).toDF(*headers)


def read_report_csv(
    spark: SparkSession, path: str, table: Table, **options
) -> DataFrame:
    """Read a report CSV using the table's declared types. `options` are passed to `read_csv`."""
    reports_df = read_csv(spark, path, table.fields, **options)
    missing_keys = [key for key in table.key if key not in reports_df.columns]
    if missing_keys:
        raise ValueError(
            f"{path} is not a file of {table.name}: it has no {', '.join(missing_keys)}"
        )
    return reports_df


def _infer_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    ranks = raw_df.selectExpr(
        *(f"max({type_rank(quote(name))})" for name in columns)
    ).first()
    return {
        name: "string" if rank is None else INFERRED_TYPES[rank]
        for name, rank in zip(columns, ranks)
    }
