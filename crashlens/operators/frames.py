"""DataFrame helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from crashlens.functions.sql import quote


def summarize(df: DataFrame, by: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by the named columns and evaluate SQL aggregate expressions."""
    return df.groupBy(*(F.expr(quote(name)) for name in by)).agg(
        *map(F.expr, aggregates)
    )


def count_patterns(
    df: DataFrame, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return each distinct combination of `columns` with its row count as `n_rows`.

    Coded columns have low cardinality regardless of table size, and rows are partially aggregated
    before the shuffle, so a dominant combination does not cause skew.
    """
    return summarize(df, columns, f"sum({weight}) AS n_rows")


def with_column_exprs(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or add columns in one projection; every expression reads the original values."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, that needs no Python worker to read."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
