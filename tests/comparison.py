"""Helpers for comparing job results with their reference SQL, ignoring row order."""

import hashlib
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from crashlens.definitions import build_definition_sql

TABLE_NAMES = ("accidents", "vehicles", "casualties", "csv_lines", "codebook")


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_NAMES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}')"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def get_expected_rows(data_dir: str, name: str) -> list[dict]:
    columns, rows = run_sql(data_dir, build_definition_sql(name))
    return [dict(zip(columns, row)) for row in rows]


def hash_to_unit_interval(salt: str, *keys) -> float:
    text = "|".join(str(part) for part in (salt, *keys) if part is not None)
    return int(hashlib.md5(text.encode()).hexdigest()[:8], 16) / 2**32


def assert_matches_reference(result: DataFrame, data_dir: str, name: str) -> None:
    columns, expected = run_sql(data_dir, build_definition_sql(name))
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(
            map(tuple, rows), key=lambda row: (_sort_key(row, 7), _sort_key(row, 17))
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _sort_key(value, digits: int):
    if value is None:
        return (0,)
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item, digits) for item in value])
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.{digits}g}"))
    return (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and wanted is not None:
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
