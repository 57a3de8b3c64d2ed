"""Validation, parsing, quarantine and type inference for raw CSV deliveries (one row per line).

Each line is validated independently, so loading requires no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.functions.csv_text import (
    INFERRED_TYPES,
    matches_type,
    parse_field,
    matches_fast_path,
    split_fields,
    type_rank,
)
from crashlens.functions.sql import (
    array,
    is_in,
    literal,
    name_at,
    eval_once,
    case_when,
    explode_rows,
)
from crashlens.functions.statistics import total
from crashlens.operators.frames import create_local_df, summarize, union_all
from crashlens.schema import REPORT_TABLES, Reports, Table
from crashlens.session import map_concurrently
from crashlens.sources.storage import read_partitions, write_once

QUARANTINE = "quarantine"
QUARANTINE_DDL = (
    "line_id bigint, file_kind string, file_name string, line_text string, "
    "reason string, bad_column string"
)

# Casting more fields in one step generates a method that is too large for the JIT compiler.
_FIELDS_PER_STEP = 15

_HEADER_START = "Accident_Index"
_BYTE_ORDER_MARK = "\ufeff"

# SQL predicate for data lines: non-empty, not a header, and with a known `file_kind`.
IS_RECORD = f"""(
    {is_in("file_kind", (table.name for table in REPORT_TABLES))}
    AND line_text != ''
    AND NOT startswith(line_text, {literal(_HEADER_START)})
    AND NOT startswith(line_text, {literal(_BYTE_ORDER_MARK + _HEADER_START)}))"""


def read_delivery_files(spark: SparkSession, **paths_by_kind: str) -> DataFrame:
    """Read raw CSV files, e.g. `accidents="inbox/accidents_*.csv"`, as one row per line."""
    line_dfs = (
        spark.read.text(path).selectExpr(
            f"{literal(kind)} AS file_kind", "_metadata.file_name", "value AS line_text"
        )
        for kind, path in paths_by_kind.items()
    )
    return union_all(*line_dfs).selectExpr(
        "monotonically_increasing_id() AS line_id",
        "*",
        "localtimestamp() AS received_at",
    )


def _filter_records(lines_df: DataFrame, table: Table) -> DataFrame:
    return lines_df.filter(f"file_kind = {literal(table.name)} AND {IS_RECORD}")


def _with_fields(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "*", f"{eval_once(split_fields('line_text'))} AS fields"
    )


def _parse_error_expr(table: Table) -> str:
    """Build SQL that returns a (`reason`, `bad_column`) struct for a malformed line, else null."""
    sql_types = array(map(literal, table.fields.values()))
    type_checks = f"zip_with(fields, {sql_types}, (field, sql_type) -> {matches_type('field', 'sql_type')})"
    first_invalid_column = name_at(
        table.fields, f"int(array_position({type_checks}, false)) - 1"
    )

    def build_error(reason: str, bad_column: str = "string(NULL)") -> str:
        return f"named_struct('reason', {literal(reason)}, 'bad_column', {bad_column})"

    full_validation_expr = f"""transform(array({split_fields("line_text")}), fields ->
        CASE WHEN fields IS NULL THEN {build_error("quoting")}
             WHEN array_size(fields) != {len(table.fields)} THEN {build_error("field_count")}
             WHEN array_contains({type_checks}, false) THEN {build_error("number", first_invalid_column)}
        END)[0]"""
    return f"IF({matches_fast_path('line_text', table.fields.values())}, NULL, {full_validation_expr})"


def parse_valid_records(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the valid records for `table` into `line_id` and typed columns."""
    records_df = _with_fields(
        _filter_records(lines_df, table).filter(f"{_parse_error_expr(table)} IS NULL")
    )
    records_df = records_df.select("line_id", "fields")
    column_exprs = [
        (name, parse_field(f"get(fields, {position})", sql_type))
        for position, (name, sql_type) in enumerate(table.fields.items())
    ]
    for start in range(0, len(column_exprs), _FIELDS_PER_STEP):
        names, exprs = zip(*column_exprs[start : start + _FIELDS_PER_STEP])
        records_df = records_df.selectExpr("*", explode_rows(names, [exprs]))
    return records_df.drop("fields")


def get_rejected_lines(
    lines_df: DataFrame, tables: Sequence[Table] = REPORT_TABLES
) -> DataFrame:
    """Return the malformed records for `tables`, with the `QUARANTINE_DDL` schema.

    `reason` is 'quoting', 'field_count' or 'number'. For 'number', `bad_column` names the first
    field that is not a plain number within its type's range.
    """
    error_exprs = {table.name: _parse_error_expr(table) for table in tables}
    return (
        lines_df.filter(f"{is_in('file_kind', error_exprs)} AND {IS_RECORD}")
        .selectExpr("*", f"{case_when('file_kind', error_exprs)} AS fault")
        .filter("fault IS NOT NULL")
        .selectExpr("line_id", "file_kind", "file_name", "line_text", "fault.*")
    )


def load_delivery(
    lines_df: DataFrame,
    folder: str,
    tables: Sequence[Table] = REPORT_TABLES,
    part: str = "",
) -> None:
    """Write valid records to `<folder>/<kind>` and malformed ones to `<folder>/quarantine`.

    `part` is an optional partition directory within each table, such as 'batch_id=7', which lets
    multiple deliveries share the tables. A rerun writes only the outputs that an interrupted run
    did not finish. Validating a line is cheaper than caching it, so each table is computed
    directly from `lines_df`.
    """
    outputs = {table.name: parse_valid_records(lines_df, table) for table in tables}
    outputs[QUARANTINE] = get_rejected_lines(lines_df, tables)

    def write_output(name: str) -> None:
        write_once(outputs[name], f"{folder}/{name}/{part}")

    map_concurrently(lines_df.sparkSession, write_output, outputs)


def read_loaded_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a typed table written by `load_delivery`."""
    return read_partitions(
        spark, f"{folder}/{table.name}", f"line_id bigint, {table.ddl}"
    )


def read_loaded_reports(spark: SparkSession, folder: str) -> Reports:
    return Reports(
        *(read_loaded_table(spark, folder, table) for table in REPORT_TABLES)
    )


def read_quarantine(spark: SparkSession, folder: str, part: str = "") -> DataFrame:
    return read_partitions(spark, f"{folder}/{QUARANTINE}/{part}", QUARANTINE_DDL)


def infer_field_types(lines_df: DataFrame) -> DataFrame:
    """Infer each field's narrowest type, ignoring lines with quoting or field count errors."""
    expected_field_count = case_when(
        "file_kind", {table.name: len(table.fields) for table in REPORT_TABLES}
    )
    field_values_df = (
        _with_fields(lines_df.filter(IS_RECORD))
        .filter(f"array_size(fields) = {expected_field_count}")
        .selectExpr("file_kind", "posexplode(fields) AS (position, field)")
    )
    field_stats_df = summarize(
        field_values_df,
        ["file_kind", "position"],
        f"max({type_rank('field')}) AS widest",
        "count_if(field != '') AS n_values",
        "count_if(field = '') AS n_null",
    )
    declared_fields_df = create_local_df(
        lines_df.sparkSession,
        [
            (table.name, *field)
            for table in REPORT_TABLES
            for field in enumerate(table.fields)
        ],
        "file_kind string, position int, column_name string",
    )
    return summarize(
        field_stats_df.unionByName(declared_fields_df, allowMissingColumns=True),
        ["file_kind", "position"],
        "position + 1 AS field_position",
        "max(column_name) AS column_name",
        f"coalesce({name_at(INFERRED_TYPES, 'max(widest)')}, 'string') AS inferred_type",
        f"{total('n_values')} AS n_values",
        f"{total('n_null')} AS n_null",
    ).drop("position")
