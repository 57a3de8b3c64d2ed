"""Referential integrity and codebook checks for the three report tables.

Rows are aggregated by key before any comparison, so a hot or heavily duplicated key reduces to one
row per task and the checks avoid join fan-out.
"""

from pyspark.sql import DataFrame

from crashlens.functions.sql import is_in, literal, explode_rows
from crashlens.functions.statistics import total
from crashlens.operators.frames import (
    count_patterns,
    create_local_df,
    with_column_exprs,
    summarize,
    union_all,
)
from crashlens.operators.joins import join_to_parent
from crashlens.operators.profiling import value_counts
from crashlens.schema import (
    ACCIDENT_KEY,
    MISSING_CODE,
    VEHICLE_KEY,
    Reports,
    Table,
    report_columns,
)

_INVALID_CODES_DDL = "field_name string, code int, table_name string, problem string, n_rows bigint, share double"


def audit_join_losses(reports: Reports) -> DataFrame:
    """Count the rows of each table that the joins retain or drop, broken down by reason."""
    children_df = union_all(
        reports.vehicles.selectExpr(*VEHICLE_KEY, "true AS is_vehicle"),
        reports.casualties.selectExpr(*VEHICLE_KEY, "false AS is_vehicle"),
    )
    vehicle_counts = summarize(
        children_df,
        VEHICLE_KEY,
        "count_if(is_vehicle) AS vehicles",
        "count_if(NOT is_vehicle) AS casualties",
    )
    has_index = "accident_index IS NOT NULL"
    has_full_key = f"{has_index} AND vehicle_reference IS NOT NULL"
    is_matched = f"{has_full_key} AND vehicles > 0 AND casualties > 0"
    accident_counts = summarize(
        vehicle_counts.unionByName(
            reports.accidents.selectExpr(*ACCIDENT_KEY, "1 AS accidents"),
            allowMissingColumns=True,
        ),
        ACCIDENT_KEY,
        f"{total('accidents')} AS accidents",
        *(
            f"{total(child, condition)} AS {prefix}_{child}"
            for child in ("vehicles", "casualties")
            for prefix, condition in (
                ("all", "true"),
                ("keyed", has_full_key),
                ("linked", is_matched),
            )
        ),
    )

    accident_outcomes = {
        "null_key": f"NOT {has_index}",
        "no_vehicle": f"{has_index} AND all_vehicles = 0",
        "no_casualty": f"{has_index} AND all_vehicles > 0 AND linked_vehicles = 0",
        "joined": "linked_vehicles > 0",
    }
    outcomes = [
        ("accidents", outcome, total("accidents", condition))
        for outcome, condition in accident_outcomes.items()
    ]
    for child, unmatched_reason in (
        ("vehicles", "no_casualty"),
        ("casualties", "no_vehicle"),
    ):
        outcomes += [
            (child, "null_key", total(f"all_{child} - keyed_{child}")),
            (child, "no_accident", total(f"keyed_{child}", "accidents = 0")),
            (
                child,
                unmatched_reason,
                total(f"keyed_{child} - linked_{child}", "accidents > 0"),
            ),
            (child, "joined", total(f"linked_{child}", "accidents > 0")),
        ]
    row_exprs = (
        (literal(table), literal(outcome), n_rows)
        for table, outcome, n_rows in outcomes
    )
    return accident_counts.selectExpr(
        explode_rows(["table_name", "fate", "n_rows"], row_exprs)
    )


def audit_key_repair(reports: Reports) -> DataFrame:
    """Count orphan rows per child table, and how many would match on a normalized accident index.

    Normalization ignores case and surrounding spaces. Rows with a null index are not counted.
    """
    tagged_dfs = (
        df.selectExpr(*ACCIDENT_KEY, f"{literal(table.name)} AS source")
        for table, df in reports.by_table()
    )
    raw_key_counts = summarize(
        union_all(*tagged_dfs).filter("accident_index IS NOT NULL"),
        ACCIDENT_KEY,
        *(f"count_if(source = {literal(name)}) AS {name}" for name in Reports._fields),
    )
    child_tables = ("vehicles", "casualties")
    normalized_key_counts = summarize(
        with_column_exprs(
            raw_key_counts, {"accident_index": "upper(trim(accident_index))"}
        ),
        ACCIDENT_KEY,
        "sum(accidents) AS accidents",
        *(f"{total(child, 'accidents = 0')} AS {child}" for child in child_tables),
    )
    row_exprs = (
        (literal(child), total(child), total(child, "accidents > 0"))
        for child in child_tables
    )
    counts_df = normalized_key_counts.selectExpr(
        explode_rows(["table_name", "orphan_rows", "repairable_rows"], row_exprs)
    )
    return counts_df.selectExpr(
        "*", "try_divide(repairable_rows, orphan_rows) AS repairable_share"
    )


def find_duplicate_keys(df: DataFrame, table: Table) -> DataFrame:
    """Return duplicated natural keys with their row count and number of distinct versions."""
    non_null_key_df = df.filter(" AND ".join(f"{key} IS NOT NULL" for key in table.key))
    key_counts = summarize(
        count_patterns(non_null_key_df, list(table.fields)),
        table.key,
        "sum(n_rows) AS n_rows",
        "count(*) AS n_versions",
    )
    reference_expr = table.key[1] if len(table.key) > 1 else "0L"
    return key_counts.filter("n_rows > 1").selectExpr(
        f"{literal(table.name)} AS table_name",
        "accident_index",
        f"{reference_expr} AS reference",
        "n_rows",
        "n_versions",
    )


def find_count_mismatches(reports: Reports) -> DataFrame:
    """Return accidents whose declared vehicle or casualty count differs from the child tables."""
    children_df = union_all(
        reports.vehicles.selectExpr(
            *ACCIDENT_KEY, "vehicle_reference AS n", "true AS is_vehicle"
        ),
        reports.casualties.selectExpr(
            *ACCIDENT_KEY, "casualty_reference AS n", "false AS is_vehicle"
        ),
    )
    actual_counts = summarize(
        children_df.filter("n IS NOT NULL").distinct(),
        ACCIDENT_KEY,
        "count_if(is_vehicle) AS vehicles",
        "count_if(NOT is_vehicle) AS casualties",
    )
    accidents = reports.accidents.filter("accident_index IS NOT NULL")
    comparison_df = join_to_parent(
        accidents, actual_counts, ACCIDENT_KEY, "left"
    ).selectExpr(
        "accident_index",
        "number_of_vehicles",
        "coalesce(vehicles, 0L) AS vehicles_found",
        "number_of_casualties",
        "coalesce(casualties, 0L) AS casualties_found",
    )
    return comparison_df.filter(
        "NOT (number_of_vehicles <=> vehicles_found AND number_of_casualties <=> casualties_found)"
    )


def find_invalid_codes(reports: Reports, codebook: DataFrame) -> DataFrame:
    """Return the values not listed in the codebook, for each column it covers."""
    known_fields_df = codebook.filter(is_in("field_name", report_columns("int")))
    covered_columns = {
        name for (name,) in known_fields_df.select("field_name").distinct().collect()
    }
    value_count_dfs = [
        value_counts(df, columns).selectExpr(
            "*", f"{literal(table.name)} AS table_name"
        )
        for table, df in reports.by_table()
        if (
            columns := [name for name in table.coded_columns if name in covered_columns]
        )
    ]
    if not value_count_dfs:
        return create_local_df(codebook.sparkSession, [], _INVALID_CODES_DDL)
    table_row_counts = union_all(
        *(
            df.selectExpr(
                f"{literal(table.name)} AS table_name", "count(*) AS table_rows"
            )
            for table, df in reports.by_table()
        )
    )
    counts_df = union_all(*value_count_dfs).withColumnRenamed("feature", "field_name")
    invalid_df = counts_df.join(codebook, ["field_name", "code"], "left_anti")
    return invalid_df.join(table_row_counts, "table_name").selectExpr(
        "field_name",
        "code",
        "table_name",
        f"IF(code IS NULL, 'null', IF(code = {MISSING_CODE}, 'missing', 'unlisted')) AS problem",
        "n_rows",
        "n_rows / table_rows AS share",
    )
