"""Single-pass profiling of frequencies, modes and missing values across many columns.

Columns are unpivoted to long format and partially aggregated within each task. Only distinct values
are shuffled, so a dominant value costs no more than a rare one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlens.functions.sql import array, literal, name_at, quote
from crashlens.functions.statistics import most_frequent, total
from crashlens.operators.frames import summarize, union_all
from crashlens.schema import MISSING_CODE
from crashlens.sources.storage import checkpoint


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count values as (`by`..., feature, code, n_rows), treating null as its own code."""
    return _count_feature_values(df, columns, by, {"n_rows": weight})


def label_counts(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Count label 0 and label 1 rows per value as (feature, code, fatal_rows, nonfatal_rows)."""
    weights = {
        "fatal_rows": f"IF(label = 0, {weight}, 0)",
        "nonfatal_rows": f"IF(label = 1, {weight}, 0)",
    }
    return _count_feature_values(df, columns, (), weights)


def _count_feature_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], weights: dict[str, str]
) -> DataFrame:
    group_columns = [quote(name) for name in by]
    unpivoted = df.selectExpr(
        *group_columns,
        f"posexplode({array(map(quote, columns))}) AS (slot, code)",
        *(f"{weight} AS {name}" for name, weight in weights.items()),
    )
    counts = summarize(
        unpivoted,
        [*by, "slot", "code"],
        *(f"sum({name}) AS {name}" for name in weights),
    )
    return counts.selectExpr(
        *group_columns, f"{name_at(columns, 'slot')} AS feature", "code", *weights
    )


def pad_missing_features(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a zero-count row per column, so that summaries include it even for empty input."""
    zeros = (
        f"0L AS {name}" for name in counts.columns if name not in ("feature", "code")
    )
    padding = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode({array(map(literal, columns))}) AS feature", "NULL AS code", *zeros
    )
    return counts.unionByName(padding)


def profile_counts(
    counts: DataFrame, by: Sequence[str] = (), sentinel: int = MISSING_CODE
) -> DataFrame:
    """Aggregate `value_counts` output to one row per group and feature.

    `mode_value` can be the sentinel or null; `known_mode` excludes both.
    """
    is_known = f"code != {sentinel}"
    return summarize(
        counts,
        [*by, "feature"],
        "sum(n_rows) AS n_rows",
        f"{total('n_rows', f'code = {sentinel}')} AS missing_rows",
        f"{total('n_rows', 'code IS NULL')} AS null_rows",
        f"{most_frequent('code', 'n_rows')} AS mode_value",
        "max(n_rows) AS mode_rows",
        f"{most_frequent('code', 'n_rows', is_known)} AS known_mode",
        f"coalesce(max(n_rows) FILTER (WHERE {is_known}), 0L) AS known_mode_rows",
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], sentinel: int = MISSING_CODE
) -> DataFrame:
    """Return one row per column with its modes and its missing and null counts."""
    return profile_counts(
        pad_missing_features(value_counts(df, columns), columns), (), sentinel
    )


def audit_sentinels(profile: DataFrame, sentinel: int = MISSING_CODE) -> DataFrame:
    """Count each column's sentinels and nulls before and after imputing with its `mode_value`.

    The counts are derived from the profile alone, so the imputed table is never materialized.
    """
    missing_after = f"IF(mode_value = {sentinel}, missing_rows, 0L)"
    return profile.selectExpr(
        "feature",
        "missing_rows AS missing_before",
        "null_rows AS null_before",
        f"{missing_after} AS missing_after",
        "null_rows + IF(mode_value IS NULL, missing_rows, 0L) AS null_after",
        f"{missing_after} = 0 AS passed",
    )


def compare_distributions(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure each column's distribution drift from `old` to `new`.

    `shift` is the total variation distance: the fraction of rows that would have to change value
    for the distributions to match. `unseen_rows` counts new rows whose value is absent from `old`.
    """
    combined = union_all(
        value_counts(old, columns).selectExpr(
            "feature", "code", "n_rows AS old", "0L AS new"
        ),
        value_counts(new, columns).selectExpr(
            "feature", "code", "0L AS old", "n_rows AS new"
        ),
    )
    sum_exprs = ("sum(old) AS old", "sum(new) AS new")
    counts = checkpoint(
        summarize(
            pad_missing_features(combined, columns), ["feature", "code"], *sum_exprs
        )
    )
    old_rows, new_rows = (
        n_values // len(columns) for n_values in counts.selectExpr(*sum_exprs).first()
    )
    return summarize(
        counts,
        ["feature"],
        "sum(old) AS old_rows",
        "sum(new) AS new_rows",
        f"{total('new', 'old = 0')} AS unseen_rows",
        f"sum(abs(try_divide(old, {old_rows}) - try_divide(new, {new_rows}))) / 2 AS shift",
    )


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Count rows per class, largest class first."""
    counts = summarize(df, [label], "count(*) AS n_rows")
    return counts.orderBy(counts["n_rows"].desc(), quote(label))
