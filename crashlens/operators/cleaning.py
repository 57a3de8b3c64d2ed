"""Recoding, imputation and collapsing of coded columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from crashlens.functions.codes import collapse, recode, replace_code
from crashlens.functions.sql import literal, quote
from crashlens.functions.statistics import most_frequent
from crashlens.operators.frames import count_patterns, with_column_exprs, summarize
from crashlens.operators.joins import join_lookup
from crashlens.operators.profiling import profile_columns, profile_counts, value_counts
from crashlens.schema import MISSING_CODE
from crashlens.sources.storage import checkpoint


def recode_label(df: DataFrame, column: str, mapping: Mapping[int, int]) -> DataFrame:
    """Recode `column` in a single step and rename it to `label`. Unmapped values pass through."""
    return with_column_exprs(
        df, {column: recode(quote(column), mapping)}
    ).withColumnRenamed(column, "label")


def collapse_codes(
    df: DataFrame, codes: Mapping[str, Sequence[int]], replacement: int = 1
) -> DataFrame:
    """Set each column's listed codes to `replacement`, leaving other values unchanged."""
    return with_column_exprs(
        df,
        {
            name: collapse(quote(name), values, replacement)
            for name, values in codes.items()
        },
    )


def compute_modes(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: int = MISSING_CODE,
    exclude_missing: bool = False,
) -> dict[str, int | None]:
    """Return each column's mode, for imputing sentinel values.

    By default the mode may itself be the sentinel or null. With `exclude_missing` it is the most
    frequent non-missing value, or the sentinel if there is none.
    """
    mode_expr = f"coalesce(known_mode, {sentinel})" if exclude_missing else "mode_value"
    return dict(
        profile_columns(df, columns, sentinel)
        .selectExpr("feature", mode_expr)
        .collect()
    )


def replace_sentinels(
    df: DataFrame, modes: Mapping[str, int | None], sentinel: int = MISSING_CODE
) -> DataFrame:
    """Replace sentinel values with the given mode for each column. Nulls are preserved."""
    dtypes = dict(df.dtypes)
    return with_column_exprs(
        df,
        {
            name: replace_code(
                quote(name), sentinel, f"CAST({literal(mode)} AS {dtypes[name]})"
            )
            for name, mode in modes.items()
        },
    )


def impute_mode(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: int = MISSING_CODE,
    exclude_missing: bool = False,
) -> DataFrame:
    """Replace sentinel values with each column's mode, as returned by `compute_modes`."""
    return replace_sentinels(
        df, compute_modes(df, columns, sentinel, exclude_missing), sentinel
    )


def impute_mode_by_group(
    df: DataFrame, columns: Sequence[str], group_col: str, sentinel: int = MISSING_CODE
) -> DataFrame:
    """Replace sentinel values with the mode of the non-missing values in the row's group.

    Rows with a null `group_col` form their own group. A group with only missing values falls back
    to the global mode. Adds `n_imputed`, the number of values replaced in each row.
    """
    # Wrap the join key in a struct to make the join null-safe.
    keyed_df = df.selectExpr("*", f"struct({quote(group_col)}) AS _group")
    counts_df = checkpoint(
        value_counts(df, columns, [group_col]).filter(f"code != {sentinel}")
    )
    global_profile_df = profile_counts(
        count_patterns(counts_df, ["feature", "code"], "n_rows"), (), sentinel
    )
    global_modes = dict(global_profile_df.selectExpr("feature", "known_mode").collect())
    mode_cols = {name: f"_mode_{index}" for index, name in enumerate(columns)}
    group_modes_df = summarize(
        counts_df.selectExpr("*", f"struct({quote(group_col)}) AS _group"),
        ["_group"],
        *(
            f"{most_frequent('code', 'n_rows', f'feature = {literal(name)}')} AS {mode_col}"
            for name, mode_col in mode_cols.items()
        ),
    )
    impute_exprs = {
        name: replace_code(
            quote(name), sentinel, f"coalesce({mode_cols[name]}, {mode})"
        )
        for name, mode in global_modes.items()
    }
    n_imputed_expr = (
        " + ".join(f"int({quote(name)} <=> {sentinel})" for name in impute_exprs) or "0"
    )
    joined_df = join_lookup(keyed_df, group_modes_df, ["_group"])
    imputed_df = with_column_exprs(
        joined_df, impute_exprs | {"n_imputed": n_imputed_expr}
    )
    return imputed_df.drop("_group", *mode_cols.values())


def fill_invalid(df: DataFrame, fill_values: Mapping[str, int]) -> DataFrame:
    """Replace nulls and negative codes with each column's fill value."""
    return with_column_exprs(
        df,
        {
            name: f"IF({quote(name)} >= 0, {quote(name)}, {value})"
            for name, value in fill_values.items()
        },
    )
