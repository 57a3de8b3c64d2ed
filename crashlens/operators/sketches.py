"""Single-pass, fixed-memory sketches for columns with too many distinct values to count exactly."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from crashlens.functions.codes import finite_or_null
from crashlens.functions.sql import array, literal, quote, explode_rows
from crashlens.operators.frames import create_local_df, summarize
from crashlens.schema import MISSING_CODE

# Large tables produce too many partial sketches for one task to merge, so merge in two stages.
_MERGE_GROUPS = 512


def _sketch_columns(
    df: DataFrame,
    exprs: dict[str, str],
    build_sketch: Callable[[str], str],
    merge_expr: str,
) -> DataFrame:
    """Return the non-null count `n` and merged `sketch` for each named expression that has values."""
    aliases = [f"item_{i}" for i in range(len(exprs))]
    grouped = df.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
        *(f"{expr} AS {alias}" for expr, alias in zip(exprs.values(), aliases)),
    )
    aggregates = (
        (literal(name), f"count({alias})", build_sketch(alias))
        for name, alias in zip(exprs, aliases)
    )
    partial = summarize(
        grouped, ["merge_group"], explode_rows(["name", "n", "sketch"], aggregates)
    )
    return summarize(
        partial.filter("n > 0"), ["name"], "sum(n) AS n", f"{merge_expr} AS sketch"
    )


def estimate_distinct_counts(
    df: DataFrame, columns: Sequence[str], log2_buckets: int = 14
) -> DataFrame:
    """Return each column's non-null count and a HyperLogLog estimate of its distinct count.

    The default size has a standard error of 0.8%. Non-integer columns are hashed first, because the
    sketch does not support doubles and ignores empty strings.
    """
    integer_columns = {
        name for name, sql_type in df.dtypes if sql_type in ("int", "bigint")
    }
    exprs = {
        name: (
            value
            if name in integer_columns
            else f"IF({value} IS NULL, NULL, xxhash64({value}))"
        )
        for name, value in zip(columns, map(quote, columns))
    }
    merged = _sketch_columns(
        df,
        exprs,
        lambda col: f"hll_sketch_agg({col}, {log2_buckets})",
        "hll_union_agg(sketch)",
    )
    estimates = merged.selectExpr(
        "name AS column_name",
        "n AS n_filled",
        "hll_sketch_estimate(sketch) AS n_distinct",
    )
    all_columns = create_local_df(df.sparkSession, zip(columns), "column_name string")
    return all_columns.join(estimates, "column_name", "left").fillna(0)


def estimate_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    sentinel: int = MISSING_CODE,
    sketch_size: int = 8192,
) -> DataFrame:
    """Estimate percentiles 1 to 99 of each column's non-missing, finite values with a KLL sketch.

    At the default size, the normalized rank error is below 0.04% with 99% confidence.
    """
    exprs = {
        name: f"IF({quote(name)} != {sentinel}, {finite_or_null(quote(name))}, NULL)"
        for name in columns
    }
    merged = _sketch_columns(
        df,
        exprs,
        lambda col: f"kll_sketch_agg_double({col}, {sketch_size})",
        f"kll_merge_agg_double(sketch, {sketch_size})",
    )
    probabilities = array(literal(percent / 100) for percent in range(1, 100))
    quantiles = f"posexplode(kll_sketch_get_quantile_double(sketch, {probabilities}))"
    return merged.selectExpr(
        "name", "n", f"{quantiles} AS (position, boundary)"
    ).selectExpr(
        "name AS feature", "position + 1 AS percent", "n AS n_values", "boundary"
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.002
) -> DataFrame:
    """Find values whose relative frequency among a column's non-null rows is at least `support`.

    The sketch is sized for an error below `support` / 4. Filtering at 0.75 * `support` therefore
    gives no false negatives and excludes all values with a frequency below `support` / 2.
    """
    top_k = math.ceil(2 / support)
    max_tracked = math.ceil(20 / support)
    merged = _sketch_columns(
        df,
        {name: f"string({quote(name)})" for name in columns},
        lambda col: f"approx_top_k_accumulate({col}, {max_tracked}) FILTER (WHERE {col} IS NOT NULL)",
        f"approx_top_k_combine(sketch, {max_tracked})",
    )
    return merged.selectExpr(
        "name AS column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (frequent_value, estimated_rows)",
        "n AS n_filled",
    ).filter(f"estimated_rows >= {literal(0.75 * support)} * n_filled")
