"""Deduplication of records that were received more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlens.operators.frames import summarize


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str], *aggregates: str
) -> DataFrame:
    """Return the latest record's `received_at` and integer `value_columns` per key, plus `aggregates`.

    Ties go to the smallest values, in column order, nulls last. Using an aggregate lets each task
    deduplicate before the shuffle, and versions can be merged incrementally in any order.
    """
    # Bitwise NOT reverses integer ordering and, unlike negation, cannot overflow.
    tiebreakers = ", ".join(f"~{name} AS {name}" for name in value_columns)
    latest = summarize(
        df, keys, f"max(struct(received_at, {tiebreakers})) AS latest", *aggregates
    )
    return latest.selectExpr(
        *keys,
        "latest.received_at",
        *(f"~latest.{name} AS {name}" for name in value_columns),
        *latest.columns[len(keys) + 1 :],
    )
