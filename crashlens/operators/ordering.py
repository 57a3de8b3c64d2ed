"""Running totals, ranks and previews that never sort a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.frames import summarize
from crashlens.sources.storage import checkpoint


def with_running_total(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_column: str,
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row.

    The `order_by` expressions sort ascending with nulls first and must uniquely order each group.
    Groups are range-partitioned and summed per partition; only the partition totals are combined.
    """
    ordering = [F.expr(expression) for expression in order_by]
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned = checkpoint(
        df.repartitionByRange(*by, *ordering).withColumn(
            "_range", F.struct(*by, F.spark_partition_id().alias("_number"))
        )
    )
    offset_window = (
        Window.partitionBy(*(f"_range.{column}" for column in by))
        .orderBy("_range._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = summarize(partitioned, ["_range"], f"sum({value}) AS _total").select(
        "_range",
        F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset"),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*ordering)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, "_range")
        .withColumn(
            output_column,
            F.col("_offset") + F.expr(f"sum({value})").over(running_window),
        )
        .drop("_range", "_offset")
    )


def rank_by_frequency(
    counts: DataFrame, value: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `frequency_rank`, ordered by `n_rows` descending and then by `value`."""
    ranked = with_running_total(counts, by, ["-n_rows", value], "1", "frequency_rank")
    return ranked.withColumn("frequency_rank", F.expr("int(frequency_rank)"))


def preview(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered in `place`. Each task keeps only `n` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")
