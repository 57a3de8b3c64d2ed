"""Pre-aggregated training data for efficient, reproducible iterative fitting.

Coded features have low cardinality, so the number of distinct (features, label) patterns levels
off as the row count grows. A loss summed over rows equals the same loss summed over patterns
weighted by their counts, so the rows are scanned once and later iterations read only the patterns.

The patterns are hash-partitioned and sorted within partitions, and the partition count depends only
on the number of patterns. A seeded fit is therefore independent of input order and file layout.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.sql import literal, quote
from crashlens.functions.vectors import assemble_features
from crashlens.models.naive_bayes import ClassTotals
from crashlens.operators.frames import count_patterns, summarize
from crashlens.sources.storage import checkpoint

VECTOR_COL = "_vector"
WEIGHT_COL = "_weight"

PATTERNS_PER_PARTITION = 25_000


def with_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the unscaled features, in order, into the MLlib vector column `VECTOR_COL`."""
    return df.withColumn(
        VECTOR_COL, array_to_vector(F.expr(assemble_features(features)))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data aggregated into distinct patterns with row counts.

    `counted` holds the feature columns, `label` and `n_rows`, with no guaranteed row order.
    """

    counted: DataFrame
    n_patterns: int
    totals: ClassTotals

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], weight: str = "1"
    ) -> "TrainingSet":
        patterns_df = checkpoint(count_patterns(df, [*features, "label"], weight))
        label_rows = summarize(
            patterns_df,
            ["label"],
            "count(*) AS n_patterns",
            *ClassTotals.aggregates(features, "n_rows"),
        ).collect()
        n_patterns = sum(row.n_patterns for row in label_rows)
        return cls(patterns_df, n_patterns, ClassTotals.from_rows(features, label_rows))

    @cached_property
    def patterns(self) -> DataFrame:
        """`counted`, deterministically partitioned, sorted and checkpointed for iterative fits."""
        n_partitions = self.n_partitions
        pattern_key = F.expr(
            f"struct({', '.join(map(quote, (*self.features, 'label')))})"
        )
        sorted_df = self.counted.repartition(
            n_partitions, pattern_key
        ).sortWithinPartitions(pattern_key)
        # This coalesce moves no data; it lets Spark skip shuffles when there is a single partition.
        return checkpoint(sorted_df).coalesce(n_partitions)

    @property
    def n_partitions(self) -> int:
        return max(1, math.ceil(self.n_patterns / PATTERNS_PER_PARTITION))

    @property
    def features(self) -> tuple[str, ...]:
        return self.totals.features

    @property
    def n_rows(self) -> int:
        return self.totals.n_rows

    @property
    def has_both_labels(self) -> bool:
        return all(self.totals.rows)

    def class_weight(self, balanced: bool) -> str:
        """Return the per-row class weight as a SQL expression.

        If `balanced`, each label gets half of the total weight; otherwise every row has weight 1.
        """
        if not balanced:
            return "1D"
        fatal_weight, nonfatal_weight = (
            literal(self.n_rows / (2 * count)) for count in self.totals.rows
        )
        return f"IF(label = 0, {fatal_weight}, {nonfatal_weight})"

    def weighted_patterns(self, balanced: bool = False) -> DataFrame:
        """Return the patterns with sample weights in `WEIGHT_COL`, which sum to `self.n_rows`."""
        return self.patterns.selectExpr(
            "*", f"n_rows * {self.class_weight(balanced)} AS {WEIGHT_COL}"
        )
