"""Multinomial naive Bayes fitted from sufficient statistics.

The model depends only on per-class row counts and feature sums, which are additive. A single
aggregation therefore fits the models for every fold, year or sampling rate, and a stream can
update its model incrementally without rereading history. The parameters match MLlib's.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import DataFrame, Row

from crashlens.design import LABELS
from crashlens.functions.sql import array, literal, quote
from crashlens.functions.vectors import dot
from crashlens.operators.frames import summarize

PARAMETERS_DDL = (
    "label int, feature string, class_rows bigint, feature_sum bigint, "
    "log_prior double, log_weight double"
)


@dataclass(frozen=True)
class ClassTotals:
    """Row counts and feature sums for each label."""

    features: tuple[str, ...]
    rows: tuple[int, ...]
    sums: tuple[tuple[float, ...], ...]

    @staticmethod
    def aggregates(features: Sequence[str], weight: str = "1") -> tuple[str, str]:
        """Return the per-label aggregate expressions that produce the input to `from_rows`."""
        sums_expr = array(
            f"sum({quote(feature)} * bigint({weight}))" for feature in features
        )
        return f"sum({weight}) AS class_rows", f"{sums_expr} AS feature_sums"

    @classmethod
    def from_rows(
        cls, features: Sequence[str], label_rows: Iterable[Row] = ()
    ) -> "ClassTotals":
        counts, sums = [0, 0], [(0,) * len(features)] * 2
        for row in label_rows:
            if row.label not in LABELS:
                raise ValueError(f"labels must be 0 or 1, not {row.label}")
            counts[row.label], sums[row.label] = row.class_rows, tuple(row.feature_sums)
        return cls(tuple(features), tuple(counts), tuple(sums))

    @classmethod
    def from_parameters(
        cls, features: Sequence[str], parameters: Sequence[Row]
    ) -> "ClassTotals":
        """Rebuild the totals from stored `NaiveBayes.parameters` rows."""
        counts = {row.label: row.class_rows for row in parameters}
        sums = {(row.label, row.feature): row.feature_sum for row in parameters}
        return cls(
            tuple(features),
            tuple(counts.get(label, 0) for label in LABELS),
            tuple(
                tuple(sums.get((label, name), 0) for name in features)
                for label in LABELS
            ),
        )

    @property
    def n_rows(self) -> int:
        return sum(self.rows)

    def __add__(self, other: "ClassTotals") -> "ClassTotals":
        sums = tuple(
            tuple(map(add, left, right)) for left, right in zip(self.sums, other.sums)
        )
        return ClassTotals(self.features, tuple(map(add, self.rows, other.rows)), sums)

    def without(self, feature: str) -> "ClassTotals":
        index = self.features.index(feature)
        features, *sums = (
            row[:index] + row[index + 1 :] for row in (self.features, *self.sums)
        )
        return ClassTotals(features, self.rows, tuple(sums))


def compute_class_totals(
    df: DataFrame, features: Sequence[str], weight: str = "1"
) -> ClassTotals:
    totals_df = summarize(df, ["label"], *ClassTotals.aggregates(features, weight))
    return ClassTotals.from_rows(features, totals_df.collect())


def compute_class_totals_by_group(
    df: DataFrame, features: Sequence[str], group_col: str, weight: str = "1"
) -> dict[object, ClassTotals]:
    """Compute totals per value of a low-cardinality column. Unseen values map to empty totals."""
    rows_by_group = defaultdict(list)
    for row in summarize(
        df, [group_col, "label"], *ClassTotals.aggregates(features, weight)
    ).collect():
        rows_by_group[row[group_col]].append(row)
    totals = {
        value: ClassTotals.from_rows(features, rows)
        for value, rows in rows_by_group.items()
    }
    return defaultdict(lambda: ClassTotals.from_rows(features), totals)


def build_prediction_exprs(score_0: str, score_1: str) -> tuple[str, str]:
    """Build the `p_nonfatal` and `prediction` expressions from each label's log score."""
    return (
        f"1 / (1 + exp(({score_0}) - ({score_1}))) AS p_nonfatal",
        f"int(({score_1}) > ({score_0})) AS prediction",
    )


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted naive Bayes model. `equal_priors` is an alternative to rebalancing the classes."""

    totals: ClassTotals
    equal_priors: bool = False
    smoothing: float = 1.0

    def log_prior(self, label: int) -> float:
        """Return the log prior up to a constant shared by both labels, so equal priors give 0."""
        if self.equal_priors:
            return 0.0
        smoothed_count = self.totals.n_rows + len(LABELS) * self.smoothing
        return math.log((self.totals.rows[label] + self.smoothing) / smoothed_count)

    def log_weights(self, label: int) -> dict[str, float]:
        sums = self.totals.sums[label]
        smoothed_sum = sum(sums) + len(sums) * self.smoothing
        return {
            feature: math.log((feature_sum + self.smoothing) / smoothed_sum)
            for feature, feature_sum in zip(self.totals.features, sums)
        }

    def parameters(self) -> list[tuple]:
        """Return one row per label and feature, with the `PARAMETERS_DDL` schema."""
        return [
            (
                label,
                feature,
                self.totals.rows[label],
                feature_sum,
                self.log_prior(label),
                weight,
            )
            for label in LABELS
            for (feature, weight), feature_sum in zip(
                self.log_weights(label).items(), self.totals.sums[label]
            )
        ]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `p_nonfatal` and `prediction` columns."""
        return df.selectExpr(
            "*", *build_prediction_exprs(*map(self._log_score, LABELS))
        )

    def _log_score(self, label: int) -> str:
        weights = [literal(weight) for weight in self.log_weights(label).values()]
        return (
            f"{literal(self.log_prior(label))} + {dot(self.totals.features, weights)}"
        )
