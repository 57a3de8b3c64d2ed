"""Linear classifiers represented by their coefficients, with their loss functions."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from crashlens.functions.sql import literal
from crashlens.functions.vectors import dot
from crashlens.models.newton import (
    solve_newton_direction,
    build_signed_examples,
    aggregate_best_trial_derivatives,
    compute_trial_margins,
)
from crashlens.models.training import TrainingSet
from crashlens.reporting import log

INTERCEPT = "intercept"

# High enough that a solver reaches its convergence tolerance before this limit.
CONVERGENCE_MAX_ITER = 1000

# Line search step sizes, evaluated in a single aggregation. An outlier's curvature keeps standard
# Newton steps tiny until its margin is large; the larger step sizes skip that slow phase.
_STEP_SIZES = (0.0, 1.0, 2.0, 6.0, 50.0, 0.4, 0.1, 0.01)
_CONVERGENCE_TOLERANCE = 1e-13
_GAP_THRESHOLD = 1e-4


@dataclass(frozen=True)
class LinearModel:
    """A linear support vector machine that predicts label 1 when `margin` is positive."""

    features: Sequence[str]
    weights: Sequence[float]
    intercept: float

    # Per-row hinge loss. `agreement` is the signed margin: the margin, negated for label 0.
    LOSS = "greatest(1 - agreement, 0D)"

    @property
    def terms(self) -> dict[str, float]:
        """The coefficient of each unscaled feature and the intercept, keyed by name."""
        return dict(zip(self.features, self.weights)) | {INTERCEPT: self.intercept}

    @property
    def margin(self) -> str:
        return f"({literal(self.intercept)} + {dot(self.features, [*map(literal, self.weights)])})"

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `margin` and `prediction` columns."""
        scored_df = df.selectExpr("*", f"{self.margin} AS margin")
        return scored_df.selectExpr("*", "int(margin > 0) AS prediction")

    def mean_loss(self, training: TrainingSet, balanced: bool = False) -> float:
        """Return the mean training loss, macro-averaged over the classes if `balanced`."""
        weighted_df = training.patterns.selectExpr(
            f"(2 * label - 1) * {self.margin} AS agreement",
            f"n_rows * {training.class_weight(balanced)} AS weight",
        )
        return weighted_df.selectExpr(
            f"sum(weight * ({self.LOSS})) / sum(weight)"
        ).first()[0]


class LogisticModel(LinearModel):
    """A linear model whose margin is the log odds of label 1."""

    LOSS = "greatest(-agreement, 0D) + log1p(exp(-abs(agreement)))"

    def score(self, df: DataFrame) -> DataFrame:
        """Add the `p_nonfatal` and `prediction` columns."""
        scored_df = df.selectExpr("*", f"1 / (1 + exp(-{self.margin})) AS p_nonfatal")
        return scored_df.selectExpr("*", "int(p_nonfatal > 0.5D) AS prediction")


def fit_logistic_regression(
    training: TrainingSet, balanced: bool = False, iterations: int = 10
) -> LogisticModel:
    """Fit an unregularised logistic regression with an intercept, using Newton's method.

    Each step runs one aggregation. Logs a warning if the final estimated optimality gap exceeds
    `_GAP_THRESHOLD`.
    """
    examples = build_signed_examples(training, balanced)
    trials = [np.zeros(len(training.features) + 1)]
    for _ in range(iterations + 1):
        derivatives = aggregate_best_trial_derivatives(
            compute_trial_margins(examples, trials).selectExpr(
                "*", "exp(-abs(agreement)) AS odds"
            ),
            len(trials[0]),
            totals={"loss": LogisticModel.LOSS},
            pulls={"pull": "IF(agreement > 0, odds, 1) / (1 + odds)"},
            bend="odds / (1 + odds) / (1 + odds)",
        )
        coefficients, direction = trials[derivatives[0].trial], solve_newton_direction(
            derivatives
        )
        optimality_gap = np.array([row.pull for row in derivatives]) @ direction / 2
        if optimality_gap < _CONVERGENCE_TOLERANCE or (
            len(trials) > 1 and derivatives[0].trial == 0
        ):
            break
        trials = [coefficients + step * direction for step in _STEP_SIZES]
    if optimality_gap > _GAP_THRESHOLD:
        log.warning(
            "The logistic fit ended about %.2g above the lowest loss", optimality_gap
        )
    return LogisticModel(
        training.features, coefficients[:-1].tolist(), float(coefficients[-1])
    )
