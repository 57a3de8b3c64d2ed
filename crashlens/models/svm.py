"""An unregularised linear support vector machine, fitted in about ten aggregations.

The hinge loss is not differentiable at a signed margin of 1, and coded features put many rows
exactly there. MLlib's `LinearSVC` spends hundreds of passes on line searches at that point and can
stall before the optimum. This solver takes Newton steps on a smoothed hinge loss and gradually
reduces the smoothing. Its stopping criterion uses an estimate of the duality gap to measure how
close it is to the optimum. Each step is one aggregation over the training patterns.
"""

import numpy as np
from pyspark.sql import DataFrame, Row

from crashlens.models.linear import LinearModel
from crashlens.models.newton import (
    solve_newton_direction,
    build_signed_examples,
    aggregate_best_trial_derivatives,
    compute_trial_margins,
)
from crashlens.models.training import TrainingSet

# Line search step sizes, evaluated in a single aggregation.
_STEP_SIZES = (0.0, 1.0, 0.5, 0.2, 0.05)
_SMOOTHING_DECAY_FACTOR = 5
_MIN_IMPROVEMENT = 1e-12


def fit_linear_svm(
    training: TrainingSet,
    balanced: bool = False,
    iterations: int = 100,
    tolerance: float = 1e-4,
) -> LinearModel:
    """Minimise the mean hinge loss to within about `tolerance`, in at most `iterations` passes."""
    examples = build_signed_examples(training, balanced)
    coefficients = direction = np.zeros(len(training.features) + 1)
    smoothing = 1.0
    for _ in range(iterations):
        trials = [coefficients + step * direction for step in _STEP_SIZES]
        derivatives = _aggregate_smoothed_derivatives(examples, trials, smoothing)
        neg_gradient = np.array([row.pull for row in derivatives])
        if derivatives[0].trial == 0 and neg_gradient @ direction > _MIN_IMPROVEMENT:
            # Backtrack: this is a descent direction, but even the smallest step overshot.
            direction = direction * _STEP_SIZES[-1] / 2
            continue
        coefficients, duality_gap = trials[derivatives[0].trial], derivatives[0].gap
        direction = solve_newton_direction(derivatives)
        expected_decrease = neg_gradient @ direction
        if duality_gap + expected_decrease < tolerance:
            break
        if expected_decrease < duality_gap:
            smoothing /= _SMOOTHING_DECAY_FACTOR
            direction = solve_newton_direction(derivatives, "sharper_pull")
    return LinearModel(
        training.features, coefficients[:-1].tolist(), float(coefficients[-1])
    )


def _aggregate_smoothed_derivatives(
    examples: DataFrame, trials: list[np.ndarray], smoothing: float
) -> list[Row]:
    """Aggregate the derivatives of the smoothed hinge loss for the best trial.

    The per-row loss is (slack + hypot(slack, smoothing)) / 2. `sharper_pull` is the negative
    gradient at the next, smaller smoothing value.
    """

    def build_hypot_expr(width: str) -> str:
        return f"sqrt(slack * slack + {width} * {width})"

    def build_slope_expr(width: str) -> str:
        return f"(1 + slack / {build_hypot_expr(width)}) / 2"

    return aggregate_best_trial_derivatives(
        compute_trial_margins(examples, trials, width=smoothing).selectExpr(
            "*", "1 - agreement AS slack"
        ),
        len(trials[0]),
        totals={
            "loss": f"(slack + {build_hypot_expr('width')}) / 2",
            "gap": f"greatest(slack, 0D) - slack * {build_slope_expr('width')}",
        },
        pulls={
            "pull": build_slope_expr("width"),
            "sharper_pull": build_slope_expr(f"(width / {_SMOOTHING_DECAY_FACTOR})"),
        },
        bend=f"1 / (2 * {build_hypot_expr('width')} * (1 + slack * slack / width / width))",
    )
