"""Newton's method for linear classifiers, with a step and its line search in one aggregation."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row

from crashlens.functions.sql import array, literal, quote
from crashlens.models.training import WEIGHT_COL, TrainingSet
from crashlens.operators.frames import summarize


def build_signed_examples(training_set: TrainingSet, balanced: bool) -> DataFrame:
    """Return each pattern's label-signed feature vector and normalized weight.

    `signed` holds the features and an intercept term, multiplied by the label as -1 or +1.
    `share` is the pattern's weight divided by the number of training rows.
    """
    signed_expr = array(
        f"(2D * label - 1) * {x}" for x in (*map(quote, training_set.features), "1")
    )
    return training_set.weighted_patterns(balanced).selectExpr(
        f"{signed_expr} AS signed", f"{WEIGHT_COL} / {training_set.n_rows} AS share"
    )


def compute_trial_margins(
    examples: DataFrame, trials: Sequence[np.ndarray], **constants: float
) -> DataFrame:
    """Return one row per example and `trial`, with the signed margin in `agreement`."""
    term_indices = range(len(trials[0]))
    # Pass the values as data rather than inlining them in generated code, so Spark compiles
    # this plan only once.
    trial_values = ([*trial.tolist(), *constants.values()] for trial in trials)
    trials_expr = array(array(map(literal, values)) for values in trial_values)
    return examples.selectExpr(
        "*", f"posexplode({trials_expr}) AS (trial, terms)"
    ).selectExpr(
        "*",
        f"{' + '.join(f'signed[{i}] * terms[{i}]' for i in term_indices)} AS agreement",
        *(
            f"terms[{i}] AS {name}"
            for i, name in enumerate(constants, len(term_indices))
        ),
    )


def aggregate_best_trial_derivatives(
    margins_df: DataFrame,
    n_terms: int,
    totals: Mapping[str, str],
    pulls: Mapping[str, str],
    bend: str,
) -> list[Row]:
    """Return one row of aggregated derivatives per term for the trial with the lowest loss.

    `totals` must include a `loss` expression. `pulls` are negative first derivatives of the
    per-row loss with respect to the margin, and `bend` is the second derivative. They are
    aggregated into negative gradients and `curvature`, a row of the Hessian, respectively.
    """
    row_exprs = {**totals, **pulls, "bend": bend}
    exploded_df = margins_df.selectExpr(
        "trial",
        "signed",
        *(f"share * ({expr}) AS {name}" for name, expr in row_exprs.items()),
    ).selectExpr("*", "posexplode(signed) AS (slot, x)")
    derivatives = summarize(
        exploded_df,
        ["trial", "slot"],
        *(f"sum({name}) AS {name}" for name in totals),
        *(f"sum({name} * x) AS {name}" for name in pulls),
        f"{array(f'sum(bend * x * signed[{i}])' for i in range(n_terms))} AS curvature",
    ).collect()
    _, best_trial = min((row.loss, row.trial) for row in derivatives if row.slot == 0)
    return sorted(row for row in derivatives if row.trial == best_trial)


def solve_newton_direction(
    derivatives: Sequence[Row], pull: str = "pull"
) -> np.ndarray:
    """Solve for the Newton direction, using the negative gradient in the column named by `pull`.

    Diagonal scaling makes the solve robust to feature scale, and least squares handles a
    singular Hessian, such as when some features are constant.
    """
    hessian = np.array([row.curvature for row in derivatives])
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    scaled_neg_gradient = np.array([row[pull] for row in derivatives]) / scale
    return (
        np.linalg.lstsq(
            hessian / np.outer(scale, scale), scaled_neg_gradient, rcond=1e-12
        )[0]
        / scale
    )
