"""A common fitting and scoring interface for the study's five classifiers.

Each learner takes a `TrainingSet` containing both classes, and a `balanced` flag that gives them
equal total weight. Each model's `score` adds `prediction` and either `p_nonfatal` or `margin`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from crashlens.functions.sql import literal, eval_once, quote, explode_rows
from crashlens.models.forest import fit_random_forest
from crashlens.models.linear import LinearModel, fit_logistic_regression
from crashlens.models.naive_bayes import NaiveBayes
from crashlens.models.svm import fit_linear_svm
from crashlens.models.training import TrainingSet
from crashlens.models.trees import TreeModel, fit_decision_tree
from crashlens.operators.evaluation import (
    CONFUSION_CELLS,
    METRICS,
    compute_confusion_counts,
)
from crashlens.operators.frames import create_local_df
from crashlens.session import map_concurrently

Classifier = LinearModel | NaiveBayes | TreeModel


def fit_naive_bayes(
    training: TrainingSet, balanced: bool = False, smoothing: float = 1.0
) -> NaiveBayes:
    return NaiveBayes(training.totals, equal_priors=balanced, smoothing=smoothing)


LEARNERS = {
    "decision_tree": fit_decision_tree,
    "logistic_regression": fit_logistic_regression,
    "naive_bayes": fit_naive_bayes,
    "random_forest": fit_random_forest,
    "linear_svm": fit_linear_svm,
}

COMPARISON_DDL = (
    "model string, train_rows bigint, test_rows bigint, "
    "n00 bigint, n01 bigint, n10 bigint, n11 bigint"
)


def fit_all(training: TrainingSet, balanced: bool = False) -> dict[str, Classifier]:
    """Fit all five classifiers, or return an empty dict if either class has no rows.

    The fits run concurrently because each is a sequence of jobs too small to saturate a cluster.
    """
    if not training.has_both_labels:
        return {}
    models = map_concurrently(
        training.patterns.sparkSession,
        lambda fit: fit(training, balanced),
        LEARNERS.values(),
    )
    return dict(zip(LEARNERS, models))


def predict_all(models: Mapping[str, Classifier], df: DataFrame) -> DataFrame:
    """Add a prediction column named after each model, in a single pass over `df`."""
    for name, model in models.items():
        scored_df = model.score(df).selectExpr(
            "*", f"{eval_once('prediction')} AS {quote(name)}"
        )
        df = scored_df.drop("p_nonfatal", "margin", "prediction")
    return df


def compare_models(
    models: Mapping[str, Classifier],
    train_rows: int,
    test_df: DataFrame,
    weight: str = "1",
) -> DataFrame:
    """Return one `COMPARISON_DDL` row per model, or no rows if `test_df` is empty."""
    if not models:
        return create_local_df(test_df.sparkSession, [], COMPARISON_DDL)
    unpivot_expr = explode_rows(
        ["model", "prediction"], ((literal(name), quote(name)) for name in models)
    )
    predictions_df = predict_all(models, test_df).selectExpr(
        "label", f"{weight} AS n_rows", unpivot_expr
    )
    return compute_confusion_counts(predictions_df, ["model"], "n_rows").selectExpr(
        "model",
        f"{train_rows}L AS train_rows",
        f"{METRICS['n_rows']} AS test_rows",
        *CONFUSION_CELLS,
    )
