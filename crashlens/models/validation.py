"""Cross-validation, backtesting, sampling rate sweeps and feature ablation for naive Bayes.

Each function takes pattern counts with cleaned features, `label` and `n_rows`. One aggregation fits
all of its models and a second evaluates them, regardless of the number of models.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.design import LABELS
from crashlens.functions.sql import array, literal
from crashlens.functions.vectors import dot
from crashlens.models.naive_bayes import (
    ClassTotals,
    NaiveBayes,
    compute_class_totals_by_group,
    build_prediction_exprs,
)
from crashlens.operators.evaluation import compute_confusion_counts, with_metrics
from crashlens.operators.frames import create_local_df
from crashlens.operators.sampling import IS_TEST, IS_TRAIN

NO_ABLATION = "none"


def cross_validate(
    patterns_df: DataFrame, features: Sequence[str], n_folds: int
) -> DataFrame:
    """Evaluate each `fold` with an equal-prior model fitted on all the other folds."""
    totals = compute_class_totals_by_group(patterns_df, features, "fold", "n_rows")
    empty_totals = ClassTotals.from_rows(features)
    models = {
        fold: NaiveBayes(
            sum(
                (totals[other] for other in range(n_folds) if other != fold),
                empty_totals,
            ),
            equal_priors=True,
        )
        for fold in range(n_folds)
    }
    return _evaluate(patterns_df, features, "fold", models)


def backtest_by_year(patterns_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Run an expanding-window backtest over the four-digit `accident_year`.

    Each year except the first is evaluated with a model fitted on all earlier years.
    """
    dated_df = patterns_df.filter("accident_year IS NOT NULL")
    totals = compute_class_totals_by_group(
        dated_df, features, "accident_year", "n_rows"
    )
    years = sorted(totals)
    cumulative_totals = accumulate(totals[year] for year in years)
    models = {
        year: NaiveBayes(history, equal_priors=True)
        for year, history in zip(years[1:], cumulative_totals)
    }
    return _evaluate(dated_df, features, "accident_year", models)


def sweep_fractions(
    patterns_df: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Fit a model on each nested sample of the train split and evaluate it on the full test split.

    A training pattern's `fraction_percent` is the smallest of `percents` whose sample contains it.
    """
    incremental_totals = compute_class_totals_by_group(
        patterns_df.filter(IS_TRAIN), features, "fraction_percent", "n_rows"
    )
    percents = sorted(percents)
    cumulative_totals = accumulate(incremental_totals[percent] for percent in percents)
    models = {
        percent: NaiveBayes(totals)
        for percent, totals in zip(percents, cumulative_totals)
    }
    test_df = _replicate_per_model(
        patterns_df.filter(IS_TEST), "fraction_percent", models
    )
    return _evaluate(test_df, features, "fraction_percent", models)


def ablate_features(train_totals: ClassTotals, test_df: DataFrame) -> DataFrame:
    """Evaluate one equal-prior model per `left_out` feature, plus a baseline with all features."""
    variants = {name: train_totals.without(name) for name in train_totals.features} | {
        NO_ABLATION: train_totals
    }
    models = {
        name: NaiveBayes(totals, equal_priors=True) for name, totals in variants.items()
    }
    return _evaluate(
        _replicate_per_model(test_df, "left_out", models),
        train_totals.features,
        "left_out",
        models,
    )


def _replicate_per_model(
    patterns_df: DataFrame, key_col: str, models: Mapping
) -> DataFrame:
    return patterns_df.withColumn(
        key_col, F.expr(f"explode({array(map(literal, models))})")
    )


def _evaluate(
    patterns_df: DataFrame,
    features: Sequence[str],
    key_col: str,
    models: Mapping[object, NaiveBayes],
) -> DataFrame:
    """Return confusion counts and balanced accuracy, one row per model.

    Each pattern is scored with the model identified by its `key_col` value.
    """

    def get_coefficients(model: NaiveBayes, label: int) -> list[float]:
        weights = model.log_weights(label)
        return [
            *(weights.get(feature, 0.0) for feature in features),
            model.log_prior(label),
        ]

    def build_log_score_expr(label: int) -> str:
        *weights, prior = (
            f"terms_{label}[{index}]" for index in range(len(features) + 1)
        )
        return f"{prior} + {dot(features, weights)}"

    parameters_df = create_local_df(
        patterns_df.sparkSession,
        [
            (key, m.totals.n_rows, get_coefficients(m, 0), get_coefficients(m, 1))
            for key, m in models.items()
        ],
        f"{key_col} {dict(patterns_df.dtypes)[key_col]}, train_rows bigint, "
        "terms_0 array<double>, terms_1 array<double>",
    )
    scored_df = patterns_df.join(F.broadcast(parameters_df), key_col).selectExpr(
        key_col,
        "train_rows",
        "label",
        "n_rows",
        *build_prediction_exprs(*map(build_log_score_expr, LABELS)),
    )
    padded_df = scored_df.unionByName(
        parameters_df.select(key_col, "train_rows"), allowMissingColumns=True
    )
    counts_df = compute_confusion_counts(padded_df, [key_col, "train_rows"], "n_rows")
    return with_metrics(counts_df, "balanced_accuracy")
