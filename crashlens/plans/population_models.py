"""Jobs that fit on all training rows, using class weights or equal priors instead of sampling."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import classifiers, linear
from crashlens.models.entropy_tree import fit_balanced_tree
from crashlens.models.naive_bayes import PARAMETERS_DDL, NaiveBayes
from crashlens.models.svm import fit_linear_svm
from crashlens.operators.evaluation import with_metrics
from crashlens.operators.frames import create_local_df
from crashlens.operators.sampling import IS_TEST
from crashlens.plans.inputs import fit_scorer, read_patterns


def naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on all training rows and return its parameters."""
    model = NaiveBayes(fit_scorer(spark, data_dir).totals)
    return create_local_df(spark, model.parameters(), PARAMETERS_DDL)


def full_data_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the five classifiers on the full dataset, evaluated at the true class ratio."""
    population = read_patterns(spark, data_dir)
    training = population.training()
    models = classifiers.fit_all(training, balanced=True)
    test_df = population.rows.filter(IS_TEST)
    counts_df = classifiers.compare_models(
        models, training.n_rows, test_df, population.weight
    )
    return with_metrics(counts_df, "balanced_accuracy")


def _fit_balanced_model(spark: SparkSession, data_dir: str, fit: Callable) -> DataFrame:
    training = read_patterns(spark, data_dir).training()
    rows = []
    if training.has_both_labels:
        model = fit(training, balanced=True, iterations=linear.CONVERGENCE_MAX_ITER)
        loss = model.mean_loss(training, balanced=True)
        rows = [
            (term, value, loss, training.n_rows) for term, value in model.terms.items()
        ]
    schema = "term string, coefficient double, loss double, train_rows bigint"
    return create_local_df(spark, rows, schema)


def weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return its coefficients and odds ratios.

    `fatal_odds_ratio` is the multiplier on the fatal odds for a one-unit increase in a feature.
    `loss` is the average of the two per-class mean log losses.
    """
    coefficients_df = _fit_balanced_model(
        spark, data_dir, linear.fit_logistic_regression
    )
    odds_ratio = (
        f"IF(term = '{linear.INTERCEPT}', NULL, exp(-coefficient)) AS fatal_odds_ratio"
    )
    return coefficients_df.selectExpr(
        "term", "coefficient", odds_ratio, "loss", "train_rows"
    )


def weighted_svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced linear support vector machine and return its coefficients."""
    return _fit_balanced_model(spark, data_dir, fit_linear_svm)


def weighted_entropy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an interpretable, deterministic, class-balanced decision tree of depth 5."""
    return fit_balanced_tree(read_patterns(spark, data_dir).training())
