"""Jobs that evaluate the quality and stability of naive Bayes fitted on all training rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.population import Population
from crashlens.design import FATAL, FEATURES, STANDARD
from crashlens.functions.draws import draw_below
from crashlens.models import validation
from crashlens.models.naive_bayes import NaiveBayes
from crashlens.operators import evaluation
from crashlens.operators.sampling import IS_TEST, assign_folds, sample_digest_expr
from crashlens.plans.inputs import read_patterns, read_split
from crashlens.schema import ACCIDENT_KEY, JOINED_KEY


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate predictions against labels on all held-out rows."""
    test_df = read_patterns(spark, data_dir).scored().filter(IS_TEST)
    return evaluation.confusion_matrix(
        evaluation.compute_confusion_counts(test_df, weight="n_rows")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, error rate, weighted precision, recall and F1, and AUC for each split."""
    scored_df = read_patterns(spark, data_dir).scored()
    counts_df = evaluation.compute_confusion_counts(scored_df, ["split"], "n_rows")
    metrics_df = evaluation.with_metrics(counts_df, "n_rows", *evaluation.STUDY_METRICS)
    return metrics_df.drop(*evaluation.CONFUSION_CELLS)


def metrics_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate held-out predictions per police force, to find where fatal accidents are missed."""
    test_df = read_patterns(spark, data_dir, "police_force").scored().filter(IS_TEST)
    counts_df = evaluation.compute_confusion_counts(test_df, ["police_force"], "n_rows")
    return evaluation.with_metrics(
        counts_df, "accuracy", "fatal_recall", "fatal_precision", "balanced_accuracy"
    )


def ranking_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the predicted probabilities for each split."""
    return evaluation.ranking_auc(
        read_patterns(spark, data_dir).scored(), ["split"], "n_rows"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives for the fatal class at each threshold, to help choose one.

    A held-out row is flagged as fatal if its `p_nonfatal` is at most `threshold_percent` / 100.
    """
    test_df = read_patterns(spark, data_dir).scored().filter(IS_TEST)
    return evaluation.sweep_thresholds(test_df, "n_rows")


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of held-out scores after adjusting them to the true class prior."""
    population = read_patterns(spark, data_dir)
    fatal_prior = math.exp(NaiveBayes(population.scorer.totals).log_prior(FATAL))
    return evaluation.compute_calibration(
        population.scored().filter(IS_TEST), fatal_prior, "n_rows"
    )


def sampling_fraction_sweep(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (1, 2, 5, 10, 25, 100)
) -> DataFrame:
    """Refit at several sampling rates for non-fatal rows, to validate the choice of 2%."""
    digest = sample_digest_expr(JOINED_KEY, STANDARD.sample_seed)
    when_clauses = " ".join(
        f"WHEN {draw_below('digest', p / 100)} THEN {p}" for p in sorted(percents)
    )
    min_sample_percent = f"""
        CASE WHEN {IS_TEST} THEN NULL WHEN label = {FATAL} THEN {min(percents)} {when_clauses} END"""
    casualties_df = (
        read_split(spark, data_dir)
        .selectExpr("*", f"{digest} AS digest")
        .selectExpr("*", f"{min_sample_percent} AS fraction_percent")
    )
    population = Population.by_pattern(casualties_df, "fraction_percent")
    return validation.sweep_fractions(population.rows, FEATURES, percents)


def cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation grouped by accident, to measure sensitivity to the split."""
    casualties_df = assign_folds(
        read_split(spark, data_dir), ACCIDENT_KEY, folds, STANDARD.split_seed
    )
    population = Population.by_pattern(casualties_df, "fold")
    return validation.cross_validate(population.rows, FEATURES, folds)


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining: predict each year with a model fitted on all earlier years."""
    population = read_patterns(spark, data_dir, "accident_year")
    return validation.backtest_by_year(population.rows, FEATURES)


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit without each feature in turn, to measure its contribution."""
    population = read_patterns(spark, data_dir)
    test_df = population.rows.filter(IS_TEST)
    return validation.ablate_features(population.scorer.totals, test_df).drop(
        "train_rows"
    )
