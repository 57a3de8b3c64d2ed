"""Jobs that fit classifiers on the balanced sample.

Each returns an empty DataFrame unless the training split contains both classes.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import rules
from crashlens.models.classifiers import LEARNERS, fit_all, predict_all
from crashlens.models.forest import fit_random_forest
from crashlens.models.trees import TreeModel, fit_decision_tree
from crashlens.operators.evaluation import (
    STUDY_METRICS,
    compute_confusion_counts,
    confusion_matrix,
    with_metrics,
)
from crashlens.operators.frames import create_local_df
from crashlens.plans.inputs import PACKED_FEATURES, read_model_table
from crashlens.reporting import log_finding, log_summary
from crashlens.schema import JOINED_KEY

_TEST_ROW_COLUMNS = (*JOINED_KEY, "label", PACKED_FEATURES)


def _predictions(
    spark: SparkSession, data_dir: str, name: str, score: str = "p_nonfatal"
) -> DataFrame:
    """Fit one classifier, log its test metrics and return the scored test rows."""
    table = read_model_table(spark, data_dir)
    if not table.training.has_both_labels:
        return table.test.limit(0).selectExpr(
            *_TEST_ROW_COLUMNS, f"0D AS {score}", "0 AS prediction"
        )
    classifier = LEARNERS[name](table.training)
    scored_df = classifier.score(table.test)
    metrics_df = log_summary(
        f"Quality of {name}",
        with_metrics(compute_confusion_counts(scored_df), *STUDY_METRICS),
    )
    log_summary(f"Confusion matrix of {name}", confusion_matrix(metrics_df))
    if isinstance(classifier, TreeModel):
        log_finding(f"Rules of {name}\n{rules.describe_rules(classifier)}")
    return scored_df.selectExpr(*_TEST_ROW_COLUMNS, score, "prediction")


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out sample with a decision tree (entropy impurity, maximum depth 10)."""
    return _predictions(spark, data_dir, "decision_tree")


def logistic_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out sample with an unregularised logistic regression (10 iterations)."""
    return _predictions(spark, data_dir, "logistic_regression")


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out sample with multinomial naive Bayes."""
    return _predictions(spark, data_dir, "naive_bayes")


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out sample with a random forest (10 entropy trees, maximum depth 5)."""
    return _predictions(spark, data_dir, "random_forest")


def linear_svm_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the held-out sample with an unregularised linear support vector machine."""
    return _predictions(spark, data_dir, "linear_svm", score="margin")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a prediction column for each of the five classifiers, plus their majority vote."""
    table = read_model_table(spark, data_dir)
    if table.training.has_both_labels:
        predictions_df = predict_all(fit_all(table.training), table.test)
    else:
        predictions_df = table.test.limit(0).selectExpr(
            "*", *(f"0 AS {name}" for name in LEARNERS)
        )
    fatal_votes = f"{len(LEARNERS)} - ({' + '.join(LEARNERS)})"
    return predictions_df.selectExpr(
        *_TEST_ROW_COLUMNS, *LEARNERS, f"{fatal_votes} AS fatal_votes"
    ).selectExpr("*", f"IF(2 * fatal_votes > {len(LEARNERS)}, 0, 1) AS vote")


def _build_tree_rule_table(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    table = read_model_table(spark, data_dir)
    if not table.training.has_both_labels:
        return create_local_df(spark, [], rules.RULES_DDL)
    return rules.build_rule_table(
        fit_decision_tree(table.training, **params), table.rows
    )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decision tree's leaves with their feature bounds and row counts.

    Bounds are in feature order, and null means unbounded. A vector belongs to a leaf if each
    value is above its lower bound and at most its upper bound.
    """
    return _build_tree_rule_table(spark, data_dir).selectExpr(
        "leaf_id",
        "depth",
        "lower_bounds",
        "upper_bounds",
        "prediction",
        "fatal_rows",
        "nonfatal_rows",
        "test_fatal_rows + test_nonfatal_rows AS test_rows",
    )


def tree_depth_sweep(
    spark: SparkSession, data_dir: str, max_depth: int = 10
) -> DataFrame:
    """Compare the tree's train and test accuracy at each depth limit, to see where it overfits."""
    return rules.compute_accuracy_by_depth(
        _build_tree_rule_table(spark, data_dir, maxDepth=max_depth), max_depth
    )


def forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the leaves of each tree in the random forest, with their training row counts.

    Bounds are as in `tree_rules`. `p_nonfatal` comes from each tree's bootstrap sample, and its
    mean across trees is the forest's score. Row counts cover the full training split.
    """
    table = read_model_table(spark, data_dir)
    if table.training.has_both_labels:
        forest = fit_random_forest(table.training)
        rows = [
            (tree_id, *leaf)
            for tree_id, leaf_probs in enumerate(forest.shares)
            for leaf in leaf_probs
        ]
        leaf_probs = create_local_df(
            spark, rows, "tree_id int, node_id int, p_nonfatal double"
        )
        leaves_df = rules.build_rule_table(forest, table.rows).join(
            leaf_probs, ["tree_id", "node_id"]
        )
    else:
        leaves_df = create_local_df(spark, [], f"{rules.RULES_DDL}, p_nonfatal double")
    return leaves_df.selectExpr(
        "tree_id",
        "leaf_id",
        "depth",
        "lower_bounds",
        "upper_bounds",
        "p_nonfatal",
        "prediction",
        "fatal_rows",
        "nonfatal_rows",
    )
