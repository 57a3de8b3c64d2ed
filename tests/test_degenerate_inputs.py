"""Tests for model jobs on degenerate inputs: empty tables, a single class or constant features."""

import math

import pytest

from crashlens.catalog import JOBS
from tests import made_up
from tests.brute_force import load_splits

PLANS_REQUIRING_BOTH_LABELS = [
    "decision_tree_predictions",
    "logistic_regression_predictions",
    "naive_bayes_predictions",
    "random_forest_predictions",
    "linear_svm_predictions",
    "model_agreement",
    "tree_rules",
    "forest_rules",
    "tree_depth_sweep",
    "forest_feature_importance",
    "screened_feature_model",
    "full_data_study",
    "weighted_logistic_fit",
    "weighted_svm_fit",
    "weighted_entropy_tree",
]
PLANS_REQUIRING_ROWS = [
    "kmeans_clusters",
    "kmeans_fixed_start",
    "cluster_cost",
    "cluster_outliers",
    "kmeans_cost_curve",
    "screened_feature_model",
    "full_data_study",
]


def write_tables_with_severities(output_dir, fatal: int, slight: int) -> str:
    accidents = [{"accident_severity": 1}] * fatal + [{"accident_severity": 3}] * slight
    return made_up.write_tables(
        output_dir, **made_up.make_single_casualty_tables(accidents)
    )


@pytest.fixture(scope="module")
def all_fatal_dir(tmp_path_factory):
    return write_tables_with_severities(
        tmp_path_factory.mktemp("all_fatal"), fatal=20, slight=0
    )


@pytest.fixture(scope="module")
def all_alike_dir(tmp_path_factory):
    return write_tables_with_severities(
        tmp_path_factory.mktemp("all_alike"), fatal=40, slight=600
    )


@pytest.mark.parametrize("name", PLANS_REQUIRING_BOTH_LABELS)
def test_single_class_input_returns_no_rows(spark, all_fatal_dir, name):
    assert JOBS[name](spark, all_fatal_dir).collect() == []


@pytest.mark.parametrize("name", PLANS_REQUIRING_ROWS)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []


def test_constant_features_predict_majority_class(spark, all_alike_dir):
    assert {
        row.vote for row in JOBS["model_agreement"](spark, all_alike_dir).collect()
    } == {0}


def test_constant_features_give_one_leaf_and_one_cluster(spark, all_alike_dir):
    (leaf,) = JOBS["tree_rules"](spark, all_alike_dir).collect()
    assert (leaf.depth, set(leaf.lower_bounds + leaf.upper_bounds)) == (0, {None})
    assert [
        row.depth for row in JOBS["forest_rules"](spark, all_alike_dir).collect()
    ] == [0] * 10
    (root,) = JOBS["weighted_entropy_tree"](spark, all_alike_dir).collect()
    assert (root.node_id, root.feature, root.prediction) == (1, None, 0)
    centers = JOBS["kmeans_clusters"](spark, all_alike_dir).collect()
    assert {(row.cluster_id, row.center, row.cost) for row in centers} == {
        (0, 1.0, 0.0)
    }


def test_no_selected_features_gives_intercept_only_model(spark, all_alike_dir):
    labels = load_splits(all_alike_dir, "model_table")[0].y
    log_odds = math.log(labels.sum() / (labels == 0).sum())
    (row,) = JOBS["screened_feature_model"](spark, all_alike_dir).collect()
    assert row == ("intercept", None, pytest.approx(log_odds))
