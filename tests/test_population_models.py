"""Tests for the class-weighted models fitted on the full training set."""

import math

import numpy as np
import pytest

from crashlens.datasets.joined import join_reports
from crashlens.design import FEATURES
from crashlens.models.classifiers import LEARNERS
from crashlens.models.scorer import Scorer
from crashlens.plans import population_models
from crashlens.plans.inputs import fit_scorer
from crashlens.sources.tables import read_reports
from tests import brute_force
from tests.brute_force import load_splits, with_intercept
from tests.comparison import assert_same_rows, get_expected_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_optimal_loss(rows, data_dir, loss_fn, min_loss_fn, tolerance):
    train, _ = load_splits(data_dir, "full_model_table")
    assert [row.term for row in rows] == [*FEATURES, "intercept"]
    margins = with_intercept(train.x) @ [row.coefficient for row in rows]
    actual_loss = loss_fn(margins, train.y, train.balanced_weights)
    for row in rows:
        assert (row.loss, row.train_rows) == (pytest.approx(actual_loss), len(train.y))
    assert (
        actual_loss <= min_loss_fn(train.x, train.y, train.balanced_weights) + tolerance
    )


def test_weighted_logistic_fit_converges(spark, data_dir):
    rows = population_models.weighted_logistic_fit(spark, data_dir).collect()
    assert_near_optimal_loss(
        rows, data_dir, brute_force.log_loss, brute_force.lowest_log_loss, 1e-5
    )
    odds_ratios = [pytest.approx(math.exp(-row.coefficient)) for row in rows[:-1]]
    assert [row.fatal_odds_ratio for row in rows] == [*odds_ratios, None]


def test_weighted_svm_fit_converges(spark, data_dir):
    rows = population_models.weighted_svm_fit(spark, data_dir).collect()
    assert_near_optimal_loss(
        rows, data_dir, brute_force.hinge_loss, brute_force.lowest_hinge_loss, 0.002
    )


def test_weighted_tree_matches_exhaustive_search(spark, data_dir):
    train, _ = load_splits(data_dir, "full_model_table")
    total_0, total_1 = np.bincount(train.y).tolist()
    nodes = brute_force.fit_entropy_tree(
        train.x, train.y, 5, (1 / total_0, 1 / total_1)
    )
    expected = [
        (
            node,
            node.bit_length() - 1,
            None if feature_idx is None else FEATURES[feature_idx],
            threshold,
        )
        + (count_0, count_1, int(count_1 * total_0 > count_0 * total_1))
        for node, (feature_idx, threshold, count_0, count_1) in nodes.items()
    ]
    assert_same_rows(
        population_models.weighted_entropy_tree(spark, data_dir).collect(), expected
    )


# Only on the large dataset is the accuracy bound tight enough to fail a model that ignores class weights.
@pytest.mark.parametrize(
    "data_dir", ["large_dir", "medium_dir", "awkward_dir"], indirect=True
)
def test_full_data_study_evaluates_every_model_on_full_test_set(spark, data_dir):
    train, test = load_splits(data_dir, "full_model_table")
    by_model = {
        row.model: row
        for row in population_models.full_data_study(spark, data_dir).collect()
    }
    assert set(by_model) == set(LEARNERS)
    for expected in get_expected_rows(data_dir, "confusion_matrix"):
        for label in (0, 1):
            assert (
                by_model["naive_bayes"][f"n{label}{expected['prediction']}"]
                == expected[f"label_{label}"]
            )
    label_counts = np.bincount(test.y).tolist()
    min_accuracy = (
        by_model["naive_bayes"].balanced_accuracy
        - 0.03
        - 3 / math.sqrt(min(label_counts))
    )
    for row in by_model.values():
        assert (row.train_rows, row.test_rows) == (len(train.y), len(test.y))
        assert [row.n00 + row.n01, row.n10 + row.n11] == label_counts
        assert row.balanced_accuracy >= min_accuracy


def test_scorer_save_load_round_trip(spark, data_dir, tmp_path):
    scorer = fit_scorer(spark, data_dir)
    scorer.save(spark, str(tmp_path / "scorer"))
    loaded_scorer = Scorer.load(spark, str(tmp_path / "scorer"))
    assert loaded_scorer == scorer
    scores_df = loaded_scorer.score(join_reports(read_reports(spark, data_dir)))
    assert scores_df.filter("(p_nonfatal BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
