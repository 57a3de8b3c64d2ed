"""Tests for retraining on a new delivery and saving the best model."""

from collections import Counter

import numpy as np
import pytest

from crashlens.design import FEATURES, PRESENCE_CODES
from crashlens.models.classifiers import LEARNERS
from crashlens.models.scorer import Scorer
from crashlens.plans.inputs import read_patterns
from crashlens.plans.promotion import IN_SERVICE, model_promotion
from crashlens.plans.scoring import score_new_delivery
from tests import made_up
from tests.comparison import assert_same_rows, get_expected_rows, hash_to_unit_interval


def get_labelled_rows(rows, split: str) -> list[tuple[int, dict]]:
    return [
        (int(row["accident_severity"] > 1), row)
        for row in rows
        if row["accident_severity"] in range(4)
        and (hash_to_unit_interval("split:123", row["accident_index"]) < 0.7)
        == (split == "train")
    ]


def compute_confusion_matrix(label_prediction_pairs) -> tuple[int, ...]:
    counts = Counter(label_prediction_pairs)
    return tuple(counts[label, prediction] for label in (0, 1) for prediction in (0, 1))


def fit_reference_naive_bayes(train):
    valid_counts = [
        Counter(row[f] for _, row in train if (row[f] or 0) >= 0) for f in FEATURES
    ]
    modes = [
        min(freq.keys() - {None}, key=lambda code, freq=freq: (-freq[code], code))
        for freq in valid_counts
    ]

    def vectorize(row):
        raw = [row[feature] for feature in FEATURES]
        imputed = [mode if x is None or x < 0 else x for x, mode in zip(raw, modes)]
        return [
            1 if x in PRESENCE_CODES.get(f, ()) else x
            for f, x in zip(FEATURES, imputed)
        ]

    sums = 1 + np.array(
        [np.sum([vectorize(r) for y, r in train if y == c], axis=0) for c in (0, 1)]
    )
    return lambda row: np.argmax(
        np.log(sums / sums.sum(axis=1, keepdims=True)) @ vectorize(row)
    )


def test_best_model_is_saved_and_reproduces_evaluation_results(
    spark, medium_dir, tmp_path
):
    by_model = {
        row.model: row
        for row in model_promotion(spark, medium_dir, str(tmp_path)).collect()
    }
    assert set(by_model) == {IN_SERVICE, *LEARNERS}
    stored_rows, delivery_rows = (
        get_expected_rows(medium_dir, n) for n in ("casualty_join", "csv_casualty_join")
    )

    baseline_scores = get_labelled_rows(
        get_expected_rows(medium_dir, "score_new_delivery"), "test"
    )
    baseline_matrix = compute_confusion_matrix(
        (label, row["prediction"]) for label, row in baseline_scores
    )
    assert by_model[IN_SERVICE][1:6] == (
        len(get_labelled_rows(stored_rows, "train")),
        *baseline_matrix,
    )
    train = get_labelled_rows(stored_rows + delivery_rows, "train")
    predict = fit_reference_naive_bayes(train)
    retrained_matrix = compute_confusion_matrix(
        (label, predict(row)) for label, row in get_labelled_rows(delivery_rows, "test")
    )
    assert by_model["naive_bayes"][1:6] == (len(train), *retrained_matrix)

    (promoted,) = (row for row in by_model.values() if row.chosen)
    assert promoted.balanced_accuracy == max(
        row.balanced_accuracy for row in by_model.values()
    )
    (model_path,) = tmp_path.rglob("chosen")
    scores = score_new_delivery(
        spark, medium_dir, str(tmp_path), str(model_path)
    ).collect()
    assert promoted[2:6] == compute_confusion_matrix(
        (label, row.prediction) for label, row in get_labelled_rows(scores, "test")
    )
    assert len(list(tmp_path.rglob("quarantine"))) == 1


@pytest.mark.parametrize("name", LEARNERS)
def test_classifier_scores_match_after_save_and_load(spark, small_dir, tmp_path, name):
    population = read_patterns(spark, small_dir)
    scorer = population.scorer.using(
        LEARNERS[name](population.training(), balanced=True)
    )
    scorer.save(spark, f"{tmp_path}/scorer")
    loaded_scorer = Scorer.load(spark, f"{tmp_path}/scorer")
    assert_same_rows(
        *(model.score(population.raw).collect() for model in (loaded_scorer, scorer))
    )


def test_keeps_current_model_with_single_class_and_no_delivery(spark, tmp_path):
    tables = made_up.make_single_casualty_tables([{"accident_severity": 1}] * 10)
    (row,) = model_promotion(spark, made_up.write_tables(tmp_path, **tables)).collect()
    assert row.train_rows > 0 and (row.model, *row[2:]) == (
        IN_SERVICE,
        0,
        0,
        0,
        0,
        None,
        True,
    )
