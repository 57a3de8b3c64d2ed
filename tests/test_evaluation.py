import math

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)

from crashlens.operators import evaluation
from crashlens.operators.frames import create_local_df

MLLIB_METRIC_NAMES = {
    "accuracy": "accuracy",
    "weighted_precision": "weightedPrecision",
    "weighted_recall": "weightedRecall",
    "weighted_f1": "f1",
}


@pytest.mark.parametrize(
    "cells", [(3, 1, 2, 4), (0, 4, 0, 6), (0, 0, 2, 4), (3, 1, 0, 0)]
)
def test_metrics_match_mllib(spark, cells):
    pairs = [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    rows = [pair for pair, n_rows in zip(pairs, cells) for _ in range(n_rows)]
    scored_df = create_local_df(spark, rows, "label double, prediction double")
    counts_df = evaluation.compute_confusion_counts(scored_df)
    metrics = evaluation.with_metrics(counts_df, *evaluation.STUDY_METRICS).first()
    assert metrics[:4] == cells
    for name, mllib_name in MLLIB_METRIC_NAMES.items():
        expected = MulticlassClassificationEvaluator(metricName=mllib_name).evaluate(
            scored_df
        )
        assert metrics[name] == pytest.approx(expected)
    auc = BinaryClassificationEvaluator(rawPredictionCol="prediction").evaluate(
        scored_df
    )
    assert (metrics.auc, metrics.error_rate) == pytest.approx(
        (auc, 1 - metrics.accuracy)
    )
    n00, n01, n10, n11 = cells
    assert evaluation.confusion_matrix(counts_df).collect() == [
        (0, n00, n10),
        (1, n01, n11),
    ]


def test_ranking_auc_matches_pairwise_comparison(spark):
    rows = [(int(i % 3 > 0), (i * 7 % 11) / 10, 1 + i % 4) for i in range(60)]
    fatal, nonfatal = (
        [p for y, p, n in rows if y == label for _ in range(n)] for label in (0, 1)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in nonfatal for neg in fatal
    )
    scored_df = create_local_df(spark, rows, "label int, p_nonfatal double, n int")
    expected = (
        len(fatal),
        len(nonfatal),
        pytest.approx(u_statistic / len(fatal) / len(nonfatal)),
    )
    assert evaluation.ranking_auc(scored_df, weight="n").first() == expected


def test_sweep_flags_scores_at_or_below_threshold(spark):
    thresholds = [percent / 100 for percent in range(101)]
    scores = [
        *thresholds,
        *(math.nextafter(p, target) for p in thresholds for target in (0, 1)),
    ]
    scored_df = create_local_df(
        spark, [(0, p) for p in scores], "label int, p_nonfatal double"
    )
    sweep = sorted(evaluation.sweep_thresholds(scored_df).collect())
    expected = [sum(p <= threshold for p in scores) for threshold in thresholds]
    assert [row.flagged_fatal for row in sweep] == expected
