"""Binary classification metrics over rows with `label`, `prediction` and `p_nonfatal`.

All hard-prediction metrics derive from the four confusion counts, so they share one aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crashlens.functions.sql import literal, explode_rows
from crashlens.functions.statistics import total
from crashlens.operators.frames import summarize
from crashlens.operators.ordering import with_running_total

# Row counts by label (first digit) and prediction (second digit).
CONFUSION_CELLS = ("n00", "n01", "n10", "n11")

_ROW_COUNT = "(n00 + n01 + n10 + n11)"
_RECALL_0 = "try_divide(n00, n00 + n01)"
_RECALL_1 = "try_divide(n11, n10 + n11)"
_PRECISION_0 = "try_divide(n00, n00 + n10)"
_PRECISION_1 = "try_divide(n11, n01 + n11)"
_F1_0 = "try_divide(2 * n00, 2 * n00 + n01 + n10)"
_F1_1 = "try_divide(2 * n11, 2 * n11 + n01 + n10)"
_MEAN_RECALL = f"({_RECALL_0} + {_RECALL_1}) / 2"


def _weighted_average_expr(metric_0: str, metric_1: str) -> str:
    weighted_sum = f"(n00 + n01) * coalesce({metric_0}, 0D) + (n10 + n11) * coalesce({metric_1}, 0D)"
    return f"try_divide({weighted_sum}, {_ROW_COUNT})"


METRICS = {
    "n_rows": _ROW_COUNT,
    "accuracy": f"try_divide(n00 + n11, {_ROW_COUNT})",
    "error_rate": f"try_divide(n01 + n10, {_ROW_COUNT})",
    "weighted_precision": _weighted_average_expr(_PRECISION_0, _PRECISION_1),
    "weighted_recall": _weighted_average_expr(_RECALL_0, _RECALL_1),
    "weighted_f1": _weighted_average_expr(_F1_0, _F1_1),
    # Hard predictions give a single ROC operating point. Match MLlib if only one class is present.
    "auc": f"coalesce({_MEAN_RECALL}, try_divide(n10 + n11, {_ROW_COUNT}))",
    "balanced_accuracy": _MEAN_RECALL,
    "fatal_recall": _RECALL_0,
    "fatal_precision": _PRECISION_0,
}

STUDY_METRICS = (
    "accuracy",
    "error_rate",
    "weighted_precision",
    "weighted_recall",
    "weighted_f1",
    "auc",
)


def compute_confusion_counts(
    scored: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count the `CONFUSION_CELLS` per group. Without `by`, return one row even for empty input."""
    cell_exprs = (
        f"{total(weight, f'label = {cell[1]} AND prediction = {cell[2]}')} AS {cell}"
        for cell in CONFUSION_CELLS
    )
    return summarize(scored, by, *cell_exprs)


def with_metrics(counts: DataFrame, *names: str) -> DataFrame:
    """Add the named `METRICS` to confusion counts. A metric with a zero denominator is null."""
    return counts.selectExpr("*", *(f"{METRICS[name]} AS {name}" for name in names))


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Reshape confusion counts into one row per prediction and one column per label."""
    rows = [("0", "n00", "n10"), ("1", "n01", "n11")]
    return counts.selectExpr(
        *by, explode_rows(["prediction", "label_0", "label_1"], rows)
    )


def _count_labels(scored: DataFrame, by: Sequence[str], weight: str) -> DataFrame:
    return summarize(
        scored,
        by,
        f"{total(weight, 'label = 0')} AS fatal_rows",
        f"{total(weight, 'label = 1')} AS nonfatal_rows",
    )


def ranking_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    weight: str = "1",
    score: str = "p_nonfatal",
) -> DataFrame:
    """Compute exact ROC AUC: the probability that a label 1 row outscores a label 0 row.

    Ties count as half. To avoid building pairs, each distinct score is compared with the cumulative
    count of label 0 rows at or below it.
    """
    per_score = _count_labels(scored, [*by, score], weight)
    cumulative = with_running_total(
        per_score, by, [score], "fatal_rows", "fatal_so_far"
    )
    u_statistic = "sum(nonfatal_rows * (fatal_so_far - fatal_rows / 2))"
    return summarize(
        cumulative,
        by,
        f"{total('fatal_rows')} AS fatal_rows",
        f"{total('nonfatal_rows')} AS nonfatal_rows",
        f"try_divide({u_statistic}, double(sum(fatal_rows)) * sum(nonfatal_rows)) AS auc",
    )


def sweep_thresholds(scored: DataFrame, weight: str = "1") -> DataFrame:
    """Compute metrics for flagging rows as fatal when `p_nonfatal` is at most 0%, 1%, ... 100%."""
    # Floating-point error can push the product past a whole percent, so round and then compare.
    min_threshold_expr = (
        "int(rint(p_nonfatal * 100)) + int(p_nonfatal > rint(p_nonfatal * 100) / 100)"
    )
    binned = scored.selectExpr(
        f"{min_threshold_expr} AS threshold_percent", "label", f"{weight} AS n"
    )
    padding = scored.sparkSession.range(101, numPartitions=1).selectExpr(
        "int(id) AS threshold_percent", "0 AS label", "0 AS n"
    )
    per_threshold = _count_labels(
        binned.unionByName(padding), ["threshold_percent"], "n"
    )
    return per_threshold.selectExpr(
        "threshold_percent",
        "sum(fatal_rows) OVER (ORDER BY threshold_percent) AS flagged_fatal",
        "sum(nonfatal_rows) OVER (ORDER BY threshold_percent) AS flagged_nonfatal",
        "sum(fatal_rows) OVER () AS all_fatal",
        "sum(nonfatal_rows) OVER () AS all_nonfatal",
    ).selectExpr(
        "threshold_percent",
        "flagged_fatal",
        "flagged_nonfatal",
        "try_divide(flagged_fatal, all_fatal) AS fatal_recall",
        "try_divide(flagged_nonfatal, all_nonfatal) AS false_alarm_rate",
        "try_divide(flagged_fatal, flagged_fatal + flagged_nonfatal) AS fatal_precision",
    )


def compute_calibration(
    scored: DataFrame, fatal_prior: float, weight: str = "1", n_bins: int = 10
) -> DataFrame:
    """Compare observed and expected fatal share in equal-width bins of `p_nonfatal`.

    The scores must come from a model trained with equal class priors. They are corrected using
    `fatal_prior`, the true proportion of label 0.
    """
    weighted_fatal = f"(1 - p_nonfatal) * {literal(fatal_prior)}"
    binned = scored.selectExpr(
        f"least(int(p_nonfatal * {n_bins}), {n_bins - 1}) AS band",
        f"{weighted_fatal} / ({weighted_fatal} + p_nonfatal * {literal(1 - fatal_prior)}) AS p_fatal",
        "label",
        f"{weight} AS n",
    )
    fatal_rows = total("n", "label = 0")
    return summarize(
        binned,
        ["band"],
        "sum(n) AS n_rows",
        f"{fatal_rows} AS fatal_rows",
        f"{fatal_rows} / sum(n) AS observed_fatal_share",
        "sum(n * p_fatal) / sum(n) AS expected_fatal_share",
    )
