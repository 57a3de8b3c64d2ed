"""Quality rules calibrated to bound the false rejection rate in every stratum.

Implements Learn then Test (Angelopoulos et al., 2021) using only DataFrame operations:

1. Fit a cutoff for each ratio in `quality_signals` on a third of the labelled texts.
2. On the other two thirds, test those cutoffs per stratum, scaled by each of `SLACK_FACTORS`. An
   exact one-sided binomial test compares the false rejection count with the tolerated rate.
3. Select the smallest passing slack for each stratum. A Bonferroni correction divides the error
   probability among the strata. The slack factors need no correction: a smaller slack never rejects
   fewer documents, so they form a fixed-sequence test that stops at the first failure.
"""

from statistics import median_high

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.documents import get_text_column
from crashlens.llm.quality_signals import (
    BASE_COUNT_COLUMNS,
    BASE_FAILED_CONDITION,
    RATIO_EXPRESSIONS,
    compute_text_counts,
)
from crashlens.llm.scratch import Scratch, materialize_result

SLACK_FACTORS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)

_GRID_SIZE = 200
_N_FOLDS = 3


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    false_rejection_cost: float = 5.0,
) -> DataFrame:
    """Evaluate each document against fixed base rules and cutoffs calibrated on `labels`.

    Returns `doc_id`, the base counts, `base_failed`, `kept`, `stratum` as a string, its `slack`,
    and the failed calibrated rules in `broken_rules`. With probability at least
    1 - `error_probability`, the calibrated rules reject at most `max_false_rejection` of the good
    documents that pass the base rules, in all strata simultaneously. A candidate cutoff must reject
    more than `false_rejection_cost` bad documents for each good one it rejects.

    `labels` has `doc_id` and `quality` (1 means good). Null labels are ignored, identical texts are
    deduplicated, and a text is good only if all its labels are. Null is a valid stratum. A stratum
    with too few labels for the guarantee gets a null slack and only the base rules. Null or empty
    text has zero counts and fails the base rules. Duplicate rows get identical results.
    """
    signals = docs.select(
        "doc_id",
        docs[stratum].cast("string").alias("stratum"),
        F.xxhash64(get_text_column(docs)).alias("text_key"),
        compute_text_counts(get_text_column(docs)),
    )
    signals = materialize_result(signals, "quality-signals").withColumn(
        "base_failed", F.expr(BASE_FAILED_CONDITION)
    )
    signals = signals.withColumns(
        {name: F.expr(ratio_expr) for name, ratio_expr in RATIO_EXPRESSIONS.items()}
    )

    with Scratch(docs.sparkSession, "quality-rules") as scratch:
        labelled = scratch.table(
            _join_labels(signals.filter("NOT base_failed"), labels)
        )
        is_training = F.pmod("text_key", F.lit(_N_FOLDS)) == 0
        cutoffs = fit_cutoffs(labelled.filter(is_training), false_rejection_cost)
        holdout = labelled.filter(~is_training & F.col("good"))
        slack_factors = calibrate_slack_factors(
            holdout, cutoffs, max_false_rejection, error_probability
        )
        slack_factors = materialize_result(
            slack_factors, "quality-slacks"
        ).withColumnRenamed("stratum", "certified")

    failed_rules = _get_failed_rules(cutoffs, F.col("slack"))
    return signals.join(slack_factors, F.expr("stratum <=> certified"), "left").select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
        "stratum",
        "slack",
        failed_rules.alias("broken_rules"),
    )


def fit_cutoffs(labelled: DataFrame, false_rejection_cost: float) -> dict[str, float]:
    """Grid search each ratio for the cutoff that best separates good documents from bad.

    Ties resolve to the median grid point. Ratios with no positive gain are omitted.
    """
    binned_gains = (
        labelled.unpivot("good", list(RATIO_EXPRESSIONS), "rule", "share")
        .groupBy("rule", F.ceil(F.col("share") * _GRID_SIZE).alias("step"))
        .agg(
            F.sum(F.when(F.col("good"), -false_rejection_cost).otherwise(1)).alias(
                "gain"
            )
        )
        .groupBy("rule")
        .agg(F.collect_list(F.struct("step", "gain")).alias("steps"))
    )
    gain_above = "aggregate(filter(steps, s -> s.step > point), 0D, (total, s) -> total + s.gain)"
    gain_curves = binned_gains.selectExpr(
        "rule", f"transform(sequence(1, {_GRID_SIZE}), point -> {gain_above})"
    )
    cutoffs = {}
    for rule, gains in sorted(gain_curves.collect()):
        if (max_gain := max(gains)) > 0:
            best_points = [
                point for point, gain in enumerate(gains, 1) if gain == max_gain
            ]
            cutoffs[rule] = median_high(best_points) / _GRID_SIZE
    return cutoffs


def calibrate_slack_factors(
    good_docs: DataFrame,
    cutoffs: dict[str, float],
    max_false_rejection: float,
    error_probability: float,
) -> DataFrame:
    """Return the smallest `slack` per `stratum` that passes on held-out good documents, if any."""
    n_strata = good_docs.select("stratum").distinct().count()
    is_rejected = F.size(_get_failed_rules(cutoffs, F.col("slack"))) > 0
    rejection_counts = (
        good_docs.withColumn("slack", F.explode(F.lit(list(SLACK_FACTORS))))
        .groupBy("stratum", "slack")
        .agg(F.count("*").alias("n_good"), F.count_if(is_rejected).alias("n_rejected"))
    )
    p_value = binomial_cdf(F.col("n_rejected"), F.col("n_good"), max_false_rejection)
    below_max_rate = F.col("n_rejected") < F.col("n_good") * max_false_rejection
    passed = rejection_counts.filter(
        F.when(below_max_rate, p_value * n_strata <= error_probability)
    )
    return passed.groupBy("stratum").agg(F.min("slack").alias("slack"))


def binomial_cdf(k: Column, n: Column, rate: float) -> Column:
    """Return the probability of at most `k` events in `n` trials, summing terms in log space."""

    def add_term(acc: Column, n_events: Column) -> Column:
        log_pmf = acc[0] + F.log((n - n_events + 1) / n_events * (rate / (1 - rate)))
        return F.array(
            log_pmf,
            F.greatest(log_pmf, acc[1]) + F.log1p(F.exp(-F.abs(log_pmf - acc[1]))),
        )

    log_pmf_zero = n * F.log1p(F.lit(-rate))
    event_counts = F.array_remove(F.sequence(F.lit(0), k), 0)
    return F.exp(
        F.aggregate(event_counts, F.array(log_pmf_zero, log_pmf_zero), add_term)[1]
    )


def _join_labels(signals: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = labels.groupBy("doc_id").agg(
        F.every(F.col("quality") == 1).alias("good")
    )
    texts = signals.select(
        "doc_id", "stratum", "text_key", *RATIO_EXPRESSIONS
    ).distinct()
    return (
        texts.join(doc_labels.filter("good IS NOT NULL"), "doc_id")
        .groupBy("stratum", "text_key", *RATIO_EXPRESSIONS)
        .agg(F.every("good").alias("good"))
    )


def _get_failed_rules(cutoffs: dict[str, float], slack: Column) -> Column:
    rule_names = (
        F.when(F.col(rule) > slack * cutoff, rule) for rule, cutoff in cutoffs.items()
    )
    return F.array_compact(F.array(*rule_names).cast("array<string>"))
