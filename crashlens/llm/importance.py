"""Select documents similar to labelled high-quality examples using importance resampling.

A generative bag-of-n-grams model (hashed unigrams and bigrams) is fitted to both the raw and target
corpora. A document's importance weight is its likelihood ratio under the two models, and Gumbel
top-k performs weighted sampling without replacement. See Xie et al., "Data selection for language
models via importance resampling" (2023).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.documents import build_row_key, get_utf8_column
from crashlens.llm.scratch import Scratch
from crashlens.llm.tasks import (
    Columns,
    with_arrow_columns,
    sum_counts,
    split_text_batches,
)
from crashlens.llm.terms import Terms
from crashlens.operators.ordering import with_running_total

CRITERIA = ("quality = 1", "toxic = 0")

_BUCKET_BITS = 17
_N_BUCKETS = 2 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Weights are normalized to this many n-grams to avoid length bias.
_STANDARD_LENGTH = 2048
# Neutral n-grams added to each text, so that one outlier word cannot dominate a short text.
_SMOOTHING_NGRAMS = 100
_PRIOR_COUNT = 1
_NOISE_STDDEVS = 4
_N_FOLDS = 4
_WEIGHT_DDL = "log_weight array<double>"
_CROSS_VALIDATION_WEIGHTS_DDL = f"{_WEIGHT_DDL}, unseen_weight array<double>"


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    criteria: Sequence[str] = CRITERIA,
    k: int | None = None,
    false_rejection_cost: float = 10.0,
    max_labels: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Add a `log_weight` column and a `kept` flag marking the `k` sampled documents.

    `criteria` are SQL predicates on `labels`. The first selects the target from the raw corpus (all
    of `docs`), and each subsequent one filters the previous target. Each criterion has its own
    likelihood ratio and a document takes the minimum, so fluent prose cannot offset a few insults.

    Each log ratio is centered on the threshold that minimizes misclassification cost: a false
    rejection costs `false_rejection_cost` and a false acceptance costs 1. Thresholds are calibrated
    by 4-fold cross-validation over the labelled ids. `k` defaults to the number of documents that
    meet every threshold. At most `max_labels` labelled ids are sampled by hash and broadcast. No
    text is shuffled.

    Null or empty text is scored on its end token only. Null labels are ignored, and an id meets a
    criterion only if all its labels do. Without labels, all documents are kept. Duplicate rows get
    the same noise, so they are kept together even if that exceeds `k`.
    """
    with Scratch(docs.sparkSession, "importance") as scratch:
        criteria_results = scratch.table(
            _evaluate_criteria(labels, criteria, max_labels)
        )
        texts = docs.select(
            "doc_id",
            get_utf8_column(docs).alias("text"),
            # Assign folds by id: holding out every copy of a good text would bias its weight down.
            F.pmod(F.xxhash64("doc_id"), F.lit(_N_FOLDS)).alias("fold"),
            gumbel_noise(docs, seed).alias("noise"),
        ).join(F.broadcast(criteria_results), "doc_id", "left")

        *without_fold, ratios = _fit_log_ratios(texts, len(criteria))
        weight_fn = partial(
            _compute_full_and_out_of_fold_weights,
            ratios,
            np.concatenate(without_fold, axis=1),
        )
        weighted = with_arrow_columns(
            texts,
            weight_fn,
            _CROSS_VALIDATION_WEIGHTS_DDL,
            F.col("text"),
            F.col("fold"),
        )
        out_of_fold_weight = F.when(F.col("n_met").isNotNull(), F.col("unseen_weight"))
        weighted = scratch.table(
            weighted.drop("text").withColumn("unseen_weight", out_of_fold_weight)
        )
        thresholds = F.lit(
            _calibrate_thresholds(weighted, len(criteria), false_rejection_cost)
        )
        log_weight = F.array_min(
            F.zip_with("log_weight", thresholds, lambda x, threshold: x - threshold)
        )
        if k is None:
            k = weighted.filter(log_weight >= 0).count()
        top_k_cutoff = kth_largest(weighted, log_weight + F.col("noise"), k)

    is_sampled = log_weight + gumbel_noise(docs, seed) >= top_k_cutoff
    weighted = with_arrow_columns(
        docs, partial(_compute_weights, ratios), _WEIGHT_DDL, get_utf8_column(docs)
    )
    return weighted.withColumns({"log_weight": log_weight, "kept": is_sampled})


def gumbel_noise(docs: DataFrame, seed: int) -> Column:
    """Return standard Gumbel noise that is deterministic for a given row and seed."""
    row_hash = F.xxhash64(*build_row_key(docs), F.lit(seed))
    return -F.log(-F.log((F.shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52))


def kth_largest(df: DataFrame, value: Column, k: int) -> float:
    """Return the exact k-th largest value without collecting `k` rows.

    Falls back to the minimum if there are fewer than `k` rows.
    """
    counts = df.groupBy(value.alias("value")).agg(F.count("*").alias("n_rows"))
    ranked = with_running_total(counts, [], ["-value"], "n_rows", "n_so_far")
    kth_value = (
        ranked.filter(F.col("n_so_far") - F.col("n_rows") < k)
        .agg(F.min("value"))
        .first()[0]
    )
    return math.inf if kth_value is None else kth_value


def hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram and bigram hash buckets, and the number of terms in each text."""
    terms = Terms.of(texts.to_pylist(), punctuation=True)
    # Subtracting hashes maps all repeated-term bigrams to one bucket, making repetition detectable.
    ngrams = np.stack((terms.hashes, terms.hashes - np.roll(terms.hashes, 1)))
    buckets = (ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.intp)
    buckets[1] += 1 << _BUCKET_BITS
    return buckets, terms.text_ends - terms.text_starts + 1


def log_ratios(
    target: np.ndarray, raw: np.ndarray, squares: np.ndarray | None = None
) -> np.ndarray:
    """Compute log(target model / raw model) per bucket, where the target is a subset of raw.

    The target model differs from the raw model only where the difference in counts is statistically
    significant. Otherwise a small target would penalize every n-gram that it happens to lack.

    By default the variance assumes that n-grams are sampled independently. Given `squares`, the sum
    of squared counts over the raw documents, it assumes document-level sampling instead, so n-grams
    repeated in only a few documents are not significant.
    """
    if not target.any():
        return np.zeros(len(raw))
    target_fraction = target.sum() / raw.sum()
    expected = raw * target_fraction
    stddev = np.sqrt(
        (raw if squares is None else squares) * target_fraction * (1 - target_fraction)
    )
    within_noise = np.abs(target - expected) <= 1 + _NOISE_STDDEVS * stddev
    target_model = np.where(within_noise, expected, target) + _PRIOR_COUNT
    raw_model = expected + _PRIOR_COUNT
    return np.log(target_model / target_model.sum()) - np.log(
        raw_model / raw_model.sum()
    )


def _evaluate_criteria(
    labels: DataFrame, criteria: Sequence[str], max_labels: int
) -> DataFrame:
    """Count the leading criteria each id meets, and flag whether it is known to fail the next."""
    criteria_met = F.array(*(F.every(F.expr(criterion)) for criterion in criteria))
    evaluated = (
        labels.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(criteria_met.alias("meets"))
    )
    n_met = "array_position(concat(transform(meets, m -> m <=> true), array(false)), false) - 1"
    return (
        evaluated.selectExpr(
            "doc_id", f"int({n_met}) AS n_met", "NOT get(meets, n_met) AS fails_next"
        )
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labels)
    )


def _fit_log_ratios(texts: DataFrame, n_criteria: int) -> Iterator[np.ndarray]:
    """Yield log ratios by criterion and bucket: once per held-out fold, then using all labels."""
    # Part 0 holds texts outside the target. The rest have one part per (criteria met, fold) pair.
    training_df = texts.selectExpr(
        "text", f"if(n_met > 0, 1 + (n_met - 1) * {_N_FOLDS} + fold, 0) part"
    )
    n_parts = 1 + n_criteria * _N_FOLDS
    sums = sum_counts(training_df, _count_ngrams, 2 * n_parts * _N_BUCKETS).reshape(
        2, n_parts, -1
    )
    raw = sums[0].sum(axis=0)
    labelled_sums = sums[:, 1:].reshape(2, n_criteria, _N_FOLDS, _N_BUCKETS)
    labelled_totals = labelled_sums.sum(axis=2)
    for held_out in (*np.moveaxis(labelled_sums, 2, 0), 0):
        counts, squares = np.cumsum((labelled_totals - held_out)[:, ::-1], axis=1)[
            :, ::-1
        ]
        # Only later criteria use document-level variance: repetition signals low quality in raw
        # text, but in prose it just reflects the topic.
        conditional_ratios = map(log_ratios, counts[1:], counts, squares)
        yield np.array([log_ratios(counts[0], raw), *conditional_ratios], np.float32)


def _count_ngrams(sums: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate n-gram counts for each part, and squared per-text counts for labelled parts."""
    counts, squares = sums.reshape(2, -1)
    for texts in split_text_batches([batch]):
        buckets, n_terms = hash_ngrams(texts["text"])
        text_indices = np.repeat(np.arange(len(texts)), n_terms)
        offsets = texts["part"].to_numpy()[text_indices] * _N_BUCKETS
        flat_indices = buckets + offsets
        np.add.at(counts, flat_indices.ravel(), 1)
        labelled = np.flatnonzero(offsets)
        text_bucket_keys = flat_indices.take(labelled, axis=1) + text_indices.take(
            labelled
        ) * len(squares)
        unique_keys, key_counts = np.unique(text_bucket_keys, return_counts=True)
        np.add.at(squares, unique_keys % len(squares), key_counts**2)


def _compute_weights(ratios: np.ndarray, texts: pa.Array) -> Columns:
    return [_mean_log_ratios(ratios, *hash_ngrams(texts))]


def _compute_full_and_out_of_fold_weights(
    ratios: np.ndarray, without_fold: np.ndarray, texts: pa.Array, folds: pa.Array
) -> Columns:
    buckets, n_terms = hash_ngrams(texts)
    flat_indices = buckets + np.repeat(folds.to_numpy() * _N_BUCKETS, n_terms)
    out_of_fold_weights = _mean_log_ratios(without_fold, flat_indices, n_terms)
    return _mean_log_ratios(ratios, buckets, n_terms), out_of_fold_weights


def _mean_log_ratios(
    ratios: np.ndarray, indices: np.ndarray, n_terms: np.ndarray
) -> list:
    starts = np.cumsum(n_terms) - n_terms
    per_term = (ratio.take(indices).sum(axis=0, dtype=np.float64) for ratio in ratios)
    sums = np.array([np.add.reduceat(values, starts) for values in per_term])
    return (sums * _STANDARD_LENGTH / (2 * n_terms + _SMOOTHING_NGRAMS)).T.tolist()


def _calibrate_thresholds(
    weighted: DataFrame, n_criteria: int, false_rejection_cost: float
) -> list[float]:
    """Find each criterion's minimum-cost threshold from label counts in unit-width weight bins."""
    weights_expr = "posexplode(coalesce(unseen_weight, log_weight)) AS (step, weight)"
    bins = (
        weighted.selectExpr("*", weights_expr)
        .groupBy("step", F.floor("weight").alias("floor"))
        .agg(
            F.expr("count_if(n_met > step) AS wanted"),
            F.expr("count_if(n_met = step AND fails_next) AS unwanted"),
        )
        .toArrow()
        .sort_by("floor")
    )
    steps, bin_starts, n_positive, n_negative = map(np.array, bins.columns)
    costs = false_rejection_cost * n_positive - n_negative
    step_masks = (steps == step for step in range(n_criteria))
    thresholds = [
        _find_min_cost_threshold(bin_starts[mask], costs[mask]) for mask in step_masks
    ]
    # A criterion with no useful threshold gets -inf and is ignored. Clamp the first threshold so
    # that every document still has a finite weight.
    return [
        max(thresholds[0], float(bin_starts.min(initial=0) - _STANDARD_LENGTH)),
        *thresholds[1:],
    ]


def _find_min_cost_threshold(
    bin_starts: np.ndarray, rejection_costs: np.ndarray
) -> float:
    totals = np.cumsum(rejection_costs) - rejection_costs
    if not (totals < 0).any():
        return -math.inf
    first, last = np.flatnonzero(totals == totals.min())[[0, -1]]
    return float(bin_starts[first - 1] + 1 + bin_starts[last]) / 2
