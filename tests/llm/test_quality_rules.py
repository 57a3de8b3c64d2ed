import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crashlens.llm import jobs
from crashlens.llm.definitions import BASE_QUALITY_COUNTS_SQL
from crashlens.llm.quality_rules import (
    apply_quality_rules,
    binomial_cdf,
    calibrate_slack_factors,
)
from crashlens.llm.quality_signals import (
    BASE_COUNT_COLUMNS,
    WORD_PATTERN,
    compute_text_counts,
)
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table

LABELS_DDL = "doc_id long, quality int"


def base_counts(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, gram in enumerate(trigrams)
        if counts[gram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_unlabeled_edge_cases_fall_back_to_base_rules(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    boundary_texts = ["a a a", "a a a a", generate_text(1, 49), generate_text(1, 50)]
    boundary_texts += [half_repeated, f"{half_repeated} a a a a"]
    documents = corpus.make_edge_case_documents() + list(enumerate(boundary_texts, 20))
    docs_df = corpus.with_conflicting_columns(table(spark, documents)).withColumn(
        "lang", F.lit(None)
    )
    result = apply_quality_rules(
        docs_df, create_local_df(spark, [(None, 1), (4, None)], LABELS_DDL)
    )
    expected = [(doc_id, *base_counts(text or "")) for doc_id, text in documents]
    assert to_multiset(
        result.select("doc_id", *BASE_COUNT_COLUMNS, "base_failed")
    ) == to_multiset(expected)
    assert result.where("kept = base_failed OR slack IS NOT NULL").isEmpty()


def test_empty_input_returns_no_rows(spark):
    docs_df = table(spark, []).withColumn("lang", F.lit("en"))
    assert (
        apply_quality_rules(docs_df, create_local_df(spark, [], LABELS_DDL)).collect()
        == []
    )


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark, small_dir, capsys):
    jobs.read_table(spark, small_dir, "documents").select(
        compute_text_counts(F.col("text"))
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_binomial_cdf_matches_exact_probabilities(spark):
    cases = [(0, 1), (0, 90), (3, 200), (10, 10), (950, 20_000)]
    df = create_local_df(spark, cases, "k long, n long")
    for k, n, probability in df.select("*", binomial_cdf(df.k, df.n, 0.05)).collect():
        exact = Fraction(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)), 20**n
        )
        assert probability == pytest.approx(float(exact), rel=1e-9)


def test_calibration_selects_minimum_slack_under_multiple_testing_correction(spark):
    def calibrate(**shares):
        rows = [
            (stratum, share) for stratum, values in shares.items() for share in values
        ]
        high_quality_df = create_local_df(
            spark, rows, "stratum string, symbol_share double"
        )
        return dict(
            calibrate_slack_factors(
                high_quality_df, {"symbol_share": 0.1}, 0.05, 0.05
            ).collect()
        )

    # 0 rejections in 60 gives p = 0.046: significant alone, but not after correcting for three tests.
    small_sample = [0.0] * 60
    needs_slack = [0.0] * 480 + [0.14] * 20
    infeasible = [0.0] * 400 + [2.0] * 100
    assert calibrate(few=small_sample) == {"few": 1.0}
    assert calibrate(few=small_sample, marked=needs_slack, hopeless=infeasible) == {
        "marked": 1.5
    }


def test_thresholds_are_relaxed_for_symbol_heavy_stratum(spark):
    def make_document(doc_id, lang, n_symbols):
        return doc_id, f"{generate_text(doc_id, 80)} {'#' * n_symbols}", lang

    # The low-quality documents contain symbols, as do all high-quality ones in the "code" stratum.
    high_quality = [make_document(i, None, 0) for i in range(300)]
    high_quality += [make_document(i, "code", 100) for i in range(300, 500)]
    low_quality = [make_document(i, None, 100) for i in range(500, 2500)]
    labels = [(doc_id, int(doc_id < 500)) for doc_id in range(2500) if doc_id % 10]
    docs_df = create_local_df(
        spark, high_quality + low_quality, "doc_id long, text string, lang string"
    )
    rows = apply_quality_rules(
        docs_df, create_local_df(spark, labels + labels, LABELS_DDL)
    ).collect()
    assert all(row.kept == (row.doc_id < 500) == (not row.broken_rules) for row in rows)
    slack_by_stratum = {row.stratum: row.slack for row in rows}
    assert slack_by_stratum[None] == 1 < slack_by_stratum["code"]


def test_quality_job_counts_match_reference_sql(spark, medium_dir):
    counts_df = jobs.quality_verdicts(spark, medium_dir).select(
        "doc_id", *BASE_COUNT_COLUMNS, "base_failed"
    )
    assert to_multiset(counts_df) == to_multiset(
        corpus.run_sql(medium_dir, BASE_QUALITY_COUNTS_SQL)
    )


def test_false_rejection_rate_is_within_bound_on_holdout_set(spark, large_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    result = apply_quality_rules(docs_df, labels_df.where("doc_id % 4 != 0")).where(
        "NOT base_failed"
    )
    holdout_df = result.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    pass_rates = (
        holdout_df.groupBy("stratum", "quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert len(pass_rates) == 8
    assert all(
        rate >= 0.95 if quality else rate <= 0.2 for _, quality, rate in pass_rates
    )
