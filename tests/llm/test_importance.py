import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm.importance import (
    gumbel_noise,
    kth_largest,
    log_ratios,
    resample_by_importance,
)
from crashlens.llm.jobs import read_table
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table

LABELS_DDL = "doc_id long, quality int, toxic int"


def test_selection_agrees_with_held_out_labels(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    selection = resample_by_importance(docs, labels.filter("doc_id % 4 != 0"))
    held_out_df = selection.join(labels.filter("doc_id % 4 = 0"), "doc_id")
    clean_keep_rate, low_quality_keep_rate, toxic_keep_rate = held_out_df.selectExpr(
        "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        "avg(int(kept)) FILTER (WHERE quality = 0)",
        "avg(int(kept)) FILTER (WHERE toxic = 1)",
    ).first()
    assert (
        clean_keep_rate > 0.99
        and low_quality_keep_rate < 0.02
        and toxic_keep_rate < 0.1
    )


def test_same_seed_samples_same_k_rows_regardless_of_partitioning(spark):
    docs = table(spark, [(i, generate_text(i, 20)) for i in range(200)])
    empty_labels = create_local_df(spark, [], LABELS_DDL)
    baseline, repartitioned, reseeded = (
        to_multiset(
            resample_by_importance(df, empty_labels, k=30, seed=seed)
            .filter("kept")
            .select("doc_id")
        )
        for df, seed in ((docs, 0), (docs.repartition(3), 0), (docs, 1))
    )
    assert (
        baseline == repartitioned != reseeded and len(baseline) == len(reseeded) == 30
    )


def test_gumbel_max_samples_in_proportion_to_weight(spark):
    df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", "id % 3 + 1 AS weight"
    )
    sampled_weight = F.max_by("weight", F.log("weight") + gumbel_noise(df, seed=0))
    counts = to_multiset(
        df.groupBy(F.expr("doc_id div 3"))
        .agg(sampled_weight.alias("winner"))
        .select("winner")
    )
    frequencies = [counts[(weight,)] / 10_000 for weight in (1, 2, 3)]
    assert frequencies == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=0.02)


@pytest.mark.parametrize(("k", "expected"), [(0, math.inf), (3, 9), (4, 8), (99, 0)])
def test_kth_largest_counts_ties(spark, k, expected):
    assert kth_largest(spark.range(30), F.col("id") % 10, k) == expected


def test_log_ratios_ignore_insignificant_differences():
    raw = np.array([90_000, 4, 3, 1000])
    target = np.array([45_500, 0, 3, 0])
    common, rare_absent, rare_overrepresented, frequent_absent = log_ratios(target, raw)
    assert common == pytest.approx(rare_absent) == pytest.approx(rare_overrepresented)
    assert frequent_absent < -4


def test_log_ratios_discount_repeats_within_one_document():
    raw = np.array([90_000, 40, 40])
    target = np.array([80_000, 0, 0])
    common, in_one_doc, in_forty_docs = log_ratios(
        target, raw, squares=np.array([900_000, 40**2, 40])
    )
    assert in_one_doc == pytest.approx(common) and in_forty_docs < -3


def test_word_repeated_in_one_toxic_document_causes_no_false_positives(spark):
    # Synthetic toxic texts: "grumph" stands for an insult, and "heron" is a harmless topic.
    texts = {i: generate_text(i) + " grumph" * 3 * (i % 5 == 0) for i in range(300)}
    texts[0] += "".join(f" heron {word}" for word in corpus.words(0, 200))
    texts |= {
        300: generate_text(300).replace(" ", " heron ", 8),
        301: f"{generate_text(301)} grumph grumph grumph",
    }
    labels = create_local_df(
        spark, [(i, 1, int(i % 5 == 0)) for i in range(300)], LABELS_DDL
    )
    dropped_df = resample_by_importance(table(spark, texts.items()), labels).filter(
        "NOT kept"
    )
    assert {row.doc_id for row in dropped_df.collect()} == {*range(0, 300, 5), 301}


def test_returns_one_row_per_edge_case_document(spark):
    # Synthetic low-quality text: prose with a marker after every word.
    labelled_docs = [
        (100 + i, generate_text(i).replace(" ", "### " if i % 3 == 0 else " "))
        for i in range(90)
    ]
    labels = [(doc_id, int("#" not in text), 0) for doc_id, text in labelled_docs]
    labels += [
        (None, 0, 0),
        (101, None, None),
        (102, 1, None),
        (100, 1, 0),
        (4, 1, 0),
        (999, 1, 0),
    ]
    documents = corpus.make_edge_case_documents() + labelled_docs
    docs = corpus.with_conflicting_columns(table(spark, documents))
    rows = resample_by_importance(
        docs, create_local_df(spark, labels, LABELS_DDL)
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in rows) == to_multiset(documents)
    assert all(math.isfinite(row.log_weight) and row.noise == "mine" for row in rows)
    prose_rows = [row for row in rows if row.doc_id in (4, 9, *range(100, 190))]
    assert all(row.kept == ("#" not in row.text) for row in prose_rows)


def test_keeps_heavily_duplicated_clean_documents_and_drops_low_quality(spark):
    clean_duplicates = [(i, generate_text(i % 12)) for i in range(600)]
    # Synthetic low-quality text: prose with a marker after some of its words.
    low_quality_docs = [
        (i, generate_text(i).replace(" ", "### ", 30)) for i in range(600, 700)
    ]
    labels = create_local_df(
        spark, [(i, int(i < 600), 0) for i in range(700) if i % 5], LABELS_DDL
    )
    selection = resample_by_importance(
        table(spark, clean_duplicates + low_quality_docs), labels
    )
    assert to_multiset(
        selection.filter("kept").select("doc_id", "text")
    ) == to_multiset(clean_duplicates)


def test_empty_labels_keep_all_rows_and_empty_corpus_returns_no_rows(spark):
    empty_labels = create_local_df(spark, [], LABELS_DDL)
    selection = resample_by_importance(
        table(spark, corpus.make_edge_case_documents()), empty_labels
    )
    assert selection.filter("kept").count() == len(corpus.make_edge_case_documents())
    assert resample_by_importance(table(spark, []), empty_labels).collect() == []
