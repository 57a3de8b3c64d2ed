import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm import jobs
from crashlens.llm.decontamination import find_contamination
from crashlens.llm.walk_index import substring_edit_distance
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table, words

# Synthetic benchmark items.
BENCHMARK_ITEMS = {
    item_id: words(1000 + item_id, 10 + item_id) for item_id in range(60)
}


def make_benchmark_df(spark, *extra_rows):
    rows = [(item_id, " ".join(item)) for item_id, item in BENCHMARK_ITEMS.items()]
    return create_local_df(spark, [*rows, *extra_rows], "item_id long, text string")


def min_substring_edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for item_token in item:
        prev_row, row = row, [row[0] + 1]
        for column, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (item_token != text_token),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_contaminated_tokens(doc_id, n_edits):
    rng = random.Random(doc_id)
    item = list(BENCHMARK_ITEMS[doc_id % 60])
    for edit in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(item)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        item[position : position + n_deleted] = words(
            10_000 * edit + doc_id + 5000, n_inserted
        )
    return [
        *words(20_000 + doc_id, doc_id % 40),
        *item,
        *words(30_000 + doc_id, doc_id % 7),
    ]


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=100))
def test_bit_vector_edit_distance_matches_reference(item, text):
    assert substring_edit_distance(item, text) == min_substring_edit_distance(
        item, text
    )


@pytest.mark.parametrize("one_in", [10, 5])
def test_fuzzy_matching_meets_target_recall_and_respects_edit_limit(spark, one_in):
    max_edits = {
        doc_id: len(BENCHMARK_ITEMS[doc_id % 60]) // one_in for doc_id in range(900)
    }
    doc_tokens = {
        i: make_contaminated_tokens(i, limit + 2 * (i >= 600))
        for i, limit in max_edits.items()
    }
    docs = table(
        spark, [(doc_id, " ".join(tokens)) for doc_id, tokens in doc_tokens.items()]
    )
    result = find_contamination(
        docs, make_benchmark_df(spark), max_edit_share=1 / one_in
    )
    matches = set(to_multiset(result.selectExpr("doc_id", "inline(matches)")))
    distances = {
        i: min_substring_edit_distance(BENCHMARK_ITEMS[i % 60], tokens)
        for i, tokens in doc_tokens.items()
    }
    expected = {
        (i, i % 60, distance)
        for i, distance in distances.items()
        if distance <= max_edits[i]
    }
    assert matches <= expected
    assert len(matches) >= 0.95 * len(expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 5000])
def test_finds_all_exact_matches_among_edge_case_rows(spark, block_bytes):
    uppercase_items = {
        i: ",  ".join(item).upper() for i, item in BENCHMARK_ITEMS.items()
    }
    copies = [
        (100 + i, f"{generate_text(i, i % 3)} «{item}»")
        for i, item in uppercase_items.items()
    ]
    distant_matches_doc = (
        200,
        f"{' '.join(BENCHMARK_ITEMS[1])} {generate_text(7, 50_000)}\n{' '.join(BENCHMARK_ITEMS[2])}",
    )
    split_item_docs = [
        (201, " ".join(BENCHMARK_ITEMS[50][:30])),
        (202, " ".join(BENCHMARK_ITEMS[50][30:])),
    ]
    documents = [
        *corpus.make_edge_case_documents(),
        *copies,
        copies[0],
        distant_matches_doc,
        *split_item_docs,
    ]
    edge_case_items = [
        (70, None),
        (71, ""),
        (72, "?!"),
        (None, "two words"),
        (1, " ".join(BENCHMARK_ITEMS[1])),
    ]

    docs = corpus.with_conflicting_columns(table(spark, documents).coalesce(1))
    result = find_contamination(
        docs, make_benchmark_df(spark, *edge_case_items), block_bytes=block_bytes
    )
    expected_matches = {100 + i: [(i, 0)] for i in BENCHMARK_ITEMS} | {
        200: [(1, 0), (2, 0)],
        7: [(None, 0)],
    }
    expected = [
        (doc_id, doc_id in expected_matches, expected_matches.get(doc_id, []))
        for doc_id, _ in documents
    ]
    assert to_multiset(
        result.select("doc_id", "contaminated", "matches")
    ) == to_multiset(expected)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(table(spark, []), make_benchmark_df(spark)).collect() == []
    )
    result = find_contamination(
        table(spark, [(1, "text")]), make_benchmark_df(spark).limit(0)
    )
    assert result.select("contaminated", "matches").collect() == [(False, [])]


def test_job_matches_naive_substring_search(spark, medium_dir):
    def normalize(text):
        return " {} ".format(" ".join(re.findall(r"[^\W_]+", text.casefold())))

    items = pq.read_table(f"{medium_dir}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], normalize(item["text"])) for item in items]
    documents = [
        (doc_id, normalize(text))
        for doc_id, text in corpus.read_stored_documents(medium_dir)
    ]
    expected = [
        (doc_id, i) for doc_id, text in documents for i, item in items if item in text
    ]
    result = jobs.benchmark_contamination(spark, medium_dir)
    assert expected and to_multiset(
        result.selectExpr("doc_id", "explode(matches.item_id)")
    ) == to_multiset(expected)
