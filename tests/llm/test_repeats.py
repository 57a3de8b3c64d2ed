import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashlens.llm import jobs, repeats
from crashlens.llm.definitions import REPEATED_PASSAGES_SQL
from crashlens.llm.substring_dedup import find_maximal_repeats, remove_repeated_passages
from crashlens.llm.suffix_array_dedup import (
    _SuffixArrayIndex,
    remove_repeated_bytes,
    build_suffix_array,
)
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table, utf8


def sliding_windows(sequence, width):
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def split_repeated_spans(sequence, width, is_repeated):
    """Return the maximal spans covered by repeated windows, and the symbols outside those spans."""
    mask = bytearray(len(sequence))
    for start, window in enumerate(sliding_windows(sequence, width)):
        if is_repeated(window):
            mask[start : start + width] = b"\1" * width
    spans = [match.span() for match in re.finditer(b"\1+", mask)]
    return spans, [
        symbol for symbol, is_removed in zip(sequence, mask) if not is_removed
    ]


def expected_byte_dedup(documents, width):
    counts = Counter(
        window for _, text in documents for window in sliding_windows(utf8(text), width)
    )
    for doc_id, text in documents:
        spans, retained = split_repeated_spans(
            utf8(text), width, lambda window: counts[window] > 1
        )
        yield doc_id, len(utf8(text)), len(utf8(text)) - len(retained), spans, bytes(
            retained
        )


def expected_passage_dedup(documents, width):
    ranked = [
        (np.inf if i is None else i, i, tuple(utf8(text).split()))
        for i, text in documents
    ]
    min_ranks = {}
    for rank, _, words in ranked:
        for window in sliding_windows(words, width):
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    for rank, doc_id, words in ranked:
        spans, retained = split_repeated_spans(
            words, width, lambda window, rank=rank: min_ranks[window] < rank
        )
        yield doc_id, len(words), len(words) - len(retained), spans, b" ".join(
            retained
        ).decode()


def make_overlapping_texts(seed, alphabet, separator, passage_length):
    """Yield documents that share parts of three passages; a small alphabet causes many near matches."""
    rng = random.Random(seed)
    passages = [rng.choices(alphabet, k=passage_length) for _ in range(3)]
    for _ in range(150):
        symbols = []
        for passage in rng.choices(passages, k=rng.randint(0, 3)):
            symbols += rng.choices(alphabet, k=rng.randint(0, passage_length // 2))
            symbols += passage[
                rng.randint(0, 2) * 5 : passage_length - rng.randint(0, 2) * 5
            ]
        yield rng.randint(0, 120), separator.join(symbols)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60))
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, int)).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("\0a", max_size=6), st.text("\0a", max_size=6)), min_size=2
    )
)
def test_padding_does_not_match_zero_bytes(contexts):
    texts = [
        utf8(f"{prefix}{'x' * 20}#{'y' * 19}{suffix}") for prefix, suffix in contexts
    ]
    batch = pa.record_batch(
        {"text": texts, "lead": [text.index(b"#") for text in texts]}
    )
    starts, ends = _SuffixArrayIndex(40, False, 100).search(batch)
    counts = Counter(window for text in texts for window in sliding_windows(text, 40))
    for text, start, end in zip(texts, starts, ends):
        spans, _ = split_repeated_spans(text, 40, lambda window: counts[window] > 1)
        assert [(start, end)] == spans


def test_finds_maximal_repeats_of_at_least_min_words():
    texts = [
        text.split()
        for text in (b"a b X c d e", b"z b X c d e", b"a b X c y", b"q X r")
    ]
    actual = find_maximal_repeats(texts, anchors=[2, 2, 2, 1], min_words=4)
    assert sorted(actual) == [(1, 4, [0, 1]), (2, 2, [0, 2])]


@pytest.mark.parametrize(("width", "group_pieces"), [(7, 2048), (43, 2048), (24, 3)])
def test_byte_dedup_matches_brute_force_across_group_sizes(spark, width, group_pieces):
    documents = list(make_overlapping_texts(width, "\0aé", "", 45))
    result = remove_repeated_bytes(
        table(spark, documents), width, group_pieces=group_pieces
    )
    assert to_multiset(result.drop("text")) == to_multiset(
        expected_byte_dedup(documents, width)
    )


@pytest.mark.parametrize(("width", "group_pieces"), [(1, 2048), (30, 2048), (21, 3)])
def test_passage_dedup_matches_brute_force_across_group_sizes(
    spark, width, group_pieces
):
    documents = list(make_overlapping_texts(width, ["ab", "ba", "Ab"], " \n", 40))
    result = remove_repeated_passages(table(spark, documents), width, group_pieces)
    assert to_multiset(result.drop("text")) == to_multiset(
        expected_passage_dedup(documents, width)
    )


def test_group_size_is_bounded_when_all_documents_share_a_passage(spark, monkeypatch):
    max_group_sizes = []

    def map_groups_spy(df, key, *args, original=repeats.map_groups):
        max_group_sizes.append(
            df.groupBy(key).count().agg({"count": "max"}).first()[0] or 0
        )
        return original(df, key, *args)

    monkeypatch.setattr(repeats, "map_groups", map_groups_spy)
    documents = [
        (
            i,
            f"{generate_text(i, 60)} {generate_text(0, 70)} {generate_text(-i - 999, 60)}",
        )
        for i in range(1, 300)
    ]
    result = remove_repeated_passages(table(spark, documents), group_pieces=20)
    assert to_multiset(result.drop("text")) == to_multiset(
        expected_passage_dedup(documents, 50)
    )
    assert len(max_group_sizes) > 1 and max(max_group_sizes) <= 20


def test_byte_dedup_matches_brute_force_on_edge_cases(spark):
    documents = [
        *corpus.make_edge_case_documents(),
        (13, generate_text(6, 70_000)[230_000:250_000]),
    ]
    result = remove_repeated_bytes(
        corpus.with_conflicting_columns(table(spark, documents))
    )
    columns = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    assert to_multiset(result.select(columns)) == to_multiset(
        expected_byte_dedup(documents, 200)
    )
    assert set(to_multiset(result.select("rank", "text_key", "`a.b`"))) == {
        ("mine",) * 3
    }


def test_passage_dedup_matches_brute_force_on_edge_cases(spark):
    documents = [*corpus.make_edge_case_documents(), (13, generate_text(1))]
    result = remove_repeated_passages(
        corpus.with_conflicting_columns(table(spark, documents))
    )
    columns = ["doc_id", "n_words", "n_removed", "spans", "kept"]
    assert to_multiset(result.select(columns)) == to_multiset(
        expected_passage_dedup(documents, 50)
    )


def test_whole_characters_option_removes_partially_repeated_characters(spark):
    # é and ĩ end in the same byte; à and á begin with the same byte.
    documents = [(1, "xé0123456789ày"), (2, "zĩ0123456789áw")]
    result = remove_repeated_bytes(table(spark, documents), 10, whole_characters=True)
    assert to_multiset(result.selectExpr("string(kept)", "n_removed")) == to_multiset(
        [("xy", 14), ("zw", 14)]
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(table(spark, [])).collect() == []


def test_repeated_bytes_job_matches_brute_force(spark, small_dir):
    deduped_rows = expected_byte_dedup(corpus.read_stored_documents(small_dir), 200)
    expected = [
        (*fields, len(spans), sha256(retained).hexdigest())
        for *fields, spans, retained in deduped_rows
    ]
    assert to_multiset(jobs.repeated_bytes(spark, small_dir)) == to_multiset(expected)


def test_repeated_passages_job_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_sql(medium_dir, REPEATED_PASSAGES_SQL)
    assert to_multiset(jobs.repeated_passages(spark, medium_dir)) == to_multiset(
        expected
    )
