import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import jobs
from crashlens.llm.context_trie import (
    BOUNDARY,
    N_SYMBOLS,
    SYMBOL_BITS,
    ContextTrie,
    pack_grams,
)
from crashlens.llm.lm_scoring import score_documents
from tests.comparison import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import generate_text, table, utf8


def extract_ngrams(text, order):
    symbols = (*[BOUNDARY] * order, *text, BOUNDARY)
    return [symbols[start : start + order + 1] for start in range(len(text) + 1)]


def reference_ppm(train_texts, order):
    """Fit a reference PPM model with symbol exclusion and return its log10 scoring function."""
    context_counts = defaultdict(Counter)
    for ngram, count in Counter(
        g for text in train_texts for g in extract_ngrams(text, order)
    ).items():
        for start in range(order + 1):
            context_counts[ngram[start:-1]][ngram[-1]] += count

    @cache
    def probability(ngram):
        prob, excluded = 1.0, set()
        for start in range(order + 1):
            counts = {
                s: n
                for s, n in context_counts[ngram[start:-1]].items()
                if s not in excluded
            }
            if counts:
                prob *= counts.get(ngram[-1], len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if ngram[-1] in counts:
                return prob
            excluded |= counts.keys()
        return prob / (N_SYMBOLS - len(excluded))

    return lambda text: math.fsum(
        math.log10(probability(ngram)) for ngram in extract_ngrams(text, order)
    )


def expected_scores(documents, order):
    rows = [
        (i, i is not None and i % 2 == 0, utf8(text).lower()) for i, text in documents
    ]
    train_texts = [text for _, held_out, text in rows if not held_out]
    score = reference_ppm(train_texts, order)
    unigram_counts = Counter(
        token for text in train_texts for token in [*text.split(), None]
    )
    denominator = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    for doc_id, held_out, text in rows:
        token_counts = [unigram_counts[token] for token in [*text.split(), None]]
        base_score = math.fsum(
            math.log10((count + 0.5) / denominator) for count in token_counts
        )
        n_known = np.count_nonzero(token_counts)
        yield doc_id, held_out, len(
            token_counts
        ), n_known, unigram_counts.total(), base_score, score(text)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 400_000), (2, 0), (6, 300)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    documents = corpus.make_edge_case_documents()
    docs = corpus.with_conflicting_columns(table(spark, documents))
    scores = score_documents(docs, F.expr("doc_id % 2 = 0"), order, broadcast_keys)
    assert_same_rows(
        scores.drop("bits_per_byte").collect(), expected_scores(documents, order)
    )


@pytest.mark.parametrize("context", [b"", b"kalo", b"zzlo", b"zzzz", b"abab"])
def test_next_symbol_probabilities_sum_to_one(context):
    train_ngrams, _ = pack_grams([utf8(generate_text(1)), b"ababab", b""], 4)
    trie = ContextTrie().deepened(*np.unique(train_ngrams, return_counts=True), 4)
    packed_context = pack_grams([context], 4)[0][-1] >> SYMBOL_BITS << SYMBOL_BITS
    probabilities = 10 ** trie.log10_probabilities(
        packed_context + np.arange(N_SYMBOLS)
    )
    assert probabilities.sum() == pytest.approx(1)


def test_untrained_model_assigns_uniform_probabilities(spark):
    (row,) = score_documents(table(spark, [(1, "ab c")]), F.lit(True)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(math.log2(N_SYMBOLS))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(table(spark, []), F.lit(False)).collect() == []


def test_held_out_text_scores_under_three_bits_per_byte(spark, medium_dir):
    scores = jobs.language_model_scores(spark, medium_dir).filter("held_out")
    assert 1 < scores.agg(F.median("bits_per_byte")).first()[0] < 3
