import json
import random
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from crashlens.llm import bpe, jobs
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.transducers import MergeTransducer, TextTransducer, compute_lookahead
from crashlens.llm.vocabularies import split_at_separators, resolve_vocabulary_path
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, table, utf8

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [*" \n\t \xa0▁，。aZ9_'.é\u0301Σ日😀", "'s", "the", "<s>", "<|endoftext|>"]


@cache
def library(name):
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def make_fuzz_documents():
    """Generate random documents from fragments that tokenizers treat specially."""
    rng = random.Random(0)
    return [(100 + i, "".join(rng.choices(FRAGMENTS, k=i % 60))) for i in range(400)]


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
def test_chunked_token_counts_match_full_text_counts(spark, name):
    documents = corpus.make_edge_case_documents() + make_fuzz_documents()
    texts = [text or "" for _, text in documents]
    if name == PIECES:
        tokens = SentencePieceProcessor(str(resolve_vocabulary_path(name))).encode(
            texts
        )
    else:
        tokens = [reference_token_ids(name, text) for text in texts]
    docs_df = corpus.with_conflicting_columns(table(spark, documents))
    counts_df = count_tokens(
        docs_df, resolve_vocabulary_path(name), piece_chars=1, batch_bytes=1000
    )
    expected = [
        (i, len(utf8(text)), len(ids), "mine")
        for (i, text), ids in zip(documents, tokens)
    ]
    assert to_multiset(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "rank")
    ) == to_multiset(expected)


def test_text_is_split_only_between_word_and_separator():
    assert list(split_at_separators("ab  c. d\nef", " \n", 1)) == [
        "ab",
        "  c. d",
        "\nef",
    ]
    assert list(split_at_separators("", " ", 5)) == [""]


def test_token_counts_job_matches_sentencepiece(spark, medium_dir):
    processor = SentencePieceProcessor(str(resolve_vocabulary_path(PIECES)))
    documents = corpus.read_stored_documents(medium_dir)
    counts = map(len, processor.encode([text for _, text in documents]))
    expected = [
        (i, len(utf8(text)), n, n > 4096) for (i, text), n in zip(documents, counts)
    ]
    assert to_multiset(jobs.token_counts(spark, medium_dir)) == to_multiset(expected)


@pytest.mark.parametrize(("name", "packed"), [(WORDS, True), (BYTES, False)])
def test_encode_and_decode_match_reference_tokenizer(spark, name, packed):
    documents = corpus.make_edge_case_documents() + make_fuzz_documents()
    docs_df = corpus.with_conflicting_columns(table(spark, documents))
    decoded_df = bpe.decode(
        bpe.encode(docs_df, resolve_vocabulary_path(name), packed),
        resolve_vocabulary_path(name),
    )
    expected = []
    for doc_id, text in documents:
        ids = reference_token_ids(name, text)
        stored_ids = np.array(ids, "<u4").tobytes() if packed else ids
        expected.append(
            (doc_id, len(ids), stored_ids, library(name).decode(ids, False))
        )
    assert to_multiset(
        decoded_df.select("doc_id", "n_tokens", "token_ids", "decoded")
    ) == to_multiset(expected)


def test_latin_character_splitting_matches_reference_tokenizer():
    texts = [f"{c}a{c}1{c}.{c} {c}{c}'{c}" for c in map(chr, range(0x300))]
    codec = bpe._Codec.load(resolve_vocabulary_path(WORDS), packed=False)
    _, rows = codec.encode(pa.array(map(utf8, texts), pa.binary()))
    assert [ids.tolist() for ids in rows] == [
        reference_token_ids(WORDS, text) for text in texts
    ]


def test_readable_decoding_returns_normalized_text(spark):
    docs_df = table(spark, [(1, "Größe  of 日本語 😀!")])
    decoded = (
        bpe.round_trip(docs_df, resolve_vocabulary_path(WORDS), readable=True)
        .first()
        .decoded
    )
    assert decoded == "größe of 日本語 😀!"


def test_decode_skips_null_and_unknown_ids(spark):
    encoded_df = create_local_df(
        spark, [(None,), ([None, 64, 10**6],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, resolve_vocabulary_path(BYTES)).select(
        "decoded"
    )
    assert to_multiset(decoded_df) == to_multiset([("",), ("a",)])


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(table(spark, []), resolve_vocabulary_path(WORDS)).collect() == []
    )
    assert (
        count_tokens(table(spark, []), resolve_vocabulary_path(PIECES)).collect() == []
    )


def test_round_trip_job_matches_reference_tokenizer(spark, small_dir):
    expected = []
    for doc_id, text in corpus.read_stored_documents(small_dir):
        ids = reference_token_ids(WORDS, text)
        payloads = np.array(ids, "<u4").tobytes(), utf8(
            library(WORDS).decode(ids, False)
        )
        expected.append(
            (doc_id, len(ids), *(sha256(payload).hexdigest() for payload in payloads))
        )
    assert to_multiset(jobs.bpe_round_trip(spark, small_dir)) == to_multiset(expected)


@settings(max_examples=300, deadline=None)
@given(st.randoms(use_true_random=False), st.text("abc", min_size=30, max_size=200))
def test_streaming_bpe_matches_batch_bpe_for_any_merge_list(rng, word):
    tokens, merges = list("abc"), []
    for _ in range(rng.randint(1, 8)):
        rule = rng.choice(tokens), rng.choice(tokens)
        assume("".join(rule) not in tokens)
        merges.append(rule)
        tokens.append("".join(rule))
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    transducer = MergeTransducer(vocab, merges)
    streamed_ids = []
    for char in word:
        streamed_ids += transducer.feed(char.encode())
        assert len(transducer.held) <= 2 * transducer.lookahead
    batch_ids = [token.id for token in BPE(vocab, merges).tokenize(word)]
    assert streamed_ids + transducer.end_word() == batch_ids


def test_lookahead_depends_only_on_chained_merge_rules():
    assert compute_lookahead([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]) == 4
    assert compute_lookahead([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e")]) == 1
    with pytest.raises(ValueError, match="used before"):
        compute_lookahead([("aa", "a"), ("a", "a")])


def test_long_word_is_encoded_in_constant_memory():
    model = json.loads(resolve_vocabulary_path(WORDS).read_bytes())["model"]
    transducer = MergeTransducer(
        model["vocab"], list(map(tuple, model["merges"])), "</w>"
    )
    word = "".join(corpus.words(1, 2000))
    streamed_ids = transducer.feed(word.encode())
    assert len(transducer.held) <= 2 * transducer.lookahead < len(word) / 4
    assert streamed_ids + transducer.end_word() == reference_token_ids(WORDS, word)


@given(st.lists(st.sampled_from([*"é日😀 a".encode(), 0xFF])))
def test_streaming_utf8_decoding_matches_batch_decoding(data):
    decoder = TextTransducer({byte: bytes([byte]) for byte in range(256)})
    chunks = [decoder.feed(np.array([byte])) for byte in data]
    assert len(decoder.held) < 4
    assert "".join(chunks) + decoder.end_text() == bytes(data).decode(errors="replace")
