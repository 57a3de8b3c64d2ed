"""Score documents with a byte-level PPM model and a unigram baseline trained on the corpus."""

from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.context_trie import (
    MAX_ORDER,
    SYMBOL_BITS,
    ContextTrie,
    gram_mask,
    pack_grams,
)
from crashlens.llm.documents import get_utf8_column
from crashlens.llm.lookups import Lookup, count_keys, sum_lookups
from crashlens.llm.scratch import Scratch
from crashlens.llm.tasks import Columns, map_groups

# Contexts that end in the same two bytes form a subtree, and the levels above them are shared.
_SUBTREE_ORDER = 2
_END_TOKEN = b""


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 4, max_broadcast_keys: int = 400_000
) -> DataFrame:
    """Train on documents that are not `held_out`, then score all documents. A-Z is lowercased.

    Returns `doc_id`, `held_out` and:

    - `score`: log10 probability of the text's bytes and end token under PPM with contexts of up to
      `order` bytes.
    - `bits_per_byte`: code length per byte, counting the end token as one byte.
    - `base_score`: log10 probability under a word unigram model with add-0.5 smoothing.
    - `n_tokens`: number of words, split on ASCII whitespace, plus the end token.
    - `n_known`: number of those tokens seen in training.
    - `train_tokens`: total number of training tokens.

    Null or empty text contains only the end token. A null `held_out` is treated as false. Training
    rows are not deduplicated. With no training data, all bytes are equally likely. Neither model is
    pruned; `max_broadcast_keys` affects performance only.
    """
    if not _SUBTREE_ORDER <= order <= MAX_ORDER:
        raise ValueError(f"order must be from {_SUBTREE_ORDER} to {MAX_ORDER}")
    is_training = ~F.coalesce(held_out, F.lit(False))
    texts = docs.select(
        "doc_id", is_training.alias("learn"), get_utf8_column(docs).alias("text")
    )
    texts = texts.withColumn("n_symbols", F.length("text") + 1)
    with Scratch(docs.sparkSession, "language-model") as scratch:
        word_model, train_tokens = _train_word_model(texts, scratch)
        models = [word_model, _train_byte_model(texts, order, scratch)]
        scores = sum_lookups(texts, models, max_broadcast_keys, scratch)
    return scores.selectExpr(
        "doc_id",
        "NOT learn AS held_out",
        "bigint(n_tokens)",
        "bigint(n_known)",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "-score * log2(10) / n_symbols AS bits_per_byte",
    )


def _train_word_model(texts: DataFrame, scratch: Scratch) -> tuple[Lookup, int]:
    counts = scratch.table(count_keys(texts, _tokenize, "binary"))
    n_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(n_learned), 0)", "count_if(n_learned > 0)"
    ).first()
    table = counts.withColumns(
        {
            "base_score": F.log10(
                (F.col("n_learned") + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))
            ),
            "n_known": F.expr("int(n_learned > 0)"),
            "n_tokens": F.lit(1),
        }
    )
    return Lookup(_tokenize, table, ["base_score", "n_known", "n_tokens"]), n_tokens


def _train_byte_model(texts: DataFrame, order: int, scratch: Scratch) -> Lookup:
    """Build a lookup of n-gram log probabilities, which are the same for every occurrence.

    The top of the trie has at most 257^2 n-grams and is sent to every task. The n-grams are grouped
    by subtree so that each subtree can be built locally. The alphabet also bounds subtree size.
    """
    extract_ngrams = partial(_extract_ngrams, order)
    counts = scratch.table(count_keys(texts, extract_ngrams, "long"))
    low_order_key = F.col("key").bitwiseAND(gram_mask(_SUBTREE_ORDER - 1))
    top_counts = counts.groupBy(low_order_key).agg(F.sum("n_learned")).toArrow()
    top = ContextTrie().deepened(*map(np.array, top_counts.columns), _SUBTREE_ORDER - 1)

    subtree_key = F.shiftright(
        F.col("key").bitwiseAND(gram_mask(_SUBTREE_ORDER)), SYMBOL_BITS
    )
    table = map_groups(
        counts.withColumn("subtree", subtree_key),
        "subtree",
        partial(_score_subtrees, top, order),
        "key long, n_all long, score double",
    )
    return Lookup(extract_ngrams, scratch.table(table), ["score"])


def _tokenize(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    tokens = [[*text.lower().split(), _END_TOKEN] for text in texts]
    return np.fromiter(chain.from_iterable(tokens), object), np.array(
        list(map(len, tokens))
    )


def _extract_ngrams(order: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return pack_grams([text.lower() for text in texts], order)


def _score_subtrees(
    top: ContextTrie, order: int, subtrees: pa.RecordBatch
) -> list[Columns]:
    ngrams = subtrees["key"].to_numpy()
    trie = top.deepened(ngrams, subtrees["n_learned"].to_numpy(), order)
    return [(ngrams, subtrees["n_all"], trie.log10_probabilities(ngrams))]
