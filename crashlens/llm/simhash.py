"""Group near-duplicate documents by SimHash fingerprint."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from crashlens.functions.sql import quote
from crashlens.llm.components import connected_components
from crashlens.llm.documents import (
    ROW_KEY,
    build_row_key,
    normalize_whitespace,
    get_utf8_column,
)
from crashlens.llm.pigeonhole import N_BITS, find_hamming_edges
from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.tasks import Columns, with_arrow_columns

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Limit the batch size so that per-bit counts fit in a uint16.
_SHINGLE_BATCH_SIZE = (1 << 16) - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bits set in more than half of the shingle hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words`
    consecutive words joined by a space, hashed with XXH64. A shorter text forms a single shingle,
    and a text with no words gets fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        get_utf8_column(docs),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    Null and empty texts share fingerprint 0, which is matched like any other. Duplicate rows belong
    to the same group. `component_id` is null only if every id in the group is null.
    """
    assignments = _assign_groups(docs, shingle_words, max_distance)
    return assignments.selectExpr(
        "doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`, choosing the smallest id.

    Ties are broken by the text hash, then by a hash of the remaining columns.
    """
    assignments = _assign_groups(docs, shingle_words, max_distance)
    canonical_keys = assignments.filter(
        "rank = first.rank AND text_key = first.text_key"
    ).select(*ROW_KEY)
    non_text_values = F.struct(*map(quote, docs.drop("text").columns)).cast("string")
    keyed_rows = docs.select(
        *build_row_key(docs),
        F.struct("*").alias("row"),
        F.xxhash64(non_text_values).alias("tie")
    )
    # Partial aggregation collapses duplicate rows before the shuffle, so they cannot skew one task.
    deduplicated = keyed_rows.groupBy(*ROW_KEY).agg(F.min_by("row", "tie").alias("row"))
    return deduplicated.join(canonical_keys.distinct(), ROW_KEY, "semi").select("row.*")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, with its group's canonical row key in `first`."""
    texts = docs.select("doc_id", "text", *build_row_key(docs))
    fingerprints = materialize_result(
        with_fingerprints(texts, shingle_words).drop("text"), "fingerprints"
    )
    min_key = F.min("first").alias("first")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        keyed_fingerprints = fingerprints.withColumn(
            "first", F.struct(*ROW_KEY, "doc_id")
        )
        distinct_fingerprints = scratch.table(
            keyed_fingerprints.groupBy("fingerprint").agg(min_key)
        )
        edges = find_hamming_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, scratch
        )
        roots = connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )
        components = distinct_fingerprints.join(roots, "fingerprint", "left")
        components = scratch.table(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        canonical_keys = scratch.table(components.groupBy("root").agg(min_key))
        groups = materialize_result(
            components.drop("first").join(canonical_keys, "root").drop("root"),
            "fingerprint-groups",
        )
    return fingerprints.join(groups, "fingerprint")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    majority_bits = np.array(
        [_compute_majority_bits(text, shingle_words) for text in texts.to_pylist()]
    )
    return [np.packbits(majority_bits, axis=1).view("<i8").ravel()]


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    normalized, offsets = normalize_whitespace(text.lower())
    width = min(shingle_words, len(offsets) - 1)
    n_shingles = len(offsets) - width if width else 0
    bit_counts = np.zeros(N_BITS, np.int64)
    for batch_start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        starts = offsets[
            batch_start : batch_start + _SHINGLE_BATCH_SIZE + width
        ].tolist()
        shingles = [
            normalized[start : end - 1] for start, end in zip(starts, starts[width:])
        ]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, N_BITS)
            .sum(0, dtype=np.uint16)
        )
    return 2 * bit_counts > n_shingles
