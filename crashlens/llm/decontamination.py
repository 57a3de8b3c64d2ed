"""Detect documents that contain exact or near-duplicate copies of benchmark items."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.documents import get_utf8_column
from crashlens.llm.tasks import Columns, with_arrow_columns
from crashlens.llm.terms import Terms
from crashlens.llm.walk_index import build_tables, substring_edit_distance

# Small enough for a walk's arrays to fit in the CPU cache.
_BATCH_BYTES = 1 << 19


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    max_edit_share: float = 0.1,
    recall: float = 0.95,
    block_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Add a `contaminated` flag and a `matches` array of `item_id` and edit `distance` structs.

    `benchmark_df` has `item_id` and `text` columns. Texts are compared word by word, ignoring case,
    whitespace and punctuation. An item matches if inserting, deleting or replacing at most
    `max_edit_share` of its words makes it a substring of the document. Every match is verified
    exactly. Exact copies are always found; copies at the maximum edit distance are found with a
    probability of at least `recall`.

    Null and empty texts on either side never match, and duplicate items are reported once. The
    benchmark is broadcast in blocks of about `block_bytes`; the documents are not shuffled.
    """
    if not 0 <= max_edit_share < 1:
        raise ValueError("max_edit_share must be at least 0 and below 1")
    id_type = benchmark_df.schema["item_id"].dataType.simpleString()
    match_type = f"array<struct<item_id: {id_type}, distance: int>>"
    result_df = docs_df.withColumn("matches", F.array().cast(match_type))
    for block in _iter_benchmark_blocks(benchmark_df, block_bytes):
        matcher = _BenchmarkMatcher(block, max_edit_share, recall, seed)
        inputs = get_utf8_column(result_df), F.col("matches")
        result_df = with_arrow_columns(
            result_df,
            matcher,
            f"matches {match_type}",
            *inputs,
            batch_bytes=_BATCH_BYTES,
        )
    matches = F.sort_array(F.array_distinct("matches"))
    return result_df.withColumns(
        {"matches": matches, "contaminated": F.size("matches") > 0}
    )


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items_df = benchmark_df.select(
        "item_id", get_utf8_column(benchmark_df).alias("text")
    )
    items_df = items_df.filter("length(text) > 0").distinct()
    n_blocks = math.ceil(
        (items_df.agg(F.sum(F.length("text"))).first()[0] or 0) / block_bytes
    )
    for index in range(n_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == index
        )
        if len(rows := block_df.toArrow()):
            yield rows.sort_by([("text", "ascending"), ("item_id", "ascending")])


class _BenchmarkMatcher:
    def __init__(
        self, items: pa.Table, max_edit_share: float, recall: float, seed: int
    ):
        self._terms = terms = Terms.of(items["text"].to_pylist(), punctuation=False)
        has_words = terms.text_ends > terms.text_starts
        self._ids = items["item_id"].filter(has_words).to_pylist()
        self._starts = terms.text_starts[has_words]
        self._ends = terms.text_ends[has_words]
        self._max_edits = np.round(
            (self._ends - self._starts) * max_edit_share, 9
        ).astype(int)
        hashes = [
            terms.hashes[start:end] for start, end in zip(self._starts, self._ends)
        ]
        self._tables = (
            build_tables(hashes, self._max_edits, recall, seed) if hashes else []
        )

    def __call__(self, texts: pa.Array, previous_matches: pa.Array) -> Columns:
        terms = Terms.of(texts.to_pylist(), punctuation=False)
        distances: dict[tuple[int, int], int] = {}
        for text_idx, item_idx, start, stop in self._candidate_regions(terms):
            item_span = self._starts[item_idx], self._ends[item_idx]
            region_hashes = set(terms.hashes[start:stop].tolist())
            item_hashes = self._terms.hashes[slice(*item_span)].tolist()
            n_missing = sum(word_hash not in region_hashes for word_hash in item_hashes)
            max_distance = distances.get(
                (text_idx, item_idx), self._max_edits[item_idx]
            )
            if n_missing <= max_distance:
                item_words = self._terms.spelled(*item_span)
                distance = substring_edit_distance(
                    item_words, terms.spelled(start, stop)
                )
                if distance <= max_distance:
                    distances[text_idx, item_idx] = distance

        matches = previous_matches.to_pylist()
        for (text_idx, item_idx), distance in distances.items():
            matches[text_idx].append(
                {"item_id": self._ids[item_idx], "distance": distance}
            )
        return [matches]

    def _candidate_regions(self, terms: Terms) -> Iterator[tuple[int, int, int, int]]:
        """Yield term ranges around hash collisions for each text and item, merging overlaps."""
        n_terms = len(terms.hashes)
        pairs = np.zeros(0, np.int64)
        for table in self._tables:
            for windows, items in table.collisions(terms.hashes):
                pairs = np.union1d(pairs, items * n_terms + windows)
        items, windows = np.divmod(pairs, n_terms)
        texts = np.searchsorted(terms.text_ends, windows)
        # A walk that starts slightly offset from a match can still align with it, so pad the range.
        lengths = (self._ends - self._starts + self._max_edits)[items]
        starts = np.maximum(windows - lengths // 2, terms.text_starts[texts])
        stops = np.minimum(windows + lengths + lengths // 2, terms.text_ends[texts])
        is_new_region = np.append(
            True, (items[1:] != items[:-1]) | (starts[1:] > stops[:-1])
        )[: len(pairs)]
        for start_idx, end_idx in pairwise(
            [*np.flatnonzero(is_new_region), len(pairs)]
        ):
            yield texts[start_idx], items[start_idx], starts[start_idx], stops[
                end_idx - 1
            ]
