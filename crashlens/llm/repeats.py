"""Partition a corpus into bounded groups so that an in-memory index finds every repeated window.

A window is a fixed number of consecutive symbols (bytes or words) in one text. Each window selects
an *anchor* (minimizer) among its first `reach` positions based only on its content, so identical
windows select the same offset. Adjacent windows usually share an anchor and together form a
*segment*. Segments are grouped by *prefix*: the symbols starting at the anchor that all their
windows contain. Identical windows thus always land in one group, at the same offset from the anchor.

1. Aggregate one narrow row per segment by prefix. A unique prefix cannot be part of a repeat, which
   filters out most of the corpus without shuffling its text.
2. Deduplicate identical segments into one *chunk* (a row of `pieces`) with a count, so any number
   of copies costs the same as one.
3. Join groups of distinct chunks to their text and pass them to the index.
4. Recursively split oversized groups using a shorter reach, and therefore longer prefixes. At a
   reach of 1 the prefix is the whole window, so no group needs further splitting.

Segments count as identical if two 64-bit hashes match; the index compares the actual symbols.
Every aggregate is materialized before it is joined, so that Spark can split skewed join keys.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from crashlens.llm.documents import (
    ROW_KEY,
    build_row_key,
    build_row_join_condition,
    get_utf8_column,
)
from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_batches,
    map_groups,
    split_text_batches,
)
from crashlens.operators.frames import create_local_df

_SEGMENT_DDL = "rank long, text_key long, start int, lead int, length int, prefix long, digest long"
_CHUNK_DDL = "prefix long, rank long, digest long, lead int, text binary"
_COVERED_SPAN_DDL = "rank long, digest long, covered_start int, covered_end int"
_WINDOW_BATCH_SIZE = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class RepeatIndex(ABC):
    """Interface for tokenizing text into symbols and finding repeats among a group's chunks."""

    window: int
    keep_first: bool
    group_pieces: int

    @abstractmethod
    def symbols(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its symbol start offsets, plus the final end offset."""

    @abstractmethod
    def codes(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return a 32-bit code per symbol. Equal symbols must have equal codes."""

    @abstractmethod
    def search(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of each chunk's repeated span; the end is 0 if there is none.

        The batch contains complete groups. Every window in a chunk includes its anchor, at symbol
        offset `lead`, so the repeated windows cover one contiguous span.
        """


def remove_repeated_spans(
    docs: DataFrame, index: RepeatIndex, cut: Callable[..., tuple], schema: str
) -> DataFrame:
    """Add the columns that `cut(text, spans)` returns, given a text's maximal repeated spans."""
    texts = docs.select(
        *build_row_key(docs),
        get_utf8_column(docs).alias("text"),
        F.lit(-1).alias("lead"),
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        spans = _find_repeated_spans(
            texts, index, max(1, index.window * 4 // 5), scratch
        )
        packed_spans = F.expr(
            "collect_set(shiftleft(bigint(start), 32) + end) AS spans"
        )
        spans = materialize_result(
            spans.groupBy(*ROW_KEY).agg(packed_spans), "repeated-spans"
        )
    spans_col = f"spans_{uuid4().hex}"
    docs_with_spans = docs.join(
        spans, build_row_join_condition(docs, spans), "left"
    ).select(docs["*"], spans["spans"].alias(spans_col))
    remove_spans = partial(_remove_spans_batch, cut)
    return with_arrow_columns(
        docs_with_spans,
        remove_spans,
        schema,
        get_utf8_column(docs_with_spans),
        F.col(spans_col),
    ).drop(spans_col)


def between(spans: list[tuple[int, int]], length: int) -> Iterator[slice]:
    """Return the slices of a sequence that lie outside the given sorted, disjoint spans."""
    bounds = [0, *(bound for span in spans for bound in span), length]
    return map(slice, bounds[::2], bounds[1::2])


def _find_repeated_spans(
    texts: DataFrame, index: RepeatIndex, reach: int, scratch: Scratch
) -> DataFrame:
    """Return the `start` and `end` of spans covered by repeated windows. Spans may overlap."""
    segments = scratch.table(
        map_batches(texts, partial(_segment_batches, index, reach), _SEGMENT_DDL)
    )
    repeat_condition = "min(rank) < max(rank)" if index.keep_first else "count(*) > 1"
    repeated_prefixes = scratch.table(
        segments.groupBy("prefix")
        .agg(
            F.expr(f"{repeat_condition} AS repeats"),
            F.expr("min(digest) < max(digest) AS varied"),
        )
        .filter("repeats")
        .drop("repeats")
    )
    candidates = scratch.table(segments.join(repeated_prefixes, "prefix"))
    chunks = scratch.table(
        candidates.groupBy("prefix", "digest", "varied", "lead", "length")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(struct(rank, text_key, start)) AS first"),
        )
        .select("*", "first.*")
        .drop("first")
    )
    covered_spans = _find_covered_spans(
        chunks.filter("varied"), texts, index, reach, scratch
    )
    matched_chunks = scratch.table(
        chunks.join(covered_spans, ["rank", "digest"], "left")
        .filter("copies > 1 OR covered_end IS NOT NULL")
        .selectExpr(
            "prefix",
            "digest",
            "copies",
            "rank AS first_rank",
            "covered_start",
            "covered_end",
        )
    )
    is_duplicate = "rank > first_rank" if index.keep_first else "copies > 1"
    return (
        candidates.join(matched_chunks, ["prefix", "digest"])
        .selectExpr(
            *ROW_KEY,
            f"start + if({is_duplicate}, 0, covered_start) AS start",
            f"start + if({is_duplicate}, length, covered_end) AS end",
        )
        .filter("end IS NOT NULL")
    )


def _find_covered_spans(
    pieces: DataFrame,
    texts: DataFrame,
    index: RepeatIndex,
    reach: int,
    scratch: Scratch,
) -> DataFrame:
    """Return the span of each chunk that is duplicated by other chunks in its group."""
    chunks_agg = F.expr(
        "collect_list(struct(prefix, digest, lead, start, length)) AS pieces"
    )
    chunks_by_text = scratch.table(pieces.groupBy(*ROW_KEY).agg(chunks_agg))
    if chunks_by_text.isEmpty():
        return create_local_df(pieces.sparkSession, [], _COVERED_SPAN_DDL)
    pieces = scratch.table(
        map_batches(
            texts.join(chunks_by_text, ROW_KEY),
            partial(_attach_chunk_text, index),
            _CHUNK_DDL,
        )
    )
    search = partial(_search_groups, index)
    if reach == 1:
        return map_groups(pieces, "prefix", search, _COVERED_SPAN_DDL)
    group_sizes = pieces.groupBy("prefix").count()
    oversized_groups = scratch.table(
        group_sizes.filter(F.col("count") > index.group_pieces).select("prefix")
    )
    covered_spans = map_groups(
        pieces.join(oversized_groups, "prefix", "anti"),
        "prefix",
        search,
        _COVERED_SPAN_DDL,
    )
    if oversized_groups.isEmpty():
        return covered_spans

    chunk_texts = pieces.join(oversized_groups, "prefix", "semi").withColumnRenamed(
        "digest", "text_key"
    )
    subgroup_spans = _find_repeated_spans(
        chunk_texts, index, math.isqrt(reach) if reach >= 16 else 1, scratch
    )
    return covered_spans.union(
        subgroup_spans.groupBy(*ROW_KEY).agg(F.min("start"), F.max("end"))
    )


def _segment_batches(
    index: RepeatIndex, reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        row_indices, segment_columns = [], []
        texts = zip(batch["text"].to_pylist(), batch["lead"].to_pylist())
        for row_idx, (text, lead) in enumerate(texts):
            for columns in _segment_text(text, lead, index, reach):
                row_indices.append(np.full(len(columns[0]), row_idx))
                segment_columns.append(columns)
        if segment_columns:
            row_keys = batch.select(ROW_KEY).take(np.concatenate(row_indices))
            yield *row_keys.columns, *map(np.concatenate, zip(*segment_columns))


def _segment_text(
    text: bytes, lead: int, index: RepeatIndex, reach: int
) -> Iterator[Columns]:
    """Split a document, or a chunk anchored at `lead`, into segments."""
    text, offsets = index.symbols(text)
    n_windows = len(offsets) - index.window
    prefix_length = index.window - reach + 1
    for batch_start in range(0, n_windows, _WINDOW_BATCH_SIZE):
        batch_end = min(batch_start + _WINDOW_BATCH_SIZE, n_windows)
        if lead < 0:
            codes = index.codes(text, offsets[batch_start : batch_end + index.window])
            anchors = batch_start + _sliding_argmin(
                _rolling_hashes(codes, prefix_length), reach
            )
        else:
            anchors = lead - (lead - np.arange(batch_start, batch_end)) // reach * reach
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        bounds = np.concatenate(([0], anchor_changes, [len(anchors)]))
        anchors = anchors[bounds[:-1]]
        starts = batch_start + bounds[:-1]
        ends = batch_start + bounds[1:] + (index.window - 1)
        yield (
            starts,
            anchors - starts,
            ends - starts,
            _hash_spans(text, offsets[anchors], offsets[anchors + prefix_length]),
            _hash_spans(text, offsets[starts], offsets[ends]),
        )


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from 1 to `width`, at most doubling it at each step."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    hashes = codes * _HASH_MULTIPLIER
    for step in _doubling_steps(width):
        hashes = hashes[:-step] * _HASH_MULTIPLIER ^ hashes[step:]
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of `width` values."""
    packed = values.astype(np.int64) << 31 | np.arange(len(values))
    for step in _doubling_steps(width):
        packed = np.minimum(packed[:-step], packed[step:])
    return packed & 0x7FFFFFFF


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    substrings = [text[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return np.fromiter(
        map(xxh3_64_intdigest, substrings), np.uint64, len(substrings)
    ).view(np.int64)


def _attach_chunk_text(
    index: RepeatIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        chunks = []
        for row in batch.to_pylist():
            text, offsets = index.symbols(row["text"])
            for prefix, digest, lead, start, length in map(dict.values, row["pieces"]):
                chunk_text = text[offsets[start] : offsets[start + length]]
                chunks.append((prefix, row["rank"], digest, lead, chunk_text))
        yield list(zip(*chunks))


def _search_groups(index: RepeatIndex, pieces: pa.RecordBatch) -> Iterator[Columns]:
    starts, ends = index.search(pieces)
    matches = np.flatnonzero(ends)
    yield pieces["rank"].take(matches), pieces["digest"].take(matches), starts[
        matches
    ], ends[matches]


def _remove_spans_batch(
    cut: Callable[..., tuple], texts: pa.Array, packed_spans: pa.Array
) -> Columns:
    spans = (
        _merge(packed.values.to_numpy()) if packed.is_valid else []
        for packed in packed_spans
    )
    return list(zip(*map(cut, texts.to_pylist(), spans)))


def _merge(packed_spans: np.ndarray) -> list[tuple[int, int]]:
    starts, ends = np.divmod(np.sort(packed_spans), 1 << 32)
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()
        )
    )
