"""Remove repeated byte strings using suffix arrays built by Lyndon-prefix grouping.

The construction follows Baier, "Linear-time suffix sorting" (2016).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from crashlens.llm.repeats import RepeatIndex, between, remove_repeated_spans
from crashlens.llm.tasks import expand_ranges

_BLOCKS_PER_WINDOW = 8
_RESULT_DDL = "n_bytes long, n_removed long, spans array<struct<start: int, end: int>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    group_pieces: int = 2048,
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. Adds `n_bytes`, `n_removed`, the maximal removed `spans` as UTF-8
    offsets, and the `kept` bytes. With `whole_characters`, spans expand to character boundaries so
    that `kept` can be decoded as text.

    A null or empty text has no kept or removed bytes. Duplicate rows match each other regardless of
    their ids. `group_pieces` caps the chunks per prefix in a suffix array; it affects performance
    but never the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    index = _SuffixArrayIndex(min_bytes, keep_first=False, group_pieces=group_pieces)
    return remove_repeated_spans(
        docs, index, partial(_remove_spans, whole_characters), _RESULT_DDL
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order, without recursion or suffix comparisons."""
    _, symbol_ranks, counts = np.unique(
        symbols, return_inverse=True, return_counts=True
    )
    # A group's id is its first slot in the array. Slot 0 is reserved for the empty suffix.
    first_slots = np.cumsum(counts) - counts + 1
    group_ids = [*first_slots[symbol_ranks].tolist(), 0]
    previous_smaller = _group_by_lyndon_prefix(group_ids)
    return np.array(_order_within_groups(group_ids, previous_smaller)[1:], np.int64)


def _group_by_lyndon_prefix(group_ids: list[int]) -> list[int]:
    """Refine first-symbol groups into Lyndon-prefix groups in place, in descending group order.

    Returns each suffix's pointer to the nearest preceding suffix in a lower group. A processed
    group's prefix extends the prefix of the suffixes it points to. Those suffixes move to new groups
    that sort after the rest of their old group, in ascending order of incoming pointer count.
    """
    members: dict[int, list[int]] = {}
    for suffix, slot in enumerate(group_ids):
        members.setdefault(slot, []).append(suffix)
    group_sizes = {slot: len(suffixes) for slot, suffixes in members.items()}
    previous_smaller = [-1] * len(group_ids)

    for slot in filter(members.__contains__, range(len(group_ids) - 1, 0, -1)):
        pointer_counts: dict[int, int] = {}
        for suffix in members.pop(slot):
            if group_ids[suffix] == slot:
                # Index -1 is the empty suffix, which has the lowest group and acts as a sentinel.
                predecessor = suffix - 1
                while group_ids[predecessor] >= slot:
                    predecessor = previous_smaller[predecessor]
                previous_smaller[suffix] = predecessor
                if predecessor >= 0:
                    pointer_counts[predecessor] = pointer_counts.get(predecessor, 0) + 1

        subgroups: dict[tuple[int, int], list[int]] = {}
        for suffix, n_pointers in pointer_counts.items():
            subgroups.setdefault((-n_pointers, group_ids[suffix]), []).append(suffix)
        for (_, old_group), suffixes in sorted(subgroups.items()):
            group_sizes[old_group] -= len(suffixes)
            new_group = old_group + group_sizes[old_group]
            members[new_group], group_sizes[new_group] = suffixes, len(suffixes)
            for suffix in suffixes:
                group_ids[suffix] = new_group
    return previous_smaller


def _order_within_groups(
    group_ids: list[int], previous_smaller: list[int]
) -> list[int]:
    """Fill the suffix array by induced sorting, scanning suffixes in ascending order.

    Each suffix induces the positions of the suffixes whose Lyndon prefix ends just before it.
    """
    suffix_array = [len(group_ids) - 1] * len(group_ids)
    next_free_slot = list(range(len(group_ids)))
    is_placed = [False] * (len(group_ids) - 1) + [True]
    for suffix in suffix_array:
        predecessor = suffix - 1
        while not is_placed[predecessor]:
            suffix_array[next_free_slot[group_ids[predecessor]]] = predecessor
            next_free_slot[group_ids[predecessor]] += 1
            is_placed[predecessor] = True
            predecessor = previous_smaller[predecessor]
    return suffix_array


class _SuffixArrayIndex(RepeatIndex):
    """A suffix array over fixed-size byte blocks aligned to each chunk's anchor.

    Identical windows have the same block alignment. Each consists of the same few leading bytes,
    followed by a block-aligned suffix that matches for the rest of the window. Such suffixes are
    adjacent in the array.
    """

    def symbols(self, text: bytes) -> tuple[bytes, np.ndarray]:
        return text, np.arange(len(text) + 1, dtype=np.int32)

    def codes(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        return np.frombuffer(text, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)

    def search(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block_size = max(1, self.window // _BLOCKS_PER_WINDOW)
        texts = pieces["text"].to_pylist()
        lengths = np.array(list(map(len, texts)))
        blocks, text_indices, offsets = _split_aligned_blocks(
            texts, pieces["lead"].to_numpy(), block_size
        )
        remaining = lengths[text_indices] - offsets

        # A chunk's last block is zero-padded and sorts before blocks with real zero bytes there.
        suffixes = build_suffix_array(
            _rank_rows(blocks) * (block_size + 1) + np.minimum(remaining, block_size)
        )
        suffixes = suffixes[remaining[suffixes] > self.window - block_size]
        text_indices = text_indices[suffixes]
        offsets = offsets[suffixes]
        remaining = remaining[suffixes]
        padded_bytes = np.append(blocks, np.zeros(self.window, np.uint8))
        right_lcp = _common_prefix_lengths(
            sliding_window_view(padded_bytes, self.window)[suffixes * block_size]
        )
        right_lcp = np.minimum.reduce([right_lcp, remaining, np.roll(remaining, 1)])
        left_contexts = blocks[suffixes - 1, ::-1]
        left_order = np.argsort(_rank_rows(left_contexts))
        left_lcp = _common_prefix_lengths(left_contexts[left_order])

        starts = lengths.copy()
        ends = np.zeros_like(lengths)
        for shift in range(block_size):
            # Label the window starting `shift` bytes before each suffix; equal windows share an id.
            window_ids = np.cumsum(right_lcp < self.window - shift) * (
                len(suffixes) + 1
            )
            window_ids[left_order] += np.cumsum(left_lcp < shift)
            valid_indices = np.flatnonzero(offsets >= shift)
            _, inverse, counts = np.unique(
                window_ids[valid_indices], return_inverse=True, return_counts=True
            )
            duplicates = valid_indices[counts[inverse] > 1]
            np.minimum.at(starts, text_indices[duplicates], offsets[duplicates] - shift)
            np.maximum.at(
                ends,
                text_indices[duplicates],
                offsets[duplicates] - shift + self.window,
            )
        return starts, ends


def _split_aligned_blocks(
    texts: list[bytes], anchors: np.ndarray, block_size: int
) -> tuple[np.ndarray, ...]:
    """Return the texts as blocks of `block_size` bytes, with each block's text index and offset.

    Each anchor falls on a block boundary. A text's first block is zero-padded on the left, and its
    last block on the right.
    """
    left_pads = -anchors % block_size
    padded = [
        bytes(left_pad) + text + bytes(block_size - (left_pad + len(text)) % block_size)
        for text, left_pad in zip(texts, left_pads.tolist())
    ]
    n_blocks = np.array(list(map(len, padded))) // block_size
    text_indices, block_indices = expand_ranges(np.zeros_like(n_blocks), n_blocks)
    blocks = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, block_size)
    return blocks, text_indices, block_indices * block_size - left_pads[text_indices]


def _rank_rows(rows: np.ndarray) -> np.ndarray:
    strings = np.frombuffer(rows.tobytes(), f"S{rows.shape[1]}")
    return np.unique(strings, return_inverse=True)[1]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length between each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    mismatches[1:, :-1] = rows[1:] != rows[:-1]
    return mismatches.argmax(axis=1)


def _remove_spans(
    whole_characters: bool, text: bytes, spans: list[tuple[int, int]]
) -> tuple:
    if whole_characters:
        spans = _expand_to_char_boundaries(text, spans)
    kept_bytes = b"".join(text[kept_slice] for kept_slice in between(spans, len(text)))
    return len(text), len(text) - len(kept_bytes), spans, kept_bytes


def _expand_to_char_boundaries(
    text: bytes, spans: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    def is_continuation_byte(offset: int) -> bool:
        return 0 < offset < len(text) and text[offset] & 0xC0 == 0x80

    expanded_spans: list[tuple[int, int]] = []
    for start, end in spans:
        while is_continuation_byte(start):
            start -= 1
        while is_continuation_byte(end):
            end += 1
        if expanded_spans and start <= expanded_spans[-1][1]:
            start = expanded_spans.pop()[0]
        expanded_spans.append((start, end))
    return expanded_spans
