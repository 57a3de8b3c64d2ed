"""Remove passages that also occur in an earlier document, using prefix-partitioned suffix trees.

The full tree over the corpus's anchored suffixes is never built. It is partitioned into subtrees by
prefix, extending prefixes until each group fits in a task (see `repeats`). Each subtree is built
top-down and independently, as in Tata, Hankins and Patel, "Practical suffix tree construction"
(2004).
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crashlens.llm.documents import normalize_whitespace
from crashlens.llm.repeats import RepeatIndex, between, remove_repeated_spans

Words = Sequence[bytes]

_RESULT_DDL = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, kept string"
_BYTE_CODES = np.random.RandomState(0).randint(0, 1 << 32, 256, np.uint32)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, group_pieces: int = 256
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. Adds `n_words`, `n_removed`, the
    maximal removed `spans` as word offsets, and the `kept` words joined by single spaces.

    A null or empty text has no words. Repeats within a text are retained, as are repeats between
    rows with the same id, such as duplicate rows. Null ids compare equal and sort last.
    `group_pieces` caps the leaves per subtree; it affects performance but never the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    index = _SuffixTreeIndex(min_words, keep_first=True, group_pieces=group_pieces)
    return remove_repeated_spans(docs, index, _remove_spans, _RESULT_DDL)


def iter_internal_nodes(
    paths: Sequence[Words], leaves: list[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yield the depth and leaves of each branching node in the compacted trie of `paths`."""
    stack = [leaves]
    while stack:
        node_leaves = stack.pop()
        if len(node_leaves) > 1:
            depth = len(commonprefix([paths[leaf] for leaf in node_leaves]))
            yield depth, node_leaves
            children = defaultdict(list)
            for leaf in node_leaves:
                if len(paths[leaf]) > depth:
                    children[paths[leaf][depth]].append(leaf)
            stack += children.values()


def find_maximal_repeats(
    texts: Sequence[Words], anchors: Sequence[int], min_words: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield each anchor-aligned maximal repeat of at least `min_words` words.

    Each result is (word count before the anchor, word count from the anchor on, text indices).
    A suffix tree node is a right-maximal repeat. It is also left-maximal where the left contexts
    of its leaves branch.
    """
    suffixes = [words[anchor:] for words, anchor in zip(texts, anchors)]
    left_contexts = [words[:anchor][::-1] for words, anchor in zip(texts, anchors)]
    for right_length, leaves in iter_internal_nodes(suffixes, list(range(len(texts)))):
        candidates = [
            leaf for leaf in leaves if anchors[leaf] + right_length >= min_words
        ]
        for left_length, occurrences in iter_internal_nodes(left_contexts, candidates):
            if left_length + right_length >= min_words:
                yield left_length, right_length, occurrences


class _SuffixTreeIndex(RepeatIndex):
    def symbols(self, text: bytes) -> tuple[bytes, np.ndarray]:
        return normalize_whitespace(text)

    def codes(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)[offsets[0] : offsets[-1]]
        return np.add.reduceat(
            _BYTE_CODES.take(data), offsets[:-1] - offsets[0], dtype=np.uint32
        )

    def search(self, pieces: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts, anchors, ranks = (
            pieces[name].to_pylist() for name in ("text", "lead", "rank")
        )
        starts, ends = list(anchors), [0] * len(texts)
        _, group_starts = np.unique(pieces["prefix"], return_index=True)
        for group_start, group_end in pairwise([*group_starts.tolist(), len(texts)]):
            words = [text.split() for text in texts[group_start:group_end]]
            for left_length, right_length, leaves in find_maximal_repeats(
                words, anchors[group_start:group_end], self.window
            ):
                occurrences = [group_start + leaf for leaf in leaves]
                min_rank = min(ranks[chunk_idx] for chunk_idx in occurrences)
                for chunk_idx in occurrences:
                    if ranks[chunk_idx] > min_rank:
                        starts[chunk_idx] = min(
                            starts[chunk_idx], anchors[chunk_idx] - left_length
                        )
                        ends[chunk_idx] = max(
                            ends[chunk_idx], anchors[chunk_idx] + right_length
                        )
        return np.array(starts), np.array(ends)


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple:
    words = text.split()
    kept_passages = [
        b" ".join(words[kept_slice]) for kept_slice in between(spans, len(words))
    ]
    kept_text = b" ".join(filter(None, kept_passages)).decode(errors="replace")
    return len(words), sum(end - start for start, end in spans), spans, kept_text
