"""Context trie for prediction by partial matching (PPM), with method C escapes and exclusion.

An n-gram is a symbol and its preceding bytes, packed into one integer with the symbol in the lowest
bits. A context's parent in the trie is the same context without its oldest byte. See Moffat,
"Implementing the PPM data compression scheme" (1990).
"""

from dataclasses import dataclass

import numpy as np

SYMBOL_BITS = 9
# End-of-text marker, also used to pad contexts at the start of a text.
BOUNDARY = 256
N_SYMBOLS = 257
MAX_ORDER = 63 // SYMBOL_BITS - 1


def gram_mask(order: int) -> int:
    """Return a bitmask for an n-gram's symbol and the last `order` bytes of its context."""
    return (1 << SYMBOL_BITS * (order + 1)) - 1


def pack_grams(texts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed n-gram for each byte and end-of-text marker, and n-gram counts per text."""
    lengths = np.array(list(map(len, texts)))
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint16)
    padding = np.concatenate((np.zeros(order, int), np.repeat(ends, order + 1)))
    symbols = np.insert(data, padding, BOUNDARY)

    ngrams = np.zeros(len(symbols) - order, np.int64)
    for offset in range(order + 1):
        ngrams <<= SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    end_indices = ends + np.arange(len(texts)) * (order + 1)
    return (
        np.delete(ngrams, (end_indices[:, None] + np.arange(1, order + 1)).ravel()),
        lengths + 1,
    )


@dataclass(frozen=True)
class Totals:
    """Sums grouped by integer key. Missing keys return 0."""

    keys: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, weights: np.ndarray | None = None) -> "Totals":
        unique_keys, indices = np.unique(keys, return_inverse=True)
        return cls(unique_keys, np.bincount(indices, weights))

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.sums[indices], 0)


@dataclass(frozen=True)
class _TrieLevel:
    """Trie nodes of one order: a count per n-gram, and three sums over each context's symbols."""

    counts: Totals
    n_seen: Totals
    n_symbols: Totals
    n_seen_by_parent: Totals


@dataclass(frozen=True)
class ContextTrie:
    """Trie levels from order 0 upward. Deeper levels may contain only the queried subtrees."""

    levels: tuple[_TrieLevel, ...] = ()

    def deepened(
        self, ngrams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTrie":
        """Return a copy of this trie extended to `order`, using n-gram counts of that order."""
        levels = list(self.levels)
        ngrams = ngrams[counts > 0]
        counts = counts[counts > 0]
        for depth in range(len(levels), order + 1):
            totals = Totals.of(ngrams & gram_mask(depth), counts)
            parent_counts = (
                levels[-1].counts[totals.keys & gram_mask(depth - 1)] if depth else None
            )
            contexts = totals.keys >> SYMBOL_BITS
            sums = (
                Totals.of(contexts, weights)
                for weights in (totals.sums, None, parent_counts)
            )
            levels.append(_TrieLevel(totals, *sums))
        return ContextTrie(tuple(levels))

    def log10_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each symbol's log10 probability, using the longest context it was observed in.

        If the symbol is unseen in a context, the model escapes to the parent context, with a weight
        of one for each symbol the context could have predicted. Those symbols are then excluded
        from the parent's counts. Below order 0, all remaining symbols are equally likely.
        """
        probabilities = np.ones(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_symbols, excluded_count = np.zeros((2, len(ngrams)))
        for depth, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & gram_mask(depth)
            contexts = suffixes >> SYMBOL_BITS
            counts = level.counts[suffixes]
            n_symbols = level.n_symbols[contexts]
            escape_count = n_symbols - excluded_symbols
            total = level.n_seen[contexts] - excluded_count + escape_count
            level_probabilities = np.where(
                counts > 0, counts, escape_count
            ) / np.maximum(total, 1)
            probabilities[pending] *= np.where(escape_count > 0, level_probabilities, 1)

            escaped = counts == 0
            pending = pending[escaped]
            excluded_symbols = n_symbols[escaped]
            excluded_count = level.n_seen_by_parent[contexts[escaped]]
        probabilities[pending] /= N_SYMBOLS - excluded_symbols
        return np.log10(probabilities)
