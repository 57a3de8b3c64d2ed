"""LSH index for finding text windows within a small edit distance of any indexed item.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence.
Each step emits the current symbol, and a random bit, determined by the step and that symbol,
decides whether to advance. Walks over similar sequences resynchronize after an edit, so their
outputs are close in Hamming distance, and sampling a subset of the steps gives a locality-sensitive
hash (Zhang and Zhang, "EmbedJoin", 2017).

A walk starts at every term of a text. Each item is matched against a window of its own length: the
hash covers only the steps sampled before the item's own walk ends. All item lengths therefore share
one walk, which is pruned as soon as its samples no longer match any item's prefix hash.
"""

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from crashlens.llm.tasks import bounded_slices, expand_ranges
from crashlens.llm.terms import END_OF_TEXT

# One step is sampled per stratum. Strata grow so that recall does not drop for long items.
_FIRST_STRATUM = 3
_STRATUM_GROWTH = 1.8
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BEGINS_HASH, _IS_HASH = 1, 2
_N_TRIALS = 2000
_MAX_WALKS = 256
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Walk:
    """A CGK embedding: per-step multipliers that hash a symbol to a bit, and the sampled steps."""

    coins: np.ndarray
    sampled: frozenset[int]

    @classmethod
    def draw(
        cls, max_item_length: int, from_start: bool, rng: np.random.Generator
    ) -> "Walk":
        sampled, start, width = [], 0, _FIRST_STRATUM
        # A walk averages two steps per symbol and very rarely needs three.
        while start < 3 * max_item_length:
            sampled.append(
                0 if from_start and not start else start + int(rng.integers(width))
            )
            start = start + width
            width = round(width * _STRATUM_GROWTH)
        multipliers = rng.integers(1 << 32, size=sampled[-1] + 1, dtype=np.uint32) | 1
        return cls(multipliers, frozenset(sampled))

    def moves(self, step: int, symbols: np.ndarray) -> np.ndarray:
        """Return 1 where the walk advances. It stays on `END_OF_TEXT`, which pads the output."""
        return symbols * self.coins[step] >> 31


class HashTable:
    """LSH table of the item hashes for a single walk."""

    def __init__(self, walk: Walk, symbols: np.ndarray, item_starts: np.ndarray):
        self._walk = walk
        bits = max(16, math.ceil(math.log2(16 * len(item_starts) * len(walk.sampled))))
        self._shift = 32 - bits
        self._marks = np.zeros(1 << bits, np.uint8)

        positions = item_starts.copy()
        hashes = np.zeros(len(item_starts), np.uint32)
        for step in range(len(walk.coins)):
            emitted = symbols.take(positions)
            if step in walk.sampled:
                active = emitted != END_OF_TEXT
                hashes[active] = (hashes[active] + emitted[active]) * _HASH_MULTIPLIER
                self._marks[hashes[active] >> self._shift] = _BEGINS_HASH
            positions += walk.moves(step, emitted)
        self._marks[hashes >> self._shift] = _IS_HASH
        self._items = np.argsort(hashes)
        self._hashes = hashes[self._items]

    def collisions(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (window start offsets, item indices) with matching hashes."""
        starts = np.arange(len(symbols))
        positions, hashes, emitted = starts, np.uint32(0), symbols
        for step in range(len(self._walk.coins)):
            if step in self._walk.sampled:
                hashes = (hashes + emitted) * _HASH_MULTIPLIER
                flags = self._marks.take(hashes >> self._shift)
                complete = np.flatnonzero(flags == _IS_HASH)
                yield from self._look_up(starts.take(complete), hashes.take(complete))
                active = np.flatnonzero(flags != 0)
                if not len(active):
                    return
                starts, positions, hashes, emitted = (
                    values.take(active)
                    for values in (starts, positions, hashes, emitted)
                )
            positions = positions + self._walk.moves(step, emitted)
            emitted = symbols.take(positions)

    def _look_up(self, starts: np.ndarray, hashes: np.ndarray) -> Iterator[tuple]:
        offsets = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, side="right") - offsets
        if counts.any():
            for batch in bounded_slices(counts, _PAIR_BATCH_SIZE):
                windows, entries = expand_ranges(offsets[batch], counts[batch])
                yield starts[batch][windows], self._items[entries]


def build_tables(
    items: Sequence[np.ndarray],
    max_edits: Sequence[int],
    target_recall: float,
    seed: int,
) -> list[HashTable]:
    """Build enough hash tables to reach `target_recall` on copies with the maximum allowed edits.

    Recall is estimated on randomly edited items and is higher for copies with fewer edits. Exact
    copies are always found: they collide in the first table, which samples every item.
    """
    rng = np.random.default_rng(seed)
    symbols, item_starts = _concat_sequences(items)
    source_ids = rng.integers(len(items), size=_N_TRIALS)
    trials, trial_starts = _concat_sequences(
        [_apply_random_edits(items[i], max_edits[i], rng) for i in source_ids]
    )

    tables: list[HashTable] = []
    found = np.zeros(_N_TRIALS, bool)
    # Subtract two standard errors so that sampling noise does not end the search early.
    while (
        not tables
        or found.mean() - 2 * found.std() / math.sqrt(_N_TRIALS) < target_recall
    ):
        if len(tables) == _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks reach a recall of only {found.mean():.3f}"
            )
        walk = Walk.draw(max(map(len, items)), not tables, rng)
        tables.append(HashTable(walk, symbols, item_starts))
        for starts, matched_ids in tables[-1].collisions(trials):
            trial_ids = np.searchsorted(trial_starts, starts, side="right") - 1
            found[trial_ids[source_ids[trial_ids] == matched_ids]] = True
    return tables


def substring_edit_distance(
    pattern: Sequence[Hashable], text: Sequence[Hashable]
) -> int:
    """Return the minimum edit distance between `pattern` and any substring of `text`.

    Uses Myers's bit-vector algorithm. `vp`/`vn` and `hp`/`hn` mark the positive/negative vertical
    and horizontal deltas, and `d0` marks the zero diagonal deltas.
    """
    match_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        matches = match_masks.get(symbol, 0) | vn
        d0 = ((matches & vp) + vp ^ vp) | matches
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        min_distance = min(min_distance, distance)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
    return min_distance


def _concat_sequences(
    sequences: Sequence[Sequence[int]],
) -> tuple[np.ndarray, np.ndarray]:
    terminated = [
        np.array([*sequence, END_OF_TEXT], np.uint32) for sequence in sequences
    ]
    return np.concatenate(terminated), np.cumsum([0, *map(len, terminated[:-1])])


def _apply_random_edits(
    item: np.ndarray, n_edits: int, rng: np.random.Generator
) -> list[int]:
    symbols = item.tolist()
    for _ in range(n_edits):
        position = int(rng.integers(len(symbols)))
        new_symbol = int(rng.integers(1 << 32)) | 1
        n_removed, inserted = ((1, [new_symbol]), (0, [new_symbol]), (1, []))[
            rng.integers(3)
        ]
        symbols[position : position + n_removed] = inserted
    return symbols
