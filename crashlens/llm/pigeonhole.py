"""Link all 64-bit fingerprints within a Hamming distance using the general pigeonhole principle.

Split the bits into m parts and assign each a threshold of at least -1, summing to d - m + 1. Any
two values within distance d are then within the threshold in at least one part. Each fingerprint
uses the thresholds that minimize its cost, which avoids parts where its value is common. See Qin et
al., "GPH: similarity search in Hamming space" (2018). A part's *budget* is its threshold plus one.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.components import EDGE_DDL, contract_edges
from crashlens.llm.scratch import Scratch
from crashlens.llm.tasks import (
    Columns,
    bounded_slices,
    expand_ranges,
    map_batches,
    map_groups,
    sum_counts,
)

N_BITS = 64

Bits = Sequence[int]

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_CELL_BITS = 16
_PAIR_BATCH_SIZE = 1 << 19


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    scratch: Scratch,
    n_parts: int | None = None,
    tile_size: int = 1024,
) -> DataFrame:
    """Return edges that connect distinct `fingerprint` values within `max_distance`.

    Edges are contracted locally, which preserves the connected components without emitting every
    pair in a dense cluster. `n_parts` defaults to the lowest-cost value for the row count.
    `tile_size` is the side length of the tiles used to split skewed buckets for verification. Both
    affect performance only.
    """
    if not 0 <= max_distance < N_BITS:
        raise ValueError(f"max_distance must be from 0 to {N_BITS - 1}")
    moments = sum_counts(
        fingerprints, _accumulate_bit_moments, (N_BITS + 1) ** 2
    ).reshape(N_BITS + 1, -1)
    n_parts = n_parts or choose_part_count(int(moments[-1, -1]), max_distance)
    parts = group_bits(_compute_correlations(moments), n_parts)
    cells = [cell for part in parts for cell in _split_into_cells(part)]
    histograms = sum_counts(
        fingerprints, partial(_accumulate_histograms, cells), len(cells) << _CELL_BITS
    )
    plan = ProbePlan.of(parts, histograms.reshape(len(cells), -1), max_distance)

    rows = map_batches(
        fingerprints, plan.rows, "bucket long, is_probe boolean, fingerprint long"
    )
    tiled = _assign_tiles(scratch.table(rows), tile_size, scratch)
    return map_groups(
        tiled, "tile", partial(_verify_candidates, max_distance), EDGE_DDL
    )


def choose_part_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated cost.

    Fewer, wider parts need more probes but yield fewer false positives, which suits large tables.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        budgets = map(len, np.array_split(range(max_distance + 1), n_parts))
        n_probes = sum(_hamming_ball_size(width, budget) for budget in budgets)
        return n_parts * _PROBE_COST + n_probes * (
            _PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def group_bits(correlations: np.ndarray, n_parts: int) -> list[list[int]]:
    """Split the bits into evenly sized parts, greedily adding the most correlated bit to each.

    This concentrates skew in a few parts, which the affected fingerprints can skip.
    """
    abs_corr = np.abs(correlations - np.diag(np.diag(correlations)))
    unassigned, parts = list(range(N_BITS)), []
    for size in map(len, np.array_split(unassigned, n_parts)):
        part = [
            unassigned.pop(
                int(abs_corr[np.ix_(unassigned, unassigned)].max(axis=1).argmax())
            )
        ]
        while len(part) < size:
            part.append(
                unassigned.pop(
                    int(abs_corr[np.ix_(unassigned, part)].sum(axis=1).argmax())
                )
            )
        parts.append(part)
    return parts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return minimum-cost budgets by part and query, summing to the maximum budget per query.

    `costs[part, budget, query]` is the query's cost of probing that part with that budget.
    """
    n_parts, n_budgets, n_queries = costs.shape
    min_costs = np.full((n_budgets, n_queries), np.inf)
    min_costs[0] = 0
    choices = np.zeros(costs.shape, int)
    for part in range(n_parts):
        for total in reversed(range(n_budgets)):
            options = costs[part, : total + 1] + min_costs[total::-1]
            choices[part, total], min_costs[total] = options.argmin(
                axis=0
            ), options.min(axis=0)

    budgets = np.zeros((n_parts, n_queries), int)
    remaining = np.full(n_queries, n_budgets - 1)
    for part in reversed(range(n_parts)):
        budgets[part] = choices[part, remaining, np.arange(n_queries)]
        remaining -= budgets[part]
    return budgets


@dataclass(frozen=True)
class ProbePlan:
    """The bit partitioning and selectivity statistics used to plan probes.

    `shares[cell][distance, value]` is the fraction of fingerprints whose bits in `cell` are at that
    Hamming distance from `value`.
    """

    parts: list[list[int]]
    shares: dict[tuple[int, ...], np.ndarray]
    n_fingerprints: int
    max_distance: int

    @classmethod
    def of(
        cls, parts: list[list[int]], histograms: np.ndarray, max_distance: int
    ) -> "ProbePlan":
        n_fingerprints = int(histograms[0].sum())
        selectivities = {}
        cells = [cell for part in parts for cell in _split_into_cells(part)]
        for cell, histogram in zip(cells, histograms):
            values = np.arange(1 << len(cell))
            selectivity = np.zeros((max_distance + 1, len(values)), np.float32)
            selectivity[0] = histogram[: len(values)] / max(n_fingerprints, 1)
            for bit in range(len(cell)):
                selectivity[1:] += selectivity[:-1, values ^ 1 << bit]
            selectivities[cell] = selectivity
        return cls(parts, selectivities, n_fingerprints, max_distance)

    def rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each fingerprint's index entry and probe rows for every part."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            budgets = allocate_thresholds(
                np.stack([self.costs(fingerprints, part) for part in self.parts])
            )
            for part_index, part in enumerate(self.parts):
                buckets = _extract_bits(fingerprints, part) + (part_index << 32)
                yield buckets, np.zeros(len(buckets), bool), fingerprints
                for distance in range(budgets[part_index].max(initial=0)):
                    query_indices = np.flatnonzero(budgets[part_index] > distance)
                    for bits in combinations(range(len(part)), distance):
                        probes = buckets[query_indices] ^ sum(1 << bit for bit in bits)
                        yield probes, np.ones(len(query_indices), bool), fingerprints[
                            query_indices
                        ]

    def costs(self, fingerprints: np.ndarray, part: Bits) -> np.ndarray:
        """Estimate the candidate count plus probe cost for each budget and fingerprint.

        Assumes that the cells of a part are independent.
        """
        distances = range(self.max_distance + 1)
        estimates = np.zeros((len(distances), len(fingerprints)))
        estimates[0] = self.n_fingerprints
        for cell in _split_into_cells(part):
            selectivity = self.shares[cell][:, _extract_bits(fingerprints, cell)]
            estimates = np.stack(
                [
                    (estimates[: d + 1] * selectivity[d::-1]).sum(axis=0)
                    for d in distances
                ]
            )
        estimates += [
            [_PROBE_COST * math.comb(len(part), distance)] for distance in distances
        ]
        return np.vstack((np.zeros(len(fingerprints)), np.cumsum(estimates, axis=0)))


def _assign_tiles(rows: DataFrame, tile_size: int, scratch: Scratch) -> DataFrame:
    """Assign `tile` keys so that each probe is paired with each entry in its bucket exactly once.

    A skewed bucket's entries and probes are hashed into blocks, and a tile is a pair of blocks.
    """
    skewed_buckets = scratch.table(
        rows.groupBy("bucket")
        .agg(
            F.expr(f"ceil(count_if(is_probe) / {tile_size}) AS probe_blocks"),
            F.expr(f"ceil(count_if(NOT is_probe) / {tile_size}) AS entry_blocks"),
        )
        .filter("greatest(probe_blocks, entry_blocks) > 1")
    )
    blocks = rows.join(skewed_buckets, "bucket", "left").fillna(
        {"probe_blocks": 1, "entry_blocks": 1}
    )
    return blocks.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), if(is_probe, probe_blocks, entry_blocks)) AS own",
        "posexplode(array_repeat(0, int(if(is_probe, entry_blocks, probe_blocks)))) AS (other, _)",
    ).selectExpr(
        "xxhash64(bucket, if(is_probe, own, other), if(is_probe, other, own)) AS tile",
        "is_probe",
        "fingerprint",
    )


def _verify_candidates(max_distance: int, rows: pa.RecordBatch) -> Iterator[Columns]:
    tiles, is_probe, fingerprints = map(np.array, rows.columns)
    probes = fingerprints[is_probe]
    entries = fingerprints[~is_probe]
    entry_starts = np.searchsorted(tiles[~is_probe], tiles[is_probe])
    n_entries = (
        np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - entry_starts
    )
    for chunk in bounded_slices(n_entries, _PAIR_BATCH_SIZE):
        probe_indices, entry_indices = expand_ranges(
            entry_starts[chunk], n_entries[chunk]
        )
        left = probes[chunk][probe_indices]
        right = entries[entry_indices]
        distances = np.bitwise_count((left ^ right).view(np.uint64))
        # Each matching pair is found in both directions, so keep only one.
        is_match = (distances <= max_distance) & (left > right)
        yield contract_edges(left[is_match], right[is_match])


def _accumulate_bit_moments(totals: np.ndarray, batch: pa.RecordBatch) -> None:
    """Accumulate pairwise bit co-occurrence counts, with an extra final bit that is always set."""
    fingerprints = batch["fingerprint"].to_numpy()
    bits = np.ones((len(fingerprints), N_BITS + 1))
    bits[:, :N_BITS] = fingerprints[:, None] >> np.arange(N_BITS) & 1
    totals += (bits.T @ bits).astype(np.int64).ravel()


def _compute_correlations(moments: np.ndarray) -> np.ndarray:
    joint_probs = moments[:N_BITS, :N_BITS] / max(moments[-1, -1], 1)
    covariances = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddevs = np.sqrt(np.maximum(np.diag(covariances), 1e-12))
    return covariances / np.outer(stddevs, stddevs)


def _accumulate_histograms(
    cells: Sequence[Bits], totals: np.ndarray, batch: pa.RecordBatch
) -> None:
    cell_values = (
        _extract_bits(batch["fingerprint"].to_numpy(), cell) for cell in cells
    )
    totals += np.concatenate(
        [np.bincount(values, minlength=1 << _CELL_BITS) for values in cell_values]
    )


def _split_into_cells(part: Bits) -> list[tuple[int, ...]]:
    """Split a part into groups of bits that are small enough for a full histogram."""
    return [
        tuple(part[start : start + _CELL_BITS])
        for start in range(0, len(part), _CELL_BITS)
    ]


def _extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _hamming_ball_size(width: int, budget: int) -> int:
    return sum(math.comb(width, distance) for distance in range(budget))
