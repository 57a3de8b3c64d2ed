"""A random forest on count-weighted patterns that grows all trees together, level by level.

MLlib's forest would resample a weighted pattern as a single unit. A bootstrap sample contains each
row Poisson(1) times, so here a pattern of n rows is sampled Poisson(n) times. Each level then takes
one aggregation across all trees, which returns a row per node, feature and bin.
"""

import math
import random
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from crashlens.functions.draws import poisson, uniform
from crashlens.functions.sql import array, literal, eval_once, quote
from crashlens.functions.vectors import assemble_features
from crashlens.models.training import TrainingSet
from crashlens.models.trees import MAX_BINS, SEED, Tree, TreeModel
from crashlens.operators.frames import summarize
from crashlens.sources.storage import checkpoint

# (node id, feature index, threshold, weighted information gain)
Split = tuple[int, int, float, float]

_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class Forest(TreeModel):
    """Each tree's splits and (leaf id, probability of label 1 in its bootstrap sample) pairs."""

    features: Sequence[str]
    splits: Sequence[Sequence[Split]]
    shares: Sequence[Sequence[tuple[int, float]]]

    @cached_property
    def trees(self) -> list[Tree]:
        return [
            Tree(
                {node: (slot, threshold) for node, slot, threshold, _ in splits},
                {node: int(prob > 0.5) for node, prob in leaf_probs},
                len(self.features),
            )
            for splits, leaf_probs in zip(self.splits, self.shares)
        ]

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of a tree's total information gain, averaged over trees."""
        scores = np.zeros(len(self.features))
        for splits in filter(None, self.splits):
            _, slots, _, gains = zip(*splits)
            scores += np.bincount(slots, gains, len(self.features)) / sum(gains)
        return dict(zip(self.features, (scores / (scores.sum() or 1)).tolist()))

    def score(self, df: DataFrame) -> DataFrame:
        probs_df, prob_cols = self._ask_each(df, list(map(dict, self.shares)))
        mean = f"({' + '.join(prob_cols)}) / {len(prob_cols)}"
        scored_df = probs_df.selectExpr(
            "*", f"{mean} AS p_nonfatal", f"int({mean} > 0.5D) AS prediction"
        )
        return scored_df.drop(*prob_cols)

    def visit_leaves(self, df: DataFrame) -> DataFrame:
        leaf_ids = [
            {leaf.node_id: i for i, leaf in enumerate(tree.leaves())}
            for tree in self.trees
        ]
        leaves_df, leaf_cols = self._ask_each(df, leaf_ids)
        exploded_df = leaves_df.selectExpr(
            "*", f"posexplode({array(leaf_cols)}) AS (tree_id, leaf_id)"
        )
        return exploded_df.drop(*leaf_cols)

    def _ask_each(
        self, df: DataFrame, leaf_values: Sequence[Mapping[int, float]]
    ) -> tuple[DataFrame, list[str]]:
        """Return `df` with a leaf value column for each tree, along with the new column names."""

        def build_tree_expr(
            tree: Tree, values: Mapping[int, float], node: int = 1
        ) -> str:
            if node not in tree.splits:
                return literal(values[node])
            slot, threshold = tree.splits[node]
            left, right = (
                build_tree_expr(tree, values, child)
                for child in (2 * node, 2 * node + 1)
            )
            return f"IF({quote(self.features[slot])} <= {literal(threshold)}, {left}, {right})"

        names = [f"_answer_{tree_id}" for tree_id in range(len(self.trees))]
        exprs = map(build_tree_expr, self.trees, leaf_values)
        return (
            df.selectExpr(
                "*", *(f"{eval_once(e)} AS {n}" for e, n in zip(exprs, names))
            ),
            names,
        )


def fit_random_forest(
    training: TrainingSet,
    balanced: bool = False,
    n_trees: int = 10,
    max_depth: int = 5,
    seed: int = SEED,
) -> Forest:
    """Fit entropy-based trees on bootstrap samples, considering √n of the n features per node."""
    slots = range(len(training.features))
    thresholds = sample_candidate_thresholds(training, seed)
    samples_df = bootstrap(training, thresholds, n_trees, seed, balanced).selectExpr(
        "*", "1 AS node"
    )
    rng = random.Random(seed)
    splits: list[list[Split]] = [[] for _ in range(n_trees)]
    # This default only remains if a tree's bootstrap sample is empty, as can happen on tiny inputs.
    leaf_probs = [{1: 0.5} for _ in range(n_trees)]

    for depth in range(max_depth):
        level_nodes = [
            (tree, node)
            for tree in range(n_trees)
            for node in range(2**depth, 2 << depth)
        ]
        index_expr = f"tree * {2**depth} + node - {2**depth}"
        feature_subsets = [
            rng.sample(slots, math.ceil(math.sqrt(len(slots)))) for _ in level_nodes
        ]
        level_splits = {}
        for (tree, node), histograms in _compute_histograms(
            samples_df, _lookup_list(feature_subsets, index_expr)
        ).items():
            weights = next(iter(histograms.values())).sum(axis=0)
            leaf_probs[tree][node] = float(weights[1] / weights.sum())
            gain, slot, split_bin = max(
                _iter_best_splits(histograms), key=lambda split: split[0]
            )
            if gain > _MIN_GAIN * weights.sum():
                level_splits[tree, node] = slot, split_bin
                splits[tree].append((node, slot, thresholds[slot][split_bin], gain))
                del leaf_probs[tree][node]
                for child, bins in enumerate(
                    np.split(histograms[slot], [split_bin + 1]), 2 * node
                ):
                    leaf_probs[tree][child] = float(bins[:, 1].sum() / bins.sum())
        if not level_splits:
            break
        split_expr = _lookup_list(
            [level_splits.get(key, ()) for key in level_nodes], index_expr
        )
        samples_df = samples_df.selectExpr(
            "*", f"{eval_once(split_expr)} AS route"
        ).filter("size(route) > 0")
        child = "2 * node + int(bins[route[0]] > route[1]) AS node"
        samples_df = samples_df.selectExpr("tree", "bins", "label", "weight", child)
    return Forest(
        training.features, splits, [sorted(leaves.items()) for leaves in leaf_probs]
    )


def sample_candidate_thresholds(training: TrainingSet, seed: int) -> list[list[float]]:
    """Sample thresholds for up to `MAX_BINS` bins per feature, weighting values by frequency."""
    explode_expr = (
        f"posexplode({assemble_features(training.features)}) AS (slot, value)"
    )
    exploded_df = training.patterns.selectExpr(explode_expr, "n_rows")
    sampling_key = f"-ln({uniform(f'thresholds:{seed}', ['slot', 'value'])}) / n_rows"
    sampled_rows = (
        summarize(exploded_df, ["slot", "value"], "sum(n_rows) AS n_rows")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY slot ORDER BY {sampling_key}) AS turn",
        )
        .filter(f"turn < {MAX_BINS}")
        .collect()
    )
    slots = range(len(training.features))
    return [
        sorted(row.value for row in sampled_rows if row.slot == slot) for slot in slots
    ]


def bootstrap(
    training: TrainingSet,
    thresholds: Sequence[Sequence[float]],
    n_trees: int,
    seed: int,
    balanced: bool,
) -> DataFrame:
    """Draw a Poisson bootstrap sample per tree, as rows of `tree`, `bins`, `label` and `weight`."""
    bins_expr = array(
        f"size(filter({array(map(literal, bin_edges))}, _cut -> _cut < {quote(feature)}))"
        for feature, bin_edges in zip(training.features, thresholds)
    )
    hash_expr = (
        f"xxhash64({', '.join(map(quote, training.features))}, label) AS identity"
    )
    count_expr = poisson("n_rows", f"bootstrap:{seed}", ["identity", "tree"])
    weight_expr = f"n_drawn * {training.class_weight(balanced)} AS weight"
    return checkpoint(
        training.patterns.selectExpr(
            f"{bins_expr} AS bins", "label", "n_rows", hash_expr
        )
        .selectExpr("*", f"explode(sequence(0, {n_trees - 1})) AS tree")
        .selectExpr("*", f"{eval_once(count_expr)} AS n_drawn")
        .filter("n_drawn > 0")
        .selectExpr("tree", "bins", "label", weight_expr)
    ).coalesce(training.n_partitions)


def _lookup_list(lists: Sequence[Sequence[int]], index_expr: str) -> str:
    """Build SQL that indexes into `lists`, using a JSON literal to keep the data out of codegen."""
    return f"from_json('{list(map(list, lists))}', 'array<array<int>>')[{index_expr}]"


def _compute_histograms(
    samples_df: DataFrame, subset_expr: str
) -> dict[tuple[int, int], dict[int, np.ndarray]]:
    """Sum weights per bin and label, keyed by (tree, node) and then by candidate feature index."""
    exploded_df = samples_df.selectExpr("*", f"explode({subset_expr}) AS slot")
    exploded_df = exploded_df.selectExpr("*", "bins[slot] AS bin")
    sums_df = summarize(
        exploded_df, ["tree", "node", "slot", "bin", "label"], "sum(weight)"
    )
    histograms = defaultdict(lambda: defaultdict(lambda: np.zeros((MAX_BINS, 2))))
    for tree, node, slot, bin_index, label, weight in sorted(sums_df.collect()):
        histograms[tree, node][slot][bin_index, label] = weight
    return histograms


def _iter_best_splits(
    histograms: Mapping[int, np.ndarray],
) -> Iterator[tuple[float, int, int]]:
    """Yield each feature's best split as (gain, feature index, last bin of the left child)."""
    for slot, histogram in histograms.items():
        left = histogram.cumsum(axis=0)
        gains = (
            _weighted_entropy(left[-1])
            - _weighted_entropy(left)
            - _weighted_entropy(left[-1] - left)
        )
        yield float(gains.max()), slot, int(gains.argmax())


def _weighted_entropy(weights: np.ndarray) -> np.ndarray:
    """Return the entropy of each pair of class weights, multiplied by the pair's total weight."""
    totals = weights.sum(axis=-1, keepdims=True)
    probs = np.divide(weights, totals, out=np.ones_like(weights), where=weights > 0)
    return -(weights * np.log2(probs)).sum(axis=-1)
