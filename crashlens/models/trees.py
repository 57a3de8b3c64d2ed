"""Decision tree data structures and the study's single-tree classifier, fitted with MLlib."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from crashlens.functions.sql import quote
from crashlens.models.training import VECTOR_COL, WEIGHT_COL, TrainingSet, with_vector
from crashlens.operators.frames import with_column_exprs

Bounds = tuple[float | None, ...]

# PySpark's default seed varies between processes, so always seed the trees explicitly.
SEED = 7
MAX_BINS = 100

_SPLIT_LINE = re.compile(r"\s*If \(feature (\d+) <= (\S+)\)")
_LEAF_LINE = re.compile(r"\s*Predict: (\S+)")


@dataclass(frozen=True)
class Leaf:
    """A leaf node covering `lower` < value <= `upper` for each feature. None means unbounded."""

    node_id: int
    lower: Bounds
    upper: Bounds
    prediction: int

    @property
    def depth(self) -> int:
        return self.node_id.bit_length() - 1

    def rule(self, features: Sequence[str]) -> str:
        """Return the leaf's bounds as a SQL predicate."""
        conditions = [
            f"{feature} {comparison} {bound}"
            for feature, low, high in zip(features, self.lower, self.upper)
            for comparison, bound in ((">", low), ("<=", high))
            if bound is not None
        ]
        return " AND ".join(conditions) or "true"


@dataclass(frozen=True)
class Tree:
    """A binary tree with a feature index and threshold per internal node and a prediction per leaf.

    The root is node 1; node i routes values <= its threshold to node 2i and the rest to 2i + 1.
    """

    splits: Mapping[int, tuple[int, float]]
    predictions: Mapping[int, int]
    n_features: int

    def leaves(self) -> list[Leaf]:
        """Return the leaves from left to right, which is `leaf_id` order."""

        def traverse(node_id: int, lower: Bounds, upper: Bounds) -> Iterator[Leaf]:
            if node_id not in self.splits:
                yield Leaf(node_id, lower, upper, self.predictions[node_id])
                return
            index, threshold = self.splits[node_id]
            yield from traverse(
                2 * node_id, lower, (*upper[:index], threshold, *upper[index + 1 :])
            )
            yield from traverse(
                2 * node_id + 1, (*lower[:index], threshold, *lower[index + 1 :]), upper
            )

        unbounded = (None,) * self.n_features
        return list(traverse(1, unbounded, unbounded))


class TreeModel(ABC):
    """Base class for tree-based classifiers."""

    features: Sequence[str]
    trees: Sequence[Tree]

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Add `p_nonfatal`, the leaf probability of label 1 averaged over trees, and `prediction`."""

    @abstractmethod
    def visit_leaves(self, df: DataFrame) -> DataFrame:
        """Return each row once per tree, with the `tree_id` and its assigned `leaf_id`."""


@dataclass(frozen=True)
class DecisionTree(TreeModel):
    fitted: DecisionTreeClassificationModel
    features: Sequence[str]

    @cached_property
    def trees(self) -> list[Tree]:
        """The tree parsed from `toDebugString`, the only way PySpark exposes a tree's nodes."""
        lines = iter(self.fitted.toDebugString.splitlines()[1:])
        splits, predictions = {}, {}

        def parse_node(node_id: int) -> None:
            line = next(lines)
            if leaf_match := _LEAF_LINE.fullmatch(line):
                predictions[node_id] = int(float(leaf_match[1]))
            elif split_match := _SPLIT_LINE.fullmatch(line):
                splits[node_id] = int(split_match[1]), float(split_match[2])
                parse_node(2 * node_id)
                next(lines)
                parse_node(2 * node_id + 1)
            else:
                raise ValueError(f"not a threshold split: {line.strip()}")

        parse_node(1)
        return [Tree(splits, predictions, len(self.features))]

    def score(self, df: DataFrame) -> DataFrame:
        p_nonfatal = vector_to_array("probability")[1].alias("p_nonfatal")
        scored_df = self._transform(df).select(*map(quote, df.columns), p_nonfatal)
        return scored_df.selectExpr("*", "int(p_nonfatal > 0.5D) AS prediction")

    def visit_leaves(self, df: DataFrame) -> DataFrame:
        id_exprs = ("0 AS tree_id", "int(_leaf) AS leaf_id")
        return self._transform(df).selectExpr(*map(quote, df.columns), *id_exprs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(with_vector(df, self.features))


def fit_decision_tree(
    training: TrainingSet, balanced: bool = False, **params
) -> DecisionTree:
    """Fit a tree with entropy impurity and max depth 10. `params` override the MLlib parameters."""
    column_params = {
        "featuresCol": VECTOR_COL,
        "weightCol": WEIGHT_COL,
        "leafCol": "_leaf",
    }
    default_params = {
        "impurity": "entropy",
        "maxDepth": 10,
        "maxBins": MAX_BINS,
        "seed": SEED,
    }
    features = training.features
    examples = training.weighted_patterns(balanced)
    # MLlib samples rows to find thresholds and infers the weight of a feature's zeros by
    # subtracting the non-zero weight from the total. Uneven weights can leave no remainder, so a
    # binary feature is never split on. This epsilon makes MLlib count zeros explicitly and is too
    # small to change any other value.
    nonzero_df = with_column_exprs(
        examples, {name: f"{quote(name)} + 1e-300D" for name in features}
    )
    estimator = DecisionTreeClassifier(**column_params | default_params | params)
    return DecisionTree(estimator.fit(with_vector(nonzero_df, features)), features)
