"""A deterministic decision tree that splits on information gain.

MLlib samples its candidate thresholds and breaks ties arbitrarily. This tree evaluates every value
and breaks ties deterministically. Each level takes one aggregation, and only the selected splits
are collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row

from crashlens.functions.sql import array, literal, quote
from crashlens.functions.statistics import weighted_entropy, total
from crashlens.models.training import TrainingSet
from crashlens.operators.frames import create_local_df, summarize

MIN_GAIN = 1e-9
TIE_TOLERANCE = 1e-12

NODES_DDL = (
    "node_id int, depth int, feature string, threshold int, "
    "fatal_rows bigint, nonfatal_rows bigint, prediction int"
)


def fit_balanced_tree(training: TrainingSet, max_depth: int = 5) -> DataFrame:
    """Fit a tree on integer features with balanced class weights and return one row per node.

    The root is node 1; node i routes values <= its threshold to 2i and the rest to 2i + 1.
    Ties between splits are broken by feature order, then by lowest threshold.
    """
    spark = training.patterns.sparkSession
    if not training.has_both_labels:
        return create_local_df(spark, [], NODES_DDL)
    counts = {1: training.totals.rows}
    splits: dict[int, tuple[str, int]] = {}
    for depth in range(max_depth):
        best_splits = _find_best_splits(training, splits, depth)
        if not best_splits:
            break
        for split in best_splits:
            splits[split.node_id] = (training.features[split.slot], split.threshold)
            counts[2 * split.node_id] = (split.left_0, split.left_1)
            counts[2 * split.node_id + 1] = (
                split.all_0 - split.left_0,
                split.all_1 - split.left_1,
            )

    total_fatal, total_nonfatal = training.totals.rows
    nodes = [
        (node_id, node_id.bit_length() - 1, *splits.get(node_id, (None, None)))
        + (fatal, nonfatal, int(nonfatal * total_fatal > fatal * total_nonfatal))
        for node_id, (fatal, nonfatal) in sorted(counts.items())
    ]
    return create_local_df(spark, nodes, NODES_DDL)


def _build_node_id_expr(splits: Mapping[int, tuple[str, int]], node_id: int = 1) -> str:
    if node_id not in splits:
        return str(node_id)
    feature, threshold = splits[node_id]
    left, right = (
        _build_node_id_expr(splits, child) for child in (2 * node_id, 2 * node_id + 1)
    )
    return f"IF({quote(feature)} <= {threshold}, {left}, {right})"


def _build_gain_expr(class_counts: Sequence[int]) -> str:
    """Build SQL for a split's information gain in bits, weighting rows by inverse class count."""

    def build_weights(count_0: str, count_1: str) -> tuple[str, str]:
        return f"({count_0}) / {class_counts[0]}D", f"({count_1}) / {class_counts[1]}D"

    parent = build_weights("all_0", "all_1")
    children = build_weights("left_0", "left_1"), build_weights(
        "all_0 - left_0", "all_1 - left_1"
    )
    child_entropy = " + ".join(weighted_entropy(*child) for child in children)
    return f"({weighted_entropy(*parent)} - ({child_entropy})) / ({' + '.join(parent)})"


def _find_best_splits(
    training: TrainingSet, splits: Mapping[int, tuple[str, int]], depth: int
) -> list[Row]:
    """Return the best split for each node at `depth` where the gain exceeds `MIN_GAIN`."""
    exploded_df = (
        training.patterns.selectExpr("*", f"{_build_node_id_expr(splits)} AS node_id")
        .filter(f"node_id >= {2**depth}")
        .selectExpr(
            "node_id",
            "label",
            "n_rows",
            f"posexplode({array(map(quote, training.features))}) AS (slot, threshold)",
        )
    )
    histogram_df = summarize(
        exploded_df,
        ["node_id", "slot", "threshold"],
        f"{total('n_rows', 'label = 0')} AS rows_0",
        f"{total('n_rows', 'label = 1')} AS rows_1",
    )
    feature_window = "PARTITION BY node_id, slot"
    candidates_df = histogram_df.selectExpr(
        "node_id",
        "slot",
        "threshold",
        f"sum(rows_0) OVER ({feature_window} ORDER BY threshold) AS left_0",
        f"sum(rows_1) OVER ({feature_window} ORDER BY threshold) AS left_1",
        f"sum(rows_0) OVER ({feature_window}) AS all_0",
        f"sum(rows_1) OVER ({feature_window}) AS all_1",
    ).filter("left_0 + left_1 < all_0 + all_1")
    candidates_df = candidates_df.selectExpr(
        "*", f"{_build_gain_expr(training.totals.rows)} AS gain"
    )
    # Filter within each feature first so that only a few rows are compared across features.
    for window in (feature_window, "PARTITION BY node_id"):
        candidates_df = (
            candidates_df.selectExpr("*", f"max(gain) OVER ({window}) AS best")
            .filter(f"gain >= best - {literal(TIE_TOLERANCE)}")
            .drop("best")
        )
    best_df = summarize(
        candidates_df,
        ["node_id"],
        "max(gain) AS gain",
        "min(struct(slot, threshold, left_0, left_1, all_0, all_1)) AS split",
    )
    return (
        best_df.filter(f"gain > {literal(MIN_GAIN)}")
        .selectExpr("node_id", "split.*")
        .collect()
    )
