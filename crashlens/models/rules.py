"""Decision rule tables for fitted trees and forests, with coverage counts for each rule."""

from pyspark.sql import DataFrame

from crashlens.functions.statistics import total
from crashlens.models.trees import TreeModel
from crashlens.operators.frames import create_local_df, summarize
from crashlens.operators.sampling import IS_TEST, IS_TRAIN

_LEAVES_DDL = (
    "tree_id int, leaf_id int, node_id int, depth int, rule string, "
    "lower_bounds array<double>, upper_bounds array<double>, prediction int"
)
_COVERAGE_CONDITIONS = {
    "fatal_rows": f"{IS_TRAIN} AND label = 0",
    "nonfatal_rows": f"{IS_TRAIN} AND label = 1",
    "test_fatal_rows": f"{IS_TEST} AND label = 0",
    "test_nonfatal_rows": f"{IS_TEST} AND label = 1",
}
RULES_DDL = ", ".join(
    [_LEAVES_DDL, *(f"{name} bigint" for name in _COVERAGE_CONDITIONS)]
)


def describe_rules(classifier: TreeModel) -> str:
    """Format the decision rules as text, one line per leaf."""
    return "\n".join(
        f"tree {tree_id}: predict {leaf.prediction} if {leaf.rule(classifier.features)}"
        for tree_id, tree in enumerate(classifier.trees)
        for leaf in tree.leaves()
    )


def build_rule_table(classifier: TreeModel, df: DataFrame) -> DataFrame:
    """Return one `RULES_DDL` row per leaf, with row counts from `df` by `split` and `label`."""
    counts_df = summarize(
        classifier.visit_leaves(df),
        ["tree_id", "leaf_id"],
        *(
            f"count_if({condition}) AS {name}"
            for name, condition in _COVERAGE_CONDITIONS.items()
        ),
    )
    leaf_rows = [
        (tree_id, leaf_id, leaf.node_id, leaf.depth, leaf.rule(classifier.features))
        + (leaf.lower, leaf.upper, leaf.prediction)
        for tree_id, tree in enumerate(classifier.trees)
        for leaf_id, leaf in enumerate(tree.leaves())
    ]
    rules_df = create_local_df(df.sparkSession, leaf_rows, _LEAVES_DDL)
    return rules_df.join(counts_df, ["tree_id", "leaf_id"], "left").fillna(
        0, list(_COVERAGE_CONDITIONS)
    )


def compute_accuracy_by_depth(rules_df: DataFrame, max_depth: int) -> DataFrame:
    """Count the correct predictions of a tree truncated at each depth up to `max_depth`.

    `rules_df` is the `build_rule_table` output for a single tree. Truncating a greedy tree is
    equivalent to fitting it with a lower depth limit, so one fit covers every depth.
    """
    truncated_df = rules_df.selectExpr(
        "*", f"explode(sequence(1, {max_depth})) AS max_depth"
    ).selectExpr("*", "shiftright(node_id, greatest(depth - max_depth, 0)) AS ancestor")
    nodes_df = summarize(
        truncated_df,
        ["max_depth", "ancestor"],
        *(f"sum({name}) AS {name}" for name in _COVERAGE_CONDITIONS),
    )
    test_correct_expr = (
        "IF(nonfatal_rows > fatal_rows, test_nonfatal_rows, test_fatal_rows)"
    )
    return summarize(
        nodes_df,
        ["max_depth"],
        f"{total('fatal_rows + nonfatal_rows')} AS train_rows",
        f"{total('test_fatal_rows + test_nonfatal_rows')} AS test_rows",
        "int(count(*)) AS n_leaves",
        f"{total('greatest(fatal_rows, nonfatal_rows)')} AS train_correct",
        f"{total(test_correct_expr)} AS test_correct",
    )
