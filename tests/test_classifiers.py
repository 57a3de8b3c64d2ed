"""Tests for the five classifiers, their decision rules and the jobs that use them."""

import math
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.classification import NaiveBayes as MllibNaiveBayes

from crashlens.design import FEATURES
from crashlens.models import classifiers, forest, linear, newton, rules, svm, trees
from crashlens.models.training import VECTOR_COL, WEIGHT_COL, TrainingSet, with_vector
from crashlens.plans import sample_models, screens
from crashlens.plans.inputs import CANDIDATE_FEATURES, read_model_table
from crashlens.schema import JOINED_KEY
from tests import brute_force, made_up
from tests.brute_force import min_expected_accuracy, load_splits, with_intercept
from tests.comparison import assert_same_rows, get_expected_rows, hash_to_unit_interval


@pytest.fixture(scope="module")
def table(spark, large_dir):
    return read_model_table(spark, large_dir)


def check_predictions(rows, data_dir, prediction_col="prediction"):
    """Assert test rows are preserved, equal features predict equally, and accuracy is adequate."""
    _, test = load_splits(data_dir, "model_table")
    input_cols = (*JOINED_KEY, "label", "features")
    assert_same_rows(
        *([[row[c] for c in input_cols] for row in side] for side in (rows, test.rows))
    )
    predictions = {(tuple(row.features), row[prediction_col]) for row in rows}
    assert len(predictions) == len({tuple(row.features) for row in rows})
    assert np.mean(
        [row.label == row[prediction_col] for row in rows]
    ) >= min_expected_accuracy(data_dir)


def recover_train_margins(rows, margins, train):
    """Recover the linear coefficients from the test margins and return the training margins."""
    design_matrix = with_intercept(np.array([row.features for row in rows]))
    coefficients = np.linalg.lstsq(design_matrix, margins, rcond=None)[0]
    assert design_matrix @ coefficients == pytest.approx(margins, abs=1e-6)
    return with_intercept(train.x) @ coefficients


def is_in_leaf(leaf, x):
    lower = [-math.inf if bound is None else bound for bound in leaf.lower_bounds]
    upper = [math.inf if bound is None else bound for bound in leaf.upper_bounds]
    return ((x > lower) & (x <= upper)).all(axis=1)


def check_leaves(leaves, train):
    """Assert the leaves partition the feature space and report correct training row counts."""
    assert sorted(leaf.leaf_id for leaf in leaves) == list(range(len(leaves)))
    assert sum(2.0**-leaf.depth for leaf in leaves) == 1
    random_points = np.random.default_rng(0).uniform(-2, 8, (500, len(FEATURES)))
    assert (
        sum(is_in_leaf(leaf, random_points).astype(int) for leaf in leaves) == 1
    ).all()
    for leaf in leaves:
        counts = np.bincount(train.y[is_in_leaf(leaf, train.x)], minlength=2)
        assert [leaf.fatal_rows, leaf.nonfatal_rows] == counts.tolist() != [0, 0]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_tree_scores_match_leaf_class_fractions(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train, test = load_splits(data_dir, "model_table")
    rows = sample_models.decision_tree_predictions(spark, data_dir).collect()
    check_predictions(rows, data_dir)
    leaves = sample_models.tree_rules(spark, data_dir).collect()
    check_leaves(leaves, train)
    x = np.array([row.features for row in rows])
    scores = np.array([row[-2:] for row in rows])
    for leaf in leaves:
        assert leaf.depth <= 10
        assert leaf.test_rows == is_in_leaf(leaf, test.x).sum()
        assert leaf.prediction == (leaf.nonfatal_rows > leaf.fatal_rows)
        nonfatal_fraction = leaf.nonfatal_rows / (leaf.fatal_rows + leaf.nonfatal_rows)
        assert np.allclose(
            scores[is_in_leaf(leaf, x)], [nonfatal_fraction, leaf.prediction]
        )


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_forest_scores_match_mean_leaf_probability(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sample_models.random_forest_predictions(spark, data_dir).collect()
    check_predictions(rows, data_dir)
    leaves = sample_models.forest_rules(spark, data_dir).collect()
    leaves_by_tree = defaultdict(list)
    for leaf in leaves:
        assert leaf.depth <= 5 and leaf.prediction == (leaf.p_nonfatal > 0.5)
        leaves_by_tree[leaf.tree_id].append(leaf)
    assert sorted(leaves_by_tree) == list(range(10))
    for tree_leaves in leaves_by_tree.values():
        check_leaves(tree_leaves, load_splits(data_dir, "model_table")[0])
    x = np.array([row.features for row in rows])
    mean_probability = (
        sum(leaf.p_nonfatal * is_in_leaf(leaf, x) for leaf in leaves) / 10
    )
    assert [row.p_nonfatal for row in rows] == pytest.approx(mean_probability)


def test_logistic_regression_loss_is_near_optimal(spark, large_dir):
    train, _ = load_splits(large_dir, "model_table")
    rows = sample_models.logistic_regression_predictions(spark, large_dir).collect()
    check_predictions(rows, large_dir)
    assert all(row.prediction == (row.p_nonfatal > 0.5) for row in rows)
    p = np.array([row.p_nonfatal for row in rows])
    loss = brute_force.log_loss(
        recover_train_margins(rows, np.log(p / (1 - p)), train), train.y
    )
    assert loss == pytest.approx(
        brute_force.lowest_log_loss(train.x, train.y), abs=0.001
    )


def test_svm_loss_is_near_optimal(spark, large_dir):
    train, _ = load_splits(large_dir, "model_table")
    rows = sample_models.linear_svm_predictions(spark, large_dir).collect()
    check_predictions(rows, large_dir)
    assert all(row.prediction == (row.margin > 0) for row in rows)
    margins = recover_train_margins(rows, np.array([row.margin for row in rows]), train)
    min_loss = brute_force.lowest_hinge_loss(train.x, train.y)
    assert brute_force.hinge_loss(margins, train.y) == pytest.approx(
        min_loss, abs=0.002
    )


def test_majority_vote(spark, medium_dir):
    rows = sample_models.model_agreement(spark, medium_dir).collect()
    for name in classifiers.LEARNERS:
        check_predictions(rows, medium_dir, name)
    expected_rows = get_expected_rows(medium_dir, "naive_bayes_predictions")
    expected_naive_bayes = {
        tuple(row["features"]): row["prediction"] for row in expected_rows
    }
    for row in rows:
        assert row.naive_bayes == expected_naive_bayes[tuple(row.features)]
        assert row.fatal_votes == [row[name] for name in classifiers.LEARNERS].count(0)
        assert row.vote == (row.fatal_votes < 3)


def test_depth_sweep_matches_brute_force_greedy_tree(spark, large_dir):
    train, test = load_splits(large_dir, "model_table")
    nodes = brute_force.fit_entropy_tree(train.x, train.y, max_depth=10)
    rows = sample_models.tree_depth_sweep(spark, large_dir).collect()
    assert sorted(row.max_depth for row in rows) == list(range(1, 11))
    for row in rows:
        assert (row.train_rows, row.test_rows) == (len(train.y), len(test.y))
        assert 1 <= row.n_leaves <= 2**row.max_depth
        for n_correct, split in ((row.train_correct, train), (row.test_correct, test)):
            expected = brute_force.tree_accuracy(nodes, split, row.max_depth)
            assert n_correct / len(split.y) == pytest.approx(expected, abs=0.01)


def test_naive_bayes_matches_mllib(table):
    df = with_vector(table.rows, FEATURES)
    mllib_model = MllibNaiveBayes(featuresCol=VECTOR_COL).fit(
        df.filter("split = 'train'")
    )
    mllib_scored_df = mllib_model.transform(df).withColumnRenamed(
        "prediction", "expected"
    )
    for row in (
        classifiers.fit_naive_bayes(table.training).score(mllib_scored_df).collect()
    ):
        assert row.p_nonfatal == pytest.approx(row.probability[1])
        assert row.prediction == row.expected


def test_logistic_regression_on_patterns_matches_mllib_on_rows(table):
    train_df = with_vector(table.rows.filter("split = 'train'"), FEATURES)
    mllib_model = LogisticRegression(featuresCol=VECTOR_COL, tol=1e-9).fit(train_df)
    model = linear.fit_logistic_regression(table.training)
    expected = [*mllib_model.coefficients, mllib_model.intercept]
    assert list(model.terms.values()) == pytest.approx(expected, abs=1e-3)


@pytest.mark.parametrize(
    ("tables", "name", "accident", "outliers", "iterations", "bound"),
    [
        (
            "large_dir",
            "model_table",
            "2011101BA00042",
            {3: 99_999, 5: 99_999},
            10,
            1e-4,
        ),
        (
            "medium_dir",
            "full_model_table",
            "2011101BA00102",
            {3: 2**31 - 1},
            1000,
            1e-6,
        ),
        ("medium_dir", "full_model_table", "2011101BA00102", {3: 2**31 - 1}, 10, 1e-3),
    ],
)
def test_logistic_regression_converges_with_outliers(
    spark, request, tables, name, accident, outliers, iterations, bound
):
    train, _ = load_splits(request.getfixturevalue(tables), name)
    x = train.x.copy()
    outlier_mask = [row["accident_index"] == accident for row in train.rows]
    assert any(outlier_mask)
    for feature_index, value in outliers.items():
        x[outlier_mask, feature_index] = value
    balanced = name == "full_model_table"
    weights = train.balanced_weights if balanced else None

    df = spark.createDataFrame(
        np.column_stack([x, train.y]).astype(int), [*FEATURES, "label"]
    )
    model = linear.fit_logistic_regression(
        TrainingSet.of(df, FEATURES), balanced, iterations
    )
    loss = brute_force.log_loss(
        with_intercept(x) @ [*model.terms.values()], train.y, weights
    )
    assert loss <= brute_force.lowest_log_loss(x, train.y, weights) + bound


@pytest.mark.parametrize(("iterations", "warns"), [(1, True), (10, False)])
def test_logistic_regression_warns_when_not_converged(table, caplog, iterations, warns):
    linear.fit_logistic_regression(table.training, iterations=iterations)
    assert ("above the lowest loss" in caplog.text) == warns


def test_svm_is_at_least_as_good_as_mllib(table):
    train_df = with_vector(table.rows.filter("split = 'train'"), FEATURES)
    svc = LinearSVC(featuresCol=VECTOR_COL).fit(train_df)
    mllib_model = linear.LinearModel(FEATURES, svc.coefficients.tolist(), svc.intercept)
    model = svm.fit_linear_svm(table.training)
    assert (
        model.mean_loss(table.training) <= mllib_model.mean_loss(table.training) + 1e-4
    )
    predictions_df = classifiers.predict_all(
        {"ours": model, "theirs": mllib_model}, table.test
    )
    assert predictions_df.selectExpr("avg(int(ours = theirs))").first()[0] > 0.98


def test_svm_separates_classes_with_constant_collinear_and_extreme_features(spark):
    points = [(x, 7, 2 * x, 0, 0, int(x > 4)) for x in range(10)] + [
        (9, 7, 18, 0, 2**31 - 1, 1)
    ]
    df = spark.createDataFrame(points, "a int, b int, c int, d int, e int, label int")
    training = TrainingSet.of(df, df.columns[:-1])
    assert svm.fit_linear_svm(training).mean_loss(training) < 1e-4


def test_svm_stops_early_with_uninformative_features(spark):
    # These counts give class weights that differ in the last bit, so the gradient is only noise.
    rows = [(30, 0, 2), (30, 1, 13)]
    training = TrainingSet.of(
        spark.createDataFrame(rows, "x int, label int, n int"), ["x"], "n"
    )
    with mock.patch.object(
        newton, "summarize", wraps=newton.summarize
    ) as summarize_spy:
        model = svm.fit_linear_svm(training, balanced=True)
    assert summarize_spy.call_count < 15
    assert model.mean_loss(training, balanced=True) == pytest.approx(1)


@pytest.mark.parametrize("name", ["decision_tree", "random_forest"])
def test_trees_are_independent_of_row_order_and_partitioning(table, name):
    reordered_df = (
        table.rows.filter("split = 'train'")
        .repartition(7)
        .sortWithinPartitions("label")
    )
    fit = classifiers.LEARNERS[name]
    expected = rules.describe_rules(fit(table.training))
    assert rules.describe_rules(fit(TrainingSet.of(reordered_df, FEATURES))) == expected


def test_tree_parameters(table):
    mllib_model = trees.fit_decision_tree(table.training).fitted
    expected = {"impurity": "entropy", "maxDepth": 10, "maxBins": 100}
    assert {param: mllib_model.getOrDefault(param) for param in expected} == expected


def test_forest_trees_match_greedy_entropy_trees_on_bootstrap_samples(spark):
    label_expr = "int(hash(id) % 100 < 60 * sin(id % 90 / 4)) AS label"
    training = TrainingSet.of(
        spark.range(9000).selectExpr("id % 90 AS x", label_expr), ["x"]
    )
    model = forest.fit_random_forest(training)
    samples = forest.bootstrap(training, [range(90)], 10, trees.SEED, False).collect()
    assert len({tuple(tree.leaves()) for tree in model.trees}) == 10
    for tree_id, (tree, leaf_probs) in enumerate(zip(model.trees, model.shares)):
        rows = [
            (*r.bins, r.label)
            for r in samples
            if r.tree == tree_id
            for _ in range(int(r.weight))
        ]
        nodes = brute_force.fit_entropy_tree(
            np.array(rows)[:, :1], np.array(rows)[:, 1], max_depth=5
        )
        assert tree.splits == {
            n: split[:2] for n, split in nodes.items() if split[0] is not None
        }
        assert all(
            prob == nodes[leaf][3] / sum(nodes[leaf][2:]) for leaf, prob in leaf_probs
        )


def test_forest_samples_four_of_eleven_features_per_node(spark):
    constant_cols = (f"0 AS {name}" for name in FEATURES[1:])
    df = spark.range(200).selectExpr(
        f"id % 2 AS {FEATURES[0]}", *constant_cols, "int(id % 2) AS label"
    )
    model = forest.fit_random_forest(
        TrainingSet.of(df, FEATURES), n_trees=2000, max_depth=1
    )
    assert np.mean(list(map(len, model.splits))) == pytest.approx(4 / 11, abs=0.03)


def test_thresholds_respect_max_bins_and_keep_frequent_values(spark):
    df = spark.range(5000).selectExpr(
        "IF(id < 2500, 7, id) AS x", "id % 3 AS y", "0 AS label"
    )
    x_thresholds, y_thresholds = forest.sample_candidate_thresholds(
        TrainingSet.of(df, ["x", "y"]), seed=0
    )
    assert (len(x_thresholds), x_thresholds[0], y_thresholds) == (99, 7, [0, 1, 2])


@pytest.mark.parametrize("seed", range(4))
def test_tree_splits_on_binary_feature_with_skewed_pattern_counts(spark, seed):
    patterns_df = spark.range(30_000).selectExpr(
        "id % 2 AS flag",
        "id div 2 AS other",
        "int(id % 2) AS label",
        "IF(id % 1000 = 1, 100000, 1) AS n",
    )
    tree = trees.fit_decision_tree(
        TrainingSet.of(patterns_df, ["flag", "other"], "n"), seed=seed
    )
    actual = [
        (leaf.rule(tree.features), leaf.prediction) for leaf in tree.trees[0].leaves()
    ]
    assert actual == [("flag <= 0.5", 0), ("flag > 0.5", 1)]


def test_rule_predicates_match_leaf_row_counts(table):
    tree = trees.fit_decision_tree(table.training, maxDepth=2)
    for leaf in rules.build_rule_table(tree, table.rows).collect():
        n_matched = table.rows.filter("split = 'train'").filter(leaf.rule).count()
        assert n_matched == leaf.fatal_rows + leaf.nonfatal_rows


def test_balancing_gives_each_class_equal_total_weight(spark):
    patterns_df = spark.createDataFrame(
        [(1, 1, 10_007), (2, 0, 3)], "x int, label int, n bigint"
    )
    weighted_df = TrainingSet.of(patterns_df, ["x"], "n").weighted_patterns(
        balanced=True
    )
    assert_same_rows(
        weighted_df.groupBy("label").sum(WEIGHT_COL).collect(),
        [(0, 5005.0), (1, 5005.0)],
    )


def test_forest_fits_trillion_rows_without_exploding_patterns(spark):
    rows = [(1, 1, 10**12), (2, 0, 10**10)]
    training = TrainingSet.of(
        spark.createDataFrame(rows, "x int, label int, n bigint"), ["x"], "n"
    )
    scored_df = forest.fit_random_forest(training, balanced=True).score(
        training.patterns
    )
    assert_same_rows(
        scored_df.select("x", "p_nonfatal").collect(), [(1, 1.0), (2, 0.0)]
    )


@pytest.mark.parametrize("n", [1, 7, 49, 50, 10**9])
def test_bootstrap_counts_are_poisson(spark, n):
    n_patterns = 20_000
    patterns_df = spark.range(n_patterns).selectExpr(
        "id div 100 AS a", "id % 100 AS b", "0 AS label"
    )
    training = TrainingSet.of(patterns_df, ["a", "b"], str(n))
    tree0_counts, tree1_counts = counts = np.zeros((2, n_patterns))
    samples_df = forest.bootstrap(
        training, [range(200), range(100)], n_trees=2, seed=0, balanced=False
    )
    for tree_id, (a, b), _, weight in samples_df.collect():
        counts[tree_id, 100 * a + b] = weight
    z = (tree0_counts - n) / math.sqrt(n)
    assert (z.mean(), z.var()) == pytest.approx((0, 1), abs=0.05)
    assert (z**3).mean() == pytest.approx(1 / math.sqrt(n), abs=0.15)
    assert abs(np.corrcoef(tree0_counts, tree1_counts)[0, 1]) < 0.03
    for count in range(max(0, n - 3), n + 4):
        poisson_pmf = math.exp(count * math.log(n) - n - math.lgamma(count + 1))
        assert np.mean(tree0_counts == count) == pytest.approx(poisson_pmf, abs=0.012)


def test_training_set_rejects_non_binary_labels(spark):
    with pytest.raises(ValueError, match="labels must be 0 or 1"):
        TrainingSet.of(spark.sql("SELECT 1 AS x, 2 AS label"), ["x"])


def test_forest_importance_identifies_the_only_informative_feature(spark, tmp_path):
    accidents = [{"accident_severity": 1, "speed_limit": 70}] * 60
    accidents += [{"accident_severity": 3, "speed_limit": 30}] * 3000
    data_dir = made_up.write_tables(
        tmp_path, **made_up.make_single_casualty_tables(accidents)
    )
    top_row, *other_rows = screens.forest_feature_importance(spark, data_dir).collect()
    assert top_row == ("speed_limit", 1.0, 1, pytest.approx(-1), True)
    assert [row[1:] for row in other_rows] == [
        (0.0, rank, None, False) for rank in range(2, 12)
    ]


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir"])
def test_screened_model_uses_exactly_the_correlated_columns(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_rows = [
        row
        for row in get_expected_rows(data_dir, "balanced_sample")
        if hash_to_unit_interval("split:123", *(row[key] for key in JOINED_KEY)) < 0.7
    ]
    y = np.array([row["label"] for row in train_rows])
    x = np.array(
        [[row[name] for name in CANDIDATE_FEATURES] for row in train_rows], dtype=float
    )
    columns = dict(
        zip(CANDIDATE_FEATURES, np.nan_to_num(x, nan=0, posinf=0, neginf=0).T)
    )
    correlations = {
        name: np.corrcoef(c, y)[0, 1]
        for name, c in columns.items()
        if c.min() < c.max()
    }
    selected = {name: r for name, r in correlations.items() if abs(r) > 0.14}

    rows = screens.screened_feature_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [*selected.items(), (linear.INTERCEPT, None)]
    )
    margins = sum(
        row.coefficient * columns.get(row.term, np.ones(len(y))) for row in rows
    )
    x_selected = np.array([columns[name] for name in selected]).reshape(-1, len(y)).T
    assert (
        brute_force.log_loss(margins, y)
        <= brute_force.lowest_log_loss(x_selected, y) + 0.001
    )
