"""Unit tests for the sampling, cleaning, profiling, screening and ordering operators."""

import numpy as np
import pytest

from crashlens.design import PRESENCE_CODES, SEVERITY_LABELS
from crashlens.operators import cleaning, ordering, profiling, sampling, screening
from crashlens.operators.frames import count_patterns, create_local_df, union_all
from crashlens.session import session_settings
from tests.comparison import assert_same_rows, hash_to_unit_interval


def create_single_column_df(spark, values, column="x", sql_type="int"):
    return create_local_df(spark, zip(values), f"`{column}` {sql_type}")


def collect_values(df) -> list:
    return [row[0] for row in df.collect()]


def test_union_matches_columns_by_name_and_keeps_duplicates(spark):
    union_df = union_all(
        spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 2 AS b, 1 AS a")
    )
    assert union_df.collect() == [(1, 2), (1, 2)]


def test_sample_and_split_depend_only_on_keys_and_seeds(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 5 = 0, NULL, 'k') AS k", "id % 3 AS label"
    )
    keys = ["id", "k"]
    expected = [
        (*row, "train" if hash_to_unit_interval("split:4", *row[:2]) < 0.7 else "test")
        for row in df.collect()
        if row.label == 0
        or row.label == 1
        and hash_to_unit_interval("sample:4", *row[:2]) < 0.1
    ]
    for input_df in (df, df.repartition(7)):
        sample_df = sampling.stratified_sample(
            input_df, "label", {0: 1.0, 1: 0.1}, keys, seed=4
        )
        assert_same_rows(
            sampling.train_test_split(sample_df, keys, seed=4).collect(), expected
        )
    assert {split for _, _, label, split in expected if label == 1} == {"train", "test"}


def test_recode_label_does_not_chain_mappings(spark):
    labelled_df = cleaning.recode_label(
        create_single_column_df(spark, [1, 2, 3, 0, 4, None]), "x", SEVERITY_LABELS
    )
    assert (labelled_df.columns, collect_values(labelled_df)) == (
        ["label"],
        [0, 1, 1, 0, 4, None],
    )


@pytest.mark.parametrize(
    ("name", "values", "expected"),
    [
        ("skidding_and_overturning", [-1, 0, 5, 9, None], [-1, 0, 1, 9, None]),
        ("hit_object_off_carriageway", [-1, 0, 11, 12], [1, 0, 1, 12]),
    ],
)
def test_collapse_codes_maps_only_listed_codes(spark, name, values, expected):
    codes = {name: PRESENCE_CODES[name]}
    collapsed_df = cleaning.collapse_codes(
        create_single_column_df(spark, values, name), codes
    )
    assert (
        collect_values(collapsed_df)
        == collect_values(cleaning.collapse_codes(collapsed_df, codes))
        == expected
    )


@pytest.mark.parametrize(
    ("values", "mode", "known_mode"),
    [
        ([3, 3, 2, 2, -1], 2, 2),
        ([-1, -1, -1, 4, 5], -1, 4),
        ([-1, -1, 6, 6, 8], -1, 6),
        ([None, None, 7, 7, -1], None, 7),
        ([-1, None, -1], -1, -1),
    ],
)
def test_impute_mode_including_and_excluding_missing_values(
    spark, values, mode, known_mode
):
    column = "1st.code"
    for exclude_missing, fill_value in ((False, mode), (True, known_mode)):
        df = create_single_column_df(spark, values, column, "smallint")
        imputed_df = cleaning.impute_mode(df, [column], exclude_missing=exclude_missing)
        assert imputed_df.dtypes == df.dtypes
        assert collect_values(imputed_df) == [
            fill_value if value == -1 else value for value in values
        ]


def test_impute_mode_by_group_falls_back_to_global_mode(spark):
    unchanged_rows = [(1, 5, -1), (1, 5, None), (None, 6, -1)]
    df = create_local_df(
        spark, [*unchanged_rows, (None, -1, -1), (2, -1, -1)], "g int, a int, b int"
    )
    expected = [(*row, 0) for row in unchanged_rows] + [(None, 6, -1, 1), (2, 5, -1, 1)]
    assert_same_rows(
        cleaning.impute_mode_by_group(df, ["a", "b"], "g").collect(), expected
    )


def test_value_counts_match_on_preaggregated_input(spark):
    df = spark.range(100).selectExpr("id % 3 AS a", "nullif(id % 4, 0) AS b")
    weighted_df = profiling.value_counts(
        count_patterns(df, ["a", "b"]), ["a", "b"], weight="n_rows"
    )
    assert_same_rows(
        weighted_df.collect(), profiling.value_counts(df, ["a", "b"]).collect()
    )


def test_class_counts_are_sorted_by_count_descending(spark):
    counts_df = profiling.class_counts(
        create_single_column_df(spark, [2, 1, 1, 0], "label")
    )
    assert counts_df.collect() == [(1, 2), (0, 1), (2, 1)]


def test_target_correlation_with_zero_fill_and_pairwise_deletion(spark):
    rows = zip(
        [0, 0, 1, 1, 1], [1, 2, None, 4, 9], [0.1] * 5, [5, None, 5, 5, 5], "abcde"
    )
    df = create_local_df(
        spark, rows, "label int, x int, constant double, gappy int, text string"
    )
    df = df.selectExpr("*", "x + 2000000000 AS shifted").repartition(3)
    by_feature = {
        row.feature: row for row in screening.compute_target_correlation(df).collect()
    }
    assert set(by_feature) == {"x", "constant", "gappy", "shifted"}
    assert by_feature["x"].correlation == pytest.approx(df.stat.corr("label", "x"))
    assert (by_feature["x"].n_pairs, by_feature["x"].correlation_pairwise) == (
        4,
        pytest.approx(0.8111071),
    )
    assert by_feature["shifted"].correlation_pairwise == pytest.approx(0.8111071)
    assert (
        by_feature["constant"].correlation,
        by_feature["constant"].correlation_pairwise,
    ) == (None, None)
    assert by_feature["gappy"].correlation == pytest.approx(
        df.stat.corr("label", "gappy")
    )
    assert by_feature["gappy"].correlation_pairwise is None


def test_correlation_threshold_is_exclusive(spark):
    rows = zip("abcde", [0.14, -0.14, 0.15, -0.2, None])
    correlations_df = create_local_df(spark, rows, "feature string, correlation double")
    selected_df = screening.select_by_correlation(correlations_df, 0.14).select(
        "selected"
    )
    assert collect_values(selected_df) == [False, False, True, True, False]


@pytest.mark.parametrize(
    ("offset", "spread", "weight"), [(2 * 10**9, 1, 1), (0, 10**9, 10**12)]
)
def test_correlation_matrix_is_numerically_stable_for_large_inputs(
    spark, offset, spread, weight
):
    points = [(0, 0), (1, 2), (2, 1), (2, 2)]
    rows = [(offset + a * spread, offset + b * spread, 7, weight) for a, b in points]
    df = create_local_df(spark, rows, "a int, b int, c int, n bigint")
    expected = [
        ("a", "b", np.corrcoef(*zip(*points))[0, 1]),
        ("a", "c", None),
        ("b", "c", None),
    ]
    assert_same_rows(
        screening.compute_correlation_matrix(df, ["a", "b", "c"], "n").collect(),
        expected,
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_running_total_accumulates_across_range_partitions(spark, by):
    df = spark.range(2000).selectExpr(
        "IF(id < 1800, NULL, id % 2) AS g", "id", "id % 7 AS n"
    )
    window = f"{'PARTITION BY g' if by else ''} ORDER BY -id"
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals = ordering.with_running_total(df, by, ["-id"], "n", "so_far").collect()
    assert_same_rows(totals, df.selectExpr("*", f"sum(n) OVER ({window})").collect())


def test_rank_by_frequency_breaks_ties_by_value_nulls_first(spark):
    counts_df = count_patterns(
        create_single_column_df(spark, [9, 9, 3, None, -1]), ["x"]
    )
    ranked_df = ordering.rank_by_frequency(counts_df, "x").orderBy("frequency_rank")
    assert ranked_df.collect() == [(9, 2, 1), (None, 1, 2), (-1, 1, 3), (3, 1, 4)]


def test_preview_numbers_duplicate_rows_separately(spark):
    preview_df = ordering.preview(
        create_single_column_df(spark, [5, 1, 1, 3]).repartition(3), ["x"], 3
    )
    assert preview_df.collect() == [(1, 1), (2, 1), (3, 3)]
