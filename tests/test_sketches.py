"""Tests that compare sketch-based approximate profiles with exact counts."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from crashlens.operators import sketches
from crashlens.plans import profiles
from crashlens.schema import REPORT_TABLES
from tests.comparison import get_expected_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def compute_exact_counts(data_dir) -> dict[tuple[str, str], Counter]:
    counts = {}
    for table in REPORT_TABLES:
        columns, rows = run_sql(
            data_dir, f"SELECT * EXCLUDE (received_at) FROM {table.name}"
        )
        for index, column in enumerate(columns):
            non_null_values = (
                str(row[index]) for row in rows if row[index] is not None
            )
            counts[table.name, column] = Counter(non_null_values)
    return counts


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = compute_exact_counts(data_dir)
    rows = profiles.approx_distinct_values(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(exact_counts)
    for row in rows:
        counts = exact_counts[row[:2]]
        assert row.n_filled == counts.total()
        assert row.n_distinct == pytest.approx(len(counts), rel=0.05)


def test_frequent_keys_include_all_heavy_hitters_and_exclude_rare_values(
    spark, data_dir
):
    estimates = {
        row[:3]: row for row in profiles.approx_frequent_keys(spark, data_dir).collect()
    }
    for (table, column), counts in compute_exact_counts(data_dir).items():
        total = counts.total()
        for value, count in (
            counts.items() if column in profiles.KEY_AND_AREA_COLUMNS else ()
        ):
            if estimate := estimates.pop((table, column, value), None):
                assert count >= 0.001 * total and estimate.n_filled == total
                assert abs(estimate.estimated_rows - count) <= 0.001 * total
            else:
                assert count < 0.002 * total
    assert not estimates


def test_split_points_are_within_percentile_rank_tolerance(spark, data_dir):
    joined_rows = get_expected_rows(data_dir, "joined_rows")
    split_points = defaultdict(list)
    for row in sorted(profiles.approx_split_points(spark, data_dir).collect()):
        split_points[row.feature].append(row)
    for column in profiles.WIDE_NUMERIC_COLUMNS:
        non_missing = (
            row[column] for row in joined_rows if row[column] not in (None, -1)
        )
        values = np.array([value for value in non_missing if math.isfinite(value)])
        assert [row.percent for row in split_points[column]] == list(
            range(1, 100 if len(values) else 1)
        )
        assert (np.diff([row.boundary for row in split_points[column]]) >= 0).all()
        for row in split_points[column]:
            assert row.n_values == len(values) and row.boundary in values
            assert (values < row.boundary).mean() <= row.percent / 100 + 0.002
            assert (values <= row.boundary).mean() >= row.percent / 100 - 0.002


def test_error_bounds_hold_when_merging_many_full_sketches(spark):
    n_rows = 1_200_000
    key_expr = "CASE WHEN id % 3 = 0 THEN -5 WHEN id % 480 = 1 THEN -6 WHEN id % 1200 = 2 THEN -7 END"
    df = spark.range(n_rows, numPartitions=24).selectExpr(
        "id", f"coalesce({key_expr}, id) AS key"
    )
    (distinct_estimate,) = sketches.estimate_distinct_counts(df, ["id"]).collect()
    assert distinct_estimate == ("id", n_rows, pytest.approx(n_rows, rel=0.05))
    frequencies = {
        row[1]: row[2] / n_rows
        for row in sketches.find_frequent_values(df, df.columns).collect()
    }
    assert frequencies == pytest.approx({"-5": 1 / 3, "-6": 1 / 480}, abs=0.0005)
    for row in sketches.estimate_percentiles(df, ["id"]).collect():
        assert row.boundary / n_rows == pytest.approx(row.percent / 100, abs=0.002)
