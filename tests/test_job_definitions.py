"""Tests that every job with a reference SQL definition matches that query's output."""

import re

import pytest

from crashlens.catalog import JOBS
from crashlens.definitions import has_definition
from crashlens.operators.joins import SMALL_TABLE_SETTING
from crashlens.session import session_settings
from tests.comparison import assert_matches_reference


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if has_definition(name)])
def test_job_matches_sql_definition(spark, request, capsys, name, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = JOBS[name](spark, data_dir)
    assert_matches_reference(result_df, data_dir, name)
    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "name",
    [
        "accident_history_append",
        "correlation_by_year",
        "ranking_auc",
        "stream_casualty_join",
        "stream_class_counts",
        "stream_column_modes",
    ],
)
def test_session_settings_do_not_change_results(spark, awkward_dir, name):
    non_default_settings = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, non_default_settings):
        assert_matches_reference(JOBS[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "accident_vehicle_join",
        "balanced_sample",
        "casualty_join",
        "csv_casualty_join",
        "declared_count_check",
        "fatal_casualties",
        "full_model_table",
        "stream_casualty_join",
        "stream_naive_bayes_update",
        "stream_scoring",
    ],
)
def test_salting_hot_keys_does_not_change_results(spark, awkward_dir, name):
    salting_settings = {SMALL_TABLE_SETTING: "0", "spark.sql.shuffle.partitions": "200"}
    with session_settings(spark, salting_settings):
        assert_matches_reference(JOBS[name](spark, awkward_dir), awkward_dir, name)


@pytest.mark.parametrize(
    "name", ["accident_history_append", "score_new_delivery", "stream_scoring"]
)
def test_rerun_in_same_directory_is_idempotent(spark, awkward_dir, tmp_path, name):
    JOBS[name](spark, awkward_dir, str(tmp_path))
    first_run_files = set(tmp_path.rglob("*.parquet"))
    assert_matches_reference(
        JOBS[name](spark, awkward_dir, str(tmp_path)), awkward_dir, name
    )
    assert first_run_files and set(tmp_path.rglob("*.parquet")) == first_run_files
