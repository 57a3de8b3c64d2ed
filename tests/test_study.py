"""End-to-end tests for the study pipeline and CLI, using CSV files with source-style headers."""

import csv
import logging
from pathlib import Path
from unittest import mock

import pytest

from crashlens import cli
from crashlens.catalog import JOBS, get_job_description
from crashlens.datasets import joined
from crashlens.datasets.balanced import (
    sample_balanced_casualties,
    materialize_sample_with_count,
)
from crashlens.design import FEATURES, StudyDesign
from crashlens.models.classifiers import LEARNERS
from crashlens.operators.joins import SMALL_TABLE_SETTING
from crashlens.schema import REPORT_TABLES
from crashlens.session import session_settings
from crashlens.sources.tables import read_reports
from crashlens.study import run_study, run_study_on_reports
from tests.brute_force import min_expected_accuracy, load_splits
from tests.comparison import (
    assert_matches_reference,
    assert_same_rows,
    get_expected_rows,
    run_sql,
)


def write_csv_files(data_dir: str, output_dir) -> list[str]:
    """Write the three report tables to CSV with title-case headers and reversed column order."""
    paths = []
    for table in REPORT_TABLES:
        columns, rows = run_sql(
            data_dir, f"SELECT * EXCLUDE (received_at) FROM {table.name}"
        )
        header = [name.title().replace("First_", "1st_") for name in columns]
        paths.append(str(output_dir / f"{table.name}.csv"))
        with open(paths[-1], "w", encoding="utf-8", newline="") as file:
            csv.writer(file).writerows(row[::-1] for row in (header, *rows))
    return paths


@pytest.fixture(scope="module")
def findings(spark, medium_dir, tmp_path_factory):
    return run_study(
        spark, *write_csv_files(medium_dir, tmp_path_factory.mktemp("csv"))
    )


def test_model_comparison_metrics(findings, medium_dir):
    train, test = load_splits(medium_dir, "model_table")
    metrics_by_model = {row.model: row for row in findings.comparison.collect()}
    assert set(metrics_by_model) == set(findings.models) == set(LEARNERS)
    for row in metrics_by_model.values():
        assert (row.train_rows, row.test_rows) == (len(train.y), len(test.y))
        assert (row.n00 + row.n01, row.n10 + row.n11) == (
            (test.y == 0).sum(),
            test.y.sum(),
        )
        assert (
            row.accuracy
            == (row.n00 + row.n11) / row.test_rows
            >= min_expected_accuracy(medium_dir)
        )
    expected_predictions = get_expected_rows(medium_dir, "naive_bayes_predictions")
    outcomes = [(row["label"], row["prediction"]) for row in expected_predictions]
    matrix = findings.confusion_matrices.filter("model = 'naive_bayes'").drop("model")
    assert matrix.collect() == [
        (p, outcomes.count((0, p)), outcomes.count((1, p))) for p in (0, 1)
    ]


def test_data_profile_matches_reference(findings, medium_dir):
    n_joined, n_sampled, n_usable = (
        len(get_expected_rows(medium_dir, name))
        for name in ("joined_rows", "balanced_sample", "model_table")
    )
    assert findings.row_counts.collect() == [
        ("joined", n_joined),
        ("left_out", n_sampled - n_usable),
    ]
    assert_matches_reference(findings.class_counts, medium_dir, "sample_class_counts")
    assert_matches_reference(findings.correlations, medium_dir, "correlation_screen")
    missing_counts = findings.missing_codes.select("feature", "missing_after")
    assert dict(missing_counts.collect()) == dict.fromkeys(FEATURES, 0)


def test_rule_example_and_cluster_counts(findings, medium_dir):
    train_rows = len(load_splits(medium_dir, "model_table")[0].y)
    counts_by_tree = findings.rules.groupBy("model", "tree_id").sum(
        "fatal_rows", "nonfatal_rows"
    )
    assert [sum(row[2:]) for row in counts_by_tree.collect()] == [train_rows] * 11
    assert findings.examples.select(*LEARNERS).count() == 10
    assert sum(row.n_rows for row in findings.cluster_costs.collect()) == train_rows
    assert (
        findings.cluster_centers.filter("anomaly AND feature = 'speed_limit'").count()
        == 3
    )


def test_sample_and_count_share_hot_key_scans_and_joins(spark, awkward_dir):
    reports = read_reports(spark, awkward_dir)
    with (
        session_settings(
            spark, {SMALL_TABLE_SETTING: "0", "spark.sql.shuffle.partitions": "50"}
        ),
        mock.patch.object(
            joined, "find_hot_keys", wraps=joined.find_hot_keys
        ) as hot_keys_spy,
        mock.patch.object(
            joined, "join_to_parent", wraps=joined.join_to_parent
        ) as join_spy,
    ):
        sample, n_joined = materialize_sample_with_count(reports)
    assert (hot_keys_spy.call_count, join_spy.call_count) == (3, 2)
    assert n_joined == len(get_expected_rows(awkward_dir, "joined_rows"))
    assert_same_rows(sample.collect(), sample_balanced_casualties(reports).collect())


def test_error_names_feature_with_no_valid_values(spark, small_dir):
    design = StudyDesign(features=("speed_limit", "longitude"))
    with pytest.raises(
        ValueError, match="^longitude is null or negative in every sampled row"
    ):
        run_study_on_reports(read_reports(spark, small_dir), design)


def test_empty_input_returns_empty_findings(spark, empty_dir, tmp_path):
    findings = run_study(spark, *write_csv_files(empty_dir, tmp_path))
    assert findings.models == {}
    assert findings.comparison.isEmpty() and findings.cluster_centers.isEmpty()


def test_study_command_with_custom_features(spark, small_dir, tmp_path, caplog):
    options = ["--features", "speed_limit", "latitude", "--nonfatal-fraction", "0.1"]
    output = tmp_path / "findings"
    with caplog.at_level(logging.INFO, "crashlens"):
        cli.main(
            [
                "study",
                *write_csv_files(small_dir, tmp_path),
                *options,
                f"--output={output}",
            ]
        )
    assert "Classifiers on the test rows" in caplog.text
    centers = spark.read.parquet(str(output / "cluster_centers"))
    assert {row.feature for row in centers.collect()} == {"speed_limit", "latitude"}
    assert spark.read.parquet(str(output / "comparison")).count() == 5


def test_run_command_shows_or_writes_result(spark, small_dir, tmp_path, capsys):
    cli.main(["run", "class_balance", small_dir])
    assert "balancing_fraction" in capsys.readouterr().out
    output = str(tmp_path / "result")
    cli.main(["run", "class_balance", small_dir, "--output", output])
    assert_matches_reference(spark.read.parquet(output), small_dir, "class_balance")


def test_run_command_passes_parameters(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    condition = "--set=condition=speed_limit = 70"
    cli.main(["run", "fatal_casualties", small_dir, condition, "--output", output])
    assert {row.speed_limit for row in spark.read.parquet(output).collect()} == {70}


def test_jobs_command_lists_every_job(capsys):
    cli.main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()[1:]]
    assert job_names == list(JOBS)


def test_every_job_is_documented():
    job_docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    assert [
        name
        for name in JOBS
        if f"| `{name}` | {get_job_description(name)} |" not in job_docs
    ] == []
