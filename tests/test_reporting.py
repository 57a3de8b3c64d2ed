"""Tests that the findings logged by jobs contain the correct values."""

import logging
from collections import Counter

import pytest

from crashlens.catalog import JOBS
from crashlens.design import FEATURES
from crashlens.models.classifiers import LEARNERS
from crashlens.reporting import log_finding, log
from tests.comparison import get_expected_rows


@pytest.fixture
def run(spark, awkward_dir, caplog):
    """Provide a function that runs a job and returns its rows and logged findings by title."""

    def run_job(job_name: str) -> tuple[list, dict[str, list[str]]]:
        rows = JOBS[job_name](spark, awkward_dir).collect()
        return rows, {
            title: lines for title, *lines in map(str.splitlines, caplog.messages)
        }

    return run_job


def as_records(lines: list[str]) -> list[dict[str, str]]:
    header, *rows = map(str.split, lines)
    return [dict(zip(header, row, strict=True)) for row in rows]


@pytest.mark.parametrize("model", LEARNERS)
def test_logged_classifier_metrics_match_predictions(run, model):
    rows, findings = run(f"{model}_predictions")
    counts = [
        [sum((r.label, r.prediction) == (y, p) for r in rows) for p in (0, 1)]
        for y in (0, 1)
    ]
    matrix = [
        list(map(int, line.split()))
        for line in findings[f"Confusion matrix of {model}"][1:]
    ]
    assert sorted(matrix) == [[p, counts[0][p], counts[1][p]] for p in (0, 1)]

    recall = [counts[y][y] / sum(counts[y]) for y in (0, 1)]
    precision = [counts[y][y] / max(1, counts[0][y] + counts[1][y]) for y in (0, 1)]
    f1 = [2 * p * r / (p + r or 1) for p, r in zip(precision, recall)]
    class_metrics = {
        "weighted_precision": precision,
        "weighted_recall": recall,
        "weighted_f1": f1,
    }
    expected = {
        name: (values[0] * sum(counts[0]) + values[1] * sum(counts[1])) / len(rows)
        for name, values in class_metrics.items()
    }
    accuracy = (counts[0][0] + counts[1][1]) / len(rows)
    expected |= {
        "accuracy": accuracy,
        "error_rate": 1 - accuracy,
        "auc": sum(recall) / 2,
    }
    (metrics,) = as_records(findings[f"Quality of {model}"])
    assert {name: float(metrics[name]) for name in expected} == pytest.approx(
        expected, abs=1e-4
    )

    trees = {line.partition(":")[0] for line in findings.get(f"Rules of {model}", [])}
    assert len(trees) == {"decision_tree": 1, "random_forest": 10}.get(model, 0)


def test_logged_rules_reproduce_decision_tree_predictions(spark, run):
    rows, findings = run("decision_tree_predictions")
    rules = [
        line.removeprefix("tree 0: predict ")
        for line in findings["Rules of decision_tree"]
    ]
    when_clauses = " ".join(
        "WHEN {1} THEN {0}".format(*rule.split(" if ")) for rule in rules
    )
    features_df = spark.createDataFrame([row.features for row in rows], list(FEATURES))
    rule_predictions = features_df.selectExpr(f"CASE {when_clauses} END").collect()
    assert rule_predictions == [(row.prediction,) for row in rows]


def test_balanced_sample_logs_class_counts(run):
    rows, findings = run("balanced_sample")
    counts = as_records(findings["Rows per label after rebalancing"])
    expected = {
        str(label): str(sum(row.label == label for row in rows)) for label in (0, 1)
    }
    assert {record["label"]: record["n_rows"] for record in counts} == expected


def test_model_table_logs_dropped_row_and_missing_value_counts(run, awkward_dir):
    rows, findings = run("model_table")
    sample = get_expected_rows(awkward_dir, "balanced_sample")
    assert (
        f"Rows left out for a null or negative feature: {len(sample) - len(rows)}"
        in findings
    )
    audit = as_records(findings["Missing codes before and after imputation"])
    counts = {feature: Counter(row[feature] for row in sample) for feature in FEATURES}
    # The missing-value code (-1) remains after imputation only when it is the column's mode.
    expected = {
        name: freq[-1] if freq[-1] == max(freq.values()) else 0
        for name, freq in counts.items()
    }
    assert any(expected.values())
    assert {
        record["feature"]: int(record["missing_after"]) for record in audit
    } == expected


def test_kmeans_logs_costs(run):
    rows, findings = run("kmeans_clusters")
    records = as_records(findings["Within-cluster sum of squared errors"])
    logged_costs = sorted(float(record["cost"]) for record in records)
    assert logged_costs == pytest.approx(sorted({row.cost for row in rows}), abs=1e-3)


def test_csv_casualty_join_logs_row_count(run):
    rows, findings = run("csv_casualty_join")
    assert rows and f"Joined rows: {len(rows)}" in findings


def test_findings_go_to_stderr_when_logging_is_unconfigured(
    monkeypatch, caplog, capsys
):
    monkeypatch.setattr(log, "propagate", False)
    log_finding("seen")
    with caplog.at_level(logging.WARNING, log.name):
        log_finding("silenced")
    assert capsys.readouterr().err == "seen\n"
