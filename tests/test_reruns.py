"""Tests that reusing a job directory with new input never returns stale rows."""

import pytest

from crashlens.catalog import JOBS
from crashlens.plans.ingestion import accident_history_append
from crashlens.plans.scoring import score_new_delivery
from tests import made_up
from tests.comparison import assert_matches_reference, get_expected_rows

EDGE_CASE_TABLES = made_up.make_edge_case_tables()


@pytest.mark.parametrize(
    "name",
    [
        "csv_accident_load",
        "csv_rejected_lines",
        "csv_casualty_join",
        "population_scores",
        "score_new_delivery",
    ],
)
def test_rerun_reflects_changed_input(spark, awkward_dir, tmp_path, name):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    made_up.write_tables(
        input_dir, **{table: rows[::2] for table, rows in EDGE_CASE_TABLES.items()}
    )
    initial_count = JOBS[name](spark, str(input_dir), job_dir).count()
    made_up.write_tables(
        input_dir, **{table: rows[1::2] for table, rows in EDGE_CASE_TABLES.items()}
    )
    result_df = JOBS[name](spark, str(input_dir), job_dir)
    assert result_df.count() > initial_count
    assert_matches_reference(result_df, awkward_dir, name)


def test_saved_model_is_reused_across_deliveries(spark, awkward_dir, tmp_path):
    partial_tables = EDGE_CASE_TABLES | {
        "csv_lines": EDGE_CASE_TABLES["csv_lines"][::2]
    }
    first_dir = made_up.write_tables(tmp_path / "first", **partial_tables)
    second_dir = made_up.write_tables(
        tmp_path / "second", csv_lines=EDGE_CASE_TABLES["csv_lines"]
    )
    job_dir = str(tmp_path / "job")
    model_path = str(tmp_path / "model")
    for delivery_dir, reference_dir in (
        (first_dir, first_dir),
        (second_dir, awkward_dir),
    ):
        scores_df = score_new_delivery(spark, delivery_dir, job_dir, model_path)
        assert_matches_reference(scores_df, reference_dir, "score_new_delivery")


def test_history_append_is_idempotent_and_rejects_changed_stored_accidents(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    made_up.write_tables(
        input_dir,
        accidents=EDGE_CASE_TABLES["accidents"],
        csv_lines=EDGE_CASE_TABLES["csv_lines"][::2],
    )

    def append_and_count_delivered() -> int:
        yearly_counts = accident_history_append(
            spark, str(input_dir), str(job_dir)
        ).collect()
        assert sum(row.stored_rows for row in yearly_counts) == len(
            EDGE_CASE_TABLES["accidents"]
        )
        return sum(row.delivered_rows for row in yearly_counts)

    assert (
        append_and_count_delivered()
        == len(get_expected_rows(str(input_dir), "csv_accident_load"))
        > 0
    )
    made_up.add_file(input_dir, "csv_lines", EDGE_CASE_TABLES["csv_lines"][1::2])
    expected_rows = get_expected_rows(str(input_dir), "csv_accident_load")
    assert (
        append_and_count_delivered()
        == append_and_count_delivered()
        == len(expected_rows)
    )
    assert len(list(job_dir.rglob("quarantine"))) == 2

    made_up.add_file(input_dir, "accidents", EDGE_CASE_TABLES["accidents"][:1])
    with pytest.raises(ValueError, match="other stored accidents"):
        append_and_count_delivered()
