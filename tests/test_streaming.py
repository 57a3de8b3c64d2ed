"""Tests for streaming jobs across micro-batches, restarts and a crash before a batch commits."""

import os
import shutil
from datetime import timedelta
from itertools import pairwise
from unittest import mock

import pytest

from crashlens.datasets.joined import ParentSkew, join_reports
from crashlens.plans.inputs import fit_scorer
from crashlens.schema import ACCIDENTS, CASUALTIES, REPORT_TABLES, VEHICLES, Reports
from crashlens.sources.deliveries import read_loaded_table, read_quarantine
from crashlens.sources.tables import read_reports
from crashlens.streaming import intake, joining, learning, monitors, upsert
from crashlens.streaming.feeds import read_parquet_stream
from crashlens.streaming.stored import StoredReports
from tests import made_up
from tests.comparison import assert_matches_reference
from tests.made_up import START_TIME, add_file, make_report


def feed(spark, input_dir, table_name: str):
    path = f"{input_dir}/{table_name}.parquet"
    return read_parquet_stream(
        spark, path, made_up.SCHEMAS[table_name], maxFilesPerTrigger=1
    )


def create_streaming_reports(spark, input_dir) -> Reports:
    return Reports(*(feed(spark, input_dir, table.name) for table in REPORT_TABLES))


def prepare_partitioned_reports(spark, data_dir: str, output_dir) -> StoredReports:
    accidents_df, vehicles_df, _ = read_reports(spark, data_dir)
    return StoredReports.prepare(
        accidents_df, vehicles_df, f"{output_dir}/stored", part_bytes=4000
    )


@pytest.fixture
def run_with_crash(spark, tmp_path):
    """Stream the edge-case tables in three out-of-order batches, replaying the second batch."""
    input_dir = tmp_path / "inbox"
    initial_dir = tmp_path / "before"
    recovery_dir = tmp_path / "after"
    tables = made_up.make_edge_case_tables()

    def write_input_batch(batch_index: int) -> None:
        for name, rows in tables.items():
            add_file(input_dir, name, rows[batch_index::3])

    def run(make_job):
        write_input_batch(0)
        write_input_batch(1)
        make_job(input_dir, str(initial_dir)).drain()

        def ignore_last_commit(directory: str, names: list[str]) -> list[str]:
            return ["1", ".1.crc"] if os.path.basename(directory) == "commits" else []

        # Omit the last commit from the copy to simulate a crash right after the batch is written.
        shutil.copytree(initial_dir, recovery_dir, ignore=ignore_last_commit)
        write_input_batch(2)
        result_df = make_job(input_dir, str(recovery_dir)).drain()
        assert (recovery_dir / "checkpoint" / "commits" / "2").exists()
        return result_df

    return run


@pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("stream_class_counts", monitors.class_counts_job, "accidents"),
        ("stream_column_modes", monitors.column_modes_job, "vehicles"),
        ("stream_target_correlation", monitors.target_correlation_job, "accidents"),
        ("stream_accident_upsert", upsert.accident_upsert_job, "accidents"),
    ],
)
def test_single_stream_jobs_resume_after_crash(
    spark, run_with_crash, awkward_dir, name, job, table
):
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    result_df = run_with_crash(
        lambda input_dir, job_dir: job(feed(spark, input_dir, table), job_dir)
    )
    assert_matches_reference(result_df, awkward_dir, name)
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_ingestion_resumes_after_crash(spark, run_with_crash, awkward_dir, tmp_path):
    audit_df = run_with_crash(
        lambda input_dir, job_dir: intake.csv_ingest_job(
            feed(spark, input_dir, "csv_lines"), job_dir
        )
    )
    assert_matches_reference(audit_df, awkward_dir, "stream_csv_ingest")
    recovery_dir = str(tmp_path / "after")
    accidents_df = read_loaded_table(spark, recovery_dir, ACCIDENTS)
    assert_matches_reference(accidents_df, awkward_dir, "csv_accident_load")
    quarantine_df = read_quarantine(spark, recovery_dir).drop("file_name")
    assert_matches_reference(quarantine_df, awkward_dir, "csv_rejected_lines")


def test_join_resumes_after_crash(spark, run_with_crash, awkward_dir):
    joined_df = run_with_crash(
        lambda input_dir, job_dir: joining.casualty_join_job(
            create_streaming_reports(spark, input_dir), job_dir
        )
    )
    assert_matches_reference(joined_df, awkward_dir, "stream_casualty_join")


def test_model_updates_resume_after_crash(spark, run_with_crash, awkward_dir, tmp_path):
    stored_reports = prepare_partitioned_reports(spark, awkward_dir, tmp_path)
    model_df = run_with_crash(
        lambda input_dir, job_dir: learning.naive_bayes_update_job(
            feed(spark, input_dir, "casualties"), stored_reports, job_dir
        )
    )
    assert_matches_reference(model_df, awkward_dir, "stream_naive_bayes_update")
    assert len(list(tmp_path.glob("after/model/batch_id=*"))) == 3


def test_scoring_resumes_after_crash(spark, run_with_crash, awkward_dir, tmp_path):
    stored_reports = prepare_partitioned_reports(spark, awkward_dir, tmp_path)
    scorer = fit_scorer(spark, awkward_dir)
    scores_df = run_with_crash(
        lambda input_dir, job_dir: learning.scoring_job(
            feed(spark, input_dir, "casualties"), stored_reports, scorer, job_dir
        )
    )
    assert_matches_reference(scores_df, awkward_dir, "stream_scoring")


def test_small_batch_prunes_stored_partitions_and_skips_skew_detection(
    spark, small_dir, tmp_path
):
    stored_reports = prepare_partitioned_reports(spark, small_dir, tmp_path)
    scorer = fit_scorer(spark, small_dir)
    assert len(list(tmp_path.glob("stored/*/part=*"))) > 20
    casualty = make_report(
        CASUALTIES, **join_reports(read_reports(spark, small_dir)).first().asDict()
    )
    add_file(tmp_path, "casualties", [casualty])
    batch_df = spark.read.parquet(f"{tmp_path}/casualties.parquet")
    for name, table in (
        ("accidents", stored_reports.accidents),
        ("vehicles", stored_reports.vehicles),
    ):
        (target_partition,) = batch_df.selectExpr(table.part).first()
        for file in tmp_path.glob(f"stored/{name}*/*/*.parquet"):
            if file.parent.name != f"part={target_partition}":
                # Corrupt the other partitions so that reading any of them fails.
                file.write_bytes(b"")

    casualty_stream = feed(spark, tmp_path, "casualties")
    job = learning.scoring_job(
        casualty_stream, stored_reports, scorer, f"{tmp_path}/job"
    )
    with mock.patch.object(ParentSkew, "of") as mock_detect_skew:
        assert not job.drain().isEmpty()
    mock_detect_skew.assert_not_called()


def test_small_batch_joins_only_matching_rows_regardless_of_history_size(
    spark, tmp_path
):
    def make_hourly_reports(table, year_offset: int) -> list[dict]:
        timestamps = [
            START_TIME + timedelta(days=365 * year_offset, hours=hour)
            for hour in range(300)
        ]
        return [
            make_report(table, accident_index=str(ts), received_at=ts)
            for ts in timestamps
        ]

    for year_offset in range(3):
        for table in REPORT_TABLES:
            add_file(tmp_path, table.name, make_hourly_reports(table, year_offset))
    job = joining.casualty_join_job(
        create_streaming_reports(spark, tmp_path), str(tmp_path / "job")
    )
    assert job.drain().count() == 900

    def count_inputs_and_join(reports: Reports):
        input_counts.extend(df.count() for df in reports)
        return join_reports(reports)

    input_counts = []
    add_file(
        tmp_path,
        "casualties",
        [make_hourly_reports(CASUALTIES, 2)[-1], make_hourly_reports(CASUALTIES, 0)[0]],
    )
    with (
        mock.patch.object(
            joining, "_with_partners", wraps=joining._with_partners
        ) as lookup_spy,
        mock.patch.object(joining, "join_reports", count_inputs_and_join),
    ):
        assert job.drain().count() == 902
    assert input_counts == [2, 2, 2]
    history_files = lookup_spy.call_args.args[1].accidents.inputFiles()
    assert {file.split("/")[-2] for file in history_files} == {
        "batch_id=0",
        "batch_id=2",
    }


def test_join_is_independent_of_stream_arrival_rates(spark, awkward_dir, tmp_path):
    tables = made_up.make_edge_case_tables()
    for name, n_files in (("accidents", 4), ("vehicles", 1), ("casualties", 2)):
        rows = sorted(tables[name], key=lambda row: row["received_at"])
        boundaries = [len(rows) * i // n_files for i in range(n_files + 1)]
        for start, end in pairwise(boundaries):
            add_file(tmp_path, name, rows[start:end])
    joined_df = joining.casualty_join_job(
        create_streaming_reports(spark, tmp_path), str(tmp_path / "job")
    ).drain()
    assert_matches_reference(joined_df, awkward_dir, "stream_casualty_join")


def test_join_window_is_inclusive_at_both_bounds(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    max_delay = timedelta(days=30)
    made_up.write_tables(
        input_dir, vehicles=[make_report(VEHICLES, received_at=START_TIME - max_delay)]
    )
    job = joining.casualty_join_job(
        create_streaming_reports(spark, input_dir), str(tmp_path / "job")
    )
    add_file(input_dir, "accidents", [make_report(ACCIDENTS)])
    assert job.drain().isEmpty()
    boundary_report = make_report(
        CASUALTIES, casualty_reference=1, received_at=START_TIME + max_delay
    )
    late_report = make_report(
        CASUALTIES,
        casualty_reference=2,
        received_at=START_TIME + max_delay + max_delay.resolution,
    )
    add_file(input_dir, "casualties", [boundary_report, late_report])
    assert [row.casualty_reference for row in job.drain().collect()] == [1]


def test_upsert_compacts_only_when_deltas_exceed_snapshot_size(spark, tmp_path):
    def make_updates(count: int, day: int, severity: int):
        return spark.range(count).selectExpr(
            "md5(string(id)) AS accident_index",
            f"make_timestamp_ntz(2020, 1, {day}, 0, 0, 0) AS received_at",
            f"{severity} AS accident_severity",
            "30 AS speed_limit",
            "1 AS light_conditions",
            "1L AS n_reports",
        )

    table = upsert.CurrentAccidents(spark, str(tmp_path))
    for batch_id, batch_df in enumerate(
        [make_updates(5000, 2, 3), make_updates(2, 3, 1), make_updates(3, 1, 2)]
    ):
        table.merge(batch_df, batch_id)
    assert [path.name for path in tmp_path.glob("merged/*")] == ["batch_id=0"]
    counts_df = table.read().groupBy("accident_severity", "n_reports").count()
    assert sorted(counts_df.collect()) == [(1, 3, 2), (3, 1, 4997), (3, 2, 1)]

    table.merge(make_updates(6000, 1, 2), 3)
    table.merge(make_updates(1, 4, 2), 4)
    assert sorted(path.name for path in tmp_path.glob("merged/*")) == [
        "batch_id=0",
        "batch_id=4",
    ]
    counts_df = table.read().groupBy("accident_severity", "n_reports").count()
    expected = [(1, 4, 1), (2, 1, 1000), (2, 5, 1), (3, 2, 4997), (3, 3, 1)]
    assert sorted(counts_df.collect()) == expected


def test_running_job_processes_new_files(spark, tmp_path):
    add_file(
        tmp_path, "accidents", [make_report(ACCIDENTS, accident_date="02/11/2019")]
    )
    job = monitors.class_counts_job(
        feed(spark, tmp_path, "accidents"), str(tmp_path / "job")
    )
    assert job.result().isEmpty()
    query = job.start(processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        add_file(
            tmp_path, "accidents", [make_report(ACCIDENTS, accident_date="01/11/2019")]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.drain().collect() == [("2019-11", 0, 2, 1)]


def test_missing_source_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feed(spark, tmp_path, "accidents")
