"""Tests for CSV readers, delivery loading and shared storage, using synthetic data."""

import os
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from crashlens.datasets.history import append_to_history, read_history
from crashlens.schema import ACCIDENTS, CSV_LINES_DDL, REPORT_TABLES, VEHICLES
from crashlens.sources import deliveries, storage
from crashlens.sources.csv_files import normalize_column_name, read_csv, read_report_csv
from crashlens.sources.tables import read_csv_lines, read_table
from tests.comparison import (
    assert_matches_reference,
    assert_same_rows,
    get_expected_rows,
    run_sql,
)
from tests.made_up import make_csv_line

JOB_FAILURE_EXCEPTIONS = (PySparkException, Py4JJavaError)


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text: str, file_name: str = "reports.csv") -> str:
        (tmp_path / file_name).write_text(text, encoding="utf-8", newline="")
        return str(tmp_path / file_name)

    return write_csv


def test_normalized_source_headers_match_schema(small_dir):
    header_query = "SELECT file_kind, line_text FROM csv_lines WHERE line_text LIKE '%Accident_Index,%'"
    schema_columns = {table.name: list(table.fields) for table in REPORT_TABLES}
    for file_kind, header in run_sql(small_dir, header_query)[1]:
        assert [
            normalize_column_name(column) for column in header.split(",")
        ] == schema_columns[file_kind]


def test_reads_keys_and_times_as_strings_and_infers_other_types(spark, csv_file):
    path = csv_file(
        "\N{BOM}Time,1st_Road_Class,Accident_Index,Grid.East,Cost,Remark,Blank\r\n"
        '17:42,3,200501E000002,7,1,"a ""b"", c\\",\r\n'
        ',"",00123,3000000000,2.5,"",\r\n'
    )
    reports_df = read_report_csv(spark, path, ACCIDENTS)
    assert reports_df.schema.simpleString() == (
        "struct<accident_time:string,first_road_class:int,accident_index:string,"
        "grid_east:bigint,cost:double,remark:string,blank:string>"
    )
    assert reports_df.collect() == [
        ("17:42", 3, "200501E000002", 7, 1.0, 'a "b", c\\', None),
        (None, None, "00123", 3_000_000_000, 2.5, None, None),
    ]


def test_null_marker_distinguishes_empty_string_from_null(spark, csv_file):
    path = csv_file('remark,n\n"",NA\nNA,1\n"two\nlines",2\n')
    rows = read_csv(spark, path, null_text="NA", multi_line=True).collect()
    assert rows == [("", None), (None, 1), ("two\nlines", 2)]


def test_malformed_number_fails_only_in_strict_mode(spark, csv_file):
    path = csv_file("Accident_Index,Speed_limit\nA1,30 mph\n")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS, match="30 mph"):
        read_report_csv(spark, path, ACCIDENTS).collect()
    assert read_report_csv(spark, path, ACCIDENTS, strict=False).collect() == [
        ("A1", None)
    ]


def test_rejects_files_with_mismatched_column_order(spark, csv_file, tmp_path):
    csv_file("a,b\n1,2\n", "first.csv")
    csv_file("b,a\n2,1\n", "second.csv")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        read_csv(spark, str(tmp_path)).collect()


def test_rejects_headers_with_missing_key_or_duplicate_columns(spark, csv_file):
    with pytest.raises(ValueError, match="no vehicle_reference"):
        read_report_csv(spark, csv_file("Accident_Index\nA1\n"), VEHICLES)
    with pytest.raises(ValueError, match="the same column"):
        read_csv(spark, csv_file("Road Type,road-type\n1,2\n", "twice.csv"))


def test_load_delivery_writes_typed_tables_and_quarantine_idempotently(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        deliveries.load_delivery(read_csv_lines(spark, awkward_dir), str(tmp_path))
    quarantine_df = deliveries.read_quarantine(spark, str(tmp_path)).drop("file_name")
    assert_matches_reference(quarantine_df, awkward_dir, "csv_rejected_lines")
    valid_lines = [
        line
        for line in get_expected_rows(awkward_dir, "judged_lines")
        if not line["reason"]
    ]
    for table, df in deliveries.read_loaded_reports(spark, str(tmp_path)).by_table():
        expected = [
            [line["line_id"]] for line in valid_lines if line["file_kind"] == table.name
        ]
        assert_same_rows(df.select("line_id").collect(), expected)


def test_loads_delivery_from_raw_files(spark, csv_file, tmp_path):
    valid_line, invalid_line = (
        make_csv_line(VEHICLES, age_of_vehicle=age) for age in ("12", "old")
    )
    path = csv_file(
        f"\N{BOM}Accident_Index,...\r\n{valid_line}\r\n\r\n{invalid_line}\r\n{valid_line}",
        "june.csv",
    )
    lines_df = deliveries.read_delivery_files(spark, vehicles=path)
    assert ", ".join(map(" ".join, lines_df.dtypes)) == CSV_LINES_DDL
    output_dir = str(tmp_path / "loaded")
    deliveries.load_delivery(lines_df, output_dir)
    vehicles_df = deliveries.read_loaded_table(spark, output_dir, VEHICLES).select(
        "line_id", "age_of_vehicle"
    )
    assert vehicles_df.collect() == [(1, 12), (4, 12)]
    quarantine_df = deliveries.read_quarantine(spark, output_dir)
    assert quarantine_df.collect() == [
        (3, "vehicles", "june.csv", invalid_line, "number", "age_of_vehicle")
    ]


def test_history_append_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    path = str(tmp_path)
    accidents_df = read_table(spark, awkward_dir, ACCIDENTS)
    assert append_to_history(accidents_df, path, "first")
    with pytest.raises(JOB_FAILURE_EXCEPTIONS):
        append_to_history(
            accidents_df.filter("assert_true(speed_limit < 0) IS NULL"), path, "a/b"
        )
    assert read_history(spark, path).count() == accidents_df.count()
    assert append_to_history(accidents_df, path, "a/b")
    assert not append_to_history(accidents_df, path, "first")

    history_df = read_history(spark, path).select(*ACCIDENTS.fields, "source")
    rows = accidents_df.drop("received_at").collect()
    assert_same_rows(
        history_df.collect(),
        [(*row, source) for row in rows for source in ("first", "a/b")],
    )
    assert (tmp_path / "source=first" / "accident_year=2019").is_dir()


def test_materialize_writes_to_configured_shared_folder(spark):
    (file,) = storage.materialize(
        spark.range(3, numPartitions=1), "numbers"
    ).inputFiles()
    assert spark.conf.get(storage.SHARED_FOLDER_SETTING) in file


def create_stub_session(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(create_stub_session(master))


def test_local_mode_defaults_to_temp_folder(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert os.path.dirname(
        storage.get_shared_folder(create_stub_session("local[2]"))
    ) == str(tmp_path)
