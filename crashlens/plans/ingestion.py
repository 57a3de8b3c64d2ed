"""Jobs that ingest raw CSV deliveries into typed tables.

Given a `folder`, each delivery is written to a subfolder keyed by a fingerprint of its files.
Reruns write only the outputs an interrupted run missed, and deliveries stay isolated.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.history import (
    append_to_history,
    list_history_sources,
    read_history,
)
from crashlens.datasets.joined import (
    CASUALTY_COLUMNS,
    join_reports,
    build_severity_filter,
)
from crashlens.design import FATAL
from crashlens.operators.frames import summarize
from crashlens.plans.inputs import load_delivered_reports
from crashlens.reporting import log_finding
from crashlens.schema import ACCIDENTS
from crashlens.session import run_concurrently
from crashlens.sources import deliveries
from crashlens.sources.storage import (
    fingerprint_files,
    get_folder_for_inputs,
    fingerprint_inputs,
    list_names,
    new_shared_path,
    write_once_and_read,
    touch,
)
from crashlens.sources.tables import read_csv_lines, read_table


def csv_accident_load(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load delivered accident lines into a typed table and quarantine malformed lines.

    The schema is explicit, so numeric-looking accident indexes remain strings.
    """
    return _load_accidents(read_csv_lines(spark, data_dir), folder)


def _load_accidents(lines_df: DataFrame, folder: str | None) -> DataFrame:
    spark = lines_df.sparkSession
    # Use a subfolder so this accidents-only quarantine is not mistaken for the full delivery's.
    folder = f"{get_folder_for_inputs(spark, folder, lines_df)}/accidents-only"
    deliveries.load_delivery(lines_df, folder, [ACCIDENTS])
    return deliveries.read_loaded_table(spark, folder, ACCIDENTS)


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine every malformed line in the delivery, with its rejection reason."""
    lines_df = read_csv_lines(spark, data_dir)
    path = f"{get_folder_for_inputs(spark, folder, lines_df)}/{deliveries.QUARANTINE}"
    return write_once_and_read(deliveries.get_rejected_lines(lines_df), path).drop(
        "file_name"
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from all its values, to show where bad values widen it."""
    return deliveries.infer_field_types(read_csv_lines(spark, data_dir))


def csv_casualty_join(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Load delivered accidents, vehicles and casualties and join them into one row per casualty."""
    folder = get_folder_for_inputs(spark, folder, read_csv_lines(spark, data_dir))
    joined_df = join_reports(load_delivered_reports(spark, data_dir, folder))
    casualties_df = write_once_and_read(
        joined_df.selectExpr(*CASUALTY_COLUMNS), f"{folder}/joined"
    )
    log_finding(f"Joined rows: {casualties_df.count()}")
    return casualties_df


def accident_history_append(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append stored and delivered accidents to a year-partitioned history and count rows per year.

    Each delivered file is ingested into the history in `folder` exactly once, whether new files
    arrive alongside the old ones or replace them. Raises ValueError if the stored accidents differ
    from those the history was initialised with.
    """
    folder = folder or new_shared_path(spark, "accidents")
    path = f"{folder}/history"
    accidents_df = read_table(spark, data_dir, ACCIDENTS)
    stored_source = f"stored-{fingerprint_inputs(accidents_df)}"
    if any(
        name.startswith("stored-")
        for name in list_history_sources(spark, path) - {stored_source}
    ):
        raise ValueError(
            f"{path} began with other stored accidents; start a new history"
        )
    run_concurrently(
        spark,
        lambda: append_to_history(accidents_df, path, stored_source),
        lambda: _append_new_files(read_csv_lines(spark, data_dir), folder, path),
    )
    return summarize(
        read_history(spark, path),
        ["accident_year"],
        "count_if(source LIKE 'stored-%') AS stored_rows",
        "count_if(source LIKE 'delivery-%') AS delivered_rows",
        "count(*) AS total_rows",
        f"count_if({build_severity_filter(FATAL)}) AS fatal_rows",
    )


def _append_new_files(lines_df: DataFrame, folder: str, history_path: str) -> None:
    """Append accidents from files that have not been ingested yet.

    File markers are written first, but count only once their delivery is in the history.
    """
    spark = lines_df.sparkSession
    sources = list_history_sources(spark, history_path)
    ingested = {
        fingerprint
        for source in sources
        for fingerprint in list_names(spark, f"{folder}/files/{source}/*")
    }
    new_files = {
        path: fingerprint
        for path, fingerprint in fingerprint_files(lines_df).items()
        if fingerprint not in ingested
    }
    if new_files:
        lines_df = spark.read.schema(lines_df.schema).parquet(*new_files)
        source = f"delivery-{fingerprint_inputs(lines_df)}"
        for fingerprint in new_files.values():
            touch(spark, f"{folder}/files/{source}/{fingerprint}")
        append_to_history(_load_accidents(lines_df, folder), history_path, source)
