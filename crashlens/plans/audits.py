"""Data quality jobs that detect problems in the reports before they affect a model."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets import integrity
from crashlens.datasets.balanced import measure_leakage
from crashlens.operators.frames import union_all
from crashlens.plans.inputs import read_model_table
from crashlens.sources.tables import read_codebook, read_reports


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that the two inner joins keep or silently drop, by reason.

    A row's `fate` is the first matching outcome: 'null_key', unmatched ('no_accident', 'no_vehicle'
    or 'no_casualty'), or 'joined'. Each table's counts sum to its total row count.
    """
    return integrity.audit_join_losses(read_reports(spark, data_dir))


def key_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles and casualties whose accident key is unmatched only due to case or padding."""
    return integrity.audit_key_repair(read_reports(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate natural keys, which cause fan-out in the joins.

    `n_versions` counts distinct rows ignoring `received_at`: 1 means the report was resent
    unchanged, and more than 1 means it was corrected.
    """
    tables = read_reports(spark, data_dir).by_table()
    return union_all(
        *(integrity.find_duplicate_keys(df, table) for table, df in tables)
    )


def code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, missing and unlisted codes in the columns covered by the codebook.

    Recoding passes these values through, so the models would treat them as numeric quantities.
    `share` is relative to the total row count of the column's table.
    """
    reports = read_reports(spark, data_dir)
    return integrity.find_invalid_codes(reports, read_codebook(spark, data_dir))


def declared_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents whose declared vehicle or casualty counts do not match the other tables.

    Both declared counts are model features. They are compared with the distinct vehicles and
    casualties for each accident index; a declared count of null or -1 is always a mismatch.
    """
    return integrity.find_count_mismatches(read_reports(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the study's test rows whose accident is also in the training set, inflating its metrics."""
    return measure_leakage(read_model_table(spark, data_dir).rows)
