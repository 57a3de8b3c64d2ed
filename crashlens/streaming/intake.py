"""Streaming ingestion of CSV deliveries."""

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.frames import summarize
from crashlens.sources.deliveries import IS_RECORD, load_delivery, read_quarantine
from crashlens.sources.storage import new_shared_path
from crashlens.streaming.feeds import read_csv_lines_stream
from crashlens.streaming.job import BatchTable, StreamJob, batch_partition_name

_FILE_KEY = ("file_kind", "file_name")
_LINE_COUNT_COLUMNS = ("accepted_lines", "rejected_lines", "skipped_lines")
_LEDGER_DDL = (
    "file_kind string, file_name string, "
    "accepted_lines bigint, rejected_lines bigint, skipped_lines bigint"
)


def csv_ingest_job(lines_df: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends lines to `<folder>/<kind>` or `<folder>/quarantine`.

    The result is an audit ledger of line counts per file. Counts are written to a table per batch
    rather than kept in streaming state, because the number of files is unbounded.
    """
    spark = lines_df.sparkSession
    ledger_table = BatchTable(spark, f"{folder}/ledger", _LEDGER_DDL)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = batch_partition_name(batch_id)
        load_delivery(batch_df, folder, part=partition)
        ledger_table.write(
            _count_lines(batch_df, read_quarantine(spark, folder, partition)), batch_id
        )

    writer = lines_df.drop("received_at").writeStream.foreachBatch(ingest_batch)
    return StreamJob(
        spark, folder, writer, lambda: _sum_counts_by_file(ledger_table.read_all())
    )


def _count_lines(lines_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Count accepted, rejected and skipped lines per file.

    All records are first counted as accepted, then quarantined ones are reclassified as rejected.
    """
    initial_counts_df = lines_df.selectExpr(
        *_FILE_KEY, f"int({IS_RECORD})", "0", f"int(NOT {IS_RECORD})"
    )
    adjustments_df = quarantined_df.selectExpr(*_FILE_KEY, "-1", "1", "0")
    return _sum_counts_by_file(
        initial_counts_df.union(adjustments_df).toDF(*_FILE_KEY, *_LINE_COUNT_COLUMNS)
    )


def _sum_counts_by_file(counts_df: DataFrame) -> DataFrame:
    return summarize(
        counts_df,
        _FILE_KEY,
        *(f"sum({name}) AS {name}" for name in _LINE_COUNT_COLUMNS),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest CSV lines into the report and quarantine tables, and return line counts per file."""
    folder = folder or new_shared_path(spark, "ingest")
    return csv_ingest_job(read_csv_lines_stream(spark, data_dir), folder).drain()
