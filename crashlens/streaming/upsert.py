"""Streaming upsert that keeps the latest version of each accident as corrected reports arrive.

Parquet has no row-level updates, and a full rewrite per batch would scale with the table's size.
The table is therefore merge-on-read: each batch appends its latest versions as change files, which
readers merge with the last snapshot. Once the changes reach the snapshot's size, the next batch
compacts them into a new snapshot, which keeps the total work proportional to the reports received.
"""

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.frames import union_all
from crashlens.operators.versions import get_latest_versions
from crashlens.schema import ACCIDENT_KEY, ACCIDENTS
from crashlens.sources.storage import new_shared_path, size_in_bytes
from crashlens.streaming.feeds import read_table_stream
from crashlens.streaming.job import BatchTable, StreamJob

# Tracked columns, in tie-breaking order for versions with the same timestamp.
TRACKED_COLUMNS = ("accident_severity", "speed_limit", "light_conditions")

# Cap the number of change directories that readers must open, however small the changes are.
_MAX_PENDING_BATCHES = 500

_VERSIONS_DDL = (
    "accident_index string, received_at timestamp_ntz, "
    f"{', '.join(f'{name} int' for name in TRACKED_COLUMNS)}, n_reports bigint"
)


def merge_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each accident, with `n_reports` summed across versions."""
    return get_latest_versions(
        versions, ACCIDENT_KEY, TRACKED_COLUMNS, "sum(n_reports) AS n_reports"
    )


class CurrentAccidents:
    """A merge-on-read table with one row per `accident_index`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._merged = BatchTable(spark, f"{folder}/merged", _VERSIONS_DDL)
        self._changes = BatchTable(spark, f"{folder}/changes", _VERSIONS_DDL)

    def read(self) -> DataFrame:
        snapshot_ids, change_ids = self._live_batches()
        snapshot_df = self._merged.read(*snapshot_ids)
        if not change_ids:
            return snapshot_df
        return merge_versions(union_all(snapshot_df, self._changes.read(*change_ids)))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        snapshot_ids, change_ids = self._live_batches()
        if batch_id <= max(snapshot_ids + change_ids, default=-1):
            return
        below_compaction_size = self._bytes(self._changes, change_ids) < self._bytes(
            self._merged, snapshot_ids
        )
        if below_compaction_size and len(change_ids) < _MAX_PENDING_BATCHES:
            self._changes.write(merge_versions(batch_df), batch_id)
        else:
            existing_dfs = self._merged.read(*snapshot_ids), self._changes.read(
                *change_ids
            )
            self._merged.write(
                merge_versions(union_all(batch_df, *existing_dfs)), batch_id
            )

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes written since."""
        snapshot_ids = self._merged.batch_ids()[-1:]
        latest_snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > latest_snapshot_id
        ]

    def _bytes(self, table: BatchTable, batch_ids: list[int]) -> int:
        return sum(
            size_in_bytes(self._spark, table.folder(batch_id)) for batch_id in batch_ids
        )


def accident_upsert_job(accidents: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts incoming reports into the `CurrentAccidents` table at `folder`."""
    spark = accidents.sparkSession
    table = CurrentAccidents(spark, folder)
    versions = accidents.filter("accident_index IS NOT NULL").selectExpr(
        *ACCIDENT_KEY, "received_at", *TRACKED_COLUMNS, "1L AS n_reports"
    )
    return StreamJob(
        spark, folder, versions.writeStream.foreachBatch(table.merge), table.read
    )


def stream_accident_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Keep the latest version of each accident, so that resent reports do not fan out in joins."""
    stream_df = read_table_stream(spark, data_dir, ACCIDENTS)
    folder = folder or new_shared_path(spark, "current-accidents")
    return accident_upsert_job(stream_df, folder).drain()
