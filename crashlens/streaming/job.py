"""Restartable streaming queries and their output tables."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crashlens.operators.frames import create_local_df
from crashlens.session import session_settings
from crashlens.sources.storage import exists, list_names, read_partitions, write_once

# Each input task does a partial aggregation first, so only a few state partitions are needed.
_CORES_PER_STATE_PARTITION = 4
_MAX_STATE_PARTITIONS = 64


@dataclass(frozen=True)
class StreamJob:
    """A restartable streaming query.

    `result` reads the output produced so far. `settings` apply only to this query.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query with the given trigger, e.g. `processingTime="10 minutes"`."""
        writer = self.writer.trigger(**trigger or {"processingTime": "1 minute"})
        # A query copies the session settings on start, so they can be restored right afterwards.
        with session_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def drain(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by micro-batch. Writes are idempotent: replays are skipped."""

    spark: SparkSession
    path: str
    schema: str | StructType

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_partition_name(batch_id)}"

    def write(self, df: DataFrame, batch_id: int) -> bool:
        return write_once(df, self.folder(batch_id))

    def batch_ids(self) -> list[int]:
        partition_names = list_names(
            self.spark, f"{self.path}/{batch_partition_name('*')}"
        )
        return sorted(int(name.partition("=")[2]) for name in partition_names)

    def read(self, *batch_ids: int) -> DataFrame:
        if not batch_ids:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.folder, batch_ids))

    def read_latest(self) -> DataFrame:
        return self.read(*self.batch_ids()[-1:])

    def read_all(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.read()
        return read_partitions(self.spark, self.path, self.schema)


def batch_partition_name(batch_id: int | str) -> str:
    return f"batch_id={batch_id}"


def summary_job(
    aggregated_df: DataFrame,
    folder: str,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that snapshots a low-cardinality stateful aggregation after each batch.

    `finalize` is applied to each snapshot before it is written. There is no watermark, so late
    rows are never dropped.
    """
    spark = aggregated_df.sparkSession
    schema = finalize(create_local_df(spark, [], aggregated_df.schema)).schema
    snapshot_table = BatchTable(spark, f"{folder}/snapshots", schema)

    def write_snapshot(batch_df: DataFrame, batch_id: int) -> None:
        if not snapshot_table.write(finalize(batch_df), batch_id):
            # State is committed only when a batch is consumed, so force evaluation on replay.
            batch_df.write.format("noop").mode("append").save()

    writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
        write_snapshot
    )
    num_partitions = math.ceil(
        spark.sparkContext.defaultParallelism / _CORES_PER_STATE_PARTITION
    )
    settings = {
        "spark.sql.shuffle.partitions": str(min(num_partitions, _MAX_STATE_PARTITIONS))
    }
    return StreamJob(spark, folder, writer, snapshot_table.read_latest, settings)
