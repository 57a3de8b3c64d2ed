"""Incremental join of the three report streams, regardless of arrival order.

Reports are buffered in a narrow Parquet table rather than in streaming state. Each batch is
appended to that table and joined with earlier reports that share its join keys and fall within the
join window. A match is emitted only by the batch containing its last-arriving report, so it is
written exactly once. The cost of a batch therefore scales with its size, not with the history.

Unlike a stream-stream join, this needs no watermark, so out-of-order reports are never dropped. It
also handles skewed keys in the same way as the batch joins, and uses columnar scans instead of
per-row state store lookups.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crashlens.datasets.joined import CASUALTY_COLUMNS, join_reports
from crashlens.functions.dates import epoch_micros
from crashlens.functions.sql import is_in, literal
from crashlens.operators.frames import union_all
from crashlens.schema import ACCIDENT_KEY, REPORT_TABLES, VEHICLE_KEY, Reports, Table
from crashlens.session import map_concurrently
from crashlens.sources.storage import Scratch, list_names, new_shared_path, touch
from crashlens.streaming.feeds import read_table_stream
from crashlens.streaming.job import BatchTable, StreamJob

JOIN_WINDOW_DAYS = 30

_DAY_MICROS = 24 * 3600 * 10**6
_PERIOD_DAYS = 15
_PERIODS_PER_FOLDER = 12


@dataclass(frozen=True)
class PeriodIndex:
    """An index from time periods to the batches that contain reports received in them.

    Each folder covers a range of periods and holds an empty marker file per batch, whose name
    includes a bitmask of those periods. A lookup only lists a few folders and opens no files.
    """

    spark: SparkSession
    path: str

    def add(self, batch_id: int, periods: Iterable[int]) -> None:
        for folder, mask in self._by_folder(periods).items():
            touch(self.spark, f"{folder}/{batch_id}-{mask}")

    def batches(self, periods: Iterable[int]) -> set[int]:
        batch_ids = set()
        for folder, query_mask in self._by_folder(periods).items():
            entries = (
                map(int, name.split("-"))
                for name in list_names(self.spark, f"{folder}/*")
            )
            batch_ids.update(
                batch_id for batch_id, mask in entries if mask & query_mask
            )
        return batch_ids

    def _by_folder(self, periods: Iterable[int]) -> dict[str, int]:
        masks = defaultdict(int)
        for folder_id, bit_position in (
            divmod(period, _PERIODS_PER_FOLDER) for period in periods
        ):
            masks[f"{self.path}/{folder_id}"] |= 1 << bit_position
        return masks


def casualty_join_job(
    streams: Reports, folder: str, window_days: int = JOIN_WINDOW_DAYS
) -> StreamJob:
    """Build a job that joins the report streams and appends matched casualties to `<folder>/joined`.

    The vehicle and casualty must each be received within `window_days` of the accident report.
    """
    spark = streams.accidents.sparkSession
    window_micros = window_days * _DAY_MICROS
    combined_df = _union_streams(streams)
    # A vehicle and a casualty can arrive on either side of their accident, up to two windows apart.
    max_period_offset = math.ceil(2 * window_days / _PERIOD_DAYS)
    received_table = BatchTable(
        spark, f"{folder}/received", _with_batch_id(combined_df, 0).schema
    )
    period_index = PeriodIndex(spark, f"{folder}/periods")
    joined_table = BatchTable(
        spark, f"{folder}/joined", combined_df.selectExpr(*CASUALTY_COLUMNS).schema
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by period so that later batches can skip Parquet pages outside the periods they need.
        received_table.write(
            _with_batch_id(batch_df, batch_id).sortWithinPartitions("period"), batch_id
        )
        new_df = received_table.read(batch_id)
        (periods,) = new_df.selectExpr("collect_set(period)").first()
        candidate_periods = {
            period + offset
            for period in periods
            for offset in range(-max_period_offset, max_period_offset + 1)
        }
        earlier_batch_ids = (
            sorted(period_index.batches(candidate_periods) - {batch_id})
            if batch_id
            else []
        )
        period_index.add(batch_id, periods)
        with Scratch(spark, "partners") as scratch:
            reports = _split_by_table(new_df)
            if earlier_batch_ids:
                earlier_df = received_table.read(*earlier_batch_ids).filter(
                    is_in("period", sorted(candidate_periods))
                )
                reports = _with_partners(reports, _split_by_table(earlier_df), scratch)
            matched_df = join_reports(reports).filter(f"""
                greatest(accident_batch, vehicle_batch, batch) = {batch_id}
                AND abs(vehicle_micros - accident_micros) <= {window_micros}
                AND abs(micros - accident_micros) <= {window_micros}""")
            joined_table.write(matched_df.selectExpr(*CASUALTY_COLUMNS), batch_id)

    return StreamJob(
        spark,
        folder,
        combined_df.writeStream.foreachBatch(join_batch),
        joined_table.read_all,
    )


def _get_record_columns(table: Table) -> list[str]:
    return [name for name in CASUALTY_COLUMNS if name in table.fields]


def _union_streams(streams: Reports) -> DataFrame:
    accidents, vehicles, casualties = (
        stream_df.selectExpr(
            *_get_record_columns(table),
            f"{literal(table.name)} AS kind",
            f"{epoch_micros('received_at')} AS micros",
        )
        for table, stream_df in streams.by_table()
    )
    return (
        accidents.unionByName(vehicles, allowMissingColumns=True)
        .unionByName(casualties, allowMissingColumns=True)
        .selectExpr("*", f"int(micros div {_PERIOD_DAYS * _DAY_MICROS}) AS period")
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.selectExpr("*", f"{batch_id}L AS batch")


def _split_by_table(received_df: DataFrame) -> Reports:
    def select_reports(table: Table) -> DataFrame:
        reports_df = received_df.filter(f"kind = {literal(table.name)}")
        return reports_df.selectExpr(*_get_record_columns(table), "micros", "batch")

    return Reports(*map(select_reports, REPORT_TABLES))


def _with_partners(new: Reports, earlier: Reports, scratch: Scratch) -> Reports:
    """Union the new reports with the earlier reports that could join with them."""

    def filter_by_keys(
        df: DataFrame, other_df: DataFrame, join_keys: Iterable[str], how: str = "semi"
    ):
        return df.join(other_df.select(*join_keys).distinct(), list(join_keys), how)

    remaining_casualties = filter_by_keys(
        earlier.casualties, new.accidents, ACCIDENT_KEY, "anti"
    )
    casualties = scratch.table(
        union_all(
            new.casualties,
            filter_by_keys(earlier.casualties, new.accidents, ACCIDENT_KEY),
            filter_by_keys(remaining_casualties, new.vehicles, VEHICLE_KEY),
        )
    )
    parent_dfs = (
        union_all(
            new.accidents, filter_by_keys(earlier.accidents, casualties, ACCIDENT_KEY)
        ),
        union_all(
            new.vehicles, filter_by_keys(earlier.vehicles, casualties, VEHICLE_KEY)
        ),
    )
    return Reports(
        *map_concurrently(casualties.sparkSession, scratch.table, parent_dfs),
        casualties,
    )


def stream_casualty_join(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally join the three report streams using a 30-day join window."""
    streams = Reports(
        *(read_table_stream(spark, data_dir, table) for table in REPORT_TABLES)
    )
    folder = folder or new_shared_path(spark, "casualty-join")
    return casualty_join_job(streams, folder).drain()
