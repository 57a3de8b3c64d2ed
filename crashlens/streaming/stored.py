"""Static accident and vehicle tables, hash-partitioned for partition pruning per micro-batch."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crashlens.datasets.joined import CASUALTY_COLUMNS, ParentSkew
from crashlens.functions.sql import is_in
from crashlens.operators.joins import estimate_size_bytes, key_hash_expr
from crashlens.schema import ACCIDENT_KEY, VEHICLE_KEY, Reports
from crashlens.session import run_concurrently
from crashlens.sources.storage import write_once

TARGET_PARTITION_BYTES = 128 << 20


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table partitioned by a hash of its join keys."""

    rows: DataFrame
    part: str

    @classmethod
    def prepare(
        cls, df: DataFrame, keys: Sequence[str], path: str, part_bytes: int
    ) -> "KeyedTable":
        n_partitions = max(1, math.ceil(estimate_size_bytes(df) / part_bytes))
        partition_expr = f"int(pmod({key_hash_expr(keys)}, {n_partitions}))"
        projected_df = df.selectExpr(
            *(c for c in CASUALTY_COLUMNS if c in df.columns),
            f"{partition_expr} AS part",
        )
        path = f"{path}-in-{n_partitions}-parts"
        # Unlike repartitioning, rebalancing lets several tasks write a partition skewed by a hot key.
        write_once(
            (
                projected_df.hint("rebalance", "part")
                if n_partitions > 1
                else projected_df
            ),
            path,
            ["part"],
        )
        return cls(
            df.sparkSession.read.schema(projected_df.schema).parquet(path),
            partition_expr,
        )

    def parts_for(self, batch_df: DataFrame) -> DataFrame:
        """Read only the partitions that the batch's keys hash to."""
        (partition_ids,) = batch_df.selectExpr(f"collect_set({self.part})").first()
        return self.rows.filter(is_in("part", sorted(partition_ids))).drop("part")


@dataclass(frozen=True)
class StoredReports:
    accidents: KeyedTable
    vehicles: KeyedTable
    skew: ParentSkew

    @classmethod
    def prepare(
        cls,
        accidents: DataFrame,
        vehicles: DataFrame,
        folder: str,
        part_bytes: int = TARGET_PARTITION_BYTES,
    ) -> "StoredReports":
        """Write the model input columns to `folder` if not already there, and detect skewed keys."""
        tables = run_concurrently(
            accidents.sparkSession,
            lambda: KeyedTable.prepare(
                accidents, ACCIDENT_KEY, f"{folder}/accidents", part_bytes
            ),
            lambda: KeyedTable.prepare(
                vehicles, VEHICLE_KEY, f"{folder}/vehicles", part_bytes
            ),
        )
        return cls(*tables, ParentSkew.of(*(table.rows for table in tables)))

    def around(self, casualties: DataFrame) -> Reports:
        """Return the casualties with the accident and vehicle partitions they could join to."""
        parent_dfs = run_concurrently(
            casualties.sparkSession,
            lambda: self.accidents.parts_for(casualties),
            lambda: self.vehicles.parts_for(casualties),
        )
        return Reports(*parent_dfs, casualties)
