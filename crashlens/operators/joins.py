"""Equi-joins that use salting to handle skewed join keys.

Rows with a hot key are spread across salt buckets, and matching rows on the other side are
replicated to each bucket. This changes the partitioning but never the result. Both sides still feed
the join directly from their shuffles, so adaptive query execution can split any remaining skew.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from crashlens.functions.sql import is_in, quote
from crashlens.sources.storage import checkpoint

# A table below this many bytes fits in a single task, so hot key detection is skipped.
SMALL_TABLE_SETTING = "spark.crashlens.smallTableBytes"
SMALL_TABLE_BYTES = 8 << 20
BROADCAST_ROW_LIMIT = 200_000

_SAMPLE_BYTES_PER_ROW = 200
_MIN_SAMPLE_ROWS = 10_000
_SAMPLE_ROWS_PER_PARTITION = 50
_MIN_HOT_KEY_OCCURRENCES = 5
_SALT_BUCKETS_PER_PARTITION = 3
_POSITION_COLUMN_PREFIX = "_place_in_"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys for a set of columns. `lanes` maps each key's hash to its salt bucket count."""

    columns: Sequence[str]
    lanes: Mapping[int, int]

    def lane_count(self) -> str:
        """Return a SQL expression for a row's salt bucket count, which is 1 for non-hot keys."""
        keys_by_count = defaultdict(list)
        for key, count in self.lanes.items():
            keys_by_count[count].append(key)
        hash_expr = key_hash_expr(self.columns)
        cases = (
            f"WHEN {is_in(hash_expr, keys)} THEN {count}"
            for count, keys in keys_by_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


def find_hot_keys(
    df: DataFrame, *key_sets: Sequence[str], small_table_bytes: int | None = None
) -> list[HotKeys]:
    """For each set of key columns, find the keys that would fill over half a shuffle partition.

    Uses a top-k sketch over a sample of the key columns, both sized by the partition count.
    Tables up to `small_table_bytes` (default: the `SMALL_TABLE_SETTING` value) are not scanned.
    """
    conf = df.sparkSession.conf
    size_bytes = estimate_size_bytes(df)
    if small_table_bytes is None:
        small_table_bytes = int(conf.get(SMALL_TABLE_SETTING, str(SMALL_TABLE_BYTES)))
    if size_bytes <= small_table_bytes:
        return [HotKeys(keys, {}) for keys in key_sets]
    n_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    target_rows = max(_MIN_SAMPLE_ROWS, _SAMPLE_ROWS_PER_PARTITION * n_partitions)
    # Spark's approx_top_k tracks at most one million items.
    max_tracked = min(target_rows, 1_000_000)
    sketch_args = f"{min(2 * n_partitions, max_tracked)}, {max_tracked}"
    sketches = [
        f"approx_top_k({key_hash_expr(keys)}, {sketch_args})" for keys in key_sets
    ]

    def sample_top_keys(fraction: float) -> Row:
        return (
            df.sample(min(1.0, fraction), seed=0)
            .selectExpr("count(*)", *sketches)
            .first()
        )

    n_sampled, *top_keys = sample_top_keys(
        fraction := target_rows * _SAMPLE_BYTES_PER_ROW / size_bytes
    )
    if n_sampled < target_rows and fraction < 1:
        # Spark overestimates the size of joined or filtered data, sometimes by orders of magnitude.
        n_sampled, *top_keys = sample_top_keys(target_rows / max(1, df.count()))
    hot_threshold = max(_MIN_HOT_KEY_OCCURRENCES, n_sampled / (2 * n_partitions))

    def get_bucket_count(n_rows: int) -> int:
        # Round up to a power of two: fewer distinct counts keep the CASE expression short.
        return 2 ** math.ceil(
            math.log2(n_rows / n_sampled * n_partitions * _SALT_BUCKETS_PER_PARTITION)
        )

    return [
        HotKeys(
            keys,
            {
                key: get_bucket_count(n_rows)
                for key, n_rows in counts
                if n_rows > hot_threshold
            },
        )
        for keys, counts in zip(key_sets, top_keys)
    ]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which PySpark does not expose. No data is scanned."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def key_hash_expr(keys: Sequence[str]) -> str:
    # Cast to string so that int and bigint join keys hash to the same value.
    return f"xxhash64({', '.join(f'string({quote(key)})' for key in keys)})"


def with_place(df: DataFrame, name: str) -> DataFrame:
    """Add a row position column that lets `join_to_parent` salt even identical rows.

    For Parquet it uses the file name and row index, which still allows predicate pushdown. Derived
    rows fall back to the partition ID. Unlike random or sequential IDs, both are stable across task
    retries. Use `drop_position_columns` to remove the column.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        metadata = None
    if (
        metadata is not None
        and "row_index" in df.select(metadata).schema[0].dataType.names
    ):
        position = F.hash(metadata["file_name"]) + metadata["row_index"]
        return df.withColumn(_POSITION_COLUMN_PREFIX + name, position)
    return df.withColumn(_POSITION_COLUMN_PREFIX + name, F.spark_partition_id())


def drop_position_columns(df: DataFrame) -> DataFrame:
    return df.drop(*_get_position_columns(df))


def join_to_parent(
    child: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[HotKeys] | None = None,
    hot_parents: Sequence[HotKeys] = (),
) -> DataFrame:
    """Join child rows to their parents on shared key columns, salting hot keys.

    Null keys never match and duplicate keys fan out. `how` is 'inner' or 'left'. The child is
    sampled for hot keys unless `hot` supplies them, for all or some of the key columns. If the
    parent may also be skewed, pass its `find_hot_keys` result as `hot_parents` (inner joins only).
    If either side is itself a join, apply `with_place` to its source tables first.
    """
    if how != "inner" and (how != "left" or hot_parents):
        raise ValueError("the join must be 'inner', or 'left' without hot parents")
    if hot is None:
        hot = find_hot_keys(child, keys)
    salt_columns = []
    if bucket_count_expr := _max_salt_buckets_expr(hot):
        salt_columns.append("_child_lane")
        child, parent = _salt_join_inputs(
            child, parent, bucket_count_expr, salt_columns[-1]
        )
    if bucket_count_expr := _max_salt_buckets_expr(hot_parents):
        salt_columns.append("_parent_lane")
        parent, child = _salt_join_inputs(
            parent, child, bucket_count_expr, salt_columns[-1]
        )
    return child.join(parent, [*keys, *salt_columns], how).drop(*salt_columns)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    broadcast_row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left-join a narrow derived table: broadcast it if within the row limit, otherwise shuffle."""
    lookup = checkpoint(lookup)
    if lookup.count() <= broadcast_row_limit:
        return df.join(F.broadcast(lookup), list(keys), "left")
    return join_to_parent(df, lookup, keys, "left")


def prefix_conflicting_columns(
    df: DataFrame, other: DataFrame, keys: Sequence[str], prefix: str
) -> DataFrame:
    """Prefix the non-key columns that also exist in `other`, to avoid ambiguity after a join."""
    conflicts = set(df.columns).intersection(other.columns).difference(keys)
    return df.withColumnsRenamed({name: prefix + name for name in conflicts})


def _salt_join_inputs(
    skewed: DataFrame, other: DataFrame, bucket_count_expr: str, salt_column: str
) -> tuple[DataFrame, DataFrame]:
    positioned = (
        skewed if _get_position_columns(skewed) else with_place(skewed, "input")
    )
    # The salt is never null. Coalescing tells Spark so, which avoids recomputing it for a null check.
    salt_expr = f"coalesce(int(pmod({' + '.join(_get_position_columns(positioned))}, {bucket_count_expr})), 0)"
    return (
        positioned.selectExpr(
            *map(quote, skewed.columns), f"{salt_expr} AS {salt_column}"
        ),
        other.selectExpr(
            "*", f"explode(sequence(0, {bucket_count_expr} - 1)) AS {salt_column}"
        ),
    )


def _get_position_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith(_POSITION_COLUMN_PREFIX)]


def _max_salt_buckets_expr(hot: Sequence[HotKeys]) -> str | None:
    count_exprs = [keys.lane_count() for keys in hot if keys.lanes]
    return f"greatest(1, {', '.join(count_exprs)})" if count_exprs else None
