"""Count keys, such as words, across a corpus and sum their lookup table values per text.

Lookup tables grow with the corpus, so only a bounded number of hot keys is broadcast for map-side
lookup. The remaining rare keys are resolved with a join, which avoids skew from the hot keys.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.tasks import (
    Columns,
    with_arrow_columns,
    map_batches,
    split_text_batches,
)
from crashlens.operators.frames import union_all

# Maps texts to a flat array of their keys and the number of keys per text (at least one).
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]

_MAX_BUFFERED_KEYS = 400_000
_BROADCAST_KEY_BYTES = 32


@dataclass(frozen=True)
class Lookup:
    """A lookup table of every `key` in the corpus, its frequency `n_all`, and numeric `values`."""

    keys_of: KeyExtractor
    table: DataFrame
    values: Sequence[str]


def count_keys(texts: DataFrame, keys_of: KeyExtractor, key_type: str) -> DataFrame:
    """Count each `key` in all texts (`n_all`) and in texts where `learn` is true (`n_learned`)."""
    schema = f"key {key_type}, n_all long, n_learned long"
    return (
        map_batches(
            texts.select("text", "learn"),
            partial(_count_partition_keys, keys_of),
            schema,
        )
        .groupBy("key")
        .agg(F.sum("n_all").alias("n_all"), F.sum("n_learned").alias("n_learned"))
    )


def sum_lookups(
    texts: DataFrame,
    lookups: Sequence[Lookup],
    max_broadcast_keys: int,
    scratch: Scratch,
) -> DataFrame:
    """Replace `text` with the sum of each lookup value over the text's keys."""
    broadcast_lookups = [
        _BroadcastLookup(lookup.keys_of, _collect_hot_keys(lookup, max_broadcast_keys))
        for lookup in lookups
    ]
    fields = []
    for index, lookup in enumerate(lookups):
        key_type = lookup.table.schema["key"].dataType.simpleString()
        fields += [f"{name} double" for name in lookup.values]
        fields.append(f"rare_{index} array<{key_type}>")
    hot_sums = with_arrow_columns(
        texts, partial(_look_up, broadcast_lookups), ", ".join(fields), F.col("text")
    )
    # Materialize so that the nondeterministic row ids stay stable across reads.
    rows = scratch.table(
        hot_sums.drop("text").withColumn("row", F.monotonically_increasing_id())
    )

    value_columns = [name for lookup in lookups for name in lookup.values]
    rare_values = (
        rows.selectExpr("row", f"explode(rare_{index}) AS key")
        .join(lookup.table, "key")
        .select("row", *lookup.values)
        .withColumns(
            {name: F.lit(0) for name in value_columns if name not in lookup.values}
        )
        for index, lookup in enumerate(lookups)
    )
    rare_sums = union_all(*rare_values).groupBy("row")
    rare_sums = rare_sums.agg(
        *(F.sum(name).alias(f"rest_{name}") for name in value_columns)
    )
    total_exprs = (
        f"{name} + coalesce(rest_{name}, 0) AS {name}" for name in value_columns
    )
    totals = rows.join(rare_sums, "row", "left").selectExpr(
        *texts.drop("text").columns, *total_exprs
    )
    return materialize_result(totals, "lookup-sums")


def _count_partition_keys(
    keys_of: KeyExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    buffer: list[Columns] = []
    for batch in split_text_batches(batches):
        keys, n_keys = keys_of(batch["text"].to_pylist())
        is_training = np.repeat(batch["learn"].to_numpy(zero_copy_only=False), n_keys)
        buffer.append(_sum_by_key(pa.array(keys), None, is_training))
        if sum(len(counts[0]) for counts in buffer) > 2 * _MAX_BUFFERED_KEYS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0][0]) > _MAX_BUFFERED_KEYS:
                yield buffer.pop()
    if buffer:
        yield _merge_counts(buffer)


def _sum_by_key(keys: pa.Array, *weights: np.ndarray | None) -> Columns:
    encoded = keys.dictionary_encode()
    indices = encoded.indices.to_numpy()
    return encoded.dictionary, *(
        np.bincount(indices, weight).astype(np.int64) for weight in weights
    )


def _merge_counts(counts: list[Columns]) -> Columns:
    keys, *totals = zip(*counts)
    return _sum_by_key(pa.concat_arrays(keys), *map(np.concatenate, totals))


def _collect_hot_keys(lookup: Lookup, limit: int) -> pa.Table:
    """Collect up to `limit` short keys with values, taking whole frequency bins, highest first."""
    short_keys = lookup.table.where(F.octet_length("key") <= _BROADCAST_KEY_BYTES)
    binned = short_keys.withColumn("band", F.expr("int(8 * log2(n_all))"))
    selected_bins, n_keys = [], 0
    for bin_id, size in sorted(binned.groupBy("band").count().collect(), reverse=True):
        if (n_keys := n_keys + size) <= limit:
            selected_bins.append(bin_id)
    hot_keys = binned.where(F.col("band").isin(selected_bins)).select(
        "key", *lookup.values
    )
    return hot_keys.toArrow().combine_chunks()


@dataclass
class _BroadcastLookup:
    """The hot-key subset of a lookup table, broadcast to every task."""

    keys_of: KeyExtractor
    table: pa.Table

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.table["key"].to_numpy())

    @cached_property
    def _values(self) -> list[np.ndarray]:
        # Append a zero for rare keys, which `get_indexer` maps to index -1.
        return [np.append(column, 0.0) for column in self.table.columns[1:]]

    def look_up(self, texts: list[bytes]) -> Columns:
        """Return each text's value sums over its hot keys, and a list of its rare keys."""
        keys, n_keys = self.keys_of(texts)
        bounds = np.append(0, np.cumsum(n_keys))
        indices = self._index.get_indexer(keys)
        sums = [
            np.add.reduceat(values.take(indices), bounds[:-1])
            for values in self._values
        ]
        rare_positions = np.flatnonzero(indices < 0)
        offsets = pa.array(np.searchsorted(rare_positions, bounds), pa.int32())
        rare_keys = pa.array(keys[rare_positions], self.table["key"].type)
        return *sums, pa.ListArray.from_arrays(offsets, rare_keys)


def _look_up(heads: Sequence[_BroadcastLookup], texts: pa.Array) -> Columns:
    return [column for lookup in heads for column in lookup.look_up(texts.to_pylist())]
