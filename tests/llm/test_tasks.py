import itertools
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from crashlens.llm.__main__ import main
from crashlens.llm.jobs import COUNTING_VOCABULARY, read_table
from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.tasks import _rebatch_by_key, bounded_slices, sum_counts
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.vocabularies import resolve_vocabulary_path
from tests.llm import corpus


@given(st.lists(st.integers(0, 15)))
def test_slices_cover_all_items_and_only_single_item_slices_exceed_limit(sizes):
    chunks = [sizes[bounds] for bounds in bounded_slices(sizes, 10)]
    assert list(itertools.chain(*chunks)) == sizes
    assert all(sum(chunk) <= 10 or len(chunk) == 1 for chunk in chunks)


@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_does_not_split_groups_across_batches(keys, batch_size):
    batches = (
        pa.record_batch({"key": keys[i : i + batch_size]})
        for i in range(0, len(keys), batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in _rebatch_by_key(batches, "key")]
    assert list(itertools.chain(*rebatched)) == keys
    assert all(first[-1] < second[0] for first, second in itertools.pairwise(rebatched))


def test_sum_counts_aggregates_small_and_large_values_across_partitions(spark):
    def accumulate(totals, batch):
        np.add.at(totals, batch["slot"].to_numpy(), batch["n"].to_numpy())

    df = spark.range(60, numPartitions=3).selectExpr(
        "id % 6 * 70000 AS slot", "shiftleft(1L, int(id % 6) * 9) AS n"
    )
    expected = np.zeros(400_000, np.int64)
    expected[::70_000] = 10 << 9 * np.arange(6)
    assert np.array_equal(sum_counts(df, accumulate, len(expected)), expected)
    assert not sum_counts(df.limit(0), accumulate, 5).any()


def test_udf_runs_once_and_preserves_predicate_pushdown_and_column_pruning(
    spark, small_dir, capsys
):
    docs_df = read_table(spark, small_dir, "documents")
    counts_df = count_tokens(docs_df, resolve_vocabulary_path(COUNTING_VOCABULARY))
    counts_df.filter("n_tokens > 9 AND lang = 'en'").select(
        "n_bytes", "n_tokens"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "EqualTo(lang,en)" in plan and "struct<text:string,lang:string>" in plan


def test_scratch_tables_are_deleted_on_exit_and_materialized_results_remain(spark):
    with Scratch(spark, "test") as scratch:
        scratch_df = scratch.table(spark.range(3, numPartitions=1))
        materialized_df = materialize_result(scratch_df, "test")
    (file_uri,) = scratch_df.inputFiles()
    assert (
        spark.conf.get("spark.checkpoint.dir") in file_uri
        and not Path(urlparse(file_uri).path).exists()
    )
    assert materialized_df.count() == 3


def test_cli_runs_job_and_writes_output(spark, small_dir, tmp_path):
    main(["token_counts", small_dir, "--output", f"{tmp_path}/counts"])
    output_df = spark.read.parquet(f"{tmp_path}/counts")
    assert output_df.count() == len(corpus.read_stored_documents(small_dir))
