"""Tests that job results are unaffected by input file layout and executor loss."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crashlens.llm.jobs import JOBS, read_documents
from tests.llm.corpus import to_multiset


@pytest.fixture(scope="module")
def reordered_dir(small_dir, tmp_path_factory):
    """Copy each input table with its rows reversed and split across three files."""
    output_dir = tmp_path_factory.mktemp("reordered")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        reversed_table = pq.read_table(f"{small_dir}/{name}")[::-1]
        (output_dir / name).mkdir()
        for part in range(3):
            pq.write_table(
                reversed_table[part::3], output_dir / name / f"part-{part}.parquet"
            )
    return str(output_dir)


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    while shuffle_ids.hasNext():
        tracker.unregisterAllMapAndMergeOutput(shuffle_ids.next())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def round_doubles(df):
    double_columns = (name for name, dtype in df.dtypes if dtype == "double")
    return df.withColumns({name: F.round(name, 5) for name in double_columns})


def test_only_single_file_input_is_repartitioned(
    spark, small_dir, reordered_dir, capsys
):
    partition_ids = read_documents(spark, small_dir).select(F.spark_partition_id())
    assert len(to_multiset(partition_ids)) == spark.sparkContext.defaultParallelism
    read_documents(spark, reordered_dir).explain()
    assert "Exchange" not in capsys.readouterr().out


@pytest.mark.parametrize("job", JOBS)
def test_results_are_unaffected_by_file_layout_and_executor_loss(
    spark, small_dir, reordered_dir, job
):
    result = round_doubles(job(spark, small_dir))
    expected = to_multiset(result)
    simulate_executor_loss(spark)
    assert (
        to_multiset(result)
        == expected
        == to_multiset(round_doubles(job(spark, reordered_dir)))
    )
