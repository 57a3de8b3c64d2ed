"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last return the columns of `docs`. `sf_dir` holds the `documents`, `labels` and `benchmark`
tables. Every stage treats null text as empty and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import bpe
from crashlens.llm.decontamination import find_contamination
from crashlens.llm.importance import resample_by_importance
from crashlens.llm.jobs import ENCODING_VOCABULARY, read_documents, read_table
from crashlens.llm.scratch import Scratch, materialize_result
from crashlens.llm.simhash import drop_near_duplicates
from crashlens.llm.suffix_array_dedup import remove_repeated_bytes
from crashlens.llm.vocabularies import resolve_vocabulary_path


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling. Duplicate rows are kept or dropped together."""
    labels = read_table(spark, sf_dir, "labels")
    return (
        resample_by_importance(_wrap_rows(docs), labels).filter("kept").select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, the one with the smallest id. Empty texts form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and drop documents that become empty as a result.

    Partially matched characters are removed entirely. `n_chars` is recomputed if the text changes.
    """
    # The operator shuffles its input, so avoid carrying a second copy of the text.
    wrapped_df = _wrap_rows(docs).withColumn(
        "row", F.col("row").withField("text", F.isnull("text"))
    )
    deduped_df = remove_repeated_bytes(wrapped_df, whole_characters=True)
    text = F.when(~F.col("row.text"), F.col("kept").cast("string"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length(text)).otherwise(
            F.col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_bytes")
    return filtered_df.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return (
        find_contamination(_wrap_rows(docs), benchmark)
        .filter("NOT contaminated")
        .select("row.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded text."""
    return bpe.round_trip(
        docs, resolve_vocabulary_path(ENCODING_VOCABULARY)
    ).selectExpr(
        "doc_id", "n_tokens", "token_ids", "sha2(decoded, 256) AS decoded_sha256"
    )


STAGES = [
    ("quality_classifier", select_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_text),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the operator inputs and nest all columns in `row` so outputs cannot overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
