"""Jobs that run the operators on a directory of Parquet tables. Each takes `(spark, data_dir)`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import bpe
from crashlens.llm.decontamination import find_contamination
from crashlens.llm.importance import resample_by_importance
from crashlens.llm.lm_scoring import score_documents
from crashlens.llm.quality_rules import apply_quality_rules
from crashlens.llm.simhash import find_near_duplicate_groups
from crashlens.llm.substring_dedup import remove_repeated_passages
from crashlens.llm.suffix_array_dedup import remove_repeated_bytes
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.vocabularies import resolve_vocabulary_path
from crashlens.operators.joins import estimate_size_bytes

COUNTING_VOCABULARY = "piece_bpe_32k.model"
ENCODING_VOCABULARY = "word_bpe_49k.json"

_ROW_GROUP_BYTES = 128 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is a single file no larger than a row group.

    Spark cannot split a row group, so a single task would otherwise process the whole file.
    """
    docs = read_table(spark, data_dir, "documents")
    if estimate_size_bytes(docs) <= _ROW_GROUP_BYTES and len(docs.inputFiles()) == 1:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context limit."""
    docs = read_documents(spark, data_dir)
    counts = count_tokens(docs, resolve_vocabulary_path(COUNTING_VOCABULARY))
    over_limit = F.col("n_tokens") > limit
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under models trained on 80% of the corpus."""
    held_out = F.expr("crc32(string(doc_id)) % 5 = 1")
    return score_documents(read_documents(spark, data_dir), held_out)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    docs = read_documents(spark, data_dir)
    return bpe.round_trip(
        docs, resolve_vocabulary_path(ENCODING_VOCABULARY), packed=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings; return counts and a digest of the remaining text."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matches."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_matches"),
        "matches",
    )


def importance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by similarity to high-quality, non-toxic ones, and flag those sampled."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return resample_by_importance(docs, labels).select("doc_id", "log_weight", "kept")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a digest of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the per-language rules."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    return apply_quality_rules(docs, labels)


JOBS = (
    token_counts,
    language_model_scores,
    bpe_round_trip,
    repeated_bytes,
    benchmark_contamination,
    importance_selection,
    repeated_passages,
    near_duplicates,
    quality_verdicts,
)
