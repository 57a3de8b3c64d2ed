"""Helpers for document text columns, whitespace normalization and row keys."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = ["rank", "text_key"]
_MAX_RANK = 2**63 - 1


def get_text_column(docs_df: DataFrame) -> Column:
    return F.coalesce(docs_df["text"].cast("string"), F.lit(""))


def get_utf8_column(docs_df: DataFrame) -> Column:
    return get_text_column(docs_df).cast("binary")


def normalize_whitespace(text: bytes) -> tuple[bytes, np.ndarray]:
    """Split on ASCII whitespace and return the space-terminated words and their byte offsets."""
    normalized = b" ".join([*text.split(), b""])
    word_ends = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")) + 1
    return normalized, np.concatenate(([0], word_ends))


def build_row_key(docs_df: DataFrame) -> tuple[Column, Column]:
    """Build the `rank` and `text_key` columns used to sort and identify documents.

    IDs may be null or duplicated, so the key includes a hash of the text. Unlike a row number, the
    key is deterministic across scans and retries.
    """
    rank = F.coalesce(docs_df["doc_id"].cast("long"), F.lit(_MAX_RANK))
    return rank.alias("rank"), F.xxhash64(get_text_column(docs_df)).alias("text_key")


def build_row_join_condition(docs_df: DataFrame, keyed_df: DataFrame) -> Column:
    """Build the condition for joining documents to a table keyed by `build_row_key`."""
    rank, text_key = build_row_key(docs_df)
    return (rank == keyed_df["rank"]) & (text_key == keyed_df["text_key"])
