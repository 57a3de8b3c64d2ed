"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.frames import create_local_df

Document = tuple[int | None, str | None]

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vé",
    "sch",
    "o",
    "ña",
    "bri",
    "ex",
    "ul",
    "ø",
    "da",
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "rank text_key row spans kept n_tokens n_bytes N_REMOVED matches contaminated log_weight noise"
    " fingerprint root first lead prefix key learn held_out stratum slack good quality token_ids"
    " n_words n_met tie decoded a.b"
).split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 120) -> str:
    return " ".join(words(seed, n_words))


def make_edge_case_documents() -> list[Document]:
    """Build documents with nulls, blanks, duplicate rows and IDs, unusual characters and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (None, generate_text(1)),
        (None, generate_text(1)),
        (None, None),
        (4, generate_text(2)),
        (4, generate_text(2)),
        (4, generate_text(3)),
        (-5, generate_text(3).upper()),
        (
            2**62,
            f"{generate_text(4, 30)}\n\n{generate_text(2)}  {generate_text(5, 30)}",
        ),
        (6, "one"),
        (7, "Two  WORDS"),
        (
            8,
            "ΟΔΟΣ İz e\u0301 ﬁ 日本語，文。 😀\xa0\u2003\x00\x1f it's <s> <|endoftext|>x ▁a",
        ),
        (9, generate_text(6, 70_000)),
        (10, "ab" * 3000),
        (11, "da " * 400),
        (12, "line one\nline one\n\n \nline one \n# $ <b> a|b\nline one"),
    ]


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    return create_local_df(spark, documents, "doc_id long, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_stored_documents(data_dir: str) -> list[Document]:
    arrow_table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(arrow_table["doc_id"].to_pylist(), arrow_table["text"].to_pylist()))


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        return connection.execute(sql).fetchall()


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Count rows for order-independent comparison, converting lists to tuples."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(value):
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
