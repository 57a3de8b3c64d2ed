import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from crashlens.llm.jobs import ENCODING_VOCABULARY
from crashlens.llm.vocabularies import resolve_vocabulary_path
from crashlens.operators.frames import create_local_df
from tests.llm import corpus
from tests.llm.corpus import to_multiset, generate_text, table

# A synthetic benchmark item, and a passage shared by two documents.
ITEM = generate_text(900, 25)
PASSAGE = generate_text(901, 60)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    clean = [(i, generate_text(i)) for i in range(60)]
    low_quality = [(i, generate_text(i).replace(" ", "$$$ ")) for i in range(60, 90)]
    injected = [
        (100, generate_text(5)),
        (101, generate_text(6).replace(" ", "\n")),
        (102, f"{generate_text(102)}<{PASSAGE}>"),
        (103, f"[{PASSAGE}]{generate_text(103)}"),
        (104, f"{generate_text(104)} {ITEM.capitalize()}."),
    ]
    tables = {
        "documents": table(spark, clean + low_quality + injected).withColumn(
            "n_chars", F.length("text")
        ),
        "labels": create_local_df(
            spark,
            [(i, int(i < 60), 0) for i in range(10, 85)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": create_local_df(spark, [(0, ITEM)], "item_id long, text string"),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, planted_dir):
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(ENCODING_VOCABULARY)))
    texts = {i: generate_text(i) for i in range(60)} | {
        102: f"{generate_text(102)}<>",
        103: f"[]{generate_text(103)}",
    }
    expected = [(doc_id, tokenizer.encode(text).ids) for doc_id, text in texts.items()]
    result = corpus_pipeline.run(spark, planted_dir)
    assert to_multiset(result.select("doc_id", "token_ids")) == to_multiset(expected)


def test_repeated_text_removal_updates_length_and_drops_only_newly_empty_rows(
    spark, planted_dir
):
    rows = [
        (1, f"é{PASSAGE}", 0),
        (2, PASSAGE, 0),
        (3, None, None),
        (4, "", 7),
        (5, "stays", None),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string, n_chars long")
    result = corpus_pipeline.cut_repeated_text(spark, docs_df, planted_dir)
    assert result.dtypes == docs_df.dtypes and to_multiset(result) == to_multiset(
        [(1, "é", 1), *rows[2:]]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_edge_cases_and_empty_input(spark, planted_dir, stage):
    docs_df = corpus.with_conflicting_columns(
        table(spark, corpus.make_edge_case_documents())
    )
    result = stage(spark, docs_df, planted_dir)
    rows = result.collect()
    assert 9 in {row.doc_id for row in rows}
    if stage is not corpus_pipeline.tokenize:
        assert result.dtypes == docs_df.dtypes
        assert {value for row in rows for value in row[2:]} == {"mine"}
    assert stage(spark, docs_df.limit(0), planted_dir).collect() == []
