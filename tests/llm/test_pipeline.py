"""Tests for the corpus pipeline on synthetic documents."""

import pytest

import corpus_pipeline
from starmart.llm.bpe import BytePairTokenizer
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"

# The low-quality texts and toxic words are synthetic test data.
CLEAN_TEXTS = [prose(i, 150) for i in range(90)]
LOW_QUALITY_TEXTS = [prose(i, 150).replace(" ", "$$$ ") for i in range(100, 135)] + [
    ""
] * 5
TOXIC_TEXTS = [f"{prose(i, 150)} grumfy zorblat" for i in range(200, 240)]

EDGE_CASE_ROWS = [
    (1, None, None),
    (2, "", None),
    (3, CLEAN_TEXTS[0], None),
    (3, CLEAN_TEXTS[0], None),
    (None, CLEAN_TEXTS[1], None),
    (4, prose("long", 50_000), None),
]


def make_documents_with_conflicts(rows):
    return with_conflicting_columns(
        make_df(DOCUMENT_SCHEMA, *rows), "score", "size", "token_ids"
    )


def write_tables(folder, docs, labels):
    make_documents_with_conflicts(docs).write.parquet(f"{folder}/documents.parquet")
    make_df(LABEL_SCHEMA, *labels).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = (
        CLEAN_TEXTS
        + LOW_QUALITY_TEXTS
        + TOXIC_TEXTS
        + CLEAN_TEXTS[:5]
        + [f"{text} more" for text in CLEAN_TEXTS[5:10]]
    )
    docs = [(i, text, None if i < 10 else "common") for i, text in enumerate(texts)]
    labels = [
        (i, int(texts[i] not in LOW_QUALITY_TEXTS), int(texts[i] in TOXIC_TEXTS))
        for i in range(170)
    ]
    return write_tables(tmp_path_factory.mktemp("corpus"), docs, labels)


def test_pipeline_applies_all_stages(spark, folder):
    result_df = corpus_pipeline.run(spark, folder)
    rows = result_df.withColumn(
        "text", BytePairTokenizer(spark).decode("token_ids")
    ).collect()
    assert all(
        row.text == CLEAN_TEXTS[row.doc_id] and row.size == "mine" for row in rows
    )
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
    null_source_ids = sorted(row.doc_id for row in rows if row.source is None)
    assert null_source_ids == sorted([*range(10)] * 3) and len(rows) == 90


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality", [2, 3, 4, 5]),
        ("toxicity", range(6)),
        ("near_duplicates", [0, 2, 4, 5]),
        ("mixing", range(6)),
    ],
)
def test_stage_filters_edge_case_rows_without_modifying_them(
    spark, folder, stage, kept
):
    result_df = dict(corpus_pipeline.STAGES)[stage](
        spark, make_documents_with_conflicts(EDGE_CASE_ROWS), folder
    )
    expected_df = make_documents_with_conflicts([EDGE_CASE_ROWS[i] for i in kept])
    assert result_df.dtypes == expected_df.dtypes
    assert_rows_equal(result_df, expected_df)


def test_encodes_all_edge_case_rows(spark, folder):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, make_documents_with_conflicts(EDGE_CASE_ROWS), folder
    )
    expected = [(doc_id, bool(text), True) for doc_id, text, _ in EDGE_CASE_ROWS]
    assert_rows_equal(
        encoded_df.selectExpr("doc_id", "size(token_ids) > 0", "round_trip"), expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).isEmpty()
