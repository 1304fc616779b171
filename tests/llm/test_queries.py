"""Tests for the predefined queries on the sample tables."""

import hashlib
import os
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import queries
from tests.support import assert_rows_equal, data_folder


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.01")


def run_sql(sql, folder):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.execute(sql).fetchall()


def test_top_inner_products_match_reference_sql(spark, folder):
    expected = run_sql(queries.TOP_INNER_PRODUCTS_SQL, folder)
    assert_rows_equal(queries.top_inner_products(spark, folder), expected)


def test_source_targets_match_reference_sql(spark, folder):
    targets_df = (
        queries.source_mix(spark, folder)
        .select("source", "source_size", "target")
        .distinct()
    )
    assert_rows_equal(targets_df, run_sql(queries.SOURCE_TARGETS_SQL, folder))


def test_token_digests_match_reference_tokenizer(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = []
    for doc_id, text in run_sql("SELECT doc_id, text FROM documents", folder):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        contents = ",".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.append((doc_id, len(token_ids), *digests))
    assert_rows_equal(queries.token_round_trip(spark, folder), expected)


def test_shard_metadata_matches_texts_and_rows_move_only_to_new_shard(spark, folder):
    shards_df = queries.document_shards(spark, folder)
    contents = run_sql("SELECT doc_id, encode(text) FROM documents", folder)
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_rows_equal(shards_df.select("doc_id", "size", "text_crc32"), expected)
    assert shards_df.where(
        "shard NOT BETWEEN 0 AND 15 OR grown_shard NOT IN (shard, 16)"
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "guess", "label"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_grades, "toxic", "toxic"),
    ],
)
def test_classifiers_have_high_held_out_recall_for_both_classes(
    spark, query, guess, label
):
    folder = data_folder("sf0.1")
    labels = queries.read_table(spark, folder, "labels").select(
        "doc_id", F.col(label).alias("y")
    )
    held_out_df = query(spark, folder).where("held_out").join(labels, "doc_id")
    recalls = dict(
        held_out_df.groupBy("y").agg(F.expr(f"avg(int({guess} = y))")).collect()
    )
    assert min(recalls[0], recalls[1]) > 0.9
