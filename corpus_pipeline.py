"""Prepare training tokens from raw documents: filter, deduplicate, mix and encode.

Each stage takes a Spark session, the previous stage's output, and the input table directory.
Both classifiers train on that directory's labelled documents, regardless of upstream filtering.
Null text is treated as empty, other columns pass through, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import BytePairTokenizer
from starmart.llm.mixing import Mix, weight_round_robin
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.quality import QualityClassifier
from starmart.llm.queries import SOURCE_WEIGHTS, read_table, load_training_data
from starmart.llm.runtime import Steps, store
from starmart.llm.toxicity import ToxicityModel


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return QualityClassifier.fit(*load_training_data(spark, sf_dir)).keep(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents classified as toxic based on their expected severity."""
    return ToxicityModel.fit(*load_training_data(spark, sf_dir)).keep(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights; upsampling produces duplicate rows."""
    return Mix.plan(docs, weight_round_robin(SOURCE_WEIGHTS)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, a token count and a round-trip decoding flag."""
    encoded = docs.withColumn("text", BytePairTokenizer(spark).encode_and_check("text"))
    ids = F.col("text.ids")
    round_trip = F.col("text.round_trip")
    token_columns = {
        "token_ids": ids,
        "n_tokens": F.size(ids).cast("long"),
        "round_trip": round_trip,
    }
    return encoded.withColumns(token_columns).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *intermediate_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Steps() as intermediate_tables:
        for name, stage in intermediate_stages:
            docs = intermediate_tables.store(stage(spark, docs, sf_dir), name)
        return store(last_stage(spark, docs, sf_dir), last_name)
