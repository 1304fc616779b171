"""Predefined queries over a directory of ``documents``, ``labels`` and ``embeddings`` tables.

Where SQL can express all or part of a query's result, a constant ending in ``_SQL`` follows it.
The constant holds a DuckDB reference query over the same tables, and the tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.bpe import BytePairTokenizer
from starmart.llm.language_model import KneserNeyModel
from starmart.llm.mixing import Mix, weight_round_robin
from starmart.llm.near_duplicates import cluster_near_duplicates
from starmart.llm.neighbours import NeighbourIndex
from starmart.llm.quality import QUALITY_THRESHOLD, QualityClassifier
from starmart.llm.sharding import assign_shards, build_uniform_shard_tree, shard_for_key
from starmart.llm.token_counts import length_histogram
from starmart.llm.top_k import quantize, top_k_inner_products
from starmart.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load all documents and the labels for the 80% training split."""
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, of=5))
    return read_table(spark, data_dir, "documents"), labels


def token_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of document token counts, with totals for each length as a context limit."""
    return length_histogram(
        read_table(spark, sf_dir, "documents"), BytePairTokenizer(spark)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs, labels = load_training_data(spark, sf_dir)
    score = QualityClassifier.fit(docs, labels).score("text")
    scored = docs.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.where("vec_id % 50 = 0"), k=5
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, identified by the cluster's minimum id."""
    return cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes under round-robin source weights 1, 2, 3."""
    mix = Mix.plan(
        read_table(spark, sf_dir, "documents"), weight_round_robin(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    columns = [
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    ]
    return mix.allocation().select(*columns)


# Sort sources by the level at which they reach their cap, and try each prefix as the capped set.
SOURCE_TARGETS_SQL = r"""
WITH sources AS (
    SELECT source,
           sum(len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')))::BIGINT AS size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM documents GROUP BY source
), levels AS (
    SELECT (sum(size) OVER () - 3 * (sum(size) OVER earlier - size))
           / (sum(weight) OVER () - sum(weight) OVER earlier + weight) AS level
    FROM sources WINDOW earlier AS (ORDER BY size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT source, size AS source_size,
       least(3 * size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sources
"""


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling to 17."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = shard_for_key(
        F.col("doc_id"), build_uniform_shard_tree(NUM_SHARDS + 1)
    )
    return assign_shards(docs, build_uniform_shard_tree(NUM_SHARDS)).withColumn(
        "grown_shard", rebalanced_shard
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity and whether it is classified as toxic."""
    docs, labels = load_training_data(spark, sf_dir)
    severity = ToxicityModel.fit(docs, labels).assess("text")["severity"]
    scored = docs.select("doc_id", severity.alias("severity"))
    is_toxic = (F.col("severity") >= TOXICITY_THRESHOLD).cast("int")
    return scored.withColumns({"toxic": is_toxic, "held_out": _in_fold(0, of=5)})


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(spark)
    docs = read_table(spark, sf_dir, "documents")
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 inner products for each quantized vector whose id is divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize("embedding", 64).alias("embedding")
    )
    return top_k_inner_products(quantized.where("vec_id % 20 = 0"), quantized, k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20
"""


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = KneserNeyModel.fit(docs.where(~held_out))
    scored = docs.select("doc_id", model.score("text").alias("scores"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "scores.n_tokens",
        "scores.n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("scores.unigram_score").alias("base_score"),
        "scores.score",
        "scores.perplexity",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
