"""Jobs over a folder of tables: each applies one operator to a whole table. They take (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import (
    backoff_scores,
    cosine_links,
    graph_search,
    jaccard_join,
    mixing,
    packing,
    quality_rules,
    span_dedup,
    token_counts,
    tree_shards,
    url_rules,
)

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def size_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of near equal bytes."""
    placed = tree_shards.shard(table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, and the shards that they go to."""
    return mixing.draws(table(spark, data_dir, "documents").select("doc_id", "text", "source")).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.size("_shards")).cast("long").alias("taken"),
        F.col("_shards").alias("shards"),
    )


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.judge(docs, table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, data_dir, "documents")
    return packing.pack(packing.tokenize(docs, tokenizer, end=1, capacity=4096), 4096)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of bytes and of tokens of every document, and whether it exceeds 512 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other rows of every twentieth embedding, by inner product."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return graph_search.nearest(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of others with a cosine of at least 0.9, and its group."""
    vectors = table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return cosine_links.near_vectors(vectors, 0.9)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of three-word shingles and its group of texts that are 90 % alike."""
    return jaccard_join.near_copies(table(spark, data_dir, "documents"), size=3, percent=90)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier one has."""
    return span_dedup.remove_repeated_spans(table(spark, data_dir, "documents"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's score under a language model of the whole table."""
    return backoff_scores.score(table(spark, data_dir, "documents"))
