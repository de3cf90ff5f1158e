"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept, as a table. `run` writes every
result to the shared folder and reads it again, so that a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelscope.llm import jaccard_join, mixing, packing, quality_rules, span_dedup
from funnelscope.llm.text import n_words
from funnelscope.plans.storage import Scratch, write_and_read

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or a threshold calibrated on the table of labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality_rules.judge(docs, labels).filter("kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    groups = jaccard_join.near_copies(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    cut = span_dedup.remove_repeated_spans(docs).filter((F.col("n_removed") == 0) | (n_words(F.col("text")) > 0))
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources have their weights in the mix, in random order."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.tokenize(docs, tokenizer, end=1, capacity=4096, id_bytes=2), 4096)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns each piece with its token ids, sequence and offset.

    What a stage writes on its way is removed once its result is written, and each result once the next one is.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(*COLUMNS)
    done = None
    for name, stage in STAGES:
        result = Scratch(spark)
        with Scratch(spark, everything=True):
            docs = write_and_read(stage(spark, docs, sf_dir), name.replace(" ", "_"), result)
        if done is not None:
            done.remove()
        done = result
    return docs
