"""Training corpus from raw documents: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, documents and the folder of corpus tables. All but the last return documents with the same
columns; the last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm import bpe, decontamination, near_duplicates, repeats, site_quality
from telelake.llm.frames import stored
from telelake.llm.queries import benchmark_items, label_rows, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither poor nor toxic."""
    return site_quality.without_rejected(docs, label_rows(spark, sf_dir))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-copies."""
    return near_duplicates.first_of_groups(docs, words=5, percent=80)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 100 bytes or more that stand earlier in the corpus."""
    cut = repeats.without_repeats(docs, 100)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def unseen_in_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.without_benchmark(docs, benchmark_items(spark, sf_dir))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, by the rank file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoded = bpe.encoded(docs.select(F.col("doc_id").alias("id"), "text"), file.read())
    return encoded.select(F.col("id").alias("doc_id"), "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", one_of_each_group),
    ("repeated passages", first_passages),
    ("benchmark decontamination", unseen_in_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each from what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
