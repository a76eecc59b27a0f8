"""Queries over a folder of corpus tables; each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.llm import bpe, collocations, decontamination, language, near_duplicates, one_bit_search, page_text, ppm, repeats, sharding, site_quality, vector_search
from telelake.llm.frames import stored
from telelake.session import new_workspace


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once every 100-byte passage that occurs earlier is cut out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cuts = stored(repeats.repeated_spans(docs, 100), "cuts")
    joined, name = repeats.with_cuts(docs, cuts)

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, cuts):
            data = (text or "").encode()
            kept = repeats.remaining(data, ranges)
            rows.append((len(data), len(data) - len(kept), len(ranges) if ranges is not None else 0, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return joined.select("doc_id", digest("text", name).alias("d")).select("doc_id", "d.*")


def fold(folds: int) -> F.Column:
    """Which of ``folds`` parts a document belongs to, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under byte models, one a language, of four fifths of the corpus."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(5) == 1
    scored = ppm.scored_documents(docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("kind"), (~held_out).alias("train")))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by character models of two thirds of the corpus."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(3) == 1
    models = language.fitted(docs.filter(~held_out))
    found = language.identified(docs.select(F.col("doc_id").alias("id"), "text"), models)
    return found.withColumnRenamed("id", "doc_id").select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "reliable")


def token_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE ids of each document and the text that they decode to, as digests.

    ``tokenizer_dir`` holds the rank file; it is that of the environment variable TOKENIZER_DIR by default.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return bpe.encoded(docs, ranks, read_back=True).select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def even_shards(spark: SparkSession, tables_dir: str, old_shards: int = 32, shards: int = 40) -> DataFrame:
    """Documents dealt by id over ``old_shards``, moved to ``shards`` of equal bytes with the fewest bytes moved.

    Shards that gain or lose documents are written anew, and what is returned of them is read from their files.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    size, crc = (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    old = F.pmod(F.xxhash64("doc_id"), F.lit(old_shards)).cast("int").alias("old")
    plan = stored(sharding.resharded(docs.select(F.col("doc_id").alias("id"), size, old), shards), "shard-plan")
    folder = new_workspace(spark, "shards")
    touched = sharding.rewritten(docs, plan, folder)
    written = spark.read.schema(f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, slot long, shard int").parquet(folder)
    untouched = plan.filter(~F.col("shard").isin(touched)).select(F.col("id").alias("doc_id"), "slot", "shard")
    rows = written.unionByName(docs.join(untouched, "doc_id")) if set(range(shards)) - set(touched) else written
    return rows.select("doc_id", size, crc, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), old.alias("old_shard"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to, on runs of four words; the first of each is kept."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = near_duplicates.near_duplicates(docs, words=4, percent=80)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "benchmark").select(F.col("item_id").alias("item"), "text")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items, and which."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    found = decontamination.contaminated(docs, benchmark_items(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), F.col("item").alias("item_id"), "shift", "n_equal", "n_words")


def label_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), "quality", "toxic")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each document is poor or toxic, by its text and by its source and language there; the others are kept."""
    docs = table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text", F.col("source").alias("host"), F.col("lang").alias("path"))
    found = site_quality.scored(docs, site_quality.fitted(docs, label_rows(spark, tables_dir)))
    return found.select(F.col("id").alias("doc_id"), "text_chance", "site_chance", "chance", (F.col("chance") < site_quality.REJECT).alias("kept"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten largest inner products for every hundredth embedding, on components in whole 1024ths."""
    number = lambda x: F.floor(x.cast("double") * 1024).cast("long")
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = table(spark, tables_dir, "embeddings").filter(F.col("embedding").isNotNull() & sound)
    vectors = rows.select(F.col("vec_id").alias("id"), F.transform("embedding", number).alias("vector"))
    found = vector_search.largest_products(vectors.filter("id % 100 = 0"), vectors, 10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def article_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of each web page, without what its site puts around it."""
    pages = table(spark, tables_dir, "pages").select(F.col("page_id").alias("id"), "url", "html")
    return page_text.main_text(pages).select(F.col("id").alias("page_id"), "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases of two and three words that belong together, from all documents."""
    return collocations.collocations(table(spark, tables_dir, "documents"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 other embeddings with the largest inner product for every twentieth embedding."""
    rows = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = one_bit_search.most_similar(rows, F.col("id") % 20 == 0, 20)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")
