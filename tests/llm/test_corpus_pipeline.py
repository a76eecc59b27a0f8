"""The pipeline over the smallest tables, and every query over tables without rows."""

from __future__ import annotations

import pytest

import corpus_pipeline
from telelake.llm import queries
from telelake.session import new_workspace

TABLES = ("documents", "embeddings", "pages", "benchmark", "labels")
QUERIES = [
    queries.repeated_passages, queries.text_likelihood, queries.document_language, queries.token_round_trip, queries.even_shards,
    queries.near_duplicate_groups, queries.benchmark_leaks, queries.document_quality, queries.nearest_embeddings, queries.article_text,
]


@pytest.fixture(scope="module")
def empty_tables(spark, tables_dir):
    root = new_workspace(spark, "empty-tables")
    for name in TABLES:
        spark.read.parquet(f"{tables_dir}/{name}.parquet").limit(0).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_tables_without_rows(spark, empty_tables, query):
    assert query(spark, empty_tables).count() == 0


def test_stages_keep_the_columns_and_take_rows_away(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, corpus_pipeline.stored(stage(spark, left, tables_dir), "test-stage")
        assert left.columns == docs.columns
        assert left.join(before, "doc_id", "left_anti").isEmpty()
    assert 0 < left.count() < docs.count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, left, tables_dir)
    assert tokens.count() == left.count() and tokens.filter("n_tokens != size(ids)").isEmpty()
