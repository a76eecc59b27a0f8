"""Mart jobs: rebuild and publish the enriched table, dimensions, fact and wide table, then test them.

Tables are written to a run folder and published by adding the run to the list of publications;
readers follow the latest one, so they see either the tables before or all new ones. The 25 data
tests run on the published tables. Their results are kept with the run, which counts as failed if an
error-level test fails.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.operators import checks, enrich, staging, star
from telelake.plans import daily
from telelake.schemas import SILVER_SCHEMA
from telelake.session import COMPRESSION, stored
from telelake.sources import tables

MART_TABLES = [
    "enriched_logs",
    "date_dimension",
    "app_dimension",
    "contract_dimension",
    "device_dimension",
    "fact_views",
    "wide_viewing_table",
]


def write_sorted(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Write a table whose files hold separate ranges of ``columns``, each sorted."""
    return _write(df.repartitionByRange(*columns).sortWithinPartitions(*columns), path)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION["parquet"])
    return df.sparkSession.read.parquet(path)


def published_tables(spark: SparkSession, mart_root: str) -> dict[str, str]:
    """Table name to folder of the run published last (empty when nothing is published)."""
    if not tables.table_exists(spark, f"{mart_root}/publications"):
        return {}
    latest = spark.read.parquet(f"{mart_root}/publications").orderBy(F.desc("published_at"), "run").first()
    return {name: f"{mart_root}/runs/{latest['run']}/{name}" for name in MART_TABLES}


def read_published(spark: SparkSession, mart_root: str, name: str) -> DataFrame:
    return spark.read.parquet(published_tables(spark, mart_root)[name])


def _record(spark: SparkSession, mart_root: str, run: str, results: DataFrame) -> None:
    """Keep the results of a run's data tests, with whether the run failed."""
    failed = results.filter(F.col("status") == "fail").select(F.lit(run).alias("run")).distinct().withColumn("run_failed", F.lit(True))
    rows = results.withColumn("run", F.lit(run)).join(F.broadcast(failed), "run", "left")
    rows.withColumn("run_failed", F.coalesce("run_failed", F.lit(False))).coalesce(1).write.mode("append").parquet(f"{mart_root}/test_results")


def build_marts(
    spark: SparkSession,
    history: DataFrame,
    segments: DataFrame,
    oui: DataFrame,
    run_root: str,
    fact: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Write the seven mart tables below ``run_root`` and return them as read back.

    Each table is written once and later tables read the written ones, which cuts lineage and
    lets the dimension joins see real sizes. ``fact`` replaces the full-load fact (incremental runs).
    """
    clean = staging.clean_logs(staging.staged_logs(history))
    out = {"enriched_logs": _write(enrich.enriched_logs(clean, segments, oui), f"{run_root}/enriched_logs")}
    enriched = out["enriched_logs"]
    out["date_dimension"] = _write(star.date_dimension(history), f"{run_root}/date_dimension")
    out["app_dimension"] = _write(star.app_dimension(enriched), f"{run_root}/app_dimension")
    out["contract_dimension"] = _write(star.contract_dimension(enriched), f"{run_root}/contract_dimension")
    out["device_dimension"] = _write(star.device_dimension(enriched), f"{run_root}/device_dimension")
    fact_rows = fact if fact is not None else star.fact_views(enriched)
    out["fact_views"] = _write(fact_rows, f"{run_root}/fact_views")
    wide = star.wide_viewing_table(
        out["fact_views"],
        out["date_dimension"],
        out["device_dimension"],
        out["app_dimension"],
        out["contract_dimension"],
    )
    out["wide_viewing_table"] = write_sorted(wide, f"{run_root}/wide_viewing_table", ["event_date", "fact_view_key"])
    return out


def run_quality_suite(history: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    clean = staging.clean_logs(staging.staged_logs(history))
    dims = {k: built[k] for k in ("date_dimension", "app_dimension", "contract_dimension", "device_dimension")}
    return checks.quality_suite(history, clean, built["fact_views"], dims)


def mart_refresh_job(
    spark: SparkSession,
    history: DataFrame,
    segments: DataFrame,
    oui: DataFrame,
    mart_root: str,
    fact: DataFrame | None = None,
) -> DataFrame:
    """Rebuild and publish all seven mart tables, then run the data tests and keep their results; row count per table."""
    run = uuid.uuid4().hex[:12]
    built = build_marts(spark, history, segments, oui, f"{mart_root}/runs/{run}", fact)
    published = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("published_at"))
    published.write.mode("append").parquet(f"{mart_root}/publications")
    _record(spark, mart_root, run, stored(run_quality_suite(history, built), "test-results"))
    counts = [built[name].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name in MART_TABLES]
    return reduce(DataFrame.unionByName, counts)


def upsert_fact_day(spark: SparkSession, fact_root: str, new_rows: DataFrame, staging_root: str) -> DataFrame:
    """Load one day's fact rows by key: rows whose key the day brings again are deleted, then inserted.

    Only the touched ``date_key`` partitions (the day itself and the days that lose a row) are
    rewritten. The merged rows are staged to their own folder first, so the partitions being
    replaced are never read while they are written.
    """
    existing = spark.read.parquet(fact_root)
    new_rows = stored(new_rows, "new-fact-rows")  # read four times below
    keys = new_rows.select("fact_view_key").distinct()
    touched = (
        existing.join(keys, "fact_view_key", "left_semi").select("date_key").union(new_rows.select("date_key")).distinct()
    )
    touched = stored(touched, "touched-days")
    touched_rows = existing.join(F.broadcast(touched), "date_key", "left_semi")
    merged = star.upsert_fact(touched_rows, new_rows)
    merged.write.mode("overwrite").parquet(staging_root, compression=COMPRESSION["parquet"])
    staged = spark.read.parquet(staging_root)
    days = [(row["date_key"],) for row in touched.collect()]
    tables.replace_partitions(staged.select(*star.FACT_COLUMNS), fact_root, ["date_key"], days)
    return spark.read.parquet(fact_root).select(*star.FACT_COLUMNS)


def append_new_batches(spark: SparkSession, fact_root: str, new_rows: DataFrame) -> DataFrame:
    """Add to the fact table those of ``new_rows`` that are later than its newest day; its own files stay as they are."""
    existing = spark.read.schema(new_rows.schema).parquet(fact_root)
    star.later_batches(existing, new_rows).write.mode("append").parquet(fact_root, compression=COMPRESSION["parquet"])
    return spark.read.schema(new_rows.schema).parquet(fact_root)


def daily_run(
    spark: SparkSession,
    log: DataFrame,
    segments: DataFrame,
    oui: DataFrame,
    root: str,
    batch_date,
    threshold: int = R.DEFAULT_DEVICE_THRESHOLD,
) -> DataFrame | None:
    """One scheduled day: promote, silver, history, marts with the fact upserted for the day, data tests.

    ``root`` holds ``bronze``, ``silver``, ``history``, ``fact`` and ``marts``. A day with no file is
    skipped (returns None). Failed data tests are recorded with the run. Returns the day's rows of the
    published wide table.
    """
    day = daily._yyyymmdd(batch_date)
    promoted, skipped = daily.promote_to_bronze(spark, log, f"{root}/bronze", [day])
    if skipped:
        return None
    daily.write_silver_day(spark, promoted, f"{root}/silver", day, threshold)
    daily.history_daily_load(spark, f"{root}/silver", f"{root}/history", [day])
    history = tables.read_days(spark, f"{root}/history", SILVER_SCHEMA)
    clean = staging.clean_logs(staging.staged_logs(history))
    enriched = enrich.enriched_logs(clean, segments, oui)
    new_rows = star.fact_views(enriched.filter(F.col("batch_date") == day))
    fact_root = f"{root}/fact"
    if tables.table_exists(spark, fact_root):
        fact = upsert_fact_day(spark, fact_root, new_rows, f"{root}/fact_staging/{uuid.uuid4().hex[:12]}")
    else:
        star.fact_views(enriched).write.partitionBy("date_key").parquet(fact_root, compression=COMPRESSION["parquet"])
        fact = spark.read.parquet(fact_root).select(*star.FACT_COLUMNS)
    mart_refresh_job(spark, history, segments, oui, f"{root}/marts", fact=fact)
    wide = read_published(spark, f"{root}/marts", "wide_viewing_table")
    return wide.filter(F.col("event_date") == F.to_date(F.lit(day), "yyyyMMdd"))
