"""Write jobs: file picks, reruns that replace, backfill equal to single days, marts, lookup CSV."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telelake import queries as Q
from telelake.operators import marts as app_views
from telelake.operators import silver, staging
from telelake.plans import jobs, marts
from telelake.schemas import VIEWING_LOG_SCHEMA
from telelake.session import new_workspace, stored
from telelake.sources import exports
from telelake.streaming import ingest
from tests.compare import normalize

FACT = (
    "fact_view_key string, contract_key string, app_key string, device_key string, "
    "date_key int, total_duration_seconds long, total_duration_minutes double, duration_seconds long"
)


def test_select_daily_files(spark, tables_dir):
    picked = jobs.select_daily_files(spark, tables_dir).collect()
    assert len(picked) == 6
    assert {r.zone for r in picked if str(r.file_date) == "2025-11-07"} == {"bronze", "landing"}
    latest = jobs.select_daily_files(spark, tables_dir, last=2).collect()
    assert sorted(str(r.file_date) for r in latest) == ["2025-11-29", "2025-11-30"]
    log = Q.log_of(spark, tables_dir)
    with pytest.raises(ValueError):
        exports.select_daily_files(log, "2025-11-09", "2025-11-05")
    with pytest.raises(ValueError):
        exports.select_daily_files(log, last=0)
    with pytest.raises(ValueError):
        exports.select_daily_files(log, "2030-01-01", "2030-01-02")


def test_a_new_day_is_seen_in_the_same_session(spark):
    folder = f"{new_workspace(spark, 'test-arrivals')}/viewing_log.parquet"
    row = ("history", "channel", "aaaaaaaaaaaaaaaaaaaa", 0.0, ("TLH00004812", "AABBCCDDEEFF", "60", "CHANNEL"), None)
    for day in ("20251101", "20251102"):
        line = (f"landing/{day}.json", dt.datetime(2025, 11, 3), *row)
        spark.createDataFrame([line], VIEWING_LOG_SCHEMA).write.mode("append").parquet(folder)
        lines = exports.day_lines(spark.read.schema(VIEWING_LOG_SCHEMA).parquet(folder))
        assert max(r.batch_date for r in lines.collect()) == day


def test_upsert_empties_a_day_that_loses_its_last_row(spark):
    root = new_workspace(spark, "test-upsert")
    fact = lambda *rows: spark.createDataFrame([(key, "c", "a", "d", day, 60, 1.0, 60) for key, day in rows], FACT)
    fact(("x", 20251101), ("y", 20251102)).write.partitionBy("date_key").parquet(f"{root}/fact")
    merged = marts.upsert_fact_day(spark, f"{root}/fact", fact(("x", 20251103)), f"{root}/staging")
    assert sorted((r.fact_view_key, r.date_key) for r in merged.collect()) == [("x", 20251103), ("y", 20251102)]


def test_upsert_works_out_new_rows_once(spark):
    root = new_workspace(spark, "test-upsert-once")
    rows = spark.createDataFrame([("x", "c", "a", "d", 20251101, 60, 1.0, 60)], FACT)
    rows.write.partitionBy("date_key").parquet(f"{root}/fact")
    seen = spark.sparkContext.accumulator(0)
    key = F.udf(lambda value: seen.add(1) or value, "string")
    merged = marts.upsert_fact_day(spark, f"{root}/fact", rows.withColumn("fact_view_key", key("fact_view_key")), f"{root}/staging")
    assert merged.count() == 1 and seen.value == 1


def test_lines_of_one_file_may_arrive_apart(spark, tables_dir):
    root = new_workspace(spark, "test-stream")
    log = Q.log_of(spark, tables_dir).filter("source_file like '%2025110_.json'")
    for part in (1, 0):
        log.filter(F.pmod(F.xxhash64("_id"), F.lit(2)) == part).repartition(3).write.mode("append").parquet(f"{root}/drops")
        query = ingest.start_ingest(spark, f"{root}/drops", root, f"{root}/checkpoint", with_mart=True)
        query.processAllAvailable()
        query.stop()
    expected = stored(silver.bronze_to_silver(exports.day_lines(log)), "expected")
    assert normalize(ingest.read_silver(spark, root).collect()) == normalize(expected.collect())
    views = app_views.daily_app_views(staging.clean_logs(staging.staged_logs(expected)))
    got = ingest.read_daily_app_views(spark, root)
    assert normalize(got.collect()) == normalize(views.select(got.columns).collect())


def test_oui_lookup_csv_round_trip(spark, tables_dir):
    built = Q.oui_lookup_build(spark, tables_dir)
    read_back = jobs.oui_lookup_build(spark, tables_dir)
    assert normalize(read_back.collect()) == normalize(built.collect())
    assert [r.oui_hex for r in read_back.collect()] == sorted(r.oui_hex for r in built.collect())
