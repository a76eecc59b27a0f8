"""File names are taken apart once per file, and lines are shuffled before they are sorted. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from telelake.operators import profile, silver
from telelake.plans import jobs
from telelake.schemas import VIEWING_LOG_SCHEMA
from telelake.session import stored
from telelake.sources import exports
from telelake.streaming import ingest


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def log(spark):
    line = ("history", "vod", "a" * 20, 0.0, ("TLH00004812", "AABBCCDDEEFF", "60", "VOD"), None)
    names = ["landing/20251101.json", "bronze/20251101.json", "landing/export.json"]
    return stored(spark.createDataFrame([(name, dt.datetime(2025, 11, 3), *line) for name in names], VIEWING_LOG_SCHEMA), "test-lines")


def test_day_lines_take_no_name_apart(log):
    lines = exports.day_lines(log)
    assert [(r.batch_date, r.origin) for r in lines.collect()] == [("20251101", "landing")]
    assert "regexp" not in plan(lines)


def test_streamed_lines_take_no_name_apart(log):
    dated = log.join(ingest.file_days(log), "source_file")
    assert [r.file_day for r in dated.collect()] == ["20251101", "20251101"]
    assert "regexp" not in plan(dated)


def test_flat_lines_take_no_name_apart(log):
    flat = profile.flatten_raw_logs(log)
    assert sorted(str(r.date) for r in flat.collect()) == ["2025-11-01", "2025-11-01", "None"]
    assert "regexp" not in plan(flat)


def test_events_are_dealt_out_before_they_are_sorted(log):
    events = exports.day_lines(log).transform(silver.flatten_events).transform(silver.normalize_mac)
    first = silver.first_per_event(events, ["contract_id"])
    before_shuffle = first._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(batch_date", 1)[1]
    assert "Sort" not in before_shuffle and first.count() == 1


def test_mart_refresh_stores_silver_rows_once(spark, tables_dir, tmp_path):
    history = jobs.full_history(spark, tables_dir, str(tmp_path))
    assert history.count() > 0 and [p.name for p in tmp_path.iterdir()] == ["history"]
