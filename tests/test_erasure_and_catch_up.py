"""Erasing a subscriber from stored layers, and catching up with late files. All lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
from telelake.operators import enrich
from telelake.session import new_workspace
from telelake.sources import tables


def files_of(spark, root: str, layer: str) -> set[str]:
    fmt = "json" if layer == "bronze" else "parquet"
    return {r[0] for r in spark.read.format(fmt).load(f"{root}/{layer}").select("_metadata.file_path").distinct().collect()}


def line(file: str, landed: int, number: int, duration: str = "60"):
    payload = ("TLH00004812", "AABBCCDDEEFF", duration, "VOD")
    return (file, dt.datetime(2025, 11, landed, tzinfo=dt.timezone.utc), "history", "vod", f"{number:020d}", 0.0, payload, None)


def test_days_are_erased_in_place_and_stored_compressed(spark):
    root = new_workspace(spark, "test-erase-in-place")
    rows = spark.createDataFrame([(day, n) for day in ("20251101", "20251102") for n in range(4)], "batch_date string, n int")
    tables.write_days(rows, root, fmt="json")
    stored = tables.with_day_partitions(tables.read_days(spark, root, rows.schema, fmt="json"))
    keys = [("2025", "11", "01")]
    tables.replace_partitions(stored.filter("n > 1").filter(tables.partition_filter(tables.PARTITION_COLUMNS, keys)), root, tables.PARTITION_COLUMNS, keys, "json", grouped=True)
    left = tables.read_days(spark, root, rows.schema, fmt="json")
    assert sorted(map(tuple, left.collect())) == [("20251101", 2), ("20251101", 3)] + [("20251102", n) for n in range(4)]
    assert all(r[0].endswith(".gz") for r in spark.read.text(root).select("_metadata.file_path").distinct().collect())
