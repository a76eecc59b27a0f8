"""Keys of the fact table that meet their dimensions. All rows are made up for the tests."""

from __future__ import annotations

from telelake.operators import checks

FACT = "fact_view_key string, date_key int, device_key string, app_key string, contract_key string, duration_seconds long"


def test_values_are_only_compared_where_hashes_repeat(spark):
    rows = spark.createDataFrame([("x",), ("x",), ("x",), ("y",), ("z",), ("z",), (None,), (None,)], "event_id string")
    failures = checks._unique_failures(rows, "event_id")
    assert failures.first()["failures"] == 2
    assert "LeftSemi" in failures._jdf.queryExecution().executedPlan().toString()
