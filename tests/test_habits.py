"""Expected rows by hand for viewing bands, device churn and checks of an empty export."""

from __future__ import annotations

import datetime as dt

from telelake.operators import profile, reports


def test_bands_hold_their_limits(spark):
    seconds = [299, 300, 1799, 1800, 7200, 7201, 86400]
    clean = spark.createDataFrame([("20251101", None, s) for s in seconds], "batch_date string, app_name string, total_duration_seconds long")
    rows = {r.band: (r.sessions, round(r.share * 7), r.capped_sessions) for r in reports.session_length_buckets(clean).collect()}
    assert rows == {"under_5_min": (1, 1, 0), "5_to_30_min": (2, 2, 0), "30_to_120_min": (2, 2, 0), "over_120_min": (2, 2, 1)}


def test_devices_are_counted_afresh_for_each_contract(spark):
    old, new = "A" * 12, "B" * 12
    rows = [
        ("TLH1", old, "20251103"), ("TLH1", old, "20251109"), ("TLH1", old, "20251110"), ("TLH1", new, "20251110"),
        ("TLH2", old, "20251110"), ("bad 1", old, "20251110"), ("TLH1", "no mac", "20251110"), ("TLH1", None, "20251117"),
    ]
    history = spark.createDataFrame(rows, "contract_id string, device_mac string, batch_date string")
    found = {tuple(r) for r in reports.device_churn(history).collect()}
    first, second = dt.date(2025, 11, 3), dt.date(2025, 11, 10)
    assert found == {("TLH1", first, 1, 1, 0), ("TLH1", second, 2, 1, 2), ("TLH2", second, 1, 1, 1)}


def test_fields_of_an_empty_export_have_no_values(spark):
    flat = spark.createDataFrame([], "_index string, _score double")
    assert {r.distinct_values for r in profile.check_constant_fields(flat).collect()} <= {0, None}
