"""The delivery gate, device owners and rolling activity against rows worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from telelake.operators import subscribers
from telelake.plans import active_subscribers, gate
from telelake.sources import exports
from tests.compare import normalize


def deliveries(spark, files: dict[str, list[str]]):
    rows = [(name, dt.datetime(2025, 11, 9), line) for name, lines in files.items() for line in lines]
    return exports.parsed_lines(spark.createDataFrame(rows, "source_file string, file_modified timestamp, line string"))


def line(number: int, **payload) -> str:
    source = {"Contract": "TLH1", "Mac": "x", "TotalDuration": "60", "AppName": ""} | payload
    return json.dumps({"_id": str(number), "_source": source})


def test_broken_deliveries_stay_out_of_bronze(spark, tmp_path):
    good = [line(i) for i in range(99)]
    files = {
        "landing/20251101.json": [*good, line(100, Mac=None)],  # exactly the tolerated share
        "bronze/20251101.json": [line(1)],
        "landing/20251102.json": [*good[:98], line(100, TotalDuration="1.5"), '{"_id": '],
        "bronze/20251102.json": [line(2, TotalDuration="-5"), line(2, TotalDuration="-5")],
        "landing/20251103.json": [line(3, TotalDuration="60\n")],
        "landing/manual.json": [line(4)],
        "landing/20251131.json": [line(5)],
    }
    root, first, second = str(tmp_path), dt.date(2025, 11, 1), dt.date(2025, 11, 2)
    expected = {
        ("landing/20251101.json", first, 100, 1, "promoted"), ("bronze/20251101.json", first, 1, 0, "superseded"),
        ("landing/20251102.json", second, 100, 2, "rejected"), ("bronze/20251102.json", second, 2, 0, "promoted"),
        ("landing/20251103.json", dt.date(2025, 11, 3), 1, 1, "rejected"),
        ("landing/manual.json", None, 1, 0, "undated"), ("landing/20251131.json", None, 1, 0, "undated"),
    }
    lines_in = lambda name: {r["source_file"]: r["count"] for r in spark.read.parquet(f"{root}/{name}").groupBy("source_file").count().collect()}
    for _ in range(2):  # running again changes nothing
        assert set(map(tuple, gate.landing_gate(deliveries(spark, files), root).collect())) == expected
        assert lines_in("bronze") == {"landing/20251101.json": 100, "bronze/20251102.json": 2}
        assert lines_in("quarantine") == {"landing/20251102.json": 100, "landing/20251103.json": 1, "landing/manual.json": 1, "landing/20251131.json": 1}
    # a mended delivery replaces the older copy and leaves quarantine
    gate.landing_gate(deliveries(spark, files | {"landing/20251102.json": good}), root)
    assert lines_in("bronze") == {"landing/20251101.json": 100, "landing/20251102.json": 99}
    assert "landing/20251102.json" not in lines_in("quarantine")


def test_devices_change_owners(spark):
    a, b = "A" * 12, "b" * 12
    rows = [("20251101", "TLH2", a), ("20251101", "TLH10", a), ("20251102", "TLH2", a), ("20251102", "TLH2", a), ("20251102", "TLH10", a)]
    rows += [("20251105", "TLH2", a), ("20251107", "TLH10", a), ("20251107", "tlh3", a), ("20251107", "tlh3", a), ("20251103", "HNH1", b)]
    rows += [("20251103", "HNH1", "0" * 12), ("20251103", "HNH1", None), ("20251103", None, b), ("20251104", "HNH1\n", b), ("20251104", "HNH1", "AA:BB")]
    found = subscribers.device_owner_history(spark.createDataFrame(rows, "batch_date string, contract_id string, device_mac string"))
    day = lambda number: dt.date(2025, 11, number)
    assert set(map(tuple, found.collect())) == {
        (a, "TLH10", day(1), day(1), 1), (a, "TLH2", day(2), day(6), 2), (a, "TLH10", day(7), None, 1), (b, "HNH1", day(3), None, 1)
    }


def test_activity_over_rolling_windows(spark, tmp_path):
    """Windows are checked against sets; one day is delivered again, and one comes after a gap longer than any window."""
    start = dt.date(2025, 9, 1)
    viewing = {n: [(f"TLH{(n * 37 + i) % 900}", app) for i in range(60 * (n + 1)) for app in (["VOD", None][i % 5 == 0],)] for n in (0, 1, 2, 6, 9, 45)}
    name = lambda n: f"{start + dt.timedelta(days=n):%Y%m%d}"

    def clean(own):
        return spark.createDataFrame([(name(n), c, a) for n, rows in own.items() for c, a in rows], "batch_date string, contract_id string, app_name string")

    root = str(tmp_path / "daily")
    old = viewing | {2: [("TLH1", "KIDS")], 3: [("TLH1", "KIDS")]}
    active_subscribers.summarize_days(clean(old), root, [name(n) for n in old])
    # day 2 comes again with other rows, day 3 without any; only their rows are given
    active_subscribers.summarize_days(clean({2: viewing[2] * 2}), root, [name(2), name(3)])
    found = {(r.batch_date, r.app_name): tuple(r)[2:] for r in active_subscribers.rolling_active_subscribers(spark, root).collect()}
    expected = {}
    for last in range(46):
        for app in (None, "VOD"):
            sets = [{c for n, rows in viewing.items() if last - days < n <= last for c, a in rows if app in (None, a)} for days in (1, 7, 28)]
            if sets[2] or app is None:
                expected[name(last), app] = tuple(map(len, sets))
    assert found.keys() == expected.keys()
    assert all(abs(x - y) <= 0.05 * y for key in expected for x, y in zip(found[key], expected[key]))
    whole = str(tmp_path / "whole")
    active_subscribers.summarize_days(clean(viewing), whole, [name(n) for n in viewing])
    assert normalize(active_subscribers.rolling_active_subscribers(spark, whole).collect()) == normalize(
        active_subscribers.rolling_active_subscribers(spark, root).collect()
    )
