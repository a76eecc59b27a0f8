"""Hand-written edge rows for the silver rules (tagging, MAC form, dedup, device flags, day lines).

All ids, contracts and MACs below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from telelake.operators import silver
from telelake.schemas import VIEWING_LOG_SCHEMA
from telelake.sources import exports

T = dt.datetime(2025, 11, 2, 1, 0)
DAY = "bronze/year=2025/month=11/day=01/20251101.json"
DAY2 = "bronze/year=2025/month=11/day=02/20251102.json"


def line(event_id, contract, mac, duration="600", app="CHANNEL", file=DAY, corrupt=None):
    payload = None if corrupt else (contract, mac, duration, app)
    return (file, T, None if corrupt else "history", None, event_id, 0.0 if not corrupt else None, payload, corrupt)


def run(spark, rows, threshold=10):
    log = spark.createDataFrame(rows, VIEWING_LOG_SCHEMA)
    out = silver.bronze_to_silver(exports.day_lines(log), threshold)
    return {(r.batch_date, r.event_id): r for r in out.collect()}


def test_rules_and_flags(spark):
    rows = [
        line("E01", "HNH000001", "E4AB89000001", "1"),
        line("E02", "HNH000002", "E4AB89000002", "86400"),
        line("E03", "HNH000003", "E4AB89000003", None),
        line("E04", "HNH000004", "E4AB89000004", "0"),
        line("E05", "HNH000005", "E4AB89000005", "-33"),
        line("E06", "HNH000006", "E4AB89000006", "86401"),
        line("E07", "HNH000007", "e4:ab:89:27:bc:01"),
        line("E08", "HNH000007", "E4AB8927BC01"),
        line("E09", "HNH000009", "001C55007900/40"),
        line("E10", "HNH000010", "E4-AB-89-27-BC-01"),
        line("E11", "HNH000011", ""),
        line("E12", "HNH000012", None),
        line("E13", None, "E4AB89000013"),
        line("E14", "  ", "E4AB89000014"),
        line("E15", "PAYTV", "E4AB89000015"),
        line("E16", "qad014541", "E4AB89000016"),
        line("E17", "HNH000017 ", "E4AB89000017"),
        line("E18", "HNH000018", "E4AB89000018", "0", "BHD"),
        line("E19", "HNH000019", "E4AB89000019", "600", None),
        line("E20", "HNH000020", "E4AB89000020", "600", "bhd"),
        line("E21", "HNH000021", "E4AB89000021", "12.7"),
        line(None, "HNH000022", "E4AB89000022"),
        line(None, "HNH000022", "E4AB89000023"),
        line("E24", "HNH000024", "E4AB89000024", file=DAY2),
        line("E24", "HNH000024", "E4AB89000024"),
        line(None, None, None, corrupt='{"_id": broken'),
    ]
    # Ten devices for one contract pass; eleven on another contract fail.
    rows += [line(f"T{i:02d}", "HNH000100", f"AABBCC0000{i:02d}") for i in range(10)]
    rows += [line(f"U{i:02d}", "HNH000200", f"AABBCD0000{i:02d}") for i in range(11)]
    out = run(spark, rows)
    d1 = "20251101"

    def check(event_id, reasons, flag, day=d1):
        r = out[(day, event_id)]
        assert (r.fraud_reasons, r.device_flag) == (reasons, flag), (event_id, r)
        assert r.is_fraudulent == (reasons != "")

    check("E01", "", "normal")
    check("E02", "", "normal")
    for e in ["E03", "E04", "E05", "E06"]:
        check(e, "Invalid total_duration_seconds", "normal")
    check("E07", "", "normal")
    assert out[(d1, "E07")].device_mac == "E4AB8927BC01"
    check("E09", "Invalid MAC format", "normal")
    assert out[(d1, "E09")].device_mac == "001C55007900/40"
    check("E10", "Invalid MAC format", "normal")
    check("E11", "Missing device_mac", "normal")
    check("E12", "Missing device_mac", "multi_device")
    check("E13", "Missing contract_id, Too many devices", "fraud_suspect")
    check("E14", "Missing contract_id, Too many devices", "fraud_suspect")
    for e in ["E15", "E16", "E17"]:
        check(e, "Invalid contract_id format, Too many devices", "fraud_suspect")
    check("E18", "Invalid total_duration_seconds, Test app BHD", "normal")
    check("E19", "", "normal")
    check("E20", "", "normal")
    check("E21", "", "normal")
    assert out[(d1, "E21")].total_duration_seconds == 12
    # All NULL ids of a day collapse to one row: the first by contract, then device.
    null_row = out[(d1, None)]
    assert null_row.device_mac == "E4AB89000022" and null_row.fraud_reasons.startswith("Missing event_id")
    # The same id on two days survives once per day.
    check("E24", "", "normal")
    check("E24", "", "normal", day="20251102")
    for i in range(10):
        check(f"T{i:02d}", "", "multi_device")
    for i in range(11):
        check(f"U{i:02d}", "Too many devices", "fraud_suspect")
    assert len([k for k in out if k[0] == d1 and k[1] is None]) == 1


def test_corrupt_line_alone_in_a_day(spark):
    out = run(spark, [line(None, None, None, file=DAY2, corrupt="not json")])
    (r,) = out.values()
    assert r.fraud_reasons == (
        "Missing event_id, Missing contract_id, Missing device_mac, Invalid total_duration_seconds, Too many devices"
    )
    assert r.device_flag == "fraud_suspect"


def test_counts_never_span_days(spark):
    rows = [line(f"A{i}", "HNH000300", f"AABBCE00000{i}") for i in range(6)]
    rows += [line(f"B{i}", "HNH000300", f"AABBCF00000{i}", file=DAY2) for i in range(6)]
    out = run(spark, rows)
    assert {r.device_flag for r in out.values()} == {"multi_device"}


def test_landing_replaces_bronze_and_undated_files_are_skipped(spark):
    rows = [
        line("OLD", "HNH000001", "E4AB89000001", file="bronze/year=2025/month=11/day=07/20251107.json"),
        line("NEW", "HNH000001", "E4AB89000001", file="landing/20251107.json"),
        line("BAD", "HNH000001", "E4AB89000001", file="landing/20251131.json"),
        line("MAN", "HNH000001", "E4AB89000001", file="landing/export_manual.json"),
    ]
    log = spark.createDataFrame(rows, VIEWING_LOG_SCHEMA)
    lines = exports.day_lines(log).collect()
    assert [(r.batch_date, r.origin, r._id) for r in lines] == [("20251107", "landing", "NEW")]


def test_few_tasks_hold_rows_of_one_day(spark):
    """Silver rows come grouped by day, so that they can be written by day without another shuffle; devices are still counted."""
    rows = [line(f"S{i:04d}", f"HNH{i // 2:06d}", f"AABBCC{i:06d}") for i in range(2000)]
    rows += [line("S9001", "HNH900000", None), line("S9002", "HNH900001", None), line("S9003", "HNH900001", "AABBCC900001")]
    settings = {"spark.sql.shuffle.partitions": "200", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        out = silver.bronze_to_silver(exports.day_lines(spark.createDataFrame(rows, VIEWING_LOG_SCHEMA)))
        got = {r.event_id: r for r in out.withColumn("task", F.spark_partition_id()).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len({r.task for r in got.values()}) <= silver.DAY_SLICES
    assert {got[f"S{i:04d}"].device_flag for i in range(2000)} == {"multi_device"}
    assert [got[f"S900{i}"].device_flag for i in (1, 2, 3)] == ["multi_device", "normal", "normal"]
