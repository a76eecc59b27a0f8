"""Subscriber analyses and gap alerts against rows worked out by hand. All subscribers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F
from telelake.operators import anomaly, gaps, lapse, subscribers


def test_junk_ids_are_recovered_by_device(spark):
    a, b, c = "A" * 12, "B" * 12, "C" * 12
    rows = [
        ("20251101", "1", "TLH2", a, 1), ("20251102", "2", "TLH2", a, 1), ("20251101", "3", "TLH1", a, 1),
        ("20251101", "4", "HNH9", b, 1), ("20251101", "5", "HNH10", b, 1), ("20251101", "6", " HNH9", b, 7),
        ("20251103", "7", None, a, 8), ("20251103", "8", "PAYTV", c, None), ("20251103", "9", "0", None, 9),
        ("20251103", "10", "tlh2", "0" * 12, 9), ("20251101", "11", "TLH3", "0" * 12, 9), ("20251103", "12", "TLH2\n", "AA:BB", 9),
    ]
    history = spark.createDataFrame(rows, "batch_date string, event_id string, contract_id string, device_mac string, total_duration_seconds long")
    found = {r.event_id: tuple(r)[2:] for r in subscribers.recover_contract_ids(history).collect()}
    assert found == {
        "6": (" HNH9", b, 7, 2, "HNH10"), "7": (None, a, 8, 2, "TLH2"), "8": ("PAYTV", c, None, 0, None), "9": ("0", None, 9, 0, None),
        "10": ("tlh2", "0" * 12, 9, 0, None), "12": ("TLH2\n", "AA:BB", 9, 0, None),
    }


def test_apps_watched_by_the_same_subscribers(spark):
    rows = [("1", "VOD"), ("1", "VOD"), ("1", "KIDS"), ("2", "VOD"), ("2", "KIDS"), ("3", "VOD"), ("4", "kids"), ("5", None), (None, "VOD"), (None, "KIDS")]
    found = {(r.app_name, r.other_app): tuple(r)[2:] for r in subscribers.app_cross_viewing(spark.createDataFrame(rows, "contract_id string, app_name string")).collect()}
    assert found == {("VOD", "KIDS"): (3, 2, 2 / 3, 8 / 6), ("KIDS", "VOD"): (2, 2, 1.0, 8 / 6)}


def test_cohorts_have_a_row_for_every_later_week(spark):
    days = {"a": ["20251103", "20251109", "20251124"], "b": ["20251104"], "c": ["20251117", "20251117", "20251124"]}
    clean = spark.createDataFrame([(c, d) for c, own in days.items() for d in own], "contract_id string, batch_date string")
    first, third = dt.date(2025, 11, 3), dt.date(2025, 11, 17)
    assert sorted(map(tuple, subscribers.retention_cohorts(clean).collect())) == [
        (first, 0, 2, 2, 1.0), (first, 1, 2, 0, 0.0), (first, 2, 2, 0, 0.0), (first, 3, 2, 1, 0.5), (third, 0, 1, 1, 1.0), (third, 1, 1, 1, 1.0)
    ]


def test_gaps_are_found_on_lost_days_only(spark):
    """Weekends have half the sessions of other days. On the 22nd all is lost, on the 24th one region."""
    rows, start = [], dt.date(2025, 11, 1)
    for number in range(28):
        day = start + dt.timedelta(days=number)
        for prefix, sessions in (("TL", 40), ("HN", 60), ("ZZ", 4)):
            lost = number == 21 or number == 23 and prefix == "TL"
            rows += [(f"{day:%Y%m%d}", f"{prefix}H{i}", "VOD") for i in range(0 if lost else sessions // (2 if day.weekday() > 4 else 1))]
    clean = spark.createDataFrame(rows, "batch_date string, contract_id string, app_name string")
    regions = spark.createDataFrame([("TL", "South"), ("HN", "North")], "prefix string, region string")
    found = gaps.viewing_gap_alerts(clean, regions).collect()
    assert len(found) == 28 * 4
    alerts = {(r.batch_date, r.name): (r.sessions, r.usual_sessions) for r in found if r.is_gap}
    assert alerts == {("20251122", "South"): (0, 20.0), ("20251122", "North"): (0, 30.0), ("20251122", "VOD"): (0, 52.0), ("20251124", "South"): (0, 40.0)}


def test_lapses_are_foreseen_from_earlier_weeks_alone(spark):
    """Each subscriber views with a chance of their own a day, so that rare viewers lapse more often."""
    rng, rows = random.Random(4), []
    for i in range(1200):
        chance = rng.choice([0.05, 0.15, 0.5, 0.9])
        rows += [(f"TLH{i}", f"202511{day:02d}") for day in range(1, 29) if rng.random() < chance for _ in range(rng.randint(1, 3))]
    clean = spark.createDataFrame(rows, "contract_id string, batch_date string")
    scores = {r.contract_id: (r.lapse_score, r.lapsed) for r in lapse.lapse_model(clean).collect()}
    last = {c for c, d in rows if d > "20251121"}
    assert set(scores) == {c for c, d in rows if d <= "20251121"} and all(lapsed == (c not in last) for c, (_, lapsed) in scores.items())
    gone, there = ([s for s, lapsed in scores.values() if lapsed == wanted] for wanted in (True, False))
    right = sum((g > t) + (g == t) / 2 for g in gone for t in there)
    assert right >= 0.75 * len(gone) * len(there)
    # other viewing in the last week changes no score
    changed = clean.filter("batch_date <= '20251121'").union(spark.createDataFrame([("TLH0", "20251128")], clean.schema))
    assert all(abs(r.lapse_score - scores[r.contract_id][0]) < 1e-9 for r in lapse.lapse_model(changed).collect())


def test_new_sharers_are_foreseen(spark):
    """Some contracts use eight devices a day, and more than ten only from the fifteenth day on. None was flagged before."""
    rows = []
    for i in range(300):
        for day in range(1, 21):
            devices = (12 if day >= 15 else 8) if i % 5 == 0 else 1 + i % 3
            flag = "fraud_suspect" if devices > 10 else "normal"
            rows += [(f"HNH{i:06d}", f"AABB{i:04d}{d:04d}", f"202511{day:02d}", 600, "CHANNEL", flag) for d in range(devices)]
    history = spark.createDataFrame(rows, "contract_id string, device_mac string, batch_date string, total_duration_seconds long, app_name string, device_flag string")
    known = anomaly.training_rows(history.filter("batch_date < '20251119'"))
    unseen = known.filter(~F.col("flagged_before") & anomaly.is_holdout(F.col("contract_id")))
    scored = anomaly.fit_sharing_model(known).transform(unseen).select("label", "prediction").collect()
    assert len(scored) > 30 and {r.label for r in scored} == {0.0, 1.0} and all(r.label == r.prediction for r in scored)
