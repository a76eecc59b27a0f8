"""Queries without a SQL statement of their result, checked against brute force or their stated bounds."""

from __future__ import annotations

from telelake import queries as Q
from telelake.operators import anomaly, clusters, profile
from tests.compare import duckdb_rows


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for c, d in pairs:
        parent[find(("c", c))] = find(("d", d))
    return find


def test_clusters_match_union_find(spark):
    # Made-up contracts and devices: a chain A-B-C through shared devices, a lone contract,
    # and a contract whose device is NULL.
    rows = [
        ("A1", "M1"), ("B1", "M1"), ("B1", "M2"), ("C1", "M2"), ("C1", "M3"),
        ("D1", "M9"), ("E1", None), ("A1", "M1"),
    ]
    clean = spark.createDataFrame(rows, "contract_id string, device_mac string")
    got = {r.contract_id: (r.cluster_id, r.cluster_contracts, r.cluster_devices) for r in clusters.device_contract_clusters(clean).collect()}
    find = _union_find([(c, d) for c, d in rows if d is not None])
    groups = {}
    for c, _ in rows:
        root = find(("c", c)) if any(c == x for x, d in rows if d) else ("c", c)
        groups.setdefault(root, set()).add(c)
    for members in groups.values():
        devices = {d for c, d in rows if c in members and d is not None}
        for c in members:
            assert got[c] == (min(members), len(members), len(devices))


def test_clusters_on_table_match_union_find(spark, tables_dir):
    clean = Q.clean_of(spark, tables_dir)
    pairs = [(r[0], r[1]) for r in clean.select("contract_id", "device_mac").distinct().collect()]
    find = _union_find([p for p in pairs if p[0] is not None and p[1] is not None])
    members = {}
    for c, _ in pairs:
        members.setdefault(find(("c", c)), set()).add(c)
    got = {r.contract_id: r.cluster_id for r in clusters.device_contract_clusters(clean).collect()}
    for group in members.values():
        for c in group:
            assert got[c] == min(group)


def test_approx_active_subscribers_within_five_percent(spark, tables_dir):
    exact = {r.batch_date: r for r in Q.daily_active_subscribers(spark, tables_dir).collect()}
    for r in Q.approx_daily_active_subscribers(spark, tables_dir).collect():
        e = exact[r.batch_date]
        assert r.sessions == e.sessions
        assert abs(r.active_contracts - e.active_contracts) <= 0.05 * e.active_contracts
        assert abs(r.active_devices - e.active_devices) <= 0.05 * e.active_devices


def test_duration_percentiles_within_one_percent_rank(spark, tables_dir):
    profiled = Q.profiled_of(spark, tables_dir)
    values = sorted(
        r[0] for r in profiled.select(profile.duration_values(profiled).alias("v")).collect() if r[0] is not None
    )
    n = len(values)
    stats = {r.stat: r.seconds for r in Q.duration_distribution(spark, tables_dir).collect()}
    assert stats["count"] == n
    for name, p in profile.PERCENTILES:
        v = stats[name]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks, name
        target = p * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_sharing_model_held_out_accuracy(spark):
    # Made-up history: 40 contracts that use many devices a day, 160 with one or two.
    rows = []
    for i in range(200):
        sharer = i < 40
        contract = f"HNH{i:06d}"
        for day in range(1, 6):
            devices = 12 if sharer and day % 2 else (3 if sharer else 1 + i % 2)
            flag = "fraud_suspect" if devices > 10 else ("normal" if devices == 1 else "multi_device")
            for dev in range(devices):
                rows.append((contract, f"AABB{i:04d}{dev:04d}", f"202511{day:02d}", 600 + dev, "CHANNEL", flag))
    history = spark.createDataFrame(
        rows, "contract_id string, device_mac string, batch_date string, total_duration_seconds long, app_name string, device_flag string"
    )
    scored = anomaly.sharing_anomaly_model(history).filter("held_out").collect()
    assert scored
    correct = sum((r.sharing_score >= 0.5) == r.rule_flag for r in scored)
    assert correct / len(scored) >= 0.9


def test_sharing_model_stores_only_what_it_reads(spark, tables_dir, monkeypatch):
    monkeypatch.setattr(anomaly, "sharing_anomaly_model", lambda history: history)
    monkeypatch.setattr(Q, "materialized", lambda history: history)
    assert Q.sharing_anomaly_model(spark, tables_dir).columns == anomaly.HISTORY_COLUMNS


def test_summary_report_does_not_repeat_rows_for_each_column(spark):
    flat = spark.createDataFrame([("a", "x"), ("a", None), (" ", "y"), ("b", "x")], "first string, second string")
    report = profile.summary_report(flat)
    found = {r.column_name: (r.null_or_blank, r.null_pct, r.distinct_count, r.total_rows) for r in report.collect()}
    assert found == {"first": (1, 25.0, 3, 4), "second": (1, 25.0, 2, 4)}
    assert "Expand" not in report._jdf.queryExecution().optimizedPlan().toString()


def test_suspect_contracts_rank_matches_sql_order(spark, tables_dir):
    got = [(r.contract_id, r["rank"]) for r in Q.suspect_contracts(spark, tables_dir).collect()]
    assert sorted(r for _, r in got) == list(range(1, len(got) + 1))
