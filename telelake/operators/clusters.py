"""Connected components of the contract-device graph: households and resale rings.

Contracts and devices are the nodes of a bipartite graph with an edge wherever a clean row has
both. Labels start as each contract's own id and spread by alternating minimum steps (contract
to device, device to contract) until no label changes. Each step is a grouped aggregation with
map-side combining, so a hub (a contract with hundreds of devices) never gathers its edges in
one task. Labels are stored every round in the shared folder, which keeps lineage short
and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.session import stored


def contract_device_edges(clean: DataFrame) -> DataFrame:
    return (
        clean.filter(F.col("contract_id").isNotNull() & F.col("device_mac").isNotNull())
        .select("contract_id", "device_mac")
        .distinct()
    )


def connected_labels(edges: DataFrame, contracts: DataFrame) -> DataFrame:
    """Smallest contract id reachable from each contract (``contract_id``, ``label``)."""
    labels = stored(contracts.select("contract_id", F.col("contract_id").alias("label")), "labels")
    while True:
        device_labels = (
            edges.join(labels, "contract_id").groupBy("device_mac").agg(F.min("label").alias("dlabel"))
        )
        pulled = edges.join(device_labels, "device_mac").groupBy("contract_id").agg(F.min("dlabel").alias("pulled"))
        near = labels.join(pulled, "contract_id", "left").select(
            "contract_id", F.least("label", F.coalesce("pulled", "label")).alias("label")
        )
        near = stored(near, "labels")
        # a label is a contract too and may have found a smaller one, so chains halve each round
        further = near.select(F.col("contract_id").alias("label"), F.col("label").alias("further"))
        updated = stored(near.join(further, "label").select("contract_id", F.col("further").alias("label")), "labels")
        changed = updated.join(labels.withColumnRenamed("label", "old"), "contract_id").filter(
            F.col("label") != F.col("old")
        )
        if changed.limit(1).count() == 0:
            return updated
        labels = updated


def device_contract_clusters(clean: DataFrame) -> DataFrame:
    """Per clean contract: its cluster (smallest contract id in its component) and the cluster's size."""
    pairs = stored(clean.select("contract_id", "device_mac").filter("contract_id is not null").distinct(), "pairs")
    edges = contract_device_edges(pairs)
    contracts = pairs.select("contract_id").distinct()
    labels = connected_labels(edges, contracts)
    contract_counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_contracts"))
    device_counts = (
        edges.join(labels, "contract_id")
        .select("device_mac", "label")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("cluster_devices"))
    )
    return (
        labels.join(contract_counts, "label")
        .join(device_counts, "label", "left")
        .select(
            "contract_id",
            F.col("label").alias("cluster_id"),
            "cluster_contracts",
            F.coalesce("cluster_devices", F.lit(0)).cast("bigint").alias("cluster_devices"),
        )
    )
