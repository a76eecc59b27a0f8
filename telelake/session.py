"""Session settings and helpers that every job shares.

``shared_dir`` reads the cluster's shared checkpoint folder from the session: jobs write their
intermediate and published tables below it, never to a machine-local folder.
``checked_broadcast`` broadcasts a side only after checking its size, and otherwise leaves the
join to a shuffle (with adaptive skew handling).
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings that suit these jobs at any scale: adaptive re-planning, skew splitting,
# ANSI semantics, UTC clock, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# How tables are compressed, by format: about a quarter smaller than with Parquet's default, and JSON to a sixth.
COMPRESSION = {"parquet": "zstd", "json": "gzip", "text": "gzip"}

# Largest number of rows a lookup or file list may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000


def build_session(app_name: str = "telelake", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings; keyword arguments override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    A session that runs on this machine alone gets a temporary folder if none is set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and re.fullmatch(r"local(\[[^]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/telelake/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back.

    What follows reads the table instead of computing ``df`` again, also after executors are lost.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path, compression=COMPRESSION["parquet"])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows, else return it unchanged.

    The check runs a bounded count (at most ``max_rows + 1`` rows are counted), so it is cheap for
    the small lookups and file lists it is meant for. Above the bound the join shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
