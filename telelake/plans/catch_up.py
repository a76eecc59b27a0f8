"""Bring the stored tables up to date for the days whose export files arrived since the last run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.operators import enrich, marts, staging, star
from telelake.plans import daily
from telelake.schemas import SILVER_SCHEMA
from telelake.session import stored
from telelake.sources import exports, tables

NEW, LATE, REDELIVERED = "new", "late", "redelivered"


def changed_days(log: DataFrame, since: dt.datetime | None) -> DataFrame:
    """Days with an export file later than ``since`` (all days, if it is None), and why: batch_date and reason.

    A day is redelivered if it had a file before, late if a later day had one, and new otherwise.
    """
    known = F.lit(False) if since is None else F.col("file_modified") <= F.lit(since)
    files = exports.export_files(log).filter(F.col("file_date").isNotNull() & F.col("zone").isin(exports.LANDING, exports.BRONZE))
    newest = files.filter(known).agg(F.max("file_date")).first()[0]
    days = files.groupBy("file_date").agg(F.bool_or(known).alias("known"), F.bool_or(~known).alias("arrived")).filter("arrived")
    reason = F.when(F.col("known"), REDELIVERED).when(F.col("file_date") < F.lit(newest).cast("date"), LATE).otherwise(NEW)
    return days.select(F.date_format("file_date", "yyyyMMdd").alias("batch_date"), reason.alias("reason"))


def _clean(spark: SparkSession, root: str, days: list[str]) -> DataFrame:
    return staging.clean_logs(staging.staged_logs(tables.read_days(spark, f"{root}/history", SILVER_SCHEMA, days)))


def _volume(clean: DataFrame, when: str) -> DataFrame:
    return clean.groupBy("batch_date").agg(F.count("*").alias(f"rows_{when}"), F.sum("total_duration_seconds").alias(f"seconds_{when}"))


def catch_up_run(
    spark: SparkSession,
    log: DataFrame,
    segments: DataFrame,
    oui: DataFrame,
    root: str,
    since: dt.datetime | None,
    threshold: int = R.DEFAULT_DEVICE_THRESHOLD,
) -> DataFrame:
    """Rebuild the days that have a file later than ``since`` in ``silver``, ``history``, ``fact`` and ``daily_app_views``.

    The tables lie below ``root``; the first run, with None, creates them. Each day is rebuilt from all its files, and
    partitions of other days aren't touched. A run that stopped half-way is repaired by running it again with the same time.
    Returns one row per rebuilt day: why, and its clean rows and seconds before and after.
    """
    changes = stored(changed_days(log, since), "changed-days")
    days = sorted(row["batch_date"] for row in changes.collect())
    if not days:
        return spark.createDataFrame([], "batch_date string, reason string, rows_before long, seconds_before long, rows_after long, seconds_after long")
    loaded = tables.table_exists(spark, f"{root}/history")
    before = stored(_volume(_clean(spark, root, days), "before"), "volume") if loaded else None

    tables.replace_days(daily.silver_for_days(log, days, threshold), f"{root}/silver", days, grouped=True)
    daily.history_daily_load(spark, f"{root}/silver", f"{root}/history", days)
    clean = _clean(spark, root, days)
    fact = star.fact_views(enrich.enriched_logs(clean, segments, oui))
    tables.replace_partitions(fact, f"{root}/fact", ["date_key"], [(int(day),) for day in days], grouped=True)
    tables.replace_days(marts.daily_app_views(clean), f"{root}/daily_app_views", days)

    report = changes.join(_volume(clean, "after"), "batch_date", "left")
    report = report.join(before, "batch_date", "left") if loaded else report.withColumns({"rows_before": F.lit(0), "seconds_before": F.lit(0)})
    counts = ["rows_before", "seconds_before", "rows_after", "seconds_after"]
    return report.select("batch_date", "reason", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
