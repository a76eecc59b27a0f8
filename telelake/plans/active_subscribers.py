"""Subscribers active over rolling windows, from one small stored sketch per day and app.

A new or redelivered day replaces its own sketches only; older log lines are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from telelake.sources import tables

#: Days of each window by column name.
WINDOWS = {"active_1_day": 1, "active_7_days": 7, "active_28_days": 28}
#: Sketches have two to this power of cells: a standard error of 0.8 %.
SKETCH_POWER = 14
SUMMARY_SCHEMA = StructType(
    [StructField("batch_date", StringType()), StructField("app_name", StringType()), StructField("subscribers", BinaryType())]
)


def summarize_days(clean: DataFrame, root: str, dates: list[str]) -> None:
    """Replace the sketches of ``dates`` (``YYYYMMDD``) below ``root`` by those of their clean rows; a day without rows ends empty."""
    rows = clean.filter(F.col("batch_date").isin(dates))
    sketches = rows.groupBy("batch_date", "app_name").agg(F.hll_sketch_agg("contract_id", SKETCH_POWER).alias("subscribers"))
    tables.replace_days(sketches, root, dates)


def rolling_active_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """For each date from the first to the last with rows: estimated subscribers active in the windows that end on it.

    There is a row for each app with rows in the longest window, and one with a NULL app for all rows together, also on dates
    without any. Rows without an app count only there.
    """
    longest = max(WINDOWS.values())
    days = tables.read_days(spark, root, SUMMARY_SCHEMA).withColumn("day", F.to_date("batch_date", "yyyyMMdd"))
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).filter("first IS NOT NULL")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    # each sketch counts on its own day and on those after it, as far as the longest window reaches
    ago = F.explode(F.sequence(F.lit(0), F.lit(longest - 1))).alias("ago")
    reached = days.select("app_name", "subscribers", "day", ago).withColumn("date", F.date_add("day", F.col("ago")))
    unions = [F.expr(f"hll_union_agg(subscribers) FILTER (WHERE ago < {n})").alias(name) for name, n in WINDOWS.items()]
    by_app = reached.filter(F.col("app_name").isNotNull()).groupBy("date", "app_name").agg(*unions).join(dates, "date")
    overall = dates.join(reached.groupBy("date").agg(*unions), "date", "left").withColumn("app_name", F.lit(None).cast("string"))
    return by_app.unionByName(overall).select(
        F.date_format("date", "yyyyMMdd").alias("batch_date"),
        "app_name",
        *(F.coalesce(F.hll_sketch_estimate(name), F.lit(0)).cast("double").alias(name) for name in WINDOWS),
    )
