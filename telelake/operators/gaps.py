"""Days on which a region or an app has far fewer sessions than is usual for that weekday, as when an export was lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions.frames import attach_scalars
from telelake.session import checked_broadcast, stored

UNKNOWN_REGION = "Unknown"


def daily_sessions(clean: DataFrame, regions: DataFrame) -> DataFrame:
    """Sessions per day and item: ``scope`` is ``region`` or ``app``, and ``name`` the region or app."""
    # one pass over the rows; all that follows works on a row per day, contract prefix and app
    counts = clean.groupBy("batch_date", F.substring("contract_id", 1, 2).alias("prefix"), "app_name").agg(F.count("*").alias("n"))
    counts = stored(counts.join(checked_broadcast(regions.select("prefix", "region")), "prefix", "left"), "day-counts")
    items = counts.select("batch_date", "n", F.explode(F.array(
        F.struct(F.lit("region").alias("scope"), F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("name")),
        F.struct(F.lit("app").alias("scope"), F.col("app_name").alias("name")),
    )).alias("item"))
    return items.filter("item.name is not null").groupBy("batch_date", "item.scope", "item.name").agg(F.sum("n").alias("sessions"))


def viewing_gap_alerts(clean: DataFrame, regions: DataFrame, drop: float = 0.5, minimum: int = 20) -> DataFrame:
    """Every item on every calendar day from the first to the last, days without any rows included.

    What is usual is the median of the earlier days of the same weekday on which the item has sessions. ``is_gap`` marks days
    that fall short of it by more than the share ``drop``, if it is ``minimum`` or more.
    """
    sessions = stored(daily_sessions(clean, regions), "item-days")
    day = F.to_date("batch_date", "yyyyMMdd")
    span = sessions.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    items = attach_scalars(sessions.select("scope", "name").distinct(), span)
    grid = items.select("scope", "name", F.explode(F.sequence("first", "last")).alias("day")).withColumn("batch_date", F.date_format("day", "yyyyMMdd"))
    filled = grid.join(sessions, ["batch_date", "scope", "name"], "left")
    before = Window.partitionBy("scope", "name", F.weekday("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.sort_array(F.collect_list("sessions").over(before))  # at most one value a week; days without rows have none
    middle = lambda n: F.get(earlier, F.floor(n / 2).cast("int"))
    usual = (middle(F.size(earlier) - 1) + middle(F.size(earlier))) / 2
    count = F.coalesce("sessions", F.lit(0))
    is_gap = (F.col("usual_sessions") >= minimum) & (F.col("sessions") < (1 - drop) * F.col("usual_sessions"))
    return (
        filled.select("batch_date", "scope", "name", count.cast("long").alias("sessions"), usual.alias("usual_sessions"))
        .withColumn("is_gap", F.coalesce(is_gap, F.lit(False)))
    )
