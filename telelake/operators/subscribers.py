"""Analyses of subscribers over the whole period: recovered ids, apps watched together, and retention by starting week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.functions.frames import attach_scalars
from telelake.session import stored


def recover_contract_ids(history: DataFrame) -> DataFrame:
    """Rows of ``history`` with a missing or malformed contract id, and the subscriber whose device recorded them.

    A device votes for the well-formed ids that it appears under on any day; the most frequent wins, ties going to the
    smallest. Values that identify no device (NULL, not twelve hex digits, all zeros) have no votes. They get join keys that
    match nothing, each its own, so that they neither meet nor gather in one task.
    """
    mac = F.col("device_mac")
    is_device = F.coalesce(mac.rlike(r"^[0-9A-Fa-f]{12}\z") & (mac != "0" * 12), F.lit(False))
    well_formed = F.coalesce(R.is_valid_contract(F.col("contract_id")), F.lit(False))
    counts = history.filter(well_formed & is_device).groupBy("device_mac", "contract_id").agg(F.count("*").alias("n"))
    votes = counts.groupBy(F.col("device_mac").alias("_device")).agg(
        F.count("*").alias("_candidates"), F.min(F.struct(-F.col("n"), "contract_id")).alias("_best")
    )
    key = F.when(is_device, mac).otherwise(F.concat(F.lit("none "), F.xxhash64("event_id", "batch_date", "total_duration_seconds")))
    # stored, as adaptive execution splits a hot device only if neither side of the join is an aggregation
    joined = history.filter(~well_formed).withColumn("_device", key).join(stored(votes, "device-votes"), "_device", "left")
    return joined.select(
        "batch_date",
        "event_id",
        "contract_id",
        "device_mac",
        "total_duration_seconds",
        F.coalesce("_candidates", F.lit(0)).cast("long").alias("candidate_contracts"),
        F.col("_best.contract_id").alias("recovered_contract_id"),
    )


def app_cross_viewing(clean: DataFrame) -> DataFrame:
    """For each ordered pair of apps that some contract watches both of: viewers, shared viewers, share and lift.

    Pairs come from one small set of apps per contract, so views are never joined with each other. Contracts or apps that
    are NULL don't count.
    """
    watched = clean.filter(F.col("contract_id").isNotNull() & F.col("app_name").isNotNull())
    apps = watched.groupBy("contract_id").agg(F.collect_set("app_name").alias("apps"))
    pairs = apps.select("apps", F.explode("apps").alias("app_name")).select("app_name", F.explode("apps").alias("other_app"))
    # an app paired with itself gives its viewers, and no app at all everyone
    counted = stored(pairs.groupBy("app_name", "other_app").agg(F.count("*").alias("n")), "app-pairs")
    viewers = counted.filter("app_name = other_app")
    everyone = apps.agg(F.count("*").alias("everyone"))
    joined = (
        counted.filter("app_name != other_app")
        .join(viewers.select("app_name", F.col("n").alias("viewers")), "app_name")
        .join(viewers.select("other_app", F.col("n").alias("other_viewers")), "other_app")
    )
    return attach_scalars(joined, everyone).select(
        "app_name",
        "other_app",
        "viewers",
        F.col("n").alias("shared_viewers"),
        (F.col("n") / F.col("viewers")).alias("share"),
        (F.col("n") * F.col("everyone") / (F.col("viewers").cast("double") * F.col("other_viewers"))).alias("lift"),
    )


def retention_cohorts(clean: DataFrame) -> DataFrame:
    """Contracts by the week (from Monday) in which they started, and how many of them view in each week from then on.

    Every cohort has a row for each week up to that of the latest batch_date, also for weeks in which nobody views.
    """
    day = F.to_date("batch_date", "yyyyMMdd")
    weeks = clean.filter(F.col("contract_id").isNotNull()).groupBy("contract_id").agg(F.collect_set(F.trunc(day, "week")).alias("weeks"))
    later = lambda week, start: (F.datediff(week, start) / 7).cast("int")
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    active = active.groupBy("cohort_week", later(F.col("week"), F.col("cohort_week")).alias("weeks_later")).agg(F.count("*").alias("active_contracts"))
    active = stored(active, "cohorts")  # one row per pair of weeks
    cohorts = active.filter("weeks_later = 0").select("cohort_week", F.col("active_contracts").alias("cohort_contracts"))
    last = clean.agg(F.trunc(F.max(day), "week").alias("last_week"))
    grid = attach_scalars(cohorts, last).select(
        "cohort_week", "cohort_contracts", F.explode(F.sequence(F.lit(0), later(F.col("last_week"), F.col("cohort_week")))).alias("weeks_later")
    )
    count = F.coalesce("active_contracts", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_week", "weeks_later"], "left").select(
        "cohort_week", "weeks_later", "cohort_contracts", count.alias("active_contracts"), (count / F.col("cohort_contracts")).alias("retention")
    )


def device_owner_history(history: DataFrame) -> DataFrame:
    """Which subscriber had each device from when to when.

    A device's owner on a date is the well-formed contract with most of its rows, ties to the smallest id. A stretch lasts until
    another owner's begins, over dates without rows too; the last one has no end. ``days_seen`` counts its dates with rows.
    """
    is_device = R.matches(F.col("device_mac"), r"^[0-9A-Fa-f]{12}\z") & (F.col("device_mac") != "0" * 12)
    rows = history.filter(is_device & R.is_valid_contract(F.col("contract_id")))
    counts = rows.groupBy("device_mac", "batch_date", "contract_id").agg(F.count("*").alias("n"))
    owners = counts.groupBy("device_mac", F.to_date("batch_date", "yyyyMMdd").alias("date")).agg(
        F.min(F.struct(-F.col("n"), "contract_id"))["contract_id"].alias("contract_id")
    )
    # a device has no more rows here than there are dates
    in_order = Window.partitionBy("device_mac").orderBy("date")
    changed = ~F.col("contract_id").eqNullSafe(F.lag("contract_id").over(in_order))
    numbered = owners.withColumn("_changed", changed.cast("int")).withColumn("_stretch", F.sum("_changed").over(in_order))
    stretches = numbered.groupBy("device_mac", "_stretch", "contract_id").agg(F.min("date").alias("valid_from"), F.count("*").alias("days_seen"))
    until = F.date_sub(F.lead("valid_from").over(Window.partitionBy("device_mac").orderBy("valid_from")), 1)
    return stretches.select("device_mac", "contract_id", "valid_from", until.alias("valid_to"), "days_seen")
