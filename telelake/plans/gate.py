"""A gate before bronze: deliveries that break the line format go to quarantine, so that they can't replace a good day."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.schemas import RAW_COLUMNS
from telelake.session import checked_broadcast, stored
from telelake.sources import exports, tables

#: Share of a file's lines that may be bad.
TOLERATED = Decimal("0.01")
NEEDED = ["_id", "_source.Contract", "_source.Mac", "_source.TotalDuration", "_source.AppName"]
QUARANTINED = ["rejected", "undated"]


def is_bad_line() -> Column:
    """True for a line that isn't valid JSON, lacks a needed field or has a duration that isn't a whole number."""
    whole = F.coalesce(R.matches(F.col("_source.TotalDuration"), r"^-?[0-9]+\z"), F.lit(False))
    bad = F.col("_corrupt_record").isNotNull() | ~whole
    for name in NEEDED:
        bad = bad | F.col(name).isNull()
    return bad


def checked_deliveries(log: DataFrame, tolerated: Decimal = TOLERATED) -> DataFrame:
    """One row per export file: its date, lines, bad lines and status.

    A file without a date is 'undated', one with too many bad lines 'rejected'. A bronze file is 'superseded' if its date has a
    landing file that is neither. All others are 'promoted'.
    """
    counts = log.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(is_bad_line()).alias("bad_lines"))
    # stored, so that names are taken apart once per file
    files = stored(counts, "deliveries").withColumn("file_date", exports.file_date(F.col("source_file")))
    status = F.when(F.col("file_date").isNull(), "undated").when(F.col("bad_lines") > F.lit(tolerated) * F.col("lines"), "rejected")
    files = files.withColumn("_fault", status)
    zone = exports.zone(F.col("source_file"))
    landed = files.filter((zone == exports.LANDING) & F.col("_fault").isNull()).select("file_date", F.lit(True).alias("_landed")).distinct()
    older = (zone == exports.BRONZE) & F.col("_landed")
    return files.join(landed, "file_date", "left").select(
        "source_file", "file_date", "lines", "bad_lines", F.coalesce("_fault", F.when(older, "superseded"), F.lit("promoted")).alias("status")
    )


def landing_gate(log: DataFrame, root: str, tolerated: Decimal = TOLERATED) -> DataFrame:
    """Check every file of ``log``, write its lines unchanged to where they belong, and return the checks.

    ``<root>/bronze`` gets the promoted files' lines by day; a day without a promoted file keeps what it has.
    ``<root>/quarantine`` holds the lines of rejected and undated files, by delivery; a file that has been mended since leaves it.
    """
    spark = log.sparkSession
    checks = stored(checked_deliveries(log, tolerated), "delivery-checks")
    lines = log.join(checked_broadcast(checks.select("source_file", "file_date", "status")), "source_file")

    promoted = checks.filter("status = 'promoted'")
    days = [r["day"] for r in promoted.select(F.date_format("file_date", "yyyyMMdd").alias("day")).distinct().collect()]
    day = F.date_format("file_date", "yyyyMMdd").alias("batch_date")
    tables.replace_days(lines.filter("status = 'promoted'").select(day, "source_file", "file_modified", *RAW_COLUMNS), f"{root}/bronze", days)

    delivery = F.sha1("source_file").alias("delivery")  # a name that is safe in a path
    affected = checks.filter(F.col("status").isin(QUARANTINED)).select(delivery)
    if tables.table_exists(spark, f"{root}/quarantine"):
        before = spark.read.parquet(f"{root}/quarantine").select("delivery").distinct()
        affected = affected.union(before.join(checks.select(delivery), "delivery", "left_semi")).distinct()
    held = lines.filter(F.col("status").isin(QUARANTINED)).select("source_file", "file_modified", *RAW_COLUMNS, delivery)
    tables.replace_partitions(held, f"{root}/quarantine", ["delivery"], [tuple(r) for r in affected.collect()])
    return checks
