"""Named jobs over a folder of input tables, writing below the session's shared folder.

Each function takes a session and the folder of input tables, runs the job into a fresh folder
under ``spark.checkpoint.dir`` and returns what the job wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake import queries as Q
from telelake.operators import profile, star, subscribers
from telelake.plans import active_subscribers, daily, erasure, gate, marts
from telelake.schemas import DAILY_APP_VIEWS_SCHEMA, SILVER_SCHEMA
from telelake.session import COMPRESSION, new_workspace, stored
from telelake.sources import exports, tables


def select_daily_files(spark: SparkSession, tables_dir: str, start="2025-11-05", end="2025-11-09", last=None) -> DataFrame:
    """Export files dated within an inclusive range (or the latest N dates), undated names skipped."""
    log = Q.log_of(spark, tables_dir)
    if last is not None:
        return exports.select_daily_files(log, last=last)
    return exports.select_daily_files(log, start, end)


def promote_landing_to_bronze(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """Promote every dated day's lines to bronze partitions and return them as read back."""
    promoted, _ = daily.promote_to_bronze(spark, Q.log_of(spark, tables_dir), f"{new_workspace(spark, 'bronze')}/bronze", dates)
    return promoted


def silver_daily_job(spark: SparkSession, tables_dir: str, batch_date="2025-11-07") -> DataFrame:
    """Run the daily silver job for one day and return the rows written for it."""
    rows, _ = daily.silver_daily_job(spark, Q.log_of(spark, tables_dir), f"{new_workspace(spark, 'silver')}/silver", batch_date)
    return rows


def history_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build silver for every dated day, load each day into an empty history table, return the table."""
    root = new_workspace(spark, "history")
    log = Q.log_of(spark, tables_dir)
    days = daily.dated_days(log)
    tables.replace_days(daily.silver_for_days(log, days), f"{root}/silver", days, grouped=True)
    return daily.history_daily_load(spark, f"{root}/silver", f"{root}/history", days)


def backfill_days(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Reprocess a range of days (default: the whole period) to silver and history in one job."""
    root = new_workspace(spark, "backfill")
    return daily.backfill_days(spark, Q.log_of(spark, tables_dir), f"{root}/silver", f"{root}/history", start, end)


def mart_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild, test and publish the seven mart tables from the full history; row count per table."""
    root = new_workspace(spark, "marts")
    history = full_history(spark, tables_dir, root)
    return marts.mart_refresh_job(
        spark, history, Q.lookup(spark, tables_dir, "app_segments"), Q.lookup(spark, tables_dir, "oui_lookup"), f"{root}/marts"
    )


def full_history(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Write the silver rows of every dated day to the history table below ``root``, and nowhere else, and return it."""
    log = Q.log_of(spark, tables_dir)
    days = daily.dated_days(log)
    tables.replace_days(daily.silver_for_days(log, days), f"{root}/history", days, grouped=True)
    return tables.read_days(spark, f"{root}/history", SILVER_SCHEMA)


def profiling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All twenty profiling reports from one parse of the export, one JSON row per report row."""
    return profile.profiling_job(Q.log_of(spark, tables_dir), Q.lookup(spark, tables_dir, "app_segments"))


def oui_lookup_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the vendor lookup from the registry, write it as a headered CSV sorted by prefix, read it back."""
    from telelake.operators import enrich
    from telelake.schemas import OUI_LOOKUP_SCHEMA

    path = f"{new_workspace(spark, 'oui')}/oui_lookup"
    lookup = enrich.oui_lookup_build(Q.lookup(spark, tables_dir, "oui_registry"), Q.history_of(spark, tables_dir))
    enrich.write_lookup_csv(lookup, path)
    return enrich.read_lookup_csv(spark, path, OUI_LOOKUP_SCHEMA)


def build_layers(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Store every layer from bronze to the wide table below ``root``, split by day as ``erasure`` expects them."""
    daily.promote_to_bronze(spark, Q.log_of(spark, tables_dir), f"{root}/bronze")
    history = full_history(spark, tables_dir, root)
    clean = Q.staging.clean_logs(Q.staging.staged_logs(history))
    lookups = [Q.lookup(spark, tables_dir, name) for name in ("app_segments", "oui_lookup")]
    tables.write_days(Q.enrich.enriched_logs(clean, *lookups), f"{root}/enriched_logs")
    enriched = spark.read.parquet(f"{root}/enriched_logs").drop(*tables.PARTITION_COLUMNS)
    star.fact_views(enriched).write.partitionBy("date_key").parquet(f"{root}/fact_views", compression=COMPRESSION["parquet"])
    star.contract_dimension(enriched).write.parquet(f"{root}/contract_dimension")
    star.device_dimension(enriched).write.parquet(f"{root}/device_dimension")
    fact, contracts, devices = (spark.read.parquet(f"{root}/{name}") for name in ("fact_views", "contract_dimension", "device_dimension"))
    wide = star.wide_viewing_table(fact, star.date_dimension(history), devices, star.app_dimension(enriched), contracts)
    wide.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(f"{root}/wide_viewing_table", compression=COMPRESSION["parquet"])


def subscriber_erasure(spark: SparkSession, tables_dir: str, contract: str | None = None) -> DataFrame:
    """Erase a subscriber (by default the one with the most clean rows) from freshly built layers; counts per layer."""
    root = new_workspace(spark, "erasure")
    build_layers(spark, tables_dir, root)
    if contract is None:
        rows = spark.read.parquet(f"{root}/enriched_logs").groupBy("contract_id").count()
        contract = rows.orderBy(F.desc("count"), "contract_id").first()["contract_id"]
    return erasure.erase_subscriber(spark, root, contract)


def enriched_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the enriched rows as a table and return it."""
    return stored(Q.enriched_logs(spark, tables_dir), "enriched-logs")


def daily_app_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the daily app mart as a table by day and return it."""
    path = f"{new_workspace(spark, 'daily-app-views')}/daily_app_views"
    tables.write_days(Q.daily_app_views(spark, tables_dir), path)
    return tables.read_days(spark, path, DAILY_APP_VIEWS_SCHEMA)


def wide_viewing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the wide table in full, its files sorted by event_date, and return it."""
    path = f"{new_workspace(spark, 'wide')}/wide_viewing_table"
    return marts.write_sorted(Q.wide_viewing_table(spark, tables_dir), path, ["event_date", "fact_view_key"])


def recover_contract_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the rows with junk contract ids, and the subscribers found for them, as a table and return it."""
    return stored(subscribers.recover_contract_ids(Q.history_of(spark, tables_dir)), "recovered-contracts")


def device_owner_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each device's owners over time as a table and return it."""
    return stored(subscribers.device_owner_history(Q.history_of(spark, tables_dir)), "device-owners")


def landing_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every export file, promote the good ones to bronze, put the others in quarantine; one row per file."""
    return gate.landing_gate(Q.log_of(spark, tables_dir), new_workspace(spark, "gate"))


def rolling_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a sketch of each day's subscribers and return how many were active over the last 1, 7 and 28 days."""
    path = f"{new_workspace(spark, 'active-subscribers')}/daily"
    active_subscribers.summarize_days(Q.clean_of(spark, tables_dir), path, daily.dated_days(Q.log_of(spark, tables_dir)))
    return active_subscribers.rolling_active_subscribers(spark, path)
