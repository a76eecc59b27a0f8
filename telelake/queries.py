"""Named queries over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables (``viewing_log``,
``app_segments``, ``oui_lookup``, ``oui_registry``, ``contract_regions``) and returns a lazy
DataFrame. The layers build on each other exactly as the daily jobs do: day lines, silver
(the history table), staged, clean and fraud rows, enrichment, star schema and reports.
Jobs that write tables live in ``telelake.plans``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telelake.functions import rules as R
from telelake.operators import checks, enrich, lapse, marts, profile, reports, silver, staging, subscribers
from telelake.session import stored
from telelake.sources import exports

# ---- layers -------------------------------------------------------------------------------


def log_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.read_viewing_log(spark, tables_dir)


def lookup(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return exports.read_table(spark, tables_dir, name)


def day_lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.day_lines(log_of(spark, tables_dir))


def deduped_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        day_lines_of(spark, tables_dir)
        .transform(silver.flatten_events)
        .transform(silver.tag_violations)
        .transform(silver.normalize_mac)
        .transform(silver.dedup_events)
    )


def history_of(spark: SparkSession, tables_dir: str, threshold: int = R.DEFAULT_DEVICE_THRESHOLD) -> DataFrame:
    """Silver rows of every file date, stored: what loading every day into an empty history table gives."""
    return stored(silver.bronze_to_silver(day_lines_of(spark, tables_dir), threshold), "history")


def materialized(df: DataFrame) -> DataFrame:
    """Compute a layer once and cut its lineage (a table in the shared folder).

    Used when one query reads the same layer from several branches (data tests, reconciliation,
    the wide table), so the silver pipeline runs once per query rather than once per branch.
    """
    return stored(df, "layer")


def staged_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.staged_logs(history_of(spark, tables_dir))


def clean_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_logs(staged_of(spark, tables_dir))


def enriched_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enriched_logs(
        clean_of(spark, tables_dir), lookup(spark, tables_dir, "app_segments"), lookup(spark, tables_dir, "oui_lookup")
    )


def flat_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.flatten_raw_logs(log_of(spark, tables_dir))


def profiled_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.profiled_rows(flat_of(spark, tables_dir))


# ---- silver -------------------------------------------------------------------------------


def tag_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day line with its ordered list of rule violations."""
    tagged = day_lines_of(spark, tables_dir).transform(silver.flatten_events).transform(silver.tag_violations)
    return tagged.select(
        "batch_date", "event_id", "contract_id", "device_mac_raw", "total_duration_seconds", "app_name", "fraud_reasons"
    )


def normalize_mac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day line's raw MAC and its normalised form."""
    tagged = day_lines_of(spark, tables_dir).transform(silver.flatten_events).transform(silver.normalize_mac)
    return tagged.select("batch_date", "event_id", "device_mac_raw", "device_mac")


def dedup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id per day, survivor chosen deterministically."""
    return deduped_of(spark, tables_dir)


def devices_per_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct devices per well-formed contract per day."""
    return silver.devices_per_contract(deduped_of(spark, tables_dir))


def flag_device_sharing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of every date, flagged by devices per contract per day."""
    return history_of(spark, tables_dir)


def silver_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: valid, fraudulent and per-flag row counts of silver, and the event date range."""
    return silver.quality_summary(history_of(spark, tables_dir))


# ---- staging, enrichment, star schema ----------------------------------------------------------


def staged_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_of(spark, tables_dir)


def clean_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_of(spark, tables_dir)


def fraud_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.fraud_logs(staged_of(spark, tables_dir))


def enriched_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_of(spark, tables_dir)


def shared_layers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """History, clean and enriched rows with history and enriched computed once each."""
    history = history_of(spark, tables_dir)
    clean = staging.clean_logs(staging.staged_logs(history))
    enriched = materialized(
        enrich.enriched_logs(clean, lookup(spark, tables_dir, "app_segments"), lookup(spark, tables_dir, "oui_lookup"))
    )
    return history, clean, enriched


def oui_lookup_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.oui_lookup_build(lookup(spark, tables_dir, "oui_registry"), history_of(spark, tables_dir))


def oui_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.oui_coverage(lookup(spark, tables_dir, "oui_registry"), history_of(spark, tables_dir))


# ---- data tests ----------------------------------------------------------------------------


def clean_not_null_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.clean_not_null_failures(clean_of(spark, tables_dir))


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duplicate_event_ids(history_of(spark, tables_dir))


def duration_range_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.duration_range_failures(clean_of(spark, tables_dir))


def unaccepted_app_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.unaccepted_app_names(clean_of(spark, tables_dir))


# ---- profiling -----------------------------------------------------------------------------


def flatten_raw_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_of(spark, tables_dir)


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.summary_report(flat_of(spark, tables_dir))


def records_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.records_per_day(flat_of(spark, tables_dir))


def check_constant_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_constant_fields(flat_of(spark, tables_dir))


def check_id_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_id_format(flat_of(spark, tables_dir))


def check_id_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_id_duplicates(flat_of(spark, tables_dir))


def drop_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.drop_missing_rows(flat_of(spark, tables_dir))


def trim_and_check_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.trim_and_check_encoding(profiled_of(spark, tables_dir))


def validate_contract_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.validate_contract_format(profiled_of(spark, tables_dir))


def analyze_contract_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.analyze_contract_prefix(profiled_of(spark, tables_dir))


def contract_diversity_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.contract_diversity_ratio(profiled_of(spark, tables_dir))


def check_contract_mac_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_contract_mac_relation(profiled_of(spark, tables_dir))


def validate_mac_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.validate_mac_format(profiled_of(spark, tables_dir))


def check_mac_contract_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_mac_contract_relation(profiled_of(spark, tables_dir))


def analyze_mac_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.analyze_mac_prefix(profiled_of(spark, tables_dir))


def validate_duration_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.validate_duration_type(profiled_of(spark, tables_dir))


def validate_duration_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.validate_duration_range(profiled_of(spark, tables_dir))


def duration_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duration_distribution(profiled_of(spark, tables_dir))


def daily_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.daily_duration(profiled_of(spark, tables_dir))


def check_type_appname_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.check_type_appname_consistency(profiled_of(spark, tables_dir))


def enumerate_appname_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.enumerate_appname_values(profiled_of(spark, tables_dir))


# ---- reports and analyses ------------------------------------------------------------------


def daily_app_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship mart: per day and app, sessions, subscribers, devices, watch time and mean minutes."""
    return marts.daily_app_views(clean_of(spark, tables_dir))


def daily_volume_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_volume_summary(flat_of(spark, tables_dir))


def region_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.region_share(profiled_of(spark, tables_dir), lookup(spark, tables_dir, "contract_regions"))


def app_segment_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.app_segment_share(profiled_of(spark, tables_dir), lookup(spark, tables_dir, "app_segments"))


def violation_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.violation_breakdown(history_of(spark, tables_dir))


def retention_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.retention_funnel(flat_of(spark, tables_dir))


def suspect_contracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.suspect_contracts(history_of(spark, tables_dir))


def period_sharing_suspects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.period_sharing_suspects(history_of(spark, tables_dir))


def percentile_device_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.percentile_device_threshold(silver.devices_per_contract(deduped_of(spark, tables_dir)))


def duration_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_drift(clean_of(spark, tables_dir))


def capped_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.capped_sessions(clean_of(spark, tables_dir))


def daily_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_active_subscribers(clean_of(spark, tables_dir))


def approx_daily_active_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_active_subscribers(clean_of(spark, tables_dir))


def contract_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.contract_daily_usage(clean_of(spark, tables_dir))


def top_app_by_watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_app_by_watch_time(clean_of(spark, tables_dir))


def duration_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duration_deciles(clean_of(spark, tables_dir))


def device_vendor_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.device_vendor_share(enriched_of(spark, tables_dir))


def device_contract_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts linked through shared devices, grouped by connected components."""
    from telelake.operators import clusters

    return clusters.device_contract_clusters(clean_of(spark, tables_dir))


def sharing_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned account-sharing score per contract from device, app and viewing-time features."""
    from telelake.operators import anomaly

    return anomaly.sharing_anomaly_model(materialized(silver.bronze_to_silver(day_lines_of(spark, tables_dir)).select(anomaly.HISTORY_COLUMNS)))


# ---- viewing habits ------------------------------------------------------------------------


def session_length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions in four duration bands per day and app."""
    return reports.session_length_buckets(clean_of(spark, tables_dir))


def device_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices seen for the first and for the last time, per contract and week."""
    return reports.device_churn(history_of(spark, tables_dir))


# ---- subscribers -----------------------------------------------------------------------------


def app_cross_viewing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each pair of apps, how many subscribers watch both."""
    return subscribers.app_cross_viewing(clean_of(spark, tables_dir))


def subscriber_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the subscribers who started in a week, how many view in each later week."""
    return subscribers.retention_cohorts(clean_of(spark, tables_dir))


def subscriber_lapse_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each subscriber was to stop viewing in the last week, by the weeks before."""
    return lapse.lapse_model(materialized(clean_of(spark, tables_dir)))
