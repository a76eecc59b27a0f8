"""Daily viewing marts built on the clean rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions import rules as R


def daily_app_views(clean: DataFrame) -> DataFrame:
    """Per day and app: sessions, distinct subscribers and devices, watch time and mean minutes.

    A NULL app is its own group. Hours and mean minutes are rounded half away from zero to two
    decimals of the exact quotient. Distinct counts are planned with map-side partial
    aggregation, so the dominant app of a day does not gather its rows in one task.
    """
    agg = clean.groupBy("batch_date", "app_name").agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.count_distinct("contract_id").alias("unique_contracts"),
        F.count_distinct("device_mac").alias("unique_devices"),
        F.sum("total_duration_seconds").alias("total_seconds"),
        F.count("total_duration_seconds").alias("_timed"),
    )
    return agg.select(
        R.surrogate_key(F.col("batch_date"), F.col("app_name")).alias("pk"),
        "batch_date",
        "app_name",
        "total_sessions",
        "unique_contracts",
        "unique_devices",
        "total_seconds",
        R.round_ratio(F.col("total_seconds"), F.lit(3600)).alias("total_hours"),
        F.when(F.col("_timed") > 0, R.round_ratio(F.col("total_seconds"), F.col("_timed") * F.lit(60))).alias(
            "avg_minutes_per_session"
        ),
    )


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

def _daily_app_views_sql() -> str:
    from telelake.operators.staging import STAGING_CTES, round_ratio_sql

    return (
        "WITH "
        + STAGING_CTES
        + f""",
per_app AS (
  SELECT batch_date, app_name, count(*) AS total_sessions,
         count(DISTINCT contract_id) AS unique_contracts, count(DISTINCT device_mac) AS unique_devices,
         CAST(sum(total_duration_seconds) AS BIGINT) AS total_seconds, count(total_duration_seconds) AS timed
  FROM clean GROUP BY batch_date, app_name
)
SELECT md5(batch_date || '-' || coalesce(app_name, '_null_')) AS pk, batch_date, app_name, total_sessions,
       unique_contracts, unique_devices, total_seconds,
       {round_ratio_sql('total_seconds', '3600')} AS total_hours,
       CASE WHEN timed > 0 THEN {round_ratio_sql('total_seconds', 'timed * 60')} END AS avg_minutes_per_session
FROM per_app"""
    )


DAILY_APP_VIEWS_SQL = _daily_app_views_sql()
