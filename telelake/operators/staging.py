"""Staging views over the history table: staged, clean (trusted) and fraud (quarantined) rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions import rules as R

STAGED_COLUMNS = [
    "event_id",
    "contract_id",
    "device_mac",
    "app_name",
    "total_duration_seconds",
    "batch_date",
    "total_duration_minutes",
    "view_year",
    "view_month",
    "view_day",
    "is_fraudulent",
    "fraud_reasons",
]
CLEAN_COLUMNS = [
    "event_id",
    "contract_id",
    "device_mac",
    "app_name",
    "total_duration_seconds",
    "total_duration_minutes",
    "batch_date",
    "view_year",
    "view_month",
    "view_day",
]


def minutes(seconds: "F.Column") -> "F.Column":
    """Seconds as minutes, rounded half away from zero to 2 decimals; NULL stays NULL."""
    return R.round_ratio(seconds, F.lit(60))


def staged_logs(history: DataFrame) -> DataFrame:
    """Every history row with minutes and zero-padded year, month and day text (from batch_date)."""
    bd = F.col("batch_date")
    return history.select(
        "event_id",
        "contract_id",
        "device_mac",
        "app_name",
        "total_duration_seconds",
        "batch_date",
        minutes(F.col("total_duration_seconds")).alias("total_duration_minutes"),
        F.substring(bd, 1, 4).alias("view_year"),
        F.substring(bd, 5, 2).alias("view_month"),
        F.substring(bd, 7, 2).alias("view_day"),
        "is_fraudulent",
        "fraud_reasons",
    )


def clean_logs(staged: DataFrame) -> DataFrame:
    """Staged rows not marked fraudulent, without the audit columns."""
    return staged.filter(~F.col("is_fraudulent")).select(*CLEAN_COLUMNS)


def fraud_logs(staged: DataFrame) -> DataFrame:
    """Staged rows marked fraudulent, with their reasons."""
    return staged.filter(F.col("is_fraudulent")).select(*STAGED_COLUMNS)


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

# round(n / d, 2) half away from zero, in exact integer arithmetic.
def round_ratio_sql(n: str, d: str) -> str:
    return (
        f"(sign({n}) * CAST((abs(CAST({n} AS HUGEINT)) * 200 + ({d})) // (2 * ({d})) AS DOUBLE) / 100)"
    )


def _staging_ctes() -> str:
    from telelake.operators.silver import SILVER_CTES

    return (
        SILVER_CTES
        + f""",
staged AS (
  SELECT event_id, contract_id, device_mac, app_name, total_duration_seconds, batch_date,
         {round_ratio_sql('total_duration_seconds', '60')} AS total_duration_minutes,
         substr(batch_date, 1, 4) AS view_year, substr(batch_date, 5, 2) AS view_month,
         substr(batch_date, 7, 2) AS view_day, is_fraudulent, fraud_reasons
  FROM history
),
clean AS (
  SELECT event_id, contract_id, device_mac, app_name, total_duration_seconds, total_duration_minutes,
         batch_date, view_year, view_month, view_day
  FROM staged WHERE NOT is_fraudulent
),
fraud AS (SELECT * FROM staged WHERE is_fraudulent)"""
    )


STAGING_CTES = _staging_ctes()
STAGED_LOGS_SQL = "WITH " + STAGING_CTES + "\nSELECT * FROM staged"
CLEAN_LOGS_SQL = "WITH " + STAGING_CTES + "\nSELECT * FROM clean"
FRAUD_LOGS_SQL = "WITH " + STAGING_CTES + "\nSELECT * FROM fraud"
