"""Enrichment lookups: app segments and device vendors, and building the vendor lookup from the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.session import checked_broadcast

UNCATEGORIZED = "Uncategorized"
UNKNOWN_MANUFACTURER = "Unknown Manufacturer"
UNKNOWN_COUNTRY = "Unknown"

# Country in a tidied registry address: two capitals starting a word, then at most one
# token of word characters or hyphens (a postcode), then only whitespace to the end.
COUNTRY_PATTERN = r"(?U)\b([A-Z]{2})(?:\s+[\w-]+)?\s*$"


def unique_vendor_lookup(oui: DataFrame) -> DataFrame:
    """One row per prefix; where a prefix repeats, the row with the smallest manufacturer wins."""
    w = Window.partitionBy("oui_hex").orderBy(
        F.col("manufacturer").asc_nulls_last(), F.col("country_code").asc_nulls_last()
    )
    return (
        oui.withColumn("_rank", F.row_number().over(w))
        .filter("_rank = 1")
        .select("oui_hex", "manufacturer", "country_code")
    )


def enriched_logs(clean: DataFrame, segments: DataFrame, oui: DataFrame) -> DataFrame:
    """Clean rows with the app's business segment and the device vendor and country from its MAC prefix.

    Both lookups are small and broadcast after a size check, so the clean rows are never
    shuffled here; the row count is unchanged because lookup keys are unique.
    """
    seg = checked_broadcast(
        segments.select(F.col("apps").alias("_apps"), F.col("segment").alias("_segment"))
    )
    vendors = checked_broadcast(
        unique_vendor_lookup(oui).select(
            F.col("oui_hex").alias("_oui"),
            F.col("manufacturer").alias("_manufacturer"),
            F.col("country_code").alias("_country"),
        )
    )
    with_oui = clean.withColumn("mac_oui", F.substring("device_mac", 1, 6))
    joined = with_oui.join(seg, with_oui["app_name"] == seg["_apps"], "left").join(
        vendors, with_oui["mac_oui"] == vendors["_oui"], "left"
    )
    return joined.select(
        "event_id",
        "contract_id",
        "device_mac",
        "mac_oui",
        "app_name",
        "total_duration_seconds",
        "total_duration_minutes",
        "batch_date",
        "view_year",
        "view_month",
        "view_day",
        F.coalesce("_segment", F.lit(UNCATEGORIZED)).alias("app_segment"),
        F.coalesce("_manufacturer", F.lit(UNKNOWN_MANUFACTURER)).alias("device_manufacturer"),
        F.coalesce("_country", F.lit(UNKNOWN_COUNTRY)).alias("device_country"),
    )


def active_prefixes(history: DataFrame) -> DataFrame:
    """Distinct first six characters of normalised device MACs (12 upper-case hex digits)."""
    mac = F.col("device_mac")
    return (
        history.filter(R.matches(mac, R.UPPER_HEX12_PATTERN))
        .select(F.substring(mac, 1, 6).alias("oui_prefix"))
        .distinct()
    )


def tidy_text(c: "F.Column") -> "F.Column":
    """Collapse every run of Unicode whitespace (tabs, newlines, no-break spaces) to one space, then trim."""
    return F.btrim(F.regexp_replace(c, r"(?U)\s+", " "), F.lit(" "))


def oui_lookup_build(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Vendor lookup from the registry: tidied names and addresses, country code, active prefixes only."""
    address = tidy_text(F.col("organization_address"))
    country = F.regexp_extract(address, COUNTRY_PATTERN, 1)
    active = active_prefixes(history)
    return (
        registry.join(active, registry["assignment"] == active["oui_prefix"], "left_semi")
        .select(
            F.col("assignment").alias("oui_hex"),
            tidy_text(F.col("organization_name")).alias("manufacturer"),
            F.when(address.isNotNull() & (country != ""), country).alias("country_code"),
            address.alias("address_raw"),
        )
    )


def oui_coverage(registry: DataFrame, history: DataFrame) -> DataFrame:
    """Each active device prefix and whether the registry has an entry for it."""
    active = active_prefixes(history)
    known = registry.select(F.col("assignment").alias("_assignment")).distinct()
    return active.join(known, active["oui_prefix"] == known["_assignment"], "left").select(
        "oui_prefix", F.col("_assignment").isNotNull().alias("in_registry")
    )


def write_lookup_csv(lookup: DataFrame, path: str) -> None:
    """Write a lookup as one headered, quoted CSV, sorted by its first column (a small table)."""
    first = lookup.columns[0]
    (
        lookup.orderBy(first)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("emptyValue", "")
        .csv(path)
    )


def read_lookup_csv(spark, path: str, schema) -> DataFrame:
    """Read a headered, quoted CSV lookup with a declared schema; an empty field is NULL."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .csv(path)
    )


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

def _enrich_ctes() -> str:
    from telelake.operators.staging import STAGING_CTES

    return (
        STAGING_CTES
        + """,
vendors AS (
  SELECT oui_hex, manufacturer, country_code FROM (
    SELECT *, row_number() OVER (PARTITION BY oui_hex ORDER BY manufacturer ASC NULLS LAST,
                                 country_code ASC NULLS LAST) AS rn
    FROM oui_lookup) WHERE rn = 1
),
enriched AS (
  SELECT c.event_id, c.contract_id, c.device_mac, substr(c.device_mac, 1, 6) AS mac_oui, c.app_name,
         c.total_duration_seconds, c.total_duration_minutes, c.batch_date, c.view_year, c.view_month, c.view_day,
         coalesce(s.segment, 'Uncategorized') AS app_segment,
         coalesce(v.manufacturer, 'Unknown Manufacturer') AS device_manufacturer,
         coalesce(v.country_code, 'Unknown') AS device_country
  FROM clean c
  LEFT JOIN app_segments s ON s.apps = c.app_name
  LEFT JOIN vendors v ON v.oui_hex = substr(c.device_mac, 1, 6)
),
active_prefixes AS (
  SELECT DISTINCT substr(device_mac, 1, 6) AS oui_prefix FROM history
  WHERE regexp_full_match(device_mac, '[0-9A-F]{12}')
)"""
    )


ENRICH_CTES = _enrich_ctes()
ENRICHED_LOGS_SQL = "WITH " + ENRICH_CTES + "\nSELECT * FROM enriched"
OUI_COVERAGE_SQL = (
    "WITH "
    + ENRICH_CTES
    + """
SELECT oui_prefix, EXISTS (SELECT 1 FROM oui_registry r WHERE r.assignment = a.oui_prefix) AS in_registry
FROM active_prefixes a"""
)
