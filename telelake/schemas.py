"""Declared schemas and column orders. Every read uses a declared schema; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Payload of one export line.
PAYLOAD_SCHEMA = StructType(
    [
        StructField("Contract", StringType()),
        StructField("Mac", StringType()),
        StructField("TotalDuration", StringType()),
        StructField("AppName", StringType()),
    ]
)

# One JSON export line. Duration is read as text so that '7' and '1.5' are not lost.
RAW_LINE_SCHEMA = StructType(
    [
        StructField("_index", StringType()),
        StructField("_type", StringType()),
        StructField("_id", StringType()),
        StructField("_score", DoubleType()),
        StructField("_source", PAYLOAD_SCHEMA),
        StructField("_corrupt_record", StringType()),
    ]
)

# The viewing log as a table: each export line with the file it came from.
VIEWING_LOG_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("file_modified", TimestampType()),
        *RAW_LINE_SCHEMA.fields,
    ]
)

RAW_COLUMNS = [f.name for f in RAW_LINE_SCHEMA.fields]

# Silver columns, in the order the history table stores them.
SILVER_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("contract_id", StringType()),
        StructField("total_duration_seconds", LongType()),
        StructField("app_name", StringType()),
        StructField("batch_date", StringType()),
        StructField("event_date", DateType()),
        StructField("fraud_reasons", StringType()),
        StructField("device_mac", StringType()),
        StructField("device_flag", StringType()),
        StructField("is_fraudulent", BooleanType()),
    ]
)
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# The daily mart of views by app.
DAILY_APP_VIEWS_SCHEMA = StructType(
    [
        StructField("pk", StringType()),
        StructField("batch_date", StringType()),
        StructField("app_name", StringType()),
        StructField("total_sessions", LongType()),
        StructField("unique_contracts", LongType()),
        StructField("unique_devices", LongType()),
        StructField("total_seconds", LongType()),
        StructField("total_hours", DoubleType()),
        StructField("avg_minutes_per_session", DoubleType()),
    ]
)

APP_SEGMENTS_SCHEMA = StructType([StructField("apps", StringType()), StructField("segment", StringType())])
OUI_LOOKUP_SCHEMA = StructType(
    [
        StructField("oui_hex", StringType()),
        StructField("manufacturer", StringType()),
        StructField("country_code", StringType()),
        StructField("address_raw", StringType()),
    ]
)
OUI_REGISTRY_SCHEMA = StructType(
    [
        StructField("assignment", StringType()),
        StructField("registry", StringType()),
        StructField("organization_name", StringType()),
        StructField("organization_address", StringType()),
    ]
)
CONTRACT_REGIONS_SCHEMA = StructType([StructField("prefix", StringType()), StructField("region", StringType())])

TABLE_SCHEMAS = {
    "viewing_log": VIEWING_LOG_SCHEMA,
    "app_segments": APP_SEGMENTS_SCHEMA,
    "oui_lookup": OUI_LOOKUP_SCHEMA,
    "oui_registry": OUI_REGISTRY_SCHEMA,
    "contract_regions": CONTRACT_REGIONS_SCHEMA,
}
