"""Data tests over the history table, the clean rows, the fact table and the dimensions.

Row-level tests return their failing rows; ``quality_suite`` counts failures for all 25 declared
tests and gives each a status. NULL fails only not-null tests. Uniqueness on the history table is
a warning; every other test is an error, and errors stop publishing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.session import checked_broadcast, stored

ACCEPTED_APPS = ["CHANNEL", "VOD", "CHILD", "KPLUS", "RELAX", "SPORT", "FIMS", "APP"]
DIMENSION_KEYS = {
    "contract_key": ("contract_dimension", "contract_key"),
    "app_key": ("app_dimension", "app_key"),
    "device_key": ("device_dimension", "device_key"),
    "date_key": ("date_dimension", "date_key"),
}


def clean_not_null_failures(clean: DataFrame, columns=("event_id", "total_duration_seconds", "app_name")) -> DataFrame:
    """One row per clean row and per listed column that is NULL in it (an empty string is not NULL)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    present = F.filter(names, lambda x: x.isNotNull())
    return clean.select("batch_date", "event_id", F.explode(present).alias("column_name"))


def duplicate_event_ids(history: DataFrame) -> DataFrame:
    """Non-NULL event ids held by more than one history row, with their row and date counts."""
    return (
        history.filter(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("batch_date").alias("date_count"))
        .filter(F.col("row_count") > 1)
    )


def duration_range_failures(clean: DataFrame, lo: int = 0, hi: int = R.MAX_DURATION_SECONDS) -> DataFrame:
    """Clean rows whose duration lies outside [lo, hi]; NULL passes."""
    d = F.col("total_duration_seconds")
    return clean.filter((d < lo) | (d > hi)).select("batch_date", "event_id", "total_duration_seconds")


def unaccepted_app_names(clean: DataFrame, accepted=ACCEPTED_APPS) -> DataFrame:
    """Distinct non-NULL app names outside the accepted list, with their clean row counts."""
    a = F.col("app_name")
    return clean.filter(a.isNotNull() & ~a.isin(list(accepted))).groupBy("app_name").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def fact_orphan_keys(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose non-NULL dimension key has no row in its dimension, one row per failing key.

    Each distinct key is looked up once. The fact rows are only shuffled if so many keys fail that these can't be broadcast;
    looked up row by row, all rows of an app or a day would meet in one task.
    """
    parts = []
    for key, (dim_name, dim_key) in DIMENSION_KEYS.items():
        used = fact.select(key).filter(F.col(key).isNotNull()).distinct()
        missing = stored(used.join(dims[dim_name].select(F.col(dim_key).alias(key)), key, "left_anti"), "missing-keys")
        orphans = fact.join(checked_broadcast(missing), key, "left_semi")
        parts.append(
            orphans.select(
                "fact_view_key",
                "date_key",
                F.lit(key).alias("key_column"),
                F.col(key).cast("string").alias("key_value"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _result(name: str, table: str, column: str, severity: str, failures: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("failures") == 0, F.lit("pass"))
        .otherwise(F.lit("warn") if severity == "warn" else F.lit("fail"))
    )
    return failures.select(
        F.lit(name).alias("check_name"),
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(severity).alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
    ).withColumn("status", status)


def _not_null_results(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """One aggregation for all not-null tests of a table, turned into a row for each."""
    counts = df.agg(F.array(*[F.struct(F.lit(c).alias("column"), F.count_if(F.col(c).isNull()).alias("failures")) for c in columns]).alias("tests"))
    rows = counts.select(F.inline("tests"))
    return rows.select(
        F.concat(F.lit(f"not_null_{table}_"), "column").alias("check_name"),
        F.lit(table).alias("table_name"),
        F.col("column").alias("column_name"),
        F.lit("error").alias("severity"),
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def _unique_failures(df: DataFrame, column: str) -> DataFrame:
    """How many non-NULL values occur more than once.

    Only a value whose hash repeats can repeat itself. So hashes are counted first, which are shorter to shuffle, and values are
    only compared where a hash repeats.
    """
    values = df.filter(F.col(column).isNotNull()).select(column, F.xxhash64(column).alias("_hash"))
    repeated = stored(values.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash"), "repeated-hashes")
    dupes = values.join(checked_broadcast(repeated), "_hash", "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return dupes.agg(F.count_if(F.col("_n") > 1).alias("failures"))


def quality_suite(
    history: DataFrame,
    clean: DataFrame,
    fact: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """Failure count, severity and status for every declared data test (check_name = kind_table_column)."""
    results = []
    # Not-null tests: one fused aggregation per table.
    not_null = {
        "clean_logs": (clean, ["event_id", "total_duration_seconds", "app_name"]),
        "fact_views": (fact, ["fact_view_key", "contract_key", "app_key", "device_key", "date_key"]),
        "date_dimension": (dims["date_dimension"], ["date_key"]),
        "app_dimension": (dims["app_dimension"], ["app_key"]),
        "contract_dimension": (dims["contract_dimension"], ["contract_key"]),
        "device_dimension": (dims["device_dimension"], ["device_key"]),
    }
    for table, (df, cols) in not_null.items():
        results.append(_not_null_results(table, df, cols))
    unique = [
        ("history", history, "event_id", "warn"),
        ("clean_logs", clean, "event_id", "error"),
        ("fact_views", fact, "fact_view_key", "error"),
        ("date_dimension", dims["date_dimension"], "date_key", "error"),
        ("app_dimension", dims["app_dimension"], "app_key", "error"),
        ("contract_dimension", dims["contract_dimension"], "contract_key", "error"),
        ("device_dimension", dims["device_dimension"], "device_key", "error"),
    ]
    for table, df, c, severity in unique:
        results.append(_result(f"unique_{table}_{c}", table, c, severity, _unique_failures(df, c)))
    orphans = fact_orphan_keys(fact, dims).groupBy("key_column").agg(F.count(F.lit(1)).alias("n"))
    for key in DIMENSION_KEYS:
        failures = orphans.filter(F.col("key_column") == key).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
        results.append(_result(f"relationships_fact_views_{key}", "fact_views", key, "error", failures))
    results.append(
        _result(
            "accepted_range_clean_logs_total_duration_seconds",
            "clean_logs",
            "total_duration_seconds",
            "error",
            duration_range_failures(clean).agg(F.count(F.lit(1)).alias("failures")),
        )
    )
    results.append(
        _result(
            "accepted_values_clean_logs_app_name",
            "clean_logs",
            "app_name",
            "error",
            unaccepted_app_names(clean).agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("failures")),
        )
    )
    return reduce(DataFrame.unionByName, results)


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

def _checks_sql():
    from telelake.operators.star import STAR_CTES

    w = "WITH " + STAR_CTES
    not_null = (
        w
        + """
SELECT batch_date, event_id, 'event_id' AS column_name FROM clean WHERE event_id IS NULL
UNION ALL SELECT batch_date, event_id, 'total_duration_seconds' FROM clean WHERE total_duration_seconds IS NULL
UNION ALL SELECT batch_date, event_id, 'app_name' FROM clean WHERE app_name IS NULL"""
    )
    dupes = (
        w
        + """
SELECT event_id, count(*) AS row_count, count(DISTINCT batch_date) AS date_count
FROM history WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1"""
    )
    ranges = (
        w
        + """
SELECT batch_date, event_id, total_duration_seconds FROM clean
WHERE total_duration_seconds < 0 OR total_duration_seconds > 86400"""
    )
    accepted = ", ".join(f"'{a}'" for a in ACCEPTED_APPS)
    values = (
        w
        + f"""
SELECT app_name, count(*) AS row_count FROM clean
WHERE app_name IS NOT NULL AND app_name NOT IN ({accepted}) GROUP BY app_name"""
    )
    dims = {"contract_key": "contract_dim", "app_key": "app_dim", "device_key": "device_dim", "date_key": "date_dim"}
    orphans = (
        w
        + "\n"
        + "\nUNION ALL ".join(
            f"SELECT fact_view_key, date_key, '{k}' AS key_column, CAST({k} AS VARCHAR) AS key_value FROM fact f "
            f"WHERE {k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})"
            for k, d in dims.items()
        )
    )
    return not_null, dupes, ranges, values, orphans


(
    CLEAN_NOT_NULL_FAILURES_SQL,
    DUPLICATE_EVENT_IDS_SQL,
    DURATION_RANGE_FAILURES_SQL,
    UNACCEPTED_APP_NAMES_SQL,
    FACT_ORPHAN_KEYS_SQL,
) = _checks_sql()
