"""Bronze to silver: tag rule violations, normalise MACs, deduplicate and flag device sharing.

Every operator keys on ``batch_date`` as well as its own key, so one job over many days gives
exactly the union of single-day runs: no duplicate check, device count or flag spans dates.
Rows breaking rules are kept and tagged, never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.schemas import SILVER_COLUMNS

#: Parts into which each day's contracts are dealt when their devices are counted: at most so many tasks write files of one day.
DAY_SLICES = 32


def flatten_events(day_lines: DataFrame) -> DataFrame:
    """Lift the payload to named columns; duration becomes whole seconds (NULL when not a number).

    A corrupt line has every field NULL except ``batch_date``.
    """
    return day_lines.select(
        "batch_date",
        F.col("_id").alias("event_id"),
        F.col("_source.Contract").alias("contract_id"),
        F.col("_source.Mac").alias("device_mac_raw"),
        R.duration_seconds(F.col("_source.TotalDuration")).alias("total_duration_seconds"),
        F.col("_source.AppName").alias("app_name"),
    )


def violation_reasons(df: DataFrame) -> "F.Column":
    """The ordered, comma-joined list of violated rules; '' when none fires."""
    contract = F.col("contract_id")
    mac = F.col("device_mac_raw")
    duration = F.col("total_duration_seconds")
    checks = [
        (F.col("event_id").isNull(), R.LABEL_MISSING_EVENT_ID),
        (R.blank(contract), R.LABEL_MISSING_CONTRACT),
        (R.blank(mac), R.LABEL_MISSING_MAC),
        (duration.isNull() | (duration <= 0) | (duration > R.MAX_DURATION_SECONDS), R.LABEL_INVALID_DURATION),
        (F.coalesce(F.col("app_name") == R.TEST_APP, F.lit(False)), R.LABEL_TEST_APP),
        (~R.blank(contract) & ~R.is_valid_contract(contract), R.LABEL_INVALID_CONTRACT),
        (~R.blank(mac) & ~R.is_valid_mac(mac), R.LABEL_INVALID_MAC),
    ]
    return F.concat_ws(R.REASON_SEPARATOR, *[F.when(cond, F.lit(label)) for cond, label in checks])


def tag_violations(events: DataFrame) -> DataFrame:
    """Add ``fraud_reasons`` to flattened events, dropping nothing."""
    return events.withColumn("fraud_reasons", violation_reasons(events))


def normalize_mac(tagged: DataFrame) -> DataFrame:
    """Add ``device_mac``: accepted MAC forms as 12 upper-case hex digits, anything else unchanged."""
    return tagged.withColumn("device_mac", R.normalize_mac(F.col("device_mac_raw")))


DEDUP_ORDER = ["contract_id", "device_mac", "total_duration_seconds", "app_name", "fraud_reasons"]


def first_per_event(events: DataFrame, order: list[str]) -> DataFrame:
    """The first row of each (batch_date, event_id) by the columns of ``order``, ascending with NULLs last.

    Rows are dealt out before they are sorted. Left to itself, Spark also sorts them before the shuffle to drop repeats early,
    which are few, and large input files then spill to disk.
    """
    w = Window.partitionBy("batch_date", "event_id").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    dealt = events.repartition("batch_date", "event_id")
    return dealt.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_events(normalized: DataFrame) -> DataFrame:
    """Keep one row per (batch_date, event_id); all NULL ids of a date form one group.

    The survivor is the first row by contract, device, duration and app (ascending, NULLs last,
    text by code point).
    """
    return (
        first_per_event(normalized, DEDUP_ORDER)
        .select(
            "batch_date",
            "event_id",
            "contract_id",
            "device_mac",
            "total_duration_seconds",
            "app_name",
            "fraud_reasons",
        )
    )


def devices_per_contract(deduped: DataFrame) -> DataFrame:
    """Distinct non-NULL devices per well-formed contract per day (0 when all its MACs are NULL).

    The distinct count is planned as two aggregations, the first keyed by the device too, with
    map-side combining, so a contract with a third of all rows never lands in one task whole.
    """
    return (
        deduped.filter(R.is_valid_contract(F.col("contract_id")))
        .groupBy("batch_date", "contract_id")
        .agg(F.count_distinct("device_mac").alias("device_count"))
    )


def flag_device_sharing(deduped: DataFrame, threshold: int = R.DEFAULT_DEVICE_THRESHOLD) -> DataFrame:
    """Flag each event by its contract's devices that day (see ``devices_per_contract``) and finish the silver columns.

    Exactly 1 device is 'normal', 0 or 2..threshold 'multi_device', more (or no count at all,
    for blank and malformed contracts) 'fraud_suspect', which also adds 'Too many devices'.

    Rows are shuffled once, by day and slice of its contracts. That is enough to count the devices beside the rows, and it
    leaves few tasks with rows of one day, so that a table by day can be written as it comes. Malformed contracts need no
    count: their rows, which may be many, are dealt by event.
    """
    valid = R.is_valid_contract(F.col("contract_id"))
    dealt_by = F.when(valid, F.col("contract_id")).otherwise(F.col("event_id"))
    rows = deduped.withColumn("_slice", F.pmod(F.xxhash64(dealt_by), F.lit(DAY_SLICES))).repartition("batch_date", "_slice")
    contract_day = Window.partitionBy("batch_date", "_slice", "contract_id")
    # Devices are numbered in order with NULL last, so the last number of a device that isn't NULL is their count.
    number = F.when(F.col("device_mac").isNotNull(), F.dense_rank().over(contract_day.orderBy(F.col("device_mac").asc_nulls_last())))
    numbered = rows.withColumn("_device", number)
    n = F.when(valid, F.coalesce(F.max("_device").over(contract_day), F.lit(0)))
    flag = (
        F.when(F.col("_devices") == 1, F.lit(R.FLAG_NORMAL))
        .when(F.col("_devices") <= threshold, F.lit(R.FLAG_MULTI))
        .otherwise(F.lit(R.FLAG_SUSPECT))
    )
    flagged = numbered.withColumn("_devices", n).withColumn("device_flag", flag)
    reasons = F.when(
        F.col("device_flag") == R.FLAG_SUSPECT,
        F.concat_ws(
            R.REASON_SEPARATOR,
            F.when(F.col("fraud_reasons") != "", F.col("fraud_reasons")),
            F.lit(R.LABEL_TOO_MANY_DEVICES),
        ),
    ).otherwise(F.col("fraud_reasons"))
    return (
        flagged.withColumn("fraud_reasons", reasons)
        .withColumn("is_fraudulent", F.col("fraud_reasons") != "")
        .withColumn("event_date", F.to_date("batch_date", "yyyyMMdd"))
        .select(*SILVER_COLUMNS)
    )


def bronze_to_silver(day_lines: DataFrame, threshold: int = R.DEFAULT_DEVICE_THRESHOLD) -> DataFrame:
    """Day lines to silver rows: flatten, normalise, deduplicate, tag, count devices and flag sharing.

    The tags depend only on the event id's nullness, contract, MAC, duration and app, which are
    equal across rows tied in the dedup order. A normalised MAC is blank or valid exactly if its raw
    MAC is, so it takes the raw one's place and only one of them is shuffled. Tagging after the dedup
    shuffle evaluates the rules once per surviving event, spread over all shuffle partitions.
    """
    events = day_lines.transform(flatten_events).transform(normalize_mac).drop("device_mac_raw")
    survivors = first_per_event(events, DEDUP_ORDER[:-1]).withColumn("device_mac_raw", F.col("device_mac"))
    deduped = survivors.transform(tag_violations).select(
        "batch_date", "event_id", "contract_id", "device_mac", "total_duration_seconds", "app_name", "fraud_reasons"
    )
    return flag_device_sharing(deduped, threshold)


def quality_summary(silver: DataFrame) -> DataFrame:
    """Per batch_date: total, valid and fraudulent rows, rows per device flag, and the event date range.

    One aggregation; a NULL flag counts as normal.
    """
    flag = F.coalesce(F.col("device_flag"), F.lit(R.FLAG_NORMAL))
    return silver.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(~F.col("is_fraudulent")).alias("valid_records"),
        F.count_if(F.col("is_fraudulent")).alias("fraudulent_records"),
        F.count_if(flag == R.FLAG_SUSPECT).alias("fraud_suspect_records"),
        F.count_if(flag == R.FLAG_MULTI).alias("multi_device_records"),
        F.count_if(flag == R.FLAG_NORMAL).alias("normal_records"),
        F.min("event_date").alias("min_event_date"),
        F.max("event_date").alias("max_event_date"),
    )


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------
# The same silver rules stated as SQL over a ``viewing_log`` view, used by the tests to check
# the Spark operators. Each constant is a list of CTEs that later queries extend.

DAY_LINES_CTES = r"""
export_files AS (
  SELECT DISTINCT source_file,
         split_part(source_file, '/', 1) AS zone,
         CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]{8}'), '%Y%m%d') AS DATE) AS file_date
  FROM viewing_log
),
dated_files AS (
  SELECT * FROM export_files WHERE file_date IS NOT NULL AND zone IN ('landing', 'bronze')
),
date_zones AS (
  SELECT file_date, max(CASE WHEN zone = 'landing' THEN 1 ELSE 0 END) AS has_landing
  FROM dated_files GROUP BY file_date
),
chosen_files AS (
  SELECT f.source_file, f.zone AS origin, f.file_date
  FROM dated_files f JOIN date_zones z USING (file_date)
  WHERE f.zone = CASE WHEN z.has_landing = 1 THEN 'landing' ELSE 'bronze' END
),
day_lines AS (
  SELECT strftime(c.file_date, '%Y%m%d') AS batch_date, c.origin,
         v._index, v._type, v._id, v._score, v._source, v._corrupt_record
  FROM viewing_log v JOIN chosen_files c USING (source_file)
)"""

SILVER_CTES = DAY_LINES_CTES + r""",
flat_events AS (
  SELECT batch_date, _id AS event_id, _source.Contract AS contract_id, _source.Mac AS device_mac_raw,
         CASE WHEN regexp_full_match(_source.TotalDuration, '-?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(regexp_extract(_source.TotalDuration, '^-?[0-9]+') AS BIGINT) END AS total_duration_seconds,
         _source.AppName AS app_name
  FROM day_lines
),
tagged AS (
  SELECT *, concat_ws(', ',
    CASE WHEN event_id IS NULL THEN 'Missing event_id' END,
    CASE WHEN contract_id IS NULL OR trim(contract_id, ' ') = '' THEN 'Missing contract_id' END,
    CASE WHEN device_mac_raw IS NULL OR trim(device_mac_raw, ' ') = '' THEN 'Missing device_mac' END,
    CASE WHEN total_duration_seconds IS NULL OR total_duration_seconds <= 0 OR total_duration_seconds > 86400
         THEN 'Invalid total_duration_seconds' END,
    CASE WHEN app_name = 'BHD' THEN 'Test app BHD' END,
    CASE WHEN NOT (contract_id IS NULL OR trim(contract_id, ' ') = '')
              AND NOT regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+') THEN 'Invalid contract_id format' END,
    CASE WHEN NOT (device_mac_raw IS NULL OR trim(device_mac_raw, ' ') = '')
              AND NOT regexp_full_match(device_mac_raw, '[0-9A-Fa-f]{12}|([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')
         THEN 'Invalid MAC format' END
  ) AS fraud_reasons
  FROM flat_events
),
normalized AS (
  SELECT *, CASE WHEN regexp_full_match(device_mac_raw, '[0-9A-Fa-f]{12}|([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')
                 THEN upper(replace(device_mac_raw, ':', '')) ELSE device_mac_raw END AS device_mac
  FROM tagged
),
deduped AS (
  SELECT batch_date, event_id, contract_id, device_mac, total_duration_seconds, app_name, fraud_reasons
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY batch_date, event_id
      ORDER BY contract_id ASC NULLS LAST, device_mac ASC NULLS LAST, total_duration_seconds ASC NULLS LAST,
               app_name ASC NULLS LAST, fraud_reasons ASC NULLS LAST) AS rn
    FROM normalized
  ) WHERE rn = 1
),
device_counts AS (
  SELECT batch_date, contract_id, count(DISTINCT device_mac) AS device_count
  FROM deduped WHERE regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+')
  GROUP BY batch_date, contract_id
),
flagged AS (
  SELECT d.*, CASE WHEN c.device_count = 1 THEN 'normal'
                   WHEN c.device_count <= 10 THEN 'multi_device'
                   ELSE 'fraud_suspect' END AS device_flag
  FROM deduped d LEFT JOIN device_counts c USING (batch_date, contract_id)
),
history AS (
  SELECT event_id, contract_id, total_duration_seconds, app_name, batch_date,
         CAST(strptime(batch_date, '%Y%m%d') AS DATE) AS event_date,
         reasons AS fraud_reasons, device_mac, device_flag, reasons <> '' AS is_fraudulent
  FROM (
    SELECT *, CASE WHEN device_flag = 'fraud_suspect'
                   THEN concat_ws(', ', nullif(fraud_reasons, ''), 'Too many devices')
                   ELSE fraud_reasons END AS reasons
    FROM flagged
  )
)"""

TAG_VIOLATIONS_SQL = (
    "WITH "
    + SILVER_CTES
    + """
SELECT batch_date, event_id, contract_id, device_mac_raw, total_duration_seconds, app_name, fraud_reasons FROM tagged"""
)
NORMALIZE_MAC_SQL = "WITH " + SILVER_CTES + "\nSELECT batch_date, event_id, device_mac_raw, device_mac FROM normalized"
DEDUP_EVENTS_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM deduped"
DEVICES_PER_CONTRACT_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM device_counts"
FLAG_DEVICE_SHARING_SQL = "WITH " + SILVER_CTES + "\nSELECT * FROM history"
SILVER_QUALITY_SUMMARY_SQL = (
    "WITH "
    + SILVER_CTES
    + """
SELECT batch_date, count(*) AS total_records,
       count(*) FILTER (WHERE NOT is_fraudulent) AS valid_records,
       count(*) FILTER (WHERE is_fraudulent) AS fraudulent_records,
       count(*) FILTER (WHERE coalesce(device_flag, 'normal') = 'fraud_suspect') AS fraud_suspect_records,
       count(*) FILTER (WHERE coalesce(device_flag, 'normal') = 'multi_device') AS multi_device_records,
       count(*) FILTER (WHERE coalesce(device_flag, 'normal') = 'normal') AS normal_records,
       min(event_date) AS min_event_date, max(event_date) AS max_event_date
FROM history GROUP BY batch_date"""
)
