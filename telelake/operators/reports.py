"""Viewing analyses and reports: volumes, shares, violations, sharing suspects, engagement and drift.

Reports aggregate first and only then apply windows, so every window runs over a small
aggregate (days, apps, prefixes) rather than over events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.functions.frames import attach_scalars, global_rank
from telelake.operators.enrich import UNCATEGORIZED, unique_vendor_lookup
from telelake.session import checked_broadcast


def _share(part: F.Column, whole: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


# ---- reports on the raw export -----------------------------------------------------------------


def daily_volume_summary(flat: DataFrame) -> DataFrame:
    """Date range, mean rows per day, and the lowest and highest days (earliest date on ties)."""
    per_day = flat.filter(F.col("date").isNotNull()).groupBy("date").agg(F.count(F.lit(1)).alias("n"))
    row = per_day.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("day_count"),
        F.avg("n").alias("avg_rows"),
        F.min(F.struct("n", "date")).alias("lo"),
        F.min(F.struct((-F.col("n")).alias("neg"), "date")).alias("hi"),
    )
    return row.select(
        "first_date",
        "last_date",
        "day_count",
        "avg_rows",
        F.col("lo.n").alias("min_rows"),
        F.col("lo.date").alias("min_date"),
        (-F.col("hi.neg")).alias("max_rows"),
        F.col("hi.date").alias("max_date"),
    )


def region_share(profiled: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows and share of all rows per two-letter contract prefix ('' when not two capitals), with region."""
    c = F.col("Contract")
    prefix = F.when(R.matches(c, r"^[A-Z]{2}"), F.substring(c, 1, 2)).otherwise(F.lit(""))
    counts = profiled.groupBy(prefix.alias("prefix")).agg(F.count(F.lit(1)).alias("row_count"))
    lookup = checked_broadcast(regions.select(F.col("prefix").alias("_p"), F.col("region")))
    joined = counts.join(lookup, counts["prefix"] == lookup["_p"], "left")
    total = F.sum("row_count").over(Window.partitionBy())
    return joined.select("prefix", "region", "row_count", _share(F.col("row_count"), total).alias("share"))


def app_segment_share(profiled: DataFrame, segments: DataFrame) -> DataFrame:
    """Rows and share per app, subtotals per business segment, and a grand total (one rollup)."""
    lookup = checked_broadcast(segments.select(F.col("apps").alias("_apps"), F.col("segment").alias("_segment")))
    tagged = profiled.join(lookup, profiled["AppName"] == lookup["_apps"], "left").select(
        F.coalesce("_segment", F.lit(UNCATEGORIZED)).alias("app_segment"), F.col("AppName").alias("app_name")
    )
    rolled = tagged.rollup("app_segment", "app_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, F.lit("app")).when(F.col("_g") == 1, F.lit("segment")).otherwise(F.lit("total"))
    total = F.max(F.when(F.col("_g") == 3, F.col("row_count"))).over(Window.partitionBy())
    return rolled.select(
        level.alias("level"), "app_segment", "app_name", "row_count", _share(F.col("row_count"), total).alias("share")
    )


def retention_funnel(flat: DataFrame) -> DataFrame:
    """Rows left after each cumulative cleaning filter, and their share of all lines."""
    from telelake.operators.profile import _all_present

    trimmed_app = R.space_trim(F.col("AppName"))
    trimmed_contract = R.space_trim(F.col("Contract"))
    v = R.duration_value(F.col("TotalDuration"))
    s1 = _all_present()
    s2 = s1 & (v > 0) & (v <= R.MAX_DURATION_SECONDS)
    s3 = s2 & (trimmed_app != R.TEST_APP)
    s4 = s3 & R.is_valid_contract(trimmed_contract)
    steps = [("all", F.lit(True)), ("no_missing", s1), ("valid_duration", s2), ("not_test_app", s3), ("valid_contract", s4)]
    row = flat.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"s{i}") for i, (_, cond) in enumerate(steps)])
    entries = [
        F.struct(F.lit(i).cast("int").alias("step"), F.lit(name).alias("filter"), F.col(f"s{i}").alias("rows_left"))
        for i, (name, _) in enumerate(steps)
    ]
    return row.select(F.explode(F.array(*entries)).alias("e"), F.col("s0")).select(
        "e.step", "e.filter", "e.rows_left", _share(F.col("e.rows_left"), F.col("s0")).alias("retention")
    )


# ---- reports on the history table --------------------------------------------------------------


def violation_breakdown(history: DataFrame) -> DataFrame:
    """Rows and share per violation label; how many 'Too many devices' rows have a junk contract."""
    reasons = F.col("fraud_reasons")
    labels = history.filter(reasons != "").select(
        F.explode(F.split(reasons, R.REASON_SEPARATOR)).alias("label"),
        R.is_valid_contract(F.col("contract_id")).alias("_valid"),
    )
    per_label = labels.groupBy("label").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if((F.col("label") == R.LABEL_TOO_MANY_DEVICES) & ~F.col("_valid")).alias("junk_contract_rows"),
    )
    total = history.agg(F.count(F.lit(1)).alias("_total"))
    return attach_scalars(per_label, total).select(
        "label", "row_count", _share(F.col("row_count"), F.col("_total")).alias("share"), "junk_contract_rows"
    )


def suspect_contracts(history: DataFrame, threshold: int = R.DEFAULT_DEVICE_THRESHOLD) -> DataFrame:
    """Contracts with more distinct devices over the period than the threshold, ranked, junk ids apart."""
    per = (
        history.filter(F.col("contract_id").isNotNull())
        .groupBy("contract_id")
        .agg(F.count_distinct("device_mac").alias("device_count"))
        .filter(F.col("device_count") > threshold)
        .withColumn(
            "category",
            F.when(R.is_valid_contract(F.col("contract_id")), F.lit("fraud_suspect")).otherwise(F.lit("junk_id")),
        )
    )
    ranked = global_rank(per, [F.col("device_count").desc(), F.col("contract_id").asc()])
    return ranked.select("contract_id", "device_count", "category", "rank")


def period_sharing_suspects(history: DataFrame, threshold: int = R.DEFAULT_DEVICE_THRESHOLD) -> DataFrame:
    """Well-formed contracts whose distinct devices over the whole period reach the threshold."""
    return (
        history.filter(R.is_valid_contract(F.col("contract_id")))
        .groupBy("contract_id")
        .agg(F.count_distinct("device_mac").alias("device_count"), F.count_distinct("batch_date").alias("days_active"))
        .filter(F.col("device_count") >= threshold)
    )


def percentile_device_threshold(counts: DataFrame, percentiles=(0.99, 0.999)) -> DataFrame:
    """Nearest-rank percentiles of devices per contract-day, and how many contract-days lie above.

    The distribution is reduced to one row per distinct device count before any window, so the
    cumulative sum runs over a few hundred rows whatever the data size.
    """
    freq = counts.groupBy("device_count").agg(F.count(F.lit(1)).alias("_f"))
    cum = freq.select(
        "device_count",
        "_f",
        F.sum("_f").over(Window.orderBy("device_count").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_f").over(Window.partitionBy()).alias("_total"),
    )
    rows = []
    for p in percentiles:
        need = F.lit(str(p)).cast("decimal(12,9)") * F.col("_total")
        first = cum.filter(F.col("_cum") >= need).agg(F.min(F.struct("device_count", "_cum", "_total")).alias("m"))
        rows.append(
            first.select(
                F.lit(p).alias("percentile"),
                F.col("m.device_count").alias("threshold"),
                F.col("m._total").alias("contract_days"),
                (F.col("m._total") - F.col("m._cum")).alias("above"),
            )
        )
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# ---- reports on the clean rows -----------------------------------------------------------------


def duration_drift(clean: DataFrame, drop: float = 0.15) -> DataFrame:
    """Days whose mean duration is more than ``drop`` below the mean of the prior 7 calendar days' means."""
    daily = clean.groupBy("batch_date").agg(F.avg("total_duration_seconds").alias("avg_duration_seconds"))
    dayno = F.datediff(F.to_date("batch_date", "yyyyMMdd"), F.lit("1970-01-01"))
    w = Window.orderBy("_day").rangeBetween(-7, -1)
    with_base = daily.withColumn("_day", dayno).withColumn("baseline_seconds", F.avg("avg_duration_seconds").over(w))
    return with_base.select(
        "batch_date",
        "avg_duration_seconds",
        "baseline_seconds",
        F.coalesce(
            F.col("avg_duration_seconds") < F.lit(1 - drop) * F.col("baseline_seconds"), F.lit(False)
        ).alias("is_drift"),
    )


def capped_sessions(clean: DataFrame) -> DataFrame:
    """Per day: sessions, sessions at exactly the 86,400-second cap, and their share."""
    return clean.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("total_duration_seconds") == R.MAX_DURATION_SECONDS).alias("capped_sessions"),
    ).withColumn("capped_share", _share(F.col("capped_sessions"), F.col("sessions")))


def daily_active_subscribers(clean: DataFrame) -> DataFrame:
    """Per day: distinct active contracts and devices, and sessions."""
    return clean.groupBy("batch_date").agg(
        F.count_distinct("contract_id").alias("active_contracts"),
        F.count_distinct("device_mac").alias("active_devices"),
        F.count(F.lit(1)).alias("sessions"),
    )


def approx_daily_active_subscribers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: HyperLogLog++ estimates of active contracts and devices (relative error ``rsd``).

    Sketches merge across partitions, so estimates do not depend on partitioning, and memory per
    group is fixed however many subscribers a day has.
    """
    return clean.groupBy("batch_date").agg(
        F.approx_count_distinct("contract_id", rsd).alias("active_contracts"),
        F.approx_count_distinct("device_mac", rsd).alias("active_devices"),
        F.count(F.lit(1)).alias("sessions"),
    )


def contract_daily_usage(clean: DataFrame) -> DataFrame:
    """Per subscriber and day: sessions, watch time, and distinct apps and devices used."""
    agg = clean.groupBy("batch_date", "contract_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("total_duration_seconds").alias("total_seconds"),
        F.count_distinct("app_name").alias("apps_used"),
        F.count_distinct("device_mac").alias("devices_used"),
    )
    return agg.select(
        "batch_date",
        "contract_id",
        "sessions",
        "total_seconds",
        R.round_ratio(F.col("total_seconds"), F.lit(60)).alias("total_minutes"),
        "apps_used",
        "devices_used",
    )


def top_app_by_watch_time(clean: DataFrame) -> DataFrame:
    """Per day, the app with the highest mean minutes per session (ties by app name)."""
    per_app = (
        clean.filter(F.col("app_name").isNotNull())
        .groupBy("batch_date", "app_name")
        .agg(
            (F.avg("total_duration_seconds") / F.lit(60.0)).alias("avg_minutes"),
            F.count(F.lit(1)).alias("sessions"),
        )
    )
    w = Window.partitionBy("batch_date").orderBy(F.col("avg_minutes").desc(), F.col("app_name").asc())
    return per_app.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def duration_deciles(clean: DataFrame) -> DataFrame:
    """Per day and app: the nine deciles and the median of viewing minutes, linearly interpolated.

    ``percentile`` keeps a frequency map per group (bounded by distinct durations, at most 86,400)
    and merges partial maps across partitions, so it is exact without sorting a group in one task.
    """
    x = F.col("total_duration_seconds") / F.lit(60.0)
    return clean.groupBy("batch_date", "app_name").agg(
        F.percentile(x, DECILES).alias("deciles"),
        F.percentile(x, 0.5).alias("median_minutes"),
    )


# ---- reports on enriched rows ------------------------------------------------------------------


def device_vendor_share(enriched: DataFrame) -> DataFrame:
    """Per day, vendor and country: sessions, devices, watch time and share of the day's sessions."""
    agg = enriched.groupBy("batch_date", "device_manufacturer", "device_country").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("device_mac").alias("devices"),
        F.sum("total_duration_seconds").alias("total_seconds"),
    )
    day_total = F.sum("sessions").over(Window.partitionBy("batch_date"))
    return agg.withColumn("session_share", _share(F.col("sessions"), day_total))


def reconcile_layers(
    history: DataFrame,
    clean: DataFrame,
    enriched: DataFrame,
    fact: DataFrame,
    segments: DataFrame,
    oui: DataFrame,
) -> DataFrame:
    """Per history day: row counts of history, clean, enriched and fact, and lookup misses."""
    seg = checked_broadcast(segments.select(F.col("apps").alias("_apps")).distinct())
    ven = checked_broadcast(unique_vendor_lookup(oui).select(F.col("oui_hex").alias("_oui")))
    marked = (
        enriched.join(seg, enriched["app_name"] == seg["_apps"], "left")
        .join(ven, enriched["mac_oui"] == ven["_oui"], "left")
        .groupBy("batch_date")
        .agg(
            F.count(F.lit(1)).alias("enriched_rows"),
            F.count_if(F.col("_apps").isNull()).alias("app_unmatched_rows"),
            F.count_if(F.col("_oui").isNull()).alias("vendor_unmatched_rows"),
        )
    )
    h = history.groupBy("batch_date").agg(F.count(F.lit(1)).alias("history_rows"))
    c = clean.groupBy("batch_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    f = fact.groupBy(F.col("date_key").cast("string").alias("batch_date")).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = h.join(c, "batch_date", "left").join(marked, "batch_date", "left").join(f, "batch_date", "left")
    zero = F.lit(0).cast("bigint")
    out = joined.select(
        "batch_date",
        "history_rows",
        F.coalesce("clean_rows", zero).alias("clean_rows"),
        F.coalesce("enriched_rows", zero).alias("enriched_rows"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("app_unmatched_rows", zero).alias("app_unmatched_rows"),
        F.coalesce("vendor_unmatched_rows", zero).alias("vendor_unmatched_rows"),
    )
    agree = (F.col("clean_rows") == F.col("enriched_rows")) & (F.col("enriched_rows") == F.col("fact_rows"))
    return out.select(
        "batch_date",
        "history_rows",
        "clean_rows",
        "enriched_rows",
        "fact_rows",
        agree.alias("counts_agree"),
        "app_unmatched_rows",
        "vendor_unmatched_rows",
        _share(F.col("vendor_unmatched_rows"), F.col("enriched_rows")).alias("vendor_unmatched_share"),
    )


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

def _reports_sql() -> dict[str, str]:
    from telelake.operators.profile import FLAT_CTES
    from telelake.operators.staging import round_ratio_sql
    from telelake.operators.star import STAR_CTES

    p = "WITH " + FLAT_CTES
    h = "WITH " + STAR_CTES
    out = {}
    out["daily_volume_summary"] = (
        p
        + """,
per_day AS (SELECT date, count(*) AS n FROM flat WHERE date IS NOT NULL GROUP BY date)
SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS day_count, avg(n) AS avg_rows,
       min(n) AS min_rows, arg_min(date, n * 100000 + (date - DATE '2000-01-01')) AS min_date,
       max(n) AS max_rows, arg_max(date, n * 100000 - (date - DATE '2000-01-01')) AS max_date
FROM per_day"""
    )
    out["region_share"] = (
        p
        + """,
counts AS (SELECT CASE WHEN regexp_matches(Contract, '^[A-Z]{2}') THEN substr(Contract, 1, 2) ELSE '' END AS prefix,
                  count(*) AS row_count FROM profiled GROUP BY 1)
SELECT c.prefix, r.region, c.row_count, CAST(c.row_count AS DOUBLE) / sum(c.row_count) OVER () AS share
FROM counts c LEFT JOIN contract_regions r ON r.prefix = c.prefix"""
    )
    out["app_segment_share"] = (
        p
        + """,
tagged AS (SELECT coalesce(s.segment, 'Uncategorized') AS app_segment, p.AppName AS app_name
           FROM profiled p LEFT JOIN app_segments s ON s.apps = p.AppName),
total AS (SELECT count(*) AS n FROM tagged),
rows_ AS (
  SELECT 'app' AS level, app_segment, app_name, count(*) AS row_count FROM tagged GROUP BY app_segment, app_name
  UNION ALL SELECT 'segment', app_segment, NULL, count(*) FROM tagged GROUP BY app_segment
  UNION ALL SELECT 'total', NULL, NULL, count(*) FROM tagged
)
SELECT level, app_segment, app_name, row_count,
       CASE WHEN (SELECT n FROM total) = 0 THEN 0.0 ELSE CAST(row_count AS DOUBLE) / (SELECT n FROM total) END AS share
FROM rows_"""
    )
    out["retention_funnel"] = (
        p
        + """,
marks AS (
  SELECT NOT (_id IS NULL OR trim(_id, ' ') = '') AND NOT (Contract IS NULL OR trim(Contract, ' ') = '')
           AND NOT (Mac IS NULL OR trim(Mac, ' ') = '') AND NOT (TotalDuration IS NULL OR trim(TotalDuration, ' ') = '')
           AND NOT (AppName IS NULL OR trim(AppName, ' ') = '') AS s1,
         CASE WHEN regexp_full_match(TotalDuration, '-?[0-9]+(\\.[0-9]+)?') THEN CAST(TotalDuration AS DOUBLE) END AS v,
         trim(AppName, ' ') AS app, trim(Contract, ' ') AS contract
  FROM flat
),
steps AS (
  SELECT count(*) AS s0,
         count(*) FILTER (WHERE s1) AS c1,
         count(*) FILTER (WHERE s1 AND v > 0 AND v <= 86400) AS c2,
         count(*) FILTER (WHERE s1 AND v > 0 AND v <= 86400 AND app <> 'BHD') AS c3,
         count(*) FILTER (WHERE s1 AND v > 0 AND v <= 86400 AND app <> 'BHD'
                          AND regexp_full_match(contract, '[A-Z]{2,5}[0-9]+')) AS c4
  FROM marks
)
SELECT step, filter, rows_left, CASE WHEN s0 = 0 THEN 0.0 ELSE CAST(rows_left AS DOUBLE) / s0 END AS retention
FROM steps, (VALUES (0, 'all'), (1, 'no_missing'), (2, 'valid_duration'), (3, 'not_test_app'), (4, 'valid_contract')) t(step, filter),
LATERAL (SELECT CASE step WHEN 0 THEN s0 WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 ELSE c4 END AS rows_left)"""
    ).replace("SELECT step, filter", "SELECT CAST(step AS INTEGER) AS step, filter")
    out["violation_breakdown"] = (
        h
        + """,
labels AS (SELECT unnest(string_split(fraud_reasons, ', ')) AS label, contract_id FROM history WHERE fraud_reasons <> '')
SELECT label, count(*) AS row_count, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM history) AS share,
       count(*) FILTER (WHERE label = 'Too many devices'
                        AND NOT coalesce(regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+'), false)) AS junk_contract_rows
FROM labels GROUP BY label"""
    )
    out["suspect_contracts"] = (
        h
        + """,
per AS (SELECT contract_id, count(DISTINCT device_mac) AS device_count FROM history
        WHERE contract_id IS NOT NULL GROUP BY contract_id HAVING count(DISTINCT device_mac) > 10)
SELECT contract_id, device_count,
       CASE WHEN regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+') THEN 'fraud_suspect' ELSE 'junk_id' END AS category,
       CAST(row_number() OVER (ORDER BY device_count DESC, contract_id ASC) AS INTEGER) AS rank
FROM per"""
    )
    out["period_sharing_suspects"] = (
        h
        + """
SELECT contract_id, count(DISTINCT device_mac) AS device_count, count(DISTINCT batch_date) AS days_active
FROM history WHERE regexp_full_match(contract_id, '[A-Z]{2,5}[0-9]+')
GROUP BY contract_id HAVING count(DISTINCT device_mac) >= 10"""
    )
    out["percentile_device_threshold"] = (
        h
        + """,
freq AS (SELECT device_count, count(*) AS f FROM device_counts GROUP BY device_count),
cum AS (SELECT device_count, sum(f) OVER (ORDER BY device_count) AS c, sum(f) OVER () AS total FROM freq)
SELECT p AS percentile, min(device_count) AS threshold, max(total) AS contract_days,
       CAST(max(total) - min_by(c, device_count) AS BIGINT) AS above
FROM cum, (VALUES (0.99), (0.999)) t(p) WHERE c >= CAST(p AS DECIMAL(12, 9)) * total GROUP BY p"""
    ).replace("SELECT p AS percentile", "SELECT CAST(p AS DOUBLE) AS percentile")
    out["duration_drift"] = (
        h
        + """,
daily AS (SELECT batch_date, avg(total_duration_seconds) AS avg_duration_seconds,
                 CAST(strptime(batch_date, '%Y%m%d') AS DATE) AS d FROM clean GROUP BY batch_date),
based AS (SELECT a.batch_date, a.avg_duration_seconds,
                 (SELECT avg(b.avg_duration_seconds) FROM daily b WHERE b.d BETWEEN a.d - 7 AND a.d - 1) AS baseline_seconds
          FROM daily a)
SELECT batch_date, avg_duration_seconds, baseline_seconds,
       coalesce(avg_duration_seconds < 0.85 * baseline_seconds, false) AS is_drift
FROM based"""
    )
    out["capped_sessions"] = (
        h
        + """
SELECT batch_date, count(*) AS sessions, count(*) FILTER (WHERE total_duration_seconds = 86400) AS capped_sessions,
       CAST(count(*) FILTER (WHERE total_duration_seconds = 86400) AS DOUBLE) / count(*) AS capped_share
FROM clean GROUP BY batch_date"""
    )
    out["daily_active_subscribers"] = (
        h
        + """
SELECT batch_date, count(DISTINCT contract_id) AS active_contracts, count(DISTINCT device_mac) AS active_devices,
       count(*) AS sessions
FROM clean GROUP BY batch_date"""
    )
    out["contract_daily_usage"] = (
        h
        + f""",
per AS (SELECT batch_date, contract_id, count(*) AS sessions, CAST(sum(total_duration_seconds) AS BIGINT) AS total_seconds,
               count(DISTINCT app_name) AS apps_used, count(DISTINCT device_mac) AS devices_used
        FROM clean GROUP BY batch_date, contract_id)
SELECT batch_date, contract_id, sessions, total_seconds, {round_ratio_sql('total_seconds', '60')} AS total_minutes,
       apps_used, devices_used
FROM per"""
    )
    out["top_app_by_watch_time"] = (
        h
        + """,
per AS (SELECT batch_date, app_name, avg(total_duration_seconds) / 60.0 AS avg_minutes, count(*) AS sessions
        FROM clean WHERE app_name IS NOT NULL GROUP BY batch_date, app_name)
SELECT batch_date, app_name, avg_minutes, sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_date ORDER BY avg_minutes DESC, app_name ASC) AS r FROM per)
WHERE r = 1"""
    )
    out["duration_deciles"] = (
        h
        + """
SELECT batch_date, app_name,
       quantile_cont(total_duration_seconds / 60.0, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS deciles,
       quantile_cont(total_duration_seconds / 60.0, 0.5) AS median_minutes
FROM clean GROUP BY batch_date, app_name"""
    )
    out["device_vendor_share"] = (
        h
        + """,
per AS (SELECT batch_date, device_manufacturer, device_country, count(*) AS sessions,
               count(DISTINCT device_mac) AS devices, CAST(sum(total_duration_seconds) AS BIGINT) AS total_seconds
        FROM enriched GROUP BY batch_date, device_manufacturer, device_country)
SELECT *, CAST(sessions AS DOUBLE) / sum(sessions) OVER (PARTITION BY batch_date) AS session_share FROM per"""
    )
    out["reconcile_layers"] = (
        h
        + """,
hd AS (SELECT batch_date, count(*) AS history_rows FROM history GROUP BY batch_date),
cd AS (SELECT batch_date, count(*) AS clean_rows FROM clean GROUP BY batch_date),
ed AS (SELECT e.batch_date, count(*) AS enriched_rows,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM app_segments s WHERE s.apps = e.app_name)) AS app_unmatched_rows,
              count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM oui_lookup o WHERE o.oui_hex = e.mac_oui)) AS vendor_unmatched_rows
       FROM enriched e GROUP BY e.batch_date),
fd AS (SELECT CAST(date_key AS VARCHAR) AS batch_date, count(*) AS fact_rows FROM fact GROUP BY date_key),
j AS (SELECT hd.batch_date, hd.history_rows, coalesce(cd.clean_rows, 0) AS clean_rows,
             coalesce(ed.enriched_rows, 0) AS enriched_rows, coalesce(fd.fact_rows, 0) AS fact_rows,
             coalesce(ed.app_unmatched_rows, 0) AS app_unmatched_rows,
             coalesce(ed.vendor_unmatched_rows, 0) AS vendor_unmatched_rows
      FROM hd LEFT JOIN cd USING (batch_date) LEFT JOIN ed USING (batch_date) LEFT JOIN fd USING (batch_date))
SELECT batch_date, history_rows, clean_rows, enriched_rows, fact_rows,
       clean_rows = enriched_rows AND enriched_rows = fact_rows AS counts_agree, app_unmatched_rows, vendor_unmatched_rows,
       CASE WHEN enriched_rows = 0 THEN 0.0 ELSE CAST(vendor_unmatched_rows AS DOUBLE) / enriched_rows END
         AS vendor_unmatched_share
FROM j"""
    )
    return out


REPORT_SQL = _reports_sql()
DAILY_VOLUME_SUMMARY_SQL = REPORT_SQL["daily_volume_summary"]
REGION_SHARE_SQL = REPORT_SQL["region_share"]
APP_SEGMENT_SHARE_SQL = REPORT_SQL["app_segment_share"]
RETENTION_FUNNEL_SQL = REPORT_SQL["retention_funnel"]
VIOLATION_BREAKDOWN_SQL = REPORT_SQL["violation_breakdown"]
SUSPECT_CONTRACTS_SQL = REPORT_SQL["suspect_contracts"]
PERIOD_SHARING_SUSPECTS_SQL = REPORT_SQL["period_sharing_suspects"]
PERCENTILE_DEVICE_THRESHOLD_SQL = REPORT_SQL["percentile_device_threshold"]
DURATION_DRIFT_SQL = REPORT_SQL["duration_drift"]
CAPPED_SESSIONS_SQL = REPORT_SQL["capped_sessions"]
DAILY_ACTIVE_SUBSCRIBERS_SQL = REPORT_SQL["daily_active_subscribers"]
CONTRACT_DAILY_USAGE_SQL = REPORT_SQL["contract_daily_usage"]
TOP_APP_BY_WATCH_TIME_SQL = REPORT_SQL["top_app_by_watch_time"]
DURATION_DECILES_SQL = REPORT_SQL["duration_deciles"]
DEVICE_VENDOR_SHARE_SQL = REPORT_SQL["device_vendor_share"]
RECONCILE_LAYERS_SQL = REPORT_SQL["reconcile_layers"]


def session_length_buckets(clean: DataFrame) -> DataFrame:
    """Per day, app and duration band: sessions, their share of the app's sessions that day, and those at the cap.

    Every app of a day has all four bands, with zeros where there are no sessions.
    """
    s = F.col("total_duration_seconds")
    bands = [("under_5_min", s < 300), ("5_to_30_min", (s >= 300) & (s < 1800)), ("30_to_120_min", (s >= 1800) & (s <= 7200)), ("over_120_min", s > 7200)]
    rows = [
        F.struct(
            F.lit(name).alias("band"),
            F.count_if(inside).alias("sessions"),
            F.count_if(inside & (s == R.MAX_DURATION_SECONDS)).alias("capped_sessions"),
        )
        for name, inside in bands
    ]
    per_app = clean.groupBy("batch_date", "app_name").agg(F.count_if(s.isNotNull()).alias("total"), F.array(*rows).alias("bands"))
    return per_app.select("batch_date", "app_name", "total", F.inline("bands")).select(
        "batch_date",
        "app_name",
        "band",
        "sessions",
        F.when(F.col("total") > 0, F.col("sessions") / F.col("total")).otherwise(0.0).alias("share"),
        "capped_sessions",
    )


def device_churn(history: DataFrame) -> DataFrame:
    """Per well-formed contract and week (from Monday): active devices, and those seen for the first or the last time."""
    week = lambda day: F.to_date(F.date_trunc("week", day))
    days = (
        history.filter(R.is_valid_contract(F.col("contract_id")) & F.col("device_mac").rlike(r"^[0-9A-Fa-f]{12}\z"))
        .select("contract_id", "device_mac", F.to_date("batch_date", "yyyyMMdd").alias("day"))
        .groupBy("contract_id", "device_mac", week(F.col("day")).alias("week_start"))
        .agg(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    spans = days.groupBy("contract_id", "device_mac").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_set("week_start").alias("weeks")
    )
    weeks = spans.select("contract_id", "first", "last", F.explode("weeks").alias("week_start"))
    return weeks.groupBy("contract_id", "week_start").agg(
        F.count("*").alias("active_devices"),
        F.count_if(week(F.col("first")) == F.col("week_start")).alias("first_seen_devices"),
        F.count_if(week(F.col("last")) == F.col("week_start")).alias("last_seen_devices"),
    )
