"""Profiling reports over the raw export.

``flatten_raw_logs`` gives every line with its file date; ``profiled_rows`` keeps the rows with
an id and all payload fields and trims their text, as the later reports expect. Each report is
one lazy DataFrame built from a single aggregation (or a grouped count and a bounded top-k),
so a profiling run parses the export once and never loops on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telelake.functions import rules as R
from telelake.functions.frames import attach_scalars, smallest_distinct
from telelake.session import checked_broadcast, stored
from telelake.sources.exports import export_files

FLAT_COLUMNS = ["_index", "_type", "_id", "Contract", "Mac", "TotalDuration", "AppName", "date"]
PAYLOAD_FIELDS = ["_id", "Contract", "Mac", "TotalDuration", "AppName"]
TRIMMED_FIELDS = ["Contract", "Mac", "AppName", "_index", "_type"]
NON_ASCII_PATTERN = r"[^\x00-\x7F]"
DIGITS_PATTERN = r"^[0-9]+\z"
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def flatten_raw_logs(log: DataFrame) -> DataFrame:
    """Every line of every file and zone, payload lifted, dated by file name; nothing else changes.

    Names are taken apart once per file, and lines look up their file's date.
    """
    dates = export_files(log).select("source_file", "file_date")
    return log.join(checked_broadcast(dates), "source_file", "left").select(
        "_index",
        "_type",
        "_id",
        F.col("_source.Contract").alias("Contract"),
        F.col("_source.Mac").alias("Mac"),
        F.col("_source.TotalDuration").alias("TotalDuration"),
        F.col("_source.AppName").alias("AppName"),
        F.col("file_date").alias("date"),
    )


def _blank_text(c: str) -> F.Column:
    return R.blank(F.col(c).cast("string"))


def summary_report(flat: DataFrame) -> DataFrame:
    """Per column: NULL-or-blank count and percentage, exact distinct count, with table totals.

    Distinct values of all columns are counted as rows of column number and value. Tasks then hold each value once, without
    room for the other columns.
    """
    cols = list(flat.columns)
    row = flat.agg(F.count(F.lit(1)).alias("total_rows"), *[F.count_if(_blank_text(c)).alias(f"b{i}") for i, c in enumerate(cols)])
    values = flat.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in cols])).alias("column", "value"))
    distinct = values.filter("value is not null").distinct().groupBy("column").agg(F.count(F.lit(1)).alias("n"))
    counts = distinct.agg(*[F.coalesce(F.sum(F.when(F.col("column") == i, F.col("n"))), F.lit(0)).alias(f"d{i}") for i in range(len(cols))])
    row = attach_scalars(row, counts)
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"b{i}").alias("null_or_blank"),
                    F.col(f"d{i}").alias("distinct_count"),
                )
                for i, c in enumerate(cols)
            ]
        )
    ).alias("s")
    out = row.select("total_rows", stack)
    return out.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.null_or_blank").alias("null_or_blank"),
        F.coalesce(
            F.try_divide(F.col("s.null_or_blank") * F.lit(100.0), F.col("total_rows")), F.lit(0.0)
        ).alias("null_pct"),
        F.col("s.distinct_count").alias("distinct_count"),
        "total_rows",
        F.lit(len(cols)).cast("int").alias("total_columns"),
    )


def records_per_day(flat: DataFrame) -> DataFrame:
    """Lines per file date, NULL date (undated names) included."""
    return flat.groupBy("date").agg(F.count(F.lit(1)).alias("record_count"))


def check_constant_fields(flat: DataFrame, fields=("_index", "_score")) -> DataFrame:
    """For each field: 'absent', 'constant' (one distinct value, NULL counting as one) or 'varying'."""
    present = [f for f in fields if f in flat.columns]
    counts = {}
    if present:
        aggs = []
        for i, f in enumerate(present):
            aggs.append(
                (F.count_distinct(F.col(f)) + F.coalesce(F.max(F.col(f).isNull().cast("int")), F.lit(0))).alias(f"n{i}")
            )
        counts = {f: F.col(f"n{i}") for i, f in enumerate(present)}
        base = flat.agg(*aggs)
    else:
        base = flat.sparkSession.range(1).select()
    rows = []
    for f in fields:
        if f in counts:
            n = counts[f]
            status = F.when(n == 1, F.lit("constant")).otherwise(F.lit("varying"))
            rows.append(F.struct(F.lit(f).alias("field"), status.alias("status"), n.cast("bigint").alias("distinct_values")))
        else:
            rows.append(
                F.struct(F.lit(f).alias("field"), F.lit("absent").alias("status"), F.lit(None).cast("bigint").alias("distinct_values"))
            )
    return base.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def check_id_format(flat: DataFrame) -> DataFrame:
    """Lengths of non-NULL ids (min, max, distinct count) and ids outside the allowed characters."""
    _id = F.col("_id")
    n = F.length(_id)
    return flat.agg(
        F.min(n).cast("int").alias("min_len"),
        F.max(n).cast("int").alias("max_len"),
        F.count_distinct(n).alias("distinct_len_count"),
        F.count_if(_id.isNotNull() & ~R.matches(_id, R.EVENT_ID_PATTERN)).alias("invalid_count"),
    )


def check_id_duplicates(flat: DataFrame, top: int = 10) -> DataFrame:
    """Surplus rows over distinct ids (NULL is one id) and the most repeated ids, ranked."""
    per_id = flat.groupBy("_id").agg(F.count(F.lit(1)).alias("row_count"))
    surplus = per_id.agg(F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"))
    repeated = per_id.filter(F.col("row_count") > 1)
    top_rows = repeated.orderBy(F.col("row_count").desc(), F.col("_id").asc_nulls_first()).limit(top)
    ranked = top_rows.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("row_count").desc(), F.col("_id").asc_nulls_first())).cast("int"),
    )
    return attach_scalars(ranked, surplus).select("_id", "row_count", "rank", "surplus_rows")


def _all_present() -> F.Column:
    cond = None
    for c in PAYLOAD_FIELDS:
        term = ~R.blank(F.col(c))
        cond = term if cond is None else cond & term
    return cond


def drop_missing_rows(flat: DataFrame) -> DataFrame:
    """Counts before and after dropping rows blank in the id or any payload field."""
    return flat.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(_all_present()).alias("rows_after"),
    ).select("rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def profiled_rows(flat: DataFrame) -> DataFrame:
    """Rows with every payload field present, text fields trimmed of U+0020 spaces."""
    kept = flat.filter(_all_present())
    return kept.withColumns({c: R.space_trim(F.col(c)) for c in TRIMMED_FIELDS})


def trim_and_check_encoding(profiled: DataFrame) -> DataFrame:
    """Per text column, profiled rows whose value holds a character above U+007F."""
    cols = ["Contract", "Mac", "AppName"]
    row = profiled.agg(*[F.count_if(R.matches(F.col(c), NON_ASCII_PATTERN)).alias(c) for c in cols])
    return row.unpivot([], cols, "column_name", "non_ascii_rows")


def validate_contract_format(profiled: DataFrame, sample: int = 10) -> DataFrame:
    """Rows matching the 2-4 letter pattern, and the smallest values failing even a 2-6 letter pattern."""
    c = F.col("Contract")
    counts = profiled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(R.matches(c, R.PROFILE_CONTRACT_PATTERN)).alias("valid_rows"),
    )
    bad = smallest_distinct(profiled.filter(~R.matches(c, R.PROFILE_CONTRACT_SAMPLE_PATTERN)), "Contract", sample)
    return attach_scalars(counts, bad.select(F.col("values").alias("sample_invalid")))


def analyze_contract_prefix(profiled: DataFrame, lengths=range(2, 7), top: int = 100) -> DataFrame:
    """For each prefix length, the most common all-capital prefixes ('' for the rest), ranked."""
    c = F.col("Contract")
    options = F.array(
        *[
            F.struct(
                F.lit(n).cast("int").alias("prefix_length"),
                F.when(R.matches(c, rf"^[A-Z]{{{n}}}"), F.substring(c, 1, n)).otherwise(F.lit("")).alias("prefix"),
            )
            for n in lengths
        ]
    )
    counts = (
        profiled.select(F.explode(options).alias("p"))
        .groupBy("p.prefix_length", "p.prefix")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    w = Window.partitionBy("prefix_length").orderBy(F.col("row_count").desc(), F.col("prefix").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= top)
        .select("prefix_length", "prefix", "row_count", "rank")
    )


def contract_diversity_ratio(profiled: DataFrame, near_unique: float = 0.95) -> DataFrame:
    """Distinct contracts (NULL as one value) over rows; above 0.95 is nearly unique."""
    c = F.col("Contract")
    row = profiled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))).cast("bigint").alias(
            "distinct_contracts"
        ),
    )
    ratio = F.coalesce(F.try_divide(F.col("distinct_contracts").cast("double"), F.col("total_rows")), F.lit(0.0))
    return row.select("total_rows", "distinct_contracts", ratio.alias("ratio")).withColumn(
        "nearly_unique", F.col("ratio") > near_unique
    )


def check_contract_mac_relation(profiled: DataFrame, top: int = 5) -> DataFrame:
    """Distinct raw MACs per contract over the period: min, max, mean, contracts above 1, top contracts."""
    per_key = profiled.groupBy("Contract").agg(F.count_distinct("Mac").alias("n"))
    stats = per_key.agg(
        F.min("n").alias("min_macs"),
        F.max("n").alias("max_macs"),
        F.avg("n").alias("avg_macs"),
        F.count_if(F.col("n") > 1).alias("contracts_multi"),
    )
    leaders = (
        per_key.orderBy(F.col("n").desc(), F.col("Contract").asc()).limit(top)
        .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("k"), F.col("Contract")))).alias("t"))
        .select(F.transform("t", lambda s: s["Contract"]).alias("top_contracts"))
    )
    return attach_scalars(stats, leaders)


def validate_mac_format(profiled: DataFrame, sample: int = 10) -> DataFrame:
    """Rows with an accepted MAC form, and the smallest invalid values."""
    m = F.col("Mac")
    counts = profiled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(R.is_valid_mac(m)).alias("valid_rows"),
    )
    bad = smallest_distinct(profiled.filter(~R.is_valid_mac(m)), "Mac", sample)
    return attach_scalars(counts, bad.select(F.col("values").alias("sample_invalid")))


def check_mac_contract_relation(profiled: DataFrame) -> DataFrame:
    """Distinct contracts per raw MAC over the period: min, max, mean and MACs above 1."""
    per_key = profiled.groupBy("Mac").agg(F.count_distinct("Contract").alias("n"))
    return per_key.agg(
        F.min("n").alias("min_contracts"),
        F.max("n").alias("max_contracts"),
        F.avg("n").alias("avg_contracts"),
        F.count_if(F.col("n") > 1).alias("macs_multi"),
    )


def analyze_mac_prefix(profiled: DataFrame, prefix_length: int = 6, top: int = 100) -> DataFrame:
    """Most frequent all-hex MAC prefixes, case preserved; colon-form and other MACs are left out."""
    m = F.col("Mac")
    prefixes = profiled.filter(R.matches(m, rf"^[0-9A-Fa-f]{{{prefix_length}}}")).select(
        F.substring(m, 1, prefix_length).alias("prefix")
    )
    counts = prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("row_count"))
    order = [F.col("row_count").desc(), F.col("prefix").asc()]
    leaders = counts.orderBy(*order).limit(top)
    return leaders.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def validate_duration_type(profiled: DataFrame) -> DataFrame:
    """The duration column's type and, when it is not an integer type, values that are not plain digits."""
    dtype = dict(profiled.dtypes)["TotalDuration"]
    d = F.col("TotalDuration")
    if dtype in INTEGER_TYPES:
        bad = F.lit(None).cast("bigint")
    else:
        bad = F.count_if(d.isNotNull() & ~R.matches(d.cast("string"), DIGITS_PATTERN))
    return profiled.agg(F.lit(dtype).alias("data_type"), bad.alias("non_digit_rows"))


def duration_values(profiled: DataFrame) -> F.Column:
    return R.duration_value(F.col("TotalDuration").cast("string"))


def validate_duration_range(profiled: DataFrame) -> DataFrame:
    """Durations within 1..86400 seconds, and mean, spread and extremes of the invalid ones."""
    v = duration_values(profiled)
    invalid = (v <= 0) | (v > R.MAX_DURATION_SECONDS)
    bad = F.when(invalid, v)
    return profiled.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if((v > 0) & (v <= R.MAX_DURATION_SECONDS)).alias("valid_rows"),
        F.count_if(invalid).alias("invalid_rows"),
        F.avg(bad).alias("invalid_mean"),
        F.stddev_samp(bad).alias("invalid_stddev"),
        F.min(bad).alias("invalid_min"),
        F.max(bad).alias("invalid_max"),
    )


PERCENTILES = [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]


def duration_distribution(profiled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample stddev, min, max and approximate quartiles and 95th percentile of durations.

    Percentiles come from ``percentile_approx`` with rank error at most 1/accuracy of the count,
    a bounded-memory sketch merged across partitions.
    """
    v = duration_values(profiled)
    row = profiled.select(v.alias("v")).agg(
        F.count("v").cast("double").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", [p for _, p in PERCENTILES], accuracy).alias("pct"),
    )
    stats = ["count", "mean", "stddev", "min", "max"]
    entries = [F.struct(F.lit(s).alias("stat"), F.col(s).alias("seconds")) for s in stats] + [
        F.struct(F.lit(name).alias("stat"), F.col("pct")[i].alias("seconds")) for i, (name, _) in enumerate(PERCENTILES)
    ]
    out = row.select(F.explode(F.array(*entries)).alias("s")).select("s.stat", "s.seconds")
    minutes = F.when(F.col("stat") == "count", F.col("seconds")).otherwise(F.col("seconds") / F.lit(60.0))
    return out.withColumn("minutes", minutes)


def daily_duration(profiled: DataFrame) -> DataFrame:
    """Mean duration (out-of-range values included) and row count per file date."""
    v = duration_values(profiled)
    return profiled.groupBy("date").agg(F.avg(v).alias("avg_duration"), F.count(F.lit(1)).alias("record_count"))


def check_type_appname_consistency(profiled: DataFrame) -> DataFrame:
    """Rows per (_type, AppName) pair, marking pairs that differ ignoring case (NULL never mismatches)."""
    t, a = F.col("_type"), F.col("AppName")
    return profiled.groupBy("_type", "AppName").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "is_mismatch", F.coalesce(F.lower(t) != F.lower(a), F.lit(False))
    )


def enumerate_appname_values(profiled: DataFrame) -> DataFrame:
    """Frequency of each app name after trimming spaces and upper-casing."""
    return profiled.groupBy(F.upper(R.space_trim(F.col("AppName"))).alias("app_name_normalized")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# ---- The same results stated as DuckDB SQL ------------------------------------------------------------------

FLAT_CTES = r"""
flat AS (
  SELECT _index, _type, _id, _source.Contract AS Contract, _source.Mac AS Mac,
         _source.TotalDuration AS TotalDuration, _source.AppName AS AppName,
         CAST(try_strptime(regexp_extract(regexp_extract(source_file, '[^/]*$'), '[0-9]{8}'), '%Y%m%d') AS DATE) AS date
  FROM viewing_log
),
profiled AS (
  SELECT trim(_index, ' ') AS _index, trim(_type, ' ') AS _type, _id, trim(Contract, ' ') AS Contract,
         trim(Mac, ' ') AS Mac, TotalDuration, trim(AppName, ' ') AS AppName, date,
         CASE WHEN regexp_full_match(TotalDuration, '-?[0-9]+(\.[0-9]+)?') THEN CAST(TotalDuration AS DOUBLE) END AS v
  FROM flat
  WHERE NOT (_id IS NULL OR trim(_id, ' ') = '') AND NOT (Contract IS NULL OR trim(Contract, ' ') = '')
    AND NOT (Mac IS NULL OR trim(Mac, ' ') = '') AND NOT (TotalDuration IS NULL OR trim(TotalDuration, ' ') = '')
    AND NOT (AppName IS NULL OR trim(AppName, ' ') = '')
)"""


def _summary_sql() -> str:
    parts = []
    for c in FLAT_COLUMNS:
        parts.append(
            f"SELECT '{c}' AS column_name, "
            f"count(*) FILTER (WHERE {c} IS NULL OR trim(CAST({c} AS VARCHAR), ' ') = '') AS null_or_blank, "
            f"count(DISTINCT {c}) AS distinct_count, count(*) AS total_rows FROM flat"
        )
    return (
        "WITH "
        + FLAT_CTES
        + ", per_col AS ("
        + " UNION ALL ".join(parts)
        + f""")
SELECT column_name, null_or_blank,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE CAST(null_or_blank AS DOUBLE) * 100 / total_rows END AS null_pct,
       distinct_count, total_rows, CAST({len(FLAT_COLUMNS)} AS INTEGER) AS total_columns
FROM per_col"""
    )


SUMMARY_REPORT_SQL = _summary_sql()
FLATTEN_RAW_LOGS_SQL = "WITH " + FLAT_CTES + "\nSELECT * FROM flat"
RECORDS_PER_DAY_SQL = "WITH " + FLAT_CTES + "\nSELECT date, count(*) AS record_count FROM flat GROUP BY date"
CHECK_CONSTANT_FIELDS_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT '_index' AS field, CASE WHEN n = 1 THEN 'constant' ELSE 'varying' END AS status, n AS distinct_values
FROM (SELECT CAST(count(DISTINCT _index) + max(CASE WHEN _index IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n FROM flat)
UNION ALL SELECT '_score', 'absent', CAST(NULL AS BIGINT)"""
)
CHECK_ID_FORMAT_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT CAST(min(length(_id)) AS INTEGER) AS min_len, CAST(max(length(_id)) AS INTEGER) AS max_len,
       count(DISTINCT length(_id)) AS distinct_len_count,
       count(*) FILTER (WHERE _id IS NOT NULL AND NOT regexp_full_match(_id, '[A-Za-z0-9_-]+')) AS invalid_count
FROM flat"""
)
CHECK_ID_DUPLICATES_SQL = (
    "WITH "
    + FLAT_CTES
    + """,
per_id AS (SELECT _id, count(*) AS row_count FROM flat GROUP BY _id),
surplus AS (SELECT CAST(coalesce(sum(row_count - 1), 0) AS BIGINT) AS surplus_rows FROM per_id),
ranked AS (
  SELECT _id, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, _id ASC NULLS FIRST) AS INTEGER) AS rank
  FROM per_id WHERE row_count > 1
)
SELECT r._id, r.row_count, r.rank, s.surplus_rows FROM ranked r, surplus s WHERE r.rank <= 10"""
)
DROP_MISSING_ROWS_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT (SELECT count(*) FROM flat) AS rows_before, (SELECT count(*) FROM profiled) AS rows_after,
       (SELECT count(*) FROM flat) - (SELECT count(*) FROM profiled) AS rows_removed"""
)
TRIM_AND_CHECK_ENCODING_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT 'Contract' AS column_name, count(*) FILTER (WHERE regexp_matches(Contract, '[^\\x00-\\x7F]')) AS non_ascii_rows FROM profiled
UNION ALL SELECT 'Mac', count(*) FILTER (WHERE regexp_matches(Mac, '[^\\x00-\\x7F]')) FROM profiled
UNION ALL SELECT 'AppName', count(*) FILTER (WHERE regexp_matches(AppName, '[^\\x00-\\x7F]')) FROM profiled"""
)
VALIDATE_CONTRACT_FORMAT_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT (SELECT count(*) FROM profiled) AS total_rows,
       (SELECT count(*) FROM profiled WHERE regexp_full_match(Contract, '[A-Z]{2,4}[0-9]+')) AS valid_rows,
       coalesce((SELECT list(Contract ORDER BY Contract) FROM (
          SELECT DISTINCT Contract FROM profiled WHERE NOT regexp_full_match(Contract, '[A-Z]{2,6}[0-9]+')
          ORDER BY Contract LIMIT 10)), CAST([] AS VARCHAR[])) AS sample_invalid"""
)
ANALYZE_CONTRACT_PREFIX_SQL = (
    "WITH "
    + FLAT_CTES
    + ", prefixes AS ("
    + " UNION ALL ".join(
        f"SELECT CAST({n} AS INTEGER) AS prefix_length, CASE WHEN regexp_matches(Contract, '^[A-Z]{{{n}}}') "
        f"THEN substr(Contract, 1, {n}) ELSE '' END AS prefix FROM profiled"
        for n in range(2, 7)
    )
    + """),
counts AS (SELECT prefix_length, prefix, count(*) AS row_count FROM prefixes GROUP BY prefix_length, prefix)
SELECT * FROM (
  SELECT prefix_length, prefix, row_count,
         CAST(row_number() OVER (PARTITION BY prefix_length ORDER BY row_count DESC, prefix ASC) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 100"""
)
CONTRACT_DIVERSITY_RATIO_SQL = (
    "WITH "
    + FLAT_CTES
    + """,
r AS (SELECT count(*) AS total_rows,
             CAST(count(DISTINCT Contract) + coalesce(max(CASE WHEN Contract IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
               AS distinct_contracts
      FROM profiled)
SELECT total_rows, distinct_contracts,
       CASE WHEN total_rows = 0 THEN 0.0 ELSE CAST(distinct_contracts AS DOUBLE) / total_rows END AS ratio,
       CASE WHEN total_rows = 0 THEN false ELSE CAST(distinct_contracts AS DOUBLE) / total_rows > 0.95 END AS nearly_unique
FROM r"""
)
CHECK_CONTRACT_MAC_RELATION_SQL = (
    "WITH "
    + FLAT_CTES
    + """,
per AS (SELECT Contract, count(DISTINCT Mac) AS n FROM profiled GROUP BY Contract)
SELECT min(n) AS min_macs, max(n) AS max_macs, avg(n) AS avg_macs, count(*) FILTER (WHERE n > 1) AS contracts_multi,
       coalesce((SELECT list(Contract ORDER BY n DESC, Contract) FROM (SELECT * FROM per ORDER BY n DESC, Contract LIMIT 5)),
                CAST([] AS VARCHAR[])) AS top_contracts
FROM per"""
)
VALIDATE_MAC_FORMAT_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT (SELECT count(*) FROM profiled) AS total_rows,
       (SELECT count(*) FROM profiled
         WHERE regexp_full_match(Mac, '[0-9A-Fa-f]{12}|([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')) AS valid_rows,
       coalesce((SELECT list(Mac ORDER BY Mac) FROM (
          SELECT DISTINCT Mac FROM profiled
          WHERE NOT regexp_full_match(Mac, '[0-9A-Fa-f]{12}|([0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}')
          ORDER BY Mac LIMIT 10)), CAST([] AS VARCHAR[])) AS sample_invalid"""
)
CHECK_MAC_CONTRACT_RELATION_SQL = (
    "WITH "
    + FLAT_CTES
    + """,
per AS (SELECT Mac, count(DISTINCT Contract) AS n FROM profiled GROUP BY Mac)
SELECT min(n) AS min_contracts, max(n) AS max_contracts, avg(n) AS avg_contracts,
       count(*) FILTER (WHERE n > 1) AS macs_multi
FROM per"""
)
ANALYZE_MAC_PREFIX_SQL = (
    "WITH "
    + FLAT_CTES
    + """,
counts AS (SELECT substr(Mac, 1, 6) AS prefix, count(*) AS row_count FROM profiled
           WHERE regexp_matches(Mac, '^[0-9A-Fa-f]{6}') GROUP BY 1)
SELECT * FROM (
  SELECT prefix, row_count, CAST(row_number() OVER (ORDER BY row_count DESC, prefix ASC) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 100"""
)
VALIDATE_DURATION_TYPE_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT 'string' AS data_type,
       count(*) FILTER (WHERE TotalDuration IS NOT NULL AND NOT regexp_full_match(TotalDuration, '[0-9]+')) AS non_digit_rows
FROM profiled"""
)
VALIDATE_DURATION_RANGE_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT count(*) AS total_rows, count(*) FILTER (WHERE v > 0 AND v <= 86400) AS valid_rows,
       count(*) FILTER (WHERE v <= 0 OR v > 86400) AS invalid_rows,
       avg(v) FILTER (WHERE v <= 0 OR v > 86400) AS invalid_mean,
       stddev_samp(v) FILTER (WHERE v <= 0 OR v > 86400) AS invalid_stddev,
       min(v) FILTER (WHERE v <= 0 OR v > 86400) AS invalid_min,
       max(v) FILTER (WHERE v <= 0 OR v > 86400) AS invalid_max
FROM profiled"""
)
DAILY_DURATION_SQL = (
    "WITH " + FLAT_CTES + "\nSELECT date, avg(v) AS avg_duration, count(*) AS record_count FROM profiled GROUP BY date"
)
CHECK_TYPE_APPNAME_CONSISTENCY_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT _type, AppName, count(*) AS row_count, coalesce(lower(_type) <> lower(AppName), false) AS is_mismatch
FROM profiled GROUP BY _type, AppName"""
)
ENUMERATE_APPNAME_VALUES_SQL = (
    "WITH "
    + FLAT_CTES
    + """
SELECT upper(trim(AppName, ' ')) AS app_name_normalized, count(*) AS row_count FROM profiled GROUP BY 1"""
)


def profiling_reports(flat: DataFrame) -> dict[str, DataFrame]:
    """The twenty profiling reports, keyed by name, over one flattened export."""
    profiled = stored(profiled_rows(flat), "profiled-lines")
    return {
        "summary_report": summary_report(flat),
        "records_per_day": records_per_day(flat),
        "check_constant_fields": check_constant_fields(flat),
        "check_id_format": check_id_format(flat),
        "check_id_duplicates": check_id_duplicates(flat),
        "drop_missing_rows": drop_missing_rows(flat),
        "trim_and_check_encoding": trim_and_check_encoding(profiled),
        "validate_contract_format": validate_contract_format(profiled),
        "analyze_contract_prefix": analyze_contract_prefix(profiled),
        "contract_diversity_ratio": contract_diversity_ratio(profiled),
        "check_contract_mac_relation": check_contract_mac_relation(profiled),
        "validate_mac_format": validate_mac_format(profiled),
        "check_mac_contract_relation": check_mac_contract_relation(profiled),
        "analyze_mac_prefix": analyze_mac_prefix(profiled),
        "validate_duration_type": validate_duration_type(profiled),
        "validate_duration_range": validate_duration_range(profiled),
        "duration_distribution": duration_distribution(profiled),
        "daily_duration": daily_duration(profiled),
        "check_type_appname_consistency": check_type_appname_consistency(profiled),
        "enumerate_appname_values": enumerate_appname_values(profiled),
    }


def profiling_job(log: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Profile the whole export once: each report becomes rows of (report, row as JSON).

    The flattened lines and the profiled rows are stored as tables, of which each report reads only the columns that it needs.
    """
    flat = stored(flatten_raw_logs(log), "flat-lines")
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in profiling_reports(flat).items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
