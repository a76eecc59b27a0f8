"""Daily export files: reading, dating by file name, selecting, and the day-line rule.

Events carry no time of their own; a line's date is the first run of eight digits in the
name of its file (the part after the last '/'), read as ``yyyyMMdd``. Names without such a
run, or with an impossible date, are undated and never processed.

The viewing log arrives either as a table of already-read lines (``read_viewing_log``) or as
raw JSON export files (``read_raw_exports``); both give the same columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telelake.schemas import RAW_COLUMNS, RAW_LINE_SCHEMA, TABLE_SCHEMAS
from telelake.session import checked_broadcast, stored

LANDING = "landing"
BRONZE = "bronze"
# Most file names that a read of given days filters its scan by.
PUSHED_FILES = 1_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``{tables_dir}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_viewing_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewing log table: one row per export line with ``source_file`` and ``file_modified``."""
    return read_table(spark, tables_dir, "viewing_log")


def parsed_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """The raw columns of JSON lines of text, by the declared schema, beside the other columns of ``lines``.

    A line that is not valid JSON gives NULL fields and its text in ``_corrupt_record``. In a valid line, a field of another
    type than declared is NULL.
    """
    parsed = F.from_json(text, RAW_LINE_SCHEMA, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    invalid = F.col("_parsed._corrupt_record").isNotNull() & F.try_parse_json(text).isNull()
    others = [c for c in lines.columns if c != text]
    return lines.withColumn("_parsed", parsed).withColumn("_invalid", invalid).select(
        *others,
        *[F.when(~F.col("_invalid"), F.col(f"_parsed.{c}")).alias(c) for c in RAW_COLUMNS if c != "_corrupt_record"],
        F.when(F.col("_invalid"), F.col(text)).alias("_corrupt_record"),
    )


def read_export_lines(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """Every line, as text, of the JSON export files below ``root`` whose names match ``pattern``.

    ``source_file`` is the file's path from its zone on (``landing/...`` or ``bronze/...``), or its whole path if it lies in
    neither; ``file_modified`` is its modification time. Blank lines are left out.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern).option("lineSep", "\n")
    path = F.col("_metadata.file_path")
    inside = F.regexp_extract(path, f"/((?:{LANDING}|{BRONZE})/.*)$", 1)
    return reader.text(root).filter(F.trim("value") != "").select(
        F.when(inside == "", path).otherwise(inside).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("line"),
    )


def read_raw_exports(spark: SparkSession, root: str, pattern: str = "*.json") -> DataFrame:
    """The viewing log as ``read_viewing_log`` gives it, from the JSON export files below ``root``."""
    return parsed_lines(read_export_lines(spark, root, pattern))


def file_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_date(path: Column) -> Column:
    """Date from the first run of eight digits in the file name; NULL when absent or impossible."""
    digits = F.regexp_extract(file_name(path), r"([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def zone(path: Column) -> Column:
    """The path's first segment: 'bronze' or 'landing'."""
    return F.split_part(path, F.lit("/"), F.lit(1))


def export_files(log: DataFrame) -> DataFrame:
    """One row per export file with its zone, date (NULL when undated) and latest modification time.

    The list is stored with its zones and dates, so that names are taken apart once per file, not once per line. Were they worked
    out on reading, Spark would repeat conditions on them for every line that is joined with the list.
    """
    files = log.groupBy("source_file").agg(F.max("file_modified").alias("file_modified"))
    path = F.col("source_file")
    return stored(files.select("source_file", zone(path).alias("zone"), file_date(path).alias("file_date"), "file_modified"), "files")


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    fmt = "%Y-%m-%d" if "-" in text else "%Y%m%d"
    return dt.datetime.strptime(text, fmt).date()


def parse_batch_date(value) -> dt.date:
    """A batch date given as ``YYYYMMDD``, ``YYYY-MM-DD`` or a date; an impossible date is an error."""
    try:
        return _as_date(value)
    except ValueError as exc:
        raise ValueError(f"not a real date: {value!r}") from exc


def select_daily_files(
    log: DataFrame,
    start=None,
    end=None,
    last: int | None = None,
) -> DataFrame:
    """Pick dated export files by inclusive date range (end defaults to today) or the latest N dates.

    Both zones are picked when a day has files in each. A reversed range, ``last`` below 1, or a
    pick with no file raises ``ValueError``.
    """
    files = export_files(log).filter(F.col("file_date").isNotNull())
    if last is not None:
        if start is not None or end is not None:
            raise ValueError("give either a date range or last N, not both")
        if last < 1:
            raise ValueError("last N must be at least 1")
        latest = files.select("file_date").distinct().orderBy(F.col("file_date").desc()).limit(last)
        picked = files.join(latest, "file_date", "left_semi")
    else:
        if start is None:
            raise ValueError("give a start date or last N")
        lo = parse_batch_date(start)
        hi = parse_batch_date(end) if end is not None else dt.date.today()
        if hi < lo:
            raise ValueError(f"reversed date range: {lo} > {hi}")
        picked = files.filter(F.col("file_date").between(F.lit(lo), F.lit(hi)))
    picked = picked.select("source_file", "zone", "file_date", "file_modified")
    if picked.limit(1).count() == 0:
        raise ValueError("no export file matches the pick")
    return picked


def chosen_files(log: DataFrame, dates=None) -> DataFrame:
    """The files whose lines are each date's day lines: its landing files if any, else its bronze files."""
    files = export_files(log).filter(F.col("file_date").isNotNull() & F.col("zone").isin(LANDING, BRONZE))
    if dates is not None:
        files = files.filter(F.col("file_date").isin([parse_batch_date(d) for d in dates]))
    landed = files.filter(F.col("zone") == LANDING).select("file_date").distinct().withColumn("_landed", F.lit(True))
    pick = F.when(F.col("_landed"), F.lit(LANDING)).otherwise(F.lit(BRONZE))
    return files.join(landed, "file_date", "left").filter(F.col("zone") == pick).select("source_file", F.col("zone").alias("origin"), "file_date")


def day_lines(log: DataFrame, dates=None, columns: list[str] = RAW_COLUMNS, files: DataFrame | None = None) -> DataFrame:
    """Each requested date's day lines, unchanged, with ``batch_date`` (``YYYYMMDD``) and ``origin``.

    Each date's lines come from one zone only. The chosen file list is small (one entry per
    file), so it is broadcast after a size check and the log itself is never shuffled here. When
    dates are given, the names of their files are also a filter that reaches the scan. ``files`` are
    the dates' chosen files, if they are known already.
    """
    files = chosen_files(log, dates) if files is None else files
    if dates is not None:
        names = [row["source_file"] for row in files.select("source_file").limit(PUSHED_FILES + 1).collect()]
        if len(names) <= PUSHED_FILES:
            log = log.filter(F.col("source_file").isin(names))
    days = files.select("source_file", "origin", F.date_format("file_date", "yyyyMMdd").alias("batch_date"))
    return log.join(checked_broadcast(days), "source_file").select("batch_date", "origin", *columns)
