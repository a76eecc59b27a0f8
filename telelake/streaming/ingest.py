"""Continuous ingest of export files into silver and the daily app views mart.

Each micro-batch, whatever files or parts of files it holds:

1. stores its lines in a line store partitioned by file date and batch; replaying a batch replaces
   its own lines only;
2. rebuilds the silver rows of every date the batch touched from all stored lines of those dates,
   with the day-line rule (a landing delivery wins over bronze), and replaces those date
   partitions in silver;
3. optionally recomputes the daily app views of those dates from the new silver rows and replaces
   them in the mart.

Progress lives in the checkpoint folder, so a restarted stream resumes with the next unprocessed
file. The final silver equals a backfill of every date, in whatever order and grouping lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telelake.functions import rules as R
from telelake.operators import marts, silver, staging
from telelake.schemas import DAILY_APP_VIEWS_SCHEMA, SILVER_SCHEMA, VIEWING_LOG_SCHEMA
from telelake.session import checked_broadcast, stored
from telelake.sources import exports, tables


def file_days(batch: DataFrame) -> DataFrame:
    """The day of each dated file of a batch: source_file and file_day.

    Reading the batch's names first is far less work than keeping its lines in memory. They are stored with their days, so that
    names are taken apart once per file, not once per line.
    """
    day = F.date_format(exports.file_date(F.col("source_file")), "yyyyMMdd")
    return stored(batch.select("source_file").distinct().withColumn("file_day", day), "batch-files").filter("file_day IS NOT NULL")


def _store_lines(batch: DataFrame, store_root: str, batch_id: int) -> list[str]:
    files = file_days(batch)
    days = sorted(r[0] for r in files.select("file_day").distinct().collect())
    dated = batch.join(checked_broadcast(files), "source_file").select(*batch.columns, "file_day")
    if days:
        (
            dated.withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_day", "batch_id")
            .parquet(store_root)
        )
    return days


def _stored_lines(spark: SparkSession, store_root: str, days: list[str]) -> DataFrame:
    from pyspark.sql.types import StringType, StructField, StructType

    schema = StructType(
        list(VIEWING_LOG_SCHEMA.fields) + [StructField("file_day", StringType()), StructField("batch_id", StringType())]
    )
    return (
        spark.read.schema(schema)
        .parquet(store_root)
        .filter(F.col("file_day").isin(days))
        .select(*[f.name for f in VIEWING_LOG_SCHEMA.fields])
    )


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    root: str,
    threshold: int = R.DEFAULT_DEVICE_THRESHOLD,
    with_mart: bool = False,
) -> None:
    """Apply one micro-batch of arrived lines to the line store, silver and (optionally) the mart."""
    days = _store_lines(batch, f"{root}/lines", batch_id)
    if not days:
        return
    lines = exports.day_lines(_stored_lines(spark, f"{root}/lines", days), days)
    rows = silver.bronze_to_silver(lines, threshold)
    tables.replace_days(rows, f"{root}/silver", days, grouped=True)
    if with_mart:
        written = tables.read_days(spark, f"{root}/silver", SILVER_SCHEMA, days)
        views = marts.daily_app_views(staging.clean_logs(staging.staged_logs(written)))
        tables.replace_days(views, f"{root}/daily_app_views", days)


def start_ingest(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    threshold: int = R.DEFAULT_DEVICE_THRESHOLD,
    with_mart: bool = False,
) -> StreamingQuery:
    """Start the ingest stream over Parquet export files (viewing log schema) landing in ``source_dir``."""
    stream = spark.readStream.schema(VIEWING_LOG_SCHEMA).parquet(source_dir)
    return (
        stream.writeStream.foreachBatch(lambda batch, number: process_batch(spark, batch, number, root, threshold, with_mart))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_days(spark, f"{root}/silver", SILVER_SCHEMA)


def read_daily_app_views(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_days(spark, f"{root}/daily_app_views", DAILY_APP_VIEWS_SCHEMA)
