"""Day-partitioned Parquet and JSON tables (``year=YYYY/month=MM/day=DD``).

Writes use dynamic partition overwrite, so a job replaces exactly the days it writes and leaves
every other day untouched; Spark stages the new files and swaps partitions on commit, so readers
never see a half-written day. Partition values are read as text with a declared schema.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from telelake.session import COMPRESSION

PARTITION_COLUMNS = ["year", "month", "day"]


def with_day_partitions(df: DataFrame) -> DataFrame:
    bd = F.col("batch_date")
    return df.withColumns({"year": F.substring(bd, 1, 4), "month": F.substring(bd, 5, 2), "day": F.substring(bd, 7, 2)})


def write_days(df: DataFrame, root: str, fmt: str = "parquet", grouped: bool = False) -> None:
    """Replace the day partitions present in ``df`` below ``root``; other days are kept.

    The rebalance hint groups rows by day for the writers while adaptive execution splits any
    large day into several right-sized tasks, so one day never lands in a single task and small
    days do not scatter into many tiny files. Rows that come ``grouped``, as in ``replace_partitions``, aren't shuffled.
    """
    rows = with_day_partitions(df)
    if fmt == "text":  # such files have a single column, so the day is kept in the folder alone
        rows = rows.drop("batch_date")
    (
        (rows if grouped else rows.hint("rebalance", *PARTITION_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PARTITION_COLUMNS)
        .format(fmt)
        .save(root, compression=COMPRESSION[fmt])
    )


def day_filter(dates) -> F.Column:
    """Partition filter for ``YYYYMMDD`` dates, so only those day folders are listed and read."""
    cond = F.lit(False)
    for d in dates:
        cond = cond | ((F.col("year") == d[:4]) & (F.col("month") == d[4:6]) & (F.col("day") == d[6:8]))
    return cond


def partition_filter(columns: list[str], keys: list[tuple]) -> F.Column:
    """Rows of the partitions whose values of ``columns`` are among ``keys``."""
    conditions = [reduce(and_, (F.col(c) == F.lit(v) for c, v in zip(columns, key))) for key in keys]
    return reduce(or_, conditions, F.lit(False))


def _partition_files(df: DataFrame, root: str, columns: list[str], keys: list[tuple], fmt: str) -> set[tuple]:
    """Path and partition of every file below ``root`` in the partitions that ``keys`` name."""
    if not table_exists(df.sparkSession, root, "text"):  # for files of any kind
        return set()
    reader = df.sparkSession.read.schema(df.schema).option("columnNameOfCorruptRecord", "_unreadable_here")
    rows = reader.format(fmt).load(root).filter(partition_filter(columns, keys))
    return {tuple(row) for row in rows.select("_metadata.file_path", *columns).distinct().collect()}


def replace_partitions(
    df: DataFrame, root: str, columns: list[str], keys: list[tuple], fmt: str = "parquet", grouped: bool = False
) -> None:
    """Make ``df`` the rows of the partitions that ``keys`` name; one without a row in ``df`` ends empty. Others are kept.

    ``columns`` are the partition columns and ``keys`` their values. Dynamic overwrite leaves a partition alone that receives
    no rows, so its files are still there afterwards. Such partitions are overwritten with no rows.

    ``grouped`` says that few tasks of ``df`` have rows of the same partition: it only reads and filters a table with the same
    partitions, or was shuffled by them. The rows are then written without another shuffle. The table that is read may be the
    one at ``root``: Spark writes new files beside the partitions and puts them in place when all are written.
    """
    before = _partition_files(df, root, columns, keys, fmt)
    rows = df if grouped else df.hint("rebalance", *columns)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).format(fmt).save(root, compression=COMPRESSION[fmt])
    left = before & _partition_files(df, root, columns, keys, fmt) if before else set()
    nothing = df.sparkSession.createDataFrame([], df.schema).drop(*columns)
    for key in {row[1:] for row in left}:
        nothing.write.mode("overwrite").format(fmt).save("/".join([root, *(f"{c}={v}" for c, v in zip(columns, key))]))


def replace_days(df: DataFrame, root: str, dates, grouped: bool = False) -> None:
    """``replace_partitions`` for a table by day: ``df`` becomes the rows of the given days (``YYYYMMDD``), which may end empty."""
    keys = [(d[:4], d[4:6], d[6:8]) for d in sorted(set(dates))]
    replace_partitions(with_day_partitions(df), root, PARTITION_COLUMNS, keys, grouped=grouped)


def read_days(spark: SparkSession, root: str, schema: StructType, dates=None, fmt: str = "parquet") -> DataFrame:
    """Read a day-partitioned table with its declared schema; ``dates`` prunes partitions."""
    full = StructType(list(schema.fields) + [StructField(c, StringType()) for c in PARTITION_COLUMNS])
    reader = spark.read.schema(full).format(fmt)
    if fmt == "json":
        # the lines' own column _corrupt_record is data here, not where the reader reports its errors
        reader = reader.option("columnNameOfCorruptRecord", "_unreadable_here")
    df = reader.load(root)
    if dates is not None:
        df = df.filter(day_filter(list(dates)))
    return df.select(*[f.name for f in schema.fields])


def table_exists(spark: SparkSession, root: str, fmt: str = "parquet") -> bool:
    """True when a table of the given format can be read at ``root``."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.format(fmt).load(root).schema
        return True
    except AnalysisException:
        return False
