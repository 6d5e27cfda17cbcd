"""Calendar-partitioned Parquet sinks, zone publishing and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_panel.functions import with_calendar_parts
from equity_panel.session import path_exists

MONTHLY = ("year", "month")
YEARLY = ("year",)


def _prepare(df: DataFrame, date_col: str, parts, cluster_by) -> DataFrame:
    out = with_calendar_parts(df, date_col, parts)
    # Rebalance on the partition columns: AQE sizes the write tasks from the
    # shuffle statistics and splits a hot partition over several files, so one
    # large month never lands on a single task.
    out = out.hint("rebalance", *parts)
    order = list(parts) + [c for c in cluster_by if c in df.columns]
    return out.sortWithinPartitions(*order)


def write_partitioned(df: DataFrame, path: str, parts=MONTHLY, date_col: str = "date", mode: str = "overwrite",
                      dynamic: bool = False, cluster_by=("ticker", "date"), options: dict | None = None) -> None:
    """Writes a dataset partitioned by calendar parts of a date column.

    ``mode="overwrite"`` without ``dynamic`` replaces the whole dataset, so a
    rerun leaves no stale partitions.  With ``dynamic=True`` only the
    partitions present in ``df`` are replaced and all others stay.  Periods
    without rows get no partition.  Rows inside each file are sorted by
    ``cluster_by`` so that Parquet statistics prune ticker filters.
    """
    out = _prepare(df, date_col, parts, cluster_by)
    writer = out.write.mode(mode).partitionBy(*parts).options(**(options or {}))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def write_monthly(df: DataFrame, path: str, date_col: str = "date", **kw) -> None:
    """One partition per year and month of ``date_col``."""
    write_partitioned(df, path, MONTHLY, date_col, **kw)


def write_yearly(df: DataFrame, path: str, date_col: str = "date", **kw) -> None:
    """One partition per year of ``date_col``."""
    write_partitioned(df, path, YEARLY, date_col, **kw)


def replace_partitions(df: DataFrame, path: str, parts=MONTHLY, cluster_by=("ticker", "date")) -> None:
    """Replaces the partitions of ``path`` that ``df`` has rows in; a stop at any point loses nothing.

    ``df`` holds the partition columns and may be derived from the table
    itself.  Its rows are first written whole to ``<path>_pending``.  If the
    run stops while partitions are being replaced, ``finish_replacement``
    repeats that step from there.
    """
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}_pending")
    finish_replacement(df.sparkSession, path, parts, cluster_by)


def finish_replacement(spark: SparkSession, path: str, parts=MONTHLY, cluster_by=("ticker", "date")) -> None:
    """Completes a replacement that a stopped run left half done; does nothing otherwise.

    Call it before reading the table for the next merge.
    """
    pending = f"{path.rstrip('/')}_pending"
    if not path_exists(spark, f"{pending}/_SUCCESS"):
        return
    rows = spark.read.parquet(pending)
    if rows.isEmpty():
        return
    (
        rows.hint("rebalance", *parts)
        .sortWithinPartitions(*parts, *[c for c in cluster_by if c in rows.columns])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )
    spark.createDataFrame([], rows.schema).write.mode("overwrite").parquet(pending)


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows of a partitioned table, partition columns included; none if it isn't written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _month_number():
    return F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(0))


def months_of(df: DataFrame) -> list[int]:
    """The calendar months in the ``year`` and ``month`` columns of ``df``, for ``in_months``."""
    return [r[0] for r in df.select(_month_number()).distinct().collect()]


def in_months(table: DataFrame, months: list[int]) -> DataFrame:
    """Rows of the given months; on a table stored by month, only their folders are read."""
    return table.where(_month_number().isin(months))


def write_wide(panel: DataFrame, path: str) -> None:
    """One partition per year and month of a table with thousands of columns."""
    # a month's few rows gain nothing from dictionaries, whose buffers take about 20 kB a column
    write_monthly(panel, path, cluster_by=("date",), options={"parquet.enable.dictionary": "false"})


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes an unpartitioned table."""
    df.write.mode(mode).parquet(path)


PARTITION_COUNTS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("n_files", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])


def partition_counts(spark: SparkSession, path: str, dataset: str, parts=MONTHLY, by_date: bool = False) -> DataFrame:
    """Files and rows per calendar partition of a written dataset.

    Reads only the partition values and the file name of each row
    (``_metadata``), so the scan touches no data columns.  With ``by_date`` the
    columns of a row are spread over several files, and dates are counted.
    """
    df = spark.read.parquet(path)
    month = F.col("month").cast("int") if "month" in parts else F.lit(None).cast("int")
    return (
        df.select(
            F.col("year").cast("int").alias("year"),
            month.alias("month"),
            F.col("_metadata.file_path").alias("file_path"),
            *(["date"] if by_date else []),
        )
        .groupBy("year", "month")
        .agg(F.count_distinct("file_path").alias("n_files"), (F.count_distinct("date") if by_date else F.count(F.lit(1))).alias("n_rows"))
        .select(F.lit(dataset).alias("dataset"), "year", "month", "n_files", "n_rows")
    )


def publish_dataset(spark: SparkSession, src: str, dst: str, parts=MONTHLY) -> None:
    """Copies a partitioned dataset to another root in the same layout.

    Every partition present in the source replaces the same partition of the
    target; partitions only in the target, and any other paths, are left as
    they are.  Copying twice gives the same target.
    """
    df = spark.read.parquet(src)
    keys = [c for c in ("ticker", "date") if c in df.columns]
    # no shuffle: each task copies the files it reads, whose rows keep their order
    (
        df.sortWithinPartitions(*parts, *keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(dst)
    )
