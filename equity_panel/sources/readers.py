"""Readers of the landed inputs and of published datasets."""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel import schemas


def table_path(root: str, name: str) -> str:
    """Location of a landed table under an input root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Vendor bars with the declared schema."""
    return spark.read.schema(schemas.BARS).parquet(path)


def read_constituent_pages(spark: SparkSession, path: str) -> DataFrame:
    """Scraped constituent pages with the declared schema."""
    return spark.read.schema(schemas.CONSTITUENT_PAGES).parquet(path)


def read_factor_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of downloaded factor files with the declared schema."""
    return spark.read.schema(schemas.FACTOR_LINES).parquet(path)


def read_dataset(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Reads every Parquet file of a dataset as one table, keeping every column.

    ``path`` is a dataset directory (partition folders are discovered) or a
    file; ``pattern`` optionally restricts the file names read (a glob such as
    ``"p_2*"``) across all sub-folders.  Columns that only some files have are
    kept and are NULL elsewhere (schema merging); when files disagree on a
    column's type, each file group is read alone and they are appended by name.
    """
    reader = spark.read.option("mergeSchema", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
    try:
        return reader.parquet(path)
    except (AnalysisException, Py4JJavaError) as err:  # footers are merged in a job, whose error arrives as Java's
        msg = str(err)
        if "UNABLE_TO_INFER_SCHEMA" in msg and not pattern:
            # files in plain (not key=value) sub-folders: look them up recursively
            return read_dataset(spark, path, "*.parquet")
        if "CANNOT_MERGE" not in msg:
            raise
    files = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern or "*.parquet")
        .format("binaryFile")
        .load(path)
        .select("path")
        .collect()
    )
    frames = [spark.read.parquet(r.path) for r in files]
    return union_frames(frames)


def union_frames(frames) -> DataFrame:
    """Appends frames by column name, keeping duplicates; absent columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_partitioned(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a calendar-partitioned dataset written by this package."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def with_file_path(df: DataFrame) -> DataFrame:
    """Adds the data file each row was read from."""
    return df.withColumn("file_path", F.col("_metadata.file_path"))
