"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.session import run_folder

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a fresh folder in the shared checkpoint folder and reads it again.

    Cuts the lineage in a way that survives lost executors, and gives the
    optimiser the table's true size, so that it broadcasts it only if small.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def running_start(df: DataFrame, group: str, bucket: str, order: list[str], value: str, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows that come earlier in the same group.

    Rows are ordered by ``bucket`` and then by ``order``.  A group may hold most
    of the table: only one bucket of it is sorted in one task, and the totals of
    the buckets are summed up separately.
    """
    keys = [group, bucket]
    inner = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total")).select(
        *keys, F.coalesce(F.sum("_total").over(outer), F.lit(0)).alias("_before"))
    return (df.withColumn("_inner", F.coalesce(F.sum(value).over(inner), F.lit(0)))
            .join(totals, keys).withColumn(name, F.col("_before") + F.col("_inner")).drop("_before", "_inner"))


#: Rows of a few numbers each that may be broadcast: at most about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def join_narrow(df: DataFrame, narrow: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Joins ``df`` with a stored table of a few numbers per row.

    The table is counted, which reads only its footers, and is broadcast up to
    ``MAX_BROADCAST_ROWS``; beyond that both sides are shuffled.
    """
    return df.join(F.broadcast(narrow) if narrow.count() <= MAX_BROADCAST_ROWS else narrow, on, how)
