"""Incremental maintenance of the price and returns tables.

Both tables are partitioned by year and month.  A batch of newly landed bars
is merged by rewriting only the partitions it touches (dynamic partition
overwrite); the returns of the tickers whose prices changed are recomputed
from their whole history (a ticker's history is bounded by the calendar) and
only the partitions holding rows whose values changed are rewritten.

Merges are idempotent: the latest valid delivery wins per ticker and date,
so applying the same batch again changes nothing.  A run may stop at any
point: applying its batch again completes both tables.  Returns are therefore
refreshed from the keys of the batch, which a repeat has too, and not from
the price rows that changed, which it no longer sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equity_panel.functions import with_calendar_parts
from equity_panel.operators.joins import size_checked_broadcast
from equity_panel.operators.landing import invalid_rows, latest_per_key, valid_rows
from equity_panel.operators.returns import daily_returns
from equity_panel.schemas import BARS, LANDED_COLUMNS, RETURNS_COLUMNS
from equity_panel.session import checkpoint_root
from equity_panel.sources.writers import (
    finish_replacement,
    in_months,
    months_of,
    replace_partitions,
    stored_rows,
    write_monthly,
)

PRICE_TABLE_COLUMNS = LANDED_COLUMNS + ["loaded_at"]
PRICE_TABLE = T.StructType([BARS[c] for c in PRICE_TABLE_COLUMNS]).add("year", "integer").add("month", "integer")


def materialised(df: DataFrame) -> DataFrame:
    """The rows of ``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_price_table(landed: DataFrame, path: str) -> None:
    """Writes a full price table (clean rows with the winning ``loaded_at``)."""
    write_monthly(landed.select(*PRICE_TABLE_COLUMNS), path)


def quarantine_batch(batch: DataFrame, path: str, label: str) -> None:
    """Writes a batch's invalid rows under ``batch=<label>``, replacing an earlier write of it."""
    rows = invalid_rows(batch).withColumn("batch", F.lit(str(label)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path)


def upsert_prices(spark: SparkSession, table: str, batch: DataFrame, quarantine: str | None = None,
                  label: str = "0") -> DataFrame:
    """Merges a batch of raw bars into the price table at ``table``.

    Invalid rows go to ``quarantine``; among valid rows the greatest
    ``loaded_at`` wins per ticker and date across table and batch.  Only the
    year-month partitions holding batch rows are rewritten.  Returns the
    (ticker, date) keys of the batch's valid rows.
    """
    finish_replacement(spark, table)
    if quarantine:
        quarantine_batch(batch, quarantine, label)
    fresh = materialised(with_calendar_parts(latest_per_key(valid_rows(batch), keep_order_col=True)))
    existing = in_months(stored_rows(spark, table, PRICE_TABLE), months_of(fresh))
    merged = latest_per_key(existing.unionByName(fresh), keep_order_col=True).select(*PRICE_TABLE_COLUMNS)
    replace_partitions(with_calendar_parts(merged), table)
    return fresh.select("ticker", "date")


def refresh_returns(spark: SparkSession, prices: str, returns: str, keys: DataFrame) -> None:
    """Brings the returns table up to date with the price rows of ``keys`` (ticker, date).

    The returns of the tickers in ``keys`` are recomputed from their whole
    history; rows before a ticker's first key cannot change and are left as
    stored, so only the rows from there on are kept and compared.  Only months
    holding a row that differs from the stored one are rewritten.
    """
    finish_replacement(spark, returns)
    # beside every row of a table, so that only rows that may change are shuffled
    tickers = size_checked_broadcast(keys.groupBy("ticker").agg(F.min("date").alias("_from")))
    may_change = F.col("date") >= F.col("_from")
    # of earlier rows, the returns need the close only
    carried = [F.when(may_change, F.col(c)).alias(c) for c in RETURNS_COLUMNS if c in LANDED_COLUMNS and c not in ("ticker", "date", "close")]
    rows = stored_rows(spark, prices, PRICE_TABLE).join(tickers, "ticker").select("ticker", "date", "close", "_from", *carried)
    fresh = materialised(with_calendar_parts(daily_returns(rows).where(may_change).select(*RETURNS_COLUMNS)))
    stored = stored_rows(spark, returns, fresh.schema)
    months = months_of(fresh.exceptAll(stored.join(tickers, "ticker").where(may_change).select(*fresh.columns)))
    others = in_months(stored, months).join(tickers, "ticker", "left").where(F.col("_from").isNull() | ~may_change)
    replace_partitions(others.select(*fresh.columns).unionByName(in_months(fresh, months)), returns)
