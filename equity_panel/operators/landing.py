"""Landing of vendor bars: validation, quarantine and latest-delivery selection.

Deduplication uses a grouped ``max`` over a struct that leads with
``loaded_at``.  Unlike a ranking window, the aggregate combines map-side, so a
key delivered many times (or a block of exact repeats) collapses to one row
per task before the shuffle and no single task receives all copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.functions import is_weekend, nan_to_null
from equity_panel.schemas import BAR_FIELDS, LANDED_COLUMNS, PRICE_FIELDS, QUARANTINE_REASONS

PAYLOAD = BAR_FIELDS + ["exchange", "currency"]


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_checks(df: DataFrame) -> dict[str, Column]:
    """One boolean Column per validation rule, True where a row breaks it.

    Rules: ``bad_ticker`` (empty, or not equal to itself upper-cased and
    trimmed), ``weekend`` (Saturday or Sunday), ``negative_price`` (any price
    below zero), ``negative_volume`` and ``high_below_low`` (both present).
    Missing values break no rule; NaN counts as missing.
    """
    t = F.col("ticker")
    prices = {c: nan_to_null(c) for c in PRICE_FIELDS}
    return {
        "bad_ticker": _true((t == F.lit("")) | (t != F.upper(F.trim(t)))) | t.isNull(),
        "weekend": _true(is_weekend("date")),
        "negative_price": _true(F.greatest(*[prices[c] < 0 for c in PRICE_FIELDS])),
        "negative_volume": _true(F.col("volume") < 0),
        "high_below_low": _true(prices["high"] < prices["low"]),
    }


def with_violations(df: DataFrame) -> DataFrame:
    """Adds ``reasons``: the names of the rules a row breaks (empty when valid)."""
    checks = rule_checks(df)
    reasons = F.filter(
        F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]), lambda x: x.isNotNull()
    )
    return df.withColumn("reasons", reasons)


def invalid_rows(df: DataFrame) -> DataFrame:
    """Rows breaking at least one rule, with the list of rules broken."""
    return with_violations(df).where(F.size("reasons") > 0)


def clean_values(df: DataFrame) -> DataFrame:
    """NaN prices become NULL."""
    return df.withColumns({c: nan_to_null(c) for c in PRICE_FIELDS})


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows that break no rule and carry at least one price or the volume, NaN as NULL."""
    checks = rule_checks(df)
    broken = F.greatest(*checks.values())
    out = clean_values(df.where(~broken))
    return out.where(F.greatest(*[F.col(c).isNotNull() for c in BAR_FIELDS]))


def latest_per_key(df: DataFrame, keys=("ticker", "date"), order_col: str = "loaded_at", payload=PAYLOAD,
                   keep_order_col: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Exact repeats collapse; among distinct rows tied on ``order_col`` the
    greatest payload wins, which keeps the result deterministic.
    """
    best = df.groupBy(*keys).agg(F.max(F.struct(order_col, *payload)).alias("w"))
    cols = [F.col(f"w.{c}").alias(c) for c in payload]
    if keep_order_col:
        cols.append(F.col(f"w.{order_col}").alias(order_col))
    return best.select(*keys, *cols)


def land_bars(bars: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """Clean daily prices: valid rows only, latest delivery per ticker and date."""
    landed = latest_per_key(valid_rows(bars), keep_order_col=keep_loaded_at)
    cols = LANDED_COLUMNS + (["loaded_at"] if keep_loaded_at else [])
    return landed.select(*cols)


def delivery_versions(bars: DataFrame) -> DataFrame:
    """Each valid delivery of a ticker and date, current from ``valid_from`` until the next one's ``valid_to``.

    The rows valid at a time are what ``land_bars`` gives for the bars loaded
    by then.  Repeats are combined before the rows of a key are ordered.
    """
    versions = latest_per_key(valid_rows(bars), keys=("ticker", "date", "loaded_at"), order_col="loaded_at")
    following = F.lead("loaded_at").over(Window.partitionBy("ticker", "date").orderBy("loaded_at"))
    return versions.select("ticker", "date", F.col("loaded_at").alias("valid_from"), following.alias("valid_to"), *PAYLOAD)


def quarantine(bars: DataFrame) -> DataFrame:
    """Invalid bars as landed, with the rules each breaks."""
    return invalid_rows(bars)


def rule_counts(bars: DataFrame) -> DataFrame:
    """Rows and distinct tickers breaking each rule; every rule appears, even at zero.

    One pass over the bars: each row is exploded only into the rules it
    breaks, then counted per rule with partial aggregation.
    """
    spark = bars.sparkSession
    broken = invalid_rows(bars).select("ticker", F.explode("reasons").alias("reason"))
    counts = broken.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("ticker").alias("n_tickers")
    )
    rules = spark.createDataFrame([(r,) for r in QUARANTINE_REASONS], "reason string")
    return rules.join(counts, "reason", "left").select(
        "reason",
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_tickers", F.lit(0)).cast("long").alias("n_tickers"),
    )
