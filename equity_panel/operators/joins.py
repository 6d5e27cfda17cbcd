"""Joins: factor enrichment, as-of matching and period grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.schemas import FACTORS
from equity_panel.session import checkpoint_root

# A daily calendar table holds one row per date: about 9,000 rows for 25
# years.  Broadcast it only when its row count is checked to be below this.
BROADCAST_MAX_ROWS = 2_000_000


def size_checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Computes ``df``, a side of a few narrow columns, once and marks it for broadcast if it is small.

    Above ``max_rows`` Spark plans a shuffled join instead.  Either way the
    join reads the stored rows, so whatever ``df`` is derived from is not
    computed again.
    """
    checkpoint_root(df.sparkSession)
    small = df.checkpoint(eager=True)
    return F.broadcast(small) if small.count() <= max_rows else small


def join_factors(returns: DataFrame, factors: DataFrame, rescale_factors: bool = False,
                 factor_cols=FACTORS, checked: bool = True) -> DataFrame:
    """Left join of the day's factors on the exact date (no nearest-date matching).

    The factor table has one row per date, so the join keeps the row count.
    With ``rescale_factors`` the factors are divided by 100 a second time.
    """
    f = factors.select("date", *factor_cols)
    if rescale_factors:
        f = f.withColumns({c: F.col(c) / F.lit(100.0) for c in factor_cols})
    side = size_checked_broadcast(f) if checked else f
    return returns.join(side, "date", "left")


def asof_join(left: DataFrame, right: DataFrame, on: str = "date", right_on: str | None = None,
              matched_col: str = "factor_date", value_cols=FACTORS) -> DataFrame:
    """For each left row, the right row with the greatest key on or before the left key.

    Only the distinct left keys take part in the matching, so the work is
    over the calendar, not over the left table.  Keys and right rows are
    interleaved per calendar year (a window partitioned by year), and a key
    whose year has no earlier right row takes the last right row of the
    latest earlier year, found from one row per year.  The key-to-match table
    is then joined back on the exact key.
    """
    right_on = right_on or on
    keys = left.select(F.col(on).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    r = right.select(F.col(right_on).alias("_k"), *value_cols).where(F.col("_k").isNotNull())
    both = (
        r.select("_k", F.col("_k").alias("_m"), F.lit(0).alias("_side"))
        .unionByName(keys.select("_k", F.lit(None).cast(r.schema["_k"].dataType).alias("_m"), F.lit(1).alias("_side")))
        .withColumn("_y", F.year("_k"))
    )
    w = Window.partitionBy("_y").orderBy("_k", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = both.select("_k", "_y", "_side", F.last("_m", ignorenulls=True).over(w).alias("_m")).where(
        F.col("_side") == 1
    )
    year_last = r.groupBy(F.year("_k").alias("_y")).agg(F.max("_k").alias("_last"))
    years = within.select("_y").distinct().join(year_last, "_y", "full")
    # one row per calendar year: a tiny ordered pass carries the last key forward
    carry = years.select(
        "_y",
        F.max("_last").over(Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)).alias("_prior"),
    )
    matched = within.join(F.broadcast(carry), "_y", "left").select(
        "_k", F.coalesce("_m", "_prior").alias(matched_col)
    )
    matched = matched.join(r.withColumnRenamed("_k", matched_col), matched_col, "left")
    return left.join(size_checked_broadcast(matched), left[on] == matched["_k"], "left").drop("_k")


def year_month_grid(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Every (year seen, month seen) pair with its row count, zero where empty.

    Years and months are taken independently; the grid is at most
    (distinct years x 12) rows and is built from two small distinct sets.
    """
    counts = df.groupBy(F.year(date_col).alias("year"), F.month(date_col).alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    # the twelve possible months of each year seen, kept where the month is seen
    months = counts.select("month").distinct()
    grid = (
        counts.select("year").distinct()
        .select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
        .join(months, "month", "left_semi")
    )
    return grid.join(counts, ["year", "month"], "left").select(
        "year", "month", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
