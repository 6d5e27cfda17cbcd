"""Performance and cross-sectional reports over daily returns.

Per-ticker windows partition by ticker (bounded by the trading calendar);
per-day windows partition by date (bounded by the number of tickers).
Running products over the whole calendar are computed as a two-level scan:
within each year in parallel, then across the handful of yearly totals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.operators.returns import forward_fill, ticker_window

ANNUALISATION = math.sqrt(252.0)


def compound_returns(returns: DataFrame, parts=("year", "month"), ret: str = "return_1",
                     out: str = "monthly_return") -> DataFrame:
    """Per ticker and calendar period: product of (1 + r) minus 1 and the day count."""
    d = F.col("date")
    exprs = {"year": F.year(d).alias("year"), "month": F.month(d).alias("month")}
    return (
        returns.where(F.col(ret).isNotNull())
        .groupBy("ticker", *[exprs[p] for p in parts])
        .agg((F.product(F.col(ret) + F.lit(1.0)) - F.lit(1.0)).alias(out), F.count(F.lit(1)).alias("n_days"))
    )


def running_product_by_date(df: DataFrame, cols, date_col: str = "date", prefix: str = "cum_") -> DataFrame:
    """Running product of ``1 + c`` over dates for each column (non-null values only).

    ``df`` has one row per date.  The product is taken within each calendar
    year by a window partitioned by year, and each year is then scaled by the
    product of all earlier years, computed from one row per year.
    """
    staged = df.withColumn("_y", F.year(date_col))
    w = Window.partitionBy("_y").orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = staged.withColumns(
        {f"_w_{c}": F.coalesce(F.product(F.col(c) + F.lit(1.0)).over(w), F.lit(1.0)) for c in cols}
    )
    yearly = staged.groupBy("_y").agg(
        *[F.coalesce(F.product(F.col(c) + F.lit(1.0)), F.lit(1.0)).alias(f"_t_{c}") for c in cols]
    )
    # one row per year: a tiny ordered pass gives the product of earlier years
    wy = Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)
    prior = yearly.select("_y", *[
        F.coalesce(F.product(F.col(f"_t_{c}")).over(wy), F.lit(1.0)).alias(f"_p_{c}") for c in cols
    ])
    joined = within.join(F.broadcast(prior), "_y")
    return joined.withColumns(
        {f"{prefix}{c}": F.col(f"_p_{c}") * F.col(f"_w_{c}") for c in cols}
    ).drop("_y", *[f"_w_{c}" for c in cols], *[f"_p_{c}" for c in cols])


def cumulative_return_index(returns: DataFrame) -> DataFrame:
    """Per ticker and day, growth of one unit: product of (1 + return_1) so far."""
    w = ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wealth = F.coalesce(F.product(F.col("return_1") + F.lit(1.0)).over(w), F.lit(1.0))
    return returns.select("ticker", "date", wealth.alias("wealth"))


def rolling_volatility(returns: DataFrame, windows=(21, 63), ret: str = "return_1") -> DataFrame:
    """Annualised sample volatility over the last n rows; NULL unless all n returns exist."""
    cols = {}
    for n in windows:
        w = ticker_window().rowsBetween(-(n - 1), Window.currentRow)
        cols[f"vol_{n}"] = F.when(
            F.count(F.col(ret)).over(w) == n, F.stddev_samp(F.col(ret)).over(w) * F.lit(ANNUALISATION)
        )
    return returns.select("ticker", "date", *[v.alias(k) for k, v in cols.items()])


def max_drawdown(prices: DataFrame, price_col: str = "close") -> DataFrame:
    """Deepest fall of the carried-forward price from its running peak, per ticker.

    The running peak is kept as the greatest (price, -day) pair, which also
    yields the earliest date the peak was reached; the trough is the least
    (drawdown, date) pair of each ticker, found by a partial aggregate.
    """
    filled = prices.select("ticker", "date", forward_fill(price_col).alias("p"))
    positive = filled.where(F.col("p") > 0)
    w = ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    peak = F.max(F.struct(F.col("p"), (-F.unix_date("date")).alias("neg_day"))).over(w)
    staged = positive.withColumn("_peak", peak).withColumn("dd", F.col("p") / F.col("_peak.p") - F.lit(1.0))
    worst = staged.groupBy("ticker").agg(
        F.min(F.struct(F.col("dd"), F.col("date"), F.col("_peak.neg_day").alias("neg_day"))).alias("t")
    )
    return worst.select(
        "ticker",
        F.col("t.dd").alias("max_drawdown"),
        F.date_from_unix_date(-F.col("t.neg_day")).alias("peak_date"),
        F.col("t.date").alias("trough_date"),
    )


def sharpe_ratios(excess: DataFrame) -> DataFrame:
    """Per ticker and year: mean and sample volatility of excess returns, annualised Sharpe ratio."""
    agg = (
        excess.where(F.col("excess_return").isNotNull())
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.avg("excess_return").alias("mean_excess"),
            F.stddev_samp("excess_return").alias("_sd"),
        )
    )
    vol = F.when(F.col("n_days") >= 2, F.col("_sd"))
    return agg.select(
        "ticker", "year", "n_days", "mean_excess", vol.alias("vol"),
        F.when((F.col("n_days") >= 20) & vol.isNotNull() & (vol != 0),
               F.col("mean_excess") / vol * F.lit(ANNUALISATION)).alias("sharpe"),
    )


def equal_weight_index(returns: DataFrame) -> DataFrame:
    """Per date: tickers with a one-day return, their mean, and its compounded level."""
    daily = (
        returns.where(F.col("return_1").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("n_tickers"), F.avg("return_1").alias("ew_return"))
    )
    out = running_product_by_date(daily, ["ew_return"], prefix="_cum_")
    return out.select("date", "n_tickers", "ew_return", F.col("_cum_ew_return").alias("ew_index"))


def beta_to_series(returns: DataFrame, market: DataFrame, min_obs: int = 20) -> DataFrame:
    """Per ticker and year: sample covariance with the market series over its variance."""
    from equity_panel.operators.joins import size_checked_broadcast

    joined = returns.where(F.col("return_1").isNotNull()).select("ticker", "date", "return_1").join(
        size_checked_broadcast(market.select("date", "ew_return")), "date"
    )
    agg = joined.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.covar_samp("return_1", "ew_return").alias("_cov"),
        F.var_samp("ew_return").alias("_var"),
    )
    return agg.where(F.col("n_obs") >= min_obs).select(
        "ticker", "year", "n_obs",
        F.when(F.col("_var") != 0, F.col("_cov") / F.col("_var")).alias("beta"),
    )


def cross_sectional_ranks(returns: DataFrame, col: str = "return_21") -> DataFrame:
    """Per day, each ticker's percentile rank of a return among tickers having one."""
    r = returns.where(F.col(col).isNotNull())
    w = Window.partitionBy("date")
    rk = F.rank().over(w.orderBy(col))
    n = F.count(F.lit(1)).over(w)
    staged = r.select("ticker", "date", col, n.alias("n_tickers"), rk.alias("_rank"))
    return staged.select(
        "ticker", "date", col, "n_tickers",
        F.when(F.col("n_tickers") == 1, F.lit(0.0))
        .otherwise((F.col("_rank") - 1) / (F.col("n_tickers") - 1)).alias("pct_rank"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """Per day, the k largest gainers ("up") and k largest losers ("down") by one-day return.

    The rank filter lets Spark cut each day to k rows per task before the
    shuffle (window group limit).
    """
    r = returns.where(F.col("return_1").isNotNull()).select("date", "ticker", "return_1")
    up = r.withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.desc("return_1"), F.asc("ticker")))
    ).where(F.col("rank") <= k).withColumn("direction", F.lit("up"))
    down = r.withColumn(
        "rank", F.row_number().over(Window.partitionBy("date").orderBy(F.asc("return_1"), F.asc("ticker")))
    ).where(F.col("rank") <= k).withColumn("direction", F.lit("down"))
    return up.unionByName(down).select("date", "direction", F.col("rank").cast("int"), "ticker", "return_1")


def momentum_deciles(monthly: DataFrame, skip: int = 2, lookback: int = 12, n_groups: int = 10) -> DataFrame:
    """Deciles of past (lookback..skip) month returns and each decile's mean return in the holding month.

    Each monthly row is sent to the holding months it informs (11 of them),
    then a partial aggregate per (ticker, holding month) keeps those with all
    months present.
    """
    months_needed = lookback - skip + 1
    m_idx = F.col("year") * 12 + F.col("month") - 1
    base = monthly.select("ticker", m_idx.alias("m"), "monthly_return")
    fed = base.select(
        "ticker",
        F.explode(F.sequence(F.col("m") + skip, F.col("m") + lookback)).alias("h"),
        "monthly_return",
    )
    mom = fed.groupBy("ticker", "h").agg(
        F.count(F.lit(1)).alias("_n"), (F.product(F.col("monthly_return") + F.lit(1.0)) - 1).alias("momentum")
    ).where(F.col("_n") == months_needed)
    w = Window.partitionBy("h").orderBy("momentum", "ticker")
    ranked = mom.select(
        "ticker", "h", "momentum",
        F.row_number().over(w).alias("_i"),
        F.count(F.lit(1)).over(Window.partitionBy("h")).alias("_cnt"),
    ).withColumn("decile", (F.floor(F.lit(n_groups) * (F.col("_i") - 1) / F.col("_cnt")) + 1).cast("int"))
    held = ranked.join(base.withColumnRenamed("m", "h"), ["ticker", "h"])
    return held.groupBy("h", "decile").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.avg("monthly_return").alias("portfolio_return")
    ).select(
        F.floor(F.col("h") / 12).cast("int").alias("year"),
        (F.col("h") % 12 + 1).cast("int").alias("month"),
        "decile", "n_tickers", "portfolio_return",
    )


def exchange_daily_summary(returns: DataFrame) -> DataFrame:
    """Per exchange and day: breadth (advancers, decliners, unchanged) and traded value."""
    r1 = F.col("return_1")
    dv = F.when(F.col("close").isNotNull() & F.col("volume").isNotNull(), F.col("close") * F.col("volume"))
    return returns.groupBy("exchange", "date").agg(
        F.count(F.lit(1)).alias("n_tickers"),
        F.count(F.when(r1 > 0, 1)).alias("advancers"),
        F.count(F.when(r1 < 0, 1)).alias("decliners"),
        F.count(F.when(r1 == 0, 1)).alias("unchanged"),
        F.coalesce(F.sum(dv), F.lit(0.0)).alias("dollar_volume"),
    )


def dollar_volume_leaders(prices: DataFrame, k: int = 20) -> DataFrame:
    """Per month, the k tickers with the greatest traded value (close times volume)."""
    both = prices.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    per = both.groupBy("ticker", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.col("close") * F.col("volume")).alias("dollar_volume")
    )
    w = Window.partitionBy("year", "month").orderBy(F.desc("dollar_volume"), F.asc("ticker"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "year", "month", F.col("rank").cast("int"), "ticker", "dollar_volume"
    )


def monthly_vwap(prices: DataFrame) -> DataFrame:
    """Per ticker and month: total volume and volume-weighted average close."""
    both = prices.where(F.col("close").isNotNull() & F.col("volume").isNotNull())
    agg = both.groupBy("ticker", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("volume").alias("total_volume"), F.sum(F.col("close") * F.col("volume")).alias("_cv")
    )
    return agg.select(
        "ticker", "year", "month", "total_volume",
        F.when(F.col("total_volume") != 0, F.col("_cv") / F.col("total_volume")).alias("vwap"),
    )


def return_outliers(returns: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Rows whose one-day return exceeds the threshold in size, tagged jump or drop."""
    r1 = F.col("return_1")
    return returns.where(r1.isNotNull() & (F.abs(r1) > threshold)).select(
        "ticker", "date", "close", "return_1",
        F.when(r1 > 0, F.lit("jump")).otherwise(F.lit("drop")).alias("kind"),
    )


def adjustment_events(prices: DataFrame, threshold: float = 0.001) -> DataFrame:
    """Dates where the adjusted-to-raw close ratio steps against the previous usable row."""
    usable = prices.where(F.col("close").isNotNull() & (F.col("close") > 0) & F.col("adj_close").isNotNull())
    staged = usable.select("ticker", "date", (F.col("adj_close") / F.col("close")).alias("ratio"))
    staged = staged.withColumn("prev_ratio", F.lag("ratio").over(ticker_window()))
    change = F.abs(F.try_divide(F.col("ratio"), F.col("prev_ratio")) - F.lit(1.0))
    return staged.where(F.col("prev_ratio").isNotNull() & (change > threshold)).select(
        "ticker", "date", "prev_ratio", "ratio", F.try_divide(F.col("prev_ratio"), F.col("ratio")).alias("step")
    )


def stale_price_runs(prices: DataFrame, min_rows: int = 5) -> DataFrame:
    """Maximal runs of consecutive rows with the same non-null close, at least ``min_rows`` long."""
    w = ticker_window()
    prev = F.lag("close").over(w)
    starts = prices.select(
        "ticker", "date", "close",
        F.when(F.col("close").isNull() | prev.isNull() | (F.col("close") != prev), 1).otherwise(0).alias("_start"),
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ).where(F.col("close").isNotNull())
    return runs.groupBy("ticker", "_run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("n_rows"), F.first("close").alias("close"),
    ).where(F.col("n_rows") >= min_rows).drop("_run")


def trading_calendar(prices: DataFrame) -> DataFrame:
    """Every date with a price row, with the number of rows and of rows with a close."""
    return prices.groupBy("date").agg(
        F.count(F.lit(1)).alias("n_tickers"), F.count("close").alias("n_with_close")
    )


def calendar_index(dates: DataFrame) -> DataFrame:
    """Distinct dates numbered 0, 1, 2, ... in order (``date, idx``).

    Numbered within each year by a window partitioned by year, offset by the
    count of all earlier years (one row per year).
    """
    d = dates.select("date").distinct().withColumn("_y", F.year("date"))
    within = d.withColumn("_i", F.row_number().over(Window.partitionBy("_y").orderBy("date")) - 1)
    per_year = d.groupBy("_y").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_year.select(
        "_y", F.coalesce(F.sum("_n").over(Window.orderBy("_y").rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)).alias("_off"),
    )
    return within.join(F.broadcast(offsets), "_y").select("date", (F.col("_i") + F.col("_off")).alias("idx"))


def ticker_spans(prices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: first and last date, rows, missing closes, and calendar positions of the span ends."""
    from equity_panel.operators.joins import size_checked_broadcast

    spans = prices.groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(F.col("close").isNull(), 1)).alias("n_null_close"),
    )
    cal = size_checked_broadcast(calendar)
    first = cal.select(F.col("date").alias("first_date"), F.col("idx").alias("first_idx"))
    last = cal.select(F.col("date").alias("last_date"), F.col("idx").alias("last_idx"))
    return spans.join(first, "first_date").join(last, "last_date")


def ticker_coverage(prices: DataFrame) -> DataFrame:
    """Per ticker: span, rows, missing closes and calendar days missing inside the span."""
    spans = ticker_spans(prices, calendar_index(prices))
    return spans.select(
        "ticker", "first_date", "last_date", "n_rows", "n_null_close",
        (F.col("last_idx") - F.col("first_idx") + 1 - F.col("n_rows")).alias("n_missing_days"),
    )


def missing_trading_days(prices: DataFrame) -> DataFrame:
    """Calendar days inside each ticker's span on which it has no row.

    A ticker's rows are numbered by the calendar; where the numbers of two
    neighbours leave a gap, the days between them are missing.  Only those days
    become rows.
    """
    from equity_panel.operators.joins import size_checked_broadcast

    cal = size_checked_broadcast(calendar_index(prices))
    before = F.lag("idx").over(Window.partitionBy("ticker").orderBy("idx"))
    gaps = prices.select("ticker", "date").join(cal, "date").select("ticker", "idx", before.alias("_before")).where(F.col("idx") > F.col("_before") + 1)
    missing = gaps.select("ticker", F.explode(F.sequence(F.col("_before") + 1, F.col("idx") - 1)).alias("idx"))
    return missing.join(cal, "idx").select("ticker", "date")


def unpivot_pairs(df: DataFrame, keys, pairs: dict, value_name: str, label_cols) -> DataFrame:
    """Stacks one column per label into rows of (label..., value)."""
    structs = [
        F.struct(*[F.lit(v).alias(n) for n, v in zip(label_cols, labels)], F.col(col).alias(value_name))
        for labels, col in pairs.items()
    ]
    return df.select(*keys, F.inline(F.array(*structs)))


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
