"""Report jobs over the clean prices, returns, factors and constituent lists.

Each takes ``(spark, root)`` with ``root`` the folder of landed tables and
returns a DataFrame; none writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.jobs import common
from equity_panel.operators import performance as perf
from equity_panel.operators import quality
from equity_panel.operators import regression
from equity_panel.operators import universe as members
from equity_panel.operators.joins import join_factors, size_checked_broadcast
from equity_panel.operators.returns import daily_returns
from equity_panel.plans.incremental import materialised
from equity_panel.schemas import FACTORS
from equity_panel.sources import factors as factor_files


# ---- performance -----------------------------------------------------------

def monthly_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns compounded into calendar-month returns per ticker."""
    return perf.compound_returns(common.returns(spark, root), ("year", "month"), out="monthly_return")


def annual_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns compounded into calendar-year returns per ticker."""
    return perf.compound_returns(common.returns(spark, root), ("year",), out="annual_return")


def cumulative_return_index(spark: SparkSession, root: str) -> DataFrame:
    """Growth of one unit per ticker and day."""
    return perf.cumulative_return_index(common.returns(spark, root))


def rolling_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Annualised volatility over the last 21 and 63 rows."""
    return perf.rolling_volatility(common.returns(spark, root))


def max_drawdown(spark: SparkSession, root: str) -> DataFrame:
    """Deepest fall from a running peak per ticker, with peak and trough dates."""
    return perf.max_drawdown(common.landed(spark, root))


def excess_returns(spark: SparkSession, root: str) -> DataFrame:
    """One-day returns less the same day's risk-free rate."""
    rets = common.returns(spark, root).select("ticker", "date", "return_1")
    rf = factor_files.risk_free_rate(common.factor_lines(spark, root))
    joined = rets.join(size_checked_broadcast(rf), "date", "left")
    return joined.select(
        "ticker", "date", "return_1", "rf", (F.col("return_1") - F.col("rf")).alias("excess_return")
    )


def sharpe_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Annualised Sharpe ratio of daily excess returns per ticker and year."""
    return perf.sharpe_ratios(excess_returns(spark, root))


def equal_weight_index(spark: SparkSession, root: str) -> DataFrame:
    """Equal-weighted mean daily return across tickers and its compounded level."""
    return perf.equal_weight_index(common.returns(spark, root))


def market_beta_ew(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and year, beta of daily returns to the equal-weighted mean return."""
    rets = common.returns(spark, root)
    return perf.beta_to_series(rets, perf.equal_weight_index(rets))


def cross_sectional_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Per day, percentile rank of each ticker's 21-row return."""
    return perf.cross_sectional_ranks(common.returns(spark, root))


def momentum_deciles(spark: SparkSession, root: str) -> DataFrame:
    """Monthly 12-to-2 momentum deciles and their equal-weighted holding-month returns."""
    monthly = perf.compound_returns(common.returns(spark, root), ("year", "month"), out="monthly_return")
    return perf.momentum_deciles(monthly)


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """Per day, five largest gainers and losers."""
    return perf.top_movers(common.returns(spark, root))


def exchange_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange and day: breadth and traded value."""
    rets = daily_returns(common.landed(spark, root))
    return perf.exchange_daily_summary(rets)


def dollar_volume_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the twenty tickers with the greatest traded value."""
    return perf.dollar_volume_leaders(common.landed(spark, root))


def monthly_vwap(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: volume-weighted average close and total volume."""
    return perf.monthly_vwap(common.landed(spark, root))


def return_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose one-day return exceeds 25% in size."""
    return perf.return_outliers(common.returns(spark, root))


def adjustment_events(spark: SparkSession, root: str) -> DataFrame:
    """Dates where the adjusted-to-raw close ratio steps."""
    return perf.adjustment_events(common.landed(spark, root))


def stale_price_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five or more rows with an unchanged close."""
    return perf.stale_price_runs(common.landed(spark, root))


def trading_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dates with any clean price row and how many tickers traded."""
    return perf.trading_calendar(common.landed(spark, root))


def ticker_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: history span, rows, missing closes, missing trading days."""
    return perf.ticker_coverage(common.landed(spark, root))


def missing_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Trading days inside each ticker's history without a row."""
    return perf.missing_trading_days(common.landed(spark, root))


# ---- factor models ---------------------------------------------------------

def _returns_factors(spark: SparkSession, root: str) -> DataFrame:
    return join_factors(common.returns(spark, root), common.factors(spark, root))


def factor_betas(spark: SparkSession, root: str) -> DataFrame:
    """Whole-history five-factor fit per ticker."""
    return regression.factor_betas(_returns_factors(spark, root))


def rolling_factor_betas(spark: SparkSession, root: str) -> DataFrame:
    """Five-factor betas over the 252 most recent usable days."""
    return regression.rolling_factor_betas(_returns_factors(spark, root))


def idiosyncratic_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Residual volatility of monthly five-factor fits."""
    return regression.idiosyncratic_volatility(_returns_factors(spark, root))


# ---- data quality ----------------------------------------------------------

def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month of bar dates: repeats, re-deliveries, missing closes, invalid and late rows."""
    return quality.data_quality_report(common.bars(spark, root))


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys delivered in several versions with first and last close."""
    return quality.revision_report(common.bars(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per source and month: bars landed more than three days late and the longest delay."""
    return quality.late_arrivals(common.bars(spark, root))


# ---- index membership ------------------------------------------------------

def universe_changes(spark: SparkSession, root: str) -> DataFrame:
    """Tickers added and removed between consecutive snapshots of each list."""
    return members.universe_changes(common.pages(spark, root))


def constituent_history(spark: SparkSession, root: str) -> DataFrame:
    """Per list and ticker: first and last sighting and membership of the newest snapshot."""
    return members.constituent_history(common.pages(spark, root))


def universe_without_bars(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers with no clean price at all."""
    return members.listed_without_prices(common.pages(spark, root), common.landed(spark, root))


def point_in_time_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily returns of each list's members as known on each date."""
    rets = common.returns(spark, root).select("ticker", "date", "return_1")
    return members.point_in_time_members(rets, common.pages(spark, root))


def survivorship_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per day, equal-weighted return of today's members against all tickers."""
    current = members.current_universe(common.pages(spark, root)).select("ticker").distinct()
    rets = common.returns(spark, root).where(F.col("return_1").isNotNull())
    flagged = rets.join(
        size_checked_broadcast(current.withColumn("_member", F.lit(True))), "ticker", "left"
    )
    agg = flagged.groupBy("date").agg(
        F.avg("return_1").alias("ew_all"),
        F.count(F.when(F.col("_member"), 1)).alias("n_universe"),
        F.avg(F.when(F.col("_member"), F.col("return_1"))).alias("ew_universe"),
    )
    return agg.select("date", "ew_all", "n_universe", "ew_universe",
                      (F.col("ew_universe") - F.col("ew_all")).alias("gap"))


# ---- factors -----------------------------------------------------------------

def factor_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per year, Pearson correlation of each pair of the five daily factors."""
    f = common.factors(spark, root)
    pairs = [(a, b) for i, a in enumerate(FACTORS) for b in FACTORS[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n_{a}_{b}"), F.try_divide(
            F.covar_pop(a, b), F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b)))
        ).alias(f"c_{a}_{b}")]
    per_year = f.groupBy(F.year("date").alias("year")).agg(*aggs)
    structs = [
        F.struct(
            F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"),
            F.col(f"n_{a}_{b}").alias("n_obs"),
            F.when((F.col(f"n_{a}_{b}") >= 2) & ~F.isnan(F.col(f"c_{a}_{b}")), F.col(f"c_{a}_{b}")).alias("corr"),
        )
        for a, b in pairs
    ]
    return per_year.select("year", F.inline(F.array(*structs)))


def factor_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative growth of each factor from the first factor date."""
    return perf.running_product_by_date(common.factors(spark, root), FACTORS, prefix="cum_").select(
        "date", *[f"cum_{c}" for c in FACTORS]
    )


def factor_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly factor value against the sum and compounded value of that month's daily values."""
    lines = common.factor_lines(spark, root)
    cols = FACTORS + ["rf"]
    monthly = factor_files.extract_period_factors(lines, start=None, rescale=False, keep_rf=True).where(
        F.col("frequency") == "monthly"
    ).select(F.year("period_start").alias("year"), F.month("period_start").alias("month"), *cols)
    daily = factor_files.parse_daily_file(factor_files.latest_file(lines, "daily"), keep_rf=True)
    aggs = []
    for c in cols:
        aggs += [
            F.count(c).alias(f"n_{c}"),
            F.sum(c).alias(f"s_{c}"),
            ((F.product(F.lit(1.0) + F.col(c) / F.lit(100.0)) - F.lit(1.0)) * F.lit(100.0)).alias(f"p_{c}"),
        ]
    per_month = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(*aggs)
    joined = monthly.join(per_month, ["year", "month"])
    structs = [
        F.struct(
            F.lit(c).alias("factor"), F.col(c).alias("monthly_value"), F.col(f"n_{c}").alias("n_days"),
            F.col(f"s_{c}").alias("daily_sum"), F.col(f"p_{c}").alias("daily_compound"),
        )
        for c in cols
    ]
    return joined.select("year", "month", F.inline(F.array(*structs)))


# ---- feed approximations ---------------------------------------------------

def approx_return_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, approximate percentiles of one-day returns across tickers (1% rank error)."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    r = common.returns(spark, root).where(F.col("return_1").isNotNull())
    agg = r.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("return_1", qs, 10000).alias("_v"),
    )
    return agg.select(
        "date", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))),
        "n",
    ).select("date", "q", "n", "value")


def approx_distinct_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Per exchange and month, an approximate count of distinct delivered tickers (HyperLogLog++)."""
    bars = common.bars(spark, root)
    return bars.groupBy("exchange", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.approx_count_distinct("ticker", 0.01).alias("est_tickers")
    )


def approx_median_volume(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and year, an approximate median of daily volume (1% rank error)."""
    p = common.landed(spark, root).where(F.col("volume").isNotNull())
    return p.groupBy("ticker", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", 0.5, 10000).alias("median_volume"),
    )


def approx_volume_heavy_hitters(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Per month, tickers with at least 1% of all traded shares.

    Volume is pre-aggregated per ticker and month (partial aggregation), then
    each ticker's share is its sum over the month's total.  The shares are
    exact, so every ticker at or above the threshold is reported and none
    below it.
    """
    p = common.landed(spark, root).where(F.col("volume").isNotNull())
    per = p.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "ticker").agg(
        F.sum("volume").alias("_v")
    )
    totals = per.groupBy("year", "month").agg(F.sum("_v").alias("_t"))
    shares = per.join(size_checked_broadcast(totals), ["year", "month"])
    est = F.try_divide(F.col("_v").cast("double"), F.col("_t").cast("double"))
    return shares.select("year", "month", "ticker", est.alias("est_share")).where(F.col("est_share") >= threshold)


# ---- correlation structure ---------------------------------------------------

def correlation_components(spark: SparkSession, root: str, min_common: int = 250,
                           min_corr: float = 0.8) -> DataFrame:
    """Clusters of tickers connected by strongly correlated one-day returns."""
    from equity_panel.operators.correlation import connected_components, pairwise_correlations

    rets = common.returns(spark, root).select("ticker", "date", "return_1")
    series = rets.where(F.col("return_1").isNotNull()).select("ticker", "date", F.col("return_1").alias("value"))
    links = pairwise_correlations(series, min_common=min_common, min_corr=min_corr)
    return connected_components(rets.select("ticker").distinct(), links)


def index_correlation_matrix(spark: SparkSession, root: str, min_common: int = 60) -> DataFrame:
    """Pairwise return correlations between the members of each list's newest snapshot."""
    from equity_panel.operators.correlation import pairwise_correlations

    current = members.current_universe(common.pages(spark, root))
    rets = common.returns(spark, root).where(F.col("return_1").isNotNull())
    series = rets.join(size_checked_broadcast(current), "ticker").select(
        "url", "ticker", "date", F.col("return_1").alias("value")
    )
    return pairwise_correlations(series, groups=["url"], min_common=min_common)


# ---- risk models without a fixed output ----------------------------------------

def garch_volatility(spark: SparkSession, root: str) -> DataFrame:
    """GARCH(1,1) fit per ticker and its next-day volatility forecast."""
    from equity_panel.operators.volatility import garch_volatility as fit

    return fit(common.returns(spark, root))


def return_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Tickers grouped by five-factor betas and annualised volatility (k-means on standardised features)."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    betas = regression.factor_betas(_returns_factors(spark, root))
    vols = common.returns(spark, root).groupBy("ticker").agg(
        (F.stddev_samp("return_1") * F.lit(perf.ANNUALISATION)).alias("vol")
    )
    # one row per ticker, read by every round of the clustering
    feats = materialised(betas.join(vols, "ticker").where(F.col("vol").isNotNull()))
    cols = regression.BETA_NAMES + ["vol"]
    assembled = VectorAssembler(inputCols=cols, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(
        assembled).transform(assembled)
    n = max(1, min(k, feats.count()))
    model = KMeans(k=n, seed=seed, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select("ticker", F.col("cluster").cast("int"), *cols)


def principal_components(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Leading statistical factors of daily returns: loadings and variance per component."""
    from equity_panel.operators.components import principal_components as pca

    return pca(common.returns(spark, root).select("ticker", "date", "return_1"), k=k)
