"""Forecasts of the next return, and what exposure to the factors has paid.

Both are least-squares fits from sums (see ``regression``).  The forecasts' sums are
kept per year and added up over the years before, so every year has a model of its own
from one pass over the returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.operators.joins import size_checked_broadcast
from equity_panel.operators.regression import BETA_NAMES, aggregate_stats, fit_stats
from equity_panel.schemas import FACTORS, RETURN_COLUMNS


def return_forecasts(returns: DataFrame, lags=RETURN_COLUMNS) -> DataFrame:
    """Each row's fitted next return, by a model of all tickers that knows earlier years only.

    A row's ``actual`` is the ticker's ``return_1`` one row later.  The model of a year
    rests on the ``n_train`` rows whose next row is dated before it; years whose model
    has no unique solution, and rows that lack one of the ``lags``, get no forecast.
    """
    next_row = Window.partitionBy("ticker").orderBy("date")
    rows = returns.select("ticker", "date", *lags, F.lead("return_1").over(next_row).alias("actual"),
                          F.year(F.lead("date").over(next_row)).alias("known_in"))
    sums = aggregate_stats(rows, ["known_in"], "actual", lags).withColumnRenamed("known_in", "year")
    names = [c for c in sums.columns if c != "year"]
    years = rows.select(F.year("date").alias("year")).distinct().join(sums, "year", "full")
    # one row a year, so a single task can add them up
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    trained = years.select("year", *[F.sum(c).over(before).alias(c) for c in names]).where(F.col("n") > 0)
    slopes = [f"slope_{c}" for c in lags]
    models = fit_stats(trained, ["year"], len(lags) + 1, slopes)
    forecast = sum((F.col(s) * F.col(c) for s, c in zip(slopes, lags)), F.col("alpha"))
    return rows.dropna(subset=list(lags)).withColumn("year", F.year("date")).join(size_checked_broadcast(models), "year").select(
        "ticker", "date", F.col("n_obs").alias("n_train"), forecast.alias("forecast"), "actual")


def factor_risk_premia(returns: DataFrame, betas: DataFrame, min_tickers: int = 7) -> DataFrame:
    """What a unit of exposure to each factor earned a day, and how sure that is.

    Every date's returns are fitted on the tickers' ``betas``; the coefficients are then
    averaged over the dates with ``min_tickers`` tickers and a unique solution.  Returns
    ``factor, n_dates, premium, t_stat``: always six rows, the intercept first.
    """
    exposed = returns.select("ticker", "date", "return_1").join(size_checked_broadcast(betas.select("ticker", *BETA_NAMES)), "ticker")
    daily = fit_stats(aggregate_stats(exposed, ["date"], "return_1", BETA_NAMES), ["date"], min_tickers)
    moments = [F.struct(F.lit(name).alias("factor"), F.count(c).alias("n_dates"), F.avg(c).alias("premium"), F.stddev_samp(c).alias("spread"))
               for name, c in zip(["intercept", *FACTORS], ["alpha", *BETA_NAMES])]
    error = F.nullif(F.col("spread"), F.lit(0.0)) / F.sqrt("n_dates")
    return daily.agg(F.array(*moments).alias("rows")).select(F.inline("rows")).select(
        "factor", "n_dates", "premium", F.when(F.col("n_dates") > 1, F.col("premium") / error).alias("t_stat"))
