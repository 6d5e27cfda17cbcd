"""Research jobs: models of risk and return over the clean prices.

Each takes ``(spark, root)`` with ``root`` the folder of landed tables and returns a
DataFrame; none writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equity_panel.jobs import common
from equity_panel.operators import allocation, forecasts, regimes, regression
from equity_panel.operators.joins import join_factors
from equity_panel.operators.universe import current_universe
from equity_panel.plans.incremental import materialised


def return_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Each ticker's next return, forecast from its returns at six lags by a model of earlier years."""
    return forecasts.return_forecasts(materialised(common.returns(spark, root)))


def factor_risk_premia(spark: SparkSession, root: str) -> DataFrame:
    """What each of the five factors pays per unit of exposure, from daily fits across all tickers."""
    returns = materialised(common.returns(spark, root).select("ticker", "date", "return_1"))
    betas = regression.factor_betas(join_factors(returns, common.factors(spark, root)))
    return forecasts.factor_risk_premia(returns, betas)


def minimum_variance_portfolios(spark: SparkSession, root: str) -> DataFrame:
    """For each index, the weights of its current members that vary least under a five-factor model."""
    factors = materialised(common.factors(spark, root))
    exposed = allocation.exposures(join_factors(common.returns(spark, root).select("ticker", "date", "return_1"), factors))
    return allocation.minimum_variance_portfolios(
        current_universe(common.pages(spark, root)), exposed, allocation.factor_covariance(factors))


def volatility_regimes(spark: SparkSession, root: str) -> DataFrame:
    """Calm and turbulent periods in each ticker's history."""
    return regimes.volatility_regimes(common.returns(spark, root))
