"""Portfolios of least variance under a factor model of risk.

The covariance of two members is ``b_i' F b_j``, plus the member's own variance ``d_i``
on the diagonal.  By the Woodbury identity its inverse needs only the sums of ``b b' / d``,
``b / d`` and ``1 / d`` over an index's members and one system per factor, so no matrix
of all members is ever built.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.operators.joins import size_checked_broadcast
from equity_panel.operators.regression import BETA_NAMES, fit_stats, pairs, stat_terms, usable
from equity_panel.schemas import FACTORS
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)


def factor_covariance(factors: DataFrame) -> np.ndarray:
    """Sample covariance of the factors over the dates that have all of them."""
    k = len(FACTORS)
    row = factors.dropna(subset=FACTORS).agg(*[F.covar_samp(FACTORS[i], FACTORS[j]) for i, j in pairs(k)]).first()
    out = np.zeros((k, k))
    for (i, j), value in zip(pairs(k), row):
        out[i, j] = out[j, i] = np.nan if value is None else value
    return out


def exposures(returns_factors: DataFrame, min_obs: int = 30) -> DataFrame:
    """``ticker``, its five betas and ``own_variance``, that of the residuals; tickers whose return never changes are left out."""
    sums = usable(returns_factors).groupBy("ticker").agg(
        *[F.sum(term).alias(name) for name, term in stat_terms().items()], (F.min("return_1") < F.max("return_1")).alias("moves"))
    fits = fit_stats(sums.where("moves"), ["ticker"], min_obs)
    return fits.select("ticker", *BETA_NAMES, (F.col("ssr") / (F.col("n_obs") - len(FACTORS) - 1)).alias("own_variance"))


def minimum_variance_portfolios(members: DataFrame, exposed: DataFrame, covariance: np.ndarray) -> DataFrame:
    """``url, ticker, weight, portfolio_variance`` of the members (``url, ticker``) that have exposures.

    The weights of an index add up to 1 and may be negative.  Members whose returns the
    factors explain to the last digit have no risk of their own and are left out.
    """
    k = len(BETA_NAMES)
    held = size_checked_broadcast(members.distinct().join(exposed.where("own_variance > 0"), "ticker"))
    share = 1 / F.col("own_variance")
    sums = held.groupBy("url").agg(
        F.sum(share).alias("total"), *[F.sum(F.col(b) * share).alias(f"b{i}") for i, b in enumerate(BETA_NAMES)],
        *[F.sum(F.col(BETA_NAMES[i]) * F.col(BETA_NAMES[j]) * share).alias(f"bb{i}{j}") for i, j in pairs(k)])

    def solve(batches):
        for sums in batches:
            inner = np.zeros((len(sums), k, k))
            for i, j in pairs(k):
                inner[:, i, j] = inner[:, j, i] = sums[f"bb{i}{j}"]
            b = sums[[f"b{i}" for i in range(k)]].to_numpy()
            hedge = np.linalg.solve(np.eye(k) + covariance @ inner, (b @ covariance)[:, :, None])[:, :, 0]
            yield pd.DataFrame({"url": sums["url"], "hedge": list(hedge), "variance": 1 / (sums["total"] - (b * hedge).sum(axis=1))})

    solved = sums.mapInPandas(solve, "url string, hedge array<double>, variance double")
    hedged = sum((F.col(b) * F.col("hedge")[i] for i, b in enumerate(BETA_NAMES)), F.lit(0.0))
    return held.join(F.broadcast(solved), "url").select(
        "url", "ticker", ((1 - hedged) * share * F.col("variance")).alias("weight"), F.col("variance").alias("portfolio_variance"))
