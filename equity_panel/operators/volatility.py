"""Conditional volatility: a GARCH(1,1) fit per ticker.

Each ticker's one-day returns (bounded by the trading calendar) are gathered
into one row, and a task fits many tickers in one array pass.  The fit uses
variance targeting (the long-run variance is the sample variance) and
maximises the Gaussian likelihood over all alpha, beta >= 0 with a sum below
one: on a grid over the whole region first, then around each ticker's best
point in ever smaller steps.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

TICKERS_AT_ONCE = 64
GRID_STEP = 0.05
FINEST_STEP = 0.0005
GREATEST_SUM = 0.9995

GARCH_SCHEMA = (
    "ticker string, n_obs bigint, last_date date, status string, omega double, alpha double, beta double, "
    "persistence double, forecast_vol double, forecast_vol_annual double"
)


def _run(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray, var: np.ndarray):
    """Log likelihood and next-day variance; series in rows, parameter choices in columns, NaN after a series' end."""
    omega = var * (1.0 - alpha - beta)
    h = np.broadcast_to(var, alpha.shape).copy()
    likelihood = np.zeros(alpha.shape)
    for x in returns.T:
        square = np.square(x)[:, None]
        there = ~np.isnan(square)
        likelihood -= np.where(there, 0.5 * (np.log(h) + square / h), 0.0)
        h = np.where(there, omega + alpha * square + beta * h, h)
    return likelihood, h


def fit_garch(series: list[np.ndarray]) -> np.ndarray:
    """One row of (omega, alpha, beta, next-day variance) per series; none may be constant."""
    returns = np.full((len(series), max(map(len, series))), np.nan)
    for row, r in zip(returns, series):
        row[:len(r)] = r - r.mean()
    var = np.nanvar(returns, axis=1)[:, None]
    each = np.arange(len(series))
    steps = np.arange(0.0, 1.0, GRID_STEP)
    alpha, beta = (np.tile(g.ravel(), (len(series), 1)) for g in np.meshgrid(steps, steps))
    step = GRID_STEP
    while True:
        alpha, beta = np.clip(alpha, 0.0, GREATEST_SUM), np.clip(beta, 0.0, GREATEST_SUM)
        beta = np.minimum(beta, GREATEST_SUM - alpha)
        likelihood, h = _run(returns, alpha, beta, var)
        best = likelihood.argmax(axis=1)
        a, b = alpha[each, best], beta[each, best]
        if step < FINEST_STEP:
            return np.column_stack([var[:, 0] * (1.0 - a - b), a, b, h[each, best]])
        step /= 2.0
        around = np.arange(-2, 3) * step
        da, db = (g.ravel() for g in np.meshgrid(around, around))
        alpha, beta = a[:, None] + da, b[:, None] + db


def _fit_rows(frames, min_obs: int):
    for frame in frames:
        for start in range(0, len(frame), TICKERS_AT_ONCE):
            part = frame.iloc[start:start + TICKERS_AT_ONCE].reset_index(drop=True)
            series = [np.asarray(r, dtype=float) for r in part.pop("series")]
            part["status"] = ["too few returns" if len(r) < min_obs else "constant returns" if np.ptp(r) == 0 else "fitted"
                              for r in series]
            fitted = np.flatnonzero(part["status"] == "fitted")
            found = np.full((len(part), 4), np.nan)
            if len(fitted):
                found[fitted] = fit_garch([series[i] for i in fitted])
            omega, alpha, beta, h = found.T
            values = {"omega": omega, "alpha": alpha, "beta": beta, "persistence": alpha + beta,
                      "forecast_vol": np.sqrt(h), "forecast_vol_annual": np.sqrt(h * 252.0)}
            for name, value in values.items():
                part[name] = pd.Series(value, dtype="Float64").mask(np.isnan(value))
            yield part


def garch_volatility(returns: DataFrame, min_obs: int = 250) -> DataFrame:
    """GARCH(1,1) parameters and next-day volatility forecast, one row for every ticker.

    ``status`` says why a ticker has no fit: too few returns, or constant ones.
    """
    days = F.array_sort(F.collect_list(F.when(F.col("return_1").isNotNull(), F.struct("date", "return_1"))))
    per_ticker = returns.groupBy("ticker").agg(days.alias("days")).select(
        "ticker", F.size("days").cast("long").alias("n_obs"), F.array_max("days.date").alias("last_date"),
        F.col("days.return_1").alias("series"))
    return per_ticker.mapInPandas(lambda frames: _fit_rows(frames, min_obs), GARCH_SCHEMA)
