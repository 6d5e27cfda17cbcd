"""Factor regressions and GARCH against brute-force NumPy results."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from equity_panel.jobs import reports
from equity_panel.operators.volatility import fit_garch, garch_volatility
from equity_panel.schemas import FACTORS

from conftest import data_dir


@pytest.fixture(scope="module")
def panel(spark):
    df = reports._returns_factors(spark, data_dir("sf0.01"))
    cond = F.col("return_1").isNotNull()
    for f in FACTORS:
        cond = cond & F.col(f).isNotNull()
    return df, df.where(cond).select("ticker", "date", "return_1", *FACTORS).toPandas()


def _ols(g):
    x = np.column_stack([np.ones(len(g))] + [g[f].to_numpy() for f in FACTORS])
    y = g["return_1"].to_numpy()
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ coef
    return coef, float(resid @ resid), float(((y - y.mean()) ** 2).sum())


@pytest.mark.parametrize("alpha, beta", [(0.08, 0.9), (0.3, 0.3)])
def test_garch_recovers_simulated_parameters(alpha, beta):
    # a made-up GARCH(1,1) series with known parameters, beside a shorter one
    rng = np.random.default_rng(3)
    var = 1e-4
    omega = var * (1 - alpha - beta)
    h, out = var, []
    for _ in range(6000):
        x = rng.standard_normal() * np.sqrt(h)
        out.append(x)
        h = omega + alpha * x * x + beta * h
    (_, a, b, _), short = fit_garch([np.array(out), np.array(out[:500])])
    assert a == pytest.approx(alpha, abs=0.05)
    assert b == pytest.approx(beta, abs=0.08)
    assert short == pytest.approx(fit_garch([np.array(out[:500])])[0])


def test_garch_gives_every_ticker_a_row(spark):
    # made-up returns: one ticker to fit, one constant, one too short, one without any
    rng = np.random.default_rng(5)
    days = [dt.date(2020, 1, 1) + dt.timedelta(i) for i in range(60)]
    rows = [("A", d, float(x)) for d, x in zip(days, rng.standard_normal(60))]
    rows += [("B", d, 0.5) for d in days] + [("C", days[0], 0.1), ("D", days[0], None)]
    got = {r.ticker: r for r in garch_volatility(
        spark.createDataFrame(rows, "ticker string, date date, return_1 double"), min_obs=50).collect()}
    assert {t: (r.status, r.n_obs) for t, r in got.items()} == {
        "A": ("fitted", 60), "B": ("constant returns", 60), "C": ("too few returns", 1), "D": ("too few returns", 0)}
    assert got["A"].forecast_vol > 0 and got["A"].last_date == days[-1]
    assert got["B"].alpha is None and got["D"].last_date is None
