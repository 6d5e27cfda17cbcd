"""Forecasts, premia, portfolios and regimes against plain NumPy."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from equity_panel.jobs import common, reports, research
from equity_panel.operators import allocation, forecasts, performance, regimes
from equity_panel.schemas import FACTORS, RETURN_COLUMNS

from conftest import data_dir

BETAS = ["beta_mkt", "beta_smb", "beta_hml", "beta_rmw", "beta_cma"]


@pytest.fixture(scope="module")
def returns(spark):
    rows = common.returns(spark, data_dir("sf0.001")).select("ticker", "date", *RETURN_COLUMNS).toPandas()
    return rows.sort_values(["ticker", "date"], ignore_index=True)


@pytest.fixture(scope="module")
def joined(spark):
    return reports._returns_factors(spark, data_dir("sf0.001")).toPandas()


def fitted(x, y):
    x = np.column_stack([np.ones(len(x)), x])
    coef, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    return coef if rank == x.shape[1] else None


def test_forecasts_equal_a_fit_for_every_year(spark, returns):
    rows = returns.assign(actual=returns.groupby("ticker")["return_1"].shift(-1), known=returns.groupby("ticker")["date"].shift(-1))
    whole = rows.dropna(subset=RETURN_COLUMNS)
    want = {}
    for year in {d.year for d in whole["date"]}:
        train = whole.dropna(subset=["actual"])
        train = train[train["known"] < dt.date(year, 1, 1)]
        coef = fitted(train[RETURN_COLUMNS], train["actual"]) if len(train) > 6 else None
        if coef is not None:
            for r in whole[[d.year == year for d in whole["date"]]].itertuples():
                want[r.ticker, r.date] = (len(train), coef[0] + coef[1:] @ [getattr(r, c) for c in RETURN_COLUMNS], r.actual)
    got = {(r.ticker, r.date): (r.n_train, r.forecast, r.actual) for r in research.return_forecasts(spark, data_dir("sf0.001")).collect()}
    assert got.keys() == want.keys() and got
    for key, (n, forecast, actual) in got.items():
        assert n == want[key][0] and forecast == pytest.approx(want[key][1], rel=1e-6, abs=1e-10)
        assert actual == want[key][2] or actual is None and np.isnan(want[key][2])


def test_later_prices_never_change_earlier_forecasts(spark, returns):
    cut = dt.date(2026, 1, 1)
    changed = returns.copy()
    changed.loc[changed["date"] >= cut, RETURN_COLUMNS] *= 3
    tables = [spark.createDataFrame(t).replace(float("nan"), None) for t in (returns, changed)]
    before = [{(r.ticker, r.date): r.forecast for r in forecasts.return_forecasts(t).where(f"date < '{cut}'").collect()}
              for t in tables]
    assert before[0] and before[0] == pytest.approx(before[1], rel=1e-9)


def test_premia_equal_a_fit_for_every_date(spark, returns, joined):
    betas = {}
    for ticker, g in joined.dropna(subset=["return_1", *FACTORS]).groupby("ticker"):
        if len(g) >= 30:
            betas[ticker] = fitted(g[FACTORS], g["return_1"])[1:]
    coefs = []
    for _, g in returns.dropna(subset=["return_1"]).groupby("date"):
        g = g[g["ticker"].isin(betas)]
        coef = fitted(np.array([betas[t] for t in g["ticker"]]), g["return_1"]) if len(g) >= 7 else None
        if coef is not None:
            coefs.append(coef)
    rows = research.factor_risk_premia(spark, data_dir("sf0.001")).collect()
    assert [r.factor for r in rows] == ["intercept", *FACTORS]
    assert {r.n_dates for r in rows} == {len(coefs)}
    if len(coefs) > 1:
        mean, spread = np.mean(coefs, axis=0), np.std(coefs, axis=0, ddof=1)
        assert [r.premium for r in rows] == pytest.approx(mean, rel=1e-6)
        assert [r.t_stat for r in rows] == pytest.approx(mean / spread * np.sqrt(len(coefs)), rel=1e-6)


def test_premia_of_made_up_tickers(spark):
    """Returns made of known premia give them back; without data there are six rows all the same."""
    rng = np.random.default_rng(1)
    exposure = rng.normal(size=(12, 5))
    premia = rng.normal(size=(3, 6))
    betas = spark.createDataFrame(pd.DataFrame(exposure, columns=BETAS).assign(ticker=[f"T{i}" for i in range(12)]))
    rows = [(f"T{i}", dt.date(2020, 1, 1 + d), float(premia[d, 0] + exposure[i] @ premia[d, 1:])) for i in range(12) for d in range(3)]
    some = spark.createDataFrame(rows, "ticker string, date date, return_1 double")
    got = forecasts.factor_risk_premia(some, betas).collect()
    assert [r.premium for r in got] == pytest.approx(premia.mean(axis=0))
    assert [r.t_stat for r in got] == pytest.approx(premia.mean(axis=0) / premia.std(axis=0, ddof=1) * 3 ** .5)
    assert [tuple(r)[1:] for r in forecasts.factor_risk_premia(some.limit(0), betas).collect()] == [(0, None, None)] * 6


def test_portfolios_equal_a_dense_solution(spark, joined):
    rows = research.minimum_variance_portfolios(spark, data_dir("sf0.001")).toPandas()
    factors = common.factors(spark, data_dir("sf0.001")).toPandas().dropna()
    covariance = np.cov(factors[FACTORS].to_numpy(), rowvar=False)
    assert len(rows)
    for _, index in rows.groupby("url"):
        betas, own = [], []
        for ticker in index["ticker"]:
            g = joined[joined["ticker"] == ticker].dropna(subset=["return_1", *FACTORS])
            coef = fitted(g[FACTORS], g["return_1"])
            betas.append(coef[1:])
            own.append(((g["return_1"] - coef[0] - g[FACTORS].to_numpy() @ coef[1:]) ** 2).sum() / (len(g) - 6))
        dense = np.array(betas) @ covariance @ np.array(betas).T + np.diag(own)
        weights = np.linalg.solve(dense, np.ones(len(own)))
        assert index["weight"].to_numpy() == pytest.approx(weights / weights.sum(), rel=1e-6, abs=1e-9)
        assert index["portfolio_variance"].to_numpy() == pytest.approx(np.full(len(own), 1 / weights.sum()), rel=1e-6)


def test_a_single_member_has_all_the_weight(spark):
    exposed = spark.createDataFrame([("A", *[0.5] * 5, 0.01), ("B", *[1.0] * 5, 0.02)], ["ticker", *BETAS, "own_variance"])
    members = spark.createDataFrame([("x", "A"), ("x", "A"), ("x", "missing"), ("y", "missing")], "url string, ticker string")
    row, = allocation.minimum_variance_portfolios(members, exposed, np.eye(5) * 0.1).collect()
    assert (row.url, row.ticker) == ("x", "A") and row.weight == pytest.approx(1) and row.portfolio_variance == pytest.approx(0.135)


def cost_of(returns, starts, penalty):
    parts = np.split(returns, starts[1:])
    return sum(len(p) * np.log(max((p * p).mean(), 1e-12)) for p in parts) + penalty * (len(parts) - 1)


def exhaustive(returns, shortest, penalty):
    """The least cost of all divisions, without leaving any out."""
    best = [-penalty] + [np.inf] * len(returns)
    for end in range(shortest, len(returns) + 1):
        best[end] = min(best[s] + cost_of(returns[s:end], [0], 0) + penalty for s in range(end - shortest + 1) if best[s] < np.inf)
    return best[-1]


@pytest.mark.parametrize("seed", range(6))
def test_regimes_are_the_cheapest_of_all_divisions(seed):
    rng = np.random.default_rng(seed)
    returns = np.concatenate([rng.normal(scale=s, size=rng.integers(5, 60)) for s in rng.choice([0.003, 0.01, 0.05], 6)])
    if seed % 3 == 0:
        returns[20:50] = 0  # a price that doesn't move
    for penalty in (0.5, 3 * np.log(len(returns))):
        starts = regimes.best_division(returns, 7, penalty)
        assert min(np.diff([*starts, len(returns)])) >= 7
        assert cost_of(returns, starts, penalty) == pytest.approx(exhaustive(returns, 7, penalty), abs=1e-6)


@pytest.mark.parametrize("scales", [[0.02], [0.02, 0.002, 0.03]])
def test_few_places_are_compared_in_a_long_history(scales, monkeypatch):
    """Made-up returns of 21 years; a steady history must not compare every place with all before it."""
    rng, kept, still_needed = np.random.default_rng(3), [], regimes.still_needed
    monkeypatch.setattr(regimes, "still_needed", lambda *a: kept.append(still_needed(*a)) or kept[-1])
    returns = np.concatenate([rng.normal(scale=s, size=5400 // len(scales)) for s in scales])
    starts = regimes.best_division(returns, 21, 3 * np.log(len(returns)))
    assert len(starts) == len(scales) and np.allclose(starts, np.arange(len(scales)) * 5400 // len(scales), atol=40)
    assert max(map(len, kept)) < 1000 and np.mean([k.sum() for k in kept]) < 100


def test_every_return_is_in_one_regime(spark, returns):
    rows = research.volatility_regimes(spark, data_dir("sf0.001")).toPandas()
    known = returns.dropna(subset=["return_1"])
    assert rows["n_returns"].sum() == len(known) and set(rows["ticker"]) == set(known["ticker"])
    for ticker, g in rows.sort_values("regime").groupby("ticker"):
        own = known[known["ticker"] == ticker]
        assert list(g["regime"]) == list(range(1, len(g) + 1))
        assert len(g) == 1 or g["n_returns"].min() >= 21
        for r in g.itertuples():
            part = own[(own["date"] >= r.start_date) & (own["date"] <= r.end_date)]["return_1"]
            assert len(part) == r.n_returns and r.volatility == pytest.approx(np.sqrt(252 * (part ** 2).mean()))


def test_missing_days_lie_between_a_ticker_s_rows(spark):
    """Made-up prices; only missing days become rows, so nothing expands whole histories."""
    days = [dt.date(2020, 12, 28) + dt.timedelta(days=i) for i in range(9)]
    rows = [("A", d, 1.0) for d in days] + [("B", days[i], None) for i in (1, 2, 5, 5, 8)] + [("C", days[3], 1.0)]
    missing = performance.missing_trading_days(spark.createDataFrame(rows, "ticker string, date date, close double"))
    assert sorted(map(tuple, missing.collect())) == [("B", days[i]) for i in (3, 4, 6, 7)]
    assert "LeftAnti" not in missing._jdf.queryExecution().toString()


def test_clusters_are_made_from_stored_features(spark):
    plan = reports.return_clusters(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "LogicalRDD" in plan and "loaded_at" not in plan
