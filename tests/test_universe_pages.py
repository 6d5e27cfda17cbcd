"""Ticker lists from pages that were made up to be awkward."""

import datetime as dt

import pytest

from equity_panel.jobs import reports


def test_constant_factor_has_no_correlation(spark, monkeypatch):
    rows = [(dt.date(2020, 1, d), 0.5, float(d), float(-d), None, 1.0 * d * d) for d in range(1, 6)]
    factors = spark.createDataFrame(rows, "date date, mkt_rf double, smb double, hml double, rmw double, cma double")
    monkeypatch.setattr(reports.common, "factors", lambda *_: factors)
    found = {(r.factor_a, r.factor_b): r.corr for r in reports.factor_correlations(spark, "").collect()}
    assert found["mkt_rf", "smb"] is None and found["smb", "rmw"] is None
    assert found["smb", "hml"] == pytest.approx(-1)
