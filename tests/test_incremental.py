"""Returns brought up to date after a batch of prices."""

import datetime as dt

from equity_panel.operators.returns import daily_returns
from equity_panel.plans import incremental
from equity_panel.schemas import LANDED_COLUMNS, RETURNS_COLUMNS
from equity_panel.sources.writers import write_monthly


def test_only_rows_from_the_first_changed_price_on_are_kept(spark, tmp_path, monkeypatch):
    """Made-up prices of three tickers, of which one gets a new close near its end."""
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(120)]
    values = lambda ticker, i, close: {"ticker": ticker, "date": days[i], "open": 1.0, "high": 9.0, "low": 1.0, "close": close, "adj_close": close,
                                       "volume": i, "exchange": "X", "currency": "EUR", "loaded_at": dt.datetime(2020, 6, 1)}
    prices, returns = f"{tmp_path}/prices", f"{tmp_path}/returns"
    frame = lambda revised: spark.createDataFrame(
        [values(t, i, revised if (t, i) == ("B", 100) else None if i % 10 == 9 else 2.0 + i % 7) for t in "ABC" for i in range(120)],
        "ticker string, date date, open double, high double, low double, close double, "
        "adj_close double, volume long, exchange string, currency string, loaded_at timestamp")
    write_monthly(daily_returns(frame(3.0).select(*LANDED_COLUMNS)).select(*RETURNS_COLUMNS), returns)
    incremental.write_price_table(frame(5.0), prices)
    kept, materialised = [], incremental.materialised
    monkeypatch.setattr(incremental, "materialised", lambda df: kept.append(materialised(df)) or kept[-1])
    incremental.refresh_returns(spark, prices, returns, spark.createDataFrame([("B", days[100])], "ticker string, date date"))
    rows = lambda df: sorted(map(str, df.select(*RETURNS_COLUMNS).collect()))
    assert rows(spark.read.parquet(returns)) == rows(daily_returns(frame(5.0).select(*LANDED_COLUMNS)))
    assert max(df.count() for df in kept) == 20
