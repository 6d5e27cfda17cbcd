"""Per-ticker return windows.

All windows use ``partitionBy(ticker).orderBy(date)``: one hash shuffle on the
ticker and one sort, shared by every lag.  A ticker's partition holds one row
per trading day, so its size is bounded by the calendar, not by the data
volume; Spark's window buffer spills if it must.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.functions import geometric_return
from equity_panel.schemas import RETURN_LAGS


def ticker_window(ticker: str = "ticker", date: str = "date"):
    return Window.partitionBy(ticker).orderBy(date)


def forward_fill(c: str, ticker: str = "ticker", date: str = "date") -> Column:
    """Last non-null value at or before the row within a ticker; NULL before the first."""
    w = ticker_window(ticker, date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(F.col(c), ignorenulls=True).over(w)


def pct_change(c: str, lag: int, ticker: str = "ticker", date: str = "date") -> Column:
    """``p[t] / p[t - lag] - 1`` counting rows, NULL on a zero or missing base."""
    w = ticker_window(ticker, date)
    base = F.lag(F.col(c), lag).over(w)
    return F.when(base != 0, F.try_divide(F.col(c), base) - F.lit(1.0))


def multi_lag_returns(df: DataFrame, lags=RETURN_LAGS, price_col: str = "close", fill: bool = True,
                      ticker: str = "ticker", date: str = "date", prefix: str = "return_") -> DataFrame:
    """Adds one ``return_k`` per lag: the geometric mean return per row over k rows.

    ``return_k = (p / p_k) ** (1 / k) - 1`` where ``p`` is the price (carried
    forward over missing values when ``fill``) and ``p_k`` its value k rows
    earlier in the same ticker.  Lags count rows, not days.  The input columns
    are kept unchanged.  Rows without a ticker are dropped, as they belong to
    no series.
    """
    w = ticker_window(ticker, date)
    src = df.where(F.col(ticker).isNotNull())
    p = forward_fill(price_col, ticker, date) if fill else F.col(price_col)
    staged = src.withColumn("_p", p)
    rets = {f"{prefix}{k}": geometric_return(F.col("_p"), F.lag("_p", k).over(w), k) for k in lags}
    return staged.withColumns(rets).drop("_p")


def daily_returns(prices: DataFrame, lags=RETURN_LAGS, price_col: str = "close", fill: bool = True) -> DataFrame:
    """Price rows with ``return_1`` ... ``return_63`` beside them."""
    return multi_lag_returns(prices, lags, price_col, fill)


def cumulative_product(c: str, ticker: str | None = "ticker", date: str = "date") -> Column:
    """Running product of ``1 + c`` over non-null values up to the row (1.0 before any)."""
    spec = Window.partitionBy(ticker) if ticker else Window.partitionBy()
    w = spec.orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.coalesce(F.product(F.col(c) + F.lit(1.0)).over(w), F.lit(1.0))
