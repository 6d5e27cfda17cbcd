"""Small hand-built inputs that pin the edge cases of the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from equity_panel.functions import period_start
from equity_panel.operators.joins import year_month_grid
from equity_panel.operators.landing import land_bars, rule_counts
from equity_panel.operators.returns import daily_returns
from equity_panel.schemas import BARS, CONSTITUENT_PAGES, FACTOR_LINES
from equity_panel.sources.factors import extract_factors
from equity_panel.sources.readers import read_dataset
from equity_panel.sources.writers import write_monthly

D = dt.date


def test_returns_edge_cases(spark):
    rows = [
        ("A", D(2023, 12, 28), 100.0), ("A", D(2023, 12, 29), 110.0), ("A", D(2024, 1, 2), None),
        ("A", D(2024, 1, 3), 121.0), ("A", D(2024, 1, 4), 99.0),
        ("B", D(2023, 12, 29), None), ("B", D(2024, 1, 2), 50.0), ("B", D(2024, 1, 4), 25.0),
        ("C", D(2024, 1, 2), 0.0), ("C", D(2024, 1, 3), 10.0), ("C", D(2024, 1, 4), -5.0), ("C", D(2024, 1, 5), -20.0),
    ]
    df = spark.createDataFrame(rows[::-1], "ticker string, date date, close double")
    got = {(r.ticker, r.date): (r.return_1, r.return_2)
           for r in daily_returns(df, lags=(1, 2)).collect()}

    def r(v):
        return None if v is None else round(v, 6)

    want = {
        ("A", D(2023, 12, 28)): (None, None), ("A", D(2023, 12, 29)): (0.1, None),
        ("A", D(2024, 1, 2)): (0.0, 0.048809), ("A", D(2024, 1, 3)): (0.1, 0.048809),
        ("A", D(2024, 1, 4)): (-0.181818, -0.051317),
        ("B", D(2023, 12, 29)): (None, None), ("B", D(2024, 1, 2)): (None, None), ("B", D(2024, 1, 4)): (-0.5, None),
        ("C", D(2024, 1, 2)): (None, None), ("C", D(2024, 1, 3)): (None, None),
        ("C", D(2024, 1, 4)): (-1.5, None), ("C", D(2024, 1, 5)): (3.0, None),
    }
    assert {k: (r(a), r(b)) for k, (a, b) in got.items()} == want


def test_landing_rules_nan_and_latest_delivery(spark):
    t0 = dt.datetime(2024, 1, 3, 20, tzinfo=dt.timezone.utc)
    later = t0 + dt.timedelta(days=5)
    nan = float("nan")
    rows = [
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 1.0, 1.5, 1.4, 10, "X", "USD", "vendor_a", t0),
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 1.0, 1.6, 1.5, 10, "X", "USD", "vendor_b", later),   # revision wins
        ("AAA", D(2024, 1, 2), 1.0, 2.0, 1.0, -1.0, 1.5, 10, "X", "USD", "vendor_b", later + dt.timedelta(1)),
        ("aaa", D(2024, 1, 3), 1.0, 2.0, 1.0, 1.5, 1.4, 10, "X", "USD", "vendor_a", t0),     # bad ticker
        ("BBB", D(2024, 1, 6), 1.0, 2.0, 1.0, 1.5, 1.4, 10, "X", "USD", "vendor_a", t0),     # Saturday
        ("BBB", D(2024, 1, 3), 1.0, 1.0, 2.0, 1.5, 1.4, 10, "X", "USD", "vendor_a", t0),     # high < low
        ("CCC", D(2024, 1, 3), None, None, None, nan, None, None, "X", "USD", "vendor_a", t0),  # no values
        ("DDD", D(2024, 1, 3), 1.0, 2.0, 1.0, nan, 1.4, 10, "X", "USD", "vendor_a", t0),     # NaN close kept as NULL
        ("EEE", D(2024, 1, 3), 0.0, 0.0, 0.0, 0.0, 0.0, -5, "X", "USD", "vendor_a", t0),     # negative volume
    ]
    bars = spark.createDataFrame(rows, BARS)
    got = {(r.ticker, r.date): r.close for r in land_bars(bars).collect()}
    assert got == {("AAA", D(2024, 1, 2)): 1.6, ("DDD", D(2024, 1, 3)): None}
    counts = {r.reason: (r.n_rows, r.n_tickers) for r in rule_counts(bars).collect()}
    assert counts == {"bad_ticker": (1, 1), "weekend": (1, 1), "negative_price": (1, 1),
                      "negative_volume": (1, 1), "high_below_low": (1, 1)}


def _page(pid, url, ts, body, status=200):
    return (pid, url, ts, status, body)


def test_factor_file_parsing(spark):
    # a made-up daily factor file
    lines = [
        "A line of description, with a comma.", "", ",Mkt-RF,SMB,HML,RMW,CMA,RF",
        "19991231,    0.50,    0.10,    0.20,    0.30,    0.40,   0.020",
        "20240102,    1.25,   -0.50,    0.75,    0.10,   -0.20,   0.021\r",
        "20240103,        ,   -0.50,    0.75,    0.10,   -0.20,   0.021",
        "", "A closing notice",
    ]
    ts = dt.datetime(2024, 2, 1)
    df = spark.createDataFrame([(1, "five_factors_daily_x.csv", ts, i + 1, s) for i, s in enumerate(lines)],
                               FACTOR_LINES)
    got = {r.date: r for r in extract_factors(df).collect()}
    assert sorted(got) == [D(2024, 1, 2), D(2024, 1, 3)]
    r = got[D(2024, 1, 2)]
    assert (r.mkt_rf, r.smb, r.hml, r.rmw, r.cma) == pytest.approx((0.0125, -0.005, 0.0075, 0.001, -0.002))
    assert got[D(2024, 1, 3)].mkt_rf is None


def test_period_start(spark):
    df = spark.createDataFrame([("20240102",), ("202401",), ("2024",), ("junk",)], "k string")
    assert [r.p for r in df.select(period_start("k").alias("p")).collect()] == [
        D(2024, 1, 2), D(2024, 1, 1), D(2024, 1, 1), None]


def test_year_month_grid(spark):
    df = spark.createDataFrame([(D(2023, 12, d),) for d in (1, 2, 3)] + [(D(2024, 1, d),) for d in range(1, 10)],
                               "date date")
    got = sorted(tuple(r) for r in year_month_grid(df).collect())
    assert got == [(2023, 1, 0), (2023, 12, 3), (2024, 1, 9), (2024, 12, 0)]


def test_monthly_overwrite_replaces_only_written_partitions(spark, tmp_path):
    df = spark.createDataFrame([(D(2023, 12, 28), 1), (D(2023, 12, 29), 2), (D(2024, 1, 4), 3), (D(2024, 1, 5), 4)],
                               "date date, v int")
    path = str(tmp_path / "ds")
    write_monthly(df, path, cluster_by=("date",))
    write_monthly(df.where(F.col("date") == D(2024, 1, 4)), path, dynamic=True, cluster_by=("date",))
    got = {(r.year, r.month): r.n for r in spark.read.parquet(path).groupBy("year", "month").agg(
        F.count("*").alias("n")).collect()}
    assert got == {(2023, 12): 2, (2024, 1): 1}


def test_read_dataset_merges_schemas_and_pattern(spark, tmp_path):
    base = tmp_path / "raw"
    spark.createDataFrame([(1, "a")], "v int, a string").write.parquet(str(base / "2023" / "p_2023_1"))
    spark.createDataFrame([(2, "b")], "v int, b string").write.parquet(str(base / "2024" / "p_2024_1"))
    got = read_dataset(spark, str(base))
    assert set(got.columns) >= {"v", "a", "b"}
    assert got.count() == 2
