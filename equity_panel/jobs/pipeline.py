"""Jobs of the daily pipeline.  Each takes ``(spark, root)``, where ``root`` is
the folder holding the landed tables (``bars.parquet``, ``bars_wide.parquet``,
``constituent_pages.parquet``, ``factor_lines.parquet``), and returns a
DataFrame.  Jobs that publish a dataset write it under a fresh run folder in
the session's shared checkpoint directory and return what they wrote, read
back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.jobs import common
from equity_panel.operators.joins import asof_join, join_factors, year_month_grid
from equity_panel.operators.landing import land_bars as land
from equity_panel.operators.landing import delivery_versions, quarantine, rule_counts
from equity_panel.operators.reshape import drop_empty_rows, filter_date_range, wide_cells, wide_shape
from equity_panel.operators.reshape import transform_prices as stack_prices
from equity_panel.operators.returns import daily_returns as add_returns
from equity_panel.operators.universe import current_universe
from equity_panel.plans import refresh
from equity_panel.plans.incremental import materialised
from equity_panel.schemas import (
    FACTORS,
    LANDED_COLUMNS,
    LONG_PRICE_COLUMNS,
    RETURN_COLUMNS,
    RETURNS_COLUMNS,
    RETURNS_FACTORS_COLUMNS,
)
from equity_panel.session import run_folder
from equity_panel.sources import factors as factor_files
from equity_panel.sources.panels import stack_panels, stored_cells, wide_panels, write_panels
from equity_panel.sources.readers import read_dataset, table_path, union_frames
from equity_panel.sources.writers import write_monthly, write_table, write_yearly


def land_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily prices: invalid bars quarantined, latest valid delivery per ticker and date.

    Writes ``prices`` and ``quarantine`` partitioned by year and month and
    returns the prices as written.
    """
    out = run_folder(spark, "land_bars")
    bars = common.bars(spark, root)
    write_monthly(quarantine(bars), f"{out}/quarantine")
    write_monthly(land(bars), f"{out}/prices")
    return spark.read.parquet(f"{out}/prices").select(*LANDED_COLUMNS)


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and tickers of the landed bars breaking each validation rule."""
    return rule_counts(common.bars(spark, root))


def extract_universe(spark: SparkSession, root: str) -> DataFrame:
    """Ticker list of every status-200 constituents page, written as a table."""
    out = run_folder(spark, "extract_universe")
    write_table(common.universe(spark, root), f"{out}/universe")
    return spark.read.parquet(f"{out}/universe").select("page_id", "url", "fetched_at", "position", "ticker")


def extract_factors(spark: SparkSession, root: str) -> DataFrame:
    """Daily factors of the newest daily file from 2000 on, as fractions, written by month."""
    out = run_folder(spark, "extract_factors")
    write_monthly(common.factors(spark, root), f"{out}/factors", cluster_by=("date",))
    return spark.read.parquet(f"{out}/factors").select("date", *FACTORS)


def extract_period_factors(spark: SparkSession, root: str) -> DataFrame:
    """Monthly and annual factors of the newest monthly file, keyed by frequency and period start."""
    return factor_files.extract_period_factors(common.factor_lines(spark, root))


def upsert_factors(spark: SparkSession, root: str) -> DataFrame:
    """All daily factor vintages merged: each date from the newest file that has it."""
    out = run_folder(spark, "upsert_factors")
    merged = factor_files.merge_factor_vintages(common.factor_lines(spark, root))
    write_monthly(merged, f"{out}/factors", cluster_by=("date",))
    return spark.read.parquet(f"{out}/factors").select("date", *FACTORS, "file_id")


def transform_prices(spark: SparkSession, root: str) -> DataFrame:
    """The raw wide panel (all files, schemas merged) as long daily prices, written by month."""
    out = run_folder(spark, "transform_prices")
    wide = read_dataset(spark, table_path(root, "bars_wide"))
    write_monthly(stack_prices(wide), f"{out}/prices")
    return spark.read.parquet(f"{out}/prices").select(*LONG_PRICE_COLUMNS)


def read_raw_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Shape of the raw wide dataset per date: rows, non-null cells and tickers with any value."""
    return wide_shape(read_dataset(spark, table_path(root, "bars_wide")))


def daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Six-lag geometric mean daily returns beside the price fields, written by month."""
    out = run_folder(spark, "daily_returns")
    write_monthly(common.returns(spark, root), f"{out}/returns")
    return spark.read.parquet(f"{out}/returns").select(*RETURNS_COLUMNS)


def returns_with_factors(spark: SparkSession, root: str) -> DataFrame:
    """Every return row with the same day's five factors (left join on the exact date), written by year."""
    out = run_folder(spark, "returns_with_factors")
    joined = join_factors(common.returns(spark, root), common.factors(spark, root))
    write_yearly(joined.select(*RETURNS_FACTORS_COLUMNS), f"{out}/returns_factors")
    return spark.read.parquet(f"{out}/returns_factors").select(*RETURNS_FACTORS_COLUMNS)


def returns_adjusted(spark: SparkSession, root: str) -> DataFrame:
    """Six-lag returns on the dividend-adjusted close."""
    prices = common.landed(spark, root).select("ticker", "date", "adj_close")
    return add_returns(prices, price_col="adj_close").select("ticker", "date", "adj_close", *RETURN_COLUMNS)


def returns_unfilled(spark: SparkSession, root: str) -> DataFrame:
    """Six-lag returns without carrying closes over gaps."""
    prices = common.landed(spark, root).select("ticker", "date", "close")
    return add_returns(prices, fill=False).select("ticker", "date", "close", *RETURN_COLUMNS)


def returns_with_latest_factors(spark: SparkSession, root: str) -> DataFrame:
    """Returns joined to the latest factor row on or before each date."""
    rets = common.returns(spark, root).select("ticker", "date", "return_1")
    joined = asof_join(rets, common.factors(spark, root))
    return joined.select("ticker", "date", "return_1", "factor_date", *FACTORS)


def period_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every (year seen, month seen) pair of the returns with its row count, zero where missing."""
    return year_month_grid(common.returns(spark, root).select("date"))


def universe_prices(spark: SparkSession, root: str, start: dt.date = dt.date(2010, 1, 1),
                    end: dt.date | None = None) -> DataFrame:
    """Clean prices of the current index universe from ``start`` (before ``end``)."""
    members = current_universe(common.pages(spark, root)).select("ticker").distinct()
    prices = filter_date_range(common.landed(spark, root), start, end)
    from equity_panel.operators.joins import size_checked_broadcast

    return prices.join(size_checked_broadcast(members), "ticker", "left_semi").select(*LANDED_COLUMNS)


def wide_long_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Clean prices pivoted to the raw wide layout over all tickers, then stacked back.

    The result equals the clean rows having any field, field values unchanged.
    """
    prices = materialised(common.landed(spark, root).select(*LONG_PRICE_COLUMNS))
    return drop_empty_rows(stack_panels(spark, wide_panels(prices))).select(*LONG_PRICE_COLUMNS)


def extract_prices_wide(spark: SparkSession, root: str) -> DataFrame:
    """Clean prices of all tickers in the wide layout, written by month; returned as cell names and values per date."""
    out = run_folder(spark, "extract_prices_wide")
    prices = materialised(common.landed(spark, root).select(*LONG_PRICE_COLUMNS))
    write_panels(prices, f"{out}/prices_wide")
    return stored_cells(spark, f"{out}/prices_wide")


def extract_index_prices(spark: SparkSession, root: str, start: dt.date | None = dt.date(2010, 1, 1),
                         end: dt.date | None = None) -> DataFrame:
    """From each index's newest member page to the stored wide prices of its members.

    Writes one wide dataset per index, by year and month, from ``start`` on and before
    ``end``.  Returns their rows as cell names and values per url and date.
    """
    prices = filter_date_range(common.landed(spark, root), start, end)
    paths = refresh.write_index_prices(current_universe(common.pages(spark, root)), prices, run_folder(spark, "extract_index_prices"))
    nothing = spark.createDataFrame([], "url string, date date, cell_names array<string>, cell_values array<double>")
    return union_frames([nothing, *[wide_cells(spark.read.parquet(path)).withColumn("url", F.lit(url)) for url, path in paths.items()]])


def _refreshed(spark: SparkSession, root: str, out: str) -> DataFrame:
    return refresh.full_refresh(spark, common.bars(spark, root), common.pages(spark, root),
                                common.factor_lines(spark, root), common.price_panel(spark, root), out)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole daily run into a fresh output root; returns the factor-joined returns."""
    return _refreshed(spark, root, run_folder(spark, "full_refresh"))


def publish_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Runs the full refresh and returns the manifest it wrote beside the datasets."""
    out = run_folder(spark, "publish_manifest")
    _refreshed(spark, root, out)
    return spark.read.schema(
        "zone string, dataset string, year int, month int, n_files bigint, n_rows bigint"
    ).json(f"{out}/manifest")


def read_period(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The latest year (or a given year or month) of the stored returns with factors, read without the rest."""
    out = run_folder(spark, "read_period")
    joined = join_factors(common.returns(spark, root), common.factors(spark, root))
    write_yearly(joined.select(*RETURNS_FACTORS_COLUMNS), refresh.dataset_path(out, "returns_factors"))
    return refresh.read_period(spark, out, year=year, month=month).select(*RETURNS_FACTORS_COLUMNS)


def price_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every valid delivery of each price with the time span in which it was the current one."""
    return delivery_versions(common.bars(spark, root))
