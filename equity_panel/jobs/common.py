"""Shared inputs of the jobs: each job reads the landed tables under an input root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equity_panel.operators.landing import land_bars
from equity_panel.operators.returns import daily_returns
from equity_panel.sources import factors as factor_files
from equity_panel.sources.html import extract_universe
from equity_panel.sources.readers import read_bars, read_constituent_pages, read_dataset, read_factor_lines, table_path


def bars(spark: SparkSession, root: str) -> DataFrame:
    return read_bars(spark, table_path(root, "bars"))


def pages(spark: SparkSession, root: str) -> DataFrame:
    return read_constituent_pages(spark, table_path(root, "constituent_pages"))


def factor_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_factor_lines(spark, table_path(root, "factor_lines"))


def price_panel(spark: SparkSession, root: str) -> DataFrame:
    """The delivered wide price panel, with the columns of all its files."""
    return read_dataset(spark, table_path(root, "bars_wide"))


def landed(spark: SparkSession, root: str) -> DataFrame:
    """Clean daily prices derived from the landed bars."""
    return land_bars(bars(spark, root))


def returns(spark: SparkSession, root: str) -> DataFrame:
    """Six-lag daily returns of the clean prices."""
    from equity_panel.schemas import RETURNS_COLUMNS

    return daily_returns(landed(spark, root)).select(*RETURNS_COLUMNS)


def factors(spark: SparkSession, root: str) -> DataFrame:
    """Daily factors of the newest daily file from 2000 on, as fractions."""
    return factor_files.extract_factors(factor_lines(spark, root))


def universe(spark: SparkSession, root: str) -> DataFrame:
    return extract_universe(pages(spark, root))
