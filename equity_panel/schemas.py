"""Declared schemas of the landed inputs and the published datasets."""

from pyspark.sql import types as T

PRICE_FIELDS = ["open", "high", "low", "close", "adj_close"]
BAR_FIELDS = PRICE_FIELDS + ["volume"]
FACTORS = ["mkt_rf", "smb", "hml", "rmw", "cma"]
RETURN_LAGS = (1, 5, 10, 21, 42, 63)
RETURN_COLUMNS = [f"return_{k}" for k in RETURN_LAGS]

BARS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CONSTITUENT_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

FACTOR_LINES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Long daily prices as produced by landing (one row per ticker and date).
LANDED_COLUMNS = ["ticker", "date"] + BAR_FIELDS + ["exchange", "currency"]
PRICE_COLUMNS = ["ticker", "date"] + BAR_FIELDS
LONG_PRICE_COLUMNS = ["date", "ticker"] + BAR_FIELDS
RETURNS_COLUMNS = PRICE_COLUMNS + RETURN_COLUMNS
RETURNS_FACTORS_COLUMNS = RETURNS_COLUMNS + FACTORS

QUARANTINE_REASONS = [
    "bad_ticker",
    "weekend",
    "negative_price",
    "negative_volume",
    "high_below_low",
]
