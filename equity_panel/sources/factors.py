"""Parsing of downloaded five-factor files stored one line per row.

A factor file is a few description lines, a header, then data lines of a
period key (``yyyyMMdd``, ``yyyyMM`` or ``yyyy``) and six numbers in percent:
Mkt-RF, SMB, HML, RMW, CMA and RF.  Lines are parsed with built-in string
functions, so any number of files and vintages parse in parallel.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.schemas import FACTORS

# Column order of the numbers on a data line.
FILE_COLUMNS = FACTORS + ["rf"]

DEFAULT_START = dt.date(2000, 1, 1)


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.trim(F.get(parts, i)), F.lit("")).try_cast("double")


def latest_file(lines: DataFrame, name_contains: str) -> DataFrame:
    """The lines of the newest file whose name contains a marker.

    Newest means greatest ``fetched_at``, ties broken by greatest ``file_id``.
    The choice is one aggregate row, joined back by broadcast.
    """
    files = lines.where(F.col("file_name").contains(name_contains))
    chosen = files.agg(F.max(F.struct("fetched_at", "file_id")).alias("f")).select(
        F.col("f.file_id").alias("file_id")
    )
    return files.join(F.broadcast(chosen), "file_id", "left_semi")


def parse_data_lines(lines: DataFrame, key_digits: int) -> DataFrame:
    """Data lines whose key has ``key_digits`` digits, split into fields.

    Returns ``file_id``, ``file_name``, ``fetched_at``, ``line_no``, ``key``
    and the six factor columns in percent; a trailing carriage return and
    blanks around fields are ignored and an empty field is NULL.
    """
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    parts = F.split(text, ",")
    data = lines.where(F.col("line").rlike(rf"^[0-9]{{{key_digits}}},"))
    return data.select(
        "file_id",
        "file_name",
        "fetched_at",
        "line_no",
        F.substring(F.col("line"), 1, key_digits).alias("key"),
        *[_field(parts, i + 1).alias(c) for i, c in enumerate(FILE_COLUMNS)],
    )


def last_line_per_key(parsed: DataFrame, keys) -> DataFrame:
    """Keeps the last line (greatest line number) of each key within a file."""
    return (
        parsed.groupBy(*keys)
        .agg(F.max_by(F.struct(*FILE_COLUMNS), F.col("line_no")).alias("v"))
        .select(*keys, *[F.col(f"v.{c}").alias(c) for c in FILE_COLUMNS])
    )


def daily_factor_rows(lines: DataFrame) -> DataFrame:
    """Daily data lines of the given files as (file_id, fetched_at, line_no, date, factors..., rf) in percent."""
    parsed = parse_data_lines(lines, 8)
    return parsed.withColumn("date", F.try_to_timestamp(F.col("key"), F.lit("yyyyMMdd")).cast("date")).where(
        F.col("date").isNotNull()
    )


def parse_daily_file(lines: DataFrame, keep_rf: bool = False) -> DataFrame:
    """One row per date of a single daily file, in percent; the last line of a date wins."""
    parsed = daily_factor_rows(lines)
    out = last_line_per_key(parsed, ["date"])
    return out if keep_rf else out.drop("rf")


def extract_factors(lines: DataFrame, start: dt.date | None = DEFAULT_START, rescale: bool = True) -> DataFrame:
    """Daily factors of the newest daily file, from ``start`` on, without RF, as fractions."""
    out = parse_daily_file(latest_file(lines, "daily"))
    if start is not None:
        out = out.where(F.col("date") >= F.lit(start))
    if rescale:
        out = out.withColumns({c: F.col(c) / F.lit(100.0) for c in FACTORS})
    return out.select("date", *FACTORS)


def risk_free_rate(lines: DataFrame) -> DataFrame:
    """Daily risk-free rate of the newest daily file as a fraction, no date cut."""
    out = parse_daily_file(latest_file(lines, "daily"), keep_rf=True)
    return out.select("date", (F.col("rf") / F.lit(100.0)).alias("rf"))


def merge_factor_vintages(lines: DataFrame, start: dt.date | None = DEFAULT_START) -> DataFrame:
    """One row per date across all daily files; each date from the newest file having it.

    Newest is greatest ``fetched_at``, ties greatest ``file_id``; within that
    file the last line of the date wins.  Partial aggregation keeps the
    shuffle to one row per date and file.
    """
    parsed = daily_factor_rows(lines.where(F.col("file_name").contains("daily")))
    if start is not None:
        parsed = parsed.where(F.col("date") >= F.lit(start))
    best = parsed.groupBy("date").agg(
        F.max(F.struct("fetched_at", "file_id", "line_no", *[F.col(c) for c in FILE_COLUMNS])).alias("v")
    )
    return best.select(
        "date",
        *[(F.col(f"v.{c}") / F.lit(100.0)).alias(c) for c in FACTORS],
        F.col("v.file_id").alias("file_id"),
    )


def extract_period_factors(lines: DataFrame, start: dt.date | None = DEFAULT_START, rescale: bool = True,
                           keep_rf: bool = False) -> DataFrame:
    """Monthly and annual sections of the newest monthly file.

    ``yyyyMM`` lines are frequency ``monthly``, ``yyyy`` lines ``annual``;
    ``period_start`` is the first day of the period.
    """
    chosen = latest_file(lines, "monthly")
    monthly = parse_data_lines(chosen, 6).select(
        F.lit("monthly").alias("frequency"),
        F.try_to_timestamp(F.col("key"), F.lit("yyyyMM")).cast("date").alias("period_start"),
        "line_no",
        *FILE_COLUMNS,
    )
    annual = parse_data_lines(chosen, 4).select(
        F.lit("annual").alias("frequency"),
        F.try_to_timestamp(F.col("key"), F.lit("yyyy")).cast("date").alias("period_start"),
        "line_no",
        *FILE_COLUMNS,
    )
    both = monthly.unionByName(annual).where(F.col("period_start").isNotNull())
    if start is not None:
        both = both.where(F.col("period_start") >= F.lit(start))
    out = last_line_per_key(both, ["frequency", "period_start"])
    cols = FACTORS + (["rf"] if keep_rf else [])
    scale = (lambda c: F.col(c) / F.lit(100.0)) if rescale else F.col
    return out.select("frequency", "period_start", *[scale(c).alias(c) for c in cols])


#: Period keys by their length: frequency and date pattern.
PERIODS = {8: ("daily", "yyyyMMdd"), 6: ("monthly", "yyyyMM"), 4: ("annual", "yyyy")}
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_factor_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of downloaded factor files: ``file_id, line_no, line``.

    Each file lies in a folder ``file_id=<number>``.  It is read whole, as its lines have
    an order and it is no longer than a feed's history.
    """
    files = spark.read.schema("value string, file_id long").option("wholetext", "true").text(folder)
    return files.select("file_id", F.posexplode(F.split("value", "\n")).alias("line_no", "line"))


def parse_factor_lines(lines: DataFrame) -> DataFrame:
    """The data lines of factor files with their period and values as fractions; ``parsed`` is false for broken ones.

    A data line starts with eight, six or four digits and a comma.  It is broken if the
    digits are no date, if it hasn't six fields, or if a field is neither empty nor a number.
    """
    data = lines.withColumn("parts", F.split(F.regexp_replace("line", r"\r$", ""), ",")).withColumn(
        "digits", F.when(F.col("line").rlike("^([0-9]{8}|[0-9]{6}|[0-9]{4}),"), F.length(F.col("parts")[0]))).where("digits IS NOT NULL")
    by_length = lambda value: F.coalesce(*[F.when(F.col("digits") == n, value(*p)) for n, p in PERIODS.items()])
    fields = F.transform(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), lambda x: F.trim(x))
    data = data.select(
        "file_id", "line_no", "line", fields.alias("fields"), by_length(lambda name, _: F.lit(name)).alias("frequency"),
        by_length(lambda _, pattern: F.try_to_timestamp(F.col("parts")[0], F.lit(pattern))).cast("date").alias("period_start"))
    parsed = (F.col("period_start").isNotNull() & (F.size("fields") == len(FILE_COLUMNS))
              & F.forall("fields", lambda x: (x == "") | x.rlike(NUMBER)))
    return data.select("file_id", "line_no", "line", "frequency", "period_start", parsed.alias("parsed"), *[
        (F.get("fields", F.lit(i)).try_cast("double") / 100).alias(c) for i, c in enumerate(FILE_COLUMNS)])


def load_factor_files(spark: SparkSession, folder: str, quarantine: str) -> DataFrame:
    """All periods of all factor files in one table; data lines that don't parse are written to ``quarantine``.

    Returns ``file_id, frequency, period_start`` and the six values as fractions.  Of a
    period that a file repeats, the last good line counts.
    """
    rows = parse_factor_lines(read_factor_files(spark, folder))
    rows.where(~F.col("parsed")).select("file_id", "line_no", "line").write.mode("overwrite").parquet(quarantine)
    return last_line_per_key(rows.where("parsed"), ["file_id", "frequency", "period_start"])
