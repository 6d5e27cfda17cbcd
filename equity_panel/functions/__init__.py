"""Scalar Column functions shared by the operators.

All of them return Spark Columns built from built-in expressions, so they stay
inside whole-stage code generation.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def clean_ticker(c: str | Column) -> Column:
    """Removes every newline from a scraped symbol; nothing else changes."""
    return F.replace(col_(c), F.lit("\n"), F.lit(""))


def normalize_date(c: str | Column) -> Column:
    """Coerces a date, timestamp or ISO string key to a calendar date."""
    return F.to_date(col_(c))


def period_start(c: str | Column) -> Column:
    """First day of a period written as yyyyMMdd, yyyyMM or yyyy; NULL otherwise."""
    s = F.trim(col_(c).cast("string"))
    return (
        F.when(F.length(s) == 8, F.try_to_timestamp(s, F.lit("yyyyMMdd")))
        .when(F.length(s) == 6, F.try_to_timestamp(s, F.lit("yyyyMM")))
        .when(F.length(s) == 4, F.try_to_timestamp(s, F.lit("yyyy")))
        .cast("date")
    )


def with_calendar_parts(df: DataFrame, date_col: str = "date", parts=("year", "month")) -> DataFrame:
    """Adds integer year and month columns of a date column."""
    d = F.col(date_col)
    exprs = {"year": F.year(d), "month": F.month(d)}
    return df.withColumns({p: exprs[p] for p in parts})


def percent_to_fraction(df: DataFrame, cols) -> DataFrame:
    """Divides the given percent columns by 100."""
    return df.withColumns({c: F.col(c) / F.lit(100.0) for c in cols})


def per_period_return(c: str | Column, periods: int) -> Column:
    """(1 + r) ** (1 / k) - 1, NULL where the root is not a real number."""
    base = col_(c) + F.lit(1.0)
    if periods == 1:
        return col_(c)
    return F.when(base >= 0, F.pow(base, F.lit(1.0 / periods)) - F.lit(1.0))


def geometric_return(price: Column, base: Column, k: int) -> Column:
    """Geometric mean return per row between a price and its value k rows back.

    ``(price / base) ** (1 / k) - 1``.  NULL when either side is NULL, the base
    is zero, or the ratio is negative and ``k > 1`` (no real root).  For
    ``k == 1`` the ratio minus one is returned, sign and all.
    """
    ratio = F.try_divide(price, base)
    if k == 1:
        return F.when(base != 0, ratio - F.lit(1.0))
    return F.when((base != 0) & (ratio >= 0), F.pow(ratio, F.lit(1.0 / k)) - F.lit(1.0))


def utc_midnight_micros(date_col: str | Column) -> Column:
    """Microseconds since the epoch of midnight UTC at the start of a date."""
    return F.unix_date(col_(date_col)).cast("long") * F.lit(MICROS_PER_DAY)


def delay_micros(ts_col: str | Column, date_col: str | Column) -> Column:
    """Time from midnight UTC of a date to a timestamp, in microseconds.

    Independent of the session time zone.
    """
    return F.unix_micros(col_(ts_col)) - utc_midnight_micros(date_col)


def delay_days(ts_col: str | Column, date_col: str | Column) -> Column:
    """Whole days from midnight UTC of a date to a timestamp, rounded down."""
    return F.floor(delay_micros(ts_col, date_col) / F.lit(MICROS_PER_DAY)).cast("int")


def is_late(ts_col: str | Column, date_col: str | Column, days: int = 3) -> Column:
    """True when a timestamp is more than ``days`` days after midnight UTC of a date."""
    return delay_micros(ts_col, date_col) > F.lit(days * MICROS_PER_DAY)


def is_weekend(date_col: str | Column) -> Column:
    """Saturday or Sunday (Spark's dayofweek: 1 = Sunday, 7 = Saturday)."""
    return F.dayofweek(col_(date_col)).isin(1, 7)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULLs comparing equal to each other."""
    return ~a.eqNullSafe(b)


HTML_REFERENCE = r"&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]{1,30});"
# A tag, whose attribute values may hold any character; then what is left of a tag with an unclosed quote.
HTML_TAG = r"""<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|<[^>]*>"""


def decode_reference(ref: Column) -> Column:
    """The character that an HTML reference such as ``&eacute;`` or ``&#233;`` stands for.

    Numbers that are no character give U+FFFD; unknown names stay as they are.
    """
    named = F.create_map(*[F.lit(x) for name, code in name2codepoint.items() for x in (f"&{name};", code)], F.lit("&apos;"), F.lit(39))
    code = (F.when(ref.rlike("^&#[xX]"), F.conv(F.regexp_extract(ref, "[xX]([0-9a-fA-F]+)", 1), 16, 10).cast("int"))
            .when(ref.startswith("&#"), F.regexp_extract(ref, "([0-9]+)", 1).try_cast("int"))
            .otherwise(F.try_element_at(named, ref)))
    known = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    valid = F.when(known, code).otherwise(0xFFFD)
    return F.when(code.isNull(), ref).otherwise(F.decode(F.unhex(F.lpad(F.hex(valid), 8, "0")), "UTF-32"))


def decode_entities(c: str | Column) -> Column:
    """Decodes named and numeric HTML character references, each of them once."""
    text = col_(c)
    decoded = F.transform(F.regexp_extract_all(text, F.lit(HTML_REFERENCE), F.lit(0)), decode_reference)
    return F.array_join(F.zip_with(F.split(text, HTML_REFERENCE), decoded, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")


def html_text(c: str | Column) -> Column:
    """Text content of an HTML fragment: tags removed, entities decoded."""
    return decode_entities(F.regexp_replace(col_(c), HTML_TAG, ""))
