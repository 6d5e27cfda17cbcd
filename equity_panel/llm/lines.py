"""Removal of lines that a site repeats on many of its pages.

For every site, the number of different texts that hold a line is divided by the
number of the site's texts.  Lines over a given share are boilerplate (menus,
notices, licences) and are removed from every page of that site.  Copies of one
page, near copies included, are one text, so an article doesn't turn into
boilerplate by being copied.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import stored


#: A page with less than this share of its characters in lines of its own may be a copy of a repeated text.
OWN_SHARE = 0.2
#: Repeated lines belong to a menu where more than this share of their pages add a line of their own.
MENU_SHARE = 0.5
#: Words at either end of a line by which it is recognised after an edit.
END_WORDS = 4


def bare(line: Column) -> Column:
    """A line without the blanks around it."""
    return F.trim(F.regexp_replace(line, r"[\x09-\x0D]", " "))


def line_key(line: Column) -> Column:
    """A line's 64-bit hash without the blanks around it; null for blank lines."""
    return F.when(bare(line) != "", F.xxhash64(bare(line)))


def line_keys(text: Column) -> Column:
    """For each line that isn't blank: its length ``n``, its ``key``, and the keys of its two ends, null in short lines."""
    def keys(line: Column) -> Column:
        head, tail = F.substring_index(line, " ", END_WORDS), F.substring_index(line, " ", -END_WORDS)
        long = F.length(head) + F.length(tail) < F.length(line)
        return F.struct(F.length(line).alias("n"), F.xxhash64(line).alias("key"),
                        F.when(long, F.xxhash64(head, F.lit(1))).alias("head"), F.when(long, F.xxhash64(tail, F.lit(2))).alias("tail"))

    return F.transform(F.filter(F.transform(F.split(text, "\n"), bare), lambda x: x != ""), keys)


def frequent_keys(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """The keys of lines and line ends over ``max_share`` of each site's pages, copies counted: ``site, keys``.

    A page counts once for a key.  One site's list holds at most ``3 / max_share``
    times the lines of its average page.
    """
    totals = pages.groupBy(F.col("site").alias("_site")).agg(F.count(F.lit(1)).alias("_pages"))
    keys = F.array_distinct(F.concat(*[F.col("lines")[k] for k in ("key", "head", "tail")]))
    counts = pages.select("site", F.explode(keys).alias("key")).where("key IS NOT NULL").groupBy("site", "key").agg(
        F.count(F.lit(1)).alias("_count")).where(F.col("_count") >= min_pages)
    return (
        counts.join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("_count") > max_share * F.col("_pages"))
        .groupBy("site").agg(F.collect_list("key").alias("keys"))
    )


def different_texts(pages: DataFrame, *by: str) -> DataFrame:
    """The number of different texts for each ``by``: ``texts``, copies of a text counted once.

    ``pages`` has ``own``, the longest line that is a page's own, and ``like``, the
    longest repeated line of a page that hardly has others.  Copies of a text
    rarely have a line of their own; pages under one menu nearly all do.
    """
    menu = F.col("like").isNull() | (F.col("changed") > MENU_SHARE)
    return pages.groupBy(*by, "like").agg(
        F.count_distinct("own").alias("different"), F.avg(F.col("own").isNotNull().cast("int")).alias("changed")
    ).groupBy(*by).agg(F.sum(F.when(menu, F.col("different")).otherwise(1)).alias("texts"))


def boilerplate_lines(pages: DataFrame, site: str, max_share: float, min_pages: int) -> DataFrame:
    """The line hashes over ``max_share`` of each site's pages and of its different texts: ``site, keys``.

    A text is recognised by its longest line that isn't frequent on the site.  An
    edited line still begins or ends like the frequent one and isn't the page's
    own.  Pages of little but frequent lines are told apart by
    ``different_texts``.  A line in fewer than ``min_pages`` texts is never
    boilerplate.
    """
    pages = pages.select(F.col(site).alias("site"), line_keys(F.col("text")).alias("lines"))
    frequent = stored(frequent_keys(pages, max_share, min_pages), "frequent-lines").withColumnRenamed("site", "_site")

    def known(line: Column) -> Column:
        return F.struct(line["n"].alias("n"), line["key"].alias("key"), F.coalesce(
            *[F.when(F.array_contains("keys", line[k]), line[k]) for k in ("key", "head", "tail")]).alias("known"))

    def characters(lines: Column) -> Column:
        return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["n"])

    own = F.filter("lines", lambda x: x["known"].isNull())
    repeated = F.transform(F.filter("lines", lambda x: x["known"].isNotNull()), lambda x: F.struct(x["n"], x["known"]))
    texts = pages.join(frequent, F.col("site").eqNullSafe(F.col("_site"))).select(
        "site", F.transform("lines", known).alias("lines")).select(
        "site", F.when(characters(own) < OWN_SHARE * characters(F.col("lines")), F.array_max(repeated)["known"]).alias("like"),
        F.array_max(own)["key"].alias("own"),
        F.array_distinct(F.transform(F.filter("lines", lambda x: x["known"] == x["key"]), lambda x: x["key"])).alias("keys"))
    totals = different_texts(texts, "site").select(F.col("site").alias("_site"), F.col("texts").alias("_texts"))
    return (
        different_texts(texts.select("site", "like", "own", F.explode("keys").alias("key")), "site", "key")
        .where(F.col("texts") >= min_pages).join(totals, F.col("site").eqNullSafe(F.col("_site")))
        .where(F.col("texts") > max_share * F.col("_texts"))
        .groupBy("site").agg(F.collect_list("key").alias("keys"))
    )


def drop_boilerplate(pages: DataFrame, site: str = "source", max_share: float = 0.02, min_pages: int = 8) -> DataFrame:
    """``pages`` with boilerplate lines cut out of ``text``, and ``n_dropped_lines`` added.

    Every other column stays as it is, but for one already named
    ``n_dropped_lines``, which is replaced.  Blank lines stay.  A null text stays
    null with 0 dropped lines; pages with a null site form a site of their own.
    A text of nothing but boilerplate becomes empty; copies of an article keep it.
    """
    found = stored(boilerplate_lines(pages, site, max_share, min_pages), "boilerplate")
    rows = pages.select(F.struct("*").alias("page"), F.col(site).alias("at"), F.split("text", "\n").alias("lines"))
    cut = rows.join(found, F.col("at").eqNullSafe(F.col("site")), "left").withColumn("kept", F.when(
        F.col("keys").isNotNull(),
        F.filter("lines", lambda x: ~F.coalesce(F.array_contains(F.col("keys"), line_key(x)), F.lit(False)))))
    dropped = F.coalesce(F.when(F.col("kept").isNotNull(), F.size("lines") - F.size("kept")), F.lit(0))
    text = F.when(dropped > 0, F.array_join("kept", "\n")).otherwise(F.col("page.text"))
    return cut.select(*[text.alias(c) if c == "text" else F.col("page")[c].alias(c)
                        for c in pages.columns if c != "n_dropped_lines"], dropped.alias("n_dropped_lines"))
