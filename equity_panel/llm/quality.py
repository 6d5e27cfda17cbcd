"""Quality rules: basic counts, and distance from what texts of a language look like.

A document is described by two histograms, of its character classes and of its
language's most common words.  The reference of a language is the sum of the
histograms over all its documents.  A document whose Jensen-Shannon distance
from the reference is large isn't running text: symbol noise, shouting, lists of
terms or one phrase over and over.  Short documents have noisy histograms, so
the limits widen as documents get shorter, and below a minimum length there is
no verdict.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import stored, words

#: Frequent words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los"],
}
#: Characters that mark up or decorate text.
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.14
#: How much the limits widen: this number divided by the square root of the words.
SHORT_TEXT_SLACK = 1.0


def repeated_words(w: str) -> Column:
    """Words of the array column ``w`` that lie in a 3-word window found twice or more.

    Windows are compared by a 64-bit hash.  They are sorted with their positions,
    those with an equal neighbour are kept, and each adds the words up to the
    next one, 3 at most.
    """
    return F.expr(f"""
        aggregate(transform(starts, (p, i) -> least(3, coalesce(get(starts, i + 1) - p, 3))), 0L, (a, x) -> a + x)
    """.replace("starts", w))


def document_counts(documents: DataFrame) -> DataFrame:
    """Per row: ``doc`` (the row), the base counts, and the histograms ``classes`` and ``common``.

    ``classes`` counts small letters and the rest, capitals, digits, sentence
    marks, symbols, white space and the bytes beyond one per character.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    length = F.char_length("text")
    hits = lambda pattern: F.size(F.split("text", pattern)) - 1
    lists = F.create_map(*[x for k, v in COMMON_WORDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    split = documents.select(F.struct("*").alias("doc")).withColumn("text", text).withColumn("w", words(F.col("text")))
    counted = split.select(
        "doc",
        F.size("w").cast("long").alias("n_words"),
        F.char_length(F.array_join("w", "")).cast("long").alias("word_chars"),
        (length - F.char_length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.expr("sort_array(transform(slice(w, 1, greatest(0, size(w) - 2)),"
               " (x, i) -> struct(xxhash64(x, w[i + 1], w[i + 2]) AS h, i AS i)))").alias("windows"),
        length.alias("length"), hits(r"\p{Lu}").alias("capitals"), hits("[0-9]").alias("digits"),
        hits(r"[.,;:!?'\"()-]").alias("marks"), (F.octet_length("text") - length).alias("wide"),
        F.element_at(lists, F.col("doc.lang")).alias("list"),
        F.filter("w", lambda x: x.isin(*{x for v in COMMON_WORDS.values() for x in v})).alias("found"),
    ).withColumn("starts", F.expr(
        "sort_array(transform(filter(windows, (x, i) -> x.h = get(windows, i - 1).h OR x.h = get(windows, i + 1).h),"
        " x -> x.i))"))
    spaces = F.col("length") - F.col("word_chars")
    shown = F.col("capitals") + F.col("digits") + F.col("marks") + F.col("n_symbols") + spaces
    common = F.transform("list", lambda x: F.size(F.filter("found", lambda y: y == x)).cast("long"))
    return counted.select(
        "doc", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("starts").alias("n_repeat_words"),
        F.array(*[x.cast("long") for x in (F.col("length") - shown, F.col("capitals"), F.col("digits"), F.col("marks"),
                                           F.col("n_symbols"), spaces, F.col("wide"))]).alias("classes"),
        common.alias("common"),
    ).withColumn("common", F.concat("common", F.array(
        F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x))))


def language_references(counts: DataFrame) -> DataFrame:
    """The summed histograms of each language: ``lang, class_reference, word_reference``."""
    sums = lambda name, n: F.array(*[F.sum(F.get(name, F.lit(i))) for i in range(n)])
    n_common = max(map(len, COMMON_WORDS.values())) + 1
    return counts.groupBy(F.col("doc.lang").alias("lang")).agg(
        sums("classes", 7).alias("class_reference"), sums("common", n_common).alias("word_reference"))


def jensen_shannon(a: Column, b: Column) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of two histograms; null if one is null or has no counts."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda s, v: s + v)
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    shares = F.zip_with(a, b, lambda x, y: F.struct(
        F.try_divide(x, total(a)).alias("p"), F.try_divide(y, total(b)).alias("q")))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(
        shares, F.lit(0.0), lambda s, v: s + (part(v["p"], v["q"]) + part(v["q"], v["p"])) / 2)))


def judge_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with its counts, distances and verdict added.

    Needs ``text`` and ``lang``; other columns stay, but for those named like an
    added one.  Adds ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, class_distance, word_distance, base_failed, kept``.
    ``base_failed``: fewer than 50 words, or more than half of them in repeated
    3-word windows.  Null and blank texts have no words and fail.  Documents
    without a language are compared with each other; languages without a word
    list are judged by character classes alone.
    """
    counts = stored(document_counts(documents), "document-counts")
    references = stored(language_references(counts), "language-references")
    slack = SHORT_TEXT_SLACK / F.sqrt(F.greatest(F.lit(1), "n_words"))
    near = lambda d, limit: F.coalesce(F.col(d) <= limit + slack, F.lit(True))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "class_distance", "word_distance",
             "base_failed", "kept"]
    return (
        counts.join(references, F.col("doc.lang").eqNullSafe(F.col("lang")), "left")
        .withColumn("class_distance", jensen_shannon(F.col("classes"), F.col("class_reference")))
        .withColumn("word_distance", jensen_shannon(F.col("common"), F.col("word_reference")))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & near("class_distance", MAX_CLASS_DISTANCE)
                    & near("word_distance", MAX_WORD_DISTANCE))
        .select(*[F.col("doc")[c].alias(c) for c in documents.columns if c not in added], *added)
    )
