"""Phrases whose words stand together more often than their parts would have it.

Frequent phrases are found in two passes.  The texts are dealt over a few shards; a
phrase that occurs ``min_count`` times in all of them occurs at least its share of
that in one.  The first pass counts every phrase of a shard and keeps those with that
share; the phrases of all shards together are the candidates.  The second pass counts
the candidates in all texts.

The first pass knows phrases by a 40-bit hash, the second by their words.  In the
second, a bitmap of the candidates' hashes spares most other phrases the shuffle; it
has a fixed size.  Phrases that only share a hash or a bit with a candidate are counted
as well and then dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.llm.common import stored
from equity_panel.llm.similar_sets import WordHashes
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

#: Characters that end a piece of text; no phrase runs across them.
BORDERS = b".,;:!?\n\x0b\x0c\r"
#: Words split at a time within a task, and phrases counted at a time.
CHUNK_WORDS, HELD = 250_000, 4_000_000
#: Bits of the bitmap of candidates (32 MB), and of one of the rows it is built in.
FILTER_BITS, ROW_BITS = 1 << 28, 1 << 15
MIX = np.uint64(0x9E3779B97F4A7C15)
TO_LINES = bytes.maketrans(BORDERS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * len(BORDERS) + b" abcdefghijklmnopqrstuvwxyz")


class Chunk:
    """The words of some texts, with a border after every piece."""

    def __init__(self, langs: list[str], texts: list[str], hashes: WordHashes):
        split = [t.encode("utf-8", "replace").translate(TO_LINES).replace(b"\n", b" \n ").split(b" ") + [b"\n"] for t in texts]
        self.words = [w for words in split for w in words if w]
        self.langs, known = np.unique(np.array(langs, dtype=object), return_inverse=True)
        self.lang = np.repeat(known, [len(words) - words.count(b"") for words in split])
        self.hashes = np.fromiter(map(hashes.__getitem__, self.words), dtype="uint64", count=len(self.words))
        self.border = self.hashes == hashes[b"\n"]

    def phrases(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``size`` words within a piece, and where they begin."""
        seeds = np.array([hashed(lang) for lang in self.langs], dtype="uint64")
        n = max(0, len(self.words) - size + 1)
        mixed, inside = seeds[self.lang[:n]] + np.uint64(size), np.ones(n, dtype=bool)
        for i in range(size):
            mixed = (mixed ^ self.hashes[i:n + i]) * MIX
            mixed ^= mixed >> np.uint64(29)
            inside &= ~self.border[i:n + i]
        return mixed[inside], np.flatnonzero(inside)


def hashed(text: str) -> int:
    return WordHashes()[text.encode("utf-8", "replace")]


def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[Chunk]:
    """The texts of a task, about ``CHUNK_WORDS`` words at a time."""
    hashes, langs, texts, size = WordHashes(), [], [], 0
    hashes.limit = 100_000
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            langs.append(lang)
            texts.append(text)
            size += len(text)
            if size > 6 * CHUNK_WORDS:
                yield Chunk(langs, texts, hashes)
                langs, texts, size = [], [], 0
    if texts:
        yield Chunk(langs, texts, hashes)


def tally(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of an array, which is sorted in place, and how often each occurs."""
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[first], np.diff(first, append=len(keys))


def shard_candidates(texts: DataFrame, max_words: int, min_count: int, shards: int) -> DataFrame:
    """``phrase``: hashes of the phrases that have their share of ``min_count`` in one of the shards."""
    def counted(held: list[np.ndarray]) -> Iterator[pd.DataFrame]:
        keys = np.concatenate(held)
        held.clear()
        keys >>= np.uint64(24)
        found, n = tally(keys)
        for start in range(0, len(found), 500_000):
            part = slice(start, start + 500_000)
            yield pd.DataFrame({"phrase": found[part].view("int64"), "n": n[part].astype("int32")})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = []
        for chunk in chunks(batches):
            held += [chunk.phrases(size)[0] for size in range(1, max_words + 1)]
            if sum(map(len, held)) > HELD:
                yield from counted(held)
        if held:
            yield from counted(held)

    share = -(-min_count // shards)
    # a shard is every so many parts of the input, so that a task counts for one shard only
    counts = texts.mapInPandas(run, "phrase long, n int").withColumn("shard", F.pmod(F.spark_partition_id(), F.lit(shards)))
    # a task's phrases are already counted; shuffling them as they are spares it another count
    return counts.repartition("phrase").groupBy("phrase", "shard").agg(F.sum("n").alias("n")).where(F.col("n") >= share).select("phrase").distinct()


def bitmap(phrases: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which the bit of every phrase's hash is set."""
    place = F.pmod("phrase", F.lit(FILTER_BITS)) + 1  # Spark numbers the places of a bitmap from 1 on
    rows = phrases.groupBy(F.bitmap_bucket_number(place).alias("row")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), dtype="uint8")
    for row in rows.toLocalIterator():
        out[row["row"] - 1] = np.frombuffer(row["bits"], dtype="uint8")
    return out.ravel()


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int, shards: int = 3) -> DataFrame:
    """``lang, phrase, words, n`` of all runs of up to ``max_words`` words with ``min_count`` occurrences.

    One more row per language has the number of its words, and no phrase.
    """
    candidates = stored(shard_candidates(texts, max_words, min_count, shards), "candidate-phrases")
    known = texts.sparkSession.sparkContext.broadcast(bitmap(candidates))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks(batches):
            total = np.bincount(chunk.lang[~chunk.border], minlength=len(chunk.langs))
            yield pd.DataFrame({"lang": chunk.langs, "phrase": None, "words": 0, "n": total})
            for size in range(1, max_words + 1):
                found, first = chunk.phrases(size)
                place = (found >> np.uint64(24)).view("int64") % FILTER_BITS
                may_be = known.value[place >> 3] >> (place & 7).astype("uint8") & 1 == 1
                _, at, n = np.unique(found[may_be], return_index=True, return_counts=True)
                at = first[may_be][at]
                for start in range(0, len(at), 200_000):
                    some = at[start:start + 200_000]
                    yield pd.DataFrame({
                        "lang": chunk.langs[chunk.lang[some]], "words": size, "n": n[start:start + 200_000],
                        "phrase": [b" ".join(chunk.words[i:i + size]).decode("utf-8", "replace") for i in some]})

    counts = texts.mapInPandas(run, "lang string, phrase string, words int, n long")
    return counts.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("words") == 0))


def run_of(phrase: Column, start: Column | int, length: Column | int) -> Column:
    """Some words of a phrase, the first one being 1."""
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def mine_phrases(documents: DataFrame, min_words: int = 2, max_words: int = 3, min_count: int = 10, top: int = 2000,
                 inside_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of every language by how much their words belong together.

    ``documents`` has ``lang`` (null: ``und``) and ``text`` (null: empty).  A-Z are
    lower-cased, pieces end at ``.,;:!?`` and line breaks, words at blanks and tabs.
    A phrase with ``a`` occurrences that is cut into parts with ``l`` and ``r`` scores
    ``floor(1000000 a a / (l r))`` at its lowest cut.  It is dropped if a longer one
    around it has ``inside_percent`` of its occurrences.  Ties go to the more frequent
    phrase, then by bytes.  Returns ``lang, rank, phrase, a, l, r, n, score``, where
    ``n`` is the number of words of the language.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text <> ''")
    counts = stored(frequent_phrases(texts, max_words, min_count), "frequent-phrases")
    phrases = counts.where(F.col("words") >= min_words).withColumnRenamed("n", "a")
    part = lambda name: counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(name[0]))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "words", "a", "k", run_of(F.col("phrase"), 1, F.col("k")).alias("left"),
        run_of(F.col("phrase"), F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    wide = lambda c: F.col(c).cast("decimal(15,0)")
    cut = cuts.join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"]).withColumn(
        "up", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("down", wide("l") * wide("r"))
    lowest = cut.groupBy("lang", "phrase", "words", "a").agg(
        F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*")

    shorter = phrases.where(F.col("words") > min_words).withColumn(
        "size", F.explode(F.sequence(F.lit(min_words), F.col("words") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
    around = shorter.groupBy("lang", run_of(F.col("phrase"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < inside_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(counts.where("words = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
