"""Passages that documents share, found with a sparse suffix array.

Of all the suffixes of the texts, only those are kept that begin at a
minimiser: of every ``WINDOW`` places in a row, the one whose next words have the
least hash.  The choice depends on content alone, so equal passages keep equal
places.  Suffixes with the same first ``SEED`` words are sorted by the words
that follow, each is compared with the nearest ones of other documents, and the
match is extended word by word to either side.  A passage of ``SEED + WINDOW - 1`` = 50 words always
holds a kept place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.llm.common import join_narrow, stored
from equity_panel.llm.similar_sets import WordHashes
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

SEED, WINDOW = 26, 25
#: Words of the shortest passage that is sure to be found.
LEAST = SEED + WINDOW - 1
#: Words beside a seed that are compared; the next kept place is no farther away.
REACH = WINDOW
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bits of the table that tells which seeds occur twice; a bounded size, whatever the corpus.
TABLE_BITS = 27
#: Suffixes that are put together before they are passed on.
BATCH_ROWS = 10_000
#: A match of a document with another one, or a suffix that is still to be compared.
MATCH = {"doc_id": "long", "other": "long", "begin": "long", "end": "long", "place": "long", "seed": "long", "before": "binary", "after": "binary"}


def powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(max(0, n - 1), base, dtype="uint64")])[:n]


def kept_places(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of a text's words, its kept places and their seeds' hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(hashes.__getitem__, words), dtype="uint64", count=len(words))
    if len(h) < SEED:
        return h, np.empty(0, dtype="int64"), np.empty(0, dtype="uint64")
    sums = np.r_[np.uint64(0), np.add.accumulate(h * powers(BASE, len(h)))]
    seeds = (sums[SEED:] - sums[:-SEED]) * powers(INVERSE, len(h) - SEED + 1)
    seeds = (seeds ^ seeds >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    seeds ^= seeds >> np.uint64(29)
    width = min(WINDOW, len(seeds))
    least = np.lib.stride_tricks.sliding_window_view(seeds, width).argmin(axis=1)
    places = np.unique(least + np.arange(len(least)))
    return h, places, seeds[places]


def repeated_seeds(documents: DataFrame) -> DataFrame:
    """Seeds in more than one document: ``seed, k`` with the number of documents."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.DataFrame({"seed": np.concatenate([np.unique(kept_places(t, hashes)[2]) for t in batch["text"]] or [[]]).astype("uint64").view("int64")})

    return documents.select("text").mapInPandas(run, "seed long").groupBy("seed").agg(F.count(F.lit(1)).alias("k")).where("k > 1")


def seed_table(repeated: DataFrame) -> np.ndarray:
    """A bit for the last ``TABLE_BITS`` bits of each repeated seed."""
    place = F.col("seed").bitwiseAND((1 << TABLE_BITS) - 1)
    found = repeated.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits")).toPandas()
    table = np.zeros(1 << TABLE_BITS - 6, dtype="int64")
    table[found["at"].to_numpy(dtype="int64")] = found["bits"].to_numpy(dtype="int64")
    return table.view("uint64")


def suffixes(documents: DataFrame, table: np.ndarray) -> DataFrame:
    """``doc_id, place, seed, before, after``: kept suffixes whose seed may occur twice.

    ``before`` and ``after`` have two bytes for each of the ``REACH`` words beside
    the seed, the nearest first; beyond the text's ends they are zero.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, bits, columns = WordHashes(), shared.value, ["doc_id", "place", "seed", "before", "after"]
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                h, places, seeds = kept_places(text, hashes)
                at = seeds & np.uint64((1 << TABLE_BITS) - 1)
                hit = (bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
                short = np.r_[np.zeros(REACH, ">u2"), (h >> np.uint64(48)).astype(">u2") | np.array(1, ">u2"), np.zeros(REACH, ">u2")]
                for p, s in zip(places[hit].tolist(), seeds[hit].view("int64").tolist()):
                    q = p + REACH
                    rows.append((doc_id, p, s, short[p:q][::-1].tobytes(), short[q + SEED:q + SEED + REACH].tobytes()))
                    if len(rows) == BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
            yield pd.DataFrame(rows, columns=columns)

    return documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(
        run, "doc_id long, place long, seed long, before binary, after binary")


def equal_words(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words two contexts share from their begin on, row by row."""
    return np.logical_and.accumulate((x == y) & (x != 0), axis=1).sum(axis=1)


def compare_runs(rows: pd.DataFrame, first: bool, last: bool) -> tuple[list[pd.DataFrame], pd.DataFrame]:
    """Matches of all runs in ``rows`` but the last, unless the input ends, and the rows still needed.

    See ``compare_sorted``; ``first`` and ``last`` tell whether the input begins or ends here.
    """
    doc, seed, place = (rows[c].to_numpy(dtype="int64") for c in ("doc_id", "seed", "place"))
    before, after = (np.frombuffer(b"".join(rows[c]), dtype="u2").reshape(-1, REACH) for c in ("before", "after"))
    starts = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (seed[1:] != seed[:-1])])
    bounds = np.r_[starts, len(doc)]
    run = np.repeat(np.arange(len(starts)), np.diff(bounds))
    due = ~rows["done"].to_numpy(dtype=bool) & (last | (run < len(starts) - 1))
    found = []
    for beside in (bounds[run] - 1, bounds[run + 1]):
        i = np.flatnonzero(due & (beside >= 0) & (beside < len(doc)))
        i = i[seed[i] == seed[beside[i]]]
        j = beside[i]
        found.append(pd.DataFrame({"doc_id": doc[i], "other": doc[j], "begin": place[i] - equal_words(before[i], before[j]),
                                   "end": place[i] + SEED + equal_words(after[i], after[j])}).assign(place=place[i], seed=seed[i], before=None, after=None))
    ends = np.zeros(len(doc), dtype=bool)
    if first:
        ends[:bounds[1] + 1] = True
    rest = max(0, starts[-1] - 1)
    if last:
        ends[rest:] = True
    found.append(rows[ends].assign(other=None, begin=None, end=None))
    return [x[list(MATCH)] for x in found], rows[rest:].assign(done=np.arange(rest, len(doc)) < starts[-1])


def compare_sorted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Matches of each suffix with the nearest ones of other documents before and after it.

    The suffixes come sorted, those with one seed together.  Those of one
    document in a row form a run; its neighbours are the last suffix before it
    and the first one after it.  Rows without ``other`` are the suffixes at both
    ends of the input, whose neighbours may lie in another part of the order.
    """
    held, first = [], True
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch.assign(done=False))
        begun = held[-2] if len(held) > 1 else batch
        if all((batch[c] == begun[c].iloc[-1]).all() for c in ("doc_id", "seed")):
            continue  # the run goes on
        found, rest = compare_runs(pd.concat(held, ignore_index=True), first, False)
        held, first = [rest], False
        yield from found
    if held:
        yield from compare_runs(pd.concat(held, ignore_index=True), first, True)[0]


def joint_passages(kept: DataFrame, matches: DataFrame) -> DataFrame:
    """``doc_id, other, begin, end``: shared passages of ``LEAST`` words around suffixes with a shorter match.

    The neighbour that shares most words after a seed and the one that shares most before it may be
    two documents with less than ``LEAST`` words each.  Whether one document shares as much is
    then looked up for every passage that the two matches reach together.
    """
    places = stored(matches.groupBy("doc_id", "place", "seed").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min(F.col("end") - F.col("begin")).alias("least"))
        .where(F.col("end") - F.col("begin") >= LEAST), "reached-places")
    unsure = stored(places.where(F.col("least") < LEAST).select("seed").distinct(), "unsure-seeds")
    passages = (
        join_narrow(kept, unsure, "seed", "left_semi")
        .join(join_narrow(places, unsure, "seed", "left_semi").drop("seed", "least"), ["doc_id", "place"])
        .withColumn("back", F.explode(F.sequence(F.greatest(F.lit(0).cast("long"), F.col("place") + LEAST - F.col("end")),
                                                 F.least(F.lit(LEAST - SEED).cast("long"), F.col("place") - F.col("begin")))))
        .select("doc_id", (F.col("place") - F.col("back")).alias("begin"), F.xxhash64(
            "seed", "back", F.expr("substring(before, 1, int(2 * back))"), F.expr(f"substring(after, 1, int(2 * ({LEAST - SEED} - back)))")).alias("passage"))
    )
    shared = stored(passages.groupBy("passage").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high"), "joint-passages")
    return join_narrow(passages, shared, "passage").select(
        "doc_id", F.when(F.col("doc_id") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("other"),
        "begin", (F.col("begin") + LEAST).alias("end"))


def shared_passages(documents: DataFrame, min_words: int = LEAST) -> DataFrame:
    """Stretches of at least ``min_words`` words of each document that other documents have as well.

    ``documents`` has ``doc_id`` and ``text``.  Returns ``doc_id, first_word,
    n_words, others``: words are counted from 0 and compared with A-Z in lower
    case; ``others`` has ids of documents that share a part of the stretch, those
    next to it in the suffix array.  Every part of a stretch belongs to ``LEAST`` words or more that
    one other document has too; shorter matches that adjoin don't add up.  Whole copies are one stretch from end to end.
    Null and short texts, and rows without an id, share nothing.  Rows that repeat
    an id count as one document.
    """
    repeated = stored(repeated_seeds(documents), "repeated-seeds")
    kept = stored(suffixes(documents, seed_table(repeated)), "suffixes")
    schema, found = ", ".join(f"{k} {v}" for k, v in MATCH.items()), []
    for near, far in (("after", "before"), ("before", "after")):
        # ranges of the sorted order, so that a seed of very many documents is dealt over several tasks
        order = ["seed", near, far, "doc_id", "place"]
        matches = stored(kept.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(compare_sorted, schema), "matches")
        ends = matches.where("other IS NULL").select(*kept.columns)
        across = ends.repartition("seed").sortWithinPartitions(*order).mapInPandas(compare_sorted, schema)
        found += [x.where("other IS NOT NULL").select("doc_id", "other", "begin", "end", "place", "seed") for x in (matches, across)]
    matches = reduce(DataFrame.union, found)
    matches = matches.where(F.col("end") - F.col("begin") >= LEAST).drop("place", "seed").unionByName(joint_passages(kept, matches))
    order = Window.partitionBy("doc_id").orderBy("begin", "end", "other")
    return (
        matches.withColumn("reached", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("stretch", F.sum(F.when(F.col("begin") <= F.col("reached"), 0).otherwise(1)).over(order))
        .groupBy("doc_id", "stretch").agg(F.min("begin").alias("first_word"), F.max("end").alias("end"),
                                          F.array_sort(F.collect_set("other")).alias("others"))
        .select("doc_id", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "others")
        .where(F.col("n_words") >= min_words)
    )
