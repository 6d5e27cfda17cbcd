"""Exact Jaccard join of documents on word n-grams, and its groups.

Two sets of similarity ``t`` share a token among the first ``n - ceil(t n) + 1``
of each, in whatever order all tokens are put.  Candidates must share such a
prefix token under several different orders; only those that pass all of them
are compared in full.  Two more exact bounds on what the sets do not share save
most of the comparisons: one counts it in the prefixes themselves, the other in
bitmaps of the whole sets (see ``parity``).  Frequent n-grams come last in every order, which keeps
the prefixes selective.  Which ones are frequent is estimated from part of the
documents; this changes the cost, never the result.

Documents with the same set are handled as one.  Where many documents share a prefix
token, as near copies of one text do, each is first compared with a single leader, the one
with the fewest rare n-grams.  Documents near a leader are then compared by what sets them
apart from it: two that aren't both linked to it can only be similar if they share such a
difference, which copies with edits of their own don't.  All other documents are compared
by their prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import join_narrow, stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

#: Odd numbers that mix the words of an n-gram, and those that give the token orders.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype="uint64")
ORDERS = np.array([1, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype="uint64")
#: Every so many documents are looked at to find frequent n-grams, which occur in at least FREQUENT of them.
SAMPLED, FREQUENT, MAX_FREQUENT = 16, 4, 500_000
#: Documents with one prefix token from which on they are first compared with a single one of them,
#: and how many times as far apart as similar ones a document and its leader may be.
CROWDED, NEAR = 50, 4
#: Texts whose n-grams a task holds at once.
SLICE = 500


class WordHashes(dict):
    """64-bit hashes of words, remembered."""

    limit = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in batches of at most ``SLICE``: n-grams take several times as much memory as their texts."""
    for batch in batches:
        for start in range(0, len(batch), SLICE):
            yield batch.iloc[start:start + SLICE]


def shingle_set(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct runs of ``size`` words (A-Z in lower case).

    A text with fewer words has all of them as its one run; without words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype="uint64")
    h = np.fromiter(map(hashes.__getitem__, words), dtype="uint64", count=len(words))
    k = min(size, len(h))
    mixed = np.full(len(h) - k + 1, k, dtype="uint64")
    for i in range(k):
        mixed = (mixed ^ h[i:len(h) - k + 1 + i]) * MIX[i % len(MIX)]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def prefixes(tokens: np.ndarray, percent: int, frequent: np.ndarray) -> tuple[int, list[np.ndarray]]:
    """How many tokens of a set are rare, and its first tokens under each order, in that order."""
    n = len(tokens)
    length = n - -(-percent * n // 100) + 1
    last = np.zeros(n, dtype="uint64")
    if len(frequent) and n:
        place = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        last[frequent[place] == tokens] = 1 << 63
    keys = [tokens * order >> np.uint64(1) | last for order in ORDERS]
    return n - np.count_nonzero(last), [tokens[np.argsort(k, kind="stable")[:length]] if n else tokens for k in keys]


def parity(tokens: np.ndarray) -> np.ndarray:
    """A bitmap of a set, in which every token flips one bit.

    Two bitmaps differ in at most as many bits as there are tokens in only one of
    the sets.  It has at least one bit a token and a power of two of them, so that
    XOR of its halves gives the bitmap of half the length.
    """
    bits = max(64, 1 << (len(tokens) - 1).bit_length()) if len(tokens) else 64
    flips = np.bincount((tokens >> np.uint64(8) & np.uint64(bits - 1)).astype("int64"), minlength=bits) & 1
    return np.packbits(flips.astype("uint8"), bitorder="little").view("int64")


def shingles(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id, tokens`` of every row of ``documents`` (``doc_id, text``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch["doc_id"], "tokens": [
                shingle_set(t, size, hashes).view("int64") for t in batch["text"]]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, tokens array<long>")


def frequent_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """The most frequent n-grams of a part of the documents, a bounded number."""
    part = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0)
    counts = shingles(part, size).select(F.explode("tokens").alias("token")).groupBy("token").count()
    top = counts.where(F.col("count") >= FREQUENT).orderBy(F.desc("count"), "token").limit(MAX_FREQUENT)
    return np.sort(top.toPandas()["token"].to_numpy(dtype="int64").view("uint64"))


def sketches(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, n, rare, same, prefix, others, bitmap``: set size, its rare tokens, its own hash, its prefixes and its parities.

    ``others`` has the prefixes under the orders but the first, cut to 16 bits.
    """
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_shingles(documents, size))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in slices(batches):
            rows = []
            for text in batch["text"]:
                tokens = shingle_set(text, size, hashes)
                rare, (first, *others) = prefixes(tokens, percent, frequent.value)
                rows.append((len(tokens), rare, xxhash.xxh3_128_digest(tokens.tobytes()), first.view("int64"),
                             [x.astype("uint16").view("int16") for x in others], parity(tokens)))
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n", "rare", "same", "prefix", "others", "bitmap"])], axis=1)

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id long, n long, rare long, same binary, prefix array<long>, others array<array<short>>, bitmap array<long>")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``links`` (``a, b``): the least node it is linked with.

    Every round takes the least label among the neighbours, and then the label of
    that label, so long chains shorten fast.
    """
    ends = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(ends.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = ends.join(labels, ends.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select("node", "component", F.least("component", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("component").alias("jump"))
        moved = stored(lower.join(jump, "low", "left").select(
            "node", F.least("low", "jump").alias("component"), F.col("component").alias("old")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def may_reach(apart: Column, total: Column, percent: int) -> Column:
    """Whether two sets of ``total`` tokens together can be similar with ``apart`` or more in only one of them."""
    return (100 + percent) * apart <= (100 - percent) * total


def bits_apart(x: Column, y: Column) -> Column:
    """The number of bits in which two bitmaps differ, after the longer one is halved; 0 if one is over twice as long."""
    length = F.least(F.size(x), F.size(y))
    half = lambda m: F.when(F.size(m) == length, m).otherwise(
        F.zip_with(F.slice(m, 1, length), F.slice(m, length + 1, length), lambda p, q: p.bitwiseXOR(q)))
    differ = F.aggregate(F.zip_with(half(x), half(y), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda s, b: s + b)
    return F.when(F.greatest(F.size(x), F.size(y)) <= 2 * length, differ).otherwise(0)


def similar_pairs(pairs: DataFrame, sketch: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) that reach the similarity: by the other orders' prefixes, by bitmap, then in full."""
    ends = lambda df: stored(df.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted-documents")
    pairs = stored(pairs.distinct(), "pairs")
    wanted = join_narrow(sketch.select("doc_id", "n", "others", "bitmap"), ends(pairs), "doc_id", "left_semi")
    side = lambda x: wanted.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), F.col("others").alias(f"o_{x}"), F.col("bitmap").alias(f"m_{x}"))
    passed = stored(
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(F.forall(F.arrays_zip(F.col("o_a").alias("x"), F.col("o_b").alias("y")), lambda o: F.arrays_overlap(o["x"], o["y"])))
        .where(may_reach(bits_apart(F.col("m_a"), F.col("m_b")), F.col("n_a") + F.col("n_b"), percent))
        .select("a", "b").distinct(), "candidate-pairs")
    sets = stored(shingles(join_narrow(documents, ends(passed), "doc_id", "left_semi"), size), "candidate-sets")
    first = join_narrow(sets.withColumnRenamed("doc_id", "a").withColumnRenamed("tokens", "t_a"), passed, "a")
    shared = F.size(F.array_intersect("t_a", "tokens"))
    return first.join(sets.withColumnRenamed("doc_id", "b"), "b").where(
        100 * shared >= percent * (F.size("t_a") + F.size("tokens") - shared)).select("a", "b")


def differences(crowded: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, leader, n, n_leader, own, missing``: documents near the leader of a crowded token, and what sets them apart.

    ``crowded`` has ``doc_id`` and the ``first`` document of each of its crowded tokens.  ``own`` are
    the tokens that only the document has, ``missing`` those that only the leader has.
    """
    led = stored(crowded.groupBy("doc_id").agg(
        F.min("first").alias("first")).select("doc_id", F.col("first.a").alias("leader")).where("doc_id <> leader"), "led-documents")
    ends = stored(led.select(F.explode(F.array("doc_id", "leader")).alias("doc_id")).distinct(), "wanted-documents")
    sets = stored(shingles(join_narrow(documents, ends, "doc_id", "left_semi"), size), "candidate-sets")
    leaders = join_narrow(sets.withColumnRenamed("doc_id", "leader").withColumnRenamed("tokens", "theirs"),
                          stored(led.select("leader").distinct(), "leaders"), "leader", "left_semi")
    apart = join_narrow(sets, led, "doc_id").join(leaders, "leader").select(
        "doc_id", "leader", F.size("tokens").alias("n"), F.size("theirs").alias("n_leader"),
        F.array_except("tokens", "theirs").alias("own"), F.array_except("theirs", "tokens").alias("missing"))
    return stored(apart.where(may_reach((F.size("own") + F.size("missing")) / NEAR, F.col("n") + F.col("n_leader"), percent)), "differences")


def pairs_by_differences(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of documents with one leader that may be similar though not both are similar to it.

    If ``x`` isn't similar to the leader but ``y`` is similar to ``x``, they share more than half of
    ``y``'s differences, a little more or less if ``y`` is shorter or longer than the leader.  So among
    the rest of them and one more, in any fixed order, is one that ``x`` has too.
    """
    total = F.size("own") + F.size("missing")
    linked = may_reach(total, F.col("n") + F.col("n_leader"), percent)
    # tokens the leader lacks come first: few documents share them
    ordered = F.concat(F.array_sort("own"), F.array_sort("missing"))
    enough = F.greatest(F.ceil((total + (100 - percent) * (F.col("n") - F.col("n_leader")) / (100 + percent)) / 2), F.lit(1)).cast("int")
    some = apart.select("leader", F.col("doc_id").alias("y"), F.explode(F.slice(ordered, 1, enough)).alias("token"))
    every = apart.where(~linked).select("leader", F.col("doc_id").alias("x"), F.explode(ordered).alias("token"))
    return every.join(some, ["leader", "token"]).where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def similar_documents(documents: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``documents`` has ``doc_id`` (a whole number, unique) and ``text``; the sets
    are the distinct runs of ``size`` words.  Returns ``doc_id, n_shingles,
    component_id`` for every row, the last being the least id reachable by links.
    Texts without words are linked with nothing.  A row without an id gets no
    component; rows that repeat an id are taken as different documents with one
    name, so a link of either joins both.
    """
    texts = documents.select("doc_id", "text")
    known = texts.where("doc_id IS NOT NULL")
    sketch = stored(sketches(known, size, percent), "sketches")
    first = stored(sketch.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("a")), "distinct-sets")
    single = join_narrow(sketch.where(F.col("n") * (100 - percent) >= percent), first.select(F.col("a").alias("doc_id")), "doc_id", "left_semi")
    repeated = stored(single.groupBy("doc_id").count().where("count > 1").select("doc_id", F.lit(True).alias("repeated")), "repeated-ids")
    # the mark tells apart different documents with one id, which have no leader
    places = join_narrow(single, repeated, "doc_id", "left").select(
        "doc_id", "n", F.when(F.col("repeated").isNull(), F.col("rare")).alias("rare"), F.hash("same").alias("mark"),
        F.posexplode("prefix").alias("place", "token"))
    # only counts of all tokens are shuffled; the leaders of crowded ones come from the much shorter index
    shared = stored(places.groupBy("token").agg(F.count(F.lit(1)).alias("k")).where("k > 1"), "shared-tokens")
    index = stored(join_narrow(places, shared.select("token"), "token", "left_semi"), "token-index")
    crowded = stored(join_narrow(index.where("rare IS NOT NULL"), shared.where(F.col("k") > CROWDED).select("token"), "token", "left_semi").groupBy(
        "token").agg(F.min(F.struct("rare", F.col("doc_id").alias("a"))).alias("first")), "crowded-tokens")
    alike = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)

    apart_from_leader = differences(
        join_narrow(index.where("rare IS NOT NULL").select("token", "doc_id"), crowded, "token"), known, size, percent)
    star = apart_from_leader.where(may_reach(F.size("own") + F.size("missing"), F.col("n") + F.col("n_leader"), percent)).select(
        F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    groups = stored(apart_from_leader.select("doc_id", "leader"), "groups")
    grouped = stored(join_narrow(index.select("token", "doc_id", "n", "mark", "place"), groups, "doc_id", "left").select(
        "token", "doc_id", "n", "mark", "place", F.coalesce("leader", "doc_id").alias("part")), "grouped-index")
    # groups whose set sizes are too far apart to reach the similarity are never paired
    parts = grouped.groupBy("token", "part").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    across = parts.join(parts.select("token", F.col("part").alias("other"), F.col("low").alias("low_2"), F.col("high").alias("high_2")), "token").where(
        (F.col("part") < F.col("other")) & (100 * F.col("high") >= percent * F.col("low_2"))
        & (100 * F.col("high_2") >= percent * F.col("low"))).select("token", "part", "other")
    side = lambda part, x: grouped.select("token", F.col("part").alias(part), F.col("doc_id").alias(x), *[
        F.col(c).alias(f"{c}_{x}") for c in ("n", "mark", "place")])
    shares = across.join(side("part", "x"), ["token", "part"]).join(side("other", "y"), ["token", "other"]).where(
        alike("n_x", "n_y")).groupBy("x", "y", "n_x", "n_y", "mark_x", "mark_y").agg(
        F.count(F.lit(1)).alias("shared"), (F.max("place_x") + 1).alias("end_x"), (F.max("place_y") + 1).alias("end_y"))
    # up to the last shared token, both prefixes are known in full; beyond it, the one that ends first shares nothing
    left = lambda x: F.col(f"n_{x}") - F.ceil(percent * F.col(f"n_{x}") / 100) + 1 - F.col(f"end_{x}")
    apart = F.col("end_x") + F.col("end_y") - 2 * F.col("shared") + F.least(left("x"), left("y"))
    pairs = shares.where(may_reach(apart, F.col("n_x") + F.col("n_y"), percent))
    pairs = pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).unionByName(pairs_by_differences(apart_from_leader, percent))
    rest = similar_pairs(pairs, sketch, known, size, percent)

    same = sketch.select("doc_id", "same").join(first, "same").where("a < doc_id").select("a", F.col("doc_id").alias("b"))
    found = components(star.unionByName(rest).unionByName(same)).withColumnRenamed("node", "doc_id")
    nameless = shingles(texts.where("doc_id IS NULL"), size).select(
        F.lit(None).cast("long").alias("doc_id"), F.size("tokens").cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return join_narrow(sketch.select("doc_id", "n"), stored(found, "components"), "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")).unionByName(nameless)
