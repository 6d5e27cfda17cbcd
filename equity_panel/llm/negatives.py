"""Hard negatives: rows of another class that score nearly as high as an anchor's positives.

Scores are inner products of whole numbers, found without multiplying.  For every
eight dimensions of an anchor a table holds the sums of all their subsets.  A
candidate's components are laid out in bit planes, so that a byte names the subset
of those eight dimensions that have the bit set; the sums it looks up are shifted by
the plane and added.  Scores are exact.

Anchors meet all rows in blocks: a task holds one block of each and passes on only
the best few rows of every anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.llm.common import stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

#: Rows in a block of anchors and of candidates, and the anchors whose tables are in use at a time.
ANCHOR_BLOCK, CANDIDATE_BLOCK, TABLES = 4096, 2048, 256
NONE = np.iinfo("int64").min


def matrix(rows: pd.Series, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix of at least ``width`` columns, short ones filled up with zeros."""
    out = np.zeros((len(rows), width), dtype="int64")
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight columns, the sums of all their subsets: group, subset, anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype="int64")
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit:bit + 1]
    return sums


def bit_planes(candidates: np.ndarray) -> np.ndarray:
    """The bits of all components in two's complement, eight to a byte: plane, candidate, group.

    The last plane is the sign.
    """
    planes = max(int(abs(candidates).max(initial=0)), 1).bit_length() + 1
    return np.stack([np.packbits((candidates >> b & 1).astype("uint8"), axis=1, bitorder="little") for b in range(planes)])


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates with the anchors of ``sums``."""
    # narrower numbers are quicker; all partial sums are below this bound
    bound = int(abs(sums).max(initial=0)) * len(sums) << len(planes)
    sums = sums.astype("int32") if bound < 1 << 31 else sums
    total = None
    for plane in planes[::-1]:
        part = sums[0][plane[:, 0]]
        for group in range(1, len(sums)):
            part += sums[group][plane[:, group]]
        total = -part if total is None else (total << 1) + part
    return total.astype("int64")


def in_blocks(rows: DataFrame, anchors: DataFrame) -> DataFrame:
    """All pairs of a block of ``anchors`` and a block of ``rows``, each with the rows of both.

    ``anchors`` has the columns of ``rows`` and ``positives``.
    """
    parts = lambda df, size: max(1, -(-df.count() // size))
    n_anchor, n_row = parts(anchors, ANCHOR_BLOCK), parts(rows, CANDIDATE_BLOCK)
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    return anchors.withColumn("anchor_block", dealt(n_anchor)).withColumn("row_block", every(n_row)).unionByName(
        rows.withColumn("positives", F.lit(None).cast("array<long>"))
        .withColumn("row_block", dealt(n_row)).withColumn("anchor_block", every(n_anchor)))


def best_of_block(n: int, same_label: bool, percent: tuple[int, int] | None):
    """The function that finds each anchor's first ``n`` rows within a pair of blocks.

    With ``percent``, it finds them below each of the anchor's positive scores.
    """
    def run(block: pd.DataFrame) -> pd.DataFrame:
        anchor = block["positives"].notna()
        anchors, rows = block[anchor], block[~anchor].sort_values("vec_id", ascending=False)
        found = [(np.empty(0, dtype="int64"),) * 4]
        if len(anchors) and len(rows):
            width = -(-max(map(len, block["components"])) // 8) * 8 or 8
            planes = bit_planes(matrix(rows["components"], width))
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, len(anchors), TABLES):
                some = anchors.iloc[start:start + TABLES]
                own = some["vec_id"].to_numpy()
                score = scores(subset_sums(matrix(some["components"], width)), planes).T
                fits = (labels == some["label"].to_numpy()[:, None]) == same_label
                fits &= ids != own[:, None]
                # one number orders rows by score and then by id, as they stand in the order of falling ids
                keys = np.where(fits, score * len(rows) + np.arange(len(rows)), NONE)
                if percent is None:
                    keys = np.partition(keys, len(rows) - n, axis=1)[:, -n:] if n < len(rows) else keys
                    limits = [(a, NONE, keys[a]) for a in range(len(own))]
                else:
                    keys.sort(axis=1)
                    limits = []
                    for a, positives in enumerate(some["positives"]):
                        for p in np.unique(positives):
                            low, high = -(-percent[0] * p // 100), percent[1] * p // 100
                            end = np.searchsorted(keys[a], (high + 1) * len(rows))
                            first = keys[a, max(0, end - n):end]
                            limits.append((a, p, first[first >= low * len(rows)]))
                at, positive, key = zip(*limits)
                sizes, key = [len(k) for k in key], np.concatenate(key)
                real = key != NONE
                found.append(tuple(x[real] for x in (
                    np.repeat(own[list(at)], sizes), np.repeat(np.array(positive, dtype="int64"), sizes), ids[key % len(rows)], key // len(rows))))
        return pd.DataFrame({c: np.concatenate(v) for c, v in zip(["anchor_id", "positive_score", "vec_id", "score"], zip(*found))})

    return run


def best_rows(rows: DataFrame, anchors: DataFrame, n: int, same_label: bool, percent: tuple[int, int] | None = None) -> DataFrame:
    """Each anchor's first ``n`` rows by score and id, with their ``rank``; with ``percent``, for each positive score."""
    pairs = in_blocks(rows, anchors).groupBy("anchor_block", "row_block").applyInPandas(
        best_of_block(n, same_label, percent), "anchor_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def quantised(vector: Column, steps: int) -> Column:
    """Components as whole numbers of ``1 / steps``, rounded down; null if one is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, n_positives: int = 5, n_negatives: int = 3,
                        percent: tuple[int, int] = (50, 95), steps: int = 256) -> DataFrame:
    """The hard negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` says which rows are
    anchors.  Positives are an anchor's first ``n_positives`` other rows of its
    label; a positive's negatives are the first ``n_negatives`` rows of other labels
    whose score is between the two percentages of the positive's.  Higher scores
    come first, and of equal scores the smaller id.

    Rows without an id, a label, or a vector of finite components take no part.  Equal
    rows count once; vectors of different lengths are filled up with zeros.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    rows = stored(vectors.select(F.col("vec_id").cast("long"), "label", quantised(F.col("embedding"), steps).alias("components"),
                                 F.coalesce(anchors, F.lit(False)).alias("is_anchor")).dropna().distinct(), "whole-vectors")
    chosen, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    positives = stored(best_rows(rows, chosen.withColumn("positives", F.array().cast("array<long>")), n_positives, True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    limits = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positives"))
    negatives = best_rows(rows, chosen.join(limits, "vec_id"), n_negatives, False, percent)
    return positives.join(negatives.withColumnRenamed("vec_id", "negative_id").withColumnRenamed("score", "negative_score"),
                          ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
