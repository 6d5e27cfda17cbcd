"""A quality score learned from preference pairs (Bradley-Terry).

A document's strength is a weighted sum of features of its text.  The weights
are learned from pairs of a good and a bad document: the probability that the
good one wins is the logistic function of the difference of their strengths.
The cut between good and bad is the quantile of the strengths that leaves as
many documents below it as are labelled bad.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import join_narrow, stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
DIGIT = re.compile(r"[0-9]")
#: The score at which a document counts as good.
GOOD_SCORE = 0.3


def text_features(text: str | None) -> list[float]:
    """What a text looks like, whatever its language; an empty text has all features 0."""
    words = (text or "").split()
    if not words:
        return [0.0] * 11
    n, chars, counts = len(words), sum(map(len, words)), Counter(words)
    lines = [x for x in text.split("\n") if x.strip()]
    pairs = len(set(zip(words, words[1:]))) / max(1, n - 1)
    symbols, short = len(SYMBOL.findall(text)), sum(v for k, v in counts.items() if len(k) <= 3)
    return [np.sqrt(symbols / chars), symbols / n, np.sqrt(len(CAPITAL.findall(text)) / chars), text.count("!") / n,
            len(DIGIT.findall(text)) / chars, 1 - pairs, 1 - len(set(lines)) / len(lines),
            max(counts.values()) / n, short / n, min(chars / n, 30.0) / 10, np.log1p(n) / 10]


@dataclass
class StrengthModel:
    """Feature weights, and the strength that separates good from bad."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale @ self.weights - self.cut

    def scores(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; ``GOOD_SCORE`` at the cut."""
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) + np.log(GOOD_SCORE / (1 - GOOD_SCORE)), -500, 500)))


def summed(rows: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """What ``sums`` gives for the ``features`` of all rows, added up over the batches of every task."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [sums(np.stack(batch["features"])) for batch in batches if len(batch)]
        if parts:
            yield pd.DataFrame({"sums": [np.sum(parts, axis=0)]})

    return np.sum(np.stack(rows.mapInPandas(add, "sums array<double>").toPandas()["sums"]), axis=0)


def opposed(rows: DataFrame, counts: dict[int, int], partners: int, rows_at_once: int, seed: int = 11) -> DataFrame:
    """``features``: those of a good document less those of a bad one, for ``partners`` pairs of each in the larger class.

    Tasks hold up to about ``rows_at_once`` documents of either class.  All documents of
    the smaller class take turns as partners.
    """
    large = max(counts, key=lambda k: (counts[k], k))
    n_large, n_small = (-(-counts[k] // rows_at_once) for k in (large, 1 - large))
    number = lambda n: F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int")
    dealt = rows.where(F.col("quality") == large).withColumn("task", number(n_large)).unionByName(
        rows.where(F.col("quality") != large).withColumn("task", F.explode(F.sequence(number(n_small), F.lit(n_large - 1), F.lit(n_small)))))

    def oppose(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("doc_id", kind="stable")
        ours, others = (np.array(batch.loc[batch["quality"] == k, "features"].tolist()) for k in (large, 1 - large))
        if not len(ours) or not len(others):
            return pd.DataFrame({"features": []})
        rng, n = np.random.default_rng(seed), partners * len(ours)
        turns = np.concatenate([rng.permutation(len(others)) for _ in range(-(-n // len(others)))])[:n]
        gaps = (np.tile(ours, (partners, 1)) - others[turns]) * (1 if large else -1)
        return pd.DataFrame({"features": list(gaps)})

    return dealt.groupBy("task").applyInPandas(oppose, "features array<double>")


def after_rank(values: DataFrame, rank: int) -> float:
    """Halfway between the value at ``rank`` (from 1) in ascending order and the next one.

    ``values`` has one column ``value``.  Each round counts a thousand ranges within the
    one that holds both, so no task sorts them all.
    """
    low, high = values.agg(F.min("value"), F.max("value")).first()
    while low < high:
        place = F.floor((F.col("value") - low) / (high - low) * 1000).alias("place")
        ranges = values.where(F.col("value").between(low, high)).groupBy(place).agg(
            F.min("value").alias("low"), F.max("value").alias("high"), F.count(F.lit(1)).alias("n")).orderBy("place").collect()
        for i, r in enumerate(ranges):
            if rank <= r.n:
                break
            rank -= r.n
        if rank == r.n and i + 1 < len(ranges):
            return (r.high + ranges[i + 1].low) / 2
        low, high = r.low, r.high
    return low


def fit_strengths(documents: DataFrame, labels: DataFrame, partners: int = 8, penalty: float = 1e-3,
                  rows_at_once: int = 20_000) -> StrengthModel | None:
    """Learns from all ``labels`` (``doc_id, quality``: 1 good, 0 bad) and the texts of ``documents``.

    Each document of the larger class meets ``partners`` of the other.  Newton's method
    fits the weights; only sums over the pairs reach the driver.  Null labels and labels
    without a document are left out.  Returns None if a label has no rows.
    """
    known = stored(labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")), "labels")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "features": [text_features(t) for t in batch["text"]]})

    labelled = join_narrow(documents.select("doc_id", "text"), known, "doc_id").select(F.col("doc_id").cast("string"), "quality", "text")
    rows = stored(labelled.mapInPandas(features, "doc_id string, quality int, features array<double>"), "labelled-features")
    counts = {r.quality: r.n for r in rows.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        return None
    n = sum(counts.values())
    mean = summed(rows, lambda x: x.sum(axis=0)) / n
    scale = np.sqrt(summed(rows, lambda x: ((x - mean) ** 2).sum(axis=0)) / n) + 1e-9
    pairs = stored(opposed(rows, counts, partners, rows_at_once), "opposed-features")
    n_pairs, weights = pairs.count(), np.zeros(len(mean))
    for _ in range(25):
        def slope_and_curve(gaps: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            gaps = gaps / scale
            lose = 1 / (1 + np.exp(np.clip(gaps @ weights, -30, 30)))
            return np.vstack([gaps.T @ lose, (gaps * (lose * (1 - lose))[:, None]).T @ gaps]).ravel()

        slope, *curve = summed(pairs, slope_and_curve).reshape(-1, len(mean)) / n_pairs
        step = np.linalg.solve(np.array(curve) + penalty * np.eye(len(mean)), slope - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    model = StrengthModel(mean, scale, weights)

    def strengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"value": model.strengths(np.stack(batch["features"]))})

    model.cut = after_rank(stored(rows.select("features").mapInPandas(strengths, "value double"), "strengths"), counts[0])
    return model


def score_quality(documents: DataFrame, model: StrengthModel | None) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents`` (``doc_id, text``).

    Only the text counts.  Null texts are scored as empty ones.  Without a model
    every score is 0.5.
    """
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = np.array([text_features(t) for t in batch["text"]]).reshape(len(batch), -1)
            scores = model.scores(features) if model and len(batch) else np.full(len(batch), 0.5)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= GOOD_SCORE).astype("int32")})

    # ids travel as text, since pandas would turn a column with nulls into floating-point numbers
    return documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        score, "doc_id string, score double, predicted int"
    ).withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
