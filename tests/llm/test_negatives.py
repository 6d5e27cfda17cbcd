"""Hard negatives against a search through all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from equity_panel.llm import negatives

VECTORS = "vec_id long, label int, embedding array<float>, positives string, rank int"


def brute_force(rows, anchors):
    whole = {(i, label, tuple(math.floor(256 * np.float32(x).item()) for x in v)) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, label, v in whole:
        if a % anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in whole if i != a)
        for p, positive, _ in [r for r in scored if r[2] == label][:5]:
            fits = [(-s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            out |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits[:3], 1)}
    return out


def test_equals_a_search_through_all_rows(spark, monkeypatch):
    rng = random.Random(3)
    same = [rng.gauss(0.1, 0.2) for _ in range(12)]
    rows = [(i, rng.randrange(3), same if i % 3 == 0 else [rng.gauss(0.1, 0.3) for _ in range(12)]) for i in range(240)]
    rows += [(500, None, same), (505, 1, None), (510, 1, [0.1, None]), (515, 1, [0.1, float("nan")]), (520, 2, [float("inf")]),
             (525, 1, []), (530, 2, [3.0, -100.0, 0.5]), (1, rows[1][1], rows[1][2])]
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 20)
    monkeypatch.setattr(negatives, "CANDIDATE_BLOCK", 50)
    monkeypatch.setattr(negatives, "TABLES", 7)
    vectors = spark.createDataFrame([(*r, "x", 0) for r in rows], VECTORS)
    found = [tuple(r) for r in negatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()]
    assert len(found) == len(set(found)) > 100
    assert set(found) == brute_force(rows, 5)


def test_no_rows(spark):
    assert negatives.mine_hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 5 == 0).count() == 0


def test_scores_are_exact_for_large_components():
    rng = np.random.default_rng(1)
    a, b = rng.integers(-2**20, 2**20, (5, 16)), rng.integers(-2**20, 2**20, (9, 16))
    assert (negatives.scores(negatives.subset_sums(a), negatives.bit_planes(b)) == b @ a.T).all()
