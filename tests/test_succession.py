"""Links between tickers and their successors."""

import datetime as dt
import math
import random
from itertools import permutations

import pytest

from equity_panel.operators.succession import best_matching, ticker_renames

PRICES = "ticker string, date date, close double, exchange string"


def exhaustive(pairs):
    """The greatest number of pairs and the least sum for it, by trying every assignment."""
    costs = {(a, b): c for a, b, c in pairs}
    left, right = sorted({a for a, _ in costs}), sorted({b for _, b in costs}) + [None] * len({a for a, _ in costs})
    tried = ([(a, b) for a, b in zip(left, order) if (a, b) in costs] for order in set(permutations(right, len(left))))
    return min((-len(t), sum(costs[p] for p in t)) for t in tried)


@pytest.mark.parametrize("seed", range(30))
def test_matching_is_the_best_of_all(seed):
    rng = random.Random(seed)
    pairs = [(f"a{i}", f"b{j}", rng.choice([0.0, 0.01, rng.random() / 10])) for i in range(4) for j in range(4) if rng.random() < 0.5]
    pairs = pairs or [("a0", "b0", 0.1)]
    found = best_matching(pairs)
    costs = {(a, b): c for a, b, c in pairs}
    assert len(set(found.values())) == len(found)
    most, least = exhaustive(pairs)
    assert len(found) == -most and sum(costs[a, b] for b, a in found.items()) == pytest.approx(least)


def test_planted_renames_are_found(spark):
    """Made-up tickers: each stops on a Friday, and its successor starts on the Monday after."""
    day, rows = dt.date(2020, 1, 3), []
    for i in range(40):
        for k, name in enumerate("abc"):
            start = day + dt.timedelta(days=7 * k)
            price = 10 * 1.3 ** (i % 20) * 1.01 ** k
            venue = f"X{i // 20}"
            rows += [(f"{name}{i}", start - dt.timedelta(days=4), price, venue), (f"{name}{i}", start - dt.timedelta(days=2), None, None),
                     (f"{name}{i}", start, price, venue)]
    rows += [("far", day + dt.timedelta(days=30), 10.0, "X0"), ("nothing", day, None, None), ("zero", day, 0.0, "X0")]
    links = ticker_renames(spark.createDataFrame(rows, PRICES)).collect()
    assert {(r.predecessor, r.successor) for r in links} == {(f"{a}{i}", f"{b}{i}") for i in range(40) for a, b in ("ab", "bc")}
    assert all(1 <= (r.first_date - r.last_date).days <= 7 and r.distance == pytest.approx(0.00995, rel=1e-3) for r in links)


def test_many_competing_tickers_take_few_steps(spark):
    """Made-up tickers that all change on one day, each near enough to the next price to compete for it."""
    day = dt.date(2020, 1, 3)
    rows = [(f"{name}{i}", day + dt.timedelta(days=k), 10 * math.exp(0.08 * i + 0.01 * k), "X0") for i in range(60) for k, name in enumerate("ab")]
    spark.sparkContext.setJobGroup("renames", "")
    links = ticker_renames(spark.createDataFrame(rows, PRICES)).collect()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("renames")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {(r.predecessor, r.successor) for r in links} == {(f"a{i}", f"b{i}") for i in range(60)}
    assert len(jobs) < 20


def test_no_prices(spark):
    assert ticker_renames(spark.createDataFrame([], PRICES)).count() == 0
