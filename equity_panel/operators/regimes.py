"""Calm and turbulent periods: where the volatility of a ticker's returns changes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

#: Mean squares below this count as this.
LEAST = 1e-12


def still_needed(places: np.ndarray, best: np.ndarray, squares: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which of the ``places`` can still begin the last regime of a cheapest division, wherever that ends.

    For a given mean square ``1 / u``, the divisions up to an end differ by a sum that
    doesn't depend on the end.  A place is needed unless another one is cheaper for every
    ``u``.  That is shown for each range between two ``bounds`` on its own, against the
    places that are cheapest at its ends.
    """
    level, energy, low, high = (best[places] + places)[:, None], squares[places][:, None], bounds[:-1], bounds[1:]
    sums = level - energy * bounds + places[:, None] * np.log(bounds)
    needed = np.ones((len(places), len(low)), dtype=bool)
    for rival in (sums[:, :-1].argmin(axis=0), sums[:, 1:].argmin(axis=0)):
        # against an earlier rival the difference is least at a bound, against a later one where its slope is 0
        ahead, more = places[rival] - places[:, None], energy[rival, 0] - energy
        at_bounds = np.minimum(sums[:, :-1] - sums[rival, np.arange(len(low))], sums[:, 1:] - sums[rival, np.arange(1, len(bounds))])
        u = np.clip(ahead / np.where(ahead > 0, more, 1), low, high)
        between = level - level[rival, 0] + more * u - ahead * np.log(u)
        needed &= (np.where(ahead > 0, between, at_bounds) < 1e-7) | (places[:, None] == places[rival])
    return needed.any(axis=1)


def best_division(returns: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where the regimes of the cheapest division begin.

    ``m`` returns with mean square ``v`` cost ``m ln v``, and every regime after the
    first ``penalty``.  The best division up to a place is found from those up to
    earlier ones.  As a regime has ``shortest`` returns or more, that many places in a row
    don't depend on each other and are found at once.  Earlier places that can never be
    part of the best again are left out from then on.
    """
    n = len(returns)
    if n < 2 * shortest:
        return [0] if n else []
    squares = np.concatenate([[0.0], np.cumsum(returns * returns)])
    means = (squares[shortest:] - squares[:-shortest]) / shortest
    # places can be compared for all ends while no mean square meets its lower bound
    prune = means.min() > 2 * LEAST
    # the mean square of a longer regime is at least half the least and at most twice the greatest
    bounds = np.geomspace(0.5 / means.max(), 2 / means.min(), 60) if prune else None
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
    best[0] = -penalty
    places, most = np.array([0]), 12 * shortest
    for first in range(shortest, n + 1, shortest):
        ends = np.arange(first, min(first + shortest, n + 1))
        if first > shortest:
            places = np.append(places, np.arange(first - shortest, ends[-1] - shortest + 1))
        length = ends[:, None] - places
        cost = (squares[ends][:, None] - squares[places]) / np.maximum(length, 1)
        cost = best[places] + length * np.log(np.maximum(cost, LEAST))
        cost[length < shortest] = np.inf
        least = cost.argmin(axis=1)
        best[ends], start[ends] = cost[np.arange(len(ends)), least] + penalty, places[least]
        if prune and len(places) > most:
            places = places[still_needed(places, best, squares, bounds)]
            most = 2 * len(places) + 12 * shortest
    found, end = [], n
    while end:
        end = start[end]
        found.append(int(end))
    return found[::-1]


def volatility_regimes(returns: DataFrame, shortest: int = 21, weight: float = 3.0, days: int = 252) -> DataFrame:
    """``ticker, regime, start_date, end_date, n_returns, volatility`` of each ticker's cheapest division.

    Regimes have ``shortest`` returns or more and cost ``weight`` times the logarithm of
    the ticker's returns each; volatility is for ``days`` days.  A ticker with too few
    returns for two has one.  One task divides a ticker, whose rows are bounded by the calendar.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("date")
        values = rows["return_1"].to_numpy()
        starts = best_division(values, shortest, weight * np.log(len(values)))
        ends = np.array([*starts[1:], len(values)])
        lengths = ends - starts
        return pd.DataFrame({
            "ticker": rows["ticker"].iloc[0], "regime": np.arange(1, len(starts) + 1), "start_date": rows["date"].to_numpy()[starts],
            "end_date": rows["date"].to_numpy()[ends - 1], "n_returns": lengths,
            "volatility": np.sqrt(days * np.add.reduceat(values * values, starts) / lengths)})

    return returns.where(F.col("return_1").isNotNull()).select("ticker", "date", "return_1").groupBy("ticker").applyInPandas(
        run, "ticker string, regime int, start_date date, end_date date, n_returns long, volatility double")
