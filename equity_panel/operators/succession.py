"""Tickers that carry on another one under a new symbol.

A successor starts within days of its predecessor's last price, on the same venue and at
nearly the same price.  Where several tickers compete, all that could are settled
together.  To find them, tickers are put into cells of one venue, day and price range, and
only cells are compared: there are never more of them than tickers, and not many more on
a day on which thousands of tickers change.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.plans.incremental import materialised
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)


def history_ends(prices: DataFrame, width: float) -> DataFrame:
    """``ticker, starts, day, venue, price, band``: a row for the last day of each ticker, and one that ``starts`` for its first.

    ``price`` is the logarithm of the known price nearest to that end, and ``band`` its
    place among ranges of ``width``.  Ends without a venue or a price are left out.
    """
    known = lambda c: F.when(c, F.col("date"))
    ends = materialised(prices.where(F.col("ticker").isNotNull()).groupBy("ticker").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        *[f(c, known(c_known)).alias(f"{name}_{c}") for name, f in (("first", F.min_by), ("last", F.max_by))
          for c, c_known in (("exchange", F.col("exchange").isNotNull()), ("close", F.col("close") > 0))]))
    side = lambda end: ends.select("ticker", F.lit(end == "first").alias("starts"), F.unix_date(f"{end}_date").alias("day"),
                                   F.col(f"{end}_exchange").alias("venue"), F.ln(f"{end}_close").alias("price"))
    rows = side("last").unionByName(side("first")).where(F.col("venue").isNotNull() & (F.abs("price") < float("inf")))
    return rows.withColumn("band", F.floor(F.col("price") / width).cast("long"))


def joined_cells(cells: pd.DataFrame, max_days: int) -> np.ndarray:
    """A number for each cell (``starts, day, band``) of a venue, the same for all that pairs of tickers may link; -1 without any."""
    place = {cell: i for i, cell in enumerate(zip(cells["starts"], cells["day"], cells["band"]))}
    above, linked = list(range(len(cells))), np.zeros(len(cells), dtype=bool)

    def top(i):
        while above[i] != i:
            above[i] = i = above[above[i]]
        return i

    for (starts, day, band), i in place.items():
        for other in [(False, day - d, band + b) for d in range(1, max_days + 1) for b in (-1, 0, 1)] if starts else ():
            if other in place:
                above[top(place[other])] = top(i)
                linked[[i, place[other]]] = True
    return np.where(linked, [top(i) for i in range(len(cells))], -1)


def cheapest_links(n: int, m: int, candidates: Callable[[int], tuple[np.ndarray, np.ndarray]], dearest: float) -> np.ndarray:
    """For each of ``n`` predecessors its successor among ``m``, or -1: as many links as possible, at the least sum of costs.

    ``candidates(i)`` gives the possible successors of ``i`` and their costs, at most
    ``dearest``.  Predecessors are added one by one.  Each takes the shortest path to a free
    successor, on which earlier links may be swapped; if there is none, the one whose loss
    saves most stays without.  Potentials keep all steps at or above zero, so that a
    search ends near where it began.
    """
    alone = 1 + (min(n, m) + 1) * dearest  # more than any swaps can save
    successor, predecessor = np.full(n, -1), np.full(m, -1)
    paid, potential = np.zeros(n), np.zeros(m)
    for new in range(n):
        far, ahead = np.full(m, np.inf), np.full(m, np.inf)
        came_from, step_cost = np.full(m, -1), np.zeros(m)
        done, at, so_far, level = [], new, 0.0, 0.0
        least, last = np.inf, -1
        while True:
            if so_far + alone - level < least:
                least, last = so_far + alone - level, at
            others, costs = candidates(at)
            total = np.maximum(so_far, so_far + costs - potential[others] - level)
            closer = total < far[others]
            others, total = others[closer], total[closer]
            far[others] = ahead[others] = total
            came_from[others], step_cost[others] = at, costs[closer]
            nearest = int(ahead.argmin()) if m else -1
            if not m or ahead[nearest] >= least:
                end, nearest = least, successor[last]
                successor[last] = -1
                break
            if predecessor[nearest] < 0:
                end = far[nearest]
                break
            done.append(nearest)
            ahead[nearest], so_far, at = np.inf, far[nearest], predecessor[nearest]
            level = paid[at] - potential[nearest]
        potential[done] += far[done] - end
        while nearest >= 0:  # back to the new one, each takes the successor it was reached by
            at = came_from[nearest]
            predecessor[nearest], paid[at] = at, step_cost[nearest]
            successor[at], nearest = nearest, successor[at]
    return successor


def best_matching(pairs: Iterable[tuple[str, str, float]]) -> dict[str, str]:
    """The predecessor of each matched successor: as many pairs as possible, at the least sum of distances."""
    costs: dict[str, dict[int, float]] = {}
    places: dict[str, int] = {}
    for a, b, cost in pairs:
        costs.setdefault(a, {})[places.setdefault(b, len(places))] = cost
    before, after = list(costs), list(places)
    rows = [(np.array(list(c)), np.array(list(c.values()))) for c in costs.values()]
    links = cheapest_links(len(before), len(after), rows.__getitem__, max((c.max() for _, c in rows), default=0.0))
    return {after[b]: before[a] for a, b in enumerate(links) if b >= 0}


def settle(ends: pd.DataFrame, max_days: int, max_distance: float) -> pd.DataFrame:
    """The best links between the rows of ``ends``, all of one venue, that stop and those that start."""
    ends = ends.sort_values(["price", "ticker"])
    before, after = ends[~ends["starts"]], ends[ends["starts"]]
    last, first = before["day"].to_numpy(), after["day"].to_numpy()
    old, new = before["price"].to_numpy(), after["price"].to_numpy()
    # a little wider, as the distance itself decides
    low, high = np.searchsorted(new, old - 1.001 * max_distance), np.searchsorted(new, old + 1.001 * max_distance)

    def candidates(i):
        near = slice(low[i], high[i])
        distance, days = np.abs(new[near] - old[i]), first[near] - last[i]
        fits = np.flatnonzero((distance <= max_distance) & (days >= 1) & (days <= max_days))
        return fits + low[i], distance[fits]

    links = cheapest_links(len(before), len(after), candidates, max_distance)
    a, b = np.flatnonzero(links >= 0), links[links >= 0]
    date = lambda days: days.astype("datetime64[D]").astype("datetime64[s]")
    return pd.DataFrame({"predecessor": before["ticker"].to_numpy()[a], "successor": after["ticker"].to_numpy()[b],
                         "last_date": date(last[a]), "first_date": date(first[b]), "distance": np.abs(new[b] - old[a])})


def ticker_renames(prices: DataFrame, max_days: int = 7, max_distance: float = 0.1) -> DataFrame:
    """``predecessor, successor, last_date, first_date, distance`` of the tickers that carry on another one.

    A successor's first date is 1 to ``max_days`` days after the predecessor's last, their
    venues at that time agree, and the logarithms of their prices are at most
    ``max_distance`` apart.  No ticker has two successors or two predecessors; as many
    are linked as possible, and then at the least sum of distances.  Symbols aren't compared.
    """
    # ranges a little wider than the distance, so that rounding keeps no pair more than one range apart
    ends = history_ends(prices, 1.001 * max_distance)
    cell = ["venue", "starts", "day", "band"]
    groups = ends.select(cell).distinct().groupBy("venue").applyInPandas(
        lambda cells: cells.assign(part=joined_cells(cells, max_days)),
        "venue string, starts boolean, day int, band long, part long").where("part >= 0")
    # few bytes, but long work: a fixed number of tasks isn't merged into one
    tasks = 4 * prices.sparkSession.sparkContext.defaultParallelism
    return ends.join(groups, cell).repartition(tasks, "venue", "part").groupBy("venue", "part").applyInPandas(
        lambda rows: settle(rows, max_days, max_distance),
        "predecessor string, successor string, last_date date, first_date date, distance double")
