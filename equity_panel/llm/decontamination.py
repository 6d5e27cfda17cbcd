"""Search for benchmark items that occur in documents with a few edits.

An item may differ from a passage by a budget of ``e`` edits.  Cut into ``e + 1``
pieces, at least one piece must then occur in the passage unchanged.  All
pieces are searched in one pass over a document; around each hit, Myers'
bit-parallel algorithm finds the least edit distance of the whole item.  Short
items have no budget: they must occur as they are, between word borders.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import join_narrow, stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

#: Ids travel as text, since pandas would turn a column with nulls into floating-point numbers.
HIT_SCHEMA = "doc_id string, item_id bigint, distance int, item_chars int, passage string"
WORD = re.compile(r"\w+")


def normalized(text: str | None) -> str:
    """The words of a text in lower case with one space between them."""
    return " ".join(WORD.findall((text or "").lower()))


def pieces(item: str, budget: int) -> list[tuple[int, str]]:
    """Cuts an item into ``budget + 1`` pieces of nearly equal length, each with its start."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` from any part of ``text``, and where that part ends."""
    n, marks = len(item), {}
    for i, c in enumerate(item):
        marks[c] = marks.get(c, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << n - 1
    plus, minus, distance, best, end = full, 0, n, n, 0
    for j, c in enumerate(text, 1):
        same = marks.get(c, 0)
        diagonal = ((same & plus) + plus ^ plus) | same | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(up & top) - bool(down & top)
        if distance < best:
            best, end = distance, j
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
    return best, end


def splits_word(text: str, at: int) -> bool:
    """Whether ``at`` lies within a word.  Chinese and Japanese, written without spaces, have a border at every character."""
    return 0 < at < len(text) and all(c != " " and not "\u2e80" <= c < "\ua000" for c in text[at - 1:at + 1])


class ItemSearch:
    """Finds a fixed set of items in texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float, exact_chars: int):
        self.items = [(k, t, int(len(t) * error_rate) if len(t) >= exact_chars else 0) for k, x in items if (t := normalized(x))]
        self.exact_chars = exact_chars
        where: dict[str, list[tuple[int, int]]] = {}
        for i, (_, item, budget) in enumerate(self.items):
            for start, piece in pieces(item, budget):
                where.setdefault(piece, []).append((i, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            self.automaton.add_word(piece, (len(piece), places))
        if where:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, str]]:
        """Yields ``item_id, distance, item_chars, passage`` for each item in the text, at its best place."""
        text = normalized(text)
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(text) if self.items else ():
            for i, start in places:
                starts.setdefault(i, set()).add(end + 1 - length - start)
        for i, found in starts.items():
            key, item, budget = self.items[i]
            if len(item) < self.exact_chars:
                if any(not splits_word(text, start) and not splits_word(text, start + len(item)) for start in found):
                    yield key, 0, len(item), item
                continue
            best, last = (budget + 1, 0), None
            for start in sorted(found):
                if last is not None and start - last <= budget:
                    continue  # the window around the last hit, as wide as two budgets on either side, has this one
                last = start
                begin = max(0, start - budget)
                distance, end = best_match(item, text[begin:start + len(item) + 2 * budget])
                best = min(best, (distance, begin + end))
            if best[0] <= budget:
                yield key, best[0], len(item), text[max(0, best[1] - len(item)):best[1]]


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, exact_chars: int = 40,
                         block_items: int = 20_000) -> DataFrame:
    """Items of ``benchmark`` (``item_id, text``) in ``documents`` (``doc_id, text``), with at most
    ``error_rate`` edits per character of the item.

    Case, punctuation and white space don't count.  Returns ``doc_id, item_id,
    distance, item_chars, passage``: a row per document and item, with the
    closest passage.  Items of fewer than ``exact_chars`` characters are found only
    as they are, as whole words.  Null and empty texts match nothing.  Repeated
    rows are reported as often as they occur.

    The benchmark is the query set: it is read in blocks of ``block_items``
    items, and each block is searched in all documents.
    """
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").where("text IS NOT NULL").toLocalIterator()]
    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    result = documents.sparkSession.createDataFrame([], HIT_SCHEMA)
    for first in range(0, len(items), block_items):
        block = items[first:first + block_items]

        def search(batches: Iterator[pd.DataFrame], block=block) -> Iterator[pd.DataFrame]:
            finder = ItemSearch(block, error_rate, exact_chars)
            for batch in batches:
                yield pd.DataFrame([(d, *hit) for d, t in zip(batch["doc_id"], batch["text"]) for hit in finder.find(t)],
                                   columns=["doc_id", "item_id", "distance", "item_chars", "passage"])

        hits = texts.mapInPandas(search, HIT_SCHEMA)
        result = hits if first == 0 else result.unionByName(hits)
    return result.withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, least_chars: int = 25, **limits) -> DataFrame:
    """``documents`` without those in which an item was found; ``limits`` as in :func:`find_benchmark_items`.

    Items of fewer than ``least_chars`` characters, such as one-word answers, occur
    anywhere and don't remove a document; ideographs count threefold.
    Documents without an id stay, unless nothing else tells them apart from a match.
    """
    hits = find_benchmark_items(documents, benchmark, **limits)
    telling = F.col("item_chars") + 2 * F.length(F.regexp_replace("passage", r"[^\u2e80-\u9fff]", "")) >= least_chars
    found = stored(hits.where(telling).select("doc_id").distinct(), "leaked-documents")
    return join_narrow(documents, found, "doc_id", "left_anti").select(*documents.columns)
