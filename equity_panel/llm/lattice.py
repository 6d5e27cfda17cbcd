"""Likelihood of texts under a subword lattice.

The entries of an existing tokenizer vocabulary are given probabilities, and a
word's probability is the sum over all ways to put it together from entries,
found by a forward recursion in log space.  Entries never run across words, so
a text's marginal probability is the product over its words.

The probabilities are learned here, by expectation maximisation over the
distinct words of the training texts; the tokenizer's own order of merges only
gives the first guess.  A word seen in training is itself an entry, whose
probability is its discounted count; what the discount takes away goes to the
lattice.  So frequent words are scored by how frequent they are, and new ones by
the parts they are made of.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_panel.llm.common import stored
from equity_panel.shipping import ship_by_value

ship_by_value(__name__)

START = "▁"
END = ""
#: Added to an entry's expected count, so that no entry is impossible.
PRIOR = 0.01
#: Distinct words that a task counts before it hands them on.
MAX_COUNTED = 500_000
MISSING = object()


def text_words(text: str | None) -> list[bytes]:
    """A text's words with A-Z in lower case; bytes know only the ASCII letters and white space."""
    return (text or "").encode("utf-8", "replace").lower().split()


def spelled(character: str) -> tuple[str, ...]:
    """The entries for a character's bytes."""
    return tuple(f"\0{b:02x}" for b in character.encode("utf-8", "replace"))


def add_logs(a: float | None, b: float) -> float:
    """The logarithm of the sum of two numbers given by their logarithms; None stands for 0."""
    if a is None:
        return b
    return a + math.log1p(math.exp(b - a)) if a > b else b + math.log1p(math.exp(a - b))


class Lattice:
    """Log probabilities of vocabulary entries.

    The entries that begin a word are one distribution; those that go on with it,
    and the word's end, are the other.  Bytes stand for characters without an
    entry.
    """

    def __init__(self, weights: dict[str, float]):
        totals = [0.0, 0.0]
        for entry, weight in weights.items():
            totals[entry[:1] == START] += weight
        self.scores: dict[str, float | None] = {}
        for entry, weight in weights.items():
            self.scores[entry] = math.log(weight / totals[entry[:1] == START])
        for entry in weights:
            for i in range(1, len(entry)):
                self.scores.setdefault(entry[:i], None)

    @classmethod
    def from_tokenizer(cls, path: str) -> Lattice:
        """From a SentencePiece model file; an entry's first weight falls with its rank."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        weights = {END: 0.1}
        for i in range(model.get_piece_size()):
            if model.is_byte(i):
                weights[f"\0{int(model.id_to_piece(i)[3:-1], 16):02x}"] = 1e-6
            elif not (model.is_control(i) or model.is_unknown(i) or START in model.id_to_piece(i)[1:]):
                weights[model.id_to_piece(i)] = 1 / (10 - model.get_score(i))
        return cls(weights)

    def arcs(self, word: str) -> Iterator[tuple[int, int, float, tuple[str, ...]]]:
        """The entries that fit into the word: ``from, to, log probability, entries``, by their begin."""
        scores = self.scores
        for i in range(len(word)):
            single = False
            for j in range(i + 1, len(word) + 1):
                part = word[i:j]
                if part not in scores:
                    break
                if (score := scores[part]) is not None:
                    single |= j == i + 1
                    yield i, j, score, (part,)
            if not single and i:
                letters = spelled(word[i])
                yield i, i + 1, sum(scores[b] for b in letters), letters

    def log_probability(self, word: str) -> float:
        """The marginal log probability of a word: the forward recursion over all its segmentations."""
        word, scores, n = START + word, self.scores, len(word) + 1
        reached: list[float | None] = [0.0] + [None] * n
        for i in range(n):
            if (begin := reached[i]) is None:
                continue
            single = False
            for j in range(i + 1, n + 1):
                if (score := scores.get(word[i:j], MISSING)) is MISSING:
                    break
                if score is not None:
                    single |= j == i + 1
                    reached[j] = add_logs(reached[j], begin + score)
            if not single and i:
                reached[i + 1] = add_logs(reached[i + 1], begin + sum(scores[b] for b in spelled(word[i])))
        return reached[n] + scores[END]

    def expected_uses(self, word: str, uses: dict[str, float]) -> None:
        """Adds how often each entry is used in the word, on average over all ways to put it together."""
        word = START + word
        arcs, n = list(self.arcs(word)), len(word)
        before: list[float | None] = [0.0] + [None] * n
        for i, j, score, _ in arcs:
            if before[i] is not None:
                before[j] = add_logs(before[j], before[i] + score)
        after: list[float | None] = [None] * n + [0.0]
        for i, j, score, entries in reversed(arcs):
            if before[i] is not None and after[j] is not None:
                share = math.exp(before[i] + after[j] + score - before[n])
                for entry in entries:
                    uses[entry] = uses.get(entry, 0.0) + share
                after[i] = add_logs(after[i], after[j] + score)
        uses[END] = uses.get(END, 0.0) + 1


def count_words(documents: DataFrame) -> DataFrame:
    """Every distinct word of all ``documents`` (``text, held_out``) and its count in those not held out: ``word, c``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text, held_out in zip(batch["text"], batch["held_out"]):
                if held_out:
                    counts.update(dict.fromkeys(text_words(text), 0))
                else:
                    counts.update(text_words(text))
                if len(counts) > MAX_COUNTED:
                    yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "c": pd.Series(list(counts.values()), dtype="int64")})

    return documents.select("text", "held_out").mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def learn_entries(words: DataFrame, lattice: Lattice, rounds: int = 2) -> Lattice:
    """Fits the entries' probabilities to the distinct words seen in training.

    All rounds but the last use the words seen more than once, the last one all.  Each
    task sends one number per entry, so what reaches the driver is bounded by
    the vocabulary.
    """
    for i in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], lattice: Lattice = lattice) -> Iterator[pd.DataFrame]:
            uses: dict[str, float] = {}
            for batch in batches:
                for word in batch["word"]:
                    lattice.expected_uses(word.decode("utf-8", "replace"), uses)
            yield pd.DataFrame({"entry": pd.Series(list(uses), dtype=object), "uses": pd.Series(list(uses.values()), dtype="float64")})

        seen = words.where(F.col("c") > (0 if i == rounds - 1 else 1)).select("word")
        uses = {r.entry: r.uses for r in seen.mapInPandas(expect, "entry string, uses double")
                .groupBy("entry").agg(F.sum("uses").alias("uses")).collect()}
        lattice = Lattice({k: uses.get(k, 0.0) + PRIOR for k, v in lattice.scores.items() if v is not None})
    return lattice


def burst(weight: float, times: int) -> float:
    """The log weight of ``times`` uses of a word, each of which makes the next one likelier."""
    return math.lgamma(weight + times) - math.lgamma(weight)


def score_texts(documents: DataFrame, tokenizer: str, discount: float = 0.75, concentration: float = 1500.0,
                common_words: int = 200_000) -> DataFrame:
    """Scores every text of ``documents`` (``doc_id, text, held_out``), learning from those not held out.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``.  The tokens are the words, with A-Z in lower case, and one end per
    text; null and empty texts have only the end.  ``base_score`` is the log10
    probability under smoothed counts of whole tokens, ``score`` the one under
    the lattice.  ``tokenizer`` is the path of a SentencePiece model on the driver.

    A text keeps to its own words and language.  So the words' probabilities are
    the mean of a Dirichlet distribution, from which each text draws its own, and
    ``score`` is the marginal over all draws.  ``concentration`` is how many words
    it takes until the text's own counts weigh as much as the corpus.

    The ``common_words`` most frequent words are sent to every task, which looks
    them up in memory; all others are joined with the table of words.  Both ways
    give the same scores.
    """
    texts = documents.select("doc_id", "text", "held_out")
    words = stored(count_words(texts), "word-counts")
    totals = words.where("c > 0").agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    ends = texts.where("NOT held_out").count()
    n, v = totals.n + ends, totals.v + (ends > 0)
    lattice = learn_entries(words, Lattice.from_tokenizer(tokenizer))
    floor = n + 0.5 * (v + 1)

    def log_probability(word: str, c: int) -> float:
        part = lattice.log_probability(word)
        if not n:  # nothing to learn from: the lattice as it is
            return part
        part += math.log(discount * v / n)
        return add_logs(math.log((c - discount) / n), part) if c > discount else part

    def score_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["score"] = [log_probability(w.decode("utf-8", "replace"), c) for w, c in zip(batch["word"], batch["c"])]
            batch["base"] = np.log10((batch["c"] + 0.5) / floor)
            yield batch

    scored = stored(words.mapInPandas(score_words, "word binary, c long, score double, base double"), "word-scores")
    top = scored.where("c > 1").orderBy(F.desc("c"), "word").limit(common_words).toPandas()
    shared = documents.sparkSession.sparkContext.broadcast(
        ({bytes(w): i for i, w in enumerate(top["word"])}, top["base"].to_numpy(), top["score"].to_numpy()))
    end = ((ends + 0.5) / floor, max(ends, 1) / max(n, 1))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers, bases, scores = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                counts = Counter(text_words(text))
                number = np.fromiter(map(numbers.get, counts, repeat(-1)), dtype="int64", count=len(counts))
                times = np.fromiter(counts.values(), dtype="int64", count=len(counts))
                hit = number >= 0
                number, known = number[hit], times[hit]
                score = scores[number[known == 1]].sum() + math.log(concentration) * int((known == 1).sum())
                for i, k in zip(number[known > 1].tolist(), known[known > 1].tolist()):
                    score += burst(concentration * math.exp(scores[i]), k)
                total = int(times.sum())
                # the end is drawn apart from the words: it comes once, after any of them
                score += total * math.log1p(-min(end[1], 0.5)) + math.log(end[1]) - burst(concentration, total)
                rows.append((total + 1, int(known.sum()) + (ends > 0), math.log10(end[0]) + float(bases[number] @ known), float(score),
                             list(compress(counts, ~hit)), times[~hit]))
            yield pd.concat([batch[["doc_id", "held_out"]].reset_index(drop=True), pd.DataFrame(
                rows, columns=["n_tokens", "n_known", "base_score", "score", "rare", "rare_times"])], axis=1)

    # ids travel as text, since pandas would turn a column with nulls into floating-point numbers
    partly = stored(
        texts.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
            look_up, "doc_id string, held_out boolean, n_tokens long, n_known long, base_score double, score double,"
                     " rare array<binary>, rare_times array<long>")
        .withColumn("doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))
        .withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    weight = F.lit(concentration) * F.exp("score")
    again = F.when(F.col("k") > 1, F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("k") - 1), F.lit(0.0),
                                               lambda a, i: a + F.log(weight + i))).otherwise(0.0)
    rare = (
        partly.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("rare_times").alias("k"))).alias("x"))
        .select("row", "x.word", "x.k").join(scored, "word")
        .groupBy("row").agg(F.sum(F.col("k") * F.col("base")).alias("rare_base"),
                            F.sum(F.col("score") + math.log(concentration) + again).alias("rare_score"),
                            F.sum(F.when(F.col("c") > 0, F.col("k")).otherwise(0)).alias("rare_known"))
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return partly.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "rare_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        plus("base_score", "rare_base").alias("base_score"), (plus("score", "rare_score") / math.log(10)).alias("score"))
