"""Formatting of preference pairs for training on chosen and rejected answers.

The two conversations of a pair mostly start alike.  Their longest common run
of first turns is rendered once, as the prompt; what follows is rendered for
either side, in segments that say whether the model should learn them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn is written, around its role and its text.
TURN = ("<|", "|>\n", "\n")


def rendered(turn: Column) -> Column:
    return F.concat(F.lit(TURN[0]), turn["role"], F.lit(TURN[1]), turn["text"], F.lit(TURN[2]))


def format_preferences(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per pair: ``pair_id, n_common, prompt, chosen, rejected``.

    ``turns`` has ``pair_id``, ``is_chosen``, ``turn`` (the order), ``role`` and
    ``text``; other columns are left out.  ``chosen`` and ``rejected`` are arrays
    of ``text, learn``, one element per turn after the prompt; only turns of
    ``learned_role`` are learned.  The prompt and a side's texts, put together,
    are that side's whole conversation.

    A null role or text is rendered as empty; turns without an order come first;
    equal orders are sorted by role and text.  A side without turns gives an
    empty array.  Two equal conversations are all prompt: such a pair shows no
    preference, and both arrays are empty.

    A pair is gathered in one row, since it is one training example.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.sort_array(F.collect_list(F.when(F.col("is_chosen") == chosen, turn)))
    pairs = turns.groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    differs = F.filter(F.sequence(F.lit(0), F.least(F.size("a"), F.size("b"))), lambda i: (
        ~rendered(F.get("a", i)).eqNullSafe(rendered(F.get("b", i)))
        | (i == F.least(F.size("a"), F.size("b")))))
    rest = lambda x: F.transform(F.slice(x, F.col("n_common") + 1, F.greatest(F.lit(0), F.size(x) - F.col("n_common"))),
                                 lambda t: F.struct(rendered(t).alias("text"), (t["role"] == learned_role).alias("learn")))
    return pairs.withColumn("n_common", F.get(differs, F.lit(0))).select(
        "pair_id", "n_common",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_common")), rendered), "").alias("prompt"),
        rest("a").alias("chosen"), rest("b").alias("rejected"))
