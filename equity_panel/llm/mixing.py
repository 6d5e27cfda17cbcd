"""Mixing sources to target weights with a low-discrepancy schedule.

The words of every source are laid on a line in shuffled document order and
cut into blocks of equal length.  The mix is a sequence of slots, each taking
one block.  Slot ``i`` has the van der Corput point of ``i`` (its bits
reversed), and belongs to the source whose interval of the cumulative slot
counts holds that point.  So every stretch of the mix, however short, keeps
close to the target weights, and no random state is kept.  A source's slots
are ranked, and the ``k``-th takes the ``k``-th block, starting anew after the
last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equity_panel.llm.common import running_start, stored, words

#: Sources are told apart by number after this step, since a source may be null.
NUMBER = "source_no"
#: Slots that one row of the schedule's first step stands for.
CHUNK = 1 << 16
#: log2 of the buckets in which a source's documents and slots are put in order.
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """Words that the mix takes from each source.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null
    last, get ``weights`` in turn, again and again.  All targets together are
    the size of the table.  A target stops at ``max_repeats`` times its source's
    size, and the excess goes to the others by weight.  Returns ``source_no,
    source, source_size, target``.

    The excess is shared out in one step: with the sources in order of cap per
    weight, each is capped as long as its cap is below its share of what the
    ones before it left.  One row per source goes through a single task.
    """
    everything = Window.partitionBy()
    by_cap = Window.orderBy("_ratio", NUMBER)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    after = by_cap.rowsBetween(0, Window.unboundedFollowing)
    share = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn(NUMBER, F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("_weight", F.element_at(share, F.pmod(F.col(NUMBER) - 1, F.lit(len(weights))) + 1))
        .withColumn("_cap", F.col("source_size") * float(max_repeats))
        .withColumn("_ratio", F.col("_cap") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
        .withColumn("_level", F.min(F.when(F.col("_ratio") >= F.col("_level"), F.struct("_ratio", NUMBER, "_level")))
                    .over(everything)["_level"])
        .select(NUMBER, "source", "source_size",
                F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: ``slot, source_no, block, n_words``.

    ``slot`` orders the mix.  ``n_words`` is how much of the block is taken:
    all of it, but for the slot in which the source reaches its target.
    """
    b, size, goal = F.lit(block_words), F.col("source_size"), F.floor("target")
    order = Window.orderBy(NUMBER)
    plan = (
        targets.where("target >= 1").withColumn("_goal", goal).withColumn("_blocks", F.ceil(size / b))
        .withColumn("_slots", F.expr("_goal div source_size") * F.col("_blocks") + F.ceil((F.col("_goal") % size) / b))
        .withColumn("_end", F.sum("_slots").over(order))
        .withColumn("_bits", F.greatest(F.lit(1), F.length(F.bin(F.max("_end").over(Window.partitionBy()) - 1))))
    )
    points = (
        plan.withColumn("_first", F.explode(F.expr(f"sequence(_end - _slots, _end - 1, {CHUNK}L)")))
        .withColumn("_point", F.explode(F.expr(f"sequence(_first, least(_first + {CHUNK}, _end) - 1)")))
        .withColumn("slot", F.conv(F.reverse(F.expr("lpad(bin(_point), _bits, '0')")), 2, 10).cast("long"))
        .withColumn("_bucket", F.expr(f"slot div bigint(pow(2, greatest(0, _bits - {BUCKET_BITS})))"))
        .withColumn("_one", F.lit(1))
    )
    ranked = running_start(points, NUMBER, "_bucket", ["slot"], "_one", "_rank")
    epoch = F.expr("_rank div _blocks")
    block = F.col("_rank") % F.col("_blocks")
    start = epoch * size + block * b
    return ranked.select("slot", NUMBER, block.alias("block"), F.least(b, F.col("_goal") - start).alias("n_words"))


def mix(documents: DataFrame, targets: DataFrame, block_words: int = 8192, seed: int = 7) -> DataFrame:
    """The mix as pieces of documents: ``slot, source_no, place, first_word, n_words``.

    ``documents`` has ``source_no``, ``place`` (see :func:`shuffled`) and
    ``size``.  A piece is ``n_words`` words of the document at ``place`` from
    ``first_word`` (from 0) on; a document that runs over several blocks, or is
    repeated, has several pieces.
    """
    b = F.lit(block_words)
    pieces = (
        documents.where("size > 0")
        .withColumn("block", F.explode(F.sequence(F.expr(f"place div {block_words}"),
                                                  F.expr(f"(place + size - 1) div {block_words}"))))
        .withColumn("_from", F.greatest(F.lit(0), F.col("place") - F.col("block") * b))
        .withColumn("_to", F.least(b, F.col("place") + F.col("size") - F.col("block") * b))
    )
    taken = F.least("_to", "n_words") - F.col("_from")
    return (
        schedule(targets, block_words).join(pieces, [NUMBER, "block"]).where(taken > 0)
        .select("slot", NUMBER, "place", (F.col("block") * b + F.col("_from") - F.col("place")).alias("first_word"),
                taken.alias("n_words"))
    )


def shuffled(documents: DataFrame, targets: DataFrame, seed: int = 7) -> DataFrame:
    """Adds ``source_no, source_size, target`` and ``place``: the words before a document on its source's line.

    The order is that of a hash of ``doc_id``, then of the text's, so reruns agree.
    """
    return running_start(
        documents.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source").withColumn("_hash", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS)),
        NUMBER, "_bucket", ["_hash", "doc_id", "text_key"], "size", "place",
    ).drop("_hash", "_bucket")


def mixed_documents(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
                    block_words: int = 8192, carry: tuple[str, ...] = ()) -> DataFrame:
    """How much of every document the mix takes, repeats counted.

    ``documents`` has ``doc_id, text, source``; other columns are left out, but for
    those that ``carry`` names.  Ids may be null or repeated: every row counts by itself.
    Returns ``doc_id, text_key, source, size, source_size, target, taken``, one
    row per input row.  ``text_key`` is the xxhash64 of the text.  Null and blank
    texts have size 0 and are never taken; a null source is a source like any
    other; an empty table gives no rows.
    """
    sizes = stored(documents.select("doc_id", F.xxhash64("text").alias("text_key"), "source", *carry,
                                    F.size(words(F.col("text"))).cast("long").alias("size")), "mix-sizes")
    targets = stored(source_targets(sizes, weights, max_repeats), "mix-targets")
    placed = stored(shuffled(sizes, targets), "mix-places")
    taken = mix(placed, targets, block_words).groupBy(NUMBER, "place").agg(F.sum("n_words").alias("_taken"))
    columns = ["doc_id", "text_key", "source", "size", "source_size", "target", *carry]
    return (
        placed.where("size > 0").join(taken, [NUMBER, "place"], "left")
        .select(*columns, F.coalesce("_taken", F.lit(0)).alias("taken"))
        .unionByName(placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))
    )
