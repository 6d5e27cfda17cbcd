"""The stages of the corpus pipeline, one by one and together."""

import random

import corpus_pipeline
import pytest
from equity_panel.llm.common import stored
from equity_panel.session import run_folder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    """Made-up English: common words between rarer ones."""
    common = ["the", "of", "and", "to", "in", "that", "is", "for"]
    rare = lambda: "".join(rng.choice(signs) for signs in ("bcdfgst", "aeiou", "lmnr", "aeiou", "klmnprst"))
    return " ".join(rng.choice(common) if i % 2 else rare() for i in range(n))


@pytest.mark.parametrize("from_files", [True, False])
def test_mixing_keeps_every_row_apart(spark, from_files):
    """Rows without an id, with one that repeats, and equal rows are taken and returned one by one."""
    rng = random.Random(2)
    long = prose(rng, 400)
    rows = [(None, long, "en", "a", 1), (None, prose(rng, 300), "en", "a", 1), (7, long, "en", "b", 1), (7, long, "en", "b", 1), (7, long, "en", "b", 1),
            (7, prose(rng, 50), "en", "b", 1), (8, "", "en", "b", 0), (9, None, None, None, None), (10, prose(rng, 80), None, None, 3)]
    docs = spark.createDataFrame(rows, DOCS)
    found = corpus_pipeline.mix_sources(spark, stored(docs, "test") if from_files else docs, "").collect()
    taken = {}
    for r in found:
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.taken <= 3 * r.size == 3 * len(r.text.split())
    assert taken == {r.source: int(r.target) for r in found} and len(taken) == 3
    assert sum(r.doc_id is None for r in found) == 2 and sum(r.doc_id == 7 and r.text == long for r in found) <= 3


def test_run_applies_all_stages(spark):
    rng = random.Random(3)
    texts = [prose(rng, 200) for _ in range(30)]
    leak = " ".join(f"question{i}" for i in range(20))
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "a", 1), (101, texts[1] + " " + leak, "en", "b", 1), (102, "$$$ ### short", "en", "a", 1), (103, None, None, None, None)]
    root = run_folder(spark, "test")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, root).collect()}
    assert not kept & {100, 101, 102, 103} and len(kept) > 20
