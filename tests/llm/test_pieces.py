"""Ids and decoded texts against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from equity_panel.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def texts():
    """Odd texts, and made-up ones of single characters and of whole pieces."""
    rng = random.Random(7)
    signs = "abcdeéßжλ中€😀\x00\n\t ▁   .,()-==_0123"
    whole = list(pieces.Vocabulary(MODEL).ids)
    return ["", " ", "   ", "a ", "  a", "a" + " " * 47 + "b", "x▁y", "<s> <0x41> </s>", "qqqqq=======", "lorem ipsum " * 20_000,
            *["".join(rng.choices(signs, k=rng.randrange(60))) for _ in range(2000)],
            *["".join(rng.choices(whole, k=rng.randrange(9))) for _ in range(2000)]]


def test_table_gives_the_library_s_ids_and_texts(spark, library, texts):
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*texts, None])] + [(None, "a b", "x")],
                                      "doc_id long, text string, ids string")
    encoded = pieces.encode_texts(documents, MODEL)
    rows = encoded.select("doc_id", "ids", pieces.decoder(MODEL)("ids").alias("decoded")).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        text = "a b" if r.doc_id is None else [*texts, ""][r.doc_id]
        assert r.ids == library.encode(text), text
        assert r.decoded == library.decode(r.ids), text


def test_decoding_any_ids(library):
    rng, vocabulary = random.Random(8), pieces.Vocabulary(MODEL)
    for _ in range(3000):
        ids = [rng.choice([rng.randrange(259), rng.randrange(32_000)]) for _ in range(rng.randrange(1, 8))]
        assert pieces.join_surfaces(ids, vocabulary.surfaces, vocabulary.blank_first) == library.decode(ids), ids


def test_no_rows(spark):
    assert pieces.encode_texts(spark.createDataFrame([], "doc_id long, text string"), MODEL).count() == 0
