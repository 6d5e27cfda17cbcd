"""Jobs that apply each text operator to its whole table; each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.llm import (decontamination, lattice, lines, mixing, phrases, pieces, quality, ranking, similar_sets,
                              site_trees, suffixes)


def id_remainder(divisor: int = 5) -> Column:
    """Splits documents into parts by the CRC-32 of their id, written as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def default_tokenizer() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from each document."""
    return mixing.mixed_documents(spark.read.parquet(f"{root}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, distances from the language's reference and the verdict for each document."""
    return quality.judge_documents(spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", "text", "lang")).drop("text")


def boilerplate_free_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that its source repeats on many documents."""
    return lines.drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of 50 words and more that a document shares with others."""
    return suffixes.shared_passages(spark.read.parquet(f"{root}/documents.parquet"))


def lattice_likelihood(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Log-likelihood of every document under a subword lattice learned from four fifths of them.

    ``tokenizer`` is a SentencePiece model; by default the one in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or default_tokenizer()
    documents = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(id_remainder() == 1, F.lit(False))
    return lattice.score_texts(documents.select("doc_id", "text", held_out.alias("held_out")), tokenizer)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, also with a few edits."""
    return decontamination.find_benchmark_items(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(id_remainder() != 0)
    model = ranking.fit_strengths(documents, labels)
    return ranking.score_quality(documents, model).select(
        "doc_id", F.coalesce(id_remainder() == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return similar_sets.similar_documents(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return site_trees.extract_main_text(spark.read.parquet(f"{root}/pages.parquet"))


def token_digests(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many tokens every document has, and digests of its ids and of the text they decode to.

    ``tokenizer`` is a SentencePiece model; by default the one in ``TOKENIZER_DIR``.
    """
    tokenizer = tokenizer or default_tokenizer()
    encoded = pieces.encode_texts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(pieces.decoder(tokenizer)("ids").cast("binary"), 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that belong together most, for every language."""
    return phrases.mine_phrases(spark.read.parquet(f"{root}/documents.parquet"))
