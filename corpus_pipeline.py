"""The pipeline that turns raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns the documents it keeps;
``run`` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equity_panel.llm import decontamination, lines, mixing, quality, similar_sets
from equity_panel.llm.common import join_narrow, stored


def keep_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality.judge_documents(docs).where("kept").select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts lines that a source repeats on many of its documents."""
    return lines.drop_boilerplate(docs).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the least id of each group of near copies.

    Texts are compared by 5-word shingles at a Jaccard similarity of 0.8.
    """
    groups = similar_sets.similar_documents(docs, size=5, percent=80)
    copies = stored(groups.where("component_id < doc_id").select("doc_id"), "near-copies")
    return join_narrow(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_benchmark_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with the words taken (``taken``, repeats counted) and their source's ``target``.

    Texts stay whole: a reader repeats or cuts them by ``taken`` and ``size``.  Rows are
    told apart by their place in the files, as ids may be missing or repeated.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not read from files
        docs = stored(docs, "documents-to-mix")
    placed = docs.withColumn("_row", F.struct("_metadata.file_path", "_metadata.row_index"))
    mix = mixing.mixed_documents(placed, carry=("_row",)).where("taken > 0").select("_row", "size", "target", "taken")
    return placed.drop("size", "target", "taken").join(mix, "_row").drop("_row")


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root`` and returns the last one's result."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
