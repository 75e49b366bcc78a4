"""Preparing a training corpus: from raw documents to a mixed, deduplicated and clean one.

Each stage takes ``(spark, docs, source)`` and returns the documents it keeps, with the columns of
the ``documents`` table.  Its result is written before the next stage starts, so a lost executor
costs no more than the work of one stage.  The last stage repeats documents to balance the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cumulus.llm.decontamination import find_benchmark_passages
from cumulus.llm.lines import deduplicate_lines
from cumulus.llm.minhash import near_duplicates
from cumulus.llm.mixing import mix_sources
from cumulus.llm.quality import score_quality
from cumulus.session import cut_lineage
from cumulus.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    rejected = score_quality(docs, read_table(spark, source, "labels")).where("predicted = 0").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without the line blocks that an earlier one holds; ``n_chars`` follows the text.
    A document of which nothing else is left goes."""
    cut = deduplicate_lines(docs)
    text = cut.where((F.col("n_removed") == 0) | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        text = text.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return text.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_benchmark_passages(docs, read_table(spark, source, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents repeated or left out so that all sources have the same weight, in random order."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mixing", balance_sources),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, source, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, source), "corpus-stage")
    return docs
