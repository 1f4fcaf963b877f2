"""Prepares documents for training: five stages, each over what the one before kept.

Run it with ``run(spark, root)``.  Each stage takes (spark, documents, root); its result is
written as Parquet and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import jaccard_join, passage_dedup, piece_tokens, repetition, source_mix
from marketlake.llm.stages import staged
from marketlake.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.keep_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return jaccard_join.keep_first(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; a document may end up empty, but stays."""
    return passage_dedup.remove_repeats(docs)


def source_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return source_mix.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode texts; ``ids`` holds what a trainer reads."""
    return piece_tokens.encode(docs, piece_tokens.default_model())


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("substring dedup", repeated_passages),
    ("mixing sources to target weights", source_targets),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
