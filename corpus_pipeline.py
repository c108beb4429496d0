"""The corpus pipeline: from raw documents to the token ids of a training mix.

Stages run in order.  Each takes (spark, docs, folder) and returns the documents that go on,
in the columns of ``documents``; the last returns token ids.  Every stage is written as
Parquet before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsboard.llm import bpe, exact_copies, mixing, near_copies, quality_rules
from oddsboard.llm.frames import documents, made, release, saved


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that much of their source shares.

    Null and empty texts fail; rows that repeat are judged each.
    """
    return quality_rules.clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts: the one with the smallest doc_id, a single row of repeated ones."""
    return exact_copies.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; texts without shingles have none and stay."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixing.training_order(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, its position in training, and the digest of the text they decode to."""
    return bpe.token_digests(mixing.with_position(docs), keep=("position", "doc_id"))


STAGES = [
    ("quality rules", reject_poor),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; the result stays in the shared work folder.

    What a stage read and what it wrote on the way are removed once its own result is written,
    so at most two stages take up space at a time.
    """
    docs, start = documents(spark, folder), made(spark)
    for _, stage in STAGES:
        result = saved(stage(spark, docs, folder), "pipeline")
        release(spark, start, made(spark) - 1)  # all but the result, which was written last
        docs = result
    return docs
