"""From raw documents to token ids: classify, deduplicate, mix and encode a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlake.llm import exact_copies, mixing, near_copies, quality, tokens
from trendlake.llm.storage import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labels below ``root``, doesn't reject."""
    return quality.good_documents(docs, read_table(spark, root, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.distinct_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near copies."""
    return near_copies.without_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of the mix, each as often as the mix takes it."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return tokens.encode_documents(docs, tokens.tokenizer_definition())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``; each stage reads what the last one wrote."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
