"""Preparing a text corpus for training: rules, shared lines, near-copies, mixture, tokens.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps;
the last one returns their tokens. :func:`run` stores each stage's result in
the shared folder before the next one starts, so a lost executor repeats only
part of the running stage, and deletes everything else that was stored for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.llm import boilerplate, bpe, mixing, quality_rules, simhash
from shoplake.session import IntermediateTables, materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs from the labels in ``folder``."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents without the boilerplate that their sources share."""
    return boilerplate.remove_shared_lines(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.keep_first_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the production mixture; those of scarce sources may come twice."""
    return mixing.mix_sources(docs)


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    return bpe.encode_texts(docs, keep=["doc_id", "lang", "source"]).drop("decoded")


STAGES = [
    ("quality rules", good_documents),
    ("shared lines", without_shared_lines),
    ("near-copies", one_of_each),
    ("mixture", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with IntermediateTables(spark) as stored:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, folder), "stage")
            stored.keep_newest()
    return docs
