"""Prepares a corpus for training: five stages from raw documents to shuffled shards.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the columns
doc_id, text, lang, source and n_chars.  The last one adds shard and slot.  `run` writes what a
stage returns as Parquet below the cluster's shared folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from winback.llm import decontamination, jaccard_join, languages, mixing, sharding, tables

SHARDS = 40


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops texts that are in none of the corpus's languages; a missing lang is filled in."""
    return languages.drop_unknown_languages(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group that shares 80 % of its 5-word shingles."""
    return jaccard_join.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that consist of benchmark passages to 5 % or more."""
    return decontamination.drop_contaminated(docs, tables.read(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and thins documents so that each source has its share of the words."""
    return mixing.mix_sources(docs)


def shuffled_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Gives each document its shard and slot in the shuffled corpus."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("known_language", known_language),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("without_benchmark", without_benchmark),
    ("mixed_sources", mixed_sources),
    ("shuffled_shards", shuffled_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = tables.read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = tables.store(stage(spark, docs, tables_dir))
    return docs
