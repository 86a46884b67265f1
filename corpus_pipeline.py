"""Corpus preparation from raw documents to token ids, one written table per stage.

Toxic documents go first, then exact and near copies; the rest is mixed to the
sources' target weights and encoded.  Null texts count as empty, repeated rows
as copies, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import exact_dedup, mixing, queries, simhash, toxicity
from tillroll.llm.rows import written
from tillroll.workspace import Workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return toxicity.drop_toxic(docs, queries.train_document_toxicity(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each exact text: the one with the smallest id."""
    index = exact_dedup.DigestIndex(spark, Workspace(spark).fresh_path("digest_index"))
    kept = exact_dedup.drop_exact_duplicates(docs, index)
    index.close()
    return kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in the mix, one row for each time it is repeated."""
    return queries.token_ids(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table is written before the next starts."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(spark, "corpus_" + name.replace(" ", "_"), stage(spark, docs, sf_dir))
    return docs
