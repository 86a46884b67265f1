"""Reports over a corpus folder: one function per operator, of (spark, data folder).

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
Parquet tables.  Models learn from a share of the documents that the CRC-32 of
their id fixes, so held-out rows can be told apart in every result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import bpe, exact_dedup, hidden_markov, language, main_text, mixing, neighbours, personal_data, repeated_text, simhash, toxicity
from tillroll.workspace import Workspace

TOKENIZER_FILE = "word_bpe_49k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(id_column: Column, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its id as text, modulo ``folds``; a null id has fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % folds, F.lit(0))


def train_document_toxicity(spark: SparkSession, folder: str) -> toxicity.SentenceModel:
    """The toxicity model trained on the labelled documents outside fold 0 of 5."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = documents(spark, folder).select("doc_id", "text").join(labels, "doc_id").where(fold(F.col("doc_id"), 5) != 0)
    return toxicity.train_toxicity(labelled)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences."""
    model = train_document_toxicity(spark, folder)
    scored = toxicity.score_toxicity(documents(spark, folder), model)
    return scored.select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 0).alias("held_out"), "score", "predicted", "sentences"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, against a digest index of this run's own."""
    index = exact_dedup.DigestIndex(spark, Workspace(spark).fresh_path("digest_index"))
    copies = exact_dedup.exact_duplicates(documents(spark, folder), index).withColumnRenamed("id", "doc_id")
    index.close()
    return copies


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    found = neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
    return found.withColumnRenamed("id", "vec_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language shares of every document."""
    docs = documents(spark, folder)
    model = language.train_languages(docs.where(fold(F.col("doc_id"), 4) != 2))
    found = language.identify_languages(docs, model)
    return found.select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 4) == 2).alias("held_out"), "lang_pred", "score", "languages"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, and its source's target."""
    return mixing.mix_report(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document; the counts and the digest cover the spans that the patterns find."""
    docs = documents(spark, folder)
    found = personal_data.find_personal_data(docs, personal_data.train_tagger(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, personal_data.KINDS)
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans")
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by word frequencies and by the hidden Markov model."""
    scored = hidden_markov.score_texts(documents(spark, folder), fold(F.col("doc_id"), 7) != 2)
    return scored.select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 7) == 2).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_pages(spark.read.parquet(f"{folder}/pages.parquet"))


def tokenizer() -> bpe.WordTokenizer:
    """The word-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def token_ids(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the array ``ids`` of every document, ready for training."""
    encoded = bpe.encode_documents(docs, tokenizer())
    ids = F.when(F.col("n_tokens") > 0, F.split("ids", " ").cast("array<int>")).otherwise(F.array().cast("array<int>"))
    return encoded.select(F.col("id").alias("doc_id"), "n_tokens", ids.alias("ids"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded text, for every document."""
    encoded = bpe.encode_documents(documents(spark, folder), tokenizer())
    return encoded.select(
        F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is removed as long passages that also occur elsewhere."""
    found = repeated_text.remove_repeated_text(documents(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, part: total + part["end"] - part["start"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
