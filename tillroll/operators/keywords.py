"""Keyword mining of product descriptions.

Descriptions repeat on many lines, so each distinct description is tokenised
once and carries its line count as a weight.  Nouns are decided by a
part-of-speech lexicon (a word not listed counts as a noun) and words are
grouped by a stem table (a word not listed is its own stem).  Both tables are
small joins that Spark broadcasts by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import VOCABULARY_STOP_WORDS
from ..functions.text import tokens


def description_weights(lines: DataFrame, col: str = "description") -> DataFrame:
    """Distinct non-null descriptions with the number of lines carrying each."""
    return lines.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_lines"))


def token_occurrences(weights: DataFrame, col: str = "description") -> DataFrame:
    """One row per token occurrence of each description: description, token, weight."""
    return weights.select(col, F.explode(tokens(col)).alias("token"), F.col("n_lines").alias("weight"))


def corpus_tokens(lines: DataFrame, col: str = "description") -> DataFrame:
    """Line-weighted occurrences and distinct descriptions of every token."""
    occ = token_occurrences(description_weights(lines, col), col)
    return occ.groupBy("token").agg(
        F.sum("weight").cast("bigint").alias("n_occurrences"),
        F.count_distinct(col).alias("n_descriptions"),
    )


def tag_tokens(token_counts: DataFrame, word_tags: DataFrame) -> DataFrame:
    """Adds the lexicon ``tag`` (null when the word is not listed) and ``is_noun``."""
    tags = word_tags.select(F.col("word").alias("token"), "tag")
    return token_counts.join(tags, "token", "left").withColumn(
        "is_noun", F.col("tag").isNull() | F.col("tag").startswith("NN")
    )


def keep_nouns(token_counts: DataFrame, word_tags: DataFrame) -> DataFrame:
    """Tokens that are nouns by the lexicon, with their tag."""
    return tag_tokens(token_counts, word_tags).where("is_noun").drop("is_noun")


def stem_tokens(token_counts: DataFrame, word_stems: DataFrame) -> DataFrame:
    """Adds ``stem``: the listed stem of the token, else the token itself."""
    stems = word_stems.select(F.col("word").alias("token"), F.col("stem").alias("_stem"))
    return token_counts.join(stems, "token", "left").withColumn("stem", F.coalesce("_stem", "token")).drop("_stem")


def stem_groups(nouns: DataFrame, word_stems: DataFrame) -> DataFrame:
    """Per stem: sorted distinct forms and total occurrences."""
    stemmed = stem_tokens(nouns, word_stems)
    return stemmed.groupBy("stem").agg(
        F.array_sort(F.collect_set("token")).alias("forms"),
        F.sum("n_occurrences").cast("bigint").alias("n"),
    )


def keyword_inventory(lines: DataFrame, word_tags: DataFrame, word_stems: DataFrame) -> DataFrame:
    """Keyword dictionary: each noun stem named by its shortest form (ties alphabetical)."""
    nouns = keep_nouns(corpus_tokens(lines), word_tags)
    stemmed = stem_tokens(nouns, word_stems)
    return stemmed.groupBy("stem").agg(
        F.min_by("token", F.struct(F.length("token"), F.col("token"))).alias("keyword"),
        F.array_sort(F.collect_set("token")).alias("forms"),
        F.sum("n_occurrences").cast("bigint").alias("n"),
    )


def top_keywords(keywords: DataFrame, n: int = 125) -> DataFrame:
    """The ``n`` most frequent keywords, ranked (ties by keyword, then stem)."""
    order = [F.desc("n"), F.asc("keyword"), F.asc("stem")]
    top = keywords.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "keyword", "n")


def select_vocabulary(
    keywords: DataFrame,
    min_count: int = 13,
    min_length: int = 3,
    stop_words=VOCABULARY_STOP_WORDS,
) -> DataFrame:
    """Keywords kept as product features, indexed from 0 by frequency (ties by keyword)."""
    kept = keywords.where(
        (F.col("n") >= min_count)
        & (F.length("keyword") >= min_length)
        & ~F.col("keyword").contains("+")
        & ~F.col("keyword").contains("/")
        & ~F.col("keyword").isin(*stop_words)
    )
    order = Window.orderBy(F.desc("n"), F.asc("keyword"))
    return kept.select((F.row_number().over(order) - 1).cast("int").alias("feature_index"), "keyword", "n")
