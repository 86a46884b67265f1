"""Operators that prepare text corpora for language-model training.

Toxicity, language identification, personal data, exact and near
deduplication, source mixing, language-model scoring, main-text extraction,
tokenization, nearest-neighbour search, spelling variants, repeated passages
and periodic runs.  Each operator takes and returns
DataFrames; models are trained here from the given tables.
"""
