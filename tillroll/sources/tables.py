"""Readers for the Parquet tables of a data folder.

A data folder holds one Parquet table per name (``invoice_lines.parquet``,
``invoice_exports.parquet``, ``word_tags.parquet``, ``word_stems.parquet``).
Readers select the documented columns, so later projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INVOICE_LINE_COLUMNS = (
    "line_id",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "loaded_at",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines: one row per product line of an invoice, in load order."""
    return read_table(spark, data_dir, "invoice_lines").select(*INVOICE_LINE_COLUMNS)


def read_word_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part-of-speech lexicon: ``word`` (lower case) and its tag."""
    return read_table(spark, data_dir, "word_tags").select("word", "tag")


def read_word_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem of each listed word: ``word`` and ``stem``."""
    return read_table(spark, data_dir, "word_stems").select("word", "stem")


def read_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of CSV exports: record_id, file_name, row_no, record."""
    schema = "record_id bigint, file_name string, row_no bigint, record string"
    return spark.read.schema(schema).parquet(table_path(data_dir, "invoice_exports"))
