"""Cleaning of raw invoice lines: anonymous lines, repeated lines, times.

A repeated line equals another in every business column (nulls equal, text
compared exactly); the copy kept is the first in file order, the lowest
``line_id``.  Grouping on the business columns is one shuffle, and partial
aggregation keeps it cheap however many copies a line has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import BUSINESS_COLUMNS, LINE_COLUMNS
from ..functions.dates import parse_invoice_time


def drop_missing(lines: DataFrame, subset=("customer_id",)) -> DataFrame:
    """Lines whose ``subset`` columns are all non-null (anonymous lines removed)."""
    return lines.dropna(subset=list(subset))


def first_copies(lines: DataFrame, keep=("loaded_at",)) -> DataFrame:
    """One row per set of repeated lines: the business columns, the lowest line_id and the set size.

    ``keep`` names further columns taken from the kept (lowest line_id) row.
    """
    aggs = [F.min("line_id").alias("line_id"), F.count(F.lit(1)).alias("n_copies")]
    aggs += [F.min_by(c, "line_id").alias(c) for c in keep if c in lines.columns]
    return lines.groupBy(*BUSINESS_COLUMNS).agg(*aggs)


def drop_duplicate_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``n_copies`` of the first copy of each set of repeated lines."""
    return first_copies(lines, keep=()).select("line_id", "n_copies")


def count_duplicates(lines: DataFrame) -> DataFrame:
    """One row: rows considered and surplus copies (rows minus distinct business tuples)."""
    sets = lines.groupBy(*BUSINESS_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return sets.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
    )


def with_invoice_time(lines: DataFrame, text_col: str = "invoice_date") -> DataFrame:
    """Adds ``invoice_ts``, the parsed zone-less invoice time (null when unparsed)."""
    return lines.withColumn("invoice_ts", parse_invoice_time(text_col))


def parse_dates(lines: DataFrame) -> DataFrame:
    """``line_id``, ``invoice_ts`` and ``parsed`` for every line."""
    ts = parse_invoice_time("invoice_date")
    return lines.select("line_id", ts.alias("invoice_ts"), ts.isNotNull().alias("parsed"))


def clean_lines(raw: DataFrame, keep=()) -> DataFrame:
    """Clean invoice lines: known customers, first copy of repeated lines, parsed time.

    Cancellations stay; lines whose time does not parse stay with a null time.
    ``keep`` names raw columns (such as ``loaded_at``) carried from the kept copy.
    """
    firsts = first_copies(drop_missing(raw), keep=keep)
    return with_invoice_time(firsts).select(*LINE_COLUMNS, *keep)


def cleaning_report(raw: DataFrame, clean: DataFrame) -> dict:
    """Rows removed as anonymous and as repeated, by counting the raw lines and the clean lines made from them."""
    lines = raw.agg(F.count(F.lit(1)).alias("rows"), F.count("customer_id").alias("known")).first()
    return {
        "rows": lines["rows"],
        "removed_anonymous": lines["rows"] - lines["known"],
        "removed_repeated": lines["known"] - clean.count(),
    }
