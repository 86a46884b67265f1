"""Exploratory aggregations over clean or net lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str = "country") -> DataFrame:
    """Lines per non-null value, with rank 1 for the largest count (ties by value)."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_lines"))
    # One row per distinct value: a global window over a small table.
    order = Window.orderBy(F.desc("n_lines"), F.asc(col))
    return counts.withColumn("rank", F.row_number().over(order).cast("int"))


def value_shares(df: DataFrame, col: str = "country") -> DataFrame:
    """Each non-null value's lines and percentage of all lines with a non-null value."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_lines"))
    total = F.sum("n_lines").over(Window.partitionBy())
    return counts.select(col, "n_lines", (100.0 * F.col("n_lines") / total).alias("pct"))


def entity_counts(lines: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct products, invoices, customers and countries, and the line count.

    ``approximate`` uses HyperLogLog++ sketches (relative standard deviation
    ``rsd``) that merge map-side, for data too large for exact distinct counts.
    """
    if approximate:
        def distinct(c):
            return F.approx_count_distinct(c, rsd)
    else:
        def distinct(c):
            return F.count_distinct(c)
    return lines.agg(
        distinct("stock_code").cast("bigint").alias("n_products"),
        distinct("invoice_no").cast("bigint").alias("n_invoices"),
        distinct("customer_id").cast("bigint").alias("n_customers"),
        distinct("country").cast("bigint").alias("n_countries"),
        F.count(F.lit(1)).alias("n_lines"),
    )


def lines_per_invoice(lines: DataFrame) -> DataFrame:
    """Lines with a non-null time per customer and invoice (0 possible)."""
    return lines.groupBy("customer_id", "invoice_no").agg(F.count("invoice_ts").alias("n_lines"))


def special_codes(lines: DataFrame, pattern: str = "^[A-Za-z]") -> DataFrame:
    """Stock codes starting with a letter, the description of their first line, and line count."""
    return (
        lines.where(F.col("stock_code").rlike(pattern))
        .groupBy("stock_code")
        .agg(F.min_by("description", "line_id").alias("description"), F.count(F.lit(1)).alias("n_lines"))
    )


def time_range(df: DataFrame, col: str, first: str = "first_ts", last: str = "last_ts") -> DataFrame:
    """Earliest and latest time, and the row count."""
    return df.agg(F.min(col).alias(first), F.max(col).alias(last), F.count(F.lit(1)).alias("n_baskets"))
