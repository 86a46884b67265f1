"""Numbered copies of a documents table, so single rows can be told apart.

Ids can be null or repeated, so operators that keep one row of a group number
the rows first.  The numbered table is written to the shared folder: the
numbers stay fixed, whatever task runs again later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.workspace import Workspace


def written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back (cuts lineage)."""
    path = Workspace(spark).fresh_path(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, computed: dict[str, Column], name: str, keep_documents: bool = False) -> DataFrame:
    """Written table of ``row`` (unique long), the computed columns and, on request, ``document``.

    ``document`` holds all columns of ``docs`` as one struct, so their names
    cannot clash with those added here.
    """
    whole = [F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document")] if keep_documents else []
    columns = [c.alias(alias) for alias, c in computed.items()]
    return written(docs.sparkSession, name, docs.select(F.monotonically_increasing_id().alias("row"), *columns, *whole))


def documents_without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The original documents of ``rows``, without those whose number is in ``dropped.row``.

    One bit per dropped row, in masks of 64 rows, keeps the list so short that
    Spark can usually send it to the documents instead of shuffling them.
    """
    mask = F.expr("bit_or(shiftleft(1L, cast(row & 63 as int)))").alias("mask")
    masks = dropped.groupBy(F.shiftrightunsigned("row", 6).alias("block")).agg(mask)
    masks = written(rows.sparkSession, "dropped_rows", masks)
    marked = rows.select("row", "document").join(masks, F.shiftrightunsigned("row", 6) == F.col("block"), "left")
    return marked.where("mask IS NULL OR getbit(mask, cast(row & 63 as int)) = 0").select("document.*")


def first_row() -> Column:
    """Aggregate: the row with the smallest ``id`` (nulls last), ties to the lowest row number."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), F.col("id"), F.col("row")))
