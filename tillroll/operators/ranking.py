"""Positions within groups, without any task that sorts a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import Workspace


def with_position(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with ``position``, counted from 1 within ``group`` in ascending ``order``.

    A range partitioning cuts groups of any size into slices.  Each slice is
    numbered by itself, and its rows move up by the sizes of the group's earlier
    slices.  The slices are written first, so that they stay as they are when
    a task runs again.  ``order`` should tell all rows of a group apart; nulls
    come first.
    """
    spark = rows.sparkSession
    path = Workspace(spark).fresh_path("ranked_slices")
    rows.repartitionByRange(group, *order).withColumn("_slice", F.spark_partition_id()).write.parquet(path)
    cut = spark.read.parquet(path)
    earlier = Window.partitionBy("_group").orderBy("_part")
    offsets = (
        cut.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part"))
        .agg(F.count("*").alias("_n"))
        .select("_group", "_part", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    )
    inside = F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order))
    return (
        cut.withColumn("_inside", inside)
        .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
        .withColumn("position", F.col("_offset") + F.col("_inside"))
        .select(*rows.columns, "position")
    )
