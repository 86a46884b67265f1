"""Bounded, repeatable training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_rows(rows: DataFrame, size: int, key: Column, *columns: str) -> list[tuple]:
    """At most ``size`` rows in an order set by the hash of ``key``, brought to the Spark driver.

    A first pass over the keys alone finds how far the sample reaches, so that
    only its own rows are joined, shuffled and sorted.
    """
    order = F.xxhash64(key)
    reach = rows.select(order.alias("sample_order")).orderBy("sample_order").limit(size).agg(F.max("sample_order")).first()[0]
    if reach is None:
        return []
    chosen = rows.where(order <= reach).withColumn("sample_order", order).orderBy("sample_order", *columns).limit(size)
    table = chosen.select(*columns).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))
