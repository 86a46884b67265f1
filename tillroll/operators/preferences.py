"""Which products each customer segment buys more often than customers in general."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def product_preferences(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per segment and product that any of its customers kept at least one unit of.

    ``segment_share`` is the share of the segment's customers who bought the
    product, and ``lift`` compares it with the share among all customers of
    ``segments``.  Postage, discounts and other codes that start with a letter are
    left out.  How often or how much a customer buys makes no difference.
    """
    bought = lines.where("quantity > quantity_canceled AND stock_code NOT RLIKE '^[A-Za-z]'").select("customer_id", "stock_code").distinct()
    sizes = segments.groupBy("segment").agg(F.count("*").alias("n_segment"))
    n_all = F.lit(segments.count())
    # At most one row per segment and product is left here, so the window is small.
    n_product = F.sum("n_buyers").over(Window.partitionBy("stock_code"))
    share = F.col("n_buyers") / F.col("n_segment")
    return (
        bought.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment", "stock_code")
        .agg(F.count("*").alias("n_buyers"))
        .withColumn("share", n_product / n_all)
        .join(sizes, "segment")
        .select("segment", "stock_code", "n_buyers", share.alias("segment_share"), (share / F.col("share")).alias("lift"))
    )
