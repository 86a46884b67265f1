"""Category spend per line and basket, and the customer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import CATEGORY_COLUMNS, N_CATEGORIES
from ..functions.numeric import exact_mean, exact_sum
from .baskets import BASKET_KEYS, basket_totals


def attach_categories(net_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds each line's product ``category`` by exact description (null when unknown)."""
    return net_lines.join(categories.select("description", "category"), "description", "left")


def category_spend(lines: DataFrame, k: int = N_CATEGORIES) -> DataFrame:
    """Adds ``categ_i``: the line total clipped at 0 in its own category, 0 elsewhere."""
    clipped = F.greatest(F.col("total_price"), F.lit(0.0))
    for i in range(k):
        lines = lines.withColumn(
            f"categ_{i}", F.when(F.col("category") == i, clipped).otherwise(F.lit(0.0)).cast("double")
        )
    return lines


def category_baskets(spend_lines: DataFrame, k: int = N_CATEGORIES) -> DataFrame:
    """Positive baskets with total, mean time and summed spend per category (one aggregate)."""
    extra = [exact_sum(f"categ_{i}").alias(f"categ_{i}") for i in range(k)]
    baskets = basket_totals(spend_lines, extra_aggs=extra)
    return baskets.where(F.col("basket_price") > 0).select(
        *BASKET_KEYS, "basket_price", "basket_ts", *[f"categ_{i}" for i in range(k)]
    )


def customer_stats(baskets: DataFrame) -> DataFrame:
    """Per customer: count, min, max, mean and sum of basket value."""
    return baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.min("basket_price").alias("min_basket"),
        F.max("basket_price").alias("max_basket"),
        exact_mean("basket_price").alias("mean_basket"),
        exact_sum("basket_price").alias("total_spend"),
    )


def customer_recency(baskets: DataFrame, as_of=None) -> DataFrame:
    """Calendar days from each customer's first and last basket to ``as_of``.

    ``as_of`` defaults to the date of the latest basket overall (one scalar
    aggregate, fetched before the per-customer plan runs).
    """
    if as_of is None:
        as_of = baskets.agg(F.to_date(F.max("basket_ts"))).first()[0]
    per = baskets.groupBy("customer_id").agg(
        F.to_date(F.min("basket_ts")).alias("_first"), F.to_date(F.max("basket_ts")).alias("_last")
    )
    per = per.withColumn("_as_of", F.to_date(F.lit(as_of)))
    return per.select(
        "customer_id",
        F.datediff("_as_of", "_last").cast("int").alias("days_since_last"),
        F.datediff("_as_of", "_first").cast("int").alias("days_since_first"),
    )


def category_shares(baskets: DataFrame, k: int = N_CATEGORIES) -> DataFrame:
    """Per customer: 100 * spend per category / total basket value."""
    total = exact_sum("basket_price")
    return baskets.groupBy("customer_id").agg(
        *[(100.0 * exact_sum(f"categ_{i}") / total).alias(f"categ_{i}") for i in range(k)]
    )


def customer_table(baskets: DataFrame, as_of=None) -> DataFrame:
    """Customer features from their baskets in one aggregate: statistics, recency, category shares.

    Recency counts calendar days to ``as_of``, by default the date of the
    latest basket overall.
    """
    if as_of is None:
        as_of = baskets.agg(F.to_date(F.max("basket_ts"))).first()[0]
    ref = F.to_date(F.lit(as_of))
    per = baskets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_baskets"),
        F.min("basket_price").alias("min_basket"),
        F.max("basket_price").alias("max_basket"),
        exact_mean("basket_price").alias("mean_basket"),
        exact_sum("basket_price").alias("total_spend"),
        F.to_date(F.max("basket_ts")).alias("_last"),
        F.to_date(F.min("basket_ts")).alias("_first"),
        *[(100.0 * exact_sum(c) / exact_sum("basket_price")).alias(c) for c in CATEGORY_COLUMNS],
    )
    return per.select(
        "customer_id",
        "n_baskets",
        "min_basket",
        "max_basket",
        "mean_basket",
        "total_spend",
        F.datediff(ref, "_last").cast("int").alias("days_since_last"),
        F.datediff(ref, "_first").cast("int").alias("days_since_first"),
        *CATEGORY_COLUMNS,
    )


def one_time_buyers(customers: DataFrame) -> DataFrame:
    """Customers with exactly one basket, all customers, and the percentage."""
    return customers.agg(
        F.count_if(F.col("n_baskets") == 1).alias("n_one_time"), F.count(F.lit(1)).alias("n_customers")
    ).withColumn("pct", F.try_divide(100.0 * F.col("n_one_time"), F.col("n_customers")))
