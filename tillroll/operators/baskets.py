"""Baskets (customer x invoice) of net lines, and sales reports over net lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import BASKET_EDGES, TIME_SPLIT_CUTOFF
from ..functions.dates import mean_time
from ..functions.numeric import exact_sum, open_bin

BASKET_KEYS = ("customer_id", "invoice_no")


def line_totals(net_lines: DataFrame) -> DataFrame:
    """Adds ``total_price = unit_price * (quantity - quantity_canceled)``."""
    return net_lines.withColumn("total_price", F.col("unit_price") * (F.col("quantity") - F.col("quantity_canceled")))


def basket_totals(net_lines: DataFrame, extra_aggs: Sequence = ()) -> DataFrame:
    """One row per basket: total value, mean line time and net line count.

    One aggregate (one shuffle on the basket key) computes every measure;
    ``extra_aggs`` adds further aggregate columns to the same pass.
    """
    return net_lines.groupBy(*BASKET_KEYS).agg(
        exact_sum("total_price").alias("basket_price"),
        mean_time("invoice_ts").alias("basket_ts"),
        F.count(F.lit(1)).alias("n_lines"),
        *extra_aggs,
    )


def positive_baskets(baskets: DataFrame) -> DataFrame:
    """Baskets whose net value is above zero."""
    return baskets.where(F.col("basket_price") > 0)


def basket_histogram(baskets: DataFrame, edges: Sequence[int] = BASKET_EDGES) -> DataFrame:
    """Baskets per value range (open at both ends), every range present, with its share."""
    spark = baskets.sparkSession
    ranges = spark.createDataFrame(
        [(i, int(edges[i]), int(edges[i + 1]), f"{edges[i]}<.<{edges[i + 1]}") for i in range(len(edges) - 1)],
        "bin int, lower bigint, upper bigint, label string",
    )
    counts = (
        baskets.select(open_bin(F.col("basket_price"), edges).alias("bin"))
        .where(F.col("bin").isNotNull())
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return (
        ranges.join(F.broadcast(counts), "bin", "left")
        .select("lower", "upper", "label", n.alias("n_baskets"))
        .withColumn("_t", F.sum("n_baskets").over(Window.partitionBy()))
        .select(
            "lower",
            "upper",
            "label",
            "n_baskets",
            F.when(F.col("_t") > 0, 100.0 * F.col("n_baskets") / F.col("_t")).otherwise(F.lit(0.0)).alias("pct"),
        )
    )


def basket_quantiles(baskets: DataFrame, probabilities: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of basket value (Greenwald-Khanna sketches merged across tasks).

    The rank error is at most ``1/accuracy`` of the basket count.
    """
    probs = [float(p) for p in probabilities]
    summary = baskets.agg(
        F.percentile_approx("basket_price", probs, accuracy).alias("values"), F.count(F.lit(1)).alias("n_baskets")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("values").alias("value"))
    return summary.select(F.inline(pairs), "n_baskets")


def split_by_time(baskets: DataFrame, cutoff: str = TIME_SPLIT_CUTOFF) -> DataFrame:
    """Adds ``split``: 'train' before the cutoff, 'holdout' from it; baskets without time left out."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    return baskets.where(F.col("basket_ts").isNotNull()).withColumn(
        "split", F.when(F.col("basket_ts") < cut, F.lit("train")).otherwise(F.lit("holdout"))
    )


def sales_by(net_lines: DataFrame, keys: Sequence) -> DataFrame:
    """Net sales, baskets, customers, units and cancelled units per key."""
    basket = F.struct(*BASKET_KEYS)
    return net_lines.groupBy(*keys).agg(
        exact_sum("total_price").alias("net_sales"),
        F.count_distinct(basket).alias("n_baskets"),
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum(F.col("quantity") - F.col("quantity_canceled")).cast("bigint").alias("units"),
        F.sum("quantity_canceled").cast("bigint").alias("n_canceled_units"),
    )


def product_sales(net_lines: DataFrame) -> DataFrame:
    """Per stock code: units sold, cancelled, net, net revenue and distinct customers."""
    return net_lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, F.col("quantity"))), F.lit(0)).cast("bigint").alias("gross_units"),
        F.sum("quantity_canceled").cast("bigint").alias("canceled_units"),
        F.sum(F.col("quantity") - F.col("quantity_canceled")).cast("bigint").alias("net_units"),
        exact_sum("total_price").alias("net_sales"),
        F.count_distinct("customer_id").alias("n_customers"),
    )


def sales_subtotals(net_lines: DataFrame) -> DataFrame:
    """Net sales at every level of month, country and product, down to the grand total.

    ``by_month``, ``by_country`` and ``by_product`` tell a row's level, so that
    a null month of lines without time differs from a subtotal over months.
    Baskets and customers are counted anew at each level.
    """
    keys = {"by_month": "month", "by_country": "country", "by_product": "stock_code"}
    dated = net_lines.withColumn("month", F.to_date(F.date_trunc("month", "invoice_ts")))
    return dated.cube(*keys.values()).agg(
        *[(F.grouping(key) == 0).alias(level) for level, key in keys.items()],
        exact_sum("total_price").alias("net_sales"),
        F.sum(F.col("quantity") - F.col("quantity_canceled")).cast("bigint").alias("units"),
        F.count_distinct(F.struct(*BASKET_KEYS)).alias("n_baskets"),
        F.count_distinct("customer_id").alias("n_customers"),
    ).select(*keys, *keys.values(), "net_sales", "units", "n_baskets", "n_customers")
