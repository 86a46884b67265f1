"""Product features: keyword flags and price bands of each distinct description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import PRICE_BAND_BOUNDS, PRICE_BAND_LABELS
from ..functions.numeric import money, right_closed_band


def distinct_products(lines: DataFrame) -> DataFrame:
    """Distinct non-null descriptions (exact text) with their line count."""
    return lines.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def keyword_flags(products: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(description, keyword, feature_index) where the upper-cased keyword occurs in the description.

    Substring search as an equi-join: each description is cut into all its
    substrings of the lengths keywords have, and those are joined to the
    upper-cased keywords.  Work grows with text length, not with
    descriptions x keywords, and no side has to fit in memory.
    """
    vocab = vocabulary.select("keyword", "feature_index", F.upper("keyword").alias("needle")).withColumn(
        "len", F.length("needle")
    )
    # Distinct keyword lengths: at most the longest keyword's length values.
    lengths = sorted(r["len"] for r in vocab.select("len").distinct().collect())
    if not lengths:
        return products.sparkSession.createDataFrame([], "description string, keyword string, feature_index int")
    cut = products.select("description", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("len")).where(
        F.length("description") >= F.col("len")
    )
    pieces = cut.select(
        "description",
        "len",
        F.explode(F.sequence(F.lit(1), F.length("description") - F.col("len") + 1)).alias("pos"),
    ).select("description", "len", F.substring("description", F.col("pos"), F.col("len")).alias("needle"))
    return (
        pieces.join(vocab, ["needle", "len"])
        .select("description", "keyword", "feature_index")
        .distinct()
    )


def mean_price(net_lines: DataFrame) -> DataFrame:
    """Mean unit price per description over its lines (quantity ignored) and line count.

    ``price_total`` is the exact decimal sum of the prices; bands compare it
    with bound x line count, so a mean that lies exactly on a bound always
    falls in the lower band.
    """
    return net_lines.where(F.col("description").isNotNull()).groupBy("description").agg(
        F.sum(money("unit_price")).alias("price_total"), F.count(F.lit(1)).alias("n_lines")
    ).withColumn("mean_price", F.col("price_total").cast("double") / F.col("n_lines"))


def band_table(spark) -> DataFrame:
    return spark.createDataFrame(list(enumerate(PRICE_BAND_LABELS)), "band int, label string")


def price_bands(products: DataFrame, prices: DataFrame, bounds=PRICE_BAND_BOUNDS) -> DataFrame:
    """Band of each product by mean price: right-closed (0,1], (1,2], (2,3], (3,5], (5,10], above 10.

    Products without a positive mean price get no band.
    """
    labels = F.element_at(F.array(*[F.lit(x) for x in PRICE_BAND_LABELS]), F.col("band") + 1)
    return (
        products.select("description")
        .join(prices.select("description", "mean_price", "price_total", "n_lines"), "description", "left")
        .withColumn("band", right_closed_band(F.col("price_total"), bounds, F.col("n_lines")))
        .drop("price_total", "n_lines")
        .withColumn("label", F.when(F.col("band").isNotNull(), labels))
    )


def band_counts(bands: DataFrame) -> DataFrame:
    """Products per band, every band present."""
    counts = bands.where(F.col("band").isNotNull()).groupBy("band").agg(F.count(F.lit(1)).alias("n"))
    return (
        band_table(bands.sparkSession)
        .join(F.broadcast(counts), "band", "left")
        .select("band", "label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_products"))
    )


def product_vectors(products: DataFrame, flags: DataFrame, bands: DataFrame, n_keywords: int) -> DataFrame:
    """Binary features of each product: keyword flags (by feature_index), then one-hot band.

    ``n_keywords`` is the vocabulary size V; vectors have V + 6 entries.
    """
    n_bands = len(PRICE_BAND_LABELS)
    per_product = flags.groupBy("description").agg(F.collect_set("feature_index").alias("_idx"))
    positions = F.sequence(F.lit(0), F.lit(n_keywords + n_bands - 1))
    feature = F.transform(
        positions,
        lambda i: F.when(
            (i < n_keywords) & F.array_contains(F.coalesce("_idx", F.array().cast("array<int>")), i), F.lit(1.0)
        )
        .when((i >= n_keywords) & (i - n_keywords == F.col("band")), F.lit(1.0))
        .otherwise(F.lit(0.0)),
    )
    return (
        products.select("description")
        .join(per_product, "description", "left")
        .join(bands.select("description", "band"), "description", "left")
        .select("description", feature.alias("features"))
    )
