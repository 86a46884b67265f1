"""Customer segments: standardised features, k-means segments, profiles and their order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import CATEGORY_COLUMNS, CLUSTER_FEATURES, N_CATEGORIES
from .kmeans import fit_kmeans, nearest_center, relabel_by_size


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_"):
    """Z-scores with the population standard deviation (0 where it is 0), and the fitted statistics."""
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    means = {c: float(stats[f"m_{c}"] or 0.0) for c in cols}
    stds = {c: float(stats[f"s_{c}"] or 0.0) for c in cols}
    z = [
        (F.when(F.lit(stds[c]) > 0, (F.col(c) - F.lit(means[c])) / F.lit(stds[c])).otherwise(F.lit(0.0))).alias(
            prefix + c
        )
        for c in cols
    ]
    return df.select("*", *z), means, stds


def feature_array(cols: Sequence[str]):
    return F.array(*[F.col(c).cast("double") for c in cols])


def segment_customers(
    zscores: DataFrame, k: int = 11, n_init: int = 100, seed: int = 0, cols: Sequence[str] = None, max_iter: int = 300
):
    """Segments 0..k-1 by k-means on the z columns, numbered by size (ties by lowest customer_id).

    Returns the assignments (customer_id, segment, features) and the fit.
    """
    cols = list(cols or [f"z_{c}" for c in CLUSTER_FEATURES])
    vectors = zscores.select("customer_id", feature_array(cols).alias("features"))
    n_distinct = vectors.select("features").distinct().count()
    k_eff = max(1, min(k, n_distinct))
    fit = fit_kmeans(vectors, k_eff, n_init=n_init, seed=seed, max_iter=max_iter)
    assigned = vectors.withColumn("_cluster", nearest_center("features", fit.centers))
    labelled = relabel_by_size(assigned, "_cluster", "customer_id", "segment")
    return labelled.select("customer_id", "segment", "features"), fit


def segment_profiles(customers: DataFrame, segments: DataFrame) -> DataFrame:
    """Per segment: size, mean of every feature, and rank by mean total spend (1 = lowest)."""
    feats = [
        "n_baskets",
        "min_basket",
        "max_basket",
        "mean_basket",
        "total_spend",
        "days_since_last",
        "days_since_first",
        *CATEGORY_COLUMNS,
    ]
    prof = (
        customers.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).cast("double").alias(c) for c in feats])
    )
    # One row per segment: a global window over k rows.
    rank = F.row_number().over(Window.orderBy(F.asc("total_spend"), F.asc("segment")))
    return prof.select("segment", "size", *feats, rank.cast("int").alias("spend_rank"))


def order_segments(profiles: DataFrame, dominance: float = 45.0, k_categories: int = N_CATEGORIES) -> DataFrame:
    """Order of segments: one per category whose share is above ``dominance`` first, then by spend.

    For category i in turn, the not yet picked segment with mean categ_i above
    the threshold and the lowest mean total spend (ties by segment) is
    picked; categories without one are skipped.  The rest follow by mean
    total spend.  Works on the k profile rows.
    """
    rows = profiles.select("segment", "total_spend", *[f"categ_{i}" for i in range(k_categories)]).collect()
    by_spend = sorted(rows, key=lambda r: (r["total_spend"], r["segment"]))
    picked, order = set(), []
    for i in range(k_categories):
        for r in by_spend:
            share = r[f"categ_{i}"]
            if r["segment"] not in picked and share is not None and share > dominance:
                picked.add(r["segment"])
                order.append((r["segment"], i))
                break
    for r in by_spend:
        if r["segment"] not in picked:
            order.append((r["segment"], None))
    out = [(int(seg), pos + 1, dom) for pos, (seg, dom) in enumerate(order)]
    return profiles.sparkSession.createDataFrame(out, "segment int, position int, dominant_category int")
