"""Euclidean silhouette of a clustering, exact or on a seeded sample.

Identical (cluster, vector) rows are first collapsed into weighted points.
The points are cut into blocks; each pair of blocks is one task, which adds
up, for each point of the first block, the weighted distances to the second
block's points per cluster.  No pair of rows is ever materialised, memory
stays bounded by two blocks, and Spark sums the per-block partial sums.  The
work is quadratic in the number of distinct points, as the definition
requires; ``sampled_silhouette`` bounds it for very large inputs, and
``squared_silhouettes`` is linear for the squared distance.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import seeded_uniform
from .blocks import block_pairs

_CHUNK = 1024
_SUMS_SCHEMA = "_h long, _c int, _cj int, _s double"


def _distance_sums(left, right):
    """For a block of points and a block of weighted points: distance sums per point and cluster."""
    X = np.stack(left["x"].to_numpy()).astype(np.float64)
    hs = left["_h"].to_numpy()
    cl = left["_c"].to_numpy()
    B = np.stack(right["rx"].to_numpy()).astype(np.float64)
    bw = right["w"].to_numpy(dtype=np.float64)
    bc = right["_rc"].to_numpy()
    clusters = np.unique(bc)
    out_h, out_c, out_cj, out_s = [], [], [], []
    bb = (B * B).sum(1)[None, :]
    for s in range(0, len(X), _CHUNK):
        Xs = X[s : s + _CHUNK]
        D = np.sqrt(np.maximum((Xs * Xs).sum(1)[:, None] - 2.0 * Xs @ B.T + bb, 0.0))
        # Identical vectors are at distance exactly 0, whatever the rounding above.
        D[(Xs[:, None, :] == B[None, :, :]).all(-1)] = 0.0
        for c in clusters:
            mask = bc == c
            out_h.append(hs[s : s + _CHUNK])
            out_c.append(cl[s : s + _CHUNK])
            out_cj.append(np.full(len(Xs), c))
            out_s.append(D[:, mask] @ bw[mask])
    return pd.DataFrame(
        {
            "_h": np.concatenate(out_h).astype(np.int64),
            "_c": np.concatenate(out_c).astype(np.int32),
            "_cj": np.concatenate(out_cj).astype(np.int32),
            "_s": np.concatenate(out_s),
        }
    )


def silhouette_values(
    df: DataFrame, features: str = "features", cluster: str = "cluster", block_rows: int = 2048
) -> DataFrame:
    """Adds ``silhouette`` to every row of ``df``.

    a = mean distance to the other members of the row's cluster, b = lowest
    mean distance to the members of another cluster, s = (b - a) / max(a, b);
    0 for a cluster of one (and when a = b = 0).  Distance sums come from
    block pairs of the distinct weighted points (see ``blocks.block_pairs``).
    """
    pts = (
        df.groupBy(F.col(cluster).cast("int").alias("_c"), F.col(features).alias("x"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .withColumn("_h", F.xxhash64("_c", "x"))
    )
    sizes = pts.groupBy(F.col("_c").alias("_cj")).agg(F.sum("w").alias("_n"))
    partials = block_pairs(
        pts.select("_h", "_c", "x"),
        pts.select(F.col("_h").alias("_rh"), F.col("x").alias("rx"), "w", F.col("_c").alias("_rc")),
        "_h",
        "_rh",
        _distance_sums,
        _SUMS_SCHEMA,
        block_rows, block_rows,
    )
    # One row per cluster: at most k rows.
    sums = partials.groupBy("_h", "_c", "_cj").agg(F.sum("_s").alias("_s")).join(F.broadcast(sizes), "_cj")
    own = F.col("_cj") == F.col("_c")
    per_point = sums.groupBy("_h", "_c").agg(
        F.max(F.when(own, F.col("_s"))).alias("_own_sum"),
        F.max(F.when(own, F.col("_n"))).alias("_own_n"),
        F.min(F.when(~own, F.col("_s") / F.col("_n"))).alias("_b"),
    )
    a = F.col("_own_sum") / (F.col("_own_n") - 1)
    b = F.col("_b")
    s = (
        F.when((F.col("_own_n") <= 1) | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    per_point = per_point.select("_h", "_c", s.alias("silhouette"))
    keyed = df.withColumn("_c", F.col(cluster).cast("int")).withColumn("_h", F.xxhash64("_c", F.col(features)))
    return keyed.join(per_point, ["_h", "_c"], "left").drop("_h", "_c")


def mean_silhouette(df: DataFrame, features: str = "features", cluster: str = "cluster", block_rows: int = 2048) -> float:
    vals = silhouette_values(df.select(features, cluster), features, cluster, block_rows)
    return float(vals.agg(F.avg("silhouette")).first()[0] or 0.0)


_MULTI_SCHEMA = "_h long, _lw double, _j int, _c int, _cj int, _s double"


def _distance_sums_multi(left, right):
    """Like ``_distance_sums``, for several labelings of the same points at once.

    The distances of a block pair are computed once; each labeling ``j`` then
    only adds them up per cluster of its own labels.
    """
    X = np.stack(left["x"].to_numpy()).astype(np.float64)
    hs = left["_h"].to_numpy()
    lw = left["w"].to_numpy(dtype=np.float64)
    LL = np.stack(left["_l"].to_numpy()).astype(np.int64)
    B = np.stack(right["rx"].to_numpy()).astype(np.float64)
    bw = right["rw"].to_numpy(dtype=np.float64)
    RL = np.stack(right["_rl"].to_numpy()).astype(np.int64)
    bb = (B * B).sum(1)[None, :]
    weights = []
    for j in range(RL.shape[1]):
        labels, inv = np.unique(RL[:, j], return_inverse=True)
        W = np.zeros((len(B), len(labels)))
        W[np.arange(len(B)), inv] = bw
        weights.append((labels, W))
    cols = {"_h": [], "_lw": [], "_j": [], "_c": [], "_cj": [], "_s": []}
    for s in range(0, len(X), _CHUNK):
        Xs = X[s : s + _CHUNK]
        n = len(Xs)
        D = np.sqrt(np.maximum((Xs * Xs).sum(1)[:, None] - 2.0 * Xs @ B.T + bb, 0.0))
        D[(Xs[:, None, :] == B[None, :, :]).all(-1)] = 0.0
        for j, (labels, W) in enumerate(weights):
            S = D @ W
            m = len(labels)
            cols["_h"].append(np.repeat(hs[s : s + n], m))
            cols["_lw"].append(np.repeat(lw[s : s + n], m))
            cols["_j"].append(np.full(n * m, j))
            cols["_c"].append(np.repeat(LL[s : s + n, j], m))
            cols["_cj"].append(np.tile(labels, n))
            cols["_s"].append(S.reshape(-1))
    return pd.DataFrame(
        {
            "_h": np.concatenate(cols["_h"]).astype(np.int64),
            "_lw": np.concatenate(cols["_lw"]).astype(np.float64),
            "_j": np.concatenate(cols["_j"]).astype(np.int32),
            "_c": np.concatenate(cols["_c"]).astype(np.int32),
            "_cj": np.concatenate(cols["_cj"]).astype(np.int32),
            "_s": np.concatenate(cols["_s"]),
        }
    )


def mean_silhouettes(df: DataFrame, features: str, clusters, block_rows: int = 2048) -> list:
    """Mean Euclidean silhouette of several clusterings of the same rows, in one pass.

    ``clusters`` names integer label columns, one per clustering (for example
    k-means for several k).  Every block pair of distinct points is visited
    once for all of them.  Returns the means in the order of ``clusters``.
    """
    clusters = list(clusters)
    labels = F.array(*[F.col(c).cast("int") for c in clusters])
    pts = (
        df.groupBy(F.col(features).alias("x"), labels.alias("_l"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .withColumn("_h", F.xxhash64("x", "_l"))
    )
    # One row per (clustering, cluster): the sum of all k.
    sizes = pts.select(F.posexplode("_l").alias("_j", "_cj"), "w").groupBy("_j", "_cj").agg(F.sum("w").alias("_n"))
    partials = block_pairs(
        pts.select("_h", "x", "w", "_l"),
        pts.select(F.col("_h").alias("_rh"), F.col("x").alias("rx"), F.col("w").alias("rw"), F.col("_l").alias("_rl")),
        "_h",
        "_rh",
        _distance_sums_multi,
        _MULTI_SCHEMA,
        block_rows,
        block_rows,
    )
    sums = (
        partials.groupBy("_h", "_lw", "_j", "_c", "_cj")
        .agg(F.sum("_s").alias("_s"))
        .join(F.broadcast(sizes), ["_j", "_cj"])
    )
    own = F.col("_cj") == F.col("_c")
    per_point = sums.groupBy("_h", "_lw", "_j").agg(
        F.max(F.when(own, F.col("_s"))).alias("_own_sum"),
        F.max(F.when(own, F.col("_n"))).alias("_own_n"),
        F.min(F.when(~own, F.col("_s") / F.col("_n"))).alias("_b"),
    )
    a = F.col("_own_sum") / (F.col("_own_n") - 1)
    b = F.col("_b")
    sil = (
        F.when((F.col("_own_n") <= 1) | b.isNull(), F.lit(0.0))
        .when(F.greatest(a, b) == 0, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    means = per_point.groupBy("_j").agg((F.sum(sil * F.col("_lw")) / F.sum("_lw")).alias("m")).collect()
    got = {r["_j"]: float(r["m"] or 0.0) for r in means}
    return [got.get(j, 0.0) for j in range(len(clusters))]


def seeded_sample(df: DataFrame, key: str, sample_size: int, seed: int) -> DataFrame:
    """Up to ``sample_size`` rows chosen by a seeded hash of ``key`` (a top-n, not a full sort)."""
    return df.withColumn("_u", seeded_uniform(F.col(key), seed)).orderBy("_u", key).limit(sample_size).drop("_u")


def sampled_silhouette(
    df: DataFrame, key: str, features: str = "features", cluster: str = "cluster", sample_size: int = 10000, seed: int = 0
) -> DataFrame:
    """Mean silhouette over a seeded sample, with a and b averaged over sampled members only."""
    spark = df.sparkSession
    n = df.count()
    sample = seeded_sample(df.select(key, features, cluster), key, sample_size, seed)
    used = min(n, sample_size)
    value = mean_silhouette(sample, features, cluster)
    return spark.createDataFrame(
        [(value, "euclidean", int(used), int(n))], "silhouette double, metric string, sample_size bigint, n_products bigint"
    )


def squared_silhouettes(df: DataFrame, features: str, clusters: Sequence[str]) -> Column:
    """Silhouette by squared Euclidean distance of each row, one per label column of ``clusters``, as an array.

    The mean squared distance from a point to a cluster is its squared
    distance to the centre plus the cluster's own spread.  One pass over all
    rows sums up the clusters and the column then needs each row alone, so the
    work is linear.
    """
    n_labels = len(clusters)
    labels = F.array(*[F.col(c).cast("int") for c in clusters])

    def arrays(x: pa.Array, label: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        points = x.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(x), -1)
        return points, label.flatten().to_numpy(zero_copy_only=False).reshape(len(x), n_labels)

    def sums(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points, label = arrays(*batch.columns)
            columns = np.column_stack((np.ones(len(points)), (points**2).sum(axis=1), points))
            for j in range(n_labels):
                for c in np.unique(label[:, j]):
                    total = columns[label[:, j] == c].sum(axis=0)
                    yield pa.RecordBatch.from_pydict(
                        {"j": [j] * len(total), "c": [int(c)] * len(total), "i": range(len(total)), "v": total}
                    ).cast(pa.schema([("j", pa.int32()), ("c", pa.int32()), ("i", pa.int32()), ("v", pa.float64())]))

    parts = df.select(F.col(features).alias("x"), labels.alias("l")).mapInArrow(sums, "j int, c int, i int, v double")
    moments: dict = {}
    for row in parts.groupBy("j", "c", "i").agg(F.sum("v").alias("v")).orderBy("j", "c", "i").collect():
        moments.setdefault(row["j"], {}).setdefault(row["c"], []).append(row["v"])

    @F.arrow_udf("array<double>")
    def silhouette(x: pa.Array, label: pa.Array) -> pa.Array:
        if not len(x):
            return pa.array([], pa.list_(pa.float64()))
        points, label = arrays(x, label)
        out = np.zeros(label.shape)
        for j in range(n_labels):
            names, table = list(moments[j]), np.array(list(moments[j].values()))
            size, centers = table[:, 0], table[:, 2:] / table[:, :1]
            spread = np.maximum(table[:, 1] / size - (centers**2).sum(axis=1), 0)
            mean = ((points[:, None, :] - centers) ** 2).sum(axis=2) + spread
            own = np.searchsorted(names, label[:, j])
            rows = np.arange(len(points))
            a = mean[rows, own] * size[own] / np.maximum(size[own] - 1, 1)
            mean[rows, own] = np.inf
            b = mean.min(axis=1)
            top = np.maximum(a, b)
            usable = (size[own] > 1) & np.isfinite(b) & (top > 0)
            out[usable, j] = (b[usable] - a[usable]) / top[usable]
        return pa.array(list(out), pa.list_(pa.float64()))

    return silhouette(F.col(features), labels)
