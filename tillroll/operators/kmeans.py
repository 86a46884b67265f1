"""Euclidean k-means with many seeded restarts run together on Spark.

Spark ML's ``KMeans`` fits one start at a time and offers no restarts.  Here
identical vectors are first collapsed into weighted points, then every
restart advances in the same pass over the data: each task assigns its points
to the nearest centre of every restart and returns one row of sums
(restarts x k x d numbers).  Those rows are added up in task order, so a pass
needs no shuffle and reruns agree to the last digit.  Initialisation is k-means++ (Arthur and Vassilvitskii, 2007),
sampling each next centre in proportion to squared distance with seeded,
per-point random numbers, so results do not depend on the partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK = 2048
_M64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = x.astype(np.uint64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def _uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit point ids and a salt."""
    s = _mix(np.array([salt & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))[0]
    z = _mix(ids.astype(np.int64).view(np.uint64) ^ s)
    return ((z >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _salt(seed: int, restart: int, step: int) -> int:
    return (seed * 1000003 + restart) * 7919 + step + 1


def weighted_points(df: DataFrame, features: str = "features") -> DataFrame:
    """Distinct vectors with their multiplicity ``w`` and a 64-bit id ``_h``."""
    return (
        df.groupBy(F.col(features).alias("x"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
        .withColumn("_h", F.xxhash64("x"))
    )


def few_parts(rows: DataFrame, task_rows: int = _CHUNK) -> DataFrame:
    """``rows`` in as many partitions as there is work for, one per ``task_rows`` rows.

    An iterative fit starts every task again in each pass, so tasks of a few
    rows would cost more than the rows.
    """
    busy = 2 * rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(math.ceil(rows.count() / task_rows), busy)))


def _sq_dist(X: np.ndarray, C: np.ndarray) -> np.ndarray:
    """k x n squared distances: a row per centre, so that NumPy compares centres along whole rows."""
    d = (-2.0 * C) @ X.T
    d += (C * C).sum(1)[:, None]
    d += np.einsum("ij,ij->i", X, X)
    return np.maximum(d, 0.0, out=d)


def _batches(batches):
    for pdf in batches:
        if len(pdf) == 0:
            continue
        X = np.stack(pdf["x"].to_numpy()).astype(np.float64)
        w = pdf["w"].to_numpy(dtype=np.float64)
        h = pdf["_h"].to_numpy(dtype=np.int64)
        for s in range(0, len(w), _CHUNK):
            yield X[s : s + _CHUNK], w[s : s + _CHUNK], h[s : s + _CHUNK]


def _lloyd_step(centers: np.ndarray, ks: np.ndarray, active: np.ndarray):
    """Per task: weights, inertia and coordinate sums per (restart, cluster).

    Restart ``r`` has ``ks[r]`` clusters: the first ``ks[r]`` rows of ``centers[r]``.
    """
    R, kmax, d = centers.shape

    def run(batches):
        sums = np.zeros((R, kmax, d))
        cnt = np.zeros((R, kmax))
        inertia = np.zeros(R)
        seen = False
        for X, w, _ in _batches(batches):
            seen = True
            for r in active:
                k = int(ks[r])
                D = _sq_dist(X, centers[r, :k])
                a = D.argmin(0)
                cnt[r, :k] += np.bincount(a, weights=w, minlength=k)
                inertia[r] += float(w @ D.min(0))
                sums[r, :k] += ((np.arange(k)[:, None] == a) * w) @ X
        if seen:
            yield pd.DataFrame({"sums": [sums[active].tobytes()], "sizes": [cnt[active].tobytes()], "inertia": [inertia[active].tobytes()]})

    return run


def _pick(centers: np.ndarray, step: int, seeds: np.ndarray, restarts, local: np.ndarray):
    """Per task: the best k-means++ candidate of each restart.

    Restart ``r`` draws its numbers from ``seeds[r]`` and its index ``local[r]``.
    """

    def run(batches):
        best_key = {r: -np.inf for r in restarts}
        best_x = {}
        for X, w, h in _batches(batches):
            for r in restarts:
                if step == 0:
                    weight = w
                else:
                    weight = w * _sq_dist(X, centers[r, :step]).min(0)
                u = _uniform(h, _salt(int(seeds[r]), int(local[r]), step))
                with np.errstate(divide="ignore"):
                    key = np.where(weight > 0, np.log(u) / np.where(weight > 0, weight, 1.0), -np.inf)
                if not np.isfinite(key).any():
                    # Every point already is a centre: fall back to any point.
                    key = np.log(u) / w - 1e300
                i = int(np.argmax(key))
                if key[i] > best_key[r] or r not in best_x:
                    best_key[r] = float(key[i])
                    best_x[r] = X[i].tolist()
        if best_x:
            yield pd.DataFrame(
                {"r": np.array(list(best_x), dtype="int32"), "key": [best_key[r] for r in best_x], "x": list(best_x.values())}
            )

    return run


@dataclass
class KMeansFit:
    centers: np.ndarray  # k x d
    inertia: float
    n_iter: int
    restart: int
    inertias: list


def _collect_step(points: DataFrame, centers: np.ndarray, ks: np.ndarray, active: np.ndarray):
    R, k, d = centers.shape
    sums, cnt, inertia = np.zeros((R, k, d)), np.zeros((R, k)), np.zeros(R)
    # One row per task, and ``few_parts`` bounds the tasks.
    for row in points.mapInPandas(_lloyd_step(centers, ks, active), "sums binary, sizes binary, inertia binary").collect():
        sums[active] += np.frombuffer(row["sums"]).reshape(-1, k, d)
        cnt[active] += np.frombuffer(row["sizes"]).reshape(-1, k)
        inertia[active] += np.frombuffer(row["inertia"])
    return sums, cnt, inertia


def _farthest_points(points: DataFrame, centers: np.ndarray, ks: np.ndarray, restarts) -> dict:
    """Per restart: the point farthest from its nearest centre; none where every point is a centre."""

    def run(batches):
        best = {}
        for X, _, _ in _batches(batches):
            for r in restarts:
                far = _sq_dist(X, centers[r, : ks[r]]).min(0)
                i = int(far.argmax())
                if far[i] > best.get(r, (0.0,))[0]:
                    best[r] = (float(far[i]), X[i].tolist())
        if best:
            yield pd.DataFrame([(r, *found) for r, found in best.items()], columns=["r", "far", "x"])

    found = points.mapInPandas(run, "r int, far double, x array<double>")
    # The coordinates decide between points equally far away, so that reruns agree.
    return {row["r"]: row["best"]["x"] for row in found.groupBy("r").agg(F.max(F.struct("far", "x")).alias("best")).collect()}


def fit_kmeans(
    df: DataFrame,
    k: int,
    n_init: int = 10,
    seed: int = 0,
    max_iter: int = 300,
    tol: float = 1e-4,
    features: str = "features",
) -> KMeansFit:
    """Best (lowest inertia) of ``n_init`` seeded k-means++ / Lloyd runs.

    Inertia is the weighted sum of squared Euclidean distances to the nearest
    centre.  A run stops when its centres move less than ``tol`` times the
    mean feature variance (squared), or after ``max_iter`` steps.
    """
    return fit_kmeans_sweep(df, [k], n_init, seed, max_iter, tol, features)[k]


def fit_kmeans_sweep(
    df: DataFrame,
    ks,
    n_init: int = 10,
    seed: int = 0,
    max_iter: int = 300,
    tol: float = 1e-4,
    features: str = "features",
) -> dict:
    """``fit_kmeans`` for several cluster counts at once: {k: best fit of n_init restarts}.

    The restarts of every k advance together, so each k-means++ pick and
    each Lloyd step is one pass over the data for all k.
    """
    ks = [int(k) for k in ks]
    cached = weighted_points(df, features).persist(StorageLevel.MEMORY_AND_DISK)
    points = cached
    try:
        points = few_parts(cached).persist(StorageLevel.MEMORY_AND_DISK)
        first = points.select("x").first()
        if first is None:
            raise ValueError("no rows to cluster")
        d = len(first["x"])
        n_init = int(n_init)
        R = n_init * len(ks)
        k_of = np.repeat(np.array(ks, dtype=int), n_init)
        local = np.tile(np.arange(n_init), len(ks))
        seeds = np.full(R, int(seed))
        kmax = max(ks)
        centers = np.zeros((R, kmax, d))
        for step in range(kmax):
            picking = [r for r in range(R) if k_of[r] > step]
            picked = {}
            for row in points.mapInPandas(_pick(centers, step, seeds, picking, local), "r int, key double, x array<double>").collect():
                if row["r"] not in picked or row["key"] > picked[row["r"]]["key"]:
                    picked[row["r"]] = row
            for r, row in picked.items():
                centers[r, step] = np.asarray(row["x"], dtype=np.float64)

        stats = points.select(
            F.sum("w").alias("n"),
            *[F.sum(F.col("w") * F.col("x")[j]).alias(f"s{j}") for j in range(d)],
            *[F.sum(F.col("w") * F.col("x")[j] * F.col("x")[j]).alias(f"q{j}") for j in range(d)],
        ).first()
        n = stats["n"]
        var = np.array([stats[f"q{j}"] / n - (stats[f"s{j}"] / n) ** 2 for j in range(d)])
        threshold = tol * float(np.mean(np.maximum(var, 0.0)))

        active = np.arange(R)
        n_iter = np.zeros(R, dtype=int)
        for _ in range(max_iter):
            if len(active) == 0:
                break
            sums, cnt, _ = _collect_step(points, centers, k_of, active)
            still = []
            emptied = {}
            for r in active:
                kr = k_of[r]
                new = centers[r, :kr].copy()
                filled = cnt[r, :kr] > 0
                new[filled] = sums[r, :kr][filled] / cnt[r, :kr][filled][:, None]
                shift = float(((new - centers[r, :kr]) ** 2).sum())
                centers[r, :kr] = new
                n_iter[r] += 1
                if not filled.all():
                    emptied[int(r)] = int(np.flatnonzero(~filled)[0])
                if shift > threshold:
                    still.append(r)
            # A cluster that lost all its points starts again from the worst placed one.
            if emptied:
                for r, x in _farthest_points(points, centers, k_of, list(emptied)).items():
                    centers[r, emptied[r]] = x
                    still.append(r)
                still = sorted(set(still))
            active = np.array(still, dtype=int)
        _, _, inertia = _collect_step(points, centers, k_of, np.arange(R))
        fits = {}
        for i, k in enumerate(ks):
            block = slice(i * n_init, (i + 1) * n_init)
            best = int(np.argmin(inertia[block]))
            r = i * n_init + best
            fits[k] = KMeansFit(centers[r, :k].copy(), float(inertia[r]), int(n_iter[r]), best, inertia[block].tolist())
        return fits
    finally:
        points.unpersist()
        cached.unpersist()


def nearest_center(features: str, centers: np.ndarray) -> Column:
    """Index of the nearest centre (lowest index on ties), computed in the JVM."""
    dists = []
    for i, c in enumerate(centers):
        lit = F.array(*[F.lit(float(v)) for v in c])
        sq = F.aggregate(
            F.zip_with(F.col(features), lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
        dists.append(F.struct(sq.alias("d"), F.lit(i).alias("i")))
    return F.array_min(F.array(*dists))["i"]


def inertia_of(df: DataFrame, centers: np.ndarray, features: str = "features") -> float:
    """Sum of squared distances of the rows to their nearest centre."""
    dists = []
    for c in centers:
        lit = F.array(*[F.lit(float(v)) for v in c])
        dists.append(
            F.aggregate(F.zip_with(F.col(features), lit, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v)
        )
    return float(df.select(F.least(*dists).alias("m")).agg(F.sum("m")).first()[0] or 0.0)


def relabel_by_size(assigned: DataFrame, cluster: str, tie_col: str, out: str) -> DataFrame:
    """Renumbers clusters 0.. by descending size, ties by the lowest ``tie_col`` value."""
    order = (
        assigned.groupBy(cluster)
        .agg(F.count(F.lit(1)).alias("_size"), F.min(tie_col).alias("_first"))
        .collect()
    )
    ranked = sorted(order, key=lambda r: (-r["_size"], r["_first"]))
    mapping = {r[cluster]: i for i, r in enumerate(ranked)}
    expr = F.lit(None).cast("int")
    for old, new in mapping.items():
        expr = F.when(F.col(cluster) == old, F.lit(new)).otherwise(expr)
    return assigned.withColumn(out, expr.cast("int"))
