"""Geometry of the clustering, silhouette, PCA and standardisation operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.operators import kmeans
from tillroll.operators.kmeans import fit_kmeans, nearest_center, relabel_by_size
from tillroll.operators.segments import standardize
from tillroll.operators.silhouette import mean_silhouette, mean_silhouettes, sampled_silhouette, silhouette_values

SIX = [(0, [0.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [4.0, 0.0], 1), (3, [4.0, 1.0], 1), (4, [10.0, 0.0], 2), (5, [10.0, 1.0], 2)]


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(SIX, "id long, features array<double>, cluster int")


def test_silhouette_values(six):
    got = {r["id"]: r["silhouette"] for r in silhouette_values(six).collect()}
    assert got[0] == pytest.approx(0.753789, abs=1e-6)
    assert got[4] == pytest.approx(0.834475, abs=1e-6)
    assert mean_silhouette(six, block_rows=2) == pytest.approx(0.780684, abs=1e-6)


def _brute_mean_silhouette(X, lab):
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() <= 1 or len(set(lab)) < 2:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s.mean()


def test_mean_silhouettes_of_several_labelings(spark):
    rng = np.random.default_rng(11)
    X = rng.integers(0, 4, size=(60, 3)).astype(float)  # small grid: many repeated vectors
    labelings = {
        "by_first": X[:, 0].astype(int),
        "by_sum": (X.sum(1) > 4).astype(int),
        "singletons_too": np.where(X[:, 1] == 3, np.arange(60) + 10, X[:, 2]).astype(int),
    }
    rows = [(X[i].tolist(), *[int(v[i]) for v in labelings.values()]) for i in range(len(X))]
    df = spark.createDataFrame(rows, "features array<double>, " + ", ".join(f"{c} int" for c in labelings))
    got = mean_silhouettes(df, "features", list(labelings), block_rows=7)
    for value, (name, lab) in zip(got, labelings.items()):
        assert value == pytest.approx(_brute_mean_silhouette(X, lab), abs=1e-9), name
        assert value == pytest.approx(mean_silhouette(df.select("features", F.col(name).alias("cluster"))), abs=1e-9)


def test_silhouette_singleton_is_zero(spark):
    df = spark.createDataFrame([(0, [0.0], 0), (1, [5.0], 1), (2, [5.5], 1)], "id long, features array<double>, cluster int")
    assert {r["id"]: r["silhouette"] for r in silhouette_values(df).collect()}[0] == 0.0


def test_kmeans_recovers_three_clusters(six):
    fit = fit_kmeans(six, 3, n_init=5, seed=1)
    assert fit.inertia == pytest.approx(1.5)
    labelled = relabel_by_size(six.withColumn("c", nearest_center("features", fit.centers)), "c", "id", "k")
    groups = {}
    for r in labelled.collect():
        groups.setdefault(r["k"], set()).add(r["id"])
    assert sorted(map(sorted, groups.values())) == [[0, 1], [2, 3], [4, 5]]


def test_more_restarts_never_worse(spark):
    rng = np.random.default_rng(7)
    pts = [(i, rng.normal(size=3).tolist()) for i in range(300)]
    df = spark.createDataFrame(pts, "id long, features array<double>")
    one = fit_kmeans(df, 6, n_init=1, seed=3)
    many = fit_kmeans(df, 6, n_init=8, seed=3)
    assert many.inertia <= one.inertia + 1e-9


def test_few_points_take_one_task_per_pass(spark, monkeypatch):
    parts, collect = [], kmeans._collect_step

    def step(points, *rest):
        parts.append(points.rdd.getNumPartitions())
        return collect(points, *rest)

    monkeypatch.setattr(kmeans, "_collect_step", step)
    table = spark.range(300).select(F.array(F.col("id") % 17, F.col("id") % 5).cast("array<double>").alias("features"))
    fit_kmeans(table, 3, n_init=2)
    assert set(parts) == {1}


def test_standardize_population_deviation(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 1.0), (4.0, 1.0), (4.0, 1.0), (10.0, 1.0), (10.0, 1.0)], "a double, b double")
    z, means, stds = standardize(df, ["a", "b"])
    assert stds["a"] == pytest.approx(4.109609, abs=1e-6)
    assert all(r["z_b"] == 0.0 for r in z.collect())


def test_sampled_silhouette_reports_sample(six):
    row = sampled_silhouette(six, "id", sample_size=100).first()
    assert row["sample_size"] == 6 and row["metric"] == "euclidean"
    assert row["silhouette"] == pytest.approx(0.780684, abs=1e-6)


def test_an_emptied_cluster_starts_again(spark, monkeypatch):
    points = [[4.0, 10.0], [7.0, 1.0], [7.0, 3.0], [8.0, 0.0], [8.0, 3.0], [8.0, 7.0], [9.0, 11.0], [10.0, 5.0]]
    # From these centres the third cluster loses all its points in the second step.
    starts = [[10.0, 5.0], [8.0, 3.0], [7.0, 3.0]]

    def pick(centers, step, *rest):
        def run(batches):
            list(batches)
            yield pd.DataFrame({"r": [0], "key": [1.0], "x": [starts[step]]})

        return run

    monkeypatch.setattr(kmeans, "_pick", pick)
    table = spark.createDataFrame([(p,) for p in points], "features array<double>")
    fit = fit_kmeans(table, 3, n_init=1)
    nearest = ((np.array(points)[:, None] - fit.centers) ** 2).sum(-1).argmin(1)
    assert set(nearest) == {0, 1, 2}
    # More clusters than distinct points: the surplus clusters stay empty.
    monkeypatch.undo()
    assert fit_kmeans(table.limit(1), 2, n_init=2).inertia == 0


def test_kmeans_pass_needs_no_shuffle(spark):
    points = spark.createDataFrame([([float(i)], 1.0, i) for i in range(9)], "x array<double>, w double, _h long")
    spark.sparkContext.setJobGroup("kmeans-pass", "one pass")
    sums, sizes, inertia = kmeans._collect_step(points, np.array([[[1.0], [7.0]]]), np.array([2]), np.array([0]))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("kmeans-pass") for stage in tracker.getJobInfo(job).stageIds]
    assert len(stages) == 1
    assert sums.sum() == 36 and sizes.sum() == 9 and inertia[0] == sum(min((i - 1) ** 2, (i - 7) ** 2) for i in range(9))
