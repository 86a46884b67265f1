"""The product k sweep agrees with single k-means fits and their silhouettes."""

from __future__ import annotations

import pytest

from tillroll.operators.kmeans import fit_kmeans, nearest_center
from tillroll.operators.silhouette import mean_silhouette
from tillroll.plans import products as P


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_product_kmeans_sweep_agrees_with_single_fits(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    vectors = P.product_vectors(spark, data_dir).select("features")
    sweep = P.product_kmeans_sweep(spark, data_dir, ks=[3, 4], n_init=3).collect()
    assert [r["k"] for r in sweep] == [3, 4]
    for row in sweep:
        fit = fit_kmeans(vectors, row["k"], n_init=3, seed=0)
        assert row["inertia"] == pytest.approx(fit.inertia, rel=1e-9)
        assert row["n_products"] == vectors.count()
        labelled = vectors.withColumn("cluster", nearest_center("features", fit.centers))
        assert row["silhouette"] == pytest.approx(mean_silhouette(labelled), abs=1e-9)
