"""The segment silhouette report equals a brute-force silhouette of the same segments."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.plans import customers as C


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segment_silhouette_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    z = C.standardize_customer_features(spark, data_dir)
    seg = C.segment_customers(spark, data_dir)
    rows = z.join(seg, "customer_id").collect()
    zc = [c for c in z.columns if c.startswith("z_")]
    X = np.array([[r[c] for c in zc] for r in rows], dtype=float)
    lab = np.array([r["segment"] for r in rows])
    D = np.sqrt(((X[:, None, :] - X[None, :, :]) ** 2).sum(-1))
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    got = C.segment_silhouette(spark, data_dir).first()
    assert got["n_customers"] == len(X)
    assert got["n_segments"] == len(set(lab))
    assert got["silhouette"] == pytest.approx(s.mean(), abs=1e-9)


def _brute_silhouettes(X: np.ndarray, lab: np.ndarray) -> np.ndarray:
    """Silhouettes by squared distance."""
    D = ((X[:, None, :] - X[None, :, :]) ** 2).sum(-1)
    s = np.zeros(len(X))
    for i in range(len(X)):
        own = lab == lab[i]
        if own.sum() <= 1:
            continue
        a = D[i, own].sum() / (own.sum() - 1)
        b = min(D[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s[i] = 0.0 if max(a, b) == 0 else (b - a) / max(a, b)
    return s


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segment_silhouette_profile_matches_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    z = C.standardize_customer_features(spark, data_dir)
    seg = C.segment_customers(spark, data_dir)
    rows = sorted(z.join(seg, "customer_id").collect(), key=lambda r: r["customer_id"])
    zc = [c for c in z.columns if c.startswith("z_")]
    X = np.array([[r[c] for c in zc] for r in rows], dtype=float)
    lab = np.array([r["segment"] for r in rows])
    want = dict(zip([r["customer_id"] for r in rows], _brute_silhouettes(X, lab)))

    got = C.segment_silhouette_profile(spark, data_dir).collect()
    assert sorted(r["customer_id"] for r in got) == sorted(want)
    for r in got:
        assert r["silhouette"] == pytest.approx(want[r["customer_id"]], abs=1e-9)
    # Positions count 1.. within each segment, in ascending silhouette.
    by_segment: dict = {}
    for r in got:
        by_segment.setdefault(r["segment"], []).append(r)
    for members in by_segment.values():
        members.sort(key=lambda r: r["position"])
        assert [r["position"] for r in members] == list(range(1, len(members) + 1))
        vals = [r["silhouette"] for r in members]
        assert vals == sorted(vals)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_segment_k_sweep_agrees_with_single_fits(spark, data_root, folder):
    from tillroll.operators.kmeans import fit_kmeans, nearest_center

    data_dir = f"{data_root}/{folder}"
    z = C.standardize_customer_features(spark, data_dir)
    zc = [c for c in z.columns if c.startswith("z_")]
    vectors = z.select("customer_id", F.array(*zc).alias("features"))
    sweep = {r["k"]: r for r in C.segment_k_sweep(spark, data_dir, ks=[3, 5], n_init=4).collect()}
    assert sorted(sweep) == [3, 5]
    for k in (3, 5):
        fit = fit_kmeans(vectors, k, n_init=4, seed=0)
        rows = vectors.select("features", nearest_center("features", fit.centers).alias("c")).collect()
        X = np.array([r["features"] for r in rows], dtype=float)
        lab = np.array([r["c"] for r in rows])
        assert sweep[k]["inertia"] == pytest.approx(fit.inertia, rel=1e-9)
        assert sweep[k]["n_customers"] == len(rows)
        assert sweep[k]["silhouette"] == pytest.approx(_brute_silhouettes(X, lab).mean(), abs=1e-9)
