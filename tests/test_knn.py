"""Exact and approximate nearest-neighbour votes against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.operators import classify as M

COLS = ["a", "b"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(400):
        label = i % 4
        centre = np.array([label * 3.0, (label % 2) * 3.0])
        x = centre + rng.normal(size=2)
        rows.append((f"c{i:04d}", float(round(x[0], 1)), float(round(x[1], 1)), label))
    df = spark.createDataFrame(rows, "customer_id string, a double, b double, label int")
    return rows, df


def brute(rows, train_ids, k):
    train = [r for r in rows if r[0] in train_ids]
    out = {}
    for q in rows:
        d = sorted(
            ((q[1] - t[1]) ** 2 + (q[2] - t[2]) ** 2, 0 if t[0] == q[0] else 1, t[0], t[3]) for t in train
        )[:k]
        labels = [x[3] for x in d]
        counts = {lab: labels.count(lab) for lab in labels}
        best = max(counts.values())
        out[q[0]] = min(lab for lab, c in counts.items() if c == best)
    return out


def test_exact_vote_equals_brute_force(data):
    rows, df = data
    train = df.where("customer_id < 'c0300'")
    model = M.KNearest(COLS, k=6).fit(train)
    got = {r["customer_id"]: r["prediction"] for r in model.transform(df).collect()}
    expected = brute(rows, {r[0] for r in rows if r[0] < "c0300"}, 6)
    assert got == expected


def test_small_blocks_give_the_same_neighbours(data):
    rows, df = data
    train = df.where("customer_id < 'c0300'")
    big = {r["customer_id"]: r["neighbour_labels"] for r in M.knn_neighbours(train, df, 5, COLS).collect()}
    small = {r["customer_id"]: r["neighbour_labels"] for r in M.knn_neighbours(train, df, 5, COLS, block_rows=37).collect()}
    assert big == small


def test_approximate_vote_mostly_agrees(data):
    rows, df = data
    train = df.where("customer_id < 'c0300'")
    test = df.where("customer_id >= 'c0300'")
    exact = brute(rows, {r[0] for r in rows if r[0] < "c0300"}, 6)
    approx = {r["customer_id"]: r["prediction"] for r in M.approx_knn_predict(train, test, k=6, cols=COLS, cell_rows=30).collect()}
    agree = np.mean([approx[c] == exact[c] for c in approx])
    assert len(approx) == 100 and agree >= 0.95
