"""One-versus-one linear SVM: the joint fit equals separate fits of each pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tillroll.operators import classify
from tillroll.operators.classify import LinearSVMOneVsOne

COLS = ["a", "b"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(5)
    rows = []
    centres = {0: (0.0, 0.0), 1: (6.0, 0.0), 2: (0.0, 6.0)}
    for i in range(240):
        label = i % 3
        x = np.array(centres[label]) + rng.normal(scale=1.2, size=2)
        rows.append((f"c{i:04d}", float(x[0]), float(x[1]), label))
    return spark.createDataFrame(rows, "customer_id string, a double, b double, label int")


def _pair_fit(df, a, b, C=1.0):
    sub = df.where(F.col("label").isin(a, b)).withColumn("y", (F.col("label") == b).cast("double"))
    n = sub.count()
    sub = VectorAssembler(inputCols=COLS, outputCol="features").transform(sub)
    m = LinearSVC(regParam=1.0 / (C * n), standardization=False, fitIntercept=True, maxIter=300, tol=1e-8, labelCol="y").fit(sub)
    return m.coefficients.toArray(), m.intercept


def _objective(pts, labels, a, b, w, w0, C=1.0):
    """C * summed hinge loss + half the squared norm over the rows of labels a and b."""
    m = np.isin(labels, [a, b])
    y = np.where(labels[m] == b, 1.0, -1.0)
    margins = y * (pts[m] @ np.asarray(w) + w0)
    return 0.5 * float(np.dot(w, w)) + C * float(np.maximum(0.0, 1.0 - margins).sum())


def test_joint_fit_solves_each_pair(data):
    model = LinearSVMOneVsOne(COLS).fit(data)
    rows = data.collect()
    pts = np.array([(r["a"], r["b"]) for r in rows])
    labels = np.array([r["label"] for r in rows])
    assert [(a, b) for a, b, _, _ in model.pairs] == [(0, 1), (0, 2), (1, 2)]
    a, b, w, w0 = model.pairs[1]
    ref_w, ref_w0 = _pair_fit(data, a, b)
    # Both fits minimise the same objective with a first-order solver: equal up to its tolerance.
    assert _objective(pts, labels, a, b, w, w0) <= 1.05 * _objective(pts, labels, a, b, ref_w, ref_w0) + 0.05
    agree = np.mean(np.sign(pts @ np.asarray(w) + w0) == np.sign(pts @ ref_w + ref_w0))
    assert agree >= 0.97


def test_vote_classifies_separated_groups(data):
    model = LinearSVMOneVsOne(COLS).fit(data)
    got = model.transform(data).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert got >= 0.97


def test_single_label_predicts_it(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0, 4), ("y", 3.0, 1.0, 4)], "customer_id string, a double, b double, label int")
    model = LinearSVMOneVsOne(COLS).fit(df)
    assert {r["prediction"] for r in model.transform(df).collect()} == {4}


def test_few_training_rows_take_one_task(spark):
    parts = []

    class Recorder(classify.Logistic):
        def estimator(self, n_train):
            return self

        def fit(self, train):
            if "features" not in train.columns:
                return super().fit(train)
            parts.append((train.rdd.getNumPartitions(), train.count()))

    rows = spark.range(60, numPartitions=6).select((F.col("id") % 2).alias("label"), F.col("id").cast("double").alias("a"))
    Recorder(["a"]).fit(rows)
    assert parts == [(1, 60)]
