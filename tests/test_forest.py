"""The random forest predicts by one vote per tree."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.ml.linalg import Vectors

from tillroll.operators.classify import RandomForest


def test_forest_with_impure_leaves_counts_votes(spark):
    rng = np.random.default_rng(0)
    rows = [(*map(float, rng.normal(size=2)), int(rng.integers(0, 3))) for _ in range(300)]
    data = spark.createDataFrame(rows, "a double, b double, label int")
    forest = RandomForest(["a", "b"], n_trees=8, max_depth=2).fit(data)
    for row in forest.transform(data).collect():
        votes = Counter(int(tree.predict(Vectors.dense(row.a, row.b))) for tree in forest.model.trees)
        assert row.prediction == min(votes, key=lambda label: (-votes[label], label))


def test_groups_of_trees_make_one_forest(spark, tmp_path):
    rows = [(float(i % 17), float(i % 5), i % 3) for i in range(200)]
    data = spark.createDataFrame(rows, "a double, b double, label int")
    forest = RandomForest(["a", "b"], n_trees=12, max_depth=4).fit(data)
    assert [len(group.trees) for group in forest.model.groups] == [10, 2]
    texts = [tree.toDebugString.split("\n", 1)[1] for tree in forest.model.trees]
    assert len(set(texts)) == 12
    again = RandomForest(["a", "b"], n_trees=12, max_depth=4).fit(data)
    assert [tree.toDebugString.split("\n", 1)[1] for tree in again.model.trees] == texts
    forest.save(str(tmp_path / "forest"), spark)
    loaded = RandomForest.load(str(tmp_path / "forest"), spark, ["a", "b"])
    assert sorted(loaded.transform(data).collect()) == sorted(forest.transform(data).collect())
