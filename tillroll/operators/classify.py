"""Segment classifiers, their predictions and evaluation.

Linear SVM (one-vs-one), logistic regression, decision tree and random
forest are Spark ML estimators; the exact k-nearest-neighbour vote is a
blocked search (see ``knn_neighbours``).  Predictions of every model are
columns computed in the JVM; only coefficients and trees reach the driver.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..columns import CLASSIFIER_FEATURES
from ..functions.numeric import seeded_uniform
from .blocks import block_pairs
from .kmeans import few_parts

#: Training rows that keep one task busy in a pass of a solver.
TASK_ROWS = 1 << 14

MODEL_NAMES = ("linear_svm", "logistic", "knn", "decision_tree", "random_forest")


def classifier_data(customers: DataFrame, segments: DataFrame, cols: Sequence[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """customer_id, the unscaled features and ``label`` (the segment)."""
    return customers.join(segments.select("customer_id", F.col("segment").alias("label")), "customer_id").select(
        "customer_id", *cols, F.col("label").cast("int").alias("label")
    )


def split_train_test(df: DataFrame, key: str = "customer_id", test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Adds ``split`` ('train'/'test') from a seeded hash of the key: independent of partitioning and other rows."""
    u = seeded_uniform(F.col(key), seed)
    return df.withColumn("split", F.when(u < F.lit(test_size), F.lit("test")).otherwise(F.lit("train")))


def assemble(df: DataFrame, cols: Sequence[str] = CLASSIFIER_FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def _dot(cols: Sequence[str], coef: Sequence[float], intercept: float) -> Column:
    expr = F.lit(float(intercept))
    for c, w in zip(cols, coef):
        expr = expr + F.col(c) * F.lit(float(w))
    return expr


def vote(labels: Column) -> Column:
    """Most frequent value of an int array, ties to the lowest value."""
    counted = F.transform(
        F.array_distinct(labels), lambda v: F.struct(F.size(F.filter(labels, lambda x: x == v)).alias("n"), (-v).alias("neg"))
    )
    return (-F.array_max(counted)["neg"]).cast("int")


class LinearSVMOneVsOne:
    """One linear soft-margin SVM (hinge loss, C) per pair of training labels; prediction by vote.

    All pair models train in one Spark ML ``LinearSVC`` fit.  Each training
    row is repeated once per pair that holds its label (at most labels - 1
    copies), and ``Interaction`` places its features, plus a constant
    intercept feature, in that pair's own block of a sparse vector.  The
    summed hinge loss and the squared norm both split by block, so with
    ``regParam = 1 / (C * rows)`` the joint optimum is, block by block, the
    optimum of C * hinge + half the squared norm for each pair: the libsvm
    objective.  The intercept feature has a large constant value, so its
    coefficient is all but unpenalised, as libsvm's bias is.  One fit reads
    the data once per solver step for every pair, instead of once per pair.
    """

    name = "linear_svm"
    INTERCEPT_SCALE = 1000.0

    def __init__(self, cols: Sequence[str] = CLASSIFIER_FEATURES, C: float = 1.0, max_iter: int = 300):
        self.cols = list(cols)
        self.C = C
        self.max_iter = max_iter
        self.pairs: list = []  # (a, b, coef, intercept)
        self.single = None

    def fit(self, train: DataFrame):
        spark = train.sparkSession
        base = train.select(*[F.col(c).cast("double").alias(c) for c in self.cols], F.col("label").cast("int").alias("label"))
        # Distinct labels: one per segment.
        labels = sorted(r["label"] for r in base.select("label").distinct().collect())
        pairs = list(combinations(labels, 2))
        self.single = labels[0] if len(labels) == 1 else None
        if not pairs:
            self.pairs = []
            return self
        # Pair membership: two rows per pair of labels, a few hundred at most.
        members = [(a, i, 0.0) for i, (a, b) in enumerate(pairs)] + [(b, i, 1.0) for i, (a, b) in enumerate(pairs)]
        member_df = spark.createDataFrame(members, "label int, pair int, y double")
        expanded = base.join(F.broadcast(member_df), "label").withColumn("_bias", F.lit(self.INTERCEPT_SCALE))
        expanded = OneHotEncoder(inputCols=["pair"], outputCols=["_pair_vec"], dropLast=False).fit(expanded).transform(
            expanded
        )
        expanded = VectorAssembler(inputCols=[*self.cols, "_bias"], outputCol="_x", handleInvalid="keep").transform(expanded)
        expanded = Interaction(inputCols=["_pair_vec", "_x"], outputCol="features").transform(expanded)
        data = few_parts(expanded.select("features", "y"), TASK_ROWS).cache()
        n_rows = data.count()
        model = LinearSVC(
            featuresCol="features",
            labelCol="y",
            regParam=1.0 / (self.C * n_rows),
            standardization=False,
            fitIntercept=False,
            maxIter=self.max_iter,
            tol=1e-6,
        ).fit(data)
        data.unpersist()
        w = model.coefficients.toArray()
        width = len(self.cols) + 1
        self.pairs = []
        for i, (a, b) in enumerate(pairs):
            block = w[i * width : (i + 1) * width]
            self.pairs.append((a, b, block[:-1].tolist(), float(block[-1] * self.INTERCEPT_SCALE)))
        return self

    def prediction(self) -> Column:
        if not self.pairs:
            return F.lit(self.single).cast("int")
        votes = [F.when(_dot(self.cols, w, b0) > 0, F.lit(b)).otherwise(F.lit(a)) for a, b, w, b0 in self.pairs]
        return vote(F.array(*votes))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", self.prediction())

    def save(self, path: str, spark) -> None:
        spec = {"cols": self.cols, "C": self.C, "pairs": self.pairs, "single": self.single}
        spark.createDataFrame([(json.dumps(spec),)], "model string").coalesce(1).write.mode("overwrite").text(path)

    @classmethod
    def load(cls, path: str, spark):
        spec = json.loads(spark.read.text(path).first()[0])
        m = cls(spec["cols"], spec["C"])
        m.pairs = [tuple(p) for p in spec["pairs"]]
        m.single = spec["single"]
        return m


class _SparkModel:
    """A Spark ML classifier over assembled features."""

    name = ""
    model_class = None

    def __init__(self, cols: Sequence[str] = CLASSIFIER_FEATURES):
        self.cols = list(cols)
        self.model = None

    def estimator(self, n_train: int):
        raise NotImplementedError

    def training_rows(self, train: DataFrame) -> DataFrame:
        return few_parts(assemble(train.select(*self.cols, F.col("label").cast("double").alias("label")), self.cols), TASK_ROWS)

    def fit(self, train: DataFrame):
        data = self.training_rows(train)
        n = data.count()
        self.model = self.estimator(n).fit(data)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(assemble(df, self.cols, "_features"))
        return out.withColumn("prediction", F.col("prediction").cast("int")).drop(
            "_features", "rawPrediction", "probability"
        )

    def save(self, path: str, spark) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, path: str, spark, cols: Sequence[str] = CLASSIFIER_FEATURES):
        m = cls(cols)
        m.model = cls.model_class.load(path)
        return m


class Logistic(_SparkModel):
    """Multinomial logistic regression, L2 penalty weight 1/(C n), unscaled features, intercepts."""

    name = "logistic"
    model_class = LogisticRegressionModel

    def __init__(self, cols: Sequence[str] = CLASSIFIER_FEATURES, C: float = 1.0):
        super().__init__(cols)
        self.C = C

    def estimator(self, n_train):
        return LogisticRegression(
            featuresCol="features",
            labelCol="label",
            family="multinomial",
            regParam=1.0 / (self.C * max(n_train, 1)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=500,
            tol=1e-8,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        self.model.setFeaturesCol("_features")
        return super().transform(df)


class DecisionTree(_SparkModel):
    """Classification tree split by information gain, grown to depth 30, fixed seed."""

    name = "decision_tree"
    model_class = DecisionTreeClassificationModel

    def __init__(self, cols: Sequence[str] = CLASSIFIER_FEATURES, max_depth: int = 30, max_bins: int = 512, seed: int = 0):
        super().__init__(cols)
        self.max_depth, self.max_bins, self.seed = max_depth, max_bins, seed

    def estimator(self, n_train):
        return DecisionTreeClassifier(
            featuresCol="features",
            labelCol="label",
            impurity="entropy",
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            minInstancesPerNode=1,
            minInfoGain=0.0,
            seed=self.seed,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        self.model.setFeaturesCol("_features")
        return super().transform(df)


def _side_by_side(spark, work, items: Sequence) -> list:
    """``work(item)`` of every item, as many at a time as the session has cores."""
    with ThreadPoolExecutor(max(1, min(len(items), spark.sparkContext.defaultParallelism))) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


@dataclass
class Forest:
    """The fitted groups of trees of a random forest."""

    groups: list[RandomForestClassificationModel]

    @property
    def trees(self) -> list:
        return [tree for group in self.groups for tree in group.trees]


class RandomForest(_SparkModel):
    """Entropy random forest: bootstrap samples, sqrt-many features per split, deep trees.

    Trees are independent, so groups of ``GROUP_TREES`` are fitted side by
    side.  Each group has its own seed; the forest does not depend on how many
    groups run at a time.
    """

    name = "random_forest"
    GROUP_TREES = 10

    def __init__(
        self, cols: Sequence[str] = CLASSIFIER_FEATURES, n_trees: int = 100, max_depth: int = 30, max_bins: int = 512, seed: int = 0
    ):
        super().__init__(cols)
        self.n_trees, self.max_depth, self.max_bins, self.seed = n_trees, max_depth, max_bins, seed

    def group(self, first_tree: int):
        """The group of trees that starts with ``first_tree``."""
        return RandomForestClassifier(
            featuresCol="features",
            labelCol="label",
            numTrees=min(self.GROUP_TREES, self.n_trees - first_tree),
            impurity="entropy",
            maxDepth=self.max_depth,
            maxBins=self.max_bins,
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            subsamplingRate=1.0,
            seed=self.seed + first_tree,
        )

    def fit(self, train: DataFrame):
        data = self.training_rows(train).cache()
        data.count()
        firsts = range(0, self.n_trees, self.GROUP_TREES)
        self.model = Forest(_side_by_side(train.sparkSession, lambda first: self.group(first).fit(data), firsts))
        data.unpersist()
        return self

    def save(self, path: str, spark) -> None:
        groups = self.model.groups
        _side_by_side(spark, lambda i: groups[i].write().overwrite().save(f"{path}/group-{i}"), range(len(groups)))
        spark.createDataFrame([(len(groups),)], "n_groups int").coalesce(1).write.mode("overwrite").json(f"{path}/spec")

    @classmethod
    def load(cls, path: str, spark, cols: Sequence[str] = CLASSIFIER_FEATURES):
        m = cls(cols)
        n_groups = spark.read.schema("n_groups int").json(f"{path}/spec").first()["n_groups"]
        m.model = Forest(_side_by_side(spark, lambda i: RandomForestClassificationModel.load(f"{path}/group-{i}"), range(n_groups)))
        return m

    def transform(self, df: DataFrame) -> DataFrame:
        """One vote per tree; ties go to the lowest label."""
        out, votes = assemble(df, self.cols, "_features"), []
        for i, tree in enumerate(self.model.trees):
            votes.append(f"_vote_{i}")
            tree.setFeaturesCol("_features").setPredictionCol(votes[-1]).setRawPredictionCol("").setProbabilityCol("")
            out = tree.transform(out)
        labels = F.array(*[F.col(v).cast("int") for v in votes])
        return out.withColumn("prediction", vote(labels)).drop("_features", *votes)


def _topk_pairs(cols: Sequence[str], k: int):
    """For a query block and a training block: the k best training rows of each query row.

    Order: squared distance, then the query's own row first, then customer_id.
    """
    cols = list(cols)

    def run(q, t):
        # Training rows in id order: among equal distances, the lower position is the lower id.
        t = t.sort_values("customer_id", kind="stable")
        Q = q[cols].to_numpy(dtype=np.float64)
        T = t[cols].to_numpy(dtype=np.float64)
        qid = q["customer_id"].to_numpy(dtype=object)
        tid = t["customer_id"].to_numpy(dtype=object)
        tlab = t["label"].to_numpy(dtype=np.int32)
        kk = min(k, len(T))
        parts = []
        for s in range(0, len(Q), 512):
            D = ((Q[s : s + 512, None, :] - T[None, :, :]) ** 2).sum(-1)
            D[np.isnan(D)] = np.inf
            # The k smallest distances of each query and all that tie with the last; only these are ordered.
            last = np.partition(D, kk - 1, axis=1)[:, kk - 1 : kk]
            row, col = np.nonzero(D <= last)
            dist, is_self = D[row, col], (tid[col] == qid[s + row]).astype(np.int32)
            order = np.lexsort((col, -is_self, dist, row))
            row = row[order]
            order = order[np.arange(len(row)) - np.searchsorted(row, row) < kk]
            parts.append((s + np.repeat(np.arange(len(D)), kk), col[order], dist[order], is_self[order]))
        query, near, dist, is_self = (np.concatenate(x) for x in zip(*parts, strict=True))
        return pd.DataFrame(
            {
                "customer_id": qid[query],
                "neighbour_id": tid[near],
                "neighbour_label": tlab[near],
                "distance": dist,
                "is_self": is_self,
            }
        )

    return run


_NEIGHBOUR_SCHEMA = "customer_id string, neighbour_id string, neighbour_label int, distance double, is_self int"


def rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """The k best candidates of each query as an array of labels, nearest first."""
    ranked = F.row_number().over(
        Window.partitionBy("customer_id").orderBy("distance", F.desc("is_self"), "neighbour_id")
    )
    top = candidates.withColumn("rank", ranked).where(F.col("rank") <= k)
    return top.groupBy("customer_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "neighbour_label"))), lambda s: s["neighbour_label"]
        ).alias("neighbour_labels")
    )


def knn_neighbours(
    train: DataFrame, queries: DataFrame, k: int, cols: Sequence[str] = CLASSIFIER_FEATURES, block_rows: int = 2048
) -> DataFrame:
    """Exact k nearest training rows of every query row, as a ranked array of labels.

    Queries and training rows are cut into blocks of at most about
    ``block_rows``; every (query block, training block) pair is one Pandas
    task that keeps the k best candidates of each query within the block, and
    the k best over all blocks are then ranked by (squared distance, own row
    first, customer_id).  No pair table is built and no rows pass through the
    Spark driver.
    """
    t = train.select("customer_id", F.col("label").cast("int").alias("label"), *cols)
    q = queries.select("customer_id", *cols)
    candidates = block_pairs(q, t, "customer_id", "customer_id", _topk_pairs(cols, k), _NEIGHBOUR_SCHEMA,
                             block_rows, block_rows)
    return rank_neighbours(candidates, k)


class KNearest:
    """Unweighted vote of the k nearest training customers (Euclidean, unscaled)."""

    name = "knn"

    def __init__(self, cols: Sequence[str] = CLASSIFIER_FEATURES, k: int = 6):
        self.cols = list(cols)
        self.k = k
        self.train = None

    def fit(self, train: DataFrame):
        self.train = train.select("customer_id", "label", *self.cols)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        nb = knn_neighbours(self.train, df, self.k, self.cols)
        return df.join(nb, "customer_id", "left").withColumn(
            "prediction", vote(F.slice("neighbour_labels", 1, self.k))
        ).drop("neighbour_labels")

    def save(self, path: str, spark) -> None:
        self.train.write.mode("overwrite").parquet(os.path.join(path, "train"))
        spark.createDataFrame([(json.dumps({"cols": self.cols, "k": self.k}),)], "model string").coalesce(1).write.mode(
            "overwrite"
        ).text(os.path.join(path, "spec"))

    @classmethod
    def load(cls, path: str, spark):
        spec = json.loads(spark.read.text(os.path.join(path, "spec")).first()[0])
        m = cls(spec["cols"], spec["k"])
        m.train = spark.read.parquet(os.path.join(path, "train"))
        return m


def _nearest_cells(centers: np.ndarray, cols: Sequence[str], n_probe: int):
    cols = list(cols)

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = pdf[cols].to_numpy(dtype=np.float64)
            D = (X * X).sum(1)[:, None] - 2.0 * X @ centers.T + (centers * centers).sum(1)[None, :]
            near = np.argsort(D, axis=1, kind="stable")[:, :n_probe]
            out = pdf.copy()
            out["cells"] = [list(map(int, r)) for r in near]
            yield out

    return run


def approx_knn_predict(
    train: DataFrame,
    queries: DataFrame,
    k: int = 6,
    cols: Sequence[str] = CLASSIFIER_FEATURES,
    cell_rows: int = 64,
    n_probe: int = 4,
    seed: int = 0,
) -> DataFrame:
    """k-nearest vote with an inverted-file search: each query looks only in its nearest cells.

    Training rows are grouped into cells of about ``cell_rows`` rows by a
    k-means of the training features; each query is compared with the rows
    of its ``n_probe`` nearest cells only, through bounded block pairs within
    each cell.  Neighbours outside those cells are missed, so predictions can
    differ from the exact vote; the work per query is about
    ``n_probe * cell_rows`` distances instead of the whole training set.
    """
    from .kmeans import fit_kmeans

    cols = list(cols)
    t = train.select("customer_id", F.col("label").cast("int").alias("label"), *cols)
    n_train = t.count()
    n_cells = max(1, int(np.ceil(n_train / cell_rows)))
    vectors = t.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    n_distinct = vectors.distinct().count()
    n_cells = max(1, min(n_cells, n_distinct))
    centers = fit_kmeans(vectors, n_cells, n_init=1, seed=seed, max_iter=20).centers
    probe = min(n_probe, n_cells)
    t_cells = t.mapInPandas(
        _nearest_cells(centers, cols, 1), t.schema.simpleString()[:-1] + ",cells:array<int>>"
    ).select("customer_id", "label", *cols, F.col("cells")[0].alias("cell"))
    q = queries.select("customer_id", *cols)
    q_cells = q.mapInPandas(
        _nearest_cells(centers, cols, probe), q.schema.simpleString()[:-1] + ",cells:array<int>>"
    ).select("customer_id", *cols, F.explode("cells").alias("cell"))
    candidates = block_pairs(
        q_cells, t_cells, "customer_id", "customer_id", _topk_pairs(cols, k), _NEIGHBOUR_SCHEMA, 2048, 2048, part="cell"
    )
    nb = rank_neighbours(candidates, k)
    return queries.join(nb, "customer_id", "left").withColumn("prediction", vote(F.slice("neighbour_labels", 1, k))).drop(
        "neighbour_labels"
    )


MODEL_CLASSES = {
    "linear_svm": LinearSVMOneVsOne,
    "logistic": Logistic,
    "knn": KNearest,
    "decision_tree": DecisionTree,
    "random_forest": RandomForest,
}


def make_model(name: str, cols: Sequence[str] = CLASSIFIER_FEATURES):
    return MODEL_CLASSES[name](cols)


def load_model(name: str, path: str, spark):
    return MODEL_CLASSES[name].load(path, spark)


def accuracy_by_split(predictions: DataFrame) -> DataFrame:
    """Share of correct predictions per split."""
    return predictions.groupBy("split").agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
        F.count(F.lit(1)).alias("n"),
    )


def agreement(predictions: DataFrame) -> DataFrame:
    """One row: how many customers were tested, how many of them rightly, and the share of their largest segment.

    Both shares are null if nobody was tested.
    """
    right = F.count_if(F.col("prediction") == F.col("label"))
    totals = predictions.groupBy("label").agg(F.count("*").alias("n"), right.alias("right")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_customers"), F.coalesce(F.sum("right"), F.lit(0)).alias("n_correct"), F.max("n").alias("most")
    )
    return totals.select(
        "n_customers",
        "n_correct",
        F.try_divide("n_correct", "n_customers").alias("holdout_accuracy"),
        F.try_divide("most", "n_customers").alias("majority_share"),
    )


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """True x predicted counts over every pair of labels seen as true or predicted, zeros included."""
    counts = predictions.groupBy(F.col("label").alias("true_label"), F.col("prediction").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    labels = predictions.select(F.col("label").alias("l")).union(predictions.select(F.col("prediction").alias("l"))).distinct()
    # Label grid: at most (segments)^2 rows.
    values = sorted(r["l"] for r in labels.collect())
    spark = predictions.sparkSession
    grid = spark.createDataFrame([(a, b) for a in values for b in values], "true_label int, predicted_label int")
    return grid.join(counts, ["true_label", "predicted_label"], "left").select(
        "true_label", "predicted_label", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def knn_k_sweep(train: DataFrame, test: DataFrame, ks: Sequence[int] = range(1, 20), cols=CLASSIFIER_FEATURES) -> DataFrame:
    """Test accuracy of the k-nearest vote for every k, from one search for the largest k."""
    kmax = max(ks)
    nb = knn_neighbours(train, test, kmax, cols)
    with_label = test.select("customer_id", "label").join(nb, "customer_id")
    per_k = with_label.select(
        "label",
        F.explode(
            F.transform(F.array(*[F.lit(k) for k in ks]), lambda k: F.struct(k.alias("k"), vote(F.slice("neighbour_labels", 1, k)).alias("p")))
        ).alias("kp"),
    )
    return per_k.groupBy(F.col("kp.k").cast("int").alias("k")).agg(
        F.avg((F.col("kp.p") == F.col("label")).cast("double")).alias("accuracy"), F.count(F.lit(1)).alias("n_test")
    )
