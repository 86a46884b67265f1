"""Reports on categories, segments and classifiers equal SQL over the fitted categories, segments and predictions."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import functions as F
from tillroll.operators import products, segments
from tillroll.operators.classify import MODEL_NAMES, agreement
from tillroll.plans import customers as C
from tillroll.plans.pipeline import pipeline_for


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    p = pipeline_for(spark, f"{data_root}/sf0.001")
    models = [p.predictions(name).withColumn("model", F.lit(name)) for name in MODEL_NAMES]
    return {
        "categories": p.categories(),
        "customers": p.customers(),
        "segments": p.segments(),
        "predictions": reduce(lambda a, b: a.unionByName(b), models),
    }


def test_models_beat_the_largest_segment(fitted):
    train = fitted["predictions"].where("split = 'train'")
    most = train.where("model = 'knn'").groupBy("label").count().agg(F.max("count") / F.sum("count")).first()[0]
    right = F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("right")
    assert all(r.right > most for r in train.groupBy("model").agg(right).collect())


def test_component_pairs_hold_each_customers_scores(spark, data_root, fitted):
    pairs = C.customer_component_pairs(spark, f"{data_root}/sf0.001")
    assert pairs.count() == 12 * fitted["segments"].count()
    # A component has one score per customer, whichever pair shows it.
    scores = pairs.selectExpr("customer_id", "inline(array(struct(i AS c, x AS v), struct(j AS c, y AS v)))")
    spread = scores.groupBy("customer_id", "c").agg((F.max("v") - F.min("v")).alias("d"))
    assert spread.agg(F.max("d")).first()[0] == 0
    assert pairs.join(fitted["segments"], ["customer_id", "segment"], "left_anti").count() == 0


def test_agreement_counts(spark):
    predictions = spark.createDataFrame([(0, 0), (0, 1), (0, 0), (1, 1)], "label int, prediction int")
    assert tuple(agreement(predictions).first()) == (4, 3, 0.75, 0.75)
    assert tuple(agreement(predictions.limit(0)).first()) == (0, 0, None, None)


def test_product_vectors_hold_keywords_then_price_band(spark):
    names = spark.createDataFrame([("RED MUG",), ("LAMP",)], "description string")
    flags = spark.createDataFrame([("RED MUG", 0), ("RED MUG", 2)], "description string, feature_index int")
    bands = spark.createDataFrame([("RED MUG", 1), ("LAMP", 5)], "description string, band int")
    found = {r.description: r.features for r in products.product_vectors(names, flags, bands, 3).collect()}
    assert found == {"RED MUG": [1, 0, 1, 0, 1, 0, 0, 0, 0], "LAMP": [0, 0, 0, 0, 0, 0, 0, 0, 1]}


def test_segments_of_one_category_come_first(spark):
    rows = [(0, 9.0, 50.0, 0.0), (1, 5.0, 60.0, 0.0), (2, 7.0, 0.0, 45.0), (3, 1.0, 10.0, 10.0)]
    profiles = spark.createDataFrame(rows, "segment int, total_spend double, categ_0 double, categ_1 double")
    found = [tuple(r) for r in segments.order_segments(profiles, k_categories=2).orderBy("position").collect()]
    assert found == [(1, 1, 0), (3, 2, None), (2, 3, None), (0, 4, None)]
