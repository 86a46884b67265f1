"""Forecasts of returning customers and next products, over customers that the tests make up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillroll.operators import forecasts
from tillroll.plans import forecasts as reports
from tillroll.plans.pipeline import pipeline_for

CUSTOMERS = (
    "customer_id string, n_baskets long, min_basket double, max_basket double, mean_basket double, total_spend double, "
    "days_since_last int, days_since_first int, categ_0 double, categ_1 double, categ_2 double, categ_3 double, categ_4 double, returned boolean"
)


def made_up_customers(spark, returns):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        n, gap = rng.randrange(1, 12), rng.randrange(200)
        rows.append((str(i), n, 10.0, 20.0 * n, 15.0, 15.0 * n, gap, gap + 30 * n, 60.0, 40.0, 0.0, 0.0, 0.0, returns(rng, n, gap)))
    return spark.createDataFrame(rows, CUSTOMERS)


def test_chances_are_calibrated_and_rank_customers(spark, tmp_path):
    customers = made_up_customers(spark, lambda rng, n, gap: rng.random() < (0.9 if gap < 60 else 0.2))
    forecasts.fit_return_model(customers).save(f"{tmp_path}/model")
    rows = forecasts.return_probability(customers, PipelineModel.load(f"{tmp_path}/model")).collect()
    back, away = ([r.probability for r in rows if r.returned == outcome] for outcome in (True, False))
    assert sum(back + away) / len(rows) == pytest.approx(len(back) / len(rows), abs=0.001)
    assert sum(b > a for b in back for a in away) > 0.7 * len(back) * len(away)


@pytest.mark.parametrize("outcome", [True, False])
def test_a_single_outcome_is_certain(spark, outcome):
    customers = made_up_customers(spark, lambda *_: outcome)
    rows = forecasts.return_probability(customers, forecasts.fit_return_model(customers)).collect()
    assert {r.probability for r in rows} == {float(outcome)}


def test_expected_spend_keeps_the_total_and_survives_a_huge_account(spark, tmp_path):
    # Made-up customers spend about what they spent before; one account is as large as all others together.
    rng = random.Random(5)
    customers = made_up_customers(spark, lambda *_: True).drop("returned")
    spend = [(str(i), 400_000.0 if i == 7 else rng.choice([0.0, 1.0, 1.5]) * 100 * (i % 13)) for i in range(400)]
    customers = customers.join(spark.createDataFrame(spend, "customer_id string, actual_spend double"), "customer_id")
    customers = customers.withColumn("total_spend", F.greatest("actual_spend", F.lit(100.0))).cache()
    forecasts.fit_spend_model(customers).save(f"{tmp_path}/model")
    rows = forecasts.expected_spend(customers, PipelineModel.load(f"{tmp_path}/model")).collect()
    assert sum(r.expected_spend for r in rows) == pytest.approx(sum(r.actual_spend for r in rows))
    assert min(r.expected_spend for r in rows) >= 0
    median = sorted(r.actual_spend for r in rows)[len(rows) // 2]
    assert sum(abs(r.expected_spend - r.actual_spend) for r in rows) < sum(abs(median - r.actual_spend) for r in rows)


def test_nobody_spends_again(spark):
    customers = made_up_customers(spark, lambda *_: False).drop("returned").withColumn("actual_spend", F.lit(0.0))
    rows = forecasts.expected_spend(customers, forecasts.fit_spend_model(customers)).collect()
    assert {r.expected_spend for r in rows} == {0.0}


def test_next_products(spark):
    # Half of the made-up customers always buy their own product; everyone buys from the same 25 now and then.
    rng = random.Random(8)
    start, rows = dt.date(2011, 1, 1), []
    for c in range(120):
        for visit in range(10):
            for product in {f"{100 + int(25 * rng.random() ** 2)}" for _ in range(3)} | ({f"own{c}"} if c % 2 else set()):
                rows.append((f"c{c}", f"{c}-{visit}", product, start + dt.timedelta(days=20 * visit + c % 20)))
    purchases = spark.createDataFrame(rows, "customer_id string, invoice_no string, stock_code string, day date")
    chosen = forecasts.next_products(purchases, forecasts.fit_purchase_model(purchases)).collect()
    by_customer = {}
    for r in sorted(chosen, key=lambda r: r["rank"]):
        by_customer.setdefault(r.customer_id, []).append((r.stock_code, r.score))
    assert len(by_customer) == 120
    for customer, ranked in by_customer.items():
        products, scores = zip(*ranked, strict=True)
        assert len(set(products)) == 10 and list(scores) == sorted(scores, reverse=True)
        assert (f"own{customer[1:]}" in products) == (int(customer[1:]) % 2 == 1)


def test_short_histories_fall_back_on_best_sellers(spark):
    rows = [("a", "1", "x", dt.date(2011, 1, 1)), ("b", "2", "x", dt.date(2011, 1, 1)), ("b", "2", "y", dt.date(2011, 1, 1))]
    purchases = spark.createDataFrame(rows, "customer_id string, invoice_no string, stock_code string, day date")
    assert forecasts.fit_purchase_model(purchases) is None
    chosen = forecasts.next_products(purchases, None)
    assert sorted((r.customer_id, r["rank"], r.stock_code) for r in chosen.collect()) == [("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 2, "y")]
    assert forecasts.bought_share(chosen, purchases.where("stock_code = 'y'"), n=2) == 0.5
    assert forecasts.fit_purchase_model(purchases.limit(0)) is None
    assert forecasts.next_products(purchases.limit(0), None).count() == 0


def test_reports_keep_their_promises(spark, data_root):
    folder = f"{data_root}/odd"
    rows = reports.predict_returning_customers(spark, folder).collect()
    train = [r for r in rows if r.split == "train"]
    assert abs(sum(r.probability for r in train) - sum(r.returned for r in train)) < 0.05 * len(train)
    assert len({r.customer_id for r in rows}) == len(rows) == pipeline_for(spark, folder).customers().count()
    spend = reports.forecast_customer_spend(spark, folder)
    assert spend.count() == len(rows)
    expected, actual = spend.where("split = 'train'").agg(F.sum("expected_spend"), F.sum("actual_spend")).first()
    assert expected == pytest.approx(actual, rel=0.1)
    later = pipeline_for(spark, folder).split_baskets().where("split = 'holdout'")
    known = later.join(spend, "customer_id", "left_semi").agg(F.sum("basket_price")).first()[0]
    assert spend.agg(F.sum("actual_spend")).first()[0] == pytest.approx(known)
    assert {r["rank"] for r in reports.anticipate_purchases(spark, folder).collect()} == set(range(1, 11))
    shares = pipeline_for(spark, folder).report("purchase_forecast")
    assert shares["model"] >= 0.9 * shares["best_sellers"]
