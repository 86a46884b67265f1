"""Reports that look ahead: returning customers, their spend and their next products, after the time split."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import exact_sum
from ..operators import classify as M
from ..operators import forecasts as N
from .pipeline import pipeline_for


def predict_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each training customer buys again after the cutoff, by a saved model.

    The model learns from the customers of the 'train' split.  Holdout
    baskets only set the outcome.
    """
    p = pipeline_for(spark, data_dir)

    def build():
        holdout = p.split_baskets().where("split = 'holdout'").select("customer_id").distinct().withColumn("again", F.lit(True))
        customers = p.customers().join(holdout, "customer_id", "left").withColumn("returned", F.coalesce("again", F.lit(False))).drop("again")
        customers = M.split_train_test(customers, test_size=p.settings.test_size, seed=p.settings.split_seed)
        train = customers.where("split = 'train'")
        if train.isEmpty():
            return customers.select("customer_id", "split", "returned", F.lit(0.5).alias("probability"))
        path = p.ws.saved("return_model", p._key(), lambda path: N.fit_return_model(train).save(path))
        scored = N.return_probability(customers, PipelineModel.load(path))
        return scored.select("customer_id", "split", "returned", "probability")

    return p._table("returning_customers", build)


def forecast_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each training customer spends after the cutoff, beside what a saved model expects.

    The model learns from the customers of the 'train' split.  Holdout baskets
    only set the actual spend, which is 0 for customers that stay away.
    """
    p = pipeline_for(spark, data_dir)

    def build():
        later = p.split_baskets().where("split = 'holdout'").groupBy("customer_id").agg(exact_sum("basket_price").alias("later"))
        customers = p.customers().join(later, "customer_id", "left").withColumn("actual_spend", F.coalesce("later", F.lit(0.0))).drop("later")
        customers = M.split_train_test(customers, test_size=p.settings.test_size, seed=p.settings.split_seed)
        train = customers.where("split = 'train'")
        if train.isEmpty():
            return customers.select("customer_id", "split", "actual_spend", F.lit(0.0).alias("expected_spend"))
        path = p.ws.saved("spend_model", p._key(), lambda path: N.fit_spend_model(train).save(path))
        return N.expected_spend(customers, PipelineModel.load(path)).select("customer_id", "split", "actual_spend", "expected_spend")

    return p._table("customer_spend_forecast", build)


def anticipate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products each training customer will most likely buy after the cutoff, by a saved model.

    The report ``purchase_forecast`` holds the share of them that customers
    bought, beside that of offering everyone the best-sellers.
    """
    p = pipeline_for(spark, data_dir)

    def build():
        bought = p.ws.written("product_purchases", N.product_purchases(p.net_lines(), p.split_baskets()))
        cut = F.lit(p.settings.cutoff).cast("timestamp_ntz").cast("date")
        # A basket lies before the cutoff, at midnight, exactly if its day does.
        history, later = bought.where(F.col("day") < cut), bought.where(F.col("day") >= cut)
        model = N.fit_purchase_model(history)
        if model is not None:
            path = p.ws.saved("purchase_model", p._key(), model.save)
            model = PipelineModel.load(path)
        chosen = p.ws.written("next_products", N.next_products(history, model))
        best = F.explode(F.array(*map(F.lit, N.best_sellers(history, 10))).cast("array<string>")).alias("stock_code")
        offered = history.select("customer_id").distinct().select("customer_id", best)
        shares = {"model": N.bought_share(chosen, later), "best_sellers": N.bought_share(offered, later)}
        p.ws.put_report("purchase_forecast", p._key(), shares)
        return chosen

    return p._table("anticipated_purchases", build)
