"""What customers do next: who comes back, how much they spend, and which products each one buys."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..columns import CATEGORY_COLUMNS
from .baskets import BASKET_KEYS

#: Features whose size matters by order of magnitude, and those used as they are.
SKEWED_FEATURES = ("n_baskets", "min_basket", "max_basket", "mean_basket", "total_spend", "days_since_last", "days_since_first")
#: Spend below this size counts as about equal when typical spend is fitted by order of magnitude.
SMALL_SPEND = 100.0
#: Best-selling products that every customer may be offered besides its own.
BEST_SELLERS = 20
PRODUCT_FEATURES = ("owned", "visits", "visit_share", "since", "popularity", "owned_popularity")


def _probability_model(features: list[str]) -> list:
    # The intercept carries no penalty, so the mean probability equals the share seen in training.
    regression = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.001, maxIter=200)
    return [VectorAssembler(inputCols=features, outputCol="features"), regression]


def _chance(scored: DataFrame):
    return vector_to_array("probability")[1]


def _customer_features() -> tuple[SQLTransformer, list[str]]:
    logs = ", ".join(f"log1p({c}) AS log_{c}" for c in SKEWED_FEATURES)
    return SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"), [f"log_{c}" for c in SKEWED_FEATURES] + list(CATEGORY_COLUMNS)


def fit_return_model(customers: DataFrame) -> PipelineModel:
    """A model of the probability that ``returned`` is true, from the columns of the customer table.

    If all rows have the same outcome, the model always predicts that one.
    """
    logs, features = _customer_features()
    return Pipeline(stages=[logs, *_probability_model(features)]).fit(customers.withColumn("label", F.col("returned").cast("double")))


def return_probability(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """``customers`` with the model's ``probability`` of returning."""
    scored = model.transform(customers)
    return scored.withColumn("chance", _chance(scored)).select(*customers.columns, F.col("chance").alias("probability"))


def fit_spend_model(customers: DataFrame) -> PipelineModel:
    """A model of ``actual_spend`` (0 or more), from the columns of the customer table.

    A linear model of the logarithm ranks customers by typical spend, so a few
    huge accounts don't bend it.  An isotonic fit then turns the typical into
    the mean spend, which keeps the total and never falls below 0.
    """
    logs, features = _customer_features()
    stages = [
        logs,
        VectorAssembler(inputCols=features, outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_spend", predictionCol="typical", regParam=0.001),
        IsotonicRegression(featuresCol="typical", labelCol="actual_spend", predictionCol="expected_spend"),
    ]
    return Pipeline(stages=stages).fit(customers.withColumn("log_spend", F.log(F.col("actual_spend") + SMALL_SPEND)))


def expected_spend(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """``customers`` with the model's ``expected_spend``."""
    return model.transform(customers).select(*customers.columns, "expected_spend")


def product_purchases(net_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """``customer_id``, ``invoice_no``, ``stock_code`` and ``day`` of the products kept in the given timed baskets."""
    kept = net_lines.where((F.col("quantity") > F.col("quantity_canceled")) & ~F.col("stock_code").rlike("^[A-Za-z]"))
    days = baskets.select(*BASKET_KEYS, F.to_date("basket_ts").alias("day"))
    return kept.select(*BASKET_KEYS, "stock_code").distinct().join(days, list(BASKET_KEYS))


def best_sellers(purchases: DataFrame, n: int) -> list[str]:
    """The ``n`` products with most distinct customers, ties in code point order."""
    customers = purchases.groupBy("stock_code").agg(F.count_distinct("customer_id").alias("n"))
    return [r["stock_code"] for r in customers.orderBy(F.desc("n"), "stock_code").limit(n).collect()]


def product_candidates(purchases: DataFrame) -> DataFrame:
    """Each customer's own products and the best-sellers, described by the purchases up to the latest day."""
    last, n_customers = purchases.agg(F.max("day"), F.count_distinct("customer_id")).first()
    visits = purchases.groupBy("customer_id").agg(F.count_distinct("invoice_no").alias("all_visits"))
    own = purchases.groupBy("customer_id", "stock_code").agg(F.count_distinct("invoice_no").alias("bought"), F.max("day").alias("last"))
    offered = F.explode(F.array(*map(F.lit, best_sellers(purchases, BEST_SELLERS))).cast("array<string>")).alias("stock_code")
    offers = visits.select("customer_id", offered, F.lit(0).cast("bigint").alias("bought"), F.lit(None).cast("date").alias("last"))
    pairs = own.unionByName(offers).groupBy("customer_id", "stock_code").agg(F.max("bought").alias("bought"), F.max("last").alias("last"))
    # Odds, with half a customer on either side: a product that nearly all have differs from one that most have.
    odds = F.log((F.count("*") + 0.5) / (F.lit(n_customers) - F.count("*") + 0.5))
    popularity = own.groupBy("stock_code").agg(odds.alias("popularity"))
    return pairs.join(visits, "customer_id").join(popularity, "stock_code").select(
        "customer_id",
        "stock_code",
        (F.col("bought") > 0).cast("double").alias("owned"),
        F.log1p("bought").alias("visits"),
        (F.col("bought") / F.col("all_visits")).alias("visit_share"),
        F.coalesce(F.log1p(F.date_diff(F.lit(last), "last")), F.lit(0.0)).alias("since"),
        "popularity",
        F.when(F.col("bought") > 0, F.col("popularity")).otherwise(0.0).alias("owned_popularity"),
    )


def fit_purchase_model(purchases: DataFrame, days: int = 60) -> PipelineModel | None:
    """A model of the chance that a customer buys a candidate product next.

    It learns from the last ``days`` days of ``purchases``, seen from the days
    before, over the customers that bought in both.  Null if there are none.
    """
    last = purchases.agg(F.max("day")).first()[0]
    recent = F.col("day") > F.date_sub(F.lit(last), days)
    later = purchases.where(recent).select("customer_id", "stock_code").distinct()
    earlier = purchases.where(~recent).join(later.select("customer_id").distinct(), "customer_id", "left_semi")
    if last is None or earlier.isEmpty():
        return None
    examples = product_candidates(earlier).join(later.withColumn("bought_later", F.lit(1.0)), ["customer_id", "stock_code"], "left")
    return Pipeline(stages=_probability_model(list(PRODUCT_FEATURES))).fit(
        examples.withColumn("label", F.coalesce("bought_later", F.lit(0.0)))
    )


def next_products(purchases: DataFrame, model: PipelineModel | None, n: int = 10) -> DataFrame:
    """Per customer the ``n`` candidate products with the highest ``score``; ties go to the more popular.

    Without a model all scores are 0 and popularity decides.
    """
    candidates = product_candidates(purchases)
    scored = model.transform(candidates) if model else candidates
    scored = scored.withColumn("score", _chance(scored) if model else F.lit(0.0))
    order = Window.partitionBy("customer_id").orderBy(F.desc("score"), F.desc("popularity"), "stock_code")
    ranked = scored.select("customer_id", F.row_number().over(order).alias("rank"), "stock_code", "score")
    return ranked.where(F.col("rank") <= n)


def bought_share(chosen: DataFrame, later: DataFrame, n: int = 10) -> float | None:
    """Mean share of the ``n`` products chosen for a customer that it buys later, over customers in both tables."""
    hits = later.select("customer_id", "stock_code").distinct().withColumn("hit", F.lit(1))
    both = chosen.join(hits.select("customer_id").distinct(), "customer_id", "left_semi")
    shares = both.join(hits, ["customer_id", "stock_code"], "left").groupBy("customer_id").agg((F.count("hit") / n).alias("share"))
    return shares.agg(F.avg("share")).first()[0]
