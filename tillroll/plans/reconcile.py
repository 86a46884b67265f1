"""Reports on cancellation matching, net lines and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import NET_LINE_COLUMNS
from ..operators import baskets as B
from ..operators import cancellations as C
from ..operators import customers as CU
from ..operators import explore as E
from .pipeline import CANCELLATION_MATCHES_SQL, NET_BASKETS_SQL, NET_LINES_SQL, pipeline_for

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def match_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cancellation line with its matched purchase and status."""
    return pipeline_for(spark, data_dir).matches()


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations and returned units per matching status."""
    return C.cancellation_summary(pipeline_for(spark, data_dir).matches())


def reconcile_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net lines: clean lines with cancelled units marked and resolved cancellations deleted."""
    return pipeline_for(spark, data_dir).net_lines().select(*NET_LINE_COLUMNS)


def residual_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative non-discount lines left after reconciliation."""
    return C.residual_returns(pipeline_for(spark, data_dir).net_lines())


def customer_return_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: cancellation lines per status and units returned."""
    p = pipeline_for(spark, data_dir)
    return C.customer_return_summary(p.matches(), p.clean_lines())


def special_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock codes starting with a letter, their first description and net line count."""
    return E.special_codes(pipeline_for(spark, data_dir).net_lines())


def net_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every basket's net value, mean time and line count."""
    return pipeline_for(spark, data_dir).baskets().select(
        "customer_id", "invoice_no", "basket_price", "basket_ts", "n_lines"
    )


def positive_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets with a net value above zero."""
    return pipeline_for(spark, data_dir).positive_baskets()


def basket_value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive baskets per sterling range (open ranges), with shares."""
    return B.basket_histogram(pipeline_for(spark, data_dir).positive_baskets())


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of positive basket values."""
    return B.basket_quantiles(pipeline_for(spark, data_dir).positive_baskets(), QUANTILES)


def invoice_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest positive basket time, and the basket count."""
    return E.time_range(pipeline_for(spark, data_dir).positive_baskets(), "basket_ts")


def basket_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive baskets labelled train (before the cutoff) or holdout."""
    return pipeline_for(spark, data_dir).split_baskets().select("customer_id", "invoice_no", "basket_ts", "split")


def customer_basket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: training basket statistics and days since first and last basket."""
    train = pipeline_for(spark, data_dir).training_baskets()
    stats = CU.customer_stats(train)
    recency = CU.customer_recency(train)
    return stats.join(recency, "customer_id")


def one_time_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a single training basket, and their share."""
    train = pipeline_for(spark, data_dir).training_baskets()
    return CU.one_time_buyers(CU.customer_stats(train))


def net_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, baskets, customers and units per country."""
    net = pipeline_for(spark, data_dir).net_lines().where(F.col("country").isNotNull())
    return B.sales_by(net, ["country"]).select("country", "net_sales", "n_baskets", "n_customers", "units")


def product_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, cancelled and net, net revenue and customers per stock code."""
    return B.product_sales(pipeline_for(spark, data_dir).net_lines())


def monthly_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales, baskets, active customers and cancelled units per calendar month."""
    net = pipeline_for(spark, data_dir).net_lines().where(F.col("invoice_ts").isNotNull())
    month = F.to_date(F.date_trunc("month", F.col("invoice_ts"))).alias("month")
    return B.sales_by(net, [month]).select("month", "net_sales", "n_baskets", "n_customers", "n_canceled_units")


# Reference SQL (DuckDB) of the reports above; tests compare each report with it.

MATCH_CANCELLATIONS_SQL = f"""WITH {CANCELLATION_MATCHES_SQL}
SELECT * FROM matches"""

CANCELLATION_SUMMARY_SQL = f"""WITH {CANCELLATION_MATCHES_SQL},
statuses(status) AS (VALUES ('matched_single'), ('matched_multi'), ('doubtful'), ('unresolved'))
SELECT s.status, count(m.cancel_id) AS n_cancellations, CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS units
FROM statuses s LEFT JOIN matches m USING (status) GROUP BY s.status"""

RECONCILE_CANCELLATIONS_SQL = f"""WITH {NET_LINES_SQL}
SELECT * FROM net"""

RESIDUAL_RETURNS_SQL = f"""WITH {NET_LINES_SQL}
SELECT line_id, customer_id, stock_code, quantity, invoice_ts FROM net
WHERE quantity < 0 AND stock_code IS DISTINCT FROM 'D'"""

CUSTOMER_RETURN_SUMMARY_SQL = f"""WITH {CANCELLATION_MATCHES_SQL}
SELECT c.customer_id,
       count(*) FILTER (WHERE status = 'matched_single') AS n_single,
       count(*) FILTER (WHERE status = 'matched_multi') AS n_multi,
       count(*) FILTER (WHERE status = 'doubtful') AS n_doubtful,
       count(*) FILTER (WHERE status = 'unresolved') AS n_unresolved,
       CAST(sum(m.quantity) AS BIGINT) AS units_returned
FROM matches m JOIN clean c ON c.line_id = m.cancel_id GROUP BY c.customer_id"""

SPECIAL_STOCK_CODES_SQL = f"""WITH {NET_LINES_SQL}
SELECT stock_code, arg_min(description, line_id) AS description, count(*) AS n_lines
FROM net WHERE regexp_matches(stock_code, '^[A-Za-z]') GROUP BY stock_code"""

NET_BASKETS_REPORT_SQL = f"""WITH {NET_BASKETS_SQL}
SELECT * FROM baskets"""

POSITIVE_BASKETS_SQL = f"""WITH {NET_BASKETS_SQL}
SELECT * FROM positive"""

BASKET_VALUE_DISTRIBUTION_SQL = f"""WITH {NET_BASKETS_SQL},
edges(lower, upper) AS (VALUES (0, 50), (50, 100), (100, 200), (200, 500), (500, 1000), (1000, 5000), (5000, 50000)),
counts AS (
  SELECT e.lower, e.upper, count(p.basket_price) AS n_baskets
  FROM edges e LEFT JOIN positive p ON p.basket_price > e.lower AND p.basket_price < e.upper
  GROUP BY e.lower, e.upper
)
SELECT CAST(lower AS BIGINT) AS lower, CAST(upper AS BIGINT) AS upper, lower || '<.<' || upper AS label, n_baskets,
       CASE WHEN sum(n_baskets) OVER () > 0 THEN 100.0 * n_baskets / sum(n_baskets) OVER () ELSE 0.0 END AS pct
FROM counts"""

INVOICE_TIME_RANGE_SQL = f"""WITH {NET_BASKETS_SQL}
SELECT min(basket_ts) AS first_ts, max(basket_ts) AS last_ts, count(*) AS n_baskets FROM positive"""

BASKET_TIME_SPLIT_SQL = f"""WITH {NET_BASKETS_SQL}
SELECT customer_id, invoice_no, basket_ts,
       CASE WHEN basket_ts < TIMESTAMP '2011-10-01 00:00:00' THEN 'train' ELSE 'holdout' END AS split
FROM positive WHERE basket_ts IS NOT NULL"""

TRAINING_BASKETS_SQL = f"""{NET_BASKETS_SQL},
train AS (SELECT * FROM positive WHERE basket_ts < TIMESTAMP '2011-10-01 00:00:00')"""

CUSTOMER_BASKET_STATS_SQL = f"""WITH {TRAINING_BASKETS_SQL}
SELECT customer_id, count(*) AS n_baskets, min(basket_price) AS min_basket, max(basket_price) AS max_basket,
       avg(basket_price) AS mean_basket, sum(basket_price) AS total_spend,
       CAST(date_diff('day', CAST(max(basket_ts) AS DATE), (SELECT CAST(max(basket_ts) AS DATE) FROM train)) AS INTEGER)
         AS days_since_last,
       CAST(date_diff('day', CAST(min(basket_ts) AS DATE), (SELECT CAST(max(basket_ts) AS DATE) FROM train)) AS INTEGER)
         AS days_since_first
FROM train GROUP BY customer_id"""

ONE_TIME_BUYERS_SQL = f"""WITH {TRAINING_BASKETS_SQL},
per AS (SELECT customer_id, count(*) AS n FROM train GROUP BY customer_id)
SELECT count(*) FILTER (WHERE n = 1) AS n_one_time, count(*) AS n_customers,
       100.0 * count(*) FILTER (WHERE n = 1) / count(*) AS pct
FROM per"""

NET_SALES_BY_COUNTRY_SQL = f"""WITH {NET_LINES_SQL}
SELECT country, CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS net_sales, count(DISTINCT (customer_id, invoice_no)) AS n_baskets,
       count(DISTINCT customer_id) AS n_customers, CAST(sum(quantity - quantity_canceled) AS BIGINT) AS units
FROM net WHERE country IS NOT NULL GROUP BY country"""

PRODUCT_NET_SALES_SQL = f"""WITH {NET_LINES_SQL}
SELECT stock_code, CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) AS gross_units,
       CAST(sum(quantity_canceled) AS BIGINT) AS canceled_units,
       CAST(sum(quantity - quantity_canceled) AS BIGINT) AS net_units,
       CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS net_sales, count(DISTINCT customer_id) AS n_customers
FROM net GROUP BY stock_code"""

MONTHLY_NET_SALES_SQL = f"""WITH {NET_LINES_SQL}
SELECT CAST(date_trunc('month', invoice_ts) AS DATE) AS month, CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS net_sales,
       count(DISTINCT (customer_id, invoice_no)) AS n_baskets, count(DISTINCT customer_id) AS n_customers,
       CAST(sum(quantity_canceled) AS BIGINT) AS n_canceled_units
FROM net WHERE invoice_ts IS NOT NULL GROUP BY 1"""
