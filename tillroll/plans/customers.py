"""Reports on category spend, customer features and customer segments."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import CATEGORY_COLUMNS, CLUSTER_FEATURES
from ..operators import customers as CU
from ..operators import segments as S
from ..operators.kmeans import fit_kmeans_sweep, nearest_center
from ..operators.linalg import fit_pca, project, variance_table
from ..operators.preferences import product_preferences
from ..operators.ranking import with_position
from ..operators.silhouette import squared_silhouettes
from .pipeline import NET_BASKETS_SQL, pipeline_for

Z_COLUMNS = tuple(f"z_{c}" for c in CLUSTER_FEATURES)


def category_spend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each net line's category and its value split into per-category spend clipped at 0."""
    p = pipeline_for(spark, data_dir)
    spend = CU.category_spend(CU.attach_categories(p.net_lines(), p.categories()))
    return spend.select("line_id", "category", *CATEGORY_COLUMNS)


def category_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive baskets with total, mean time and spend per category."""
    return pipeline_for(spark, data_dir).category_baskets()


def customer_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's percentage of training spend per category."""
    p = pipeline_for(spark, data_dir)
    cut = F.lit(p.settings.cutoff).cast("timestamp_ntz")
    return CU.category_shares(p.category_baskets().where(F.col("basket_ts") < cut))


def build_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer features over the training baskets."""
    p = pipeline_for(spark, data_dir)
    p.holdout_baskets()
    return p.customers()


def standardize_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the nine clustering features."""
    return pipeline_for(spark, data_dir).zscores()


def _z_vectors(p) -> DataFrame:
    return p.zscores().select("customer_id", F.array(*[F.col(c) for c in Z_COLUMNS]).alias("features"))


def customer_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio of the principal components of the z-scores."""
    return variance_table(spark, fit_pca(_z_vectors(pipeline_for(spark, data_dir))))


def customer_component_pairs(spark: SparkSession, data_dir: str, n_components: int = 6, max_pairs: int = 12) -> DataFrame:
    """Customer scores on pairs of the first six components, with segment (scatter-grid data)."""
    p = pipeline_for(spark, data_dir)
    vectors = _z_vectors(p)
    scores = project(vectors, fit_pca(vectors), n_components).join(p.segments(), "customer_id")
    pairs = list(combinations(range(1, n_components + 1), 2))[:max_pairs]
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("i"),
                F.lit(j).alias("j"),
                F.col("scores")[i - 1].alias("x"),
                F.col("scores")[j - 1].alias("y"),
            )
            for i, j in pairs
        ]
    )
    return scores.select("customer_id", "segment", F.inline(cells)).select(
        "customer_id", "i", "j", "x", "y", F.col("segment").cast("int").alias("segment")
    )


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment of every customer by k-means on the z-scores; the report ``segments`` tells how well they separate."""
    p = pipeline_for(spark, data_dir)
    p.segment_report()
    return p.segments()


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per segment."""
    return pipeline_for(spark, data_dir).segments().groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and mean features of each segment, ranked by mean total spend."""
    p = pipeline_for(spark, data_dir)
    return S.segment_profiles(p.customers(), p.segments())


def order_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments dominated by one category first, then the rest by spend."""
    return S.order_segments(segment_profiles(spark, data_dir))


def segment_product_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that each segment's customers buy more often than customers in general."""
    p = pipeline_for(spark, data_dir)
    training = p.net_lines().join(p.training_baskets().select("customer_id", "invoice_no"), ["customer_id", "invoice_no"], "left_semi")
    return product_preferences(training, p.segments())


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the customer segments separate: exact mean Euclidean silhouette on the z-scores.

    One row: number of segments and customers, k-means inertia and the mean
    silhouette over all customers.
    """
    p = pipeline_for(spark, data_dir)
    segments, fit = p.segments(), p.segment_report()
    return segments.agg(
        F.countDistinct("segment").cast("int").alias("n_segments"), F.count(F.lit(1)).alias("n_customers")
    ).select(
        "n_segments",
        "n_customers",
        F.lit(fit["inertia"]).cast("double").alias("inertia"),
        F.lit(fit["silhouette"]).cast("double").alias("silhouette"),
        F.lit("euclidean").alias("metric"),
    )


def segment_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette (squared Euclidean) of each customer within its segment and its rank there (silhouette plot data).

    Ranks run from the worst-placed customer of a segment (lowest silhouette,
    ties by customer id) upwards, so each segment's values form one bar of
    the plot.
    """
    p = pipeline_for(spark, data_dir)
    assigned = _z_vectors(p).join(p.segments(), "customer_id")
    values = assigned.withColumn("silhouette", squared_silhouettes(assigned, "features", ["segment"])[0])
    values = values.select("customer_id", F.col("segment").cast("int").alias("segment"), "silhouette")
    return with_position(values, "segment", "silhouette", "customer_id").withColumn("position", F.col("position").cast("int"))


def segment_k_sweep(spark: SparkSession, data_dir: str, ks=range(3, 16), n_init: int = 30) -> DataFrame:
    """Inertia and squared Euclidean silhouette of k-means on the z-scores for each number of segments.

    This is the evidence for the number of segments: the count with the best
    silhouette.  All restarts of all k advance in the same passes over the
    distinct customer vectors.  A k above the number of distinct vectors has
    no clustering and gets no row.
    """
    p = pipeline_for(spark, data_dir)

    def build():
        vectors = _z_vectors(p).cache()
        n = vectors.count()
        n_distinct = vectors.select("features").distinct().count()
        usable = [int(k) for k in ks if 1 < int(k) <= n_distinct]
        rows = []
        if usable:
            fits = fit_kmeans_sweep(vectors, usable, n_init=n_init, seed=p.settings.seed)
            labels = [nearest_center("features", fits[k].centers).alias(f"c{k}") for k in usable]
            labelled = vectors.select("features", *labels)
            scored = labelled.select(squared_silhouettes(labelled, "features", [f"c{k}" for k in usable]).alias("s"))
            sils = scored.agg(*[F.avg(F.col("s")[i]) for i in range(len(usable))]).first()
            for k, sil in zip(usable, sils):
                rows.append((k, fits[k].inertia, sil, int(n)))
        vectors.unpersist()
        return spark.createDataFrame(rows, "k int, inertia double, silhouette double, n_customers bigint")

    return p._table("segment_k_sweep", build, list(ks), n_init).orderBy("k")


# Reference SQL (DuckDB), given the table ``categories`` of categorize_products.
_SPEND_SQL = f"""{NET_BASKETS_SQL},
spend AS (
  SELECT n.line_id, n.customer_id, n.invoice_no, c.category,
         {", ".join(f"CASE WHEN c.category = {i} THEN greatest(n.total_price, 0) ELSE 0 END AS categ_{i}" for i in range(5))}
  FROM net n LEFT JOIN categories c ON c.description = n.description
),
category_baskets AS (
  SELECT p.*, {", ".join(f"sum(s.categ_{i}) AS categ_{i}" for i in range(5))}
  FROM positive p JOIN spend s USING (customer_id, invoice_no) GROUP BY ALL
)"""

CATEGORY_SPEND_LINES_SQL = f"WITH {_SPEND_SQL} SELECT line_id, category, COLUMNS('categ_.*') FROM spend"

CATEGORY_BASKETS_SQL = f"WITH {_SPEND_SQL} SELECT * FROM category_baskets"

CUSTOMER_CATEGORY_SHARES_SQL = f"""WITH {_SPEND_SQL}
SELECT customer_id, {", ".join(f"100 * sum(categ_{i}) / sum(basket_price) AS categ_{i}" for i in range(5))}
FROM category_baskets WHERE basket_ts < TIMESTAMP '2011-10-01' GROUP BY customer_id"""

# Given the tables ``customers`` of build_customer_table and ``segments`` of segment_customers.
SEGMENT_PROFILES_SQL = """SELECT segment, count(*) AS size, avg(COLUMNS(c.* EXCLUDE (customer_id))),
       CAST(row_number() OVER (ORDER BY avg(c.total_spend), segment) AS INTEGER) AS spend_rank
FROM customers c JOIN segments s ON s.customer_id = c.customer_id GROUP BY segment"""

SEGMENT_PRODUCT_PREFERENCES_SQL = f"""WITH {NET_BASKETS_SQL},
bought AS (
  SELECT DISTINCT s.segment, n.customer_id, n.stock_code
  FROM net n JOIN positive b USING (customer_id, invoice_no) JOIN segments s USING (customer_id)
  WHERE b.basket_ts < TIMESTAMP '2011-10-01' AND n.quantity > n.quantity_canceled AND NOT regexp_matches(n.stock_code, '^[A-Za-z]')
),
sizes AS (SELECT segment, count(*) AS n_segment FROM segments GROUP BY segment),
totals AS (SELECT stock_code, count(*) / (SELECT count(*) FROM segments) AS share FROM bought GROUP BY stock_code)
SELECT segment, stock_code, count(*) AS n_buyers, count(*) / any_value(n_segment) AS segment_share,
       count(*) / any_value(n_segment) / any_value(share) AS lift
FROM bought JOIN sizes USING (segment) JOIN totals USING (stock_code) GROUP BY segment, stock_code"""
