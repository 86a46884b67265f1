"""Reports on description keywords, product features and product categories."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..columns import CATEGORY_KEYWORD_STOP_WORDS
from ..operators import keywords as K
from ..operators import names
from ..operators import products as P
from ..operators.kmeans import fit_kmeans_sweep, nearest_center
from ..operators.linalg import fit_pca, project, variance_table
from ..operators.ranking import with_position
from ..operators.silhouette import mean_silhouettes, sampled_silhouette, silhouette_values
from .pipeline import CLEAN_LINES_SQL, KEYWORDS_SQL, NET_LINES_SQL, pipeline_for


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-weighted token occurrences of the clean-line descriptions."""
    return K.corpus_tokens(pipeline_for(spark, data_dir).clean_lines())


def noun_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts restricted to nouns by the part-of-speech lexicon."""
    p = pipeline_for(spark, data_dir)
    return K.keep_nouns(K.corpus_tokens(p.clean_lines()), p.word_tags()).select("token", "tag", "n_occurrences")


def stem_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Noun tokens grouped by stem: sorted forms and total occurrences."""
    p = pipeline_for(spark, data_dir)
    nouns = K.keep_nouns(K.corpus_tokens(p.clean_lines()), p.word_tags())
    return K.stem_groups(nouns, p.word_stems())


def keyword_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword dictionary: stem, shortest form, forms and occurrences."""
    return pipeline_for(spark, data_dir).keywords()


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 125 most frequent keywords."""
    return K.top_keywords(pipeline_for(spark, data_dir).keywords(), 125)


def product_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keywords kept as product features, indexed by frequency."""
    return pipeline_for(spark, data_dir).vocabulary()


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct descriptions of the clean lines with their line counts."""
    return pipeline_for(spark, data_dir).products()


def product_keyword_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(description, keyword) pairs where the upper-cased keyword occurs in the description."""
    return pipeline_for(spark, data_dir).keyword_flags()


def product_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unit price of each description over its net lines."""
    return pipeline_for(spark, data_dir).mean_prices().select("description", "mean_price", "n_lines")


def product_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of each distinct product."""
    return pipeline_for(spark, data_dir).price_bands()


def price_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per price band, empty bands included."""
    return P.band_counts(pipeline_for(spark, data_dir).price_bands())


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary keyword-and-band vector of each distinct product."""
    return pipeline_for(spark, data_dir).product_vectors()


def product_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explained-variance ratio of every principal component of the product vectors."""
    return variance_table(spark, fit_pca(pipeline_for(spark, data_dir).product_vectors()))


def product_pca_scores(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Centred scores on the first 50 components, beside the product category."""
    p = pipeline_for(spark, data_dir)
    vectors = p.product_vectors()
    scores = project(vectors, fit_pca(vectors), k)
    return scores.join(p.categories(), "description").select("description", "category", "scores")


def product_kmeans_sweep(spark: SparkSession, data_dir: str, ks=range(3, 10), n_init: int = 30) -> DataFrame:
    """Inertia and Euclidean silhouette of k-means on the product vectors for each k."""
    p = pipeline_for(spark, data_dir)

    def build():
        vectors = p.product_vectors().cache()
        n = vectors.count()
        rows = []
        fits = fit_kmeans_sweep(vectors, ks, n_init=n_init, seed=p.settings.seed)
        labels = [nearest_center("features", fits[int(k)].centers).alias(f"c{int(k)}") for k in ks]
        sils = mean_silhouettes(vectors.select("features", *labels), "features", [f"c{int(k)}" for k in ks])
        for k, sil in zip(ks, sils):
            rows.append((int(k), fits[int(k)].inertia, sil, int(n)))
        vectors.unpersist()
        return spark.createDataFrame(rows, "k int, inertia double, silhouette double, n_products bigint")

    return p._table("product_kmeans_sweep", build, list(ks), n_init).orderBy("k")


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product category (0..4, by size) of each distinct description."""
    return pipeline_for(spark, data_dir).categories()


def product_silhouette_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of each product in its category and its rank within the category."""
    p = pipeline_for(spark, data_dir)
    assigned = p.product_vectors().join(p.categories(), "description")
    vals = silhouette_values(assigned, "features", "category")
    ranked = with_position(vals.select("description", "category", "silhouette"), "category", "silhouette", "description")
    return ranked.withColumn("position", F.col("position").cast("int"))


def unify_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for each product, however its descriptions are written, and names that look alike."""
    return names.unify_names(pipeline_for(spark, data_dir).clean_lines())


def product_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct products per category."""
    return pipeline_for(spark, data_dir).categories().groupBy("category").agg(F.count(F.lit(1)).alias("n_products"))


def category_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and vocabulary keyword: products of the category containing it, zeros included."""
    p = pipeline_for(spark, data_dir)
    k = p.settings.product_k
    keywords = p.vocabulary().where(~F.col("keyword").isin(*CATEGORY_KEYWORD_STOP_WORDS)).select("keyword")
    cells = keywords.select(F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("category"), "keyword")
    counts = (
        p.keyword_flags()
        .join(p.categories(), "description")
        .groupBy("category", "keyword")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return cells.join(counts, ["category", "keyword"], "left").select(
        F.col("category").cast("int").alias("category"), "keyword", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_products")
    )


def category_top_keywords(spark: SparkSession, data_dir: str, n: int = 150) -> DataFrame:
    """The 150 most common keywords of each category (word-cloud data)."""
    counts = category_keyword_counts(spark, data_dir)
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc("n_products"), F.asc("keyword")))
    return (
        counts.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= n)
        .select("category", "rank", "keyword", "n_products")
    )


def sampled_product_silhouette(spark: SparkSession, data_dir: str, sample_size: int = 10000, seed: int = 0) -> DataFrame:
    """Mean Euclidean silhouette of the categories on a seeded sample of products."""
    p = pipeline_for(spark, data_dir)
    assigned = p.product_vectors().join(p.categories(), "description")
    return sampled_silhouette(assigned, "description", "features", "category", sample_size, seed)


# Reference SQL (DuckDB) of the reports above; tests compare each report with it.

CORPUS_TOKENS_SQL = f"""WITH {KEYWORDS_SQL}
SELECT token, CAST(n_occurrences AS BIGINT) AS n_occurrences, n_descriptions FROM tokens"""

NOUN_TOKENS_SQL = f"""WITH {KEYWORDS_SQL}
SELECT token, tag, CAST(n_occurrences AS BIGINT) AS n_occurrences FROM nouns"""

STEM_GROUPS_SQL = f"""WITH {KEYWORDS_SQL}
SELECT stem, forms, n FROM inventory"""

KEYWORD_INVENTORY_SQL = f"""WITH {KEYWORDS_SQL}
SELECT stem, keyword, forms, n FROM keywords"""

TOP_KEYWORDS_SQL = f"""WITH {KEYWORDS_SQL}
SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword, stem) AS INTEGER) AS rank, keyword, n
FROM keywords ORDER BY n DESC, keyword, stem LIMIT 125"""

PRODUCT_VOCABULARY_SQL = f"""WITH {KEYWORDS_SQL}
SELECT * FROM vocabulary"""

DISTINCT_PRODUCTS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT description, count(*) AS n_lines FROM clean WHERE description IS NOT NULL GROUP BY description"""

PRODUCT_KEYWORD_FLAGS_SQL = f"""WITH {KEYWORDS_SQL},
products AS (SELECT DISTINCT description FROM clean WHERE description IS NOT NULL)
SELECT p.description, v.keyword, v.feature_index
FROM products p JOIN vocabulary v ON contains(p.description, upper(v.keyword))"""

PRODUCT_MEAN_PRICE_SQL = f"""WITH {NET_LINES_SQL}
SELECT description, CAST(sum(CAST(unit_price AS DECIMAL(38,6))) / count(*) AS DOUBLE) AS mean_price,
       count(*) AS n_lines
FROM net WHERE description IS NOT NULL GROUP BY description"""

PRICE_BANDS_SQL = f"""{NET_LINES_SQL},
products AS (SELECT DISTINCT description FROM clean WHERE description IS NOT NULL),
prices AS (
  SELECT description, sum(CAST(unit_price AS DECIMAL(38,6))) AS total, count(*) AS n FROM net GROUP BY description
),
bands AS (
  SELECT p.description, CAST(m.total / m.n AS DOUBLE) AS mean_price,
         CASE WHEN m.total IS NULL OR m.total <= 0 THEN NULL
              WHEN m.total <= 1 * m.n THEN 0 WHEN m.total <= 2 * m.n THEN 1 WHEN m.total <= 3 * m.n THEN 2
              WHEN m.total <= 5 * m.n THEN 3 WHEN m.total <= 10 * m.n THEN 4 ELSE 5 END AS band
  FROM products p LEFT JOIN prices m USING (description)
),
labels(band, label) AS (VALUES (0, '0<.<1'), (1, '1<.<2'), (2, '2<.<3'), (3, '3<.<5'), (4, '5<.<10'), (5, '.>10'))"""

PRODUCT_PRICE_BANDS_SQL = f"""WITH {PRICE_BANDS_SQL}
SELECT b.description, b.mean_price, CAST(b.band AS INTEGER) AS band, l.label
FROM bands b LEFT JOIN labels l USING (band)"""

PRICE_BAND_COUNTS_SQL = f"""WITH {PRICE_BANDS_SQL}
SELECT CAST(l.band AS INTEGER) AS band, l.label, count(b.description) AS n_products
FROM labels l LEFT JOIN bands b USING (band) GROUP BY l.band, l.label"""

# DuckDB's levenshtein counts bytes, so the letters outside ASCII become one byte each.
UNIFY_PRODUCT_NAMES_SQL = f"""WITH RECURSIVE {CLEAN_LINES_SQL},
described AS (
  SELECT description, stock_code, trim(regexp_replace(upper(description), '[\\s\\p{{Z}}\\x0B\\x85]+', ' ', 'g')) AS form FROM clean
),
forms AS (
  SELECT form, translate(form, '\u00c9\u00a3', '~^') AS bytes, list(DISTINCT stock_code) AS codes, count(*) AS n
  FROM described WHERE form <> '' GROUP BY form
),
pairs AS (
  SELECT a.form AS a, b.form AS b, list_has_any(a.codes, b.codes) AS same
  FROM forms a JOIN forms b ON a.form <> b.form AND abs(length(a.form) - length(b.form)) <= 2 AND levenshtein(a.bytes, b.bytes) <= 2
),
reached AS (
  SELECT form, form AS other FROM forms
  UNION
  SELECT r.form, p.b FROM reached r JOIN pairs p ON p.a = r.other AND p.same
),
named AS (
  SELECT r.form, r.other AS product_name FROM reached r JOIN forms f ON f.form = r.other
  QUALIFY row_number() OVER (PARTITION BY r.form ORDER BY f.n DESC, r.other) = 1
),
alike AS (
  SELECT a AS product_name, list_sort(list(b)) AS look_alikes
  FROM pairs WHERE a IN (SELECT product_name FROM named) AND b IN (SELECT product_name FROM named) GROUP BY a
)
SELECT DISTINCT d.description, n.product_name, coalesce(l.look_alikes, []) AS look_alikes
FROM described d JOIN named n ON n.form = d.form LEFT JOIN alike l ON l.product_name = n.product_name"""

# Given the table ``categories`` of categorize_products.
PRODUCT_CATEGORY_SIZES_SQL = "SELECT category, count(*) AS n_products FROM categories GROUP BY category"

CATEGORY_KEYWORD_COUNTS_SQL = f"""WITH {KEYWORDS_SQL}
SELECT k.category, v.keyword, count(c.description) AS n_products
FROM (SELECT CAST(unnest(range(5)) AS INTEGER) AS category) k
CROSS JOIN (SELECT keyword FROM vocabulary WHERE keyword NOT IN ('art', 'set', 'heart', 'pink', 'blue', 'tag')) v
LEFT JOIN categories c ON c.category = k.category AND contains(c.description, upper(v.keyword))
GROUP BY k.category, v.keyword"""

CATEGORY_TOP_KEYWORDS_SQL = f"""SELECT category, CAST(rank AS INTEGER) AS rank, keyword, n_products FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY n_products DESC, keyword) AS rank FROM ({CATEGORY_KEYWORD_COUNTS_SQL})
) WHERE rank <= 150"""
