"""The invoice analysis as a chain of written stages.

``InvoicePipeline`` builds each stage on demand from the one before and
writes it as a Parquet table in the shared folder (see ``workspace``), so a
stage used by several reports is computed once per application and later
stages start from a short lineage:

    invoice_lines -> clean lines -> cancellation matches -> net lines -> baskets
                  \\-> keywords -> vocabulary -> product vectors -> categories
    net lines + categories -> category baskets -> customers (training period)
    customers -> z-scores -> segments -> classifiers -> holdout scoring
"""

from __future__ import annotations

import threading
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..columns import BUSINESS_COLUMNS, CLUSTER_FEATURES, LINE_COLUMNS, TIME_SPLIT_CUTOFF
from ..operators import baskets as B
from ..operators import cancellations as C
from ..operators import classify as M
from ..operators import cleaning as CL
from ..operators import customers as CU
from ..operators import keywords as K
from ..operators import products as P
from ..operators import segments as S
from ..operators.kmeans import fit_kmeans, nearest_center, relabel_by_size
from ..operators.silhouette import mean_silhouette
from ..sources import tables
from ..workspace import Workspace


@dataclass(frozen=True)
class Settings:
    """Parameters of the analysis, with the defaults of the method."""

    asof_chunk: str = "day"
    cutoff: str = TIME_SPLIT_CUTOFF
    product_k: int = 5
    product_n_init: int = 30
    product_min_silhouette: float = 0.0774
    product_max_attempts: int = 10
    segment_k: int = 11
    segment_n_init: int = 100
    seed: int = 0
    test_size: float = 0.2
    split_seed: int = 0


class InvoicePipeline:
    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings | None = None, workspace: Workspace | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.settings = settings or Settings()
        self.ws = workspace or Workspace(spark)
        self._lock = threading.RLock()

    # -- helpers -------------------------------------------------------
    def _key(self, *extra):
        return [self.data_dir, asdict(self.settings), *extra]

    def _table(self, name: str, build, *extra) -> DataFrame:
        with self._lock:
            return self.ws.table(name, self._key(*extra), build)

    def report(self, name: str) -> dict | None:
        return self.ws.report(name, self._key())

    # -- inputs --------------------------------------------------------
    def raw_lines(self) -> DataFrame:
        return tables.read_invoice_lines(self.spark, self.data_dir)

    def word_tags(self) -> DataFrame:
        return tables.read_word_tags(self.spark, self.data_dir)

    def word_stems(self) -> DataFrame:
        return tables.read_word_stems(self.spark, self.data_dir)

    # -- cleaning and reconciliation -------------------------------------
    def clean_table(self) -> DataFrame:
        """Clean lines with their raw text columns and load time (the written clean table)."""

        def build():
            firsts = CL.first_copies(CL.drop_missing(self.raw_lines()), keep=("loaded_at",))
            return CL.with_invoice_time(firsts).select("line_id", *BUSINESS_COLUMNS, "invoice_ts", "loaded_at")

        with self._lock:
            out = self._table("clean_lines", build)
            if self.report("cleaning") is None:
                self.ws.put_report("cleaning", self._key(), CL.cleaning_report(self.raw_lines(), out))
            return out

    def clean_lines(self) -> DataFrame:
        return self.clean_table().select(*LINE_COLUMNS)

    def matches(self) -> DataFrame:
        def build():
            return C.match_cancellations(self.clean_lines(), chunk=self.settings.asof_chunk)

        out = self._table("cancellation_matches", build)
        if self.report("matching") is None:
            counts = {r["status"]: r["n_cancellations"] for r in C.cancellation_summary(out).collect()}
            self.ws.put_report("matching", self._key(), counts)
        return out

    def net_lines(self) -> DataFrame:
        return self._table("net_lines", lambda: C.apply_cancellations(self.clean_lines(), self.matches()))

    def baskets(self) -> DataFrame:
        return self._table("net_baskets", lambda: B.basket_totals(self.net_lines()))

    def positive_baskets(self) -> DataFrame:
        return B.positive_baskets(self.baskets()).select("customer_id", "invoice_no", "basket_price", "basket_ts")

    def split_baskets(self) -> DataFrame:
        return B.split_by_time(self.positive_baskets(), self.settings.cutoff)

    def training_baskets(self) -> DataFrame:
        return self.split_baskets().where(F.col("split") == "train")

    # -- keywords and products -------------------------------------------
    def keywords(self) -> DataFrame:
        return self._table(
            "keywords", lambda: K.keyword_inventory(self.clean_lines(), self.word_tags(), self.word_stems())
        )

    def vocabulary(self) -> DataFrame:
        return self._table("vocabulary", lambda: K.select_vocabulary(self.keywords()))

    def products(self) -> DataFrame:
        return self._table("products", lambda: P.distinct_products(self.clean_lines()))

    def keyword_flags(self) -> DataFrame:
        return self._table("keyword_flags", lambda: P.keyword_flags(self.products(), self.vocabulary()))

    def mean_prices(self) -> DataFrame:
        return self._table("mean_prices", lambda: P.mean_price(self.net_lines()))

    def price_bands(self) -> DataFrame:
        return self._table("price_bands", lambda: P.price_bands(self.products(), self.mean_prices()))

    def product_vectors(self) -> DataFrame:
        def build():
            n_keywords = self.vocabulary().count()
            return P.product_vectors(self.products(), self.keyword_flags(), self.price_bands(), n_keywords)

        return self._table("product_vectors", build)

    def categories(self) -> DataFrame:
        """Product categories by k-means, refitted until the silhouette threshold is reached."""

        def build():
            s = self.settings
            vectors = self.product_vectors()
            n_distinct = vectors.select("features").distinct().count()
            k = max(1, min(s.product_k, n_distinct))
            best = None
            attempts = 0
            for attempt in range(s.product_max_attempts):
                attempts += 1
                fit = fit_kmeans(vectors, k, n_init=s.product_n_init, seed=s.seed + 1000 * attempt)
                assigned = vectors.withColumn("cluster", nearest_center("features", fit.centers))
                sil = mean_silhouette(assigned, "features", "cluster") if k > 1 else 0.0
                if best is None or sil > best[0]:
                    best = (sil, fit)
                if sil >= s.product_min_silhouette:
                    break
            sil, fit = best
            self.ws.put_report(
                "categories",
                self._key(),
                {
                    "silhouette": sil,
                    "inertia": fit.inertia,
                    "attempts": attempts,
                    "reached": sil >= s.product_min_silhouette,
                    "k": k,
                },
            )
            assigned = vectors.withColumn("_cluster", nearest_center("features", fit.centers))
            return relabel_by_size(assigned, "_cluster", "description", "category").select("description", "category")

        return self._table("categories", build)

    # -- customers -------------------------------------------------------
    def category_baskets(self) -> DataFrame:
        def build():
            spend = CU.category_spend(CU.attach_categories(self.net_lines(), self.categories()))
            return CU.category_baskets(spend)

        return self._table("category_baskets", build)

    def customers(self) -> DataFrame:
        """Customer features over the training baskets (basket time before the cutoff)."""
        cut = F.lit(self.settings.cutoff).cast("timestamp_ntz")
        train = self.category_baskets().where(F.col("basket_ts") < cut)
        return self._table("customers", lambda: CU.customer_table(train))

    def holdout_baskets(self) -> DataFrame:
        cut = F.lit(self.settings.cutoff).cast("timestamp_ntz")
        return self._table("holdout_baskets", lambda: self.category_baskets().where(F.col("basket_ts") >= cut))

    def zscores(self) -> DataFrame:
        def build():
            z, _, _ = S.standardize(self.customers(), CLUSTER_FEATURES)
            return z.select("customer_id", *[f"z_{c}" for c in CLUSTER_FEATURES])

        return self._table("customer_zscores", build)

    def segments(self) -> DataFrame:
        def build():
            s = self.settings
            assigned, fit = S.segment_customers(self.zscores(), k=s.segment_k, n_init=s.segment_n_init, seed=s.seed)
            self.ws.put_report("segments", self._key(), {"inertia": fit.inertia, "k": int(fit.centers.shape[0])})
            return assigned.select("customer_id", "segment")

        return self._table("segments", build)

    def segment_report(self) -> dict:
        """Inertia, number and exact silhouette of the segments.

        The silhouette compares all pairs of customers, so it is worked out
        only here and not for every report that needs the segments.
        """
        with self._lock:
            segments, report = self.segments(), self.report("segments")
            if "silhouette" not in report:
                features = S.feature_array([f"z_{c}" for c in CLUSTER_FEATURES]).alias("features")
                assigned = self.zscores().join(segments, "customer_id").select("segment", features)
                report["silhouette"] = mean_silhouette(assigned, "features", "segment")
                self.ws.put_report("segments", self._key(), report)
            return report

    # -- classifiers -----------------------------------------------------
    def classifier_data(self) -> DataFrame:
        def build():
            data = M.classifier_data(self.customers(), self.segments())
            return M.split_train_test(data, test_size=self.settings.test_size, seed=self.settings.split_seed)

        return self._table("classifier_data", build)

    def model_path(self, name: str) -> str:
        """Folder of the named classifier, fitted on the training split and saved once."""

        def save(path):
            train = self.classifier_data().where(F.col("split") == "train")
            M.make_model(name).fit(train).save(path, self.spark)

        return self.ws.saved("model-" + name, self._key(), save)

    def fitted_model(self, name: str):
        return M.load_model(name, self.model_path(name), self.spark)

    def predictions(self, name: str) -> DataFrame:
        def build():
            model = self.fitted_model(name)
            return model.transform(self.classifier_data()).select("customer_id", "split", "label", "prediction")

        return self._table("predictions-" + name, build)

    def scores(self) -> DataFrame:
        """Train and test accuracy of every classifier on the shared split."""

        def build():
            rows = []
            for name in M.MODEL_NAMES:
                acc = {r["split"]: r["accuracy"] for r in M.accuracy_by_split(self.predictions(name)).collect()}
                rows.append((name, acc.get("train"), acc.get("test")))
            return self.spark.createDataFrame(rows, "model string, train_accuracy double, test_accuracy double")

        return self._table("classifier_scores", build)


_PIPELINES: dict = {}
_PIPELINES_LOCK = threading.Lock()


def pipeline_for(spark: SparkSession, data_dir: str, settings: Settings | None = None) -> InvoicePipeline:
    """The pipeline of this application for a data folder (stages are shared between reports)."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), settings or Settings())
    with _PIPELINES_LOCK:
        p = _PIPELINES.get(key)
        if p is None:
            p = InvoicePipeline(spark, data_dir, settings)
            _PIPELINES[key] = p
        return p


# Reference SQL (DuckDB dialect) of the shared stages, over views named
# after the tables.  The reports' own reference SQL builds on these; tests
# compare each report with its SQL.

# Invoice time of a line: M/d/yyyy H:mm or yyyy-MM-dd HH:mm:ss, else null.
INVOICE_TIME_SQL = r"""CASE
  WHEN regexp_full_match(invoice_date, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
   AND regexp_extract(invoice_date, '/(\d{4}) ', 1) <> '0000'
    THEN try_strptime(invoice_date, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match(invoice_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
   AND left(invoice_date, 4) <> '0000'
    THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
END"""

# Clean lines: known customers, first copy of repeated lines, parsed time.
CLEAN_LINES_SQL = f"""clean_raw AS (
  SELECT min(line_id) AS line_id, invoice_no, stock_code, description, quantity,
         invoice_date, unit_price, customer_id, country
  FROM invoice_lines
  WHERE customer_id IS NOT NULL
  GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity,
         {INVOICE_TIME_SQL} AS invoice_ts, unit_price, customer_id, country
  FROM clean_raw
)"""

# Cancellation matches, by direct pairing of each cancellation with its candidates.
CANCELLATION_MATCHES_SQL = f"""{CLEAN_LINES_SQL},
pairs AS (
  SELECT c.line_id AS cancel_id, -c.quantity AS quantity,
         count(p.line_id) AS n_cand,
         max(p.line_id) AS any_id,
         max(CASE WHEN p.quantity >= -c.quantity THEN p.line_id END) AS cover_id
  FROM clean c
  LEFT JOIN clean p
    ON p.customer_id = c.customer_id AND p.stock_code = c.stock_code
   AND p.quantity > 0 AND p.invoice_ts < c.invoice_ts
  WHERE c.quantity <= 0 AND c.description IS DISTINCT FROM 'Discount'
  GROUP BY c.line_id, c.quantity
),
matches AS (
  SELECT cancel_id,
         CASE WHEN n_cand = 1 THEN any_id WHEN n_cand > 1 THEN cover_id END AS purchase_id,
         quantity,
         CASE WHEN n_cand = 0 THEN 'doubtful'
              WHEN n_cand = 1 THEN 'matched_single'
              WHEN cover_id IS NOT NULL THEN 'matched_multi'
              ELSE 'unresolved' END AS status
  FROM pairs
)"""

# Net lines: cancelled units marked on purchases, resolved cancellations deleted.
NET_LINES_SQL = f"""{CANCELLATION_MATCHES_SQL},
canceled AS (
  SELECT purchase_id, arg_max(quantity, cancel_id) AS quantity_canceled
  FROM matches WHERE status IN ('matched_single', 'matched_multi')
  GROUP BY purchase_id
),
net AS (
  SELECT l.*, coalesce(k.quantity_canceled, 0) AS quantity_canceled,
         l.unit_price * (l.quantity - coalesce(k.quantity_canceled, 0)) AS total_price
  FROM clean l
  LEFT JOIN canceled k ON k.purchase_id = l.line_id
  WHERE l.line_id NOT IN (
    SELECT cancel_id FROM matches WHERE status IN ('matched_single', 'matched_multi', 'doubtful'))
)"""

# Baskets of the net lines: total value, mean time (truncated to the microsecond), line count.
NET_BASKETS_SQL = f"""{NET_LINES_SQL},
baskets AS (
  SELECT customer_id, invoice_no, CAST(sum(CAST(total_price AS DECIMAL(38,6))) AS DOUBLE) AS basket_price,
         make_timestamp(CAST(sum(epoch_us(invoice_ts)) // count(invoice_ts) AS BIGINT)) AS basket_ts,
         count(*) AS n_lines
  FROM net GROUP BY customer_id, invoice_no
),
positive AS (
  SELECT customer_id, invoice_no, basket_price, basket_ts FROM baskets WHERE basket_price > 0
)"""

# Keyword stages: line-weighted tokens of the clean descriptions, nouns, stems.
KEYWORDS_SQL = rf"""{CLEAN_LINES_SQL},
weights AS (
  SELECT description, count(*) AS n_lines FROM clean WHERE description IS NOT NULL GROUP BY description
),
occurrences AS (
  SELECT description, n_lines, unnest(list_filter(
           regexp_extract_all(lower(description), '[\p{{L}}\p{{Nd}}+/]+'),
           lambda t: regexp_matches(t, '\p{{L}}'))) AS token
  FROM weights
),
tokens AS (
  SELECT token, sum(n_lines) AS n_occurrences, count(DISTINCT description) AS n_descriptions
  FROM occurrences GROUP BY token
),
nouns AS (
  SELECT t.token, w.tag, t.n_occurrences
  FROM tokens t LEFT JOIN word_tags w ON w.word = t.token
  WHERE w.tag IS NULL OR starts_with(w.tag, 'NN')
),
stemmed AS (
  SELECT n.*, coalesce(s.stem, n.token) AS stem FROM nouns n LEFT JOIN word_stems s ON s.word = n.token
),
inventory AS (
  SELECT stem, list_sort(list(token)) AS forms, CAST(sum(n_occurrences) AS BIGINT) AS n
  FROM stemmed GROUP BY stem
),
keywords AS (
  SELECT i.stem,
         (SELECT min(f) FROM unnest(i.forms) AS u(f)
          WHERE length(f) = (SELECT min(length(g)) FROM unnest(i.forms) AS v(g))) AS keyword,
         i.forms, i.n
  FROM inventory i
),
vocabulary AS (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, keyword) - 1 AS INTEGER) AS feature_index, keyword, n
  FROM keywords
  WHERE n >= 13 AND length(keyword) >= 3 AND NOT contains(keyword, '+') AND NOT contains(keyword, '/')
    AND keyword NOT IN ('pink', 'blue', 'tag', 'green', 'orange')
)"""
