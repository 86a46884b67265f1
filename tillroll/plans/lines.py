"""Reports on raw and clean invoice lines: shape, nulls, copies, countries, invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audit
from ..operators import cancellations as C
from ..operators import cleaning as CL
from ..operators import explore as E
from ..operators import profiling as PR
from .pipeline import CLEAN_LINES_SQL, INVOICE_TIME_SQL, pipeline_for


def audit_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether invoice numbers, products and customers keep their formats and belong together one to one."""
    return audit.audit_lines(pipeline_for(spark, data_dir).raw_lines())


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the raw invoice lines and of the clean lines."""
    p = pipeline_for(spark, data_dir)
    raw = p.raw_lines()
    clean = p.clean_table().select(*raw.columns)
    return PR.table_shape(raw, "raw").unionByName(PR.table_shape(clean, "clean"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, null count and null % of each column, before and after cleaning."""
    p = pipeline_for(spark, data_dir)
    raw = p.raw_lines()
    clean = p.clean_table().select(*raw.columns)
    return PR.profile_columns(raw, "raw").unionByName(PR.profile_columns(clean, "clean"))


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five clean lines in file order, with their raw columns."""
    p = pipeline_for(spark, data_dir)
    cols = p.raw_lines().columns
    return PR.preview(p.clean_table().select(*cols), ("line_id",), 5)


def drop_missing_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a customer id (line_id, customer_id); repeated lines all stay."""
    p = pipeline_for(spark, data_dir)
    return CL.drop_missing(p.raw_lines()).select("line_id", "customer_id")


def count_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies among lines with a customer id."""
    p = pipeline_for(spark, data_dir)
    return CL.count_duplicates(CL.drop_missing(p.raw_lines()))


def drop_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """First copy (lowest line_id) of each set of repeated lines, anonymous lines included."""
    p = pipeline_for(spark, data_dir)
    return CL.drop_duplicate_lines(p.raw_lines())


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table: known customers, no repeated lines, parsed times."""
    return pipeline_for(spark, data_dir).clean_lines()


def parse_invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed invoice time of every raw line and whether it parsed."""
    return CL.parse_dates(pipeline_for(spark, data_dir).raw_lines())


def country_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines per country, ranked."""
    return E.value_counts(pipeline_for(spark, data_dir).clean_lines(), "country")


def country_line_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's percentage of clean lines."""
    return E.value_shares(pipeline_for(spark, data_dir).clean_lines(), "country")


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct products, invoices, customers and countries of the clean lines."""
    return E.entity_counts(pipeline_for(spark, data_dir).clean_lines())


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ distinct counts of the clean lines (1% relative standard deviation)."""
    return E.entity_counts(pipeline_for(spark, data_dir).clean_lines(), approximate=True, rsd=0.01)


def lines_per_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with a valid time per customer and invoice."""
    return E.lines_per_invoice(pipeline_for(spark, data_dir).clean_lines())


def cancelled_invoice_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer invoice flagged 1 when its number contains 'C'."""
    return C.flag_cancelled(pipeline_for(spark, data_dir).clean_lines())


def cancellation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled invoices and their percentage at customer-by-invoice grain."""
    return C.cancellation_rate(C.flag_cancelled(pipeline_for(spark, data_dir).clean_lines()))


def unmirrored_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative lines without an opposite line of the same customer and description, with and without discounts."""
    lines = pipeline_for(spark, data_dir).clean_lines()
    return C.unmirrored_returns(lines, include_discount=True).unionByName(
        C.unmirrored_returns(lines, include_discount=False)
    )


# Reference SQL (DuckDB) of the reports above; tests compare each report with it.

_RAW_COLUMNS = ("line_id", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country", "loaded_at")
_RAW_TYPES = ("bigint", "string", "string", "string", "bigint", "string", "double", "string", "string", "timestamp")

TABLE_SHAPE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT 'raw' AS stage, count(*) AS n_rows, 10 AS n_columns FROM invoice_lines
UNION ALL
SELECT 'clean', count(*), 10 FROM clean"""

PROFILE_COLUMNS_SQL = f"""WITH {CLEAN_LINES_SQL},
clean_full AS (SELECT i.* FROM invoice_lines i JOIN clean_raw c USING (line_id)),
stages AS (
  SELECT 'raw' AS stage, * FROM invoice_lines
  UNION ALL SELECT 'clean', * FROM clean_full
)
""" + "\nUNION ALL\n".join(
    f"SELECT stage, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS n_null, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) / count(*) AS pct_null "
    f"FROM stages GROUP BY stage"
    for c, t in zip(_RAW_COLUMNS, _RAW_TYPES)
)

PREVIEW_LINES_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT i.* FROM invoice_lines i JOIN clean_raw c USING (line_id) ORDER BY line_id LIMIT 5"""

DROP_MISSING_CUSTOMERS_SQL = """SELECT line_id, customer_id FROM invoice_lines WHERE customer_id IS NOT NULL"""

COUNT_DUPLICATE_LINES_SQL = """SELECT count(*) AS n_rows, count(*) - (
  SELECT count(*) FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date,
                                        unit_price, customer_id, country
                        FROM invoice_lines WHERE customer_id IS NOT NULL)) AS n_duplicates
FROM invoice_lines WHERE customer_id IS NOT NULL"""

DROP_DUPLICATE_LINES_SQL = """SELECT min(line_id) AS line_id, count(*) AS n_copies
FROM invoice_lines
GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"""

CLEAN_INVOICE_LINES_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT * FROM clean"""

PARSE_INVOICE_DATES_SQL = f"""SELECT line_id, {INVOICE_TIME_SQL} AS invoice_ts,
       ({INVOICE_TIME_SQL}) IS NOT NULL AS parsed
FROM invoice_lines"""

COUNTRY_LINE_COUNTS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT country, count(*) AS n_lines,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country) AS INTEGER) AS rank
FROM clean WHERE country IS NOT NULL GROUP BY country"""

COUNTRY_LINE_SHARES_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT country, count(*) AS n_lines, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM clean WHERE country IS NOT NULL GROUP BY country"""

ENTITY_COUNTS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT count(DISTINCT stock_code) AS n_products, count(DISTINCT invoice_no) AS n_invoices,
       count(DISTINCT customer_id) AS n_customers, count(DISTINCT country) AS n_countries,
       count(*) AS n_lines
FROM clean"""

LINES_PER_INVOICE_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT customer_id, invoice_no, count(invoice_ts) AS n_lines FROM clean GROUP BY customer_id, invoice_no"""

CANCELLED_INVOICE_FLAGS_SQL = f"""WITH {CLEAN_LINES_SQL}
SELECT DISTINCT customer_id, invoice_no, CAST(contains(invoice_no, 'C') AS INTEGER) AS cancelled FROM clean"""

CANCELLATION_RATE_SQL = f"""WITH {CLEAN_LINES_SQL},
inv AS (SELECT DISTINCT customer_id, invoice_no FROM clean)
SELECT count(*) FILTER (WHERE contains(invoice_no, 'C')) AS n_cancelled, count(*) AS n_invoices,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE contains(invoice_no, 'C')) / count(*) END
         AS pct_cancelled
FROM inv"""

UNMIRRORED_RETURNS_SQL = f"""WITH {CLEAN_LINES_SQL},
neg AS (SELECT * FROM clean WHERE quantity < 0),
unmirrored AS (
  SELECT n.* FROM neg n
  WHERE NOT EXISTS (SELECT 1 FROM clean m WHERE m.customer_id = n.customer_id
                    AND m.description = n.description AND m.quantity = -n.quantity)
)
SELECT true AS include_discount, line_id, customer_id, description, quantity FROM unmirrored
UNION ALL
SELECT false, line_id, customer_id, description, quantity FROM unmirrored
WHERE description IS DISTINCT FROM 'Discount'"""

AUDIT_INVOICE_LINES_SQL = """WITH checked AS (
  SELECT 'invoice_no_format' AS rule, invoice_no AS value, count(*) AS n,
         NOT regexp_full_match(invoice_no, '[Cc]?[0-9]{6}') AS broken
  FROM invoice_lines GROUP BY invoice_no
  UNION ALL
  SELECT 'cancellation_marker', invoice_no, count(*), (min(quantity) < 0) <> regexp_matches(invoice_no, '^[Cc]')
  FROM invoice_lines GROUP BY invoice_no
  UNION ALL
  SELECT 'invoice_one_customer', invoice_no, count(*), count(DISTINCT customer_id) > 1 FROM invoice_lines GROUP BY invoice_no
  UNION ALL
  SELECT 'stock_code_format', stock_code, count(*), NOT regexp_full_match(stock_code, '[0-9]{5}')
  FROM invoice_lines GROUP BY stock_code
  UNION ALL
  SELECT 'stock_code_one_product', stock_code, count(*), count(DISTINCT description) > 1 FROM invoice_lines GROUP BY stock_code
  UNION ALL
  SELECT 'product_one_stock_code', description, count(*), count(DISTINCT stock_code) > 1 FROM invoice_lines GROUP BY description
  UNION ALL
  SELECT 'customer_id_format', customer_id, count(*), NOT regexp_full_match(customer_id, '[0-9]{5}')
  FROM invoice_lines GROUP BY customer_id
  UNION ALL
  SELECT 'customer_one_country', customer_id, count(*), count(DISTINCT country) > 1 FROM invoice_lines GROUP BY customer_id
)
SELECT rule, count(value) AS n_values, count(value) FILTER (broken) AS n_broken,
       CAST(coalesce(sum(n) FILTER (broken AND value IS NOT NULL), 0) AS BIGINT) AS n_lines, min(value) FILTER (broken) AS example
FROM checked GROUP BY rule"""
