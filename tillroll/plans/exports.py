"""Report loading the raw CSV export lines into a typed invoice line table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import exports as X
from ..sources import tables
from .pipeline import INVOICE_TIME_SQL, pipeline_for


def load_invoice_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed invoice lines of the export records, malformed records quarantined.

    The load writes both tables once per data folder and application; the
    counts of written and quarantined records are kept as the load report.
    """
    p = pipeline_for(spark, data_dir)
    key = p._key("exports")
    lines_path = p.ws.path("export_lines", key)
    quarantine_path = p.ws.path("export_quarantine", key)

    def load(_path):
        report = X.load_exports(tables.read_invoice_exports(spark, data_dir), lines_path, quarantine_path)
        p.ws.put_report("exports", key, report)

    p.ws.saved("export_load", key, load)
    return spark.read.parquet(lines_path).select(
        "line_id", "invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country"
    )


# Reference SQL (DuckDB) of the report above; tests compare the report with it.
_FIELD_SQL = r"""(?:"(?:[^"]|"")*"|[^,"]*)"""

LOAD_INVOICE_EXPORTS_SQL = rf"""WITH r AS (
  SELECT record_id, regexp_replace(record, '\r$', '') AS text FROM invoice_exports
),
f AS (
  SELECT record_id,
         CASE WHEN regexp_full_match(text, '{_FIELD_SQL}(?:,{_FIELD_SQL})*')
              THEN regexp_extract_all(',' || text, ',({_FIELD_SQL})', 1) END AS raw
  FROM r WHERE text <> '' AND text <> '{X.EXPORT_HEADER}'
),
v AS (
  SELECT record_id, len(raw) AS n,
         list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL
                                            WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                            ELSE x END) AS vals
  FROM f
),
typed AS (
  SELECT record_id, n, vals[1] AS invoice_no, vals[2] AS stock_code, vals[3] AS description, vals[4] AS quantity,
         vals[5] AS invoice_date, vals[6] AS unit_price, vals[7] AS customer_id, vals[8] AS country
  FROM v
),
timed AS (SELECT *, {INVOICE_TIME_SQL} AS invoice_ts FROM typed)
SELECT record_id AS line_id, invoice_no, stock_code, description, CAST(quantity AS BIGINT) AS quantity, invoice_ts,
       CAST(unit_price AS DOUBLE) AS unit_price, customer_id, country
FROM timed
WHERE n = 8 AND regexp_full_match(quantity, '[+-]?\d{{1,18}}')
  AND regexp_full_match(unit_price, '[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?')
  AND invoice_ts IS NOT NULL"""
