"""Do the invoice lines keep the rules that baskets, products and customers rely on?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column checked, and the column of which its values should have only one.
PARTNERS = {"invoice_no": "customer_id", "stock_code": "description", "description": "stock_code", "customer_id": "country"}

# Rule, column checked, and when a value of the column breaks it.
RULES = [
    ("invoice_no_format", "invoice_no", r"value NOT RLIKE r'\A[Cc]?[0-9]{6}\z'"),
    ("cancellation_marker", "invoice_no", r"(lowest_quantity < 0) <> (value RLIKE r'\A[Cc]')"),
    ("invoice_one_customer", "invoice_no", "several"),
    ("stock_code_format", "stock_code", r"value NOT RLIKE r'\A[0-9]{5}\z'"),
    ("stock_code_one_product", "stock_code", "several"),
    ("product_one_stock_code", "description", "several"),
    ("customer_id_format", "customer_id", r"value NOT RLIKE r'\A[0-9]{5}\z'"),
    ("customer_one_country", "customer_id", "several"),
]


def audit_lines(lines: DataFrame) -> DataFrame:
    """One row per rule: values checked, values that break it, their lines, and the lowest of them.

    Nulls are ignored.  All columns are checked in one pass, and lines are
    counted per value before they are shuffled, so frequent values cost nothing extra.
    """
    fields = [F.struct(F.lit(c).alias("field"), F.col(c).alias("value"), F.col(p).alias("partner")) for c, p in PARTNERS.items()]
    values = (
        lines.select("quantity", F.inline(F.array(*fields)))
        .where("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            F.count("*").alias("n"),
            F.min("quantity").alias("lowest_quantity"),
            F.coalesce(F.min("partner") < F.max("partner"), F.lit(False)).alias("several"),
        )
    )
    rules = lines.sparkSession.range(1).select(F.explode(F.array(*(F.lit(name) for name, _, _ in RULES))).alias("rule"))
    # Each rule looks at the values of its own column only.
    checks = [
        F.when(F.col("field") == field, F.struct(F.lit(name).alias("rule"), F.coalesce(F.expr(broken), F.lit(False)).alias("broken")))
        for name, field, broken in RULES
    ]
    found = (
        values.select("value", "n", F.explode(F.array_compact(F.array(*checks))).alias("check"))
        .groupBy("check.rule")
        .agg(
            F.count("*").alias("n_values"),
            F.count_if("check.broken").alias("n_broken"),
            F.sum(F.when(F.col("check.broken"), F.col("n"))).alias("n_lines"),
            F.min(F.when(F.col("check.broken"), F.col("value"))).alias("example"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_values", "n_broken", "n_lines")]
    return rules.join(found, "rule", "left").select("rule", *counts, "example")
