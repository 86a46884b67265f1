"""Loading raw CSV export lines into typed invoice lines, with a quarantine.

Each record is one physical text line of an export file.  A record is split
into RFC 4180 fields by one regular expression in the JVM (quoted fields may
hold commas and doubled quotes; an empty field is null), after one trailing
carriage return is removed.  Header lines and empty lines are skipped.  A
record is bad when it is not exactly eight fields, its quantity is not an
integer, its price not a number, or its time parses as neither accepted form;
bad records go to the quarantine table with their file, line number and the
reason, never to the typed table.

Both tables are written partitioned by export file with dynamic partition
overwrite: loading a file again replaces what an earlier (possibly stopped)
run wrote for it, so no record is ever written twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_invoice_time

EXPORT_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
EXPORT_FIELDS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country")

# One RFC 4180 field: quoted (doubled quotes inside) or a run without commas and quotes.
# Possessive repeats never step back, so a field may be of any length.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+$"
# A field with the comma before it; the record gets a leading comma so every
# field, empty ones included, is found by a match that consumes its comma.
_FIELD_AT = rf",({_FIELD})"
_INTEGER = r"^[+-]?\d+$"
_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def parse_records(records: DataFrame) -> DataFrame:
    """Every data record with its eight text fields (or null), field count and the reason it is bad.

    ``reason`` is null for a good record.  Header and empty records are left out.
    """
    text = F.regexp_replace(F.col("record"), r"\r$", "")
    base = records.select("record_id", "file_name", "row_no", text.alias("text")).where(
        (F.col("text") != "") & (F.col("text") != EXPORT_HEADER)
    )
    well_formed = F.col("text").rlike(_RECORD)
    fields = F.when(well_formed, F.regexp_extract_all(F.concat(F.lit(","), F.col("text")), F.lit(_FIELD_AT), 1))
    split = base.select("record_id", "file_name", "row_no", fields.alias("raw"))

    def unquote(f: Column) -> Column:
        inner = F.regexp_replace(F.substring(f, 2, F.length(f) - 2), '""', '"')
        return F.when(f == "", F.lit(None).cast("string")).when(f.startswith('"'), inner).otherwise(f)

    typed = split.select(
        "record_id", "file_name", "row_no", F.size("raw").alias("n_fields"), F.transform("raw", unquote).alias("vals")
    )
    cols = [F.get(F.col("vals"), i).alias(name) for i, name in enumerate(EXPORT_FIELDS)]
    out = typed.select("record_id", "file_name", "row_no", "n_fields", *cols)
    ts = parse_invoice_time("invoice_date")
    reason = (
        F.when(F.col("n_fields").isNull() | (F.col("n_fields") != len(EXPORT_FIELDS)), F.lit("field_count"))
        .when(~F.coalesce(F.col("quantity").rlike(_INTEGER), F.lit(False)), F.lit("quantity"))
        .when(F.col("quantity").try_cast("bigint").isNull(), F.lit("quantity"))
        .when(~F.coalesce(F.col("unit_price").rlike(_NUMBER), F.lit(False)), F.lit("unit_price"))
        .when(ts.isNull(), F.lit("invoice_date"))
    )
    return out.withColumn("invoice_ts", ts).withColumn("reason", reason)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Good records as typed invoice lines; ``line_id`` is the record id."""
    return parsed.where(F.col("reason").isNull()).select(
        F.col("record_id").alias("line_id"),
        "invoice_no",
        "stock_code",
        "description",
        F.col("quantity").try_cast("bigint").alias("quantity"),
        "invoice_ts",
        F.col("unit_price").cast("double").alias("unit_price"),
        "customer_id",
        "country",
        "file_name",
    )


def quarantine(parsed: DataFrame) -> DataFrame:
    """Bad records: where they are and why."""
    return parsed.where(F.col("reason").isNotNull()).select("record_id", "file_name", "row_no", "reason")


def load_exports(records: DataFrame, lines_path: str, quarantine_path: str) -> dict:
    """Writes typed lines and quarantined records, replacing earlier output of the same files.

    Returns the counts of written lines and quarantined records.
    """
    spark = records.sparkSession
    parsed = parse_records(records).cache()
    try:
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            typed_lines(parsed).write.mode("overwrite").partitionBy("file_name").parquet(lines_path)
            quarantine(parsed).write.mode("overwrite").partitionBy("file_name").parquet(quarantine_path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        counts = parsed.agg(
            F.count_if(F.col("reason").isNull()).alias("lines"), F.count_if(F.col("reason").isNotNull()).alias("quarantined")
        ).first()
        return {"lines": int(counts["lines"]), "quarantined": int(counts["quarantined"])}
    finally:
        parsed.unpersist()
