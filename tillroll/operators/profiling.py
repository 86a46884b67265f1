"""Shape, null profile and previews of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    """One row: stage, row count and column count."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(stage).alias("stage"), "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def _simple_type(dt: T.DataType) -> str:
    name = dt.simpleString()
    return "timestamp" if name in ("timestamp", "timestamp_ntz") else name


def profile_columns(df: DataFrame, stage: str) -> DataFrame:
    """Type, null count and null % of each column, from one aggregate pass.

    NaN counts as null in floating-point columns; empty strings are not null.
    """
    counts = [F.count(F.lit(1)).alias("__rows")]
    for field in df.schema.fields:
        c = F.col(field.name)
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*counts)
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(_simple_type(f.dataType)).alias("data_type"),
                F.col(f.name).cast("bigint").alias("n_null"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.col("__rows"), F.inline(rows)).select(
        F.lit(stage).alias("stage"),
        "column_name",
        "data_type",
        "n_null",
        F.when(F.col("__rows") > 0, 100.0 * F.col("n_null") / F.col("__rows")).alias("pct_null"),
    )


def preview(df: DataFrame, order_by=("line_id",), n: int = 5, cols=None) -> DataFrame:
    """First ``n`` rows in a total order (a top-n, not a full sort)."""
    out = df.orderBy(*order_by).limit(n)
    return out.select(*cols) if cols else out
