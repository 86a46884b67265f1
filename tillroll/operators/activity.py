"""Active customers of any period, counted from saved daily summaries.

A summary is a sketch of the distinct customers of one day.  Loads append the
summaries of their own lines; earlier lines are never read again.  Sketches
of one day merge without counting anyone twice, so late lines, repeated lines
and a load that runs again are all safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_invoice_time
from ..workspace import Workspace

# Binary logarithm of the customers a sketch tells apart exactly (16,384).
# Beyond them a count is off by 0.8% (standard error).
SKETCH_SIZE = 14


def add_daily_summaries(lines: DataFrame, path: str) -> None:
    """Append one summary per calendar date of ``lines`` to the table at ``path``.

    Counts known customers with a positive quantity; lines whose time does not
    parse belong to no day.
    """
    # Sketches skip empty texts, so the customer id gets a first letter.
    sold = lines.where("customer_id IS NOT NULL AND quantity > 0").select(
        F.to_date(parse_invoice_time("invoice_date")).alias("day"), F.concat(F.lit("c"), "customer_id").alias("customer")
    )
    days = sold.where("day IS NOT NULL").groupBy("day").agg(F.theta_sketch_agg("customer", SKETCH_SIZE).alias("customers"))
    days.write.mode("append").parquet(path)


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The saved summaries, merged to one per ``day``."""
    saved = spark.read.schema("day date, customers binary").parquet(path)
    return saved.groupBy("day").agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers"))


def active_customers(days: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Customers active in the days up to each date, and those of them active in as many days before.

    One row per date of ``days`` and window length.  Each window is put
    together from the next shorter one, so lengths ascend and each divides the next.
    """
    workspace = Workspace(days.sparkSession)
    days = ending = workspace.written("active_days", days)
    length, reports = 1, []
    for window in windows:
        if window % length:
            raise ValueError(f"a window of {window} days cannot be put together from windows of {length} days")
        later = F.explode(F.sequence(F.lit(0), F.lit(window - length), F.lit(length))).alias("later")
        reached = ending.select("day", "customers", later).groupBy(F.date_add("day", F.col("later")).alias("day"))
        ending = workspace.written("active_windows", reached.agg(F.theta_union_agg("customers", SKETCH_SIZE).alias("customers")))
        length = window
        before = ending.select(F.date_add("day", window).alias("day"), F.col("customers").alias("before"))
        retained = F.theta_sketch_estimate(F.theta_intersection("customers", "before"))
        reports.append(
            ending.join(days.select("day"), "day", "left_semi")
            .join(before, "day", "left")
            .select(
                "day",
                F.lit(window).alias("window_days"),
                F.theta_sketch_estimate("customers").alias("n_customers"),
                F.when(F.col("before").isNull(), 0).otherwise(retained).alias("n_retained"),
            )
        )
    report = reports[0]
    for other in reports[1:]:
        report = report.union(other)
    return report
