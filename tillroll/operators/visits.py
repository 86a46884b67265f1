"""How customers come back: retention by month of first purchase, and the gaps between visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ranking import with_position


def _month_number(time) -> F.Column:
    return (F.year(time) * 12 + F.month(time) - 1).cast("int")


def cohort_retention(baskets: DataFrame) -> DataFrame:
    """One row per month of first purchase and each month since, up to the last with any basket.

    ``n_active`` counts the cohort's customers with a basket in that month, 0
    if there are none, and ``retention`` is their share.  Baskets need a time.
    """
    timed = baskets.where(F.col("basket_ts").isNotNull()).select("customer_id", _month_number("basket_ts").alias("month"))
    # A customer's months are few, however many baskets it has.
    months = timed.groupBy("customer_id").agg(F.collect_set("month").alias("months")).withColumn("first", F.array_min("months"))
    active = (
        months.select("first", F.explode("months").alias("month"))
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("n_active"))
    )
    last = timed.agg(F.max("month")).first()[0]
    cohorts = active.where("months_since = 0").select("first", F.col("n_active").alias("n_customers"))
    grid = cohorts.select("*", F.explode(F.sequence(F.lit(0), F.lit(last) - F.col("first"))).alias("months_since"))
    n_active = F.coalesce("n_active", F.lit(0).cast("bigint"))
    return grid.join(active, ["first", "months_since"], "left").select(
        F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)).alias("cohort"),
        "months_since",
        "n_customers",
        n_active.alias("n_active"),
        (n_active / F.col("n_customers")).alias("retention"),
    )


def visit_gaps(baskets: DataFrame) -> DataFrame:
    """Each basket's place among its customer's visits and the days to the visits around it.

    Visits are ordered by time, then invoice number.  ``usual_gap`` is the
    mean of the last three gaps up to this visit.  ``days_after`` counts the days to the next
    visit or, for the latest, to the latest basket of any customer.  Each
    visit hands its date to the visits that need it, so that one aggregation
    serves customers with any number of visits.
    """
    timed = baskets.where(F.col("basket_ts").isNotNull()).select("customer_id", "invoice_no", "basket_ts")
    last = timed.agg(F.max(F.to_date("basket_ts"))).first()[0]
    visits = with_position(timed, "customer_id", "basket_ts", "invoice_no").select(
        "customer_id", "invoice_no", F.to_date("basket_ts").alias("day"), F.col("position").alias("visit")
    )
    # The first visit also opens the usual gap of the second and third, which have fewer gaps before them.
    ahead = F.when(F.col("visit") == 1, F.array(*map(F.lit, (-1, 0, 1, 2, 3)))).otherwise(F.array(*map(F.lit, (-1, 0, 1, 3))))
    handed = visits.select("*", F.explode(ahead).alias("ahead"))

    def day(*places: int):
        return F.min(F.when(F.col("ahead").isin(*places), F.col("day")))

    around = handed.groupBy("customer_id", (F.col("visit") + F.col("ahead")).alias("visit")).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("invoice_no"))).alias("invoice_no"),
        day(0).alias("day"),
        day(1).alias("previous"),
        day(1, 2, 3).alias("opening"),
        day(-1).alias("next"),
    )
    return around.where(F.col("day").isNotNull()).select(
        "customer_id",
        "invoice_no",
        F.col("visit").cast("int").alias("visit_no"),
        F.date_diff("day", "previous").alias("days_since_previous"),
        (F.date_diff("day", "opening") / F.least(F.lit(3), F.col("visit") - 1)).alias("usual_gap"),
        F.col("next").isNull().alias("is_latest"),
        F.date_diff(F.coalesce("next", F.lit(last)), "day").alias("days_after"),
    )
