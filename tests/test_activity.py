"""Active customers from saved daily summaries, over lines that the tests make up."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.operators import activity

LINES = "customer_id string, quantity long, invoice_date string"


def test_late_and_repeated_loads_change_only_what_is_new(spark, tmp_path):
    path = str(tmp_path / "days")
    first = spark.createDataFrame([("a", 1, "1/1/2011 9:00"), ("", 1, "1/1/2011 9:00"), ("b", 1, "1/9/2011 9:00"), (None, 1, "1/9/2011 9:00")], LINES)
    late = spark.createDataFrame([("a", 1, "1/9/2011 8:00"), ("c", -1, "1/9/2011 8:00"), ("c", 1, "junk")], LINES)
    for load in (first, late, late):
        activity.add_daily_summaries(load, path)
    days = activity.daily_summaries(spark, path)
    assert days.count() == 2
    found = sorted(tuple(r) for r in activity.active_customers(days).collect())
    start, end = dt.date(2011, 1, 1), dt.date(2011, 1, 9)
    assert found == [(start, 7, 2, 0), (start, 28, 2, 0), (end, 7, 2, 1), (end, 28, 3, 0)]
    with pytest.raises(ValueError):
        activity.active_customers(days, (7, 10))


def test_large_counts_stay_within_five_percent(spark, tmp_path):
    path = str(tmp_path / "days")
    # Each customer buys on one day and, every second one, again a week later.
    lines = spark.range(200_000).selectExpr("cast(id AS string) AS customer_id", "1L AS quantity", "'2011-01-01 10:00:00' AS invoice_date")
    activity.add_daily_summaries(lines, path)
    activity.add_daily_summaries(lines.where("customer_id % 2 = 0").selectExpr("customer_id", "quantity", "'2011-01-08 10:00:00' AS invoice_date"), path)
    last = activity.active_customers(activity.daily_summaries(spark, path), (7,)).orderBy("day").collect()[-1]
    assert abs(last.n_customers - 100_000) <= 5_000
    assert abs(last.n_retained - 100_000) <= 10_000
