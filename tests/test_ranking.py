"""Positions within groups, against a sort of the whole group."""

from __future__ import annotations

import pandas as pd

from tillroll.operators.ranking import with_position


def test_positions_of_a_group_cut_into_slices(spark):
    rows = pd.DataFrame({"id": range(600)})
    rows["part"] = (rows["id"] % 10 == 0).astype(int)
    rows["value"] = rows["id"] * 37 % 101 / 7
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = with_position(spark.createDataFrame(rows), "part", "value", "id").toPandas()
    finally:
        spark.conf.set(setting, before)
    want = rows.sort_values(["part", "value", "id"])
    want["position"] = want.groupby("part").cumcount() + 1
    found = found.sort_values(["part", "value", "id"])
    assert found["id"].tolist() == want["id"].tolist()
    assert found["position"].tolist() == want["position"].tolist()


def test_positions_of_no_rows(spark):
    assert with_position(spark.createDataFrame([], "part int, value double"), "part", "value").count() == 0
