"""Invoice time parsing: accepted forms, blanks and impossible dates."""

from __future__ import annotations

import datetime as dt

from tillroll.functions.dates import mean_time, parse_invoice_time


def test_parse_forms(spark):
    # Made-up time texts, including junk seen in exports.
    texts = [
        ("3/14/2011 10:05", dt.datetime(2011, 3, 14, 10, 5)),
        ("12/1/2010 8:26", dt.datetime(2010, 12, 1, 8, 26)),
        ("03/04/2011 19:05", dt.datetime(2011, 3, 4, 19, 5)),
        ("2011-07-11 10:53:07", dt.datetime(2011, 7, 11, 10, 53, 7)),
        (" 3/14/2011 10:05", None),
        ("3/14/2011 10:05 ", None),
        ("13/45/2011 9:00", None),
        ("0/0/0000 0:00", None),
        ("2/30/2011 9:00", None),
        ("0000-01-01 00:00:00", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_invoice_time("t")).collect()]
    assert got == [e for _, e in texts]


def test_mean_time_is_exact_and_truncated(spark):
    rows = [("a", dt.datetime(2011, 1, 1, 0, 0, 0)), ("a", dt.datetime(2011, 1, 1, 0, 0, 0, 1)),
            ("a", None), ("b", None)]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(mean_time("t").alias("m")).collect()}
    assert got == {"a": dt.datetime(2011, 1, 1, 0, 0, 0), "b": None}
