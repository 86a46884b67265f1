"""Cancellation matching and netting on hand-made lines covering every status."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.operators import baskets as B
from tillroll.operators import cancellations as C
from tillroll.operators import cleaning as CL

SCHEMA = (
    "line_id bigint, invoice_no string, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, unit_price double, customer_id string, country string"
)


def ts(text):
    return dt.datetime.fromisoformat(text)


# Made-up invoice lines: each cancellation tests one branch of the matching rule.
LINES = [
    (1, "100001", "20001", "RED MUG", 10, ts("2011-01-03 09:00"), 2.0, "90001", "UK"),
    (2, "C100002", "20001", "RED MUG", -4, ts("2011-01-04 09:00"), 2.0, "90001", "UK"),
    (3, "C100003", "20001", "RED MUG", -3, ts("2011-01-05 09:00"), 2.0, "90001", "UK"),
    (4, "100004", "20002", "TEA SET", 2, ts("2011-02-01 09:00"), 5.0, "90002", "France"),
    (5, "C100005", "20002", "TEA SET", -5, ts("2011-02-02 09:00"), 5.0, "90002", "France"),
    (6, "100006", "20003A", "HEART LAMP", 8, ts("2011-03-02 09:00"), 10.0, "90003", "UK"),
    (7, "100007", "20003A", "HEART LAMP", 6, ts("2011-03-01 09:00"), 10.0, "90003", "UK"),
    (8, "100008", "20003A", "HEART LAMP", 1, ts("2011-03-03 09:00"), 10.0, "90003", "UK"),
    (9, "C100009", "20003A", "HEART LAMP", -5, ts("2011-03-04 09:00"), 10.0, "90003", "UK"),
    (10, "C100010", "20003A", "HEART LAMP", -20, ts("2011-03-05 09:00"), 10.0, "90003", "UK"),
    (11, "C100011", "20001", "RED MUG", -1, ts("2011-04-01 09:00"), 2.0, "90004", "Spain"),
    (12, "100012", "20001", "RED MUG", 1, ts("2011-04-01 09:00"), 2.0, "90004", "Spain"),
    (13, "C100013", "D", "Discount", -1, ts("2011-05-01 09:00"), 7.5, "90001", "UK"),
    (14, "100014", "POST", "POSTAGE", 1, ts("2011-10-01 00:00"), 50.0, "90002", "France"),
    (17, "100016", "20005", "FREE CARD", 5, ts("2011-10-03 09:00"), 0.0, "90004", "Spain"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_every_status(lines):
    got = {r["cancel_id"]: (r["status"], r["purchase_id"], r["quantity"]) for r in C.match_cancellations(lines).collect()}
    assert got == {
        2: ("matched_single", 1, 4),
        3: ("matched_single", 1, 3),
        5: ("matched_single", 4, 5),
        9: ("matched_multi", 7, 5),
        10: ("unresolved", None, 20),
        11: ("doubtful", None, 1),
    }


def test_only_purchases_with_a_later_return_are_searched(lines):
    cancels = C.cancellation_lines(lines).withColumnRenamed("invoice_ts", "ts")
    assert {r["value"] for r in C.returned_purchases(lines, cancels).collect()} == {1, 4, 6, 7, 8}


def test_net_lines_and_baskets(lines):
    net = C.apply_cancellations(lines, C.match_cancellations(lines))
    totals = {r["line_id"]: r["total_price"] for r in net.collect()}
    assert totals == {1: 14.0, 4: -15.0, 6: 80.0, 7: 10.0, 8: 10.0, 10: -200.0, 12: 2.0, 13: -7.5, 14: 50.0, 17: 0.0}
    baskets = B.positive_baskets(B.basket_totals(net))
    assert {r["invoice_no"]: r["basket_price"] for r in baskets.collect()} == {
        "100001": 14.0, "100006": 80.0, "100007": 10.0, "100008": 10.0, "100012": 2.0, "100014": 50.0,
    }
    hist = {r["label"]: r["n_baskets"] for r in B.basket_histogram(baskets).collect()}
    assert hist["0<.<50"] == 4 and hist["50<.<100"] == 1 and sum(hist.values()) == 5


def test_sum_mode_accumulates(lines):
    net = C.apply_cancellations(lines, C.match_cancellations(lines), mode="sum")
    assert {r["line_id"]: r["quantity_canceled"] for r in net.collect()}[1] == 7


def test_unmirrored_returns(lines):
    got = sorted(r["line_id"] for r in C.unmirrored_returns(lines, include_discount=True).collect())
    assert got == [2, 3, 5, 9, 10, 13]
    assert 13 not in [r["line_id"] for r in C.unmirrored_returns(lines, include_discount=False).collect()]


def brute_force(rows):
    """The matching rule written directly over all pairs."""
    out = {}
    for c in rows:
        if c[4] > 0 or c[3] == "Discount":
            continue
        cands = [p for p in rows if p[8] == c[8] and p[2] == c[2] and p[4] > 0 and p[5] is not None
                 and c[5] is not None and p[5] < c[5]]
        if not cands:
            out[c[0]] = ("doubtful", None)
        elif len(cands) == 1:
            out[c[0]] = ("matched_single", cands[0][0])
        else:
            cover = [p[0] for p in cands if p[4] >= -c[4]]
            out[c[0]] = ("matched_multi", max(cover)) if cover else ("unresolved", None)
    return out


def test_only_crowded_keys_need_summaries(lines, monkeypatch):
    searched, summary = [], C.earlier_summary

    def record(data, *rest, **options):
        searched.extend(r["customer_id"] for r in data.select("customer_id").distinct().collect())
        return summary(data, *rest, **options)

    monkeypatch.setattr(C, "earlier_summary", record)
    expected = sorted(C.match_cancellations(lines).collect())
    assert searched == []
    # The lamp's two returns and three purchases make six pairs; every other product has fewer.
    assert sorted(C.match_cancellations(lines, max_pairs=5).collect()) == expected
    assert set(searched) == {"90003"}
    assert sorted(C.match_cancellations(lines, max_pairs=0).collect()) == expected


line_strategy = st.tuples(
    st.sampled_from(["A", "B"]),  # customer
    st.sampled_from(["S1", "S2"]),  # stock code
    st.integers(-6, 6),  # quantity
    st.one_of(st.none(), st.integers(0, 5)),  # day offset (null time possible)
    st.sampled_from(["THING", "Discount", None]),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(line_strategy, min_size=1, max_size=25))
def test_matching_equals_brute_force(spark, rows):
    base = dt.datetime(2011, 1, 1)
    lines = [
        (i + 1, "X", code, desc, q, None if d is None else base + dt.timedelta(days=d), 1.0, "X", cust)
        for i, (cust, code, q, d, desc) in enumerate(rows)
    ]
    # customer goes in the last column here, so reorder to the line schema
    typed = [(r[0], "1", r[2], r[3], r[4], r[5], r[6], r[8], "UK") for r in lines]
    df = spark.createDataFrame(typed, SCHEMA)
    got = {r["cancel_id"]: (r["status"], r["purchase_id"]) for r in C.match_cancellations(df).collect()}
    expected = brute_force([(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[8], r[7]) for r in typed])
    assert got == expected
    summarised = C.match_cancellations(df, max_pairs=0).collect()
    assert {r["cancel_id"]: (r["status"], r["purchase_id"]) for r in summarised} == expected


def test_first_copy_keeps_lowest_line_id(spark):
    raw = spark.createDataFrame(
        [
            (5, "1", "S", "A", 1, "1/2/2011 9:00", 1.0, "C1", "UK"),
            (3, "1", "S", "A", 1, "1/2/2011 9:00", 1.0, "C1", "UK"),
            (4, "1", "S", None, 1, "1/2/2011 9:00", 1.0, "C1", "UK"),
            (6, "1", "S", None, 1, "1/2/2011 9:00", 1.0, "C1", "UK"),
            (7, "1", "S", "A", 1, "1/2/2011 9:00", 1.0, None, "UK"),
        ],
        "line_id bigint, invoice_no string, stock_code string, description string, quantity bigint, "
        "invoice_date string, unit_price double, customer_id string, country string",
    )
    assert sorted(r["line_id"] for r in CL.clean_lines(raw).collect()) == [3, 4]
    assert CL.count_duplicates(CL.drop_missing(raw)).first().asDict() == {"n_rows": 4, "n_duplicates": 2}
    assert CL.cleaning_report(raw, CL.clean_lines(raw)) == {"rows": 5, "removed_anonymous": 1, "removed_repeated": 2}
