"""Association rules, retention and visit gaps over small baskets that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest

from tillroll.operators import associations, visits


def rules_by_counting(baskets: list[set], bound: int) -> dict:
    products = sorted(set().union(*baskets))
    sets = (s for size in range(1, len(products) + 1) for s in combinations(products, size))
    held = {s: n for s in sets if (n := sum(set(s) <= b for b in baskets)) >= bound}
    rules = {}
    for whole in held:
        for consequent in whole if len(whole) > 1 else ():
            given = tuple(p for p in whole if p != consequent)
            confidence = held[whole] / held[given]
            lift = confidence * len(baskets) / held[(consequent,)]
            rules[given, consequent] = (held[whole], held[whole] / len(baskets), confidence, lift)
    return rules


@pytest.mark.parametrize(("share", "bound"), [("0.07", 7), ("0.071", 8), ("0.29", 29)])
def test_rules_equal_a_count_of_all_sets(spark, share, bound):
    rng = random.Random(5)
    baskets = [set(rng.sample("abcdefgh", rng.choice((1, 2, 3, 5, 8)))) for _ in range(100)]
    table = spark.createDataFrame([(sorted(b),) for b in baskets], "products array<string>")
    found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in associations.association_rules(table, share).collect()}
    expected = rules_by_counting(baskets, bound)
    assert found.keys() == expected.keys()
    assert all(found[rule] == pytest.approx(expected[rule]) for rule in expected)


def test_partial_baskets_that_no_longer_differ_are_searched_once(spark):
    held = spark.createDataFrame([([], [1, 2, 3], 4), ([], [1, 2, 4], 5), ([], [3], 6)], "products array<int>, rest array<int>, n long")
    frequent = spark.createDataFrame([([], 1), ([], 2)], "products array<int>, added int")
    assert [tuple(r) for r in associations.longer_sets(held, frequent).collect()] == [([1], [2], 9)]


def test_returned_products_and_postage_are_in_no_basket(spark):
    rows = [("1", "a", "22", 3, 3), ("1", "a", "23", 3, 1), ("1", "a", "23", 1, 0), ("1", "b", "POST", 1, 0), ("1", "c", "9A", 2, 0)]
    lines = spark.createDataFrame(rows, "customer_id string, invoice_no string, stock_code string, quantity long, quantity_canceled long")
    assert sorted(r.products for r in associations.basket_products(lines).collect()) == [["23"], ["9A"]]
    assert associations.association_rules(associations.basket_products(lines.limit(0))).count() == 0


BASKETS = "customer_id string, invoice_no string, basket_ts timestamp_ntz"


def test_gaps_between_visits(spark):
    start = dt.datetime(2011, 1, 1, 23)
    days = [("a", "9", 0), ("a", "10", 0), ("a", "3", 5), ("a", "4", 15), ("a", "5", 16), ("b", "1", 2), ("c", "2", 40)]
    rows = [(c, i, start + dt.timedelta(days=d)) for c, i, d in days] + [("c", "0", None)]
    found = sorted(tuple(r) for r in visits.visit_gaps(spark.createDataFrame(rows, BASKETS)).collect())
    assert found == [
        ("a", "10", 1, None, None, False, 0),
        ("a", "3", 3, 5, 2.5, False, 10),
        ("a", "4", 4, 10, 5.0, False, 1),
        ("a", "5", 5, 1, 16 / 3, True, 24),
        ("a", "9", 2, 0, 0.0, False, 5),
        ("b", "1", 1, None, None, True, 38),
        ("c", "2", 1, None, None, True, 0),
    ]


def test_retention_counts_months_without_baskets(spark):
    rows = [("a", "1", dt.datetime(2010, 12, 31)), ("a", "2", dt.datetime(2011, 2, 1)), ("a", "3", dt.datetime(2011, 2, 9))]
    rows += [("b", "4", dt.datetime(2010, 12, 1)), ("c", "5", dt.datetime(2011, 2, 1)), ("d", "6", None)]
    table = spark.createDataFrame(rows, BASKETS)
    found = sorted(tuple(r) for r in visits.cohort_retention(table).collect())
    december, february = dt.date(2010, 12, 1), dt.date(2011, 2, 1)
    assert found == [(december, 0, 2, 2, 1.0), (december, 1, 2, 0, 0.0), (december, 2, 2, 1, 0.5), (february, 0, 1, 1, 1.0)]
    assert visits.cohort_retention(table.limit(0)).count() == 0
    assert visits.visit_gaps(table.limit(0)).count() == 0
