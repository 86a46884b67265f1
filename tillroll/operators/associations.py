"""Products bought together: frequent product sets and the rules they give."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import Workspace
from .baskets import BASKET_KEYS

#: Share of all baskets that must hold a product set, as exact decimal text.
MIN_SHARE = "0.01"

RULE_SCHEMA = "antecedent array<string>, consequent string, n_baskets bigint, support double, confidence double, lift double"


def basket_products(net_lines: DataFrame) -> DataFrame:
    """``products``, the distinct stock codes that each basket keeps after cancellations.

    Codes that start with a letter (postage, discounts) are no products;
    baskets without products are left out.
    """
    kept = net_lines.where((F.col("quantity") > F.col("quantity_canceled")) & ~F.col("stock_code").rlike("^[A-Za-z]"))
    return kept.groupBy(*BASKET_KEYS).agg(F.collect_set("stock_code").alias("products"))


def longer_sets(held: DataFrame, frequent: DataFrame) -> DataFrame:
    """``held`` for sets of one more product.

    A row of ``held`` stands for ``n`` baskets that hold all of ``products``;
    ``rest`` are their later products.  ``frequent`` has the frequent sets
    ``products`` plus ``added``.  A product can only join a longer set if it
    is frequent together with the shorter one, so the others leave ``rest``;
    baskets that no longer differ become one row.
    """
    joining = frequent.groupBy("products").agg(F.collect_set("added").alias("joining"))
    useful = held.join(joining, "products").select("products", F.array_intersect("rest", "joining").alias("rest"), "n")
    grown = useful.select("products", "rest", "n", F.posexplode("rest").alias("place", "added"))
    later = F.slice("rest", F.col("place") + 2, F.size("rest"))
    grown = grown.select(F.concat("products", F.array("added")).alias("products"), later.alias("rest"), "n")
    return grown.where(F.size("rest") > 0).groupBy("products", "rest").agg(F.sum("n").alias("n"))


def frequent_sets(baskets: DataFrame, min_share: str = MIN_SHARE) -> tuple[DataFrame, int]:
    """``products`` (ascending) and ``n_baskets`` of each set held by at least ``min_share`` of the baskets, and their number.

    The bound is inclusive and compares whole numbers of baskets.  Sets may
    have any size: they grow by one product at a time, in ascending order,
    until none is frequent.  The search compares numbers in place of products,
    and equal baskets are counted as one row.
    """
    workspace = Workspace(baskets.sparkSession)
    baskets = workspace.written("basket_products", baskets.select(F.monotonically_increasing_id().alias("basket"), "products"))
    total = baskets.count()
    bound = max(1, math.ceil(Fraction(min_share) * total))
    bought = baskets.select("basket", F.explode("products").alias("product"))
    often = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= bound)
    # At most the mean size of a basket divided by the share: a global window over few rows.
    numbered = often.select("product", F.row_number().over(Window.orderBy("product")).alias("number"))
    numbered = workspace.written("frequent_products", numbered)
    alike = bought.join(numbered, "product").groupBy("basket").agg(F.array_sort(F.collect_set("number")).alias("rest"))
    alike = alike.groupBy("rest").agg(F.count(F.lit(1)).alias("n"))
    held = workspace.written("held_sets", alike.select(F.array().cast("array<int>").alias("products"), "rest", "n"))
    found = []
    while True:
        counts = held.select("products", F.explode("rest").alias("added"), "n").groupBy("products", "added").agg(F.sum("n").alias("n_baskets"))
        frequent = workspace.written("frequent_sets", counts.where(F.col("n_baskets") >= bound))
        found.append(frequent.select(F.concat("products", F.array("added")).alias("numbers"), "n_baskets"))
        if frequent.isEmpty():
            break
        held = workspace.written("held_sets", longer_sets(held, frequent))
    named = reduce(DataFrame.union, found).select("numbers", "n_baskets", F.explode("numbers").alias("number")).join(numbered, "number")
    sets = named.groupBy("numbers", "n_baskets").agg(F.array_sort(F.collect_list("product")).alias("products"))
    return workspace.written("frequent_sets", sets.select("products", "n_baskets")), total


def association_rules(baskets: DataFrame, min_share: str = MIN_SHARE) -> DataFrame:
    """One rule per frequent set of two or more and each product of it as the consequent.

    ``support`` is the share of baskets holding the whole set, ``confidence``
    the share among those that hold the antecedent, and ``lift`` the
    confidence divided by the consequent's own share.
    """
    sets, total = frequent_sets(baskets, min_share)
    rules = sets.where(F.size("products") > 1).select("products", "n_baskets", F.explode("products").alias("consequent"))
    rules = rules.select(F.array_except("products", F.array("consequent")).alias("antecedent"), "consequent", "n_baskets")
    given = sets.select(F.col("products").alias("antecedent"), F.col("n_baskets").alias("n_given"))
    alone = sets.where(F.size("products") == 1).select(F.col("products")[0].alias("consequent"), F.col("n_baskets").alias("n_alone"))
    confidence = F.col("n_baskets") / F.col("n_given")
    return rules.join(given, "antecedent").join(alone, "consequent").select(
        "antecedent",
        "consequent",
        "n_baskets",
        (F.col("n_baskets") / F.lit(total)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_alone") / F.lit(total))).alias("lift"),
    )
