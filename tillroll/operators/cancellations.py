"""Cancellation reconciliation: flag, match and net cancellations.

Matching rule.  A cancellation is a line with quantity <= 0 whose description
is not exactly ``Discount``.  Its candidates are lines of the same customer
and stock code with a positive quantity and a strictly earlier time (null
times never match).  No candidate: ``doubtful``.  One: ``matched_single``
with that purchase, whatever its quantity.  Several: among candidates whose
quantity covers the return, the highest line_id gives ``matched_multi``; if
none covers it the line is ``unresolved``.  Purchases are never used up, so
every cancellation is matched on its own.

Most (customer, stock code) keys hold a handful of lines, so their
cancellations are compared with their purchases directly.  A key with more
than ``DIRECT_PAIRS`` pairs is searched without pairing: the candidate count
and the single candidate come from an as-of summary per key, and the covering
candidate with the highest line_id from an as-of summary over quantity nodes
(see ``asof.at_least_nodes``).  Both ways give the same matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..columns import (
    DISCOUNT_CODE,
    DISCOUNT_DESCRIPTION,
    DOUBTFUL,
    MATCHED_MULTI,
    MATCHED_SINGLE,
    UNRESOLVED,
)
from ..workspace import Workspace
from .asof import at_least_nodes, earlier_summary

MATCH_KEYS = ("customer_id", "stock_code")

#: Highest number of (return, purchase) pairs of a key that are compared directly.
#: It bounds the pairs to 128 for each line of a key.
DIRECT_PAIRS = 1 << 16


def flag_cancelled(lines: DataFrame, marker: str = "C") -> DataFrame:
    """One row per (customer_id, invoice_no): cancelled = 1 when the number contains the marker."""
    return (
        lines.select("customer_id", "invoice_no")
        .distinct()
        .withColumn("cancelled", F.col("invoice_no").contains(marker).cast("int"))
    )


def cancellation_rate(flags: DataFrame) -> DataFrame:
    """Cancelled invoices, all invoices and the cancelled percentage."""
    return flags.agg(
        F.coalesce(F.sum("cancelled"), F.lit(0)).cast("bigint").alias("n_cancelled"),
        F.count(F.lit(1)).alias("n_invoices"),
    ).withColumn("pct_cancelled", F.try_divide(100.0 * F.col("n_cancelled"), F.col("n_invoices")))


def unmirrored_returns(lines: DataFrame, include_discount: bool = True) -> DataFrame:
    """Negative lines with no line of the same customer and description of the opposite quantity.

    The mirror side is reduced to distinct (customer, description, quantity)
    before the anti-join, so repeated purchases of a hot key do not fan out.
    """
    negatives = lines.where(F.col("quantity") < 0)
    if not include_discount:
        negatives = negatives.where(~F.col("description").eqNullSafe(DISCOUNT_DESCRIPTION))
    mirrors = (
        lines.where(F.col("description").isNotNull())
        .select("customer_id", "description", (-F.col("quantity")).alias("mirror_quantity"))
        .distinct()
    )
    cond = [
        negatives["customer_id"] == mirrors["customer_id"],
        negatives["description"] == mirrors["description"],
        negatives["quantity"] == mirrors["mirror_quantity"],
    ]
    return negatives.join(mirrors, cond, "left_anti").select(
        F.lit(include_discount).alias("include_discount"), "line_id", "customer_id", "description", "quantity"
    )


def cancellation_lines(lines: DataFrame, exempt: str = DISCOUNT_DESCRIPTION) -> DataFrame:
    """Lines treated as cancellations: quantity <= 0 and description not the exempt text."""
    return lines.where((F.col("quantity") <= 0) & ~F.col("description").eqNullSafe(exempt))


def returned_purchases(lines: DataFrame, cancels: DataFrame) -> DataFrame:
    """Purchases with a later cancellation of the same customer and product: ``ts``, ``value`` (line_id) and ``quantity``."""
    purchases = lines.where((F.col("quantity") > 0) & F.col("invoice_ts").isNotNull()).select(
        *MATCH_KEYS, F.col("invoice_ts").alias("ts"), F.col("line_id").alias("value"), "quantity"
    )
    # A hash table of the few keys spares sorting the many purchases.
    last = cancels.groupBy(*[F.col(k).alias(f"cancel_{k}") for k in MATCH_KEYS]).agg(F.max("ts").alias("last_ts"))
    same = [F.col(k) == F.col(f"cancel_{k}") for k in MATCH_KEYS]
    return purchases.join(last.hint("shuffle_hash"), [*same, F.col("ts") < F.col("last_ts")], "left_semi")


def crowded_keys(purchases: DataFrame, returns: DataFrame, max_pairs: int = DIRECT_PAIRS) -> DataFrame:
    """Keys whose returns and purchases make more than ``max_pairs`` pairs."""
    bought = purchases.groupBy(*MATCH_KEYS).agg(F.count("*").alias("n_purchases"))
    returned = returns.groupBy(*MATCH_KEYS).agg(F.count("*").alias("n_returns"))
    pairs = F.col("n_purchases").cast("double") * F.col("n_returns")
    return bought.join(returned, list(MATCH_KEYS)).where(pairs > max_pairs).select(*MATCH_KEYS)


def candidates_by_pairs(purchases: DataFrame, returns: DataFrame) -> DataFrame:
    """Earlier purchases of each return (keys, ``ts``, ``quantity``), by comparing every pair of a key.

    ``n_earlier`` counts them, ``max_earlier`` is their highest line_id and
    ``multi_id`` the highest among those that cover the quantity.  Returns
    without an earlier purchase are left out.
    """
    bought = purchases.select(*MATCH_KEYS, "value", F.col("ts").alias("bought_ts"), F.col("quantity").alias("bought"))
    return (
        returns.join(bought, list(MATCH_KEYS))
        .where(F.col("bought_ts") < F.col("ts"))
        .groupBy(*MATCH_KEYS, "ts", "quantity")
        .agg(
            F.count("*").alias("n_earlier"),
            F.max("value").alias("max_earlier"),
            F.max(F.when(F.col("bought") >= F.col("quantity"), F.col("value"))).alias("multi_id"),
        )
    )


def candidates_by_summary(purchases: DataFrame, returns: DataFrame, chunk: str = "day") -> DataFrame:
    """The same columns as ``candidates_by_pairs``, from as-of summaries: the work does not grow with the pairs."""
    # Candidates per return time: how many, and the highest line_id (the only
    # one when there is exactly one).
    # Three later steps read this summary, so it is written once.
    workspace = Workspace(purchases.sparkSession)
    overall = workspace.written("earlier_purchases", earlier_summary(purchases, returns, MATCH_KEYS, chunk=chunk))
    bits = (purchases.agg(F.max("quantity")).first()[0] or 0).bit_length()

    # Covering candidates are only needed where there are several candidates.
    several = overall.where(F.col("n_earlier") >= 2).select(*MATCH_KEYS, "ts")
    query_nodes = (
        returns.join(several, [*MATCH_KEYS, "ts"], "left_semi")
        .select(*MATCH_KEYS, "ts", "quantity", F.explode(F.expr(at_least_nodes("quantity", "query", bits))).alias("node"))
        .select(*MATCH_KEYS, "ts", "quantity", "node.level", "node.prefix")
    )
    data_nodes = purchases.select(
        *MATCH_KEYS, "ts", "value", F.explode(F.expr(at_least_nodes("quantity", "data", bits))).alias("node")
    ).select(*MATCH_KEYS, "ts", "value", "node.level", "node.prefix")
    node_keys = [*MATCH_KEYS, "level", "prefix"]
    by_node = earlier_summary(data_nodes, query_nodes, node_keys, chunk=chunk)
    covering = (
        query_nodes.join(by_node, [*node_keys, "ts"])
        .groupBy(*MATCH_KEYS, "ts", "quantity")
        .agg(F.max("max_earlier").alias("multi_id"))
    )
    return (
        returns.join(overall, [*MATCH_KEYS, "ts"])
        .join(covering, [*MATCH_KEYS, "ts", "quantity"], "left")
        .select(*MATCH_KEYS, "ts", "quantity", "n_earlier", "max_earlier", "multi_id")
    )


def match_cancellations(
    lines: DataFrame, exempt: str = DISCOUNT_DESCRIPTION, chunk: str = "day", max_pairs: int = DIRECT_PAIRS
) -> DataFrame:
    """One row per cancellation: cancel_id, purchase_id, quantity (units returned) and status."""
    cancels = cancellation_lines(lines, exempt).select(
        F.col("line_id").alias("cancel_id"),
        *MATCH_KEYS,
        F.col("invoice_ts").alias("ts"),
        (-F.col("quantity")).alias("quantity"),
    )
    # Most purchases are never followed by a return and cannot match.  The others
    # and the returns are written once for the steps below.
    workspace = Workspace(lines.sparkSession)
    purchases = workspace.written("returned_purchases", returned_purchases(lines, cancels))
    returns = workspace.written("returns", cancels.select(*MATCH_KEYS, "ts", "quantity").distinct())
    crowded = workspace.written("crowded_keys", crowded_keys(purchases, returns, max_pairs))

    keys = list(MATCH_KEYS)
    found = candidates_by_pairs(purchases.join(crowded, keys, "left_anti"), returns.join(crowded, keys, "left_anti"))
    if not crowded.isEmpty():
        many = [table.join(crowded, keys, "left_semi") for table in (purchases, returns)]
        found = found.unionByName(candidates_by_summary(*many, chunk=chunk))

    joined = cancels.join(found, [*MATCH_KEYS, "ts", "quantity"], "left")
    n = F.coalesce(F.col("n_earlier"), F.lit(0))
    status = (
        F.when(n == 0, F.lit(DOUBTFUL))
        .when(n == 1, F.lit(MATCHED_SINGLE))
        .when(F.col("multi_id").isNotNull(), F.lit(MATCHED_MULTI))
        .otherwise(F.lit(UNRESOLVED))
    )
    purchase = F.when(n == 1, F.col("max_earlier")).when(n >= 2, F.col("multi_id"))
    return joined.select(
        "cancel_id",
        purchase.cast("bigint").alias("purchase_id"),
        F.col("quantity").cast("bigint").alias("quantity"),
        status.alias("status"),
    )


def cancellation_summary(matches: DataFrame) -> DataFrame:
    """Cancellations and units per status, every status present."""
    spark = matches.sparkSession
    statuses = spark.createDataFrame([(s,) for s in (MATCHED_SINGLE, MATCHED_MULTI, DOUBTFUL, UNRESOLVED)], "status string")
    counts = matches.groupBy("status").agg(
        F.count(F.lit(1)).alias("n_cancellations"), F.sum("quantity").alias("units")
    )
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status",
        F.coalesce(F.col("n_cancellations"), F.lit(0)).cast("bigint").alias("n_cancellations"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
    )


def apply_cancellations(lines: DataFrame, matches: DataFrame, mode: str = "last") -> DataFrame:
    """Net lines: cancelled units marked on purchases, resolved cancellations deleted.

    ``quantity_canceled`` of a purchase is the returned quantity of the
    matched cancellation with the highest line_id (``mode='last'``: later
    cancellations overwrite) or the sum over them (``mode='sum'``).
    Matched and doubtful cancellations are deleted; unresolved ones stay.
    ``total_price = unit_price * (quantity - quantity_canceled)``.
    """
    matched = matches.where(F.col("status").isin(MATCHED_SINGLE, MATCHED_MULTI))
    if mode == "last":
        agg = F.max_by("quantity", "cancel_id")
    elif mode == "sum":
        agg = F.sum("quantity")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    canceled = matched.groupBy(F.col("purchase_id").alias("line_id")).agg(agg.cast("bigint").alias("quantity_canceled"))
    deleted = matches.where(F.col("status").isin(MATCHED_SINGLE, MATCHED_MULTI, DOUBTFUL)).select(
        F.col("cancel_id").alias("line_id")
    )
    qc = F.coalesce(F.col("quantity_canceled"), F.lit(0)).cast("bigint")
    return (
        lines.join(deleted, "line_id", "left_anti")
        .join(canceled, "line_id", "left")
        .withColumn("quantity_canceled", qc)
        .withColumn("total_price", F.col("unit_price") * (F.col("quantity") - F.col("quantity_canceled")))
    )


def residual_returns(net_lines: DataFrame, discount_code: str = DISCOUNT_CODE) -> DataFrame:
    """Negative lines that survive reconciliation, other than discount-code lines."""
    return net_lines.where((F.col("quantity") < 0) & ~F.col("stock_code").eqNullSafe(discount_code)).select(
        "line_id", "customer_id", "stock_code", "quantity", "invoice_ts"
    )


def customer_return_summary(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer with a cancellation: cancellation lines per status and units returned."""
    per_line = matches.join(lines.select(F.col("line_id").alias("cancel_id"), "customer_id"), "cancel_id")

    def n(status):
        return F.count_if(F.col("status") == status).cast("bigint")

    return per_line.groupBy("customer_id").agg(
        n(MATCHED_SINGLE).alias("n_single"),
        n(MATCHED_MULTI).alias("n_multi"),
        n(DOUBTFUL).alias("n_doubtful"),
        n(UNRESOLVED).alias("n_unresolved"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_returned"),
    )
