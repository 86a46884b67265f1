"""Binning and seeded pseudo-random expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def open_bin(value: Column, edges: Sequence[float]) -> Column:
    """Index i of the range (edges[i], edges[i+1]) holding value, both ends open.

    Values on an edge or outside all ranges give null.
    """
    expr = None
    for i in range(len(edges) - 1):
        cond = (value > F.lit(edges[i])) & (value < F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def right_closed_band(value: Column, bounds: Sequence[float], scale: Column | None = None) -> Column:
    """Band of a positive value: (0, b0] is 0, (b0, b1] is 1, ..., above the last bound is len(bounds).

    Null, zero and negative values give null.  With ``scale`` the value is
    compared with each bound times ``scale`` (a total against a count, for
    an exact band of a mean).
    """
    expr = F.when(value.isNull() | (value <= 0), F.lit(None).cast("int"))
    for i, b in enumerate(bounds):
        limit = F.lit(b) if scale is None else F.lit(b) * scale
        expr = expr.when(value <= limit, F.lit(i))
    return expr.otherwise(F.lit(len(bounds)))


def seeded_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed.

    Uses a 64-bit hash of (key, seed), so the value does not change with the
    partitioning or the other rows.
    """
    h = F.xxhash64(key, F.lit(int(seed)))
    # Keep 53 bits, the precision of a double.
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


# Money amounts have at most a few decimals; summing them as decimals of this
# scale makes a sum exact and independent of the order in which tasks add
# their partial sums (a double sum can land on either side of a bin edge).
MONEY_SCALE = 6


def money(col) -> Column:
    """A money amount as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal(38,{MONEY_SCALE})")


def exact_sum(col) -> Column:
    """Aggregate: order-independent sum of money amounts, as a double."""
    return F.sum(money(col)).cast("double")


def exact_mean(col) -> Column:
    """Aggregate: order-independent mean of money amounts, as a double."""
    return F.sum(money(col)).cast("double") / F.count(col)
