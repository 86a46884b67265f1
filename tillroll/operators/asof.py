"""As-of summaries: for each query time, aggregate the data rows strictly before it.

Spark has no as-of join.  A theta self-join (``data.ts < query.ts`` on the
same key) emits every pair of a key and grows with the square of a hot key's
rows, so this module computes the same answer as a two-level prefix scan:

1. Data rows are pre-aggregated per (key, timestamp) and query rows are
   de-duplicated per (key, timestamp): the work left no longer grows with
   repeated rows, only with distinct timestamps.
2. Within each (key, time chunk) a running window gives the summary of the
   earlier rows of the same chunk (queries sort before data at equal times,
   so equal times never count as earlier).
3. Per (key, chunk) totals are carried forward with a second running window
   over the chunks of a key, which has one row per chunk.

A window partition therefore holds at most the distinct timestamps of one
key in one chunk, or the chunks of one key, whatever the size of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def earlier_summary(
    data: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    value: str = "value",
    chunk: str = "day",
) -> DataFrame:
    """Count and maximum ``value`` of the data rows strictly earlier than each query time.

    ``data`` has the ``keys``, ``ts`` and ``value`` (a long) columns; ``queries``
    has the ``keys`` and ``ts``.  Null times never match.  The result has one
    row per distinct (keys, ts) of the queries: the keys, ``ts``,
    ``n_earlier`` (0 when none) and ``max_earlier`` (null when none).
    ``chunk`` is the ``date_trunc`` unit that splits a key's timeline.
    """
    keys = list(keys)
    # Data rows have kind 1 and queries kind 0, so the sum of the kinds counts data rows.
    rows = data.select(*keys, ts, F.col(value).cast("bigint").alias("_v"), F.lit(1).alias("_kind")).unionByName(
        queries.select(*keys, ts, F.lit(None).cast("bigint").alias("_v"), F.lit(0).alias("_kind"))
    )
    u = (
        rows.where(F.col(ts).isNotNull())
        .groupBy(*keys, ts, "_kind")
        .agg(F.sum("_kind").alias("_n"), F.max("_v").alias("_mx"))
        .withColumn("_chunk", F.date_trunc(chunk, F.col(ts)))
    )

    running = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.col(ts), F.col("_kind"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within = u.select(
        *keys,
        ts,
        "_chunk",
        "_kind",
        F.sum("_n").over(running).alias("_rn"),
        F.max("_mx").over(running).alias("_rmx"),
    )

    # Running values only grow, so a chunk's total is its highest one.  Taking it from
    # the same rows lets Spark shuffle them once for both uses.
    chunks = within.groupBy(*keys, "_chunk").agg(F.max("_rn").alias("_cn"), F.max("_rmx").alias("_cmx"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        *keys, "_chunk", F.sum("_cn").over(before).alias("_pn"), F.max("_cmx").over(before).alias("_pmx")
    )

    return within.where(F.col("_kind") == 0).join(carried, [*keys, "_chunk"]).select(
        *keys,
        ts,
        (F.coalesce(F.col("_pn"), F.lit(0)) + F.coalesce(F.col("_rn"), F.lit(0))).cast("bigint").alias("n_earlier"),
        F.greatest(F.col("_pmx"), F.col("_rmx")).alias("max_earlier"),
    )


def at_least_nodes(col: str, role: str, bits: int = 63) -> str:
    """SQL array of (level, prefix) nodes that decide ``x >= q`` by equality.

    For non-negative longs, ``x >= q`` holds exactly when ``x == q`` or, at the
    highest bit where they differ, ``x`` has a 1 and ``q`` a 0.  A data value
    ``x`` (``role='data'``) is listed under its exact node (-1, x) and under
    (l, x >> (l+1)) for every set bit l; a query value ``q`` (``role='query'``)
    under (-1, q) and (l, q >> (l+1)) for every clear bit l.  A data value
    satisfies a query exactly when they share one node, so "maximum over
    ``x >= q``" becomes an equi-join on the node followed by a maximum.

    ``bits`` is the bit length of the highest data value.  No data value has a
    1 above it, so levels from there on can never match and are left out.
    """
    bit = 1 if role == "data" else 0
    return (
        f"concat(array(named_struct('level', -1, 'prefix', {col})), "
        f"transform(filter(sequence(0, {max(bits, 1) - 1}), l -> (shiftright({col}, l) & 1) = {bit}), "
        f"l -> named_struct('level', l, 'prefix', shiftright({col}, l + 1))))"
    )
