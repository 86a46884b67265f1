"""All-pairs work between two tables, split into bounded block pairs.

Some measures need every (left row, right row) pair: exact nearest
neighbours and the exact silhouette.  Emitting the pairs as rows would
multiply the data, and shipping one side through the Spark driver does not
scale.  Instead both sides are cut into blocks of bounded size by a hash of
their key; each left block is paired with each right block by a cogroup, and
a Pandas function handles one block pair with NumPy.  A task therefore holds
at most one left block and one right block, whatever the data size or skew,
and every pair is visited exactly once.

An optional ``part`` column restricts the pairs to rows of the same part (for
example an inverted-file cell of an approximate search): blocks are then cut
within each part, sized by the part's row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _blocks(df: DataFrame, key: str, part: str | None, block_rows: int, name: str):
    """Adds ``name``, the row's block within its part, and ``name + '_n'``, the part's block count.

    Without a part the block count is one number (also returned); with parts
    it comes from a table of one row per part (few by construction), broadcast.
    """
    if part is None:
        n = max(1, int(math.ceil(df.count() / block_rows)))
        out = df.withColumn(f"{name}_n", F.lit(n))
    else:
        n = None
        counts = df.groupBy(part).agg(
            F.greatest(F.lit(1), F.ceil(F.count(F.lit(1)) / F.lit(block_rows))).cast("int").alias(f"{name}_n")
        )
        out = df.join(F.broadcast(counts), part)
    return out.withColumn(name, F.pmod(F.xxhash64(F.col(key)), F.col(f"{name}_n")).cast("int")), n


def _copies(df: DataFrame, other: DataFrame, n_other, part: str | None, count_col: str, name: str) -> DataFrame:
    """One copy of each row per block of the other side (of the same part)."""
    if part is None:
        out = df.withColumn(count_col, F.lit(int(n_other)))
    else:
        out = df.join(F.broadcast(other.select(part, count_col).distinct()), part)
    return out.withColumn(name, F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))).drop(count_col)


def block_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    func,
    schema: str,
    left_block_rows: int = 4096,
    right_block_rows: int = 4096,
    part: str | None = None,
) -> DataFrame:
    """Applies ``func(left_pdf, right_pdf)`` to every pair of a left block and a right block.

    ``func`` receives two non-empty pandas DataFrames (one block each, same
    part) and returns a pandas DataFrame of ``schema``.  Both sides keep all
    their columns; the helper columns start with ``_blk``.
    """
    lb, n_l = _blocks(left, left_key, part, left_block_rows, "_blk_l")
    rb, n_r = _blocks(right, right_key, part, right_block_rows, "_blk_r")
    lx = _copies(lb.drop("_blk_l_n"), rb, n_r, part, "_blk_r_n", "_blk_r")
    rx = _copies(rb.drop("_blk_r_n"), lb, n_l, part, "_blk_l_n", "_blk_l")
    keys = ([part] if part else []) + ["_blk_l", "_blk_r"]
    empty = _empty(schema)

    def run(lpdf, rpdf):
        if len(lpdf) == 0 or len(rpdf) == 0:
            return empty
        return func(lpdf, rpdf)

    return lx.groupBy(*keys).cogroup(rx.groupBy(*keys)).applyInPandas(run, schema)


def _empty(schema: str):
    import pandas as pd
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    return pd.DataFrame({f.name: [] for f in st.fields})
