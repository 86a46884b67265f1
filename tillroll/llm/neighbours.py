"""Approximate nearest neighbours by a forest of hash prefixes.

Each tree gives every vector a long string of sign bits (one random direction
per bit) and keeps the strings sorted.  A query descends each tree to its
longest matching prefix.  It then ascends all trees together, one bit at a time,
until the vectors that share the prefixes are enough, and these candidates are
ranked by their exact inner product.

Vectors are dealt to shards of bounded size.  Each block of queries searches
every shard's forest and the shards' results are merged, so that a task never
holds more than one shard and one block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import written

TREES = 24
BITS = 32
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096
#: Distinct vectors a query gathers from one shard, counted once per tree, before it stops ascending.
CANDIDATES = 24_000


class PrefixForest:
    """Sorted hash strings of distinct vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((trees, vectors.shape[1], bits))
        self.bits = bits
        codes = self.hash(vectors)
        self.order = np.argsort(codes, axis=1, kind="stable")
        self.codes = np.take_along_axis(codes, self.order, axis=1)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Hash strings as integers, first bit highest: (trees, vectors)."""
        powers = 1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64)
        return np.stack([((vectors @ d) > 0) @ powers for d in self.directions])

    def ranges(self, queries: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query: the range of ``order`` that shares the prefix at which ascending stopped."""
        codes = self.hash(queries)
        low, high = np.zeros_like(codes), np.full_like(codes, self.codes.shape[1])
        open_queries = np.arange(codes.shape[1])
        for depth in range(self.bits, 0, -1):
            if not open_queries.size:
                break
            width = self.bits - depth
            prefix = codes[:, open_queries] >> width << width
            a = np.stack([np.searchsorted(c, p) for c, p in zip(self.codes, prefix, strict=True)])
            b = np.stack([np.searchsorted(c, p) for c, p in zip(self.codes, prefix + (1 << width), strict=True)])
            done = (b - a).sum(axis=0) >= enough
            low[:, open_queries[done]], high[:, open_queries[done]] = a[:, done], b[:, done]
            open_queries = open_queries[~done]
        return low, high


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, enough: int = CANDIDATES
) -> list[tuple[int, int, float]]:
    """(query id, id, inner product) of each query's ``k`` nearest candidates in one shard."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Copies of a vector share all candidates' ranks: the forest holds each vector once.
    distinct, group = np.unique(vectors, axis=0, return_inverse=True)
    group = group.reshape(-1)
    by_group = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[by_group], np.arange(len(distinct) + 1))
    forest = PrefixForest(distinct)
    low, high = forest.ranges(queries, enough)
    found = []
    for q, (query_id, query) in enumerate(zip(query_ids, queries, strict=True)):
        near = np.zeros(len(distinct), dtype=bool)
        for order_of_tree, a, b in zip(forest.order, low[:, q], high[:, q], strict=True):
            near[order_of_tree[a:b]] = True
        near = np.flatnonzero(near)
        scores = distinct[near] @ query
        # The k + 1 best vectors, and all that tie with the last, hold the k nearest rows besides the query's own.
        if len(near) > k + 1:
            best = scores >= np.partition(scores, len(scores) - k - 1)[len(scores) - k - 1]
            near, scores = near[best], scores[best]
        rows = [
            (-score, int(ids[row]))
            for g, score in zip(near, scores.tolist(), strict=True)
            for row in by_group[starts[g] : min(starts[g + 1], starts[g] + k + 1)]
        ]
        rows = sorted(r for r in rows if r[1] != query_id)[:k]
        found += [(int(query_id), row, -score) for score, row in rows]
    return found


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id`` and ``score`` of each query's ``k`` nearest vectors.

    Nearness is the inner product in double precision, ties go to the smaller
    id, and a row is no neighbour of a query with its own id.  Rows whose id or
    vector is null, or whose vector is empty, zero or holds a null or
    non-finite component, take no part.  Vectors of several lengths are
    searched within their length.  Repeated queries are searched once.
    """
    spark = vectors.sparkSession

    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col("vector")
        clean = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (
            rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & vector.isNotNull() & clean & F.exists(vector, lambda x: x != 0))
            .withColumn("size", F.size("vector"))
        )

    rows, asked = usable(vectors), usable(queries).dropDuplicates(["id"])
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    # Every shard meets every block of the stated queries.
    left = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards))).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    right = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    )

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            found = search_shard(
                shard["id"].to_numpy(), np.stack(shard["vector"]), block["id"].to_numpy(), np.stack(block["vector"]), k
            )
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    keys = ["size", "shard", "block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = written(spark, "neighbours", found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
