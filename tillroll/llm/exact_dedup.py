"""Exact deduplication against a persistent digest index.

The index is a table of text digests, bucketed and sorted by digest.  A batch
of new documents is reduced to its distinct digests, a sort-merge anti-join
finds those the index lacks, and only these are appended.

A batch has a name.  If the documents it keeps could not be stored, running it
again under the same name keeps them again, although the index holds their
digests by then.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rows import documents_without, first_row, numbered, written

BUCKETS = 64

#: Digest, group and keeper of every document, in DuckDB SQL (a null text counts as empty).
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with each run of ASCII white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digests of every document kept so far, stored under ``path``.

    Opening a path that already holds an index continues it, in this or any
    later application.  ``buckets`` must stay the same for one path.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.table = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:16]
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def digests(self) -> DataFrame:
        return self.spark.table(self.table)

    def close(self) -> None:
        """Forget the table's name in this session; the stored index stays."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def add(self, rows: DataFrame, batch: str | None = None) -> DataFrame:
        """Append the digests of ``rows`` (``row``, ``id``, ``digest``) that are new.

        Returns per digest of the batch: ``group_size`` (its rows in the
        batch), ``keep_id``, and ``keep_row``, the batch's row that stays, or
        null when another batch already holds the text.  Without a name, the
        batch gets one of its own.
        """
        batch = batch or uuid.uuid4().hex
        groups = rows.groupBy("digest").agg(first_row().alias("first"), F.count("*").alias("group_size"))
        fresh = groups.join(self.digests().hint("merge"), "digest", "left_anti")
        fresh.select("digest", F.col("first.id").alias("keep_id"), F.lit(batch).alias("batch")).repartition(self.buckets, "digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        own = F.col("batch") == batch
        decided = groups.join(self.digests().hint("merge"), "digest").select(
            "digest",
            "group_size",
            F.when(own, F.col("first.id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.when(own, F.col("first.row")).alias("keep_row"),
        )
        return written(self.spark, "digest_groups", decided)


def exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None
) -> DataFrame:
    """One row per document: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the one with the smallest id stays (nulls last); of
    repeated rows with that id exactly one does.  Null texts equal empty ones.
    Texts the index already holds are not kept, and ``keep_id`` names the
    earlier document.  ``batch`` names the load (see ``DigestIndex.add``).  An
    empty table gives an empty result.
    """
    rows = numbered(docs, {"id": F.col(id_column), "digest": text_digest(F.col(text_column))}, "digest_rows")
    return rows.join(index.add(rows, batch), "digest").select(
        "id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, id_column: str = "doc_id", text_column: str = "text", batch: str | None = None
) -> DataFrame:
    """The documents of ``docs`` whose text is new, one of each (see ``exact_duplicates``).

    Name the ``batch`` if storing the result can fail: the same name then
    delivers the same documents again.
    """
    rows = numbered(
        docs, {"id": F.col(id_column), "digest": text_digest(F.col(text_column))}, "digest_documents", keep_documents=True
    )
    groups = index.add(rows, batch)
    dropped = rows.select("row", "digest").join(groups, "digest").where("keep_row IS NULL OR row <> keep_row")
    return documents_without(rows, dropped)
