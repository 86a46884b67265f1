"""SimHash near-duplicate groups found by multi-index hashing.

A text's 64-bit fingerprint is the bitwise majority over the hashes of its
word shingles.  Two fingerprints within ``MAX_BITS`` differing bits share at
least one half that differs in one bit or none.  So each half is a hash table:
a fingerprint looks up its own half and that half with one bit changed, and the
matches' complete distance is checked.  Where many fingerprints share a half,
the other half is looked up in the same way by its own two halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import documents_without, first_row, numbered, written
from tillroll.operators.components import connected_components

HASH_SEED = 42
MAX_BITS = 3
BLOCK = 1 << 16
#: Fingerprints that may share a half before it is split by the other half.
LARGE_HALF = 1_000


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of UTF-8 ``text`` over its word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A text
    with fewer words than a shingle counts as one shingle; one without words,
    or null, has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, n, BLOCK):
        stop = min(n, start + BLOCK)
        hashes = np.fromiter(
            (digest(join(words[i : i + shingle_words]), HASH_SEED) for i in range(start, stop)), np.uint64, stop - start
        )
        octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint's 64 bits as a (signed) long."""

    @F.arrow_udf("long")
    def fingerprints(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch), np.uint64, len(batch))
            yield pa.array(codes.view(np.int64))

    return fingerprints(text.cast("binary"))


def _lookups(codes: DataFrame) -> DataFrame:
    """Each half's Hamming ball of radius one: the half itself, and with each clear bit set.

    Of two halves one bit apart, one has that bit clear, so setting bits alone
    finds every such pair once.
    """
    halves = codes.select(
        "code", F.posexplode(F.array(F.shiftrightunsigned("code", 32), F.col("code").bitwiseAND(0xFFFFFFFF)))
    ).toDF("code", "half", "value")
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit).cast("long") for bit in range(32)))
    return (
        halves.select("code", "half", "value", F.explode(flips).alias("flip"))
        .where("value & flip = 0")
        .select("half", F.expr("value | flip").alias("value"), F.col("code").alias("a"), (F.col("flip") == 0).alias("same"))
    )


def _cells(rows: DataFrame, code: str, flips: list[int]) -> DataFrame:
    """Adds ``part`` and ``segment``: where to look within a half.

    A ``large`` half is split by each 16-bit part of the other half, with every
    one of ``flips`` applied.  Any other half is a single cell.
    """
    other = F.when(F.col("half") == 0, F.col(code)).otherwise(F.shiftrightunsigned(code, 32))
    split = [
        F.struct(F.lit(part).alias("part"), F.shiftrightunsigned(other, 16 * part).bitwiseAND(0xFFFF).bitwiseXOR(F.lit(flip)).alias("segment"))
        for part in (0, 1)
        for flip in flips
    ]
    whole = F.array(F.struct(F.lit(-1).alias("part"), F.lit(0).cast("long").alias("segment")))
    return rows.select("*", F.inline(F.when(F.col("large"), F.array(*split)).otherwise(whole)))


def link_fingerprints(codes: DataFrame, max_bits: int = MAX_BITS, large_half: int = LARGE_HALF) -> DataFrame:
    """Pairs (``a``, ``b``) of distinct fingerprints at most ``max_bits`` (up to 3) bits apart.

    ``codes`` has one row per distinct fingerprint, column ``code``.  A pair
    that is close in more than one part appears more than once.  Halves shared
    by more than ``large_half`` fingerprints are split, which loses no pair: of
    three differing bits, one part of the other half holds at most one.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves with balls of radius one find distances up to 3")
    looked = _lookups(codes)
    table = looked.where("same").select("half", "value", F.col("a").alias("b"))
    shared = table.groupBy("half", "value").count().where(F.col("count") > large_half)
    # Written first: Spark then knows its size, and does not shuffle the lookups for a table that is small.
    large = written(codes.sparkSession, "large_halves", shared.select("half", "value", F.lit(True).alias("large")))
    looked = _cells(looked.join(large, ["half", "value"], "left"), "a", [0, *(1 << bit for bit in range(16))])
    table = _cells(table.join(large, ["half", "value"], "left"), "b", [0])
    near = (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits) & (~F.col("same") | (F.col("a") < F.col("b")))
    return looked.drop("large").join(table.drop("large"), ["half", "value", "part", "segment"]).where(near).select("a", "b")


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """Per distinct fingerprint: ``code`` and ``first``, the first row of its whole component."""
    spark = rows.sparkSession
    codes = written(spark, "fingerprints", rows.groupBy("code").agg(first_row().alias("first")))
    labels = connected_components(link_fingerprints(codes.select("code"), max_bits))
    member = codes.join(labels, F.col("code") == F.col("node"), "left").select(
        "code", "first", F.coalesce("component", "code").alias("component")
    )
    firsts = member.groupBy("component").agg(F.min("first").alias("first"))
    return written(spark, "fingerprint_groups", member.drop("first").join(firsts, "component").select("code", "first"))


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """One row per document: ``id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the document's own included.  Null and empty
    texts have fingerprint zero and link like any other; repeated rows stay
    separate rows of one group; a group in which every id is null has a null
    component; an empty table gives an empty result.
    """
    rows = numbered(
        docs, {"id": F.col(id_column), "code": fingerprint_column(F.col(text_column), shingle_words)}, "simhash_rows"
    )
    return rows.join(_grouped(rows, max_bits), "code").select(
        "id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), F.col("first.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    rows = numbered(
        docs,
        {"id": F.col(id_column), "code": fingerprint_column(F.col(text_column), shingle_words)},
        "simhash_documents",
        keep_documents=True,
    )
    groups = _grouped(rows, max_bits)
    return documents_without(rows, rows.select("row", "code").join(groups, "code").where("row <> first.row"))
