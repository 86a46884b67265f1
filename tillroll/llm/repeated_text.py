"""Repeated passages: every byte covered by a long string that occurs more than once.

Each window of ``span`` bytes is keyed by the smallest hash among its shorter
strings, so equal windows share a key wherever they stand.  Neighbouring
windows with one key form a stretch.  A stretch whose key occurs once
can only repeat itself; equal ones are counted together; the rest meet, key by
key, in a Burrows-Wheeler transform.  There the intervals of all strings grow by
one letter at a time, to the left.  Each length closes the borders between
suffixes that share fewer letters, and the search ends at ``span``: suffixes
without a border between them start with the same window.

A key with too many different stretches for one task is settled window by
window, in a distributed count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import written

#: Bytes that must recur for a passage to count as repeated.
SPAN = 400
#: Windows hashed at once, and the most windows in one stretch.
BLOCK = 1 << 16
STRETCH = 1 << 12
#: Bytes transformed together, and the most different stretches of one key among them.
TRANSFORM_BYTES = 1 << 20
KEY_STRETCHES = 4096

BYTE_CODES = np.random.default_rng(42).integers(1 << 63, size=256, dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15


def _window_keys(data: np.ndarray, span: int) -> np.ndarray:
    """Smallest hash of the short strings in each window of ``span`` bytes."""
    keys, size, factor = BYTE_CODES[data], 1, FACTOR
    while size * 4 <= span:
        keys = keys[:-size] * np.uint64(factor) + keys[size:]
        size, factor = size * 2, factor * factor % (1 << 64)
    reach, width = 1, span - size + 1
    while reach < width:
        step = min(reach, width - reach)
        keys = np.minimum(keys[:-step], keys[step:])
        reach += step
    return keys


def stretches(text: bytes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Key, start and length in bytes of each stretch; every window lies in exactly one."""
    data, windows = np.frombuffer(text, np.uint8), len(text) - span + 1
    starts, keys, last = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], None
    for first in range(0, windows, BLOCK):
        found = _window_keys(data[first : min(first + BLOCK, windows) + span - 1], span)
        new = np.flatnonzero(np.append(last is None or found[0] != last, found[1:] != found[:-1]))
        starts.append(new + first)
        keys.append(found[new])
        last = found[-1]
    start, key = np.concatenate(starts), np.concatenate(keys)
    count = np.diff(start, append=max(windows, 0))
    parts = -(-count // STRETCH)
    if len(parts) and parts.max() > 1:
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start, key = np.repeat(start, parts) + part * STRETCH, np.repeat(key, parts)
        count = np.diff(start, append=windows)
    return key.view(np.int64), start, count + span - 1


def _may_repeat_itself(piece: bytes, span: int) -> bool:
    """Whether two windows of a stretch can be equal: then the bytes that all its windows share occur earlier in it, too."""
    windows = len(piece) - span + 1
    return piece.find(piece[windows - 1 : span]) < windows - 1


def _sorted_suffixes(letters: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``letters`` (taken as a ring) ordered by their next ``depth`` letters at least."""
    rank, size = letters.astype(np.int64), 1
    while True:
        order = np.argsort(rank, kind="stable")
        ordered = rank[order]
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        if size >= depth:
            return order
        # Several short ranks fit into one number.
        top, base, known = int(rank.max()) + 1, rank, size
        rank = rank * top + np.roll(base, -known)
        size += known
        while size < depth and top ** (size // known + 1) < 1 << 62:
            rank = rank * top + np.roll(base, -size)
            size += known


def _recurring(letters: np.ndarray, span: int) -> np.ndarray:
    """Positions whose next ``span`` letters also start elsewhere."""
    order = _sorted_suffixes(letters, span)
    before = letters[order - 1]
    total = len(before)
    same = np.argsort(before, kind="stable")
    step_left = np.empty(total, np.int64)
    step_left[same] = np.arange(total)
    # The next and the previous suffix with the same letter before it.
    change = before[same[1:]] != before[same[:-1]]
    following, previous = np.full(total, total), np.full(total, -1)
    following[same[:-1][~change]] = same[1:][~change]
    previous[same[1:][~change]] = same[:-1][~change]
    together = np.ones(total + 1, bool)
    together[[0, total]] = False
    low, high = np.array([0]), np.array([total - 1])
    for _ in range(span):
        size = high - low + 1
        inside = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        # Intervals of one length never overlap, so sorted ends belong together.
        ends = np.sort(step_left[inside[following[inside] > np.repeat(high, size)]])
        begins = np.sort(step_left[inside[previous[inside] < np.repeat(low, size)]])
        new = together[ends + 1]
        low, high = begins[new], ends[new]
        together[high + 1] = False
        if not len(low):
            break
    return order[together[:-1] | together[1:]]


def single_windows(texts: list[bytes], span: int) -> list[np.ndarray]:
    """Per text, the starts of its windows of ``span`` bytes that occur only once in all texts."""
    ends = np.cumsum([len(text) + 1 for text in texts])
    letters = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    letters[ends - 1] = 0
    recurs = np.zeros(len(letters), bool)
    recurs[_recurring(letters, span)] = True
    return [np.flatnonzero(~recurs[end - len(text) - 1 : end - span]) for text, end in zip(texts, ends, strict=True)]


def _compared(pieces: DataFrame, span: int) -> DataFrame:
    """``key``, ``content`` and ``single``, the windows of each stretch that occur once among those of its key."""

    def settle(rows: list[dict]) -> pa.RecordBatch:
        found = single_windows([row["piece"] for row in rows], span)
        single = [[] if row["copies"] > 1 else starts.tolist() for row, starts in zip(rows, found, strict=True)]
        columns = [pa.array([row[c] for row in rows], pa.int64()) for c in ("key", "content")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(single, pa.list_(pa.int32()))], ["key", "content", "single"])

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > TRANSFORM_BYTES and row["key"] != rows[-1]["key"]:
                    yield settle(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["piece"])
        if rows:
            yield settle(rows)

    dealt = pieces.select("key", "content", "copies", "piece").repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(transform, "key long, content long, single array<int>")


def _counted(pieces: DataFrame, span: int) -> DataFrame:
    """The same as ``_compared`` for keys of any size: all windows are counted by their digest."""
    at = F.explode(F.sequence(F.lit(0), F.length("piece") - span)).alias("at")
    windows = pieces.select("key", "content", "copies", "piece", at).select(
        "key", "content", "copies", "at", F.unhex(F.md5(F.substring("piece", F.col("at") + 1, F.lit(span)))).alias("window")
    )
    once = windows.groupBy("window").agg(F.sum("copies").alias("copies"), F.min(F.struct("key", "content", "at")).alias("only"))
    single = once.where("copies = 1").groupBy("only.key", "only.content").agg(F.collect_list("only.at").alias("single"))
    return pieces.select("key", "content").join(single, ["key", "content"], "left").select(
        "key", "content", F.coalesce("single", F.array().cast("array<int>")).alias("single")
    )


def _text_id(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _cut(text: bytes, parts: list[dict], span: int) -> tuple[bytes, list[dict]]:
    """``text`` without its repeated windows, and the removed ranges."""
    cover = np.zeros(len(text) + 1, np.int32)
    for part in parts:
        windows = part["length"] - span + 1
        # Windows between two single ones recur; a sentinel stands on either side.
        single = np.concatenate([[-1], np.sort(np.array(part["single"], np.int64)), [windows]])
        gap = np.flatnonzero(np.diff(single) > 1)
        np.add.at(cover, part["start"] + single[gap] + 1, 1)
        np.add.at(cover, part["start"] + single[gap + 1] - 1 + span, -1)
    removed = np.cumsum(cover[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]])))
    ranges = [{"start": start, "end": end} for start, end in edges.reshape(-1, 2).tolist()]
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), ranges


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", span: int = SPAN) -> DataFrame:
    """One row per document: ``id``, ``n_bytes``, ``removed`` (byte ranges) and ``kept`` (the remaining bytes).

    Texts count as UTF-8 bytes.  A byte goes if a string of ``span`` bytes
    covers it that also starts anywhere else, in the same document or another;
    matches never cross documents, and strings are judged on the whole input.
    So all copies of a repeated passage go.  Null counts as empty; repeated
    rows and ids are documents of their own; texts shorter than ``span`` stay
    whole; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"))
    texts = texts.withColumn("doc", _text_id(F.col("text")))

    def cut_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column("doc"), batch.column("text"), strict=True):
                data = text.as_py()
                key, start, length = stretches(data, span)
                pieces = [data[s : s + n] for s, n in zip(start.tolist(), length.tolist(), strict=True)]
                content = np.array([xxhash.xxh3_64_intdigest(piece) for piece in pieces], np.uint64).view(np.int64)
                columns = [key, start, length, content, [_may_repeat_itself(piece, span) for piece in pieces]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc.as_py()] * len(key), pa.binary()), *map(pa.array, columns)],
                    ["doc", "key", "start", "length", "content", "inner"],
                )

    long_texts = texts.where(F.length("text") >= span).select("doc", "text")
    schema = "doc binary, key long, start long, length long, content long, inner boolean"
    places = written(spark, "text_stretches", long_texts.mapInArrow(cut_up, schema))
    different = written(
        spark,
        "different_stretches",
        places.groupBy("key", "content").agg(
            F.count("*").alias("copies"), F.min(F.struct("doc", "start", "length")).alias("place"), F.max("inner").alias("inner")
        ),
    )
    keys = different.groupBy("key").agg(F.count("*").alias("stretches"), F.sum("copies").alias("found"), F.max("inner").alias("any_inner"))
    keys = keys.where("found > 1 OR any_inner").select("key", "stretches")
    shared = written(spark, "shared_stretches", different.drop("inner").join(keys, "key"))
    # One copy of each text serves to read the stretches from.
    sources = long_texts.groupBy("doc").agg(F.first("text").alias("text"))
    piece = F.substring("text", (F.col("place.start") + 1).cast("int"), F.col("place.length").cast("int")).alias("piece")
    compare = shared.where("stretches > 1 OR copies = 1").withColumn("doc", F.col("place.doc"))
    pieces = written(spark, "compared_stretches", sources.join(compare, "doc").select("key", "content", "copies", "stretches", piece))
    settled = (
        shared.where("stretches = 1 AND copies > 1")
        .select("key", "content", F.array().cast("array<int>").alias("single"))
        .unionByName(_compared(pieces.where(F.col("stretches") <= KEY_STRETCHES), span))
        .unionByName(_counted(pieces.where(F.col("stretches") > KEY_STRETCHES), span))
    )
    settled = written(spark, "settled_stretches", settled)
    parts = places.join(settled, ["key", "content"]).where(F.size("single") < F.col("length") - span + 1)
    parts = parts.groupBy("doc").agg(F.collect_set(F.struct("start", "length", "single")).alias("parts"))

    @F.arrow_udf("struct<kept: binary, removed: array<struct<start: bigint, end: bigint>>>")
    def cut(texts: pa.Array, parts: pa.Array) -> pa.Array:
        found = [_cut(t.as_py(), p.as_py(), span) if p.is_valid else None for t, p in zip(texts, parts, strict=True)]
        rows = [f and {"kept": f[0], "removed": f[1]} for f in found]
        ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", ranges)]))

    # Texts without repeated parts need no Python.
    affected = F.when(F.col("parts").isNotNull(), F.col("text"))
    done = texts.join(parts, "doc", "left").select("id", "text", cut(affected, F.col("parts")).alias("cut"))
    nothing = F.array().cast("array<struct<start: bigint, end: bigint>>")
    return done.select(
        "id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.removed", nothing).alias("removed"),
        F.coalesce("cut.kept", "text").alias("kept"),
    )
