"""Periodic runs: passages that repeat the same words over and over.

Texts are numbered word by word and compared with themselves at every distance
p, on a grid of 2p words: a run of four or more periods always holds a grid
point whose words equal those p later.  How far such a match extends to both
sides is answered by a grammar of the words.  It is built by recompression:
blocks of one symbol, then pairs of symbols, become new symbols until one is
left.  Equal passages are cut alike except at their ends, so an extension
climbs the grammar's levels while symbols match and descends to the first
difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this often and has at least this many words.
REPEATS = 4
MIN_WORDS = 6
#: Bytes of text searched together; a longer text is searched alone.
PART_BYTES = 4 << 20

RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Grammar:
    """Run-length grammar of a sequence whose first and last symbols occur once.

    A level holds its symbols, the position where each symbol of the next
    level starts, the next level's symbol that each belongs to, and whether
    the next level's symbols are blocks (or else pairs).
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[tuple] = []
        scatter, names, blocks = np.random.default_rng(0), int(symbols.max()) + 1, True
        while len(symbols) > 1:
            if blocks:
                starts = np.append(True, symbols[1:] != symbols[:-1])
            else:
                # Each symbol falls on a random side; pairs go from one side to the other.
                factor = scatter.integers(1 << 63, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                side = symbols.astype(np.uint64) * factor >> np.uint64(63)
                up, down = side[:-1] < side[1:], side[:-1] > side[1:]
                starts = np.append(True, ~(up if up.sum() >= down.sum() else down))
            if not starts.all():
                first = np.flatnonzero(starts)
                sizes = np.diff(first, append=len(symbols))
                merged, joined = symbols[first], sizes > 1
                second = sizes[joined] if blocks else symbols[first[joined] + 1]
                _, name = np.unique(merged[joined] * (second.max() + 1) + second, return_inverse=True)
                merged[joined] = names + name
                self.levels.append((symbols, first, np.cumsum(starts) - 1, blocks))
                symbols, names = merged, names + int(name.max()) + 1
            blocks = not blocks

    def mirrored(self) -> Grammar:
        """The grammar of the reversed sequence."""
        other = object.__new__(Grammar)
        other.levels = []
        for symbols, first, parent, blocks in self.levels:
            ends = np.append(first[1:], len(symbols))
            other.levels.append((symbols[::-1], (len(symbols) - ends)[::-1], (len(first) - 1 - parent)[::-1], blocks))
        return other

    @staticmethod
    def _step(level: tuple, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How far equal symbols at ``x`` and ``y`` surely match, and whether the next symbols surely differ."""
        symbols, first, parent, blocks = level
        if not blocks:
            return np.ones(len(x), np.int64), np.zeros(len(x), bool)
        ends = np.append(first[1:], len(symbols))
        left, right = ends[parent[x]] - x, ends[parent[y]] - y
        return np.minimum(left, right), left != right

    def common_extension(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Number of equal symbols from each ``x`` and ``y`` (different positions) on."""
        stopped, rows, begin = [], np.arange(len(x)), x
        for level in self.levels:
            symbols, first, parent, _ = level
            inside = (first[parent[x]] != x) | (first[parent[y]] != y)
            stop = inside & (symbols[x] != symbols[y])
            go = np.flatnonzero(inside & ~stop)
            far, end = self._step(level, x[go], y[go])
            x, y = x.copy(), y.copy()
            x[go] += far
            y[go] += far
            stop[go[end]] = True
            stopped.append((rows[stop], x[stop], y[stop]))
            rows, x, y = rows[~stop], parent[x[~stop]], parent[y[~stop]]
        rows, x, y = (np.empty(0, np.int64),) * 3
        for level, found in zip(reversed(self.levels), reversed(stopped), strict=True):
            symbols, first, _, _ = level
            x, y = first[x], first[y]
            same = np.flatnonzero(symbols[x] == symbols[y])
            far, _ = self._step(level, x[same], y[same])
            x[same] += far
            y[same] += far
            rows, x, y = (np.concatenate(pair) for pair in zip((rows, x, y), found, strict=True))
        length = np.empty(len(begin), np.int64)
        length[rows] = x
        return length - begin


def _grid_matches(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points of every distance whose next three words recur that distance later; longest texts come first."""
    points, distances = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for p in range(1, int(lengths[0]) // REPEATS + 1):
        last = np.searchsorted(-lengths, -REPEATS * p, side="right") - 1
        end = starts[last] + lengths[last] - p - 2
        at = np.flatnonzero(words[: end : 2 * p] == words[p : end + p : 2 * p]) * (2 * p)
        for ahead in (1, 2):
            at = at[words[at + ahead] == words[at + ahead + p]]
        points.append(at)
        distances.append(np.full(len(at), p))
    return np.concatenate(points), np.concatenate(distances)


def find_runs(texts: list[np.ndarray]) -> list[np.ndarray]:
    """Per text (an array of word numbers from 0 on): rows of start, length and smallest period of its runs, in that order."""
    found = [np.empty((0, 3), np.int64)] * len(texts)
    order = sorted((i for i, text in enumerate(texts) if len(text) >= MIN_WORDS), key=lambda i: -len(texts[i]))
    if not order:
        return found
    # Unique negative numbers keep matches within their text.
    lengths = np.array([len(texts[i]) for i in order])
    starts = np.cumsum(lengths + 1) - lengths
    words = np.full(starts[-1] + lengths[-1] + 1, -1)
    words[np.append(starts - 1, len(words) - 1)] = -1 - np.arange(len(starts) + 1)
    for start, i in zip(starts, order, strict=True):
        words[start : start + len(texts[i])] = texts[i]
    points, periods = _grid_matches(words, starts, lengths)
    text = np.searchsorted(starts, points, side="right") - 1
    # The same words may also follow in a later text.
    within = points + periods < starts[text] + lengths[text]
    points, periods, text = points[within], periods[within], text[within]
    if not len(points):
        return found
    # The grammar covers the texts with matches only.
    matched = np.unique(text)
    kept = np.concatenate([np.arange(starts[t] - 1, starts[t] + lengths[t]) for t in matched] + [[len(words) - 1]])
    moved = np.cumsum(lengths[matched] + 1) - lengths[matched]
    points = points - starts[text] + moved[np.searchsorted(matched, text)]
    grammar = Grammar(words[kept] - words.min())
    after = grammar.common_extension(points, points + periods)
    before = grammar.mirrored().common_extension(len(kept) - points, len(kept) - points - periods)
    runs = np.stack([points - before, before + periods + after, periods], axis=1)
    runs = np.unique(runs[runs[:, 1] >= np.maximum(MIN_WORDS, REPEATS * periods)], axis=0)
    # A stretch also repeats at multiples of its period; the smallest comes first.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    owner = np.searchsorted(moved, runs[:, 0], side="right") - 1
    for t in np.unique(owner):
        mine = runs[owner == t] - [moved[t], 0, 0]
        found[order[matched[t]]] = mine[np.lexsort((mine[:, 2], mine[:, 0]))]
    return found


def _parts(batch: pa.Array) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in batch:
        text = text.as_py() or b""
        if part and size + len(text) > PART_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _collapse(texts: list[bytes]) -> pa.StructArray:
    number: dict[bytes, int] = {}
    words = [text.split() for text in texts]
    runs = find_runs([np.fromiter((number.setdefault(w, len(number)) for w in text), np.int64, len(text)) for text in words])
    collapsed = []
    for text, found in zip(words, runs, strict=True):
        if len(found):
            depth = np.zeros(len(text) + 1, np.int64)
            np.add.at(depth, found[:, 0] + found[:, 2], 1)
            np.add.at(depth, found[:, 0] + found[:, 1], -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
        collapsed.append(b" ".join(text))
    rows = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found.tolist()] for found in runs]
    texts = pa.array(collapsed, pa.binary()).cast(pa.string())
    return pa.StructArray.from_arrays([texts, pa.array(rows, RUNS_TYPE)], ["text", "runs"])


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``runs`` and ``text`` with each run cut to its first period.

    Words end at ASCII white space and are numbered from 0.  ``runs`` lists
    the start, length and smallest period of every stretch of at least
    ``MIN_WORDS`` words that repeats at least ``REPEATS`` times and that no
    neighbouring word continues, by start, then period.  ``text`` joins the
    words that no run repeats with one space.  A null or empty text has no
    words and no runs; repeated rows and null ids stay; an empty table gives
    an empty result.
    """

    @F.arrow_udf("struct<text: string, runs: array<struct<start: bigint, length: bigint, period: bigint>>>")
    def collapsed(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.concat_arrays([_collapse(part) for part in _parts(batch)])

    found = docs.select(F.col(id_column).alias("id"), collapsed(F.col(text_column).cast("binary")).alias("found"))
    return found.select("id", "found.runs", "found.text")


def longest_run(runs: Column) -> Column:
    """The run with most words of a ``runs`` array (ties: smallest start, then period); null if there is none."""
    return F.get(F.array_sort(F.transform(runs, lambda r: F.struct(-r["length"], r["start"], r["period"], r.alias("run")))), F.lit(0))["run"]
