"""Spelling variants: words one letter apart, grouped under their most frequent form.

Two words one edit apart have almost the same letters: their letter counts
differ by one (a letter more) or by one up and one down (a letter replaced).
So words of one length form a k-d tree over letter counts, and each word
searches the trees of its own length and of the next one.  The tree's boxes
prune the search; the order of letters is checked last.

The upper part of each tree deals words and searches to tasks.  It is fitted on
a sample of words, which only balances the work: any split finds every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import written

#: Letters are counted in this many columns, by code point modulo the number.
COLUMNS = 64
#: Words aimed at in one task's part of a tree, and in one leaf there.
CELL_WORDS = 20_000
LEAF_WORDS = 64
#: Words the dealing trees are fitted on, at most about this many.
SAMPLE_WORDS = 100_000
#: Pairs compared at once.
BLOCK = 1 << 21


def letter_codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    # Sums of squares must stay exact, so very long words need doubles.
    counts = np.zeros((len(codes), COLUMNS), np.float32 if codes.shape[1] < 2000 else np.float64)
    rows = np.arange(len(codes))
    for column in codes.T:
        counts[rows, column % COLUMNS] += 1
    return counts


class LetterTree:
    """K-d tree over letter counts; ``leaves`` lists the rows of each leaf."""

    def __init__(self, counts: np.ndarray, leaf_words: int):
        self.leaves: list[np.ndarray] = []
        self.nodes: list[tuple] = []
        whole = (np.full(COLUMNS, -np.inf), np.full(COLUMNS, np.inf))
        pending = [(np.arange(len(counts)), *whole, None, 0)]
        while pending:
            rows, low, high, parent, side = pending.pop()
            split = self._split(counts[rows]) if len(rows) > leaf_words else None
            if parent is not None:
                self.nodes[parent][4][side] = len(self.nodes)
            if split is None:
                self.nodes.append((None, len(self.leaves), 0, 0, None))
                self.leaves.append(rows)
                continue
            column, value = split
            self.nodes.append((column, value, low[column], high[column], [0, 0]))
            above = counts[rows, column] > value
            lower_high, upper_low = high.copy(), low.copy()
            lower_high[column], upper_low[column] = value, value + 1
            pending.append((rows[~above], low, lower_high, len(self.nodes) - 1, 0))
            pending.append((rows[above], upper_low, high, len(self.nodes) - 1, 1))

    @staticmethod
    def _split(counts: np.ndarray) -> tuple[int, float] | None:
        """The column and value that halve the rows best, or null if all rows are equal."""
        middle = np.floor(np.median(counts, axis=0))
        values = np.stack([middle - 1, middle])
        above = np.stack([(counts > v).sum(axis=0) for v in values])
        even = np.minimum(above, len(counts) - above)
        best = np.unravel_index(even.argmax(), even.shape)
        return (int(best[1]), float(values[best])) if even[best] else None

    def search(self, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves and the searching rows whose box may hold counts at most ``more`` up and ``fewer`` down from theirs."""
        start = np.zeros(len(counts), np.float32)
        pending = [(0, np.arange(len(counts)), start, start)]
        while pending:
            node, rows, up, down = pending.pop()
            column, value, low, high, children = self.nodes[node]
            if column is None:
                yield value, rows
                continue
            count = counts[rows, column]
            lower = down + np.maximum(count - value, 0) - np.maximum(count - high, 0)
            upper = up + np.maximum(value + 1 - count, 0) - np.maximum(low - count, 0)
            for child, reach in zip(children, ((up, lower), (upper, down)), strict=True):
                near = (reach[0] <= more) & (reach[1] <= fewer)
                if near.any():
                    pending.append((child, rows[near], reach[0][near], reach[1][near]))


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether each pair of code rows differs by one replaced letter, or by one letter that only ``long`` has."""
    size = short.shape[1]
    same = short == long[:, :size]
    if long.shape[1] == size:
        return same.sum(axis=1) == size - 1
    prefix = np.logical_and.accumulate(same, axis=1).sum(axis=1)
    suffix = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return prefix + suffix >= size


def near_pairs(queries: list[str], words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs one edit apart; words are as long as the queries or one letter longer, all alike."""
    query_codes, codes = letter_codes(queries), letter_codes(words)
    query_counts, counts = letter_counts(query_codes), letter_counts(codes)
    longer = codes.shape[1] > query_codes.shape[1]
    tree = LetterTree(counts, LEAF_WORDS)
    squares, query_squares = (counts**2).sum(axis=1), (query_counts**2).sum(axis=1)
    for leaf, found in tree.search(query_counts, 1, 0 if longer else 1):
        members = tree.leaves[leaf]
        for part in range(0, len(members), BLOCK // 64):
            some = members[part : part + BLOCK // 64]
            step = max(1, BLOCK // len(some))
            for first in range(0, len(found), step):
                asked = found[first : first + step]
                apart = query_squares[asked, None] + squares[some] - 2 * (query_counts[asked] @ counts[some].T)
                left, right = np.nonzero(apart <= (1 if longer else 2))
                for at in range(0, len(left), max(1, BLOCK // codes.shape[1])):
                    pick = slice(at, at + max(1, BLOCK // codes.shape[1]))
                    a, b = asked[left[pick]], some[right[pick]]
                    near = _one_edit(query_codes[a], codes[b])
                    yield a[near], b[near]


def _by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(size): np.flatnonzero(lengths == size) for size in np.unique(lengths)}


def _near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words one edit apart, in both directions."""
    total = vocabulary.count()
    every = max(1, total // SAMPLE_WORDS)
    sample = [r[0] for r in vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()]
    trees = {
        size: LetterTree(letter_counts(letter_codes([sample[i] for i in rows])), max(1, CELL_WORDS // every))
        for size, rows in _by_length(sample).items()
    }

    def deal(batches: Iterator[pa.RecordBatch], slices: dict | None = None) -> Iterator[pa.RecordBatch]:
        """Each word's own cell (``slices`` unset), or all cells it must search, once for each slice."""
        for batch in batches:
            words = batch.column("word").to_pylist()
            for size, rows in _by_length(words).items():
                counts = letter_counts(letter_codes([words[i] for i in rows]))
                for longer in (0,) if slices is None else (0, 1):
                    tree, reach = trees.get(size + longer), (0, 0) if slices is None else (1, 1 - longer)
                    cells = tree.search(counts, *reach) if tree else [(0, np.arange(len(rows)))]
                    for cell, found in cells:
                        some = batch.take(pa.array(rows[found]))
                        for part in range(1 if slices is None else slices.get((size + longer, cell), 1)):
                            place = [pa.array(np.full(len(found), v, np.int32)) for v in (size + longer, cell, part)]
                            yield pa.RecordBatch.from_arrays(
                                [*some.columns, *place], names=["word", "n", "size", "cell", "slice"]
                            )

    schema = "word string, n long, size int, cell int, slice int"
    homes = written(vocabulary.sparkSession, "spelling_cells", vocabulary.mapInArrow(deal, schema))
    # Words that share all letters cannot be told apart by boxes; slices keep such a cell bounded.
    large = homes.groupBy("size", "cell").count().where(F.col("count") > 2 * CELL_WORDS).collect()
    slices = {(r["size"], r["cell"]): -(-r["count"] // CELL_WORDS) for r in large}
    if slices:
        sizes = F.create_map(*(F.lit(x) for (s, c), k in slices.items() for x in (f"{s}:{c}", k)))
        parts = F.coalesce(sizes[F.concat_ws(":", "size", "cell")], F.lit(1))
        homes = homes.withColumn("slice", F.pmod(F.xxhash64("word"), parts).cast("int"))
    searches = vocabulary.mapInArrow(lambda batches: deal(batches, slices), schema)

    def compare(table: pa.Table) -> pa.Table:
        member = table.column("member").to_numpy()
        words, n = table.column("word").to_pylist(), table.column("n").to_numpy()
        home, size = np.flatnonzero(member), table.column("size")[0].as_py()
        found = [(np.empty(0, np.int64),) * 2]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in (size - 1, size):
            asked = np.flatnonzero(~member & (lengths == length))
            if len(asked) and len(home):
                for a, b in near_pairs([words[i] for i in asked], [words[i] for i in home]):
                    found.append((asked[a], home[b]))
                    if length < size:
                        found.append((home[b], asked[a]))
        word, near = (np.concatenate(side) for side in zip(*found, strict=True))
        column = table.column("word")
        return pa.table({"word": column.take(word), "near": column.take(near), "near_n": pa.array(n[near])})

    dealt = homes.withColumn("member", F.lit(True)).unionByName(searches.withColumn("member", F.lit(False)))
    return dealt.groupBy("size", "cell", "slice").applyInArrow(compare, "word string, near string, near_n long")


def _with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: where the forms lead.  Each round doubles the steps followed, and counts double with each step."""
    spark = forms.sparkSession
    roots = forms.select("word", F.coalesce("form", "word").alias("root"))
    while True:
        roots = written(spark, "spelling_roots", roots)
        further = roots.where("word <> root").toDF("root", "next")
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        if moved.where("next IS NOT NULL").isEmpty():
            return forms.join(roots, "word")
        roots = moved.drop("next")


def text_words(text, letters: str = r"A-Za-zÀ-ÿ"):
    """Array of the text's maximal runs of ``letters``, with A-Z in lower case; null text has none."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(f"[{letters}]+"), F.lit(0))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    # Pure ASCII words, the most by far, take the faster function; both give the same there.
    return F.transform(words, lambda w: F.when(F.length(w) == F.octet_length(w), F.lower(w)).otherwise(F.translate(w, upper, lower)))


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """One row per distinct word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence, column ``word``.  Words with fewer
    than ``min_letters`` code points or ``min_count`` occurrences (``n``) are
    left out, and so are nulls.  ``n_near`` counts the words exactly one
    inserted, deleted or replaced code point away.  ``form`` is the most
    frequent of them (ties: the first in code-point order) if it is at least
    ``ratio`` (2 or more) times as frequent, else null.  ``root`` follows the
    forms to the last; it is the word itself if it has no form.  An empty table gives an
    empty result.
    """
    if ratio < 2:
        raise ValueError("forms must at least double in frequency, so that they never lead back")
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = written(words.sparkSession, "vocabulary", counts.where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near"))).alias("best")
    near = _near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    frequent = -F.col("best.rank") >= ratio * F.col("n")
    forms = vocabulary.join(near, "word", "left").select(
        "word",
        F.when(frequent, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, -F.col("best.rank")).alias("form_n"),
    )
    forms = written(words.sparkSession, "spelling_forms", forms)
    return _with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
