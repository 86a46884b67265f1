"""Hidden Markov language model with exact sequence likelihoods.

Every token has a class: the most frequent words have their own, other words
share classes by their ending.  The hidden states emit classes, and a class
emits its words by their counts in the whole training text.  Baum-Welch trains
the states: tasks sum expected counts over their documents and Spark adds them
up.  The scaled forward recursion gives each text's likelihood.

Word counts are looked up in two ways with equal results: frequent words in a
table of bounded size that every task holds, other words by a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import written

STATES = 8
OWN_CLASSES = 2_000
ENDING_CLASSES = 2_000
#: Frequent words whose counts every task holds.
HELD_WORDS = 200_000
ROUNDS = 6
#: Tokens of one training sequence; longer texts are trained in several.
SEQUENCE = 128
#: The token at the end of every text; no word is empty.
END = b""
FLUSH_WORDS = 500_000


def tokens(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, and the end token."""
    return [*(text or b"").lower().split(), END]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) > FLUSH_WORDS:
                yield rows(counts)
                counts.clear()
    yield rows(counts)


def ending_class(word: bytes) -> int:
    """The class that a word without one of its own shares with words of the same ending."""
    return 1 + OWN_CLASSES + zlib.crc32(word[-3:]) % ENDING_CLASSES


@dataclass
class WordClasses:
    """Class of each token: 0 is the end, then the most frequent words, then endings."""

    own: dict[bytes, int]

    def of(self, word: bytes) -> int:
        known = self.own.get(word)
        return ending_class(word) if known is None else known


N_CLASSES = 1 + OWN_CLASSES + ENDING_CLASSES


@dataclass
class HiddenMarkovModel:
    """Probabilities of first states, moves between states, and classes in each state."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    @classmethod
    def new(cls, class_share: np.ndarray, states: int = STATES, seed: int = 11) -> HiddenMarkovModel:
        rng = np.random.default_rng(seed)
        emits = class_share * rng.uniform(0.5, 1.5, (states, len(class_share)))
        moves = np.full((states, states), 0.1 / max(1, states - 1))
        np.fill_diagonal(moves, 0.9)
        return cls(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))

    def log_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each class sequence's probability, by the scaled forward recursion."""
        sizes = np.array([len(s) for s in sequences])
        order = np.argsort(-sizes, kind="stable")
        flat = np.concatenate([sequences[i] for i in order])
        starts = np.concatenate(([0], np.cumsum(sizes[order])[:-1]))
        emits, total = np.ascontiguousarray(self.emits.T), np.zeros(len(sizes))
        # Sequences are sorted by length, so those still running at a step are the first ones.
        running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), side="left").tolist()
        ahead = np.repeat(self.start[None], len(sizes), axis=0)
        for step, n in enumerate(running):
            ahead = ahead[:n] * emits[flat[starts[:n] + step]]
            scale = ahead.sum(axis=1)
            total[:n] += np.log(scale)
            ahead = (ahead / scale[:, None]) @ self.moves
        result = np.empty(len(sizes))
        result[order] = total
        return result

    def expected_counts(self, sequences: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states, moves and emissions; ``first`` tells which sequences begin a text.

        Sequences come longest first, so those still running at a step are the first ones.
        """
        k = len(self.start)
        sizes = np.array([len(s) for s in sequences])
        running = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left").tolist()
        flat, starts = np.concatenate(sequences), np.cumsum(sizes) - sizes
        # Single precision holds the chances of one step; sums over sequences use double.
        emits, steps = np.ascontiguousarray(self.emits.T, np.float32), self.moves.astype(np.float32)
        now = np.where(first[:, None], self.start, self._stationary()).astype(np.float32)
        words, seen, ahead = [], [], []
        for t, n in enumerate(running):
            words.append(flat[starts[:n] + t])
            chance = emits[words[-1]]
            now = now[:n] * chance
            scale = 1 / (now @ np.ones((k, 1), np.float32))
            now *= scale
            chance *= scale
            seen.append(chance)
            ahead.append(now)
            now = now @ steps
        moves, behind = np.zeros((k, k)), np.ones((running[-1], k), np.float32)
        for t in range(len(running) - 1, -1, -1):
            into = seen[t] * behind
            ahead[t] *= behind
            if t:
                # ``ahead`` of the step before is still without what follows it.
                moves += ahead[t - 1][: running[t]].T @ into
                behind = np.ones((running[t - 1], k), np.float32)
                behind[: running[t]] = into @ steps.T
        where, counted = np.concatenate(words), np.concatenate(ahead)
        emitted = np.stack([np.bincount(where, counted[:, s], N_CLASSES) for s in range(k)])
        return ahead[0][first].sum(axis=0, dtype=np.float64), moves * self.moves, emitted

    def _stationary(self) -> np.ndarray:
        share = np.full(len(self.start), 1 / len(self.start))
        for _ in range(50):
            share = share @ self.moves
        return share

    def updated(self, counts: np.ndarray, class_share: np.ndarray) -> HiddenMarkovModel:
        """The next model from summed expected counts (first states, moves, emissions in one array)."""
        k = len(self.start)
        start = counts[:k] + 1
        moves = counts[k : k + k * k].reshape(k, k) + 0.1
        emits = counts[k + k * k :].reshape(k, -1) + 100 * class_share
        return HiddenMarkovModel(
            start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True)
        )


def _sequences(batch: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Class sequences cut to ``SEQUENCE`` tokens, longest first, and whether each begins a text."""
    cut, first = [], []
    for text in batch:
        classes = np.frombuffer(text.as_py(), dtype=np.int16)
        parts = [classes[i : i + SEQUENCE] for i in range(0, len(classes), SEQUENCE)]
        cut += parts
        first += [True] + [False] * (len(parts) - 1)
    order = np.argsort([-len(part) for part in cut], kind="stable")
    return [cut[i] for i in order], np.array(first)[order]


def _baum_welch_round(encoded: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    """Expected counts over all encoded training texts."""
    k = len(model.start)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k + k * k + k * N_CLASSES)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                sequences, first = _sequences(batch.column(0).slice(start, 256))
                for i in range(0, len(sequences), 2048):
                    found = model.expected_counts(sequences[i : i + 2048], first[i : i + 2048])
                    total += np.concatenate([f.ravel() for f in found])
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total[cells])], names=["cell", "n"])

    sums = encoded.select("classes").mapInArrow(expect, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    table = sums.toArrow()
    counts = np.zeros(k + k * k + k * N_CLASSES)
    counts[table.column("cell").to_numpy()] = table.column("n").to_numpy()
    return counts


def _encode(text: Column, shared: Broadcast) -> Column:
    """Per text: token classes, tokens held with a count, their log10(count + 1), and the words to look up."""

    @F.arrow_udf("classes binary, n_known long, log_counts double, others array<binary>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        place, held_class, held_log = (shared.value[name] for name in ("place", "classes", "logs"))
        for batch in texts:
            columns: tuple[list, ...] = ([], [], [], [])
            for text in batch:
                words = tokens(text.as_py())
                found = np.fromiter((place.get(w, -1) for w in words), np.int64, len(words))
                missing = np.flatnonzero(found < 0)
                others = [words[i] for i in missing]
                # The last entry stands for words that are not held: its logarithm is zero.
                classes = held_class[found]
                classes[missing] = [ending_class(w) for w in others]
                columns[0].append(classes.tobytes())
                columns[1].append(len(words) - len(others))
                columns[2].append(float(held_log[found].sum()))
                columns[3].append(others)
            types = (pa.binary(), pa.int64(), pa.float64(), pa.list_(pa.binary()))
            yield pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["classes", "n_known", "log_counts", "others"],
            )

    return encode(text)


def _frequent_words(counts: DataFrame) -> dict[bytes, int]:
    """The most frequent words and their counts, in that order; about ``HELD_WORDS`` at most.

    A count that few enough words exceed is estimated first, so that no task
    sorts the words of the others.
    """
    words = counts.count()
    if words > HELD_WORDS:
        bound = counts.agg(F.percentile_approx("n", 1 - HELD_WORDS / words, 100_000)).first()[0]
        counts = counts.where(F.col("n") > bound)
    top = counts.toArrow()
    pairs = zip(top.column("word").to_pylist(), top.column("n").to_pylist(), strict=True)
    return dict(sorted(pairs, key=lambda pair: (-pair[1], pair[0])))


def score_texts(docs: DataFrame, training: Column, id_column: str = "doc_id", text_column: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Train on the documents where ``training`` holds and score all.

    One row per document: ``id``, ``training``, ``n_tokens``, ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability by single-word frequencies) and ``score`` (log10 probability by
    the model).  Null and empty texts consist of the end token.  Repeated rows
    are documents of their own.  Without training texts every word is unknown.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_column).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_column).cast("binary").alias("text")
    )
    counted = texts.where("training").select("text").mapInArrow(_word_counts, "word binary, n long")
    counts = written(spark, "word_counts", counted.groupBy("word").agg(F.sum("n").alias("n")))

    held = _frequent_words(counts)
    own = {END: 0}
    for word in held:
        if word != END and len(own) <= OWN_CLASSES:
            own[word] = len(own)
    classes = WordClasses(own)

    @F.arrow_udf("int")
    def class_of(words: pa.Array) -> pa.Array:
        return pa.array([classes.of(w.as_py()) for w in words], pa.int32())

    totals = counts.groupBy(class_of("word").alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
    tokens_of, words_of = np.zeros(N_CLASSES), np.zeros(N_CLASSES)
    for row in totals:
        tokens_of[row["class"]], words_of[row["class"]] = row["n"], row["words"]
    n_tokens, n_words = int(tokens_of.sum()), int(words_of.sum())
    # A class emits each of its words by count plus one, and unknown words with what one word unseen would get.
    class_sizes = np.log10(tokens_of + words_of + 1)
    class_share = (tokens_of + 1) / (tokens_of + 1).sum()

    shared = spark.sparkContext.broadcast(
        {
            "place": {word: i for i, word in enumerate(held)},
            "classes": np.array([*map(classes.of, held), 0], np.int16),
            "logs": np.log10([*(n + 1 for n in held.values()), 1]),
        }
    )
    encoded = written(
        spark,
        "encoded_texts",
        texts.select(F.monotonically_increasing_id().alias("row"), "id", "training", _encode(F.col("text"), shared).alias("e")).select(
            "row", "id", "training", "e.*"
        ),
    )
    model = HiddenMarkovModel.new(class_share)
    for _ in range(rounds if n_tokens else 0):
        model = model.updated(_baum_welch_round(encoded.where("training"), model), class_share)

    @F.arrow_udf("n_tokens long, log_likelihood double")
    def likelihood(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            sequences = [np.frombuffer(t.as_py(), dtype=np.int16) for t in batch]
            found = model.log_likelihoods(sequences) / np.log(10) if sequences else np.zeros(0)
            words = np.array([class_sizes[s].sum() for s in sequences])
            yield pa.StructArray.from_arrays(
                [pa.array([len(s) for s in sequences], pa.int64()), pa.array(found - words)], names=["n_tokens", "log_likelihood"]
            )

    others = encoded.select("row", F.explode("others").alias("word")).join(counts, "word").groupBy("row")
    others = others.agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return (
        encoded.select("row", "id", "training", "n_known", "log_counts", likelihood("classes").alias("l"))
        .join(others, "row", "left")
        .select(
            "id",
            "training",
            "l.n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            F.lit(n_tokens).cast("long").alias("train_tokens"),
            (log_counts - F.col("l.n_tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"),
            (log_counts + F.col("l.log_likelihood")).alias("score"),
        )
    )
