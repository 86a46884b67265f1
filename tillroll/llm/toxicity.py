"""Toxicity by multiple-instance learning.

Labels exist for documents only.  Each sentence gets a logistic score from its
words, and a passage is toxic unless every sentence in it is clean (noisy-or).
Sentences without a known feature say nothing and stay out of it.  A document
is as toxic as its worst passage, so stray mild words do not add up over the
length of a book.  Training on document labels by the same rule teaches the
sentence scores, which then point out the offending sentences.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import sample_rows

#: Labelled documents used for training at most.
MAX_TRAINING = 6_000
CACHED_WORDS = 500_000
#: Neighbouring sentences whose evidence adds up.
PASSAGE = 64
#: A sentence ends at a line break or after a full stop, question or exclamation mark.
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> list[str]:
    """The word itself and its beginnings, which inflected forms share."""
    return [word, *(word[:n] + "-" for n in range(4, min(8, len(word) + 1)))]


@dataclass
class SentenceModel:
    """Log-odds that every sentence with known features starts from, and what each feature adds."""

    base: float
    features: dict[str, float]

    def __post_init__(self):
        self.words: dict[str, float] = {}

    def _weight(self, word: str) -> float:
        if len(self.words) >= CACHED_WORDS:
            self.words.clear()
        weight = sum(self.features.get(f, 0.0) for f in word_features(word))
        self.words[word] = weight
        return weight

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Document score, and (start, end, score) of the sentences likelier toxic than not."""
        known = self.words.get
        worst, passage, found = 0.0, deque(), []
        for n, sentence in enumerate(SENTENCE.finditer(text)):
            odds, telling = self.base, False
            for word in set(WORD.findall(sentence[0].lower())):
                weight = known(word)
                if weight is None:
                    weight = self._weight(word)
                if weight:
                    odds, telling = odds + weight, True
            if not telling:
                continue
            passage.append((n, np.logaddexp(0, odds)))
            while passage[0][0] <= n - PASSAGE:
                passage.popleft()
            worst = max(worst, sum(toxic for _, toxic in passage))
            if odds > 0:
                found.append((sentence.start(), sentence.end(), float(1 / (1 + np.exp(-odds)))))
        return float(1 - np.exp(-worst)), found


def _worst_passages(evidence: np.ndarray, first: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evidence of each document's worst passage, and which sentences lie in one.

    The passage that ends at sentence i begins at ``first[i]``; documents begin
    at ``starts``.
    """
    total = np.append(0, np.cumsum(evidence))
    passages = total[1:] - total[first]
    worst = np.maximum.reduceat(passages, starts)
    ends = np.flatnonzero(passages == np.repeat(worst, np.diff(np.append(starts, len(first)))))
    ends = ends[np.unique(np.searchsorted(starts, ends, "right"), return_index=True)[1]]
    borders = np.bincount(first[ends], minlength=len(first) + 1) - np.bincount(ends + 1, minlength=len(first) + 1)
    return worst, np.cumsum(borders)[:-1] > 0


def fit_sentences(texts: list[str], labels: list[int], rounds: int = 120, decay: float = 2e-4) -> SentenceModel:
    """Fit sentence scores to document labels by noisy-or likelihood of the worst passage (Adam, all documents per step)."""
    truth = np.asarray(labels, dtype=float)
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, labels, strict=True):
        seen[label].update({f for w in set(WORD.findall(text.lower())) for f in word_features(w)})
    # Most sentences are clean, so only features that are more frequent in toxic documents carry evidence.
    odds = 2 * truth.sum() / max(1, len(texts) - truth.sum())
    telling = sorted(f for f, n in seen[1].items() if n + seen[0][f] >= 3 and n > odds * seen[0][f])
    index = {f: i for i, f in enumerate(telling)}
    seen.clear()
    known: dict[str, list[int]] = {}
    owner, place, at, word = array("q"), array("q"), array("q"), array("q")
    for d, text in enumerate(texts):
        for n, sentence in enumerate(SENTENCE.findall(text)):
            before = len(word)
            for w in set(WORD.findall(sentence.lower())):
                ids = known.get(w)
                if ids is None:
                    ids = known[w] = [index[f] for f in word_features(w) if f in index]
                if ids:
                    word.extend(ids)
                    at.extend([len(owner)] * len(ids))
            if len(word) > before:
                owner.append(d)
                place.append((d << 32) + n)
    if not owner:
        return SentenceModel(-7.0, {})
    owner, place, at, word = (np.frombuffer(x, dtype=np.int64) for x in (owner, place, at, word))
    first = np.searchsorted(place, place - PASSAGE, "right")
    told, starts = np.unique(owner, return_index=True)
    weights, base = np.zeros(len(index) + 1), -7.0
    weights[-1] = base
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, rounds + 1):
        odds = weights[-1] + np.bincount(at, weights[word], len(owner))
        chance = 1 / (1 + np.exp(-odds))
        worst, inside = _worst_passages(np.logaddexp(0, odds), first, starts)
        toxic = np.zeros(len(texts))
        toxic[told] = np.clip(-np.expm1(-worst), 1e-9, 1)
        # Gradient of the log-likelihood in each sentence's log-odds.
        slope = inside * np.where(truth[owner] == 1, chance * (1 / toxic[owner] - 1), -chance)
        gradient = np.append(np.bincount(word, slope[at], len(index)), slope.sum()) / max(1, len(texts))
        gradient[:-1] -= decay * np.sign(weights[:-1])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(weights[-1]), {f: float(weights[i]) for f, i in index.items() if abs(weights[i]) > 0.3})


def train_toxicity(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", size: int = MAX_TRAINING
) -> SentenceModel:
    """Train on up to ``size`` labelled documents, chosen by the hash of their id.

    Rows with a null text or label are left out.  With no labelled row the
    model scores every text near zero.
    """
    usable = labelled.where(F.col(label_column).isin(0, 1) & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")
    )
    rows = sample_rows(usable, size, F.col("id"), "text", "label")
    return fit_sentences([text for text, _ in rows], [label for _, label in rows])


def toxicity_column(text: Column, model: SentenceModel) -> Column:
    """Struct of ``score`` and ``sentences`` (start, end, score of each offending one, in characters)."""
    base, features = model.base, model.features

    @F.arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = SentenceModel(base, features)
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in texts:
            rows = [scorer.score(text.as_py() or "") for text in batch]
            found = [[{"start": a, "end": b, "score": c} for a, b, c in spans_of] for _, spans_of in rows]
            yield pa.StructArray.from_arrays(
                [pa.array([s for s, _ in rows], pa.float64()), pa.array(found, spans)], names=["score", "sentences"]
            )

    return score(text)


def score_toxicity(docs: DataFrame, model: SentenceModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5) and offending ``sentences``.

    Null and empty texts have no sentence and score 0.  Repeated rows get equal
    scores each.
    """
    scored = docs.select(F.col(id_column).alias("id"), toxicity_column(F.col(text_column), model).alias("result"))
    return scored.select(
        "id", "result.score", (F.col("result.score") >= 0.5).cast("int").alias("predicted"), "result.sentences"
    )


def drop_toxic(docs: DataFrame, model: SentenceModel, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents whose score is 0.5 or more; all columns stay as they are."""
    return docs.where(toxicity_column(F.col(text_column), model)["score"] < 0.5)
