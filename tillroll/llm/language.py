"""Language proportions of a document by mixture inference over character n-grams.

Each language has a trigram distribution.  A document's trigrams are a mixture
of them: expectation-maximisation estimates the proportions, and languages
whose removal costs less likelihood than the penalty allows are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import sample_rows

#: Labelled documents used for training at most, for each language about.
MAX_TRAINING = 1_500
CELLS = 1 << 16
UNKNOWN = "und"
CHUNK = 1 << 20
#: Neighbouring trigrams overlap, so a third of the likelihood is evidence of its own.
OVERLAP = 3


def letter_table() -> np.ndarray:
    """For each code point of the basic plane: its lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            codes[code] = ord(letter.lower()[0])
    return codes


def trigram_counts(text: str, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells and counts of the text's trigrams; runs of other characters count as one blank each."""
    total = np.zeros(0, dtype=np.int64)
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        basic = codes < (1 << 16)
        found = np.where(basic, letters[np.where(basic, codes, 0)], 0)
        for i in np.flatnonzero(~basic):
            if chr(codes[i]).isalpha():
                found[i] = codes[i]
        found = found[(found > 0) | np.append(True, found[:-1] > 0)]
        if not found.any():
            continue
        found = np.concatenate(([0], found, [0])).astype(np.uint32)
        mixed = (found[:-2] * np.uint32(0x9E3779B1)) ^ (found[1:-1] * np.uint32(0x85EBCA77)) ^ (found[2:] * np.uint32(0xC2B2AE3D))
        cells = np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(16), minlength=CELLS)
        total = cells if not total.size else total + cells
    where = np.flatnonzero(total)
    return where, total[where].astype(float)


def mix(chances: np.ndarray, counts: np.ndarray, rounds: int = 25) -> tuple[np.ndarray, float]:
    """Proportions of the columns of ``chances`` by expectation-maximisation, and the log-likelihood."""
    share = np.full(chances.shape[1], 1 / chances.shape[1])
    size = counts.sum()
    for _ in range(rounds):
        update = share * ((counts / (chances @ share)) @ chances) / size
        done = np.abs(update - share).max() < 1e-3
        share = update
        if done:
            break
    return share, float(counts @ np.log(chances @ share))


@dataclass
class LanguageModel:
    """Trigram distributions (cells x languages) of the named languages."""

    names: list[str]
    chances: np.ndarray

    def proportions(self, where: np.ndarray, counts: np.ndarray) -> dict[int, float]:
        """The selected languages (column numbers) and their shares."""
        chances = self.chances[where].astype(float)
        chosen = list(range(len(self.names)))
        share, likelihood = mix(chances, counts)
        penalty = OVERLAP * np.log(counts.sum() + 1) / 2
        alone = counts @ np.log(chances)
        best = int(alone.argmax())
        # No set of languages can win where all of them together gain at most one penalty.
        if likelihood - alone[best] <= penalty:
            chosen, share, likelihood = [best], np.ones(1), float(alone[best])
        while len(chosen) > 1:
            out = int(share.argmin())
            fewer = chosen[:out] + chosen[out + 1 :]
            new_share, new_likelihood = mix(chances[:, fewer], counts)
            if likelihood - new_likelihood > penalty:
                break
            chosen, share, likelihood = fewer, new_share, new_likelihood
        return dict(zip(chosen, share.tolist(), strict=True))


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Trigram distributions, smoothed by the distribution over all languages."""
    names = sorted(set(languages))
    letters = letter_table()
    counts = np.zeros((CELLS, len(names)))
    for text, language in zip(texts, languages, strict=True):
        where, n = trigram_counts(text, letters)
        counts[where, names.index(language)] += n
    overall = counts.sum(axis=1, keepdims=True) + 0.5
    overall /= overall.sum()
    chances = (counts + 200 * overall) / (counts.sum(axis=0) + 200)
    return LanguageModel(names, chances.astype(np.float32))


def train_languages(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang", size: int = MAX_TRAINING
) -> LanguageModel:
    """Train on about ``size`` documents of each language, chosen by the hash of their id.

    Rows with a null text or language are left out.
    """
    usable = labelled.where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language")
    )
    totals = {row["language"]: row["count"] for row in usable.groupBy("language").count().collect()}
    if not totals:
        return LanguageModel([], np.zeros((CELLS, 0), dtype=np.float32))
    share = F.create_map(*(F.lit(x) for name, n in totals.items() for x in (name, size / n)))
    uniform = F.pmod(F.xxhash64(F.lit("language"), "id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = usable.where(uniform < F.element_at(share, F.col("language")))
    rows = sample_rows(chosen, 2 * size * len(totals), F.col("id"), "text", "language")
    return fit_languages([text for text, _ in rows], [language for _, language in rows])


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred``, ``score`` (its share) and ``languages`` (name and share of each selected one)."""
    names, chances = model.names, model.chances

    @F.arrow_udf("lang_pred string, score double, languages map<string, double>")
    def identify(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, letters = LanguageModel(names, chances), letter_table()
        for batch in texts:
            rows = []
            for text in batch:
                where, counts = trigram_counts(text.as_py() or "", letters)
                shares = languages.proportions(where, counts) if where.size and names else {}
                rows.append(sorted(((names[k], min(1.0, share)) for k, share in shares.items()), key=lambda x: (-x[1], x[0])))
            yield pa.StructArray.from_arrays(
                [
                    pa.array([r[0][0] if r else UNKNOWN for r in rows], pa.string()),
                    pa.array([r[0][1] if r else 0.0 for r in rows], pa.float64()),
                    pa.array(rows, pa.map_(pa.string(), pa.float64())),
                ],
                names=["lang_pred", "score", "languages"],
            )

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``lang_pred``, ``score`` and ``languages`` (see ``language_column``).

    Null texts and texts without a letter are ``und`` with score 0, as is
    every text when no language was learned.
    """
    found = language_column(F.col(text_column), model).alias("found")
    return docs.select(F.col(id_column).alias("id"), found).select("id", "found.*")
