"""Personal data: exact patterns, and a character model that adds what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Their spans also label the training windows of a bidirectional LSTM
with CRF transitions (NumPy only).  Texts are decoded in overlapping windows,
whose tags are also joined into one sequence for each text, so a span may cross
any number of windows.  Of conflicting spans the one that more windows agree on,
then the longer one, stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import sample_rows

KINDS = ("email", "ip", "card", "phone")
#: Documents that train the character model at most.
MAX_TRAINING = 1_000
WINDOW, STRIDE = 64, 32
#: Every kind holds a digit or an at sign.  Only windows that see a part of a word with one are decoded.
ANCHOR = re.compile(r"[0-9@]")
_ANCHORED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind: str, text: str) -> bool:
    """Whether a span of this kind can be what it seems."""
    digits = re.sub(r"[^0-9]", "", text)
    if kind == "email":
        return re.fullmatch(r"[^\s@]+@[^\s@]*[^\s@.]", text) is not None
    if kind == "ip":
        parts = text.split(".")
        return len(parts) == 4 and all(re.fullmatch("[0-9]+", p) and int(p[-4:]) <= 255 and not p[:-4].strip("0") for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits) and re.fullmatch(r"[0-9 .-]+", text) is not None
    return 9 <= len(digits) <= 15 and re.fullmatch(r"[+(]?[0-9 ().-]+", text) is not None


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Spans found by the patterns, by kind and then position; ends are exclusive."""
    found = [("email", *span) for span in _emails(text)]
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, *m.span()) for m in pattern.finditer(text) if is_valid(kind, m[0])]
    return found


TAGS = 1 + 2 * len(KINDS)
SYMBOLS = {c: i + 4 for i, c in enumerate("0123456789@.-_%+() \n\"'=,:;/")}
N_SYMBOLS = 4 + len(SYMBOLS)


def symbols(text: str) -> np.ndarray:
    """Input symbols: 1 lower-case letter, 2 upper-case letter, 3 other, 4 and up single characters; 0 pads."""
    return np.array([SYMBOLS.get(c) or (1 if c.islower() else 2 if c.isupper() else 3) for c in text], dtype=np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class CharacterTagger:
    """Bidirectional LSTM over characters with linear-chain CRF tags.  Tag 0 is none; each kind has a first and a next tag."""

    def __init__(self, parameters: dict[str, np.ndarray]):
        self.p = parameters

    @classmethod
    def new(cls, hidden: int = 16, seed: int = 5) -> CharacterTagger:
        rng = np.random.default_rng(seed)
        p = {}
        for way in "lr":
            p["x" + way] = rng.normal(0, 0.3, (N_SYMBOLS, 4 * hidden))
            p["h" + way] = rng.normal(0, 0.2, (hidden, 4 * hidden))
            p["o" + way] = rng.normal(0, 0.2, (hidden, TAGS))
        p["bias"], p["moves"] = np.zeros(TAGS), np.zeros((TAGS, TAGS))
        return cls(p)

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time first) of one direction, and what its gradient needs."""
        wx, wh = self.p["x" + way], self.p["h" + way]
        n = wh.shape[0]
        h = c = np.zeros((x.shape[1], n))
        states, kept = np.zeros((*x.shape, n)), []
        for t in range(len(x)) if way == "l" else reversed(range(len(x))):
            z = wx[x[t]] + h @ wh
            gate, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, previous = c, h
            c = gate[:, n : 2 * n] * c + gate[:, :n] * new
            squashed = np.tanh(c)
            h = states[t] = gate[:, 2 * n :] * squashed
            kept.append((t, gate, new, before, squashed, previous))
        return states, kept

    def scores(self, x: np.ndarray) -> tuple[np.ndarray, list]:
        """Tag scores (time, window, tag) of windows given as columns of symbols."""
        runs = [self._run(x, way) for way in "lr"]
        return runs[0][0] @ self.p["ol"] + runs[1][0] @ self.p["or"] + self.p["bias"], runs

    def _moves(self) -> np.ndarray:
        """Transition scores; a next tag only follows the first or next tag of its kind."""
        allowed = np.zeros((TAGS, TAGS))
        for tag in range(2, TAGS, 2):
            allowed[:, tag] = -1e4
            allowed[[tag - 1, tag], tag] = 0
        return self.p["moves"] + allowed

    def gradient(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags ``y`` and its gradient."""
        emit, runs = self.scores(x)
        moves, steps, size = self._moves(), len(x), x.shape[1]
        forward, backward = np.zeros_like(emit), np.zeros_like(emit)
        forward[0] = emit[0]

        def total(a: np.ndarray, axis: int) -> np.ndarray:
            top = a.max(axis=axis, keepdims=True)
            return np.log(np.exp(a - top).sum(axis=axis)) + top.squeeze(axis)

        for t in range(1, steps):
            forward[t] = emit[t] + total(forward[t - 1][:, :, None] + moves, 1)
        for t in range(steps - 2, -1, -1):
            backward[t] = total(moves + (emit[t + 1] + backward[t + 1])[:, None, :], 2)
        norm = total(forward[-1], 1)
        slope = np.exp(forward + backward - norm[:, None])
        pairs = np.zeros((TAGS, TAGS))
        for t in range(1, steps):
            pairs += np.exp(
                forward[t - 1][:, :, None] + moves + (emit[t] + backward[t])[:, None, :] - norm[:, None, None]
            ).sum(axis=0)
        np.add.at(pairs, (y[:-1].ravel(), y[1:].ravel()), -1)
        at = np.indices(y.shape)
        gold = emit[at[0], at[1], y].sum() + moves[y[:-1], y[1:]].sum()
        slope[at[0], at[1], y] -= 1
        slope /= size
        out = {"bias": slope.sum(axis=(0, 1)), "moves": pairs / size}
        for way, (states, kept) in zip("lr", runs, strict=True):
            wh, n = self.p["h" + way], states.shape[2]
            out["o" + way] = np.einsum("tbh,tbk->hk", states, slope)
            into = slope @ self.p["o" + way].T
            gx, gh = np.zeros_like(self.p["x" + way]), np.zeros_like(wh)
            dh = dc = np.zeros((size, n))
            for t, gate, new, before, squashed, previous in reversed(kept):
                dh = dh + into[t]
                dc = dc + dh * gate[:, 2 * n :] * (1 - squashed**2)
                open_gates = np.concatenate((dc * new, dc * before, dh * squashed), axis=1) * gate * (1 - gate)
                dz = np.concatenate((open_gates, dc * gate[:, :n] * (1 - new**2)), axis=1)
                np.add.at(gx, x[t], dz)
                gh += previous.T @ dz
                dh, dc = dz @ wh.T, dc * gate[:, n : 2 * n]
            out["x" + way], out["h" + way] = gx, gh
        return float((norm.sum() - gold) / size), out

    def decode(self, x: np.ndarray) -> np.ndarray:
        """The best tag sequence (time, window) of each window."""
        emit, _ = self.scores(x)
        moves, best, back = self._moves(), emit[0], []
        for t in range(1, len(x)):
            ways = best[:, :, None] + moves
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + emit[t]
        tags = [best.argmax(axis=1)]
        for step in reversed(back):
            tags.append(step[np.arange(x.shape[1]), tags[-1]])
        return np.stack(tags[::-1])


def windows(text: str, pattern: re.Pattern = _ANCHORED) -> list[int]:
    """Starts of the overlapping windows that see a match; by default, those that can see a part of a span."""
    cells = {cell for m in pattern.finditer(text) for cell in range(m.start() // STRIDE, (m.end() - 1) // STRIDE + 1)}
    return sorted({max(0, cell - back) * STRIDE for cell in cells for back in (0, 1)})


def fit_tagger(texts: list[str], rounds: int = 120, batch: int = 64, seed: int = 5) -> CharacterTagger:
    """Train on windows of ``texts``, labelled by the pattern spans (Adam)."""
    rng = np.random.default_rng(seed)
    inputs, truth = [], []
    for text in texts:
        tags = {}
        for kind, start, end in pattern_spans(text):
            first = 1 + 2 * KINDS.index(kind)
            tags |= {start: first} | {i: first + 1 for i in range(start + 1, end) if i not in tags}
        for start in windows(text, ANCHOR):
            start = max(0, start + int(rng.integers(-8, 9)))
            x = symbols(text[start : start + WINDOW])
            y = [tags.get(start + i, 0) for i in range(len(x))]
            for i, tag in enumerate(y):  # a span that begins before the window begins at its edge
                if tag and tag % 2 == 0 and (i == 0 or y[i - 1] not in (tag - 1, tag)):
                    y[i] = tag - 1
            inputs.append(np.pad(x, (0, WINDOW - len(x))))
            truth.append(np.pad(np.array(y, dtype=np.int64), (0, WINDOW - len(x))))
    tagger = CharacterTagger.new(seed=seed)
    if not inputs:
        return tagger
    x, y = np.array(inputs).T, np.array(truth).T
    mean = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    square = {k: np.zeros_like(v) for k, v in tagger.p.items()}
    for step in range(1, rounds + 1):
        chosen = rng.integers(0, x.shape[1], batch)
        _, gradient = tagger.gradient(x[:, chosen], y[:, chosen])
        for k, g in gradient.items():
            g = np.clip(g, -1, 1)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g**2
            tagger.p[k] -= 0.03 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return tagger


def tagged_spans(tags: np.ndarray) -> Iterator[Span]:
    """The spans of a tag sequence, by position."""
    for first in np.flatnonzero(tags % 2 == 1).tolist():
        end = first + 1
        while end < len(tags) and tags[end] == tags[first] + 1:
            end += 1
        yield KINDS[tags[first] // 2], first, end


def model_spans(texts: list[str], tagger: CharacterTagger) -> list[Counter]:
    """Per text: the spans that single windows see whole or that their joined tags hold, and how many agree."""
    found = [Counter() for _ in texts]
    joined = [np.zeros(len(text), dtype=np.int8) for text in texts]
    places = [(i, start) for i, text in enumerate(texts) for start in windows(text)]
    before = None
    for k in range(0, len(places), 1024):
        part = places[k : k + 1024]
        cuts = [symbols(texts[i][start : start + WINDOW]) for i, start in part]
        rows = tagger.decode(np.array([np.pad(x, (0, WINDOW - len(x))) for x in cuts]).T).T
        for (i, start), cut, row in zip(part, cuts, rows, strict=True):
            seam = 0
            if before == (i, start - STRIDE):
                # Change windows where both give the same tag, as far from their edges as possible.
                shared = min(STRIDE, len(cut))
                same = np.flatnonzero(joined[i][start : start + shared] == row[:shared])
                seam = int(same[np.abs(same - STRIDE // 2).argmin()]) if same.size else shared // 2
            joined[i][start + seam : start + len(cut)] = row[seam : len(cut)]
            before = i, start
            for kind, first, end in tagged_spans(row[: len(cut)]):
                if (first > 0 or start == 0) and (end < len(cut) or start + end == len(texts[i])):
                    found[i][kind, start + first, start + end] += 1
    for spans, tags in zip(found, joined, strict=True):
        spans.update(tagged_spans(tags))
    return found


def all_spans(texts: list[str], tagger: CharacterTagger) -> list[tuple[list[Span], list[Span]]]:
    """Per text: the pattern spans, and these with the model's valid spans that do not overlap them."""
    results = []
    for text, votes in zip(texts, model_spans(texts, tagger), strict=True):
        base = pattern_spans(text)
        taken = bytearray(len(text))
        for _, start, end in base:
            taken[start:end] = b"\1" * (end - start)
        added = []
        for (kind, start, end), _ in sorted(votes.items(), key=lambda v: (-v[1], v[0][1] - v[0][2], v[0][1])):
            while start < end and text[end - 1] in " .,-":
                end -= 1
            if is_valid(kind, text[start:end]) and not any(taken[start:end]):
                added.append((kind, start, end))
                taken[start:end] = b"\1" * (end - start)
        results.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return results


def train_tagger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = MAX_TRAINING) -> CharacterTagger:
    """Train on up to ``size`` documents that hold a digit or an at sign, chosen by the hash of their id."""
    usable = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").rlike("[0-9@]"))
    return fit_tagger([text for (text,) in sample_rows(usable, size, F.col("id"), "text")])


def spans_column(text: Column, tagger: CharacterTagger) -> Column:
    """Struct of ``base`` (pattern spans) and ``spans`` (all), each as kind, start and end in characters."""
    parameters = tagger.p
    kind = "array<struct<kind: string, start: int, end: int>>"

    @F.arrow_udf(f"base {kind}, spans {kind}")
    def find(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        model = CharacterTagger(parameters)

        def rows(found: list[list[Span]]) -> pa.Array:
            return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in row] for row in found], spans)

        for batch in texts:
            results = [([], [])] * len(batch)
            chosen = {i: value for i, text in enumerate(batch) if ANCHOR.search(value := text.as_py() or "")}
            for i, result in zip(chosen, all_spans(list(chosen.values()), model), strict=True):
                results[i] = result
            yield pa.StructArray.from_arrays([rows([r[0] for r in results]), rows([r[1] for r in results])], names=["base", "spans"])

    return find(text)


def find_personal_data(docs: DataFrame, tagger: CharacterTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, ``base`` and ``spans`` (see ``spans_column``); null texts have none."""
    found = spans_column(F.col(text_column), tagger).alias("found")
    return docs.select(F.col(id_column).alias("id"), found).select("id", "found.*")
