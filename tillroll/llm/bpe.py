"""Byte-pair encoding by a token automaton compiled from the merge list.

The automaton reads tokens and accepts exactly the sequences that the merges
produce.  It starts with the base symbols, any of which may follow any other.
Each merge ``left right -> token`` then adds one gadget: an arc labelled
``token`` that may be entered wherever ``left`` could be, a state behind it that
may be left as ``right`` could be, and a cut of the path ``left`` then
``right``.  States and arcs keep the rank of their merge, so what they inherit
is what held at that rank and no transition has to be copied.

Every prefix of a word has at most one accepted path.  Encoding therefore takes
the longest arc that the table allows at each position and steps back where no
arc leads on.  Decoding emits the arcs' labels.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words whose tokens a Python worker remembers.
CACHED_WORDS = 300_000
PART_TEXTS = 256


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenAutomaton:
    """Deterministic automaton over token ids, compiled merge by merge."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.end = end
        self.labels = {number: token for token, number in vocab.items()}
        self.parts: dict[int, tuple[int, int, int]] = {}
        self.cuts: dict[tuple[int, int], int] = {}
        self.steps: dict[tuple[int, int], bool] = {}
        for rank, (left, right) in enumerate(merges):
            self._add_gadget(rank, vocab[left], vocab[right], vocab[left + right])
        arcs = {token: number for token, number in vocab.items() if self._reachable(number)}
        #: The arc labelled with each string, or -1 where the string only begins some label.
        self.prefixes = {token[:n]: -1 for token in arcs for n in range(1, len(token))} | arcs

    def _add_gadget(self, rank: int, left: int, right: int, token: int) -> None:
        if token in self.parts or any(p in self.parts and self.parts[p][0] > rank for p in (left, right)):
            raise ValueError("merges must make each token once, after its parts")
        self.parts[token] = (rank, left, right)
        self.cuts[left, right] = rank

    def _reachable(self, token: int) -> bool:
        """Whether the merges ever make this token; some make parts of it into others first."""
        if token not in self.parts:
            return True
        rank, left, right = self.parts[token]
        return self._reachable(left) and self._reachable(right) and self._follows(left, right, rank)

    def _follows(self, state: int, arc: int, until: int) -> bool:
        """Whether ``arc`` may leave ``state``, by the cuts of rank below ``until``."""
        # Going back in rank, undo whichever side was made last and look for a cut that held in between.
        left_until, right_until = until, until
        while True:
            cut = self.cuts.get((state, arc))
            # Equal symbols merge from the left: a merge inside the left token comes before a cut of the
            # same rank, and the cut comes before a merge inside the right token.
            if cut is not None and cut < left_until and cut <= right_until and cut < until:
                return False
            left_made = self.parts[state][0] if state in self.parts else -1
            right_made = self.parts[arc][0] if arc in self.parts else -1
            if left_made < 0 and right_made < 0:
                return True
            if left_made >= right_made:
                left_until, state = left_made, self.parts[state][2]
            else:
                right_until, arc = right_made, self.parts[arc][1]

    def step(self, state: int, arc: int) -> bool:
        """The transition table: whether ``arc`` may leave ``state``; filled as it is used."""
        known = self.steps.get((state, arc))
        if known is None:
            if len(self.steps) >= 4 * CACHED_WORDS:
                self.steps.clear()
            known = self.steps[state, arc] = self._follows(state, arc, len(self.cuts) + 1)
        return known

    def _arcs(self, word: str, start: int) -> list[tuple[int, int]]:
        """Arcs (label, stop) that match ``word`` from ``start``, shortest first."""
        find, size, arcs = self.prefixes.get, len(word), []
        for stop in range(start + 1, size):
            arc = find(word[start:stop])
            if arc is None:
                return arcs
            if arc >= 0:
                arcs.append((arc, stop))
        arc = find(word[start:] + self.end, -1)
        if arc >= 0:
            arcs.append((arc, size))
        return arcs

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-split word, given in byte symbols."""
        whole = self.prefixes.get(word + self.end, -1)
        if whole >= 0:
            return [whole]
        size, path, stops, left, steps = len(word), [], [0], [self._arcs(word, 0)], self.steps
        dead = set()
        while stops[-1] < size:
            state = path[-1] if path else -1
            options = left[-1]
            while options:
                arc, stop = options.pop()
                if stop in dead:
                    continue
                if state < 0 or steps.get((state, arc)) or ((state, arc) not in steps and self.step(state, arc)):
                    path.append(arc)
                    stops.append(stop)
                    left.append(self._arcs(word, stop) if stop < size else [])
                    break
            else:
                # Only one path leads to a position, so a position without a way on is never tried again.
                if not path:
                    raise ValueError("the vocabulary lacks a symbol of this word")
                path.pop()
                left.pop()
                dead.add(stops.pop())
        return path


class WordTokenizer:
    """Encodes texts with a word-level BPE file (lower case, white space dropped, word ends marked)."""

    def __init__(self, definition: dict):
        model = definition["model"]
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )
        split = next(p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split)
        self.symbols = dict(enumerate(byte_symbols()))
        self.known: dict[str, tuple[str, str]] = {}

    def tables(self) -> dict:
        """The compiled tokenizer in plain types, fit to be broadcast."""
        return vars(self) | {"automaton": vars(self.automaton)}

    @classmethod
    def of_tables(cls, tables: dict) -> WordTokenizer:
        """A tokenizer that uses (and goes on filling) the given tables."""
        tokenizer, automaton = cls.__new__(cls), TokenAutomaton.__new__(TokenAutomaton)
        automaton.__dict__ = tables["automaton"]
        tokenizer.__dict__ = tables | {"automaton": automaton}
        return tokenizer

    def _piece(self, piece: str) -> tuple[str, str]:
        """Ids and labels of one pre-split word, each followed by a blank."""
        path = self.automaton.encode(piece.encode("utf-8", "replace").decode("latin-1").translate(self.symbols))
        found = "".join(f"{arc} " for arc in path), "".join(self.automaton.labels[arc] + " " for arc in path)
        if len(piece) < 100:
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            self.known[piece] = found
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, their ids and their labels, each joined by one space."""
        special, known, found = self.special, self.known.get, []
        for part in self.split_special.split(text):
            if part in special:
                found.append((f"{special[part]} ", part + " "))
                continue
            if not part.isascii():
                # Lower-case character by character: a capital sigma has no special form at a word's end.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            found += [known(piece) or self._piece(piece) for piece in self.pieces.findall(part.lower())]
        ids, labels = "".join([ids for ids, _ in found]), "".join([labels for _, labels in found])
        return ids.count(" "), ids[:-1], labels[:-1]


    def decode(self, ids: list[int]) -> str:
        """The labels of token ids, joined by one space; an unknown id is an error."""
        added = {number: token for token, number in self.special.items()}
        labels = self.automaton.labels
        return " ".join(labels[i] if i in labels else added[i] for i in ids)


def read_tokenizer(path: str) -> WordTokenizer:
    """Compile a tokenizer file that lies beside the program on the Spark driver."""
    with open(path, encoding="utf-8") as file:
        return WordTokenizer(json.load(file))


def encode_column(text: Column, tables: Broadcast) -> Column:
    """Struct of ``n_tokens``, ``ids`` (decimal) and ``decoded`` (token labels), each joined by one space.

    ``tables`` are a tokenizer's, broadcast.  A Python worker keeps them, and
    the words it has seen, from task to task.  Null texts encode like empty
    ones: no tokens and two empty strings.
    """

    @F.arrow_udf("n_tokens long, ids string, decoded string")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer.of_tables(tables.value)
        # Ids and labels take several times a text's room, so they are handed on in small parts.
        for part in (batch.slice(i, PART_TEXTS) for batch in texts for i in range(0, len(batch), PART_TEXTS)):
            counts, ids, labels = zip(*(tokenizer.encode(text.as_py() or "") for text in part), strict=True)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(labels, pa.string())],
                names=["n_tokens", "ids", "decoded"],
            )

    return encode(text)


def decode_column(ids: Column, tables: Broadcast) -> Column:
    """Text of an array of token ids, as ``encode_column`` gives it under ``decoded``; a null array gives an empty text."""

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = WordTokenizer.of_tables(tables.value)
        for batch in arrays:
            yield pa.array([tokenizer.decode(ids.as_py() or []) for ids in batch], pa.string())

    return decode(ids)


def encode_documents(
    docs: DataFrame, tokenizer: WordTokenizer, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: ``id``, ``n_tokens``, ``ids`` and ``decoded`` (see ``encode_column``)."""
    tables = docs.sparkSession.sparkContext.broadcast(tokenizer.tables())
    encoded = encode_column(F.col(text_column), tables).alias("encoded")
    return docs.select(F.col(id_column).alias("id"), encoded).select("id", "encoded.*")
