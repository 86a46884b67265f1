"""Repeated passages against their definition, over small texts that the tests make up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from tillroll.llm import repeated_text


def by_definition(texts: list[bytes], span: int) -> list[tuple]:
    counts = Counter(text[i : i + span] for text in texts for i in range(len(text) - span + 1))
    result = []
    for text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - span + 1):
            if counts[text[i : i + span]] > 1:
                gone[i : i + span] = [True] * span
        result.append((bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone)))
    return result


def made_up_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(10, 90))) for _ in range(6)]
    texts = ["", "a" * 15, "a" * 300, "ab" * 40, "x" * 11]
    for _ in range(60):
        parts = [rng.choice((rng.choice(passages), f"{rng.random()}"[2:], rng.choice(passages)[3:40])) for _ in range(rng.randrange(5))]
        texts.append("".join(parts))
    return texts + texts[10:14] * 3


def found(docs) -> list[tuple]:
    rows = repeated_text.remove_repeated_text(docs, span=12).collect()
    assert all(r.n_bytes == len(r.kept) + sum(part.end - part.start for part in r.removed) for r in rows)
    assert all(a.end < b.start for r in rows for a, b in zip(r.removed, r.removed[1:], strict=False))
    return sorted((r.id is None, r.id, bytes(r.kept)) for r in rows)


@pytest.mark.parametrize("limits", [(4096, 1 << 20, 4096), (2, 50, 7)])
def test_removed_bytes_equal_the_definition(make, monkeypatch, limits):
    for name, value in zip(("KEY_STRETCHES", "TRANSFORM_BYTES", "STRETCH"), limits, strict=True):
        monkeypatch.setattr(repeated_text, name, value)
    texts = made_up_texts(limits[0])
    docs = make([(i, text, "s") for i, text in enumerate(texts)] + [(None, None, None)])
    expected = by_definition([text.encode() for text in texts], 12)
    assert found(docs) == [(False, i, kept) for i, (kept, _) in enumerate(expected)] + [(True, None, b"")]
    assert any(gone for _, gone in expected)


@pytest.mark.parametrize("span", [4, 12, 33])
def test_single_windows_equal_a_count(span):
    texts = [text.encode() for text in made_up_texts(span) if len(text.encode()) >= span]
    counts = Counter(text[i : i + span] for text in texts for i in range(len(text) - span + 1))
    expected = [[i for i in range(len(t) - span + 1) if counts[t[i : i + span]] == 1] for t in texts]
    assert [starts.tolist() for starts in repeated_text.single_windows(texts, span)] == expected


def test_stretches_cover_every_window_once():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 99, 90_000, dtype=np.uint8).tobytes() + b"z" * 9000 + bytes(range(256))
    key, start, length = repeated_text.stretches(text, 400)
    assert start[0] == 0 and (start[1:] == start[:-1] + length[:-1] - 399).all() and start[-1] + length[-1] == len(text)
    assert length.max() <= repeated_text.STRETCH + 399
    again = repeated_text.stretches(b"..." + text[500:], 400)
    assert set(zip(again[0][3:].tolist(), again[2][3:].tolist(), strict=True)) <= set(zip(key.tolist(), length.tolist(), strict=True))


def test_empty_table_and_clashing_columns(make):
    assert repeated_text.remove_repeated_text(make([])).count() == 0
    docs = make([(1, "the same twelve bytes", "s"), (1, "the same twelve bytes", "s")]).withColumnRenamed("source", "doc")
    assert found(docs) == [(False, 1, b"")] * 2
