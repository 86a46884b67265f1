"""Spelling variants against a comparison of all pairs, over words that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b))) and len(b) == len(a) + 1


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    form, rows = {}, {}
    for w, n in counts.items():
        near = sorted((-counts[v], v) for v in counts if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 2 * n else None
        rows[w] = (form[w], n, len(near), counts.get(form[w]))
    for w, row in rows.items():
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (row[0], root, *row[1:])
    return rows


def made_up_words(seed: int, letters: str) -> dict[str, int]:
    rng = random.Random(seed)
    words = {"aaaaa": 3, "x" * 3000: 3, "x" * 2999 + "y": 40, "x" * 2999: 9}
    for _ in range(60):
        word = [rng.choice(letters) for _ in range(rng.randrange(5, 12))]
        for _ in range(5):
            words["".join(word)] = rng.choice((3, 3, 4, 8, 20, 50))
            at = rng.randrange(len(word))
            word[at : at + 1] = rng.choice(([], [rng.choice(letters)], [word[at], rng.choice(letters)]))
            if rng.random() < 0.1:
                rng.shuffle(word)
    return {w: n for w, n in words.items() if len(w) >= 5}


def found(spark, counts: dict[str, int], extra=()) -> dict[str, tuple]:
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(w,) for w in extra]
    random.Random(1).shuffle(rows)
    return {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()}


@pytest.mark.parametrize("letters", ["abc", "eaéáÀz", "abcdefghijklmnopqrstuvwxyz"])
def test_variants_equal_all_pairs(spark, letters):
    counts = made_up_words(len(letters), letters)
    assert found(spark, counts, [None, "", "shrt", "rareword", "rareword"]) == expected(counts)


def test_small_cells_and_slices_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 4)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 60)
    monkeypatch.setattr(spelling, "LEAF_WORDS", 2)
    counts = made_up_words(9, "abc") | dict.fromkeys(("abcde", "abced", "abdce", "adbce", "dabce", "bacde", "baced", "eabcd", "ebacd"), 5)
    assert found(spark, counts) == expected(counts)


def test_tree_search_reaches_every_word_within_the_box():
    rng = np.random.default_rng(3)
    counts = np.zeros((500, spelling.COLUMNS), np.float32)
    counts[:, :5] = rng.integers(0, 4, (500, 5))
    tree = spelling.LetterTree(counts, 8)
    reached = {(q, m) for leaf, rows in tree.search(counts, 1, 1) for q in rows for m in tree.leaves[leaf]}
    apart = counts[:, None] - counts[None]
    close = (np.maximum(apart, 0).sum(axis=2) <= 1) & (np.maximum(-apart, 0).sum(axis=2) <= 1)
    assert set(zip(*np.nonzero(close), strict=True)) <= reached
    assert len(reached) < 500 * 500 / 2


def test_empty_table_and_words_of_a_text(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    rows = spark.createDataFrame([("The ÉTÉ-end, x2y",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spelling.text_words(rows.text)).collect()] == [["the", "ÉtÉ", "end", "x", "y"], [], []]
