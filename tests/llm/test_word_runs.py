"""Periodic runs against their definition, over short texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm import word_runs


def runs_by_definition(words: list) -> list[tuple]:
    n, found = len(words), {}
    for p in range(n // 4, 0, -1):
        start = 0
        while start + p < n:
            end = start
            while end + p < n and words[end] == words[end + p]:
                end += 1
            if end + p - start >= max(6, 4 * p):
                found[start, end + p - start] = p
            start = end + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def made_up_text(rng: random.Random) -> list[int]:
    text = []
    for _ in range(rng.randrange(6)):
        unit = [rng.randrange(rng.choice((1, 2, 3, 30))) for _ in range(rng.randrange(1, 9))]
        text += (unit * rng.randrange(1, 12))[: rng.randrange(1, 60)]
        if rng.random() < 0.3:
            text += (text[-20:] * 9)[: rng.randrange(1, 150)]
    return text


@pytest.mark.parametrize("seed", range(5))
def test_runs_equal_their_definition(seed):
    rng = random.Random(seed)
    texts = [made_up_text(rng) for _ in range(120)]
    found = word_runs.find_runs([np.array(text, np.int64) for text in texts])
    assert [[tuple(run) for run in runs.tolist()] for runs in found] == [runs_by_definition(text) for text in texts]


def test_words_that_recur_in_another_text_are_no_run():
    rng = random.Random(2)
    texts = [rng.choices(range(9), k=rng.randrange(20, 90)) for _ in range(400)] + [[9] * 7]
    found = word_runs.find_runs([np.array(text, np.int64) for text in texts])
    assert [[tuple(run) for run in runs.tolist()] for runs in found] == [runs_by_definition(text) for text in texts]


def test_extensions_equal_a_plain_comparison():
    rng = random.Random(7)
    words = [1000, *(w for _ in range(40) for w in made_up_text(rng)), 1001]
    grammar = word_runs.Grammar(np.array(words))
    pairs = [sorted(rng.sample(range(len(words)), 2)) for _ in range(3000)]

    def plain(text, x, y):
        n = 0
        while y + n < len(text) and text[x + n] == text[y + n]:
            n += 1
        return n

    x, y = np.array(pairs).T
    assert grammar.common_extension(x, y).tolist() == [plain(words, *pair) for pair in pairs]
    assert grammar.mirrored().common_extension(x, y).tolist() == [plain(words[::-1], *pair) for pair in pairs]


def test_collapsed_texts(spark):
    rows = [
        (1, "so\t" + "very " * 7 + "good", 0),
        (2, None, 0),
        (2, " \n", 0),
        (None, "é x " * 6, 0),
        (4, "a b a b a b a", 0),
        (5, "one two three " * 40_000 + "end", 0),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = [(r.id, r.text, [tuple(run) for run in r.runs]) for r in word_runs.collapse_runs(docs).collect()]
    assert found == [
        (1, "so very good", [(1, 7, 1)]),
        (2, "", []),
        (2, "", []),
        (None, "é x", [(0, 6, 1)]),
        (4, "a b a b a b a", []),
        (5, "one two three end", [(0, 120_000, 3)]),
    ]
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def test_longest_run(spark):
    runs = [[(9, 8, 2), (4, 8, 1), (0, 7, 1)], []]
    table = spark.createDataFrame([(r,) for r in runs], "runs array<struct<start: long, length: long, period: long>>")
    found = [r[0] for r in table.select(word_runs.longest_run(table.runs)).collect()]
    assert tuple(found[0]) == (4, 8, 1) and found[1] is None
