"""Source targets and the mix drawn for them."""

from __future__ import annotations

import random
from collections import defaultdict

from tillroll.llm import mixing


def documents() -> list[tuple]:
    rng = random.Random(2)
    sizes = {"a": 5, "b": 300, "c": 200, None: 150}
    rows = [(s, " ".join(["word"] * rng.randrange(1, 30))) for s, n in sizes.items() for _ in range(n)]
    return [(i, text, s) for i, (s, text) in enumerate(rows)] + [(None, None, "a"), (7, "", "b"), (7, "", "b")]


def test_targets_share_all_words_within_three_repeats(make):
    rows = mixing.mix_report(make(documents()).selectExpr("doc_id", "text", "source")).collect()
    per_target = defaultdict(list)
    for r in rows:
        per_target[r.source_size, r.target].append(r)
    total = sum(r.size for r in rows)
    assert len(rows) == len(documents())
    assert abs(sum(target for _, target in per_target) - total) < 1e-6
    for (size, target), docs in per_target.items():
        assert target <= 3 * size
        assert abs(sum(r.taken for r in docs) - target) <= max(r.size for r in docs) / 2 + 1
        assert all(r.taken <= 3 * r.size for r in docs)
    # Source "a" is small and comes first, so it is full and the others share the rest by 2, 1 and 5.
    full, *others = sorted(target / size for size, target in per_target)[::-1]
    assert full == 3 and others


def test_reruns_agree_and_documents_repeat_as_reported(make):
    docs = make(documents())
    first, second = (sorted(map(str, mixing.mix_report(docs).collect())) for _ in range(2))
    assert first == second
    mixed = mixing.mix_documents(docs)
    taken = sum(r.taken for r in mixing.mix_report(docs).collect())
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.text_size(mixed.text).alias("n")).groupBy().sum("n").first()[0] == taken


def test_empty_table(make):
    assert mixing.mix_report(make([])).count() == 0
