"""Names of products: look-alike texts against comparing all of them, and small made-up descriptions."""

from __future__ import annotations

import random
from itertools import combinations

from tillroll.operators import names


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alike_pairs_equal_comparing_all_texts(spark):
    rng = random.Random(3)
    texts = {"".join(rng.choices("ABÉ", k=rng.randint(1, 9))) for _ in range(150)}
    for _ in range(60):
        text = list("".join(rng.choices("ABCDEFGH £", k=rng.randint(10, 400))))
        for _ in range(4):
            texts.add("".join(text))
            place = rng.randrange(len(text))
            text[place : place + rng.randint(0, 1)] = rng.choice(["", "É", "Z"])
    table = spark.createDataFrame([(t,) for t in texts], "form string")
    found = [frozenset(r) for r in names.alike_pairs(table).collect()]
    expected = {frozenset(p) for p in combinations(texts, 2) if abs(len(p[0]) - len(p[1])) <= 2 and edits(*p) <= 2}
    assert len(found) == len(set(found))
    assert set(found) == expected


def test_names_link_through_others_and_by_stock_code(spark):
    rows = [("RED MUG", "1")] * 3 + [(" red  mug", "1"), ("RED MUGSS", "1"), ("RED MUGSSSS", "1"), ("BED MUG", "2"), ("BED MUG", None)]
    rows += [("  ", "1"), (None, "1"), ("LAMP", "3"), ("LAMB", "3")]
    lines = spark.createDataFrame(rows, "description string, stock_code string")
    found = {r.description: (r.product_name, r.look_alikes) for r in names.unify_names(lines).collect()}
    mug, bed, lamp = ("RED MUG", ["BED MUG"]), ("BED MUG", ["RED MUG"]), ("LAMB", [])
    assert found == {
        "RED MUG": mug, " red  mug": mug, "RED MUGSS": mug, "RED MUGSSSS": mug, "BED MUG": bed, "LAMP": lamp, "LAMB": lamp,
    }
    assert names.unify_names(lines.limit(0)).count() == 0
