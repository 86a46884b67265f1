"""One name per product, from descriptions that differ by case, blanks and typing errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import Workspace
from .components import connected_components

# Texts are alike if at most this many characters are inserted, deleted or replaced.
MAX_EDITS = 2


def plain_form(text) -> Column:
    """The text in upper case, with single blanks between its words and none around them."""
    return F.trim(F.regexp_replace(F.upper(text), r"(?U)\s+", " "))


def _moves() -> list[tuple[int, int, int]]:
    """How a longer text can differ while two parts of the shorter one stay whole.

    Each is the difference in length and how far the first and the second
    part move.  Every step of a move takes one edit before, between or after them.
    """
    steps = range(-MAX_EDITS, MAX_EDITS + 1)
    return [
        (longer, first, second)
        for longer in range(MAX_EDITS + 1)
        for first in steps
        for second in steps
        if abs(first) + abs(second - first) + abs(longer - second) <= MAX_EDITS
    ]


def alike_pairs(forms: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct texts of ``forms.form`` at most two edits apart, each pair once.

    Two edits touch at most two of a text's four quarters, so the other text
    holds two quarters unchanged, at most two places away.  Only texts that
    share such a half are compared.
    """
    parts = MAX_EDITS + 2
    quarters = F.explode(F.expr(f"array({', '.join(f'struct({i} AS i, {j} AS j)' for i in range(parts) for j in range(i + 1, parts))})"))
    moves = F.explode(F.expr(f"array({', '.join(f'struct({n} AS longer, {a} AS i, {b} AS j)' for n, a, b in _moves())})"))

    def key(move_i: str, move_j: str) -> Column:
        def part(number: str, move: str) -> str:
            start = f"(q.{number} * size div {parts})"
            return f"substring(form, cast({start} + 1 + {move} as int), cast((q.{number} + 1) * size div {parts} - {start} as int))"

        return F.expr(f"xxhash64(size, q.i, q.j, {part('i', move_i)}, {part('j', move_j)})").alias("key")

    texts = forms.select("form").distinct()
    shorter = texts.select("form", F.length("form").alias("size"), quarters.alias("q")).select(F.col("form").alias("a"), key("0", "0"))
    longer = (
        texts.select("form", moves.alias("m"))
        .select("form", "m", (F.length("form") - F.col("m.longer")).alias("size"), quarters.alias("q"))
        # A part that would start before the text cannot be in it.
        .where(f"size >= 0 AND q.i * size div {parts} + m.i >= 0 AND q.j * size div {parts} + m.j >= 0")
        .select(F.col("form").alias("b"), key("m.i", "m.j"))
    )
    close = F.levenshtein("a", "b", MAX_EDITS) >= 0
    met = longer.join(shorter, "key").where((F.length("a") < F.length("b")) | ((F.length("a") == F.length("b")) & (F.col("a") < F.col("b"))))
    return met.where(close).select("a", "b").distinct()


def unify_names(lines: DataFrame) -> DataFrame:
    """``product_name`` and ``look_alikes`` of every description that is not blank.

    Plain forms that are alike and share a stock code name one product, and so
    do forms linked through others.  Its name is the form with the most lines,
    ties to the lowest in code point order.  ``look_alikes`` lists the names
    of other products that are alike to it, for review.
    """
    workspace = Workspace(lines.sparkSession)
    counted = lines.groupBy("description", "stock_code").agg(F.count("*").alias("n"))
    counted = counted.withColumn("form", plain_form("description")).where("form <> ''")
    counted = workspace.written("description_counts", counted)
    pairs = workspace.written("alike_names", alike_pairs(counted))
    codes = counted.where("stock_code IS NOT NULL").select("form", "stock_code").distinct()
    shared = pairs.join(codes.withColumnRenamed("form", "a"), "a").join(codes.withColumnRenamed("form", "b"), ["b", "stock_code"])
    products = connected_components(shared.select("a", "b")).select(F.col("node").alias("form"), F.col("component").alias("product"))
    sizes = counted.groupBy("form").agg(F.sum("n").alias("n")).join(products, "form", "left")
    sizes = sizes.withColumn("product", F.coalesce("product", "form"))
    best = sizes.groupBy("product").agg(F.min(F.struct(-F.col("n"), "form")).getField("form").alias("product_name"))
    named = workspace.written("product_names", sizes.select("form", "product").join(best, "product").select("form", "product_name"))

    names = named.select("product_name").distinct()
    both = pairs.union(pairs.select("b", "a")).toDF("product_name", "other")
    alike = both.join(names, "product_name").join(names.toDF("other"), "other")
    listed = alike.groupBy("product_name").agg(F.array_sort(F.collect_set("other")).alias("look_alikes"))
    nothing = F.array().cast("array<string>")
    return (
        counted.select("description", "form").distinct()
        .join(named, "form")
        .join(listed, "product_name", "left")
        .select("description", "product_name", F.coalesce("look_alikes", nothing).alias("look_alikes"))
    )
