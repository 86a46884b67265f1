"""Mixing sources to target weights by weighted random order.

Each document gets an exponential random key divided by its quality weight
(Efraimidis-Spirakis), so ascending keys are a weighted sample without
replacement.  A source whose target exceeds its size is taken whole as often
as that fits; the rest of its target is filled in key order until the running
number of words reaches the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.rows import numbered, written

MAX_REPEATS = 3
WEIGHTS = (5, 2, 1)
#: Quality levels; a document of level n is weighted n / LEVELS.
LEVELS = 10
#: Rows that one sorted slice of a source holds on average.
SLICE_ROWS = 50_000


def text_size(text: Column) -> Column:
    """Words of the text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_quality(text: Column) -> Column:
    """Quality level from 1 to ``LEVELS``: the share of characters that are letters or white space."""
    odd = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.greatest(F.coalesce(F.ceil(LEVELS * (1 - F.try_divide(odd, F.length(text)))), F.lit(1)), F.lit(1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``target`` words per source, from one row per source (``source``, ``source_size``).

    Sources in code point order (null last) take the weights in turn and share
    the total size.  A target stops at ``max_repeats`` times its source's size
    and the others share the excess by weight.  A source is full when its size
    per weight is low, so with sources in that order the full ones come first
    and running sums give the level of the others.  Windows here see one row
    per source, never documents.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("room", max_repeats * F.col("source_size"))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything = Window.partitionBy()
    fill = ranked.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        (F.sum("room").over(by_room) - F.col("room")).alias("room_before"),
        (F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight")).alias("weight_left"),
    ).withColumn("level", (F.col("total") - F.col("room_before")) / F.col("weight_left"))
    fits = F.when(
        F.col("level") * F.col("weight") < F.col("room"), F.struct(F.col("room_before").alias("at"), F.col("level"))
    )
    return fill.withColumn("common", F.min(fits).over(everything)["level"]).select(
        "source",
        "source_size",
        F.least(F.coalesce(F.col("common") * F.col("weight"), F.col("room")), F.col("room")).cast("double").alias("target"),
    )


def _taken(rows: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """``rows`` with their source's ``source_size`` and ``target``, and ``repeats``: how often each is taken."""
    spark = rows.sparkSession
    level_counts = [F.count_if(F.col("quality") == n).alias(f"level_{n}") for n in range(1, LEVELS + 1)]
    per_source = written(
        spark,
        "mix_sources",
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"), *level_counts),
    )
    targets = source_targets(per_source.select("source", "source_size"), weights, max_repeats)
    plan = targets.withColumnRenamed("source", "s").join(
        per_source.drop("source_size"), F.col("source").eqNullSafe(F.col("s"))
    )
    # Cut each source's keys at their expected quantiles, so that no task sorts a whole source.
    quantile = sum(
        F.col(f"level_{n}") * (1 - F.exp(-F.col("key") * (n / LEVELS))) for n in range(1, LEVELS + 1)
    ) / F.col("n_rows")
    slices = F.ceil(F.col("n_rows") / SLICE_ROWS)
    cut = written(
        spark,
        "mix_slices",
        rows.join(plan.drop("source"), F.col("source").eqNullSafe(F.col("s"))).select(
            "row", "id", "source", "size", "key", "source_size", "target",
            F.least(F.floor(quantile * slices), slices - 1).alias("slice"),
        ),
    )
    earlier = Window.partitionBy("s").orderBy("p")
    offsets = (
        cut.groupBy(F.col("source").alias("s"), F.col("slice").alias("p"))
        .agg(F.sum("size").alias("words"))
        .select("s", "p", (F.sum("words").over(earlier) - F.col("words")).alias("offset"))
    )
    inside = Window.partitionBy("source", "slice").orderBy("key", "id", "size", "row")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("epochs") * F.col("source_size")
    # The document that crosses the budget is taken if over half of it fits: the nearest sum of whole documents.
    chosen = F.col("offset") + F.col("inside") - F.col("size") / 2 < rest
    return (
        cut.withColumn("inside", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
        .withColumn("epochs", epochs.cast("long"))
        .withColumn("repeats", F.col("epochs") + chosen.cast("long"))
    )


def _keyed(docs: DataFrame, id_column: str, text_column: str, source_column: str, seed: int, keep_documents: bool) -> DataFrame:
    text = F.col(text_column)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column), text), 11) + 0.5) / float(1 << 53)
    return numbered(
        docs,
        {
            "id": F.col(id_column),
            "source": F.col(source_column),
            "size": text_size(text),
            "quality": text_quality(text),
            "key": -F.log(uniform) * LEVELS / text_quality(text),
        },
        "mix_rows",
        keep_documents,
    )


def mix_report(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """One row per document: ``id``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted).

    Null sources form one source, last in order.  Null and empty texts have
    size 0 and take nothing.  Repeated rows count as documents of their own.
    The random keys depend on the seed, id and text only, so reruns agree.
    """
    rows = _keyed(docs, id_column, text_column, source_column, seed, False)
    return _taken(rows, weights, max_repeats).select(
        "id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken")
    )


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """The mix itself: the documents of ``docs``, each repeated as often as the mix takes it."""
    rows = _keyed(docs, id_column, text_column, source_column, seed, True)
    taken = _taken(rows, weights, max_repeats).where("repeats > 0").select("row", "repeats")
    return (
        rows.select("row", "document")
        .join(taken, "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select("document.*")
    )
