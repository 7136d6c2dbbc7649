"""Mixing sources to target weights.

Sources share a budget of words by weight, but none is repeated more than
``max_epochs`` times: capped water-filling clamps those that would be and shares
the excess among the others, until none is above its cap.  Whole repetitions
take every document; the rest of a target is a seeded sample of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.common import staged

#: Slices of the seeded order of a source; only one slice is ordered row by row.
SLICES = 4096
#: Documents above this share of their source, of which there are at most a
#: hundred, are drawn first, largest first, each draw making up for those before
#: it; so no long document carries the sample far from its target.
LARGE_SHARE = 0.01


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sized(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, source, size in words), counted once and kept for several passes."""
    return staged(docs.select(id_col, source_col, word_count(F.col(text_col)).alias("size")), "sizes")


def fill_to_caps(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """``sources`` (weight, source_size) with ``target``: its weight's share of
    ``total``, at most ``max_epochs`` times its size.  Only sums reach the
    driver program, whatever the number of sources."""
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        s = sources.agg(
            F.sum(F.when(full, cap).otherwise(0.0)).alias("fixed"),
            F.sum(F.when(~full, F.col("weight")).otherwise(0)).alias("free"),
            F.sum(full.cast("int")).alias("clamped"),
        ).first()
        if not s.free or s.clamped == clamped:
            break
        level, clamped = (total - s.fixed) / s.free, s.clamped
    return sources.withColumn("target", F.when(cap <= F.col("weight") * level, cap).otherwise(F.col("weight") * level) if clamped >= 0 else cap)


def repetitions(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", source_col: str = "source", size_col: str = "size", max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """(id, size, source_size, target, repetitions) for every row of ``docs``.

    ``weights`` has one row per source (columns source, weight); null is a
    source of its own.  ``docs`` is read several times and should be cheap to
    read.  Sizes of zero are allowed; an empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(size_col).alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = staged(sizes.join(weights.select(F.col("source").alias("s"), "weight"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    targets = staged(fill_to_caps(sources, float(total), max_epochs), "source-targets").select(F.col("source").alias("s"), "source_size", "target")
    targets = targets.withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) / float(1 << 53)
    drawn = (
        rows.join(targets, F.col("source").eqNullSafe(F.col("s"))).drop("s")
        .withColumns({"whole": F.floor("ratio"), "part": F.col("ratio") - F.floor("ratio"), "draw": draw, "large": F.col("size") > F.col("source_size") * LARGE_SHARE})
        .withColumn("slice", F.floor(F.col("draw") * SLICES).cast("int"))
    )
    large = drawn.where("large").groupBy("source").agg(F.array_sort(F.collect_list(F.struct((-F.col("size")).alias("order"), "id", "size", "part", "draw", (F.col("part") * F.col("source_size")).alias("wanted")))).alias("documents"))
    owed = lambda s, x: s["owed"] + x["size"] * x["part"]
    taken = lambda s, x: (owed(s, x) >= x["size"] * x["draw"]) & (s["words"] + x["size"] <= x["wanted"])
    start = F.struct(F.lit(0.0).alias("owed"), F.expr("transform(slice(documents, 1, 0), d -> d.id)").alias("ids"), F.lit(0).cast("long").alias("words"))
    picked = F.aggregate("documents", start, lambda s, x: F.struct(
        (owed(s, x) - F.when(taken(s, x), x["size"]).otherwise(0)).alias("owed"),
        F.when(taken(s, x), F.concat(s["ids"], F.array(x["id"]))).otherwise(s["ids"]).alias("ids"),
        (s["words"] + F.when(taken(s, x), x["size"]).otherwise(0)).alias("words"),
    ))
    large = staged(large.select(F.col("source").alias("s"), picked.alias("p")).select("s", F.col("p.ids").alias("ids"), F.col("p.words").alias("large_words")), "large-documents")
    drawn = drawn.join(large, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
    # How many words of each slice the sample still needs, from one row per slice.
    slices = drawn.where("not large").groupBy("source", "slice").agg(F.sum("size").alias("words"), F.first(F.col("part") * F.col("source_size") - F.coalesce("large_words", F.lit(0))).alias("wanted"))
    order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(F.col("source").alias("s"), F.col("slice").alias("c"), "words", (F.col("wanted") - F.coalesce(F.sum("words").over(order), F.lit(0))).alias("needed"))
    needed = drawn.join(slices, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("c")), "left").drop("s", "c")
    split = ~F.col("large") & (F.col("needed") > 0) & (F.col("needed") < F.col("words"))
    plain = needed.where(F.col("large") | ~split).withColumn("extra", F.when(F.col("large"), F.array_contains("ids", F.col("id"))).otherwise(F.col("needed") > 0))
    within = Window.partitionBy("source", "slice").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    cut = needed.where(split).withColumn("extra", F.sum("size").over(within) - F.col("size") / 2 <= F.col("needed"))
    return plain.unionByName(cut).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", (F.col("whole") + F.col("extra").cast("int")).cast("int").alias("repetitions")
    )


def cyclic_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """(source, weight): weights dealt in turn to the sources in code-point
    order, null last.  Orders one row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    return docs.select(F.col(source_col).alias("source")).distinct().select("source", weight.alias("weight"))
