"""Cutting a corpus into shards of equal bytes with a k-d tree.

The tree is built from the root down.  At every level each node is cut across
the metadata dimension along which its documents spread widest, at the weighted
median (or the matching fraction where a node holds an odd number of shards),
until every leaf is one shard.  Medians are found by counting bytes per digit of
an ordered key, so only a few thousand sums per node reach the driver program.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paddock.llm.common import staged

#: Bits of the key resolved in one pass.
DIGIT = 12
PLACE_BITS, TEXT_BITS, ROW_BITS = 16, 32, 36
#: Rows that one task numbers within a shard, about.
NUMBERED = 50_000


def _cut(rows: DataFrame, key: Column, bits: int, wanted: dict[int, float]) -> dict[int, tuple[int, float, float]]:
    """For each node the key whose running bytes reach ``wanted``, the bytes
    below that key, and the bytes of the key itself."""
    found = {n: (0, 0.0) for n in wanted}
    frame = rows.where(F.col("node").isin(list(wanted))).select("node", "size", key.alias("key"))
    for shift in range(bits - DIGIT, -1, -DIGIT):
        if shift < bits - DIGIT:
            prefix = F.create_map(*[F.lit(x) for n, (k, _) in found.items() for x in (n, k)])
            narrowed = frame.where(F.shiftright("key", shift + DIGIT) == prefix[F.col("node")])
        else:
            narrowed = frame
        digit = F.shiftright("key", shift).bitwiseAND(F.lit((1 << DIGIT) - 1))
        sums: dict[int, list[tuple[int, int]]] = {n: [] for n in wanted}
        for r in narrowed.groupBy("node", digit.alias("digit")).agg(F.sum("size").alias("bytes")).collect():
            sums[r.node].append((r.digit, r.bytes))
        last = {}
        for n, bins in sums.items():
            k, below = found[n]
            size = 0
            for d, size in sorted(bins):
                if below + size >= wanted[n] or d == max(bins)[0]:
                    break
                below += size
            found[n], last[n] = ((k << DIGIT) + (d if bins else 0), below), size
    return {n: (k, below, last[n]) for n, (k, below) in found.items()}


def kd_shards(rows: DataFrame, dimensions: list[str], shards: int | None = None, target_bytes: int | None = None, together: float = 0.01) -> DataFrame:
    """``rows`` with the column ``shard``, 0 to ``shards - 1``.

    ``rows`` needs the columns size (bytes, at least 1), text_key (a 32-bit
    number equal for equal texts) and row_key (any long), besides the numeric
    ``dimensions``, where null counts as 0.  Give ``shards``, or
    ``target_bytes`` for as many leaves as hold at most that much each.

    Equal texts lie at one point and stay in one shard, unless the copies of a
    text at a cut outweigh the share ``together`` of a shard; then they are
    divided as well, so that no group of copies can make a shard too large.
    """
    totals = rows.agg(F.sum("size").alias("bytes"), *(f(F.coalesce(F.col(d), F.lit(0)).cast("double")).alias(f"{n}{i}") for i, d in enumerate(dimensions) for n, f in (("lo", F.min), ("hi", F.max)))).first()
    if not totals.bytes:
        return rows.withColumn("shard", F.lit(0))
    shards = shards or math.ceil(totals.bytes / target_bytes)
    scaled = []
    for i, d in enumerate(dimensions):
        low, width = totals[f"lo{i}"], (totals[f"hi{i}"] - totals[f"lo{i}"]) or 1.0
        scaled.append(((F.coalesce(F.col(d), F.lit(0)).cast("double") - low) / width * ((1 << PLACE_BITS) - 1)).cast("long"))
    points = rows.withColumns({"node": F.lit(1), "place": F.array(*scaled)})
    leaves = {1: (0, shards)}  # node: first shard, number of shards
    while any(n > 1 for _, n in leaves.values()):
        open_nodes = [k for k, (_, n) in leaves.items() if n > 1]
        spread = points.where(F.col("node").isin(open_nodes)).groupBy("node").agg(
            F.sum("size").alias("bytes"), *((F.max(F.col("place")[i]) - F.min(F.col("place")[i])).alias(f"w{i}") for i in range(len(dimensions)))
        ).collect()
        if not spread:
            break
        widest = {r.node: max(range(len(dimensions)), key=lambda i, r=r: r[f"w{i}"]) for r in spread}
        weight = {r.node: r.bytes for r in spread}
        wanted = {k: weight[k] * (leaves[k][1] // 2) / leaves[k][1] for k in weight}
        chosen = F.create_map(*[F.lit(x) for item in widest.items() for x in item])
        key = F.shiftleft(F.element_at("place", chosen[F.col("node")] + 1), TEXT_BITS) + F.col("text_key")
        cuts = _cut(points, key, PLACE_BITS + TEXT_BITS, wanted)
        row_key = F.shiftrightunsigned(F.xxhash64("row_key"), 64 - ROW_BITS)
        heavy = {k: wanted[k] - below for k, (_, below, size) in cuts.items() if size > together * weight[k] / leaves[k][1]}
        within = {}
        if heavy:
            at = F.create_map(*[F.lit(x) for k in heavy for x in (k, cuts[k][0])])
            within = _cut(points.where(key == at[F.col("node")]), row_key, ROW_BITS, heavy)
        side = F.lit(0)
        for k, (cut, below, size) in cuts.items():
            if k in within:
                right = (key > cut) | ((key == cut) & (row_key > within[k][0]))
            else:  # the whole text goes to the side that it leaves nearer to its share
                right = key > cut if below + size - wanted[k] <= wanted[k] - below else key >= cut
            side = F.when(F.col("node") == k, right.cast("int")).otherwise(side)
        points = staged(points.withColumn("node", F.when(F.col("node").isin(list(cuts)), F.col("node") * 2 + side).otherwise(F.col("node"))), "kd-level")
        leaves = {k: v for k, v in leaves.items() if k not in cuts} | {
            child: part for k in cuts for first, n in [leaves[k]] for child, part in ((2 * k, (first, n // 2)), (2 * k + 1, (first + n // 2, n - n // 2)))
        }
    shard = F.create_map(*[F.lit(x) for k, (first, _) in leaves.items() for x in (k, first)])
    return points.withColumn("shard", shard[F.col("node")]).drop("node", "place")


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with ``slot``, numbering each shard from 0 without gaps.

    A shard is numbered in many pieces: rows are counted per piece, and each
    piece starts where the ones before it end.
    """
    pieces = max(1, rows.count() // NUMBERED)
    cut = rows.withColumn("piece", F.pmod(F.xxhash64("row_key", "text_key"), F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut.groupBy("shard", "piece").count().select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("row_key", "text_key")) - 1
    return cut.withColumn("place", place).join(starts, ["shard", "piece"]).withColumn("slot", F.col("start") + F.col("place")).drop("piece", "place", "start")


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_key, row_key, density): what the tree needs to know of
    each document.  Density is characters per byte, which sets scripts apart."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return staged(docs.select(
        F.col(id_col), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_key"),
        F.xxhash64(id_col).alias("row_key"), (F.char_length(text) / F.greatest(F.octet_length(text), F.lit(1))).alias("density"),
    ), "measures")
