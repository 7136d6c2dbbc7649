"""Lines that repeat across documents, exactly or with a few edits.

A line is cut into one segment more than the edits allowed, so a line within
that distance contains at least one segment unharmed.  Each distinct line offers
its segments to an index, keyed by its length, and looks up the substrings at
which a segment of a line as long or a little shorter could lie.  Pairs that meet,
and whose letter counts are close enough for so few edits, are verified by a
bit-parallel edit distance that keeps to the band around the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged


def within(a: str, b: str, edits: int) -> bool:
    """Whether the two texts are at most ``edits`` insertions, deletions or
    replacements apart."""
    if abs(len(a) - len(b)) > edits:
        return False
    start, most = 0, min(len(a), len(b))
    while start < most and a[start] == b[start]:
        start += 1
    end = 0
    while end < most - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    # reached[e]: lengths of a's beginnings that e edits turn into what is read
    # of b.  With e edits a length strays e places from the diagonal at most.
    reached = [(2 << e) - 1 for e in range(edits + 1)]
    for c in b:
        hits, before, new = places.get(c, 0), 0, 0
        for e, old in enumerate(reached):
            new = (old & hits) << 1 | before | before << 1 | new << 1
            before, reached[e] = old, new
        if not new:
            return False
    return bool(reached[-1] >> len(a) & 1)


def _segment(line: Column, length: Column, segment: int, start: Column, stop: Column) -> Column:
    return F.xxhash64(F.lit(segment), length, F.substring(line, start + 1, stop - start))


def _keys(line: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """What a line offers to the index, and what it looks up there."""
    parts, offered, asked = edits + 1, [], []
    for shorter in range(edits + 1):
        length = F.char_length(line) - shorter
        for i in range(parts):
            start, stop = (F.floor(length * F.lit(k) / parts).cast("int") for k in (i, i + 1))
            if not shorter:
                offered.append(_segment(line, length, i, start, stop))
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                asked.append(_segment(line, length, i, start + shift, stop + shift))
    return offered, asked


def letter_signs(text: str) -> np.ndarray:
    """30 bits for each line: how often the characters of 15 classes stand there.

    Counts are taken modulo four in Gray code, so a count that is one higher or
    lower changes one bit, and an edit at most two.  Spaces aren't counted.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    line, seen = np.cumsum(codes == ord("\n")), codes > ord(" ")
    counts = np.bincount(line[seen] * 15 + codes[seen] % 15, minlength=15 * (text.count("\n") + 1)).reshape(-1, 15) % 4
    return ((counts ^ counts >> 1) << np.arange(0, 30, 2)).sum(axis=1).astype(np.int32)


def _compare(docs: DataFrame, id_col: str, text_col: str, edits: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Every line that isn't blank, the first places of the distinct ones, the
    pairs of these within ``edits`` edits, and the texts of lines that may have one."""

    @F.pandas_udf("array<int>")
    def signs(texts: pd.Series) -> pd.Series:
        return texts.map(letter_signs)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def split_up(*parts: Column) -> DataFrame:
        lines = texts.select("id", F.posexplode(F.arrays_zip(F.split("text", "\n").alias("line"), *parts)).alias("no", "of")).select("id", "no", "of.*")
        return lines.withColumn("line", F.trim("line")).where(F.col("line").rlike(r"\S")).withColumns({"h1": F.xxhash64("line"), "h2": F.hash("line")})

    lines = split_up()
    # Only hashes are shuffled; the texts of the few lines that need a closer look are fetched later.
    distinct = lines.groupBy("h1", "h2").agg(F.min(F.struct("id", "no")).alias("first"))
    offered, asked = _keys(F.col("line"), edits)
    keys = F.struct("sign", F.array(*offered).alias("offered"), F.array_distinct(F.array(*asked)).alias("asked"))
    compared = split_up(signs("text").alias("sign")).where(F.char_length("line") > edits).groupBy("h1").agg(F.min(keys).alias("k"))
    index = compared.select(F.col("h1").alias("a"), F.col("k.sign").alias("a_sign"), F.explode("k.offered").alias("segment"))
    lookups = compared.select(F.col("h1").alias("b"), F.col("k.sign").alias("b_sign"), F.explode("k.asked").alias("segment"))
    alike = F.bit_count(F.col("a_sign").bitwiseXOR(F.col("b_sign"))) <= 2 * edits
    met = index.join(lookups, (index["segment"] == lookups["segment"]) & (F.col("a") != F.col("b")) & alike)
    met = staged(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "near-lines")
    ends = staged(met.select(F.explode(F.array("a", "b")).alias("h1")).distinct(), "near-line-ends")
    close = staged(lines.join(ends, "h1", "left_semi").groupBy("h1", "h2").agg(F.min(F.struct("id", "no", "line")).alias("first")), "near-line-texts")

    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[[within(x, y, edits) for x, y in zip(batch["a_line"], batch["b_line"], strict=True)]].drop(columns=["a_line", "b_line"])

    side = lambda s: close.select(F.col("h1").alias(s), F.col("h1").alias(f"{s}1"), F.col("h2").alias(f"{s}2"), F.col("first").alias(f"{s}_first"))
    pairs = met.join(side("a"), "a").join(side("b"), "b").select("a1", "a2", "b1", "b2", (F.col("a_first") < F.col("b_first")).alias("a_earlier"), F.col("a_first.line").alias("a_line"), F.col("b_first.line").alias("b_line"))
    links = pairs.mapInPandas(verified, "a1 long, a2 int, b1 long, b2 int, a_earlier boolean")
    return lines, distinct, links, close


def near_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2) -> DataFrame:
    """One row per document: (id, n_lines, n_copies, n_near, n_links, dropped_lines).

    A line is a copy if the same line stands earlier (in a smaller id, or higher
    up), and near if a line within ``edits`` edits first stands earlier; both are
    in ``dropped_lines``, the numbers from 0 of lines to leave out.  ``n_links``
    sums, over a document's lines, the other distinct lines within the distance.
    Spaces around a line don't count, and blank lines are left alone.  A line of
    up to ``edits`` characters can only be a copy: so many edits turn it into any
    other as short.
    """
    filled, distinct, links, _ = _compare(docs, id_col, text_col, edits)
    end = lambda s, later: F.struct(F.col(f"{s}1").alias("h1"), F.col(f"{s}2").alias("h2"), later.alias("later"))
    both = links.select(F.explode(F.array(end("a", ~F.col("a_earlier")), end("b", F.col("a_earlier")))).alias("e")).select("e.*")
    linked = both.groupBy("h1", "h2").agg(F.count("*").alias("links"), F.max("later").alias("near"))
    known = distinct.select("h1", "h2", F.struct("first.id", "first.no").alias("first")).join(linked, ["h1", "h2"], "left")
    judged = filled.select("id", "no", "h1", "h2").join(known, ["h1", "h2"])
    copy = F.struct("id", "no") != F.col("first")
    per_doc = judged.groupBy("id").agg(
        F.sum(copy.cast("long")).alias("n_copies"), F.sum((~copy & F.coalesce("near", F.lit(False))).cast("long")).alias("n_near"),
        F.sum("links").alias("n_links"), F.array_sort(F.collect_list(F.when(copy | F.col("near"), F.col("no")))).alias("dropped_lines"),
    )
    none = F.lit(0).cast("long")
    counted = docs.select(F.col(id_col).alias("i"), F.size(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n")).cast("long").alias("n_lines"))
    return counted.join(per_doc, F.col("i") == F.col("id"), "left").select(
        F.col("i").alias(id_col), "n_lines", *(F.coalesce(c, none).alias(c) for c in ("n_copies", "n_near", "n_links")), F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines")
    )


def linked_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 2) -> tuple[DataFrame, DataFrame]:
    """Which lines belong together: the places of each line, and the pairs.

    The first frame, (id, no, first_id, first_no), tells for every line that isn't
    blank where the same line first stands.  The second, (first_id, first_no, line,
    near_id, near_no, near_line), has each two different lines within ``edits``
    edits once, by their first places, the earlier one first.
    """
    filled, distinct, links, close = _compare(docs, id_col, text_col, edits)
    places = filled.join(distinct, ["h1", "h2"]).select(F.col("id").alias(id_col), "no", F.col("first.id").alias("first_id"), F.col("first.no").alias("first_no"))
    side = lambda s: close.select(F.col("h1").alias(f"{s}1"), F.col("h2").alias(f"{s}2"), F.col("first").alias(s))
    ends = links.join(side("a"), ["a1", "a2"]).join(side("b"), ["b1", "b2"]).select(F.least("a", "b").alias("x"), F.greatest("a", "b").alias("y"))
    names = ("first_id", "first_no", "line", "near_id", "near_no", "near_line")
    return places, ends.select(*(F.col(c).alias(n) for c, n in zip(("x.id", "x.no", "x.line", "y.id", "y.no", "y.line"), names, strict=True)))
