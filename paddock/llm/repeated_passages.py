"""Passages that repeat anywhere in a corpus, found with sparse suffix arrays.

Every string of ``length`` bytes holds the smallest hash of the 32-byte strings
in it, at the same place wherever it occurs.  Those places are anchors.  Anchors
that share their 32 bytes are gathered with the bytes around them, and form the
part of the corpus's suffix array below that common prefix.  A scan of its
longest common prefixes with a stack gives the tree of prefix intervals; within an
interval, occurrences are told apart by how they extend to the left.  An
occurrence is repeated if prefix and left extension together reach ``length``
bytes and an earlier one shares both.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PREFIX = 32
#: Documents whose anchors or surroundings are held at once.
PART = 500
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` values in a row."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - width + size], values[width - size :]) if size < width else values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of a text."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = (np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * FACTOR
    size = 1
    while size < PREFIX:
        h = (h[:-size] ^ (h[:-size] >> np.uint64(31))) * FACTOR + h[size:]
        size *= 2
    h = (h ^ (h >> np.uint64(32))) * FACTOR
    width = length - PREFIX + 1
    least = _slide(h, width, np.minimum)
    padding = np.zeros(width - 1, np.uint64)
    chosen = _slide(np.concatenate((padding, least, padding)), width, np.maximum) == h
    places = np.flatnonzero(chosen)
    return places, h[places].view(np.int64)


def common(a: bytes, b: bytes) -> int:
    return len(os.path.commonprefix((a, b)))


def intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(common prefix, first, last + 1) of each interval of sorted suffixes."""
    stack = [(0, 0)]
    for i in range(1, len(suffixes) + 1):
        depth = common(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > depth:
            inner, first = stack.pop()
            yield inner, first, i
        if not stack or stack[-1][0] < depth:
            stack.append((depth, first))


def reach(onward: list[bytes], backward: list[bytes], length: int) -> list[int]:
    """For each occurrence, in the corpus's order, the most bytes of ``onward``
    shared with an earlier one that also shares enough of ``backward`` to make
    ``length``; 0 if there is none."""
    order = sorted(range(len(onward)), key=onward.__getitem__)
    most = [0] * len(onward)
    for depth, first, last in intervals([onward[i] for i in order]):
        left = max(0, length - depth)
        earliest: dict[bytes, int] = {}
        inside = [(i, backward[i][:left]) for i in order[first:last] if len(backward[i]) >= left]
        for i, extension in inside:
            earliest[extension] = min(i, earliest.get(extension, i))
        for i, extension in inside:
            if earliest[extension] < i:
                most[i] = max(most[i], depth)
    return most


def repeated_around(onward: list[bytes], backward: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(occurrence, bytes back, bytes onward) of what stood earlier.

    Occurrences with the same surroundings repeat the first of them whole, so
    only different surroundings enter the suffix array.
    """
    first: dict[tuple[bytes, bytes], int] = {}
    for i, around in enumerate(zip(onward, backward, strict=True)):
        if first.setdefault(around, i) != i:
            yield i, len(around[1]), len(around[0])
    if len(first) > 1:
        ahead, behind = [a for a, _ in first], [b for _, b in first]
        for i, back, on in zip(first.values(), reach(behind, ahead, length), reach(ahead, behind, length), strict=True):
            if on:
                yield i, back, on


def carve(text: bytes, spans: list[tuple[int, int]]) -> tuple[int, int, str]:
    """Bytes removed, runs removed, and the digest of the rest."""
    kept, end, runs, removed = [], 0, 0, 0
    for start, stop in sorted(spans):
        if start > end or not runs:
            kept.append(text[end:start])
            runs += 1
            removed += stop - start
        elif stop > end:
            removed += stop - end
        end = max(end, stop)
    kept.append(text[end:])
    return removed, runs, sha256(b"".join(kept)).hexdigest()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) for every document.

    Removed are the bytes covered by a string of ``length`` bytes that also
    starts earlier, in a smaller id or further up.  Texts are UTF-8;
    null counts as empty; matches never cross documents.  Rows
    without an id are left out.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    # Joins on the id would each filter null ids out; done here, one shuffle of the texts serves them all.
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    # A copy of an earlier text is repeated whole; only the first one is searched.
    firsts = docs.select(F.col(id_col).alias("id"), F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256).alias("sha")).groupBy("sha").agg(F.min("id").alias("first"))
    searched = texts.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[i : i + PART] for i in range(0, len(batch), PART)):
                found = [anchors(bytes(t), length) for t in part["text"]]
                yield pd.DataFrame({
                    "id": np.repeat(part["id"].to_numpy(), [len(p) for p, _ in found]),
                    "place": np.concatenate([p for p, _ in found] or [[]]).astype(np.int32), "prefix": np.concatenate([h for _, h in found] or [[]]).astype(np.int64),
                })

    marks = searched.mapInPandas(find, f"id {kind}, place int, prefix long")
    shared = marks.withColumn("n", F.count("*").over(Window.partitionBy("prefix"))).where("n > 1")
    per_doc = shared.groupBy("id").agg(F.collect_list("place").alias("places"), F.collect_list("prefix").alias("prefixes"))

    def surround(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in (batch[i : i + PART] for i in range(0, len(batch), PART)):
                texts, places = list(map(bytes, part["text"])), list(part["places"])
                pairs = [(t, p) for t, own in zip(texts, places, strict=True) for p in own]
                yield pd.DataFrame({
                    "prefix": np.concatenate([*part["prefixes"], np.zeros(0, np.int64)]), "id": np.repeat(part["id"].to_numpy(), list(map(len, places))),
                    "place": [p for _, p in pairs], "onward": [t[p : p + length] for t, p in pairs], "backward": [t[max(0, p - length + PREFIX) : p][::-1] for t, p in pairs],
                })

    around = searched.join(per_doc, "id").mapInPandas(surround, f"prefix long, id {kind}, place int, onward binary, backward binary")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["prefix"], b["id"], b["place"], map(bytes, b["onward"]), map(bytes, b["backward"]), strict=True))
        out = []
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, ids, places, onward, backward = zip(*group, strict=True)
            out += [(ids[i], places[i] - back, places[i] + on) for i, back, on in repeated_around(list(onward), list(backward), length)]
            if len(out) > 50_000:
                yield pd.DataFrame(out, columns=["id", "start", "stop"])
                out = []
        yield pd.DataFrame(out, columns=["id", "start", "stop"])

    covered = around.repartition("prefix").sortWithinPartitions("prefix", "id", "place").mapInPandas(compare, f"id {kind}, start int, stop int")
    spans = covered.groupBy("id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = []
            for text, found, first in zip(map(bytes, batch["text"]), batch["spans"], batch["first"].notna(), strict=True):
                seen = [(0, len(text))] if not first and len(text) >= length else [(s["start"], s["stop"]) for s in found] if found is not None else []
                done.append((len(text), *carve(text, seen)))
            yield pd.DataFrame({"id": batch["id"], **{c: [d[k] for d in done] for k, c in enumerate(("n_bytes", "n_removed", "n_spans", "kept_sha256"))}})

    rows = texts.join(spans, "id", "left").join(firsts.select("first"), F.col("id") == F.col("first"), "left")
    return rows.select("id", "text", "spans", "first").mapInPandas(cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string").withColumnRenamed("id", id_col)
