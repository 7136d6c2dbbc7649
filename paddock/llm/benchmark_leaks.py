"""Benchmark questions that leaked into documents, even with other numbers.

Numbers, their units and names are replaced by typed placeholders.  Every word
with a capital may be a name, also the first of a sentence, so windows are hashed
twice: with such words as placeholders, and as they stand in lower case, which
finds copies in any case.  They are joined with those of the benchmark.  Where
most of a question's windows meet in a document, the two texts are laid side by
side: at each alignment one value of the question must always become the same
value in the document.  Windows over a slot that breaks this don't count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from operator import ne
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged

#: A number with its unit.
AMOUNT = re.compile(
    r"(\d+(?:[.,:]\d+)*)(?:\s*(%|[$€£]|(?:mm|cm|km|m|mg|g|kg|ml|l|s|min|h|mph|kmh|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|seconds?|minutes?|hours?|days?|weeks?|months?|years?|percent|degrees?)\b))?",
    re.IGNORECASE,
)
NUMBER, UNIT, NAME = b"\x01", b"\x02", b"\x03"
KEPT = bytes(c if 1 <= c <= 2 or chr(c).isalnum() or c >= 128 else 32 for c in range(256))
WINDOW = 5
#: Windows of the benchmark up to which the join sends them to every executor (20 bytes each).
SENT_WINDOWS = 2_000_000


def template(text: str) -> tuple[list[bytes], np.ndarray, list[str]]:
    """The words in lower case with placeholders for numbers and units, which of
    them have a capital, and the values of the placeholders in order."""
    values: list[str] = []

    def mark(m: re.Match) -> str:
        values.extend(v.lower() for v in m.groups() if v)
        return " \x01 \x02 " if m[2] else " \x01 "

    text = AMOUNT.sub(mark, re.sub("[\x01\x02]", " ", text))
    written, words = (t.encode("utf-8", "surrogatepass").translate(KEPT).split() for t in (text, text.lower()))
    return words, np.fromiter(map(ne, written, words), bool, len(words)), values


def windows(words: list[bytes], capital: np.ndarray) -> np.ndarray:
    """64-bit hashes of every WINDOW words in a row: a line for the words as they
    are, and one with placeholders for those with a capital.

    Where all words have one, as in headings, no wording would be left; there both
    lines are the same.
    """
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros((2, 0), np.int64)
    ids = np.fromiter(map(crc32, words), np.uint64, len(words))
    ids = np.stack((ids, np.where(capital, np.uint64(crc32(NAME)), ids)))
    total, worded = np.zeros((2, n), np.uint64), np.zeros(n, bool)
    for i in range(WINDOW):
        total = (total ^ ids[:, i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        worded |= ~capital[i : i + n]
    total[1] = np.where(worded, total[1], total[0])
    return total.view(np.int64)


def agreement(text: str, item: str) -> tuple[float, bool]:
    """The share of the item's windows that the text holds with consistent
    slots, and whether any slot has another value there."""
    words, capital, values = template(text)
    item_words, item_capital, item_values = template(item)
    amounts = lambda found, said: dict(zip((i for i, w in enumerate(found) if w in (NUMBER, UNIT)), said, strict=True))
    filled, slots = amounts(words, values), amounts(item_words, item_values)
    slots |= {i: item_words[i] for i in np.flatnonzero(item_capital).tolist()}
    asked = defaultdict(set)
    for line in windows(item_words, item_capital).tolist():
        for i, h in enumerate(line):
            asked[h].add(i)
    aligned = defaultdict(set)
    for have in windows(words, capital):
        for at in np.flatnonzero(np.isin(have, list(asked))).tolist():
            for i in asked[int(have[at])]:
                aligned[at - i].add(i)
    good, same, changed = set(), set(), set()
    for shift, places in aligned.items():
        covered = {j for i in places for j in range(i, i + WINDOW)} & slots.keys()
        pairs = {j: (NAME if item_capital[j] else item_words[j], slots[j], filled.get(j + shift, words[j + shift])) for j in covered}
        ways = defaultdict(Counter)
        for kind, old, new in pairs.values():
            ways[kind, old][new] += 1
        # What most slots of a value became counts; in a tie, that it stayed as it was.
        became = {slot: max(news, key=lambda new, slot=slot, news=news: (news[new], new == slot[1])) for slot, news in ways.items()}
        over = lambda some, places=places: {i for i in places if not some.isdisjoint(range(i, i + WINDOW))}
        moved = over({j for j, (_, old, new) in pairs.items() if old != new})
        good |= places - over({j for j, (kind, old, new) in pairs.items() if became[kind, old] != new})
        changed |= moved
        same |= places - moved
    return len(good) / max(1, len(item_words) - WINDOW + 1), bool(changed - same)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """(id, item, share, reparameterised): one row for each document and each
    benchmark item of which it holds at least ``similarity`` of the windows.

    Items of fewer than five words are too short to tell from plain prose and
    match nothing, like null or empty texts.
    """
    id_kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "windows": [np.unique(windows(*template(t or "")[:2])) for t in batch["text"]]})

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "windows": [windows(*template(t)[:2]).T.tolist() for t in batch["text"]]})

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where("text is not null").distinct()
    # Items are searched by their text, as benchmarks put together may share ids or have none.
    named = items.withColumn("key", F.xxhash64("text"))
    items = named.select(F.col("key").alias("id"), "text").dropDuplicates(["id"])
    places = items.mapInPandas(placed, "id long, windows array<array<long>>").select(F.col("id").alias("item"), F.size("windows").alias("asked"), F.posexplode("windows").alias("place", "either"))
    asked = staged(places.select("item", "asked", "place", F.explode(F.array_distinct("either")).alias("window")), "benchmark-windows")
    if asked.count() <= SENT_WINDOWS:
        asked = F.broadcast(asked)
    met = texts.mapInPandas(hashed, f"id {id_kind}, windows array<long>").select("id", F.explode("windows").alias("window")).join(asked, "window")
    likely = staged(met.groupBy("id", "item", "asked").agg(F.count_distinct("place").alias("count")).where(F.col("count") >= F.col("asked") * similarity).select("id", "item"), "likely-leaks")

    def checked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [agreement(t, i) for t, i in zip(batch["text"], batch["item_text"], strict=True)]
            yield pd.DataFrame({"id": batch["id"], "item": batch["item"], "share": [x[0] for x in found], "reparameterised": [x[1] for x in found]})

    pairs = likely.join(texts, "id").join(items.select(F.col("id").alias("item"), F.col("text").alias("item_text")), "item").select("id", "item", "text", "item_text")
    leaks = pairs.mapInPandas(checked, f"id {id_kind}, item long, share double, reparameterised boolean")
    names = named.select(F.col("key").alias("item"), F.col("id").alias("name"))
    return leaks.where(F.col("share") >= similarity).join(names, "item").select(F.col("id").alias(id_col), F.col("name").alias(item_col), "share", "reparameterised")
