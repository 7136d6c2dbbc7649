"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is split into blocks.  Two fingerprints that differ in at most d
bits leave at least ``blocks - d`` blocks untouched, so close pairs meet in a
join on some set of that many blocks.  Joining on several blocks at once keeps
the join's groups small however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.common import staged
from paddock.llm.components import connected_components

SEED = 42
#: Hashes whose bits are counted at once, which bounds memory on long texts.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint as a signed integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - size + 1].tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    shingles = map(joined.__getitem__, map(slice, starts, stops))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(starts)).astype(">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        part = hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">u8")[0].astype(np.int64))


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) for every document; a null text counts as empty."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [fingerprint(t, shingle_words) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "fingerprint": np.array(marks, np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(run, f"id {kind}, fingerprint long")


def close_pairs(marks: DataFrame, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """(a, b) for all distinct fingerprints a < b at most ``max_bits`` apart.

    Each pair comes out once: it is kept only by the first set of untouched
    blocks that it shares.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    sets = list(combinations(range(blocks), blocks - max_bits))
    keys = F.array(*(F.struct(F.lit(n).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(signed(sum(masks[i] for i in s)))).alias("key")) for n, s in enumerate(sets)))
    keyed = marks.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.n", "k.key")
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first = F.lit(len(sets))
    for n, s in reversed(list(enumerate(sets))):
        first = F.when(apart.bitwiseAND(F.lit(signed(sum(masks[i] for i in s)))) == 0, n).otherwise(first)
    met = (F.col("a.n") == F.col("b.n")) & (F.col("a.key") == F.col("b.key"))
    close = (F.col("a.fingerprint") < F.col("b.fingerprint")) & (F.bit_count(apart) <= max_bits) & (first == F.col("a.n"))
    return a.join(b, met & close).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that a chain of links of at most
    ``max_bits`` bits reaches.  Documents with equal fingerprints stand for one
    another, so a large group of copies is one node.  Texts without words have
    fingerprint zero and link like any other; an empty table gives no rows.
    """
    marks = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = marks.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = connected_components(close_pairs(nodes.select("fingerprint"), max_bits))
    # A component is named by its smallest fingerprint; turn that into its smallest id.
    named = nodes.join(linked, nodes.fingerprint == linked.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = named.join(smallest, "component").select("fingerprint", "component_id")
    return marks.join(labels, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
