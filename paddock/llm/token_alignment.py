"""Which tokens of one tokenizer stand for which of another.

A text is tokenised whole by a byte-level BPE (A) and by a BPE of pieces (B).
Where tokens of both begin with a space at the same byte, the text is cut into
windows, about a word each.  Few windows are new, so how the tokens of a window
lie over each other is worked out once and looked up by their ids afterwards.

Over the corpus, a pair of ids counts in how many documents it is linked.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paddock.llm.common import staged

#: How byte-level BPE vocabularies of this kind cut a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: An id pair as one number: id of A times this, plus id of B.
PAIR = 1 << 24
#: Windows remembered by a worker before it starts afresh.
REMEMBERED = 400_000
#: White space of so many characters goes to the slower encoder.
LONG_GAP = 50_000
#: Counted pairs sent to every executor: at most this many, of 24 bytes each.
SHARED_PAIRS = 1_000_000

NONE = np.zeros(0, np.int64)
FOUND = "row long, id {id}, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable
    Latin-1 characters stand for themselves, the other bytes, in order, for the
    letters from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Byte length of every token, and whether it begins with a space."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in tokens])


def byte_level(path: str) -> tuple[tiktoken.Encoding, Vocabulary]:
    """The encoder and vocabulary of a byte-level BPE file in JSON, whose ids
    follow the order of merges.  Special tokens are left out, so that their
    names in a text are plain text."""
    with open(path, encoding="utf-8") as file:
        held = json.load(file)
    special = {t["content"] for t in held["added_tokens"]}
    byte = byte_of_letter()
    ranks = {bytes(byte[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
    tokens = [b""] * (1 + max(ranks.values()))
    for token, i in ranks.items():
        tokens[i] = token
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}), Vocabulary(tokens)


def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, Vocabulary]:
    """The encoder and vocabulary of a file of pieces with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    shown = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in shown]
    return model, Vocabulary(tokens)


class Windows(dict):
    """From the packed ids of a window, first A's and then B's, which are numbered
    on from A's, to its groups as text and to a pair, packed too, for every two
    tokens that share bytes."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        super().__init__()
        self.of_b = len(a.tokens)
        self.size = np.concatenate((a.size, b.size))
        #: An id as text: in the middle of a group's side, and at its end.
        self.names = [f"{i}{end}" for v, last in ((a, "|"), (b, ";")) for i in range(len(v.tokens)) for end in (",", last)]

    def learn(self, keys: list[bytes]) -> None:
        """Align new windows, laid end to end as if they were one text."""
        ids = np.frombuffer(b"".join(keys), np.int32)
        a, b = ids[ids < self.of_b], ids[ids >= self.of_b]
        end_a, end_b = np.cumsum(self.size[a]), np.cumsum(self.size[b])
        ends = np.zeros(end_a[-1] + 1, np.int8)
        ends[end_a] = 1
        ends[end_b] += 2
        places = np.flatnonzero(ends)  # every stretch between two ends is one link
        by_a, by_b = (ends[places] & 1) > 0, ends[places] > 1
        pairs = (a[np.cumsum(by_a) - by_a].astype(np.int64) * PAIR + b[np.cumsum(by_b) - by_b] - self.of_b).tobytes()
        last_a, last_b = ends[end_a] == 3, ends[end_b] == 3
        names = list(map(self.names.__getitem__, by_group(2 * a + last_a, 2 * b + last_b, last_a, last_b).tolist()))

        until = np.cumsum([len(k) // 4 for k in keys])
        links = np.searchsorted(places, end_a[np.cumsum(ids < self.of_b)[until - 1] - 1], "right") * 8
        i = x = 0
        for key, j, y in zip(keys, until.tolist(), links.tolist(), strict=True):
            self[key] = "".join(names[i:j]), pairs[x:y]
            i, x = j, y


def by_group(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> np.ndarray:
    """One array of both, group by group, those of ``a`` first; the flags mark the
    last of each group."""
    upto_a, upto_b = np.append(0, np.flatnonzero(last_a) + 1), np.append(0, np.flatnonzero(last_b) + 1)
    joined = np.empty(len(a) + len(b), a.dtype)
    joined[np.arange(len(a)) + upto_b[np.cumsum(last_a) - last_a]] = a
    joined[np.arange(len(b)) + upto_a[np.cumsum(last_b) - last_b + 1]] = b
    return joined


class Aligner:
    def __init__(self, byte_file: str, piece_file: str):
        self.byte_file = byte_file
        self.encode_a, self.a = byte_level(byte_file)
        self.encode_b, self.b = pieces(piece_file)
        self.windows = Windows(self.a, self.b)

    def bytes_encoded(self, text: str) -> np.ndarray:
        if len(text) > LONG_GAP and re.search(rf"\s{{{LONG_GAP}}}", text):
            # The quick encoder runs out of stack over very long white space.
            slow = Tokenizer.from_file(self.byte_file)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.int32)
        return self.encode_a.encode_to_numpy(text, disallowed_special=()).astype(np.int32)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids by A and by B; none if either doesn't give the text's bytes back."""
        if not text:
            return NONE, NONE
        whole = " " + text
        a, b = self.bytes_encoded(whole), self.encode_b.encode(text)
        raw = whole.encode()
        # Tokens of A are stretches of the text in order, so none is lost if their bytes are as many.
        if self.a.size[a].sum() != len(raw) or b"".join(map(self.b.tokens.__getitem__, b)) != raw:
            return NONE, NONE
        return a, np.array(b, np.int32)

    def __call__(self, text: str) -> tuple[int, int, int, str, np.ndarray, np.ndarray]:
        """(tokens of A, of B, groups, the groups as text, linked pairs, how often each is)."""
        a, b = self.tokens(text)
        if not len(a):
            return 0, 0, 0, "", NONE, NONE
        end_a, end_b = np.cumsum(self.a.size[a]), np.cumsum(self.b.size[b])
        # Where a token ends and a space-marked one follows, or the text ends: by A 1, by both 3.
        marks = np.zeros(end_a[-1] + 1, np.int8)
        marks[end_a[np.append(self.a.spaced[a[1:]], True)]] = 1
        marks[end_b[np.append(self.b.spaced[b[1:]], True)]] += 2
        last_a, last_b = marks[end_a] == 3, marks[end_b] == 3
        packed = by_group(a, b + self.windows.of_b, last_a, last_b).tobytes()
        cuts = ((np.flatnonzero(last_a) + np.flatnonzero(last_b) + 2) * 4).tolist()
        keys = [packed[i:j] for i, j in zip([0, *cuts], cuts, strict=False)]
        if new := [k for k in dict.fromkeys(keys) if k not in self.windows]:
            if len(self.windows) + len(new) > REMEMBERED:
                self.windows.clear()
                new = list(dict.fromkeys(keys))
            self.windows.learn(new)
        texts, pairs = zip(*map(self.windows.__getitem__, keys), strict=True)
        groups = "".join(texts)[:-1]
        return len(a), len(b), 1 + groups.count(";"), groups, *np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)


@lru_cache(maxsize=2)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each worker process, as the vocabularies take a while to load."""
    return Aligner(byte_file, piece_file)


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, id, n_a, n_b, n_groups, n_links, groups, pairs, times) for each row.

    ``groups`` is the SHA-256 of the text ``a1,a2|b1;a3|b2,b3``: ids of A and of
    B that cover the same bytes.  ``pairs`` are the different linked ids, each
    ``a * PAIR + b``, and ``times`` how often each is linked.  The files must
    lie at the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_file, piece_file)
        for batch in batches:
            sizes, hashes, pairs, times = [], [], [NONE], [NONE]
            for text in batch.column("text"):
                n_a, n_b, n_groups, groups, linked, how_often = align(text.as_py())
                sizes.append((n_a, n_b, n_groups, how_often.sum()))
                hashes.append(hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
                pairs.append(linked)
                times.append(how_often)
            ends = pa.array(np.cumsum(list(map(len, pairs))), pa.int32())
            lists = (pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x), kind)) for x, kind in ((pairs, pa.int64()), (times, pa.int32())))
            columns = [batch.column("row"), batch.column("id"), *map(pa.array, np.array(sizes, np.int64).reshape(-1, 4).T), pa.array(hashes, pa.string()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, FOUND.format(id=rows.schema["id"].dataType.simpleString()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best): in how many documents each pair is linked, and whether
    no other pair of the same id of A is linked in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = counts.withColumn("a", F.floor(F.col("pair") / PAIR))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text", shared_pairs: int = SHARED_PAIRS) -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one row
    for each row of ``docs``, repeated ones and those without an id too.

    ``n_links`` counts the places where a token of A and one of B share bytes,
    ``n_best`` those whose pair is linked in most documents among the pairs of
    its id of A, and ``count_sum`` adds up in how many documents each is linked.
    A null or empty text, and one that a tokenizer doesn't give back byte for
    byte, has no tokens: zeros and an empty hash.

    Pairs found in very many documents go to every executor, at most
    ``shared_pairs`` of them; the rest are joined by a shuffle, in which no pair
    is common.
    """
    aligned = staged(aligned_tokens(docs, byte_file, piece_file, id_col, text_col), "aligned-tokens")
    counts = staged(pair_counts(aligned), "pair-counts")
    different, linked = counts.agg(F.count("*"), F.sum("docs")).first()
    # No more than linked / n pairs can be linked in n documents each.
    common = F.col("docs") > (0 if different <= shared_pairs else linked // shared_pairs)
    shared = F.broadcast(counts.where(common))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    totals = F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    per_row = links.join(shared, "pair").groupBy("row").agg(*totals)
    if different > shared_pairs:
        rest = links.join(shared, "pair", "left_anti").join(counts.where(~common), "pair").groupBy("row").agg(*totals)
        per_row = per_row.union(rest).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(per_row, "row", "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), F.col("groups").alias("groups_sha256"),
    )
