"""Aligned tokens against comparing every two tokens of a text."""

import hashlib
import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from paddock.llm import token_alignment as ta

# Made-up texts: null, empty, white space, several scripts, marks that tokenizers treat in their own way.
TEXTS = [
    None, "", " ", "\n\n", "a", "hello there, hello  there", "The cat's 1234 tails\t\tand   more", "日本語のテキスト and more 🎉🎉", "é̂  ñ İ ǅ ½", "▁lost", "nul\0byte",
    "<|endoftext|> <s> </s> <unk> <0x41>", "﻿x\u0085y z", "x" * 700, "hello there, hello  there", "Unbelievably, internationalisation worked. " * 20,
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plainly(align, text):
    """(groups as text, how often each pair of tokens shares bytes)."""
    places = []
    for vocabulary, ids in zip((align.a, align.b), align.tokens(text), strict=True):
        end, found = 0, []
        for i in ids:
            found.append((end, end := end + len(vocabulary.tokens[i]), i))
        places.append(found)
    a, b = places
    groups, start = [], 0
    for end in sorted({x[1] for x in a} & {x[1] for x in b}):
        groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in places))
        start = end
    return ";".join(groups), Counter((i, j) for s, e, i in a for t, f, j in b if s < f and t < e)


def test_ids_are_those_of_the_tokenizer(files):
    own = Tokenizer.from_file(files[0])
    own.encode_special_tokens = True
    align = ta.aligner(*files)
    for text in filter(None, TEXTS):
        assert align.bytes_encoded(" " + text).tolist() == own.encode(" " + text, add_special_tokens=False).ids
    gap = " " * (ta.LONG_GAP + 5) + "x"
    assert sum(align.a.size[align.bytes_encoded(gap)]) == len(gap)


@pytest.mark.parametrize("shared_pairs", [ta.SHARED_PAIRS, 40])
def test_links_and_counts(spark, files, shared_pairs):
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, pair int").repartition(3)
    found = {r.doc_id or 0: r for r in ta.token_alignment(docs, *files, shared_pairs=shared_pairs).collect()}
    align = ta.aligner(*files)
    linked = [plainly(align, t) for t in TEXTS]
    docs_with = Counter(pair for _, pairs in linked for pair in pairs)
    most = {}
    for (a, _), n in docs_with.items():
        most[a] = max(n, most.get(a, 0))
    assert len(found) == len(TEXTS)
    for i, (groups, pairs) in enumerate(linked):
        n_best = sum(n for pair, n in pairs.items() if docs_with[pair] == most[pair[0]])
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        wanted = *map(len, align.tokens(TEXTS[i])), len(groups.split(";")) if groups else 0, sum(pairs.values()), n_best, sum(n * docs_with[p] for p, n in pairs.items()), digest
        assert tuple(found[i])[1:] == wanted, TEXTS[i]


def test_windows_may_be_forgotten(files, monkeypatch):
    monkeypatch.setattr(ta, "REMEMBERED", 3)
    align = ta.Aligner(*files)
    for text in TEXTS[4:9] * 2:
        assert align(text)[3] == plainly(align, text)[0]


def test_empty_table(spark, files):
    assert ta.token_alignment(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
