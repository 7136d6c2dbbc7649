"""Measurements against a plain version, and what the learned list makes of clear cases."""

import re
from collections import Counter

import pytest

from paddock.llm.quality_rules import COUNTS, measured, quality_rules

FIVE = "one two three four five"
# Made-up texts: null, empty, white space of all kinds, repeats that overlap, lines that differ in a blank.
TEXTS = [
    None, "", " \n\t", "a", FIVE, f"{FIVE} {FIVE}", "a " * 12, f"{FIVE}\n{FIVE}\n{FIVE} \n\n\n", "x y　z\x0bq\x1cw", "# $ é|<b> 日本 &%*" * 3,
    "a b c d e f a b c d e g a b c d e", "the end " * 4000, "\n".join("same" for _ in range(9)),
]


def plainly(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_equal_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, words string")
    for row in measured(docs).collect():
        assert tuple(row[c] for c in COUNTS) == plainly(TEXTS[row["id"]]), TEXTS[row["id"]]


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up good texts of plain words; bad ones full of symbols or of capitals."""
    word = lambda i, k: "".join(chr(97 + int(d)) for d in str(100000 + (i * 7919 + k * k * 31) % 100003))
    texts = []
    for i in range(900):
        words = [word(i, k) for k in range(20 + i % 30)]
        kind = i % 6
        texts.append((i, " ".join(w[:4] + "##" if kind == 0 else w.upper() if kind == 1 else w for w in words), int(kind > 1)))
    docs = spark.createDataFrame([t[:2] for t in texts] + [(None, None), (5000, "too short"), (5000, "too short")], "doc_id long, text string")
    return docs, spark.createDataFrame([(t[0], t[2]) for t in texts] + [(None, 1), (3, None)], "doc_id long, quality int")


def test_learned_list_tells_good_from_bad(labelled):
    docs, labels = labelled
    found, rules = quality_rules(docs, labels)
    assert rules.startswith("CASE WHEN ") and "symbols_per_word" in rules and "capitals_per_letter" in rules
    wanted = {r.doc_id: r.quality == 1 for r in labels.dropna().collect()}
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(r.kept == wanted.get(r.doc_id, False) for r in rows if r.doc_id is not None)
    assert [r.base_failed for r in rows if r.doc_id in (None, 5000)] == [True] * 3


def test_without_labels_the_base_decides(labelled):
    docs, labels = labelled
    found, rules = quality_rules(docs, labels.limit(0))
    assert rules == "true" and found.where("kept = base_failed").count() == 0
    assert quality_rules(docs.limit(0), labels)[0].count() == 0
