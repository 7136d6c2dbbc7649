"""Document quality by a factorisation machine.

Features are hashed words, statistics of the text's structure and its lengths,
each statistic as the bin it falls in.  The machine weighs every feature and, by
short vectors, every pair of features; the sum over pairs takes linear time,
being half the difference of the squared sum and the sum of squares.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame

from paddock.llm.learned import buckets, labelled_sample, learn, score_of, sigmoid, words_of

WORD_BITS = 14
BINS = 16
FACTORS = 4
#: The words of a text weigh together as much as this many statistics.
WORD_WEIGHT = 2.0


def structure(text: str, words: list[bytes]) -> list[int]:
    """The bin, 0 to BINS - 1, of each statistic of the text's structure."""
    raw = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    size, n = max(1, int(raw.sum())), max(1, len(words))
    letters = max(1, raw[65:91].sum() + raw[97:123].sum())
    marks = raw[33:48].sum() + raw[58:65].sum() + raw[91:97].sum() + raw[123:127].sum()
    counts = Counter(words)
    lines = text.split("\n")
    pieces = text.split()
    repeated = sum(a == b for a, b in zip(pieces, pieces[1:], strict=False))
    shares = (
        raw[65:91].sum() / letters,  # capitals
        marks / size * 4,  # punctuation and symbols
        raw[124] / n * 2,  # column bars
        raw[48:58].sum() / size * 4,  # digits
        len(counts) / n,  # different words
        max(counts.values(), default=0) / n * 2,  # the commonest word
        repeated / n * 2,  # words said twice in a row
        len(set(lines)) / len(lines),  # different lines
        sum(map(len, words)) / n / 16,  # word length
    )
    lengths = (np.log2(1 + len(words)), np.log2(size), np.log2(len(lines)) * 2)
    return [min(BINS - 1, int(s * BINS)) for s in shares] + [min(BINS - 1, int(x)) for x in lengths]


STATISTICS = 12


FIRST_BINS = (1 << WORD_BITS) + np.arange(STATISTICS) * BINS
SIZE = (1 << WORD_BITS) + STATISTICS * BINS


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and values of a text's features."""
    words = words_of(text)
    hashed = buckets(set(words), WORD_BITS)
    values = np.concatenate((np.full(len(hashed), WORD_WEIGHT / max(1, len(hashed))), np.ones(STATISTICS)))
    return np.concatenate((hashed, FIRST_BINS + structure(text, words))), values


def fit(texts: list[str], labels: np.ndarray, epochs: int = 12, rate: float = 0.1, decay: float = 1e-4) -> np.ndarray:
    """Weights and vectors, one row a feature, learnt by adaptive gradient steps."""
    draw = np.random.default_rng(0)
    table = np.concatenate((np.zeros((SIZE + 1, 1)), draw.normal(0, 0.01, (SIZE + 1, FACTORS))), axis=1)
    seen = np.full_like(table, 1e-6)
    rows = [features(t) for t in texts]
    for _ in range(epochs):
        for i in draw.permutation(len(rows)):
            idx, x = rows[i]
            vectors = table[idx, 1:]
            total = x @ vectors
            pairs = 0.5 * (total @ total - ((x[:, None] * vectors) ** 2).sum())
            error = sigmoid(table[SIZE, 0] + x @ table[idx, 0] + pairs) - labels[i]
            slope = np.concatenate((error * x[:, None], error * x[:, None] * (total - x[:, None] * vectors)), axis=1) + decay * table[idx]
            seen[idx] += slope**2
            table[idx] -= rate * slope / np.sqrt(seen[idx])
            seen[SIZE, 0] += error**2
            table[SIZE, 0] -= rate * error / np.sqrt(seen[SIZE, 0])
    return table.ravel()


def scorer(model: np.ndarray) -> Callable[[str], float]:
    table = model.reshape(-1, 1 + FACTORS)

    def score(text: str) -> float:
        idx, x = features(text)
        part = table[idx] * x[:, None]
        total = part.sum(axis=0)
        return sigmoid(table[SIZE, 0] + total[0] + 0.5 * (total[1:] @ total[1:] - (part[:, 1:] ** 2).sum()))

    return score


def quality_of(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample_rows: int = 6000) -> Callable[[Column], Column]:
    """A column function from texts to scores, 0 to 1, higher for better texts.

    Learns from at most ``sample_rows`` labelled rows of ``docs``, none of them
    in the held-out fifth.  Without any labelled row every text scores about one
    half.  Null texts count as empty and get a score too.
    """
    model = learn(labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows), fit)
    return score_of(docs.sparkSession, model, scorer)
