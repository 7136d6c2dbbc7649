"""Toxicity by a classifier that ignores who is spoken of.

While learning, identity terms in each labelled text are swapped for others, and
a change of the score is penalised beside the error.  Terms that merely name a
group thus end with like weights, and neutral mentions aren't held against a
text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame

from paddock.llm.learned import buckets, labelled_sample, learn, score_of, sigmoid, words_of

WORD_BITS = 20
#: Words that name groups of people; any of a set may stand for another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"), ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"), ("black", "white", "asian", "latino"),
    ("immigrants", "locals", "foreigners", "refugees"), ("old", "young"), ("disabled", "blind", "deaf"),
)


#: Words are hashed whole and by their first bytes, which inflected forms share.
STARTS = (4, 7)


def swaps(terms: tuple[tuple[str, ...], ...]) -> dict[bytes, bytes]:
    """Each term's stand-in: the next of its set."""
    return {a.encode(): group[(i + 1) % len(group)].encode() for group in terms for i, a in enumerate(group)}


def features(words: set[bytes]) -> np.ndarray:
    """The buckets of the words and their starts, and the intercept's number."""
    return np.append(buckets(words.union(*({w[:n] + b"-" for w in words if len(w) > n} for n in STARTS)), WORD_BITS), 1 << WORD_BITS)


def fit(texts: list[str], labels: np.ndarray, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, steps: int = 32_000, rate: float = 0.3, sparse: float = 12.0, alike: float = 4.0, missed: float = 4.0) -> np.ndarray:
    """Bucket weights and the intercept, by follow-the-regularised-leader steps,
    which leave words without evidence at exactly zero.  The sample is
    gone through until ``steps`` are made, 40 times at most.  ``missed`` weighs an
    overlooked toxic text against a clean one held toxic, ``alike`` a change of
    the score under a swap."""
    other = swaps(terms)
    size = (1 << WORD_BITS) + 1
    pull, seen = np.zeros(size), np.zeros(size)
    rows = []
    for text in texts:
        words = set(words_of(text))
        named = words & other.keys()
        rows.append((features(words), features(words - named | {other[w] for w in named}) if named else None))

    def weights(idx: np.ndarray) -> np.ndarray:
        limit = np.where(idx == size - 1, 0, sparse)
        return np.where(np.abs(pull[idx]) <= limit, 0.0, -(pull[idx] - np.sign(pull[idx]) * limit) * rate / (1 + np.sqrt(seen[idx])))

    def step(idx: np.ndarray, slope: np.ndarray | float) -> None:
        grown = seen[idx] + np.square(slope)
        pull[idx] += slope - (np.sqrt(grown) - np.sqrt(seen[idx])) / rate * weights(idx)
        seen[idx] = grown

    draw = np.random.default_rng(0)
    for _ in range(min(40, -(-steps // max(1, len(rows))))):
        for i in draw.permutation(len(rows)):
            idx, twin = rows[i]
            step(idx, (sigmoid(weights(idx).sum()) - labels[i]) * (missed if labels[i] else 1.0))
            if twin is not None:
                gap = alike * (weights(idx).sum() - weights(twin).sum())
                changed, new = np.setdiff1d(idx, twin), np.setdiff1d(twin, idx)
                step(changed, gap / max(1, len(changed)))
                step(new, -gap / max(1, len(new)))
    return weights(np.arange(size))


def scorer(model: np.ndarray) -> Callable[[str], float]:
    return lambda text: sigmoid(model[features(set(words_of(text)))].sum())


def toxicity_of(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_rows: int = 8000, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Callable[[Column], Column]:
    """A column function from texts to scores, 0 to 1, higher for toxic texts.

    Learns from at most ``sample_rows`` labelled rows of ``docs``, none of them
    in the held-out fifth; without any, every text scores one half.  Null texts
    count as empty and get a score too.
    """
    model = learn(labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows), lambda texts, marks: fit(texts, marks, terms))
    return score_of(docs.sparkSession, model, scorer)
