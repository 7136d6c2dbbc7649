"""What the two text classifiers share: word features, labelled samples, one
task that learns, and scoring in parallel.

Learning sees a bounded sample of labelled rows and runs in one executor task;
what comes back is the model, whose size is fixed.  Scoring reads every text
whole, one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII letters and digits and all bytes of other characters make words.
KEPT = bytes(c if 48 <= c < 58 or 97 <= c < 123 or c >= 128 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """The words of a text in lower case, as UTF-8."""
    return text.lower().encode("utf-8", "surrogatepass").translate(KEPT).split()


def buckets(words: set[bytes], bits: int) -> np.ndarray:
    """The different hash buckets, 0 to 2**bits - 1, of some words."""
    return np.unique(np.fromiter(map(crc32, words), np.int64, len(words)) >> (32 - bits))


def held_out(id_col: Column) -> Column:
    """True for the fifth of the ids that no model may learn from."""
    return F.crc32(id_col.cast("string").cast("binary")) % 5 == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, rows: int) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents outside the held-out
    fifth, the same ones each time.  Null labels are left out."""
    usable = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col)))
    chosen = usable.select(F.col(id_col).alias("i"), F.col(label_col).cast("int").alias("label")).orderBy(F.xxhash64("i"), "i").limit(rows)
    return docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(chosen, F.col("id") == F.col("i")).select("id", "text", "label")


def learn(sample: DataFrame, fit: Callable[[list[str], np.ndarray], np.ndarray]) -> np.ndarray:
    """The parameters that ``fit`` learns from the sample, in one task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["id", "text", "label"]), *batches]).sort_values("id")
        yield pd.DataFrame({"model": [fit(rows["text"].tolist(), rows["label"].to_numpy(np.float64)).astype(np.float32).tobytes()]})

    # Only the sample is moved; coalesce() would make one task read all documents.
    row = sample.repartition(1).mapInPandas(run, "model binary").first()
    if row is None:  # not one labelled row, so no task either
        return fit([], np.zeros(0))
    return np.frombuffer(row[0], np.float32).astype(np.float64)


def score_of(spark: SparkSession, model: np.ndarray, scorer: Callable[[np.ndarray], Callable[[str], float]]) -> Callable[[Column], Column]:
    """A column function that scores texts; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model.astype(np.float32))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        of = scorer(shared.value.astype(np.float64))
        for texts in batches:
            yield pd.Series([of(t or "") for t in texts], dtype="float64")

    return score


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))
