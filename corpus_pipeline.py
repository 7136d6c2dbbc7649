"""From raw documents to a sharded training mix.

Each stage reads what its predecessor kept, written as Parquet to the shared
folder, so a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import mixing, sharding
from paddock.llm.benchmark_leaks import benchmark_leaks
from paddock.llm.common import read_table, staged
from paddock.llm.quality import quality_of
from paddock.llm.simhash import near_duplicates

KEEP_FROM = 0.3
SHARDS = 8


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; null texts are judged as empty."""
    score = quality_of(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) >= KEEP_FROM)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; rows
    without an id stay, and so do repeated rows of one that stays."""
    others = near_duplicates(docs, shingle_words=3, max_bits=3).where("doc_id <> component_id")
    return docs.join(others.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; rows without an id stay."""
    found = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as its source's weight asks for.  Rows that share
    an id, or have none, are all repeated alike."""
    sized = mixing.sized(docs)
    drawn = mixing.repetitions(sized, mixing.cyclic_weights(sized)).where("repetitions > 0")
    times = drawn.groupBy(F.col("doc_id").alias("__of")).agg(F.max("repetitions").alias("__times"))
    return docs.join(times, F.col("doc_id").eqNullSafe(F.col("__of"))).withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times"))).select(docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with the shard, of near equal bytes, that each belongs to.
    Rows that share an id, or have none, stay together; an earlier column
    ``shard`` is replaced."""
    shards = sharding.kd_shards(sharding.measured(docs), ["size", "density"], SHARDS)
    of = shards.groupBy(F.col("doc_id").alias("__of")).agg(F.min("shard").alias("shard"))
    return docs.drop("shard").join(of, F.col("doc_id").eqNullSafe(F.col("__of"))).drop("__of")


STAGES = [
    ("quality", good_quality),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("shards", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
