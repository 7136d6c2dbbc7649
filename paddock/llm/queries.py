"""The corpus operators over the tables ``documents``, ``labels`` and
``benchmark`` of a folder, each over every row and whole text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import benchmark_leaks as leaks
from paddock.llm import mixing, sharding
from paddock.llm.common import read_table
from paddock.llm.exact_copies import exact_copies
from paddock.llm.learned import held_out
from paddock.llm.licences import licence_scan
from paddock.llm.near_lines import near_lines
from paddock.llm.quality import quality_of
from paddock.llm.quality_rules import quality_rules
from paddock.llm.repeated_passages import repeated_passages
from paddock.llm.simhash import near_duplicates
from paddock.llm.token_alignment import token_alignment
from paddock.llm.toxicity import toxicity_of

SHARDS = 8


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in each document, and where."""
    return licence_scan(read_table(spark, sf_dir, "documents"))


def _with_prediction(docs: DataFrame, score: F.Column, from_score: float) -> DataFrame:
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= from_score).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document; 0.5 and above is toxic."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_prediction(docs, toxicity_of(docs, read_table(spark, sf_dir, "labels"))(F.col("text")), 0.5)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are equal but for the case of A to Z."""
    return exact_copies(read_table(spark, sf_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for each document; 0.3 and above is worth keeping."""
    docs = read_table(spark, sf_dir, "documents")
    return _with_prediction(docs, quality_of(docs, read_table(spark, sf_dir, "labels"))(F.col("text")), 0.3)


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes seen before."""
    return repeated_passages(read_table(spark, sf_dir, "documents"))


def document_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document that stand, up to two edits, somewhere before."""
    return near_lines(read_table(spark, sf_dir, "documents"))


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, also with other numbers or names."""
    return leaks.benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints are linked by at most three bits."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of near equal bytes, with a place for each document."""
    rows = sharding.measured(read_table(spark, sf_dir, "documents"))
    return sharding.with_slots(sharding.kd_shards(rows, ["size", "density"], SHARDS)).select(
        "doc_id", "size", F.col("text_key").alias("text_crc32"), F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, sf_dir, "documents")
    sized = mixing.sized(docs)
    return mixing.repetitions(sized, mixing.cyclic_weights(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken")
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents fixed and learned quality rules keep, and what they measured."""
    return quality_rules(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))[0]


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers lie over each other in each document.
    The environment variable TOKENIZER_DIR names the folder with their files."""
    folder = os.environ["TOKENIZER_DIR"]
    return token_alignment(read_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
