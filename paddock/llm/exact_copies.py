"""Exact copies found by a stream that remembers every text it has seen.

Documents arrive as a stream of digests.  Keyed state on disk (RocksDB, without
expiry) holds for each digest how many documents carry it and which one stays,
with the file where that one lies.  The bytes of every copy are then compared
with those of the document that stays, so a digest that two texts share cannot
merge them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import ascii_lower, scratch_path, staged

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember_digests(spark: SparkSession, feed: str, schema: str, memory: str, log: str) -> DataFrame:
    """(digest, keep_id, group_size, keep_file) after all files in ``feed``.

    ``memory`` is the stream's checkpoint: run again with the same folders, it
    goes on where it stopped and reads only new files.
    """
    session = spark.newSession()
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(name, spark.conf.get(name))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # Megabytes reserved ahead for each partition's logs would outweigh small states.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    seen = (
        session.readStream.schema(schema).parquet(feed).groupBy("digest")
        .agg(F.max(F.struct("id", "file")).alias("keep"), F.count("*").alias("group_size"))
        .select("digest", F.col("keep.id").alias("keep_id"), "group_size", F.col("keep.file").alias("keep_file"))
    )

    def note(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{log}/batch={batch}")

    stream = seen.writeStream.outputMode("update").foreachBatch(note).option("checkpointLocation", memory).trigger(availableNow=True).start()
    stream.awaitTermination()
    kinds = "digest string, keep_id {}, group_size long, keep_file string, batch int".format(schema.split()[1].rstrip(","))
    # Counts and kept ids only grow, so the largest of each is the latest.
    states = spark.read.schema(kinds).parquet(log)
    return states.groupBy("digest").agg(F.max(F.struct("group_size", "keep_id", "keep_file")).alias("s")).select("digest", "s.*")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """(id, keep_id, group_size, kept, digest, keep_file) per document.

    Texts are equal if they agree after lower-casing A to Z; a null text counts
    as empty.  Of equal texts the one with the largest id stays.  An empty table
    gives no rows.
    """
    spark = docs.sparkSession
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.input_file_name().alias("file")).withColumn("digest", digest(F.col("text")))
    feed = scratch_path(spark, "digests")
    rows.select("id", "digest", "file").write.parquet(feed)
    seen = staged(remember_digests(spark, feed, f"id {kind}, digest string, file string", scratch_path(spark, "seen"), scratch_path(spark, "seen-log")), "kept")
    # Only digests met more than once need their bytes compared.
    copies = rows.join(seen.where("group_size > 1"), "digest")
    kept = copies.where("id = keep_id").select(F.col("digest").alias("d"), F.col("text").alias("kept_text"))
    clashing = copies.where("id <> keep_id").join(kept, (F.col("digest") == F.col("d")) & (F.col("text") != F.col("kept_text"))).select("digest").distinct()
    clashing = staged(clashing, "clashing")
    found = spark.read.schema(f"id {kind}, digest string, file string").parquet(feed).join(seen, "digest")
    if not clashing.isEmpty():
        # Texts that share a digest are told apart by the texts themselves.
        shared = rows.join(clashing, "digest")
        own = shared.groupBy("text").agg(F.max(F.struct("id", "file")).alias("keep"), F.count("*").alias("own_size"))
        own = shared.select("id", "text").join(own, "text").select("id", F.col("keep.id").alias("own_id"), "own_size", F.col("keep.file").alias("own_file"))
        found = found.join(own, "id", "left").select(
            "id", "digest", F.coalesce("own_id", "keep_id").alias("keep_id"), F.coalesce("own_size", "group_size").alias("group_size"), F.coalesce("own_file", "keep_file").alias("keep_file")
        )
    return found.select(F.col("id").alias(id_col), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "digest", "keep_file")
