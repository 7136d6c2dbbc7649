"""Every stage of the corpus pipeline on odd rows with clashing columns."""

from collections import Counter

import pytest

import corpus_pipeline as pipeline

QUESTION = "Which river did the old ferryman cross every evening before the stone bridge was finally built in spring?"
SCHEMA = "doc_id long, text string, source string, repetitions int, shard string, copy int, score double, component_id long, id long"


def prose(i, words=60):
    """Made-up sentences that no other number shares."""
    return " ".join("".join(chr(97 + int(d)) for d in str(1000000 + i * 7919 + k * k * 104729)) for k in range(words)) + "."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [prose(i) for i in range(40)]
    texts[7] = texts[3]  # a copy
    texts[9] = f"{prose(9, 15)} {QUESTION} {prose(90, 15)}"
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts)]
    rows += [rows[5], (None, prose(500), "s1"), (None, prose(501), None), (60, None, "s1"), (61, "", "s0")]
    spark.createDataFrame([(*r, 1, "old", 2, 0.5, 4, 5) for r in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(frame):
    return Counter(r.doc_id for r in frame.select("doc_id").collect())


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every = ids(docs)
    found = {name: stage(spark, docs, folder) for name, stage in pipeline.STAGES}
    assert all(f.columns == docs.columns for name, f in found.items() if name != "shards")
    assert ids(found["quality"]) == every
    # The last of equal texts goes, and one of the two empty ones.
    assert ids(found["near_copies"]) == every - Counter([7, 61])
    assert ids(found["benchmark"]) == every - Counter([9])
    mixed = ids(found["mix"])
    assert mixed[None] % 2 == 0 and mixed[5] % 2 == 0 and set(mixed) <= set(every)
    assert ids(found["shards"]) == every
    assert {r.shard for r in found["shards"].collect()} <= set(range(pipeline.SHARDS))


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
