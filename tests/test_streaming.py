"""Drops arriving as files: the streaming appliers against batch loading."""

from paddock.plans.drops import DropLoader
from paddock.sources.feeds import FEEDS
from paddock.sources.readers import ParquetFeeds
from paddock.streaming.drops import PendingFeeds, fact_stream_appliers, run_available

D1, D2, D3 = "2024-01-01", "2024-01-08", "2024-01-15"


def lap(race, driver, lap_no, ms, d):
    return (race, driver, lap_no, 1, "1:30.0", ms, d)


def test_stream_of_drop_pieces_equals_batch_load(spark, scratch):
    # Made-up lap times: a drop split over several files, a re-timed lap,
    # an exact repeat and a row with a missing key.
    drops = {
        D1: [[lap(1, 1, 1, 90000, D1), lap(1, 1, 2, 91000, D1)], [lap(1, 2, 1, 92000, D1), lap(1, 2, 1, 92000, D1)]],
        D2: [[lap(1, 1, 2, 89000, D2)], [(None, 3, 1, 1, "x", 1, D2)]],
        D3: [[lap(2, 1, 1, 95000, D3)]],
    }
    schema = f"{FEEDS['lap_times'].schema}, file_date STRING"
    feeds_root = f"{scratch}/feeds"
    all_rows = [r for pieces in drops.values() for piece in pieces for r in piece]
    spark.createDataFrame(all_rows, schema).write.parquet(f"{feeds_root}/lap_times.parquet")
    batch = DropLoader(spark, ParquetFeeds(feeds_root), f"{scratch}/batch").run(parallel=False, feeds=["lap_times"])

    root = f"{scratch}/stream"
    pending = PendingFeeds(root, ["lap_times"])
    loader = DropLoader(spark, pending, f"{root}/warehouse")
    appliers = fact_stream_appliers(loader, ["lap_times"], pending)
    for d, pieces in drops.items():
        for piece in pieces:
            spark.createDataFrame(piece, schema).coalesce(1).write.mode("append").parquet(f"{root}/inbox/lap_times")
        # One file per micro-batch, so a drop's pieces land in different batches.
        run_available(spark, f"{root}/inbox", appliers, f"{root}/checkpoints", max_files_per_trigger=1)
    # Before the seal the latest drop is still open, so it is not applied yet.
    assert not loader.wh.is_done(D3, "ingest:lap_times")
    appliers["lap_times"].seal()

    def rows(dl):
        return sorted(tuple(r) for r in dl.table("lap_times").drop("ingestion_date").collect())

    assert rows(loader) == rows(batch)
    assert {r["lap"]: r["milliseconds"] for r in loader.table("lap_times").filter("race_id = 1 AND driver_id = 1").collect()} == {
        1: 90000,
        2: 89000,
    }
    # A made-up late piece of the first drop, for a race of its own and one that later drops touch.
    late = [lap(1, 2, 2, 93000, D1), lap(3, 1, 1, 97000, D1)]
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(f"{root}/inbox/lap_times")
    run_available(spark, f"{root}/inbox", appliers, f"{root}/checkpoints")
    appliers["lap_times"].seal()
    spark.createDataFrame(all_rows + late, schema).write.parquet(f"{scratch}/all/lap_times.parquet")
    batch = DropLoader(spark, ParquetFeeds(f"{scratch}/all"), f"{scratch}/batch-all").run(parallel=False, feeds=["lap_times"])
    assert rows(loader) == rows(batch)
    assert (3, 1, 1) in {(r["race_id"], r["driver_id"], r["lap"]) for r in loader.table("lap_times").collect()}
    # What was applied again is remembered by a fresh start.
    again = DropLoader(spark, pending, f"{root}/warehouse").wh
    assert all(again.is_done(d, "ingest:lap_times") for d in drops)
    # A restart with nothing new changes nothing.
    run_available(spark, f"{root}/inbox", appliers, f"{root}/checkpoints")
    assert rows(loader) == rows(batch)
