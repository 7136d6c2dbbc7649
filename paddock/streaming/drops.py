"""Apply drops that arrive as a stream of files.

Rows of a feed arrive as files in an inbox folder, a drop possibly spread
over several files and micro-batches.  A ``foreachBatch`` sink parks each micro-batch under
``pending/<feed>/file_date=<d>/batch_id=<n>`` (replaced if Spark replays the
batch), so the drops present are a folder listing, not a scan, and
applies, in date order, every parked drop that is complete: a drop is
complete once a newer drop has been seen, or when ``seal`` is called because
the producer says the latest one is finished.  When a piece of an applied drop
arrives late, that drop and those after it are applied again, in order; a late
piece of the latest drop waits for the next ``seal``.  Applying a drop runs the same
load as the batch path and is recorded in the progress log, so a restart
after a stop - at any point - loses nothing and applies nothing twice.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.plans import reports
from paddock.plans.drops import DropLoader, run_concurrently
from paddock.plans.ingest import load_feed
from paddock.sinks.writers import list_partition_values, path_exists
from paddock.sources.feeds import DROP_COLUMN, FEEDS, FeedSpec
from paddock.sources.readers import ParquetFeeds


class PendingFeeds:
    """Parked stream rows, read per drop like any other feed source; feeds
    not streamed fall back to ``others`` (e.g. dimension snapshots)."""

    def __init__(self, root: str, streamed: Sequence[str], others: ParquetFeeds | None = None):
        self.root = root.rstrip("/")
        self.streamed = set(streamed)
        self.others = others

    def path(self, feed: str) -> str:
        return f"{self.root}/pending/{feed}"

    def read_all(self, spark: SparkSession, spec: FeedSpec) -> DataFrame:
        st = StructType.fromDDL(f"{spec.schema}, {DROP_COLUMN} STRING, batch_id BIGINT")
        cols = st.fieldNames()[:-1]
        if not path_exists(spark, self.path(spec.name)):
            return spark.createDataFrame([], st).select(*cols)
        return spark.read.schema(st).parquet(self.path(spec.name)).select(*cols)

    def read(self, spark: SparkSession, spec: FeedSpec, file_date: str) -> DataFrame:
        if spec.name not in self.streamed:
            return self.others.read(spark, spec, file_date)
        return self.read_all(spark, spec).filter(F.col(DROP_COLUMN) == F.lit(file_date))

    def drops(self, spark: SparkSession, feed: str) -> list[str]:
        """Drops parked so far for one streamed feed, from the folder names."""
        return list_partition_values(spark, self.path(feed), DROP_COLUMN)

    def drops_of_batch(self, spark: SparkSession, feed: str, batch_id: int) -> list[str]:
        """Drops that one parked micro-batch holds rows of."""
        path = self.path(feed)
        return [d for d in self.drops(spark, feed) if path_exists(spark, f"{path}/{DROP_COLUMN}={d}/batch_id={batch_id}")]

    def park(self, feed: str, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch by drop; a replayed batch replaces its own
        folders and nothing else."""
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DROP_COLUMN, "batch_id")
            .parquet(self.path(feed))
        )


def stream_feed(spark: SparkSession, inbox: str, feed: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A streaming read of one feed's inbox folder with the feed's declared schema."""
    spec = FEEDS[feed]
    st = StructType.fromDDL(f"{spec.schema}, {DROP_COLUMN} STRING")
    return (
        spark.readStream.schema(st)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(f"{inbox.rstrip('/')}/{feed}")
    )


class DropStream:
    """Turns micro-batches of one feed's drop pieces into complete, ordered
    drop loads: ``apply_drop(file_date)`` runs once per complete drop, in
    date order.  Completeness is judged per feed, from that feed's rows.
    The names of the steps that ``apply_drop`` records start with ``steps``."""

    def __init__(self, loader: DropLoader, pending: PendingFeeds, feed: str, apply_drop: Callable[[str], None], steps: str = ""):
        self.steps = steps
        self.loader = loader
        self.pending = pending
        self.feed = feed
        self.apply_drop = apply_drop
        self._lock = threading.Lock()

    def _apply_complete(self, sealed: bool) -> None:
        with self._lock:
            spark = self.loader.spark
            drops = self.pending.drops(spark, self.feed)
            if not drops:
                return
            ready = drops if sealed else drops[:-1]
            for d in ready:
                self.apply_drop(d)

    def _reopen_late(self, batch_id: int) -> None:
        """Have drops applied again from the first one that this batch adds to."""
        with self._lock:
            wh, spark = self.loader.wh, self.loader.spark
            late = [d for d in self.pending.drops_of_batch(spark, self.feed, batch_id) if wh.has_started(d, self.steps)]
            if late:
                later = [d for d in self.pending.drops(spark, self.feed) if d >= late[0] and wh.has_started(d, self.steps)]
                wh.reopen(later, self.steps)

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function of this feed's streaming query."""
        self.pending.park(self.feed, batch, batch_id)
        self._reopen_late(batch_id)
        self._apply_complete(sealed=False)

    def seal(self) -> None:
        """The producer has finished the latest drop: apply it too."""
        self._apply_complete(sealed=True)


def fact_stream_appliers(loader: DropLoader, feeds: Sequence[str], pending: PendingFeeds) -> dict[str, DropStream]:
    """One applier per streamed fact feed; each complete drop is loaded with
    the batch rules (quarantine, dedupe, conflict check, upsert by key)."""
    wh = loader.wh

    def for_feed(feed: str) -> DropStream:
        def apply_drop(d: str) -> None:
            step = f"ingest:{feed}"
            if not wh.is_done(d, step):
                rows, qn = load_feed(wh, pending, feed, d)
                wh.record(d, step, feed, row_count=rows, quarantined=qn)

        return DropStream(loader, pending, feed, apply_drop, steps=f"ingest:{feed}")

    return {f: for_feed(f) for f in feeds}


def standings_stream_applier(loader: DropLoader, pending: PendingFeeds) -> DropStream:
    """For each complete results drop: load that drop's dimension snapshots and
    results, then refresh race_results and the driver standings of the seasons
    the drop touched."""
    wh = loader.wh

    def load(feed: str, d: str):
        def run() -> None:
            step = f"ingest:{feed}"
            if not wh.is_done(d, step):
                rows, qn = load_feed(wh, pending, feed, d)
                wh.record(d, step, feed, row_count=rows, quarantined=qn)

        return run

    def apply_drop(d: str) -> None:
        run_concurrently(*[load(f, d) for f in ("circuits", "races", "constructors", "drivers", "results")])
        if not wh.is_done(d, "report:race_results"):
            reports.refresh_race_results(wh, d)
            wh.record(d, "report:race_results", "race_results")
        if not wh.is_done(d, "report:driver_standings"):
            reports.refresh_standings(wh, d, "driver_standings")
            wh.record(d, "report:driver_standings", "driver_standings")

    return DropStream(loader, pending, "results", apply_drop)


def run_available(
    spark: SparkSession,
    inbox: str,
    appliers: dict[str, DropStream],
    checkpoint_root: str,
    max_files_per_trigger: int = 2,
) -> None:
    """Consume everything now in the inbox (one query per feed, each with its
    own checkpoint), then return.  Calling it again later picks up where the
    checkpoints left off."""
    queries = []
    for feed, applier in appliers.items():
        q = (
            stream_feed(spark, inbox, feed, max_files_per_trigger)
            .writeStream.foreachBatch(applier.sink)
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{feed}")
            .trigger(availableNow=True)
            .start()
        )
        queries.append(q)
    for q in queries:
        q.awaitTermination()
