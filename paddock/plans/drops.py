"""Drive drops through the loading jobs and the reporting tables, in date order.

``DropLoader.run(through=D, reports=...)`` applies every drop up to ``D`` that
has not been applied yet: the eight feed loads, then (optionally) the four
reporting tables.  Each finished step is recorded in the warehouse's progress
log, so a run that stopped anywhere resumes where it stopped, and running a
drop that is already loaded changes nothing.
"""

from __future__ import annotations

import threading
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from paddock.plans import reports
from paddock.plans.backfill import backfill_dimension, backfill_fact, backfill_reports
from paddock.plans.ingest import load_feed
from paddock.plans.warehouse import Warehouse
from paddock.session import application_root, digest, lasting_root
from paddock.sinks.writers import newest_change
from paddock.sources.feeds import DEFAULT_RACES_PER_FOLDER, FEEDS, PROCESSED_SCHEMAS
from paddock.sources.readers import ParquetFeeds

# The feeds the reporting tables read.
REPORT_INPUTS = ("circuits", "races", "constructors", "drivers", "results")

_LOCKS_GUARD = threading.Lock()
_LOADERS: dict[str, "DropLoader"] = {}
_CALENDARS: dict[str, tuple[tuple, list[str]]] = {}


def run_concurrently(*fns) -> None:
    """Run independent steps as concurrent Spark jobs; re-raise the first failure."""
    errors: list[BaseException] = []

    def wrap(fn):
        def run() -> None:
            try:
                fn()
            except BaseException as e:
                errors.append(e)

        return run

    threads = [threading.Thread(target=wrap(fn)) for fn in fns]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]


class DropLoader:
    def __init__(self, spark: SparkSession, source, root: str, data_source: str = "feed",
                 races_per_folder: int = DEFAULT_RACES_PER_FOLDER, backfill: bool = True):
        self.spark = spark
        self.source = source
        self.wh = Warehouse(spark, root, data_source, races_per_folder)
        self.backfill = backfill
        self.lock = threading.RLock()
        self._drops: list[str] | None = None

    # ------------------------------------------------------------ calendar
    def drops(self) -> list[str]:
        if self._drops is None:
            self._drops = self.source.drops(self.spark)
        return self._drops

    def last_drop(self) -> str:
        return self.drops()[-1]

    def drops_through(self, through: str | None) -> list[str]:
        through = through or self.last_drop()
        return [d for d in self.drops() if d <= through]

    # ---------------------------------------------------------------- steps
    def ingest_drop(self, file_date: str) -> None:
        for feed in FEEDS:
            self.ingest_feed(feed, file_date)

    def report_drop(self, file_date: str) -> None:
        """Refresh the four reporting tables from one drop.  race_results and
        calculated_race_results are independent; both standings follow
        race_results and are independent of each other."""
        wh = self.wh

        def race_results_then_standings() -> None:
            if not wh.is_done(file_date, "report:race_results"):
                reports.refresh_race_results(wh, file_date)
                wh.record(file_date, "report:race_results", "race_results")

            def standings(table: str):
                def run() -> None:
                    if not wh.is_done(file_date, f"report:{table}"):
                        reports.refresh_standings(wh, file_date, table)
                        wh.record(file_date, f"report:{table}", table)

                return run

            run_concurrently(standings("driver_standings"), standings("constructor_standings"))

        def calculated() -> None:
            if not wh.is_done(file_date, "report:calculated_race_results"):
                batch_rows, n = reports.refresh_calculated(wh, file_date)
                wh.record(
                    file_date, "report:calculated_race_results", "calculated_race_results",
                    row_count=n, batch_rows=batch_rows,
                )

        run_concurrently(race_results_then_standings, calculated)

    def run(
        self,
        through: str | None = None,
        reports: bool = False,
        parallel: bool = True,
        feeds: Iterable[str] | None = None,
    ) -> "DropLoader":
        """Apply every drop up to ``through`` (default: the latest) in date order.

        What no table holds yet is built in one pass up to the drop before
        ``through``; that drop itself is applied to the existing tables, and
        touches only the folders and seasons it delivers.

        ``feeds`` limits the loads to the feeds a caller needs (default: all);
        the reporting tables need the four dimensions and results.  Each
        feed's drops form a chain that depends only on itself, so the chains
        run as concurrent Spark jobs from separate threads, and a feed whose
        drop is rejected stops only its own chain; the reporting chain starts
        drop ``d`` once the feeds it reads have loaded ``d``."""
        drops = self.drops_through(through)
        wanted = list(FEEDS) if feeds is None else [f for f in FEEDS if f in set(feeds)]
        if reports:
            wanted = [f for f in FEEDS if f in set(wanted) | set(REPORT_INPUTS)]
        history = drops[:-1]
        if not parallel:
            for feed in wanted:
                self.catch_up(feed, history)
            if reports and self.reports_from_empty(history):
                for d in history:
                    for feed in wanted:
                        self.ingest_feed(feed, d)
                backfill_reports(self.wh, history)
            for d in drops:
                for feed in wanted:
                    self.ingest_feed(feed, d)
                if reports:
                    self.report_drop(d)
            return self
        loaded = {(f, d): threading.Event() for f in wanted for d in drops}
        failed: dict[str, BaseException] = {}

        def feed_chain(feed: str) -> None:
            try:
                self.catch_up(feed, history)
            except BaseException as e:
                failed[feed] = e
                for dd in drops:
                    loaded[(feed, dd)].set()
                return
            for d in drops:
                try:
                    self.ingest_feed(feed, d)
                except BaseException as e:  # this feed stops; others go on
                    failed[feed] = e
                    for dd in drops:
                        loaded[(feed, dd)].set()
                    return
                loaded[(feed, d)].set()

        def report_chain() -> None:
            if self.reports_from_empty(history):
                for d in history:
                    for f in REPORT_INPUTS:
                        loaded[(f, d)].wait()
                if any(f in failed for f in REPORT_INPUTS):
                    return
                try:
                    backfill_reports(self.wh, history)
                except BaseException as e:
                    failed["reports"] = e
                    return
            for d in drops:
                for f in REPORT_INPUTS:
                    loaded[(f, d)].wait()
                if any(f in failed for f in REPORT_INPUTS):
                    return
                try:
                    self.report_drop(d)
                except BaseException as e:
                    failed["reports"] = e
                    return

        threads = [threading.Thread(target=feed_chain, args=(f,)) for f in wanted]
        if reports:
            threads.append(threading.Thread(target=report_chain))
        for t in threads:
            t.start()
        for t in threads:
            t.join()
        if failed:
            raise next(iter(failed.values()))
        return self

    def reports_from_empty(self, drops: list[str]) -> bool:
        """Whether the reporting tables can be built in one pass: none of the
        drops is reported yet."""
        if not self.backfill or not drops:
            return False
        return not any(
            self.wh.is_done(d, f"report:{t}") for d in drops for t in ("race_results", "calculated_race_results")
        )

    def catch_up(self, feed: str, drops: list[str]) -> None:
        """Load a never-loaded feed's drops in one pass (see ``backfill``);
        a feed with recorded drops goes the drop-by-drop way."""
        if not self.backfill or not drops:
            return
        if any(self.wh.is_done(d, f"ingest:{feed}") for d in drops):
            return
        spec = FEEDS[feed]
        if spec.is_fact:
            backfill_fact(self.wh, self.source, spec, drops)
        else:
            backfill_dimension(self.wh, self.source, spec, drops)

    def ingest_feed(self, feed: str, file_date: str) -> None:
        step = f"ingest:{feed}"
        if not self.wh.is_done(file_date, step):
            rows, qn = load_feed(self.wh, self.source, feed, file_date)
            self.wh.record(file_date, step, feed, row_count=rows, quarantined=qn)

    # --------------------------------------------------------------- tables
    def table(self, name: str) -> DataFrame:
        """Current state of a processed or reporting table."""
        if name in PROCESSED_SCHEMAS:
            return self.wh.read(self.wh.table_path(name), PROCESSED_SCHEMAS[name])
        return reports.read_report(self.wh, name)

    def steps(self) -> DataFrame:
        """The progress log: one row per finished step."""
        return self.wh.log()


def feed_loader(
    spark: SparkSession, feeds_dir: str, purpose: str, data_source: str = "feed", races_per_folder: int = DEFAULT_RACES_PER_FOLDER
) -> DropLoader:
    """The loader of one set of tables over Parquet feeds in ``feeds_dir``.

    Tables live below ``spark.paddock.tables.dir`` if that is set, and the next
    application goes on from them: what is loaded is not read again.  Only one
    application at a time may load there.  Otherwise they live in a folder of
    this application below the shared root.  ``purpose`` keeps apart tables that
    stand at different drops."""
    root = f"{lasting_root(spark) or application_root(spark)}/{digest(feeds_dir, purpose, data_source, str(races_per_folder))}"
    with _LOCKS_GUARD:
        p = _LOADERS.get(root)
        if p is None or p.spark is not spark:
            p = _LOADERS[root] = DropLoader(spark, ParquetFeeds(feeds_dir), root, data_source, races_per_folder)
    p._drops = drop_calendar(spark, feeds_dir)
    return p


def load_feeds(
    spark: SparkSession,
    feeds_dir: str,
    through: str | None = None,
    reports_too: bool = False,
    data_source: str = "feed",
    races_per_folder: int = DEFAULT_RACES_PER_FOLDER,
    feeds: Iterable[str] | None = None,
) -> DropLoader:
    """The loader over Parquet feeds in ``feeds_dir``, brought up to date
    through drop ``through`` for the ``feeds`` asked for (default: all; the
    reporting tables add the feeds they read).  Every job that wants the latest
    state shares one set of tables, to which a new drop is applied when it has
    arrived; earlier states have tables of their own."""
    calendar = drop_calendar(spark, feeds_dir)
    target = through or calendar[-1]
    loader = feed_loader(spark, feeds_dir, "latest" if target == calendar[-1] else f"through {target}", data_source, races_per_folder)
    with loader.lock:
        return loader.run(through=target, reports=reports_too, feeds=feeds)


def drop_calendar(spark: SparkSession, feeds_dir: str) -> list[str]:
    """Every drop date of the Parquet feeds in ``feeds_dir``, ascending; read
    again only when a feed's files have changed."""
    source = ParquetFeeds(feeds_dir)
    state = tuple(newest_change(spark, source.path(f)) for f in FEEDS)
    if _CALENDARS.get(feeds_dir, (None,))[0] != state:
        _CALENDARS[feeds_dir] = state, source.drops(spark)
    return _CALENDARS[feeds_dir][1]
