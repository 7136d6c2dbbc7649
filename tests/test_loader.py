"""Drop-by-drop loading over small feeds built here, with odd rows."""

import pytest
from pyspark.sql import functions as F

from paddock.operators.changes import ConflictingKeysError
from paddock.plans import drops, queries
from paddock.plans.backfill import backfill_reports
from paddock.plans.drops import DropLoader, load_feeds
from paddock.plans.warehouse import Warehouse
from paddock.plans.withdraw import withdraw
from paddock.sources.feeds import FACTS, FEEDS
from paddock.sources.readers import ParquetFeeds

D1, D2, D3 = "2024-01-01", "2024-01-08", "2024-01-15"


TABLES = [*FEEDS, "race_results", "driver_standings", "constructor_standings", "calculated_race_results"]


def write_feeds(spark, root, facts_extra=None, season_of_race_10=None, without=None):
    """Made-up racing feeds: two races of 2023 and one of 2024 over three drops.
    ``season_of_race_10`` gives it another season in a drop; ``without`` leaves one out."""
    rows = {f: [] for f in FEEDS}
    for d in (D1, D2, D3):
        rows["circuits"].append((1, "c1", "Circuit", "Town", "Land", 1.0, 2.0, None, "u", d))
        rows["races"] += [
            (10, (season_of_race_10 or {}).get(d, 2023), 1, 1, "Race A", "2023-03-01", "14:00:00", "u", d),
            (11, 2023, 2, 1, "Race B", "2023-04-01", "\\N", "u", d),
            (12, 2024, 1, 1, "Race C", "2024-03-01", "", "u", d),
        ]
        rows["constructors"] += [(100, "t", "Team", "X", "u", d)] * 2  # an exact repeat
        rows["drivers"] += [
            (1, "a", 44, "AAA", ("Ann", "Able"), "u", "Landish", None, d),
            (2, "b", None, "\\N", (None, "Bee"), "u", "Landish", None, d),
            (3, "c", 3, "CCC", ("Cid", "Sea"), "u", "landish", None, d),
        ]
    def r(rid, race, drv, pos, pts, d):
        return (rid, race, drv, 100, 1, 1, pos, str(pos), 1, pts, 50, "t", 1, 1, 1, "t", "s", "1", d)

    rows["results"] += [
        r(1, 10, 1, 1, 25.0, D1), r(2, 10, 2, 2, 18.0, D1), r(3, 10, 3, 3, 15.0, D1),
        r(4, 10, 3, 4, 12.0, D1),  # second entry for race 10 / driver 3: the lower result id stays
        r(1, 10, 1, 1, 25.0, D1),  # exact repeat
        (None,) * 18 + (D1,),  # all-null line
        r(5, 11, 1, 2, 18.0, D2), r(6, 11, 3, 1, 25.0, D2),
        r(3, 10, 3, 12, 0.0, D3),  # correction: third place becomes twelfth
        r(7, 12, 2, 1, 25.0, D3),
    ]
    rows["lap_times"] += [(10, 1, 1, 1, "1:30.0", 90000, D1), (10, 1, 2, 1, "1:29.0", 89000, D1),
                          (10, 1, 2, 1, "1:28.0", 88000, D2)]  # re-timed lap
    rows["pit_stops"] += [(10, 1, "1", 5, "14:10:00", "22.5", 22500, D1)]
    rows["qualifying"] += [(1000, 10, 1, 100, 44, 1, "1:20.0", "", "\\N", D1)]
    for f, extra in (facts_extra or {}).items():
        rows[f] += extra
    for name, spec in FEEDS.items():
        rows[name] = [r for r in rows[name] if r[-1] != without]
        spark.createDataFrame(rows[name], f"{spec.schema}, file_date STRING").write.parquet(f"{root}/{name}.parquet")
    return ParquetFeeds(root)


def table_rows(loader, name, drop=("ingestion_date", "created_date", "updated_date")):
    df = loader.table(name)
    df = df.drop(*[c for c in drop if c in df.columns])
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")))


def test_results_are_cleaned_deduped_and_upserted(spark, feeds, scratch):
    loader = DropLoader(spark, feeds, f"{scratch}/wh").run(reports=True)
    res = {r["result_id"]: r for r in loader.table("results").collect()}
    assert sorted(res) == [1, 2, 3, 5, 6, 7]
    assert res[3]["position"] == 12 and res[3]["file_date"] == D3
    log = {(r["file_date"], r["table_name"]): r for r in loader.steps().filter("step = 'ingest:results'").collect()}
    assert log[(D1, "results")]["quarantined"] == 1
    laps = {r["lap"]: r["milliseconds"] for r in loader.table("lap_times").collect()}
    assert laps == {1: 90000, 2: 88000}
    races = {r["race_id"]: r["race_timestamp"] for r in loader.table("races").collect()}
    assert races[10] is not None and races[11] is None and races[12] is None


def test_reports_follow_corrections(spark, feeds, scratch):
    loader = DropLoader(spark, feeds, f"{scratch}/wh").run(reports=True)
    calc = {(r["driver_id"], r["race_id"]): r["calculated_points"] for r in loader.table("calculated_race_results").collect()}
    assert (3, 10) not in calc and calc[(1, 10)] == 10 and calc[(1, 11)] == 9
    names = {r["driver_name"] for r in loader.table("race_results").collect()}
    assert None in names  # a driver with a null forename has a null full name
    st = {(r["race_year"], r["driver_name"]): (r["total_points"], r["wins"], r["rank"])
          for r in loader.table("driver_standings").collect()}
    assert st[(2023, "Cid Sea")] == (25.0, 1, 2)
    assert st[(2023, "Ann Able")] == (43.0, 1, 1)


def test_one_run_equals_drop_by_drop_and_replay_changes_nothing(spark, feeds, scratch):
    whole = DropLoader(spark, feeds, f"{scratch}/a", backfill=False).run(reports=True, parallel=False)
    backfilled = DropLoader(spark, feeds, f"{scratch}/c").run(reports=True)
    for name in list(FEEDS) + ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]:
        assert table_rows(whole, name) == table_rows(backfilled, name), name

    def log_rows(loader):
        log = loader.steps().filter("step NOT LIKE 'report:%'").drop("finished_at")
        return sorted(tuple(r) for r in log.collect())

    assert log_rows(whole) == log_rows(backfilled)

    def merge_counts(loader):
        log = loader.steps().filter("step = 'report:calculated_race_results'")
        return sorted(tuple(r) for r in log.select("file_date", "row_count", "batch_rows").collect())

    assert merge_counts(whole) == merge_counts(backfilled)
    for d in (D1, D2, D3):
        stepwise = DropLoader(spark, feeds, f"{scratch}/b").run(through=d, reports=True)
    for name in list(FEEDS) + ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]:
        assert table_rows(whole, name) == table_rows(stepwise, name), name
    before = whole.steps().count()
    again = DropLoader(spark, feeds, f"{scratch}/a").run(reports=True)
    assert again.steps().count() == before
    assert table_rows(again, "results") == table_rows(whole, "results")


def test_resume_after_a_stop_in_the_middle_of_a_drop(spark, feeds, scratch):
    root = f"{scratch}/r"
    DropLoader(spark, feeds, root).run(through=D1)
    # A stop after the results of D2 were staged but before they were swapped in.
    from paddock.plans.ingest import load_feed

    partial = DropLoader(spark, feeds, root)
    for feed in ("circuits", "races", "constructors", "drivers"):
        rows, qn = load_feed(partial.wh, feeds, feed, D2)
        partial.wh.record(D2, f"ingest:{feed}", feed, row_count=rows, quarantined=qn)
    resumed = DropLoader(spark, feeds, root).run(reports=True)
    clean = DropLoader(spark, feeds, f"{scratch}/clean").run(reports=True)
    for name in ("results", "lap_times", "race_results", "calculated_race_results"):
        assert table_rows(resumed, name) == table_rows(clean, name), name


@pytest.mark.parametrize("backfill", [True, False])
def test_conflicting_rows_in_one_drop_fail_that_drop(spark, scratch, backfill):
    # Two different rows for race 10, driver 1, lap 1 in one drop.
    bad = {"lap_times": [(10, 1, 1, 2, "1:35.0", 95000, D2), (10, 1, 1, 3, "1:36.0", 96000, D2)]}
    feeds = write_feeds(spark, f"{scratch}/bad", bad)
    loader = DropLoader(spark, feeds, f"{scratch}/wh", backfill=backfill)
    with pytest.raises(ConflictingKeysError):
        loader.run(parallel=False)
    laps = {r["lap"]: r["milliseconds"] for r in loader.table("lap_times").collect()}
    assert laps == {1: 90000, 2: 89000}


def test_drop_read_pushes_the_filter_to_the_scan(spark, feeds):
    df = feeds.read(spark, FEEDS["results"], D1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date," in plan


def test_untouched_folders_keep_their_files(spark, feeds, scratch):
    import os

    root = f"{scratch}/files"
    DropLoader(spark, feeds, root, races_per_folder=1).run(through=D2)
    table = f"{root}/tables/results"

    def files():
        out = {}
        for folder in sorted(os.listdir(table)):
            if folder.startswith("race_group="):
                out[folder] = sorted(f for f in os.listdir(f"{table}/{folder}") if f.endswith(".parquet"))
        return out

    before = files()
    DropLoader(spark, feeds, root, races_per_folder=1).run(through=D3)
    after = files()
    # D3 re-delivers race 10 and delivers race 12; race 11's folder is untouched.
    assert after["race_group=11"] == before["race_group=11"]
    assert after["race_group=10"] != before["race_group=10"]
    assert "race_group=12" in after and "race_group=12" not in before


def test_report_steps_read_only_their_drop(spark, feeds, scratch):
    from paddock.sources.feeds import PROCESSED_SCHEMAS

    loader = DropLoader(spark, feeds, f"{scratch}/plan").run(through=D1, feeds=["results"])
    wh = loader.wh
    batch = wh.read_drop(wh.batch_path("results"), PROCESSED_SCHEMAS["results"], D1)
    plan = batch._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_date" in plan and D1 in plan


def test_a_first_load_stopped_at_its_record_is_repeated_whole(spark, feeds, scratch, monkeypatch):
    whole = DropLoader(spark, feeds, f"{scratch}/a").run(feeds=["results"])
    stopped = DropLoader(spark, feeds, f"{scratch}/b")
    with monkeypatch.context() as m:
        m.setattr(type(stopped.wh), "record_all", lambda self, steps: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            stopped.run(feeds=["results"])
    resumed = DropLoader(spark, feeds, f"{scratch}/b").run(feeds=["results"])
    assert table_rows(whole, "results") == table_rows(resumed, "results")
    counts = lambda loader: sorted((r.file_date, r.step, r.row_count) for r in loader.steps().collect() if r.row_count is not None)
    assert counts(whole) == counts(resumed)


@pytest.mark.parametrize("seasons", [{D3: 2022}, {D1: 1999}])
def test_a_race_that_changes_season_leaves_no_rows_behind(spark, scratch, seasons):
    # D3 corrects one result of race 10; in the second case that race had a season to itself.
    extra = {"results": [(1, 10, 1, 100, 1, 1, 11, "11", 1, 0.0, 50, "t", 1, 1, 1, "t", "s", "1", D3)]}
    feeds = write_feeds(spark, f"{scratch}/feeds", extra, season_of_race_10=seasons)
    stepwise = DropLoader(spark, feeds, f"{scratch}/a", backfill=False).run(reports=True)
    at_once = DropLoader(spark, feeds, f"{scratch}/b").run()
    backfill_reports(at_once.wh, [D1, D2, D3])
    for name in TABLES:
        assert table_rows(stepwise, name) == table_rows(at_once, name), name
    rows = [(r.driver_name, r.race_id) for r in stepwise.table("race_results").collect() if r.driver_name]
    assert len(rows) == len(set(rows))


@pytest.mark.parametrize("drop", [D2, D3])
def test_a_withdrawn_drop_was_never_delivered(spark, scratch, drop):
    # D2 and D3 correct results of D1, and race 10 changes season with D3.
    extra = {"results": [(2, 10, 2, 100, 1, 1, 1, "1", 1, 25.0, 50, "t", 1, 1, 1, "t", "s", "1", D2)]}
    loader = DropLoader(spark, write_feeds(spark, f"{scratch}/all", extra, {D3: 2022}), f"{scratch}/a", races_per_folder=1).run(reports=True)
    assert withdraw(loader.wh, drop)
    other = DropLoader(spark, write_feeds(spark, f"{scratch}/rest", extra, {D3: 2022}, without=drop), f"{scratch}/b").run(reports=True)
    wanted = {name: table_rows(other, name) for name in TABLES}
    assert {name: table_rows(loader, name) for name in TABLES} == wanted
    assert not withdraw(loader.wh, drop) and not withdraw(loader.wh, "1999-01-01")
    # A new application goes on from the tables as they are.
    again = DropLoader(spark, loader.source, f"{scratch}/a", races_per_folder=1).run(reports=True)
    assert {name: table_rows(again, name) for name in TABLES} == wanted


def test_a_withdrawal_writes_fact_folders_once(spark, feeds, scratch):
    loader = DropLoader(spark, feeds, f"{scratch}/a").run(reports=True)
    assert withdraw(loader.wh, D2)
    assert not any(loader.wh.exists(loader.wh.staging_path(f"{feed}-withdraw", D2)) for feed in FACTS)


def test_a_stopped_withdrawal_is_finished_by_the_next(spark, feeds, scratch, monkeypatch):
    loader = DropLoader(spark, feeds, f"{scratch}/a").run(reports=True)
    with monkeypatch.context() as m:
        m.setattr("paddock.plans.reports.standings_table", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            withdraw(loader.wh, D2)
    assert withdraw(Warehouse(spark, f"{scratch}/a"), D2)
    other = DropLoader(spark, write_feeds(spark, f"{scratch}/rest", without=D2), f"{scratch}/b").run(reports=True)
    assert [table_rows(loader, name) for name in TABLES] == [table_rows(other, name) for name in TABLES]


def test_changes_of_a_new_drop(spark, feeds):
    found = {r.table_name: tuple(r)[1:] for r in queries.apply_new_drop(spark, feeds.root).collect()}
    assert found == {
        "circuits": (1, 1, 0, 0), "races": (3, 3, 0, 0), "constructors": (1, 1, 0, 0), "drivers": (3, 3, 0, 0),
        "results": (5, 6, 2, 1), "pit_stops": (1, 1, 0, 0), "lap_times": (2, 2, 0, 0), "qualifying": (1, 1, 0, 0),
        "race_results": (5, 6, 2, 1), "driver_standings": (3, 4, 2, 1), "constructor_standings": (1, 2, 2, 1), "calculated_race_results": (5, 5, 1, 1),
    }
    latest = load_feeds(spark, feeds.root, reports_too=True)
    assert {name: row[1] for name, row in found.items()} == {name: latest.table(name).count() for name in TABLES}
    assert {r.table_name: tuple(r)[1:] for r in queries.apply_new_drop(spark, feeds.root).collect()} == found


def test_tables_outlive_the_application(spark, scratch, monkeypatch):
    """With a lasting folder, the next application reads a new drop only."""
    spark.conf.set("spark.paddock.tables.dir", f"{scratch}/tables")
    try:
        feeds = write_feeds(spark, f"{scratch}/feeds", without=D3)
        load_feeds(spark, feeds.root, reports_too=True)
        drops._LOADERS.clear()  # what a new application starts with
        more = write_feeds(spark, f"{scratch}/more")
        for name in FEEDS:
            spark.read.parquet(more.path(name)).where(f"file_date = '{D3}'").write.mode("append").parquet(feeds.path(name))
        read = []
        plain = ParquetFeeds.read
        monkeypatch.setattr(ParquetFeeds, "read", lambda self, s, spec, d: read.append(d) or plain(self, s, spec, d))
        loader = load_feeds(spark, feeds.root, reports_too=True)
        assert set(read) == {D3} and len(read) == len(FEEDS)
        whole = DropLoader(spark, more, f"{scratch}/b").run(reports=True)
        assert [table_rows(loader, name) for name in TABLES] == [table_rows(whole, name) for name in TABLES]
    finally:
        spark.conf.unset("spark.paddock.tables.dir")


def test_loading_facts_shuffles_each_row_once_a_pass(spark):
    from paddock.operators.changes import latest_delivery
    from paddock.plans.ingest import clean_drop
    from paddock.sources.feeds import FEEDS, RACE_GROUP, race_group_of

    laps = spark.createDataFrame([(1, 1, 1, 1, "1:30.0", 90000, "d1"), (1, 1, 1, 2, "1:31.0", 91000, "d2")], f"{FEEDS['lap_times'].schema}, file_date STRING")
    dealt = laps.withColumn(RACE_GROUP, race_group_of(F.col("raceId"), 256)).repartition(RACE_GROUP)
    latest = latest_delivery(dealt, [RACE_GROUP, "raceId", "driverId", "lap"])
    for rows, n in ((clean_drop(FEEDS["lap_times"], laps), 2), (latest, 1)):
        assert rows.count() == n
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_history_of_facts_is_shuffled_once_for_batches_and_table(spark, feeds, scratch, monkeypatch):
    from paddock.plans import backfill

    plans, write = [], backfill.write_partitioned

    def noting(rows, *args, **kwargs):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(rows, *args, **kwargs)

    monkeypatch.setattr(backfill, "write_partitioned", noting)
    loader = DropLoader(spark, feeds, f"{scratch}/wh")
    backfill.backfill_fact(loader.wh, feeds, FEEDS["lap_times"], [D1, D2])
    assert {r["lap"]: r["milliseconds"] for r in loader.table("lap_times").collect()} == {1: 90000, 2: 88000}
    above, kept, _ = plans[0].partition("InMemoryRelation")
    assert kept and "Exchange" not in above


def test_a_fact_drop_writes_its_folders_once_and_mends_a_stopped_write(spark, feeds, scratch, monkeypatch):
    from paddock.plans import ingest

    def load(loader, drop):
        rows, quarantined = ingest.load_feed(loader.wh, feeds, "results", drop)
        loader.wh.record(drop, "ingest:results", "results", row_count=rows, quarantined=quarantined)

    written, write = [], ingest.overwrite_partitions

    def noting(rows, path, *args, **kwargs):
        written.append(path.removeprefix(scratch))
        write(rows, path, *args, **kwargs)

    def stopping(rows, path, *args, **kwargs):
        if "/tables/" in path:
            # Folders are replaced one by one; here the stop leaves one without its earlier rows.
            write(rows.filter("file_date = '2024-01-15'"), path, *args, **kwargs)
            raise RuntimeError("stopped")
        write(rows, path, *args, **kwargs)

    whole, stopped = (DropLoader(spark, feeds, f"{scratch}/{name}") for name in ("whole", "stopped"))
    for loader in (whole, stopped):
        load(loader, D1)
        load(loader, D2)
    monkeypatch.setattr(ingest, "overwrite_partitions", noting)
    load(whole, D3)
    assert [p for p in written if "quarantine" not in p] == ["/whole/batches/results", "/whole/tables/results"]
    assert not whole.wh.exists(f"{scratch}/whole/staging")
    monkeypatch.setattr(ingest, "overwrite_partitions", stopping)
    with pytest.raises(RuntimeError):
        load(stopped, D3)
    assert table_rows(stopped, "results") != table_rows(whole, "results")
    monkeypatch.setattr(ingest, "overwrite_partitions", write)
    load(DropLoader(spark, feeds, f"{scratch}/stopped"), D3)
    assert table_rows(stopped, "results") == table_rows(whole, "results")
