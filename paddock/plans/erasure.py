"""Erase one driver from every stored table, for good.

Only the folders, drops and seasons that hold the driver are written again, from
the stored batches of everybody else, so what the driver's rows had displaced (a
namesake's result, say) comes back.  From the start the driver is also kept out of
all later loads.  The results' batches, which tell what the driver touched, are
cleaned last: an erasure that stops is finished by calling it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.changes import CONFLICT, latest_delivery
from paddock.operators.checks import changed_rows
from paddock.operators.transforms import touched_partition_values
from paddock.plans import reports
from paddock.plans.warehouse import ERASED, LOAD_COLUMNS, Warehouse
from paddock.sinks.writers import overwrite_partitions, write_partitioned, write_path
from paddock.sources.feeds import FEEDS, PROCESSED_SCHEMAS, RACE_GROUP, race_group_of

#: Feeds with a driver in every row; results come last, see above.
FEEDS_WITH_DRIVERS = ("drivers", "pit_stops", "lap_times", "qualifying", "results")


def _staging(wh: Warehouse, path: str) -> str:
    """Where the next state of a stored table waits until it is swapped in."""
    return f"{wh.root}/staging/erasure{path.removeprefix(wh.root).replace('/', '-')}"


def _inside(part: str, values: list) -> Column:
    """Whether a row lies in one of the partitions; null is one like any other."""
    found = F.coalesce(F.col(part).isin([v for v in values if v is not None]), F.lit(False))
    return found | F.col(part).isNull() if None in values else found


def _replace(wh: Warehouse, path: str, schema: str, part: str, touched: list, rows: DataFrame, count_as: str | None = None) -> None:
    """Put ``rows`` in the place of all that the touched partitions hold.  With
    ``count_as``, a progress step, what this changes is noted once."""
    if not touched:
        if not count_as:
            return
        rows = rows.limit(0)
    staging = _staging(wh, path)
    write_path(rows, staging)
    after, stored = wh.read(staging, schema), wh.read(path, schema)
    if count_as:
        _note(wh, count_as, stored, stored.filter(_inside(part, touched)), after)
    if not touched:
        return
    if set(touched) - set(touched_partition_values(after, part)):
        # A dynamic overwrite would leave the emptied partition as it was.
        write_path(stored.filter(~_inside(part, touched)).unionByName(after), f"{staging}_whole")
        write_partitioned(wh.read(f"{staging}_whole", schema), path, part)
    else:
        overwrite_partitions(after, path, part)


def _note(wh: Warehouse, step: str, stored: DataFrame, before: DataFrame, after: DataFrame) -> None:
    day = wh.loaded("ingest:results")[-1]
    if not wh.is_done(day, step):
        new, gone = changed_rows(before, after, LOAD_COLUMNS)
        wh.record(day, step, step.rsplit(":", 1)[1], rows_before=stored.count(), rows_new=new, rows_gone=gone)


def _erase_from_reports(wh: Warehouse, driver_id: int, job: str) -> None:
    others = ~F.col("driver_id").eqNullSafe(driver_id)
    delivered = wh.read(wh.batch_path("results"), PROCESSED_SCHEMAS["results"]).filter(~F.col("file_date").isin(wh.withdrawn()))
    races = delivered.filter(~others).select("race_id").distinct()
    snapshots = {d: wh.read(wh.snapshot_path(d), PROCESSED_SCHEMAS[d]) for d in ("races", "circuits", "drivers", "constructors")}
    seasons = touched_partition_values(snapshots["races"].join(races, "race_id", "left_semi"), "race_year")

    shared = delivered.join(races, "race_id", "left_semi")
    drops = touched_partition_values(shared, "file_date")
    again = reports.race_results_batch(reports.join_race_results(shared.filter(others), *snapshots.values(), None, F.current_timestamp()))
    path, schema = wh.batch_path("race_results"), reports.RACE_RESULTS_SCHEMA
    kept = wh.read(path, schema).filter(_inside("file_date", drops)).join(races, "race_id", "left_anti")
    _replace(wh, path, schema, "file_date", drops, kept.unionByName(again))

    batches = wh.read(path, schema).join(races, "race_id", "left_semi").filter(~F.col("file_date").isin(wh.withdrawn()))
    named = latest_delivery(batches.filter("driver_name IS NOT NULL"), ["driver_name", "race_id"])
    kept = wh.read(wh.table_path("race_results"), schema).filter(_inside("race_year", seasons)).join(races, "race_id", "left_anti")
    rows = kept.unionByName(named).unionByName(batches.filter("driver_name IS NULL"))
    _replace(wh, wh.table_path("race_results"), schema, "race_year", seasons, rows, f"{job}:race_results")
    for table in ("driver_standings", "constructor_standings"):
        _replace(wh, wh.table_path(table), reports.REPORT_SCHEMAS[table], "race_year", seasons, reports.standings_table(wh, table, seasons), f"{job}:{table}")

    # Scored finishes are kept by driver id, so nobody else's depend on the driver.
    for path, schema, part, step in (
        (wh.batch_path("calculated_race_results"), reports.CALCULATED_BATCH_SCHEMA, "file_date", None),
        (wh.table_path("calculated_race_results"), reports.CALCULATED_SCHEMA, "race_year", f"{job}:calculated_race_results"),
    ):
        _without(wh, path, schema, part, driver_id, step=step)


def _without(wh: Warehouse, path: str, schema: str, part: str, driver_id: int, column: str = "driver_id", step: str | None = None) -> None:
    """Rewrite the partitions that hold the driver without those rows."""
    stored = wh.read(path, schema)
    touched = touched_partition_values(stored.filter(F.col(column) == driver_id), part)
    _replace(wh, path, schema, part, touched, stored.filter(_inside(part, touched) & ~F.col(column).eqNullSafe(driver_id)), step)


def _erase_from_feed(wh: Warehouse, feed: str, driver_id: int, job: str) -> None:
    spec, schema, table = FEEDS[feed], PROCESSED_SCHEMAS[feed], wh.table_path(feed)
    if spec.is_fact:
        group = race_group_of(F.col("race_id"), wh.races_per_folder)
        batches = wh.read(wh.batch_path(feed), schema).filter(~F.col("file_date").isin(wh.withdrawn())).withColumn(RACE_GROUP, group)
        touched = touched_partition_values(batches.filter(F.col("driver_id") == driver_id), RACE_GROUP)
        others = batches.filter(_inside(RACE_GROUP, touched) & ~F.col("driver_id").eqNullSafe(driver_id))
        _replace(wh, table, f"{schema}, {RACE_GROUP} BIGINT", RACE_GROUP, touched, latest_delivery(others, list(spec.upsert_keys)), f"{job}:{feed}")
    else:
        staging = _staging(wh, table)
        stored = wh.read(table, schema)
        write_path(stored.filter(~F.col("driver_id").eqNullSafe(driver_id)), staging)
        _note(wh, f"{job}:{feed}", stored, stored, wh.read(staging, schema))
        write_path(wh.read(staging, schema), table)
    _without(wh, wh.quarantine_path(feed), f"{spec.schema}, file_date STRING", "file_date", driver_id, "driverId")
    _without(wh, wh.batch_path(feed) if spec.is_fact else wh.snapshot_path(feed), f"{schema}, {CONFLICT} BOOLEAN", "file_date", driver_id)


def _empty_staging(wh: Warehouse) -> None:
    """Overwrite what finished loads and erasures left in staging; nothing reads
    it again, but it may hold the driver."""
    tables = (*reports.REPORTS, *FEEDS_WITH_DRIVERS)
    loads = [*FEEDS_WITH_DRIVERS, *(f"{table}-{job}" for table in tables for job in ("report", "withdraw"))]
    left = [wh.staging_path(name, day) for name in loads for day in wh.loaded("ingest:results")]
    left += [_staging(wh, of(name)) for name in tables for of in (wh.table_path, wh.snapshot_path, wh.batch_path, wh.quarantine_path)]
    for path in (start + end for start in left for end in ("", "_whole")):
        if wh.exists(path):
            write_path(wh.spark.createDataFrame([], "erased BOOLEAN"), path)


def erase(wh: Warehouse, driver_id: int) -> DataFrame:
    """Erase a driver from tables that hold whole drops, and tell what changed:
    (table_name, rows_before, rows_after, rows_new, rows_gone), one row a table.
    Erasing a driver again, or one that no feed holds, changes nothing."""
    job, day = f"erase:{driver_id}", wh.loaded("ingest:results")[-1]
    if not wh.is_done(day, f"{job}:done"):
        wh.record(day, f"{ERASED}{driver_id}")
        _erase_from_reports(wh, driver_id, job)
        for feed in FEEDS_WITH_DRIVERS:
            _erase_from_feed(wh, feed, driver_id, job)
        _empty_staging(wh)
        for feed in ("circuits", "races", "constructors"):
            stored = wh.read(wh.table_path(feed), PROCESSED_SCHEMAS[feed])
            _note(wh, f"{job}:{feed}", stored, stored.limit(0), stored.limit(0))
        wh.record(day, f"{job}:done")
    changes = wh.log().filter(F.col("step").startswith(f"{job}:") & F.col("table_name").isNotNull())
    after = F.col("rows_before") + F.col("rows_new") - F.col("rows_gone")
    return changes.select("table_name", "rows_before", after.alias("rows_after"), "rows_new", "rows_gone")
