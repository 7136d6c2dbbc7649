"""Take one drop back out of all tables, as if it had never been delivered.

Every drop's cleaned batch is stored, so nothing is read from the feeds again.
Where the drop gave a key its present rows, those go and the last earlier drop's
rows return; what later drops delivered stays.  Only the folders and seasons that
the drop touched are written: fact folders straight from the stored batches of the
other drops, seasons staged and recorded before they are swapped in.  So a
withdrawal that stops is finished by calling it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.changes import latest_delivery
from paddock.operators.transforms import rows_in_partitions, touched_partition_values
from paddock.plans import reports
from paddock.plans.ingest import replace_dimension
from paddock.plans.warehouse import WITHDRAWN, Warehouse
from paddock.sinks.writers import overwrite_partitions
from paddock.sources.feeds import FEEDS, PROCESSED_SCHEMAS, RACE_GROUP, FeedSpec, ddl_columns, race_group_of

JOB = "withdraw"


def _returning(batches: DataFrame, current: DataFrame, keys: list[str], file_date: str, drops: list[str]) -> DataFrame:
    """Rows of earlier drops for the keys whose present rows are the drop's."""
    lost = current.filter(F.col("file_date") == file_date).select(*keys).distinct()
    earlier = batches.filter(F.col("file_date").isin([d for d in drops if d < file_date]))
    return latest_delivery(earlier.join(lost, keys, "left_semi"), keys)


def withdraw_fact(wh: Warehouse, spec: FeedSpec, file_date: str, drops: list[str]) -> None:
    schema = PROCESSED_SCHEMAS[spec.name]
    batches = wh.read(wh.batch_path(spec.name), schema).withColumn(RACE_GROUP, race_group_of(F.col("race_id"), wh.races_per_folder))
    touched = touched_partition_values(batches.filter(F.col("file_date") == file_date), RACE_GROUP)
    others = rows_in_partitions(batches.filter(F.col("file_date").isin(drops)), RACE_GROUP, touched)
    # Dealt by folder, so that finding the rows and writing them share one shuffle.
    rows = latest_delivery(others.repartition(RACE_GROUP), [RACE_GROUP, *spec.upsert_keys]).select(*ddl_columns(schema), RACE_GROUP)
    if set(touched) <= set(touched_partition_values(others, RACE_GROUP)):
        overwrite_partitions(rows, wh.table_path(spec.name), RACE_GROUP, regroup=False)
    else:  # a folder is left with no rows, which an overwrite in place would leave as it was
        reports.staged_merge(wh, spec.name, f"{schema}, {RACE_GROUP} BIGINT", file_date, RACE_GROUP, lambda _: (rows, touched), JOB)


def withdraw_from_reports(wh: Warehouse, file_date: str, drops: list[str]) -> None:
    seasons = list(reports.seasons_of(wh, file_date, through=max([file_date, *drops])))

    def race_results(current):
        rows = rows_in_partitions(current, "race_year", seasons)
        batches = wh.read(wh.batch_path("race_results"), reports.RACE_RESULTS_SCHEMA).filter(F.col("driver_name").isNotNull())
        back = _returning(batches, rows.filter(F.col("driver_name").isNotNull()), ["driver_name", "race_id"], file_date, drops)
        return rows.filter(F.col("file_date") != file_date).unionByName(back), seasons

    def calculated(current):
        keys = ["driver_id", "race_id"]
        batches = wh.read(wh.batch_path("calculated_race_results"), reports.CALCULATED_BATCH_SCHEMA)
        delivered = batches.filter(F.col("file_date") == file_date).select(*keys).distinct()
        others = batches.filter(F.col("file_date").isin(drops)).join(delivered, keys, "left_semi")
        again = reports.calculated_from_deliveries(others, F.current_timestamp())
        return rows_in_partitions(current, "race_year", seasons).join(delivered, keys, "left_anti").unionByName(again), seasons

    for table, merged in (("race_results", race_results), ("calculated_race_results", calculated)):
        reports.staged_merge(wh, table, reports.REPORT_SCHEMAS[table], file_date, "race_year", merged, JOB)
    for table in ("driver_standings", "constructor_standings"):
        reports.staged_merge(
            wh, table, reports.REPORT_SCHEMAS[table], file_date, "race_year", lambda _, of=table: (reports.standings_table(wh, of, seasons), seasons), JOB
        )


def withdraw(wh: Warehouse, file_date: str) -> bool:
    """Undo drop ``file_date`` in every table it was loaded into; false, and
    nothing changes, if it wasn't or is withdrawn already."""
    loaded = {f: [d for d in wh.loaded(f"ingest:{f}") if d not in wh.withdrawn()] for f in FEEDS}
    feeds = [f for f in FEEDS if file_date in loaded[f]]
    if not feeds:
        return False
    for feed in feeds:
        drops = [d for d in loaded[feed] if d != file_date]
        if FEEDS[feed].is_fact:
            withdraw_fact(wh, FEEDS[feed], file_date, drops)
        elif drops and max(drops) < file_date:
            replace_dimension(wh, FEEDS[feed], max(drops))
    if wh.is_done(file_date, "report:race_results"):
        withdraw_from_reports(wh, file_date, [d for d in loaded["results"] if d != file_date])
    wh.record(file_date, WITHDRAWN)
    return True
