"""Load many drops of one feed in a single pass.

When a feed has never been loaded, applying its drops one after another
costs a fixed number of Spark jobs per drop.  A backfill reaches the same
tables in one pass, using the same cleaning rules: every drop is cleaned on
its own (``file_date`` is part of every dedupe key), a fact key keeps the rows
of the latest drop that delivered it, and a dimension table is the last
drop's snapshot.  Every drop's batch or snapshot, quarantined rows and row
count are recorded exactly as the drop-by-drop path records them, so both
paths leave the same tables and progress log (``tests/test_loader.py``).
A drop with conflicting rows stops the backfill just before it: the earlier
drops are applied and the error is raised.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from paddock.operators.changes import CONFLICT, ConflictingKeysError, latest_delivery
from paddock.plans.ingest import clean_drop, shape
from paddock.plans.warehouse import Warehouse
from paddock.sinks.writers import overwrite_partitions, write_partitioned, write_path
from paddock.sources.feeds import PROCESSED_SCHEMAS, RACE_GROUP, FeedSpec, ddl_columns, null_key_condition, race_group_of


def _read_drops(spark, source, spec: FeedSpec, drops: list[str]) -> DataFrame:
    if hasattr(source, "read_all"):
        return source.read_all(spark, spec).filter(F.col("file_date").isin(drops))
    out = None
    for d in drops:
        part = source.read(spark, spec, d)
        out = part if out is None else out.unionByName(part)
    return out


def _per_drop(df: DataFrame, **aggs) -> dict[str, dict]:
    """One small row per drop: bounded by the number of drops."""
    cols = [c.alias(name) for name, c in aggs.items()]
    return {r["file_date"]: r.asDict() for r in df.groupBy("file_date").agg(*cols).collect()}


def _quarantine(wh: Warehouse, spec: FeedSpec, raw: DataFrame, drops: list[str]) -> dict[str, int]:
    overwrite_partitions(raw.filter(null_key_condition(spec)), wh.quarantine_path(spec.name), "file_date")
    stored = wh.read(wh.quarantine_path(spec.name), f"{spec.schema}, file_date STRING")
    counts = _per_drop(stored.filter(F.col("file_date").isin(drops)), n=F.count(F.lit(1)))
    return {d: int(counts.get(d, {}).get("n", 0)) for d in drops}


def _first_conflict(flagged: DataFrame) -> str | None:
    """The earliest drop whose cleaning flagged a key with different rows."""
    return flagged.filter(F.col(CONFLICT)).agg(F.min("file_date")).first()[0]


def backfill_dimension(wh: Warehouse, source, spec: FeedSpec, drops: list[str]) -> list[str]:
    """Load every drop of a dimension; returns the drops recorded."""
    spark = wh.spark
    schema = PROCESSED_SCHEMAS[spec.name]
    raw = wh.without_erased(_read_drops(spark, source, spec, drops))
    qn = _quarantine(wh, spec, raw, drops)
    overwrite_partitions(shape(spec, clean_drop(spec, raw), wh.data_source, None), wh.snapshot_path(spec.name), "file_date", regroup=False)
    snaps = wh.read(wh.snapshot_path(spec.name), f"{schema}, {CONFLICT} BOOLEAN").filter(F.col("file_date").isin(drops))
    stats = _per_drop(snaps, rows=F.count(F.lit(1)), conflicts=F.count(F.when(F.col(CONFLICT), F.lit(1))))
    bad = sorted(d for d, s in stats.items() if s["conflicts"])
    good = [d for d in drops if not bad or d < bad[0]]
    if good:
        last = wh.read_drop(wh.snapshot_path(spec.name), schema, good[-1])
        target = wh.table_path(spec.name)
        if spec.partition_by:
            write_partitioned(last, target, spec.partition_by)
        else:
            write_path(last.hint("rebalance"), target)
        wh.record_all([
            {"file_date": d, "step": f"ingest:{spec.name}", "table_name": spec.name,
             "row_count": int(stats.get(d, {}).get("rows", 0)), "quarantined": qn[d]}
            for d in good
        ])
    if bad:
        raise ConflictingKeysError(f"{spec.name} drop {bad[0]}: a key has several different rows")
    return good


def backfill_fact(wh: Warehouse, source, spec: FeedSpec, drops: list[str]) -> list[str]:
    """Load every drop of a fact feed into an empty table; returns the drops recorded."""
    spark = wh.spark
    schema = PROCESSED_SCHEMAS[spec.name]
    keys = list(spec.upsert_keys)
    raw = wh.without_erased(_read_drops(spark, source, spec, drops))
    qn = _quarantine(wh, spec, raw, drops)
    grouped = raw.withColumn(RACE_GROUP, race_group_of(F.col("raceId"), wh.races_per_folder))
    # Both the batches and the table are written from these rows, which are shuffled once, by folder.
    cleaned = shape(spec, clean_drop(spec, grouped, RACE_GROUP), wh.data_source, None).persist(StorageLevel.DISK_ONLY)
    try:
        overwrite_partitions(cleaned.drop(RACE_GROUP), wh.batch_path(spec.name), "file_date", regroup=False)
        stored = wh.read(wh.batch_path(spec.name), f"{schema}, {CONFLICT} BOOLEAN").filter(F.col("file_date").isin(drops))
        bad = _first_conflict(stored) if spec.reject_conflicts else None
        good = [d for d in drops if bad is None or d < bad]
        if good:
            final, seen = _last_of_each(cleaned.filter(F.col("file_date").isin(good)), [RACE_GROUP, *keys], good)
            write_partitioned(final.select(*ddl_columns(schema), RACE_GROUP), wh.table_path(spec.name), RACE_GROUP, regroup=False)
    finally:
        cleaned.unpersist()
    if good:
        rows = {d: int(seen.get.get(d) or 0) for d in good}
        # One record for all drops, written last: after a stop before it, the whole pass is repeated.
        wh.record_all([
            {"file_date": d, "step": step, "table_name": spec.name, "row_count": count, "quarantined": qn[d]}
            for d in good for step, count in ((f"ingest:{spec.name}:staged", None), (f"ingest:{spec.name}", rows[d]))
        ])
    if bad is not None:
        raise ConflictingKeysError(f"{spec.name} drop {bad}: a key has several different rows")
    return good


def _last_of_each(batches: DataFrame, keys: list[str], drops: list[str]) -> tuple[DataFrame, Observation]:
    """The rows that loading all drops in order leaves, and, once these are
    written, how many rows the table had after each drop: a row is there from its
    own drop until the next one that delivers its key."""
    number = F.array_position(F.lit(drops), F.col("file_date"))
    later = Window.partitionBy(*keys).orderBy(F.desc("__drop")).rangeBetween(Window.unboundedPreceding, -1)
    followed = batches.withColumn("__drop", number).withColumn("__next", F.min("__drop").over(later))
    there = lambda i: (F.col("__drop") <= i) & (F.col("__next").isNull() | (F.col("__next") > i))
    seen = Observation()
    counted = followed.observe(seen, *(F.count_if(there(i)).alias(d) for i, d in enumerate(drops, 1)))
    return counted.filter(F.col("__next").isNull()).drop("__drop", "__next"), seen


def backfill_reports(wh: Warehouse, drops: list[str]) -> None:
    """Build the four reporting tables from empty through ``drops`` in one pass.

    race_results keeps, per (driver_name, race_id), the latest drop's joined
    row (rows with a null name all stay); the standings are computed from it
    for every season; a scored finish exists when its latest delivery is in
    the top ten, with the names of the first delivery of its current top-ten
    run and an update time unless that run is a single delivery."""
    from paddock.plans import reports as rp

    now = F.current_timestamp()

    def all_drops(path: str, schema: str) -> DataFrame:
        return wh.read(path, schema).filter(F.col("file_date").isin(drops))

    results = all_drops(wh.batch_path("results"), PROCESSED_SCHEMAS["results"])
    snaps = {d: all_drops(wh.snapshot_path(d), PROCESSED_SCHEMAS[d]) for d in ("races", "circuits", "drivers", "constructors")}

    # race_results and both standings
    joined = rp.join_race_results(results, snaps["races"], snaps["circuits"], snaps["drivers"], snaps["constructors"], None, now)
    overwrite_partitions(rp.race_results_batch(joined), wh.batch_path("race_results"), "file_date")
    rr_batches = all_drops(wh.batch_path("race_results"), rp.RACE_RESULTS_SCHEMA)
    named = latest_delivery(rr_batches.filter(F.col("driver_name").isNotNull()), ["driver_name", "race_id"])
    final_rr = named.unionByName(rr_batches.filter(F.col("driver_name").isNull()))
    write_partitioned(final_rr, wh.table_path("race_results"), "race_year")
    rr = wh.read(wh.table_path("race_results"), rp.RACE_RESULTS_SCHEMA)
    write_partitioned(rp.driver_standings_of(rr), wh.table_path("driver_standings"), "race_year")
    write_partitioned(rp.constructor_standings_of(rr), wh.table_path("constructor_standings"), "race_year")

    # calculated_race_results
    cb = rp.calculated_batch(results, snaps["races"], snaps["drivers"], snaps["constructors"], None)
    overwrite_partitions(cb, wh.batch_path("calculated_race_results"), "file_date")
    events = all_drops(wh.batch_path("calculated_race_results"), rp.CALCULATED_BATCH_SCHEMA).withColumn("q", F.coalesce(rp.qualifies(F.col("position")), F.lit(False)))
    keys = ["driver_id", "race_id"]
    calc = rp.calculated_from_deliveries(events, now)
    write_partitioned(calc, wh.table_path("calculated_race_results"), "race_year")

    # per-drop checks: qualifying batch rows, and table rows after each drop
    # (a delivery changes the count by whether the key exists after it minus before)
    w = Window.partitionBy(*keys).orderBy("file_date")
    exists = F.col("q").cast("int")
    delta = events.withColumn("delta", exists - F.coalesce(F.lag(exists).over(w), F.lit(0)))
    stats = _per_drop(delta, change=F.sum("delta"), batch_rows=F.count(F.when(F.col("q"), F.lit(1))))
    total, steps = 0, []
    for d in drops:
        s = stats.get(d, {})
        total += int(s.get("change") or 0)
        steps += [
            {"file_date": d, "step": f"report:{step}", "table_name": step.split(":")[0]}
            for step in ("race_results:batch", "race_results", "driver_standings", "constructor_standings", "calculated_race_results:batch")
        ]
        steps.append({"file_date": d, "step": "report:calculated_race_results", "table_name": "calculated_race_results",
                      "row_count": total, "batch_rows": int(s.get("batch_rows") or 0)})
    wh.record_all(steps)
