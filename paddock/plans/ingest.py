"""Loading jobs: one drop of one feed into its processed table.

Dimension feeds replace their table with the drop's snapshot.  Fact feeds
are cleaned (null keys quarantined, exact repeats removed, results deduped per
race and driver), checked for conflicting keys, and upserted into a table laid
out by race, rewriting only the race partitions the batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions.columns import full_name, parse_race_timestamp
from paddock.operators.changes import CONFLICT, ConflictingKeysError, latest_delivery, one_row_per_key
from paddock.operators.transforms import (
    ASC_NULLS_FIRST,
    ASC_NULLS_LAST,
    add_lineage,
    first_per_key,
    rows_in_partitions,
    touched_partition_values,
)
from paddock.plans.warehouse import Warehouse
from paddock.sinks.writers import overwrite_partitions, write_partitioned, write_path
from paddock.sources.feeds import (
    FEEDS,
    PROCESSED_SCHEMAS,
    RACE_GROUP,
    FeedSpec,
    ddl_columns,
    null_key_condition,
    race_group_of,
    raw_columns,
)

def quarantine_schema(spec: FeedSpec) -> str:
    return f"{spec.schema}, file_date STRING"


def results_dedupe_order(spec: FeedSpec) -> list[tuple[str, str]]:
    """Which of several results for one race and driver in a drop survives:
    lowest resultId, then lowest points (nulls last), then a null position,
    then every remaining column ascending."""
    head = [("resultId", ASC_NULLS_LAST), ("points", ASC_NULLS_LAST), ("position", ASC_NULLS_FIRST)]
    used = {"resultId", "points", "position", "raceId", "driverId"}
    return head + [(c, ASC_NULLS_FIRST) for c in raw_columns(spec) if c not in used]


def clean_drop(spec: FeedSpec, raw: DataFrame, dealt_by: str | None = None) -> DataFrame:
    """Rows with every key present and one row per key within each drop
    (``raw`` may hold several drops).  Results keep one row per race and
    driver by the dedupe order; other feeds collapse exact repeats and flag
    keys with different rows in ``__conflict``.  Either way one aggregate.

    Rows are dealt by race (or by the dimension's key) first, so each is shuffled
    once and sorted in small parts, not in whole input splits.  ``dealt_by`` names
    a column that follows from the key, to deal rows by that instead."""
    clean = raw.filter(~null_key_condition(spec)).repartition(dealt_by or ("raceId" if spec.is_fact else spec.raw_keys[0]))
    within = ["file_date", *([dealt_by] if dealt_by else [])]
    if spec.name == "results":
        return first_per_key(clean, [*within, "raceId", "driverId"], results_dedupe_order(spec))
    return one_row_per_key(clean, [*within, *spec.raw_keys])


def shape(
    spec: FeedSpec, clean: DataFrame, data_source: str, file_date: str | None, now: Column | None = None
) -> DataFrame:
    """Rename to the processed columns, derive computed ones, add lineage.
    With ``file_date=None`` each row keeps the drop it came in."""
    cols = []
    for src, dst in spec.renames:
        if spec.name == "drivers" and src == "name":
            cols.append(full_name(F.col("name.forename"), F.col("name.surname")).alias("name"))
        else:
            cols.append(F.col(src).alias(dst))
    if spec.name == "races":
        cols.append(parse_race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"))
    if file_date is None:
        cols.append(F.col("file_date"))
    flag = [F.col(c) for c in (CONFLICT, RACE_GROUP) if c in clean.columns]
    shaped = add_lineage(clean.select(*cols, *flag), data_source, file_date, now)
    return shaped.select(*ddl_columns(PROCESSED_SCHEMAS[spec.name]), *flag)


def has_conflict(wh: Warehouse, path: str, schema: str, file_date: str) -> bool:
    """Whether a stored batch flags a key with different rows (reads one column)."""
    flagged = wh.read_drop(path, f"{schema}, {CONFLICT} BOOLEAN", file_date).filter(F.col(CONFLICT))
    return bool(flagged.limit(1).collect())


def quarantine(wh: Warehouse, spec: FeedSpec, raw: DataFrame, file_date: str) -> int:
    """Set aside the drop's rows that lack a key, with their feed and drop."""
    bad = raw.filter(null_key_condition(spec))
    n = bad.count()
    if n:
        overwrite_partitions(bad, wh.quarantine_path(spec.name), "file_date")
    return n


def load_dimension(wh: Warehouse, source, spec: FeedSpec, file_date: str) -> tuple[int, int]:
    """Replace a dimension table with one drop's snapshot.  Returns (rows, quarantined)."""
    spark = wh.spark
    raw = wh.without_erased(source.read(spark, spec, file_date))
    qn = quarantine(wh, spec, raw, file_date)
    snap = shape(spec, clean_drop(spec, raw), wh.data_source, file_date)
    overwrite_partitions(snap, wh.snapshot_path(spec.name), "file_date", regroup=False)
    schema = PROCESSED_SCHEMAS[spec.name]
    flagged = wh.read_drop(wh.snapshot_path(spec.name), f"{schema}, {CONFLICT} BOOLEAN", file_date)
    stats = flagged.agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col(CONFLICT), F.lit(1))).alias("conflicts")
    ).first()
    if stats["conflicts"]:
        raise ConflictingKeysError(f"{spec.name} drop {file_date}: a key has several different rows")
    snap = wh.read_drop(wh.snapshot_path(spec.name), schema, file_date)
    stored = wh.read(wh.table_path(spec.name), schema)
    wh.note_changes(file_date, spec.name, stored, stored, snap)
    replace_dimension(wh, spec, file_date)
    return int(stats["rows"]), qn


def replace_dimension(wh: Warehouse, spec: FeedSpec, file_date: str) -> None:
    """Make a drop's stored snapshot the dimension's table."""
    snap = wh.read_drop(wh.snapshot_path(spec.name), PROCESSED_SCHEMAS[spec.name], file_date)
    if spec.partition_by:
        write_partitioned(snap, wh.table_path(spec.name), spec.partition_by)
    else:
        write_path(snap.hint("rebalance"), wh.table_path(spec.name))


def load_fact(wh: Warehouse, source, spec: FeedSpec, file_date: str) -> tuple[int, int]:
    """Upsert one drop of a fact feed.  Returns (rows after the load, quarantined).

    The batch is cleaned and stored first (it is also the drop's record of
    what it delivered), and that is recorded.  Then the race-range folders that
    it touches are merged with it and written once, in place, by a dynamic
    partition overwrite.  If that stops half way, the folders are built again
    from the stored batches of all drops so far."""
    schema = PROCESSED_SCHEMAS[spec.name]
    step_staged = f"ingest:{spec.name}:staged"
    # More of a reopened drop has come since: what it first left may no longer hold.
    from_batches = wh.is_done(file_date, step_staged) or wh.was_reopened(file_date, step_staged)
    if not wh.is_done(file_date, step_staged):
        raw = wh.without_erased(source.read(wh.spark, spec, file_date))
        qn = quarantine(wh, spec, raw, file_date)
        # Dealt by folder, so that a first load can write the stored rows where they lie.
        grouped = raw.withColumn(RACE_GROUP, race_group_of(F.col("raceId"), wh.races_per_folder))
        cleaned = shape(spec, clean_drop(spec, grouped, RACE_GROUP), wh.data_source, file_date)
        overwrite_partitions(cleaned.drop(RACE_GROUP), wh.batch_path(spec.name), "file_date", regroup=False)
        if spec.reject_conflicts and has_conflict(wh, wh.batch_path(spec.name), schema, file_date):
            raise ConflictingKeysError(f"{spec.name} drop {file_date}: a key has several different rows")
        _note_fact_changes(wh, spec, file_date)
        wh.record(file_date, step_staged, spec.name, quarantined=qn)
    _merge_batch(wh, spec, file_date, from_batches)
    qn = int(wh._load_log()[(file_date, step_staged)]["quarantined"] or 0)
    return wh.read(wh.table_path(spec.name), schema).count(), qn


def _note_fact_changes(wh: Warehouse, spec: FeedSpec, file_date: str) -> None:
    """Count what a stored batch will change.  Rows of other keys stay as they
    are, so only those of its own keys are compared."""
    schema = PROCESSED_SCHEMAS[spec.name]
    batch = wh.read_drop(wh.batch_path(spec.name), schema, file_date)
    if not wh.exists(wh.table_path(spec.name)):
        wh.note_changes(file_date, spec.name, None, None, batch)
        return
    keys = list(spec.upsert_keys)
    stored = wh.read(wh.table_path(spec.name), schema)
    wh.note_changes(file_date, spec.name, stored, stored.join(batch.select(*keys), keys, "left_semi"), batch)


def _merge_batch(wh: Warehouse, spec: FeedSpec, file_date: str, from_batches: bool) -> None:
    """Put a stored batch into the table, by writing the folders it touches."""
    schema = PROCESSED_SCHEMAS[spec.name]
    target = wh.table_path(spec.name)
    group = race_group_of(F.col("race_id"), wh.races_per_folder)
    batches = wh.read(wh.batch_path(spec.name), schema).withColumn(RACE_GROUP, group)
    batch = batches.filter(F.col("file_date") == F.lit(file_date))
    if not from_batches and not wh.exists(target):
        write_partitioned(batch, target, RACE_GROUP, regroup=False)
        return
    touched = touched_partition_values(batch, RACE_GROUP)
    if from_batches:
        so_far = batches.filter((F.col("file_date") <= F.lit(file_date)) & ~F.col("file_date").isin(wh.withdrawn()))
        deliveries, order = rows_in_partitions(so_far, RACE_GROUP, touched), "file_date"
    else:
        order = "__new"
        current = rows_in_partitions(wh.read(target, f"{schema}, {RACE_GROUP} BIGINT"), RACE_GROUP, touched)
        deliveries = current.withColumn(order, F.lit(0)).unionByName(batch.withColumn(order, F.lit(1)))
    # Dealt by folder, so that the merge and the write share one shuffle.
    merged = latest_delivery(deliveries.repartition(RACE_GROUP), [RACE_GROUP, *spec.upsert_keys], order)
    overwrite_partitions(merged.select(*ddl_columns(schema), RACE_GROUP), target, RACE_GROUP, regroup=False)


def load_feed(wh: Warehouse, source, feed: str, file_date: str) -> tuple[int, int]:
    spec = FEEDS[feed]
    if spec.is_fact:
        return load_fact(wh, source, spec, file_date)
    return load_dimension(wh, source, spec, file_date)
